"""Exact search for the vectors with the highest inner product, by MaxScore.

Every shard of vectors keeps, per dimension and sign, the best value a vector can
add to a score. For a query, dimensions whose bounds together stay below the
current k-th best score are non-essential: vectors found only there are skipped,
and the others are scored dimension by dimension for as long as they can still
win. The best of all shards are merged.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors of a shard and queries of a block; each pair of these is one task's work.
SHARD_ROWS, QUERY_ROWS = 8_192, 4_096

#: Dimensions scored between two looks at who can still win, and vectors per dimension that set the first threshold.
STEP, SEEDS = 8, 16

#: Whole numbers up to here are exact in floating point.
EXACT = 2.0**53


class Shard:
    """Postings of one shard's vectors, sorted by id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.rows = ids[order], vectors[order]
        self.columns = np.ascontiguousarray(self.rows.T)
        self.highest, self.lowest = self.columns.max(axis=1), self.columns.min(axis=1)
        seeds = min(SEEDS, len(ids))
        self.top = np.argsort(-self.columns, axis=1, kind="stable")[:, :seeds]
        self.bottom = np.argsort(self.columns, axis=1, kind="stable")[:, :seeds]

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors but `own`; equal scores go to smaller ids."""
        bounds = np.maximum(np.maximum(query * self.highest, query * self.lowest), 0)
        order = np.argsort(-bounds, kind="stable")
        left = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
        first = order[:4]
        seeds = np.unique(np.concatenate([self.top[d] if query[d] > 0 else self.bottom[d] for d in first]))
        seeds = seeds[self.ids[seeds] != own]
        found = np.sort(self.rows[seeds] @ query)
        threshold = found[-k] if len(found) >= k else -np.inf

        essential = int(np.searchsorted(-left, -threshold, side="right")) if threshold > 0 else len(order)
        alive = np.arange(len(self.ids))
        if essential < len(order):
            terms = order[:essential]
            alive = np.flatnonzero(((self.columns[terms] * query[terms, None]) > 0).any(axis=0))
        alive = alive[self.ids[alive] != own]
        scores = np.zeros(len(alive), self.rows.dtype)
        for start in range(0, len(order), STEP):
            terms = order[start : start + STEP]
            scores = scores + query[terms] @ self.columns[terms][:, alive]
            able = scores + left[min(start + STEP, len(order))] >= threshold
            alive, scores = alive[able], scores[able]
        best = np.lexsort((self.ids[alive], -scores))[:k]
        return self.ids[alive[best]], scores[best]


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component, or null if one is null or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(wide, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(wide, lambda x: F.floor(x * scale).cast("double")))


def search_shard(k: int):
    def search(vectors, queries):
        import pandas as pd

        names = ["query_id", "vec_id", "score"]
        parts = []
        for size, group in vectors.groupby(vectors["vector"].map(len)):
            asked = queries[queries["vector"].map(len) == size]
            if not size or not len(asked):
                zero = [(q, v, 0) for q in asked["vec_id"] for v in group["vec_id"].nsmallest(k + 1) if v != q] if not size else []
                parts.append(pd.DataFrame(zero, columns=names))
                continue
            rows, wanted = np.stack(group["vector"]), np.stack(asked["vector"])
            if size * np.abs(rows).max() * np.abs(wanted).max() >= EXACT:
                whole = np.frompyfunc(int, 1, 1)
                rows, wanted = whole(rows), whole(wanted)
            shard = Shard(group["vec_id"].to_numpy(), rows)
            for own, query in zip(asked["vec_id"], wanted, strict=True):
                ids, scores = shard.search(own, query, k)
                parts.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": [int(x) for x in scores]}))
        return pd.concat(parts) if parts else pd.DataFrame(columns=names)

    return search


def nearest_by_product(vectors: DataFrame, queries: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The `k` best other vectors (vec_id, embedding) for each row for which `queries` holds.

    Components are taken as floor(scale * x), so scores are exact whole numbers;
    equal scores rank by smaller vec_id. Vectors that are null or hold a null, NaN or
    infinite component take no part, and vectors of another length are not
    compared. Rows that share an id count as one vector, the smallest by its components.
    Returns query_id, rank, vec_id and score.
    """
    usable = vectors.select("vec_id", whole_numbers(F.col("embedding"), scale).alias("vector"), queries.alias("asks"))
    usable = usable.where("vector is not null and vec_id is not null")
    usable = usable.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.bool_or("asks").alias("asks"))
    rows, asked = usable.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-rows // SHARD_ROWS) or 1, -(-asked // QUERY_ROWS) or 1

    def part(seed: int, parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    held = usable.select("vec_id", "vector", part(1, shards).alias("shard"), every(blocks).alias("block"))
    sought = usable.where("asks").select("vec_id", "vector", part(2, blocks).alias("block"), every(shards).alias("shard"))
    found = (
        held.groupBy("shard", "block")
        .cogroup(sought.groupBy("shard", "block"))
        .applyInPandas(search_shard(k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best matches of every hundredth embedding among all others."""
    return nearest_by_product(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
