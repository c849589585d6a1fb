"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint is mapped to the bit counts of its 32 two-bit segments. The Manhattan
distance of two such maps never exceeds the number of differing bits, so only
fingerprints that are close on this grid are compared bit by bit. Links between
different fingerprints then give connected groups.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stayledger.llm.components import connected_components
from stayledger.llm.text_batches import whole_groups, with_text_columns
from stayledger.session import stage, work_folder

HASH_SEED = 42

#: Groups up to this size are compared pair by pair; larger ones grow a tree of links instead.
SMALL_GROUP = 16

LOW_BITS = 0x5555555555555555


def fingerprints(texts: list[str | None], shingle_words: int) -> np.ndarray:
    """The majority of the hashes' bits over all word shingles of each text, repeats included."""
    import xxhash

    hashes, sizes = [], []
    for text in texts:
        words = (text or "").encode().lower().split()
        line = b" ".join(words)
        ends = np.cumsum([len(word) + 1 for word in words], dtype=np.int64) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])[: len(words)]
        count = max(len(words) - shingle_words + 1, min(len(words), 1))
        ends = ends[-count:] if count else ends
        shingles = [line[start:end] for start, end in zip(starts[:count].tolist(), ends.tolist(), strict=True)]
        hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), np.uint64, count))
        sizes.append(count)
    result = np.zeros(len(texts), np.uint64)
    for place, (own, count) in enumerate(zip(hashes, sizes, strict=True)):
        if count:
            ones = np.zeros(64, np.int64)
            for start in range(0, count, 1 << 16):
                bits = np.unpackbits(own[start : start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                ones += bits.sum(axis=0, dtype=np.int64)
            result[place] = np.packbits(2 * ones > count, bitorder="little").view("<u8")[0]
    return result


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 4) -> DataFrame:
    """Add the 64-bit `fingerprint` of each text to `docs`; a text without words has zero."""
    added = StructType([StructField("fingerprint", LongType())])
    return with_text_columns(
        docs, text, added, lambda: lambda batch: [fingerprints(batch.column(text).to_pylist(), shingle_words).view(np.int64)]
    )


def segment_counts(fingerprint: Column) -> Column:
    """The bit counts of all two-bit segments, each written as so many ones.

    Differing bits of two such numbers add up to the Manhattan distance of the counts.
    """
    some = fingerprint.bitwiseOR(F.shiftrightunsigned(fingerprint, 1)).bitwiseAND(F.lit(LOW_BITS))
    all_ = fingerprint.bitwiseAND(F.shiftleft(fingerprint, 1)).bitwiseAND(F.lit(-LOW_BITS - 1))
    return some.bitwiseOR(all_)


def grid_cells(counts: Column, distance: int) -> Column:
    """Cells that two fingerprints within `distance` share at least one of.

    The counts are cut into 2 * distance bands. Changes of `distance` touch half of
    them at most, so the counts agree on one of the choices of the other half.
    """
    bands = max(2 * distance, 1)
    cuts = [64 * band // bands // 2 * 2 for band in range(bands + 1)]
    masks = [
        sum(((1 << cuts[band + 1]) - (1 << cuts[band])) for band in chosen)
        for chosen in itertools.combinations(range(bands), bands - distance)
    ]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    return F.array(*[F.xxhash64(F.lit(place), counts.bitwiseAND(F.lit(mask))) for place, mask in enumerate(signed)])


def link_cell(prints: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all close fingerprints of one cell, fewer than it has members."""
    links, rest = [], prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= distance
            links.append((np.full(near.sum(), at), rest[near]))
            reached.extend(rest[near])
            rest = rest[~near]
    return links


def link_sorted_cells(distance: int):
    """Reads (cell, fingerprint) rows sorted by cell and returns links within cells."""

    def close_pairs(cells: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        edges = np.flatnonzero(np.concatenate([[True], np.diff(cells) != 0, [True]]))
        sizes = np.diff(edges)
        links = [pair for k in np.flatnonzero(sizes > SMALL_GROUP) for pair in link_cell(prints[edges[k] : edges[k + 1]], distance)]
        small = np.repeat(sizes <= SMALL_GROUP, sizes)
        cells, prints = cells[small], prints[small]
        for step in range(1, min(SMALL_GROUP, len(cells))):
            left, right = prints[:-step], prints[step:]
            near = (cells[:-step] == cells[step:]) & (np.bitwise_count(left ^ right) <= distance)
            links.append((left[near], right[near]))
        if links:
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*links, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, prints in whole_groups(batches):
            yield from close_pairs(cells, prints.view(np.uint64))

    return run


def group_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """`key`, `fingerprint` and `component_id` of every document.

    Documents whose fingerprints differ in at most `distance` bits are linked, and a
    component has the smallest key that links lead to. Texts are compared without
    regard to ASCII case and white space; null and blank texts have fingerprint
    zero and are linked like any other. Equal fingerprints are compared once, so
    copies cost nothing, however many there are.
    """
    folder = work_folder(docs.sparkSession, "simhash")
    prints = stage(with_fingerprints(docs.select(key, text), text, shingle_words).select(key, "fingerprint"), f"{folder}/prints")
    classes = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    cells = (
        classes.select("fingerprint", F.explode(grid_cells(segment_counts(F.col("fingerprint")), distance)).alias("cell"))
        .select("cell", "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    links = cells.mapInArrow(link_sorted_cells(distance), "a long, b long")
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    linked = classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    named = linked.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def run_near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    hexadecimal = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return group_near_duplicates(docs).withColumn("fingerprint", hexadecimal)
