"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.session import stage, work_folder


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, root), from links (a, b).

    Every round hangs a node's larger neighbours, then its smaller ones, on the
    smallest of them, until all links lead straight to a root. Each round is a
    written table, so a lost executor repeats one round at most. Nodes without a
    link to another node are not returned; a null end is no link.
    """
    folder = work_folder(links.sparkSession, "components")
    edges = stage(downward(links), f"{folder}/0")
    state, turn = None, 0
    while (now := signature(edges)) != state:
        state, turn = now, turn + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = downward(larger)
        smallest = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = stage(downward(smaller.unionByName(smallest.withColumnRenamed("root", "b"))), f"{folder}/{turn}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(20)))")).first())
