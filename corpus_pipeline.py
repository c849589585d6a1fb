"""Turns raw documents into token ids for training, one written table per stage.

Each stage takes the documents that the one before kept. Run it with
`run(spark, folder)`, where the folder holds `documents`, `labels` and `benchmark`.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.llm import byte_bpe, cotraining, decontaminate, pseudonyms, simhash
from stayledger.session import stage, work_folder


#: Columns that the stages read. Others are carried along, whatever their names.
READ = ("doc_id", "text", "lang", "source", "n_chars")


def apply(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that `change` returns, with the columns of `docs` alone.

    Columns that no stage reads are packed away meanwhile, so that a column of the
    caller's is never taken for one that a stage adds.
    """
    others = [name for name in docs.columns if name not in READ]
    if not others:
        return change(docs).select(docs.columns)
    read = [name for name in docs.columns if name in READ]
    packed = change(docs.select(*read, F.struct(*[F.col(f"`{name}`") for name in others]).alias("__others")))
    return packed.select(*[F.col(f"__others.`{name}`") if name in others else name for name in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = cotraining.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return apply(docs, lambda read: cotraining.score_quality(read, model).where("accepted"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates: the one with the smallest id, or one without an id if none has any.

    Rows are told apart by a number of their own, as ids can be missing or repeated.
    The number is written, since it would change if it were computed again.
    """
    numbered = docs.withColumn("__row", F.monotonically_increasing_id())
    numbered = stage(numbered, f"{work_folder(spark, 'numbered')}/documents")
    groups = simhash.group_near_duplicates(numbered, key="__row", shingle_words=4, distance=4)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash"), "__row")
    ranked = groups.join(numbered.select("__row", rank.alias("rank")), "__row")
    first = ranked.groupBy("component_id").agg(F.min("rank").alias("rank")).select("rank.__row")
    return numbered.join(first, "__row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not give away benchmark items."""
    phrases = decontaminate.benchmark_phrases(spark.read.parquet(f"{folder}/benchmark.parquet"))
    contaminated = decontaminate.is_contaminated()
    return apply(docs, lambda read: decontaminate.find_benchmark_passages(read, phrases).where(~contaminated))


def replace_personal_values(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with keyed pseudonyms in place of personal numbers, addresses and dates.

    Without `PSEUDONYM_KEY` the key is drawn for this run and then forgotten, so its pseudonyms cannot be turned back.
    """
    key = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)
    return apply(docs, lambda read: pseudonyms.pseudonymise(read, key))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with packed token ids and the characters at which tokens start."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks(byte_bpe.default_vocabulary()))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_values),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the last one's table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = work_folder(spark, "corpus")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), f"{work}/{name}")
    return docs
