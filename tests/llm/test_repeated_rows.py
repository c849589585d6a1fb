"""Rows that were loaded twice, and columns named like those that the stages add. All texts are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from stayledger.llm import maxscore, substring_dedup


def test_a_document_loaded_twice_keeps_its_first_copy(spark):
    rng = random.Random(8)
    text, other = ("".join(rng.choices("abcdefgh ", k=400)) for _ in range(2))
    rows = [(5, text), (5, text), (5, other), (9, text[:200] + other[:99]), (None, text), (3, other[:150])]
    table = spark.createDataFrame(rows, "doc_id int, text string").repartition(3)
    got = sorted(((r.doc_id or 0, r.text, bytes(r.kept_bytes).decode()) for r in substring_dedup.remove_repeats(table).collect()))
    seen, wanted = set(), [(0, text, text)]
    for key, value in sorted(row for row in rows if row[0]):
        gone = np.zeros(len(value), bool)
        for start in range(len(value) - 99):
            gone[start : start + 100] |= value[start : start + 100] in seen
            seen.add(value[start : start + 100])
        wanted.append((key, value, "".join(letter for letter, out in zip(value, gone, strict=True) if not out)))
    assert got == sorted(wanted)


def test_a_repeated_vector_is_one_neighbour_and_one_query(spark):
    rng = np.random.default_rng(4)
    rows = [(k, [float(x) for x in rng.normal(size=4)]) for k in range(60)]
    plain = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asks = F.col("vec_id") % 20 == 0
    once = sorted(map(tuple, maxscore.nearest_by_product(plain, asks).collect()))
    assert len(once) == 30 and len({row[::2] for row in once}) == 30
    assert sorted(map(tuple, maxscore.nearest_by_product(plain.union(plain), asks).collect())) == once
    assert maxscore.nearest_by_product(plain.limit(0), asks).count() == 0


def test_stages_keep_the_callers_columns(spark, sf_small):
    names = ("n_words", "n_hit", "hit_items", "hit_spans", "accepted", "quality_score", "pii_counts", "a.b")
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    marked = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in names})
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.drop_contaminated, corpus_pipeline.replace_personal_values):
        kept = stage(spark, marked, sf_small)
        assert kept.columns == marked.columns
        rows = kept.collect()
        assert rows and all(row[name] == f"{name}{row.doc_id}" for row in rows for name in names)


def test_without_a_key_every_run_draws_its_own(spark, monkeypatch):
    monkeypatch.delenv("PSEUDONYM_KEY", raising=False)
    docs = spark.createDataFrame([(1, "Call +351 912 345 678 or write to ana.teste@example.org")], "doc_id int, text string")
    runs = {corpus_pipeline.replace_personal_values(spark, docs, "").first().text for _ in range(3)}
    assert len(runs) == 3 and docs.first().text not in runs
