"""Operators that compare rows of a whole table, against brute force on small made-up rows."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from stayledger.llm import maxscore, simhash, substring_dedup
from stayledger.llm.components import connected_components
from stayledger.llm.suffix_groups import suffix_array


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"abcd", bytes(range(256))])
def test_suffix_order(alphabet):
    rng = random.Random(alphabet[0])
    for size in [0, 1, 2, *range(3, 60)]:
        text = bytes(rng.choices(alphabet, k=size))
        assert suffix_array(text) == sorted(range(size), key=lambda start: text[start:])


def plain_repeats(docs, length):
    seen, result = set(), {}
    for key, text in sorted(docs):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if (string := data[start : start + length]) in seen:
                gone[start : start + length] = True
            seen.add(string)
        result[key] = bytes(byte for byte, out in zip(data, gone, strict=True) if not out)
    return result


def test_repeated_passages(spark):
    rng = random.Random(5)
    passages = ["".join(rng.choices("abcdé \n", k=rng.choice([60, 99, 100, 101, 230]))) for _ in range(12)]
    docs = [(k, "".join(rng.choice(passages)[rng.choice([0, 0, 7]) :] for _ in range(rng.randint(0, 5)))) for k in range(80)]
    docs += [(80, None), (81, ""), (82, "ab " * 400), (83, "ab " * 400), (84, "y" * 100), (85, "y" * 101)]
    rows = substring_dedup.remove_repeats(spark.createDataFrame(docs, "doc_id int, text string")).collect()
    assert {row.doc_id: bytes(row.kept_bytes) for row in rows} == plain_repeats(docs, 100)
    assert substring_dedup.remove_repeats(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_pieces_hold_every_string_once_across_segments(monkeypatch):
    monkeypatch.setattr(substring_dedup, "SEGMENT", 150)
    rng = random.Random(3)
    texts = [bytes(rng.choices(b"abcd", k=size)) for size in (1000, 99, 100, 449, 0, 700)] + [b"a" * 500]
    bounds = np.concatenate([[0], np.cumsum([len(text) for text in texts])])
    found = []
    for _, _, text, start, anchor, size in substring_dedup.text_pieces(np.frombuffer(b"".join(texts), np.uint8), bounds, 100):
        assert (size <= anchor).all() and (anchor <= 100 - substring_dedup.GRAM).all()
        found += [(t, s + k) for t, s, n in zip(text, start, size, strict=True) for k in range(n + 1)]
    assert sorted(found) == [(t, s) for t, text in enumerate(texts) for s in range(len(text) - 99)]


def test_one_text_longer_than_a_segment(spark):
    docs = spark.createDataFrame([(1, "a" * 5_000_000)], "doc_id int, text string")
    assert [bytes(row.kept_bytes) for row in substring_dedup.remove_repeats(docs).collect()] == [b"a"]


def test_near_duplicate_groups(spark):
    rng = random.Random(7)
    base = [[f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 40, 200]))] for _ in range(15)]
    docs = [(900, None), (901, ""), (902, "One two"), (903, "one  TWO")]
    for key in range(120):
        words = list(rng.choice(base))
        words[rng.randrange(len(words))] = rng.choice(["x", "y", words[0]])
        docs.append((key, " ".join(words)))
    groups = simhash.group_near_duplicates(spark.createDataFrame(docs, "doc_id int, text string")).collect()
    prints = {}
    for key, text in docs:
        words = (text or "").lower().split()
        shingles = [" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        prints[key] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    roots = {key: key for key in prints}
    for _ in prints:
        for a in prints:
            roots[a] = min(roots[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {row.doc_id: row.fingerprint % 2**64 for row in groups} == prints
    assert {row.doc_id: row.component_id for row in groups} == roots


def test_large_cells_link_with_few_links():
    rng = np.random.default_rng(0)
    prints = np.unique(np.uint64(7) ^ (np.uint64(1) << rng.integers(0, 64, 50).astype(np.uint64)))
    links = simhash.link_cell(prints, 4)
    assert sum(len(a) for a, _ in links) == len(prints) - 1


def test_components_of_chains(spark):
    links = [(k, k + 1) for k in range(20)] + [(40, 39), (40, 41), (50, 50), (None, 3)]
    found = {row.node: row.root for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(1, 21)}, 40: 39, 41: 39}


def test_best_products_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(k, [float(x) for x in np.round(rng.normal(size=6), 1)]) for k in range(400)]
    rows += [(400, None), (401, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (500, rows[3][1]), (600, [])]
    found = maxscore.nearest_by_product(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0)
    usable = {k: np.floor(1024 * np.array(v)) for k, v in rows if v and all(x is not None and np.isfinite(x) for x in v)}
    wanted = []
    for query in (k for k in usable if k % 100 == 0):
        best = sorted((-int(usable[query] @ v), k) for k, v in usable.items() if k != query)[:10]
        wanted += [(query, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_pipeline_keeps_columns_until_the_last_stage(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    names, result = docs.columns, corpus_pipeline.run(spark, sf_small)
    assert result.columns == [*names, "token_ids", "token_starts"] and 0 < result.count() < docs.count()
    for _, function in corpus_pipeline.STAGES:
        assert function(spark, docs.limit(0), sf_small).count() == 0


def test_one_row_of_each_group_stays_with_missing_and_repeated_ids(spark):
    rng = random.Random(11)
    a, b, c, d = (" ".join(f"w{rng.randrange(10_000)}" for _ in range(80)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (None, c), (7, c), (5, d), (5, b + c + d)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (None, b), (7, c), (5, d), (5, b + c + d)], key=str)
