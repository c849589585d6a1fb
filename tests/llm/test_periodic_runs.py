"""Runs of repeating words against their definition. All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from stayledger.llm import periodic_runs
from stayledger.llm.words import split_words


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start >= max(24, 3 * period):
                    found.setdefault((start, at), period)
                start = at - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def looping_words(rng, letters, size):
    words = rng.choices(letters, k=size)
    for _ in range(rng.randint(0, 3)):
        start, period = rng.randrange(size), rng.randint(1, 12)
        for at in range(start + period, min(size, start + period * rng.randint(2, 9))):
            words[at] = words[at - period]
    return words


@pytest.mark.parametrize("letters", ["a", "ab", "abc", "abcdefghijklmnopqrstuvwxyz"])
def test_runs_are_all_and_only_those_of_the_definition(letters):
    rng = random.Random(letters)
    texts = [looping_words(rng, letters, rng.randint(1, 150)) for _ in range(150)]
    words, firsts = split_words(pa.array([" ".join(text) for text in texts]))
    got = periodic_runs.runs_of_texts(words.dictionary_encode().indices.to_numpy(), firsts)
    assert got == [sorted(plain_runs(text), key=lambda run: (run[0], run[2])) for text in texts]


def test_words_are_cut_at_ascii_white_space_only():
    texts = [None, "", " ", "a", "b c", "\td\x0b\x0ce\r\n", "é f\x1cg", "AbÉ z"]
    for array in (pa.array(texts), pa.array(["skipped text", *texts, "after"])[1:-1]):
        words, firsts = split_words(array)
        own = [words[a:b].to_pylist() for a, b in zip(firsts, firsts[1:], strict=False)]
        assert own == [(text or "").encode().split() for text in texts]
    assert split_words(pa.array(texts), lower=True)[0].to_pylist()[-2:] == ["abÉ".encode(), b"z"]
    assert split_words(pa.array([], pa.string()))[0].to_pylist() == []


def test_one_period_of_each_run_stays(spark):
    loop = "x y z " * 10
    texts = [None, " \n", f"before  {loop}after", "w " * 30_000, "a b\tc", "a b\tc", "q" * 50_000]
    rows = [(k, text, "old") for k, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    got = [row.collapsed for row in periodic_runs.collapse_runs(table).orderBy("doc_id").collect()]
    assert got == ["", "", "before x y z after", "w", "a b c", "a b c", "q" * 50_000]
    rows = {row.doc_id: row for row in periodic_runs.describe_runs(table).collect()}
    assert tuple(rows[2])[1:6] == (1, 1, 30, 3, 10_000)
    assert rows[2].runs_sha256 == hashlib.sha256(b"1,30,3\n").hexdigest()
    assert tuple(rows[0])[1:6] == (0, None, None, None, None) and rows[0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.describe_runs(table.limit(0)).count() == 0


def test_the_run_with_most_periods_is_named(spark):
    words = ["a", "b"] * 12 + ["-"] + ["c"] * 24 + ["-"] + ["d"] * 24
    table = spark.createDataFrame([(1, " ".join(words))], "doc_id int, text string")
    row = periodic_runs.describe_runs(table).first()
    assert tuple(row)[1:6] == (3, 25, 24, 1, 24_000)
    assert np.isclose(row.exponent_milli / 1000, row.length / row.period)
