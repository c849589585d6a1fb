"""Similar texts against brute force. All texts are made up for the tests."""

import random
import time

import numpy as np

from stayledger.llm import shingle_join
from stayledger.llm.count_tree import CountTree


def plain_sets(texts):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set())
    return sets


def plain_groups(ids, texts):
    sets, root = plain_sets(texts), list(range(len(ids)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(ids)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    least = {}
    for k, name in enumerate(ids):
        least[find(k)] = min(name, least.get(find(k), name))
    return {name: (len(sets[k]), least[find(k)]) for k, name in enumerate(ids)}


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(300)]
    passage = rng.choices(vocabulary, k=40)
    texts = [None, "", " \t", "one", "ONE", "one two", "one two", "a b c d e", "A b c\nd e", "x " * 40_000, "x " * 9]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([8, 30, 120, 400]))
        for _ in range(rng.choice([1, 2, 12, 30])):
            words = list(base)
            for _ in range(rng.randint(0, max(len(base) // 30, 1))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words + passage * rng.choice([0, 0, 0, 1])))
    ids = rng.sample(range(10_000), len(texts))
    table = spark.createDataFrame([(a, b, "old") for a, b in zip(ids, texts)], "doc_id long, text string, set_name string").repartition(3)
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in shingle_join.group_similar_texts(table).collect()}
    assert got == plain_groups(ids, texts)


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    rows = [(4, "same words here"), (4, "same words here"), (None, "same words here"), (None, None), (None, "alone")]
    table = spark.createDataFrame(rows, "doc_id int, text string")
    got = sorted(map(tuple, shingle_join.group_similar_texts(table).collect()), key=str)
    assert got == sorted([(4, 1, 4), (4, 1, 4), (None, 1, 4), (None, 0, None), (None, 1, None)], key=str)
    assert shingle_join.group_similar_texts(table.limit(0)).count() == 0


def test_tree_finds_every_pair_within_the_bound():
    rng = np.random.default_rng(6)
    group = np.sort(rng.integers(0, 6, 900) ** 3)
    colour = np.arange(900) // 2
    points = rng.poisson(rng.choice([1, 3, 4], 900)[:, None], (900, 8)).astype(np.uint32)
    sizes = points.sum(axis=1).astype(np.int64)
    got = {pair for a, b in CountTree(group, colour, points, sizes).close_pairs(80) for pair in zip(a.tolist(), b.tolist())}
    low = np.minimum(points[:, None], points[None]).sum(axis=2)
    near = (100 * low >= 80 * (sizes[:, None] + sizes[None] - low)) & (group[:, None] == group[None]) & (colour[:, None] != colour[None])
    assert got == set(zip(*(side.tolist() for side in np.nonzero(np.triu(near, 1)))))


def test_sorted_hashes_are_packed_and_unpacked():
    for hashes in [[], [0], [2**64 - 1], [0, 0, 5, 2**63, 2**64 - 1, 2**64 - 1]]:
        hashes = np.array(hashes, np.uint64)
        assert shingle_join.unpack_sorted(shingle_join.pack_sorted(hashes)).tolist() == hashes.tolist()


def test_many_small_batches_are_answered_without_sorting_all_repeats_for_each():
    many = np.arange(1, 1_000_001, dtype=np.uint64) << np.uint64(20)
    asked = [many, many, *(many[k::2000] + np.uint64(k % 2) for k in range(600))]
    rows = [(0, k, shingle_join.pack_sorted(some), bytes(2 * len(some)), None, None) for k, some in enumerate(asked)]
    start = time.process_time()
    answers = {row[1]: row[2] for batch in shingle_join.answer_repeats(iter([shingle_join.binary_rows(rows)])) for row in zip(*(column.to_pylist() for column in batch.columns))}
    assert time.process_time() - start < 10
    assert set(answers) == {0, 1, *range(2, 602, 2)}
    assert all((shingle_join.unpack_sorted(answers[k]) == asked[k]).all() for k in answers)
