"""Groups documents that share most of their word sequences, by exact Jaccard similarity.

Sequences that stand in one text only cannot link it, so they are told apart first; a
text with too many of them has no link. The others meet at sequences that any similar
pair must share. First all texts at a sequence are compared with one of them. Where
they still belong to different groups, they are points in an R-tree: sequences are
hashed into cells, a text's counts per cell are its point, and the smaller counts of
two points bound what the texts share. Pairs within the bound are compared exactly.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from stayledger.llm.components import connected_components
from stayledger.llm.count_tree import CountTree, similar
from stayledger.llm.text_batches import text_slices, with_text_columns
from stayledger.llm.words import split_words, window_hashes
from stayledger.session import stage, work_folder

#: Cells that sequences are counted in.
CELLS = 256

#: Hash ranges that are searched for repeated sequences apart, for each partition of the texts.
RANGES = 4

#: Stands for the owner of a sequence that several texts of a batch have.
MANY = np.uint16(0xFFFF)

#: Texts whose sequences are sent together, so that two bytes tell them apart.
TEXTS_AT_ONCE = 50_000

ASKED = "part long, batch long, hashes binary, owners binary, sets binary, sizes binary"


def shingle_sets(texts: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all distinct sequences of each text in order, the text of each hash, and how many each text has."""
    import xxhash

    words, firsts = split_words(texts, lower=True)
    encoded = words.dictionary_encode()
    known = np.fromiter(map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64, len(encoded.dictionary))
    values = known[encoded.indices.to_numpy()]
    counts = np.diff(firsts)
    text_of = np.repeat(np.arange(len(counts)), counts)
    hashes = window_hashes(values, words_each)
    whole = text_of[: len(hashes)] == text_of[len(text_of) - len(hashes) :]
    short = np.flatnonzero((counts > 0) & (counts < words_each))
    sequences = [window_hashes(values[firsts[k] : firsts[k + 1]], int(counts[k])) + np.uint64(counts[k]) for k in short]
    hashes = np.concatenate([hashes[whole], *sequences])
    owners = np.concatenate([text_of[: len(whole)][whole], short])
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1]))[: len(hashes)]
    hashes, owners = hashes[new], owners[new]
    return hashes, owners, np.bincount(owners, minlength=len(counts))


def set_names(hashes: np.ndarray, sizes: np.ndarray) -> list[bytes | None]:
    """A 16-byte name of each set, null for an empty one."""
    import xxhash

    ends = np.cumsum(sizes)
    return [
        xxhash.xxh3_128_digest(hashes[end - size : end].tobytes()) if size else None
        for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)
    ]


def with_sets(docs: DataFrame, text: str, words_each: int) -> DataFrame:
    """Add `n_shingles` and `set_name`, which texts with the same sequences share."""

    def compute(batch: pa.RecordBatch) -> list:
        hashes, _, sizes = shingle_sets(batch.column(text), words_each)
        return [pa.array(sizes.astype(np.int64)), pa.array(set_names(hashes, sizes), pa.binary())]

    added = StructType([StructField("n_shingles", LongType()), StructField("set_name", BinaryType())])
    return with_text_columns(docs, text, added, lambda: compute)


def pack_sorted(hashes: np.ndarray) -> bytes:
    """Sorted hashes as the gaps between them, all first bytes ahead of all second ones.

    Gaps are much smaller than hashes, so their upper bytes are zeros, which the shuffle compresses.
    """
    return np.diff(hashes, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    gaps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view("<u8").ravel()
    return np.cumsum(gaps, dtype=np.uint64)


def ask_for_repeats(text: str, words_each: int, parts: int):
    """Cuts the sequences of each batch of texts by hash range, to be compared with those of other batches.

    What stands in two texts of the batch is known to repeat. It goes ahead with the
    names and sizes of the batch's sets under a negative range of its own, and its
    hash is sent once without an owner.
    """
    import xxhash

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short = (batch.slice(start, TEXTS_AT_ONCE) for batch in batches for start in range(0, batch.num_rows, TEXTS_AT_ONCE))
        for batch in itertools.chain.from_iterable(text_slices(some, text) for some in short):
            hashes, owners, sizes = shingle_sets(batch.column(text), words_each)
            names = set_names(hashes, sizes)
            first_of = {name: place for place, name in reversed(list(enumerate(names)))}
            distinct = np.fromiter((name is not None and first_of[name] == place for place, name in enumerate(names)), bool, len(names))
            kept = distinct[owners]
            order = np.argsort(hashes[kept], kind="stable")
            hashes, owners = hashes[kept][order], owners[kept][order].astype(np.uint16)
            new = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
            repeats = np.diff(np.append(np.flatnonzero(new), len(hashes))) > 1
            repeated = np.repeat(repeats, np.diff(np.append(np.flatnonzero(new), len(hashes))))
            joined = b"".join(name or bytes(16) for name in names)
            number = xxhash.xxh3_64_intdigest(joined) >> 1
            rows = [(-1 - number, number, pack_sorted(hashes[repeated]), owners[repeated].tobytes(), joined, sizes.astype(np.int64).tobytes())]
            asked, owners = hashes[new], np.where(repeats, MANY, owners[new])
            ranges = np.searchsorted(asked, np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts))
            for part, (start, end) in enumerate(itertools.pairwise([0, *ranges.tolist(), len(asked)])):
                if end > start:
                    rows.append((part, number, pack_sorted(asked[start:end]), owners[start:end].tobytes(), None, None))
            yield binary_rows(rows)

    return run


def binary_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
    names = ["part", "batch", "hashes", "owners", "sets", "sizes"]
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def rows_by(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[list[tuple]]:
    rows = (row for batch in batches for row in zip(*(values.to_pylist() for values in batch.columns), strict=True))
    for _, group in itertools.groupby(rows, key=itemgetter(column)):
        yield list(group)


def among_sorted(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in `known`, which is in order and is not sorted or copied again."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def answer_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Returns to each batch those of its sequences that another batch has, too."""
    for rows in rows_by(batches, 0):
        if rows[0][0] < 0:
            yield binary_rows(rows)
            continue
        asked = [unpack_sorted(row[2]) for row in rows]
        together = np.sort(np.concatenate(asked))
        twice = np.unique(together[1:][together[1:] == together[:-1]])
        answers = []
        for row, hashes in zip(rows, asked, strict=True):
            owners = np.frombuffer(row[3], np.uint16)
            found = among_sorted(hashes, twice) & (owners != MANY)
            if found.any():
                answers.append((row[0], row[1], pack_sorted(hashes[found]), owners[found].tobytes(), None, None))
        if answers:
            yield binary_rows(answers)


def choose_candidates(percent: int):
    """Reads the answers of each batch and returns the sets that share enough sequences to have a link.

    `shared` holds a set's repeated sequences in order. Similar sets agree on one of
    the first few of them, the `keys`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rows_by(batches, 1):
            hashes = np.concatenate([unpack_sorted(row[2]) for row in rows])
            owners = np.concatenate([np.frombuffer(row[3], np.uint16) for row in rows])
            order = np.lexsort((hashes, owners))
            hashes, owners = hashes[order], owners[order]
            names, sizes = next((row[4], np.frombuffer(row[5], np.int64)) for row in rows if row[4] is not None)
            limits = np.searchsorted(owners, np.arange(len(sizes) + 1))
            needed = -(-percent * sizes // 100)
            found = []
            for place in np.flatnonzero((np.diff(limits) >= needed) & (sizes > 0)).tolist():
                own = np.unique(hashes[limits[place] : limits[place + 1]])
                if (spare := len(own) - int(needed[place])) >= 0:
                    cells = np.bincount((own >> np.uint64(32)) % np.uint64(CELLS), minlength=CELLS).astype(np.uint32)
                    name = names[16 * place : 16 * place + 16]
                    found.append((name, int(sizes[place]), own[: spare + 1].view(np.int64), own.tobytes(), cells.tobytes()))
            if found:
                types = [pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*found, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["name", "size", "keys", "shared", "point"])

    return run


def find_candidates(docs: DataFrame, text: str, words_each: int, percent: int) -> DataFrame:
    parts = RANGES * docs.rdd.getNumPartitions()
    asked = docs.select(text).mapInArrow(ask_for_repeats(text, words_each, parts), ASKED)
    answered = asked.repartition("part").sortWithinPartitions("part").mapInArrow(answer_repeats, ASKED)
    columns = "name binary, size long, keys array<long>, shared binary, point binary"
    return answered.repartition("batch").sortWithinPartitions("batch").mapInArrow(choose_candidates(percent), columns).dropDuplicates(["name"])


def with_both(pairs: DataFrame, candidates: DataFrame, column: str) -> DataFrame:
    """The pairs (a, b) with the sizes of both sets and another of their columns."""
    for side in "ab":
        own = candidates.select(F.col("name").alias(side), F.col("size").alias(f"size_{side}"), F.col(column).alias(f"{column}_{side}"))
        pairs = pairs.join(own, side)
    return pairs.select("a", "b", "size_a", "size_b", f"{column}_a", f"{column}_b")


def as_points(points: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(points), np.uint32).reshape(-1, CELLS)


def possible_links(pairs: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of sets whose points allow them to be similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, size_a, size_b, *points = batch.columns
            bound = np.minimum(*(as_points(side.to_pylist()) for side in points)).sum(axis=1, dtype=np.int64)
            near = pa.array(similar(bound, size_a.to_numpy() + size_b.to_numpy(), percent))
            yield pa.RecordBatch.from_arrays([a.filter(near), b.filter(near)], names=["a", "b"])

    return with_both(pairs, candidates, "point").mapInArrow(run, "a binary, b binary")


def exact_links(pairs: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of sets that are similar."""

    def overlap(x: pa.Scalar, y: pa.Scalar) -> int:
        both = (np.frombuffer(side.as_buffer(), np.uint64) for side in (x, y))
        return len(np.intersect1d(*both, assume_unique=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, size_a, size_b, *shared = batch.columns
            overlaps = np.fromiter(map(overlap, *shared), np.int64, len(a))
            linked = pa.array(similar(overlaps, size_a.to_numpy() + size_b.to_numpy(), percent))
            yield pa.RecordBatch.from_arrays([a.filter(linked), b.filter(linked)], names=["a", "b"])

    return with_both(pairs, candidates, "shared").mapInArrow(run, "a binary, b binary")


def pairs_in_trees(percent: int, one_each: bool):
    """Reads (key, root, name, size, point) rows sorted by key and root and returns pairs of different roots within the bound.

    With `one_each`, about one pair is returned for any two roots that have some.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rows_in_groups(batches):
            keys, roots, names, sizes, points = zip(*rows, strict=True)
            colours = np.cumsum([0, *(x != y for x, y in itertools.pairwise(zip(keys, roots, strict=True)))])
            names = pa.array(names, pa.binary())
            tree = CountTree(np.array(keys), colours, as_points(points), np.array(sizes))
            for a, b in tree.close_pairs(percent):
                if one_each:
                    first = np.unique(colours[a] * len(colours) + colours[b], return_index=True)[1]
                    a, b = a[first], b[first]
                yield pa.RecordBatch.from_arrays([names.take(pa.array(a)), names.take(pa.array(b))], names=["a", "b"])

    return run


def rows_in_groups(batches: Iterator[pa.RecordBatch], least: int = 20_000) -> Iterator[list[tuple]]:
    """Rows in lists of at least `least` (but for the last), with all rows of a key in one list."""
    held: list[tuple] = []
    for rows in rows_by(batches, 0):
        held.extend(rows)
        if len(held) >= least:
            yield held
            held = []
    if held:
        yield held


def in_order(pairs: DataFrame) -> DataFrame:
    return pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def meeting_places(candidates: DataFrame) -> DataFrame:
    """The sets (`name`) at each `key` that several have; of keys with the same sets, one."""
    members = candidates.select(F.explode("keys").alias("key"), "name")
    same_sets = [F.count("*").alias("n"), F.bit_xor(F.xxhash64("name")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "name")).alias("y")]
    places = members.groupBy("key").agg(*same_sets).where("n > 1").groupBy("n", "x", "y").agg(F.min("key").alias("key"))
    return members.join(places, "key", "left_semi")


def link_candidates(candidates: DataFrame, percent: int, folder: str) -> DataFrame:
    """The component `root` of each linked set `node`.

    All sets at a key are compared with one of them. What is then still apart is joined
    by trees: first with one pair for any two components, then with all pairs left.
    """
    members = stage(meeting_places(candidates), f"{folder}/members")
    centres = members.groupBy("key").agg(F.min_by("name", F.xxhash64("name")).alias("b"))
    pairs = in_order(members.join(centres, "key").select(F.col("name").alias("a"), "b"))
    links = stage(exact_links(possible_links(pairs, candidates, percent), candidates, percent), f"{folder}/links")
    for one_each in (True, False):
        roots = connected_components(links)
        rooted = members.join(roots, members.name == roots.node, "left").select("key", F.coalesce("root", "name").alias("root"), "name")
        apart = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
        points = rooted.join(apart, "key", "left_semi").join(candidates.select("name", "size", "point"), "name")
        points = points.select("key", "root", "name", "size", "point").repartition("key").sortWithinPartitions("key", "root", "size")
        close = in_order(points.mapInArrow(pairs_in_trees(percent, one_each), "a binary, b binary"))
        more = stage(exact_links(close, candidates, percent), f"{folder}/{'some' if one_each else 'all'}")
        links = roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more)
    return connected_components(links)


def group_similar_texts(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words_each: int = 5, percent: int = 80
) -> DataFrame:
    """`key`, `n_shingles` and `component_id` of every document.

    Two documents are linked if their sets of `words_each`-word sequences have a
    Jaccard similarity of `percent` or more; a component has the smallest key that
    links lead to. ASCII case and white space do not matter. A text of fewer words is
    one sequence. A null or blank text has none and is linked with nothing. Repeated
    rows are linked, a null key is no smallest key, and other columns are ignored.
    """
    folder = work_folder(docs.sparkSession, "shingles")
    sets = stage(with_sets(docs.select(key, text), text, words_each).select(key, "n_shingles", "set_name"), f"{folder}/sets")
    candidates = stage(find_candidates(docs, text, words_each, percent), f"{folder}/candidates")
    roots = link_candidates(candidates, percent, folder)
    classes = sets.where("set_name is not null").groupBy("set_name").agg(F.min(key).alias("first"))
    linked = classes.join(roots, classes.set_name == roots.node, "left").withColumn("root", F.coalesce("root", "set_name"))
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    named = linked.join(smallest, "root").select("set_name", "component_id")
    return sets.join(named, "set_name", "left").select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of five-word sequences and group of similar texts of every document."""
    return group_similar_texts(spark.read.parquet(f"{folder}/documents.parquet"))
