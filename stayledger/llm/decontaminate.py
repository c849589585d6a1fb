"""Finds benchmark passages in documents with an FM-index per shard of texts.

Every run of 13 words of a benchmark item is searched backwards through the
wavelet-tree ranks of the shard's Burrows-Wheeler transform. Sampled suffix
positions locate the matches, whose words merge into spans to remove.
"""

from __future__ import annotations

import re
from array import array
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from stayledger.llm.text_batches import with_text_columns

#: Words of a searched phrase; a shorter item is one phrase.
WINDOW_WORDS = 13

#: Benchmark text that every task may be sent, as four bytes a word. Split a larger benchmark and search it in turns.
MAX_BENCHMARK_BYTES = 256_000_000

#: Benchmark windows searched at once.
WINDOWS_AT_ONCE = 100_000

#: Each how many text positions the index remembers a suffix's place.
SAMPLED = 16

#: Lower-cases A-Z and turns every other ASCII character but digits into a blank.
WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte > 127 else 32
    for byte in range(256)
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


@dataclass
class Phrases:
    """Benchmark items as word numbers in a row, and where each of their windows starts."""

    vocabulary: dict[bytes, int]
    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    items: list[str | None]

    def windows(self, part: slice) -> np.ndarray:
        """Words of some windows; what follows a shorter one is not part of it."""
        return self.words[self.starts[part, None] + np.arange(WINDOW_WORDS)]


def benchmark_phrases(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> Phrases:
    """Windows of all items. Texts pass through the driver one partition at a time and stay there as numbers."""
    size = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"The benchmark has {size} bytes of text; search it in parts of {MAX_BENCHMARK_BYTES} at most.")
    vocabulary: dict[bytes, int] = {}
    words, lengths, items = array("i"), array("q"), []
    for name, value in benchmark.select(F.col(item).cast("string"), text).distinct().toLocalIterator():
        found = words_of(value)
        if found:
            words.extend([vocabulary.setdefault(word, len(vocabulary) + 1) for word in found])
            lengths.append(len(found))
            items.append(name)
    sizes = np.array(lengths, np.int64)
    counts = np.maximum(sizes - WINDOW_WORDS + 1, 1)
    first = np.cumsum(sizes) - sizes
    return Phrases(
        vocabulary,
        np.concatenate([np.array(words, np.int32), np.zeros(WINDOW_WORDS, np.int32)]),
        (np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())).astype(np.int32),
        np.repeat(np.minimum(sizes, WINDOW_WORDS), counts).astype(np.int8),
        np.repeat(np.arange(len(sizes), dtype=np.int32), counts),
        items,
    )


class FmIndex:
    """Full-text index of runs of numbers, a zero after each, searched for many phrases at once."""

    def __init__(self, sequence: np.ndarray):
        suffixes = suffix_array(sequence)
        last = sequence[suffixes - 1]
        # The first number after a zero is sampled as well, so that no walk back leaves its run.
        self.sampled = np.where((suffixes % SAMPLED == 0) | (last == 0), suffixes, -1)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(sequence))])
        # Wavelet matrix: per bit of the numbers, how many ones precede each place.
        self.ones, self.zeros = [], []
        for bit in reversed(range(max(1, int(sequence.max()).bit_length()))):
            ones = (last >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(ones)]))
            self.zeros.append(len(ones) - int(self.ones[-1][-1]))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        self.origin = self.descend(np.arange(len(self.first) - 1), np.zeros(len(self.first) - 1, np.int64))

    def descend(self, number: np.ndarray, place: np.ndarray) -> np.ndarray:
        for depth, (ones, zeros) in enumerate(zip(self.ones, self.zeros, strict=True)):
            bit = (number >> (len(self.ones) - 1 - depth)) & 1
            place = np.where(bit == 1, zeros + ones[place], place - ones[place])
        return place

    def before(self, number: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Row that `number` put before the suffixes up to `place` leads to."""
        return self.first[number] + self.descend(number, place) - self.origin[number]

    def search(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end row of the suffixes that begin with each phrase."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.sampled))
        for column in reversed(range(phrases.shape[1])):
            at = np.flatnonzero((column < sizes) & (low < high))
            number = phrases[at, column]
            known = number < len(self.first) - 1
            high[at[~known]] = low[at[~known]]
            at, number = at[known], number[known]
            low[at], high[at] = self.before(number, low[at]), self.before(number, high[at])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the rows' suffixes, by walking back to a sampled one."""
        found, steps, open_ = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        while len(open_):
            known = self.sampled[rows] >= 0
            found[open_[known]] = self.sampled[rows[known]] + steps
            open_, rows = open_[~known], rows[~known]
            place, number = rows, np.zeros(len(rows), np.int64)
            for ones, zeros in zip(self.ones, self.zeros, strict=True):
                bit = ones[place + 1] - ones[place]
                place = np.where(bit == 1, zeros + ones[place], place - ones[place])
                number = 2 * number + bit
            rows = self.first[number] + place - self.origin[number]
            steps += 1
        return found


def suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Order of the suffixes, by sorting prefixes of doubling length; the end comes first."""
    rank, width = np.unique(sequence, return_inverse=True)[1].astype(np.int64) + 1, 1
    while True:
        after = np.concatenate([rank[width:], np.zeros(min(width, len(rank)), np.int64)])
        keys = rank * (len(rank) + 2) + after
        order = np.argsort(keys, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.concatenate([[1], 1 + np.cumsum(np.diff(keys[order]) != 0)])
        if rank[order[-1]] == len(rank):
            return order
        width *= 2


def find_phrases(phrases: Phrases, texts: list[str | None]) -> tuple[list, list, list, list]:
    """Words, hit words, items found and spans to remove of each text of a shard."""
    known = phrases.vocabulary.get
    numbers = [np.array([known(word, 0) for word in words_of(text)], np.int64) for text in texts]
    sizes = [len(x) for x in numbers]
    nothing = sizes, [0] * len(texts), [[] for _ in texts], [[] for _ in texts]
    if not len(phrases.starts):
        return nothing
    # Only runs of benchmark words can hold a phrase; a zero parts them from each other and from the next text.
    joined = np.concatenate([part for x in numbers for part in (x, [0])])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], joined > 0, [0]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= phrases.sizes.min()
    starts, ends = starts[long], ends[long]
    if not len(starts):
        return nothing
    lengths = ends - starts + 1
    source = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    index = FmIndex(joined[source])

    matches = []
    for start in range(0, len(phrases.starts), WINDOWS_AT_ONCE):
        part = slice(start, start + WINDOWS_AT_ONCE)
        low, high = index.search(phrases.windows(part), phrases.sizes[part])
        found = np.flatnonzero(low < high)
        matches.append(np.stack([low[found], high[found], phrases.sizes[part][found], phrases.owners[part][found]]))
    *found, owners = np.concatenate(matches, axis=1)
    # Equal windows of several items have the same rows, which are located once.
    (low, high, lengths), same = np.unique(np.stack(found), axis=1, return_inverse=True)
    named: list[set[str]] = [set() for _ in low]
    for window, item in zip(same.ravel().tolist(), owners.tolist(), strict=True):
        if phrases.items[item] is not None:
            named[window].add(phrases.items[item])

    counts = high - low
    rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    window = np.repeat(np.arange(len(counts)), counts)
    place = source[index.locate(rows)]
    cover = np.zeros(len(joined) + 1, np.int64)
    np.add.at(cover, place, 1)
    np.add.at(cover, place + lengths[window], -1)
    hit = np.cumsum(cover)[:-1] > 0

    bounds = np.concatenate([[0], np.cumsum(np.array(sizes) + 1)])
    owner = np.searchsorted(bounds, place, side="right") - 1
    n_hit, items, spans = nothing[1:]
    listed: dict[int, set[str]] = {}
    for text, found in np.unique(np.stack([owner, window]), axis=1).T.tolist():
        listed.setdefault(text, set()).update(named[found])
    for text, names in listed.items():
        items[text] = sorted(names)
    for text in np.unique(owner).tolist():
        marks = hit[bounds[text] : bounds[text + 1] - 1]
        n_hit[text] = int(marks.sum())
        spans[text] = hit_spans(texts[text], marks)
    return sizes, n_hit, items, spans


def hit_spans(text: str, marks: np.ndarray) -> list[tuple[int, int]]:
    """Characters from the first to the last word of each run of marked words."""
    places = [found.span() for found in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks, [0]]).astype(np.int8))).tolist()
    return [(places[first][0], places[end - 1][1]) for first, end in zip(edges[::2], edges[1::2], strict=True)]


def find_benchmark_passages(docs: DataFrame, phrases: Phrases, text: str = "text") -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_items` and `hit_spans` to `docs`.

    A word is hit if it lies in any occurrence of a benchmark phrase. Spans are
    character ranges (end exclusive). A null text has no words. An item without an
    id marks words but is not listed; items that share an id count as one. Columns
    of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(phrases)
    added = StructType(
        [
            StructField("n_words", LongType()),
            StructField("n_hit", LongType()),
            StructField("hit_items", ArrayType(StringType())),
            StructField("hit_spans", SPANS),
        ]
    )
    return with_text_columns(
        docs, text, added, lambda: lambda batch: list(find_phrases(shared.value, batch.column(text).to_pylist()))
    )


def is_contaminated():
    """A document is contaminated if at least a twentieth of its words are hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def run_contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items in every document, and whether it is contaminated."""
    phrases = benchmark_phrases(spark.read.parquet(f"{folder}/benchmark.parquet"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_benchmark_passages(docs, phrases).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
