"""Finds words that repeat in a loop within a text, and keeps one period of each loop.

A run is a longest stretch of words with a period of at most a third of its length.
Only words in a 16-word sequence that stands twice in their text can lie in one, so
suffix arrays are built over those. Two neighbouring copies of a run's last words
branch at an interval of equal prefixes: the interval's depth is then their distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from stayledger.llm.text_batches import with_text_columns
from stayledger.llm.words import split_words, window_hashes

#: The shortest run in words, and its least number of periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3

#: A run without its last period is at least this long, and stands twice.
TWICE = LEAST_WORDS - LEAST_WORDS // LEAST_PERIODS

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def repeated_stretches(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest stretches whose every word lies in TWICE words that the same text repeats."""
    text_of = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    windows = window_hashes(words.astype(np.int64) + (text_of << 32), TWICE)
    ordered = np.sort(windows)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, windows), len(twice) - 1)] == windows)
    found = found[text_of[found] == text_of[found + TWICE - 1]]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, found, 1)
    np.add.at(change, found + TWICE, -1)
    covered = np.cumsum(change[:-1]) > 0
    cut = np.append(True, (covered[1:] != covered[:-1]) | (text_of[1:] != text_of[:-1]))
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(words))
    return starts[covered[starts]], ends[covered[starts]]


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of `symbols` in order, and the rank of each, by sorting ever longer prefixes."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    size, width = len(symbols), 1
    while True:
        following = np.zeros(size, np.int64)
        following[: max(size - width, 0)] = rank[width:] + 1
        keys = rank * (size + 1) + following
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        rank[order] = np.append(0, np.cumsum(keys[1:] != keys[:-1]))
        width *= 2
        if rank[order[-1]] == size - 1:
            return order, rank


def common_prefixes(symbols: memoryview, order: memoryview, rank: memoryview) -> np.ndarray:
    """How many symbols each suffix shares with the one before it in order. The last symbol must be unique."""
    shared = np.zeros(len(symbols), np.int32)
    into, common = memoryview(shared), 0
    for start in range(len(symbols)):
        place = rank[start]
        if place:
            other = order[place - 1]
            while symbols[start + common] == symbols[other + common]:
                common += 1
            into[place] = common
            common -= common > 0
        else:
            common = 0
    return shared


def branching_squares(symbols: np.ndarray) -> list[tuple[int, int]]:
    """(end, period) of every two equal neighbouring stretches that differ in the symbol after each.

    `symbols` must end in a unique one. An interval of suffixes with a common prefix
    of some depth is left once its parts are known. Suffixes of all parts but the
    largest are tested: is the suffix that starts the depth earlier or later in the
    interval, too?
    """
    order, rank = suffix_order(symbols)
    symbols, order, rank = (memoryview(np.ascontiguousarray(values, np.int32)) for values in (symbols, order, rank))
    shared = memoryview(np.append(common_prefixes(symbols, order, rank), np.int32(0)))
    found: list[tuple[int, int]] = []
    open_intervals: list[tuple[int, list[int]]] = []
    for place in range(1, len(order) + 1):
        depth, left = shared[place], place - 1
        while open_intervals and open_intervals[-1][0] > depth:
            period, parts = open_intervals.pop()
            left, right = parts[0], place
            parts.append(right)
            sizes = [end - start for start, end in zip(parts, parts[1:])]
            largest = sizes.index(max(sizes))
            for part, (start, end) in enumerate(zip(parts, parts[1:])):
                if part == largest:
                    continue
                for suffix in order[start:end]:
                    later, earlier = suffix + period, suffix - period
                    if left <= rank[later] < right and symbols[later] != symbols[later + period]:
                        found.append((later + period, period))
                    if earlier >= 0 and left <= rank[earlier] < right and symbols[suffix] != symbols[later]:
                        found.append((later, period))
        if depth and open_intervals and open_intervals[-1][0] == depth:
            open_intervals[-1][1].append(place)
        elif depth:
            open_intervals.append((depth, [left, place]))
    return found


def run_start(symbols: np.ndarray, start: int, period: int) -> int:
    """How far a stretch that starts at `start` goes on to the left with the same period."""
    width = 64
    while start > 0:
        low = max(start - width, 0)
        differ = np.flatnonzero(symbols[low:start] != symbols[low + period : start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, width = low, 2 * width
    return start


def find_runs(symbols: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in `symbols`, which must end in a unique one."""
    runs = []
    last_end = earliest = -1
    for end, period in sorted(set(branching_squares(symbols))):
        if end != last_end:
            last_end, earliest = end, end
        # A square inside a run with a smaller period and the same end only repeats that run.
        if end - 2 * period < earliest:
            earliest = run_start(symbols, end - 2 * period, period)
            if end - earliest >= max(LEAST_WORDS, LEAST_PERIODS * period):
                runs.append((earliest, end - earliest, period))
    return runs


def runs_of_texts(words: np.ndarray, firsts: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """The runs of every text, by start and period. `words` numbers the words of all texts, equal words alike."""
    result: list[list[tuple[int, int, int]]] = [[] for _ in firsts[1:]]
    starts, ends = repeated_stretches(words, firsts)
    if not len(starts):
        return result
    text_of = np.searchsorted(firsts, starts, side="right") - 1
    # Words of different texts differ, and a number of its own ends each stretch.
    joined = np.concatenate([
        np.append(words[start:end].astype(np.int64) + (int(text) << 32), -1 - place)
        for place, (start, end, text) in enumerate(zip(starts, ends, text_of, strict=True))
    ])
    symbols = np.unique(joined, return_inverse=True)[1]
    begins = np.concatenate([[0], np.cumsum(ends - starts + 1)[:-1]])
    for start, length, period in find_runs(symbols):
        stretch = int(np.searchsorted(begins, start, side="right")) - 1
        text = int(text_of[stretch])
        result[text].append((int(start - begins[stretch] + starts[stretch] - firsts[text]), length, period))
    for runs in result:
        runs.sort(key=lambda run: (run[0], run[2]))
    return result


def collapse_batch(texts: pa.Array) -> list:
    words, firsts = split_words(texts)
    numbers = words.dictionary_encode().indices.to_numpy()
    runs = runs_of_texts(numbers, firsts)
    change = np.zeros(len(numbers) + 1, np.int64)
    for first, own in zip(firsts.tolist(), runs, strict=False):
        for start, length, period in own:
            change[first + start + period] += 1
            change[first + start + length] -= 1
    kept = np.cumsum(change[:-1]) == 0
    offsets = np.append(0, np.cumsum(kept))[firsts].astype(np.int32)
    lines = pa.ListArray.from_arrays(pa.array(offsets), words.filter(pa.array(kept)))
    return [
        [[dict(zip(RUN.names, run, strict=True)) for run in own] for own in runs],
        pc.binary_join(lines, b" ").cast(pa.string()),
    ]


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `runs` (start, length and period in words) and `collapsed`, the text with one period of each run.

    A word goes if it lies after the first period of any run; the rest is joined by
    single spaces. A text that is null or blank has no runs and collapses to an
    empty one. Equal rows get equal results, and columns named like the added ones
    are replaced. A text is worked on in one task, whatever its length.
    """
    added = StructType([StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])
    return with_text_columns(docs, text, added, lambda: lambda batch: collapse_batch(batch.column(text)))


def describe_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of runs, the one with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the one with the smaller period.
    """
    found = collapse_runs(docs.select(key, text), text)
    by_periods = "sign(b.length * a.period - a.length * b.period) * 4 + sign(a.start - b.start) * 2 + sign(a.period - b.period)"
    ranked = F.expr(f"array_sort(runs, (a, b) -> cast({by_periods} as int))")
    lines = F.expr("array_join(transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n'), '')")
    best = F.col("best")
    return found.withColumn("best", F.get(ranked, F.lit(0))).select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        *(best[name].alias(name) for name in RUN.names),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
