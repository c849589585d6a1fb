"""Language identification that follows a text as it changes language.

Each word gets a score per language from its character trigrams. Its script rules
out languages that are not written in it. A Viterbi pass with a penalty for every
switch then labels spans; the language with most letters names the document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from stayledger.llm.characters import code_points, letters, trigram_buckets
from stayledger.llm.text_batches import with_text_columns

#: First code point of ranges that hold one script; everything below the second is Latin.
SCRIPT_STARTS = {
    "latin": 0x0000, "greek": 0x0370, "cyrillic": 0x0400, "armenian": 0x0530, "hebrew": 0x0590, "arabic": 0x0600,
    "indic": 0x0900, "thai": 0x0E00, "other": 0x0E80, "georgian": 0x10A0, "hangul": 0x1100, "ethiopic": 0x1200,
    "latin extended": 0x1E00, "greek extended": 0x1F00, "symbols": 0x2000, "kana": 0x3040, "han": 0x3400,
    "hangul syllables": 0xAC00, "rare": 0xD7B0,
}

BUCKET_BITS = 16

#: Labelled documents per language that a model is fitted on (as expected over the hash of their ids).
TRAINING_DOCUMENTS = 2_000

#: Log-likelihood that a change of language must win back, and what a word in a foreign script costs.
SWITCH_PENALTY, FOREIGN_SCRIPT = 12.0, 30.0

SPANS = ArrayType(
    StructType([StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("lang", StringType())])
)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # log-likelihood of each trigram bucket in each language
    scripts: np.ndarray  # what a word of each script costs each language


def script_of(points: np.ndarray) -> np.ndarray:
    return np.searchsorted(list(SCRIPT_STARTS.values()), points, side="right") - 1


def count_features(examples: DataFrame, text: str, lang: str) -> DataFrame:
    """Trigram and script counts per language (negative features are scripts)."""

    def count(batches):
        import pandas as pd

        for batch in batches:
            for name, group in batch.groupby(lang):
                points, _ = code_points(group[text].tolist())
                lower = letters()[points]
                at = lower > 0
                buckets = np.bincount(trigram_buckets(lower, BUCKET_BITS)[at], minlength=1)
                scripts = np.bincount(script_of(points[at]), minlength=1)
                for counts, sign in ((buckets, 1), (scripts, -1)):
                    used = np.flatnonzero(counts)
                    feature = used if sign > 0 else -1 - used
                    yield pd.DataFrame({"lang": name, "feature": feature, "n": counts[used]})

    counts = examples.select(F.col(text), F.col(lang)).mapInPandas(count, "lang string, feature int, n long")
    return counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """A model of every non-null language of `docs`, fitted on a sample of bounded size."""
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {row[0]: row[1] for row in labelled.groupBy(lang).count().collect()}
    languages = sorted(sizes)
    counts, scripts = np.full((len(languages), 1 << BUCKET_BITS), 0.1), np.zeros((len(languages), len(SCRIPT_STARTS)))
    if languages:
        shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, TRAINING_DOCUMENTS / n)])
        chosen = F.pmod(F.xxhash64(key), F.lit(1_000_003)) < F.element_at(shares, F.col(lang)) * 1_000_003
        for row in count_features(labelled.where(chosen), text, lang).toLocalIterator():
            table, column = (counts, row.feature) if row.feature >= 0 else (scripts, -1 - row.feature)
            table[languages.index(row.lang), column] += row.n
    weights = np.log(counts / counts.sum(axis=1, keepdims=True))
    weights = np.ascontiguousarray((weights - weights.mean(axis=0)).T, np.float32) if languages else weights.T
    # A language uses a script that makes up a hundredth of its letters; unknown scripts tell nothing.
    used = scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(languages, weights, np.where(used | ~used.any(axis=0), 0, -FOREIGN_SCRIPT).T)


def word_scores(model: LanguageModel, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and score per language of every run of letters."""
    lower = letters()[points]
    inside = np.concatenate([[0], lower > 0, [0]]).astype(np.int8)
    starts, ends = np.flatnonzero(np.diff(inside) == 1), np.flatnonzero(np.diff(inside) == -1)
    if not len(starts):
        return starts, ends, np.zeros((0, len(model.languages)))
    at = np.flatnonzero(lower)
    buckets = trigram_buckets(lower, BUCKET_BITS)[at]
    firsts = np.cumsum(ends - starts) - (ends - starts)
    scores = np.stack(
        [np.add.reduceat(column[buckets], firsts) for column in np.ascontiguousarray(model.weights.T)], axis=1
    )
    return starts, ends, scores + model.scripts[script_of(points[starts])]


def best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of every word. All texts advance together, a word at a time."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    firsts, sizes = bounds[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
    path, kept = np.zeros(len(scores), np.int32), np.zeros(scores.shape, bool)
    leader = np.zeros(len(scores), np.int32)
    total = np.zeros((len(sizes), scores.shape[1]))
    for step, n in enumerate(active):
        words, now = firsts[:n] + step, total[:n]
        best = now.argmax(axis=1)
        switched = now[np.arange(n), best][:, None] - penalty
        leader[words], kept[words] = best, now >= switched
        total[:n] = np.maximum(now, switched) + scores[words]
    state = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        words = firsts[:n] + step
        path[words] = state[:n]
        state[:n] = np.where(kept[words, state[:n]], state[:n], leader[words])
    return path


def identify(model: LanguageModel, texts: list[str | None]) -> tuple[list, list, list]:
    """Language, share of letters in it, and labelled spans of each text."""
    nothing = ["und"] * len(texts), [0.0] * len(texts), [[] for _ in texts]
    if not model.languages:
        return nothing
    points, text_bounds = code_points(texts)
    starts, ends, scores = word_scores(model, points)
    if not len(starts):
        return nothing
    bounds = np.searchsorted(starts, text_bounds)
    path = best_path(scores, bounds)
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    votes = np.zeros((len(texts), len(model.languages)))
    np.add.at(votes, (text_of, path), ends - starts)
    letters_read = votes.sum(axis=1)
    winner, share = votes.argmax(axis=1), votes.max(axis=1) / np.maximum(letters_read, 1)
    names = [model.languages[k] if n else "und" for k, n in zip(winner.tolist(), letters_read, strict=True)]

    spans: list[list] = [[] for _ in texts]
    turns = np.flatnonzero(np.concatenate([[True], (np.diff(path) != 0) | (np.diff(text_of) != 0)]))
    lasts = np.concatenate([turns[1:], [len(path)]]) - 1
    for first, last in zip(turns.tolist(), lasts.tolist(), strict=True):
        text, offset = text_of[first], text_bounds[text_of[first]]
        spans[text].append((int(starts[first] - offset), int(ends[last] - offset), model.languages[path[first]]))
    return names, share.tolist(), spans


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add `lang_pred`, `lang_score` (0 to 1) and `lang_spans` (characters start to end, lang) to `docs`.

    A text that is null or has no letter, or a model without languages, gives `und`
    with score 0 and no spans; equal scores go to the language first in the
    alphabet. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = StructType(
        [StructField("lang_pred", StringType()), StructField("lang_score", DoubleType()), StructField("lang_spans", SPANS)]
    )
    return with_text_columns(
        docs, text, added, lambda: lambda batch: list(identify(shared.value, batch.column(text).to_pylist()))
    )


def is_held_out(key: str) -> Column:
    """A third of all documents, by the checksum of their ids, is never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def run_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model fitted on those not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(docs.where(~is_held_out("doc_id")))
    return label_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
