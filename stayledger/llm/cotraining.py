"""Quality scores from two views of a document that teach each other.

One classifier reads the text's character sequences, the other how the page looks:
its source, language, length, layout, mix of characters and stuttering. Both start from the
labelled documents. In every round each passes its most confident guesses on
unlabelled documents to the other. Their scores are calibrated on labelled
documents kept aside, and the sum of their log-odds scores every document.
"""

from __future__ import annotations

import operator
import zlib
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from stayledger.llm.characters import code_points, letters, trigram_buckets
from stayledger.llm.text_batches import with_text_columns

#: Documents that the classifiers are fitted on: good ones, bad ones and unlabelled ones (as expected over the hash of their ids).
SAMPLE_DOCUMENTS = {1: 2_500, 0: 2_500, -1: 5_000}

CONTENT_BITS, SOURCE_BUCKETS = 10, 32

ROUNDS, SHARE_PER_ROUND, CONFIDENT = 4, 0.1, 0.95


def content_view(texts: list[str | None]) -> np.ndarray:
    """Share of each bucket of character trigrams, letter case and repeats included."""
    points, bounds = code_points(texts)
    places = np.repeat(np.arange(len(texts)), np.diff(bounds)) << CONTENT_BITS
    size = len(texts) << CONTENT_BITS
    counts = np.bincount(places + trigram_buckets(points, CONTENT_BITS), minlength=size)[:size]
    counts = np.sqrt(counts.reshape(len(texts), -1), dtype=np.float32)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def page_view(texts: list[str | None], sources: list, languages: list) -> np.ndarray:
    """Length, layout and character mix of each page, with hashed source and language."""
    points, bounds = code_points(texts)
    plain = np.minimum(points, 127)
    lower = letters()[points]
    marks = {
        "letter": lower > 0,
        "upper": (lower > 0) & (lower != points),
        "digit": (plain >= 48) & (plain < 58),
        "blank": (plain == 32) | (plain == 9),
        "line": plain == 10,
        "stop": (plain == 46) | (plain == 44),
        "repeat": np.concatenate([[False], points[1:] == points[:-1]]) & (lower == 0),
    }
    sizes = np.diff(bounds)
    shares = {name: np.add.reduceat(mark.astype(np.int32), bounds[:-1]) / sizes for name, mark in marks.items()}
    other = 1 - shares["letter"] - shares["digit"] - shares["blank"] - shares["line"] - shares["stop"]
    words = [(text or "").split() for text in texts]
    stutter = np.array([sum(map(operator.eq, row, row[1:])) / max(len(row), 1) for row in words])
    columns = [*shares.values(), other, stutter, np.log(sizes) / 10, 1 / (1 + sizes * shares["blank"])]
    page = np.stack([np.sqrt(np.maximum(column, 0)) for column in columns], axis=1)
    hashed = np.zeros((len(texts), SOURCE_BUCKETS))
    for column in (sources, languages):
        rows = [zlib.crc32(str(value).encode()) % SOURCE_BUCKETS for value in column]
        hashed[np.arange(len(texts)), rows] = 0.3
    return np.concatenate([page, hashed], axis=1).astype(np.float32)


@dataclass
class Line:
    """A logistic regression."""

    weights: np.ndarray
    bias: float

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return rows @ self.weights + self.bias


def fit_line(rows: np.ndarray, labels: np.ndarray, weight: np.ndarray, decay: float, steps: int = 400) -> Line:
    """Weighted logistic regression by accelerated gradient descent."""
    rows = np.concatenate([rows, np.ones((len(rows), 1), rows.dtype)], axis=1)
    weight = weight / weight.sum()
    rate = 1 / (0.25 * (weight @ np.square(rows).sum(axis=1)) + decay)
    at = ahead = np.zeros(rows.shape[1])
    for step in range(steps):
        miss = weight * (1 / (1 + np.exp(-(rows @ ahead).clip(-30, 30))) - labels)
        new = ahead - rate * (miss @ rows + decay * np.append(ahead[:-1], 0))
        at, ahead = new, new + step / (step + 3) * (new - at)
    return Line(at[:-1], float(at[-1]))


def cotrain(views: list[np.ndarray], labels: np.ndarray, worth: np.ndarray) -> tuple[list[Line], list[Line]]:
    """Classifiers of the views and their calibrations; a label of -1 is unknown.

    `worth` is how many documents one sampled bad and one sampled good document stand for.
    """
    place = np.arange(len(labels))
    # Every fourth label of each kind is kept aside to calibrate on; with fewer than four of a kind, all serve both ends.
    aside = np.zeros(len(labels), bool)
    for label in (0, 1):
        aside[np.flatnonzero(labels == label)[3::4]] = True
    few = any((labels[aside] == label).sum() == 0 for label in (0, 1))
    if few:
        aside[:] = False
    known = [np.where(aside, -1, labels) for _ in views]
    lines: list[Line] = []
    for turn in range(ROUNDS):
        lines = [
            fit_line(rows[own >= 0], own[own >= 0], worth[own[own >= 0]] * np.where(labels[own >= 0] >= 0, 1.0, 0.5), 1e-5)
            for rows, own in zip(views, known, strict=True)
        ]
        if turn + 1 < ROUNDS:
            for line, rows, taught in zip(lines, views, reversed(known), strict=True):
                chance = 1 / (1 + np.exp(-line(rows).clip(-30, 30)))
                for label, sure in ((1, chance), (0, 1 - chance)):
                    new = np.flatnonzero((labels < 0) & (taught < 0) & (sure > CONFIDENT))
                    best = new[np.argsort(-sure[new], kind="stable")]
                    taught[best[: int(SHARE_PER_ROUND * (known[0] == label).sum()) + 1]] = label
    if few:
        aside = labels >= 0
    true = labels[aside]
    scales = [fit_line(line(rows[aside])[:, None], true, worth[true], 1e-4) for line, rows in zip(lines, views, strict=True)]
    return lines, scales


@dataclass
class QualityModel:
    """Fitted views; without labels of both kinds there are none, and every document is accepted."""

    prior: float
    lines: list[Line]
    scales: list[Line]

    def __call__(self, texts: list, sources: list, languages: list) -> np.ndarray:
        odds = np.full(len(texts), np.log(self.prior / (1 - self.prior)))
        if self.lines:
            views = content_view(texts), page_view(texts, sources, languages)
            parts = [scale(line(rows)[:, None]) for line, scale, rows in zip(self.lines, self.scales, views, strict=True)]
            # Each calibrated view holds the prior; count it once.
            odds = np.sum(parts, axis=0) - odds
        return 1 / (1 + np.exp(-odds.clip(-30, 30)))


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits the views on a sample of `docs` (doc_id, text, source, lang) and `labels` (doc_id, quality 0 or 1).

    Good, bad and unlabelled documents are sampled each by their own number, so few
    labels in a large corpus are all used.
    """
    marks = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("label"))
    marked = docs.select("doc_id").join(marks, "doc_id", "left").select("doc_id", F.coalesce("label", F.lit(-1)).alias("label"))
    counts = {-1: 0, 0: 0, 1: 0} | {row["label"]: row["count"] for row in marked.groupBy("label").count().collect()}
    bad, good = counts[0], counts[1]
    prior = (good + 1) / (good + bad + 2)
    if not (good and bad):
        return QualityModel(max(prior, 0.5), [], [])
    shares = {label: min(1.0, size / max(counts[label], 1)) for label, size in SAMPLE_DOCUMENTS.items()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_007)) / 1_000_000_007
    drawn = reduce(operator.or_, [(F.col("label") == label) & (place < share) for label, share in shares.items()])
    # The sample is small, so it goes to the texts.
    rows = docs.select("doc_id", "text", "source", "lang").join(F.broadcast(marked.where(drawn).distinct()), "doc_id")

    def view(batches):
        import pandas as pd

        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                texts = part["text"].tolist()
                page = page_view(texts, part["source"].tolist(), part["lang"].tolist())
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"],
                        "label": part["label"],
                        "content": [row.tobytes() for row in content_view(texts)],
                        "page": [row.tobytes() for row in page],
                    }
                )

    seen = rows.mapInPandas(view, "doc_id long, label int, content binary, page binary").toPandas()
    # An order of their own, so that the fit does not depend on how rows are spread.
    seen = seen.sort_values(["doc_id", "content"], key=lambda x: x.map(lambda v: zlib.crc32(v if isinstance(v, bytes) else str(v).encode())))
    label = seen["label"].to_numpy()
    views = [np.frombuffer(b"".join(seen[name]), np.float32).reshape(len(seen), -1) for name in ("content", "page")]
    return QualityModel(prior, *cotrain(views, label, np.array([1 / shares[0], 1 / shares[1]])))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Add `quality_score` (chance of being good) and `accepted` (score at least `threshold`) to `docs`.

    Needs text, source and lang. Null and empty texts are scored like any page of
    no length; equal documents get equal scores. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch):
        scores = shared.value(*(batch.column(name).to_pylist() for name in ("text", "source", "lang")))
        return [scores, scores >= threshold]

    added = StructType([StructField("quality_score", DoubleType()), StructField("accepted", BooleanType())])
    return with_text_columns(docs, "text", added, lambda: score)


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source", "lang")
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).select("doc_id", "quality_score", "accepted")
