"""Toxicity scores from a linear classifier over character n-grams.

The features of a text are the hashed n-grams that it holds.  Counting them by
label over all labelled texts gives each a naive Bayes log-count ratio, and a
logistic regression is fitted to the features scaled by those ratios.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptrail.llm.common import bound_batches, pieces

SIZES = (3, 4, 5)
BITS = 20
#: Features are counted and summed in so many slices of the hash range.
SLICES = 16


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the hashed n-grams kept, and the score's intercept; both in log odds."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def ngrams(text: str) -> np.ndarray:
    """Hashes of every 3- to 5-character n-gram of the lower-cased text between two blanks."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    mixed, found = points, []
    for n in range(2, max(SIZES) + 1):
        if len(points) < n:
            break
        mixed = mixed[:-1] * np.uint64(0x9E3779B97F4A7C15) + points[n - 1:]
        if n in SIZES:
            found.append(((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - BITS))
    return np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)


def count_by_label(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Texts of each label that hold each feature, and texts of each label, over every labelled row."""
    width = (1 << BITS) // SLICES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = np.zeros((2, 1 << BITS), np.int64), [0, 0]
        last = np.zeros(1 << BITS, np.int64)
        for b in pieces(batches, "text"):
            for text, toxic in zip(b.column("text").to_pylist(), b.column("toxic").to_pylist()):
                found = ngrams(text or "")
                order = np.arange(len(found))
                last[found] = order
                counts[toxic, found[last[found] == order]] += 1
                texts[toxic] += 1
        if sum(texts):
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(range(SLICES), pa.int32()),
                "counts": pa.array([counts[:, i * width:(i + 1) * width].tobytes() for i in range(SLICES)], pa.binary()),
                "clean": pa.array([texts[0]] * SLICES, pa.int64()),
                "toxic": pa.array([texts[1]] * SLICES, pa.int64()),
            })

    def total(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = np.zeros(2 * width, np.int64), [0, 0]
        for b in batches:
            for c in b.column("counts"):
                counts += np.frombuffer(c.as_buffer(), np.int64)
            texts = [n + (pc.sum(b.column(c)).as_py() or 0) for n, c in zip(texts, ("clean", "toxic"))]
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([counts.tobytes()], pa.binary()),
            "clean": pa.array(texts[:1], pa.int64()), "toxic": pa.array(texts[1:], pa.int64()),
        })

    schema = "part int, counts binary, clean long, toxic long"
    rows = labelled.select("text", "toxic").mapInArrow(run, schema).groupBy("part").applyInArrow(total, schema).collect()
    counts = np.zeros((2, 1 << BITS), np.int64)
    for r in rows:
        counts[:, r.part * width:(r.part + 1) * width] = np.frombuffer(r.counts, np.int64).reshape(2, width)
    return counts[0], counts[1], *((rows[0].clean, rows[0].toxic) if rows else (0, 0))


def held_features(labelled: DataFrame, table: np.ndarray) -> list:
    """Which of the kept features each text holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, "text"):
            found = [table[ngrams(t or "")] for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "toxic": b.column("toxic"), "held": pa.array([np.unique(f[f >= 0]).astype("<i2").tobytes() for f in found], pa.binary()),
            })

    return labelled.select("text", "toxic").mapInArrow(run, "toxic int, held binary").collect()


def fit(docs: DataFrame, labels: DataFrame, max_features: int = 2048, max_fit_rows: int = 8000, steps: int = 300) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) marks.

    The log-count ratios come from every labelled text.  The regression is
    fitted to the ``max_features`` features that tell the labels apart best, on
    at most ``max_fit_rows`` texts drawn by a hash of doc_id.  Null ids or
    labels are left out, and a doc_id labelled twice counts as toxic if either
    row says so.  With no labelled text every score is 0.5; with one label
    only, all scores are that label's smoothed share.
    """
    bound_batches(docs.sparkSession)
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    small = labels.count() <= 1_000_000
    labelled = docs.select("doc_id", "text").join(F.broadcast(labels) if small else labels, "doc_id")
    clean, toxic, n_clean, n_toxic = count_by_label(labelled)
    prior = float(np.log((n_toxic + 0.5) / (n_clean + 0.5)))
    if not n_clean or not n_toxic:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), prior)
    ratio = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    share = (toxic + clean + 1) / (n_toxic + n_clean + 2)
    contrast = np.abs(toxic - share * n_toxic) / np.sqrt(share * (1 - share) * n_toxic * n_clean / (n_toxic + n_clean))
    features = np.sort(np.argsort(-contrast, kind="stable")[:max_features])
    table = np.full(1 << BITS, -1, np.int16)
    table[features] = np.arange(len(features))

    # labels of texts that aren't there would use up the draw
    drawn = labels.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_fit_rows)
    rows = held_features(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), table)
    x = np.zeros((len(rows), len(features)), np.float32)
    for i, r in enumerate(rows):
        x[i, np.frombuffer(r.held, "<i2")] = 1
    x *= ratio[features].astype(np.float32)
    y = np.array([r.toxic for r in rows], np.float32)
    theta = regress(x, y, prior, steps)
    return ToxicityModel(features, theta[:-1] * ratio[features], float(theta[-1]))


def regress(x: np.ndarray, y: np.ndarray, prior: float, steps: int, ridge: float = 1e-3, rate: float = 0.02) -> np.ndarray:
    """Logistic regression by Adam steps over all rows; the last value is the intercept."""
    theta = np.zeros(x.shape[1] + 1, np.float32)
    theta[-1] = prior
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        miss = 1 / (1 + np.exp(-(x @ theta[:-1] + theta[-1]))) - y
        slope = np.append(miss @ x / len(y) + ridge * theta[:-1], miss.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta -= rate * (mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return theta


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", column: str = "toxicity") -> DataFrame:
    """``docs`` with a double ``column`` from 0 to 1, higher for texts likelier to be toxic.

    Whole texts are read; a null text counts as empty and gets a score too.
    An existing ``column`` is replaced.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop(column)
    schema = T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.full(1 << BITS, -1, np.int16)
        table[model.features] = np.arange(len(model.features))
        for b in pieces(batches, text):
            odds = []
            for t in b.column(text).to_pylist():
                found = table[ngrams(t or "")]
                odds.append(model.intercept + model.weights[np.unique(found[found >= 0])].sum())
            out = pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))), pa.float64())
            yield pa.RecordBatch.from_arrays([*b.columns, out], names=[*b.schema.names, column])

    return docs.mapInArrow(run, schema)
