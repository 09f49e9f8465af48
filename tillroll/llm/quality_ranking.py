"""Score documents for quality from pairwise preferences.

A Bradley-Terry model says how likely a document is preferred to another: the
logistic function of the difference of their scores. A score is a weighted sum
of features, so learning is a logistic regression on differences of features of
a good and a bad document. The model orders documents; the score below which
as many learning documents lie as are bad becomes one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import chunks, in_small_batches

# Bytes whose shares describe a text.
_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>@=+\\^~{}[]_", b"|", b"!?", b".,;:'\"()-", b" \t"]
_IS = np.zeros((len(_KINDS), 256), np.int32)
for _row, _kind in zip(_IS, _KINDS):
    _row[[*_kind]] = 1
FEATURES = 2 * len(_KINDS) + 3


@dataclass(frozen=True)
class QualityModel:
    """Standardised features times ``weights``, less ``middle``, is the log-odds of a good document."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    middle: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        logits = (features - self.mean) / self.scale @ self.weights - self.middle
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def features(texts: pa.Array) -> np.ndarray:
    """Shares of kinds of characters in every whole text and in its worst line, length, and repeated lines."""
    found = np.zeros((len(texts), FEATURES))
    for first, data, offsets in chunks(texts):
        edges = np.union1d(np.flatnonzero(data == 10), offsets)
        sizes, owner = np.diff(edges), np.searchsorted(offsets, edges[:-1], side="right") - 1
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        texts_here, length = owner[starts], np.maximum(1, np.diff(offsets))
        out = found[first:first + len(offsets) - 1]
        for k, kind in enumerate(_IS):
            sums = np.concatenate([[0], np.cumsum(kind[data])])
            out[:, 2 * k] = np.sqrt(np.diff(sums[offsets]) / length)
            if len(starts):
                shares = np.diff(sums[edges]) / (sizes + 20)
                out[texts_here, 2 * k + 1] = np.sqrt(np.maximum.reduceat(shares, starts))
        out[:, -3] = np.log1p(np.diff(offsets))
        lines = np.bincount(owner, minlength=len(out))
        out[:, -2] = np.log1p(np.diff(offsets) / np.maximum(1, lines))
        # Lines of one text that agree in length and in the sum of their bytes count as repeated.
        sums = np.concatenate([[0], np.cumsum(data, dtype=np.int64)])
        alike = np.unique(np.stack([owner, sizes, np.diff(sums[edges])]), axis=1)[0]
        out[:, -1] = 1 - np.bincount(alike, minlength=len(out)) / np.maximum(1, lines)
    return found


def fit(found: np.ndarray, good: np.ndarray, pairs: int = 200_000, penalty: float = 1.0) -> QualityModel:
    """Learn from random pairs of a good and a bad document; without one of either all scores are one half."""
    mean, scale = (found.mean(axis=0), found.std(axis=0) + 1e-6) if len(found) else (0.0, 1.0)
    weights = np.zeros(FEATURES)
    if not good.any() or good.all():
        return QualityModel(mean, scale, weights, 0.0)
    standard = (found - mean) / scale
    random = np.random.RandomState(17)
    better, worse = (random.choice(np.flatnonzero(x), pairs) for x in (good, ~good))
    differences = standard[better] - standard[worse]
    for _ in range(15):  # Newton's method
        wins = 1 / (1 + np.exp(-np.clip(differences @ weights, -30, 30)))
        slope = differences.T @ (1 - wins) / pairs - penalty * weights / len(found)
        curve = (differences * (wins * (1 - wins))[:, None]).T @ differences / pairs
        weights += np.linalg.solve(curve + np.eye(FEATURES) * (penalty / len(found) + 1e-6), slope)
    return QualityModel(mean, scale, weights, float(np.quantile(standard @ weights, 1 - good.mean())))


def learn_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", most_labels: int = 20_000) -> QualityModel:
    """Fit a model to labelled documents (1 good, 0 bad).

    Learns from at most ``most_labels`` labels, those with the smallest hashes of
    their ids. Ids with contradicting labels, null ids, labels and texts teach nothing.
    """
    clear = (labels.groupBy(F.col(id_column).alias("_id"))
             .agg(F.min(label_column).alias("_good"), F.max(label_column).alias("_high"))
             .where("_id is not null and _good = _high").select("_id", "_good")
             .orderBy(F.xxhash64("_id"), "_id").limit(most_labels))
    chosen = in_small_batches(documents).join(F.broadcast(clear), F.col(id_column) == F.col("_id")).where(
        F.col(text_column).isNotNull()).select(F.col(text_column).cast("string"), F.col("_good").cast("double"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.FixedSizeListArray.from_arrays(pa.array(features(batch.column(0)).ravel()), FEATURES)
            yield pa.RecordBatch.from_arrays([rows.cast(pa.list_(pa.float64())), batch.column(1)], ["features", "good"])

    rows = chosen.mapInArrow(task, "features array<double>, good double").collect()
    rows.sort()
    return fit(np.array([x["features"] for x in rows]).reshape(-1, FEATURES), np.array([x["good"] for x in rows]) > 0.5)


def score_quality(documents: DataFrame, model: QualityModel, text_column: str = "text", score: str = "score") -> DataFrame:
    """Add the score of every whole text, from 0 to 1; a null text scores like an empty one."""
    def task(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.array(model.scores(features(texts)))

    return in_small_batches(documents).withColumn(score, F.arrow_udf(task, "double")(F.col(text_column).cast("string")))
