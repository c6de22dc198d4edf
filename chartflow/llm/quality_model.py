"""An ordinal quality classifier: one weight vector, ordered thresholds.

Ratings are graded (0, 1, 2, ...). The cumulative-link model says
``P(grade <= k) = sigmoid(threshold_k - score)``, where ``score`` sums one
weight for each distinct hashed feature of the text. All grades share the
weights; only the ordered thresholds tell them apart. The same score therefore
gives the expected grade and the chance of reaching any grade.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartflow.llm.common import map_batches, texts_of

PIECE = re.compile(r"\w+|[^\w\s]+")
N_FEATURES = 1 << 18


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """``P(grade > k)`` for every text (row) and threshold (column)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def features(text: str) -> np.ndarray:
    """The distinct hashed features of a whole text.

    Words and punctuation runs in lower case, and one feature for the share of
    the text's distinct word pairs among all its pairs, in eighths: texts that
    repeat themselves stand out by it.
    """
    pieces = PIECE.findall(text.lower())
    names = set(pieces)
    pairs = len(pieces) - 1
    if pairs > 0:
        names.add(f"distinct pairs {8 * len(set(pairwise(pieces))) // pairs}")
    return np.fromiter((zlib.crc32(x.encode("utf-8", "replace")) for x in names), np.int64, len(names)) % N_FEATURES


def fit(texts: list[np.ndarray], grades: np.ndarray, n_grades: int, steps: int = 150, penalty: float = 2e-4,
        rate: float = 0.05, least_texts: int = 4) -> OrdinalModel:
    """Maximum likelihood with an L1 penalty, which leaves features without evidence at weight zero.

    Features in fewer than ``least_texts`` of the texts keep weight zero too.
    """
    n = len(texts)
    at, levels = np.arange(n), np.zeros(N_FEATURES)
    columns = np.concatenate([*texts, np.zeros(0, np.int64)])
    rows = np.repeat(at, [len(x) for x in texts])
    common = np.bincount(columns, minlength=N_FEATURES) >= least_texts
    used = np.flatnonzero(common)
    rows, columns = rows[common[columns]], np.searchsorted(used, columns[common[columns]])

    share = np.clip(np.bincount(grades, minlength=n_grades).cumsum()[:-1] / max(1, n), 1e-3, 1 - 1e-3)
    cuts, cut_squares = np.log(share / (1 - share)), np.zeros(n_grades - 1)
    weights, squares = np.zeros(len(used)), np.zeros(len(used))
    for step in range(steps if n else 0):
        scores = np.bincount(rows, weights=weights[columns], minlength=n)
        below = np.ones((n, n_grades + 1))  # column g: the chance of a grade under g
        below[:, 0] = 0
        below[:, 1:-1] = 1 / (1 + np.exp(np.clip(scores[:, None] - cuts, -50, 50)))
        slope = below * (1 - below)
        chance = n * np.maximum(below[at, grades + 1] - below[at, grades], 1e-9)
        upper, lower = slope[at, grades + 1] / chance, slope[at, grades] / chance
        by_weight = np.bincount(columns, weights=(lower - upper)[rows], minlength=len(used))
        by_cut = (np.bincount(grades + 1, upper, n_grades + 1) - np.bincount(grades, lower, n_grades + 1))[1:-1]
        squares = 0.95 * squares + 0.05 * by_weight**2
        cut_squares = 0.95 * cut_squares + 0.05 * by_cut**2
        pace = rate * (1 - step / steps) / (np.sqrt(squares) + 1e-4)
        weights += pace * by_weight
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * penalty, 0)
        cuts = np.maximum.accumulate(cuts + rate * (1 - step / steps) * by_cut / (np.sqrt(cut_squares) + 1e-4))
    levels[used] = weights
    return OrdinalModel(levels, cuts)


def graded_labels(labels: DataFrame) -> DataFrame:
    """``doc_id, grade`` from ``quality`` and ``toxic`` flags: 0 toxic, 1 of low quality, 2 good.

    Labels with a null in a flag or the id are left out; of repeated ids the lowest grade counts.
    """
    grade = F.when(F.col("toxic") != 0, 0).otherwise(F.when(F.col("quality") != 0, 2).otherwise(1))
    return (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
            .groupBy("doc_id").agg(F.min(grade).alias("grade")))


def train(docs: DataFrame, grades: DataFrame, n_grades: int = 3, sample_texts: int = 12_000) -> OrdinalModel:
    """Fit on about ``sample_texts`` rated documents (all, if there are fewer), chosen by a hash of their id.

    Only the hashed features of the sample reach the driver.
    """
    rated = grades.count()
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    sample = grades.where(bucket < max(1, min(1_000_000, 1_000_000 * sample_texts // max(1, rated))))

    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        packed = [features(t).astype("<u4").tobytes() for t in texts_of(batch)]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(packed, pa.binary()), batch.column("grade").cast(pa.int32())],
            names=["doc_id", "features", "grade"])

    joined = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # bounded by sample_texts
    rows = sorted(map_batches(joined, hashed, "doc_id long, features binary, grade int").collect())
    return fit([np.frombuffer(r["features"], dtype="<u4").astype(np.int64) for r in rows],
               np.array([r["grade"] for r in rows], dtype=np.int64), n_grades)


def score(docs: DataFrame, model: OrdinalModel, least_chance: float = 0.5) -> DataFrame:
    """``docs`` with ``expected_grade``, ``p_top`` (chance of the highest grade) and ``kept``.

    Every row comes back, its other columns unchanged; a null text is scored as
    an empty one. Columns of ``docs`` that bear one of the new names are replaced.
    """
    added = ["expected_grade", "p_top", "kept"]
    docs = docs.drop(*added)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def rated(batch: pa.RecordBatch) -> pa.RecordBatch:
        tails = model.tails(np.array([model.weights[features(t)].sum() for t in texts_of(batch)]))
        new = [pa.array(tails.sum(axis=1)), pa.array(tails[:, -1]), pa.array(tails[:, -1] >= least_chance)]
        return pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *added])

    return map_batches(docs, rated, f"{fields}, expected_grade double, p_top double, kept boolean")
