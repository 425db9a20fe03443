"""Training rows for text classifiers: folds by document id and a bounded labelled sample."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most labelled documents a classifier is fitted on; all documents are scored.
SAMPLE_ROWS = 20_000


def fold(doc_id: Column, folds: int) -> Column:
    """Fold number from the CRC-32 of the id's text; null without an id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def held_out(doc_id: Column, folds: int, left_out: int) -> Column:
    return F.coalesce(fold(doc_id, folds) == left_out, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, folds: int, left_out: int,
                   max_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``label`` (0 or 1) and ``text`` of labelled documents outside the left-out fold.

    Up to ``max_rows`` labels are taken in the order of a hash of their id. Their number
    is fixed, so they are broadcast and the texts stay where they are.
    """
    chosen = (labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).alias("label"))
              .where(F.col("label").isin(0, 1) & (fold(F.col("labelled_id"), folds) != left_out))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(max_rows))
    return (docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
            .select("label", "text"))


def logistic_fit(features: np.ndarray, targets: np.ndarray, ridge: float = 1.0,
                 steps: int = 30) -> np.ndarray:
    """Weights of a ridge logistic regression on targets from 0 to 1, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        chance = sigmoid(features @ weights)
        slope = features.T @ (targets - chance) - ridge * weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features
        change = np.linalg.solve(curve + ridge * np.eye(len(weights)), slope)
        weights += change
        if np.abs(change).max() < 1e-6:
            break
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
