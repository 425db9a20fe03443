"""Text quality by Bradley-Terry ranking.

Each labelled poor document is set against several good ones. A document's worth is a
linear score of surface measures, and the chance that one document is preferred to
another is the logistic function of the difference of their scores, so the weights are
a logistic regression on differences of measures. The cut is the quantile of the
training scores that matches the share of poor documents.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerscope.llm.corpus import read_corpus
from tickerscope.llm.labelled import (SAMPLE_ROWS, held_out, logistic_fit, sigmoid,
                                      training_texts)

FOLDS, LEFT_OUT = 5, 0
CUT_SCORE = 0.3
PAIRS_PER_DOCUMENT = 8


def _bytes_in(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters.encode(), dtype=np.uint8))


_CLASSES = np.stack([_bytes_in(c) for c in (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?'\"()-", "!", "#$%&*+=<>@[]^_{}~\\/", "|",
    "\n\r")]).astype(float)


def measures(text: str | None) -> np.ndarray:
    """Surface measures of one text, each bounded; an empty text measures 0 throughout."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return np.zeros(len(_CLASSES) + 5)
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    repeats = sum(map(operator.eq, words, words[1:])) / len(words)
    lines = [line for line in data.splitlines() if line.strip()]
    word_length = (len(data) - len(words)) / len(words)
    return np.concatenate([
        np.sqrt(_CLASSES @ counts / len(data)),
        [repeats, len(set(words)) / len(words), len(set(lines)) / len(lines),
         min(word_length, 20) / 20, min(np.log1p(len(words)), 12) / 12]])


def fit_ranking(features: np.ndarray, labels: np.ndarray, pairs: int = PAIRS_PER_DOCUMENT,
                seed: int = 0) -> Callable[[np.ndarray], np.ndarray]:
    """A function from measures to scores from 0 to 1, at least ``CUT_SCORE`` if good.

    With labels of one kind only, or none, every document scores their mean, or 0.5.
    """
    good, poor = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if len(good) == 0 or len(poor) == 0:
        mean = float(labels.mean()) if len(labels) else 0.5
        return lambda rows: np.full(len(rows), mean)
    scale = np.maximum(features.std(axis=0), 1e-3)
    draw = np.random.default_rng(seed)
    # Every document of the larger class meets some of the smaller one, and the reverse.
    more = max(pairs, -(-max(len(good), len(poor)) // min(len(good), len(poor))))
    better = np.concatenate([np.repeat(good, pairs), draw.choice(good, len(poor) * more)])
    worse = np.concatenate([draw.choice(poor, len(good) * pairs), np.repeat(poor, more)])
    differences = (features[better] - features[worse]) / scale
    # Each pair is seen from both sides, so that no constant can stand in for the measures.
    weights = logistic_fit(np.concatenate([differences, -differences]),
                           np.repeat([1.0, 0.0], len(differences)), ridge=0.1) / scale
    ranked = np.sort(features @ weights)
    cut = (ranked[len(poor) - 1] + ranked[len(poor)]) / 2
    level = np.log(CUT_SCORE / (1 - CUT_SCORE))
    return lambda rows: sigmoid(rows @ weights - cut + level)


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = FOLDS,
                  left_out: int = LEFT_OUT, max_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row; other columns are ignored.

    The ranking is fitted on up to ``max_rows`` labelled documents outside the left-out
    fold and sees texts only. Null texts score as empty ones; rows without an id and
    repeated rows are each scored. Without labelled rows every score is 0.5.
    """
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: measures(text).tolist())

    rows = (training_texts(docs, labels, "quality", folds, left_out, max_rows)
            .select("label", measured("text").alias("measures")).toPandas())
    # In one order whatever the tasks', so that the same rows give the same scores.
    table = np.array(sorted((label, *found) for label, found in zip(rows["label"], rows["measures"])))
    table = table.reshape(len(rows), -1 if len(rows) else 1)
    scorer = fit_ranking(table[:, 1:], table[:, 0])

    @F.pandas_udf(T.DoubleType())
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(scorer(np.array([measures(t) for t in batch])), dtype=float)
    return (docs.select("doc_id", held_out(F.col("doc_id"), folds, left_out).alias("held_out"),
                        score(F.col("text").cast("string")).alias("score"))
            .withColumn("predicted", (F.col("score") >= CUT_SCORE).cast("int")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, to keep those worth training on."""
    return score_quality(read_corpus(spark, data_dir, "documents"),
                         read_corpus(spark, data_dir, "labels"))
