"""Whitening embeddings: projections on principal components, each scaled to variance 1.

Entries become integers, so that the vectors' scatter matrix is exact however the
rows are dealt to tasks. Its eigenvalues are the roots of its exact characteristic
polynomial (``exact_spectrum``), and null vectors of the shifted matrix are the components.
Only sums over all rows reach the driver; their number depends on the vectors' length.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.llm.corpus import read_corpus
from tickerscope.llm.exact_spectrum import characteristic_polynomial, largest_roots, null_vectors

SCALE = 64
COMPONENTS = 32
# Exact sums travel as digits of this many bits, which Spark adds up as longs.
_DIGIT = 40
_EXACT = 2**53
RESULT_SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, "
                 "explained double, identity_error double")


class Whitening(NamedTuple):
    """What projecting needs: rows, entry sums, and a scaled unit vector for each component."""

    n: int
    sums: list[int]
    directions: np.ndarray      # components in rows, divided by their standard deviation
    explained: list[float]


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, embedding`` without vectors that are null or hold entries that are null, not a
    number or infinite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.where(F.coalesce(finite, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.col("embedding").cast("array<double>").alias("embedding")))


def _whole(vectors: pa.ListArray, scale: int, width: int = 0) -> np.ndarray:
    """``floor(scale * entry)`` as doubles, one row a vector; short vectors end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), max(width, int(lengths.max(initial=0)))))
    inside = np.arange(rows.shape[1]) < lengths[:, None]
    rows[inside] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * scale)
    return rows


def _integers(rows: np.ndarray) -> np.ndarray:
    return np.array([[int(x) for x in row] for row in rows], dtype=object).reshape(rows.shape)


def _products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of products of every two columns, as Python integers."""
    if len(rows) * float(np.abs(rows).max(initial=0.0))**2 < _EXACT:
        return (rows.T @ rows).astype(np.int64).astype(object)
    whole = _integers(rows)
    return whole.T @ whole


def exact_moments(vectors: DataFrame, scale: int = SCALE) -> list[list[int]]:
    """Sums of products of the scaled entries over all rows, with a constant entry 1 before
    the others: the first row holds the number of rows and the entries' sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, 1), dtype=object)
        for batch in batches:
            rows = _whole(batch.column(0), scale, len(total) - 1)
            part = _products(np.column_stack([np.ones(len(rows)), rows]))
            part[:len(total), :len(total)] += total
            total = part
        digits = []
        for i in range(len(total)):
            for j in range(i, len(total)):
                value, place = abs(int(total[i, j])), 0
                sign = -1 if total[i, j] < 0 else 1
                while value or place == 0:
                    digits.append((i, j, place, sign * (value & ((1 << _DIGIT) - 1))))
                    value, place = value >> _DIGIT, place + 1
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*digits)],
                                         names=["i", "j", "place", "digit"])
    rows = (vectors.select("embedding").mapInArrow(run, "i long, j long, place long, digit long")
            .groupBy("i", "j", "place").agg(F.sum("digit").alias("digit")).collect())
    size = max((r["j"] for r in rows), default=0) + 1
    total = [[0] * size for _ in range(size)]
    for i, j, place, digit in rows:
        total[i][j] += digit << (_DIGIT * place)
        if i != j:
            total[j][i] += digit << (_DIGIT * place)
    return total


def fit_whitening(vectors: DataFrame, scale: int = SCALE, components: int = COMPONENTS) -> Whitening:
    """Components of all vectors by falling variance. Those without variance are left out."""
    spark = vectors.sparkSession
    moments = exact_moments(vectors, scale)
    n, sums = moments[0][0], moments[0][1:]
    # n * n times the covariance, a whole number: centring loses nothing here.
    scatter = [[n * x - a * b for x, b in zip(row[1:], sums)] for a, row in zip(sums, moments[1:])]
    trace = sum(scatter[i][i] for i in range(len(scatter)))
    if trace == 0:
        return Whitening(n, sums, np.zeros((0, len(sums))), [])
    roots = largest_roots(characteristic_polynomial(spark, scatter), components)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at, up, down, times in part.itertuples(index=False):
                yield pd.DataFrame({"at": at, "vectors": [
                    null_vectors(scatter, Fraction(int(up), int(down)), times).tolist()]})
    wanted = [(at, str(r.numerator), str(r.denominator), times) for at, (r, times) in enumerate(roots)]
    tasks = min(spark.sparkContext.defaultParallelism, len(wanted))
    solved = dict(spark.createDataFrame(wanted, "at int, up string, down string, times int")
                  .repartition(tasks).mapInPandas(run, "at int, vectors array<array<double>>").collect())
    directions, explained = [], []
    for at, (root, times) in enumerate(roots):
        deviation = float(root / (n * n)) ** 0.5
        directions += [np.array(v) / deviation for v in solved[at]]
        explained += [float(root / trace)] * times
    return Whitening(n, sums, np.array(directions[:components]), explained[:components])


def _projected(model: Whitening, vectors: pa.ListArray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Distances of entries from their mean, times n (whole numbers), and whitened rows."""
    rows = _whole(vectors, scale, len(model.sums))
    largest = max(float(np.abs(rows).max(initial=0.0)) * model.n, *map(abs, model.sums), 0)
    if largest < _EXACT / 2:
        apart = rows * model.n - np.array(model.sums, dtype=float)
    else:
        apart = _integers(rows) * model.n - np.array(model.sums, dtype=object)
    return apart, (apart / model.n).astype(float) @ model.directions.T


def identity_error(vectors: DataFrame, model: Whitening, scale: int = SCALE) -> float:
    """Largest difference between the whitened rows' covariance and the identity matrix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(model.directions) + 1
        total = np.zeros((size, size))
        for batch in batches:
            white = _projected(model, batch.column(0), scale)[1]
            white = np.column_stack([np.ones(len(white)), white])
            total += white.T @ white
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])],
                                         names=["i", "j", "total"])
    rows = (vectors.select("embedding").mapInArrow(run, "i long, j long, total double")
            .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())
    mean = {(i, j): total / model.n for i, j, total in rows}
    return max(abs(value - mean[0, i] * mean[0, j] - (i == j))
               for (i, j), value in mean.items() if i > 0)


def whiten(embeddings: DataFrame, scale: int = SCALE, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every usable vector, one row for each component.

    Entries are taken as ``floor(scale * entry)``. ``deviation`` is the exact sum of squares of
    n times each entry's distance from its mean, null beyond the range of a long;
    ``explained`` is the component's share of all variance. Vectors that are null or hold
    unusable entries are left out, shorter ones count as ending in zeros, repeated rows all
    count. Without variance there are no components and so no rows.
    """
    vectors = usable_vectors(embeddings)
    model = fit_whitening(vectors, scale, components)
    if not model.explained:
        return vectors.sparkSession.createDataFrame([], RESULT_SCHEMA)
    error = identity_error(vectors, model, scale)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart, white = _projected(model, batch.column(1), scale)
            if float(np.abs(apart).max(initial=0))**2 * max(apart.shape[1], 1) < 2**62:
                deviation = (apart.astype(np.int64)**2).sum(axis=1)
            else:
                squares = [sum(int(x)**2 for x in row) for row in apart]
                deviation = [s if s < 2**63 else None for s in squares]
            flat = pa.array(white.ravel())
            ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviation, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), flat)], names=["vec_id", "deviation", "white"])
    rows = vectors.mapInArrow(run, "vec_id long, deviation long, white array<double>")
    share = F.array(*map(F.lit, model.explained))
    return (rows.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    "deviation", "whitened", share[F.col("at")].alias("explained"),
                    F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened coordinates of all embeddings, for comparisons that no direction dominates."""
    return whiten(read_corpus(spark, data_dir, "embeddings"))
