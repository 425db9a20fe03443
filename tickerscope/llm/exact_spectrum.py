"""Largest eigenvalues of an integer covariance matrix, from its exact polynomial.

The characteristic polynomial is computed modulo many primes, each by reducing the matrix
to Hessenberg form, and put together by the Chinese remainder theorem. Tasks get the primes.
A symmetric matrix has real roots only, so the sign changes of the shifted polynomial count
the roots above any point exactly, equal ones included; halving intervals isolates them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

# Roots are narrowed to this many bits relative to their size. Closer ones count as equal.
ROOT_BITS = 128
# Products of two residues must fit into 64 bits.
LARGEST_PRIME = 2**31


def primes_below(limit: int, product: int) -> list[int]:
    """Primes under ``limit``, from the largest down, until they multiply to ``product``."""
    small = np.ones(math.isqrt(limit) + 1, dtype=bool)
    small[:2] = False
    for k in range(2, math.isqrt(len(small)) + 1):
        if small[k]:
            small[k * k::k] = False
    divisors = np.flatnonzero(small)
    found, reached, top = [], 1, limit
    while reached <= product:
        numbers = np.arange(top - 1, max(top - 4096, 1), -1)
        prime = np.ones(len(numbers), dtype=bool)
        for d in divisors:
            prime &= numbers % d != 0
        for p in numbers[prime].tolist():
            if reached > product:
                break
            found.append(p)
            reached *= p
        top -= 4095
    return found


def _hessenberg(h: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Similar matrices that are zero below the first subdiagonal, one for each prime."""
    p = primes[:, None, None]
    for k in range(h.shape[1] - 2):
        for at in np.flatnonzero(h[:, k + 1, k] == 0):
            other = np.flatnonzero(h[at, k + 1:, k])
            if len(other):
                swap = [k + 1, k + 1 + other[0]]
                h[at][swap] = h[at][swap[::-1]]
                h[at][:, swap] = h[at][:, swap[::-1]]
        inverse = np.array([pow(int(x), -1, int(q)) if x else 0
                            for x, q in zip(h[:, k + 1, k], primes)])
        factor = h[:, k + 2:, k] * inverse[:, None] % primes[:, None]
        h[:, k + 2:] = (h[:, k + 2:] - factor[:, :, None] * h[:, k + 1:k + 2] % p) % p
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * factor[:, None] % p).sum(axis=2)) \
            % primes[:, None]
    return h


def polynomial_residues(matrix: list[list[int]], primes: list[int]) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo each prime, constant term first."""
    p, size = np.array(primes, dtype=np.int64), len(matrix)
    h = _hessenberg(np.array([[[x % q for x in row] for row in matrix] for q in primes],
                             dtype=np.int64).reshape(len(p), size, size), p)
    q = p[:, None]
    minors = [np.ones((len(p), 1), dtype=np.int64)]
    for k in range(size):
        grown = np.zeros((len(p), k + 2), dtype=np.int64)
        grown[:, 1:] = minors[k]
        grown[:, :-1] -= h[:, k, k, None] * minors[k] % q
        below = np.ones(len(p), dtype=np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % p
            grown[:, :i + 1] -= (h[:, i, k] * below % p)[:, None] * minors[i] % q
        minors.append(grown % q)
    return minors[-1]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients, constant term first, for a matrix without negative eigenvalues.

    The matrix goes to every task, so its size must be bounded (by the vectors' length).
    """
    size, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    # With a given sum, elementary symmetric functions are largest for equal eigenvalues.
    most = max(math.comb(size, k) * (trace // size + 1)**k for k in range(size + 1))
    primes = primes_below(LARGEST_PRIME, 2 * most)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            own = part["prime"].tolist()
            if own:
                yield pd.DataFrame({"prime": own,
                                    "residues": polynomial_residues(matrix, own).tolist()})
    tasks = min(spark.sparkContext.defaultParallelism, len(primes))
    rows = (spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
            .mapInPandas(run, "prime long, residues array<long>").collect())
    product = math.prod(primes)
    coefficients = [0] * (size + 1)
    for prime, residues in rows:
        rest = product // prime
        weight = rest * pow(rest, -1, prime)
        coefficients = [c + weight * r for c, r in zip(coefficients, residues)]
    return [c - product if (c := total % product) > product // 2 else c for total in coefficients]


def roots_above(coefficients: list[int], point: Fraction) -> int:
    """How many of the polynomial's roots, all of them real, are larger than a positive point."""
    up, down = point.numerator, point.denominator
    degree = len(coefficients) - 1
    shifted = np.array([c * up**k * down**(degree - k) for k, c in enumerate(coefficients)][::-1],
                       dtype=object)
    for k in range(degree):
        shifted[:degree + 1 - k] = np.add.accumulate(shifted[:degree + 1 - k])
    signs = [c > 0 for c in shifted if c != 0]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _sign(coefficients: list[int], point: Fraction) -> int:
    total, scale = 0, 1
    for c in reversed(coefficients):
        total = total * point.numerator + c * scale
        scale *= point.denominator
    return (total > 0) - (total < 0)


def largest_roots(coefficients: list[int], count: int) -> list[tuple[Fraction, int]]:
    """The ``count`` largest positive roots with their multiplicities, in falling order.

    All roots must be real and not negative. The last multiplicity may exceed the count.
    """
    while coefficients[0] == 0 and len(coefficients) > 1:
        coefficients = coefficients[1:]            # roots at zero
    if len(coefficients) == 1:
        return []
    top = Fraction(1 << (int(-coefficients[-2]).bit_length() + 1))     # above the roots' sum
    stack = [(Fraction(0), top, len(coefficients) - 1, 0)]
    found: list[tuple[Fraction, int]] = []
    while stack and sum(times for _, times in found) < count:
        low, high, above_low, above_high = stack.pop()
        if above_low == above_high:
            continue
        middle = (low + high) / 2
        if low and (high - low) * (1 << ROOT_BITS) <= low:
            found.append((middle, above_low - above_high))
        elif low and above_low - above_high == 1:
            found.append((_narrowed(coefficients, low, high), 1))
        else:
            above = roots_above(coefficients, middle)
            stack += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def _narrowed(coefficients: list[int], low: Fraction, high: Fraction) -> Fraction:
    """The only root in ``(low, high]``: halving until the sign change is found."""
    at_high = _sign(coefficients, high)
    if at_high == 0:
        return high
    while (high - low) * (1 << ROOT_BITS) > low:
        middle = (low + high) / 2
        sign = _sign(coefficients, middle)
        if sign == 0:
            return middle
        if sign == at_high:
            high = middle
        else:
            low = middle
    return (low + high) / 2


def null_vectors(matrix: list[list[int]], root: Fraction, times: int) -> np.ndarray:
    """``times`` orthogonal unit vectors that the matrix scales by ``root``.

    One step of inverse iteration: the shifted matrix is all but singular, so solving it
    for any start blows up just the wanted directions. Numbers are integers in units of
    2 ** -bits, far finer than doubles.
    """
    size = len(matrix)
    bits = 3 * ROOT_BITS + max(root.numerator // root.denominator, 1).bit_length()
    shift = (root.numerator << bits) // root.denominator
    draw = np.random.default_rng(1)
    rows = np.empty((size, size + times), dtype=object)
    for i in range(size):
        rows[i, :size] = [x << bits for x in matrix[i]]
        rows[i, i] -= shift
        rows[i, size:] = [int(x) << bits for x in draw.integers(1, 1 << 30, times)]
    for k in range(size):
        pivot = k + max(range(size - k), key=lambda i: abs(rows[k + i, k]))
        rows[[k, pivot]] = rows[[pivot, k]]
        if rows[k, k] == 0:
            rows[k, k] = 1
        for i in range(k + 1, size):
            if rows[i, k]:
                factor = (rows[i, k] << bits) // rows[k, k]
                rows[i, k:] -= (factor * rows[k, k:]) >> bits
    solved = rows[:, size:]
    for k in range(size - 1, -1, -1):
        for column in range(times):
            rest = solved[k, column] - (int(np.dot(rows[k, k + 1:size], solved[k + 1:, column])) >> bits)
            solved[k, column] = (rest << bits) // rows[k, k]
    vectors: list[np.ndarray] = []
    for column in range(times):
        vector = solved[:, column]
        for _ in range(2):
            largest = max(abs(x) for x in vector)
            vector = np.array([(x << bits) // largest for x in vector], dtype=object)
            for other in vectors:
                along = int(np.dot(vector, other)) >> bits
                vector = vector - ((along * other) >> bits)
        length = math.isqrt(int(np.dot(vector, vector)))
        vectors.append(np.array([(x << bits) // length for x in vector], dtype=object))
    return np.array([[float(Fraction(int(x), 1 << bits)) for x in v] for v in vectors])
