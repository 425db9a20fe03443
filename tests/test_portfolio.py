"""Portfolios and explanations on small series with known answers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import raw_bars
from tickerscope.operators import bars as B
from tickerscope.operators import model as M
from tickerscope.operators import portfolio as P
from tickerscope.plans import jobs


def _least_variance(returns: np.ndarray) -> float:
    """Plain multiplicative updates, run for long."""
    covariance = np.cov(returns.T)
    shifted = covariance - covariance.min() + 1e-12       # the same differences on the simplex
    weights = np.full(len(covariance), 1 / len(covariance))
    for _ in range(200_000):
        slope = shifted @ weights
        weights *= np.exp(-0.5 * (slope - slope.min()) / np.abs(shifted).max())
        weights /= weights.sum()
    return float(weights @ covariance @ weights)


@pytest.mark.parametrize("symbols,days", [(6, 200), (40, 25)])
def test_weights_of_least_variance(symbols, days):
    draw = np.random.default_rng(symbols)
    returns = draw.normal(0, draw.uniform(0.01, 0.03, symbols), (days, symbols)) + draw.normal(0, 0.01, (days, 1))
    weights = P.least_variance_weights(returns)
    assert weights.min() >= 0 and abs(weights.sum() - 1) < 1e-12
    assert np.var(returns @ weights, ddof=1) <= 1.001 * _least_variance(returns) + 1e-10


def test_portfolio_optimization(spark):
    draw = np.random.default_rng(4)
    closes = {f"S{k:02}": (100 * np.exp(np.cumsum(draw.normal(0, 0.005 * (1 + k % 5), 300)))).tolist()
              for k in range(12)}
    closes["NEW"], closes["BAD"] = closes["S00"][:40], closes["S00"]
    clean = B.clean_bars(raw_bars(spark, closes))
    tracked = spark.createDataFrame([(s,) for s in [*closes, "s01 ", "GONE", None]], "symbol string")
    restricted = spark.createDataFrame([("bad",)], "symbol string")
    for batch in (64, 2):                                 # with 2, symbols join over many passes
        got = {r.symbol: r for r in P.portfolio_optimization(tracked, clean, restricted, batch=batch).collect()}
        assert {s for s, r in got.items() if r.status == "ok"} == {s for s in closes if s[0] == "S"}
        assert (got["BAD"].status, got["NEW"].status, got["GONE"].coverage) == ("restricted", "too_few_bars", 0)
        assert got["BAD"].weight is None and got["GONE"].volatility is None
        year = clean.where("bar_date > '2025-12-31'").groupBy("symbol").count().where("symbol = 'S00'").first()[1]
        names = sorted(s for s in closes if s[0] == "S")
        returns = np.column_stack([np.diff(closes[s])[-year:] / np.array(closes[s])[-year - 1:-1] for s in names])
        weights = np.array([got[s].weight for s in names])
        assert abs(weights.sum() - 1) < 1e-9 and weights.min() >= 0
        assert np.var(returns @ weights, ddof=1) <= 1.001 * _least_variance(returns) + 1e-10
        assert np.allclose([got[s].volatility for s in names], returns.std(axis=0, ddof=1))
    none = P.portfolio_optimization(tracked, clean.limit(0), restricted)
    assert none.where("weight is not null or coverage > 0").isEmpty() and none.count() == 15


def test_correlations_do_not_depend_on_blocks(spark, sf0001):
    clean = jobs._clean(jobs._tables(spark, sf0001)).checkpoint()
    whole, split = (P.return_correlations(clean, block_symbols=size).withColumn(
        "correlation", F.round("correlation", 9)) for size in (512, 2))
    assert whole.count() > 0 and whole.exceptAll(split).isEmpty() and split.exceptAll(whole).isEmpty()


def test_importance_of_the_feature_that_decides(spark):
    draw = np.random.default_rng(0)
    z = draw.normal(size=(300, 5))
    z[:, 4] = 1.0
    rows = [(s, f"2026-01-01 {i:05}", int(np.sign(z[i, 2])), i >= 240, *map(float, z[i]))
            for s in ("AAA", "BBB") for i in range(300)]
    schema = "symbol string, bar_date string, label int, is_test boolean, " + ", ".join(f"{c} double" for c in M.Z)
    table = spark.createDataFrame(rows, schema)
    got = M.feature_importance(table, 20).collect()
    for symbol in ("AAA", "BBB"):
        own = {r.feature: r for r in got if r.symbol == symbol}
        assert own["rsi"].importance_rank == 1 and own["rsi"].importance > 0.3
        assert own["volatility"].importance == 0 and len(own) == 5
    assert sorted(got) == sorted(M.feature_importance(table.repartition(5), 20).collect())
    accuracy = {r.symbol: r.correct / r.test_rows for r in M.fit_and_score(table.withColumn(
        "bar_date", F.to_date(F.lit("2026-01-01")) + F.substring("bar_date", 12, 5).cast("int")), 20).collect()}
    assert {r.symbol: r.accuracy for r in got} == accuracy
