"""Hand-computed indicator, risk and label cases on tiny series."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.helpers import raw_bars
from tickerscope.functions import rules
from tickerscope.operators import bars as B
from tickerscope.operators import indicators as I
from tickerscope.operators import risk as R
from tickerscope.operators import training as TR
from tickerscope.plans import series as S


def _col(df, name):
    return [r[name] for r in df.orderBy("bar_date").collect()]


def _approx(got, want, tol=1e-6):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        if w is None:
            assert g is None
        else:
            assert g is not None and abs(g - w) <= tol, (got, want)


@pytest.fixture(scope="module")
def four(spark):
    return B.clean_bars(raw_bars(spark, {"AAA": [10.0, 11.0, 13.0, 12.0]}))


def test_partial_and_full_means(four):
    frame = four.select("symbol", "bar_date", "close")
    out = frame.select("bar_date", I.sma_partial("close", 3).alias("p"),
                       I.sma_full("close", 3).alias("f"))
    _approx(_col(out, "p"), [10, 10.5, 11.333333, 12])
    _approx(_col(out, "f"), [None, None, 11.333333, 12])


def test_gain_and_loss(four):
    out = S.gain_loss_series(four)
    _approx(_col(out, "gain"), [None, 1, 2, 0])
    _approx(_col(out, "loss"), [None, 0, 0, 1])


def _ema(values, span):
    out = [values[0]]
    for x in values[1:]:
        out.append(out[-1] + 2.0 / (span + 1.0) * (x - out[-1]))
    return out


def test_ema_recursion_across_blocks(spark):
    closes = (100 * np.exp(np.cumsum(np.random.default_rng(1).normal(0, 0.03, 1700)))).tolist()
    out = I.add_ema(B.clean_bars(raw_bars(spark, {"AAA": closes})))
    fast, slow = _ema(closes, 12), _ema(closes, 26)
    line = [f - s for f, s in zip(fast, slow)]
    for name, want in {"ema12": fast, "ema26": slow, "ema9": _ema(closes, 9), "macd_line": line,
                       "macd_signal": _ema(line, 9)}.items():
        _approx(_col(out, name), want, 1e-10)


def test_macd_line_signal_histogram(spark):
    clean = B.clean_bars(raw_bars(spark, {"AAA": [100.0, 113.0]}))
    out = S.macd_histogram_series(clean).orderBy("bar_date").collect()
    assert out[0]["macd_line"] == 0 and out[0]["macd_signal"] == 0
    assert abs(out[1]["macd_line"] - 1.037037) < 1e-6
    assert abs(out[1]["macd_signal"] - 0.207407) < 1e-6
    assert abs(out[1]["histogram"] - 0.829630) < 1e-6


def test_rsi_alternating_steps(spark):
    closes = [100.0]
    for i in range(14):
        closes.append(closes[-1] + (2.0 if i % 2 == 0 else -1.0))
    clean = B.clean_bars(raw_bars(spark, {"AAA": closes}))
    for fn in (S.rsi_guarded_series, S.rsi_strict_series):
        rsi = _col(fn(clean), "rsi")
        assert rsi[:14] == [None] * 14
        assert abs(rsi[14] - 66.666667) < 1e-6


def test_rsi_rising_and_falling(spark):
    clean = B.clean_bars(raw_bars(spark, {"UP": [float(10 + i) for i in range(15)],
                                         "DN": [float(30 - i) for i in range(15)]}))
    for fn in (S.rsi_guarded_series, S.rsi_strict_series):
        out = {r["symbol"]: r["rsi"] for r in fn(clean).where("rsi IS NOT NULL").collect()}
        assert out == {"UP": 100.0, "DN": 0.0}


def test_flat_window_guarded_vs_strict_and_trend_tolerance(spark):
    clean = B.clean_bars(raw_bars(spark, {"FLAT": [100.02] * 250}))
    def last(df):
        return df.orderBy("bar_date").collect()[-1]["rsi"]

    assert last(S.rsi_guarded_series(clean)) == 100.0
    assert last(S.rsi_strict_series(clean)) is None
    snap = R.risk_snapshot(clean).collect()[0]
    assert snap["rsi"] == 100.0
    assert abs(snap["risk_score"] - 0.25) < 1e-9


def test_ten_flat_closes_have_no_rsi_and_zero_risk(spark):
    clean = B.clean_bars(raw_bars(spark, {"FLAT": [100.0] * 10}))
    snap = R.risk_snapshot(clean).collect()[0]
    assert snap["rsi"] is None and snap["risk_score"] == 0.0


def test_volatility_partial(spark):
    clean = B.clean_bars(raw_bars(spark, {"AAA": [100.0, 110.0, 99.0]}))
    _approx(_col(S.volatility_partial_series(clean), "volatility"), [None, None, 0.141896])


def test_risk_formula_example(spark):
    df = spark.createDataFrame([("X", 0.025, 85.0, -1.0, 1.0, 2.0)],
                               "symbol string, volatility double, rsi double, macd double, "
                               "moving_average_50 double, moving_average_200 double")
    out = R.risk_components(df).collect()[0]
    assert abs(out["risk_score"] - 0.575) < 1e-12


def test_direction_labels_are_strict(spark):
    df = spark.createDataFrame([(0.003,), (0.0031,), (-0.003,), (-0.0031,), (None,)],
                               "next_ret double")
    labels = [r[0] for r in df.select(rules.direction_label("next_ret")).collect()]
    assert labels == [0, 1, 0, -1, None]


def test_last_bar_has_no_label(spark):
    clean = B.clean_bars(raw_bars(spark, {"AAA": [10.0, 11.0, 10.0]}))
    assert _col(S.direction_labels(clean), "label") == [1, -1, None]


def test_bad_close_is_skipped(spark):
    good = B.clean_bars(raw_bars(spark, {"AAA": [10.0, 11.0, 12.0, 13.0]}))
    dirty = B.clean_bars(raw_bars(spark, {"AAA": [10.0, 11.0, float("nan"), 12.0, 0.0, 13.0]}))
    assert [r["ret"] for r in S.simple_returns(good).orderBy("bar_date").collect()] == \
        [r["ret"] for r in S.simple_returns(dirty).orderBy("bar_date").collect()]


def test_training_rows_split_and_scoring(spark):
    rng = np.random.default_rng(7)
    closes = [float(x) for x in 100 * np.exp(np.cumsum(rng.normal(0, 0.02, 100)))]
    clean = B.clean_bars(raw_bars(spark, {"AAA": closes}))
    rows = TR.training_set(clean)
    split = TR.chronological_split(rows).collect()
    assert len(split) == 69
    assert sum(r["is_test"] for r in split) == 14
    dates = sorted(r["bar_date"] for r in clean.collect())
    assert TR.scoring_rows(rows).collect()[0]["feature_date"] == dates[98]


def test_scaler_uses_train_rows_only(spark):
    df = spark.createDataFrame(
        [("A", f"2026-01-0{i}", float(x), float(x), float(x), float(x), float(x), t)
         for i, (x, t) in enumerate([(1, False), (2, False), (3, False), (4, True)], start=1)],
        "symbol string, bar_date string, ma5 double, ma20 double, rsi double, macd double, "
        "volatility double, is_test boolean")
    test_row = [r for r in TR.standardize(df).collect() if r["is_test"]][0]
    assert math.isclose(test_row["z_ma5"], 2.449490, abs_tol=1e-6)
