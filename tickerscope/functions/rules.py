"""Risk, signal and compliance rules as column expressions.

Written with ``when`` rather than ``least``/``greatest`` so that a missing input stays
missing (``least`` skips NULL) and with the same double arithmetic, in the same order,
everywhere a rule is evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the four risk components: volatility, RSI, MACD and trend.
RISK_WEIGHTS = (0.4, 0.25, 0.2, 0.15)
VOLATILITY_CAP = 0.05
MACD_CAP = 2.0
RSI_HIGH = 70.0
RSI_LOW = 30.0
# Relative tolerance of the trend test, so equal averages never count as a downtrend.
TREND_TOLERANCE = 1e-12
SIGNAL_THRESHOLD = 0.55
DEFAULT_RISK_LIMIT = 0.7
LABEL_BAND = 0.003


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def volatility_risk(volatility: Column | str, cap: float = VOLATILITY_CAP) -> Column:
    """min(volatility / cap, 1); NULL stays NULL."""
    x = _c(volatility) / F.lit(cap)
    return F.when(x > 1.0, F.lit(1.0)).otherwise(x)


def rsi_risk(rsi: Column | str, low: float = RSI_LOW, high: float = RSI_HIGH) -> Column:
    """(rsi - 70) / 30 above 70, (30 - rsi) / 30 below 30, else 0 (also for NULL)."""
    r = _c(rsi)
    return (F.when(r > high, (r - F.lit(high)) / F.lit(30.0))
            .when(r < low, (F.lit(low) - r) / F.lit(30.0))
            .otherwise(F.lit(0.0)))


def macd_risk(macd: Column | str, cap: float = MACD_CAP) -> Column:
    """min(|macd| / cap, 1)."""
    x = F.abs(_c(macd)) / F.lit(cap)
    return F.when(x > 1.0, F.lit(1.0)).otherwise(x)


def trend_risk(ma50: Column | str, ma200: Column | str) -> Column:
    """1 when the 50-bar mean is below the 200-bar mean (beyond rounding), else 0."""
    return F.when(_c(ma50) < _c(ma200) * F.lit(1.0 - TREND_TOLERANCE), F.lit(1.0)).otherwise(
        F.lit(0.0))


def weighted_risk(v: Column, r: Column, m: Column, t: Column,
                  weights: tuple[float, float, float, float] = RISK_WEIGHTS) -> Column:
    """w1 v + w2 r + w3 m + w4 t, added left to right; NULL when v is NULL."""
    w1, w2, w3, w4 = (F.lit(w) for w in weights)
    return w1 * v + w2 * r + w3 * m + w4 * t


def risk_score(volatility: str, rsi: str, macd: str, ma50: str, ma200: str) -> Column:
    return weighted_risk(volatility_risk(volatility), rsi_risk(rsi), macd_risk(macd),
                         trend_risk(ma50, ma200))


def direction_label(next_ret: Column | str, band: float = LABEL_BAND) -> Column:
    """1 above +band, -1 below -band, else 0 (both strict); NULL without a return."""
    x = _c(next_ret)
    return (F.when(x > band, F.lit(1)).when(x < -band, F.lit(-1))
            .when(x.isNotNull(), F.lit(0)).cast("int"))


def decide_signal(p_buy: Column | str, p_sell: Column | str,
                  threshold: float = SIGNAL_THRESHOLD) -> Column:
    """BUY or SELL only when that side clears the threshold and beats the other."""
    b, s = _c(p_buy), _c(p_sell)
    return (F.when((b > threshold) & (b > s), F.lit("BUY"))
            .when((s > threshold) & (s > b), F.lit("SELL"))
            .otherwise(F.lit("HOLD")))


def signal_confidence(signal: Column | str, p_buy: Column | str, p_sell: Column | str,
                      p_hold: Column | str) -> Column:
    """Probability of the chosen class (a HOLD can have confidence 0)."""
    s = _c(signal)
    return (F.when(s == "BUY", _c(p_buy)).when(s == "SELL", _c(p_sell))
            .otherwise(_c(p_hold)))


def route(status: Column | str) -> Column:
    """'financial advisory' only for exactly PASS; everything else, NULL included, to review."""
    return F.when(_c(status).eqNullSafe(F.lit("PASS")), F.lit("financial advisory")).otherwise(
        F.lit("human review"))


def decision_source(status: Column | str) -> Column:
    return F.when(_c(status).eqNullSafe(F.lit("PASS")),
                  F.lit("Automated Financial Advisory")).otherwise(
        F.lit("Manual Compliance Review"))


REVIEW_ADVICE = "Manual review required due to compliance."
