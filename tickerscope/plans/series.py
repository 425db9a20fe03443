"""Per-bar indicator series of curated bars, optionally cut to a trailing period.

Each function takes curated bars (``operators.bars.clean_bars``) and returns one row
per bar with the series' columns. With a period, every series restarts at the cut's
first bar, as the model and snapshot use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerscope import DEFAULT_AS_OF
from tickerscope.operators import indicators as ind
from tickerscope.operators.bars import lookback


def _cut(bars: DataFrame, period: str | None, as_of) -> DataFrame:
    return lookback(bars, period, as_of).select("symbol", "bar_date", "close")


def sma_partial_series(bars, period=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    b = _cut(bars, period, as_of)
    return b.select("symbol", "bar_date", "close", ind.sma_partial("close", 50).alias("ma50"),
                    ind.sma_partial("close", 200).alias("ma200"))


def sma_full_series(bars, period=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    b = _cut(bars, period, as_of)
    return b.select("symbol", "bar_date", "close", ind.sma_full("close", 5).alias("ma5"),
                    ind.sma_full("close", 20).alias("ma20"),
                    ind.sma_full("close", 50).alias("ma50"))


def gain_loss_series(bars, period=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ind.with_changes(_cut(bars, period, as_of)).select(
        "symbol", "bar_date", "close", "change", "gain", "loss")


def rsi_guarded_series(bars, period=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    b = ind.with_changes(_cut(bars, period, as_of))
    return b.select("symbol", "bar_date", "close", ind.rsi_guarded(14).alias("rsi"))


def rsi_strict_series(bars, period=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    b = ind.with_changes(_cut(bars, period, as_of))
    return b.select("symbol", "bar_date", "close", ind.rsi_strict(14).alias("rsi"))


def ema_series(bars, period=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ind.add_ema(_cut(bars, period, as_of), ["ema12", "ema26", "ema9"])


def macd_line_series(bars, period=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ind.add_ema(_cut(bars, period, as_of), ["macd_line"])


def macd_histogram_series(bars, period=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ind.add_ema(_cut(bars, period, as_of), ["macd_line", "macd_signal", "histogram"]).select(
        "symbol", "bar_date", "macd_line", "macd_signal", "histogram")


def simple_returns(bars, period=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    b = _cut(bars, period, as_of)
    return b.select("symbol", "bar_date", "close", ind.simple_return().alias("ret"))


def log_returns(bars, period=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    b = _cut(bars, period, as_of)
    return b.select("symbol", "bar_date", "close", ind.log_return().alias("log_ret"))


def volatility_partial_series(bars, period=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    b = _cut(bars, period, as_of).withColumn("log_ret", ind.log_return())
    return b.select("symbol", "bar_date", ind.volatility_partial("log_ret").alias("volatility"))


def volatility_full_series(bars, period=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    b = _cut(bars, period, as_of).withColumn("log_ret", ind.log_return())
    return b.select("symbol", "bar_date", ind.volatility_full("log_ret").alias("volatility"))


def forward_returns(bars, period=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    b = ind.with_forward_return(_cut(bars, period, as_of))
    return b.select("symbol", "bar_date", "close", "next_ret")


def direction_labels(bars, period=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    b = ind.with_forward_return(_cut(bars, period, as_of))
    return b.select("symbol", "bar_date", "next_ret", F.col("label").cast("int"))


# ---- expected-result SQL (DuckDB) over the raw ``daily_bars`` table, all history ------------

def _series_sql(select: str, inner: str = "") -> str:
    from tickerscope.operators.bars import curated_bars_sql
    return f"""
WITH bars AS (SELECT symbol, bar_date, close FROM ({curated_bars_sql()}) c),
x AS (SELECT *, close - lag(close) OVER w AS change,
             ln(close / lag(close) OVER w) AS log_ret,
             close / lag(close) OVER w - 1e0 AS ret
      FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)),
y AS (SELECT *, CASE WHEN change > 0 THEN change WHEN change IS NOT NULL THEN 0e0 END AS gain,
                CASE WHEN change < 0 THEN -change WHEN change IS NOT NULL THEN 0e0 END AS loss,
                lead(ret) OVER (PARTITION BY symbol ORDER BY bar_date) AS next_ret
      FROM x){inner}
SELECT {select} FROM y
WINDOW w5 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w14 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
       w200 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)"""


SMA_PARTIAL_SERIES_SQL = _series_sql(
    "symbol, bar_date, close, avg(close) OVER w50 AS ma50, avg(close) OVER w200 AS ma200")

SMA_FULL_SERIES_SQL = _series_sql(
    "symbol, bar_date, close, "
    "CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS ma5, "
    "CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma20, "
    "CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS ma50")

GAIN_LOSS_SERIES_SQL = _series_sql("symbol, bar_date, close, change, gain, loss")

RSI_GUARDED_SERIES_SQL = _series_sql(
    "symbol, bar_date, close, CASE WHEN count(change) OVER w14 = 14 THEN "
    "CASE WHEN avg(loss) OVER w14 = 0 THEN 1e2 "
    "ELSE 1e2 - 1e2 / (1e0 + (avg(gain) OVER w14) / (avg(loss) OVER w14)) END END AS rsi")

RSI_STRICT_SERIES_SQL = _series_sql(
    "symbol, bar_date, close, CASE WHEN count(change) OVER w14 = 14 THEN "
    "CASE WHEN avg(loss) OVER w14 > 0 "
    "THEN 1e2 - 1e2 / (1e0 + (avg(gain) OVER w14) / (avg(loss) OVER w14)) "
    "WHEN avg(gain) OVER w14 > 0 THEN 1e2 END END AS rsi")

SIMPLE_RETURNS_SQL = _series_sql("symbol, bar_date, close, ret")

LOG_RETURNS_SQL = _series_sql("symbol, bar_date, close, log_ret")

VOLATILITY_PARTIAL_SERIES_SQL = _series_sql(
    "symbol, bar_date, CASE WHEN count(log_ret) OVER w30 >= 2 "
    "THEN stddev_samp(log_ret) OVER w30 END AS volatility")

VOLATILITY_FULL_SERIES_SQL = _series_sql(
    "symbol, bar_date, CASE WHEN count(log_ret) OVER w30 = 30 "
    "THEN stddev_samp(log_ret) OVER w30 END AS volatility")

FORWARD_RETURNS_SQL = _series_sql("symbol, bar_date, close, next_ret")

DIRECTION_LABELS_SQL = _series_sql(
    "symbol, bar_date, next_ret, CAST(CASE WHEN next_ret > 3e-3 THEN 1 "
    "WHEN next_ret < -3e-3 THEN -1 WHEN next_ret IS NOT NULL THEN 0 END AS INTEGER) AS label")


def _ema_sql(select: str) -> str:
    """Recursive CTE of the three exponential averages and the MACD signal line."""
    from tickerscope.operators.bars import curated_bars_sql

    def k(span):
        a = 2.0 / (span + 1.0)
        return f"CAST({a!r} AS DOUBLE)", f"CAST({1.0 - a!r} AS DOUBLE)"
    (af, kf), (as_, ks), (ag, kg) = k(ind.FAST_SPAN), k(ind.SLOW_SPAN), k(ind.SIGNAL_SPAN)
    return f"""
WITH RECURSIVE b AS (
  SELECT symbol, bar_date, close, row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS t
  FROM ({curated_bars_sql()}) c),
e(symbol, t, bar_date, close, ema12, ema26, ema9, macd_signal) AS (
  SELECT symbol, t, bar_date, close, close, close, close, 0e0 FROM b WHERE t = 1
  UNION ALL
  SELECT b.symbol, b.t, b.bar_date, b.close,
         {kf} * e.ema12 + {af} * b.close, {ks} * e.ema26 + {as_} * b.close,
         {kg} * e.ema9 + {ag} * b.close,
         {kg} * e.macd_signal + {ag} * (({kf} * e.ema12 + {af} * b.close)
                                        - ({ks} * e.ema26 + {as_} * b.close))
  FROM e JOIN b ON b.symbol = e.symbol AND b.t = e.t + 1)
SELECT {select} FROM e"""


EMA_SERIES_SQL = _ema_sql("symbol, bar_date, close, ema12, ema26, ema9")

MACD_LINE_SERIES_SQL = _ema_sql("symbol, bar_date, close, ema12 - ema26 AS macd_line")

MACD_HISTOGRAM_SERIES_SQL = _ema_sql(
    "symbol, bar_date, ema12 - ema26 AS macd_line, macd_signal, "
    "(ema12 - ema26) - macd_signal AS histogram")
