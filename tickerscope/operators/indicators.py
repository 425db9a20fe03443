"""Per-bar technical indicators over curated bars, one series per symbol.

Everything is a built-in window function over ``partitionBy(symbol).orderBy(bar_date)`` with
row frames, so frames count bars, not calendar days. A symbol's history is bounded by its
trading days, so a group never grows with data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerscope.functions.rules import direction_label

def by_symbol() -> Window:
    """Bars of one symbol in date order."""
    return Window.partitionBy("symbol").orderBy("bar_date")

# Spans of the fast, slow and signal exponential averages of MACD.
FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN = 12, 26, 9


def trailing(n: int) -> Window:
    """The current bar and the n - 1 bars before it."""
    return by_symbol().rowsBetween(-(n - 1), 0)


def sma_partial(close: str, n: int) -> Column:
    """Mean of up to n trailing closes, defined from the first bar."""
    return F.avg(close).over(trailing(n))


def sma_full(close: str, n: int) -> Column:
    """Mean of exactly n trailing closes; NULL until n exist."""
    return F.when(F.count(close).over(trailing(n)) == n, F.avg(close).over(trailing(n)))


def with_changes(bars: DataFrame) -> DataFrame:
    """Adds ``change`` (close minus previous close) and its ``gain`` / ``loss`` parts."""
    change = F.col("close") - F.lag("close").over(by_symbol())
    return (bars.withColumn("change", change)
            .withColumn("gain", F.when(F.col("change") > 0, F.col("change"))
                        .when(F.col("change").isNotNull(), F.lit(0.0)))
            .withColumn("loss", F.when(F.col("change") < 0, -F.col("change"))
                        .when(F.col("change").isNotNull(), F.lit(0.0))))


def _rsi_means(n: int):
    frame = trailing(n)
    full = F.count("change").over(frame) == n
    return full, F.avg("gain").over(frame), F.avg("loss").over(frame)


def rsi_guarded(n: int = 14) -> Column:
    """Simple-mean RSI; zero mean loss gives 100 even when the mean gain is 0.

    Needs ``with_changes`` columns; NULL until n changes exist (bar n + 1).
    """
    full, g, l = _rsi_means(n)
    value = F.when(l == 0, F.lit(100.0)).otherwise(
        F.lit(100.0) - F.try_divide(F.lit(100.0), F.lit(1.0) + F.try_divide(g, l)))
    return F.when(full, value)


def rsi_strict(n: int = 14) -> Column:
    """Simple-mean RSI that is NULL for a flat window (zero mean gain and loss)."""
    full, g, l = _rsi_means(n)
    value = (F.when(l > 0, F.lit(100.0) - F.try_divide(F.lit(100.0),
                                                       F.lit(1.0) + F.try_divide(g, l)))
             .when(g > 0, F.lit(100.0)))
    return F.when(full, value)


def simple_return() -> Column:
    return F.try_divide(F.col("close"), F.lag("close").over(by_symbol())) - F.lit(1.0)


def log_return() -> Column:
    return F.ln(F.try_divide(F.col("close"), F.lag("close").over(by_symbol())))


def volatility_partial(log_ret: str, n: int = 30) -> Column:
    """Sample deviation of up to n trailing log returns; NULL under two returns."""
    frame = trailing(n)
    return F.when(F.count(log_ret).over(frame) >= 2, F.stddev_samp(log_ret).over(frame))


def volatility_full(log_ret: str, n: int = 30) -> Column:
    """Sample deviation of exactly n trailing log returns."""
    frame = trailing(n)
    return F.when(F.count(log_ret).over(frame) == n, F.stddev_samp(log_ret).over(frame))


def with_forward_return(bars: DataFrame) -> DataFrame:
    """Adds ``ret``, ``next_ret`` (next bar's simple return) and the direction ``label``."""
    return (bars.withColumn("ret", simple_return())
            .withColumn("next_ret", F.lead("ret").over(by_symbol()))
            .withColumn("label", direction_label("next_ret")))


# ---- exponential averages -------------------------------------------------------

# Bars after which an exponential average has forgotten all before, to double precision: the
# weight of what lies further back is under 1e-17 for every span up to SLOW_SPAN.
EMA_BLOCK = 512
EMA_COLUMNS = ["ema12", "ema26", "ema9", "macd_line", "macd_signal", "histogram"]


def _with_ema(bars: DataFrame, **averages: tuple[str, int]) -> DataFrame:
    """Adds exponential averages: e = x at the first bar, then (1 - a) e + a x with
    a = 2 / (span + 1), for each ``name=(column, span)``.

    Unrolled, an average is a sum of values with falling weights. Running sums add these up
    within blocks of bars, weights counted from the block's start so that they stay in range,
    and each block then takes over the end of the block before it.
    """
    at = F.row_number().over(by_symbol()) - 1
    out = bars.withColumn("_bar", at).withColumn("_block", F.floor(F.col("_bar") / EMA_BLOCK))
    offset = F.col("_bar") % EMA_BLOCK
    block = (Window.partitionBy("symbol", "_block").orderBy("bar_date")
             .rowsBetween(Window.unboundedPreceding, 0))
    keep = {name: 1.0 - 2.0 / (span + 1.0) for name, (_, span) in averages.items()}

    def weighted(name: str) -> Column:
        value = F.col(averages[name][0]) * F.when(F.col("_bar") == 0, 1.0).otherwise(1.0 - keep[name])
        return F.sum(value * F.pow(F.lit(keep[name]), -offset)).over(block)
    out = out.withColumns({name: weighted(name) * F.pow(F.lit(keep[name]), offset) for name in averages})
    before = by_symbol().rowsBetween(Window.unboundedPreceding, -1)

    def carried(name: str) -> Column:
        ends = F.last(F.when(offset == EMA_BLOCK - 1, F.col(name)), ignorenulls=True).over(before)
        return F.coalesce(ends, F.lit(0.0)) * F.pow(F.lit(keep[name]), offset + 1)
    return out.withColumns({name: F.col(name) + carried(name) for name in averages}).drop("_bar", "_block")


def add_ema(bars: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``bars`` with EMA12, EMA26, EMA9 of closes and MACD line, signal and histogram.

    Each series is seeded with its input's first value, so the MACD signal starts at 0. All of
    it are windows over the symbol's bars, so nothing is shuffled again.
    """
    wanted = columns or EMA_COLUMNS
    line = any(c.startswith("macd") or c == "histogram" for c in wanted)
    spans = {"ema12": FAST_SPAN, "ema26": SLOW_SPAN, "ema9": SIGNAL_SPAN}
    out = _with_ema(bars, **{name: ("close", span) for name, span in spans.items()
                             if name in wanted or line and name != "ema9"})
    if line:
        out = out.withColumn("macd_line", F.col("ema12") - F.col("ema26"))
    if "macd_signal" in wanted or "histogram" in wanted:
        out = _with_ema(out, macd_signal=("macd_line", SIGNAL_SPAN))
        out = out.withColumn("histogram", F.col("macd_line") - F.col("macd_signal"))
    return out.select(*bars.columns, *wanted)
