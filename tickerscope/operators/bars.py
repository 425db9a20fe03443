"""Curating the raw price feed: one valid current bar per symbol and day.

The raw feed repeats rows, re-sends bars as late backfills or corrections and carries
unusable closes. Curation keeps, for each (normalised symbol, bar_date), the version
with the latest ``received_at``; if that version's close is NULL, NaN or not positive
the bar is absent (never an older version). The feed is hash-partitioned on ``symbol``
once, so the dedupe window and every later per-symbol window share one exchange. A
symbol holds at most one bar per trading day, so no partition grows with data volume
beyond one symbol's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerscope import DEFAULT_AS_OF
from tickerscope.functions.periods import bucket_start, check_interval, period_months
from tickerscope.functions.symbols import normalize_symbol

BAR_COLUMNS = ["symbol", "bar_date", "open", "high", "low", "close", "volume",
               "received_at", "feed"]
PRICE_COLUMNS = ["symbol", "bar_date", "open", "high", "low", "close", "volume"]


def _date(value) -> Column:
    return F.to_date(F.lit(str(value)))


def bad_close(close: Column) -> Column:
    """True for a close that cannot be used: NULL, NaN, zero or negative."""
    return close.isNull() | F.isnan(close) | (close <= 0)


def _nan_to_null(c: str) -> Column:
    return F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c)


def _versions(raw: DataFrame) -> DataFrame:
    """Distinct deliveries with their copy count, numbered newest first within their bar.

    Rows equal in (symbol, bar_date, received_at) are copies of one delivery. They are
    collapsed first by an aggregate on those keys, which combines map-side, so even a
    group of copies holding a large share of the feed never lands in one task; the
    per-column aggregates let the scan read only the columns a query uses. Versions of
    a bar are then ordered by ``received_at`` (and the close, for a stable pick) and
    hash-partitioned on ``symbol`` (one row per trading day and version), so later
    per-symbol windows reuse that exchange.
    """
    by_bar = Window.partitionBy("symbol", "bar_date")
    newest_first = by_bar.orderBy(F.col("received_at").desc(),
                                  F.col("close").desc_nulls_last())
    keys = ["symbol", "bar_date", "received_at"]
    values = [c for c in BAR_COLUMNS if c not in keys]
    distinct = raw.groupBy(*keys).agg(*[F.max(c).alias(c) for c in values],
                                      F.count(F.lit(1)).alias("_copies"))
    return (distinct.withColumn("symbol", normalize_symbol("symbol"))
            .repartition("symbol")
            .withColumn("_version", F.row_number().over(newest_first))
            .withColumn("_latest_at", F.max("received_at").over(by_bar)))


def _each_copy(deliveries: DataFrame, at_once: int) -> DataFrame:
    """One row per copy of each delivery, numbered from 0 in ``_copy``.

    A delivery with more than ``at_once`` copies is split into parts of that size, which
    spread over the cluster before they are written out.
    """
    few = deliveries.where(F.col("_copies") <= at_once).withColumn("_start", F.lit(0).cast("long"))
    parts = F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(at_once).cast("long"))
    many = (deliveries.where(F.col("_copies") > at_once).withColumn("_start", F.explode(parts))
            .repartition("symbol", "bar_date", "received_at", "_start"))
    last = F.least(F.col("_copies"), F.col("_start") + at_once) - 1
    return few.union(many).withColumn("_copy", F.explode(F.sequence(F.col("_start"), last)))


def label_feed(raw: DataFrame, as_of=DEFAULT_AS_OF, at_once: int = 1_000_000) -> DataFrame:
    """Every raw row with ``reason``: NULL for the kept row of its bar, else why it is unused.

    Reasons, first match wins: 'future' (bar_date after as_of), 'superseded' (a later
    version of the bar exists), 'bad_close' (latest version with an unusable close),
    'repeat' (a copy of the kept row beyond the first). The feed is read once: copies are
    collapsed to one delivery with their count, labelled, and written out again, in
    parts of ``at_once`` copies. The output has the input's row count; the symbol is
    normalised and the other columns are copied.
    """
    reason = (F.when(F.col("bar_date") > _date(as_of), F.lit("future"))
              .when(F.col("received_at") < F.col("_latest_at"), F.lit("superseded"))
              .when(F.max(F.when(F.col("_version") == 1, bad_close(F.col("close"))))
                    .over(Window.partitionBy("symbol", "bar_date")), F.lit("bad_close"))
              .when(F.col("_version") > 1, F.lit("repeat")))
    deliveries = _versions(raw).select(*BAR_COLUMNS, "_copies", reason.alias("_reason"))
    further = F.when(F.col("_copy") > 0, F.lit("repeat"))
    return _each_copy(deliveries, at_once).select(
        *BAR_COLUMNS, F.coalesce("_reason", further).alias("reason"))


def clean_bars(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The curated bar table as of a date: one row per (symbol, bar_date) <= as_of.

    Symbol normalised, the latest version of each bar kept if its close is usable, and
    NaN in open, high or low turned into NULL. Columns are those of the raw feed.
    """
    v = _versions(raw.where(F.col("bar_date") <= _date(as_of)))
    kept = v.where((F.col("_version") == 1) & ~bad_close(F.col("close")))
    return kept.select("symbol", "bar_date", _nan_to_null("open"), _nan_to_null("high"),
                       _nan_to_null("low"), "close", "volume", "received_at", "feed")


def bars_quarantine(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Raw rows the curated table does not use, with the reason (see :func:`label_feed`)."""
    labelled = label_feed(raw, as_of)
    return labelled.where(F.col("reason").isNotNull())


def feed_quality(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Raw feed rows per (symbol, feed, outcome): 'kept' or the quarantine reason.

    A data-quality summary of the price feed: how many deliveries each symbol's eod,
    backfill and correction feeds contributed and why the unused ones were set aside.
    Counts add up to the raw row count.
    """
    labelled = label_feed(raw, as_of)
    return (labelled.groupBy("symbol", "feed",
                             F.coalesce("reason", F.lit("kept")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("rows")))


def complete_bars(bars: DataFrame) -> DataFrame:
    """Curated bars whose five price and volume fields are all present."""
    return bars.dropna(how="any", subset=["open", "high", "low", "close", "volume"]).select(
        *PRICE_COLUMNS)


def lookback(bars: DataFrame, period: str | None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bars with ``as_of - period < bar_date <= as_of``; ``None`` keeps all history.

    Calendar arithmetic clamps to the month end (2024-02-29 minus 1y is 2023-02-28).
    An invalid period raises before any job runs.
    """
    end = _date(as_of)
    if period is None:
        return bars.where(F.col("bar_date") <= end)
    months = period_months(period)
    return bars.where((F.col("bar_date") > F.add_months(end, -months))
                      & (F.col("bar_date") <= end))


def market_snapshot(bars: DataFrame) -> DataFrame:
    """Latest curated bar per symbol: bar_date, last_close, open, high, low, volume.

    A per-symbol ``max_by`` aggregate, so each task keeps one row per symbol and the
    exchange carries partial results only.
    """
    latest = F.max_by(F.struct("bar_date", "close", "open", "high", "low", "volume"),
                      "bar_date")
    return (bars.groupBy("symbol").agg(latest.alias("b"))
            .select("symbol", "b.bar_date", F.col("b.close").alias("last_close"),
                    "b.open", "b.high", "b.low", "b.volume"))


def resample(bars: DataFrame, interval: str = "1d") -> DataFrame:
    """Bars per symbol and bucket: Monday weeks ('1wk'), calendar months ('1mo') or days.

    open is the earliest bar's open, close the latest bar's close, high and low the
    extremes of the non-NULL values, volume the sum of non-NULL volumes (NULL if none).
    """
    check_interval(interval)
    b = bars.withColumn("bucket_start", bucket_start(F.col("bar_date"), interval))
    return (b.groupBy("symbol", "bucket_start")
            .agg(F.min_by("open", "bar_date").alias("open"),
                 F.max("high").alias("high"),
                 F.min("low").alias("low"),
                 F.max_by("close", "bar_date").alias("close"),
                 F.sum("volume").alias("volume"),
                 F.count(F.lit(1)).cast("int").alias("bars")))


# ---- expected-result SQL (DuckDB) over the raw ``daily_bars`` table ------------------------

def curated_bars_sql(as_of=DEFAULT_AS_OF) -> str:
    """SELECT of the curated bars as of a date, for use as a CTE body."""
    from tickerscope.functions.symbols import normalize_symbol_sql
    return f"""
    SELECT symbol, bar_date,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           close, volume, received_at, feed
    FROM (
      SELECT *, row_number() OVER (
               PARTITION BY symbol, bar_date
               ORDER BY received_at DESC, close DESC NULLS LAST) AS version
      FROM (SELECT {normalize_symbol_sql('symbol')} AS symbol, bar_date, open, high, low,
                   close, volume, received_at, feed
            FROM daily_bars WHERE bar_date <= DATE '{as_of}') raw
    ) v
    WHERE version = 1 AND close IS NOT NULL AND NOT isnan(close) AND close > 0"""


CURATED_BARS_SQL = f"SELECT * FROM ({curated_bars_sql()}) curated"

CURATED_BARS_ALL_DATES_SQL = f"SELECT * FROM ({curated_bars_sql('9999-12-31')}) curated"

COMPLETE_BARS_SQL = f"""
SELECT symbol, bar_date, open, high, low, close, volume FROM ({curated_bars_sql()}) c
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND volume IS NOT NULL"""

LOOKBACK_BARS_ONE_YEAR_SQL = f"""
SELECT symbol, bar_date, open, high, low, close, volume FROM ({curated_bars_sql()}) c
WHERE bar_date > DATE '{DEFAULT_AS_OF}' - INTERVAL 12 MONTH"""

MARKET_SNAPSHOT_SQL = f"""
SELECT symbol, bar_date, close AS last_close, open, high, low, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC) AS r
  FROM ({curated_bars_sql()}) c) x
WHERE r = 1"""

def _resampled_sql(unit: str) -> str:
    return f"""
SELECT symbol, CAST(date_trunc('{unit}', bar_date) AS DATE) AS bucket_start,
       arg_min_null(open, bar_date) AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, bar_date) AS close, sum(volume) AS volume,
       CAST(count(*) AS INTEGER) AS bars
FROM ({curated_bars_sql()}) c GROUP BY 1, 2"""


WEEKLY_BARS_SQL = _resampled_sql("week")
MONTHLY_BARS_SQL = _resampled_sql("month")


def _quarantine_sql(as_of=DEFAULT_AS_OF) -> str:
    from tickerscope.functions.symbols import normalize_symbol_sql
    return f"""
SELECT symbol, bar_date, open, high, low, close, volume, received_at, feed, reason FROM (
  SELECT *, CASE WHEN bar_date > DATE '{as_of}' THEN 'future'
                 WHEN received_at < latest_at THEN 'superseded'
                 WHEN newest_bad THEN 'bad_close'
                 WHEN version > 1 THEN 'repeat' END AS reason
  FROM (
    SELECT *, bool_or(version = 1 AND (close IS NULL OR isnan(close) OR close <= 0))
                OVER (PARTITION BY symbol, bar_date) AS newest_bad
    FROM (
      SELECT *, row_number() OVER (
               PARTITION BY symbol, bar_date
               ORDER BY received_at DESC, close DESC NULLS LAST) AS version,
             max(received_at) OVER (PARTITION BY symbol, bar_date) AS latest_at
      FROM (SELECT {normalize_symbol_sql('symbol')} AS symbol, bar_date, open, high, low,
                   close, volume, received_at, feed FROM daily_bars) raw) v) w) x
WHERE reason IS NOT NULL"""


BARS_QUARANTINE_SQL = _quarantine_sql()


def _feed_quality_sql(as_of=DEFAULT_AS_OF) -> str:
    body = _quarantine_sql(as_of).replace("WHERE reason IS NOT NULL", "")
    return f"""
SELECT symbol, feed, coalesce(reason, 'kept') AS outcome, count(*) AS rows
FROM ({body}) q GROUP BY ALL"""


FEED_QUALITY_SQL = _feed_quality_sql()
