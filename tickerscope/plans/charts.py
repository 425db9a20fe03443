"""Price charts: closes over a trailing period at daily, weekly or monthly bars with
full 20- and 50-bar moving averages, for one setting or for every chart request.

Charts of one symbol overlap: they differ in where they start and end, not in the bars and
averages between. The series of a symbol and interval is therefore computed once, with what
tells for each bar whether a chart shows it, and every request cuts its chart out of it.
Requests are dealt into slots by their id, as many as a series has requests for, so the
answers for a popular symbol are written by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerscope import DEFAULT_AS_OF
from tickerscope.functions.periods import (INTERVALS, bucket_start_col, check_interval, period_months,
                                           period_months_col)
from tickerscope.operators.bars import lookback

# Requests answered from one copy of a series.
REQUESTS_PER_SLOT = 64


def _with_averages(series: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("bar_date")

    def full(n: int):
        frame = w.rowsBetween(-(n - 1), 0)
        return F.when(F.count("close").over(frame) == n, F.avg("close").over(frame))

    return series.withColumn("ma20", full(20)).withColumn("ma50", full(50))


def _buckets(bars: DataFrame, keys: list[str], interval) -> DataFrame:
    """Per key and bucket, the bucket start and the close of its latest bar."""
    b = bars.withColumn("bucket", bucket_start_col(F.col("bar_date"), interval))
    return (b.groupBy(*keys, "bucket")
            .agg(F.max_by("close", "bar_date").alias("close"))
            .withColumnRenamed("bucket", "bar_date"))


def price_chart(bars: DataFrame, period: str = "2y", interval: str = "1d",
                as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per symbol and bar (or week / month bucket) of the trailing period."""
    period_months(period)
    check_interval(interval)
    cut = lookback(bars, period, as_of)
    if interval == "1d":
        series = cut.select("symbol", "bar_date", "close")
    else:
        series = _buckets(cut, ["symbol"], F.lit(interval))
    return _with_averages(series, ["symbol"]).select("symbol", "bar_date", "close", "ma20",
                                                     "ma50")


def _dated_series(bars: DataFrame) -> DataFrame:
    """Per symbol and interval, what a chart that ends at a bar shows for that bar's bucket.

    ``until`` is the next bar of the bucket, from which on that one is shown instead. An average
    over n buckets comes with the last bar of the first of them (``since20``, ``since50``): a chart
    that starts before it holds all n.
    """
    key = ["symbol", "bar_interval"]
    by_date = Window.partitionBy(*key).orderBy("bar_date")
    by_bucket = Window.partitionBy(*key).orderBy("_no")
    following = F.lead(F.struct("_bucket", "bar_date")).over(by_date)
    rows = (bars.select("symbol", "bar_date", "close", F.explode(F.lit(list(INTERVALS))).alias("bar_interval"))
            .withColumn("_bucket", bucket_start_col(F.col("bar_date"), F.col("bar_interval")))
            .withColumn("_next", following)
            .withColumn("until", F.when(F.col("_next._bucket") == F.col("_bucket"), F.col("_next.bar_date")))
            .withColumn("_no", F.dense_rank().over(Window.partitionBy(*key).orderBy("_bucket"))))
    last_close = F.when(F.col("until").isNull(), F.col("close"))
    for n in (20, 50):
        earlier = F.sum(last_close).over(by_bucket.rangeBetween(-(n - 1), -1))
        rows = (rows.withColumn(f"ma{n}", (earlier + F.col("close")) / n)
                .withColumn(f"since{n}", F.max("bar_date").over(by_bucket.rangeBetween(-(n - 1), -(n - 1)))))
    return rows.select(*key, "bar_date", "close", "until", "ma20", "since20", "ma50", "since50")


def chart_requests(valid: DataFrame, bars: DataFrame) -> DataFrame:
    """price_chart rows for every valid chart request, as of its UTC request date.

    ``valid`` holds validated requests (status 'ok'); ``bars`` curated bars of all dates.
    """
    key = ["symbol", "bar_interval"]
    as_of = F.to_date("requested_at")
    req = (valid.where((F.col("status") == "ok") & (F.col("action") == "chart"))
           .select("request_id", *key, as_of.alias("_end"),
                   F.add_months(as_of, -period_months_col(F.col("period"))).alias("_start")))
    slots = req.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / REQUESTS_PER_SLOT).alias("_slots"))
    dealt = (req.join(slots, key)
             .withColumn("_slot", F.pmod(F.xxhash64("request_id"), F.col("_slots"))).drop("_slots"))
    shown = ["bar_date", "close", "until", "ma20", "since20", "ma50", "since50"]
    series = (_dated_series(bars).groupBy(*key).agg(F.collect_list(F.struct(*shown)).alias("_bars"))
              .join(slots, key)
              .select(*key, "_bars", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_slots") - 1)).alias("_slot")))
    # Only requests and series are shuffled; the rows of a chart are made where they are returned.
    rows = (dealt.join(series, [*key, "_slot"])
            .select("request_id", *key, "_start", "_end", F.inline("_bars"))
            .where((F.col("bar_date") > F.col("_start")) & (F.col("bar_date") <= F.col("_end"))
                   & (F.col("until").isNull() | (F.col("until") > F.col("_end")))))
    return rows.select(
        "request_id", "symbol", bucket_start_col(F.col("bar_date"), F.col("bar_interval")).alias("bar_date"),
        "close", *[F.when(F.col(f"since{n}") > F.col("_start"), F.col(f"ma{n}")).alias(f"ma{n}") for n in (20, 50)])


# ---- expected-result SQL (DuckDB) over the raw tables ---------------------------------------

def _price_chart_sql(as_of=DEFAULT_AS_OF) -> str:
    from tickerscope.operators.bars import curated_bars_sql
    return f"""
SELECT symbol, bar_date, close,
       CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma20,
       CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS ma50
FROM ({curated_bars_sql(as_of)}) c
WHERE bar_date > DATE '{as_of}' - INTERVAL 24 MONTH
WINDOW w20 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)"""


PRICE_CHART_TWO_YEARS_DAILY_SQL = _price_chart_sql()


def _chart_requests_sql() -> str:
    from tickerscope.operators.bars import curated_bars_sql
    from tickerscope.operators.requests import REQUEST_VALIDATION_SQL
    return f"""
WITH v AS (SELECT request_id, symbol, bar_interval, CAST(timezone('UTC', requested_at) AS DATE) AS as_of,
                  CASE WHEN period LIKE '%mo'
                       THEN CAST(regexp_extract(period, '^([0-9]+)mo$', 1) AS INTEGER)
                       ELSE 12 * CAST(regexp_extract(period, '^([0-9]+)y$', 1) AS INTEGER)
                  END AS months
           FROM ({REQUEST_VALIDATION_SQL}) r WHERE status = 'ok' AND action = 'chart'),
b AS ({curated_bars_sql('9999-12-31')}),
w AS (SELECT v.request_id, v.symbol, b.bar_date, b.close,
             CASE v.bar_interval WHEN '1wk' THEN CAST(date_trunc('week', b.bar_date) AS DATE)
                                 WHEN '1mo' THEN CAST(date_trunc('month', b.bar_date) AS DATE)
                                 ELSE b.bar_date END AS bucket
      FROM v JOIN b ON b.symbol = v.symbol AND b.bar_date <= v.as_of
                   AND b.bar_date > v.as_of - to_months(v.months)),
s AS (SELECT request_id, symbol, bucket AS bar_date, arg_max(close, bar_date) AS close
      FROM w GROUP BY ALL)
SELECT request_id, symbol, bar_date, close,
       CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma20,
       CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS ma50
FROM s
WINDOW w20 AS (PARTITION BY request_id ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY request_id ORDER BY bar_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)"""


CHART_REQUESTS_SQL = _chart_requests_sql()
