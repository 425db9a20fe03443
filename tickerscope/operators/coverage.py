"""Data coverage per tracked symbol, and symbols the model cannot assess."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerscope import DEFAULT_AS_OF
from tickerscope.functions.symbols import distinct_symbols, normalize_symbol
from tickerscope.operators import compliance as comp
from tickerscope.operators.bars import lookback
from tickerscope.operators.filings import KEY_FORMS
from tickerscope.operators.news import end_of_day

# Fewest bars in the training window that still give two labelled rows to split.
MIN_MODEL_BARS = 33


def data_coverage(tracked: DataFrame, bars: DataFrame, articles: DataFrame,
                  filings: DataFrame, restricted: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per tracked symbol: curated bar span, news fetches, key filings and restriction.

    ``bars`` are curated bars as of ``as_of``. Counts are aggregates that combine
    map-side, so a symbol with a large share of the news is no hot spot.
    """
    symbols = distinct_symbols(tracked)
    span = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("int").alias("bars"), F.min("bar_date").alias("first_bar_date"),
        F.max("bar_date").alias("last_bar_date"))
    fetches = (articles.where(F.col("fetched_at") < end_of_day(as_of))
               .select(normalize_symbol("symbol").alias("symbol"), "fetch_id", "fetched_at")
               .groupBy("symbol").agg(F.count_distinct("fetch_id").alias("news_fetches"),
                                      F.max("fetched_at").alias("last_fetched_at")))
    key = (filings.where(F.col("form_type").isin(list(KEY_FORMS))
                         & (F.col("filed_at") < end_of_day(as_of)))
           .select(normalize_symbol("symbol").alias("symbol"), "filing_id")
           .groupBy("symbol").agg(F.count_distinct("filing_id").alias("key_filings")))
    out = (comp.flag_restricted(symbols, restricted)
           .join(span, "symbol", "left").join(fetches, "symbol", "left")
           .join(key, "symbol", "left"))
    return out.select(
        "symbol", F.coalesce("bars", F.lit(0)).alias("bars"), "first_bar_date",
        "last_bar_date", F.coalesce("news_fetches", F.lit(0)).alias("news_fetches"),
        "last_fetched_at", F.coalesce("key_filings", F.lit(0)).alias("key_filings"),
        "restricted")


def missing_symbols(tracked: DataFrame, bars: DataFrame, as_of=DEFAULT_AS_OF,
                    window: str = "24mo") -> DataFrame:
    """Tracked symbols with no curated bar ('no_bars') or too few in the training
    window ('too_few_bars'); ``bars`` are curated bars as of ``as_of``."""
    symbols = distinct_symbols(tracked)
    any_bar = bars.select("symbol").distinct().withColumn("_has", F.lit(True))
    recent = lookback(bars, window, as_of).groupBy("symbol").agg(
        F.count(F.lit(1)).cast("int").alias("_recent"))
    j = symbols.join(any_bar, "symbol", "left").join(recent, "symbol", "left")
    reason = (F.when(F.col("_has").isNull(), F.lit("no_bars"))
              .when(F.coalesce("_recent", F.lit(0)) < MIN_MODEL_BARS, F.lit("too_few_bars")))
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("symbol", F.when(F.col("_has").isNull(), F.lit(0))
                    .otherwise(F.coalesce("_recent", F.lit(0))).cast("int").alias("bars"),
                    "reason"))


# Fewest missing weekdays reported as a gap; raise it to keep only longer halts.
MIN_GAP_WEEKDAYS = 1
# A Monday, the origin of the weekday count below.
_MONDAY = "1970-01-05"


def _weekdays_through(day: F.Column) -> F.Column:
    """Weekdays from the origin Monday through ``day`` inclusive."""
    n = F.datediff(day, F.to_date(F.lit(_MONDAY)))
    return F.floor(n / 7) * 5 + F.least(n % 7 + 1, F.lit(5))


def bar_gaps(bars: DataFrame, min_weekdays: int = MIN_GAP_WEEKDAYS) -> DataFrame:
    """Absences in each symbol's curated history (holidays, trading halts, outages).

    One row per pair of consecutive bars with at least ``min_weekdays`` weekdays
    between them: the last bar before (gap_start), the first bar after (gap_end) and
    the weekdays missing. Indicator frames count bars, not days, so these are the
    places where a 50-bar mean spans more calendar time than it seems.
    """
    from tickerscope.operators.indicators import by_symbol
    prev = F.lag("bar_date").over(by_symbol())
    b = bars.select("symbol", "bar_date").withColumn("gap_start", prev)
    missing = (_weekdays_through(F.date_sub(F.col("bar_date"), 1))
               - _weekdays_through(F.col("gap_start")))
    return (b.withColumn("missing_weekdays", missing.cast("int"))
            .where(F.col("missing_weekdays") >= min_weekdays)
            .select("symbol", "gap_start", F.col("bar_date").alias("gap_end"),
                    "missing_weekdays"))


# ---- expected-result SQL (DuckDB) over the raw tables ---------------------------------------

def _coverage_sql() -> str:
    from tickerscope.functions.symbols import normalize_symbol_sql as ns
    from tickerscope.operators.bars import curated_bars_sql
    from tickerscope.operators.news import END_OF_AS_OF_SQL, _tracked_sql
    return f"""
WITH t AS ({_tracked_sql()}),
r AS (SELECT DISTINCT {ns('symbol')} AS symbol FROM restricted_symbols),
b AS (SELECT symbol, CAST(count(*) AS INTEGER) AS bars, min(bar_date) AS first_bar_date,
             max(bar_date) AS last_bar_date FROM ({curated_bars_sql()}) c GROUP BY symbol),
n AS (SELECT {ns('symbol')} AS symbol, count(DISTINCT fetch_id) AS news_fetches,
             max(fetched_at) AS last_fetched_at
      FROM news_articles WHERE fetched_at < {END_OF_AS_OF_SQL} GROUP BY 1),
f AS (SELECT {ns('symbol')} AS symbol, count(DISTINCT filing_id) AS key_filings
      FROM filings WHERE form_type IN ('10-K', '10-Q', '8-K') AND filed_at < {END_OF_AS_OF_SQL}
      GROUP BY 1)
SELECT t.symbol, coalesce(b.bars, 0) AS bars, b.first_bar_date, b.last_bar_date,
       coalesce(n.news_fetches, 0) AS news_fetches, n.last_fetched_at,
       coalesce(f.key_filings, 0) AS key_filings, r.symbol IS NOT NULL AS restricted
FROM t LEFT JOIN b USING (symbol) LEFT JOIN n USING (symbol) LEFT JOIN f USING (symbol)
LEFT JOIN r USING (symbol)"""


def _missing_sql() -> str:
    from tickerscope.operators.bars import curated_bars_sql
    from tickerscope.operators.news import _tracked_sql
    return f"""
WITH t AS ({_tracked_sql()}),
c AS (SELECT symbol, count(*) AS all_bars,
             count(*) FILTER (WHERE bar_date > DATE '{DEFAULT_AS_OF}' - INTERVAL 24 MONTH)
               AS recent
      FROM ({curated_bars_sql()}) x GROUP BY symbol)
SELECT t.symbol, CAST(coalesce(c.recent, 0) AS INTEGER) AS bars,
       CASE WHEN c.all_bars IS NULL THEN 'no_bars' ELSE 'too_few_bars' END AS reason
FROM t LEFT JOIN c USING (symbol)
WHERE c.all_bars IS NULL OR c.recent < {MIN_MODEL_BARS}"""


DATA_COVERAGE_SQL = _coverage_sql()
MISSING_SYMBOLS_SQL = _missing_sql()


def _bar_gaps_sql() -> str:
    from tickerscope.operators.bars import curated_bars_sql

    def w(day: str) -> str:
        n = f"date_diff('day', DATE '{_MONDAY}', {day})"
        return f"(({n}) // 7 * 5 + least(({n}) % 7 + 1, 5))"
    return f"""
SELECT symbol, gap_start, gap_end, CAST(missing AS INTEGER) AS missing_weekdays FROM (
  SELECT symbol, lag(bar_date) OVER (PARTITION BY symbol ORDER BY bar_date) AS gap_start,
         bar_date AS gap_end,
         {w("CAST(bar_date - INTERVAL 1 DAY AS DATE)")}
           - {w("lag(bar_date) OVER (PARTITION BY symbol ORDER BY bar_date)")} AS missing
  FROM ({curated_bars_sql()}) c) g
WHERE missing >= {MIN_GAP_WEEKDAYS}"""


BAR_GAPS_SQL = _bar_gaps_sql()
