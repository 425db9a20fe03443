"""What prices did around recorded decisions and filings, and which decisions need a rerun.

Events meet prices through an as-of join that never pairs an event with a symbol's whole
history: the distinct days on which a symbol has events are merged into its bars in date
order, and a running window carries the nearest bar to each day. Such a group holds at most
two rows for each calendar day, however many events a symbol has; the events themselves
are joined back by symbol and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerscope import DEFAULT_AS_OF
from tickerscope.functions.rules import direction_label
from tickerscope.functions.symbols import normalize_symbol
from tickerscope.operators import indicators as ind
from tickerscope.operators.audit import audit_dedupe
from tickerscope.operators.bars import curated_bars_sql
from tickerscope.operators.filings import key_filings

HISTORY_MONTHS = 24


def nearest_bars(days: DataFrame, bars: DataFrame, **wanted: str) -> DataFrame:
    """Adds bars near each (symbol, day), one struct column for each keyword.

    Its value says which bar: the latest one ``"until"`` the day (the day included) or
    ``"before"`` it, or the first one ``"after"`` it. ``days`` holds distinct pairs; ``bars`` at
    most one row for each symbol and bar_date. Without such a bar the column is NULL.
    """
    bar = F.struct(*bars.drop("symbol").columns)
    number = F.unix_date("day")
    merged = (bars.select("symbol", F.col("bar_date").alias("day"), bar.alias("_bar"))
              .unionByName(days.select("symbol", "day"), allowMissingColumns=True))

    def nearest(which: str) -> Column:
        # The days after come first in falling order, so every frame only ever grows.
        by_day = Window.partitionBy("symbol").orderBy(-number if which == "after" else number)
        last = 0 if which == "until" else -1
        return F.last("_bar", ignorenulls=True).over(
            by_day.rangeBetween(Window.unboundedPreceding, last))
    found = merged.select("symbol", "day", "_bar",
                          *[nearest(which).alias(name) for name, which in wanted.items()])
    return found.where(F.col("_bar").isNull()).drop("_bar")


def _event_days(events: DataFrame, moment: str) -> DataFrame:
    """Events with ``_symbol``, the normalised one, and ``day``, the UTC date of the moment."""
    return events.withColumn("_symbol", normalize_symbol("symbol")).withColumn(
        "day", F.to_date(moment))


def _with_nearest(events: DataFrame, bars: DataFrame, **wanted: str) -> DataFrame:
    days = events.where("_symbol is not null").select(F.col("_symbol").alias("symbol"), "day").distinct()
    near = nearest_bars(days, bars, **wanted).withColumnRenamed("symbol", "_symbol")
    return events.join(near, ["_symbol", "day"], "left")


def decision_outcomes(audit: DataFrame, bars: DataFrame, horizon: int = 1) -> DataFrame:
    """Every recorded decision with the return of the following ``horizon`` bars.

    ``base_date`` is the last bar up to the day of the decision. A signal is a hit if the price
    moved its way, or for HOLD stayed within the label's band. What needs a missing bar is NULL.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1 bar")
    later = F.lead(F.struct("bar_date", "close"), horizon).over(ind.by_symbol())
    prices = bars.select("symbol", "bar_date", "close").withColumn("later", later)
    decisions = audit_dedupe(audit).select("run_id", "symbol", "logged_at", "signal",
                                           "compliance_status")
    out = _with_nearest(_event_days(decisions, "logged_at"), prices, base="until")
    moved = F.try_divide("base.later.close", "base.close") - F.lit(1.0)
    out = out.withColumn("later_return", moved).withColumn("direction", direction_label("later_return"))
    expected = (F.when(F.col("signal") == "BUY", 1).when(F.col("signal") == "SELL", -1)
                .when(F.col("signal") == "HOLD", 0))
    return out.select("run_id", "symbol", "logged_at", "signal", "compliance_status",
                      F.col("base.bar_date").alias("base_date"),
                      F.col("base.later.bar_date").alias("outcome_date"), "later_return", "direction",
                      (F.col("direction") == expected).alias("hit"))


def filing_reactions(filings: DataFrame, bars: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Price move from the last bar before each key filing to the first one after its day.

    Covers annual, quarterly and current-event filings up to ``as_of``. ``volatility`` is the
    sample deviation of up to 30 daily log returns up to the bar before.
    """
    prices = (bars.select("symbol", "bar_date", "close").withColumn("log_ret", ind.log_return())
              .withColumn("volatility", ind.volatility_partial("log_ret")).drop("log_ret"))
    events = _event_days(key_filings(filings, as_of=as_of), "filed_at")
    out = _with_nearest(events, prices, before="before", after="after")
    return out.select("filing_id", F.col("_symbol").alias("symbol"), "form_type", "filed_at",
                      F.col("before.bar_date").alias("before_date"),
                      F.col("after.bar_date").alias("after_date"),
                      (F.try_divide("after.close", "before.close") - F.lit(1.0)).alias("price_move"),
                      F.col("before.volatility").alias("volatility"))


def outdated_decisions(audit: DataFrame, raw_bars: DataFrame,
                       history_months: int = HISTORY_MONTHS) -> DataFrame:
    """Every recorded decision with the bars that arrived or changed only after it was logged.

    Counts the bars of the ``history_months`` before the decision's day whose first delivery
    (``late_bars``) or only a later one (``revised_bars``) came after ``logged_at``. A bar can
    affect decisions between its date and its last delivery. Most bars arrive on their own day
    and drop out at once; the rest meet decisions by symbol and month.
    """
    decisions = audit_dedupe(audit).select("run_id", "symbol", "logged_at", "signal")
    deliveries = (raw_bars.groupBy("symbol", "bar_date")
                  .agg(F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))
                  .groupBy(normalize_symbol("symbol").alias("_symbol"), "bar_date")
                  .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")))
    first = F.date_add("bar_date", 1)
    end = F.least(F.to_date("last_at"), F.add_months("bar_date", history_months + 1))
    months = F.sequence(F.trunc(first, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))
    open_bars = deliveries.where(end >= first).withColumn("month", F.explode(months))
    day = F.to_date("logged_at")
    keyed = decisions.select("run_id", "symbol", "logged_at", normalize_symbol("symbol").alias("_symbol"),
                             F.trunc(day, "month").alias("month"))
    affected = keyed.join(open_bars, ["_symbol", "month"]).where(
        (F.col("last_at") > F.col("logged_at")) & (F.col("bar_date") < day)
        & (F.col("bar_date") > F.add_months(day, -history_months)))
    is_late = F.col("first_at") > F.col("logged_at")
    counts = affected.groupBy("run_id", "symbol").agg(
        F.count_if(is_late).alias("late_bars"), F.count_if(~is_late).alias("revised_bars"),
        F.min("bar_date").alias("first_affected_date"))
    return decisions.join(counts, ["run_id", "symbol"], "left").select(
        "run_id", "symbol", "logged_at", "signal",
        F.coalesce("late_bars", F.lit(0)).alias("late_bars"),
        F.coalesce("revised_bars", F.lit(0)).alias("revised_bars"), "first_affected_date",
        F.col("first_affected_date").isNotNull().alias("outdated"))


# ---- expected-result SQL (DuckDB) over the raw tables ---------------------------------------

def _norm(expr: str) -> str:
    from tickerscope.functions.symbols import normalize_symbol_sql
    return normalize_symbol_sql(expr)


_DECISIONS_SQL = f"""
SELECT run_id, symbol, logged_at, signal, compliance_status, {_norm('symbol')} AS s,
       CAST(timezone('UTC', logged_at) AS DATE) AS d
FROM audit_log QUALIFY row_number() OVER (PARTITION BY run_id, symbol ORDER BY logged_at DESC) = 1"""

DECISION_OUTCOMES_SQL = f"""
WITH d AS ({_DECISIONS_SQL}),
b AS (SELECT symbol AS s, bar_date, close, row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS t
      FROM ({curated_bars_sql()}) c),
m AS (SELECT d.*, (SELECT max(t) FROM b WHERE b.s = d.s AND b.bar_date <= d.d) AS t FROM d),
r AS (SELECT m.*, x.bar_date AS base_date, y.bar_date AS outcome_date,
             y.close / x.close - 1e0 AS later_return
      FROM m LEFT JOIN b x ON x.s = m.s AND x.t = m.t LEFT JOIN b y ON y.s = m.s AND y.t = m.t + 1),
l AS (SELECT *, CASE WHEN later_return > 3e-3 THEN 1 WHEN later_return < -3e-3 THEN -1
                     WHEN later_return IS NOT NULL THEN 0 END AS direction FROM r)
SELECT run_id, symbol, logged_at, signal, compliance_status, base_date, outcome_date, later_return,
       direction, direction = CASE signal WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1 WHEN 'HOLD' THEN 0 END AS hit
FROM l"""

FILING_REACTIONS_SQL = f"""
WITH p AS (SELECT symbol, bar_date, close, ln(close / lag(close) OVER w) AS lr
           FROM ({curated_bars_sql()}) c WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)),
v AS (SELECT *, CASE WHEN count(lr) OVER w >= 2 THEN stddev_samp(lr) OVER w END AS volatility FROM p
      WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)),
f AS (SELECT DISTINCT ON (filing_id) filing_id, {_norm('symbol')} AS symbol, form_type, filed_at,
             CAST(timezone('UTC', filed_at) AS DATE) AS d
      FROM filings WHERE form_type IN ('10-K', '10-Q', '8-K')),
m AS (SELECT f.*, (SELECT max(bar_date) FROM v WHERE v.symbol = f.symbol AND bar_date < d) AS before_date,
             (SELECT min(bar_date) FROM v WHERE v.symbol = f.symbol AND bar_date > d) AS after_date
      FROM f WHERE d <= DATE '{DEFAULT_AS_OF}')
SELECT m.filing_id, m.symbol, form_type, filed_at, before_date, after_date,
       a.close / b.close - 1e0 AS price_move, b.volatility
FROM m LEFT JOIN v b ON b.symbol = m.symbol AND b.bar_date = before_date
LEFT JOIN v a ON a.symbol = m.symbol AND a.bar_date = after_date"""

OUTDATED_DECISIONS_SQL = f"""
WITH d AS ({_DECISIONS_SQL}),
b AS (SELECT {_norm('symbol')} AS s, bar_date, min(received_at) AS first_at, max(received_at) AS last_at
      FROM daily_bars GROUP BY ALL),
c AS (SELECT run_id, symbol, count(*) FILTER (WHERE first_at > logged_at) AS late_bars,
             count(*) FILTER (WHERE first_at <= logged_at) AS revised_bars, min(bar_date) AS affected
      FROM d JOIN b ON b.s = d.s AND bar_date < d AND bar_date > d - INTERVAL {HISTORY_MONTHS} MONTH
                    AND last_at > logged_at GROUP BY ALL)
SELECT d.run_id, d.symbol, logged_at, signal, coalesce(late_bars, 0) AS late_bars,
       coalesce(revised_bars, 0) AS revised_bars, affected AS first_affected_date,
       affected IS NOT NULL AS outdated
FROM d LEFT JOIN c ON c.run_id = d.run_id AND c.symbol = d.symbol"""
