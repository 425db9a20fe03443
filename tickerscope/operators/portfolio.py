"""Several symbols at once: how returns move together, simulated and least-risk portfolios.

A symbol's returns over a trading year are a short series, so series are packed into one row a
symbol and compared as matrices. Days are few as well: whatever is summed up over all symbols
by day fits one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerscope import DEFAULT_AS_OF
from tickerscope.functions.symbols import normalize_symbol
from tickerscope.operators import indicators as ind
from tickerscope.operators.audit import audit_dedupe
from tickerscope.operators.backtest import nearest_bars
from tickerscope.operators.bars import curated_bars_sql, lookback
from tickerscope.operators.compliance import restricted_flags

BLOCK_SYMBOLS = 512
MIN_COVERAGE = 0.9


# ---- correlations -----------------------------------------------------------------

def _pair_statistics(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of every row of ``a`` with every row of ``b``; NaN marks days
    without a return and pairs in which one series never changes."""
    has_a, has_b = (~np.isnan(x) for x in (a, b))
    x, y = np.nan_to_num(a), np.nan_to_num(b)
    has_a, has_b = has_a.astype(float), has_b.astype(float)
    days = has_a @ has_b.T
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_x, mean_y = x @ has_b.T / days, has_a @ y.T / days
        var_x, var_y = x**2 @ has_b.T / days - mean_x**2, has_a @ (y**2).T / days - mean_y**2
        correlation = (x @ y.T / days - mean_x * mean_y) / np.sqrt(var_x * var_y)
        # Where next to nothing is left of the squares, rounding decides: look at the values.
        flat = (days >= 2) & ((var_x <= 1e-9 * (mean_x**2 + var_x)) | (var_y <= 1e-9 * (mean_y**2 + var_y)))
    for i, j in zip(*np.nonzero(flat)):
        common = ~np.isnan(a[i]) & ~np.isnan(b[j])
        u, v = a[i][common], b[j][common]
        if np.ptp(u) == 0 or np.ptp(v) == 0:
            correlation[i, j] = np.nan
        else:
            u, v = u - u.mean(), v - v.mean()
            correlation[i, j] = u @ v / np.sqrt((u @ u) * (v @ v))
    return days, correlation


def return_correlations(bars: DataFrame, period: str | None = "1y", as_of=DEFAULT_AS_OF,
                        block_symbols: int = BLOCK_SYMBOLS) -> DataFrame:
    """Pearson correlation of daily log returns for every pair of symbols.

    Pairs need two days on which both have a return, and are judged on their common days.
    Symbols are dealt into blocks, and each task compares two blocks by matrix products, so the
    work per task is bounded however many symbols there are.
    """
    returns = (lookback(bars, period, as_of).select("symbol", "bar_date", "close")
               .withColumn("log_ret", ind.log_return()).where("log_ret is not null"))
    series = returns.groupBy("symbol").agg(
        F.collect_list(F.unix_date("bar_date")).alias("days"), F.collect_list("log_ret").alias("returns"))
    series = series.checkpoint()
    blocks = max(1, -(-series.count() // block_symbols))
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    dealt = series.withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("symbol").reset_index(drop=True)
        first = min(d[0] for d in map(np.sort, part["days"]))
        width = max(d.max() for d in part["days"]) - first + 1
        rows = np.full((len(part), width), np.nan)
        for k, (days, values) in enumerate(zip(part["days"], part["returns"])):
            rows[k, np.asarray(days) - first] = values
        a = np.flatnonzero(part["own"] == part["low"])
        b = np.flatnonzero(part["own"] == part["high"])
        days, correlation = _pair_statistics(rows[a], rows[b])
        # Within a block each pair comes up twice.
        wanted = (days >= 2) & ((a[:, None] < b) | (part["low"].iloc[0] != part["high"].iloc[0]))
        i, j = np.nonzero(wanted)
        names = part["symbol"].to_numpy()
        one, two = names[np.minimum(a[i], b[j])], names[np.maximum(a[i], b[j])]
        return pd.DataFrame({"symbol_a": one, "symbol_b": two, "common_days": days[i, j].astype("int32"),
                             "correlation": correlation[i, j]})
    return dealt.groupBy("low", "high").applyInPandas(
        compare, "symbol_a string, symbol_b string, common_days int, correlation double").withColumn(
        "correlation", F.nanvl("correlation", F.lit(None)))


# ---- simulation -------------------------------------------------------------------

def _held_days(states: DataFrame, bars: DataFrame, name: str) -> DataFrame:
    """Per trading day, the symbols held and the sum of their returns.

    ``states`` holds the days (symbol, day) after which a symbol's ``held`` changes or stays. Each
    holding adds one symbol on its first day and takes it away after its last, so days on which a
    held symbol has no bar count too.
    """
    until = F.lead("day").over(Window.partitionBy("symbol").orderBy("day"))
    first_bar = bars.groupBy("symbol").agg(F.min("bar_date").alias("first_bar"))
    spans = (states.withColumn("until", until).where("held").join(first_bar, "symbol")
             .select("symbol", F.date_add(F.greatest("day", "first_bar"), 1).alias("start"),
                     F.date_add("until", 1).alias("end"))
             .where("end is null or start < end"))
    changes = (spans.select(F.col("start").alias("bar_date"), F.lit(1).alias("change"))
               .unionByName(spans.where("end is not null").select(
                   F.col("end").alias("bar_date"), F.lit(-1).alias("change")))
               .groupBy("bar_date").agg(F.sum("change").alias("change")))
    days = bars.select("symbol", F.col("bar_date").alias("day"), "ret")
    state = states.select("symbol", F.col("day").alias("bar_date"), "held")
    gains = (nearest_bars(days.select("symbol", "day"), state, state="before").where("state.held")
             .join(days, ["symbol", "day"]).groupBy(F.col("day").alias("bar_date"))
             .agg(F.sum("ret").alias("gain")))
    trading = bars.select("bar_date").distinct().withColumn("trades", F.lit(True))
    running = Window.orderBy("bar_date").rowsBetween(Window.unboundedPreceding, 0)
    return (trading.join(changes, "bar_date", "full").join(gains, "bar_date", "left")
            .withColumn(f"{name}_held", F.coalesce(F.sum("change").over(running), F.lit(0)))
            .where("trades")
            .select("bar_date", f"{name}_held", F.coalesce(F.try_divide("gain", f"{name}_held"), F.lit(0.0))
                    .alias(f"{name}_return")))


def portfolio_simulation(audit: DataFrame, bars: DataFrame) -> DataFrame:
    """Day by day, a portfolio that follows passed BUY and SELL decisions, and a benchmark.

    A decision counts from the day after it was logged. The portfolio holds in equal parts every
    symbol whose latest such order is BUY, the benchmark every symbol with any decision; both
    need an earlier bar. Decisions are first reduced to the last one of a symbol and day.
    """
    decisions = (audit_dedupe(audit)
                 .select(normalize_symbol("symbol").alias("symbol"), "run_id", "logged_at", "signal",
                         "compliance_status", F.to_date("logged_at").alias("day"))
                 .where("symbol is not null"))
    bars = bars.select("symbol", "bar_date", "close").withColumn(
        "ret", F.coalesce(ind.simple_return(), F.lit(0.0)))
    orders = decisions.where("compliance_status = 'PASS' and signal in ('BUY', 'SELL')")
    latest = F.max_by(F.col("signal") == "BUY", F.struct("logged_at", "run_id", "signal"))
    portfolio = _held_days(orders.groupBy("symbol", "day").agg(latest.alias("held")), bars, "own")
    known = decisions.groupBy("symbol").agg(F.min("day").alias("day")).withColumn("held", F.lit(True))
    benchmark = _held_days(known, bars, "benchmark")
    running = Window.orderBy("bar_date").rowsBetween(Window.unboundedPreceding, 0)

    def value(column: str) -> Column:
        return F.product(F.col(column) + 1).over(running)
    first_order = orders.agg(F.min("day").alias("first_order"))
    return (portfolio.join(benchmark, "bar_date").join(first_order, F.col("bar_date") > F.col("first_order"))
            .select(F.col("bar_date").alias("trade_date"), F.col("own_held").cast("int").alias("positions"),
                    F.col("own_return").alias("daily_return"), value("own_return").alias("portfolio_value"),
                    "benchmark_return", value("benchmark_return").alias("benchmark_value")))


# ---- least risk -------------------------------------------------------------------

def least_variance_weights(returns: np.ndarray, tolerance: float = 1e-5) -> np.ndarray:
    """Weights from 0 that sum to 1 and give the columns' weighted sum the least variance.

    Keeps a set of columns in use, solves for them exactly, drops those that would turn negative
    and takes in the one that lowers the variance most, until none does.
    """
    centred = returns - returns.mean(axis=0)
    covariance = centred.T @ centred / max(len(returns) - 1, 1)
    ridge = 1e-12 * max(np.trace(covariance) / len(covariance), 1e-300)
    covariance = covariance + ridge * np.eye(len(covariance))
    weights = np.zeros(len(covariance))
    weights[int(np.argmin(np.diag(covariance)))] = 1.0
    for _ in range(20 * len(weights) + 100):
        slope = covariance @ weights
        variance = weights @ slope
        best = int(np.argmin(slope))
        if variance - slope[best] <= tolerance * variance:
            break
        used = np.flatnonzero((weights > 0) | (np.arange(len(weights)) == best))
        while True:
            solved = np.linalg.solve(covariance[np.ix_(used, used)], np.ones(len(used)))
            solved /= solved.sum()
            if (solved > 0).all():
                weights[:] = 0
                weights[used] = solved
                break
            now = weights[used]
            falling = solved < now
            step = np.min(now[falling & (solved <= 0)] / (now - solved)[falling & (solved <= 0)])
            moved = now + step * (solved - now)
            moved[(solved <= 0) & (moved <= 1e-15)] = 0
            weights[:] = 0
            weights[used] = moved / moved.sum()
            used = used[moved > 0]
    return weights / weights.sum()


def portfolio_optimization(tracked: DataFrame, bars: DataFrame, restricted: DataFrame,
                           as_of=DEFAULT_AS_OF, tolerance: float = 1e-4, batch: int = 64) -> DataFrame:
    """Weights of the least volatile portfolio of tracked symbols, and who can't be in it.

    Restricted symbols and those with bars on less than 90 % of the year's trading days are left
    out. Few symbols get a weight, at most about one for each day. The driver solves for the
    symbols in use; each pass over all series then looks for others that would lower the
    variance, until the possible gain is below ``tolerance`` of it.
    """
    symbols = restricted_flags(tracked, restricted)
    wanted = bars.join(symbols.select("symbol"), "symbol", "left_semi").select(
        "symbol", "bar_date", "close").withColumn("ret", F.coalesce(ind.simple_return(), F.lit(0.0)))
    window = lookback(wanted, "12mo", as_of)
    days = sorted(r[0] for r in window.select(F.unix_date("bar_date")).distinct().collect())
    count = len(days)
    packed = window.groupBy("symbol").agg(
        F.count("*").alias("bars"), F.map_from_entries(F.collect_list(
            F.struct(F.unix_date("bar_date"), "ret"))).alias("by_day"))
    grid = F.transform(F.array(*map(F.lit, days)) if days else F.array().cast("array<int>"),
                       lambda d: F.coalesce(F.element_at("by_day", d), F.lit(0.0)))
    coverage = F.coalesce(F.col("bars") / F.lit(max(count, 1)), F.lit(0.0))
    status = (F.when(F.col("restricted"), "restricted").when(F.col("coverage") < MIN_COVERAGE, "too_few_bars")
              .otherwise("ok"))
    rows = (symbols.join(packed, "symbol", "left").withColumn("coverage", coverage)
            .withColumn("status", status)
            .select("symbol", "status", "coverage",
                    F.when((F.col("status") == "ok") & F.lit(count >= 2), grid).alias("returns")).checkpoint())
    usable = rows.where("returns is not null").select("symbol", "returns")

    def measured(parts: Iterator[pd.DataFrame], market: np.ndarray) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                series = np.stack(part["returns"])
                yield pd.DataFrame({"symbol": part["symbol"], "returns": part["returns"],
                                    "slope": (series - series.mean(axis=1, keepdims=True)) @ market})
    schema = "symbol string, returns array<double>, slope double"
    spread = F.sqrt(F.expr("aggregate(returns, 0D, (a, x) -> a + x * x)"))
    used = {r.symbol: np.array(r.returns) for r in usable.orderBy(spread, "symbol").limit(batch).collect()}
    weights: dict[str, float] = {}
    while used:
        series = np.column_stack(list(used.values()))
        solved = least_variance_weights(series)
        weights = {s: float(w) for s, w in zip(used, solved) if w > 0}
        market = series @ solved
        market = (market - market.mean()) / (count - 1)
        variance = float((count - 1) * market @ market)
        best = (usable.mapInPandas(lambda parts, m=market: measured(parts, m), schema)
                .orderBy("slope", "symbol").limit(batch).collect())
        new = {r.symbol: np.array(r.returns) for r in best if r.symbol not in used and r.slope < variance}
        if not new or 2 * (variance - best[0].slope) <= tolerance * variance + 1e-12:
            break
        used = {s: used[s] for s in weights} | new
    total = sum(weights.values()) or 1.0
    chosen = rows.sparkSession.createDataFrame([(s, w / total) for s, w in weights.items()],
                                               "symbol string, chosen double")
    mean = F.expr("aggregate(returns, 0D, (a, x) -> a + x) / size(returns)")
    squares = F.expr("aggregate(returns, 0D, (a, x) -> a + (x - mean) * (x - mean))")
    return rows.withColumn("mean", mean).join(chosen, "symbol", "left").select(
        "symbol", "status", "coverage", F.sqrt(squares / F.lit(max(count - 1, 1))).alias("volatility"),
        F.when(F.col("returns").isNotNull(), F.coalesce("chosen", F.lit(0.0))).alias("weight"))


# ---- expected-result SQL (DuckDB) over the raw tables ---------------------------------------

RETURN_CORRELATIONS_SQL = f"""
WITH r AS (SELECT symbol, bar_date, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY bar_date)) AS x
           FROM ({curated_bars_sql()}) c WHERE bar_date > DATE '{DEFAULT_AS_OF}' - INTERVAL 12 MONTH)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, CAST(count(*) AS INTEGER) AS common_days,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM r a JOIN r b ON a.bar_date = b.bar_date AND a.symbol < b.symbol
WHERE a.x IS NOT NULL AND b.x IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""


def _simulation_sql() -> str:
    from tickerscope.functions.symbols import normalize_symbol_sql
    return f"""
WITH b AS (SELECT symbol, bar_date, coalesce(close / lag(close) OVER w - 1e0, 0e0) AS ret,
                  min(bar_date) OVER (PARTITION BY symbol) AS first_bar
           FROM ({curated_bars_sql()}) c WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)),
d AS (SELECT *, {normalize_symbol_sql('symbol')} AS s, CAST(timezone('UTC', logged_at) AS DATE) AS day
      FROM audit_log QUALIFY row_number() OVER (PARTITION BY run_id, symbol ORDER BY logged_at DESC) = 1),
o AS (SELECT * FROM d WHERE compliance_status = 'PASS' AND signal IN ('BUY', 'SELL')),
t AS (SELECT DISTINCT bar_date FROM b WHERE bar_date > (SELECT min(day) FROM o)),
f AS (SELECT DISTINCT symbol, first_bar FROM b),
h AS (SELECT t.bar_date, f.symbol, arg_max(o.signal, (o.logged_at, o.run_id, o.signal)) AS latest
      FROM t JOIN f ON f.first_bar < t.bar_date JOIN o ON o.s = f.symbol AND o.day < t.bar_date GROUP BY ALL),
k AS (SELECT DISTINCT t.bar_date, f.symbol
      FROM t JOIN f ON f.first_bar < t.bar_date JOIN d ON d.s = f.symbol AND d.day < t.bar_date),
p AS (SELECT h.bar_date, count(*) AS positions, avg(coalesce(ret, 0e0)) AS r
      FROM h LEFT JOIN b ON b.symbol = h.symbol AND b.bar_date = h.bar_date WHERE latest = 'BUY' GROUP BY ALL),
m AS (SELECT k.bar_date, avg(coalesce(ret, 0e0)) AS r
      FROM k LEFT JOIN b ON b.symbol = k.symbol AND b.bar_date = k.bar_date GROUP BY ALL)
SELECT t.bar_date AS trade_date, CAST(coalesce(positions, 0) AS INTEGER) AS positions,
       coalesce(p.r, 0e0) AS daily_return, product(1 + coalesce(p.r, 0e0)) OVER w AS portfolio_value,
       coalesce(m.r, 0e0) AS benchmark_return, product(1 + coalesce(m.r, 0e0)) OVER w AS benchmark_value
FROM t LEFT JOIN p USING (bar_date) LEFT JOIN m USING (bar_date) WINDOW w AS (ORDER BY t.bar_date)"""


PORTFOLIO_SIMULATION_SQL = _simulation_sql()
