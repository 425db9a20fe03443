"""Risk snapshot per symbol: trailing means, RSI, MACD histogram, volatility, risk score.

The snapshot reads only the last 12 months of curated bars. It is one ``groupBy`` on
``symbol`` collecting a date-sorted close array (at most one year of trading days per
symbol), then array expressions evaluated in the JVM: slices for the trailing means,
index sequences for RSI and volatility, and an ``aggregate`` fold for the three
exponential averages, which restart at the window's first bar.

The history variant recomputes the snapshot as of every trading day in a range. That
needs a different 12-month window per day, so it runs as one grouped pandas pass per
symbol, vectorised across the days, rather than materialising a row per (day, bar).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerscope import DEFAULT_AS_OF
from tickerscope.functions import rules
from tickerscope.operators.bars import lookback
from tickerscope.operators.indicators import FAST_SPAN, SIGNAL_SPAN, SLOW_SPAN

SNAPSHOT_PERIOD = "12mo"


def _alpha(span: int) -> tuple[str, str]:
    a = 2.0 / (span + 1.0)
    return repr(a) + "D", repr(1.0 - a) + "D"


def _snapshot_exprs() -> dict[str, str]:
    """SQL over ``c`` (closes in date order) and ``n`` (their count)."""
    af, kf = _alpha(FAST_SPAN)
    a_s, ks = _alpha(SLOW_SPAN)
    ag, kg = _alpha(SIGNAL_SPAN)
    # The fold carries the fast and slow averages and the signal line; the signal is
    # seeded with the first MACD line value, which is 0.
    fold = (
        "aggregate(slice(c, 2, n - 1), "
        "named_struct('f', c[0], 's', c[0], 'g', 0D), "
        f"(st, x) -> named_struct('f', {kf} * st.f + {af} * x, "
        f"'s', {ks} * st.s + {a_s} * x, "
        f"'g', {kg} * st.g + {ag} * (({kf} * st.f + {af} * x) - ({ks} * st.s + {a_s} * x)))"
        ")")
    tail_mean = ("aggregate(slice(c, greatest(n - {k} + 1, 1), {k}), 0D, (a, x) -> a + x)"
                 " / least(n, {k})")
    gains = ("aggregate(sequence(n - 14, n - 1), 0D, (a, k) -> a + "
             "IF(c[k] - c[k - 1] > 0, c[k] - c[k - 1], 0D))")
    losses = ("aggregate(sequence(n - 14, n - 1), 0D, (a, k) -> a + "
              "IF(c[k] - c[k - 1] < 0, c[k - 1] - c[k], 0D))")
    # Log returns of the last up to 30 bars (0-based indices lo .. n - 1, lo >= 1).
    rets = "transform(sequence(greatest(n - 30, 1), n - 1), k -> ln(c[k] / c[k - 1]))"
    return {
        "ma50": tail_mean.format(k=50),
        "ma200": tail_mean.format(k=200),
        "g": f"IF(n >= 15, {gains} / 14D, NULL)",
        "l": f"IF(n >= 15, {losses} / 14D, NULL)",
        "fold": fold,
        "r": f"IF(n >= 3, {rets}, NULL)",
    }


def risk_snapshot(bars: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per symbol with bars in the 12 months to ``as_of``.

    Columns: symbol, bars, moving_average_50, moving_average_200, rsi, macd (histogram),
    volatility, risk_score.
    """
    e = _snapshot_exprs()
    window = lookback(bars, SNAPSHOT_PERIOD, as_of)
    closes = (window.groupBy("symbol")
              .agg(F.sort_array(F.collect_list(F.struct("bar_date", "close"))).alias("bc"))
              .select("symbol", F.col("bc.close").alias("c"))
              .withColumn("n", F.size("c")))
    stats = closes.select(
        "symbol", "n",
        F.expr(e["ma50"]).alias("moving_average_50"),
        F.expr(e["ma200"]).alias("moving_average_200"),
        F.expr(e["g"]).alias("g"), F.expr(e["l"]).alias("l"),
        F.expr(e["fold"]).alias("st"),
        F.expr(e["r"]).alias("r"))
    rsi = F.when(F.col("l") == 0, F.lit(100.0)).otherwise(
        F.lit(100.0) - F.try_divide(F.lit(100.0), F.lit(1.0) + F.try_divide("g", "l")))
    mean_r = F.expr("aggregate(r, 0D, (a, x) -> a + x) / size(r)")
    out = (stats
           .withColumn("rsi", F.when(F.col("g").isNotNull(), rsi))
           .withColumn("macd", (F.col("st.f") - F.col("st.s")) - F.col("st.g"))
           .withColumn("mean_r", mean_r)
           .withColumn("volatility", F.sqrt(F.expr(
               "aggregate(r, 0D, (a, x) -> a + (x - mean_r) * (x - mean_r)) / (size(r) - 1)"))))
    return out.select(
        "symbol", F.col("n").cast("int").alias("bars"), "moving_average_50",
        "moving_average_200", "rsi", "macd", "volatility",
        rules.risk_score("volatility", "rsi", "macd", "moving_average_50",
                         "moving_average_200").alias("risk_score"))


def risk_components(snapshot: DataFrame) -> DataFrame:
    """The four risk components behind each snapshot's score, and the score itself."""
    return snapshot.select(
        "symbol",
        rules.volatility_risk("volatility").alias("volatility_risk"),
        rules.rsi_risk("rsi").alias("rsi_risk"),
        rules.macd_risk("macd").alias("macd_risk"),
        rules.trend_risk("moving_average_50", "moving_average_200").alias("trend_risk"),
    ).withColumn("risk_score", rules.weighted_risk(
        F.col("volatility_risk"), F.col("rsi_risk"), F.col("macd_risk"), F.col("trend_risk")))


def feature_struct(snapshot_cols: str = "") -> F.Column:
    """The snapshot as the ``feature_data`` record of the audit trail."""
    p = snapshot_cols
    return F.struct(
        F.col(p + "symbol").alias("symbol"),
        F.col(p + "moving_average_50").alias("moving_average_50"),
        F.col(p + "moving_average_200").alias("moving_average_200"),
        F.col(p + "rsi").alias("rsi"), F.col(p + "macd").alias("macd"),
        F.col(p + "volatility").alias("volatility"),
        F.col(p + "risk_score").alias("risk_score"))


# ---- history: the snapshot as of every trading day -------------------------------

HISTORY_SCHEMA = ("symbol string, as_of date, bars int, moving_average_50 double, "
                  "moving_average_200 double, rsi double, macd double, volatility double")


def _history_group(pdf: pd.DataFrame, first_day, last_day) -> pd.DataFrame:
    pdf = pdf.sort_values("bar_date", kind="stable")
    dates = pd.to_datetime(pdf["bar_date"]).to_numpy(dtype="datetime64[D]")
    close = pdf["close"].to_numpy(dtype="float64")
    ends = np.nonzero((dates >= first_day) & (dates <= last_day))[0]
    if len(ends) == 0:
        return pd.DataFrame(columns=[c.split()[0] for c in HISTORY_SCHEMA.split(", ")])
    starts_at = (pd.DatetimeIndex(dates[ends]) - pd.DateOffset(months=12)).to_numpy(
        dtype="datetime64[D]")
    starts = np.searchsorted(dates, starts_at, side="right")
    counts = ends - starts + 1
    m = len(ends)
    ma50 = np.empty(m)
    ma200 = np.empty(m)
    rsi = np.full(m, np.nan)
    vol = np.full(m, np.nan)
    for i in range(m):
        s, t = starts[i], ends[i]
        c = close[s:t + 1]
        ma50[i] = c[-50:].sum() / min(len(c), 50)
        ma200[i] = c[-200:].sum() / min(len(c), 200)
        if len(c) >= 15:
            d = np.diff(c[-15:])
            g = np.where(d > 0, d, 0.0).sum() / 14.0
            l_ = np.where(d < 0, -d, 0.0).sum() / 14.0
            rsi[i] = 100.0 if l_ == 0 else 100.0 - 100.0 / (1.0 + g / l_)
        if len(c) >= 3:
            r = np.log(c[-31:][1:] / c[-31:][:-1])
            vol[i] = np.sqrt(((r - r.mean()) ** 2).sum() / (len(r) - 1))
    # Exponential averages restart at each day's window start; run all days at once.
    af, as_, ag = (2.0 / (k + 1.0) for k in (FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN))
    kf, ks, kg = 1.0 - af, 1.0 - as_, 1.0 - ag
    f = close[starts].copy()
    s_ = close[starts].copy()
    g_ = np.zeros(m)
    for j in range(1, int(counts.max())):
        active = j < counts
        x = close[np.minimum(starts + j, len(close) - 1)]
        nf = kf * f + af * x
        ns = ks * s_ + as_ * x
        ng = kg * g_ + ag * (nf - ns)
        f = np.where(active, nf, f)
        s_ = np.where(active, ns, s_)
        g_ = np.where(active, ng, g_)
    macd = (f - s_) - g_
    return pd.DataFrame({
        "symbol": pdf["symbol"].iloc[0], "as_of": dates[ends].astype("datetime64[D]"),
        "bars": counts.astype("int32"), "moving_average_50": ma50,
        "moving_average_200": ma200, "rsi": rsi, "macd": macd, "volatility": vol})


def risk_history(bars: DataFrame, first_day: str = "2026-01-01",
                 last_day: str = "2026-12-31") -> DataFrame:
    """The risk snapshot as of every day in [first_day, last_day] with a curated bar.

    Each day uses its own 12-month window, so the row for day d equals
    :func:`risk_snapshot` with ``as_of = d`` (the bars are curated once, with all
    corrections received so far).
    """
    lo = np.datetime64(first_day, "D")
    hi = np.datetime64(last_day, "D")
    needed = bars.where((F.col("bar_date") <= F.to_date(F.lit(last_day)))
                        & (F.col("bar_date") > F.add_months(F.to_date(F.lit(first_day)), -12)))

    def per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        return _history_group(pdf, lo, hi)

    hist = (needed.select("symbol", "bar_date", "close")
            .groupBy("symbol").applyInPandas(per_symbol, HISTORY_SCHEMA))
    nan_to_null = {c: F.nanvl(F.col(c), F.lit(None).cast("double"))
                   for c in ("rsi", "volatility")}
    return hist.withColumns(nan_to_null).withColumn(
        "risk_score", rules.risk_score("volatility", "rsi", "macd", "moving_average_50",
                                       "moving_average_200"))


# ---- expected-result SQL (DuckDB) over the raw ``daily_bars`` table -------------------------

def risk_score_sql(vol: str, rsi: str, macd: str, ma50: str, ma200: str) -> str:
    """DuckDB form of :func:`tickerscope.functions.rules.risk_score`."""
    v = f"(CASE WHEN {vol} / 5e-2 > 1 THEN 1e0 ELSE {vol} / 5e-2 END)"
    r = (f"(CASE WHEN {rsi} > 7e1 THEN ({rsi} - 7e1) / 3e1 "
         f"WHEN {rsi} < 3e1 THEN (3e1 - {rsi}) / 3e1 ELSE 0e0 END)")
    m = f"(CASE WHEN abs({macd}) / 2e0 > 1 THEN 1e0 ELSE abs({macd}) / 2e0 END)"
    t = f"(CASE WHEN {ma50} < {ma200} * (1e0 - 1e-12) THEN 1e0 ELSE 0e0 END)"
    return f"4e-1 * {v} + 2.5e-1 * {r} + 2e-1 * {m} + 1.5e-1 * {t}"


def _ema_recursion_sql(source: str, keys: tuple[str, ...] = ("symbol",)) -> str:
    """Recursive CTE ``e(<keys>, t, ema12, ema26, sig)`` over CTE ``source`` (keys, t, close)."""
    def k(span):
        a = 2.0 / (span + 1.0)
        return f"CAST({a!r} AS DOUBLE)", f"CAST({1.0 - a!r} AS DOUBLE)"
    (af, kf), (as_, ks), (ag, kg) = k(FAST_SPAN), k(SLOW_SPAN), k(SIGNAL_SPAN)
    cols = ", ".join(keys)
    picked = ", ".join(f"s.{c}" for c in keys)
    on = " AND ".join(f"s.{c} = e.{c}" for c in keys)
    return f"""e({cols}, t, ema12, ema26, sig) AS (
  SELECT {cols}, t, close, close, 0e0 FROM {source} WHERE t = 1
  UNION ALL
  SELECT {picked}, s.t, {kf} * e.ema12 + {af} * s.close, {ks} * e.ema26 + {as_} * s.close,
         {kg} * e.sig + {ag} * (({kf} * e.ema12 + {af} * s.close) - ({ks} * e.ema26 + {as_} * s.close))
  FROM e JOIN {source} s ON {on} AND s.t = e.t + 1)"""


def _risk_snapshot_sql(as_of=DEFAULT_AS_OF) -> str:
    from tickerscope.operators.bars import curated_bars_sql
    return f"""
WITH RECURSIVE b AS (
  SELECT symbol, bar_date, close,
         row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS t,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM ({curated_bars_sql(as_of)}) c WHERE bar_date > DATE '{as_of}' - INTERVAL 12 MONTH),
{_ema_recursion_sql('b')},
x AS (SELECT *, close - lag(close) OVER w AS change, ln(close / lag(close) OVER w) AS lr
      FROM b WINDOW w AS (PARTITION BY symbol ORDER BY t)),
y AS (SELECT *, CASE WHEN change > 0 THEN change WHEN change IS NOT NULL THEN 0e0 END AS gain,
                CASE WHEN change < 0 THEN -change WHEN change IS NOT NULL THEN 0e0 END AS loss
      FROM x),
z AS (SELECT symbol, t, n, avg(close) OVER w50 AS ma50, avg(close) OVER w200 AS ma200,
             count(change) OVER w14 AS c14, avg(gain) OVER w14 AS g, avg(loss) OVER w14 AS l,
             count(lr) OVER w30 AS c30, stddev_samp(lr) OVER w30 AS vol
      FROM y
      WINDOW w14 AS (PARTITION BY symbol ORDER BY t ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
             w30 AS (PARTITION BY symbol ORDER BY t ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
             w50 AS (PARTITION BY symbol ORDER BY t ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
             w200 AS (PARTITION BY symbol ORDER BY t ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)),
s AS (SELECT z.symbol, CAST(z.n AS INTEGER) AS bars, z.ma50 AS moving_average_50,
             z.ma200 AS moving_average_200,
             CASE WHEN z.c14 = 14 THEN CASE WHEN z.l = 0 THEN 1e2
                                           ELSE 1e2 - 1e2 / (1e0 + z.g / z.l) END END AS rsi,
             (e.ema12 - e.ema26) - e.sig AS macd,
             CASE WHEN z.c30 >= 2 THEN z.vol END AS volatility
      FROM z JOIN e ON z.symbol = e.symbol AND z.t = e.t WHERE z.t = z.n)
SELECT *, {risk_score_sql('volatility', 'rsi', 'macd', 'moving_average_50',
                          'moving_average_200')} AS risk_score
FROM s"""


RISK_SNAPSHOT_SQL = _risk_snapshot_sql()

RISK_COMPONENTS_SQL = f"""
SELECT symbol,
       CASE WHEN volatility / 5e-2 > 1 THEN 1e0 ELSE volatility / 5e-2 END AS volatility_risk,
       CASE WHEN rsi > 7e1 THEN (rsi - 7e1) / 3e1 WHEN rsi < 3e1 THEN (3e1 - rsi) / 3e1
            ELSE 0e0 END AS rsi_risk,
       CASE WHEN abs(macd) / 2e0 > 1 THEN 1e0 ELSE abs(macd) / 2e0 END AS macd_risk,
       CASE WHEN moving_average_50 < moving_average_200 * (1e0 - 1e-12) THEN 1e0 ELSE 0e0 END
         AS trend_risk,
       risk_score
FROM ({RISK_SNAPSHOT_SQL}) s"""


def _risk_history_sql(first_day: str = "2026-01-01", last_day: str = "2026-12-31") -> str:
    """Brute force: every (symbol, day) window rebuilt and folded on its own."""
    from tickerscope.operators.bars import curated_bars_sql
    keys = "symbol, as_of"
    w = f"PARTITION BY {keys} ORDER BY t"
    return f"""
WITH RECURSIVE c AS ({curated_bars_sql(last_day)}),
d AS (SELECT symbol, bar_date AS as_of FROM c
      WHERE bar_date BETWEEN DATE '{first_day}' AND DATE '{last_day}'),
b AS (SELECT d.symbol, d.as_of, c.bar_date, c.close,
             row_number() OVER (PARTITION BY d.symbol, d.as_of ORDER BY c.bar_date) AS t,
             count(*) OVER (PARTITION BY d.symbol, d.as_of) AS n
      FROM d JOIN c ON c.symbol = d.symbol AND c.bar_date <= d.as_of
                   AND c.bar_date > d.as_of - INTERVAL 12 MONTH),
{_ema_recursion_sql('b', ('symbol', 'as_of'))},
x AS (SELECT *, close - lag(close) OVER ({w}) AS change,
             ln(close / lag(close) OVER ({w})) AS lr FROM b),
y AS (SELECT *, CASE WHEN change > 0 THEN change WHEN change IS NOT NULL THEN 0e0 END AS gain,
                CASE WHEN change < 0 THEN -change WHEN change IS NOT NULL THEN 0e0 END AS loss
      FROM x),
z AS (SELECT symbol, as_of, t, n,
             avg(close) OVER ({w} ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS ma50,
             avg(close) OVER ({w} ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS ma200,
             count(change) OVER ({w} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS c14,
             avg(gain) OVER ({w} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS g,
             avg(loss) OVER ({w} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS l,
             count(lr) OVER ({w} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS c30,
             stddev_samp(lr) OVER ({w} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS vol
      FROM y),
s AS (SELECT z.symbol, z.as_of, CAST(z.n AS INTEGER) AS bars, z.ma50 AS moving_average_50,
             z.ma200 AS moving_average_200,
             CASE WHEN z.c14 = 14 THEN CASE WHEN z.l = 0 THEN 1e2
                                           ELSE 1e2 - 1e2 / (1e0 + z.g / z.l) END END AS rsi,
             (e.ema12 - e.ema26) - e.sig AS macd,
             CASE WHEN z.c30 >= 2 THEN z.vol END AS volatility
      FROM z JOIN e ON z.symbol = e.symbol AND z.as_of = e.as_of AND z.t = e.t
      WHERE z.t = z.n)
SELECT *, {risk_score_sql('volatility', 'rsi', 'macd', 'moving_average_50',
                          'moving_average_200')} AS risk_score
FROM s"""


RISK_HISTORY_SQL = _risk_history_sql()
