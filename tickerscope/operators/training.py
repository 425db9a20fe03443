"""Model inputs: two years of daily features with direction labels, split and scaled.

Features per bar (each series restarts at the two-year window's first bar): MA5 and
MA20 over exactly 5 and 20 closes, strict 14-bar RSI, MACD line (EMA12 - EMA26),
volatility over exactly 30 log returns. The label is the next bar's return cut at a
+/-0.3% dead band. Rows with any missing value are dropped, so n bars give at most
n - 31 rows. Everything is a per-symbol window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerscope import DEFAULT_AS_OF
from tickerscope.operators import indicators as ind
from tickerscope.operators.bars import lookback

TRAINING_PERIOD = "24mo"
FEATURES = ["ma5", "ma20", "rsi", "macd", "volatility"]
TEST_SIZE = 0.2


def feature_rows(bars: DataFrame) -> DataFrame:
    """Per bar of ``bars`` (already cut to the training window): features and label.

    Rows are not filtered, so the newest bar keeps its features with a NULL label.
    """
    b = ind.with_changes(bars.select("symbol", "bar_date", "close"))
    b = (b.withColumn("log_ret", ind.log_return())
         .withColumn("ma5", ind.sma_full("close", 5))
         .withColumn("ma20", ind.sma_full("close", 20))
         .withColumn("rsi", ind.rsi_strict(14))
         .withColumn("volatility", ind.volatility_full("log_ret", 30)))
    b = ind.with_forward_return(b).select("symbol", "bar_date", "close", "ma5", "ma20", "rsi",
                                          "volatility", "next_ret", "label")
    b = ind.add_ema(b, ["macd_line"]).withColumnRenamed("macd_line", "macd")
    return b.select("symbol", "bar_date", *FEATURES, "next_ret", "label")


def training_set(bars: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Complete labelled feature rows over the 24 months to ``as_of``."""
    return complete_rows(feature_rows(lookback(bars, TRAINING_PERIOD, as_of)))


def complete_rows(rows: DataFrame) -> DataFrame:
    """Feature rows with all features and a label."""
    return rows.dropna(how="any", subset=FEATURES + ["next_ret", "label"])


def chronological_split(rows: DataFrame, test_size: float = TEST_SIZE) -> DataFrame:
    """Adds row_no (1-based in date order), n and is_test: the last ceil(0.2 n) rows.

    Symbols with fewer than two rows cannot be split and are dropped.
    """
    w = Window.partitionBy("symbol").orderBy("bar_date")
    whole = Window.partitionBy("symbol")
    n_test = F.ceil(F.lit(test_size) * F.col("n"))
    return (rows.withColumn("row_no", F.row_number().over(w))
            .withColumn("n", F.count(F.lit(1)).over(whole).cast("int"))
            .where(F.col("n") >= 2)
            .withColumn("is_test", F.col("row_no") > F.col("n") - n_test))


def scaler_stats(split: DataFrame) -> DataFrame:
    """Per symbol, train-row mean and population deviation of each feature.

    A zero deviation is replaced by 1, so a constant feature scales to 0.
    """
    train = split.where(~F.col("is_test"))
    aggs = []
    for c in FEATURES:
        aggs.append(F.avg(c).alias(f"mean_{c}"))
        aggs.append(F.stddev_pop(c).alias(f"sd_{c}"))
    stats = train.groupBy("symbol").agg(*aggs, F.count(F.lit(1)).cast("int").alias("train_rows"))
    return stats.withColumns({f"sd_{c}": F.when(F.col(f"sd_{c}") == 0, F.lit(1.0))
                              .otherwise(F.col(f"sd_{c}")) for c in FEATURES})


def apply_scaler(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """Adds z_<feature> = (x - train mean) / train deviation for the five features."""
    j = rows.join(stats, "symbol")
    return j.withColumns({f"z_{c}": (F.col(c) - F.col(f"mean_{c}")) / F.col(f"sd_{c}")
                          for c in FEATURES}).drop(*[f"mean_{c}" for c in FEATURES],
                                                   *[f"sd_{c}" for c in FEATURES])


def standardize(split: DataFrame) -> DataFrame:
    """z-scores of every training row with its symbol's train statistics only.

    Window aggregates over the symbol partition, so the rows are not shuffled again.
    """
    whole = Window.partitionBy("symbol")
    out = split
    for c in FEATURES:
        train_x = F.when(~F.col("is_test"), F.col(c))
        mean = F.avg(train_x).over(whole)
        sd = F.stddev_pop(train_x).over(whole)
        out = out.withColumn(f"z_{c}", (F.col(c) - mean)
                             / F.when(sd == 0, F.lit(1.0)).otherwise(sd))
    return out


def scoring_rows(rows: DataFrame, row: str = "labelled") -> DataFrame:
    """Per symbol, the row that the model scores.

    Takes :func:`feature_rows` or :func:`training_set`. ``row="labelled"`` picks the last complete
    row with a label, so the bar before the newest; ``row="latest"`` the newest bar, whose label
    is NULL, and no row if one of its features is missing.
    """
    if row not in ("labelled", "latest"):
        raise ValueError(f"invalid row {row!r}: expected 'labelled' or 'latest'")
    if row == "labelled":
        rows = rows.dropna(subset=[*FEATURES, "label"])
    latest = F.max_by(F.struct("bar_date", *FEATURES, "label"), "bar_date")
    return (rows.groupBy("symbol").agg(latest.alias("r"))
            .select("symbol", F.col("r.bar_date").alias("feature_date"),
                    *[F.col(f"r.{c}").alias(c) for c in FEATURES], F.col("r.label").alias("label"))
            .dropna(subset=FEATURES))


# ---- expected-result SQL (DuckDB) over the raw ``daily_bars`` table -------------------------

def _training_set_sql(as_of=DEFAULT_AS_OF) -> str:
    from tickerscope.operators.bars import curated_bars_sql
    from tickerscope.operators.risk import _ema_recursion_sql
    return f"""
WITH RECURSIVE b AS (
  SELECT symbol, bar_date, close, row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS t
  FROM ({curated_bars_sql(as_of)}) c WHERE bar_date > DATE '{as_of}' - INTERVAL 24 MONTH),
{_ema_recursion_sql('b')},
x AS (SELECT *, close - lag(close) OVER w AS change, ln(close / lag(close) OVER w) AS lr,
             close / lag(close) OVER w - 1e0 AS ret
      FROM b WINDOW w AS (PARTITION BY symbol ORDER BY t)),
y AS (SELECT *, CASE WHEN change > 0 THEN change WHEN change IS NOT NULL THEN 0e0 END AS gain,
                CASE WHEN change < 0 THEN -change WHEN change IS NOT NULL THEN 0e0 END AS loss,
                lead(ret) OVER (PARTITION BY symbol ORDER BY t) AS next_ret
      FROM x),
z AS (SELECT symbol, bar_date, t, next_ret,
             CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS ma5,
             CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma20,
             CASE WHEN count(change) OVER w14 = 14 THEN
               CASE WHEN avg(loss) OVER w14 > 0
                    THEN 1e2 - 1e2 / (1e0 + (avg(gain) OVER w14) / (avg(loss) OVER w14))
                    WHEN avg(gain) OVER w14 > 0 THEN 1e2 END END AS rsi,
             CASE WHEN count(lr) OVER w30 = 30 THEN stddev_samp(lr) OVER w30 END AS volatility
      FROM y
      WINDOW w5 AS (PARTITION BY symbol ORDER BY t ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
             w14 AS (PARTITION BY symbol ORDER BY t ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
             w20 AS (PARTITION BY symbol ORDER BY t ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
             w30 AS (PARTITION BY symbol ORDER BY t ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT z.symbol, z.bar_date, z.ma5, z.ma20, z.rsi, e.ema12 - e.ema26 AS macd, z.volatility,
       z.next_ret,
       CAST(CASE WHEN z.next_ret > 3e-3 THEN 1 WHEN z.next_ret < -3e-3 THEN -1 ELSE 0 END
            AS INTEGER) AS label
FROM z JOIN e ON z.symbol = e.symbol AND z.t = e.t
WHERE z.ma5 IS NOT NULL AND z.ma20 IS NOT NULL AND z.rsi IS NOT NULL
  AND z.volatility IS NOT NULL AND z.next_ret IS NOT NULL"""


TRAINING_SET_SQL = _training_set_sql()

CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT symbol, bar_date, CAST(row_no AS INTEGER) AS row_no, CAST(n AS INTEGER) AS n,
       row_no > n - ceil(2e-1 * n) AS is_test
FROM (SELECT symbol, bar_date,
             row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS row_no,
             count(*) OVER (PARTITION BY symbol) AS n
      FROM ({TRAINING_SET_SQL}) t) s
WHERE n >= 2"""


def _standardized_sql() -> str:
    z = []
    for c in FEATURES:
        mean = f"avg({c}) FILTER (WHERE NOT is_test) OVER (PARTITION BY symbol)"
        sd = f"stddev_pop({c}) FILTER (WHERE NOT is_test) OVER (PARTITION BY symbol)"
        z.append(f"({c} - {mean}) / (CASE WHEN {sd} = 0 THEN 1e0 ELSE {sd} END) AS z_{c}")
    return f"""
WITH t AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS row_no,
                  count(*) OVER (PARTITION BY symbol) AS n
           FROM ({TRAINING_SET_SQL}) x),
s AS (SELECT *, row_no > n - ceil(2e-1 * n) AS is_test FROM t WHERE n >= 2)
SELECT symbol, bar_date, is_test, {', '.join(z)} FROM s"""


STANDARDIZED_FEATURES_SQL = _standardized_sql()

SCORING_ROWS_SQL = f"""
SELECT symbol, bar_date AS feature_date, ma5, ma20, rsi, macd, volatility, label
FROM ({TRAINING_SET_SQL}) t
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC) = 1"""
