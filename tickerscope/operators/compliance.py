"""Compliance: restricted list, per-signal risk limits and the PASS / FAILED / REVIEW rule.

Both policy tables are small by nature (a list of symbols, one limit per signal). The joins are
plain ones: Spark broadcasts a side whose size it knows to be small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerscope.functions import rules
from tickerscope.functions.symbols import distinct_symbols
from tickerscope.functions.text import risk_text, two_decimals


def restricted_list(restricted: DataFrame) -> DataFrame:
    """Distinct normalised restricted symbols, with ``restricted = true``."""
    return distinct_symbols(restricted).withColumn("restricted", F.lit(True))


def flag_restricted(df: DataFrame, restricted: DataFrame) -> DataFrame:
    """Adds ``restricted`` (never NULL) by symbol membership in the normalised list."""
    flags = restricted_list(restricted)
    return (df.join(flags, "symbol", "left")
            .withColumn("restricted", F.coalesce("restricted", F.lit(False))))


def restricted_flags(tracked: DataFrame, restricted: DataFrame) -> DataFrame:
    return flag_restricted(distinct_symbols(tracked), restricted)


def attach_risk_limit(df: DataFrame, limits: DataFrame, signal: str = "signal",
                      default: float = rules.DEFAULT_RISK_LIMIT) -> DataFrame:
    """Adds ``risk_limit``: the signal's limit (exact match), HOLD's for a NULL signal,
    ``default`` for any other signal."""
    lim = limits.select(F.col("signal").alias("_limit_signal"), F.col("risk_limit").alias("_limit"))
    key = F.coalesce(F.col(signal), F.lit("HOLD"))
    return (df.join(lim, key == F.col("_limit_signal"), "left")
            .withColumn("risk_limit", F.coalesce("_limit", F.lit(default)))
            .drop("_limit_signal", "_limit"))


def compliance_columns(df: DataFrame, symbol: str = "symbol", signal: str = "signal",
                       risk_score: str = "risk_score") -> DataFrame:
    """Adds compliance_status, compliance_reason and the two-decimal ``risk`` text.

    Needs ``restricted`` and ``risk_limit``. First match wins: restricted is REVIEW; a
    missing signal or risk score is REVIEW (insufficient data); a risk score strictly
    above the limit is FAILED; everything else PASSes.
    """
    sym, sig, risk = F.col(symbol), F.col(signal), F.col(risk_score)
    insufficient = sig.isNull() | risk.isNull()
    status = (F.when(F.col("restricted"), F.lit("REVIEW"))
              .when(insufficient, F.lit("REVIEW"))
              .when(risk > F.col("risk_limit"), F.lit("FAILED"))
              .otherwise(F.lit("PASS")))
    reason = (F.when(F.col("restricted"),
                     F.concat(sym, F.lit(" is in the restricted list and needs manual review.")))
              .when(insufficient,
                    F.concat(sym, F.lit(" has insufficient data and needs manual review.")))
              .when(risk > F.col("risk_limit"),
                    F.concat(F.lit("Signal '"), sig, F.lit("' exceeds risk threshold ("),
                             two_decimals(risk_score), F.lit(" > "), two_decimals("risk_limit"), F.lit(").")))
              .otherwise(F.concat(F.lit("Signal '"), sig,
                                  F.lit("' passed compliance checks with risk score "),
                                  two_decimals(risk_score), F.lit("."))))
    return (df.withColumn("compliance_status", status)
            .withColumn("compliance_reason", reason)
            .withColumn("risk", risk_text(risk_score)))


def compliance(df: DataFrame, restricted: DataFrame, limits: DataFrame) -> DataFrame:
    """Full compliance stage over rows with symbol, signal and risk_score."""
    return compliance_columns(attach_risk_limit(flag_restricted(df, restricted), limits))


# ---- expected-result SQL (DuckDB) over the raw tables ---------------------------------------

def _restricted_flags_sql() -> str:
    from tickerscope.functions.symbols import normalize_symbol_sql as ns
    from tickerscope.operators.news import _tracked_sql
    return f"""
WITH r AS (SELECT DISTINCT {ns('symbol')} AS symbol FROM restricted_symbols)
SELECT t.symbol, r.symbol IS NOT NULL AS restricted
FROM ({_tracked_sql()}) t LEFT JOIN r USING (symbol)"""


RESTRICTED_FLAGS_SQL = _restricted_flags_sql()
