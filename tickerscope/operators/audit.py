"""The audit trail: compaction, latest state per symbol, routing, summaries and rechecks.

The trail grows with every run, and a busy symbol appears in many runs. Per-symbol
questions (latest decision) are therefore ``max_by`` aggregates that combine
map-side; per-run questions group by (run_id, symbol), which holds a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerscope.functions import rules
from tickerscope.operators import compliance as comp
from tickerscope.schemas import AUDIT_COLUMNS

DECISION_KEY = ["run_id", "symbol", "logged_at"]


def distinct_decisions(audit: DataFrame) -> DataFrame:
    """One row per (run_id, symbol, logged_at); rows sharing that key are copies."""
    return audit.dropDuplicates(DECISION_KEY)


def audit_dedupe(audit: DataFrame) -> DataFrame:
    """One row per (run_id, symbol): the one with the latest logged_at.

    Idempotent, and independent of row order: ties on logged_at are exact copies.
    Copies are collapsed first by a map-side-combined de-duplication, so the window
    only ever sees a run's few retried writes of a symbol.
    """
    w = Window.partitionBy("run_id", "symbol").orderBy(F.col("logged_at").desc())
    return (distinct_decisions(audit)
            .withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
            .select(*AUDIT_COLUMNS))


LATEST_COLUMNS = ["symbol", "run_id", "logged_at", "signal", "compliance_status", "risk",
                  "decision_source", "final_advice", "compliance_reason"]


def latest_decisions(audit: DataFrame, as_of_ts=None) -> DataFrame:
    """Per symbol, the row with the greatest logged_at (ties: greatest run_id)."""
    a = audit
    if as_of_ts is not None:
        a = a.where(F.col("logged_at") <= F.to_timestamp(F.lit(str(as_of_ts))))
    pick = F.max_by(F.struct(*LATEST_COLUMNS[1:]), F.struct("logged_at", "run_id"))
    return (a.groupBy("symbol").agg(pick.alias("d"))
            .select("symbol", *[F.col(f"d.{c}").alias(c) for c in LATEST_COLUMNS[1:]]))


def decision_changes(audit: DataFrame) -> DataFrame:
    """Records whose signal or compliance status differs from the symbol's record before.

    Records are compared within a month; the first of a month looks back at the last of an earlier
    one. A symbol in very many runs is therefore spread over its months.
    """
    fields = ["run_id", "logged_at", "signal", "compliance_status", "compliance_reason",
              F.col("feature_data.risk_score").alias("risk_score")]
    records = audit_dedupe(audit).select("symbol", F.trunc("logged_at", "month").alias("month"),
                                         F.struct(*fields).alias("now"))
    ends = records.groupBy("symbol", "month").agg(
        F.max_by("now", F.struct("now.logged_at", "now.run_id")).alias("last"))
    ends = ends.withColumn("earlier", F.lag("last").over(Window.partitionBy("symbol").orderBy("month")))
    in_month = Window.partitionBy("symbol", "month").orderBy("now.logged_at", "now.run_id")
    pairs = (records.withColumn("before", F.lag("now").over(in_month))
             .join(ends.drop("last"), ["symbol", "month"])
             .withColumn("before", F.coalesce("before", "earlier")).where("before is not null"))
    same = (F.col("now.signal").eqNullSafe(F.col("before.signal"))
            & F.col("now.compliance_status").eqNullSafe(F.col("before.compliance_status")))
    previous = ["run_id", "logged_at", "signal", "compliance_status", "risk_score"]
    return pairs.where(~same).select("symbol", "now.*", *[F.col(f"before.{c}").alias(f"previous_{c}")
                                                          for c in previous])


def review_queue(latest: DataFrame) -> DataFrame:
    """Symbols whose latest decision is not exactly PASS, with the fixed review text."""
    return (latest.where(~F.col("compliance_status").eqNullSafe(F.lit("PASS")))
            .select("symbol", "run_id", "logged_at", "signal", "compliance_status",
                    "compliance_reason", F.lit(rules.REVIEW_ADVICE).alias("advice")))


def decision_routes(audit: DataFrame) -> DataFrame:
    return distinct_decisions(audit).select(
        *DECISION_KEY, "compliance_status", rules.route("compliance_status").alias("route"))


def compliance_summary(audit: DataFrame) -> DataFrame:
    """Symbols per (run_id, compliance_status, signal) of the compacted trail."""
    return (audit_dedupe(audit).groupBy("run_id", "compliance_status", "signal")
            .agg(F.count(F.lit(1)).alias("symbols")))


def risk_limit_lookup(audit: DataFrame, limits: DataFrame) -> DataFrame:
    d = distinct_decisions(audit).select(
        *DECISION_KEY, "signal", F.col("feature_data.risk_score").alias("risk_score"))
    d = comp.attach_risk_limit(d, limits)
    return d.select(*DECISION_KEY, "signal", "risk_limit", "risk_score",
                    (F.col("risk_score") > F.col("risk_limit")).alias("exceeds"))


def compliance_recheck(audit: DataFrame, restricted: DataFrame, limits: DataFrame) -> DataFrame:
    """Every recorded decision re-judged with today's restricted list and limits."""
    d = distinct_decisions(audit).select(
        *DECISION_KEY, "signal", F.col("feature_data.risk_score").alias("risk_score"),
        F.col("compliance_status").alias("recorded_status"))
    d = comp.compliance(d, restricted, limits)
    return d.select(*DECISION_KEY, "signal", "risk_score", "recorded_status",
                    F.col("compliance_status").alias("status"),
                    F.col("compliance_reason").alias("reason"), "risk",
                    F.col("recorded_status").eqNullSafe(F.col("compliance_status")).alias(
                        "agrees"))


JSON_OPTIONS = {"ignoreNullFields": "false",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}


def audit_json_lines(audit: DataFrame) -> DataFrame:
    """One JSON object per stored row with exactly the 16 audit fields (NULLs kept)."""
    line = F.to_json(F.struct(*AUDIT_COLUMNS), JSON_OPTIONS)
    return audit.select("run_id", "symbol", "logged_at", line.alias("line"))


# ---- expected-result SQL (DuckDB) over the raw ``audit_log`` (and policy) tables -------------

AUDIT_DEDUPE_SQL = """
SELECT * FROM audit_log
QUALIFY row_number() OVER (PARTITION BY run_id, symbol ORDER BY logged_at DESC) = 1"""

LATEST_DECISIONS_SQL = """
SELECT symbol, run_id, logged_at, signal, compliance_status, risk, decision_source, final_advice
FROM audit_log
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY logged_at DESC, run_id DESC) = 1"""

DECISION_CHANGES_SQL = f"""
SELECT * FROM (
  SELECT symbol, run_id, logged_at, signal, compliance_status, compliance_reason,
         feature_data.risk_score AS risk_score, lag(run_id) OVER w AS previous_run_id,
         lag(logged_at) OVER w AS previous_logged_at, lag(signal) OVER w AS previous_signal,
         lag(compliance_status) OVER w AS previous_compliance_status,
         lag(feature_data.risk_score) OVER w AS previous_risk_score
  FROM ({AUDIT_DEDUPE_SQL}) d WINDOW w AS (PARTITION BY symbol ORDER BY logged_at, run_id)) x
WHERE previous_run_id IS NOT NULL AND (signal IS DISTINCT FROM previous_signal
      OR compliance_status IS DISTINCT FROM previous_compliance_status)"""

REVIEW_QUEUE_SQL = """
SELECT symbol, run_id, logged_at, signal, compliance_status, compliance_reason,
       'Manual review required due to compliance.' AS advice
FROM audit_log
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY logged_at DESC, run_id DESC) = 1
        AND compliance_status IS DISTINCT FROM 'PASS'"""

DECISION_ROUTES_SQL = """
SELECT DISTINCT ON (run_id, symbol, logged_at) run_id, symbol, logged_at, compliance_status,
       CASE WHEN compliance_status IS NOT DISTINCT FROM 'PASS' THEN 'financial advisory'
            ELSE 'human review' END AS route
FROM audit_log"""

COMPLIANCE_SUMMARY_SQL = f"""
SELECT run_id, compliance_status, signal, count(*) AS symbols
FROM ({AUDIT_DEDUPE_SQL}) d GROUP BY ALL"""

RISK_LIMIT_LOOKUP_SQL = """
SELECT d.run_id, d.symbol, d.logged_at, d.signal, coalesce(l.risk_limit, 7e-1) AS risk_limit,
       d.feature_data.risk_score AS risk_score,
       d.feature_data.risk_score > coalesce(l.risk_limit, 7e-1) AS exceeds
FROM (SELECT DISTINCT ON (run_id, symbol, logged_at) * FROM audit_log) d
LEFT JOIN risk_limits l ON coalesce(d.signal, 'HOLD') = l.signal"""


def _recheck_sql() -> str:
    from tickerscope.functions.symbols import normalize_symbol_sql
    return f"""
WITH r AS (SELECT DISTINCT {normalize_symbol_sql('symbol')} AS symbol FROM restricted_symbols
           WHERE {normalize_symbol_sql('symbol')} IS NOT NULL),
d AS (SELECT d.run_id, d.symbol, d.logged_at, d.signal, d.feature_data.risk_score AS risk_score,
             d.compliance_status AS recorded_status, r.symbol IS NOT NULL AS restricted,
             coalesce(l.risk_limit, 7e-1) AS risk_limit
      FROM (SELECT DISTINCT ON (run_id, symbol, logged_at) * FROM audit_log) d
      LEFT JOIN r ON d.symbol = r.symbol
      LEFT JOIN risk_limits l ON coalesce(d.signal, 'HOLD') = l.signal),
s AS (SELECT *, CASE WHEN restricted THEN 'REVIEW'
                     WHEN signal IS NULL OR risk_score IS NULL THEN 'REVIEW'
                     WHEN risk_score > risk_limit THEN 'FAILED' ELSE 'PASS' END AS status,
             CASE WHEN restricted THEN symbol || ' is in the restricted list and needs manual review.'
                  WHEN signal IS NULL OR risk_score IS NULL
                    THEN symbol || ' has insufficient data and needs manual review.'
                  WHEN risk_score > risk_limit
                    THEN 'Signal ''' || signal || ''' exceeds risk threshold ('
                         || printf('%.2f', risk_score) || ' > ' || printf('%.2f', risk_limit) || ').'
                  ELSE 'Signal ''' || signal || ''' passed compliance checks with risk score '
                       || printf('%.2f', risk_score) || '.' END AS reason,
             CASE WHEN risk_score IS NULL OR risk_score = 0 THEN 'N/A'
                  ELSE printf('%.2f', risk_score) END AS risk
      FROM d)
SELECT run_id, symbol, logged_at, signal, risk_score, recorded_status, status, reason, risk,
       recorded_status IS NOT DISTINCT FROM status AS agrees
FROM s"""


COMPLIANCE_RECHECK_SQL = _recheck_sql()
