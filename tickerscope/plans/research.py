"""The research run: every tracked symbol from prices, news and filings to an audit record.

Five independent branches (market snapshot, news digest, filings digest, risk snapshot,
model signal) meet in one left join chain that starts from the tracked symbols, so no
symbol is lost, then compliance, routing and advice follow. News and filings never
feed risk, signal or compliance.

The per-symbol ``decisions`` frame is written once per run (forests and advice run
exactly once) and every sink then reads that table: eight stage logs, the review
queue, the audit rows and their JSON Lines export. Each is kept by run_id and replaced as a
whole, so rerunning a run_id leaves one row per symbol.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope import DEFAULT_AS_OF
from tickerscope.functions import rules
from tickerscope.functions.symbols import distinct_symbols
from tickerscope.operators import advice as adv
from tickerscope.operators import audit as aud
from tickerscope.operators import compliance as comp
from tickerscope.operators import filings as fil
from tickerscope.operators import model
from tickerscope.operators import news
from tickerscope.operators import training as tr
from tickerscope.operators.bars import clean_bars, market_snapshot
from tickerscope.operators.risk import feature_struct, risk_snapshot
from tickerscope.schemas import AUDIT_COLUMNS
from tickerscope.sources import sinks


@dataclass
class ResearchInputs:
    """The six landed tables a research run reads."""
    tracked_symbols: DataFrame
    daily_bars: DataFrame
    news_articles: DataFrame
    filings: DataFrame
    restricted_symbols: DataFrame
    risk_limits: DataFrame


def model_parallelism(spark: SparkSession) -> int:
    """Tasks for the per-symbol forest stage: one slot per core of the cluster."""
    return max(int(spark.sparkContext.defaultParallelism), 1)


def spread_symbols(rows: DataFrame) -> DataFrame:
    """Range-partitions rows by symbol over every core before a per-symbol model stage.

    Forest input is a few kilobytes per symbol while a fit costs CPU seconds, so
    size-based coalescing of shuffle partitions would pack all symbols into one task.
    A range partitioning with a fixed count is never coalesced, is never mistaken
    for the earlier hash partitioning on symbol, and still groups each symbol in one
    partition, so the grouped stage adds no exchange of its own.
    """
    return rows.repartitionByRange(model_parallelism(rows.sparkSession), "symbol")


def standardized_rows(clean: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    rows = tr.training_set(clean, as_of)
    return tr.standardize(tr.chronological_split(rows))


def scored_symbols(clean: DataFrame, as_of=DEFAULT_AS_OF, n_trees: int = model.N_TREES,
                   seed: int = model.SEED) -> DataFrame:
    """Per symbol: forest probabilities of its last labelled row and holdout counts.

    The standardised rows (a few hundred per symbol) are checkpointed first: range
    partitioning samples its input in a separate job, which would otherwise recompute
    the feature windows and the EMA pass, and the checkpoint is also where a lost
    executor resumes before the CPU-heavy forest stage.
    """
    std = spread_symbols(standardized_rows(clean, as_of).checkpoint())
    return model.fit_and_score(std, n_trees, seed)


def signal_run(clean: DataFrame, as_of=DEFAULT_AS_OF, n_trees: int = model.N_TREES,
               seed: int = model.SEED, threshold: float = rules.SIGNAL_THRESHOLD) -> DataFrame:
    """BUY / SELL / HOLD per symbol with confidence, accuracy and strategy text."""
    return model.signals(scored_symbols(clean, as_of, n_trees, seed), threshold)


def market_struct(market: DataFrame) -> DataFrame:
    return market.select("symbol", F.struct(
        F.col("symbol"), F.col("last_close"), F.col("volume"), F.col("open"), F.col("low"),
        F.col("high")).alias("market_data"))


def context_assembly(inputs: ResearchInputs, as_of=DEFAULT_AS_OF,
                     clean: DataFrame | None = None) -> DataFrame:
    """One research context per distinct tracked symbol (none dropped).

    market_data and feature_data are NULL without bars; headlines, summaries and
    filings are empty lists and filings_count 0 without news or filings.
    """
    clean = clean if clean is not None else clean_bars(inputs.daily_bars, as_of)
    symbols = distinct_symbols(inputs.tracked_symbols)
    market = market_struct(market_snapshot(clean))
    digest = news.news_digest(inputs.tracked_symbols, inputs.news_articles, as_of).select(
        "symbol", "headlines", "summaries")
    filings = fil.filings_digest(inputs.tracked_symbols, inputs.filings, as_of).select(
        "symbol", "filings", "filings_count")
    features = risk_snapshot(clean, as_of).select("symbol", feature_struct().alias(
        "feature_data"))
    return (symbols.join(market, "symbol", "left").join(digest, "symbol", "left")
            .join(filings, "symbol", "left").join(features, "symbol", "left")
            .select("symbol", "market_data", "headlines", "summaries", "filings",
                    "filings_count", "feature_data"))


def compliance_run(symbols: DataFrame, signals: DataFrame, snapshot: DataFrame,
                   restricted: DataFrame, limits: DataFrame) -> DataFrame:
    """Compliance per distinct symbol from its signal and risk score."""
    base = (symbols.join(signals.select("symbol", "signal"), "symbol", "left")
            .join(snapshot.select("symbol", "risk_score"), "symbol", "left"))
    out = comp.compliance(base, restricted, limits)
    return out.select("symbol", "signal", "risk_score", "restricted", "risk_limit",
                      "compliance_status", "compliance_reason", "risk")


def wanted_bars(bars: DataFrame, wanted: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Curated bars of the wanted symbols only, so that no model is fitted for others."""
    return clean_bars(bars, as_of).join(distinct_symbols(wanted), "symbol", "left_semi")


def research_decisions(inputs: ResearchInputs, as_of=DEFAULT_AS_OF,
                       generator: Callable[[str], str] | None = None,
                       n_trees: int = model.N_TREES, seed: int = model.SEED,
                       threshold: float = rules.SIGNAL_THRESHOLD) -> DataFrame:
    """The wide per-symbol result of a run: context, signal, compliance and advice.

    The curated bars feed three branches (market snapshot, risk, model features) that
    push different date filters into the scan, so Spark cannot reuse one exchange for
    them; they are curated once and checkpointed to the shared checkpoint folder,
    which keeps their partitioning on symbol for the windows downstream.
    """
    clean = wanted_bars(inputs.daily_bars, inputs.tracked_symbols, as_of).checkpoint()
    ctx = context_assembly(inputs, as_of, clean)
    sig = signal_run(clean, as_of, n_trees, seed, threshold).select(
        "symbol", "signal", "confidence", "accuracy", "strategy", "p_buy", "p_sell", "p_hold")
    base = (ctx.join(sig, "symbol", "left")
            .withColumn("risk_score", F.col("feature_data.risk_score")))
    judged = comp.compliance(base, inputs.restricted_symbols, inputs.risk_limits)
    return adv.route_advice(judged, generator)


def audit_rows(decisions: DataFrame, run_id: str, run_ts) -> DataFrame:
    """The 16-field audit record of every symbol of a run."""
    return decisions.select(
        F.lit(run_id).alias("run_id"), F.to_timestamp(F.lit(str(run_ts))).alias("logged_at"),
        "symbol", F.lit("audit").alias("workflow_stage"), "signal", "confidence", "accuracy",
        "risk", "compliance_status", "compliance_reason",
        rules.decision_source("compliance_status").alias("decision_source"),
        F.col("advice").alias("final_advice"), "market_data", "feature_data",
        F.col("headlines").alias("news_headlines"),
        F.col("filings_count").cast("int").alias("filings_count")).select(*AUDIT_COLUMNS)


def run_research(inputs: ResearchInputs, root: str, run_id: str, run_ts,
                 as_of=DEFAULT_AS_OF, generator: Callable[[str], str] | None = None,
                 n_trees: int = model.N_TREES, seed: int = model.SEED) -> dict[str, DataFrame]:
    """Runs the whole flow and writes every sink under ``root``; returns the run's rows.

    Keys: decisions, log_<stage log>, review_queue and audit. Audit rows come last, so a crash
    before them leaves none for a half-written run; then the JSON Lines export.
    """
    written = {"decisions": sinks.write_run(
        research_decisions(inputs, as_of, generator, n_trees, seed), os.path.join(root, "decisions"),
        run_id)}
    decisions = written["decisions"]
    for log, rows in sinks.write_stage_logs(decisions, root, run_id, run_ts).items():
        written[f"log_{log}"] = rows
    written["review_queue"] = sinks.write_run(sinks.review_rows(decisions, run_id, run_ts),
                                              os.path.join(root, "review_queue"), run_id)
    written["audit"] = sinks.write_run(audit_rows(decisions, run_id, run_ts),
                                       os.path.join(root, "audit"), run_id).select(*AUDIT_COLUMNS)
    sinks.export_json_lines(aud.audit_json_lines(written["audit"]),
                            os.path.join(root, "audit_json", f"run_id={run_id}"))
    return written


# ---- expected-result SQL (DuckDB) over the raw tables ---------------------------------------

def _context_assembly_sql() -> str:
    from tickerscope.operators.bars import MARKET_SNAPSHOT_SQL
    from tickerscope.operators.filings import FILINGS_DIGEST_SQL
    from tickerscope.operators.news import NEWS_DIGEST_SQL
    from tickerscope.operators.risk import RISK_SNAPSHOT_SQL
    return f"""
WITH n AS ({NEWS_DIGEST_SQL}), f AS ({FILINGS_DIGEST_SQL}), m AS ({MARKET_SNAPSHOT_SQL}),
r AS ({RISK_SNAPSHOT_SQL})
SELECT n.symbol,
       CASE WHEN m.symbol IS NOT NULL THEN struct_pack(symbol := m.symbol,
            last_close := m.last_close, volume := m.volume, open := m.open, low := m.low,
            high := m.high) END AS market_data,
       n.headlines, n.summaries, f.filings, f.filings_count,
       CASE WHEN r.symbol IS NOT NULL THEN struct_pack(symbol := r.symbol,
            moving_average_50 := r.moving_average_50,
            moving_average_200 := r.moving_average_200, rsi := r.rsi, macd := r.macd,
            volatility := r.volatility, risk_score := r.risk_score) END AS feature_data
FROM n JOIN f USING (symbol) LEFT JOIN m USING (symbol) LEFT JOIN r USING (symbol)"""


CONTEXT_ASSEMBLY_SQL = _context_assembly_sql()
