"""Job entry points: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` holds the landed tables (``<name>.parquet``). Each job reads them with
declared schemas, composes operators and returns a DataFrame. Jobs with side effects
(stage logs, curated tables, audit writes, exports, streams) write under
:func:`job_dir`, a folder of the session's output root keyed by job and input folder,
and return the table they wrote, read back, so the result is computed once.
"""

from __future__ import annotations

import functools
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope import DEFAULT_AS_OF
from tickerscope.functions import rules
from tickerscope.functions.symbols import distinct_symbols
from tickerscope.operators import advice as adv
from tickerscope.operators import audit as aud
from tickerscope.operators import backtest
from tickerscope.operators import bars as bops
from tickerscope.operators import compliance as comp
from tickerscope.operators import coverage as cov
from tickerscope.operators import filings as fil
from tickerscope.operators import model
from tickerscope.operators import news
from tickerscope.operators import portfolio
from tickerscope.operators import reports as rep
from tickerscope.operators import requests as req
from tickerscope.operators import risk
from tickerscope.operators import training as tr
from tickerscope.plans import backtests, charts, research, series
from tickerscope.session import output_root, prepare
from tickerscope.sources import payloads, sinks
from tickerscope.sources.tables import Tables, stream_path
from tickerscope.streaming import bars as bar_stream
from tickerscope.streaming import news as news_stream
from tickerscope.streaming import requests as request_stream

RUN_TS = "2026-12-31 23:00:00"
MODEL_AS_OF = "2026-11-30"
DRIFT_MODEL_AS_OF = "2026-06-30"


def _key(data_dir: str, *params) -> str:
    """Short name for an input folder and the parameters that a result depends on."""
    folder = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1("\n".join([folder, *map(str, params)]).encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, data_dir: str, *params) -> str:
    """Folder for one job's tables over one input folder, with one set of parameters."""
    return os.path.join(output_root(spark), job, _key(data_dir, *params))


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    prepare(spark)
    return Tables(spark, data_dir)


def _clean(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    return bops.clean_bars(t.daily_bars, as_of)


def _inputs(t: Tables) -> research.ResearchInputs:
    return research.ResearchInputs(t.tracked_symbols, t.daily_bars, t.news_articles, t.filings,
                                   t.restricted_symbols, t.risk_limits)


def _stage_run_id(stage: str, data_dir: str, as_of) -> str:
    return f"{stage}-{as_of}-{_key(data_dir)}"


# ---- bars ------------------------------------------------------------------------

def bars_ingest(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Curated bar table and its quarantine, written from one labelled pass of the feed."""
    t = _tables(spark, data_dir)
    root = job_dir(spark, "bars_ingest", data_dir, as_of)
    labelled = bops.label_feed(t.daily_bars, as_of).checkpoint()
    quarantine = labelled.where(F.col("reason").isNotNull())
    sinks.publish(quarantine, root, "bars_quarantine")
    curated = labelled.where(F.col("reason").isNull()).select(
        "symbol", "bar_date",
        *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in ("open", "high", "low")],
        "close", "volume", "received_at", "feed")
    return sinks.publish(curated, root, "curated_bars")


def bars_quarantine(spark, data_dir, as_of=DEFAULT_AS_OF):
    t = _tables(spark, data_dir)
    root = job_dir(spark, "bars_quarantine", data_dir, as_of)
    return sinks.publish(bops.bars_quarantine(t.daily_bars, as_of), root, "bars_quarantine")


def feed_quality(spark, data_dir, as_of=DEFAULT_AS_OF):
    return bops.feed_quality(_tables(spark, data_dir).daily_bars, as_of)


def complete_bars(spark, data_dir, as_of=DEFAULT_AS_OF):
    return bops.complete_bars(_clean(_tables(spark, data_dir), as_of))


def lookback_bars(spark, data_dir, period="1y", as_of=DEFAULT_AS_OF):
    return bops.lookback(_clean(_tables(spark, data_dir), as_of), period, as_of).select(
        *bops.PRICE_COLUMNS)


def market_snapshot(spark, data_dir, as_of=DEFAULT_AS_OF, run_id=None):
    """Latest bar per symbol; appends the market_data stage log."""
    t = _tables(spark, data_dir)
    root = job_dir(spark, "market_snapshot", data_dir, as_of)
    snap = sinks.publish(bops.market_snapshot(_clean(t, as_of)), root, "snapshot")
    logged = research.market_struct(snap)
    sinks.write_stage_logs(logged, output_root(spark), run_id or _stage_run_id("market", data_dir, as_of),
                           RUN_TS, ["market_data"])
    return snap


def resampled_bars(spark, data_dir, interval="1wk", as_of=DEFAULT_AS_OF):
    return bops.resample(_clean(_tables(spark, data_dir), as_of), interval)


def bars_merge(spark, data_dir, batches=4):
    """Feeds the raw bars to the upsert in arrival order, ``batches`` slices by received_at."""
    t = _tables(spark, data_dir)
    root = job_dir(spark, "bars_merge", data_dir)
    raw = t.daily_bars
    bounds = raw.select(F.min("received_at").cast("double").alias("lo"),
                        F.max("received_at").cast("double").alias("hi")).first()
    if bounds["lo"] is None:
        return bar_stream.published(spark, root)
    step = (bounds["hi"] - bounds["lo"]) / batches or 1.0
    slot = F.least(F.floor((F.col("received_at").cast("double") - bounds["lo"]) / step),
                   F.lit(batches - 1))
    sliced = raw.withColumn("_slot", slot)
    # A slice is known by its rows, so one that gained rows is merged again.
    content = F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)"))
    ids = {r["_slot"]: int(r["content"]) % 2 ** 62
           for r in sliced.groupBy("_slot").agg(content.alias("content")).collect()}
    for i in sorted(i for i in ids if i is not None):
        bar_stream.merge_batch(sliced.where(F.col("_slot") == i).drop("_slot"), root, ids[i])
    return bar_stream.published(spark, root)


def bars_stream_merge(spark, data_dir):
    prepare(spark)
    root = job_dir(spark, "bars_stream_merge", data_dir)
    return bar_stream.stream_merge(spark, stream_path(data_dir, "daily_bars"),
                                   os.path.join(root, "table"), os.path.join(root, "checkpoint"))


# ---- series ----------------------------------------------------------------------

def _series(fn):
    def job(spark, data_dir, period=None, as_of=DEFAULT_AS_OF):
        return fn(_clean(_tables(spark, data_dir), as_of), period, as_of)
    job.__name__ = fn.__name__
    job.__doc__ = f"{fn.__name__} over the curated bars of ``data_dir``."
    return job


sma_partial_series = _series(series.sma_partial_series)
sma_full_series = _series(series.sma_full_series)
gain_loss_series = _series(series.gain_loss_series)
rsi_guarded_series = _series(series.rsi_guarded_series)
rsi_strict_series = _series(series.rsi_strict_series)
ema_series = _series(series.ema_series)
macd_line_series = _series(series.macd_line_series)
macd_histogram_series = _series(series.macd_histogram_series)
simple_returns = _series(series.simple_returns)
log_returns = _series(series.log_returns)
volatility_partial_series = _series(series.volatility_partial_series)
volatility_full_series = _series(series.volatility_full_series)
forward_returns = _series(series.forward_returns)
direction_labels = _series(series.direction_labels)


def price_chart(spark, data_dir, period="2y", interval="1d", as_of=DEFAULT_AS_OF):
    return charts.price_chart(_clean(_tables(spark, data_dir), as_of), period, interval, as_of)


# ---- risk ------------------------------------------------------------------------

def risk_snapshot(spark, data_dir, as_of=DEFAULT_AS_OF, run_id=None):
    """Risk per symbol; appends the feature_data stage log."""
    t = _tables(spark, data_dir)
    root = job_dir(spark, "risk_snapshot", data_dir, as_of)
    snap = sinks.publish(risk.risk_snapshot(_clean(t, as_of), as_of), root, "snapshot")
    logged = snap.select("symbol", risk.feature_struct().alias("feature_data"))
    sinks.write_stage_logs(logged, output_root(spark), run_id or _stage_run_id("risk", data_dir, as_of),
                           RUN_TS, ["feature_data"])
    return snap


def risk_components(spark, data_dir, as_of=DEFAULT_AS_OF):
    t = _tables(spark, data_dir)
    return risk.risk_components(risk.risk_snapshot(_clean(t, as_of), as_of))


def risk_history(spark, data_dir, first_day="2026-01-01", last_day="2026-12-31"):
    t = _tables(spark, data_dir)
    return risk.risk_history(_clean(t, last_day), first_day, last_day)


# ---- model -----------------------------------------------------------------------

def training_set(spark, data_dir, as_of=DEFAULT_AS_OF):
    return tr.training_set(_clean(_tables(spark, data_dir), as_of), as_of)


def chronological_split(spark, data_dir, as_of=DEFAULT_AS_OF):
    rows = training_set(spark, data_dir, as_of)
    return tr.chronological_split(rows).select("symbol", "bar_date", "row_no", "n", "is_test")


def standardized_features(spark, data_dir, as_of=DEFAULT_AS_OF):
    std = research.standardized_rows(_clean(_tables(spark, data_dir), as_of), as_of)
    return std.select("symbol", "bar_date", "is_test", *model.Z)


def scoring_rows(spark, data_dir, as_of=DEFAULT_AS_OF):
    return tr.scoring_rows(training_set(spark, data_dir, as_of))


def _scored(spark, data_dir, as_of):
    return research.scored_symbols(_clean(_tables(spark, data_dir), as_of), as_of)


def forest_predictions(spark, data_dir, as_of=DEFAULT_AS_OF):
    return _scored(spark, data_dir, as_of).select(
        "symbol", "feature_date", "p_buy", "p_sell", "p_hold", "predicted")


def holdout_accuracy(spark, data_dir, as_of=DEFAULT_AS_OF):
    return model.holdout_accuracy(_scored(spark, data_dir, as_of))


def feature_importance(spark, data_dir, as_of=DEFAULT_AS_OF, repeats=10):
    """What each symbol's forest relies on, measured on its holdout rows."""
    std = research.standardized_rows(_clean(_tables(spark, data_dir), as_of), as_of).checkpoint()
    return model.feature_importance(research.spread_symbols(std), repeats=repeats)


def signal_run(spark, data_dir, as_of=DEFAULT_AS_OF, run_id=None):
    """Signals per symbol; appends the signals stage log."""
    t = _tables(spark, data_dir)
    root = job_dir(spark, "signal_run", data_dir, as_of)
    sig = sinks.publish(research.signal_run(_clean(t, as_of), as_of), root, "signals")
    sinks.write_stage_logs(sig, output_root(spark), run_id or _stage_run_id("signal", data_dir, as_of),
                           RUN_TS, ["signals"])
    return sig


def forest_models(spark, data_dir, model_as_of=MODEL_AS_OF):
    """Fits one forest per symbol at ``model_as_of`` and stores trees and scaler stats."""
    t = _tables(spark, data_dir)
    root = job_dir(spark, "forest_models", data_dir, model_as_of)
    split = tr.chronological_split(tr.training_set(_clean(t, model_as_of), model_as_of)).checkpoint()
    split = research.spread_symbols(split)
    scalers = sinks.publish(tr.scaler_stats(split), root, "scalers")
    trees = sinks.publish(model.fit_forests(tr.apply_scaler(split, scalers)), root, "trees")
    return trees.withColumn("model_as_of", F.to_date(F.lit(model_as_of)))


def _stored_models(spark, data_dir, model_as_of) -> tuple[DataFrame, DataFrame]:
    """Trees and scaler stats stored at ``model_as_of``, fitted only if there are none."""
    root = job_dir(spark, "forest_models", data_dir, model_as_of)
    if sinks.published(spark, root, "trees") is None:
        forest_models(spark, data_dir, model_as_of)
    return sinks.published(spark, root, "trees"), sinks.published(spark, root, "scalers")


def model_rescore(spark, data_dir, model_as_of=MODEL_AS_OF, as_of=DEFAULT_AS_OF):
    """Scores each symbol's newest bar with its stored forest, fitting only if none is stored."""
    trees, scalers = _stored_models(spark, data_dir, model_as_of)
    bars = bops.lookback(_clean(_tables(spark, data_dir), as_of), tr.TRAINING_PERIOD, as_of)
    newest = tr.scoring_rows(tr.feature_rows(bars), row="latest")
    probs = model.predict_forests(trees, tr.apply_scaler(newest, scalers), key="feature_date")
    return probs.select(
        "symbol", F.to_date(F.lit(model_as_of)).alias("model_as_of"), "feature_date", "p_buy",
        "p_sell", "p_hold", rules.decide_signal("p_buy", "p_sell").alias("signal"))


def model_drift(spark, data_dir, model_as_of=DRIFT_MODEL_AS_OF, as_of=DEFAULT_AS_OF):
    """Accuracy of stored forests on bars after their fit, to decide when to refit."""
    trees, scalers = _stored_models(spark, data_dir, model_as_of)
    return backtests.model_drift(_clean(_tables(spark, data_dir), as_of), trees, scalers, model_as_of)


def signal_history(spark, data_dir, first_month=None, last_month="2026-12"):
    """Signals of every month-end with the following month's return, to backtest them."""
    return backtests.signal_history(_clean(_tables(spark, data_dir)), first_month, last_month)


def decision_outcomes(spark, data_dir, as_of=DEFAULT_AS_OF, horizon=1):
    """Recorded decisions beside what the price did next."""
    t = _tables(spark, data_dir)
    return backtest.decision_outcomes(t.audit_log, _clean(t, as_of), horizon)


def decision_changes(spark, data_dir):
    """Recorded decisions that changed a symbol's signal or compliance status."""
    return aud.decision_changes(_tables(spark, data_dir).audit_log)


def outdated_decisions(spark, data_dir):
    """Recorded decisions that rested on prices delivered late or corrected since."""
    t = _tables(spark, data_dir)
    return backtest.outdated_decisions(t.audit_log, t.daily_bars)


# ---- several symbols at once ---------------------------------------------------------

def return_correlations(spark, data_dir, period="1y", as_of=DEFAULT_AS_OF):
    """How closely the daily returns of every two symbols move together."""
    return portfolio.return_correlations(_clean(_tables(spark, data_dir), as_of), period, as_of)


def portfolio_simulation(spark, data_dir, as_of=DEFAULT_AS_OF):
    """A portfolio that follows recorded decisions, beside holding every assessed symbol."""
    t = _tables(spark, data_dir)
    return portfolio.portfolio_simulation(t.audit_log, _clean(t, as_of))


def portfolio_optimization(spark, data_dir, as_of=DEFAULT_AS_OF):
    """The split over tracked, unrestricted symbols whose daily returns vary least."""
    t = _tables(spark, data_dir)
    return portfolio.portfolio_optimization(t.tracked_symbols, _clean(t, as_of), t.restricted_symbols, as_of)


# ---- news and filings --------------------------------------------------------------

def top_news(spark, data_dir, k=news.TOP_K):
    return news.top_news(_tables(spark, data_dir).news_articles, k)


def news_digest_run(spark, data_dir, as_of=DEFAULT_AS_OF, run_id=None):
    """News stage per tracked symbol; appends the financial_news stage log."""
    t = _tables(spark, data_dir)
    root = job_dir(spark, "news_digest_run", data_dir, as_of)
    digest = sinks.publish(news.news_digest(t.tracked_symbols, t.news_articles, as_of), root, "digest")
    sinks.write_stage_logs(digest, output_root(spark), run_id or _stage_run_id("news", data_dir, as_of),
                           RUN_TS, ["financial_news"])
    return digest


def news_lines(spark, data_dir, as_of=DEFAULT_AS_OF):
    t = _tables(spark, data_dir)
    return rep.news_lines(news.news_digest(t.tracked_symbols, t.news_articles, as_of))


def article_catalog(spark, data_dir):
    return news.article_catalog(_tables(spark, data_dir).news_articles)


def news_activity(spark, data_dir):
    return news.news_activity(_tables(spark, data_dir).news_articles)


def news_matches(spark, data_dir):
    t = _tables(spark, data_dir)
    return news.news_matches(t.tracked_symbols, t.news_articles)


def news_mention_features(spark, data_dir):
    """Daily news counts per tracked symbol, as candidate model features."""
    t = _tables(spark, data_dir)
    return news.news_mention_features(t.tracked_symbols, t.news_articles)


def news_payload_ingest(spark, data_dir):
    return payloads.news_payload_ingest(_tables(spark, data_dir).news_payloads)


def filing_payload_ingest(spark, data_dir):
    return payloads.filing_payload_ingest(_tables(spark, data_dir).filing_payloads)


def payload_news_digest(spark, data_dir, as_of=DEFAULT_AS_OF):
    t = _tables(spark, data_dir)
    return news.payload_news_digest(t.tracked_symbols, payloads.news_responses(t.news_payloads),
                                    as_of)


def payload_filings_digest(spark, data_dir, as_of=DEFAULT_AS_OF):
    t = _tables(spark, data_dir)
    return fil.payload_filings_digest(t.tracked_symbols,
                                      payloads.filing_responses(t.filing_payloads), as_of)


def news_payload_stream(spark, data_dir):
    prepare(spark)
    root = job_dir(spark, "news_payload_stream", data_dir)
    return news_stream.stream_news_payloads(
        spark, stream_path(data_dir, "news_payloads"), os.path.join(root, "table"),
        os.path.join(root, "checkpoint"))


def filings_filter(spark, data_dir, as_of=DEFAULT_AS_OF):
    t = _tables(spark, data_dir)
    return fil.filings_filter(t.tracked_symbols, t.filings, as_of=as_of)


def filing_reactions(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Price moves around key filings, beside the symbol's usual volatility."""
    t = _tables(spark, data_dir)
    return backtest.filing_reactions(t.filings, _clean(t, as_of), as_of)


def recent_filings(spark, data_dir, as_of=DEFAULT_AS_OF, k=fil.TOP_K):
    return fil.recent_filings(_tables(spark, data_dir).filings, as_of, k)


def filings_digest_run(spark, data_dir, as_of=DEFAULT_AS_OF, run_id=None):
    """Filings stage per tracked symbol; appends the sec_filings stage log."""
    t = _tables(spark, data_dir)
    root = job_dir(spark, "filings_digest_run", data_dir, as_of)
    digest = sinks.publish(fil.filings_digest(t.tracked_symbols, t.filings, as_of), root, "digest")
    sinks.write_stage_logs(digest, output_root(spark), run_id or _stage_run_id("filings", data_dir, as_of),
                           RUN_TS, ["sec_filings"])
    return digest.select("symbol", "filings", "filings_count")


def filing_lines(spark, data_dir, as_of=DEFAULT_AS_OF):
    t = _tables(spark, data_dir)
    return rep.filing_lines(fil.filings_digest(t.tracked_symbols, t.filings, as_of))


# ---- symbols, requests, coverage ---------------------------------------------------

def restricted_flags(spark, data_dir):
    t = _tables(spark, data_dir)
    return comp.restricted_flags(t.tracked_symbols, t.restricted_symbols)


def data_coverage(spark, data_dir, as_of=DEFAULT_AS_OF):
    t = _tables(spark, data_dir)
    return cov.data_coverage(t.tracked_symbols, _clean(t, as_of), t.news_articles, t.filings,
                             t.restricted_symbols, as_of)


def bar_gaps(spark, data_dir, as_of=DEFAULT_AS_OF, min_weekdays=cov.MIN_GAP_WEEKDAYS):
    return cov.bar_gaps(_clean(_tables(spark, data_dir), as_of), min_weekdays)


def missing_symbols(spark, data_dir, as_of=DEFAULT_AS_OF):
    t = _tables(spark, data_dir)
    return cov.missing_symbols(t.tracked_symbols, _clean(t, as_of), as_of)


def _validated(spark, data_dir, curated=None):
    t = _tables(spark, data_dir)
    if curated is None:
        curated = bops.clean_bars(t.daily_bars, "9999-12-31")
    return req.validate_requests(t.analysis_requests, curated.select("symbol").distinct())


def request_validation(spark, data_dir):
    """Validated requests; rejected ones are written to a quarantine table."""
    root = job_dir(spark, "request_validation", data_dir)
    valid = sinks.publish(_validated(spark, data_dir), root, "requests")
    sinks.publish(valid.where(F.col("status") != "ok"), root, "rejected_requests")
    return valid


def request_demand(spark, data_dir):
    return req.request_demand(_validated(spark, data_dir))


def chart_requests_run(spark, data_dir):
    """Chart rows for every valid chart request.

    Bars are curated once for both the known-symbol check and the charts, and the
    validated requests (one row per request) are checkpointed, because both the chart
    keys and the final answer join read them.
    """
    t = _tables(spark, data_dir)
    curated = bops.clean_bars(t.daily_bars, "9999-12-31").checkpoint()
    valid = _validated(spark, data_dir, curated).checkpoint()
    return charts.chart_requests(valid, curated)


# ---- audit trail -----------------------------------------------------------------

def audit_dedupe(spark, data_dir):
    """Compacted audit trail, written as a whole, so that runs that left the log go too."""
    t = _tables(spark, data_dir)
    root = job_dir(spark, "audit_dedupe", data_dir)
    by_run = aud.audit_dedupe(t.audit_log).repartition("run_id").sortWithinPartitions("run_id")
    return sinks.publish(by_run, root, "audit")


def latest_decisions(spark, data_dir, as_of_ts=None):
    return aud.latest_decisions(_tables(spark, data_dir).audit_log, as_of_ts).select(
        *aud.LATEST_COLUMNS[:-1])


def review_queue(spark, data_dir, as_of_ts=None, run_id=None):
    """Manual-review queue from the latest decisions; appends the human_review log."""
    t = _tables(spark, data_dir)
    queue = aud.review_queue(aud.latest_decisions(t.audit_log, as_of_ts))
    root = job_dir(spark, "review_queue", data_dir, as_of_ts)
    queue = sinks.publish(queue, root, "queue")
    run_id = run_id or _stage_run_id("review", data_dir, as_of_ts or "latest")
    sinks.write_stage_logs(queue, output_root(spark), run_id, RUN_TS, ["human_review"])
    return queue


def decision_routes(spark, data_dir):
    return aud.decision_routes(_tables(spark, data_dir).audit_log)


def compliance_summary(spark, data_dir):
    return aud.compliance_summary(_tables(spark, data_dir).audit_log)


def risk_limit_lookup(spark, data_dir):
    t = _tables(spark, data_dir)
    return aud.risk_limit_lookup(t.audit_log, t.risk_limits)


def compliance_recheck(spark, data_dir):
    t = _tables(spark, data_dir)
    return aud.compliance_recheck(t.audit_log, t.restricted_symbols, t.risk_limits)


def audit_json_export(spark, data_dir):
    """JSON Lines export of the whole audit trail (a folder of text files)."""
    t = _tables(spark, data_dir)
    root = job_dir(spark, "audit_json_export", data_dir)
    lines = sinks.publish(aud.audit_json_lines(t.audit_log), root, "lines_table")
    sinks.export_json_lines(lines, os.path.join(root, "audit_jsonl"))
    return lines


# ---- research run and its stages ---------------------------------------------------

def _run(spark, data_dir, as_of, run_id, run_ts, generator=None) -> dict[str, DataFrame]:
    """Runs the research flow with all its sinks; returns the rows it wrote to each."""
    t = _tables(spark, data_dir)
    root = job_dir(spark, "research_run", data_dir)
    return research.run_research(_inputs(t), root, run_id, run_ts, as_of, generator)


def research_run(spark, data_dir, as_of=DEFAULT_AS_OF, run_id=None, run_ts=RUN_TS,
                 generator=None):
    """The whole flow for every tracked symbol; returns the run's audit rows."""
    run_id = run_id or f"research-{as_of}"
    return _run(spark, data_dir, as_of, run_id, run_ts, generator)["audit"]


def symbol_research(spark, data_dir, symbols=None, as_of=DEFAULT_AS_OF, run_id=None,
                    run_ts=RUN_TS, generator=None):
    """The whole flow for chosen symbols, tracked or not: everything shown about each.

    ``symbols`` is a list of texts; by default the tracked symbols of the core list.
    """
    t = _tables(spark, data_dir)
    inputs = _inputs(t)
    if symbols is None:
        inputs.tracked_symbols = t.tracked_symbols.where("list_name = 'core'")
    else:
        inputs.tracked_symbols = spark.createDataFrame([(s,) for s in symbols], "symbol string")
    run_id = run_id or f"symbols-{as_of}"
    root = job_dir(spark, "symbol_research", data_dir)
    written = research.run_research(inputs, root, run_id, run_ts, as_of, generator)
    return written["decisions"].select(
        "symbol", "market_data", "headlines", "summaries", "filings",
        F.col("filings_count").cast("int").alias("filings_count"), "feature_data", "signal",
        "confidence", "accuracy", "strategy", "risk", "compliance_status", "compliance_reason",
        "advice", "advice_source")


def _decisions(spark, data_dir, as_of=DEFAULT_AS_OF, run_id=None, run_ts=RUN_TS,
               generator=None):
    """A research run's written per-symbol decisions."""
    run_id = run_id or f"research-{as_of}"
    return _run(spark, data_dir, as_of, run_id, run_ts, generator)["decisions"]


def stage_logs_run(spark, data_dir, as_of=DEFAULT_AS_OF, run_id=None, run_ts=RUN_TS):
    """Rows each of the eight stage logs received in one research run."""
    written = _run(spark, data_dir, as_of, run_id or f"research-{as_of}", run_ts)
    counts = [written[f"log_{log}"].groupBy().agg(F.count("*").alias("rows")).select(
        F.lit(log).alias("log"), F.lit(sinks.stage_action(log)).alias("action"), "rows")
        for log in sinks.STAGE_LOG_NAMES]
    return functools.reduce(DataFrame.unionByName, counts)


def context_assembly(spark, data_dir, as_of=DEFAULT_AS_OF):
    return research.context_assembly(_inputs(_tables(spark, data_dir)), as_of)


def compliance_run(spark, data_dir, as_of=DEFAULT_AS_OF, run_id=None):
    """Compliance per tracked symbol; appends the compliance stage log."""
    t = _tables(spark, data_dir)
    clean = research.wanted_bars(t.daily_bars, t.tracked_symbols, as_of).checkpoint()
    out = research.compliance_run(distinct_symbols(t.tracked_symbols),
                                  research.signal_run(clean, as_of),
                                  risk.risk_snapshot(clean, as_of), t.restricted_symbols,
                                  t.risk_limits)
    root = job_dir(spark, "compliance_run", data_dir, as_of)
    out = sinks.publish(out, root, "compliance")
    logged = out.withColumn("feature_data", F.struct(F.col("risk_score").alias("risk_score")))
    sinks.write_stage_logs(logged, output_root(spark), run_id or _stage_run_id("compliance", data_dir, as_of),
                           RUN_TS, ["compliance"])
    return out


def advice_run(spark, data_dir, as_of=DEFAULT_AS_OF, run_id=None, run_ts=RUN_TS,
               generator=None):
    decisions = _decisions(spark, data_dir, as_of, run_id, run_ts, generator)
    return decisions.select("symbol", "compliance_status", "route", "advice", "advice_source")


def advice_prompts(spark, data_dir, as_of=DEFAULT_AS_OF, run_id=None, run_ts=RUN_TS):
    decisions = _decisions(spark, data_dir, as_of, run_id, run_ts)
    return adv.advice_prompts(decisions).select("symbol", "prompt")


def advice_generation(spark, data_dir, as_of=DEFAULT_AS_OF, run_id=None, run_ts=RUN_TS,
                      generator=None):
    """Advice for passing symbols; appends their financial_advice log rows."""
    run_id = run_id or f"research-{as_of}"
    decisions = _decisions(spark, data_dir, as_of, run_id, run_ts)
    out = adv.generate_advice(adv.advice_prompts(decisions), generator)
    root = job_dir(spark, "advice_generation", data_dir, run_id)
    out = sinks.publish(out, root, "advice")
    logged = out.withColumn("compliance_status", F.lit("PASS"))
    sinks.write_stage_logs(logged, output_root(spark), f"advice-{run_id}", run_ts,
                           ["financial_advice"])
    return out


def research_reports(spark, data_dir, as_of=DEFAULT_AS_OF, run_id=None, run_ts=RUN_TS):
    decisions = _decisions(spark, data_dir, as_of, run_id, run_ts)
    return rep.research_reports(decisions.withColumnRenamed("advice", "final_advice"))


def indicator_table(spark, data_dir, as_of=DEFAULT_AS_OF):
    clean = _clean(_tables(spark, data_dir), as_of)
    return rep.indicator_table(bops.market_snapshot(clean), risk.risk_snapshot(clean, as_of))


def request_stream_run(spark, data_dir, as_of=DEFAULT_AS_OF, generator=None):
    """Answers insight requests as a stream; progress and the per-symbol decisions
    cache live in a folder of their own for each ``as_of``."""
    t = _tables(spark, data_dir)
    root = os.path.join(job_dir(spark, "request_stream_run", data_dir), f"as_of={as_of}")
    return request_stream.stream_requests(
        spark, stream_path(data_dir, "analysis_requests"), _inputs(t), root,
        os.path.join(root, "checkpoint"), "requests", as_of, generator=generator)
