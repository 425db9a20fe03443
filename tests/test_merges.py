"""Upserts and streams: batch splitting, replays and restarts do not change the result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tickerscope.operators import bars as B
from tickerscope.plans import jobs
from tickerscope.sources.tables import read_table
from tickerscope.streaming import bars as BS


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_merge_ignores_batch_split_order_and_replay(spark, sf0001):
    raw = read_table(spark, sf0001, "daily_bars")
    expected = _rows(B.clean_bars(raw, "9999-12-31"))
    table = os.path.join(_scratch(), "bars")
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=3)
    for i, part in enumerate(reversed(parts)):
        BS.merge_batch(part, table, i)
    BS.merge_batch(parts[0], table, 3)
    BS.merge_batch(parts[1], table, 1)
    assert _rows(BS.published(spark, table)) == expected


def test_stream_merge_survives_restart(spark, sf0001):
    raw = read_table(spark, sf0001, "daily_bars")
    land = os.path.join(_scratch(), "landing")
    first, second = raw.randomSplit([1.0, 1.0], seed=5)
    first.repartition(3).write.parquet(os.path.join(land, "a"))
    root = _scratch()
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "ckpt")
    BS.stream_merge(spark, os.path.join(land, "*"), table, ckpt, max_files_per_trigger=1)
    second.repartition(2).write.parquet(os.path.join(land, "b"))
    first.limit(50).write.parquet(os.path.join(land, "c"))
    out = BS.stream_merge(spark, os.path.join(land, "*"), table, ckpt, max_files_per_trigger=1)
    assert _rows(out) == _rows(B.clean_bars(raw, "9999-12-31"))


def test_research_run_is_idempotent_per_run(spark, sf0001):
    drop = ["market_data", "feature_data", "news_headlines"]
    first = _rows(jobs.research_run(spark, sf0001, run_id="r-test").drop(*drop))
    again = jobs.research_run(spark, sf0001, run_id="r-test")
    tracked = read_table(spark, sf0001, "tracked_symbols")
    from tickerscope.functions.symbols import distinct_symbols
    symbols = {r[0] for r in distinct_symbols(tracked).collect()}
    rows = again.collect()
    assert sorted(r.symbol for r in rows) == sorted(symbols)
    assert first == _rows(again.drop(*drop))
    for r in rows:
        assert r.workflow_stage == "audit"
        if r.market_data is None:
            assert r.compliance_status == "REVIEW" and r.signal is None
    logs = jobs.stage_logs_run(spark, sf0001, run_id="r-test").collect()
    counts = {r.log: r.rows for r in logs}
    assert counts["financial_advice"] + counts["human_review"] == len(symbols)
    assert {r.log: r.action for r in logs} == {
        "market_data": "get_market_data", "financial_news": "get_latest_financial_news",
        "sec_filings": "get_sec_filings", "feature_data": "get_feature_data",
        "signals": "generate_signal", "compliance": "check_compliance",
        "financial_advice": "provide_financial_advise", "human_review": "perform_human_review"}
    assert counts["financial_news"] == counts["compliance"] == len(symbols)


def test_request_stream_equals_batch(spark, sf0001):
    from tickerscope.plans import research
    from tickerscope.streaming import requests as RS
    streamed = jobs.request_stream_run(spark, sf0001)
    requests = read_table(spark, sf0001, "analysis_requests")
    t = jobs._tables(spark, sf0001)
    inputs = research.ResearchInputs(
        RS.insight_requests(requests).select("symbol"), t.daily_bars, t.news_articles,
        t.filings, t.restricted_symbols, t.risk_limits)
    decisions = research.research_decisions(inputs)
    batch = RS.batch_answers(requests, decisions, "x")
    key = ["request_id", "symbol", "signal", "compliance_status", "decision_source"]
    assert _rows(streamed.select(*key)) == _rows(batch.select(*key))
    assert streamed.groupBy("request_id").count().where(F.col("count") > 1).count() == 0


def test_request_stream_batches_restart_and_redelivery(spark, sf0001):
    from tickerscope.plans import research
    from tickerscope.streaming import requests as RS
    requests = read_table(spark, sf0001, "analysis_requests")
    land = os.path.join(_scratch(), "landing")
    first, second = requests.randomSplit([1.0, 1.0], seed=11)
    first.repartition(3).write.parquet(os.path.join(land, "a"))
    root = _scratch()
    t = jobs._tables(spark, sf0001)
    inputs = research.ResearchInputs(t.tracked_symbols, t.daily_bars, t.news_articles,
                                      t.filings, t.restricted_symbols, t.risk_limits)
    ckpt = os.path.join(root, "ckpt")
    RS.stream_requests(spark, os.path.join(land, "*"), inputs, root, ckpt,
                       max_files_per_trigger=1)
    second.repartition(2).write.parquet(os.path.join(land, "b"))
    first.limit(20).write.parquet(os.path.join(land, "c"))
    streamed = RS.stream_requests(spark, os.path.join(land, "*"), inputs, root, ckpt,
                                  max_files_per_trigger=1)
    decided = research.research_decisions(research.ResearchInputs(
        RS.insight_requests(requests).select("symbol"), t.daily_bars, t.news_articles,
        t.filings, t.restricted_symbols, t.risk_limits))
    batch = RS.batch_answers(requests, decided, "x")
    key = ["request_id", "symbol", "signal", "compliance_status", "decision_source"]
    assert _rows(streamed.select(*key)) == _rows(batch.select(*key))
    assert streamed.select("run_id").distinct().count() > 1
    audit = spark.read.parquet(os.path.join(root, "audit"))
    assert audit.groupBy("run_id", "symbol").count().where(F.col("count") > 1).count() == 0


def test_feed_labels_keep_one_row_per_bar(spark):
    from tests.conftest import data_root
    raw = read_table(spark, os.path.join(data_root(), "odd"), "daily_bars")
    labelled = B.label_feed(raw).cache()
    assert labelled.count() == raw.count()
    kept = labelled.where(F.col("reason").isNull())
    assert kept.groupBy("symbol", "bar_date").count().where(F.col("count") > 1).count() == 0
    curated = B.clean_bars(raw)
    assert _rows(kept.select(*curated.columns)) == _rows(curated)
    labelled.unpersist()


def test_feed_labels_of_a_delivery_repeated_often(spark):
    # A made-up feed: one bar delivered 25 times and corrected ones, in an order that changes.
    raw = spark.sql("""
        select ' abc' symbol, date'2026-01-05' bar_date, 1d open, 1d high, 1d low, 1d close, 5L volume,
               timestamp'2026-01-05 22:00:00' received_at, 'eod' feed from range(25)
        union all
        select 'ABC', date'2026-01-06', 1d, 1d, 1d, 2d + id div 12, 5L,
               timestamp'2026-01-06 22:00:00' + make_interval(0, 0, 0, id div 12), 'eod' from range(24)
        """).orderBy(F.rand())
    for at_once in (1, 10, 100):
        labelled = B.label_feed(raw, "2026-12-31", at_once)
        found = {(r.symbol, r.close, r.reason): r["count"]
                 for r in labelled.groupBy("symbol", "close", "reason").count().collect()}
        assert found == {("ABC", 1.0, None): 1, ("ABC", 1.0, "repeat"): 24, ("ABC", 2.0, "superseded"): 12,
                         ("ABC", 3.0, None): 1, ("ABC", 3.0, "repeat"): 11}


def test_new_input_and_new_generator_give_new_decisions(spark, sf0001):
    from tickerscope.plans import research
    from tickerscope.streaming import requests as RS
    t = jobs._tables(spark, sf0001)
    inputs = research.ResearchInputs(t.tracked_symbols, t.daily_bars, t.news_articles, t.filings,
                                     t.restricted_symbols, t.risk_limits)
    symbol = B.clean_bars(t.daily_bars).groupBy("symbol").count().orderBy(F.desc("count")).first()[0]
    root = _scratch()

    def ask(request_id, generator=None):
        batch = spark.createDataFrame([(request_id, symbol)], "request_id long, symbol string").withColumn(
            "requested_at", F.current_timestamp())
        RS.answer_batch(batch, request_id, inputs, root, "r", generator=generator)
        audit = spark.read.parquet(os.path.join(root, "audit")).where(F.col("run_id") == f"r-{request_id}")
        return audit.select("market_data.last_close", "final_advice").first()

    first = ask(1)
    assert ask(2) == first
    assert len(os.listdir(os.path.join(root, "decisions_cache"))) == 1
    newest = t.daily_bars.where(F.upper(F.trim("symbol")) == symbol).orderBy(
        F.desc("bar_date"), F.desc("received_at")).limit(1)
    inputs.daily_bars = t.daily_bars.unionByName(newest.withColumn("close", F.lit(77.0)).withColumn(
        "received_at", F.col("received_at") + F.expr("INTERVAL 1 DAY")))
    assert ask(3).last_close == 77.0
    advice = ask(4, lambda prompt: "Buy none.").final_advice, ask(5, lambda prompt: "Buy all.").final_advice
    assert advice[0] != advice[1] or "review" in advice[0]
    assert len(os.listdir(os.path.join(root, "decisions_cache"))) == 4
