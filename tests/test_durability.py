"""Jobs on new data, reruns and tables stored as folders of part files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tickerscope.functions.periods import period_months_col
from tickerscope.plans import jobs
from tickerscope.sources import sinks
from tickerscope.sources.tables import read_table


@pytest.fixture
def landed(spark, sf0001, tmp_path):
    """Lands some rows of the price feed as a folder of part files."""
    feed = spark.read.parquet(os.path.join(sf0001, "daily_bars.parquet"))
    symbol = F.upper(F.trim("symbol"))
    few = [r["s"] for r in feed.select(symbol.alias("s")).distinct().orderBy("s").limit(3).collect()]
    feed = feed.where(symbol.isin(few))

    def land(share: int) -> str:
        (feed.where(F.pmod(F.xxhash64("bar_date"), F.lit(10)) < share).repartition(3)
         .write.mode("append").parquet(str(tmp_path / "daily_bars.parquet")))
        return str(tmp_path)
    return land


def test_merges_take_in_new_rows_from_folders(spark, landed):
    first = jobs.bars_merge(spark, landed(5)).count()
    data_dir = landed(10)
    whole = jobs.bars_ingest(spark, data_dir).select("symbol", "bar_date", "close")
    assert first < whole.count()
    for merged in (jobs.bars_merge(spark, data_dir), jobs.bars_stream_merge(spark, data_dir)):
        assert merged.select("symbol", "bar_date", "close").exceptAll(whole).isEmpty()
        assert merged.count() == whole.count()


def test_rerun_without_rows_leaves_none(spark, tmp_path):
    rows = spark.createDataFrame([("007", "A"), ("007", "B")], "run_id string, symbol string")
    path = str(tmp_path / "log")
    sinks.write_run(rows, path, "007")
    assert {tuple(r) for r in sinks.read_run(spark, path, "007").select("run_id", "symbol").collect()} \
        == {("007", "A"), ("007", "B")}
    sinks.write_run(rows.limit(0), path, "007")
    assert sinks.read_run(spark, path, "007").isEmpty()


def test_very_long_periods_are_bounded(spark):
    periods = spark.createDataFrame([("2y",), ("999999999y",), ("9" * 50 + "mo",), ("2Y",)], "p string")
    assert [r[0] for r in periods.select(period_months_col(F.col("p"))).collect()] \
        == [24, 12_000, 12_000, None]


def _landed_table(spark, folder, name, rows):
    rows.write.mode("append").parquet(str(folder / f"{name}.parquet"))


def test_an_earlier_result_stays_readable(spark, sf0001):
    for job in (jobs.market_snapshot, jobs.audit_dedupe, jobs.bars_quarantine, jobs.audit_json_export):
        first, second = job(spark, sf0001), job(spark, sf0001)
        assert first.count() == second.count() > 0
    runs = [jobs.research_run(spark, sf0001) for _ in range(2)]
    assert runs[0].select("symbol").exceptAll(runs[1].select("symbol")).isEmpty()


def test_compacted_trail_forgets_runs_that_left_the_log(spark, sf0001, tmp_path):
    log = read_table(spark, sf0001, "audit_log")
    first = log.select("run_id").orderBy("run_id").first()[0]
    _landed_table(spark, tmp_path, "audit_log", log)
    assert jobs.audit_dedupe(spark, str(tmp_path)).where(F.col("run_id") == first).count() > 0
    log.where(F.col("run_id") != first).write.mode("overwrite").parquet(str(tmp_path / "audit_log.parquet"))
    assert jobs.audit_dedupe(spark, str(tmp_path)).where(F.col("run_id") == first).isEmpty()


def test_empty_tables_give_empty_results(spark, sf0001, tmp_path):
    for name in ("daily_bars", "audit_log", "news_payloads", "filings", "tracked_symbols", "news_articles"):
        _landed_table(spark, tmp_path, name, read_table(spark, sf0001, name).limit(0))
    for job in (jobs.bars_merge, jobs.bars_stream_merge, jobs.bars_ingest, jobs.audit_dedupe,
                jobs.news_payload_stream, jobs.decision_outcomes, jobs.outdated_decisions,
                jobs.filing_reactions, jobs.news_mention_features, jobs.signal_history, jobs.model_drift):
        assert job(spark, str(tmp_path)).isEmpty(), job.__name__
