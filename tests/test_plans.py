"""Physical plans: no cartesian products, no unpartitioned windows, no row-wise Python,
and date filters pushed into the Parquet scan."""

from __future__ import annotations

import re

import pytest

from tickerscope.operators import audit, bars, news, risk, training
from tickerscope.plans import charts, jobs, research, series


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def frames(spark, sf001):
    t = jobs._tables(spark, sf001)
    clean = bars.clean_bars(t.daily_bars)
    return {
        "risk_snapshot": risk.risk_snapshot(clean),
        "training_set": training.training_set(clean),
        "rsi": series.rsi_strict_series(clean, "1y"),
        "ema": series.ema_series(clean),
        "news_digest": news.news_digest(t.tracked_symbols, t.news_articles),
        "news_matches": news.news_matches(t.tracked_symbols, t.news_articles),
        "latest_decisions": audit.latest_decisions(t.audit_log),
        "charts": charts.chart_requests(jobs._validated(spark, sf001),
                                        bars.clean_bars(t.daily_bars, "9999-12-31")),
        "context": research.context_assembly(jobs._inputs(t)),
    }


def test_no_cartesian_or_nested_loop_or_row_udf(frames):
    for name, df in frames.items():
        plan = _plan(df)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
            assert bad not in plan, (name, bad)


def test_windows_are_partitioned(frames):
    for name, df in frames.items():
        for line in _plan(df).splitlines():
            if re.search(r"\bWindow \[", line):
                assert not re.search(r"\], \[\], \[", line), (name, line)


def test_date_filters_reach_the_scan(frames):
    plan = _plan(frames["risk_snapshot"])
    assert "PushedFilters: [IsNotNull(bar_date), LessThanOrEqual(bar_date" in plan
    assert "GreaterThan(bar_date" in plan
