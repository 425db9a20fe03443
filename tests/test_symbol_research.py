"""Research for chosen symbols: only they are assessed, with any caller's generator."""

from __future__ import annotations

import os

from tickerscope.operators.advice import DISCLAIMER
from tickerscope.plans import jobs


def test_chosen_symbols(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    known = jobs.research_run(spark, data).where("signal is not null").orderBy(
        "compliance_status", ascending=False).select("symbol", "signal", "confidence").first()
    chosen = [f" {known.symbol.lower()} ", known.symbol, "no such symbol", " ", None]
    found = {r.symbol: r for r in jobs.symbol_research(
        spark, data, chosen, generator=lambda prompt: "Hold on.").collect()}
    assert set(found) == {known.symbol, "NO SUCH SYMBOL"}
    assert (found[known.symbol].signal, found[known.symbol].confidence) == known[1:]
    assert found["NO SUCH SYMBOL"].signal is None
    for row in found.values():
        if row.compliance_status == "PASS":
            assert row.advice == f"Hold on. {DISCLAIMER}" and row.advice_source == "generator"
        else:
            assert row.advice_source == "review"
    assert jobs.symbol_research(spark, data, []).count() == 0


def test_results_of_two_dates_are_read_side_by_side(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = jobs.market_snapshot(spark, data, "2026-06-30")
    second = jobs.market_snapshot(spark, data, "2026-12-31")
    assert first.count() > 0 and second.count() > 0
