"""Laws that tie queries together: history vs snapshot, export round trip, prompts, rescoring."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from tickerscope.operators import advice as A
from tickerscope.operators import audit as AU
from tickerscope.operators import bars as B
from tickerscope.operators import model as M
from tickerscope.operators import risk as R
from tickerscope.operators import training as TR
from tickerscope.plans import jobs, research
from tickerscope.sources.tables import read_table


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("day", ["2026-03-02", "2026-12-31"])
def test_history_row_equals_snapshot_as_of_that_day(spark, sf0001, day):
    raw = read_table(spark, sf0001, "daily_bars")
    hist = {r.symbol: r for r in R.risk_history(B.clean_bars(raw, "2026-12-31"), day, day)
            .collect()}
    snap = {r.symbol: r for r in R.risk_snapshot(B.clean_bars(raw, day), day).collect()}
    assert set(hist) <= set(snap) and hist
    for sym, h in hist.items():
        s = snap[sym]
        assert h.bars == s.bars
        for c in ("moving_average_50", "moving_average_200", "rsi", "macd", "volatility",
                  "risk_score"):
            assert _close(h[c], s[c]), (sym, c, h[c], s[c])


def test_json_lines_round_trip(spark, sf0001):
    audit = read_table(spark, sf0001, "audit_log")
    lines = AU.audit_json_lines(audit).collect()
    rows = audit.collect()
    assert len(lines) == len(rows)
    parsed = sorted((json.loads(x.line) for x in lines),
                    key=lambda d: (d["run_id"], d["symbol"], d["logged_at"]))
    for d in parsed:
        assert list(d) == list(audit.columns)
        assert d["logged_at"].endswith("Z") and len(d["logged_at"]) == 27
    original = sorted(rows, key=lambda r: (r.run_id, r.symbol, r.logged_at))
    for d, r in zip(parsed, original):
        assert d["confidence"] == r.confidence and d["news_headlines"] == r.news_headlines
        if r.feature_data is not None:
            assert d["feature_data"]["risk_score"] == r.feature_data.risk_score


def test_prompt_labels_once_in_order(spark):
    df = spark.createDataFrame(
        [("AAA", "BUY", 0.61, 55.0, "PASS", "0.42", ["h1"], ["s1"])],
        "symbol string, signal string, confidence double, accuracy double, "
        "compliance_status string, risk string, headlines array<string>, "
        "summaries array<string>").withColumns({
            "market_data": F.lit(None).cast("struct<last_close:double>"),
            "feature_data": F.lit(None).cast("struct<rsi:double>"),
            "filings": F.array().cast("array<struct<form_type:string>>")})
    prompt = A.advice_prompts(df).collect()[0].prompt
    labels = ["Symbol:", "Market Data:", "News:", "Filings:", "Feature Data:", "Signal:",
              "Confidence:", "Accuracy:", "Compliance:", "Risk:"]
    positions = [prompt.index(label) for label in labels]
    assert positions == sorted(positions)
    assert all(prompt.count(label) == 1 for label in labels)
    assert "Market Data: N/A" in prompt and "Filings: []" in prompt
    advice = A.generate_advice(A.advice_prompts(df)).collect()[0]
    assert advice.advice.endswith(A.DISCLAIMER) and "AAA" in advice.advice
    assert advice.advice_source == "template"


def test_failing_generator_gives_null_advice(spark):
    prompts = spark.createDataFrame([("AAA", "BUY", "p1"), ("BBB", "SELL", "p2")],
                                    "symbol string, signal string, prompt string")

    def generator(prompt):
        if prompt == "p2":
            raise RuntimeError("service unavailable")
        return "advice for " + prompt

    out = {r.symbol: r for r in A.generate_advice(prompts, generator).collect()}
    assert out["AAA"].advice == "advice for p1" and out["AAA"].error is None
    assert out["BBB"].advice is None and "service unavailable" in out["BBB"].error


def test_stored_forest_rescores_like_the_fit(spark, sf0001):
    clean = B.clean_bars(read_table(spark, sf0001, "daily_bars"))
    split = TR.chronological_split(TR.training_set(clean))
    stats = TR.scaler_stats(split)
    scaled = TR.apply_scaler(split, stats)
    trees = M.fit_forests(scaled, 20)
    fitted = {r.symbol: r for r in M.fit_and_score(TR.standardize(split), 20).collect()}
    last = TR.apply_scaler(TR.scoring_rows(TR.training_set(clean)), stats)
    rescored = {r.symbol: r for r in M.predict_forests(trees, last, "feature_date").collect()}
    assert set(rescored) == set(fitted) and rescored
    for sym, r in rescored.items():
        assert _close(r.p_buy, fitted[sym].p_buy) and _close(r.p_sell, fitted[sym].p_sell)


def test_reports_follow_section_order(spark, sf0001):
    reports = jobs.research_reports(spark, sf0001, run_id="r-report").collect()
    assert reports
    for r in reports:
        text = r.report
        assert text.startswith(f"AI Financial Insights Report: {r.symbol}")
        order = [text.index(x) for x in ("Last Close:", "Risk Score:", "Recent News",
                                         "SEC Filings", "Financial Advice")]
        assert order == sorted(order)
    assert research.model_parallelism(spark) >= 1


def test_compliance_run_matches_plain_python_rules(spark, sf0001):
    out = {r.symbol: r for r in jobs.compliance_run(spark, sf0001).collect()}
    signals = {r.symbol: r.signal for r in jobs.signal_run(spark, sf0001).collect()}
    risks = {r.symbol: r.risk_score for r in jobs.risk_snapshot(spark, sf0001).collect()}
    restricted = {r.symbol for r in jobs.restricted_flags(spark, sf0001).collect()
                  if r.restricted}
    limits = {r.signal: r.risk_limit
              for r in read_table(spark, sf0001, "risk_limits").collect()}
    assert out
    for sym, row in out.items():
        signal, risk = signals.get(sym), risks.get(sym)
        limit = limits.get(signal or "HOLD", 0.7)
        if sym in restricted:
            want = "REVIEW"
        elif signal is None or risk is None:
            want = "REVIEW"
        elif risk > limit:
            want = "FAILED"
        else:
            want = "PASS"
        assert (row.compliance_status, row.risk_limit, row.signal) == (want, limit, signal), sym
        text = "N/A" if risk is None or risk == 0 else f"{risk:.2f}"
        assert row.risk == text
