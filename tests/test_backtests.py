"""Backtests: as-of joins on hand-made days, and laws that tie history to single runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import raw_bars
from tickerscope import schemas
from tickerscope.operators import backtest
from tickerscope.operators import bars as B
from tickerscope.operators import training as TR
from tickerscope.plans import jobs


def _decisions(spark, *rows):
    """Made-up audit records: (run_id, symbol, logged_at, signal)."""
    known = {"run_id": 0, "symbol": 1, "logged_at": 2, "signal": 3, "compliance_status": None}
    table = [tuple("PASS" if known[c] is None else row[known[c]] for c in known) for row in rows]
    out = spark.createDataFrame(table, "run_id string, symbol string, logged_at timestamp, signal string, "
                                       "compliance_status string")
    for field in schemas.TABLES["audit_log"].fields:
        if field.name not in known:
            out = out.withColumn(field.name, F.lit(None).cast(field.dataType))
    return out


@pytest.fixture(scope="module")
def prices(spark):
    # Monday 2026-03-02 to Monday 2026-03-09, without a usable close on Wednesday.
    return raw_bars(spark, {"AAA": [100.0, 101.0, None, 101.1, 90.0, 99.0]}, "2026-03-09")


def test_decisions_meet_the_bars_around_them(spark, prices):
    at = dt.datetime
    audit = _decisions(
        spark, ("early", "AAA", at(2026, 3, 1, 12), "BUY"), ("mon", " aaa", at(2026, 3, 2, 9), "BUY"),
        ("wed", "AAA", at(2026, 3, 4, 9), "HOLD"), ("sat", "AAA", at(2026, 3, 7, 9), "SELL"),
        ("last", "AAA", at(2026, 3, 9, 9), "BUY"), ("none", "ZZZ", at(2026, 3, 4, 9), "BUY"),
        ("odd", "AAA", at(2026, 3, 4, 9), None), ("blank", " ", at(2026, 3, 4, 9), "BUY"))
    rows = {r.run_id: r for r in backtest.decision_outcomes(audit, B.clean_bars(prices)).collect()}
    got = {k: (r.base_date and r.base_date.day, r.outcome_date and r.outcome_date.day, r.direction, r.hit)
           for k, r in rows.items()}
    assert got == {"early": (None, None, None, None), "mon": (2, 3, 1, True), "wed": (3, 5, 0, True),
                   "sat": (6, 9, 1, False), "last": (9, None, None, None), "none": (None,) * 4,
                   "odd": (3, 5, 0, None), "blank": (None,) * 4}
    two = {r.run_id: r for r in backtest.decision_outcomes(audit, B.clean_bars(prices), 2).collect()}
    assert two["mon"].outcome_date.day == 5 and two["sat"].outcome_date is None
    assert rows["mon"].symbol == " aaa"
    with pytest.raises(ValueError):
        backtest.decision_outcomes(audit, B.clean_bars(prices), 0)


def test_filings_of_a_day_share_one_move(spark, prices):
    at = dt.datetime
    rows = [(1, "AAA", "10-K", at(2026, 3, 3, 1)), (2, "aaa ", "8-K", at(2026, 3, 3, 23)),
            (3, "AAA", "10-k", at(2026, 3, 3, 1)), (4, "AAA", "10-Q", at(2026, 3, 1, 1)),
            (5, "AAA", "10-Q", at(2026, 3, 9, 1)), (1, "AAA", "10-K", at(2026, 3, 3, 1))]
    filings = spark.createDataFrame(rows, "filing_id long, symbol string, form_type string, filed_at timestamp")
    got = {r.filing_id: r for r in backtest.filing_reactions(filings, B.clean_bars(prices)).collect()}
    assert set(got) == {1, 2, 4, 5}
    assert got[1].price_move == got[2].price_move == pytest.approx(0.011)
    assert (got[1].before_date.day, got[1].after_date.day) == (2, 5)
    assert got[4].before_date is None and got[4].after_date.day == 2 and got[4].price_move is None
    assert got[5].before_date.day == 6 and got[5].after_date is None and got[5].volatility > 0


def test_late_and_revised_bars_outdate_decisions(spark):
    def bar(day: dt.date, *received: dt.datetime, symbol: str = "AAA"):
        return [(symbol, day, 1.0, 1.0, 1.0, 1.0, 1, r, "eod") for r in received]
    day, at = dt.date, dt.datetime
    feed = (bar(day(2026, 3, 2), at(2026, 3, 2, 21)) + bar(day(2026, 3, 3), at(2026, 3, 20, 21))
            + bar(day(2026, 3, 4), at(2026, 3, 4, 21), at(2026, 5, 1)) * 2
            + bar(day(2026, 3, 5), at(2026, 3, 5, 21), symbol=" aaa") + bar(day(2026, 3, 5), at(2026, 3, 12))
            + bar(day(2024, 3, 10), at(2027, 1, 1)) + bar(day(2024, 3, 11), at(2027, 1, 1)))
    audit = _decisions(spark, ("a", "AAA", at(2026, 3, 10, 9), "BUY"), ("b", "AAA", at(2026, 4, 1), "BUY"),
                       ("c", "AAA", at(2026, 3, 3, 23), "BUY"), ("d", "BBB", at(2026, 3, 10), "BUY"),
                       ("e", "AAA", at(2028, 4, 1), "BUY"))
    got = {r.run_id: (r.late_bars, r.revised_bars, r.first_affected_date, r.outdated) for r in
           backtest.outdated_decisions(audit, spark.createDataFrame(feed, schemas.DAILY_BARS)).collect()}
    assert got == {"a": (2, 2, day(2024, 3, 11), True), "b": (0, 1, day(2026, 3, 4), True),
                   "c": (2, 0, day(2024, 3, 10), True), "d": (0, 0, None, False),
                   "e": (0, 0, None, False)}


def test_drift_judges_stored_forests_on_later_bars(spark, sf0001):
    drift = {r.symbol: r for r in jobs.model_drift(spark, sf0001).collect()}
    before = {r.symbol: r for r in jobs.holdout_accuracy(spark, sf0001, "2026-06-30").collect()}
    assert set(drift) == set(before) and drift
    labelled = jobs._clean(jobs._tables(spark, sf0001)).where("bar_date > '2026-06-30'").groupBy("symbol").count()
    counts = {r.symbol: r["count"] for r in labelled.collect()}
    for symbol, row in drift.items():
        assert (row.test_rows, row.accuracy) == (before[symbol].test_rows, pytest.approx(before[symbol].accuracy))
        assert 0 <= row.new_correct <= row.new_rows == max(counts.get(symbol, 0) - 1, 0)
        assert (row.new_accuracy is None) == (row.new_rows == 0)
    assert jobs.model_drift(spark, sf0001, as_of="2026-06-30").where("new_rows > 0").isEmpty()


def test_scoring_row_can_be_the_newest_bar(spark):
    clean = B.clean_bars(raw_bars(spark, {"AAA": [100 + (i * 7) % 11 for i in map(float, range(40))],
                                          "NEW": [1.0] * 10}))
    rows = TR.feature_rows(clean)
    labelled, latest = (TR.scoring_rows(rows, row).collect() for row in ("labelled", "latest"))
    assert [str(r.feature_date) for r in labelled + latest] == ["2026-12-30", "2026-12-31"]
    assert labelled[0].label is not None and latest[0].label is None
    with pytest.raises(ValueError):
        TR.scoring_rows(rows, "first")


def test_new_mentions_add_up_to_matches(spark, sf0001):
    found = jobs.news_mention_features(spark, sf0001).groupBy("symbol").agg(F.sum("new_mentions").alias("n"))
    matches = jobs.news_matches(spark, sf0001).groupBy("symbol").agg(F.count("*").alias("n"))
    assert found.where("n > 0").exceptAll(matches).isEmpty() and matches.exceptAll(found).isEmpty()
