"""Signal, compliance and routing rules on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickerscope.functions import rules
from tickerscope.operators import compliance as C


def test_signal_rule(spark):
    df = spark.createDataFrame([(0.56, 0.30, 0.14), (0.20, 0.60, 0.20), (0.55, 0.45, 0.0)],
                               "p_buy double, p_sell double, p_hold double")
    sig = rules.decide_signal("p_buy", "p_sell")
    out = df.select(sig.alias("s"), rules.signal_confidence(sig, "p_buy", "p_sell", "p_hold")
                    .alias("c")).collect()
    assert [(r["s"], r["c"]) for r in out] == [("BUY", 0.56), ("SELL", 0.6), ("HOLD", 0.0)]


def _policy(spark):
    restricted = spark.createDataFrame([(" tsla ",), ("GME",)], "symbol string")
    limits = spark.createDataFrame([("BUY", 0.65), ("SELL", 0.8), ("HOLD", 1.0)],
                                   "signal string, risk_limit double")
    return restricted, limits


def test_compliance_rule(spark):
    restricted, limits = _policy(spark)
    rows = [("A", "BUY", 0.65), ("B", "BUY", 0.651), ("C", "SELL", 0.81), ("D", "HOLD", 1.0),
            ("E", "WAIT", 0.71), ("TSLA", "BUY", 0.9), ("F", None, 0.2), ("G", "BUY", None)]
    df = spark.createDataFrame(rows, "symbol string, signal string, risk_score double")
    out = {r["symbol"]: r for r in C.compliance(df, restricted, limits).collect()}
    assert {k: v["compliance_status"] for k, v in out.items()} == {
        "A": "PASS", "B": "FAILED", "C": "FAILED", "D": "PASS", "E": "FAILED",
        "TSLA": "REVIEW", "F": "REVIEW", "G": "REVIEW"}
    assert out["B"]["compliance_reason"] == "Signal 'BUY' exceeds risk threshold (0.65 > 0.65)."
    assert out["A"]["compliance_reason"] == \
        "Signal 'BUY' passed compliance checks with risk score 0.65."
    assert out["TSLA"]["compliance_reason"] == \
        "TSLA is in the restricted list and needs manual review."
    assert out["G"]["risk"] == "N/A"
    assert out["F"]["risk_limit"] == 1.0 and out["E"]["risk_limit"] == 0.7


def test_routes(spark):
    df = spark.createDataFrame([("PASS",), ("FAILED",), ("REVIEW",), (None,), ("pass",)],
                               "s string")
    out = [r[0] for r in df.select(rules.route(F.col("s"))).collect()]
    assert out == ["financial advisory"] + ["human review"] * 4
