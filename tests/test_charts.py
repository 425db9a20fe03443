"""Chart requests: one popular chart is answered by many tasks."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from tests.helpers import raw_bars
from tickerscope.operators import bars as B
from tickerscope.plans import charts


def test_requests_for_one_chart_are_spread(spark):
    clean = B.clean_bars(raw_bars(spark, {"AAA": [float(i) for i in range(1, 60)]}))
    when = dt.datetime(2026, 12, 31, 12)
    requests = spark.createDataFrame(
        [(i, "AAA", "1mo", "1d", when, "ok", "chart") for i in range(3000)] + [(9999, "AAA", "2mo", "1wk", when,
                                                                               "ok", "chart")],
        "request_id long, symbol string, period string, bar_interval string, requested_at timestamp, "
        "status string, action string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")      # count tasks before small ones are merged
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        answers = charts.chart_requests(requests, clean).withColumn("task", F.spark_partition_id())
        tasks = answers.groupBy("task").agg(F.count_distinct("request_id").alias("n")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(r.n for r in tasks) == 3001
    assert len(tasks) > 4 and max(r.n for r in tasks) < 1200
    expected = charts.price_chart(clean, "1mo").drop("symbol")
    assert answers.where("request_id = 7").select(expected.columns).exceptAll(expected).isEmpty()


def test_charts_are_cut_from_one_series(spark):
    """Charts that overlap share their bars: none has its own rows shuffled, and each is right."""
    rng = random.Random(3)
    clean = B.clean_bars(raw_bars(spark, {"AAA": [50 + rng.random() for _ in range(1500)],
                                          "BBB": [90 + rng.random() for _ in range(45)]})).checkpoint()
    settings = [("1mo", "1d", "2026-12-31"), ("5y", "1d", "2026-11-12"), ("5y", "1wk", "2026-11-12"),
                ("9mo", "1wk", "2026-03-01"), ("5y", "1mo", "2026-11-12")]
    asked = [(s, *setting) for s in ("AAA", "BBB") for setting in settings]
    requests = spark.createDataFrame(
        [(n, s, p, i, dt.datetime.fromisoformat(d), "ok", "chart") for n, (s, p, i, d) in enumerate(asked)],
        "request_id long, symbol string, period string, bar_interval string, requested_at timestamp, "
        "status string, action string")
    answers = charts.chart_requests(requests, clean)
    plan = answers._jdf.queryExecution().executedPlan().toString()
    shuffled_by = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert shuffled_by and not any("period" in keys or "as_of" in keys for keys in shuffled_by)
    got = answers.collect()
    for setting in settings:
        ids = [n for n, a in enumerate(asked) if a[1:] == setting]
        expected = charts.price_chart(clean, *setting).collect()
        answered = [tuple(r)[1:] for r in got if r.request_id in ids]
        assert sorted(answered, key=lambda r: r[:2]) == sorted(map(tuple, expected), key=lambda r: r[:2])
