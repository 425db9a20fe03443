"""Readers: every format is read with the declared schema, never inferred."""

from __future__ import annotations

import os
import tempfile

from tickerscope import schemas
from tickerscope.sources.tables import read_bars, read_table


def test_csv_and_json_use_the_declared_schema(spark, sf0001):
    bars = read_table(spark, sf0001, "daily_bars").limit(50)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bars.write.option("header", "true").csv(os.path.join(folder, "daily_bars.csv"))
    bars.write.json(os.path.join(folder, "daily_bars.json"))
    for fmt in ("csv", "json"):
        df = read_table(spark, folder, "daily_bars", fmt)
        assert df.schema == schemas.DAILY_BARS
        assert df.count() == 50
        assert sorted(r.close for r in df.collect() if r.close is not None) == \
            sorted(r.close for r in bars.collect() if r.close is not None)


def test_read_bars_filters_normalised_symbols(spark, sf0001):
    some = read_bars(spark, sf0001, symbols=[" blm2 ", "ORX1"])
    assert {r[0] for r in some.selectExpr("upper(trim(symbol))").distinct().collect()} == \
        {"BLM2", "ORX1"}


def test_monthly_resampling_matches_sql(spark, sf001):
    from tests.compare import assert_same, duck
    from tickerscope.operators import bars
    from tickerscope.plans import jobs
    assert_same(jobs.resampled_bars(spark, sf001, interval="1mo"), duck(sf001),
                bars.MONTHLY_BARS_SQL)
