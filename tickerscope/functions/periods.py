"""Trailing periods ('6mo', '2y') and bar intervals ('1d', '1wk', '1mo')."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_RE = r"^([1-9][0-9]*)(mo|y)$"
MAX_MONTHS = 12_000
INTERVALS = ("1d", "1wk", "1mo")


def period_months(period: str) -> int:
    """Months in a period text: 'Nmo' is N months, 'Ny' is 12 N. Anything else raises."""
    m = re.match(PERIOD_RE, period or "")
    if not m:
        raise ValueError(f"invalid period {period!r}: expected a positive integer and 'mo' or 'y'")
    n = int(m.group(1))
    return n if m.group(2) == "mo" else 12 * n


def period_months_col(period: Column) -> Column:
    """Column form of :func:`period_months`; NULL for an invalid period. Periods of more than
    a thousand years count as a thousand."""
    n = F.regexp_extract(period, PERIOD_RE, 1)
    unit = F.regexp_extract(period, PERIOD_RE, 2)
    number = F.when(n != "", F.coalesce(n.try_cast("int"), F.lit(MAX_MONTHS)))
    number = F.when(number > MAX_MONTHS, MAX_MONTHS).otherwise(number)
    months = F.when(unit == "y", number * 12).when(unit == "mo", number)
    return F.when(months > MAX_MONTHS, MAX_MONTHS).otherwise(months)


def valid_period(period: Column) -> Column:
    return period.rlike(PERIOD_RE)


def check_interval(interval: str) -> str:
    if interval not in INTERVALS:
        raise ValueError(f"invalid interval {interval!r}: expected one of {INTERVALS}")
    return interval


def bucket_start(bar_date: Column, interval: str) -> Column:
    """Label of the bar's bucket: Monday of its week, first of its month, or the day."""
    check_interval(interval)
    if interval == "1wk":
        return F.to_date(F.date_trunc("week", bar_date))
    if interval == "1mo":
        return F.trunc(bar_date, "month")
    return bar_date


def bucket_start_col(bar_date: Column, interval: Column) -> Column:
    """Per-row form of :func:`bucket_start` for an interval column."""
    return (F.when(interval == "1wk", F.to_date(F.date_trunc("week", bar_date)))
            .when(interval == "1mo", F.trunc(bar_date, "month"))
            .otherwise(bar_date))
