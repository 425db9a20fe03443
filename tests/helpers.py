"""Small input tables built inside tests."""

from __future__ import annotations

import datetime as dt

from tickerscope import schemas


def weekdays(n: int, end: str = "2026-12-31") -> list[dt.date]:
    """The n weekdays ending on ``end`` (inclusive), oldest first."""
    day = dt.date.fromisoformat(end)
    out = []
    while len(out) < n:
        if day.weekday() < 5:
            out.append(day)
        day -= dt.timedelta(days=1)
    return out[::-1]


def raw_bars(spark, series: dict[str, list], end: str = "2026-12-31"):
    """A raw daily_bars table: one eod row per close (None allowed), ending at ``end``."""
    rows = []
    for symbol, closes in series.items():
        for day, c in zip(weekdays(len(closes), end), closes):
            received = dt.datetime.combine(day, dt.time(21, 30))
            rows.append((symbol, day, c, c, c, c, 1000, received, "eod"))
    return spark.createDataFrame(rows, schemas.DAILY_BARS)
