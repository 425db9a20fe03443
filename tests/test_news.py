"""The article catalog: its results on odd rows, and what it shuffles."""

from __future__ import annotations

import datetime as dt
import re

from tickerscope import schemas
from tickerscope.operators import news


def _articles(spark, *rows):
    """News rows from (fetch_id, symbol, day, position, article_id, title)."""
    names = ["fetch_id", "symbol", "fetched_at", "position", "article_id", "title"]
    given = [dict(zip(names, row)) for row in rows]
    for row in given:
        row["fetched_at"] = row["fetched_at"] and dt.datetime(2026, 5, row["fetched_at"])
    return spark.createDataFrame(
        [tuple(row.get(c) for c in schemas.NEWS_ARTICLES.names) for row in given], schemas.NEWS_ARTICLES)


def test_catalog_of_odd_rows(spark):
    articles = _articles(
        spark, (2, " aaa ", 3, 1, 7, "later"), (1, "BBB", 2, 2, 7, "first"), (1, "BBB", 2, 2, 7, "first"),
        (None, None, 4, 1, 7, None), (3, "AAA", 3, 4, 7, "later"), (4, "CCC", 1, 1, None, "no id"),
        (5, " ", 2, 1, None, None), (None, "AAA", 1, 1, 8, None), (6, "AAA", None, 1, 9, "undated"),
        (7, "AAA", 1, 1, 9, "dated"))
    got = {r.article_id: (r.title, r.first_fetched_at and r.first_fetched_at.day, r.fetches, r.symbols)
           for r in news.article_catalog(articles).collect()}
    assert got == {7: ("first", 2, 3, ["AAA", "BBB"]), None: ("no id", 1, 2, ["CCC"]),
                   8: (None, 1, 0, ["AAA"]), 9: ("undated", None, 2, ["AAA"])}
    assert news.article_catalog(articles.limit(0)).isEmpty()


def test_catalog_finds_distinct_fetches_without_texts(spark):
    catalog = news.article_catalog(_articles(spark, (1, "AAA", 1, 1, 7, "a")))
    plan = catalog._jdf.queryExecution().executedPlan().toString()
    by_fetch = re.findall(r"Aggregate\(keys=\[article_id#\d+L, fetch\w*#\d+L\], functions=\[(.*?)\]", plan)
    assert by_fetch and not any(by_fetch)
