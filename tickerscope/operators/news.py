"""News: top results per fetch, per-symbol digests, the article catalog and mentions.

One symbol can own a large share of all news rows, so nothing here groups a symbol's
articles into one task: the latest fetch per symbol is a ``max`` aggregate (combined
map-side), and lists are built per fetch, which holds at most a page of results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerscope import DEFAULT_AS_OF
from tickerscope.functions.symbols import distinct_symbols, normalize_symbol

TOP_K = 5


def end_of_day(as_of) -> Column:
    """First instant after the UTC date ``as_of``: 'on or before as_of' is '< this'."""
    return F.to_timestamp(F.date_add(F.to_date(F.lit(str(as_of))), 1))


def top_news(articles: DataFrame, k: int = TOP_K) -> DataFrame:
    """For every fetch, its first k results by position, ranked 1..k."""
    rows = articles.dropDuplicates(["fetch_id", "position"])
    w = Window.partitionBy("fetch_id").orderBy("position")
    return (rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("fetch_id", normalize_symbol("symbol").alias("symbol"), "fetched_at",
                    F.col("rank").cast("int").alias("rank"), "position", "article_id",
                    "title", "description"))


def latest_fetch_articles(articles: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows of each symbol's latest fetch on or before as_of (ties: larger fetch_id)."""
    a = (articles.where(F.col("fetched_at") < end_of_day(as_of))
         .withColumn("symbol", normalize_symbol("symbol"))
         .where(F.col("symbol").isNotNull()))
    latest = (a.groupBy("symbol")
              .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("m"))
              .select("symbol", F.col("m.fetch_id").alias("fetch_id")))
    return a.join(latest, ["symbol", "fetch_id"], "left_semi")


def digest_lists(rows: DataFrame, order_col: str, k: int) -> DataFrame:
    """Per (symbol, fetch_id): first k titles and descriptions, aligned, NULL as ''."""
    item = F.struct(order_col, F.coalesce("title", F.lit("")).alias("t"),
                    F.coalesce("description", F.lit("")).alias("d"))
    return (rows.groupBy("symbol", "fetch_id")
            .agg(F.slice(F.sort_array(F.collect_list(item)), 1, k).alias("items"))
            .select("symbol", "fetch_id", F.col("items.t").alias("headlines"),
                    F.col("items.d").alias("summaries")))


def news_digest(tracked: DataFrame, articles: DataFrame, as_of=DEFAULT_AS_OF,
                k: int = TOP_K) -> DataFrame:
    """Per tracked symbol: fetch_id and the first k headlines and summaries of its latest fetch."""
    rows = latest_fetch_articles(articles, as_of).dropDuplicates(["fetch_id", "position"])
    ranked = rows.withColumn("_r", F.row_number().over(
        Window.partitionBy("fetch_id").orderBy("position"))).where(F.col("_r") <= k)
    lists = digest_lists(ranked, "position", k)
    return with_empty_lists(distinct_symbols(tracked).join(lists, "symbol", "left"))


def with_empty_lists(df: DataFrame) -> DataFrame:
    empty = F.array().cast("array<string>")
    return df.withColumns({"headlines": F.coalesce("headlines", empty),
                           "summaries": F.coalesce("summaries", empty)}).select(
        "symbol", "fetch_id", "headlines", "summaries")


def payload_news_digest(tracked: DataFrame, responses: DataFrame, as_of=DEFAULT_AS_OF,
                        k: int = TOP_K) -> DataFrame:
    """Per tracked symbol: first k articles of its latest usable raw response.

    ``responses`` is :func:`tickerscope.sources.payloads.news_responses`. Error
    responses are skipped, so they never hide an older usable one; an empty article
    list is usable and gives empty lists.
    """
    usable = responses.where(F.col("error").isNull()
                             & (F.col("requested_at") < end_of_day(as_of)))
    latest = (usable.groupBy("symbol")
              .agg(F.max_by(F.struct("fetch_id", "elements"),
                            F.struct("requested_at", "fetch_id")).alias("m"))
              .select("symbol", F.col("m.fetch_id").alias("fetch_id"),
                      F.slice("m.elements", 1, k).alias("top")))
    lists = latest.select(
        "symbol", "fetch_id",
        F.transform("top", lambda e: F.coalesce(e["title"], F.lit(""))).alias("headlines"),
        F.transform("top", lambda e: F.coalesce(e["description"], F.lit(""))).alias("summaries"))
    return with_empty_lists(distinct_symbols(tracked).join(lists, "symbol", "left"))


def article_catalog(articles: DataFrame) -> DataFrame:
    """One row per article_id: text of its first row, first sighting, fetch count, symbols.

    Distinct fetches are found in rows that hold only ids, so texts are shuffled once.
    """
    first = F.struct("fetched_at", "fetch_id", "position", "title", "description", "url",
                     "source_name", "published_at")
    rows = articles.select("article_id", first.alias("f"), normalize_symbol("symbol").alias("symbol"))
    fetches = articles.select("article_id", F.col("fetch_id").alias("fetch")).distinct()
    return (rows.unionByName(fetches, allowMissingColumns=True).groupBy("article_id")
            .agg(F.min("f").alias("f"), F.count("fetch").alias("fetches"),
                 F.array_sort(F.collect_set("symbol")).alias("symbols"))
            .select("article_id", "f.title", "f.description", "f.url", "f.source_name",
                    "f.published_at", F.col("f.fetched_at").alias("first_fetched_at"),
                    "fetches", "symbols"))


def news_activity(articles: DataFrame) -> DataFrame:
    """News flow per (symbol, UTC fetch date): fetches, distinct results, distinct
    articles, and articles fetched that day for the first time by any search.

    All counts are distinct-count aggregates, which Spark splits into partial
    aggregates before the shuffle, so a symbol with a large share of the news is
    spread over its days instead of landing in one task.
    """
    a = articles.select(normalize_symbol("symbol").alias("symbol"), "fetch_id", "position",
                        "article_id", "fetched_at").where(F.col("symbol").isNotNull())
    first_seen = (articles.groupBy("article_id")
                  .agg(F.to_date(F.min("fetched_at")).alias("_first_day")))
    a = (a.withColumn("fetch_date", F.to_date("fetched_at"))
         .join(first_seen, "article_id"))
    new_article = F.when(F.col("_first_day") == F.col("fetch_date"), F.col("article_id"))
    return (a.groupBy("symbol", "fetch_date")
            .agg(F.count_distinct("fetch_id").alias("fetches"),
                 F.count_distinct("fetch_id", "position").alias("results"),
                 F.count_distinct("article_id").alias("articles"),
                 F.count_distinct(new_article).alias("new_articles")))


TOKEN_PATTERN = "[A-Za-z0-9]+"


def news_matches(tracked: DataFrame, articles: DataFrame) -> DataFrame:
    """(article_id, symbol) pairs where a tracked symbol is a whole token of the text.

    Tokens are maximal runs of ASCII letters and digits, compared case-sensitively.
    Distinct tokens per article and field are joined to the symbol list, so the work
    grows with the text, never with articles times symbols.
    """
    first = F.min(F.struct("fetched_at", "fetch_id", "position", "title", "description"))
    docs = articles.groupBy("article_id").agg(first.alias("f")).select(
        "article_id", F.col("f.title").alias("title"), F.col("f.description").alias("description"))

    def tokens(field: str, in_title: bool):
        found = F.array_distinct(F.regexp_extract_all(F.col(field), F.lit(TOKEN_PATTERN), 0))
        return F.transform(F.coalesce(found, F.array().cast("array<string>")),
                           lambda tok: F.struct(tok.alias("symbol"),
                                                F.lit(in_title).alias("in_title"),
                                                F.lit(not in_title).alias("in_description")))

    # Both fields' tokens in one array, so the articles are read and reduced once.
    t = (docs.select("article_id", F.inline(F.concat(tokens("title", True),
                                                      tokens("description", False))))
         .where(F.col("symbol") == F.upper("symbol")))
    hits = t.join(distinct_symbols(tracked), "symbol", "left_semi")
    return (hits.groupBy("article_id", "symbol")
            .agg(F.coalesce(F.max("in_title"), F.lit(False)).alias("in_title"),
                 F.coalesce(F.max("in_description"), F.lit(False)).alias("in_description")))


def _daily_counts(rows: DataFrame, **counts: Column) -> DataFrame:
    return rows.groupBy("symbol", "news_date").agg(
        *[F.sum(value).alias(name) for name, value in counts.items()])


def news_mention_features(tracked: DataFrame, articles: DataFrame) -> DataFrame:
    """Counts of fetched and of mentioning articles per tracked symbol and UTC date.

    ``new_articles`` were not fetched for the symbol before, ``new_mentions`` not for any. Each
    count first reduces rows to one per fetch or article, keyed with that fetch or article, so
    the rows of a symbol with much of the news stay spread over tasks until they are few.
    """
    wanted = distinct_symbols(tracked)
    rows = articles.select(normalize_symbol("symbol").alias("symbol"), "fetch_id", "position",
                           "article_id", F.to_date("fetched_at").alias("news_date"))
    own = rows.join(wanted, "symbol", "left_semi")
    fetches = (own.select("symbol", "news_date", "fetch_id", "position").distinct()
               .groupBy("symbol", "news_date", "fetch_id").agg(F.count("*").alias("n")))
    fetched = own.select("symbol", "article_id", "news_date").distinct()
    first_fetched = fetched.groupBy("symbol", "article_id").agg(F.min("news_date").alias("news_date"))
    seen = rows.select("article_id", "news_date").distinct()
    first_seen = seen.groupBy("article_id").agg(F.min("news_date").alias("first_date"))
    mentions = (news_matches(tracked, articles).select("article_id", "symbol")
                .join(seen.join(first_seen, "article_id"), "article_id"))
    one = F.lit(1)
    parts = [_daily_counts(fetches, fetches=one, results=F.col("n")),
             _daily_counts(fetched, articles=one), _daily_counts(first_fetched, new_articles=one),
             _daily_counts(mentions, mentions=one,
                           new_mentions=(F.col("news_date") == F.col("first_date")).cast("int"))]
    names = ["fetches", "results", "articles", "new_articles", "mentions", "new_mentions"]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out.groupBy("symbol", "news_date").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names])


# ---- expected-result SQL (DuckDB) over the raw tables ---------------------------------------

def _tracked_sql() -> str:
    from tickerscope.functions.symbols import normalize_symbol_sql
    return (f"SELECT DISTINCT {normalize_symbol_sql('symbol')} AS symbol FROM tracked_symbols "
            f"WHERE {normalize_symbol_sql('symbol')} IS NOT NULL")


def _norm(expr: str) -> str:
    from tickerscope.functions.symbols import normalize_symbol_sql
    return normalize_symbol_sql(expr)


END_OF_AS_OF_SQL = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"

TOP_NEWS_SQL = f"""
SELECT fetch_id, symbol, fetched_at, CAST(rank AS INTEGER) AS rank, position, article_id,
       title, description
FROM (SELECT fetch_id, {_norm('symbol')} AS symbol, fetched_at, position, article_id, title,
             description, row_number() OVER (PARTITION BY fetch_id ORDER BY position) AS rank
      FROM (SELECT DISTINCT ON (fetch_id, position) * FROM news_articles) a) r
WHERE rank <= {TOP_K}"""

NEWS_DIGEST_SQL = f"""
WITH tracked AS ({_tracked_sql()}),
a AS (SELECT DISTINCT ON (fetch_id, position) {_norm('symbol')} AS symbol, fetch_id,
             fetched_at, position, title, description
      FROM news_articles WHERE fetched_at < {END_OF_AS_OF_SQL}),
latest AS (SELECT symbol, fetch_id FROM (SELECT DISTINCT symbol, fetch_id, fetched_at FROM a) f
           WHERE symbol IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY symbol
                                      ORDER BY fetched_at DESC, fetch_id DESC) = 1),
top AS (SELECT a.* FROM a JOIN latest USING (symbol, fetch_id)
        QUALIFY row_number() OVER (PARTITION BY a.fetch_id ORDER BY position) <= {TOP_K}),
lists AS (SELECT symbol, fetch_id,
                 list(coalesce(title, '') ORDER BY position) AS headlines,
                 list(coalesce(description, '') ORDER BY position) AS summaries
          FROM top GROUP BY symbol, fetch_id)
SELECT t.symbol, l.fetch_id, coalesce(l.headlines, []::VARCHAR[]) AS headlines,
       coalesce(l.summaries, []::VARCHAR[]) AS summaries
FROM tracked t LEFT JOIN lists l USING (symbol)"""

NEWS_LINES_SQL = f"""
WITH d AS ({NEWS_DIGEST_SQL}),
numbered AS (SELECT symbol, unnest(generate_series(1, len(headlines))) AS i, headlines,
                    summaries FROM d WHERE len(headlines) > 0)
SELECT symbol, CAST(i AS INTEGER) AS line_no,
       CAST(i AS VARCHAR) || '. ' || headlines[i] || chr(10) || coalesce(summaries[i], '') AS text
FROM numbered
UNION ALL
SELECT symbol, 0, 'No recent news available.' FROM d WHERE len(headlines) = 0"""

ARTICLE_CATALOG_SQL = f"""
WITH first AS (SELECT article_id, title, description, url, source_name, published_at,
                      fetched_at AS first_fetched_at
               FROM news_articles
               QUALIFY row_number() OVER (PARTITION BY article_id
                                          ORDER BY fetched_at, fetch_id, position) = 1),
agg AS (SELECT article_id, count(DISTINCT fetch_id) AS fetches,
               list_sort(list(DISTINCT {_norm('symbol')})
                         FILTER (WHERE {_norm('symbol')} IS NOT NULL)) AS symbols
        FROM news_articles GROUP BY article_id)
SELECT f.*, a.fetches, a.symbols FROM first f JOIN agg a USING (article_id)"""

NEWS_MATCHES_SQL = f"""
WITH tracked AS ({_tracked_sql()}),
docs AS (SELECT article_id, title, description FROM news_articles
         QUALIFY row_number() OVER (PARTITION BY article_id
                                    ORDER BY fetched_at, fetch_id, position) = 1),
t AS (SELECT article_id, unnest(regexp_extract_all(title, '{TOKEN_PATTERN}')) AS tok,
             true AS in_title, false AS in_description FROM docs WHERE title IS NOT NULL
      UNION ALL
      SELECT article_id, unnest(regexp_extract_all(description, '{TOKEN_PATTERN}')),
             false, true FROM docs WHERE description IS NOT NULL)
SELECT article_id, tok AS symbol, bool_or(in_title) AS in_title,
       bool_or(in_description) AS in_description
FROM t JOIN tracked ON t.tok = tracked.symbol GROUP BY article_id, tok"""


def _payload_news_digest_sql() -> str:
    from tickerscope.sources.payloads import NEWS_RESPONSES_SQL
    return f"""
WITH latest AS (
  SELECT symbol, fetch_id, els FROM ({NEWS_RESPONSES_SQL}) r
  WHERE error IS NULL AND requested_at < {END_OF_AS_OF_SQL}
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY requested_at DESC, fetch_id DESC) = 1)
SELECT t.symbol, l.fetch_id,
       coalesce(list_transform(l.els[1:{TOP_K}], lambda x: coalesce(x.title, '')), []::VARCHAR[])
         AS headlines,
       coalesce(list_transform(l.els[1:{TOP_K}], lambda x: coalesce(x.description, '')),
                []::VARCHAR[]) AS summaries
FROM ({_tracked_sql()}) t LEFT JOIN latest l USING (symbol)"""


PAYLOAD_NEWS_DIGEST_SQL = _payload_news_digest_sql()


NEWS_ACTIVITY_SQL = f"""
WITH first AS (SELECT article_id, CAST(timezone('UTC', min(fetched_at)) AS DATE) AS first_day
               FROM news_articles GROUP BY article_id),
a AS (SELECT {_norm('n.symbol')} AS symbol, n.fetch_id, n.position, n.article_id,
             CAST(timezone('UTC', n.fetched_at) AS DATE) AS fetch_date, f.first_day
      FROM news_articles n JOIN first f USING (article_id))
SELECT symbol, fetch_date, count(DISTINCT fetch_id) AS fetches,
       count(DISTINCT (fetch_id, position)) AS results,
       count(DISTINCT article_id) AS articles,
       count(DISTINCT CASE WHEN first_day = fetch_date THEN article_id END) AS new_articles
FROM a WHERE symbol IS NOT NULL GROUP BY symbol, fetch_date"""


NEWS_MENTION_FEATURES_SQL = f"""
WITH tracked AS ({_tracked_sql()}),
a AS (SELECT {_norm('symbol')} AS symbol, fetch_id, position, article_id,
             CAST(timezone('UTC', fetched_at) AS DATE) AS news_date FROM news_articles),
o AS (SELECT *, min(news_date) OVER (PARTITION BY symbol, article_id) AS first_date
      FROM a WHERE symbol IN (SELECT symbol FROM tracked)),
f AS (SELECT symbol, news_date, count(DISTINCT fetch_id) AS fetches,
             count(DISTINCT (fetch_id, position)) AS results, count(DISTINCT article_id) AS articles,
             count(DISTINCT CASE WHEN first_date = news_date THEN article_id END) AS new_articles
      FROM o GROUP BY ALL),
m AS (SELECT n.symbol, news_date, count(DISTINCT article_id) AS mentions,
             count(DISTINCT CASE WHEN first_date = news_date THEN article_id END) AS new_mentions
      FROM (SELECT *, min(news_date) OVER (PARTITION BY article_id) AS first_date FROM a) b
      JOIN ({NEWS_MATCHES_SQL}) n USING (article_id) GROUP BY ALL)
SELECT symbol, news_date, coalesce(fetches, 0) AS fetches, coalesce(results, 0) AS results,
       coalesce(articles, 0) AS articles, coalesce(new_articles, 0) AS new_articles,
       coalesce(mentions, 0) AS mentions, coalesce(new_mentions, 0) AS new_mentions
FROM f FULL JOIN m USING (symbol, news_date)"""
