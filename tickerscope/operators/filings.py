"""Regulatory filings: key forms up to a date, the newest per symbol, and digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerscope import DEFAULT_AS_OF
from tickerscope.functions.symbols import distinct_symbols, normalize_symbol
from tickerscope.operators.news import end_of_day

# Annual, quarterly and current-event reports; matched exactly (case and spaces count).
KEY_FORMS = ("10-K", "10-Q", "8-K")
TOP_K = 5
ENTRY_FIELDS = ["form_type", "filed_at", "title", "description", "link"]


def key_filings(filings: DataFrame, forms=KEY_FORMS, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Filings of the given forms filed on or before as_of, one row per filing_id,
    with the symbol normalised."""
    return (filings.where(F.col("form_type").isin(list(forms))
                          & (F.col("filed_at") < end_of_day(as_of)))
            .dropDuplicates(["filing_id"])
            .withColumn("symbol", normalize_symbol("symbol")))


def filings_filter(tracked: DataFrame, filings: DataFrame, forms=KEY_FORMS,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Key filings of tracked symbols (a semi join on the normalised symbol)."""
    f = key_filings(filings, forms, as_of)
    return f.join(distinct_symbols(tracked), "symbol", "left_semi").select(
        "filing_id", "symbol", "form_type", "filed_at", "title", "description", "link")


def recent_filings(filings: DataFrame, as_of=DEFAULT_AS_OF, k: int = TOP_K,
                   forms=KEY_FORMS) -> DataFrame:
    """Per symbol, the k newest key filings (ties by ascending filing_id), rank 1 newest.

    The rank filter becomes a group limit that Spark also applies before the shuffle.
    """
    f = key_filings(filings, forms, as_of).where(F.col("symbol").isNotNull())
    w = Window.partitionBy("symbol").orderBy(F.col("filed_at").desc(), F.col("filing_id"))
    return (f.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("symbol", "rank", "filing_id", "form_type", "filed_at", "title",
                    "description", "link"))


def filings_digest(tracked: DataFrame, filings: DataFrame, as_of=DEFAULT_AS_OF,
                   k: int = TOP_K, forms=KEY_FORMS) -> DataFrame:
    """Per tracked symbol: its k newest key filings (newest first) and their count."""
    top = recent_filings(filings, as_of, k, forms)
    lists = top.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("rank", *ENTRY_FIELDS))).alias("l"))
    lists = lists.select("symbol", F.transform("l", lambda e: F.struct(
        *[e[c].alias(c) for c in ENTRY_FIELDS])).alias("filings"))
    return with_empty_filings(distinct_symbols(tracked).join(lists, "symbol", "left"))


def with_empty_filings(df: DataFrame) -> DataFrame:
    empty = F.array().cast(
        "array<struct<form_type:string,filed_at:timestamp,title:string,"
        "description:string,link:string>>")
    f = F.coalesce("filings", empty)
    return df.withColumn("filings", f).withColumn("filings_count", F.size("filings").cast("int"))


def payload_filings_digest(tracked: DataFrame, responses: DataFrame, as_of=DEFAULT_AS_OF,
                           k: int = TOP_K, forms=KEY_FORMS) -> DataFrame:
    """Per tracked symbol: key filings of its latest usable raw filing response.

    ``responses`` is :func:`tickerscope.sources.payloads.filing_responses`. Elements with
    an error or another form are dropped, the rest ordered newest first (ties by
    rank) and the first k kept, all with array functions on the chosen response.
    """
    usable = responses.where(F.col("error").isNull()
                             & (F.col("requested_at") < end_of_day(as_of)))
    latest = (usable.groupBy("symbol")
              .agg(F.max_by(F.struct("fetch_id", "elements"),
                            F.struct("requested_at", "fetch_id")).alias("m"))
              .select("symbol", F.col("m.fetch_id").alias("fetch_id"),
                      F.col("m.elements").alias("elements")))
    forms_sql = ", ".join(f"'{f}'" for f in forms)
    entries = F.expr(f"""
        transform(
          slice(
            array_sort(
              filter(
                transform(elements, (e, i) -> named_struct(
                  'rank', i + 1, 'form_type', e.formType,
                  'filed_at', try_cast(e.filedAt AS TIMESTAMP), 'title', e.title,
                  'description', e.description, 'link', e.linkToFilingDetails)),
                x -> x.form_type IN ({forms_sql}) AND x.filed_at IS NOT NULL
                     AND x.link IS NOT NULL),
              (a, b) -> CASE WHEN a.filed_at > b.filed_at THEN -1
                             WHEN a.filed_at < b.filed_at THEN 1
                             ELSE a.rank - b.rank END),
            1, {int(k)}),
          x -> named_struct('form_type', x.form_type, 'filed_at', x.filed_at,
                            'title', x.title, 'description', x.description, 'link', x.link))
    """)
    lists = latest.select("symbol", "fetch_id", entries.alias("filings"))
    out = with_empty_filings(distinct_symbols(tracked).join(lists, "symbol", "left"))
    return out.select("symbol", "fetch_id", "filings", "filings_count")


# ---- expected-result SQL (DuckDB) over the raw tables ---------------------------------------

def _key_filings_sql() -> str:
    from tickerscope.functions.symbols import normalize_symbol_sql
    from tickerscope.operators.news import END_OF_AS_OF_SQL
    forms = ", ".join(f"'{f}'" for f in KEY_FORMS)
    return f"""SELECT filing_id, {normalize_symbol_sql('symbol')} AS symbol, form_type, filed_at,
       title, description, link
FROM (SELECT DISTINCT ON (filing_id) * FROM filings
      WHERE form_type IN ({forms}) AND filed_at < {END_OF_AS_OF_SQL}) f"""


def _tracked() -> str:
    from tickerscope.operators.news import _tracked_sql
    return _tracked_sql()


FILINGS_FILTER_SQL = f"""
SELECT k.* FROM ({_key_filings_sql()}) k WHERE k.symbol IN ({_tracked()})"""

RECENT_FILINGS_SQL = f"""
SELECT symbol, CAST(rank AS INTEGER) AS rank, filing_id, form_type, filed_at, title,
       description, link
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY filed_at DESC, filing_id)
                AS rank
      FROM ({_key_filings_sql()}) k WHERE symbol IS NOT NULL) r
WHERE rank <= {TOP_K}"""

FILINGS_DIGEST_SQL = f"""
WITH lists AS (
  SELECT symbol, list(struct_pack(form_type := form_type, filed_at := filed_at, title := title,
                                  description := description, link := link) ORDER BY rank)
         AS filings
  FROM ({RECENT_FILINGS_SQL}) r GROUP BY symbol)
SELECT t.symbol, coalesce(l.filings, []) AS filings,
       CAST(coalesce(len(l.filings), 0) AS INTEGER) AS filings_count
FROM ({_tracked()}) t LEFT JOIN lists l USING (symbol)"""

FILING_LINES_SQL = f"""
WITH r AS (SELECT t.symbol, f.rank, f.form_type, f.filed_at, f.description, f.link
           FROM ({_tracked()}) t LEFT JOIN ({RECENT_FILINGS_SQL}) f USING (symbol))
SELECT symbol, CAST(rank AS INTEGER) AS line_no,
       '[' || coalesce(form_type, 'N/A') || ' - '
       || coalesce(strftime(timezone('UTC', filed_at), '%Y-%m-%dT%H:%M:%SZ'), 'N/A') || '] : '
       || CASE WHEN coalesce(description, '') = '' THEN 'No description provided.'
               ELSE description END
       || chr(10) || 'Link: ' || coalesce(link, '#') AS text
FROM r WHERE rank IS NOT NULL
UNION ALL
SELECT symbol, 0, 'No filings available.' FROM r WHERE rank IS NULL"""


def _payload_filings_digest_sql() -> str:
    from tickerscope.operators.news import END_OF_AS_OF_SQL
    from tickerscope.sources.payloads import FILING_RESPONSES_SQL
    forms = ", ".join(f"'{f}'" for f in KEY_FORMS)
    return f"""
WITH latest AS (
  SELECT symbol, fetch_id, els FROM ({FILING_RESPONSES_SQL}) r
  WHERE error IS NULL AND requested_at < {END_OF_AS_OF_SQL}
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY requested_at DESC, fetch_id DESC) = 1),
e AS (SELECT symbol, fetch_id, unnest(generate_series(1, len(els))) AS i, els FROM latest),
k AS (SELECT symbol, fetch_id, i, els[i].formType AS form_type,
             TRY_CAST(els[i].filedAt AS TIMESTAMPTZ) AS filed_at, els[i].title AS title,
             els[i].description AS description, els[i].linkToFilingDetails AS link FROM e),
top AS (SELECT * FROM k WHERE form_type IN ({forms}) AND filed_at IS NOT NULL
                             AND link IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY filed_at DESC, i) <= {TOP_K}),
lists AS (SELECT symbol, list(struct_pack(form_type := form_type, filed_at := filed_at,
                                          title := title, description := description,
                                          link := link) ORDER BY filed_at DESC, i) AS filings
          FROM top GROUP BY symbol)
SELECT t.symbol, l.fetch_id, coalesce(f.filings, []) AS filings,
       CAST(coalesce(len(f.filings), 0) AS INTEGER) AS filings_count
FROM ({_tracked()}) t LEFT JOIN latest l USING (symbol) LEFT JOIN lists f USING (symbol)"""


PAYLOAD_FILINGS_DIGEST_SQL = _payload_filings_digest_sql()
