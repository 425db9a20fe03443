"""Display texts: the indicator table, numbered news lines, filing lines and reports.

Line texts are built as arrays with ``transform`` over the digest lists, so a report
is assembled per symbol without exploding and re-collecting its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerscope.functions.text import utc_iso_seconds

# Report metrics in display order: (label, field of market_data or feature_data).
INDICATORS = [
    ("Last Close", "market_data", "last_close"),
    ("Volume", "market_data", "volume"),
    ("Open", "market_data", "open"),
    ("Low", "market_data", "low"),
    ("High", "market_data", "high"),
    ("50-Day MA", "feature_data", "moving_average_50"),
    ("200-Day MA", "feature_data", "moving_average_200"),
    ("RSI", "feature_data", "rsi"),
    ("MACD", "feature_data", "macd"),
    ("Volatility", "feature_data", "volatility"),
    ("Risk Score", "feature_data", "risk_score"),
]
NO_NEWS = "No recent news available."
NO_FILINGS = "No filings available."
NO_DESCRIPTION = "No description provided."


def _value_text(value_sql: str) -> Column:
    """Two decimals, no grouping, exact-binary ties; 'nan' for a missing value."""
    return F.expr(f"coalesce(format_number({value_sql}, '0.00'), 'nan')")


def indicator_entries() -> Column:
    """Array of (ordinal, label, value, value_text) from market_data and feature_data."""
    items = []
    for i, (label, record, field) in enumerate(INDICATORS, start=1):
        value_sql = f"CAST(`{record}`.`{field}` AS DOUBLE)"
        items.append(F.struct(F.lit(i).alias("ordinal"), F.lit(label).alias("label"),
                              F.expr(value_sql).alias("value"),
                              _value_text(value_sql).alias("value_text")))
    return F.array(*items)


def indicator_table(market: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Eleven metrics per symbol present in either input, as rows in display order.

    ``market`` has market_snapshot's columns, ``snapshot`` risk_snapshot's.
    """
    m = market.select("symbol", F.struct(
        F.col("last_close"), F.col("volume"), F.col("open"), F.col("low"),
        F.col("high")).alias("market_data"))
    s = snapshot.select("symbol", F.struct(*[F.col(c) for _, r, c in INDICATORS
                                             if r == "feature_data"]).alias("feature_data"))
    j = m.join(s, "symbol", "full")
    return j.select("symbol", F.inline(indicator_entries())).select(
        "symbol", F.col("ordinal").cast("int"), "label", "value", "value_text")


def news_line_items(headlines: str = "headlines", summaries: str = "summaries") -> Column:
    """Array of (line_no, text): '<i>. <headline>' newline '<summary>', or the placeholder."""
    h, s = F.col(headlines), F.col(summaries)
    numbered = F.transform(
        F.sequence(F.lit(1), F.size(h)),
        lambda i: F.struct(i.alias("line_no"), F.concat(
            i.cast("string"), F.lit(". "), F.element_at(h, i), F.lit("\n"),
            F.coalesce(F.element_at(s, i), F.lit(""))).alias("text")))
    return F.when(F.coalesce(F.size(h), F.lit(0)) > 0, numbered).otherwise(
        F.array(F.struct(F.lit(0).alias("line_no"), F.lit(NO_NEWS).alias("text"))))


def filing_line_items(filings: str = "filings") -> Column:
    """Array of (line_no, text): '[<form> - <date>] : <description>' newline 'Link: <link>'."""
    f = F.col(filings)

    def line(i):
        e = F.element_at(f, i)
        desc = F.when(F.coalesce(e["description"], F.lit("")) == "", F.lit(NO_DESCRIPTION)
                      ).otherwise(e["description"])
        text = F.concat(F.lit("["), F.coalesce(e["form_type"], F.lit("N/A")), F.lit(" - "),
                        F.coalesce(utc_iso_seconds(e["filed_at"]), F.lit("N/A")),
                        F.lit("] : "), desc, F.lit("\nLink: "),
                        F.coalesce(e["link"], F.lit("#")))
        return F.struct(i.alias("line_no"), text.alias("text"))

    numbered = F.transform(F.sequence(F.lit(1), F.size(f)), line)
    return F.when(F.coalesce(F.size(f), F.lit(0)) > 0, numbered).otherwise(
        F.array(F.struct(F.lit(0).alias("line_no"), F.lit(NO_FILINGS).alias("text"))))


def news_lines(digest: DataFrame) -> DataFrame:
    return digest.select("symbol", F.inline(news_line_items())).select(
        "symbol", F.col("line_no").cast("int"), "text")


def filing_lines(digest: DataFrame) -> DataFrame:
    return digest.select("symbol", F.inline(filing_line_items())).select(
        "symbol", F.col("line_no").cast("int"), "text")


def research_reports(decisions: DataFrame) -> DataFrame:
    """One plain-text report per symbol: title, indicators, news, filings, advice.

    ``decisions`` carries market_data, feature_data, headlines, summaries, filings and
    final_advice per symbol.
    """
    indicator_lines = F.transform(indicator_entries(),
                                  lambda e: F.concat(e["label"], F.lit(": "), e["value_text"]))
    news = F.transform(news_line_items(), lambda e: e["text"])
    filings = F.transform(filing_line_items(), lambda e: e["text"])
    rule = F.lit("-" * 40)
    report = F.concat_ws(
        "\n",
        F.concat(F.lit("AI Financial Insights Report: "), F.col("symbol")), rule,
        F.lit("Key Indicators"), F.array_join(indicator_lines, "\n"), rule,
        F.lit("Recent News"), F.array_join(news, "\n\n"), rule,
        F.lit("SEC Filings"), F.array_join(filings, "\n\n"), rule,
        F.lit("Financial Advice"), F.coalesce(F.col("final_advice"), F.lit("N/A")))
    return decisions.select("symbol", report.alias("report"))


# ---- expected-result SQL (DuckDB) over the raw ``daily_bars`` table -------------------------

def _indicator_table_sql() -> str:
    from tickerscope.operators.bars import MARKET_SNAPSHOT_SQL
    from tickerscope.operators.risk import RISK_SNAPSHOT_SQL
    cols = {"market_data": "m", "feature_data": "r"}
    fields = {"last_close": "last_close"}
    items = ", ".join(
        f"struct_pack(ordinal := {i}, label := '{label}', "
        f"value := CAST({cols[rec]}.{fields.get(f, f)} AS DOUBLE))"
        for i, (label, rec, f) in enumerate(INDICATORS, start=1))
    return f"""
WITH m AS ({MARKET_SNAPSHOT_SQL}), r AS ({RISK_SNAPSHOT_SQL}),
j AS (SELECT coalesce(m.symbol, r.symbol) AS symbol, [{items}] AS items
      FROM m FULL OUTER JOIN r ON m.symbol = r.symbol),
u AS (SELECT symbol, unnest(items, recursive := true) FROM j)
SELECT symbol, CAST(ordinal AS INTEGER) AS ordinal, label, value,
       CASE WHEN value IS NULL THEN 'nan' ELSE printf('%.2f', value) END AS value_text
FROM u"""


INDICATOR_TABLE_SQL = _indicator_table_sql()
