"""Declared schemas of the landed input tables and of the records the jobs emit.

Every table is read with one of these; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

DAILY_BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("feed", T.StringType()),
])

NEWS_ARTICLES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("article_id", T.LongType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

PAYLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

FILINGS = T.StructType([
    T.StructField("filing_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("form_type", T.StringType()),
    T.StructField("filed_at", T.TimestampType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("accession_no", T.StringType()),
])

TRACKED_SYMBOLS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

ANALYSIS_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("bar_interval", T.StringType()),
    T.StructField("client", T.StringType()),
])

RESTRICTED_SYMBOLS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

RISK_LIMITS = T.StructType([
    T.StructField("signal", T.StringType()),
    T.StructField("risk_limit", T.DoubleType()),
])

MARKET_DATA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("last_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
])

FEATURE_DATA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("moving_average_50", T.DoubleType()),
    T.StructField("moving_average_200", T.DoubleType()),
    T.StructField("rsi", T.DoubleType()),
    T.StructField("macd", T.DoubleType()),
    T.StructField("volatility", T.DoubleType()),
    T.StructField("risk_score", T.DoubleType()),
])

FILING_ENTRY = T.StructType([
    T.StructField("form_type", T.StringType()),
    T.StructField("filed_at", T.TimestampType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("link", T.StringType()),
])

AUDIT_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("workflow_stage", T.StringType()),
    T.StructField("signal", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("risk", T.StringType()),
    T.StructField("compliance_status", T.StringType()),
    T.StructField("compliance_reason", T.StringType()),
    T.StructField("decision_source", T.StringType()),
    T.StructField("final_advice", T.StringType()),
    T.StructField("market_data", MARKET_DATA),
    T.StructField("feature_data", FEATURE_DATA),
    T.StructField("news_headlines", T.ArrayType(T.StringType())),
    T.StructField("filings_count", T.IntegerType()),
])

AUDIT_COLUMNS = [f.name for f in AUDIT_LOG.fields]

TABLES = {
    "daily_bars": DAILY_BARS,
    "news_articles": NEWS_ARTICLES,
    "news_payloads": PAYLOADS,
    "filings": FILINGS,
    "filing_payloads": PAYLOADS,
    "tracked_symbols": TRACKED_SYMBOLS,
    "analysis_requests": ANALYSIS_REQUESTS,
    "restricted_symbols": RESTRICTED_SYMBOLS,
    "risk_limits": RISK_LIMITS,
    "audit_log": AUDIT_LOG,
}
