"""Answering insight requests continuously: research per requested symbol, audited.

Only 'insights' requests with a usable symbol are processed. Redelivered request_ids
are dropped on the state store (across batches and restarts); late requests are
processed like any other. Each micro-batch runs the research flow only for symbols without
a stored decision, so a symbol requested in every batch is assessed (and its forest fitted)
once. Decisions are stored by version of what they rest on: rows of the input tables and the
advice generator. A corrected bar or another generator therefore gives new decisions, while
answers given before stay as they were. Each batch
writes its audit rows and answered requests under run_id ``<job>-<batch_id>``,
replacing that run's partitions if the micro-batch is re-run, so a retry adds no
duplicate rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope import DEFAULT_AS_OF, schemas
from tickerscope.functions.rules import decision_source
from tickerscope.functions.symbols import normalize_symbol
from tickerscope.plans import research
from tickerscope.sources import sinks
from tickerscope.streaming.news import dedupe

ANSWER_COLUMNS = ["request_id", "symbol", "requested_at", "run_id", "signal",
                  "compliance_status", "decision_source"]
ANSWER_SCHEMA = ("request_id long, symbol string, requested_at timestamp, run_id string, "
                 "signal string, compliance_status string, decision_source string")


def insight_requests(requests: DataFrame) -> DataFrame:
    """Insight requests with a normalised, non-blank symbol."""
    return (requests.where(F.col("action") == "insights")
            .withColumn("symbol", normalize_symbol("symbol"))
            .where(F.col("symbol").isNotNull()))


def _generator_text(generator: Callable[[str], str] | None) -> str:
    """Tells generators apart by name, code and the plain values that they hold on to."""
    if generator is None:
        return ""
    code = getattr(generator, "__code__", None)
    held = [cell.cell_contents for cell in getattr(generator, "__closure__", None) or ()]
    plain = [x for x in [*getattr(code, "co_consts", ()), *held] if isinstance(x, (str, int, float))]
    name = getattr(generator, "__qualname__", type(generator).__qualname__)
    return repr((name, getattr(code, "co_code", b""), getattr(code, "co_names", ()), plain))


def inputs_version(inputs: research.ResearchInputs,
                   generator: Callable[[str], str] | None = None) -> str:
    """Short name for the rows that decisions rest on, in any order, and the generator."""
    def rows(table: DataFrame) -> str:
        return str(table.agg(F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first())
    tables = [inputs.daily_bars, inputs.news_articles, inputs.filings, inputs.restricted_symbols,
              inputs.risk_limits]
    text = "\n".join([*map(rows, tables), _generator_text(generator)])
    return hashlib.sha1(text.encode()).hexdigest()[:12]


def answer_batch(batch: DataFrame, batch_id: int, inputs: research.ResearchInputs,
                 root: str, job: str, as_of=DEFAULT_AS_OF,
                 generator: Callable[[str], str] | None = None, version: str = "") -> None:
    """Research for one micro-batch of requests; writes audit rows and answers.

    ``version`` is :func:`inputs_version` of the inputs and the generator."""
    spark = batch.sparkSession
    run_id = f"{job}-{int(batch_id)}"
    requests = batch.select("request_id", "symbol", "requested_at").checkpoint()
    if requests.isEmpty():
        return
    symbols = requests.select("symbol").distinct()
    cache = os.path.join(root, "decisions_cache", version or inputs_version(inputs, generator))
    if sinks.has_partitions(spark, cache, "batch_id"):
        seen = spark.read.parquet(cache).select("symbol")
        symbols_new = symbols.join(seen, "symbol", "left_anti").checkpoint()
    else:
        symbols_new = symbols
    if symbols_new.limit(1).count():
        batch_inputs = research.ResearchInputs(
            tracked_symbols=symbols_new, daily_bars=inputs.daily_bars,
            news_articles=inputs.news_articles, filings=inputs.filings,
            restricted_symbols=inputs.restricted_symbols, risk_limits=inputs.risk_limits)
        fresh = research.research_decisions(batch_inputs, as_of, generator)
        sinks.write_partitioned(fresh.withColumn("batch_id", F.lit(int(batch_id))), cache,
                                by="batch_id")
    decisions = (spark.read.parquet(cache).drop("batch_id")
                 .join(symbols, "symbol", "left_semi").checkpoint())
    run_ts = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    sinks.write_audit(research.audit_rows(decisions, run_id, run_ts), root)
    answers = requests.join(decisions.select("symbol", "signal", "compliance_status"),
                            "symbol", "left").select(
        "request_id", "symbol", "requested_at", F.lit(run_id).alias("run_id"), "signal",
        "compliance_status", decision_source("compliance_status").alias("decision_source"))
    sinks.write_partitioned(answers, os.path.join(root, "answers"))


def stream_requests(spark: SparkSession, source_path: str, inputs: research.ResearchInputs,
                    root: str, checkpoint: str, job: str = "requests", as_of=DEFAULT_AS_OF,
                    max_files_per_trigger: int | None = None,
                    file_pattern: str | None = None,
                    dedupe_horizon: str | None = None,
                    generator: Callable[[str], str] | None = None) -> DataFrame:
    """Consumes request files until caught up; returns every answered request.

    ``dedupe_horizon`` bounds the de-duplication state (see
    :func:`tickerscope.streaming.news.dedupe`); the default keeps it exact.
    """
    reader = spark.readStream.schema(schemas.ANALYSIS_REQUESTS)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = dedupe(insight_requests(reader.parquet(source_path)), "request_id",
                    "received_at", dedupe_horizon)
    version = inputs_version(inputs, generator)
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: answer_batch(df, bid, inputs, root, job, as_of,
                                                        generator, version))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return answered(spark, root)


def answered(spark: SparkSession, root: str) -> DataFrame:
    path = os.path.join(root, "answers")
    if not sinks.path_exists(spark, path):
        return spark.createDataFrame([], ANSWER_SCHEMA)
    return spark.read.parquet(path).select(*ANSWER_COLUMNS)


def batch_answers(requests: DataFrame, decisions: DataFrame, run_id: str) -> DataFrame:
    """What the stream returns, computed in one batch over the same requests."""
    req = insight_requests(requests).dropDuplicates(["request_id"])
    return req.join(decisions.select("symbol", "signal", "compliance_status"), "symbol",
                    "left").select(
        "request_id", "symbol", "requested_at", F.lit(run_id).alias("run_id"), "signal",
        "compliance_status", decision_source("compliance_status").alias("decision_source"))
