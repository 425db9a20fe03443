"""Flattening raw news responses continuously as they land.

The stream drops fetch_ids it has seen before with ``dropDuplicates`` on the state
store (kept in the checkpoint, so redeliveries after a restart are dropped too), and
each micro-batch is flattened exactly as the batch ingest does. Batches are written
into a ``batch_id`` partition with dynamic overwrite, so a micro-batch that is re-run
after a failure replaces its own rows instead of adding them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope import schemas
from tickerscope.sources import payloads
from tickerscope.sources.sinks import read_or_empty

ARTICLE_COLUMNS = ["fetch_id", "symbol", "requested_at", "source_rank", "title", "description",
                   "source_name", "url", "published_at", "error"]
ARTICLE_SCHEMA = ("fetch_id long, symbol string, requested_at timestamp, source_rank int, title string, "
                  "description string, source_name string, url string, published_at timestamp, "
                  "error string")


def _write_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    rows = payloads.news_payload_ingest(batch).withColumn("batch_id", F.lit(int(batch_id)))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(table))


def dedupe(stream: DataFrame, key: str, event_time: str, horizon: str | None) -> DataFrame:
    """Drops redelivered ``key`` values from a stream.

    Without a horizon every key ever seen is kept in the state store: exact across
    restarts, with state growing with the number of keys. With a horizon such as
    ``"7 days"``, the state keeps keys only within that event-time watermark, which
    bounds it, and a redelivery arriving later than the horizon is admitted again.
    """
    if horizon is None:
        return stream.dropDuplicates([key])
    return stream.withWatermark(event_time, horizon).dropDuplicatesWithinWatermark([key])


def stream_news_payloads(spark: SparkSession, source_path: str, table: str,
                         checkpoint: str, max_files_per_trigger: int | None = None,
                         file_pattern: str | None = None,
                         dedupe_horizon: str | None = None) -> DataFrame:
    """Runs the stream until it has caught up with ``source_path``; returns the table."""
    reader = spark.readStream.schema(schemas.PAYLOADS)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = dedupe(reader.parquet(source_path), "fetch_id", "requested_at", dedupe_horizon)
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: _write_batch(df, bid, table))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_flattened(spark, table)


def read_flattened(spark: SparkSession, table: str) -> DataFrame:
    return read_or_empty(spark, table, ARTICLE_SCHEMA).select(*ARTICLE_COLUMNS)
