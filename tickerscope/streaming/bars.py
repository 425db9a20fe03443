"""Keeping the curated bar table current from arriving feed batches.

State is the newest version of every (symbol, bar_date) key, bad closes included, so
an older version arriving late can never resurrect a bar whose current close is
unusable. The published table is that state without the bad closes.

Each batch touches only a few calendar months (late backfills reach back about 30
days), so the state is partitioned by ``bar_month`` and a merge reads and rewrites
only the months present in the batch, with dynamic partition overwrite. The merged
months are checkpointed before they replace the state they were read from. A marker
per batch id is written after the state; a restarted job skips marked batches, and
replaying one changes nothing because a key only ever moves to a later version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerscope import schemas
from tickerscope.functions.symbols import normalize_symbol
from tickerscope.operators.bars import BAR_COLUMNS, bad_close
from tickerscope.sources.sinks import path_exists, read_or_empty

STATE = "state"
MARKERS = "_batches"
STATE_SCHEMA = T.StructType(schemas.DAILY_BARS.fields + [T.StructField("bar_month", T.DateType())])


def _newest(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("symbol", "bar_date").orderBy(
        F.col("received_at").desc(), F.col("close").desc_nulls_last())
    return df.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


def _state_path(table: str) -> str:
    return os.path.join(table, STATE)


def _marker(table: str, batch_id: int) -> str:
    return os.path.join(table, MARKERS, f"batch={int(batch_id)}")


def applied(spark: SparkSession, table: str, batch_id: int) -> bool:
    return path_exists(spark, _marker(table, batch_id))


def merge_batch(batch: DataFrame, table: str, batch_id: int) -> None:
    """Upserts one batch of raw bars into the state under ``table``.

    Skips a batch whose marker exists. Keys move only to a later received_at.
    """
    spark = batch.sparkSession
    if applied(spark, table, batch_id):
        return
    incoming = (batch.select(*BAR_COLUMNS)
                .withColumn("symbol", normalize_symbol("symbol"))
                .withColumn("bar_month", F.trunc("bar_date", "month")))
    incoming = _newest(incoming).checkpoint()
    state_path = _state_path(table)
    if path_exists(spark, state_path):
        months = incoming.select("bar_month").distinct()
        current = spark.read.schema(STATE_SCHEMA).parquet(state_path).join(
            months, "bar_month", "left_semi")
        merged = _newest(current.select(*incoming.columns).unionByName(incoming))
        merged = merged.join(months, "bar_month", "left_semi").checkpoint()
    else:
        merged = incoming
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bar_month").parquet(state_path))
    spark.createDataFrame([(int(batch_id),)], "batch_id long").write.mode("overwrite").parquet(
        _marker(table, batch_id))


def published(spark: SparkSession, table: str) -> DataFrame:
    """The curated table: current version of every key whose close is usable."""
    state = read_or_empty(spark, _state_path(table), STATE_SCHEMA)
    return state.where(~bad_close(F.col("close"))).select(
        "symbol", "bar_date",
        *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in ("open", "high", "low")],
        "close", "volume", "received_at", "feed")


def merge_batches(batches: list[DataFrame], table: str, first_batch_id: int = 0) -> DataFrame:
    """Applies batches in order (ids first_batch_id, +1, ...) and returns the curated table."""
    for i, b in enumerate(batches):
        merge_batch(b, table, first_batch_id + i)
    return published(batches[0].sparkSession, table)


def stream_merge(spark: SparkSession, source_path: str, table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None,
                 file_pattern: str | None = None) -> DataFrame:
    """Streams raw bar files from the folder ``source_path`` into the curated table
    until caught up (``file_pattern`` selects files by name).

    The stream keeps its progress in ``checkpoint``; each micro-batch is merged with
    :func:`merge_batch` under its batch id, so a restart resumes where it stopped and a
    re-run micro-batch is skipped. Nothing is dropped for lateness.
    """
    reader = spark.readStream.schema(schemas.DAILY_BARS)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_path)
    query = (stream.writeStream.foreachBatch(lambda df, bid: merge_batch(df, table, bid))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return published(spark, table)
