"""Reading corpus tables and keeping intermediate ones in shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickerscope.session import checkpoint_dir, prepare
from tickerscope.sources.tables import table_path

# Most text that a task passes to Python at once. A count of rows alone doesn't bound it.
BATCH_BYTES = "8m"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table (``<data_dir>/<name>.parquet``, a file or a folder of files)."""
    prepare(spark).conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(table_path(data_dir, name))


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to shared storage and read it back: later steps neither
    compute it again nor depend on the executors that made it."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
