"""Sinks: stage logs, the audit table, JSON Lines exports and other published tables.

A table, or a run's part of one, is written as a new version in a folder of its own, and the
newest complete version counts. What a repeated run or an earlier call returned therefore
stays readable, and a write that was cut off changes nothing. Old versions may be deleted
once nobody reads them.

Streams write one partition for each run or micro-batch with dynamic partition overwrite, so
a repeated micro-batch replaces its own rows.
"""

from __future__ import annotations

import os
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerscope.functions import rules

def _stage_fields() -> dict[str, tuple[str, list[Column]]]:
    """Stage log name -> (action, fields beyond run_id, timestamp, action and symbol)."""
    return {
        "market_data": ("get_market_data", [F.col("market_data").alias("details")]),
        "financial_news": ("get_latest_financial_news", [F.col("headlines")]),
        "sec_filings": ("get_sec_filings", [F.col("filings_count")]),
        "feature_data": ("get_feature_data", [F.col("feature_data.risk_score").alias(
            "risk_score")]),
        "signals": ("generate_signal", [F.col("signal"), F.col("confidence"),
                                        F.col("accuracy")]),
        "compliance": ("check_compliance", [
            F.col("signal"), F.col("compliance_status").alias("compliance"),
            F.col("feature_data.risk_score").alias("risk_score"),
            F.col("compliance_reason").alias("reason")]),
        "financial_advice": ("provide_financial_advise", [F.col("advice")]),
        "human_review": ("perform_human_review", []),
    }


STAGE_LOG_NAMES = ["market_data", "financial_news", "sec_filings", "feature_data", "signals",
                   "compliance", "financial_advice", "human_review"]


def _stage_filter(log: str) -> Column:
    passed = F.col("compliance_status").eqNullSafe(F.lit("PASS"))
    return {
        "market_data": F.col("market_data").isNotNull(),
        "feature_data": F.col("feature_data").isNotNull(),
        "signals": F.col("signal").isNotNull(),
        "financial_advice": passed,
        "human_review": ~passed,
    }.get(log, F.lit(True))


def stage_log_rows(decisions: DataFrame, log: str, run_id: str, run_ts) -> DataFrame:
    """Rows of one stage log for a run: run_id, timestamp, action, symbol and its fields.

    A stage logs the symbols it produced output for; financial_advice holds PASS rows
    and human_review the rest, so the two add up to the run's symbols.
    """
    action, fields = _stage_fields()[log]
    return decisions.where(_stage_filter(log)).select(
        F.lit(run_id).alias("run_id"), F.to_timestamp(F.lit(str(run_ts))).alias("timestamp"),
        F.lit(action).alias("action"), "symbol", *fields)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def has_partitions(spark: SparkSession, path: str, by: str) -> bool:
    """Whether a table partitioned by ``by`` holds any; a first write that was cut off leaves
    a folder without."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(os.path.join(path, f"{by}=*"))
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return len(files.globStatus(pattern) or []) > 0


def stage_action(log: str) -> str:
    """The action name recorded in a stage log."""
    return _stage_fields()[log][0]


def write_partitioned(df: DataFrame, path: str, by: str = "run_id") -> None:
    """Parquet with dynamic partition overwrite: only the partitions present are replaced."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).parquet(path))


def new_version(folder: str) -> str:
    """A folder for the next version of a table; versions sort by the time they began."""
    return os.path.join(folder, f"version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The newest complete version of a table, if there is one."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "version=*", "_SUCCESS"))
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [f.getPath().getParent().toString() for f in files.globStatus(pattern) or []]
    return max(found, default=None)


def _write_version(df: DataFrame, folder: str) -> DataFrame:
    path = new_version(folder)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(df: DataFrame, root: str, name: str) -> DataFrame:
    """Writes a whole table as the newest version of ``<root>/<name>`` and reads it back."""
    return _write_version(df, os.path.join(root, name))


def published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest version of a published table, if there is one."""
    path = latest_version(spark, os.path.join(root, name))
    return path and spark.read.parquet(path)


def _run_folder(spark: SparkSession, path: str, run_id: str) -> str:
    escape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return os.path.join(path, f"run_id={escape.escapePathName(run_id)}")


def write_run(rows: DataFrame, path: str, run_id: str) -> DataFrame:
    """Replaces one run's rows, also by none at all, in a table kept by run; returns them."""
    written = _write_version(rows.drop("run_id"), _run_folder(rows.sparkSession, path, run_id))
    return written.withColumn("run_id", F.lit(run_id))


def read_run(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    """The current rows of one run."""
    return spark.read.parquet(latest_version(spark, _run_folder(spark, path, run_id))).withColumn(
        "run_id", F.lit(run_id))


def read_or_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A table with a declared schema, without rows if it was never written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_stage_logs(decisions: DataFrame, root: str, run_id: str, run_ts,
                     logs: list[str] | None = None) -> dict[str, DataFrame]:
    """Writes the stage logs of a run under ``<root>/logs/<log>``; returns its rows in each.

    The logs are independent projections of the same table, so their writes are
    submitted as concurrent Spark jobs and share the cluster instead of queueing.
    """
    logs = list(logs or STAGE_LOG_NAMES)

    def write(log: str) -> DataFrame:
        return write_run(stage_log_rows(decisions, log, run_id, run_ts),
                         os.path.join(root, "logs", log), run_id)

    with ThreadPoolExecutor(max_workers=len(logs)) as pool:
        return dict(zip(logs, pool.map(write, logs)))


def write_audit(audit: DataFrame, root: str) -> str:
    """Adds a run's audit rows to ``<root>/audit``, replacing earlier rows of that run."""
    path = os.path.join(root, "audit")
    write_partitioned(audit, path)
    return path


def export_json_lines(lines: DataFrame, folder: str) -> str:
    """Writes the ``line`` column as a new version of a folder of JSON Lines files."""
    path = new_version(folder)
    lines.select("line").write.text(path)
    return path


def review_rows(decisions: DataFrame, run_id: str, run_ts) -> DataFrame:
    """The manual-review queue of a run: every symbol that did not pass."""
    return decisions.where(~F.col("compliance_status").eqNullSafe(F.lit("PASS"))).select(
        F.lit(run_id).alias("run_id"), F.to_timestamp(F.lit(str(run_ts))).alias("logged_at"),
        "symbol", "signal", "compliance_status", "compliance_reason",
        F.lit(rules.REVIEW_ADVICE).alias("advice"))
