"""Readers for the landed tables, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickerscope import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """Path of a table for a file stream. As a pattern, it finds a single file as well as a
    folder of part files; a plain path may only name a folder."""
    return os.path.join(data_dir, f"{name}.parque[t]")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed table (``<data_dir>/<name>.<fmt>``) with its declared schema.

    Parquet, CSV (with header) and JSON Lines are accepted; the schema never comes
    from the files, so a drifting producer fails loudly instead of changing types.
    """
    schema = schemas.TABLES[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(data_dir, name))
    path = os.path.join(data_dir, f"{name}.{fmt}")
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unsupported format {fmt!r}")


def read_bars(spark: SparkSession, data_dir: str, fmt: str = "parquet",
              symbols: DataFrame | list[str] | None = None) -> DataFrame:
    """The raw price feed, optionally only for some symbols (matched after normalising).

    ``symbols`` is a list or a DataFrame with a ``symbol`` column; the filter is a
    semi join, so it works for a symbol list of any size.
    """
    from pyspark.sql import functions as F

    from tickerscope.functions.symbols import distinct_symbols, normalize_symbol
    bars = read_table(spark, data_dir, "daily_bars", fmt)
    if symbols is None:
        return bars
    if isinstance(symbols, list):
        symbols = spark.createDataFrame([(s,) for s in symbols], "symbol string")
    wanted = distinct_symbols(symbols).withColumnRenamed("symbol", "_wanted")
    return bars.join(wanted, normalize_symbol(F.col("symbol")) == F.col("_wanted"),
                     "left_semi")


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).daily_bars``."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name, self.fmt)
