"""Readers and writers for the raw tables and job outputs.

``read_table`` reads ``<root>/<name>.parquet`` (or a folder of that name) with
the fixed schema; ``read_csv_table`` reads a headed CSV export of the same
table, where an empty field is null. Column selection and filters applied by
the analyses are pushed into these scans by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def files_state(spark: SparkSession, root: str, *names: str) -> str:
    """A digest of the tables' files: their paths, sizes and change times.

    Any rewritten, added or removed file changes it.
    """
    parts = []
    for name in names:
        files = read_table(spark, root, name).select("_metadata.file_path", "_metadata.file_size",
                                                     "_metadata.file_modification_time").distinct()
        parts.append(files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first())
    return f"{root}: {[tuple(p) for p in parts]}"


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headed CSV export of a raw table; empty fields become null.

    Columns are matched by header name; unparseable values become null
    instead of failing the job.
    """
    schema = SCHEMAS[name]
    raw = (spark.read.option("header", True).option("mode", "PERMISSIVE")
           .option("emptyValue", None).csv(path))
    cols = []
    for field in schema.fields:
        if field.name in raw.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


class Tables:
    """Lazy access to the raw tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a result as Parquet, replacing an earlier run at the same path."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_forecast_csv(df: DataFrame, path: str, key: str) -> str:
    """Write a forecast as CSV with header ``<key>,Date,Revenue,COGS``.

    Dates are ISO text; rows are range-partitioned by key and date so the part
    files read back in key and date order without a single-task sort.
    """
    out = (df.select(F.col(key), F.date_format("date", "yyyy-MM-dd").alias("Date"),
                     F.col("revenue").alias("Revenue"), F.col("cogs").alias("COGS"))
           .orderBy(key, "Date"))
    out.write.mode("overwrite").option("header", True).csv(path)
    return path
