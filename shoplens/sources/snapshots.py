"""Versioned current-state tables kept up to date by upserts.

A current-state table (current orders, the valid store ledger) is split into
buckets of keys, and every upsert writes a new version of only the buckets it
touches, to a folder of its own below ``<table>/data``. Buckets follow the keys'
natural locality (order id ranges, ledger months), so a batch of new orders or
recent restatements rewrites a few buckets instead of the whole table.

``<table>/index`` has one row for each version of a bucket with its folder,
written when all data of an upsert is in place. Readers go by this index alone:
what a merge leaves behind when it dies half-way is never read, and no folder is
ever written twice.

An upsert reads the touched buckets' current rows, adds the new rows, keeps
the latest row per key and writes the result as version ``v``. Re-applying a
batch under the same version reads the versions below ``v`` and writes
identical rows, which is what lets a restarted stream replay an unfinished
batch safely.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .cleaning import latest_version

INDEX_SCHEMA = "version long, bucket int, folder string"


def _index(spark: SparkSession, table: str) -> DataFrame:
    """The finished versions of all buckets (none when the table doesn't exist yet)."""
    try:
        return spark.read.schema(INDEX_SCHEMA).parquet(os.path.join(table, "index"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], INDEX_SCHEMA)


def current_folders(spark: SparkSession, table: str, below: int | None = None,
                    buckets: set[int] | None = None) -> list[str]:
    """The folder of each bucket's newest version (older than ``below`` when given)."""
    index = _index(spark, table)
    if below is not None:
        index = index.where(F.col("version") < below)
    # One small row per bucket.
    newest = index.groupBy("bucket").agg(F.max(F.struct("version", "folder")).alias("newest")).collect()
    return [os.path.join(table, r.newest.folder, f"bucket={r.bucket}") for r in sorted(newest)
            if buckets is None or r.bucket in buckets]


def newest_version(spark: SparkSession, table: str) -> int:
    return _index(spark, table).agg(F.max("version")).first()[0] or 0


def read_current(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The current table: every bucket's newest version (empty with ``schema`` when none)."""
    folders = current_folders(spark, table)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def upsert_latest(spark: SparkSession, table: str, updates: DataFrame, keys: list[str], version_col: str,
                  columns: list[str], bucket: Column | None = None, version: int | None = None) -> int:
    """Merge ``updates`` into the table, keeping the row with the greatest ``version_col`` per key.

    ``bucket`` maps a row's key columns to its bucket id (one bucket when
    None). Rows older than the stored row change nothing; exact repeats
    change nothing. Writes the touched buckets as ``version`` (default:
    newest + 1) and returns that number.
    """
    bucket = F.lit(0) if bucket is None else bucket
    if version is None:
        version = newest_version(spark, table) + 1
    schema = updates.select(*columns).schema
    upd = updates.select(*columns).withColumn("bucket", bucket.cast("int"))
    # One small row per touched bucket; bounded by the bucket count.
    touched = {r["bucket"] for r in upd.select("bucket").distinct().collect()}
    if not touched:
        return version
    folders = current_folders(spark, table, below=version, buckets=touched)
    merged = upd
    if folders:
        base = spark.read.schema(schema).parquet(*folders).withColumn("bucket", bucket.cast("int"))
        merged = base.unionByName(upd)
    result = latest_version(merged, keys, version_col, columns + ["bucket"])
    folder = os.path.join("data", f"version={version:010d}", uuid.uuid4().hex)
    result.repartition("bucket").write.partitionBy("bucket").parquet(os.path.join(table, folder))
    finished = spark.createDataFrame([(version, b, folder) for b in sorted(touched)], INDEX_SCHEMA)
    finished.coalesce(1).write.mode("append").parquet(os.path.join(table, "index"))  # one file, there or not
    return version
