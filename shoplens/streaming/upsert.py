"""Keep current-state tables up to date from feeds read as streams.

The feed (order versions, store ledger reports) is read with Structured
Streaming from Parquet files with a fixed schema. Each micro-batch is reduced
to the latest row per key and merged into a versioned current-state table
(``sources.snapshots``) as version ``batch_id + 1``, rewriting only the key
buckets the batch touches. Progress is saved in the
stream's checkpoint folder, so a stopped job restarts where it left off; a
batch that was written but not yet recorded as done is replayed into the same
version with the same rows, so nothing is lost or applied twice. Late rows
are never dropped: a row only loses to a stored row with a newer version
timestamp.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources.cleaning import ORDER_COLUMNS, STORE_COLUMNS, latest_version, ledger_bucket, order_bucket
from ..sources.schemas import SCHEMAS
from ..sources.snapshots import read_current, upsert_latest


def table_source(root: str, name: str) -> tuple[str, str]:
    """(pattern, base folder) that a file stream uses to read ``<root>/<name>.parquet``.

    A stream's source must be a folder or a pattern; the one-name pattern
    matches the table whether it is a single file or a folder of part files.
    """
    return os.path.join(root, f"{name}.parque[t]"), root


def run_upsert_stream(spark: SparkSession, source: str, schema_name: str, table: str, checkpoint: str,
                      keys: list[str], version_col: str, columns: list[str], bucket=None,
                      max_files_per_trigger: int | None = None, base_path: str | None = None) -> DataFrame:
    """Consume everything available under ``source`` and return the current table.

    ``source`` is a folder of Parquet feed files (searched recursively) or a
    path pattern (with ``base_path`` its folder). Runs with an ``availableNow`` trigger: all files
    present at start are processed in one or more batches, then the query
    stops. Calling it again with the same ``checkpoint`` processes only files
    that arrived since.
    """
    reader = spark.readStream.schema(SCHEMAS[schema_name]).option("recursiveFileLookup", True)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(source)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        latest = latest_version(batch, keys, version_col, columns)
        upsert_latest(batch.sparkSession, table, latest, keys, version_col, columns, bucket=bucket,
                      version=batch_id + 1)

    query = (feed.writeStream.foreachBatch(apply_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_current(spark, table, SCHEMAS[schema_name])


def orders_feed_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, base_path: str | None = None) -> DataFrame:
    """Current orders maintained from the order feed: latest ``loaded_at`` per order."""
    return run_upsert_stream(spark, source, "shop_orders", table, checkpoint, ["order_id"], "loaded_at",
                             ORDER_COLUMNS, order_bucket(), max_files_per_trigger, base_path)


def store_daily_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, base_path: str | None = None) -> DataFrame:
    """The valid store ledger maintained from store reports: latest ``reported_at`` per store and day."""
    return run_upsert_stream(spark, source, "store_daily", table, checkpoint, ["store_id", "date"],
                             "reported_at", STORE_COLUMNS, ledger_bucket(), max_files_per_trigger, base_path)
