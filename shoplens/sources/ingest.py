"""Batch ingestion jobs: type raw feeds, quarantine bad rows, merge feeds into current tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import cleaning
from .schemas import SCHEMAS
from .snapshots import read_current, upsert_latest
from .tables import write_table

# The raw tables of the data inventory with the date column that dates them.
PROFILE_TABLES = [
    ("shop_orders", "order_date"), ("order_lines", None), ("order_returns", "return_date"),
    ("order_payments", None), ("customers", "signup_date"), ("products", None),
    ("inventory", "snapshot_date"), ("promotions", "start_date"), ("web_traffic", "date"),
    ("store_daily", "date"),
]


def table_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and first and last calendar year of each raw table's date column."""
    parts = []
    for name, date_col in PROFILE_TABLES:
        df = tables[name]
        if date_col is None:
            years = [F.lit(None).cast("int").alias("first_year"), F.lit(None).cast("int").alias("last_year")]
        else:
            years = [F.min(F.year(date_col)).cast("int").alias("first_year"),
                     F.max(F.year(date_col)).cast("int").alias("last_year")]
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"), *years)
                     .select(F.lit(name).alias("table_name"), "row_count", "first_year", "last_year"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def type_order_lines(order_lines: DataFrame, out: str) -> DataFrame:
    """Write typed lines to ``<out>/typed`` and bad rows with raw text to ``<out>/quarantine``."""
    write_table(cleaning.typed_order_lines(order_lines), os.path.join(out, "typed"))
    write_table(cleaning.quarantined_order_lines(order_lines), os.path.join(out, "quarantine"))
    spark = order_lines.sparkSession
    schema = ("order_id bigint, product_id bigint, quantity double, unit_price double, "
              "discount_amount double, promo_id string, promo_id_2 string, bad_fields int")
    return spark.read.schema(schema).parquet(os.path.join(out, "typed"))


def merge_current_orders(spark: SparkSession, feed: DataFrame, table: str) -> DataFrame:
    """Upsert feed rows into the current-orders table by order id; returns the new version."""
    upsert_latest(spark, table, feed, ["order_id"], "loaded_at", cleaning.ORDER_COLUMNS,
                  bucket=cleaning.order_bucket())
    return read_current(spark, table, SCHEMAS["shop_orders"])


def merge_store_ledger(spark: SparkSession, reports: DataFrame, table: str) -> DataFrame:
    """Upsert ledger reports into the current ledger by store and day; returns the new version."""
    upsert_latest(spark, table, reports, ["store_id", "date"], "reported_at", cleaning.STORE_COLUMNS,
                  bucket=cleaning.ledger_bucket())
    return read_current(spark, table, SCHEMAS["store_daily"])
