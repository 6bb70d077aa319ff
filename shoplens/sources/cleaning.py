"""Turn the raw feeds into the clean inputs every analysis starts from.

* ``current_orders``: the order feed holds one row per version of an order;
  the version with the latest ``loaded_at`` is the order's current state.
* ``typed_order_lines``: numbers in order lines arrive as text; plain decimals
  are parsed and anything else becomes null, with a count of bad fields.
* ``store_daily_current``: store ledgers can be restated; the latest report of
  a store and day is the valid one.
* ``distinct_snapshots`` / ``distinct_traffic``: exact repeated rows once.

All merges are ``groupBy`` + ``max_by`` aggregates rather than windows: they
combine map-side before the shuffle, so a key with very many versions never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import parse_plain_decimal

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "order_status", "payment_method",
                 "device_type", "order_source", "zip", "loaded_at"]
LINE_NUMBERS = ["quantity", "unit_price", "discount_amount"]
STORE_COLUMNS = ["store_id", "date", "revenue", "cogs", "reported_at"]

# Orders per bucket of a current-orders table: ids are issued in sequence, so
# new orders fill the newest buckets and late versions touch few old ones.
ORDER_BUCKET_WIDTH = 100_000


def order_bucket() -> F.Column:
    """Bucket of a current-orders row: a range of consecutive order ids."""
    return F.floor(F.col("order_id") / ORDER_BUCKET_WIDTH)


def ledger_bucket() -> F.Column:
    """Bucket of a store-ledger row: its calendar month (restatements are recent)."""
    return F.year("date") * 100 + F.month("date")


def latest_version(df: DataFrame, keys: list[str], version: str, columns: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``version``; columns unchanged.

    Rows that tie on key and version must be copies of each other.
    """
    payload = [c for c in columns if c not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.col(version)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in payload]).select(*columns)


def current_orders(shop_orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One current row per order id: the version with the greatest ``loaded_at``.

    ``columns`` limits the carried columns to what a caller needs (the winner
    is chosen by ``loaded_at`` alone, so pruning never changes which version
    wins); the shuffle then moves only those columns.
    """
    cols = ORDER_COLUMNS if columns is None else list(dict.fromkeys(["order_id", *columns, "loaded_at"]))
    return latest_version(shop_orders, ["order_id"], "loaded_at", cols)


def typed_order_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines with numeric fields as doubles and a count of unparseable ones.

    One output row per input row; identical rows stay separate.
    """
    typed = {c: parse_plain_decimal(c) for c in LINE_NUMBERS}
    out = order_lines.select(
        "order_id", "product_id",
        *[typed[c].alias(c) for c in LINE_NUMBERS],
        "promo_id", "promo_id_2")
    bad = sum((F.col(c).isNull().cast("int") for c in LINE_NUMBERS), F.lit(0))
    return out.withColumn("bad_fields", bad.cast("int"))


def quarantined_order_lines(order_lines: DataFrame) -> DataFrame:
    """Raw lines with at least one unparseable number, kept with their raw text."""
    bad = sum((parse_plain_decimal(c).isNull().cast("int") for c in LINE_NUMBERS), F.lit(0))
    return (order_lines.withColumn("bad_fields", bad.cast("int"))
            .where(F.col("bad_fields") > 0))


def store_daily_current(store_daily: DataFrame) -> DataFrame:
    """The valid ledger: per store and day, the report with the greatest ``reported_at``."""
    return latest_version(store_daily, ["store_id", "date"], "reported_at", STORE_COLUMNS)


def distinct_snapshots(inventory: DataFrame, where: Column | None = None) -> DataFrame:
    """Inventory with exact repeated snapshots once; only those that ``where`` admits.

    Rows equal in product and snapshot date are copies, so the filter can come
    first, where it reaches the scan and spares the shuffle all other rows.
    """
    if where is not None:
        inventory = inventory.where(where)
    return inventory.dropDuplicates(["product_id", "snapshot_date"])


def distinct_traffic(web_traffic: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Web traffic with exact repeated rows once (rows equal in date and source are copies)."""
    key = ["date", "traffic_source"]
    cols = list(dict.fromkeys(key + (columns or web_traffic.columns)))
    return web_traffic.select(*cols).dropDuplicates(key)
