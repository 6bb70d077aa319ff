"""Checks of the raw tables against each other, before any analysis runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import strip_ws


@dataclass(frozen=True)
class RawTables:
    """The tables to check: ``orders`` in their current state, identical ``snapshots`` once, all others as they came."""

    orders: DataFrame
    lines: DataFrame
    returns: DataFrame
    payments: DataFrame
    customers: DataFrame
    products: DataFrame
    zip_regions: DataFrame
    snapshots: DataFrame


#: What each check says of a failing row, by name; a name starts with the kind of row that is checked.
CHECKS = {
    "line_order": "the line's order is unknown",
    "line_product": "the line's product is unknown",
    "payment_order": "the payment's order is unknown",
    "return_line": "no line has the return's order and product",
    "return_date": "the return is dated before its order",
    "order_without_line": "the order has no line",
    "order_without_payment": "the order has no payment",
    "order_customer": "the order's customer is unknown",
    "order_signup": "the order is dated before the customer's signup",
    "order_zip": "the order's zip has no region",
    "product_cost": "the product costs more than its list price",
    "snapshot_balance": "the stock differs from last month's stock plus receipts less sales",
}


def without_match(rows: DataFrame, others: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose keys, none of them null, are in no row of ``others``."""
    return rows.dropna(subset=keys).join(others.select(*keys).distinct(), keys, "left_anti")


def unbalanced_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose stock doesn't follow from the product's snapshot one calendar month earlier, where there is one."""
    month = F.trunc("snapshot_date", "month")
    before = snapshots.select("product_id", F.add_months(month, 1).alias("month"), F.col("stock_on_hand").alias("stock_before"))
    follows = F.expr("stock_on_hand - units_received + units_sold = stock_before")
    return snapshots.withColumn("month", month).join(before, ["product_id", "month"]).where(~follows).select(*snapshots.columns)


def failing_rows(t: RawTables) -> dict[str, DataFrame]:
    """The failing rows of each check, with all their columns. A null never fails."""
    dated = t.orders.select("order_id", "order_date")
    signups = t.customers.select("customer_id", "signup_date")
    zips = t.zip_regions.select(F.col("zip").alias("known_zip"))
    return {
        "line_order": without_match(t.lines, t.orders, ["order_id"]),
        "line_product": without_match(t.lines, t.products, ["product_id"]),
        "payment_order": without_match(t.payments, t.orders, ["order_id"]),
        "return_line": without_match(t.returns, t.lines, ["order_id", "product_id"]),
        "return_date": t.returns.join(dated, "order_id").where("return_date < order_date"),
        "order_without_line": without_match(t.orders, t.lines, ["order_id"]),
        "order_without_payment": without_match(t.orders, t.payments, ["order_id"]),
        "order_customer": without_match(t.orders, t.customers, ["customer_id"]),
        "order_signup": t.orders.join(signups, "customer_id").where("order_date < signup_date"),
        "order_zip": t.orders.where("zip is not null").join(zips, strip_ws("zip") == F.col("known_zip"), "left_anti"),
        "product_cost": t.products.where("cogs > price"),
        "snapshot_balance": unbalanced_snapshots(t.snapshots),
    }


def data_quality_audit(tables: RawTables, out: str) -> DataFrame:
    """Rows checked and failed for each check, twelve rows always.

    Writes the failing rows of all checks to ``<out>/failed_rows`` in one job,
    one folder for each ``check_name``, with the row itself as JSON in
    ``record``. The counts come from this table, so no check runs twice.
    """
    spark = tables.orders.sparkSession
    failed = None
    for name, rows in failing_rows(tables).items():
        part = rows.select(F.lit(name).alias("check_name"), F.to_json(F.struct("*")).alias("record"))
        failed = part if failed is None else failed.union(part)
    path = f"{out}/failed_rows"
    failed.write.mode("overwrite").partitionBy("check_name").parquet(path)
    counts = spark.read.schema("record string, check_name string").parquet(path).groupBy("check_name").agg(
        F.count(F.lit(1)).alias("rows_failed"))

    kinds = {"line": tables.lines, "payment": tables.payments, "return": tables.returns, "order": tables.orders,
             "product": tables.products, "snapshot": tables.snapshots}
    checked = None
    for kind, rows in kinds.items():
        part = rows.agg(F.count(F.lit(1)).alias("rows_checked")).select(F.lit(kind).alias("kind"), "rows_checked")
        checked = part if checked is None else checked.union(part)
    names = spark.createDataFrame([(name, name.split("_")[0]) for name in CHECKS], "check_name string, kind string")
    result = names.join(checked, "kind").join(counts, "check_name", "left").fillna(0, ["rows_failed"])
    return result.select("check_name", "rows_checked", "rows_failed",
                         F.when(F.col("rows_checked") > 0, 100.0 * F.col("rows_failed") / F.col("rows_checked")).alias("failed_pct"))
