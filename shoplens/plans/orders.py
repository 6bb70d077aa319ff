"""Orders as wholes: whether they balance, when they become known, and what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .profit import line_amount

#: Money differences up to this are rounding.
TOLERANCE = 1.0
DAYS_AFTER_MONTH_END = (0, 7, 30, 90)
MICROS_PER_DAY = 86_400_000_000


def payment_reconciliation(orders: DataFrame, typed_lines: DataFrame, payments: DataFrame, returns: DataFrame) -> DataFrame:
    """What each order was worth, what was paid and refunded, and whether that balances.

    An order has a row if any of the four tables names it. All tables are put
    under one another and added up by order, which takes one exchange in place
    of three outer joins, and combines an order's rows before it. Repeated
    payments and refunds all count.
    """
    parts = [
        orders.select("order_id", "order_status"),
        typed_lines.select("order_id", (line_amount() - F.col("discount_amount")).alias("goods_value"),
                           (F.col("bad_fields") > 0).alias("unreadable")),
        payments.select("order_id", F.col("payment_value").alias("paid"), F.col("payment_value").isNull().alias("unreadable")),
        returns.select("order_id", F.col("refund_amount").alias("refunded"), F.col("refund_amount").isNull().alias("unreadable")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("goods_value", "paid", "refunded")]
    totals = rows.groupBy("order_id").agg(F.max("order_status").alias("order_status"), *sums,
                                          F.coalesce(F.bool_or("unreadable"), F.lit(False)).alias("unreadable"))

    def exceeds(more: str, less: str) -> F.Column:
        return F.col(more) - F.col(less) > TOLERANCE

    cancelled = F.col("order_status") == "cancelled"
    state = (F.when(F.col("order_status").isNull(), "unknown_order")
             .when(F.col("unreadable"), "unreadable")
             .when(exceeds("refunded", "paid"), "over_refunded")
             .when(cancelled & exceeds("paid", "refunded"), "refund_due")
             .when(cancelled, "settled")
             .when(exceeds("paid", "goods_value"), "overpaid")
             .when(exceeds("goods_value", "paid"), "underpaid")
             .otherwise("settled"))
    return totals.select("order_id", "order_status", "goods_value", "paid", "refunded", state.alias("state"))


def revenue_completeness(shop_orders: DataFrame, typed_lines: DataFrame, status: str = "delivered") -> DataFrame:
    """How much of each month's delivered revenue was known 0, 7, 30 and 90 days after month end.

    ``shop_orders`` is the feed with all versions. A version is an order's known
    state from its arrival until the next one's, so each version is compared
    with the moments of its own month, and no past state of the feed is rebuilt.
    Moments are UTC midnights; those after the last arrival are left out.
    """
    arrived = F.unix_micros("loaded_at")
    # Rows of one order that arrived together are copies.
    versions = (shop_orders.groupBy("order_id", arrived.alias("arrived"))
                .agg(F.max(F.struct("order_date", "order_status")).alias("v"))
                .select("order_id", "arrived", F.trunc("v.order_date", "month").alias("order_month"),
                        (F.col("v.order_status") == status).alias("counts")))
    # A window holds the versions of one order.
    replaced = F.lead("arrived").over(Window.partitionBy("order_id").orderBy("arrived"))
    values = typed_lines.groupBy("order_id").agg(F.sum(line_amount() - F.col("discount_amount")).alias("value"))
    valued = versions.withColumn("replaced", replaced).join(values, "order_id", "left")

    def moment(days: int) -> F.Column:
        return (F.unix_date(F.add_months("order_month", 1)) + days).cast("long") * MICROS_PER_DAY

    value = F.when(F.col("counts"), F.col("value"))
    sums = [F.sum(F.when(F.col("replaced").isNull(), value)).alias("final_revenue")]
    for days in DAYS_AFTER_MONTH_END:
        known = (F.col("arrived") < moment(days)) & (F.col("replaced").isNull() | (F.col("replaced") >= moment(days)))
        sums += [F.count_if(known).alias(f"orders_{days}"), F.sum(F.when(known, value)).alias(f"revenue_{days}")]
    monthly = valued.groupBy("order_month").agg(*sums)
    rows = [F.struct(F.lit(days).alias("days_after"), F.col(f"orders_{days}").alias("known_orders"),
                     F.coalesce(f"revenue_{days}", F.lit(0.0)).alias("known_revenue"), moment(days).alias("moment"))
            for days in DAYS_AFTER_MONTH_END]
    final = F.coalesce("final_revenue", F.lit(0.0))
    result = monthly.select("order_month", final.alias("final_revenue"), F.inline(F.array(*rows)))
    return result.where(F.col("moment") <= shop_orders.agg(F.max(arrived)).scalar()).select(
        "order_month", "days_after", "known_orders", "known_revenue", "final_revenue",
        F.when(F.col("final_revenue") != 0, 100.0 * F.col("known_revenue") / F.col("final_revenue")).alias("completeness_pct"))


def products_bought_together(lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` delivered orders, with confidence and lift.

    A product in fewer orders can't be in such a pair, so it is dropped before
    products meet within their orders. Pairs are counted before the exchange,
    so those of a best seller travel as a few sums.
    """
    baskets = lines.select("order_id", "product_id").distinct()
    frequent = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b")
             .agg(F.count(F.lit(1)).alias("orders_both")).where(F.col("orders_both") >= min_orders))
    for side in ("a", "b"):
        pairs = pairs.join(frequent.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")),
                           f"product_{side}")
    both, orders_a, orders_b = F.col("orders_both"), F.col("orders_a"), F.col("orders_b")
    all_orders = lines.agg(F.count_distinct("order_id")).scalar()
    return pairs.select("product_a", "product_b", "orders_both", "orders_a", "orders_b",
                        (both / orders_a).alias("confidence_ab"), (both / orders_b).alias("confidence_ba"),
                        (both * all_orders / (orders_a.cast("double") * orders_b)).alias("lift"))
