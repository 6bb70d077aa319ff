"""Customer lifetime value from delivered orders.

A customer's lifetime is summarised from its delivered current orders: the
first order (earliest date, lower order id on a tie), whether that first order
used a promotion, the number of delivered orders and the spend
``unit_price * quantity - discount_amount`` over all their lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def delivered_order_values(orders: DataFrame, typed_lines: DataFrame, status: str = "delivered") -> DataFrame:
    """Delivered orders with ``has_promo`` and ``spend`` over their lines; both null for an order without lines."""
    line_spend = F.col("unit_price") * F.col("quantity") - F.col("discount_amount")
    per_order = typed_lines.groupBy("order_id").agg(
        F.bool_or(F.col("promo_id").isNotNull()).alias("has_promo"),
        F.sum(line_spend).alias("spend"))
    delivered = (orders.where(F.col("order_status") == F.lit(status))
                 .select("order_id", "customer_id", "order_date"))
    return delivered.join(per_order, "order_id", "left")


def lifetimes(order_values: DataFrame) -> DataFrame:
    """One row per customer: its ``first`` order, the number of orders and the spend on all of them."""
    first = F.min_by(F.struct("order_id", "order_date", "has_promo", "spend"),
                     F.struct("order_date", "order_id"))
    return order_values.groupBy("customer_id").agg(
        first.alias("first"),
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"))


def customer_lifetime(orders: DataFrame, typed_lines: DataFrame, status: str = "delivered") -> DataFrame:
    """One row per customer with a delivered order.

    Lines are reduced to one row per order (promo use, spend) before joining
    the orders, and orders are reduced per customer with ``min_by``; both are
    map-side combinable aggregates, so a guest account with a large share of
    all orders is never gathered in one task.
    """
    t = lifetimes(delivered_order_values(orders, typed_lines, status))
    return t.select("customer_id", F.col("first.order_id").alias("first_order_id"),
                    F.col("first.order_date").alias("first_order_date"),
                    F.col("first.has_promo").alias("first_has_promo"),
                    "order_count", "spend")


def ltv_by_acquisition(spark: SparkSession, lifetime: DataFrame) -> DataFrame:
    """Mean lifetime orders and spend of organic against promotion-acquired customers.

    Customers whose first order has no lines have no label and are left out.
    Always two rows: 1 organic, 2 promo_acquired.
    """
    per = (lifetime.where(F.col("first_has_promo").isNotNull())
           .groupBy(F.col("first_has_promo").alias("promo"))
           .agg(F.count(F.lit(1)).alias("customer_count"), F.avg("order_count").alias("avg_orders"),
                F.avg("spend").alias("avg_spend")))
    groups = spark.createDataFrame([(1, "organic", False), (2, "promo_acquired", True)],
                                   "group_no int, acquisition string, promo boolean")
    return (F.broadcast(groups).join(per, "promo", "left")
            .select("group_no", "acquisition",
                    F.coalesce(F.col("customer_count"), F.lit(0)).cast("bigint").alias("customer_count"),
                    "avg_orders", "avg_spend")
            .orderBy("group_no"))


def customer_cohorts(order_values: DataFrame) -> DataFrame:
    """Customers followed by months since their first order, organic against promotion-acquired.

    ``order_values`` are delivered orders with their spend. A cohort is the
    month of the first order; customers whose first order has no lines have no
    acquisition and are left out. Only months with orders have a row, and
    ``spend_to_date`` carries on over the months between. Orders are added up
    per customer and month before they meet the customer's cohort, so the guest
    account brings one row a month to the join.
    """
    month = F.trunc("order_date", "month")
    monthly = order_values.groupBy("customer_id", month.alias("month")).agg(F.sum("spend").alias("spend"))
    cohorts = (lifetimes(order_values).where(F.col("first.has_promo").isNotNull())
               .select("customer_id", F.trunc("first.order_date", "month").alias("cohort_month"),
                       F.when(F.col("first.has_promo"), "promo_acquired").otherwise("organic").alias("acquisition")))
    cohort = ["cohort_month", "acquisition"]
    months_since = F.months_between("month", "cohort_month").cast("int")  # whole, as both are first days
    activity = (monthly.join(cohorts, "customer_id")
                .groupBy(*cohort, months_since.alias("months_since"))
                .agg(F.count(F.lit(1)).alias("active_customers"), F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend")))
    # Every customer orders in month 0 of its cohort. A window holds the months of one cohort.
    so_far = Window.partitionBy(*cohort).orderBy("months_since")
    sized = activity.withColumns({"cohort_size": F.first("active_customers").over(so_far),
                                  "spent": F.sum("spend").over(so_far)})
    return sized.select(
        *cohort, "months_since", "cohort_size", "active_customers",
        (100.0 * F.col("active_customers") / F.col("cohort_size")).alias("retention_pct"), "spend",
        (F.col("spent") / F.col("cohort_size")).alias("spend_to_date"))
