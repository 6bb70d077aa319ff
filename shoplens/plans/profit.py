"""Profit and pricing diagnostics of delivered orders.

All analyses start from *delivered lines*: typed order lines of current orders
whose status is exactly 'delivered', each with the order's date parts and the
product's unit cost. The line amount is ``unit_price * quantity``; discounts
are separate amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.relational import rank_rows


def line_amount() -> F.Column:
    """unit_price * quantity, null when either is null."""
    return F.col("unit_price") * F.col("quantity")


def delivered_lines(typed_lines: DataFrame, orders: DataFrame, products: DataFrame,
                    status: str = "delivered") -> DataFrame:
    """Lines of current orders with ``status``, with order year/month and unit cost.

    Lines of other or unknown orders are dropped; lines of unknown products
    stay with a null cost. Every line row is kept, identical rows included.
    The order join shuffles on order_id (no hot keys); the product join is a
    dimension lookup that Spark broadcasts when small and otherwise splits
    the best seller's partition with adaptive skew handling.
    """
    delivered = (orders.where(F.col("order_status") == F.lit(status))
                 .select("order_id", "order_date"))
    lines = typed_lines.select("order_id", "product_id", "quantity", "unit_price",
                               "discount_amount", "promo_id")
    joined = lines.join(delivered, "order_id", "inner")
    costs = products.select("product_id", "cogs")
    joined = joined.join(costs, "product_id", "left")
    return joined.select(
        "order_id", "product_id", "order_date",
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"),
        "quantity", "unit_price", "discount_amount", "promo_id", "cogs")


def _pnl_sums() -> list[F.Column]:
    return [
        F.coalesce(F.sum(line_amount()), F.lit(0.0)).alias("gross_revenue"),
        F.coalesce(F.sum("discount_amount"), F.lit(0.0)).alias("discount"),
        F.coalesce(F.sum(F.col("cogs") * F.col("quantity")), F.lit(0.0)).alias("cogs"),
    ]


def pnl_waterfall(lines: DataFrame) -> DataFrame:
    """Five waterfall steps: gross revenue, discount, net revenue, cost, profit.

    Totals start at 0; a deduction's bar starts at the balance after it, so
    the bars close: gross - discount - cogs = profit.
    """
    t = lines.agg(*_pnl_sums())
    g, d, c = F.col("gross_revenue"), F.col("discount"), F.col("cogs")
    n = g - d
    p = n - c

    def step(no, name, amount, base, height):
        return F.struct(F.lit(no).alias("step_no"), F.lit(name).alias("step"),
                        amount.alias("amount"), base.alias("base"), height.alias("height"))

    steps = F.array(
        step(1, "gross_revenue", g, F.lit(0.0), g),
        step(2, "discount", d, g - d, d),
        step(3, "net_revenue", n, F.lit(0.0), n),
        step(4, "cogs", c, n - c, c),
        step(5, "profit", p, F.lit(0.0), p),
    )
    return t.select(F.inline(steps)).select(
        F.col("step_no").cast("int"), "step", "amount", "base", "height")


def category_pnl(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Waterfall amounts per product category and order year.

    Lines of unknown products are dropped. Lines are reduced to one row per
    (product, year) before the product join, so the join moves few rows and
    the best-selling product is combined map-side.
    """
    per_product = lines.groupBy("product_id", "order_year").agg(
        F.sum(line_amount()).alias("g"), F.sum("discount_amount").alias("d"),
        F.sum(F.col("cogs") * F.col("quantity")).alias("c"))
    cats = products.select("product_id", "category")
    joined = per_product.join(cats, "product_id", "inner")
    out = joined.groupBy("category", "order_year").agg(
        F.coalesce(F.sum("g"), F.lit(0.0)).alias("gross_revenue"),
        F.coalesce(F.sum("d"), F.lit(0.0)).alias("discount"),
        F.coalesce(F.sum("c"), F.lit(0.0)).alias("cogs"))
    net = F.col("gross_revenue") - F.col("discount")
    return out.select(
        "category", F.col("order_year").cast("int"), "gross_revenue", "discount",
        net.alias("net_revenue"), "cogs", (net - F.col("cogs")).alias("profit"),
        F.when(net != 0, 100.0 * (net - F.col("cogs")) / net).alias("margin_pct"))


def _below_counts() -> list[F.Column]:
    return [
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("unit_price") < F.col("cogs")).alias("below_cost"),
        F.count_if(F.col("unit_price") >= F.col("cogs")).alias("at_or_above_cost"),
    ]


def _below_share() -> F.Column:
    both = F.col("below_cost") + F.col("at_or_above_cost")
    return F.when(both > 0, F.col("below_cost") / both).alias("below_share")


def below_cost_share(lines: DataFrame) -> DataFrame:
    """Delivered lines priced below unit cost against those at or above it.

    Lines with a null price or cost count only in ``total_lines``.
    """
    t = lines.agg(*_below_counts())
    return t.select(F.col("total_lines").cast("bigint"), F.col("below_cost").cast("bigint"),
                    F.col("at_or_above_cost").cast("bigint"), _below_share())


def below_cost_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Below-cost share per product category, highest share first."""
    per_product = lines.groupBy("product_id").agg(*_below_counts())
    joined = per_product.join(products.select("product_id", "category"), "product_id", "inner")
    t = joined.groupBy("category").agg(
        F.sum("total_lines").cast("bigint").alias("total_lines"),
        F.sum("below_cost").cast("bigint").alias("below_cost"),
        F.sum("at_or_above_cost").cast("bigint").alias("at_or_above_cost"))
    t = t.select("category", "total_lines", "below_cost", "at_or_above_cost", _below_share())
    return rank_rows(t, [F.col("below_share").desc_nulls_last(), F.col("category").asc()])


def discount_on_below_cost_lines(lines: DataFrame) -> DataFrame:
    """Discount money spent on delivered lines already priced below unit cost."""
    below = F.col("unit_price") < F.col("cogs")
    t = lines.agg(
        F.count_if(below).alias("below_cost_lines"),
        F.count_if(below & (F.col("discount_amount") > 0)).alias("discounted_below_cost_lines"),
        F.coalesce(F.sum(F.when(below, F.col("discount_amount"))), F.lit(0.0)).alias("below_cost_discount"),
        F.coalesce(F.sum("discount_amount"), F.lit(0.0)).alias("total_discount"))
    return t.select(
        F.col("below_cost_lines").cast("bigint"), F.col("discounted_below_cost_lines").cast("bigint"),
        "below_cost_discount", "total_discount",
        F.when(F.col("total_discount") != 0,
               F.col("below_cost_discount") / F.col("total_discount")).alias("share"))


def daily_sales_series(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Daily revenue and cost of delivered lines per product category.

    Lines take their category first, so that each task sends on one row per
    category and day; products times days may be more than there are lines. Lines
    of unknown products are dropped.
    """
    joined = lines.join(products.select("product_id", "category"), "product_id", "inner")
    return joined.groupBy("category", F.col("order_date").alias("date")).agg(
        F.coalesce(F.sum(line_amount()), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(F.col("cogs") * F.col("quantity")), F.lit(0.0)).alias("cogs"),
        F.count(F.lit(1)).alias("line_count"))


def promo_block_candidates(lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """Campaigns whose delivered lines sold at or below unit cost, most such lines first.

    Per promotion id on delivered lines: how many lines carried it, how many
    of them were priced at or below unit cost (a null price or cost is not),
    the discount spent on those lines and their share of the campaign's
    lines. These campaigns are the candidates for excluding loss-making
    items. Lines are counted per (promotion, product) first, so a hot product
    is combined map-side.
    """
    at_or_below = F.coalesce(F.col("unit_price") <= F.col("cogs"), F.lit(False))
    per = (lines.where(F.col("promo_id").isNotNull())
           .groupBy("promo_id", "product_id")
           .agg(F.count(F.lit(1)).alias("n"), F.count_if(at_or_below).alias("k"),
                F.sum(F.when(at_or_below, F.col("discount_amount"))).alias("d")))
    t = per.groupBy("promo_id").agg(
        F.sum("n").cast("bigint").alias("promo_lines"),
        F.sum("k").cast("bigint").alias("at_or_below_cost_lines"),
        F.coalesce(F.sum("d"), F.lit(0.0)).alias("discount_on_those_lines"))
    t = t.join(promotions.select("promo_id", "promo_name"), "promo_id", "left")
    t = t.select("promo_id", "promo_name", "promo_lines", "at_or_below_cost_lines", "discount_on_those_lines",
                 (F.col("at_or_below_cost_lines") / F.col("promo_lines")).alias("at_or_below_share"))
    return rank_rows(t, [F.col("at_or_below_cost_lines").desc(), F.col("promo_id").asc()])
