"""How sales react to prices, measured on past orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .inventory import MARKDOWN_SCENARIOS, scenario_rows
from .profit import line_amount

#: Lines priced below the list price divided by this are typing errors.
LARGEST_MARKDOWN = 10


def product_months(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units, mean price paid and share of the category's units, per product and month with sales."""
    priced = lines.where("quantity is not null and unit_price is not null and discount_amount is not null")
    sold = (priced.join(products.select("product_id", "category", F.col("price").alias("list_price")), "product_id")
            .where(F.col("unit_price") >= F.col("list_price") / LARGEST_MARKDOWN)
            .groupBy("product_id", "category", "order_year", "order_month")
            .agg(F.sum("quantity").alias("units"), (F.sum(line_amount()) - F.sum("discount_amount")).alias("paid"))
            .where("units > 0 and paid > 0"))
    month = ["category", "order_year", "order_month"]
    totals = sold.groupBy(*month).agg(F.sum("units").alias("category_units"))
    return sold.join(totals, month).select(
        "product_id", *month, "units", (F.col("paid") / F.col("units")).alias("price"),
        (F.col("units") / F.col("category_units")).alias("share"))


def price_response(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Price elasticity per category beside the sales speeds that the markdown scenarios assume.

    The elasticity is the slope of the logarithm of a product's share of its
    category on the logarithm of its price, both less the product's own means:
    products are compared with themselves only, and seasons fall out with the
    share. Products bring one row each to the sums over a category. It is null
    where no price ever changed.
    """
    x, y = F.log("price"), F.log("share")
    by_product = product_months(lines, products).groupBy("category", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxx(y, x).alias("xx"), F.regr_syy(y, x).alias("yy"), F.regr_sxy(y, x).alias("xy"))
    sums = by_product.groupBy("category").agg(
        F.sum("n").alias("product_months"), *(F.sum(name).alias(name) for name in ("xx", "yy", "xy")))
    slope = F.when(F.col("xx") > 0, F.col("xy") / F.col("xx"))
    r2 = F.when((F.col("xx") > 0) & (F.col("yy") > 0), F.col("xy") ** 2 / (F.col("xx") * F.col("yy")))
    fitted = sums.select("category", "product_months", slope.alias("elasticity"), r2.alias("r2"),
                         scenario_rows(MARKDOWN_SCENARIOS[1:]).alias("s"))
    return fitted.select(
        "category", "s.scenario_no", "product_months", "elasticity", "r2", "s.markdown", F.col("s.speed").alias("assumed_speed"),
        F.pow(1 - F.col("s.markdown"), "elasticity").alias("measured_speed"))
