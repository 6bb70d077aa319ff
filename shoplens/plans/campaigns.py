"""What promotion campaigns cost and bring in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .customers import lifetimes
from .profit import line_amount


def campaign_payback(promotions: DataFrame, lines: DataFrame, order_values: DataFrame) -> DataFrame:
    """Per campaign: its discounts and profit, and what the customers it won spent later.

    ``lines`` are delivered lines, ``order_values`` delivered orders with their
    spend. A customer counts as won by every campaign on a line of its first
    order. Lines are added up per campaign and order first, so later joins see
    an order once for each of its campaigns, and a first order belongs to one
    customer. A campaign without lines has zeros.
    """
    per_order = lines.where(F.col("promo_id").isNotNull()).groupBy("promo_id", "order_id").agg(
        F.sum(line_amount()).alias("amount"), F.sum("discount_amount").alias("discount"),
        F.sum(F.col("cogs") * F.col("quantity")).alias("cost"))
    won = lifetimes(order_values).select(
        F.col("first.order_id").alias("order_id"), F.col("order_count").alias("orders"),
        (F.col("spend") - F.coalesce("first.spend", F.lit(0.0))).alias("later"))
    totals = per_order.join(won, "order_id", "left").groupBy("promo_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("discount").alias("discount"), F.sum("amount").alias("amount"),
        F.sum("cost").alias("cost"), F.count("orders").alias("new_customers"),
        F.count_if(F.col("orders") > 1).alias("repeat_customers"), F.sum("later").alias("later_spend"))
    result = promotions.select("promo_id").join(totals, "promo_id", "left").fillna(0)
    return result.select(
        "promo_id", "order_count", "discount", (F.col("amount") - F.col("discount") - F.col("cost")).alias("profit"),
        "new_customers", "repeat_customers", "later_spend",
        F.when(F.col("new_customers") > 0, F.col("discount") / F.col("new_customers")).alias("discount_per_new_customer"))


#: What each rule of a campaign forbids.
PROMO_RULES = {
    "unknown": "the campaign doesn't exist",
    "dates": "the order lies outside the campaign's days",
    "category": "the campaign is for another category",
    "min_order": "the order is worth less than the campaign asks for",
    "stacking": "two campaigns are combined and one of them forbids it",
    "amount": "the discount is higher than the line's campaigns allow together",
}
#: A discount may exceed what is allowed by this much, for rounding.
DISCOUNT_TOLERANCE = 1.0


def broken_promo_rules(typed_lines: DataFrame, orders: DataFrame, products: DataFrame, promotions: DataFrame,
                       status: str = "delivered") -> DataFrame:
    """Every use of a campaign that breaks a rule: the line with ``campaign`` and ``rule``, once for each rule.

    A line uses one or two campaigns; the same one twice is one use. A null
    never breaks a rule.
    """
    delivered = orders.where(F.col("order_status") == status).select("order_id", "order_date")
    totals = typed_lines.groupBy("order_id").agg(
        F.when(F.bool_and(line_amount().isNotNull()), F.sum(line_amount())).alias("order_amount"))
    first = F.coalesce("promo_id", "promo_id_2")
    lines = (typed_lines.where(first.isNotNull())
             .withColumns({"first_id": first, "second_id": F.when(F.col("promo_id") != F.col("promo_id_2"), F.col("promo_id_2"))})
             .join(delivered, "order_id").join(totals, "order_id")
             .join(products.select("product_id", "category"), "product_id", "left"))
    terms = F.struct("promo_id", "start_date", "end_date", "applicable_category", "min_order_value", "stackable_flag",
                     "promo_type", "discount_value")
    for side in ("first", "second"):
        lines = lines.join(promotions.select(F.col("promo_id").alias(f"{side}_id"), terms.alias(side)), f"{side}_id", "left")

    def allowed(side: str) -> F.Column:
        value = F.col(f"{side}.discount_value")
        return F.when(F.col(f"{side}.promo_type") == "fixed", value).otherwise(value / 100 * line_amount())

    two = F.col("second_id").isNotNull()
    all_known = F.col("first").isNotNull() & (~two | F.col("second").isNotNull())
    stacked = two & (F.coalesce("first.stackable_flag", F.lit(1)).eqNullSafe(0) | F.coalesce("second.stackable_flag", F.lit(1)).eqNullSafe(0))
    too_much = all_known & (F.col("discount_amount") - allowed("first") - F.when(two, allowed("second")).otherwise(0.0) > DISCOUNT_TOLERANCE)

    def use(side: str) -> F.Column:
        known = F.col(side).isNotNull()
        broken = {
            "unknown": ~known,
            "dates": (F.col("order_date") < F.col(f"{side}.start_date")) | (F.col("order_date") > F.col(f"{side}.end_date")),
            "category": F.col(f"{side}.applicable_category") != F.col("category"),
            "min_order": F.col("order_amount") < F.col(f"{side}.min_order_value"),
            "stacking": known & stacked,
            "amount": too_much,
        }
        rules = F.array_compact(F.array(*[F.when(broken[rule], F.lit(rule)) for rule in PROMO_RULES]))
        return F.struct(F.col(f"{side}_id").alias("campaign"), rules.alias("rules"))

    uses = lines.select(*typed_lines.columns, "order_date", F.explode(F.array(use("first"), use("second"))).alias("use"))
    return (uses.where("use.campaign is not null")
            .select(*typed_lines.columns, "order_date", F.col("use.campaign").alias("campaign"), F.explode("use.rules").alias("rule")))


def promo_rule_audit(broken: DataFrame, out: str) -> DataFrame:
    """Uses, orders and discount money for each campaign and rule it was used against.

    Writes ``broken``, the lines concerned, to ``<out>/broken_rules``, one folder
    for each rule, and counts from there, so the lines are judged once.
    """
    path = f"{out}/broken_rules"
    broken.write.mode("overwrite").partitionBy("rule").parquet(path)
    written = broken.sparkSession.read.schema(broken.schema).parquet(path)
    return written.groupBy(F.col("campaign").alias("promo_id"), "rule").agg(
        F.count(F.lit(1)).alias("uses"), F.count_distinct("order_id").alias("order_count"),
        F.coalesce(F.sum("discount_amount"), F.lit(0.0)).alias("discount"))
