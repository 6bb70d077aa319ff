"""Ten business questions about orders, products, returns, traffic and payments.

Each question returns its full ranking with a ``rank`` column (ties broken by
key) rather than only the winner; ``business_questions`` collects the rank-1
answers of all ten into one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.numbers import strip_ws
from ..operators.relational import rank_rows

SIZES = ["S", "M", "L", "XL"]


def order_gap_histogram(orders: DataFrame) -> DataFrame:
    """How many consecutive-order gaps of each length (in days) there are.

    Per customer, orders sorted by date give one gap per order after the
    first. Orders are first reduced to (customer, date, count): same-day
    orders give ``count - 1`` gaps of 0, and consecutive distinct dates give
    one gap each. The window then runs over at most one row per customer and
    calendar day, so even a guest account holding a large share of all orders
    stays bounded by the number of days in the calendar.
    """
    per_day = _gaps_per_day(orders)
    contributions = F.array(
        F.struct(F.col("gap").alias("gap"), F.when(F.col("gap").isNotNull(), F.lit(1)).otherwise(F.lit(0))
                 .cast("bigint").alias("w")),
        F.struct(F.lit(0).alias("gap"), (F.col("n") - 1).cast("bigint").alias("w")))
    parts = per_day.select(F.inline(contributions)).where(F.col("w") > 0)
    return parts.groupBy("gap").agg(F.sum("w").alias("gaps"))


def _gaps_per_day(orders: DataFrame) -> DataFrame:
    """(customer, order date, orders that day, days since the customer's previous order date)."""
    per_day = orders.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("customer_id").orderBy("order_date")
    return per_day.withColumn("gap", F.datediff(F.col("order_date"), F.lag("order_date").over(w)))


def median_from_histogram(hist: DataFrame, value: str, weight: str) -> DataFrame:
    """Exact median (mean of the two middle values for an even count) from counts.

    The histogram has one row per distinct value, so the ordered running total
    is small even when the underlying count is huge.
    """
    w = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumns({"_cum": F.sum(weight).over(w),
                            "_total": F.sum(weight).over(Window.partitionBy())})
    lo_pos = F.floor((F.col("_total") + 1) / 2)
    hi_pos = F.floor(F.col("_total") / 2) + 1
    out = cum.agg(
        F.max("_total").alias("_total"),
        F.min(F.when(F.col("_cum") >= lo_pos, F.col(value))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi_pos, F.col(value))).alias("_hi"))
    return out


def median_order_gap(orders: DataFrame) -> DataFrame:
    """Median days between a customer's consecutive orders, pooled over customers."""
    hist = order_gap_histogram(orders)
    m = median_from_histogram(hist, "gap", "gaps")
    return m.select(
        F.coalesce(F.col("_total"), F.lit(0)).cast("bigint").alias("gap_count"),
        ((F.col("_lo") + F.col("_hi")) / 2.0).alias("median_gap_days"))


#: Ranks at which a quantile sketch is read.
RANK_STEPS = 4000


def median_order_gap_approx(orders: DataFrame, k: int = 32768) -> DataFrame:
    """Approximate pooled median gap from a mergeable KLL sketch.

    Gaps within a day are 0, the smallest there is, so they are only counted;
    the sketch holds the gaps between days and is asked for the rank that the
    median has among them. However many orders a customer has on one day, they
    are one row. With ``k`` 32,768 the rank is within 0.1% of the middle, and
    the result is always one of the gaps. The gap count is exact.
    """
    t = _gaps_per_day(orders).agg(
        F.count("gap").alias("between"), F.sum(F.col("n") - 1).alias("within"),
        F.kll_sketch_agg_bigint(F.col("gap").cast("bigint"), k).alias("sketch"))
    total = F.col("between") + F.coalesce("within", F.lit(0))
    # The sketch takes constant ranks only, so it answers a grid of them, fine beside the promised error.
    grid = F.kll_sketch_get_quantile_bigint("sketch", F.lit([k / RANK_STEPS for k in range(RANK_STEPS + 1)]))
    rank = F.try_divide(total / 2 - F.col("within"), F.col("between"))
    return t.select(
        total.alias("gap_count"),
        F.when(total > 0, F.when(F.col("within") * 2 >= total, F.lit(0.0))
               .otherwise(F.get(grid, F.round(rank * RANK_STEPS).cast("int")).cast("double"))).alias("median_gap_days"))


def margin_by_segment(products: DataFrame) -> DataFrame:
    """Unweighted mean of (price - cogs) / price per segment, highest first."""
    margin = F.when(F.col("price") != 0, (F.col("price") - F.col("cogs")) / F.col("price"))
    t = (products.where(F.col("segment").isNotNull())
         .select("segment", margin.alias("m"))
         .groupBy("segment").agg(F.avg("m").alias("avg_margin"), F.count("m").alias("product_count"))
         .where(F.col("product_count") > 0))
    t = t.select("segment", "avg_margin", F.col("product_count").cast("bigint"))
    return rank_rows(t, [F.col("avg_margin").desc(), F.col("segment").asc()])


def return_reasons_by_category(returns: DataFrame, products: DataFrame,
                               category: str = "Streetwear") -> DataFrame:
    """Return records per normalised reason for products of one category."""
    in_cat = products.where(F.col("category") == F.lit(category)).select("product_id")
    reason = F.lower(strip_ws("return_reason"))
    t = (returns.join(in_cat, "product_id", "left_semi")
         .select(reason.alias("return_reason"))
         .where(F.col("return_reason").isNotNull() & (F.col("return_reason") != ""))
         .groupBy("return_reason").agg(F.count(F.lit(1)).cast("bigint").alias("return_count")))
    return rank_rows(t, [F.col("return_count").desc(), F.col("return_reason").asc()])


def bounce_by_source(traffic: DataFrame) -> DataFrame:
    """Mean daily bounce rate per traffic source, lowest first; all-null sources last."""
    t = traffic.groupBy("traffic_source").agg(
        F.avg("bounce_rate").alias("avg_bounce_rate"),
        F.count("bounce_rate").cast("bigint").alias("day_count"))
    return rank_rows(t, [F.col("avg_bounce_rate").asc_nulls_last(), F.col("traffic_source").asc()])


def promo_line_share(order_lines: DataFrame) -> DataFrame:
    """Percentage of order line rows carrying a promotion id."""
    t = order_lines.agg(F.count(F.lit(1)).alias("total_lines"), F.count("promo_id").alias("promo_lines"))
    return t.select(
        F.col("total_lines").cast("bigint"), F.col("promo_lines").cast("bigint"),
        F.when(F.col("total_lines") > 0, 100.0 * F.col("promo_lines") / F.col("total_lines"))
        .alias("promo_line_pct"))


def orders_per_customer(customers: DataFrame, orders: DataFrame, dim: str = "age_group") -> DataFrame:
    """Orders per customer in each group of ``dim``; customers without orders count.

    Orders are counted per customer first, so the join to customers moves one
    row per customer however many orders a guest account has.
    """
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    cust = customers.where(F.col(dim).isNotNull()).select("customer_id", dim)
    joined = cust.join(per_customer, "customer_id", "left")
    t = joined.groupBy(dim).agg(
        F.count(F.lit(1)).cast("bigint").alias("customer_count"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("order_count"))
    t = t.withColumn("orders_per_customer", F.col("order_count") / F.col("customer_count"))
    return rank_rows(t, [F.col("orders_per_customer").desc(), F.col(dim).asc()])


def revenue_by_region(typed_lines: DataFrame, orders: DataFrame, regions: DataFrame) -> DataFrame:
    """Gross line revenue per delivery region, any order status, largest first.

    Lines are summed per order before the order join (one row per order), and
    orders per zip before the region lookup.
    """
    per_order = typed_lines.groupBy("order_id").agg(
        F.sum(F.col("unit_price") * F.col("quantity")).alias("amount"),
        F.count(F.lit(1)).alias("lines"))
    zips = orders.select("order_id", strip_ws("zip").alias("zip")).where(F.col("zip").isNotNull())
    per_zip = per_order.join(zips, "order_id", "inner").groupBy("zip").agg(
        F.sum("amount").alias("amount"), F.sum("lines").alias("lines"))
    t = (per_zip.join(regions.select("zip", "region"), "zip", "inner")
         .groupBy("region").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
                                F.sum("lines").cast("bigint").alias("line_count")))
    return rank_rows(t, [F.col("revenue").desc(), F.col("region").asc()])


def payment_methods(orders: DataFrame, status: str = "cancelled") -> DataFrame:
    """Current orders with ``status`` per payment method, most first."""
    t = (orders.where((F.col("order_status") == F.lit(status)) & F.col("payment_method").isNotNull())
         .groupBy("payment_method").agg(F.count(F.lit(1)).cast("bigint").alias("order_count")))
    return rank_rows(t, [F.col("order_count").desc(), F.col("payment_method").asc()])


def return_rate_by_size(spark: SparkSession, order_lines: DataFrame, returns: DataFrame,
                        products: DataFrame, sizes: list[str] = SIZES) -> DataFrame:
    """Return records per order line for each listed size; fixed rows in size order."""
    sized = products.where(F.col("size").isin(sizes)).select("product_id", "size")
    lines = (order_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
             .join(sized, "product_id").groupBy("size").agg(F.sum("n").alias("line_count")))
    rets = (returns.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
            .join(sized, "product_id").groupBy("size").agg(F.sum("n").alias("return_count")))
    order = spark.createDataFrame([(i, s) for i, s in enumerate(sizes)], "_pos int, size string")
    t = (F.broadcast(order).join(lines, "size", "left").join(rets, "size", "left")
         .select("_pos", "size",
                 F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
                 F.coalesce(F.col("return_count"), F.lit(0)).cast("bigint").alias("return_count")))
    t = t.withColumn("return_rate", F.when((F.col("return_count") > 0) & (F.col("line_count") > 0),
                                           F.col("return_count") / F.col("line_count")))
    t = rank_rows(t, [F.col("return_rate").desc_nulls_last(), F.col("_pos").asc()])
    return t.orderBy("_pos").drop("_pos")


def payment_by_installments(payments: DataFrame) -> DataFrame:
    """Mean payment value per number of instalments, highest first."""
    t = payments.groupBy("installments").agg(
        F.count("payment_value").cast("bigint").alias("payment_count"),
        F.avg("payment_value").alias("avg_payment_value"))
    return rank_rows(t, [F.col("avg_payment_value").desc_nulls_last(), F.col("installments").asc()])


QUESTIONS = [
    (1, "median_order_gap"), (2, "margin_by_segment"), (3, "return_reasons_by_category"),
    (4, "bounce_by_source"), (5, "promo_line_share"), (6, "orders_per_customer_by_age"),
    (7, "revenue_by_region"), (8, "payment_methods_cancelled"), (9, "return_rate_by_size"),
    (10, "payment_by_installments"),
]


def business_answers(spark: SparkSession, results: dict[str, DataFrame]) -> DataFrame:
    """The winning answer of each of the ten questions in one table.

    ``results`` maps a question name to its result. Ranked questions answer
    with their rank-1 key as text and its measure; the median and the promo
    share answer with a value only. A question without rows answers nulls.
    """
    spec = {
        "median_order_gap": (None, "median_gap_days"),
        "margin_by_segment": ("segment", "avg_margin"),
        "return_reasons_by_category": ("return_reason", "return_count"),
        "bounce_by_source": ("traffic_source", "avg_bounce_rate"),
        "promo_line_share": (None, "promo_line_pct"),
        "orders_per_customer_by_age": ("age_group", "orders_per_customer"),
        "revenue_by_region": ("region", "revenue"),
        "payment_methods_cancelled": ("payment_method", "order_count"),
        "return_rate_by_size": ("size", "return_rate"),
        "payment_by_installments": ("installments", "avg_payment_value"),
    }
    parts = []
    for no, name in QUESTIONS:
        key, value = spec[name]
        df = results[name]
        if key is not None:
            df = df.where(F.col("rank") == 1)
        parts.append(df.select(
            F.lit(no).alias("question_no"),
            (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("answer_key"),
            F.col(value).cast("double").alias("answer_value")))
    answers = parts[0]
    for p in parts[1:]:
        answers = answers.unionByName(p)
    names = spark.createDataFrame(QUESTIONS, "question_no int, question string")
    return (F.broadcast(names).join(answers, "question_no", "left")
            .select(F.col("question_no").cast("int"), "question", "answer_key", "answer_value")
            .orderBy("question_no"))
