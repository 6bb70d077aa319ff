"""Traffic mix, conversion and channel what-if analyses.

"Month" means month of year (1-12) pooled over all years unless stated.
*Conversion* per month is delivered current orders over web sessions, in
percent. Traffic rows are de-duplicated before use. The correlation tests and
least-squares lines are algebraic aggregates (see ``functions.stats``), so
they pair months by key rather than by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stats import linear_fit_over, pair_fit_aggs, pair_fit_columns, pearson_test
from ..operators.relational import rank_rows

# Traffic sources grouped by purchase intent; any other source is left out.
HIGH_INTENT = ["organic_search", "direct", "email_campaign"]
LOW_INTENT = ["paid_search", "social_media", "referral"]
PEAK_MONTHS = [4, 5, 6]
SHARE_TARGETS = [30.0, 32.0, 34.0]


def monthly_sessions(traffic: DataFrame) -> DataFrame:
    return traffic.groupBy(F.month("date").alias("month")).agg(F.sum("sessions").alias("sessions"))


def monthly_orders(orders: DataFrame, status: str | None = "delivered") -> DataFrame:
    """Distinct current orders per month of order date (all statuses when None).

    Current orders hold one row per order id, so a row count is the distinct count.
    """
    o = orders if status is None else orders.where(F.col("order_status") == F.lit(status))
    return o.groupBy(F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"))


def monthly_conversion(traffic: DataFrame, orders: DataFrame, store_series: DataFrame,
                       status: str | None = "delivered") -> DataFrame:
    """Sessions, orders, store revenue and conversion rate per month of year.

    Traffic and orders are not restricted to common years. A month present on
    one side only keeps nulls for the other side and a null rate.
    """
    sess = monthly_sessions(traffic)
    ords = monthly_orders(orders, status)
    rev = store_series.groupBy(F.month("date").alias("month")).agg(F.sum("revenue").alias("revenue"))
    t = sess.join(ords, "month", "full").join(rev, "month", "left")
    cvr = F.when(F.col("sessions") != 0, 100.0 * F.col("orders") / F.col("sessions"))
    return t.select(F.col("month").cast("int"), F.col("sessions").cast("bigint"),
                    F.col("orders").cast("bigint"), "revenue", cvr.alias("cvr"))


def traffic_extremes(conversion: DataFrame) -> DataFrame:
    """The months with the most and the fewest sessions; the earlier month wins a tie."""
    c = conversion.where(F.col("sessions").isNotNull())
    payload = F.struct("month", "sessions", "cvr", "revenue")
    t = c.agg(F.max_by(payload, F.struct(F.col("sessions"), -F.col("month"))).alias("most"),
              F.min_by(payload, F.struct(F.col("sessions"), F.col("month"))).alias("fewest"))
    rows = F.array(F.struct(F.lit(1).alias("_pos"), F.lit("most").alias("extreme"), F.col("most").alias("v")),
                   F.struct(F.lit(2).alias("_pos"), F.lit("fewest").alias("extreme"), F.col("fewest").alias("v")))
    return (t.select(F.inline(rows))
            .select("_pos", "extreme", F.col("v.month").cast("int").alias("month"),
                    F.col("v.sessions").cast("bigint").alias("sessions"), "v.cvr", "v.revenue")
            .orderBy("_pos").drop("_pos"))


def intent_mix(traffic: DataFrame, high=HIGH_INTENT, low=LOW_INTENT) -> DataFrame:
    """Monthly session share of high- and low-intent sources (others dropped)."""
    group = (F.when(F.col("traffic_source").isin(high), F.lit("high"))
             .when(F.col("traffic_source").isin(low), F.lit("low")))
    t = (traffic.withColumn("g", group).where(F.col("g").isNotNull())
         .groupBy(F.month("date").alias("month"))
         .agg(F.coalesce(F.sum(F.when(F.col("g") == "high", F.col("sessions"))), F.lit(0)).alias("high_sessions"),
              F.coalesce(F.sum(F.when(F.col("g") == "low", F.col("sessions"))), F.lit(0)).alias("low_sessions")))
    total = F.col("high_sessions") + F.col("low_sessions")
    high_share = F.when(total != 0, 100.0 * F.col("high_sessions") / total)
    return t.select(F.col("month").cast("int"), F.col("high_sessions").cast("bigint"),
                    F.col("low_sessions").cast("bigint"), high_share.alias("high_share_pct"),
                    (100.0 - high_share).alias("low_share_pct"))


def source_mix(traffic: DataFrame, grain: tuple[str, ...] = ("month",)) -> DataFrame:
    """Session share of each traffic source within each period of ``grain``.

    ``grain`` is ('month',), ('year',) or ('year', 'month'). A source absent
    in a period has no row there.
    """
    parts = {"year": F.year("date"), "month": F.month("date")}
    keys = [parts[g].alias(g) for g in grain]
    t = traffic.groupBy(*keys, "traffic_source").agg(F.sum("sessions").alias("sessions"))
    total = F.sum("sessions").over(Window.partitionBy(*grain))
    return t.select(*[F.col(g).cast("int") for g in grain], "traffic_source",
                    F.col("sessions").cast("bigint"),
                    F.when(total != 0, 100.0 * F.col("sessions") / total).alias("share_pct"))


def _pairs(x_df: DataFrame, x: str, conversion: DataFrame, y: str) -> DataFrame:
    return x_df.join(conversion.select("month", y), "month", "inner")


def share_conversion_fit(mix: DataFrame, conversion: DataFrame, source: str = "organic_search") -> DataFrame:
    """Correlation test and line of monthly conversion on one source's share."""
    x = mix.where(F.col("traffic_source") == F.lit(source)).select("month", "share_pct")
    fit = pearson_test(_pairs(x, "share_pct", conversion, "cvr"), "share_pct", "cvr")
    return fit.select(F.lit(source).alias("source"), "n", "r", "p", "slope", "intercept")


def channel_screen(mix: DataFrame, conversion: DataFrame, alpha: float = 0.05) -> DataFrame:
    """r and p of every source's monthly share against conversion, ranked by p."""
    pairs = mix.select("month", "traffic_source", "share_pct").join(
        conversion.select("month", "cvr"), "month", "inner")
    t = pearson_test(pairs, "share_pct", "cvr", ["traffic_source"])
    t = t.select("traffic_source", "n", F.round("r", 4).alias("r_rounded"), F.round("p", 4).alias("p_rounded"),
                 F.coalesce(F.col("p") < alpha, F.lit(False)).alias("significant"), "p")
    return rank_rows(t, [F.col("p").asc_nulls_last(), F.col("traffic_source").asc()]).drop("p")


def intent_conversion_fit(intent: DataFrame, conversion: DataFrame) -> DataFrame:
    """Correlation test and line of monthly conversion on the high-intent share."""
    x = intent.select("month", "high_share_pct")
    return pearson_test(_pairs(x, "high_share_pct", conversion, "cvr"), "high_share_pct", "cvr")


def return_rate_by_purchase_month(returns: DataFrame, orders: DataFrame,
                                  status: str = "delivered") -> DataFrame:
    """Returns per 100 delivered orders, by the month the order was placed.

    A return counts in the month of its order's date, whatever the order's
    status; returns of unknown orders are dropped. Return ids are unique, so a
    row count is the distinct count of returns.
    """
    r = (returns.select("return_id", "order_id")
         .join(orders.select("order_id", "order_date"), "order_id", "inner")
         .groupBy(F.month("order_date").alias("month"))
         .agg(F.count(F.lit(1)).alias("returns")))
    d = monthly_orders(orders, status).withColumnRenamed("orders", "delivered_orders")
    t = r.join(d, "month", "full")
    return t.select(F.col("month").cast("int"), F.col("returns").cast("bigint"),
                    F.col("delivered_orders").cast("bigint"),
                    F.when(F.col("delivered_orders") != 0,
                           100.0 * F.col("returns") / F.col("delivered_orders")).alias("return_rate"))


def traffic_return_fit(conversion: DataFrame, return_rate: DataFrame) -> DataFrame:
    """Correlation test and line of monthly return rate on monthly sessions."""
    pairs = conversion.select("month", F.col("sessions").cast("double").alias("sessions")).join(
        return_rate.select("month", "return_rate"), "month", "inner")
    return pearson_test(pairs, "sessions", "return_rate")


def share_year_over_year(traffic: DataFrame, source: str = "organic_search",
                         years=(2019, 2020, 2021, 2022)) -> DataFrame:
    """One source's session share for each month of the listed years."""
    t = (traffic.where(F.year("date").isin(list(years)))
         .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
         .agg(F.sum("sessions").alias("total"),
              F.sum(F.when(F.col("traffic_source") == F.lit(source), F.col("sessions"))).alias("src")))
    return t.select(F.col("year").cast("int"), F.col("month").cast("int"),
                    F.when(F.col("total") != 0, 100.0 * F.col("src") / F.col("total")).alias("share_pct"))


def peak_share_gap(yoy: DataFrame, peak=PEAK_MONTHS) -> DataFrame:
    """Mean share in peak months against the other months (per year, then over years)."""
    is_peak = F.col("month").isin(list(peak))
    per_year = yoy.groupBy("year").agg(
        F.avg(F.when(is_peak, F.col("share_pct"))).alias("pk"),
        F.avg(F.when(~is_peak, F.col("share_pct"))).alias("off"))
    t = per_year.agg(F.avg("pk").alias("peak_share"), F.avg("off").alias("offpeak_share"))
    return t.withColumn("gap", F.col("peak_share") - F.col("offpeak_share"))


def annual_share_trend(spark: SparkSession, traffic: DataFrame, source: str = "organic_search",
                       since: int = 2013, until: int = 2024) -> DataFrame:
    """Yearly share of one source, its least-squares trend and the line up to ``until``."""
    yearly = (traffic.where(F.year("date") >= since)
              .groupBy(F.year("date").alias("year"))
              .agg(F.sum("sessions").alias("total"),
                   F.sum(F.when(F.col("traffic_source") == F.lit(source), F.col("sessions"))).alias("src"))
              .select("year", F.when(F.col("total") != 0, 100.0 * F.col("src") / F.col("total"))
                      .alias("share_pct")))
    years = spark.range(since, until + 1).select(F.col("id").cast("int").alias("year"))
    rows = linear_fit_over(years.join(yearly, "year", "left"), "year", F.col("share_pct"))
    return rows.select("year", "share_pct", (F.col("intercept") + F.col("slope") * F.col("year")).alias("fitted"),
                       "slope").orderBy("year")


def share_uplift_scenarios(spark: SparkSession, mix: DataFrame, conversion: DataFrame,
                           source: str = "organic_search", peak=PEAK_MONTHS,
                           targets=SHARE_TARGETS) -> DataFrame:
    """Peak-season orders expected if the source's share rose to each target.

    Scenario 1 is the status quo: the unweighted mean peak-month share. Each
    scenario's conversion comes from the fitted line, and ``extra_orders`` is
    measured against the fitted status quo.
    """
    share = mix.where(F.col("traffic_source") == F.lit(source)).select("month", "share_pct")
    months = conversion.select("month", "sessions", "orders", "cvr").join(share, "month", "full")
    is_peak = F.col("month").isin(list(peak))
    scal = pair_fit_columns(months.agg(
        *pair_fit_aggs("share_pct", "cvr"),
        F.avg(F.when(is_peak, F.col("share_pct"))).alias("s0"),
        F.sum(F.when(is_peak, F.col("sessions"))).alias("peak_sessions"),
        F.sum(F.when(is_peak, F.col("orders"))).alias("peak_orders")))
    targets_col = F.array(F.struct(F.lit(1).alias("scenario_no"), F.col("s0").alias("target_share")),
                          *[F.struct(F.lit(i + 2).alias("scenario_no"), F.lit(float(v)).alias("target_share"))
                            for i, v in enumerate(targets)])
    rows = scal.select("*", F.inline(targets_col))
    est_cvr = F.col("slope") * F.col("target_share") + F.col("intercept")
    base_cvr = F.col("slope") * F.col("s0") + F.col("intercept")
    est_orders = est_cvr / 100.0 * F.col("peak_sessions")
    base_orders = base_cvr / 100.0 * F.col("peak_sessions")
    actual = F.when(F.col("peak_sessions") != 0, 100.0 * F.col("peak_orders") / F.col("peak_sessions"))
    return rows.select(F.col("scenario_no").cast("int"), F.col("target_share").cast("double"),
                       est_cvr.alias("est_cvr"), est_orders.alias("est_orders"),
                       (est_orders - base_orders).alias("extra_orders"),
                       actual.alias("actual_peak_cvr")).orderBy("scenario_no")


def conversion_by_year_month(traffic: DataFrame, orders: DataFrame, source: str = "organic_search",
                             status: str = "delivered") -> DataFrame:
    """Sessions, delivered orders, conversion and a source's share per calendar month."""
    sess = (traffic.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.sum("sessions").alias("sessions"),
                 F.sum(F.when(F.col("traffic_source") == F.lit(source), F.col("sessions"))).alias("src")))
    ords = (orders.where(F.col("order_status") == F.lit(status))
            .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders")))
    t = sess.join(ords, ["year", "month"], "full")
    return t.select(
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("sessions").cast("bigint"),
        F.col("orders").cast("bigint"),
        F.when(F.col("sessions") != 0, 100.0 * F.col("orders") / F.col("sessions")).alias("cvr"),
        F.when(F.col("sessions") != 0, 100.0 * F.col("src") / F.col("sessions")).alias("organic_share_pct"))
