"""Stock diagnostics over monthly inventory snapshots.

Every analysis reads snapshots with exact repeats removed. "Phantom" stock is a
snapshot flagged overstocked that also reports stockout days: both cannot be
true in the same month, so it points at bad stock records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.stats import linear_fit_over



def is_phantom() -> F.Column:
    """Flagged overstocked yet reporting stockout days in the same month."""
    return (F.col("overstock_flag") == 1) & (F.col("stockout_days") > 0)


def needs_audit(max_stockout_days: int = 15) -> F.Column:
    """Stock on hand yet more than ``max_stockout_days`` stockout days."""
    return (F.col("stock_on_hand") > 0) & (F.col("stockout_days") > max_stockout_days)


# Markdown scenarios (scenario number, markdown rate, sales speed multiple).
MARKDOWN_SCENARIOS = [(1, 0.0, 1.0), (2, 0.4, 3.0), (3, 0.5, 4.0), (4, 0.6, 5.0)]

STOCK_STATES = ["healthy", "overstock", "liquidation"]


def phantom_inventory_rate(snapshots: DataFrame) -> DataFrame:
    """Share of snapshots that are flagged overstocked yet report stockout days."""
    t = snapshots.agg(F.count(F.lit(1)).alias("snapshot_count"), F.count_if(is_phantom()).alias("phantom_count"))
    return t.select(
        F.col("snapshot_count").cast("bigint"), F.col("phantom_count").cast("bigint"),
        (F.col("snapshot_count") - F.col("phantom_count")).cast("bigint").alias("normal_count"),
        F.when(F.col("snapshot_count") > 0, F.col("phantom_count") / F.col("snapshot_count"))
        .alias("phantom_share"))


def phantom_inventory_profile(snapshots: DataFrame) -> DataFrame:
    """Average flows of phantom snapshots and the opening stock they imply.

    Opening stock = on hand - received + sold, from the averages.
    """
    ph = snapshots.where(is_phantom())
    t = ph.agg(F.count(F.lit(1)).cast("bigint").alias("phantom_count"),
               F.avg("units_received").alias("avg_units_received"),
               F.avg("units_sold").alias("avg_units_sold"),
               F.avg("stock_on_hand").alias("avg_stock_on_hand"))
    return t.withColumn("implied_opening_stock", F.col("avg_stock_on_hand")
                        - F.col("avg_units_received") + F.col("avg_units_sold"))


def promo_usage_by_stock_state(spark: SparkSession, lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Share of discounted delivered lines by the product's stock state that month.

    States: healthy (not flagged overstock), overstock (flagged, line not below
    cost) and liquidation (flagged, line below cost). Lines are first counted
    per (product, year, month, below cost, discounted), so the join to the
    snapshots moves a few rows per product and month instead of every line.
    """
    below = F.coalesce(F.col("unit_price") < F.col("cogs"), F.lit(False))
    discounted = F.coalesce(F.col("discount_amount") > 0, F.lit(False))
    counts = (lines.select("product_id", F.col("order_year").alias("year"),
                           F.col("order_month").alias("month"),
                           below.alias("below"), discounted.alias("discounted"))
              .groupBy("product_id", "year", "month", "below", "discounted")
              .agg(F.count(F.lit(1)).alias("n")))
    snaps = snapshots.select("product_id", "year", "month", "overstock_flag")
    joined = counts.join(snaps, ["product_id", "year", "month"], "inner")
    state = (F.when(F.col("overstock_flag") == 0, F.lit(1))
             .when((F.col("overstock_flag") == 1) & ~F.col("below"), F.lit(2))
             .when((F.col("overstock_flag") == 1) & F.col("below"), F.lit(3)))
    per_state = (joined.withColumn("state_no", state).where(F.col("state_no").isNotNull())
                 .groupBy("state_no").agg(F.sum("n").alias("line_count"),
                                          F.sum(F.when(F.col("discounted"), F.col("n"))).alias("discounted_lines")))
    states = spark.createDataFrame([(i + 1, s) for i, s in enumerate(STOCK_STATES)],
                                   "state_no int, stock_state string")
    out = F.broadcast(states).join(per_state, "state_no", "left").select(
        F.col("state_no").cast("int"), "stock_state",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce(F.col("discounted_lines"), F.lit(0)).cast("bigint").alias("discounted_lines"))
    return out.withColumn(
        "promo_usage_pct",
        F.when(F.col("line_count") > 0, 100.0 * F.col("discounted_lines") / F.col("line_count"))
    ).orderBy("state_no")


def segment_risk_matrix(snapshots: DataFrame, products: DataFrame, since: int = 2019) -> DataFrame:
    """Per segment: recent sell-through and days of supply, total revenue, quadrant.

    Quadrants split at the unweighted means over the segment rows: fast when
    sell-through is at or above the mean, lean when days of supply are below.
    """
    snaps = snapshots.where(F.col("segment").isNotNull())
    recent = F.col("year") >= since
    per_product = snaps.groupBy("segment", "product_id").agg(
        F.sum("units_sold").alias("units"),
        F.sum(F.when(recent, F.col("sell_through_rate"))).alias("st_sum"),
        F.count(F.when(recent, F.col("sell_through_rate"))).alias("st_n"),
        F.sum(F.when(recent, F.col("days_of_supply"))).alias("ds_sum"),
        F.count(F.when(recent, F.col("days_of_supply"))).alias("ds_n"),
        F.count_if(recent).alias("recent_n"))
    priced = per_product.join(products.select("product_id", "price"), "product_id", "left")
    seg = priced.groupBy("segment").agg(
        F.try_divide(F.sum("st_sum"), F.sum("st_n")).alias("avg_sell_through"),
        F.try_divide(F.sum("ds_sum"), F.sum("ds_n")).alias("avg_days_of_supply"),
        F.coalesce(F.sum(F.col("units") * F.col("price")), F.lit(0.0)).alias("revenue"),
        F.sum("recent_n").alias("recent_n"))
    seg = seg.where(F.col("recent_n") > 0).drop("recent_n")
    whole = Window.partitionBy()
    x = F.avg("avg_sell_through").over(whole)
    y = F.avg("avg_days_of_supply").over(whole)
    fast = F.coalesce(F.col("avg_sell_through") >= x, F.lit(False))
    lean = F.coalesce(F.col("avg_days_of_supply") < y, F.lit(False))
    slow = F.coalesce(F.col("avg_sell_through") < x, F.lit(False))
    heavy = F.coalesce(F.col("avg_days_of_supply") >= y, F.lit(False))
    quadrant = (F.when(fast & lean, "fast_lean").when(fast & heavy, "fast_heavy")
                .when(slow & lean, "slow_lean").otherwise("slow_heavy"))
    return seg.select("segment", "avg_sell_through", "avg_days_of_supply", "revenue",
                      quadrant.alias("quadrant"))


def trend_with_projection(yearly: DataFrame, value: str, by: list[str], horizon: int,
                          z: float | None = None, since: int | None = None) -> DataFrame:
    """Yearly values, their least-squares line and projected years after the last.

    ``yearly`` has one row per (by, year) with ``value``. The line is fitted on
    years >= ``since`` (all years when None); every actual year gets the fitted
    value, and ``horizon`` further years are projected. With ``z`` the
    projected rows carry a band of z residual standard deviations. The fit is
    a window aggregate per group, so each group's few yearly rows get their
    line without a join.
    """
    last = yearly.groupBy(*by).agg(F.max("year").alias("_last")) if by else yearly.agg(
        F.max("year").alias("_last"))
    future = last.select(*by, F.explode(F.sequence(F.col("_last") + 1, F.col("_last") + horizon))
                         .alias("year"))
    actual = yearly.select(*by, "year", F.lit("actual").alias("kind"), F.col(value).alias("actual"))
    projected = future.select(*by, "year", F.lit("projected").alias("kind"),
                              F.lit(None).cast("double").alias("actual"))
    rows = actual.unionByName(projected)
    fit_y = F.col("actual") if since is None else F.when(F.col("year") >= since, F.col("actual"))
    rows = linear_fit_over(rows, "year", fit_y, by)
    fitted = F.col("intercept") + F.col("slope") * F.col("year")
    rows = rows.withColumn("fitted", fitted)
    if z is not None:
        band = F.lit(z) * F.col("resid_sd")
        is_proj = F.col("kind") == "projected"
        rows = rows.withColumns({"lower": F.when(is_proj, fitted - band),
                                 "upper": F.when(is_proj, fitted + band)})
    return rows


def supply_trend(snapshots: DataFrame, horizon: int = 3, z: float = 1.96) -> DataFrame:
    """Yearly mean days of supply, its line over all years and a projection with a band."""
    yearly = (snapshots.groupBy("year").agg(F.avg("days_of_supply").alias("v"))
              .where(F.col("v").isNotNull()))
    rows = trend_with_projection(yearly, "v", [], horizon, z=z)
    return rows.select(F.col("year").cast("int"), "kind", "actual", "fitted", "lower", "upper",
                       "slope", "intercept", "r2").orderBy("year")


def seasonal_stockout_map(snapshots: DataFrame, store_series: DataFrame) -> DataFrame:
    """Per month of year: mean stockout days, mean daily revenue, and an alarm.

    The alarm is raised when the month's mean stockout days are strictly above
    the unweighted mean of the twelve monthly means.
    """
    stock = snapshots.groupBy("month").agg(F.avg("stockout_days").alias("avg_stockout_days"))
    daily = store_series.groupBy("date").agg(F.sum("revenue").alias("rev"))
    rev = daily.groupBy(F.month("date").alias("month")).agg(F.avg("rev").alias("avg_daily_revenue"))
    out = stock.join(rev, "month", "left")
    mean = F.avg("avg_stockout_days").over(Window.partitionBy())
    return out.select(F.col("month").cast("int"), "avg_stockout_days", "avg_daily_revenue",
                      F.coalesce(F.col("avg_stockout_days") > mean, F.lit(False)).alias("alarm"))


def liquidation_base(snapshots: DataFrame, products: DataFrame, year: int = 2022) -> DataFrame:
    """Per category: stock units U, stock cost K, unit cost c = K / U and monthly sales v.

    U adds up every monthly snapshot of the year (not an average of months);
    v is the mean over the year's months of the month's total units sold.
    """
    snaps = snapshots.where((F.col("year") == year) & F.col("category").isNotNull())
    valued = snaps.join(products.select("product_id", "cogs"), "product_id", "left")
    per_month = valued.groupBy("category", "month").agg(
        F.sum("stock_on_hand").alias("u"),
        F.sum(F.col("stock_on_hand") * F.col("cogs")).alias("k"),
        F.sum("units_sold").alias("sold"))
    base = per_month.groupBy("category").agg(
        F.sum("u").cast("bigint").alias("units"),
        F.sum("k").alias("stock_cost"),
        F.avg("sold").alias("monthly_units_sold"))
    return base.select("category", "units", "stock_cost",
                       F.when(F.col("units") != 0, F.col("stock_cost") / F.col("units")).alias("unit_cost"),
                       "monthly_units_sold")


def scenario_rows(scenarios) -> F.Column:
    return F.explode(F.array(*[
        F.struct(F.lit(no).cast("int").alias("scenario_no"), F.lit(md).cast("double").alias("markdown"),
                 F.lit(speed).cast("double").alias("speed"))
        for no, md, speed in scenarios]))


def markdown_scenarios(base: DataFrame, scenarios=MARKDOWN_SCENARIOS, rate: float = 0.18,
                       years: int = 3) -> DataFrame:
    """Cash outcome of clearing each category's stock under each markdown scenario.

    units_sold = min(12 * years * v * speed, U); recovered = sold * c * (1 - md);
    markdown_loss = sold * c * md; holding = (K + (U - sold) * c) / 2 * rate * years;
    net_cash = recovered - holding (the markdown loss is not subtracted again).
    """
    s = base.select("*", scenario_rows(scenarios).alias("s")).select("*", "s.*").drop("s")
    u, k, c, v = (F.col("units"), F.col("stock_cost"), F.col("unit_cost"), F.col("monthly_units_sold"))
    sold = F.least(F.lit(12.0 * years) * v * F.col("speed"), u.cast("double"))
    s = s.withColumn("units_sold", sold)
    sold = F.col("units_sold")
    holding = (k + (u - sold) * c) / 2.0 * rate * years
    return s.select(
        "category", "scenario_no", "markdown", "speed", "units_sold",
        (sold * c * (1 - F.col("markdown"))).alias("recovered"),
        (sold * c * F.col("markdown")).alias("markdown_loss"),
        holding.alias("holding_cost"),
        (sold * c * (1 - F.col("markdown")) - holding).alias("net_cash"))


def depletion_curve(base: DataFrame, scenarios=MARKDOWN_SCENARIOS, months: int = 36) -> DataFrame:
    """Remaining stock of each category month by month under each scenario."""
    s = base.select("category", "units", "monthly_units_sold", scenario_rows(scenarios).alias("s"))
    s = s.select("category", "units", "monthly_units_sold", "s.scenario_no", "s.speed",
                 F.explode(F.sequence(F.lit(0), F.lit(months))).alias("month"))
    remaining = F.greatest(F.col("units") - F.col("monthly_units_sold") * F.col("speed") * F.col("month"),
                           F.lit(0.0))
    return s.select("category", "scenario_no", F.col("month").cast("int"), remaining.alias("remaining"))


def overstock_capital_share(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Per year and month, the share of stock value at cost held in overstocked snapshots."""
    valued = (snapshots.select("product_id", "year", "month", "stock_on_hand", "overstock_flag")
              .join(products.select("product_id", "cogs").where(F.col("cogs").isNotNull()), "product_id"))
    value = F.col("stock_on_hand") * F.col("cogs")
    t = valued.groupBy("year", "month").agg(
        F.sum(value).alias("stock_value"),
        F.coalesce(F.sum(F.when(F.col("overstock_flag") == 1, value)), F.lit(0.0)).alias("overstock_value"))
    return t.select(F.col("year").cast("int"), F.col("month").cast("int"), "stock_value", "overstock_value",
                    F.when(F.col("stock_value") != 0, F.col("overstock_value") / F.col("stock_value"))
                    .alias("overstock_share"))


def stock_audit_flags(snapshots: DataFrame, max_stockout_days: int = 15) -> DataFrame:
    """Snapshots to audit: stock on hand yet more than ``max_stockout_days`` stockout days."""
    return (snapshots.where(needs_audit(max_stockout_days))
            .select("product_id", "snapshot_date", "category", "stock_on_hand", "stockout_days",
                    "overstock_flag"))


def replenishment_plan(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Purchase units of each segment for the month after the latest snapshots.

    The usual intake (a twelfth of the last twelve months' receipts) is scaled by
    the sales index of the month of year, the mean over all years of that month's
    units sold against the year's mean month, and halved for segments that sell
    slowly. Every (year, month) is reduced to one row per segment before anything
    is compared.
    """
    month_number = F.col("year") * 12 + F.col("month") - 1
    monthly = (snapshots.groupBy("segment", month_number.alias("month_number"))
               .agg(F.sum("units_received").alias("received"), F.sum("units_sold").alias("sold")))
    latest = monthly.agg(F.max("month_number").alias("latest"))
    totals = monthly.groupBy("month_number").agg(F.sum("sold").alias("sold"))
    year_mean = F.avg("sold").over(Window.partitionBy(F.floor(F.col("month_number") / 12)))
    index = (totals.withColumn("ratio", F.when(year_mean > 0, F.col("sold") / year_mean)).join(F.broadcast(latest))
             .where(F.col("month_number") % 12 == (F.col("latest") + 1) % 12)
             .agg(F.coalesce(F.avg("ratio"), F.lit(1.0)).alias("season_index")))
    intake = (monthly.join(F.broadcast(latest)).where(F.col("month_number") > F.col("latest") - 12)
              .groupBy("segment").agg((F.sum("received") / 12.0).alias("base_units")))
    next_month = F.col("latest") + 1
    slow = F.coalesce(F.col("quadrant").isin("slow_lean", "slow_heavy"), F.lit(False))
    plan = (segment_risk_matrix(snapshots, products).select("segment", slow.alias("is_slow")).join(intake, "segment", "left")
            .join(F.broadcast(index)).join(F.broadcast(latest)))
    return plan.select(
        "segment", F.make_date(F.floor(next_month / 12).cast("int"), (next_month % 12 + 1).cast("int"), F.lit(1)).alias("plan_month"),
        F.coalesce("base_units", F.lit(0.0)).alias("base_units"), "season_index", "is_slow",
        (F.coalesce("base_units", F.lit(0.0)) * F.col("season_index") * F.when(F.col("is_slow"), 0.5).otherwise(1.0))
        .alias("purchase_units"))


def stockout_lost_sales(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Sales missed per category and month while products were out of stock.

    A product with some stockout days is taken to sell as fast on them as on the
    month's other days. Months without any day in stock can't be measured and
    are only counted. Snapshots of unknown products are dropped.
    """
    days = F.day(F.last_day(F.make_date("year", "month", F.lit(1))))
    out = F.col("stockout_days")
    lost = F.when((out >= 1) & (out < days), F.col("units_sold") * out / (days - out))
    priced = snapshots.join(products.select("product_id", "price"), "product_id").withColumn("lost", lost)
    lost_value = F.col("lost") * F.col("price")

    def total(value: F.Column) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0.0))

    monthly = priced.groupBy("category", "year", "month").agg(
        total(F.col("units_sold") * F.col("price")).alias("sold_revenue"), total(F.col("lost")).alias("lost_units"),
        total(lost_value).alias("lost_revenue"), total(F.when(F.col("overstock_flag") == 1, lost_value)).alias("phantom_revenue"),
        F.count_if(out >= days).alias("unmeasured"))
    both = F.col("sold_revenue") + F.col("lost_revenue")
    return monthly.withColumn("lost_pct", F.when(both != 0, 100.0 * F.col("lost_revenue") / both))
