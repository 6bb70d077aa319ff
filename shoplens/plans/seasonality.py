"""Seasonal factors, growth and the model-free anchor forecast of daily series.

A *series* table has one row per (key, date) with ``revenue`` and ``cogs``;
the key is a store id for store ledgers or a category for sales built from
order lines. Everything is computed for all keys at once: factor tables are
keyed by the series key, and every window is partitioned by key and year or
measure, so its size is bounded by the calendar, never by the data volume.
Years and the decay may be columns of the key where it is a struct.

``norm`` is a value over the mean of its key, measure and calendar year. The
lunar new year (Tet) offset of a day is counted from the holiday of the day's
own calendar year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import weekday
from .inventory import trend_with_projection

MEASURES = ["revenue", "cogs"]


def tet_offset(dates: DataFrame, holidays: DataFrame, date: str = "date") -> DataFrame:
    """Add ``tet_offset``: signed days from the holiday of the date's own year.

    The holiday calendar has one row per year, so it is broadcast.
    """
    cal = holidays.select(F.col("year").alias("_hy"), F.col("holiday_date").alias("_hd"))
    out = dates.join(F.broadcast(cal), F.year(F.col(date)) == F.col("_hy"), "left")
    return out.withColumn("tet_offset", F.datediff(F.col(date), F.col("_hd"))).drop("_hy", "_hd")


def calendar_days(spark: SparkSession, series: DataFrame, end: str) -> DataFrame:
    """Every calendar day from the earliest series date to ``end``."""
    first = series.agg(F.min("date").alias("_first"))
    return first.select(F.explode(F.sequence(F.col("_first"), F.to_date(F.lit(end)))).alias("date"))


def tet_offset_days(spark: SparkSession, series: DataFrame, holidays: DataFrame,
                    end: str = "2024-07-01") -> DataFrame:
    """One row per calendar day from the earliest series date to ``end`` with its Tet offset."""
    return tet_offset(calendar_days(spark, series, end), holidays).select(
        "date", F.col("tet_offset").cast("int"))


def forecast_horizon(series: DataFrame, key: str, start: str = "2023-01-01",
                     end: str = "2024-07-01") -> DataFrame:
    """The future days to forecast for every key, numbered from 1."""
    keys = series.select(key).distinct()
    days = keys.select(key, F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date"))
    return days.withColumn("horizon_day", (F.datediff("date", F.to_date(F.lit(start))) + 1).cast("int"))


def long_measures(series: DataFrame, key: str, measures=MEASURES) -> DataFrame:
    """(key, measure, date, value) rows with null values skipped."""
    long = series.select(key, "date", *measures).unpivot([key, "date"], list(measures), "measure", "value")
    return long.where(F.col("value").isNotNull())


def with_norm(long: DataFrame, key: str) -> DataFrame:
    """Add year and ``norm`` = value / mean value of the key, measure and year."""
    long = long.withColumn("year", F.year("date"))
    mean = F.avg("value").over(Window.partitionBy(key, "measure", "year"))
    return long.withColumn("norm", F.try_divide(F.col("value"), mean))


def annual_growth(series: DataFrame, key: str, base_year: int | F.Column = 2022, periods: int | F.Column = 10,
                  measures=MEASURES) -> DataFrame:
    """Per key and measure: compound yearly growth and the base-year daily level.

    growth = (product over consecutive present years of total / previous
    total) ^ (1 / periods); partial first years are not adjusted. base_daily
    = base-year total / 365.
    """
    long = long_measures(series, key, measures).withColumn("year", F.year("date"))
    yearly = long.groupBy(key, "measure", "year").agg(F.sum("value").alias("total"))
    w = Window.partitionBy(key, "measure").orderBy("year")
    yearly = yearly.withColumn("ratio", F.try_divide(F.col("total"), F.lag("total").over(w)))
    out = yearly.groupBy(key, "measure").agg(
        F.product("ratio").alias("_prod"),
        F.count("ratio").alias("_n"),
        F.sum(F.when(F.col("year") == base_year, F.col("total"))).alias("_base"))
    return out.select(
        key, "measure",
        F.when(F.col("_n") >= 1, F.pow(F.col("_prod"), F.lit(1.0 / periods))).alias("growth"),
        (F.col("_base") / 365.0).alias("base_daily"))


def _wmean(x: F.Column, w: str = "w") -> F.Column:
    return F.try_divide(F.sum(x * F.col(w)), F.sum(F.when(x.isNotNull(), F.col(w))))


def anchor_seasonal_factors(series: DataFrame, holidays: DataFrame, key: str, decay: float | F.Column = 0.9,
                            window: tuple[int, int] = (-20, 20), measures=MEASURES) -> DataFrame:
    """Decay-weighted weekday, Tet-offset and month-day factors per key and measure.

    Weights are ``decay ^ (key's last year - year)``. In order: (1) weekday
    means of norm, rescaled so the seven average 1; (2) Tet-offset means of
    norm / weekday factor inside ``window``; (3) month-day means of
    norm / (weekday * tet), tet being 1 outside the window.
    """
    last = series.groupBy(key).agg(F.max(F.year("date")).alias("_last"))
    d = with_norm(long_measures(series, key, measures), key)
    d = d.join(last, key).withColumn("w", F.pow(F.lit(decay), F.col("_last") - F.col("year")))
    d = tet_offset(d.withColumn("wd", weekday("date")), holidays)
    wd = d.groupBy(key, "measure", "wd").agg(_wmean(F.col("norm")).alias("raw"))
    wd = wd.withColumn("wdf", F.try_divide(F.col("raw"), F.avg("raw").over(Window.partitionBy(key, "measure"))))
    d = d.join(wd.select(key, "measure", "wd", "wdf"), [key, "measure", "wd"], "left")
    lo, hi = window
    in_win = F.col("tet_offset").between(lo, hi)
    tet = (d.where(in_win).groupBy(key, "measure", "tet_offset")
           .agg(_wmean(F.try_divide(F.col("norm"), F.col("wdf"))).alias("tf")))
    d = d.join(tet, [key, "measure", "tet_offset"], "left")
    md = (d.groupBy(key, "measure", F.month("date").alias("m"), F.dayofmonth("date").alias("dd"))
          .agg(_wmean(F.try_divide(F.col("norm"), F.col("wdf") * F.coalesce(F.col("tf"), F.lit(1.0))))
               .alias("mf")))
    null_int = F.lit(None).cast("int")
    return (wd.select(key, "measure", F.lit("weekday").alias("kind"), F.col("wd").cast("int").alias("k1"),
                      null_int.alias("k2"), F.col("wdf").alias("factor"))
            .unionByName(tet.select(key, "measure", F.lit("tet").alias("kind"),
                                    F.col("tet_offset").cast("int").alias("k1"), null_int.alias("k2"),
                                    F.col("tf").alias("factor")))
            .unionByName(md.select(key, "measure", F.lit("month_day").alias("kind"),
                                   F.col("m").cast("int").alias("k1"), F.col("dd").cast("int").alias("k2"),
                                   F.col("mf").alias("factor"))))


def anchor_forecast(horizon: DataFrame, growth: DataFrame, factors: DataFrame, holidays: DataFrame,
                    key: str, uplift: float = 1.12, base_year: int | F.Column = 2022) -> DataFrame:
    """Model-free forecast per key and horizon day.

    anchor = base_daily * (growth * uplift) ^ (year - base_year) * weekday
    * tet * month_day factor; a missing tet or month-day factor counts as 1.
    """
    h = tet_offset(horizon.select(key, "date"), holidays).select(
        key, "date", "tet_offset", weekday("date").alias("wd"), F.year("date").alias("year"),
        F.month("date").alias("m"), F.dayofmonth("date").alias("dd"))
    h = h.select("*", F.explode(F.array(*[F.lit(m) for m in MEASURES])).alias("measure"))
    h = h.join(growth, [key, "measure"], "left")
    f = factors
    wdf = f.where(F.col("kind") == "weekday").select(key, "measure", F.col("k1").alias("wd"),
                                                      F.col("factor").alias("wdf"))
    tf = f.where(F.col("kind") == "tet").select(key, "measure", F.col("k1").alias("tet_offset"),
                                                 F.col("factor").alias("tf"))
    mf = f.where(F.col("kind") == "month_day").select(key, "measure", F.col("k1").alias("m"),
                                                       F.col("k2").alias("dd"), F.col("factor").alias("mf"))
    h = (h.join(wdf, [key, "measure", "wd"], "left")
         .join(tf, [key, "measure", "tet_offset"], "left")
         .join(mf, [key, "measure", "m", "dd"], "left"))
    value = (F.col("base_daily") * F.pow(F.col("growth") * uplift, F.col("year") - base_year)
             * F.col("wdf") * F.coalesce(F.col("tf"), F.lit(1.0)) * F.coalesce(F.col("mf"), F.lit(1.0)))
    long = h.select(key, "date", "measure", value.alias("anchor"))
    return (long.groupBy(key, "date")
            .agg(F.first(F.when(F.col("measure") == "revenue", F.col("anchor")), ignorenulls=True)
                 .alias("revenue_anchor"),
                 F.first(F.when(F.col("measure") == "cogs", F.col("anchor")), ignorenulls=True)
                 .alias("cogs_anchor")))


def feature_seasonal_factors(series: DataFrame, holidays: DataFrame, key: str,
                             window: tuple[int, int] = (-25, 20)) -> DataFrame:
    """Unweighted Tet, weekday and month-day revenue factors per key (model features).

    In order: (1) tf = mean norm per Tet offset inside ``window``; (2) df =
    weekday mean of norm / tf, tf being 1 outside the window, not rescaled;
    (3) mf = month-day mean of norm / (tf * df).
    """
    d = with_norm(long_measures(series, key, ["revenue"]), key)
    d = tet_offset(d.withColumn("wd", weekday("date")), holidays)
    lo, hi = window
    tet = (d.where(F.col("tet_offset").between(lo, hi)).groupBy(key, "tet_offset")
           .agg(F.avg("norm").alias("tf")))
    d = d.join(tet, [key, "tet_offset"], "left").withColumn("tf1", F.coalesce(F.col("tf"), F.lit(1.0)))
    wd = d.groupBy(key, "wd").agg(F.avg(F.try_divide(F.col("norm"), F.col("tf1"))).alias("df"))
    d = d.join(wd, [key, "wd"], "left")
    md = (d.groupBy(key, F.month("date").alias("m"), F.dayofmonth("date").alias("dd"))
          .agg(F.avg(F.try_divide(F.col("norm"), F.col("tf1") * F.col("df"))).alias("mf")))
    null_int = F.lit(None).cast("int")
    return (tet.select(key, F.lit("tet").alias("kind"), F.col("tet_offset").cast("int").alias("k1"),
                       null_int.alias("k2"), F.col("tf").alias("factor"))
            .unionByName(wd.select(key, F.lit("weekday").alias("kind"), F.col("wd").cast("int").alias("k1"),
                                   null_int.alias("k2"), F.col("df").alias("factor")))
            .unionByName(md.select(key, F.lit("month_day").alias("kind"), F.col("m").cast("int").alias("k1"),
                                   F.col("dd").cast("int").alias("k2"), F.col("mf").alias("factor"))))


def revenue_trend(series: DataFrame, key: str, since: int = 2016, horizon: int = 3) -> DataFrame:
    """Yearly revenue per key, a least-squares line fitted from ``since`` and a projection.

    Every actual year gets the fitted value (also years before ``since``);
    ``horizon`` years after the key's last year are projected with a null
    revenue.
    """
    yearly = series.groupBy(key, F.year("date").alias("year")).agg(F.sum("revenue").alias("revenue"))
    rows = trend_with_projection(yearly, "revenue", [key], horizon, since=since)
    return rows.select(key, F.col("year").cast("int"), "kind", F.col("actual").alias("revenue"), "fitted",
                       "slope", "intercept", "r2")
