"""Calendar, promotion, lag and seasonal features of daily series for the forecast models.

Date-level features (calendar parts, Tet offset, promotion flags) are small
tables with one row per calendar day; per-series features are keyed by the
series key and date. The feature table is one row per key and day over the
key's history and its forecast horizon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import cyclical_features, date_parts, payday_features
from ..operators.relational import lookup_offset
from .seasonality import calendar_days, tet_offset

LAGS = (364, 371, 728)
BASE_FEATURES = ["tet", "yr", "is_promo", "tf", "df", "mf", "d1", "d15", "payday_dow"]
CYCLICAL = ["m_s", "m_c", "dw_s", "dw_c", "dm_s", "dm_c"]
YEAR_ORIGIN = 2012


def lag_columns(measure: str) -> list[str]:
    return [f"{measure}_lag_{n}" for n in LAGS]


def tree_features(measure: str) -> list[str]:
    """The 12 features of the tree members for one target measure."""
    return BASE_FEATURES + lag_columns(measure)


def dense_features(measure: str) -> list[str]:
    """The 18 features of the dense members: tree features plus cyclical encodings."""
    return BASE_FEATURES + CYCLICAL + lag_columns(measure)


def calendar_features(days: DataFrame) -> DataFrame:
    """Calendar parts, payday distances and cyclical encodings per date."""
    d = days.select("date").withColumns(date_parts("date"))
    d = d.withColumns(payday_features("day", "weekday"))
    d = d.withColumns(cyclical_features("month", "weekday", "day"))
    return d.select("date", *[F.col(c).cast("int") for c in ["year", "month", "day", "weekday", "d1", "d15"]],
                    "payday_dow", *CYCLICAL)


def promo_day_flags(days: DataFrame, promotions: DataFrame) -> DataFrame:
    """Flag days by the start-month rule: same month as a campaign start, day between
    the start day and the end day, in any year.

    Each campaign is expanded to its (month, day) cells once; days then match
    with an equi-join, so no per-campaign pass over the days is needed.
    """
    start_day, end_day = F.dayofmonth("start_date"), F.dayofmonth("end_date")
    cells = promotions.select(
        F.month("start_date").alias("month"),
        F.explode(F.when(end_day >= start_day, F.sequence(start_day, end_day))).alias("day"))
    cells = cells.distinct().withColumn("_hit", F.lit(1))
    d = days.select("date", F.month("date").alias("month"), F.dayofmonth("date").alias("day"))
    out = d.join(F.broadcast(cells), ["month", "day"], "left")
    return out.select("date", F.coalesce(F.col("_hit"), F.lit(0)).cast("int").alias("is_promo"))


def promo_active_days(days: DataFrame, promotions: DataFrame) -> DataFrame:
    """Flag days lying inside a campaign's start and end dates, with the campaign count."""
    active = (promotions.select(F.explode(F.sequence("start_date", "end_date")).alias("date"))
              .groupBy("date").agg(F.count(F.lit(1)).alias("n")))
    out = days.select("date").join(active, "date", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    return out.select("date", (n > 0).cast("int").alias("is_promo"), n.cast("int").alias("active_campaigns"))


def series_norms(series: DataFrame, key: str, measures=("revenue", "cogs")) -> DataFrame:
    """Each measure over the mean of its key's non-null values in the calendar year."""
    w = Window.partitionBy(key, F.year("date"))
    return series.select(key, "date", *[F.try_divide(F.col(m), F.avg(m).over(w)).alias(m) for m in measures])


def normalized_lags(series: DataFrame, horizon: DataFrame, key: str, lags=LAGS) -> DataFrame:
    """Each measure's norm exactly N days earlier, from history only; 1.0 when absent.

    Rows cover the key's history dates and horizon dates. One equi-join on
    (key, date - N) finds every lag, so gaps in a series never shift a lag.
    """
    days = series.select(key, "date").unionByName(horizon.select(key, "date")).distinct()
    norms = series_norms(series, key)
    return lookup_offset(days, norms, [key], "date", lags, ["revenue", "cogs"], default=1.0)


def forecast_features(spark: SparkSession, series: DataFrame, horizon: DataFrame, holidays: DataFrame,
                      promotions: DataFrame, factors: DataFrame, key: str) -> DataFrame:
    """One row per key and day over history and horizon with every model feature.

    ``factors`` are the key's feature seasonal factors; missing factors are 1.0.
    ``is_history`` is true up to the key's last history date. A day that is in
    both, as when ledgers reach into the horizon, is one row with its values.
    """
    hist = series.select(key, "date", "revenue", "cogs")
    rows = (hist.unionByName(horizon.select(key, "date"), allowMissingColumns=True)
            .groupBy(key, "date").agg(F.max("revenue").alias("revenue"), F.max("cogs").alias("cogs")))
    last = series.groupBy(key).agg(F.max("date").alias("_last"))
    rows = rows.join(last, key, "left").withColumn("is_history", F.col("date") <= F.col("_last")).drop("_last")
    days = calendar_days(spark, series, "2024-07-01").unionByName(horizon.select("date")).distinct()
    cal = calendar_features(days)
    flags = promo_day_flags(days, promotions)
    tet = tet_offset(days, holidays).select("date", F.col("tet_offset").cast("int").alias("tet"))
    day_feats = cal.join(flags, "date", "left").join(tet, "date", "left")
    rows = rows.join(day_feats, "date", "left")
    tf = factors.where(F.col("kind") == "tet").select(key, F.col("k1").alias("tet"), F.col("factor").alias("tf"))
    df_ = factors.where(F.col("kind") == "weekday").select(key, F.col("k1").alias("weekday"),
                                                           F.col("factor").alias("df"))
    mf = factors.where(F.col("kind") == "month_day").select(key, F.col("k1").alias("month"),
                                                            F.col("k2").alias("day"), F.col("factor").alias("mf"))
    rows = (rows.join(tf, [key, "tet"], "left").join(df_, [key, "weekday"], "left")
            .join(mf, [key, "month", "day"], "left"))
    lags = normalized_lags(series, horizon, key)
    rows = rows.join(lags, [key, "date"], "left")
    lag_cols = lag_columns("revenue") + lag_columns("cogs")
    return rows.select(
        key, "date", "is_history", "revenue", "cogs", "tet",
        (F.col("year") - YEAR_ORIGIN).cast("int").alias("yr"), "is_promo",
        *[F.coalesce(F.col(c), F.lit(1.0)).alias(c) for c in ["tf", "df", "mf"]],
        "d1", "d15", "payday_dow", *CYCLICAL, *lag_cols)


def forecast_training_frame(series: DataFrame, key: str, holdout_year: int = 2022) -> DataFrame:
    """Year-normalised labels per key and history day; the holdout year is marked."""
    norms = series_norms(series, key)
    return norms.select(key, "date", F.year("date").cast("int").alias("year"),
                        F.col("revenue").alias("revenue_label"), F.col("cogs").alias("cogs_label"),
                        (F.year("date") == holdout_year).alias("is_validation"))


def standardized_features(features: DataFrame, holdout_year: int = 2022) -> DataFrame:
    """Mean and population deviation of each dense feature on training rows, per measure.

    Training rows are history rows before the holdout year, all keys pooled.
    A constant feature gets scale 1.
    """
    train = features.where(F.col("is_history") & (F.col("yr") + YEAR_ORIGIN < holdout_year))
    names = list(dict.fromkeys(dense_features("revenue") + dense_features("cogs")))
    aggs = []
    for c in names:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__sd")]
    stats = train.agg(*aggs)
    rows = []
    for m in ["revenue", "cogs"]:
        for c in dense_features(m):
            rows.append(F.struct(F.lit(m).alias("measure"), F.lit(c).alias("feature"),
                                 F.col(f"{c}__mean").alias("mean"),
                                 F.when(F.col(f"{c}__sd") > 0, F.col(f"{c}__sd")).otherwise(F.lit(1.0))
                                 .alias("scale")))
    return stats.select(F.inline(F.array(*rows)))
