"""Which settings of the anchor forecast would have done best on past years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .seasonality import MEASURES, anchor_forecast, anchor_seasonal_factors, annual_growth

TEST_YEARS = (2018, 2019, 2020, 2021, 2022)
#: The year from which the forecast counts its periods of growth.
FIRST_YEAR = 2012
DECAYS = (0.7, 0.8, 0.9, 1.0)
UPLIFTS = tuple(round(0.8 + 0.04 * k, 2) for k in range(11))


def past_anchor_forecasts(series: DataFrame, holidays: DataFrame, key: str) -> DataFrame:
    """Forecasts without uplift for every test year and decay, each from the days before its year.

    A series, a test year and a decay together act as one series (``setting``),
    so a single pass makes the forecasts of all settings.
    """
    settings = F.explode(F.array(*[F.struct(F.lit(y).alias("test_year"), F.lit(d).alias("decay")) for y in TEST_YEARS for d in DECAYS]))
    tried = series.select(key, "date", *MEASURES, settings.alias("s")).select(
        F.struct(key, "s.test_year", "s.decay").alias("setting"), "date", *MEASURES)
    year, test_year = F.year("date"), F.col("setting.test_year")
    known = tried.where(year < test_year)
    return anchor_forecast(
        tried.where(year == test_year),
        annual_growth(known, "setting", base_year=test_year - 1, periods=test_year - 1 - FIRST_YEAR),
        anchor_seasonal_factors(known, holidays, "setting", decay=F.col("setting.decay")),
        holidays, "setting", uplift=1.0, base_year=test_year - 1)


def anchor_tuning(series: DataFrame, holidays: DataFrame, key: str) -> DataFrame:
    """Errors of the anchor forecast for each measure, year decay and growth uplift, over all test years and series.

    Test years lie one year ahead of what is known, so the uplift is a plain
    factor of a forecast and needs none of its own.
    """
    forecasts = past_anchor_forecasts(series, holidays, key).select(
        F.col(f"setting.{key}").alias(key), "setting.decay", "date", *(f"{m}_anchor" for m in MEASURES))
    compared = series.select(key, "date", *MEASURES).join(forecasts, [key, "date"]).select("decay", F.inline(F.array(*(
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("actual"), F.col(f"{m}_anchor").alias("forecast")) for m in MEASURES)))).dropna()

    def errors(uplift: float) -> F.Column:
        error = F.col("forecast") * uplift - F.col("actual")
        return F.struct(F.lit(uplift).alias("uplift"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias"))

    measured = compared.groupBy("measure", "decay").agg(F.count(F.lit(1)).alias("n"), F.array(*map(errors, UPLIFTS)).alias("errors"))
    untested = F.array(*[F.struct(F.lit(u).alias("uplift"), F.lit(None).cast("double").alias("mae"), F.lit(None).cast("double").alias("bias"))
                         for u in UPLIFTS])
    every = series.sparkSession.createDataFrame([(m, d) for m in MEASURES for d in DECAYS], "measure string, decay double")
    rows = every.join(measured, ["measure", "decay"], "left").select(
        "measure", "decay", F.coalesce("n", F.lit(0)).alias("n"), F.inline(F.coalesce("errors", untested)))
    # A window holds the 44 settings of a measure.
    order = Window.partitionBy("measure").orderBy(F.col("mae").asc_nulls_last(), F.col("decay").desc(), "uplift")
    return rows.select("measure", "decay", "uplift", "n", "mae", "bias",
                       (F.col("mae").isNotNull() & (F.row_number().over(order) == 1)).alias("is_best"))
