"""Forecasts compared by the attributes of stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import strip_ws

UNKNOWN = "unknown"


def _attribute(text: Column) -> Column:
    """Lower case without outer white space; null and blank are unknown."""
    return F.coalesce(F.nullif(F.lower(strip_ws(text)), F.lit("")), F.lit(UNKNOWN))


def store_type_outlook(series: DataFrame, forecast: DataFrame, stores: DataFrame, last_year: int = 2022) -> DataFrame:
    """Mean daily revenue of ``last_year`` and of the forecast year after it, by region, format and opening year.

    Stores that lack either year are left out; those absent from ``stores`` count as
    unknown. Ledgers are reduced to one row a store before the three groupings, which
    are made in one pass.
    """
    def daily(table: DataFrame, year: int, name: str) -> DataFrame:
        return (table.where(F.year("date") == year).groupBy("store_id").agg(F.avg("revenue").alias(name))
                .where(F.col(name).isNotNull()))

    attributes = stores.select("store_id", "region", F.col("store_format").alias("format"),
                               F.date_format("opened_on", "yyyy").alias("opening_year"))
    dimensions = ["region", "format", "opening_year"]
    known = (daily(series, last_year, "actual").join(daily(forecast, last_year + 1, "forecast"), "store_id")
             .join(attributes, "store_id", "left").withColumns({name: _attribute(F.col(name)) for name in dimensions}))
    # Of the three columns only the grouped one is filled.
    grouped = known.groupingSets([[F.col(name)] for name in dimensions], *dimensions).agg(
        F.count(F.lit(1)).alias("store_count"), F.sum("actual").alias("actual_daily"), F.sum("forecast").alias("forecast_daily"))
    dimension = F.coalesce(*(F.when(F.col(name).isNotNull(), F.lit(name)) for name in dimensions))
    growth = F.when(F.col("actual_daily") != 0, 100.0 * (F.col("forecast_daily") / F.col("actual_daily") - 1))
    return grouped.select(dimension.alias("dimension"), F.coalesce(*dimensions).alias("value"), "store_count", "actual_daily",
                          "forecast_daily", growth.alias("growth_pct"))
