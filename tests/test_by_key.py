"""Running a series analysis over all keys equals running it per key."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.plans import features, seasonality
from shoplens.sources import cleaning
from shoplens.sources.tables import Tables

from .compare import assert_same_rows


@pytest.fixture(scope="module")
def stores(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    return t, cleaning.store_daily_current(t.store_daily)


@pytest.mark.parametrize("build", ["anchor", "feature", "growth", "lags"])
def test_all_keys_equal_single_key(stores, build):
    t, series = stores
    one = series.where(F.col("store_id") == 103)

    def run(s):
        if build == "anchor":
            return seasonality.anchor_seasonal_factors(s, t.holiday_calendar, "store_id")
        if build == "feature":
            return seasonality.feature_seasonal_factors(s, t.holiday_calendar, "store_id")
        if build == "growth":
            return seasonality.annual_growth(s, "store_id")
        return features.normalized_lags(s, seasonality.forecast_horizon(s, "store_id"), "store_id")

    together = run(series).where(F.col("store_id") == 103)
    assert_same_rows(together, run(one).toPandas())
