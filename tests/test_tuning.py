"""Settings tried together give the errors of forecasts made one by one."""

import pytest
from pyspark.sql import functions as F

from shoplens import queries
from shoplens.plans import seasonality, tuning
from shoplens.sources import cleaning
from shoplens.sources.tables import Tables


def test_one_pass_equals_single_forecasts(spark, root_sf001):
    t = Tables(spark, root_sf001)
    series = cleaning.store_daily_current(t.store_daily).persist()
    errors = []
    for year in tuning.TEST_YEARS:
        known, actual = series.where(F.year("date") < year), series.where(F.year("date") == year)
        made = seasonality.anchor_forecast(
            actual, seasonality.annual_growth(known, "store_id", year - 1, year - 2013),
            seasonality.anchor_seasonal_factors(known, t.holiday_calendar, "store_id", 0.8), t.holiday_calendar, "store_id", 1.12, year - 1)
        errors += [r[0] for r in actual.join(made, ["store_id", "date"]).select(F.col("cogs_anchor") - F.col("cogs")).dropna().collect()]
    rows = queries.anchor_tuning(spark, root_sf001).collect()
    [row] = [r for r in rows if (r.measure, r.decay, r.uplift) == ("cogs", 0.8, 1.12)]
    assert row.n == len(errors) > 0
    assert row.mae == pytest.approx(sum(map(abs, errors)) / len(errors)) and row.bias == pytest.approx(sum(errors) / len(errors))
    assert len(rows) == 88 and len({(r.measure, r.n) for r in rows}) == 2
    for measure in seasonality.MEASURES:
        [best] = [r for r in rows if r.measure == measure and r.is_best]
        assert best.mae == min(r.mae for r in rows if r.measure == measure)


def test_without_ledgers_all_settings_are_listed(spark, root_odd):
    t = Tables(spark, root_odd)
    rows = tuning.anchor_tuning(cleaning.store_daily_current(t.store_daily).where("false"), t.holiday_calendar, "store_id").collect()
    assert len(rows) == 88 and {(r.n, r.mae, r.bias, r.is_best) for r in rows} == {(0, None, None, False)}
