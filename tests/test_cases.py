"""Small hand-computed cases for the null, tie and calendar rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.functions.numbers import parse_plain_decimal
from shoplens.plans import customers, features, inventory, models, questions, seasonality, traffic
from shoplens.sources import cleaning
from shoplens.sources.schemas import SCHEMAS

D = dt.date


def _orders(spark, rows):
    full = [(oid, cid, d, status, "cod", "web", "direct", "10001", dt.datetime(2022, 1, 1))
            for oid, cid, d, status in rows]
    return spark.createDataFrame(full, SCHEMAS["shop_orders"])


def test_plain_decimal_parsing(spark):
    df = spark.createDataFrame([("abc",), ("",), ("2.5",), (" 2 ",), ("1,5",), ("NaN",), ("-1",), (None,), ("7.",)],
                               "v string")
    got = [r.x for r in df.select(parse_plain_decimal("v").alias("x")).collect()]
    assert got == [None, None, 2.5, 2.0, None, None, None, None, 7.0]


def test_median_gap_counts_same_day_orders(spark):
    orders = _orders(spark, [(1, 10, D(2022, 1, 1), "delivered"), (2, 10, D(2022, 1, 1), "created"),
                             (3, 10, D(2022, 1, 11), "cancelled"), (4, 11, D(2022, 3, 1), "delivered")])
    row = questions.median_order_gap(orders).first()
    assert (row.gap_count, row.median_gap_days) == (2, 5.0)
    approx = questions.median_order_gap_approx(orders).first()
    assert approx.gap_count == 2 and approx.median_gap_days in (0.0, 10.0)


def test_median_gap_is_null_without_gaps(spark):
    row = questions.median_order_gap(_orders(spark, [(1, 10, D(2022, 1, 1), "delivered")])).first()
    assert row.gap_count == 0 and row.median_gap_days is None


def test_orders_per_customer_keeps_customers_without_orders(spark):
    cust = spark.createDataFrame([(10, None, "25-34", "F", None, None), (11, None, "25-34", "M", None, None),
                                  (12, None, None, "M", None, None)], SCHEMAS["customers"])
    orders = _orders(spark, [(1, 10, D(2022, 1, 1), "delivered"), (2, 10, D(2022, 1, 2), "delivered"),
                             (3, 10, D(2022, 1, 3), "created"), (4, 12, D(2022, 1, 3), "created"),
                             (5, 99, D(2022, 1, 3), "created")])
    row = questions.orders_per_customer(cust, orders).first()
    assert (row.age_group, row.customer_count, row.order_count, row.orders_per_customer) == ("25-34", 2, 3, 1.5)


def test_return_rate_null_when_no_returns_ranks_last(spark):
    products = spark.createDataFrame([(1, "a", "Casual", "s", "S", "red", 10.0, 5.0),
                                      (2, "b", "Casual", "s", "M", "red", 10.0, 5.0)], SCHEMAS["products"])
    lines = spark.createDataFrame([(1, 1, "1", "1", "0", None, None), (1, 2, "1", "1", "0", None, None),
                                   (2, 2, "1", "1", "0", None, None)], SCHEMAS["order_lines"])
    rets = spark.createDataFrame([("R1", 1, 2, D(2022, 1, 5), "defective", 1, 1.0)], SCHEMAS["order_returns"])
    rows = {r.size: r for r in questions.return_rate_by_size(spark, lines, rets, products).collect()}
    assert rows["M"].return_rate == 0.5 and rows["M"].rank == 1
    # Null rates rank after every rate, then in size order.
    assert rows["S"].return_rate is None and rows["S"].rank == 2
    assert rows["L"].line_count == 0 and rows["L"].rank == 3 and rows["XL"].rank == 4


def test_current_orders_latest_version_wins(spark):
    feed = spark.createDataFrame([
        (1, 5, D(2022, 1, 1), "created", None, None, None, " 1", dt.datetime(2022, 1, 1, 1)),
        (1, 5, D(2022, 1, 1), "delivered", None, None, None, " 1", dt.datetime(2022, 3, 1, 1)),
        (1, 5, D(2022, 1, 1), "delivered", None, None, None, " 1", dt.datetime(2022, 3, 1, 1)),
    ], SCHEMAS["shop_orders"])
    rows = cleaning.current_orders(feed).collect()
    assert len(rows) == 1 and rows[0].order_status == "delivered" and rows[0].zip == " 1"


def test_customer_lifetime_tie_and_empty_first_order(spark):
    orders = _orders(spark, [(2, 10, D(2022, 1, 1), "delivered"), (1, 10, D(2022, 1, 1), "delivered"),
                             (3, 11, D(2022, 1, 1), "delivered"), (4, 11, D(2022, 2, 1), "delivered")])
    lines = cleaning.typed_order_lines(spark.createDataFrame([
        (1, 7, "2", "10", "1", "P1", None), (2, 7, "1", "10", "0", None, None), (4, 7, "1", "abc", "0", None, None),
    ], SCHEMAS["order_lines"]))
    life = {r.customer_id: r for r in customers.customer_lifetime(orders, lines).collect()}
    assert life[10].first_order_id == 1 and life[10].first_has_promo is True
    assert life[10].spend == pytest.approx(29.0) and life[10].order_count == 2
    assert life[11].first_order_id == 3 and life[11].first_has_promo is None and life[11].spend == 0.0
    ltv = customers.ltv_by_acquisition(spark, customers.customer_lifetime(orders, lines)).collect()
    assert [(r.acquisition, r.customer_count) for r in ltv] == [("organic", 0), ("promo_acquired", 1)]


def test_phantom_profile_example(spark):
    snaps = spark.createDataFrame([(1, D(2022, 1, 31), 2022, 1, "Kids", "x", 237, 17, 15, 3, None, None, 0, 1, 0,
                                    None)], SCHEMAS["inventory"])
    row = inventory.phantom_inventory_profile(snaps).first()
    assert row.implied_opening_stock == pytest.approx(237 - 17 + 15)


def test_markdown_scenarios_example(spark):
    base = spark.createDataFrame([("Outdoor", 540081, 540081.0, 1.0, 940.0)],
                                 "category string, units bigint, stock_cost double, unit_cost double, "
                                 "monthly_units_sold double")
    got = [round(r.net_cash, 2) for r in inventory.markdown_scenarios(base).orderBy("scenario_no").collect()]
    assert got == [-248666.94, -203321.34, -187416.54, -178279.74]
    curve = inventory.depletion_curve(base).where(F.col("scenario_no") == 1).orderBy("month").collect()
    assert curve[0].remaining == 540081 and all(a.remaining >= b.remaining for a, b in zip(curve, curve[1:]))


def test_return_counts_in_purchase_month(spark):
    orders = _orders(spark, [(1, 10, D(2022, 5, 20), "delivered")])
    rets = spark.createDataFrame([("R1", 1, 7, D(2022, 7, 2), "defective", 1, 1.0)], SCHEMAS["order_returns"])
    rows = traffic.return_rate_by_purchase_month(rets, orders).collect()
    assert [(r.month, r.returns, r.delivered_orders, r.return_rate) for r in rows] == [(5, 1, 1, 100.0)]


def test_tet_offset_uses_own_year(spark):
    hol = spark.createDataFrame([(2022, D(2022, 2, 1), "t"), (2023, D(2023, 1, 22), "t")], SCHEMAS["holiday_calendar"])
    days = spark.createDataFrame([(D(2022, 12, 31),)], "date date")
    assert seasonality.tet_offset(days, hol).first().tet_offset == 333


def test_lag_is_one_when_day_absent(spark):
    series = spark.createDataFrame([(1, D(2021, 1, 1), 10.0, 5.0), (1, D(2022, 1, 2), 10.0, 5.0)],
                                   "store_id bigint, date date, revenue double, cogs double")
    horizon = spark.createDataFrame([], "store_id bigint, date date")
    lags = {r.date: r for r in features.normalized_lags(series, horizon, "store_id").collect()}
    assert lags[D(2022, 1, 2)].revenue_lag_364 == 1.0
    assert lags[D(2022, 1, 2)].revenue_lag_371 == 1.0


def test_day_in_ledger_and_horizon_is_one_row(spark):
    series = spark.createDataFrame([(1, D(2022, 12, 30), 10.0, 5.0), (1, D(2023, 1, 2), 30.0, None)],
                                   "store_id long, date date, revenue double, cogs double")
    holidays = spark.createDataFrame([(2022, D(2022, 2, 1), "tet"), (2023, D(2023, 1, 22), "tet")], SCHEMAS["holiday_calendar"])
    promotions = spark.createDataFrame([], SCHEMAS["promotions"])
    horizon = seasonality.forecast_horizon(series, "store_id", "2023-01-01", "2023-01-03")
    factors = seasonality.feature_seasonal_factors(series, holidays, "store_id")
    rows = features.forecast_features(spark, series, horizon, holidays, promotions, factors, "store_id").orderBy("date").collect()
    assert [(r.date, r.is_history, r.revenue, r.cogs) for r in rows] == [
        (D(2022, 12, 30), True, 10.0, 5.0), (D(2023, 1, 1), True, None, None), (D(2023, 1, 2), True, 30.0, None),
        (D(2023, 1, 3), False, None, None)]


def test_promo_rules(spark):
    promos = spark.createDataFrame(
        [("C1", "a", "percentage", 10.0, D(2022, 3, 18), D(2022, 4, 17), None, "web", 0, 0.0)], SCHEMAS["promotions"])
    days = spark.range(1).select(F.explode(F.sequence(F.lit(D(2022, 1, 1)), F.lit(D(2022, 12, 31)))).alias("date"))
    assert features.promo_day_flags(days, promos).agg(F.sum("is_promo")).first()[0] == 0
    assert features.promo_active_days(days, promos).agg(F.sum("is_promo")).first()[0] == 31
    nov = spark.createDataFrame(
        [("C2", "b", "fixed", 10.0, D(2019, 11, 18), D(2019, 12, 31), None, "web", 0, 0.0)], SCHEMAS["promotions"])
    flagged = features.promo_day_flags(days, nov).where(F.col("is_promo") == 1).collect()
    assert sorted(r.date for r in flagged) == [D(2022, 11, d) for d in range(18, 31)]


def test_payday_distance(spark):
    days = spark.createDataFrame([(D(2022, 1, d),) for d in (1, 16, 28, 31)], "date date")
    assert [r.d1 for r in features.calendar_features(days).orderBy("date").collect()] == [0, 15, 4, 1]


def test_calibration_rescales_to_anchor_mean(spark):
    fc = spark.createDataFrame([(1, D(2023, 1, d), float(d), float(d)) for d in (1, 2, 3)],
                               "store_id bigint, date date, revenue double, cogs double")
    anchor = spark.createDataFrame([(1, D(2023, 1, d), 4.0, 4.0) for d in (1, 2, 3)],
                                   "store_id bigint, date date, revenue_anchor double, cogs_anchor double")
    horizon = fc.select("store_id", "date")
    got = [r.revenue for r in models.calibrate(fc, anchor, horizon, "store_id").orderBy("date").collect()]
    assert got == pytest.approx([2.0, 4.0, 6.0])


def test_coerce_numeric_nulls_junk(spark):
    from shoplens.functions.numbers import coerce_numeric
    df = spark.createDataFrame([("abc",), ("",), ("2.5",)], "v string")
    assert [r.v for r in coerce_numeric(df, ["v"]).collect()] == [None, None, 2.5]
