"""Hand-computed cohorts, campaigns, prices, store groups and table checks."""

import datetime as dt

import pytest

from shoplens.plans import audit, campaigns, customers, pricing, stores
from shoplens.sources.schemas import SCHEMAS

D = dt.date
VALUES = "order_id long, customer_id long, order_date date, has_promo boolean, spend double"
LINES = ("order_id long, product_id long, order_year int, order_month int, quantity double, unit_price double, "
         "discount_amount double, promo_id string, cogs double")


def order_values(spark):
    return spark.createDataFrame([
        (1, 10, D(2022, 1, 31), True, 100.0), (2, 10, D(2022, 2, 1), False, 50.0), (3, 10, D(2022, 4, 30), None, None),
        (4, 11, D(2022, 1, 2), True, 10.0), (5, 12, D(2022, 1, 5), None, None), (6, 12, D(2022, 2, 5), True, 7.0),
        (7, 13, D(2022, 1, 9), False, 20.0)], VALUES)


def test_cohorts_carry_spend_over_months_without_orders(spark):
    rows = sorted(customers.customer_cohorts(order_values(spark)).collect())
    # Customer 12 has no lines on its first order, so nobody knows how it was acquired.
    assert [tuple(r) for r in rows] == [
        (D(2022, 1, 1), "organic", 0, 1, 1, 100.0, 20.0, 20.0),
        (D(2022, 1, 1), "promo_acquired", 0, 2, 2, 100.0, 110.0, 55.0),
        (D(2022, 1, 1), "promo_acquired", 1, 2, 1, 50.0, 50.0, 80.0),
        (D(2022, 1, 1), "promo_acquired", 3, 2, 1, 50.0, 0.0, 80.0)]


def test_campaign_payback(spark):
    lines = spark.createDataFrame([
        (1, 1, 2022, 1, 2.0, 60.0, 20.0, "A", 40.0), (1, 2, 2022, 1, 1.0, None, 5.0, "B", 1.0), (1, 1, 2022, 1, 1.0, 10.0, 0.0, "A", None),
        (2, 1, 2022, 2, 1.0, 50.0, None, "A", 40.0), (4, 1, 2022, 1, 1.0, 12.0, 2.0, "A", 5.0), (7, 1, 2022, 1, 1.0, 20.0, 0.0, None, 5.0)], LINES)
    promotions = spark.createDataFrame([("A",), ("B",), ("C",)], "promo_id string")
    rows = {r.promo_id: tuple(r)[1:] for r in campaigns.campaign_payback(promotions, lines, order_values(spark)).collect()}
    assert rows == {"A": (3, 22.0, 192.0 - 22.0 - 125.0, 2, 1, 50.0, 11.0), "B": (1, 5.0, -6.0, 1, 1, 50.0, 5.0),
                    "C": (0, 0.0, 0.0, 0, 0, 0.0, None)}


def test_price_response_finds_the_slope_within_products(spark):
    """Product 1 sells four times as much at half the price; product 2 is dearer, never changes and sells the rest."""
    lines = spark.createDataFrame([
        (1, 1, 2022, 1, 10.0, 100.0, 0.0, None, 1.0), (2, 2, 2022, 1, 90.0, 900.0, 0.0, None, 1.0),
        (3, 1, 2022, 2, 40.0, 60.0, 400.0, None, 1.0), (4, 2, 2022, 2, 60.0, 900.0, 0.0, None, 1.0),
        (5, 1, 2022, 2, 999.0, 9.0, 0.0, None, 1.0), (6, 1, 2022, 2, None, 60.0, 0.0, None, 1.0), (7, 3, 2022, 2, 5.0, 5.0, 0.0, None, 1.0),
        (8, 4, 2022, 2, 5.0, 5.0, 0.0, None, 1.0)], LINES)
    products = spark.createDataFrame([(1, "Casual", 100.0), (2, "Casual", 900.0), (4, "Kids", 5.0)], "product_id long, category string, price double")
    rows = {(r.category, r.scenario_no): r for r in pricing.price_response(lines, products).collect()}
    casual = rows["Casual", 3]
    assert casual.elasticity == pytest.approx(-2) and casual.measured_speed == pytest.approx(4) and casual.product_months == 4
    assert casual.assumed_speed == 4 and 0 < casual.r2 < 1
    assert len(rows) == 6 and rows["Kids", 2].elasticity is None and rows["Kids", 2].measured_speed is None


def test_store_groups(spark):
    daily = "store_id long, date date, revenue double"
    series = spark.createDataFrame([(k, D(2022, 1, day), 10.0 * k) for k in (1, 2, 3) for day in (1, 2)] + [(4, D(2021, 1, 1), 1.0)], daily)
    forecast = spark.createDataFrame([(1, D(2023, 1, 1), 20.0), (2, D(2023, 1, 1), 10.0), (2, D(2024, 1, 1), 99.0), (3, D(2023, 5, 1), 30.0),
                                      (4, D(2023, 1, 1), 1.0)], daily)
    attributes = spark.createDataFrame([(1, "North", " Outlet ", D(2015, 3, 1)), (2, "North", "OUTLET", None), (9, "South", "corner", None)],
                                       SCHEMAS["stores"])
    rows = {(r.dimension, r.value): tuple(r)[2:] for r in stores.store_type_outlook(series, forecast, attributes).collect()}
    assert rows == {("region", "north"): (2, 30.0, 30.0, 0.0), ("region", "unknown"): (1, 30.0, 30.0, 0.0),
                    ("format", "outlet"): (2, 30.0, 30.0, 0.0), ("format", "unknown"): (1, 30.0, 30.0, 0.0),
                    ("opening_year", "2015"): (1, 10.0, 20.0, 100.0), ("opening_year", "unknown"): (2, 50.0, 40.0, pytest.approx(-20.0))}


def test_audit_counts_and_keeps_failing_rows(spark, tmp_path):
    def table(name, rows):
        return spark.createDataFrame([r + (None,) * (len(SCHEMAS[name]) - len(r)) for r in rows], SCHEMAS[name])

    orders = spark.createDataFrame([(1, 10, D(2022, 1, 5), " 10001 "), (2, 99, D(2022, 1, 5), "x"), (3, 10, D(2019, 1, 1), None)],
                                   "order_id long, customer_id long, order_date date, zip string")
    snapshots = spark.createDataFrame([(1, D(2022, 1, 31), 10, 0, 0), (1, D(2022, 2, 28), 12, 5, 3), (1, D(2022, 3, 31), 12, 5, 3),
                                       (1, D(2022, 5, 31), 99, 0, 0)], "product_id long, snapshot_date date, stock_on_hand long, units_received long, units_sold long")
    tables = audit.RawTables(
        orders, table("order_lines", [(1, 1), (1, 1), (7, 2)]),
        table("order_returns", [("R1", 1, 1, D(2022, 1, 4)), ("R2", 1, 2, D(2022, 2, 1)), ("R3", 8, 1, D(2022, 1, 1))]),
        table("order_payments", [(1,), (1,), (5,)]), table("customers", [(10, D(2020, 1, 1))]),
        spark.createDataFrame([(1, 5.0, 6.0), (3, 5.0, None)], "product_id long, price double, cogs double"),
        table("zip_regions", [("10001",)]), snapshots)
    rows = {r.check_name: (r.rows_checked, r.rows_failed, r.failed_pct) for r in audit.data_quality_audit(tables, str(tmp_path)).collect()}
    third = pytest.approx(100 / 3)
    assert rows == {
        "line_order": (3, 1, third), "line_product": (3, 1, third), "payment_order": (3, 1, third), "return_line": (3, 2, pytest.approx(200 / 3)),
        "return_date": (3, 1, third), "order_without_line": (3, 2, pytest.approx(200 / 3)), "order_without_payment": (3, 2, pytest.approx(200 / 3)),
        "order_customer": (3, 1, third), "order_signup": (3, 1, third), "order_zip": (3, 1, third), "product_cost": (2, 1, 50.0),
        "snapshot_balance": (4, 1, 25.0)}
    kept = spark.read.parquet(f"{tmp_path}/failed_rows")
    assert [r.record for r in kept.where("check_name = 'snapshot_balance'").collect()] == [
        '{"product_id":1,"snapshot_date":"2022-03-31","stock_on_hand":12,"units_received":5,"units_sold":3}']


def test_audit_of_clean_and_empty_tables_has_all_checks(spark, tmp_path):
    orders = spark.createDataFrame([], "order_id long, customer_id long, order_date date, zip string")
    empty = {name: spark.createDataFrame([], SCHEMAS[name]) for name in SCHEMAS}
    tables = audit.RawTables(orders, *(empty[n] for n in ("order_lines", "order_returns", "order_payments", "customers", "products",
                                                          "zip_regions", "inventory")))
    rows = audit.data_quality_audit(tables, str(tmp_path)).collect()
    assert {r.check_name for r in rows} == set(audit.CHECKS) and all((r.rows_checked, r.rows_failed, r.failed_pct) == (0, 0, None) for r in rows)
