"""Hand-computed balances, campaign rules, known revenue, product pairs and missed sales."""

import datetime as dt

from shoplens.plans import campaigns, inventory, orders

D, T = dt.date, dt.datetime
LINES = ("order_id long, product_id long, quantity double, unit_price double, discount_amount double, promo_id string, "
         "promo_id_2 string, bad_fields int")


def lines(spark, *rows):
    return spark.createDataFrame(list(rows), LINES)


def test_each_order_gets_the_first_state_that_applies(spark):
    current = spark.createDataFrame([(k, "cancelled" if k in (4, 5) else "delivered") for k in range(1, 9)], "order_id long, order_status string")
    goods = lines(spark, *[(k, 1, 2.0, 50.0, 10.0, None, None, 0) for k in (1, 2, 3, 6, 7, 9)], (8, 1, None, 5.0, 0.0, None, None, 1))
    payments = spark.createDataFrame([(1, 45.0), (1, 45.0), (2, 91.5), (3, 10.0), (4, 90.0), (5, 90.0), (6, 90.9), (7, None)],
                                     "order_id long, payment_value double")
    returns = spark.createDataFrame([(3, 20.0), (5, 90.0)], "order_id long, refund_amount double")
    states = {r.order_id: r.state for r in orders.payment_reconciliation(current, goods, payments, returns).collect()}
    assert states == {1: "settled", 2: "overpaid", 3: "over_refunded", 4: "refund_due", 5: "settled", 6: "settled",
                      7: "unreadable", 8: "unreadable", 9: "unknown_order"}


def test_revenue_is_known_from_the_arrival_of_each_version(spark):
    """Order 1 is delivered a week late, order 2 is cancelled a month later, order 3 moves to February."""
    feed = spark.createDataFrame([
        (1, D(2022, 1, 5), "shipped", T(2022, 1, 6)), (1, D(2022, 1, 5), "delivered", T(2022, 2, 5)), (1, D(2022, 1, 5), "delivered", T(2022, 2, 5)),
        (2, D(2022, 1, 9), "delivered", T(2022, 1, 31, 23)), (2, D(2022, 1, 9), "cancelled", T(2022, 3, 3)),
        (3, D(2022, 1, 31), "delivered", T(2022, 2, 1)), (3, D(2022, 2, 1), "delivered", T(2022, 2, 20))],
        "order_id long, order_date date, order_status string, loaded_at timestamp")
    goods = lines(spark, *[(k, 1, 1.0, 100.0 * k, 0.0, None, None, 0) for k in (1, 2, 3)])
    rows = sorted(tuple(r) for r in orders.revenue_completeness(feed, goods).collect())
    # The last row arrived on 3 March; a version that arrives at the very moment isn't known yet.
    assert rows == [(D(2022, 1, 1), 0, 2, 200.0, 100.0, 200.0), (D(2022, 1, 1), 7, 3, 600.0, 100.0, 600.0),
                    (D(2022, 1, 1), 30, 2, 100.0 + 200.0, 100.0, 300.0), (D(2022, 2, 1), 0, 1, 300.0, 300.0, 100.0)]


def test_pairs_of_products_by_shared_orders(spark):
    baskets = {1: (1, 2, 2), 2: (1, 2), 3: (1, 3), 4: (1,), 5: (4,)}
    rows = lines(spark, *[(o, p, 1.0, 1.0, 0.0, None, None, 0) for o, products in baskets.items() for p in products])
    assert [tuple(r) for r in orders.products_bought_together(rows, 2).collect()] == [(1, 2, 2, 4, 2, 0.5, 1.0, 2 * 5 / (4 * 2))]


def test_discounts_against_a_campaigns_terms(spark, tmp_path):
    promotions = spark.createDataFrame([
        ("A", D(2022, 1, 1), D(2022, 1, 31), None, 0.0, 1, "percentage", 10.0), ("B", D(2022, 2, 1), D(2022, 2, 9), "Formal", 500.0, 0, "fixed", 5.0)],
        "promo_id string, start_date date, end_date date, applicable_category string, min_order_value double, stackable_flag int, "
        "promo_type string, discount_value double")
    current = spark.createDataFrame([(k, D(2022, 1, 31), "delivered") for k in (1, 2, 3, 4)] + [(5, D(2023, 1, 1), "paid")],
                                    "order_id long, order_date date, order_status string")
    products = spark.createDataFrame([(1, "Casual")], "product_id long, category string")
    sold = lines(spark, (1, 1, 1.0, 100.0, 11.0, "A", "A", 0), (2, 1, 1.0, 100.0, 11.5, None, "A", 0), (3, 1, 1.0, 100.0, 16.0, "A", "B", 0),
                 (4, 2, None, 100.0, 99.0, "B", "X", 1), (5, 1, 1.0, 1.0, 1.0, "X", None, 0))
    broken = campaigns.broken_promo_rules(sold, current, products, promotions)
    found = {(r.promo_id, r.rule): tuple(r)[2:] for r in campaigns.promo_rule_audit(broken, str(tmp_path)).collect()}
    assert found == {("A", "amount"): (1, 1, 11.5), ("A", "stacking"): (1, 1, 16.0), ("B", "stacking"): (2, 2, 115.0),
                     ("B", "dates"): (2, 2, 115.0), ("B", "category"): (1, 1, 16.0), ("B", "min_order"): (1, 1, 16.0),
                     ("X", "unknown"): (1, 1, 99.0)}


def test_sales_lost_on_days_without_stock(spark):
    snapshots = spark.createDataFrame([(1, "Casual", 2022, 2, 18, 10, 1), (2, "Casual", 2022, 2, 0, 28, 0), (3, "Casual", 2022, 2, 5, 14, 0), (9, "Casual", 2022, 2, 7, 1, 0)],
                                      "product_id long, category string, year int, month int, units_sold long, stockout_days int, overstock_flag int")
    products = spark.createDataFrame([(1, 10.0), (2, 10.0), (3, 2.0)], "product_id long, price double")
    row = inventory.stockout_lost_sales(snapshots, products).first()
    assert tuple(row) == ("Casual", 2022, 2, 190.0, 15.0, 110.0, 100.0, 1, 100 * 110 / 300)
