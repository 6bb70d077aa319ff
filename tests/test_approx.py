"""The approximate median gap lies within the promised rank error of the exact one."""

import numpy as np

from shoplens import queries
from shoplens.plans import questions


def test_approx_median_rank_error(spark, root_sf001):
    exact = queries.median_order_gap(spark, root_sf001).first()
    approx = queries.median_order_gap_approx(spark, root_sf001).first()
    assert approx.gap_count == exact.gap_count
    # Brute force: every gap, from a window over all current orders.
    orders = queries.current_orders(spark, root_sf001).toPandas().sort_values(["customer_id", "order_date"])
    dates = orders["order_date"].map(lambda d: d.toordinal())
    gaps = dates.groupby(orders["customer_id"]).diff().dropna().to_numpy()
    assert len(gaps) == exact.gap_count
    assert np.median(gaps) == exact.median_gap_days
    lo, hi = np.percentile(gaps, [49.9, 50.1], method="lower"), np.percentile(gaps, [50.1], method="higher")[0]
    assert lo[0] <= approx.median_gap_days <= hi
    assert approx.median_gap_days in set(gaps)


def test_many_orders_on_one_day_are_counted(spark):
    """A made-up guest account with most of all orders on two days: nine gaps of 0 and some between days."""
    days = ["2022-01-01"] * 6 + ["2022-01-08"] * 5
    others = [(k, day) for k in range(1, 9) for day in ("2022-02-01", f"2022-02-{k + 1:02d}")]
    orders = spark.createDataFrame([(0, day) for day in days] + others, "customer_id long, order_date string")
    dated = orders.selectExpr("customer_id", "cast(order_date as date) order_date")
    assert tuple(questions.median_order_gap_approx(dated).first()) == (18, 0.0)
    assert tuple(questions.median_order_gap_approx(dated.where("customer_id > 4")).first()) == (4, 6.0)
    assert tuple(questions.median_order_gap_approx(dated.where("false")).first()) == (0, None)
