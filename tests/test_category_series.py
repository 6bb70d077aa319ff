"""Daily sales per category from delivered order lines."""

from datetime import date

from shoplens.plans.profit import daily_sales_series

LINES = "product_id long, order_date date, quantity double, unit_price double, discount_amount double, cogs double"


def test_lines_are_added_up_by_category_before_they_move(spark):
    """A shuffle by product and day would move nearly every line once there are many products."""
    day = date(2022, 3, 1)
    lines = spark.createDataFrame([
        (1, day, 2.0, 10.0, 1.0, 4.0), (2, day, 1.0, 5.0, 0.0, None), (1, day, 2.0, 10.0, 1.0, 4.0),
        (3, day, 1.0, 7.0, 0.0, 3.0), (9, day, 1.0, 99.0, 0.0, 50.0)], LINES)
    products = spark.createDataFrame([(1, "Casual"), (2, "Casual"), (3, "Active")], "product_id long, category string")
    series = daily_sales_series(lines, products)
    assert sorted(map(tuple, series.select("category", "date", "revenue", "cogs", "line_count").collect())) == [
        ("Active", day, 7.0, 3.0, 1), ("Casual", day, 45.0, 16.0, 3)]
    optimised = series._jdf.queryExecution().optimizedPlan().toString()
    assert optimised.count("Aggregate") == 1
