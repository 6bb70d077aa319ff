"""Purchase planning from hand-computed stock snapshots, and forecasts that follow changed inputs."""

import datetime as dt

from shoplens.plans import inventory
from shoplens.sources.tables import files_state


def test_purchase_units_follow_season_and_speed(spark, monkeypatch):
    columns = "year int, month int, segment string, units_received long, units_sold long"
    rows = [(2021, 1, "A", 0, 30), (2021, 2, "A", 0, 10), (2022, 11, "A", 24, 5), (2022, 12, "A", 12, 5), (2022, 12, "B", 48, 0)]
    risk = spark.createDataFrame([("A", "fast_lean"), ("B", "slow_heavy")], "segment string, quadrant string")
    monkeypatch.setattr(inventory, "segment_risk_matrix", lambda snapshots, products: risk)
    plan = {r.segment: r for r in inventory.replenishment_plan(spark.createDataFrame(rows, columns), None).collect()}
    # January sold 30 in 2021, when the mean month sold 20.
    assert plan["A"].plan_month == dt.date(2023, 1, 1)
    assert (plan["A"].base_units, plan["A"].season_index, plan["A"].purchase_units) == (3.0, 1.5, 4.5)
    assert (plan["B"].base_units, plan["B"].is_slow, plan["B"].purchase_units) == (4.0, True, 3.0)


def test_rewritten_files_change_the_state(spark, tmp_path):
    root = str(tmp_path)
    spark.range(3).selectExpr("cast(id as int) year").write.parquet(f"{root}/holiday_calendar.parquet")
    before = files_state(spark, root, "holiday_calendar")
    assert before == files_state(spark, root, "holiday_calendar")
    spark.range(3).selectExpr("cast(id as int) year").write.mode("append").parquet(f"{root}/holiday_calendar.parquet")
    assert before != files_state(spark, root, "holiday_calendar")
