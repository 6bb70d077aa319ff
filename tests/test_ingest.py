"""Batch upserts into current tables, typed-line quarantine and the data inventory."""

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens import queries
from shoplens.sources import cleaning, ingest
from shoplens.sources.schemas import SCHEMAS

from .compare import assert_same_rows


def test_upsert_in_parts_equals_one_merge(spark, root_sf001):
    feed = spark.read.schema(SCHEMAS["shop_orders"]).parquet(os.path.join(root_sf001, "shop_orders.parquet"))
    early = feed.where(F.col("loaded_at") < F.lit(dt.datetime(2018, 1, 1)))
    late = feed.where(F.col("loaded_at") >= F.lit(dt.datetime(2018, 1, 1)))
    table = os.path.join(tempfile.mkdtemp(prefix="run-"), "current_orders")
    ingest.merge_current_orders(spark, late, table)
    ingest.merge_current_orders(spark, early, table)
    again = ingest.merge_current_orders(spark, feed, table)
    assert_same_rows(again, cleaning.current_orders(feed).toPandas())


def test_store_ledger_upsert_applies_restatements(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="run-"), "ledger")
    day = dt.date(2022, 3, 1)
    # Made-up ledger reports for one store and day.
    first = spark.createDataFrame([(1, day, 5.0, 2.0, dt.datetime(2022, 3, 2))], SCHEMAS["store_daily"])
    restated = spark.createDataFrame([(1, day, 7.0, None, dt.datetime(2022, 4, 2))], SCHEMAS["store_daily"])
    ingest.merge_store_ledger(spark, first, table)
    rows = ingest.merge_store_ledger(spark, restated, table).collect()
    assert [(r.revenue, r.cogs) for r in rows] == [(7.0, None)]
    rows = ingest.merge_store_ledger(spark, first, table).collect()
    assert [(r.revenue, r.cogs) for r in rows] == [(7.0, None)]


def test_typed_lines_job_writes_quarantine(spark, root_odd):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "lines")
    typed = queries.typed_order_lines(spark, root_odd, out=out)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert typed.where(F.col("bad_fields") > 0).count() == quarantine.count() > 0
    raw = spark.read.parquet(os.path.join(root_odd, "order_lines.parquet"))
    assert typed.count() == raw.count()
    assert dict(quarantine.dtypes)["quantity"] == "string"


def test_upsert_rewrites_only_touched_buckets(spark):
    from shoplens.sources import snapshots
    table = os.path.join(tempfile.mkdtemp(prefix="run-"), "orders")
    schema = SCHEMAS["shop_orders"]

    def order(oid, status, hour):
        # Made-up order versions in two id ranges.
        return (oid, 1, dt.date(2022, 1, 1), status, None, None, None, None, dt.datetime(2022, 1, 1, hour))

    first = spark.createDataFrame([order(5, "created", 1), order(250_000, "created", 1)], schema)
    ingest.merge_current_orders(spark, first, table)
    second = spark.createDataFrame([order(7, "paid", 2), order(5, "delivered", 3)], schema)
    rows = {r.order_id: r.order_status for r in ingest.merge_current_orders(spark, second, table).collect()}
    assert rows == {5: "delivered", 7: "paid", 250_000: "created"}
    folders = snapshots.current_folders(spark, table)
    assert sorted(re.search(r"version=(\d+)", f)[1] for f in folders) == ["0000000001", "0000000002"]


def test_merge_that_dies_half_way_loses_no_row(spark, monkeypatch):
    """Its data is partly there, but readers and the next merge go by finished versions."""
    from shoplens.sources import snapshots
    table = os.path.join(tempfile.mkdtemp(prefix="run-"), "orders")
    # Made-up orders of one id range.
    orders = {k: (k, 1, dt.date(2022, 1, 1), "paid", None, None, None, None, dt.datetime(2022, 1, 1)) for k in (1, 2, 3)}
    merge = lambda *ids: ingest.merge_current_orders(spark, spark.createDataFrame([orders[k] for k in ids], SCHEMAS["shop_orders"]), table)
    merge(1)

    def lose_rows(*args):
        return cleaning.latest_version(*args).where("order_id > 1").withColumn("zip", F.raise_error(F.lit("executor lost")).cast("string"))

    with monkeypatch.context() as broken:
        broken.setattr(snapshots, "latest_version", lose_rows)
        with pytest.raises(Exception, match="executor lost"):
            merge(2)
    # As if some files of the dead merge had moved into place.
    spark.createDataFrame([orders[2]], SCHEMAS["shop_orders"]).write.parquet(f"{table}/data/version=0000000002/dead/bucket=0")
    assert [r.order_id for r in snapshots.read_current(spark, table, SCHEMAS["shop_orders"]).collect()] == [1]
    assert sorted(r.order_id for r in merge(3).collect()) == [1, 3]
