"""Streaming upserts: a stopped and restarted stream ends with the batch merge's table."""

import datetime as dt
import os
import tempfile

from shoplens.sources import cleaning
from shoplens.sources.schemas import SCHEMAS
from shoplens.streaming import upsert

from .compare import assert_same_rows


def _order(order_id, status, loaded_hour, zip_code=" 10001"):
    # Made-up order versions for the test.
    return (order_id, 7, dt.date(2022, 1, 3), status, "cod", "mobile", "web", zip_code,
            dt.datetime(2022, 1, 4, loaded_hour, 0, 0))


BATCHES = [
    [_order(1, "created", 1), _order(2, "created", 1), _order(2, "created", 1)],
    [_order(1, "delivered", 5), _order(3, "paid", 2, None)],
    # A late, older version of order 1 must not replace the delivered one.
    [_order(1, "cancelled", 3), _order(2, "shipped", 9), _order(3, "paid", 2, None)],
    [_order(4, "created", 1)],
]


def _write_batches(spark, folder, batches, start):
    for i, rows in enumerate(batches, start=start):
        df = spark.createDataFrame(rows, SCHEMAS["shop_orders"])
        df.coalesce(1).write.parquet(os.path.join(folder, f"batch_{i:03d}"))


def test_restart_gives_same_table_as_one_run(spark):
    work = tempfile.mkdtemp(prefix="run-")
    feed = os.path.join(work, "feed")
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    _write_batches(spark, feed, BATCHES[:2], 0)
    first = upsert.orders_feed_stream(spark, feed, table, ckpt, max_files_per_trigger=1)
    assert first.count() == 3
    _write_batches(spark, feed, BATCHES[2:], 2)
    upsert.orders_feed_stream(spark, feed, table, ckpt, max_files_per_trigger=1)
    again = upsert.orders_feed_stream(spark, feed, table, ckpt, max_files_per_trigger=1)
    everything = spark.createDataFrame([r for b in BATCHES for r in b], SCHEMAS["shop_orders"])
    expected = cleaning.current_orders(everything).toPandas()
    assert_same_rows(again, expected)
    statuses = {r.order_id: r.order_status for r in again.collect()}
    assert statuses == {1: "delivered", 2: "shipped", 3: "paid", 4: "created"}


def test_store_ledger_stream_keeps_latest_report(spark):
    work = tempfile.mkdtemp(prefix="run-")
    feed = os.path.join(work, "feed")
    schema = SCHEMAS["store_daily"]
    day = dt.date(2022, 5, 1)
    # Made-up ledger reports: a restatement arrives first, the stale report after it.
    batches = [[(1, day, 10.0, 5.0, dt.datetime(2022, 5, 20))],
               [(1, day, 8.0, None, dt.datetime(2022, 5, 2)), (2, day, 3.0, 1.0, dt.datetime(2022, 5, 2))]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(feed, f"b{i}"))
    out = upsert.store_daily_stream(spark, feed, os.path.join(work, "t"), os.path.join(work, "c"),
                                    max_files_per_trigger=1)
    got = {(r.store_id, r.revenue) for r in out.collect()}
    assert got == {(1, 10.0), (2, 3.0)}
