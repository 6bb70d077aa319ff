"""Relational building blocks and the CSV reader on small hand-made tables."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens.operators import relational as R
from shoplens.sources.tables import read_csv_table


def test_share_rank_and_running_total(spark):
    df = spark.createDataFrame([("a", 1, 2.0), ("a", 2, 6.0), ("b", 1, 0.0)], "g string, k int, v double")
    shares = {(r.g, r.k): r.share_pct for r in R.share_of_total(df, "v", ["g"]).collect()}
    assert shares == {("a", 1): 25.0, ("a", 2): 75.0, ("b", 1): None}
    ranked = R.rank_rows(df, [F.col("v").desc(), F.col("g")]).orderBy("rank").collect()
    assert [r.v for r in ranked] == [6.0, 2.0, 0.0]
    run = R.running_total(df, "v", [F.col("k")], by=["g"]).where(F.col("g") == "a").orderBy("k").collect()
    assert [r.running_total for r in run] == [2.0, 8.0]
    pct = R.pct_change(df, "v", "k", by=["g"]).where(F.col("g") == "a").orderBy("k").collect()
    assert pct[0].pct_change is None and pct[1].pct_change == pytest.approx(2.0)
    norm = R.normalize_by_mean(df, "v", ["g"]).where(F.col("g") == "a").orderBy("k").collect()
    assert [r.norm for r in norm] == [0.5, 1.5]


def test_aligned_ratio_keeps_one_sided_keys(spark):
    a = spark.createDataFrame([(1, 10.0), (2, 5.0)], "m int, num double")
    b = spark.createDataFrame([(1, 4.0), (3, 2.0)], "m int, den double")
    got = {r.m: r.ratio for r in R.aligned_ratio(a, b, ["m"], "num", "den", "ratio").collect()}
    assert got == {1: 2.5, 2: None, 3: None}


def test_lookup_offset_exact_days(spark):
    days = spark.createDataFrame([(1, dt.date(2022, 1, 8)), (1, dt.date(2022, 1, 9))], "k int, date date")
    vals = spark.createDataFrame([(1, dt.date(2022, 1, 1), 3.0), (1, dt.date(2022, 1, 7), 9.0)],
                                 "k int, date date, v double")
    got = {r.date.day: (r.v_lag_7, r.v_lag_1) for r in
           R.lookup_offset(days, vals, ["k"], "date", [7, 1], ["v"], default=1.0).collect()}
    assert got == {8: (3.0, 9.0), 9: (1.0, 1.0)}


def test_lookup_offset_deals_rows_once(spark):
    """Lags come from windows over one key's days, not from a join with a row for every lag; a null key finds nothing."""
    days = spark.createDataFrame([(1, dt.date(2022, 1, 8)), (1, dt.date(2022, 1, 8)), (None, dt.date(2022, 1, 8))], "k int, date date")
    vals = spark.createDataFrame([(1, dt.date(2022, 1, 7), 9.0), (None, dt.date(2022, 1, 7), 5.0)], "k int, date date, v double")
    found = R.lookup_offset(days, vals, ["k"], "date", [1, 2], ["v"], default=1.0)
    assert "Join" not in found._jdf.queryExecution().toString()
    assert {(r.k, r.v_lag_1, r.v_lag_2) for r in found.collect()} == {(1, 9.0, 1.0), (None, 1.0, 1.0)} and found.count() == 2


def test_exists_in_range_and_map_values(spark):
    days = spark.createDataFrame([(dt.date(2022, 1, d),) for d in (1, 5, 10)], "date date")
    ranges = spark.createDataFrame([(dt.date(2022, 1, 4), dt.date(2022, 1, 5)), (dt.date(2022, 1, 10), dt.date(2022, 1, 10))],
                                   "s date, e date")
    kept = sorted(r.date.day for r in R.exists_in_range(days, ranges, "date", "s", "e").collect())
    assert kept == [5, 10]
    df = spark.createDataFrame([("direct",), ("affiliate",)], "src string")
    got = [r.g for r in df.select(R.map_values("src", {"direct": "high"}).alias("g")).collect()]
    assert got == ["high", None]


def test_reindex_gives_null_rows_for_absent_labels(spark):
    df = spark.createDataFrame([("M", 3)], "size string, n int")
    rows = R.reindex(spark, df, "size", ["S", "M"], "pos").collect()
    assert [(r.size, r.n) for r in rows] == [("S", None), ("M", 3)]


def test_csv_reader_nulls_unparseable_values(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "products.csv")
    # Made-up catalogue rows, one with a broken price and an empty cost.
    with open(path, "w") as fh:
        fh.write("product_id,product_name,category,price,cogs\n1,Tee,Casual,100.5,40\n2,Cap,Casual,abc,\n")
    rows = read_csv_table(spark, path, "products").orderBy("product_id").collect()
    assert rows[0].price == 100.5 and rows[0].cogs == 40.0 and rows[0].segment is None
    assert rows[1].price is None and rows[1].cogs is None
