"""Laws of the forecast ensemble, calibration and explanations on the store ledgers."""

import math
import os
from dataclasses import replace

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from shoplens import queries
from shoplens.plans import explain, forecast, models
from shoplens.sources import cleaning
from shoplens.sources.tables import Tables

# A small tree budget keeps the test quick; the laws do not depend on it.
SPEC = models.EnsembleSpec(n_trees=15, fm_iterations=60, huber_iterations=8)


@pytest.fixture(scope="module")
def ctx(spark, root_sf001):
    t = Tables(spark, root_sf001)
    series = cleaning.store_daily_current(t.store_daily)
    c = forecast.prepare_forecast(spark, series, t.holiday_calendar, t.promotions, "store_id", SPEC,
                                  cache_token=f"test:{root_sf001}")
    return t, c


def test_member_predictions_are_finite_and_in_range(ctx):
    _, c = ctx
    preds = models.member_predictions(c.ensemble).collect()
    assert preds and all(math.isfinite(r.prediction) for r in preds)
    by_member = {}
    for r in preds:
        by_member.setdefault(r.member, []).append(r.prediction)
    assert min(by_member["log_boosted"]) > -1
    assert min(by_member["sqrt_boosted"]) >= 0
    assert min(by_member["tweedie"]) > 0
    assert min(min(by_member[m]) for m in ("boosted", "huber", "dense_small", "dense_large")) >= 0


def test_no_member_predicts_sales_below_nothing(spark):
    row = spark.createDataFrame([(-0.5,)], "raw double").select(*(models.map_back(m, F.col("raw")).alias(m) for m in ("huber", "dense_small"))).first()
    assert tuple(row) == (0.0, 0.0)


def test_boosted_beats_mean_on_holdout(ctx):
    _, c = ctx
    ens = c.ensemble
    rows = ens.train.where(F.col("is_validation") & F.col("revenue_label").isNotNull())
    scored = models.raw_output(ens, rows, "revenue", "boosted")
    train_mean = ens.train.where(~F.col("is_validation")).agg(F.avg("revenue_label")).first()[0]
    mae = scored.agg(F.avg(F.abs(F.col("raw") - F.col("revenue_label"))).alias("m"),
                     F.avg(F.abs(F.lit(train_mean) - F.col("revenue_label"))).alias("b")).first()
    assert mae.m < mae.b


def test_calibrated_mean_equals_anchor_mean(ctx):
    t, c = ctx
    cal = forecast.calibrated(c, t.holiday_calendar)
    anc = forecast.anchor(c, t.holiday_calendar)
    a = cal.groupBy("store_id").agg(F.avg("revenue").alias("r"), F.avg("cogs").alias("c"), F.count("*").alias("n"))
    b = anc.groupBy("store_id").agg(F.avg("revenue_anchor").alias("ar"), F.avg("cogs_anchor").alias("ac"))
    for row in a.join(b, "store_id").collect():
        assert row.n == 548
        assert row.r == pytest.approx(row.ar, rel=1e-9) and row.c == pytest.approx(row.ac, rel=1e-9)


def test_holdout_metrics_follow_from_forecast(ctx):
    _, c = ctx
    rows = {r.measure: r for r in forecast.holdout(c).collect()}
    assert set(rows) == {"revenue", "cogs"}
    assert all(r.n > 300 and r.rmse >= r.mae > 0 for r in rows.values())


def test_tree_importance_shares_sum_to_one(spark, ctx):
    _, c = ctx
    imp = explain.tree_importance(spark, c.ensemble)
    sums = imp.groupBy("measure", "member").agg(F.sum("importance").alias("s"), F.min("importance").alias("lo"))
    for r in sums.collect():
        assert r.s == pytest.approx(1.0) and r.lo >= 0


def test_shapley_values_add_up(ctx):
    _, c = ctx
    ens = c.ensemble
    n, bg = 40, 8
    atts = explain.shapley_attributions(ens, n=n, seed=42, background=bg)
    totals = atts.groupBy("measure", "member", "store_id", "date").agg(F.sum("attribution").alias("s"),
                                                                        F.count("*").alias("k"))
    history = ens.features.where(F.col("is_history"))
    sample = explain.seeded_sample(history, n, 42, "store_id")
    background = explain.seeded_sample(history, bg, 43, "store_id")
    for member in models.TREE_MEMBERS:
        out = models.raw_output(ens, sample, "revenue", member).select("store_id", "date", "raw")
        base = models.raw_output(ens, background, "revenue", member).agg(F.avg("raw")).first()[0]
        got = totals.where((F.col("measure") == "revenue") & (F.col("member") == member))
        rows = got.join(out, ["store_id", "date"]).collect()
        assert len(rows) == n
        for r in rows:
            assert r.k == 12
            assert r.s == pytest.approx(r.raw - base, abs=1e-9)


def test_permutation_importance_is_non_negative(ctx):
    _, c = ctx
    rows = explain.permutation_importance(c.ensemble, repeats=2).collect()
    assert len(rows) == 2 * 2 * 18
    assert all(r.importance >= -1e-12 and r.importance_sd >= 0 for r in rows)


def test_permutation_importance_of_used_and_ignored_features(spark, ctx):
    """A member made to look at the weekday alone loses all by its shuffling and nothing by any other."""
    _, c = ctx
    names = explain.dense_features("revenue")
    rows = [(Vectors.dense([float(k == names.index("dw_s")) * x for k in range(len(names))]), 3.0 * x)
            for x in (-2.0, -1.0, 0.0, 1.0, 2.0)]
    weekday_only = LinearRegression(featuresCol="dense_x", labelCol="y").fit(spark.createDataFrame(rows, ["dense_x", "y"]))
    blind = replace(c.ensemble, models={(m, member): weekday_only for m in models.MEASURES for member in models.MEMBERS})
    found = {(r.measure, r.member, r.feature): r.importance for r in explain.permutation_importance(blind).collect()}
    for (_, _, feature), importance in found.items():
        # Two independent draws differ by twice the variance.
        assert importance == (pytest.approx(2, abs=0.25) if feature == "dw_s" else pytest.approx(0, abs=1e-12))


def test_forecast_job_writes_csv(spark, ctx, tmp_path):
    t, _ = ctx
    series = cleaning.store_daily_current(t.store_daily)
    out = str(tmp_path / "job")
    result = forecast.run_daily_forecast(spark, series, t.holiday_calendar, t.promotions, "store_id", out,
                                         SPEC, cache_token=f"test:{os.environ['TEST_DATA_DIR']}/sf0.01")
    assert result.count() == 548 * series.select("store_id").distinct().count()
    header = open(next((tmp_path / "job" / "forecast").glob("part-*.csv"))).readline().strip()
    assert header == "store_id,Date,Revenue,COGS"


def test_registered_queries_train_every_tree(spark, root_sf001):
    queries.log_boosted_forecaster(spark, root_sf001)
    _, c = queries._store_context(spark, root_sf001)
    fitted = {k for k, _ in c.ensemble.models.items()}
    assert fitted == {("revenue", "log_boosted"), ("cogs", "log_boosted")}
    assert all(c.ensemble.models[k].n_trees == 1000 for k in fitted)


def test_attribution_summary_follows_from_attributions(ctx):
    _, c = ctx
    atts = explain.shapley_attributions(c.ensemble, n=20, background=4).checkpoint()
    rows = atts.toPandas()
    rows["size"] = rows.attribution.abs()
    expected = rows.groupby(["measure", "member", "feature"])["size"].mean()
    summary = explain.attribution_summary(atts)
    got = summary.toPandas()
    assert len(got) == len(expected) == 2 * 3 * 12
    for _, group in got.groupby(["measure", "member"]):
        order = group.sort_values(["mean_abs_attribution", "feature"], ascending=[False, True])
        assert list(order["rank"]) == list(range(1, 13)) and list(order.is_top) == [True] + [False] * 11
    for r in got.itertuples():
        assert r.mean_abs_attribution == pytest.approx(expected[(r.measure, r.member, r.feature)])
    assert explain.top_feature_dependence(atts, summary, "store_id").count() == 2 * 3 * 20


def test_ensemble_beats_flat_level_on_holdout(ctx):
    _, c = ctx
    ens = forecast.ensemble(c)
    actual = c.series.where(F.year("date") == 2022)
    level = actual.groupBy("store_id").agg(F.avg("revenue").alias("lvl"))
    pairs = ens.join(actual.select("store_id", "date", F.col("revenue").alias("a")), ["store_id", "date"]) \
        .join(level, "store_id")
    row = pairs.agg(F.avg(F.abs(F.col("revenue") - F.col("a"))).alias("m"),
                    F.avg(F.abs(F.col("lvl") * 1.0 - F.col("a"))).alias("flat")).first()
    assert row.m < row.flat


def test_category_forecast_job(spark, root_sf001, tmp_path):
    from shoplens.plans import profit
    t = Tables(spark, root_sf001)
    lines = profit.delivered_lines(cleaning.typed_order_lines(t.order_lines),
                                   cleaning.current_orders(t.shop_orders), t.products)
    series = profit.daily_sales_series(lines, t.products)
    out = str(tmp_path / "cat")
    result = forecast.run_daily_forecast(spark, series, t.holiday_calendar, t.promotions, "category", out, SPEC)
    counts = {r.category: r.n for r in result.groupBy("category").agg(F.count("*").alias("n")).collect()}
    assert counts and set(counts.values()) == {548}
    assert all(math.isfinite(r.revenue) and math.isfinite(r.cogs) for r in result.collect())
    header = open(next((tmp_path / "cat" / "forecast").glob("part-*.csv"))).readline().strip()
    assert header == "category,Date,Revenue,COGS"


def one_feature_rows(spark, labels):
    return spark.createDataFrame([(Vectors.dense([float(k)]), float(y)) for k, y in enumerate(labels)], ["dense_x", "y"])


def test_huber_member_withstands_outliers(spark):
    """Of forty days on a line of slope 1, three are made up to be far off; least squares follows them."""
    labels = [1000.0 if k in (35, 37, 39) else k for k in range(40)]
    rows = one_feature_rows(spark, labels)
    robust = models._fit_huber(rows, "y", models.EnsembleSpec(huber_iterations=60))
    plain = LinearRegression(featuresCol="dense_x", labelCol="y").fit(rows)
    assert robust.coefficients[0] == pytest.approx(1, abs=0.1) and plain.coefficients[0] > 5


def test_negative_days_are_reported(ctx):
    _, c = ctx
    changed = c.ensemble.train.withColumn("revenue_label", F.when(F.dayofyear("date") == 7, -1.0).otherwise(F.col("revenue_label")))
    own = replace(c.ensemble, train=changed, models={})
    days = changed.where("revenue_label < 0 and not is_validation").count()
    with pytest.warns(UserWarning, match=f"^{days} days with negative revenue"):
        own.fit(["tweedie"])
