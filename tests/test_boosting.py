"""Boosted trees: early stopping, missing values and independence of the number of tasks."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import boosting
from shoplens.operators.task_sums import task_count


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    x = rng.random((900, 3))
    x[::7, 2] = np.nan
    y = 3 * (x[:, 0] > 0.5) + np.isnan(x[:, 2]) + 0.3 * rng.standard_normal(900)
    data = [(i, x[i].tolist(), float(y[i]), i % 4 == 0) for i in range(900)]
    return spark.createDataFrame(data, "id long, tree_x array<double>, y double, held boolean").cache()


def _arrays(df):
    got = df.orderBy("id").toPandas()
    return np.stack(got.tree_x.to_list()), got.y.to_numpy()


def test_stops_at_the_best_holdout_round(rows):
    """The kept trees are those that a run without stopping would choose by the same rule."""
    full = boosting.fit(rows, "y", "held", ["id"], boosting.Settings(n_trees=200, learning_rate=0.2))
    stopped = boosting.fit(rows, "y", "held", ["id"], boosting.Settings(n_trees=200, learning_rate=0.2, patience=10))
    assert full.n_trees == 200
    x, y = _arrays(rows.where("held"))
    best, best_at = float("inf"), 0
    for k in range(1, 201):
        part = boosting.BoostedTrees(full.base, full.feature[:k], full.threshold[:k], full.leaf[:k], full.gain)
        loss = ((part.predict(x) - y) ** 2).sum()
        if loss < best:
            best, best_at = loss, k
        elif k - best_at >= 10:
            break
    assert stopped.n_trees == best_at < 200
    assert np.allclose(stopped.leaf, full.leaf[:best_at])


def test_learns_steps_and_missing_values(rows):
    model = boosting.fit(rows, "y", "held", ["id"], boosting.Settings(n_trees=100, learning_rate=0.1))
    at = np.array([[0.2, 0.5, 0.5], [0.8, 0.5, 0.5], [0.2, 0.5, np.nan], [0.8, 0.5, np.nan]])
    assert np.allclose(model.predict(at), [0, 3, 1, 4], atol=0.5)
    assert model.gain.argmax() == 0 and model.gain.argmin() == 1
    scored = model.transform(rows).orderBy("id").toPandas().prediction
    assert np.allclose(scored, model.predict(_arrays(rows)[0]))


def test_tasks_do_not_change_the_model(rows):
    settings = boosting.Settings(n_trees=2, max_depth=2)
    one = boosting.fit(rows, "y", "held", ["id"], settings)
    three = boosting.fit(rows, "y", "held", ["id"], settings, rows_per_task=300)
    assert np.array_equal(one.feature, three.feature) and np.array_equal(one.threshold, three.threshold)
    assert np.allclose(one.leaf, three.leaf)


def test_constant_label_and_no_holdout(spark):
    df = spark.range(50).select("id", F.array(F.col("id").cast("double")).alias("tree_x"), F.lit(2.0).alias("y"),
                                F.lit(False).alias("held"))
    model = boosting.fit(df, "y", "held", ["id"], boosting.Settings(n_trees=5, patience=2))
    assert model.n_trees == 5 and np.allclose(model.predict(np.array([[1.0], [np.nan]])), 2.0)
    with pytest.raises(ValueError):
        boosting.fit(df.where("id < 0"), "y", "held", ["id"], boosting.Settings())


def test_tasks_add_up_many_times_a_second(rows):
    """Forty trees over three tasks need some 200 sums; at one a second they took minutes."""
    started = time.perf_counter()
    boosting.fit(rows, "y", "held", ["id"], boosting.Settings(n_trees=40), rows_per_task=300)
    assert time.perf_counter() - started < 60


def test_many_rows_take_few_passes(monkeypatch):
    """Features of one day are added up together, and of a split node only the smaller half; the trees stay the same."""
    rng = np.random.default_rng(5)
    n, bincount, added = 100_000, np.bincount, []
    day = rng.integers(0, 2000, n)
    codes = np.stack([rng.integers(0, 64, 2000)[day] for _ in range(8)] + [rng.integers(0, 64, n) for _ in range(2)], axis=1)
    y = np.sin(codes[:, 0] / 9) + codes[:, 8] / 64 * codes[:, 3] / 64 + 0.1 * rng.standard_normal(n)

    def counted(cells, *args, **kwargs):
        added.append(len(cells))
        return bincount(cells, *args, **kwargs)

    def trees():
        added.clear()
        grown = list(boosting.grow(codes.astype(np.uint8), y, day % 10 == 0, [np.arange(63.0)] * 10,
                                   boosting.Settings(n_trees=5), lambda sums: sums))
        return grown, sum(added)

    monkeypatch.setattr(np, "bincount", counted)
    fast, few = trees()
    assert few < 5 * 5 * 10 * n  # half of what one pass a feature, level and tree takes for sums and counts
    monkeypatch.setattr(boosting, "MANY_ROWS", n + 1)
    plain, many = trees()
    assert few < many / 3
    assert [t["feature"] for t in fast] == [t["feature"] for t in plain]
    assert [t["threshold"] for t in fast] == [t["threshold"] for t in plain]
    assert np.allclose([t["leaf"] for t in fast], [t["leaf"] for t in plain])


def test_rows_are_counted_once_for_all_first_splits(monkeypatch):
    """Every tree starts from the same rows, so a new tree adds up only their residuals."""
    rng = np.random.default_rng(6)
    n, bincount, counted = 2000, np.bincount, []
    codes, y = rng.integers(0, 64, (n, 3)).astype(np.uint8), rng.random(n)

    def watched(cells, weights=None, minlength=0):
        counted.append(len(cells) if weights is None else 0)
        return bincount(cells, weights, minlength)

    def rows_counted(n_trees):
        counted.clear()
        settings = boosting.Settings(n_trees=n_trees, max_depth=1)
        list(boosting.grow(codes, y, np.zeros(n, bool), [np.arange(63.0)] * 3, settings, lambda sums: sums))
        return sum(counted)

    monkeypatch.setattr(np, "bincount", watched)
    assert rows_counted(5) == rows_counted(1) > 0


def test_models_trained_side_by_side_share_the_cores(rows):
    """900 rows on four cores: a task gets no more rows than allowed, even where that takes all cores."""
    assert [task_count(rows, 100, fits) for fits in (1, 2, 3, 6)] == [4, 2, 1, 1]
    assert task_count(rows, 500) == 2
    assert task_count(rows, 100, 6, most_rows=300) == 3


def test_scores_follow_each_tree_from_its_root():
    """Trees of random splits, some without one, score as a walk down every tree does."""
    rng = np.random.default_rng(7)
    feature, threshold = rng.integers(0, 4, (30, 31)), rng.integers(0, 10, (30, 31)) / 10
    threshold[rng.random((30, 31)) < 0.2] = np.inf
    model = boosting.BoostedTrees(0.5, feature, threshold, rng.random((30, 32)), np.zeros(4))
    x = rng.integers(0, 11, (200, 4)) / 10
    x[::5, 1] = np.nan
    expected = []
    for row in np.where(np.isnan(x), np.inf, x):
        score = 0.5
        for tree in range(30):
            node = 0
            while node < 31:
                node = 2 * node + 1 + (row[feature[tree, node]] > threshold[tree, node])
            score += model.leaf[tree, node - 31]
        expected.append(score)
    assert np.array_equal(model.predict(x), expected)
    assert len(model.predict(x[:0])) == 0


def test_a_new_tree_takes_its_first_sums_from_the_tree_before(monkeypatch):
    """All rows' residuals are added up once; each tree then lowers them by what its leaves predict."""
    rng = np.random.default_rng(8)
    n, bincount, weighted = 60_000, np.bincount, []
    codes, y = rng.integers(0, 64, (n, 3)).astype(np.uint8), rng.random(n)

    def watched(cells, weights=None, minlength=0):
        weighted.append(len(cells) if weights is not None and len(cells) > 2 * boosting.CELLS else 0)
        return bincount(cells, weights, minlength)

    def rows_weighted(n_trees):
        weighted.clear()
        settings = boosting.Settings(n_trees=n_trees, max_depth=1)
        list(boosting.grow(codes, y, np.zeros(n, bool), [np.arange(63.0)] * 3, settings, lambda sums: sums))
        return sum(weighted)

    monkeypatch.setattr(np, "bincount", watched)
    assert rows_weighted(5) == rows_weighted(1) > 0


def test_features_of_one_day_share_a_bundle_wherever_they_stand():
    """A feature that would fill the bundle of the calendar features early is put elsewhere."""
    rng = np.random.default_rng(9)
    day = rng.integers(0, 2000, 50_000)
    calendar = rng.integers(0, 64, (3, 2000))[:, day]
    codes = np.stack([calendar[0], rng.integers(0, 40, len(day)), *calendar[1:], rng.integers(0, 64, len(day))])
    assert len(boosting.bundles(codes)) == 3
    assert len(boosting.bundles(codes, order=boosting.bundling_order(codes))) == 2
