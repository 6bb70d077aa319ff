"""Factorisation machines: learning of products, and sums that don't depend on the number of tasks."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import FMRegressor

from shoplens.operators import factorization


@pytest.fixture(scope="module")
def rows(spark):
    x = np.random.default_rng(5).standard_normal((600, 3))
    return spark.createDataFrame([(i, Vectors.dense(v), float(1 + v[0] + 2 * v[1] * v[2])) for i, v in enumerate(x)],
                                 ["id", "dense_x", "y"]).cache()


def test_learns_products_of_features(rows):
    model = factorization.fit(rows, "y", ["id"], factorization.Settings(size=4, steps=1500))
    scored = model.transform(rows).toPandas()
    assert np.abs(scored.prediction - scored.y).mean() < 0.2 < scored.y.std()


def test_tasks_do_not_change_the_model(rows):
    settings = factorization.Settings(steps=20)
    one, three = (factorization.fit(rows, "y", ["id"], settings, rows_per_task=n) for n in (600, 200))
    assert one.bias == pytest.approx(three.bias) and np.allclose(one.weights, three.weights)


def test_gradient_is_the_slope_of_the_error():
    rng = np.random.default_rng(6)
    x, y, w = rng.standard_normal((20, 3)), rng.standard_normal(20), rng.standard_normal(10)

    def model(v):
        return factorization.FactorizationMachine(v[0], v[1:].reshape(3, 3))

    slopes = [(((model(w + d).predict(x) - y) ** 2).sum() - ((model(w - d).predict(x) - y) ** 2).sum()) / 4e-5
              for d in 1e-5 * np.eye(10)]
    assert np.allclose(model(w).gradient(x, y), slopes, rtol=1e-4, atol=1e-4)


def test_same_model_as_spark_ml(rows):
    model = factorization.fit(rows, "y", ["id"], factorization.Settings(size=4, steps=30))
    own = FMRegressor(featuresCol="dense_x", labelCol="y", factorSize=4, stepSize=0.01, maxIter=30, solver="adamW",
                      regParam=1e-4, tol=0.0, seed=42).fit(rows)
    assert model.bias == pytest.approx(own.intercept)
    assert np.allclose(model.weights, np.column_stack([own.linear.toArray(), own.factors.toArray()]), atol=1e-9)
