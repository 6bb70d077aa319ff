"""Correlation p-values, fitted lines and error metrics on small hand-made inputs."""

import math

import pytest
from pyspark.sql import functions as F

from shoplens.functions.stats import linear_fit, pearson_test, regression_metrics, t_test_p_from_r


@pytest.mark.parametrize("r,n,expected", [
    (0.585, 12, 0.045711), (0.199, 12, 0.535227), (0.5, 7, 0.253170), (0.5, 3, 0.666667),
    (-0.67, 12, 0.017131), (1.0, 5, 0.0), (0.3, 5003, None), (0.0, 40, 1.0),
    # Two standard deviations among a million and a billion pairs: the normal limit, 0.0455003.
    (0.002, 1_000_000, 0.045501), (2 / 1e9 ** 0.5, 10 ** 9, 0.045500),
])
def test_p_value_series(spark, r, n, expected):
    df = spark.createDataFrame([(r, n)], "r double, n long")
    p = df.select(t_test_p_from_r(F.col("r"), F.col("n")).alias("p")).first().p
    if expected is None:
        assert 0.0 <= p < 1e-6
    else:
        assert p == pytest.approx(expected, abs=2e-6)


def test_p_value_null_below_three_pairs(spark):
    df = spark.createDataFrame([(0.5, 2)], "r double, n long")
    assert df.select(t_test_p_from_r(F.col("r"), F.col("n")).alias("p")).first().p is None


def test_pearson_constant_side_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (None, 5.0)], "x double, y double")
    row = pearson_test(df, "x", "y").first()
    assert row.n == 3 and row.r is None and row.p is None and row.slope is None


def test_linear_fit_exact_line(spark):
    df = spark.createDataFrame([(float(x), 2.0 * x + 1.0) for x in range(5)], "x double, y double")
    row = linear_fit(df, "x", "y").first()
    assert row.slope == pytest.approx(2.0) and row.intercept == pytest.approx(1.0)
    assert row.r2 == pytest.approx(1.0) and row.resid_sd == pytest.approx(0.0, abs=1e-9)


def test_regression_metrics_against_hand_values(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 5.0), (None, 1.0)], "a double, p double")
    row = regression_metrics(df, "a", "p").first()
    assert row.n == 3
    assert row.rmse == pytest.approx(math.sqrt((1 + 0 + 4) / 3))
    assert row.mae == pytest.approx(1.0)
    assert row.r2 == pytest.approx(1 - 5 / 2)
