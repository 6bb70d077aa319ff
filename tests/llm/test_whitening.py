"""Whitening against numpy's own eigenvalues, and on odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import queries, whitening


@pytest.mark.parametrize("matrix", [
    np.diag([3.0, 3.0, 3.0, 1.0, 0.0]), np.ones((6, 6)), np.zeros((3, 3)), np.array([[2.0]]), np.eye(7),
    np.cov(np.random.default_rng(3).normal(size=(40, 500))), np.diag([1e9, 1.0, 1e-9])])
def test_components_are_eigenvectors(matrix):
    values, vectors = whitening.principal_components(matrix, 16)
    every = np.linalg.eigvalsh(matrix)[::-1][:16]
    assert np.allclose(values, every[every > 1e-11 * np.trace(matrix)], rtol=1e-9)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-10)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * np.trace(matrix) + 1e-300)


def expected(vectors: list[list[float]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct whole vectors, their covariance, and all whole vectors."""
    whole = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(int) + 1_000_000
    distinct = np.unique(whole, axis=0)
    return distinct, np.cov(distinct.T, bias=True), whole


def test_whitened_rows_equal_numpy(spark):
    numbers = np.random.default_rng(7)
    vectors = (numbers.normal(size=(300, 20)) @ np.diag(np.linspace(0.1, 2, 20))).tolist() + [[0.5] * 20] * 150
    rows = [(k, v, 1.0) for k, v in enumerate(vectors)]
    odd = [(900, None, 0.0), (901, [1.0, None] * 10, 0.0), (902, [float("inf")] * 20, 0.0), (903, [1.0], 0.0), (904, [], 0.0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component double")
    distinct, covariance, whole = expected(vectors)
    values, axes = np.linalg.eigh(covariance)
    found = whitening.whiten(table).toPandas()
    assert len(found) == 16 * len(vectors) and set(found.n) == {len(distinct)} and found.identity_error.max() < 1e-9
    for k, part in found.groupby("component"):
        part = part.sort_values("vec_id")
        own = (whole - distinct.mean(axis=0)) @ axes[:, -k] / np.sqrt(values[-k])
        assert np.allclose(np.abs(part.whitened), np.abs(own), atol=1e-8)
        assert np.allclose(part.explained, values[-k] / values.sum())
        deviation = ((len(distinct) * whole - distinct.sum(axis=0)) ** 2).sum(axis=1)
        assert [int(d) for d in part.deviation] == deviation.tolist()


def test_deviations_beyond_64_bits_are_exact():
    rows, count, totals = np.array([[3, -5], [1 << 20, 7]]), 1 << 36, [11, 13]
    assert [int(d.as_py()) for d in whitening.squared_deviations(rows, count, totals)] == [
        sum((count * int(x) - t) ** 2 for x, t in zip(row, totals)) for row in rows]


def test_no_variance_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, [1.0, 2.0])] * 3, [(1, None)], [(1, [])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).collect() == []
    # Repeated rows and a missing id have their own results; two points have one component.
    few = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 2.0])], schema)).collect()
    assert sorted((r.vec_id or 0, round(abs(r.whitened), 9), r.n) for r in few) == [(0, 1.0, 2), (1, 1.0, 2), (1, 1.0, 2)]


def test_query_over_tables_with_odd_rows(spark, root_odd):
    found = queries.whitened_embeddings(spark, root_odd)
    assert dict(found.dtypes) == {"vec_id": "bigint", "component": "int", "n": "bigint", "deviation": "bigint",
                                  "whitened": "double", "explained": "double", "identity_error": "double"}
    table = spark.read.parquet(f"{root_odd}/embeddings.parquet")
    usable = table.where("embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    distinct, covariance, _ = expected([r.embedding for r in usable.collect()])
    result = found.agg(F.count("*").alias("rows"), F.max("n").alias("n"), F.max("identity_error").alias("error"),
                       F.max("explained").alias("explained")).first()
    assert (result.rows, result.n) == (16 * usable.count(), len(distinct)) and result.error < 1e-4
    assert np.isclose(result.explained, np.linalg.eigvalsh(covariance)[-1] / np.trace(covariance))
