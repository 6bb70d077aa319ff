"""Whitening of embedding vectors by their leading principal components.

Entries are scaled and rounded down to integers, so means and distances are exact.
The covariance is taken over the distinct vectors, so a vector that a third of all
rows repeat weighs no more than any other:

1. Tasks add up sums, then centred products of their vectors; only one number for
   each pair of dimensions reaches the driver.
2. There the covariance matrix is brought to tridiagonal form by Householder
   reflections. Sturm counts bracket its largest eigenvalues, and inverse
   iteration finds their vectors; those of close eigenvalues are made orthogonal.
3. All rows are projected on these components, each divided by the square root of
   its eigenvalue. A last pass measures how far the result's covariance is from
   the identity matrix.

Defined results: vectors that are null or hold null or non-finite entries take no
part, nor do vectors of another length than most distinct ones have. Components
without variance have no rows, so equal vectors alone, or an empty table, give no
rows. Repeated rows and rows without an id each get their own result. Columns other
than the two named ones are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType, StructField, StructType

from shoplens.session import work_path

from .bitslice_search import quantised, usable

#: Components count as without variance below this share of the whole variance.
LEAST_SHARE = 1e-11
#: Eigenvalues closer than this share of the matrix norm count as one cluster.
CLUSTER_GAP = 1e-3
#: Steps of inverse iteration; two suffice for well separated eigenvalues.
INVERSE_STEPS = 4


def tridiagonal_form(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Main diagonal, side diagonal and rotation of a symmetric matrix: ``matrix = rotation @ tridiagonal @ rotation.T``."""
    rest, rotation = matrix.astype(float), np.eye(len(matrix))
    for k in range(len(matrix) - 2):
        mirror = rest[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            rest[k + 1:] -= 2 * np.outer(mirror, mirror @ rest[k + 1:])
            for columns in (rest[:, k + 1:], rotation[:, k + 1:]):
                columns -= 2 * np.outer(columns @ mirror, mirror)
    return np.diag(rest).copy(), np.diag(rest, 1).copy(), rotation


def count_below(main: np.ndarray, side: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each bound (Sturm count)."""
    least = np.finfo(float).tiny ** 0.5
    pivot, count = np.ones(len(bounds)), np.zeros(len(bounds), np.int64)
    for value, coupling in zip(main, np.concatenate([[0.0], side ** 2])):
        pivot = value - bounds - coupling / pivot
        pivot[np.abs(pivot) < least] = -least
        count += pivot < 0
    return count


def leading_eigenvalues(main: np.ndarray, side: np.ndarray, wanted: int) -> np.ndarray:
    """The largest eigenvalues in falling order, bisected until no number lies between the bounds."""
    reach = np.abs(np.append(side, 0)) + np.abs(np.append(0, side))
    margin = np.finfo(float).eps * np.abs(main).max(initial=0) + np.finfo(float).tiny
    low, high = (np.full(wanted, edge) for edge in ((main - reach).min() - margin, (main + reach).max() + margin))
    above = len(main) - np.arange(1, wanted + 1)  # so many eigenvalues are smaller
    while True:
        middle = low + (high - low) / 2
        if not ((low < middle) & (middle < high)).any():
            return middle
        is_over = count_below(main, side, middle) > above
        low, high = np.where(is_over, low, middle), np.where(is_over, middle, high)


def solve_tridiagonal(main: np.ndarray, side: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve by elimination with row exchange; pivots of zero become ``tiny``, as inverse iteration wants."""
    size = len(main)
    rows = np.zeros((size + 2, 3))  # from the main diagonal on
    rows[:size, 0], rows[:size - 1, 1] = main, side
    right = np.append(right, [0.0, 0.0])
    for k in range(size - 1):
        below = np.array([side[k], rows[k + 1, 0], rows[k + 1, 1]])
        if abs(below[0]) > abs(rows[k, 0]):
            rows[k], below = below, rows[k].copy()
            right[[k, k + 1]] = right[[k + 1, k]]
        if abs(rows[k, 0]) < tiny:
            rows[k, 0] = tiny
        factor = below[0] / rows[k, 0]
        rows[k + 1, :2] = below[1:] - factor * rows[k, 1:]
        right[k + 1] -= factor * right[k]
    if abs(rows[size - 1, 0]) < tiny:
        rows[size - 1, 0] = tiny
    for k in reversed(range(size)):
        right[k] = (right[k] - rows[k, 1] * right[k + 1] - rows[k, 2] * right[k + 2]) / rows[k, 0]
    return right[:size]


def principal_components(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit vectors as rows; fewer where no variance is left."""
    main, side, rotation = tridiagonal_form(covariance)
    values = leading_eigenvalues(main, side, min(wanted, len(main)))
    values = values[values > LEAST_SHARE * np.trace(covariance)]
    gap = CLUSTER_GAP * values.max(initial=0)
    start, vectors = np.random.default_rng(0), np.empty((len(values), len(main)))
    for k, value in enumerate(values):
        cluster = vectors[:k][values[:k] - value <= gap]
        vector = start.normal(size=len(main))
        for _ in range(INVERSE_STEPS):
            vector = solve_tridiagonal(main - value, side, vector / np.linalg.norm(vector), np.finfo(float).eps * values[0])
            for _ in range(2):  # once more, as a large vector leaves rounding errors
                vector /= np.linalg.norm(vector)
                vector -= vector @ cluster.T @ cluster
        vectors[k] = vector / np.linalg.norm(vector)
    return values, vectors @ rotation.T


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def sums(vectors: DataFrame) -> list[int]:
    """The sum of each dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                total = as_matrix(batch.column(0)).sum(axis=0)
                yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    total = vectors.mapInArrow(add, "place long, value long").groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")))
    return [int(value) for _, value in sorted(total.collect())]


def mean_products(vectors: DataFrame, count: int, centre: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Covariance of the vectors, whose mean is ``centre``, along the given axes (columns)."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((axes.shape[1], axes.shape[1]))
        for batch in batches:
            if len(batch):
                centred = (as_matrix(batch.column(0)) - centre) @ axes
                total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    total = vectors.mapInArrow(multiply, "place long, value double").groupBy("place").agg(F.sum("value"))
    return np.array([value for _, value in sorted(total.collect())]).reshape(axes.shape[1], -1) / count


def squared_deviations(rows: np.ndarray, count: int, totals: list[int]) -> pa.Array:
    """Of each row, the squares of ``count`` times the row less ``totals``, added up exactly."""
    reach = count * int(np.abs(rows).max(initial=0)) + max(map(abs, totals))
    exact = np.int64 if reach ** 2 * len(totals) < 1 << 63 else object  # beyond 64 bits, Python's own integers
    squares = ((rows.astype(exact) * count - np.array(totals, exact)) ** 2).sum(axis=1)
    whole = pa.decimal128(38, 0)
    return pa.array(squares).cast(whole) if exact is np.int64 else pa.array(squares.tolist(), whole)


def whiten(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 16,
           scale: int = 64) -> DataFrame:
    """One row for each vector and leading component, numbered from 1 by falling variance.

    Columns: the id; ``component``; ``n``, the number of distinct vectors;
    ``deviation``, the squared distance of ``n`` times the vector from the sum of
    all; ``whitened``; ``explained``, the component's share of the whole variance;
    ``identity_error``, the largest difference between the whitened covariance and
    the identity matrix.
    """
    spark = embeddings.sparkSession
    id_type = embeddings.schema[id_column].dataType
    schema = StructType([
        StructField(id_column, id_type), StructField("component", IntegerType()), StructField("n", LongType()),
        StructField("deviation", DecimalType(38, 0)), StructField("whitened", DoubleType()),
        StructField("explained", DoubleType()), StructField("identity_error", DoubleType())])
    rows = (embeddings.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).where(usable(F.col("vector")))
            .select("id", quantised(F.col("vector"), scale).alias("vector")))

    path = work_path(spark, "distinct_vectors")
    rows.select("vector").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    lengths = distinct.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.where("length > 0").orderBy(F.desc("count"), F.desc("length")).first()
    if usual is None:
        return spark.createDataFrame([], schema)
    length, n = usual
    distinct, rows = (table.where(F.size("vector") == length) for table in (distinct, rows))

    totals = sums(distinct)
    centre = np.array([total / n for total in totals])
    covariance = mean_products(distinct, n, centre, np.eye(length))
    variances, vectors = principal_components(covariance, components)
    if not len(variances):
        return spark.createDataFrame([], schema)
    axes = (vectors / np.sqrt(variances)[:, None]).T
    error = float(np.abs(mean_products(distinct, n, centre, axes) - np.eye(len(variances))).max())
    explained = variances / np.trace(covariance)
    shared = spark.sparkContext.broadcast((centre, axes))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, directions = shared.value
        found = directions.shape[1]
        for batch in batches:
            if len(batch):
                whole = as_matrix(batch.column(1))
                repeat = pa.array(np.repeat(np.arange(len(batch)), found))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(repeat), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(batch))),
                    pa.array(np.full(len(repeat), n)), squared_deviations(whole, n, totals).take(repeat),
                    pa.array(((whole - mean) @ directions).ravel()), pa.array(np.tile(explained, len(batch))),
                    pa.array(np.full(len(repeat), error))], schema.names)
    return rows.mapInArrow(project, schema)
