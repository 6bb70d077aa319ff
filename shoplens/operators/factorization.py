"""Factorisation machines on squared loss, trained in one barrier job.

A row's prediction is ``bias + x . linear`` plus, for every pair of features, their
product times the inner product of the two features' factors. Every step takes the
gradient over all rows: each task works out its share with matrix products, and the
tasks add the shares up. Steps follow Adam with decoupled weight decay.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import BarrierTaskContext, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import FMRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .task_sums import TaskSums, shared_folder, task_count

# Tasks get this module's code with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows taken at once; their products stay in the processor's cache.
BLOCK = 2048


@dataclass(frozen=True)
class Settings:
    size: int = 8
    steps: int = 200
    step_size: float = 0.01
    decay: float = 1e-4
    seed: int = 42


@dataclass(frozen=True)
class FactorizationMachine:
    """``weights`` has one row a feature: its linear weight, then its factors."""

    bias: float
    weights: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        linear, factors = self.weights[:, 0], self.weights[:, 1:]
        return self.bias + x @ linear + (((x @ factors) ** 2).sum(axis=1) - x ** 2 @ (factors ** 2).sum(axis=1)) / 2

    def gradient(self, x: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Half the gradient of the summed squared error: the bias, then the weights."""
        error, factors = self.predict(x) - label, self.weights[:, 1:]
        pairs = x.T @ (error[:, None] * (x @ factors)) - factors * (error @ x ** 2)[:, None]
        return np.concatenate([[error.sum()], np.column_stack([error @ x, pairs]).ravel()])

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` from the vector ``dense_x``."""
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for x in batches:
                yield pd.Series(self.predict(np.stack(x.to_list())) if len(x) else [], dtype="float64")

        return df.withColumn("prediction", F.pandas_udf(score, "double")(vector_to_array("dense_x")))


def descend(x: np.ndarray, label: np.ndarray, factors: np.ndarray, settings: Settings, sums: TaskSums) -> np.ndarray:
    """The bias and weights after all steps, given this task's rows and the factors to start from."""
    width = len(factors)
    w = np.concatenate([[0.0], np.column_stack([np.zeros(width), factors]).ravel()])
    n = sums.add_up(np.array([len(x)], dtype=float))[0]
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, settings.steps + 1):
        model, gradient = FactorizationMachine(w[0], w[1:].reshape(width, -1)), np.zeros_like(w)
        for i in range(0, len(x), BLOCK):
            gradient += model.gradient(x[i:i + BLOCK], label[i:i + BLOCK])
        gradient = 2 * sums.add_up(gradient) / n
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        move = mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        w = w - settings.step_size * move - settings.decay * w
    return w


def fit(rows: DataFrame, label: str, order: list[str], settings: Settings, rows_per_task: int = 200_000,
        side_by_side: int = 1) -> FactorizationMachine:
    """Fit on all rows; ``order`` are columns that identify a row, and labels must not be null.

    ``side_by_side`` models trained at the same time share the session's cores.
    """
    first = rows.select("dense_x", label).limit(1)
    if first.isEmpty():
        raise ValueError("no rows to learn from")
    # Without a step, Spark ML's regressor returns its random start, so that both learn the same model.
    start = FMRegressor(featuresCol="dense_x", labelCol=label, factorSize=settings.size, maxIter=0,
                        seed=settings.seed).fit(first).factors.toArray()
    tasks = task_count(rows, rows_per_task, side_by_side)
    shared = shared_folder(rows)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        xs, labels = [np.empty((0, len(start)))], [np.empty(0)]
        for b in batches:
            xs.append(np.stack(b["x"].to_list()))
            labels.append(b["y"].to_numpy(float))
        sums = TaskSums(shared)
        w = descend(np.concatenate(xs), np.concatenate(labels), start, settings, sums)
        sums.close()
        if BarrierTaskContext.get().partitionId() == 0:
            yield pd.DataFrame({"w": w})

    dealt = rows.repartition(tasks, *order).sortWithinPartitions(*order)
    w = dealt.select(vector_to_array("dense_x").alias("x"), F.col(label).alias("y")) \
        .mapInPandas(train, "w double", barrier=True).toPandas()["w"].to_numpy()
    return FactorizationMachine(float(w[0]), w[1:].reshape(len(start), -1))
