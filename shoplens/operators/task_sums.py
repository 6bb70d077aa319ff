"""Sums over the tasks of a barrier job, for models that are trained in one job.

Spark's ``allGather`` answers about once a second, too slowly for the thousands of
sums that a boosted model needs. Here it is only used to agree on a new folder below
the shared checkpoint folder. Each task then leaves its numbers there as a file and
reads those of the others.
"""

from __future__ import annotations

import base64
import math
import os
import shutil
import sys
import tempfile
import time

import numpy as np
from pyspark import BarrierTaskContext, cloudpickle
from pyspark.sql import DataFrame

from ..session import checkpoint_root

# Tasks get this module's code with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def shared_folder(rows: DataFrame) -> str:
    """The session's checkpoint folder as a path."""
    return checkpoint_root(rows.sparkSession).removeprefix("file://").removeprefix("file:")


def task_count(rows: DataFrame, rows_per_task: int, side_by_side: int = 1, most_rows: int = 2_000_000) -> int:
    """Tasks for a barrier job over ``rows``, one of ``side_by_side`` such jobs.

    A barrier job needs all its tasks at once, so together the jobs ask for no more
    than the session's parallelism, unless a task would get over ``most_rows``.
    """
    n, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    wanted = min(math.ceil(n / rows_per_task), cores // side_by_side)
    return max(1, min(max(wanted, math.ceil(n / most_rows)), cores))


class TaskSums:
    """Adds up arrays in task order, so that every task gets the same numbers.

    All tasks must call ``add_up`` equally often, and ``close`` at the end. Where some
    task doesn't see the folder, as in an object store, ``allGather`` carries the numbers.
    """

    def __init__(self, shared: str):
        self.context = BarrierTaskContext.get()
        self.task, self.tasks = self.context.partitionId(), len(self.context.getTaskInfos())
        self.step, self.folder = 0, ""
        if self.tasks > 1:
            made = tempfile.mkdtemp(prefix="sums-", dir=shared) if self.task == 0 and os.path.isdir(shared) else ""
            self.folder = self.context.allGather(made)[0]
            seen = self.context.allGather(str(int(os.access(self.folder, os.W_OK))))
            if "0" in seen:
                if made:
                    os.rmdir(made)
                self.folder = ""

    def _file(self, step: int, task: int) -> str:
        return os.path.join(self.folder, f"{step}-{task}")

    def _read(self, task: int) -> np.ndarray:
        while not os.path.exists(self._file(self.step, task)):
            time.sleep(0.0005)
        return np.fromfile(self._file(self.step, task))

    def add_up(self, values: np.ndarray) -> np.ndarray:
        if self.tasks == 1:
            return values
        values = values.astype("float64")
        if not self.folder:
            parts = self.context.allGather(base64.b64encode(values.tobytes()).decode())
            return np.sum([np.frombuffer(base64.b64decode(p)) for p in parts], axis=0)
        self.step += 1
        own = self._file(self.step, self.task)
        values.tofile(f"{own}.part")
        os.replace(f"{own}.part", own)
        total = np.sum([self._read(task) for task in range(self.tasks)], axis=0)
        if self.step > 1:  # a task that has written this step's file has read all of the step before
            os.remove(self._file(self.step - 1, self.task))
        return total

    def close(self) -> None:
        if self.folder:
            self.context.barrier()
            if self.task == 0:
                shutil.rmtree(self.folder)
