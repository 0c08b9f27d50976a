"""User-function surface: per-task set-up and tear-down, and caller-supplied writers.

Column expressions are the first choice everywhere. These helpers cover the cases where
a caller's Python code must see whole Arrow batches with task-level life-cycle hooks.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import ModuleType

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def ship_by_value(module: ModuleType | str) -> None:
    """Send a module's functions and classes to Python workers by value.

    Workers then need no installed copy of this library to run its batch functions.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module] if isinstance(module, str) else module)


ship_by_value(__name__)


class TaskFunction:
    """A batch function with ``open`` before the task's first row and ``close`` after its last."""

    def open(self, task: int) -> None:
        self.task = task

    def apply(self, batch: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError

    def close(self) -> None:
        pass


def map_with_setup(df: DataFrame, factory: Callable[[], TaskFunction], schema: T.StructType | str) -> DataFrame:
    """Run a :class:`TaskFunction` over each task's batches with ``mapInPandas``.

    ``open`` receives the task's partition index; ``close`` runs even if a batch fails.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = factory()
        ctx = TaskContext.get()
        fn.open(ctx.partitionId() if ctx is not None else 0)
        try:
            for b in batches:
                yield fn.apply(b)
        finally:
            fn.close()

    return df.mapInPandas(run, schema)


class Increment(TaskFunction):
    """Adds one to a level column, tagging rows with the handling task."""

    def __init__(self, id_col: str = "reading_id", value: str = "vc"):
        self.id_col, self.value = id_col, value

    def apply(self, batch: pd.DataFrame) -> pd.DataFrame:
        plus = batch[self.value].astype("Int64") + 1
        return pd.DataFrame(
            {self.id_col: batch[self.id_col], "vc_plus_one": plus, "task": pd.Series(self.task, index=batch.index, dtype="int32")}
        )


class RowWriter:
    """Caller-supplied sink: ``open`` once per task, ``write`` per batch, ``close`` once."""

    def open(self, task: int) -> None:
        raise NotImplementedError

    def write(self, batch: pd.DataFrame) -> None:
        raise NotImplementedError

    def close(self) -> dict:
        """Return a summary of what the task wrote."""
        raise NotImplementedError


WRITE_SUMMARY = T.StructType(
    [
        T.StructField("task", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("opened", T.IntegerType()),
        T.StructField("closed", T.IntegerType()),
        T.StructField("detail", T.StringType()),
    ]
)


def write_with(df: DataFrame, factory: Callable[[], RowWriter]) -> DataFrame:
    """Write every row through a writer opened and closed once per task.

    Returns one summary row per task, so the export is itself a distributed job whose
    result can be checked; no rows pass through the driver.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        task = ctx.partitionId() if ctx is not None else 0
        writer = factory()
        writer.open(task)
        rows = 0
        try:
            for b in batches:
                writer.write(b)
                rows += len(b)
        finally:
            summary = writer.close() or {}
        yield pd.DataFrame(
            {
                "task": [task],
                "rows": [rows],
                "opened": [1],
                "closed": [1],
                "detail": [str(summary.get("detail", ""))],
            }
        ).astype({"task": "int32", "opened": "int32", "closed": "int32"})

    return df.mapInPandas(run, WRITE_SUMMARY)


def foreach_writer(factory: Callable[[], RowWriter]):
    """A Structured Streaming ``foreach`` writer built from a :class:`RowWriter` factory.

    Spark calls ``open`` once per partition and epoch, ``process`` per row and ``close``
    at the end; rows are handed to the writer in small pandas batches.
    """

    class _Writer:
        def open(self, partition_id: int, epoch_id: int) -> bool:
            self.writer = factory()
            self.writer.open(partition_id)
            self.rows = []
            return True

        def process(self, row) -> None:
            self.rows.append(row.asDict())
            if len(self.rows) >= 1000:
                self.writer.write(pd.DataFrame(self.rows))
                self.rows = []

        def close(self, error) -> None:
            if self.rows and error is None:
                self.writer.write(pd.DataFrame(self.rows))
            self.writer.close()

    return _Writer()
