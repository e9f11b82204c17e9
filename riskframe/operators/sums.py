"""Sums of numpy vectors over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_up(rows: DataFrame, size: int, of_rows: Callable[[pa.RecordBatch], np.ndarray], at_once: int = 10_000) -> np.ndarray:
    """Add up the vectors of ``size`` numbers that ``of_rows`` gives for at most ``at_once`` rows.

    Each task adds up its own; the tasks' vectors are then added by position. One vector reaches the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                total += of_rows(batch.slice(start, at_once))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["at", "total"])

    found = rows.mapInArrow(run, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).collect()
    total = np.zeros(size)
    for r in found:
        total[r.at] = r.total
    return total


def matrix(batch: pa.RecordBatch, first: int = 0) -> np.ndarray:
    """The columns from ``first`` on as one array of doubles, NaN for nulls."""
    return np.column_stack([c.cast(pa.float64()).to_numpy(zero_copy_only=False) for c in batch.columns[first:]])
