"""Numeric rows kept on the executors as matrices, for methods that pass over them many times.

A pass runs one NumPy function on every matrix and merges what it returns.  The
function brings its parameters along (coefficients, centres), so all passes share one
plan: nothing is planned, compiled or shuffled again, and the rows stay in the tasks
that read them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

#: With more partitions than this, their results are merged on the executors first.
MERGED_BY_DRIVER = 1_000


def as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Numeric columns, or one column of lists of equal length, as rows of doubles; nulls become NaN."""
    if pa.types.is_list(batch.schema.types[0]):
        values = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(float)
        return values.reshape(batch.num_rows, -1) if batch.num_rows else np.zeros((0, 0))
    return np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])


class NumericBlocks:
    """``rows`` (numeric columns, or one column of lists of equal length) as cached matrices.

    Use it in a ``with`` statement, which frees them.  A matrix that is lost with its
    executor is read again.
    """

    def __init__(self, rows: DataFrame) -> None:
        def pack(batches):
            for batch in batches:
                if batch.num_rows:
                    matrix = as_matrix(batch)
                    yield pa.RecordBatch.from_arrays([pa.array([matrix.tobytes()]), pa.array([matrix.shape[1]])],
                                                     ["values", "width"])

        packed = rows.mapInArrow(pack, "values binary, width long").rdd
        self.matrices = packed.map(lambda row: np.frombuffer(row[0]).reshape(-1, row[1])).persist(
            StorageLevel.MEMORY_AND_DISK)

    def __enter__(self) -> NumericBlocks:
        return self

    def __exit__(self, *_) -> None:
        self.matrices.unpersist()

    def merged(self, of_matrix: Callable[[np.ndarray], np.ndarray],
               merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add) -> np.ndarray | None:
        """``of_matrix`` of every matrix, merged pairwise (added, by default); None without rows."""
        def of_partition(matrices):
            parts = map(of_matrix, matrices)
            for first in parts:
                yield reduce(merge, parts, first)

        parts = self.matrices.mapPartitions(of_partition)
        if parts.getNumPartitions() > MERGED_BY_DRIVER:
            parts = parts.coalesce(MERGED_BY_DRIVER).mapPartitions(lambda own: (reduce(merge, own, first) for first in own))
        found = parts.collect()
        return reduce(merge, found) if found else None
