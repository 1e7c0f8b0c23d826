"""Thin QR factorisation of a tall matrix whose rows are spread over the cluster.

Every task reduces its rows to a triangular factor, and the factors are merged in
pairs.  That gives R, and a row of Q is the row of X solved against R.  With
ill-conditioned columns such a Q is not quite orthonormal, so it is factored once
more; the second factor is close to the identity and repairs it.  Rows never leave
their tasks, and only d x d factors do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.blocks import NumericBlocks, as_matrix


def _solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each triangular factor in turn."""
    for r in factors:
        rows = np.linalg.solve(r.T, rows.T).T
    return rows


def _factor(blocks: NumericBlocks, before: list[np.ndarray]) -> np.ndarray:
    """R of the rows solved against the factors found before, with a positive diagonal."""
    r = blocks.merged(lambda matrix: np.linalg.qr(_solved(matrix, before), mode="r"),
                      lambda a, b: np.linalg.qr(np.vstack([a, b]), mode="r"))
    return r * np.where(np.diag(r) < 0, -1.0, 1.0)[:, None]


def thin_qr(df: DataFrame, key: str, row: Column) -> tuple[DataFrame, np.ndarray]:
    """``(key, q)`` and R, where the lists ``row`` of all rows of ``df`` are the rows of X = QR.

    All lists have the same length and finite entries.  R is upper triangular with a
    positive diagonal, which makes both factors unique.  Columns that depend on each
    other within rounding, or fewer rows than columns, raise an ``ArithmeticError``.
    """
    matrix = df.select(F.col(key), row.alias("q"))
    # columns of very different units are brought to length one first, so that only real dependence shows
    with NumericBlocks(matrix.select("q")) as blocks:
        squares = blocks.merged(lambda x: (x * x).sum(axis=0))
        if squares is None or not squares.all():
            raise ArithmeticError("a column is zero throughout, or there are no rows")
        factors = [np.diag(np.sqrt(squares))]
        for _ in range(2):
            r = _factor(blocks, factors)
            if r.shape[0] < r.shape[1] or np.diag(r).min() <= r.shape[1] * np.finfo(float).eps:
                raise ArithmeticError("the columns are linearly dependent within rounding")
            factors.append(r)

    def rows_of_q(batches):
        for batch in batches:
            if batch.num_rows:
                q = _solved(as_matrix(batch.select(["q"])), factors)
                offsets = np.arange(len(q) + 1, dtype=np.int32) * q.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(q.ravel()))], [key, "q"])

    q = matrix.mapInArrow(rows_of_q, matrix.select(key, F.col("q").cast("array<double>")).schema)
    return q, factors[2] @ factors[1] @ factors[0]


def factor_rows(r: np.ndarray) -> list[tuple[int, list[float]]]:
    """R as ``(row, values)`` tuples, for storing it beside Q."""
    return [(i, [float(v) for v in values]) for i, values in enumerate(r)]
