"""Principal components of a tall table through tall-skinny QR.

Columns are centred by their means (one aggregation).  Every task then
factors its centred rows to a d x d triangular R; the per-task factors are
merged in groups of about sqrt(tasks) on executors, stacked on the driver
(sqrt(tasks) factors of d rows) and factored again, and the singular value
decomposition of the final small R gives the singular values and right
singular vectors of the whole centred matrix.  No row leaves its task; only
d x d summaries reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    keep = F.lit(True)
    for c in cols:
        keep = keep & F.col(c).isNotNull()
    return df.where(keep)


def column_means(df: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, int]:
    row = df.agg(F.count(F.lit(1)).alias("_m"), *[F.avg(c).alias(c) for c in cols]).first()
    return np.array([row[c] for c in cols], dtype=float), int(row["_m"])


def centred_r(df: DataFrame, cols: Sequence[str], means: np.ndarray) -> np.ndarray:
    """Triangular factor R of the centred matrix, R^T R = X_c^T X_c."""
    d = len(cols)
    mu = [float(v) for v in means]

    def factor(batches):
        r = None
        for pdf in batches:
            block = pdf[list(cols)].to_numpy(dtype=float) - np.array(mu)
            if r is not None:
                block = np.vstack([r, block])
            if len(block):
                r = np.linalg.qr(block, mode="r")
        if r is not None:
            yield pd.DataFrame({"row": [list(map(float, x)) for x in r]})

    def refactor(batches):
        rows = [np.asarray(v, dtype=float) for pdf in batches for v in pdf["row"]]
        if rows:
            r = np.linalg.qr(np.vstack(rows), mode="r")
            yield pd.DataFrame({"row": [list(map(float, x)) for x in r]})

    local = df.select(*cols).mapInPandas(factor, "row array<double>")
    # Factors of about sqrt(tasks) tasks are merged per group of a round-robin
    # shuffle, so the driver receives sqrt(tasks) small factors, not one per task.
    fanout = max(1, math.isqrt(df.rdd.getNumPartitions()))
    blocks = local.repartition(fanout).mapInPandas(refactor, "row array<double>").collect()
    if not blocks:
        return np.zeros((0, d))
    stacked = np.array([b["row"] for b in blocks], dtype=float)
    return np.linalg.qr(stacked, mode="r")


def principal_axes(df: DataFrame, cols: Sequence[str]):
    """(means, m, singular values, components as rows) of the centred complete rows.

    Each component is signed so that its largest-magnitude loading is positive.
    Components beyond the rank (m < d) have zero singular values.
    """
    rows = complete_rows(df, cols)
    means, m = column_means(rows, cols)
    r = centred_r(rows, cols, means)
    d = len(cols)
    if r.shape[0] < d:
        r = np.vstack([r, np.zeros((d - r.shape[0], d))])
    _, s, vt = np.linalg.svd(r)
    for k in range(vt.shape[0]):
        j = int(np.argmax(np.abs(vt[k])))
        if vt[k, j] < 0:
            vt[k] = -vt[k]
    return means, m, s, vt


def projection(cols: Sequence[str], means: np.ndarray, component: np.ndarray) -> Column:
    """Dot product of the centred row with one component, as a column expression."""
    out = None
    for c, mu, w in zip(cols, means, component):
        term = (F.col(c) - F.lit(float(mu))) * F.lit(float(w))
        out = term if out is None else out + term
    return out


def center_columns(df: DataFrame, cols: Sequence[str], suffix: str = "") -> DataFrame:
    """Each of ``cols`` minus its mean over the rows where it is present (no scaling).

    The means come from one aggregation and are applied as literals.
    """
    row = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return df.select(*[c for c in df.columns if c not in cols or suffix],
                     *[(F.col(c) - F.lit(float(row[c] or 0.0))).alias(c + suffix) for c in cols])


def left_singular_vectors(df: DataFrame, cols: Sequence[str], id_col: str, k: int) -> DataFrame:
    """First ``k`` columns of U in the thin SVD of the centred complete rows: U = X V Σ⁻¹.

    One row per input row with ``u1`` .. ``uk``, null where the component's singular
    value is zero within rounding.
    """
    means, _, s, vt = principal_axes(df, cols)
    rows = complete_rows(df, cols)
    zero = s.max(initial=0) * len(cols) * np.finfo(float).eps
    outs = [(projection(cols, means, vt[j]) / F.lit(float(s[j])) if s[j] > zero else F.lit(None).cast("double"))
            .alias(f"u{j + 1}") for j in range(min(k, len(s)))]
    return rows.select(id_col, *outs)
