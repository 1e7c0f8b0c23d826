"""Logistic regression by maximum likelihood over a distributed table.

A single evaluation is one aggregation.  The iterative fits keep the rows as
matrices on the executors (``blocks``); each step returns only the summed gradient
and Hessian to the driver, where the d x d Newton system is solved.  The
likelihood is evaluated in a form that stays finite for large |z|.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.blocks import NumericBlocks


def linear_score(cols: Sequence[str], theta: Sequence[float], intercept_last: bool = True) -> Column:
    """z = Σ theta_j x_j, with a trailing intercept term when ``intercept_last``."""
    z = None
    for c, t in zip(cols, theta):
        term = F.lit(float(t)) * F.col(c)
        z = term if z is None else z + term
    return z + F.lit(float(theta[-1])) if intercept_last else z


def sigmoid(z: Column) -> Column:
    """1 / (1 + e^-z), computed without overflow on either side."""
    return F.when(z >= 0, 1.0 / (1.0 + F.exp(-z))).otherwise(F.exp(z) / (1.0 + F.exp(z)))


def heaviside(z: Column) -> Column:
    """1 when z > 0, else 0 (NaN gives 0, null stays null)."""
    return F.when(z.isNull(), F.lit(None)).when((z > 0) & ~F.isnan(z), F.lit(1)).otherwise(F.lit(0))


def loglik_term(z: Column, y: Column) -> Column:
    """y z - log(1 + e^z) as y z - max(z, 0) - log1p(e^-|z|)."""
    return y * z - F.greatest(z, F.lit(0.0)) - F.log1p(F.exp(-F.abs(z)))


def design(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Rows with every feature present, features as doubles, label as double ``_y``."""
    keep = F.lit(True)
    for c in cols:
        keep = keep & F.col(c).isNotNull()
    return df.where(keep).select(*[F.col(c).cast("double").alias(c) for c in cols],
                                 F.col(label).cast("double").alias("_y"))


def summary(rows: DataFrame, cols: Sequence[str], theta: Sequence[float],
            hessian: bool = True, likelihood: bool = True) -> dict:
    """Gradient Xᵀ(y - p), Hessian -Xᵀ diag(p(1 - p)) X, log-likelihood and m at theta.

    The design has the features ``cols`` and a trailing constant 1.
    """
    x = [F.col(c) for c in cols] + [F.lit(1.0)]
    z = linear_score(cols, theta)
    p = sigmoid(z)
    y = F.col("_y")
    d = len(x)
    aggs = [F.count(F.lit(1)).alias("m")]
    if likelihood:
        aggs.append(F.sum(loglik_term(z, y)).alias("ll"))
    aggs += [F.sum(x[j] * (y - p)).alias(f"g{j}") for j in range(d)]
    if hessian:
        w = p * (1.0 - p)
        aggs += [F.sum(x[j] * x[k] * w).alias(f"h{j}_{k}") for j in range(d) for k in range(j, d)]
    row = rows.agg(*aggs).first()
    g = np.array([row[f"g{j}"] or 0.0 for j in range(d)])
    out = {"ll": row["ll"] if likelihood else None, "m": row["m"], "gradient": g}
    if hessian:
        h = np.zeros((d, d))
        for j in range(d):
            for k in range(j, d):
                h[j, k] = h[k, j] = -(row[f"h{j}_{k}"] or 0.0)
        out["hessian"] = h
    return out


def _design_blocks(rows: DataFrame, cols: Sequence[str]) -> NumericBlocks:
    """Matrices of the features, a constant 1 and the label."""
    return NumericBlocks(rows.select(*cols, F.lit(1.0).alias("_one"), "_y"))


def _slopes(theta: np.ndarray, hessian: bool):
    """For a matrix of the design: its rows, its gradient and, if wanted, its negative Hessian, in one array."""
    def of_matrix(matrix: np.ndarray) -> np.ndarray:
        x, y = matrix[:, :-1], matrix[:, -1]
        z = x @ theta
        small = np.exp(-np.abs(z))
        p = np.where(z >= 0, 1.0, small) / (1.0 + small)
        parts = [[len(y)], x.T @ (y - p)]
        if hessian:
            parts.append(((x * (p * (1.0 - p))[:, None]).T @ x).ravel())
        return np.concatenate(parts)

    return of_matrix


def newton(rows: DataFrame, cols: Sequence[str], steps: int = 10) -> np.ndarray:
    """theta after ``steps`` Newton steps H s = -g from theta = 0; fails on a singular H."""
    d = len(cols) + 1
    theta = np.zeros(d)
    with _design_blocks(rows, cols) as blocks:
        for _ in range(steps):
            sums = blocks.merged(_slopes(theta, hessian=True))
            h = np.zeros((d, d)) if sums is None else sums[1 + d:].reshape(d, d)
            if not np.all(np.isfinite(h)) or np.linalg.matrix_rank(h) < d:
                raise ArithmeticError("Hessian of the log-likelihood is singular")
            theta = theta + np.linalg.solve(h, sums[1: 1 + d])
    return theta


def gradient_ascent(rows: DataFrame, cols: Sequence[str], steps: int, rate: float,
                    scaled: bool = True) -> list[np.ndarray]:
    """Every theta of ``steps`` steps theta += rate * g (/ m when ``scaled``), from 0."""
    theta = np.zeros(len(cols) + 1)
    path = [theta]
    with _design_blocks(rows, cols) as blocks:
        for _ in range(steps):
            sums = blocks.merged(_slopes(theta, hessian=False))
            if sums is not None:
                theta = theta + rate * (sums[1:] / sums[0] if scaled else sums[1:])
            path.append(theta)
    return path


def label_agreement(df: DataFrame, a: str, b: str, exact: bool = False) -> DataFrame:
    """Agreement of two 0/1 label columns over the rows where both are present.

    Returns one row: ``n_match``, ``n_mismatch`` and ``flipped``.  Unless
    ``exact``, cluster-style labels whose names are arbitrary are compared
    up to swapping 0 and 1: when fewer than half agree, ``b`` is read
    inverted and the counts swap.
    """
    both = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    counts = both.agg(F.count_if(F.col(a) == F.col(b)).cast("long").alias("m"),
                      F.count(F.lit(1)).cast("long").alias("n"))
    flip = F.lit(False) if exact else (F.col("m") * 2 < F.col("n"))
    return counts.select(F.when(flip, F.col("n") - F.col("m")).otherwise(F.col("m")).alias("n_match"),
                         F.when(flip, F.col("m")).otherwise(F.col("n") - F.col("m")).alias("n_mismatch"),
                         flip.alias("flipped"))
