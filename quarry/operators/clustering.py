"""K-means clustering: distances, nearest centres, Lloyd iterations, recolouring.

Centres are k rows (k is a small parameter).  Lloyd's iterations keep the rows as
matrices on the executors (``blocks``); in each step every task reduces its rows to
k sums, counts and a squared-distance total, so nothing is shuffled and a cluster
holding most of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.blocks import NumericBlocks


def squared_distances(cols: Sequence[str], centers: np.ndarray) -> Column:
    """Array of squared Euclidean distances from the row to each centre, in centre order."""
    out = []
    for c in centers:
        d2 = None
        for name, v in zip(cols, c):
            term = F.pow(F.col(name) - F.lit(float(v)), 2)
            d2 = term if d2 is None else d2 + term
        out.append(d2)
    return F.array(*out)


def nearest(d2: Column) -> Column:
    """Zero-based index of the least distance, the lower index on ties."""
    return (F.array_position(d2, F.array_min(d2)) - 1).cast("int")


def _cluster_sums(centers: np.ndarray):
    """For a matrix of rows: per centre, the sum, number and summed squared distance of the rows nearest to it."""
    def of_matrix(rows: np.ndarray) -> np.ndarray:
        d2 = np.column_stack([((rows - c) ** 2).sum(axis=1) for c in centers])
        own = d2.argmin(axis=1)
        k = len(centers)
        weights = [*rows.T, np.ones(len(rows)), d2[np.arange(len(rows)), own]]
        return np.column_stack([np.bincount(own, w, k) for w in weights])

    return of_matrix


def kmeans(rows: DataFrame, cols: Sequence[str], start: np.ndarray, tol: float = 1e-9,
           max_steps: int = 100):
    """Lloyd's algorithm from ``start``; an empty cluster keeps its centre.

    Stops when no centre moves more than ``tol`` or after ``max_steps``.
    Returns (centres, counts and wcss of the last assignment, steps).
    """
    centers, counts, wcss, step = np.asarray(start, dtype=float), None, 0.0, 0
    for step, centers, counts, wcss in lloyd_path(rows, cols, start, tol, max_steps):
        pass
    if counts is None:
        counts = np.zeros(len(centers), dtype=np.int64)
    return centers, counts, wcss, step


def lloyd_path(rows: DataFrame, cols: Sequence[str], start: np.ndarray, tol: float = 1e-9,
               max_steps: int = 100):
    """Yield (step, centres after the step, counts, wcss of the step's assignment) per step.

    The within-cluster sum never rises from one step to the next.
    """
    centers = np.asarray(start, dtype=float)
    with NumericBlocks(rows.select(*cols)) as blocks:
        for step in range(1, max_steps + 1):
            sums = blocks.merged(_cluster_sums(centers))
            if sums is None:
                return
            counts, new = sums[:, -2].astype(np.int64), centers.copy()
            filled = counts > 0
            new[filled] = sums[filled, :-2] / counts[filled, None]
            moved = np.sqrt(((new - centers) ** 2).sum(axis=1)).max()
            centers = new
            yield step, centers, counts, float(sums[:, -1].sum())
            if moved <= tol:
                return


def _recolor(k_starts: Sequence[tuple[int, int]], max_steps: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["row", "col"]).reset_index(drop=True)
        rgb = pdf[["r", "g", "b"]].to_numpy(dtype=float)
        where = {(r, c): i for i, (r, c) in enumerate(zip(pdf["row"], pdf["col"]))}
        centers = np.array([rgb[where[p]] for p in k_starts])
        labels = None
        for _ in range(max_steps):
            d2 = ((rgb[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
            new_labels = d2.argmin(axis=1)
            for j in range(len(centers)):
                members = new_labels == j
                if members.any():
                    centers[j] = rgb[members].mean(axis=0)
            if labels is not None and np.array_equal(new_labels, labels):
                labels = new_labels
                break
            labels = new_labels
        out = np.trunc(centers[labels]).astype(np.int32)
        return pd.DataFrame({"image_id": pdf["image_id"], "row": pdf["row"], "col": pdf["col"],
                             "r": out[:, 0], "g": out[:, 1], "b": out[:, 2]})
    return run


def recolor_images(pixels: DataFrame, starts: Sequence[tuple[int, int]], max_steps: int = 100) -> DataFrame:
    """Each image reduced to k colours by k-means on its own pixels.

    Images are independent problems of bounded size (one row per pixel
    position), so each image is clustered inside one task by a grouped Arrow
    function; images are spread over all tasks by the grouping shuffle.
    Starting centres are the colours at the given (row, col) positions;
    iteration stops when assignments stop changing.  Colours are truncated
    toward zero.
    """
    cols = pixels.select("image_id", "row", "col", "r", "g", "b")
    return cols.groupBy("image_id").applyInPandas(
        _recolor(starts, max_steps), "image_id long, row int, col int, r int, g int, b int")


def quantize(rows: DataFrame, cols: Sequence[str], centers: np.ndarray, suffix: str = "_q") -> DataFrame:
    """Each row's ``cols`` replaced (as ``col + suffix``) by its nearest centre's values."""
    d2 = squared_distances(cols, centers)
    idx = nearest(d2) + 1
    outs = [F.element_at(F.array(*[F.lit(float(c[j])) for c in centers]), idx).alias(f"{name}{suffix}")
            for j, name in enumerate(cols)]
    return rows.select("*", (idx - 1).alias("cluster"), *outs)
