"""Passes over cached matrices, and the thin QR factorisation built on them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import blocks
from quarry.operators.thin_qr import thin_qr
from quarry.plans import wide_points


@pytest.mark.parametrize("few", [1, 1_000])
def test_merged_adds_up_every_row(spark, monkeypatch, few):
    monkeypatch.setattr(blocks, "MERGED_BY_DRIVER", few)
    rows = spark.range(1, 101, 1, 7).select(F.col("id").cast("double").alias("a"), (F.col("id") % 3).alias("b"))
    with blocks.NumericBlocks(rows) as matrices:
        assert matrices.merged(lambda m: m.sum(axis=0)).tolist() == [5050, 100]
        assert matrices.merged(lambda m: m.max(axis=0), np.maximum).tolist() == [100, 2]
    with blocks.NumericBlocks(rows.limit(0)) as matrices:
        assert matrices.merged(lambda m: m.sum(axis=0)) is None


@pytest.mark.parametrize("condition", [1, 1e7, 1e13])
def test_q_is_orthonormal_and_gives_the_rows_back(spark, condition):
    rng = np.random.default_rng(1)
    u, v = np.linalg.qr(rng.normal(size=(500, 9)))[0], np.linalg.qr(rng.normal(size=(9, 9)))[0]
    x = u * np.geomspace(1, 1 / condition, 9) @ v * np.geomspace(1, 1e4, 9)
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "k long, x array<double>").repartition(6)
    frame, r = thin_qr(table, "k", F.col("x"))
    q = np.array([row.q for row in frame.orderBy("k").collect()])
    assert np.abs(q.T @ q - np.eye(9)).max() < 1e-12
    assert np.abs(q @ r - x).max() < 1e-12 * np.abs(x).max()
    assert np.allclose(r, np.triu(r), atol=1e-12) and (np.diag(r) > 0).all()


@pytest.mark.parametrize("rows", [[[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]], [[1.0, 2.0]], [[0.0, 1.0], [0.0, 2.0]], []])
def test_dependent_columns_are_an_error(spark, rows):
    table = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "k long, x array<double>")
    with pytest.raises(ArithmeticError):
        thin_qr(table, "k", F.col("x"))


def test_wide_points_have_their_factor_beside_them(spark, sf_mid):
    q = wide_points.thin_qr(spark, sf_mid)
    r = spark.read.parquet(q.inputFiles()[0].rsplit("/", 2)[0] + "/r").orderBy("row").collect()
    x = {p.point_id: [1.0, *p.features] for p in wide_points.complete_points(spark, sf_mid).collect()}
    found = {p.point_id: p.q for p in q.collect()}
    matrix = np.array([found[k] for k in x])
    assert found.keys() == x.keys()
    assert np.abs(matrix.T @ matrix - np.eye(41)).max() < 1e-12
    assert np.allclose(matrix @ np.array([row["values"] for row in r]), np.array(list(x.values())), rtol=1e-9, atol=1e-9)
