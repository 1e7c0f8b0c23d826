"""Least squares, logistic regression, k-means and principal components against NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import clustering as km
from quarry.operators import logistic as lg
from quarry.operators import pca


def _xy(spark, xs, ys, group="g", parts=1):
    df = spark.createDataFrame([(group, float(x), float(y)) for x, y in zip(xs, ys)],
                               "g string, x double, y double")
    return df.repartition(parts)


def test_heaviside_and_sigmoid(spark):
    ys = [-2.3, 1.2, 7.0, 0.0, float("-inf"), float("inf"), float("nan")]
    df = spark.createDataFrame([(y,) for y in ys], "y double")
    assert [r[0] for r in df.select(lg.heaviside(F.col("y"))).collect()] == [0, 1, 1, 0, 0, 1, 0]
    z = spark.createDataFrame([(math.log(3),), (-math.log(3),), (800.0,), (-800.0,)], "z double")
    got = [r[0] for r in z.select(lg.sigmoid(F.col("z"))).collect()]
    assert got[0] == pytest.approx(0.75) and got[1] == pytest.approx(0.25)
    assert got[2] == 1.0 and got[3] == 0.0


def test_log_likelihood_is_finite_when_saturated(spark):
    df = spark.createDataFrame([(800.0, 0.0), (-800.0, 1.0), (0.0, 1.0)], "z double, y double")
    vals = [r[0] for r in df.select(lg.loglik_term(F.col("z"), F.col("y"))).collect()]
    assert vals == pytest.approx([-800.0, -800.0, -math.log(2)])


def _logistic_data(spark, m=600, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(m, 2))
    p = 1 / (1 + np.exp(-(1.5 * x[:, 0] - 2 * x[:, 1] + 0.3)))
    y = (rng.random(m) < p).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)],
                               "x_0 double, x_1 double, label double")
    return x, y, lg.design(df, ["x_0", "x_1"], "label")


def test_gradient_hessian_and_newton_match_numpy(spark):
    x, y, rows = _logistic_data(spark)
    X = np.column_stack([x, np.ones(len(y))])
    theta = np.array([0.5, -0.5, 0.1])
    s = lg.summary(rows, ["x_0", "x_1"], theta)
    p = 1 / (1 + np.exp(-X @ theta))
    assert np.allclose(s["gradient"], X.T @ (y - p), rtol=1e-10)
    assert np.allclose(s["hessian"], -(X.T * (p * (1 - p))) @ X, rtol=1e-10)
    assert s["ll"] == pytest.approx(np.sum(y * (X @ theta) - np.log1p(np.exp(X @ theta))), rel=1e-10)
    t = np.zeros(3)
    for _ in range(10):
        p = 1 / (1 + np.exp(-X @ t))
        t = t + np.linalg.solve((X.T * (p * (1 - p))) @ X, X.T @ (y - p))
    assert np.allclose(lg.newton(rows, ["x_0", "x_1"], 10), t, rtol=1e-8)


def test_gradient_ascent_raises_the_likelihood(spark):
    _, _, rows = _logistic_data(spark, m=300)
    path = lg.gradient_ascent(rows, ["x_0", "x_1"], 5, 0.5)
    lls = [lg.summary(rows, ["x_0", "x_1"], t, hessian=False)["ll"] for t in path]
    assert len(path) == 6 and all(b >= a for a, b in zip(lls, lls[1:]))


def test_nearest_centre_and_wcss(spark):
    df = spark.createDataFrame([([0.3, 0.2],), ([0.1, 0.5],), ([0.4, 0.2],)], "d2 array<double>")
    out = df.select(km.nearest(F.col("d2")).alias("c"), F.array_min("d2").alias("m")).collect()
    assert [r["c"] for r in out] == [1, 0, 1]
    assert sum(r["m"] for r in out) == pytest.approx(0.5)
    tie = spark.createDataFrame([([0.2, 0.2],)], "d2 array<double>")
    assert tie.select(km.nearest(F.col("d2"))).first()[0] == 0


def test_kmeans_matches_a_numpy_lloyd_loop(spark):
    rng = np.random.default_rng(0)
    pts = np.vstack([rng.normal(0, 0.3, (100, 2)), rng.normal(2, 0.3, (80, 2))])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "a double, b double").repartition(3)
    start = pts[[0, 150]]
    centers, counts, wcss, _ = km.kmeans(df, ["a", "b"], start)
    c = start.copy()
    for _ in range(100):
        lab = ((pts[:, None, :] - c[None]) ** 2).sum(2).argmin(1)
        new = np.array([pts[lab == j].mean(0) for j in range(2)])
        if np.allclose(new, c, atol=1e-12):
            break
        c = new
    assert np.allclose(centers, c, atol=1e-9)
    assert sorted(counts.tolist()) == sorted(np.bincount(lab).tolist())
    assert wcss == pytest.approx(((pts - c[lab]) ** 2).sum(), rel=1e-9)


def test_empty_cluster_keeps_its_centre(spark):
    df = spark.createDataFrame([(0.0,), (0.1,)], "a double")
    centers, counts, _, _ = km.kmeans(df, ["a"], np.array([[0.0], [100.0]]))
    assert centers[1, 0] == 100.0 and counts.tolist() == [2, 0]


@pytest.mark.parametrize("m", [3, 200])
def test_principal_axes_match_numpy_svd(spark, m):
    rng = np.random.default_rng(m)
    x = rng.normal(size=(m, 4)) @ rng.normal(size=(4, 4))
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double, d double")
    means, rows, s, vt = pca.principal_axes(df.repartition(2), ["a", "b", "c", "d"])
    xc = x - x.mean(0)
    _, s_np, vt_np = np.linalg.svd(xc, full_matrices=False)
    assert rows == m
    assert np.allclose(s[:len(s_np)], s_np, atol=1e-9)
    rank = int((s_np > 1e-9).sum())
    for k in range(rank):
        assert abs(abs(vt[k] @ vt_np[k]) - 1) < 1e-8
        assert vt[k][np.argmax(np.abs(vt[k]))] > 0


def test_centering_left_vectors_and_quantizing(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(50, 3))
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "id long, a double, b double, c double")
    centred = pca.center_columns(df, ["a", "b", "c"])
    means = centred.agg(*[F.avg(c) for c in "abc"]).first()
    assert all(abs(v) < 1e-12 for v in means)
    u = pca.left_singular_vectors(df, ["a", "b", "c"], "id", 2).orderBy("id").collect()
    u_np = np.linalg.svd(x - x.mean(0), full_matrices=False)[0]
    for j in range(2):
        col = np.array([r[f"u{j + 1}"] for r in u])
        assert abs(abs(col @ u_np[:, j]) - 1) < 1e-8
    q = km.quantize(df, ["a", "b"], np.array([[0.0, 0.0], [5.0, 5.0]])).collect()
    assert all(r["cluster"] == 0 and (r["a_q"], r["b_q"]) == (0.0, 0.0) for r in q)


def test_label_agreement_inverts_unless_exact(spark):
    df = spark.createDataFrame([(0, 1), (1, 0), (1, 0), (0, 0), (None, 1)], "a int, b int")
    loose = lg.label_agreement(df, "a", "b").first()
    assert (loose["n_match"], loose["n_mismatch"], loose["flipped"]) == (3, 1, True)
    exact = lg.label_agreement(df, "a", "b", exact=True).first()
    assert (exact["n_match"], exact["n_mismatch"], exact["flipped"]) == (1, 3, False)


def test_fit_agreement_queries_match_numpy(spark, sf_small):
    import duckdb

    from quarry.plans import points

    pts = np.array(duckdb.sql(f"SELECT point_id, x_0, x_1, label FROM '{sf_small}/labeled_points.parquet' "
                              "WHERE x_0 IS NOT NULL AND x_1 IS NOT NULL ORDER BY point_id").fetchall(), dtype=float)
    x, y = pts[:, 1:3], pts[:, 3]
    X = np.column_stack([x, np.ones(len(y))])
    t = np.zeros(3)
    for _ in range(10):
        p = 1 / (1 + np.exp(-X @ t))
        t = t + np.linalg.solve((X.T * (p * (1 - p))) @ X, X.T @ (y - p))
    pred = (X @ t > 0).astype(float)
    got = points.newton_fit_agreement(spark, sf_small).first()
    assert (got["n_match"], got["n_mismatch"]) == (int((pred == y).sum()), int((pred != y).sum()))
    c = x[:2].copy()
    for _ in range(100):
        lab = ((x[:, None, :] - c[None]) ** 2).sum(2).argmin(1)
        new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(2)])
        if np.abs(new - c).max() <= 1e-9:
            c = new
            break
        c = new
    lab = ((x[:, None, :] - c[None]) ** 2).sum(2).argmin(1)
    agree = int((lab == y).sum())
    got = points.kmeans_label_agreement(spark, sf_small).first()
    assert got["n_match"] == max(agree, len(y) - agree)
