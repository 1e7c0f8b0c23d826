"""Jobs without a SQL statement, each compared with a brute-force NumPy version on the small tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from quarry.plans import images, nutrients, points


def _np(data_dir: str, sql: str) -> np.ndarray:
    con = duckdb.connect()
    for name in ("labeled_points", "xy_series", "nutrient_table", "pixels"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return np.array(con.sql(sql).fetchall(), dtype=float)


def _phi(u):
    return np.exp(-0.5 * u * u) / np.sqrt(2 * np.pi)


def _kde(x, points_n):
    h = np.std(x, ddof=1) * len(x) ** -0.2
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, points_n)
    return grid, _phi((grid[:, None] - x[None, :]) / h).sum(1) / (len(x) * h)


def test_density_1d(spark, sf_small):
    x = _np(sf_small, "SELECT x_0 FROM labeled_points WHERE x_0 IS NOT NULL")[:, 0]
    grid, dens = _kde(x, 200)
    got = sorted((r["k"], r["x"], r["density"]) for r in points.density_1d(spark, sf_small).collect())
    assert [g[0] for g in got] == list(range(200))
    assert np.allclose([g[1] for g in got], grid, rtol=1e-12)
    assert np.allclose([g[2] for g in got], dens, rtol=1e-9)


def test_violin_stats(spark, sf_small):
    data = _np(sf_small, "SELECT label, x_0 FROM labeled_points WHERE x_0 IS NOT NULL")
    got = points.violin_stats(spark, sf_small).collect()
    for label in np.unique(data[:, 0]):
        x = data[data[:, 0] == label, 1]
        grid, dens = _kde(x, 100)
        rows = sorted((r["k"], r["x"], r["density"], r["q1"], r["median"], r["q3"])
                      for r in got if r["label"] == label)
        assert np.allclose([r[1] for r in rows], grid, rtol=1e-12)
        assert np.allclose([r[2] for r in rows], dens, rtol=1e-9)
        assert rows[0][3:] == pytest.approx(tuple(np.percentile(x, [25, 50, 75])), rel=1e-12)


def test_density_2d(spark, sf_small):
    p = _np(sf_small, "SELECT x_0, x_1 FROM labeled_points WHERE x_0 IS NOT NULL AND x_1 IS NOT NULL")
    n = len(p)
    k = np.cov(p.T, ddof=1) * n ** (-1 / 3)
    g0 = np.linspace(p[:, 0].min(), p[:, 0].max(), 50)
    g1 = np.linspace(p[:, 1].min(), p[:, 1].max(), 50)
    inv, det = np.linalg.inv(k), np.linalg.det(k)
    got = {(r["i"], r["j"]): r for r in points.density_2d(spark, sf_small).collect()}
    for i, j in [(0, 0), (10, 37), (25, 25), (49, 3)]:
        d = np.array([g0[i], g1[j]]) - p
        want = np.exp(-0.5 * np.einsum("ni,ij,nj->n", d, inv, d)).sum() / (2 * np.pi * np.sqrt(det)) / n
        assert got[(i, j)]["density"] == pytest.approx(want, rel=1e-9)
        assert (got[(i, j)]["x_0"], got[(i, j)]["x_1"]) == pytest.approx((g0[i], g1[j]))


def _design(data_dir):
    d = _np(data_dir, "SELECT x_0, x_1, label FROM labeled_points WHERE x_0 IS NOT NULL AND x_1 IS NOT NULL")
    return np.column_stack([d[:, :2], np.ones(len(d))]), d[:, 2]


def _loglik(X, y, t):
    z = X @ t
    return np.sum(y * z - np.logaddexp(0, z))


def test_likelihood_surface(spark, sf_small):
    X, y = _design(sf_small)
    axis = np.linspace(-5, 5, 100)
    got = {(r["i"], r["j"]): r for r in points.likelihood_surface(spark, sf_small).collect()}
    assert len(got) == 10_000
    for i, j in [(0, 0), (99, 99), (12, 80), (50, 49)]:
        r = got[(i, j)]
        assert (r["theta_0"], r["theta_1"]) == pytest.approx((axis[i], axis[j]))
        assert r["log_likelihood"] == pytest.approx(_loglik(X, y, np.array([axis[i], axis[j], 0.0])), rel=1e-9)


def test_logistic_ascent_first_and_last_steps(spark, sf_small):
    X, y = _design(sf_small)
    t, path = np.zeros(3), [np.zeros(3)]
    for _ in range(250):
        p = 1 / (1 + np.exp(-X @ t))
        t = t + 0.05 * X.T @ (y - p) / len(y)
        path.append(t.copy())
    got = {(r["step"], r["term"]): r["value"] for r in points.logistic_ascent(spark, sf_small).collect()}
    assert len(got) == 251 * 3
    for step in (0, 1, 2, 250):
        for k, term in enumerate(points.TERMS):
            assert got[(step, term)] == pytest.approx(path[step][k], rel=1e-9, abs=1e-12)


def _series(data_dir):
    rows = duckdb.sql(f"SELECT dataset, x, y FROM '{data_dir}/xy_series.parquet' WHERE y IS NOT NULL").fetchall()
    out = {}
    for name, x, yv in rows:
        out.setdefault(name, []).append((x, yv))
    return {k: np.array(v, dtype=float) for k, v in out.items()}


def test_principal_component_projections_and_errors(spark, sf_small):
    cols = list(nutrients.REGIONS)
    x = _np(sf_small, f"SELECT product_id, {', '.join(cols)} FROM nutrient_table WHERE "
                      + " AND ".join(f"{c} IS NOT NULL" for c in cols))
    ids, m = x[:, 0], x[:, 1:]
    xc = m - m.mean(0)
    _, s, vt = np.linalg.svd(xc, full_matrices=False)
    for k in range(len(vt)):
        if vt[k][np.argmax(np.abs(vt[k]))] < 0:
            vt[k] = -vt[k]
    proj = {r["product_id"]: (r["pc1"], r["pc2"]) for r in nutrients.pca_project(spark, sf_small).collect()}
    assert len(proj) == len(ids)
    for pid, row in zip(ids[:25], xc[:25]):
        assert proj[int(pid)] == pytest.approx((row @ vt[0], row @ vt[1]), rel=1e-8, abs=1e-8)
    errors = {r["k"]: r["error"] for r in nutrients.low_rank_error(spark, sf_small).collect()}
    for k in range(7):
        approx = xc @ vt[:k].T @ vt[:k]
        assert errors[k] == pytest.approx(np.sum((xc - approx) ** 2), rel=1e-6, abs=1e-6 * np.sum(xc ** 2))
    top = {(r["component"], r["rank"]): r["feature"] for r in nutrients.top_loadings(spark, sf_small).collect()}
    for k in range(6):
        order = sorted(range(6), key=lambda j: (-abs(vt[k, j]), cols[j]))
        assert [top[(k + 1, 1)], top[(k + 1, 2)]] == [cols[order[0]], cols[order[1]]]


def test_recolor_images_matches_per_image_kmeans(spark, sf_small):
    px = _np(sf_small, "SELECT image_id, row, col, r, g, b FROM pixels ORDER BY image_id, row, col")
    got = {(int(r["image_id"]), r["row"], r["col"]): (r["r"], r["g"], r["b"])
           for r in images.recolor_images(spark, sf_small).collect()}
    assert len(got) == len(px)
    for image in np.unique(px[:, 0])[:3]:
        sub = px[px[:, 0] == image]
        rgb = sub[:, 3:]
        where = {(int(a), int(b)): i for i, (a, b) in enumerate(sub[:, 1:3])}
        c = np.array([rgb[where[p]] for p in images.START_POSITIONS])
        labels = None
        for _ in range(100):
            new = ((rgb[:, None, :] - c[None]) ** 2).sum(2).argmin(1)
            for j in range(3):
                if (new == j).any():
                    c[j] = rgb[new == j].mean(0)
            if labels is not None and np.array_equal(new, labels):
                break
            labels = new
        want = np.trunc(c[labels]).astype(int)
        for i, (a, b) in enumerate(sub[:, 1:3]):
            assert got[(int(image), int(a), int(b))] == tuple(want[i])


def test_per_product_reconstruction_errors_sum_to_the_total(spark, sf_small):
    cols = list(nutrients.REGIONS)
    x = _np(sf_small, f"SELECT product_id, {', '.join(cols)} FROM nutrient_table WHERE "
                      + " AND ".join(f"{c} IS NOT NULL" for c in cols))
    xc = x[:, 1:] - x[:, 1:].mean(0)
    vt = np.linalg.svd(xc, full_matrices=False)[2]
    got = {(int(r["product_id"]), r["k"]): r["error"]
           for r in nutrients.pca_low_rank_reconstruction(spark, sf_small).collect()}
    for pid, row in zip(x[:10, 0], xc[:10]):
        for k in (0, 2, 6):
            approx = row @ vt[:k].T @ vt[:k]
            assert got[(int(pid), k)] == pytest.approx(np.sum((row - approx) ** 2), rel=1e-6, abs=1e-9)
    totals = {r["k"]: r["error"] for r in nutrients.low_rank_error(spark, sf_small).collect()}
    for k in range(7):
        s = sum(v for (_, kk), v in got.items() if kk == k)
        assert s == pytest.approx(totals[k], rel=1e-6, abs=1e-6 * totals[0])
