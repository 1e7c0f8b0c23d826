"""Labelled two-feature point jobs: logistic regression, k-means, densities, summaries.

Every function takes ``(spark, data_dir)`` and reads ``labeled_points``
(features ``x_0``, ``x_1``; class ``label``).  Fits use the rows with both
features present, with a constant 1 as the last design column.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import vectors
from quarry.operators import clustering as km
from quarry.operators import grids
from quarry.operators import logistic as lg
from quarry.operators import stats
from quarry.operators.relational import seeded_uniform
from quarry.session import read_table

FEATURES = ("x_0", "x_1")
TERMS = ("x_0", "x_1", "intercept")
THETA = (2.0, 1.5, 0.5)            # coefficient vector scored by the single-theta reports
NEWTON_STEPS = 10
ASCENT_STEPS = 250
ASCENT_RATE = 0.05
SURFACE_SIZE = 100                 # grid values per coefficient
SURFACE_RANGE = (-5.0, 5.0)
DENSITY_POINTS = 200
VIOLIN_POINTS = 100
DENSITY_2D_POINTS = 50
HEX_CELLS = 20
CENTERS = ((0.734, 0.240), (-0.522, -1.031))   # given centres of the assignment report
INIT_K = 5
SEED = 42


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_points")


def _complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return _points(spark, data_dir).where(F.col("x_0").isNotNull() & F.col("x_1").isNotNull())


def _design(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.design(_points(spark, data_dir), FEATURES, "label")


def _terms_frame(spark: SparkSession, values) -> DataFrame:
    return spark.createDataFrame([(t, float(v)) for t, v in zip(TERMS, values)],
                                 "term string, value double")


# ---------------------------------------------------------------- logistic regression


def logistic_newton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood coefficients after ten Newton steps from zero."""
    theta = lg.newton(_design(spark, data_dir), FEATURES, NEWTON_STEPS)
    return _terms_frame(spark, theta)


def logistic_ascent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coefficient vector of 250 scaled gradient-ascent steps from zero."""
    path = lg.gradient_ascent(_design(spark, data_dir), FEATURES, ASCENT_STEPS, ASCENT_RATE, scaled=True)
    data = [(step, t, float(v)) for step, theta in enumerate(path) for t, v in zip(TERMS, theta)]
    return spark.createDataFrame(data, "step int, term string, value double")


def log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bernoulli log-likelihood of the labels at the fixed theta, and rows used."""
    rows = _design(spark, data_dir)
    z = lg.linear_score(FEATURES, THETA)
    return rows.agg(F.sum(lg.loglik_term(z, F.col("_y"))).alias("log_likelihood"),
                    F.count(F.lit(1)).alias("m"))


def logistic_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient of the log-likelihood at the fixed theta."""
    s = lg.summary(_design(spark, data_dir), FEATURES, THETA, hessian=False)
    return _terms_frame(spark, s["gradient"])


def likelihood_hessian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hessian of the log-likelihood at the fixed theta, 9 rows."""
    s = lg.summary(_design(spark, data_dir), FEATURES, THETA)
    h = s["hessian"]
    data = [(a, b, float(h[i, j])) for i, a in enumerate(TERMS) for j, b in enumerate(TERMS)]
    return spark.createDataFrame(data, "row_term string, col_term string, value double")


def likelihood_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood on a 100 x 100 grid of the feature coefficients, intercept 0."""
    axis = np.linspace(SURFACE_RANGE[0], SURFACE_RANGE[1], SURFACE_SIZE)
    t0, t1 = np.meshgrid(axis, axis, indexing="ij")
    grid = np.column_stack([t0.ravel(), t1.ravel()])
    rows = _design(spark, data_dir)
    sums = grids.grid_sums(rows, [*FEATURES, "_y"], len(grid), grids.bernoulli_loglik(grid),
                           group=None)
    n = SURFACE_SIZE
    step = (SURFACE_RANGE[1] - SURFACE_RANGE[0]) / (n - 1)
    i = (F.col("cell") / n).cast("int")
    j = (F.col("cell") % n).cast("int")
    return sums.select(i.alias("i"), j.alias("j"),
                       (F.lit(SURFACE_RANGE[0]) + i * step).alias("theta_0"),
                       (F.lit(SURFACE_RANGE[0]) + j * step).alias("theta_1"),
                       F.col("total").alias("log_likelihood"))


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and hard label of every point under the fixed theta."""
    z = lg.linear_score(FEATURES, THETA)
    return _points(spark, data_dir).select(
        "point_id", z.alias("z"), lg.sigmoid(z).alias("prob"), lg.heaviside(z).cast("int").alias("predicted"))


def class_axis_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point projected onto the line through the two class means.

    ``t`` is the signed distance along the line from the middle between the means,
    above 0 on the side of class 1.  All is null if a class is missing or the means are equal.
    """
    rows = _complete(spark, data_dir)
    means = {r["label"]: np.array([r["a"], r["b"]]) for r in rows.where(F.col("label").isin(0, 1)).groupBy("label").agg(
        F.avg("x_0").alias("a"), F.avg("x_1").alias("b")).collect()}
    if len(means) < 2 or np.array_equal(means[0], means[1]):
        return rows.select("point_id", *(F.lit(None).cast(kind).alias(name) for name, kind in (
            ("t", "double"), ("projection", "array<double>"), ("distance", "double"))))
    middle, axis = (F.array(*(F.lit(float(v)) for v in vector)) for vector in (
        (means[0] + means[1]) / 2, means[1] - means[0]))
    x = vectors.assemble(FEATURES, constant=None)
    off = rows.select("point_id", x.alias("x"), vectors.add(x, vectors.scale(middle, F.lit(-1.0))).alias("off"))
    along = off.select("point_id", "x", vectors.dot(F.col("off"), vectors.unit(axis)).alias("t"),
                       vectors.add(middle, vectors.project(F.col("off"), axis)).alias("projection"))
    gap = vectors.norm(vectors.add(F.col("x"), vectors.scale(F.col("projection"), F.lit(-1.0))))
    return along.select("point_id", "t", "projection", gap.alias("distance"))


def misclassified_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points whose predicted label differs from the true one, with match totals."""
    z = lg.linear_score(FEATURES, THETA)
    scored = (_points(spark, data_dir)
              .select("point_id", "label", lg.heaviside(z).cast("int").alias("predicted"))
              .where(F.col("predicted").isNotNull()))
    totals = scored.agg(F.count_if(F.col("predicted") == F.col("label")).alias("a"),
                        F.count_if(F.col("predicted") != F.col("label")).alias("b")).first()
    return (scored.where(F.col("predicted") != F.col("label"))
            .select("point_id", "label", "predicted",
                    F.lit(int(totals["a"])).cast("long").alias("n_match"),
                    F.lit(int(totals["b"])).cast("long").alias("n_mismatch")))


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """XᵀX (features x_0, x_1 and the constant 'one') and Xᵀy, y the label."""
    names = ("x_0", "x_1", "one")
    rows = _complete(spark, data_dir).select("x_0", "x_1", F.lit(1.0).alias("one"),
                                             F.col("label").cast("double").alias("y"))
    pairs = [(a, b) for a in names for b in names] + [(a, "y") for a in names]
    sums = rows.agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}__{b}") for a, b in pairs])
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("row_term"), F.lit(b).alias("col_term"),
                 F.col(f"{a}__{b}").cast("double").alias("value")) for a, b in pairs])))


# ---------------------------------------------------------------- summaries and densities


def _feature_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return _points(spark, data_dir).unpivot(["point_id", "label"], list(FEATURES), "feature", "value")


def describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of each feature per class."""
    return stats.describe(_feature_long(spark, data_dir), ["label", "feature"], "value")


def column_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and limits padded by a tenth of the range per feature."""
    ext = _feature_long(spark, data_dir).groupBy("feature").agg(
        F.min("value").alias("min"), F.max("value").alias("max"))
    pad = (F.col("max") - F.col("min")) * 0.1
    return ext.select("feature", "min", "max", (F.col("min") - pad).alias("lo"),
                      (F.col("max") + pad).alias("hi"))


def _kde_params(s: float, n: int, lo: float, hi: float, points: int):
    h = s * n ** (-0.2)
    return h, np.linspace(lo - 3 * h, hi + 3 * h, points)


def density_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of x_0 on 200 grid points."""
    vals = _points(spark, data_dir).where(F.col("x_0").isNotNull()).select("x_0")
    st = vals.agg(F.count("x_0").alias("n"), F.stddev_samp("x_0").alias("s"),
                  F.min("x_0").alias("lo"), F.max("x_0").alias("hi")).first()
    h, grid = _kde_params(st["s"], st["n"], st["lo"], st["hi"], DENSITY_POINTS)
    sums = grids.grid_sums(vals, ["x_0"], DENSITY_POINTS, grids.gaussian_1d(grid, h))
    xs = F.element_at(F.array(*[F.lit(float(g)) for g in grid]), F.col("cell") + 1)
    return sums.select(F.col("cell").alias("k"), xs.alias("x"),
                       (F.col("total") / (st["n"] * h)).alias("density"))


def violin_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, the x_0 density on 100 grid points and the class quartiles.

    A class with one row, or with equal values only, has no density: it is null there.
    """
    vals = _points(spark, data_dir).where(F.col("x_0").isNotNull()).select("label", "x_0")
    per = vals.groupBy("label").agg(F.count("x_0").alias("n"), F.stddev_samp("x_0").alias("s"),
                                    F.min("x_0").alias("lo"), F.max("x_0").alias("hi")).collect()
    widths, places, table = {}, {}, []
    for label, n, s, lo, hi in per:
        h, grid = _kde_params(s or 0.0, n, lo, hi, VIOLIN_POINTS)
        if h > 0:
            widths[label], places[label] = h, grid
        table += [(label, k, float(x), float(n * h) if h > 0 else None) for k, x in enumerate(grid)]
    sums = grids.grid_sums(vals.where(F.col("label").isin(list(widths))), ["x_0"], VIOLIN_POINTS,
                           grids.gaussian_1d_by_group(places, widths), group="label", group_type="int")
    grid = spark.createDataFrame(table, "label int, k int, x double, scale double")
    quart = stats.group_quantiles(vals, ["label"], "x_0", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    dens = grid.join(sums.select(F.col("g").alias("label"), F.col("cell").alias("k"), "total"), ["label", "k"], "left")
    return dens.join(quart, "label").select("label", "k", "x", (F.col("total") / F.col("scale")).alias("density"),
                                            "q1", "median", "q3")


def hexbin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of points in hexagonal cells (two offset lattices) over the features."""
    pts = _complete(spark, data_dir).select("x_0", "x_1")
    ext = pts.agg(F.min("x_0").alias("a0"), F.max("x_0").alias("b0"),
                  F.min("x_1").alias("a1"), F.max("x_1").alias("b1")).first()
    sx = (ext["b0"] - ext["a0"]) / HEX_CELLS
    sy = (ext["b1"] - ext["a1"]) / HEX_CELLS
    u = (F.col("x_0") - F.lit(ext["a0"])) / F.lit(sx)
    v = (F.col("x_1") - F.lit(ext["a1"])) / F.lit(sy)
    ia, ja = F.floor(u + 0.5), F.floor(v + 0.5)
    ib, jb = F.floor(u), F.floor(v)
    da = F.pow(u - ia, 2) + 3 * F.pow(v - ja, 2)
    db = F.pow(u - ib - 0.5, 2) + 3 * F.pow(v - jb - 0.5, 2)
    use_a = da <= db
    cells = pts.select(F.when(use_a, F.lit("A")).otherwise(F.lit("B")).alias("lattice"),
                       F.when(use_a, ia).otherwise(ib).cast("int").alias("i"),
                       F.when(use_a, ja).otherwise(jb).cast("int").alias("j"))
    return cells.groupBy("lattice", "i", "j").agg(F.count(F.lit(1)).alias("n"))


def density_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bivariate Gaussian kernel density on a 50 x 50 grid of the features."""
    pts = _complete(spark, data_dir).select("x_0", "x_1")
    st = pts.agg(F.count(F.lit(1)).alias("n"), F.var_samp("x_0").alias("v0"),
                 F.var_samp("x_1").alias("v1"), F.covar_samp("x_0", "x_1").alias("c"),
                 F.min("x_0").alias("a0"), F.max("x_0").alias("b0"),
                 F.min("x_1").alias("a1"), F.max("x_1").alias("b1")).first()
    n = st["n"]
    cov = np.array([[st["v0"], st["c"]], [st["c"], st["v1"]]]) * n ** (-1.0 / 3.0)
    g0 = np.linspace(st["a0"], st["b0"], DENSITY_2D_POINTS)
    g1 = np.linspace(st["a1"], st["b1"], DENSITY_2D_POINTS)
    sums = grids.grid_sums(pts, ["x_0", "x_1"], len(g0) * len(g1), grids.gaussian_2d(g0, g1, cov))
    m = DENSITY_2D_POINTS
    i = (F.col("cell") / m).cast("int")
    j = (F.col("cell") % m).cast("int")
    x0 = F.element_at(F.array(*[F.lit(float(g)) for g in g0]), i + 1)
    x1 = F.element_at(F.array(*[F.lit(float(g)) for g in g1]), j + 1)
    return sums.select(i.alias("i"), j.alias("j"), x0.alias("x_0"), x1.alias("x_1"),
                       (F.col("total") / n).alias("density"))


# ---------------------------------------------------------------- clustering


def _kmeans_fit(rows: DataFrame):
    """Two-cluster Lloyd fit started from the rows with the two least point ids."""
    first = rows.orderBy("point_id").limit(2).collect()
    start = np.array([[r["x_0"], r["x_1"]] for r in first])
    centers, counts, wcss, _ = km.kmeans(rows, FEATURES, start)
    return centers, counts, wcss


def _fit_centers(rows: DataFrame) -> np.ndarray:
    return _kmeans_fit(rows)[0]


def kmeans_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-cluster k-means from the two rows with the least ids."""
    rows = _complete(spark, data_dir).select("point_id", "x_0", "x_1")
    centers, counts, wcss = _kmeans_fit(rows)
    data = [(c, float(centers[c, 0]), float(centers[c, 1]), int(counts[c]), float(wcss))
            for c in range(len(centers))]
    return spark.createDataFrame(data, "cluster int, c_0 double, c_1 double, n bigint, wcss double")


def cluster_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest given centre of every point and the total of least squared distances."""
    centers = np.array(CENTERS)
    d2 = km.squared_distances(FEATURES, centers)
    rows = _complete(spark, data_dir).select("point_id", d2.alias("d2"))
    total = rows.agg(F.sum(F.array_min("d2")).alias("w")).first()["w"]
    return rows.select("point_id", "d2", km.nearest(F.col("d2")).alias("cluster"),
                       F.lit(float(total or 0.0)).alias("wcss"))


def initial_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five distinct random rows as starting centres, repeatable for the seed."""
    rows = _complete(spark, data_dir).select("point_id", "x_0", "x_1")
    return rows.orderBy(seeded_uniform(SEED, F.col("point_id")), "point_id").limit(INIT_K)


def kmeans_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Library k-means (k = 2) codebook with its distortion and within-cluster sum.

    distortion is the mean Euclidean distance from each point to its nearest
    code; wcss the sum of squared distances.
    """
    rows = _complete(spark, data_dir).select("x_0", "x_1")
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    model = KMeans(k=2, seed=SEED, featuresCol="features").fit(vec)
    codes = np.array([c.tolist() for c in model.clusterCenters()])
    d2 = km.squared_distances(FEATURES, codes)
    m = rows.select(F.array_min(d2).alias("m")).agg(
        F.avg(F.sqrt("m")).alias("distortion"), F.sum("m").alias("wcss")).first()
    data = [(i, float(c[0]), float(c[1]), float(m["distortion"]), float(m["wcss"]))
            for i, c in enumerate(codes)]
    return spark.createDataFrame(data, "code int, c_0 double, c_1 double, distortion double, wcss double")


def kmeans_wcss_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster squared distance and centres after every Lloyd step of the two-cluster fit."""
    rows = _complete(spark, data_dir).select("point_id", "x_0", "x_1")
    first = rows.orderBy("point_id").limit(2).collect()
    start = np.array([[r["x_0"], r["x_1"]] for r in first])
    data = [(step, wcss, [float(v) for v in centers.ravel()])
            for step, centers, _, wcss in km.lloyd_path(rows, FEATURES, start)]
    return spark.createDataFrame(data, "step int, wcss double, centers array<double>")


def kmeans_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the two k-means clusters recover the class labels.

    Clusters come from the same fit as ``kmeans_points``; cluster numbers are
    arbitrary, so agreement is counted up to swapping 0 and 1.
    """
    rows = _complete(spark, data_dir).select("point_id", "x_0", "x_1", "label")
    centers = _fit_centers(rows)
    assigned = rows.select("label", km.nearest(km.squared_distances(FEATURES, centers)).alias("cluster"))
    return lg.label_agreement(assigned, "label", "cluster", exact=False)


def newton_fit_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches and mismatches of the Newton-fitted classifier's hard labels with the classes."""
    theta = lg.newton(_design(spark, data_dir), FEATURES, NEWTON_STEPS)
    z = lg.linear_score(FEATURES, theta)
    scored = _complete(spark, data_dir).select("label", lg.heaviside(z).cast("int").alias("predicted"))
    return lg.label_agreement(scored, "label", "predicted", exact=True)


CLASS_AXIS_PROJECTION_SQL = """
WITH p AS (SELECT * FROM labeled_points WHERE x_0 IS NOT NULL AND x_1 IS NOT NULL),
m AS (SELECT avg(x_0) FILTER (label = 0) AS a0, avg(x_1) FILTER (label = 0) AS b0,
             avg(x_0) FILTER (label = 1) AS a1, avg(x_1) FILTER (label = 1) AS b1 FROM p),
u AS (SELECT (a0 + a1) / 2 AS ca, (b0 + b1) / 2 AS cb, (a1 - a0) / sqrt((a1 - a0) ** 2 + (b1 - b0) ** 2) AS ua,
             (b1 - b0) / sqrt((a1 - a0) ** 2 + (b1 - b0) ** 2) AS ub FROM m),
t AS (SELECT *, (x_0 - ca) * ua + (x_1 - cb) * ub AS t FROM p, u)
SELECT point_id, t, [ca + t * ua, cb + t * ub] AS projection, abs((x_0 - ca) * ub - (x_1 - cb) * ua) AS distance
FROM t"""

COLUMN_EXTENT_SQL = """
WITH l AS (SELECT 'x_0' AS feature, x_0 AS v FROM labeled_points UNION ALL
           SELECT 'x_1', x_1 FROM labeled_points)
SELECT feature, min(v) AS min, max(v) AS max, min(v) - 0.1 * (max(v) - min(v)) AS lo,
       max(v) + 0.1 * (max(v) - min(v)) AS hi FROM l GROUP BY 1"""

DESCRIBE_BY_CLASS_SQL = """
WITH l AS (SELECT label, 'x_0' AS feature, x_0 AS v FROM labeled_points UNION ALL
           SELECT label, 'x_1', x_1 FROM labeled_points)
SELECT label, feature, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM l WHERE v IS NOT NULL GROUP BY 1, 2"""

PREDICT_LABELS_SQL = """
SELECT point_id, 2.0 * x_0 + 1.5 * x_1 + 0.5 AS z, 1 / (1 + exp(-(2.0 * x_0 + 1.5 * x_1 + 0.5))) AS prob,
       CASE WHEN 2.0 * x_0 + 1.5 * x_1 + 0.5 > 0 THEN 1 WHEN x_0 IS NULL OR x_1 IS NULL THEN NULL ELSE 0 END AS predicted
FROM labeled_points"""

MISCLASSIFIED_POINTS_SQL = """
WITH p AS (SELECT point_id, label, CASE WHEN 2.0 * x_0 + 1.5 * x_1 + 0.5 > 0 THEN 1 ELSE 0 END AS predicted
           FROM labeled_points WHERE x_0 IS NOT NULL AND x_1 IS NOT NULL),
t AS (SELECT count(*) FILTER (WHERE predicted = label) AS a, count(*) FILTER (WHERE predicted <> label) AS b FROM p)
SELECT point_id, label, predicted, a::BIGINT AS n_match, b::BIGINT AS n_mismatch FROM p, t WHERE predicted <> label"""

LOG_LIKELIHOOD_SQL = """
WITH z AS (SELECT label::DOUBLE AS y, 2.0 * x_0 + 1.5 * x_1 + 0.5 AS z FROM labeled_points
           WHERE x_0 IS NOT NULL AND x_1 IS NOT NULL)
SELECT sum(y * z - greatest(z, 0) - ln(1 + exp(-abs(z)))) AS log_likelihood, count(*)::BIGINT AS m FROM z"""

GRAM_MATRIX_SQL = """
WITH r AS (SELECT x_0, x_1, 1.0::DOUBLE AS one, label::DOUBLE AS y FROM labeled_points
           WHERE x_0 IS NOT NULL AND x_1 IS NOT NULL)
SELECT * FROM (
  SELECT 'x_0' AS row_term, 'x_0' AS col_term, sum(x_0 * x_0) AS value FROM r UNION ALL
  SELECT 'x_0', 'x_1', sum(x_0 * x_1) FROM r UNION ALL SELECT 'x_0', 'one', sum(x_0) FROM r UNION ALL
  SELECT 'x_1', 'x_0', sum(x_1 * x_0) FROM r UNION ALL SELECT 'x_1', 'x_1', sum(x_1 * x_1) FROM r UNION ALL
  SELECT 'x_1', 'one', sum(x_1) FROM r UNION ALL SELECT 'one', 'x_0', sum(x_0) FROM r UNION ALL
  SELECT 'one', 'x_1', sum(x_1) FROM r UNION ALL SELECT 'one', 'one', sum(one) FROM r UNION ALL
  SELECT 'x_0', 'y', sum(x_0 * y) FROM r UNION ALL SELECT 'x_1', 'y', sum(x_1 * y) FROM r UNION ALL
  SELECT 'one', 'y', sum(y) FROM r)"""

HEXBIN_COUNTS_SQL = """
WITH p AS (SELECT x_0, x_1 FROM labeled_points WHERE x_0 IS NOT NULL AND x_1 IS NOT NULL),
e AS (SELECT min(x_0) AS a0, (max(x_0) - min(x_0)) / 20 AS sx, min(x_1) AS a1, (max(x_1) - min(x_1)) / 20 AS sy FROM p),
uv AS (SELECT (x_0 - a0) / sx AS u, (x_1 - a1) / sy AS v FROM p, e),
c AS (SELECT u, v, floor(u + 0.5) AS ia, floor(v + 0.5) AS ja, floor(u) AS ib, floor(v) AS jb FROM uv),
d AS (SELECT *, (u - ia) ^ 2 + 3 * (v - ja) ^ 2 <= (u - ib - 0.5) ^ 2 + 3 * (v - jb - 0.5) ^ 2 AS use_a FROM c)
SELECT CASE WHEN use_a THEN 'A' ELSE 'B' END AS lattice,
       CAST(CASE WHEN use_a THEN ia ELSE ib END AS INTEGER) AS i,
       CAST(CASE WHEN use_a THEN ja ELSE jb END AS INTEGER) AS j, count(*)::BIGINT AS n
FROM d GROUP BY ALL"""

_SCORED_SQL = """
s AS (SELECT x_0, x_1, 1.0::DOUBLE AS intercept, label::DOUBLE AS y,
             1.0 / (1.0 + exp(-(2.0 * x_0 + 1.5 * x_1 + 0.5))) AS p
      FROM labeled_points WHERE x_0 IS NOT NULL AND x_1 IS NOT NULL)"""

LOGISTIC_GRADIENT_SQL = f"""
WITH {_SCORED_SQL}
SELECT * FROM (
  SELECT 'x_0' AS term, sum(x_0 * (y - p)) AS value FROM s UNION ALL
  SELECT 'x_1', sum(x_1 * (y - p)) FROM s UNION ALL
  SELECT 'intercept', sum(y - p) FROM s)"""

LIKELIHOOD_HESSIAN_SQL = f"""
WITH {_SCORED_SQL},
l AS (SELECT t.term, t.v, p, row_id FROM (SELECT *, row_number() OVER () AS row_id FROM s) r,
      LATERAL (VALUES ('x_0', r.x_0), ('x_1', r.x_1), ('intercept', r.intercept)) AS t(term, v))
SELECT a.term AS row_term, b.term AS col_term, -sum(a.v * b.v * a.p * (1 - a.p)) AS value
FROM l a JOIN l b USING (row_id) GROUP BY 1, 2"""

CLUSTER_ASSIGNMENT_SQL = """
WITH d AS (SELECT point_id, [(x_0 - 0.734) ^ 2 + (x_1 - 0.240) ^ 2, (x_0 + 0.522) ^ 2 + (x_1 + 1.031) ^ 2] AS d2
           FROM labeled_points WHERE x_0 IS NOT NULL AND x_1 IS NOT NULL)
SELECT point_id, d2, CASE WHEN d2[2] < d2[1] THEN 1 ELSE 0 END::INTEGER AS cluster,
       sum(list_min(d2)) OVER () AS wcss
FROM d"""
