"""Regional consumption table jobs: principal components, covariance, bins, summaries.

Every function takes ``(spark, data_dir)`` and reads ``nutrient_table``
(one row per product, six regional consumption columns).
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import pca, stats
from quarry.session import read_table

REGIONS = ("north", "south", "east", "west", "central", "islands")
PAIR_BINS = 10
PROJECT_COMPONENTS = 2
TOP_PER_COMPONENT = 2


def _table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "nutrient_table")


def _axes(spark: SparkSession, data_dir: str):
    return pca.principal_axes(_table(spark, data_dir), REGIONS)


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadings and variance (sigma^2 / m) of every principal component."""
    _, m, s, vt = _axes(spark, data_dir)
    data = [(k + 1, f, float(vt[k, j]), float(s[k] ** 2 / m))
            for k in range(len(REGIONS)) for j, f in enumerate(REGIONS)]
    return spark.createDataFrame(data, "component int, feature string, loading double, variance double")


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every complete product on the first two components."""
    means, _, _, vt = _axes(spark, data_dir)
    rows = pca.complete_rows(_table(spark, data_dir), REGIONS)
    return rows.select("product_id", *[pca.projection(REGIONS, means, vt[k]).alias(f"pc{k + 1}")
                                       for k in range(PROJECT_COMPONENTS)])


def left_singular_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete product's entries in the six left singular vectors of the centred table."""
    k = len(REGIONS)
    found = pca.left_singular_vectors(_table(spark, data_dir), REGIONS, "product_id", k)
    return found.select("product_id", F.array(*(f"u{j + 1}" for j in range(k))).alias("u"))


def top_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two regions of largest absolute loading in each component."""
    _, _, _, vt = _axes(spark, data_dir)
    data = []
    for k in range(len(REGIONS)):
        ranked = sorted(range(len(REGIONS)), key=lambda j: (-abs(vt[k, j]), REGIONS[j]))
        for rank, j in enumerate(ranked[:TOP_PER_COMPONENT], start=1):
            data.append((k + 1, rank, REGIONS[j], float(vt[k, j])))
    return spark.createDataFrame(data, "component int, rank int, feature string, loading double")


def low_rank_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared error of the rank-k reconstruction for k = 0..6: the dropped sigma^2."""
    _, _, s, _ = _axes(spark, data_dir)
    sq = s ** 2
    data = [(k, float(sq[k:].sum())) for k in range(len(REGIONS) + 1)]
    return spark.createDataFrame(data, "k int, error double")


def pca_low_rank_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and rank k = 0..6, the squared error of its rank-k reconstruction.

    The error of a centred row x is |x|^2 minus its squared coordinates on the
    first k components (the components are orthonormal), written as column
    expressions on every row.  Summed over products it gives ``low_rank_error``.
    """
    means, _, _, vt = _axes(spark, data_dir)
    rows = pca.complete_rows(_table(spark, data_dir), REGIONS)
    centred = [F.col(c) - F.lit(float(mu)) for c, mu in zip(REGIONS, means)]
    norm2 = sum((c * c for c in centred[1:]), centred[0] * centred[0])
    coords = [pca.projection(REGIONS, means, vt[j]) for j in range(len(REGIONS))]
    errors, captured = [], F.lit(0.0)
    for k in range(len(REGIONS) + 1):
        errors.append(F.struct(F.lit(k).alias("k"), F.greatest(norm2 - captured, F.lit(0.0)).alias("error")))
        if k < len(REGIONS):
            captured = captured + coords[k] * coords[k]
    return rows.select("product_id", F.inline(F.array(*errors)))


def covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population covariance of every ordered pair of regions over complete rows."""
    rows = pca.complete_rows(_table(spark, data_dir), REGIONS)
    pairs = list(itertools.combinations_with_replacement(REGIONS, 2))
    cov = rows.agg(*[F.covar_pop(a, b).alias(f"{a}__{b}") for a, b in pairs])
    entries = []
    for a in REGIONS:
        for b in REGIONS:
            key = f"{a}__{b}" if REGIONS.index(a) <= REGIONS.index(b) else f"{b}__{a}"
            entries.append(F.struct(F.lit(a).alias("row_feature"), F.lit(b).alias("col_feature"),
                                    F.col(key).alias("value")))
    return cov.select(F.inline(F.array(*entries)))


def region_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """(region, product_id, value) for all six regions, nulls kept."""
    t = _table(spark, data_dir).select("product_id", *REGIONS)
    return t.unpivot(["product_id"], list(REGIONS), "region", "value").select("region", "product_id", "value")


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each region column."""
    long = region_long_form(spark, data_dir).withColumnRenamed("region", "feature")
    return stats.describe(long, ["feature"], "value")


def pairwise_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint 10 x 10 bin counts for every unordered pair of regions."""
    t = _table(spark, data_dir).select(*REGIONS)
    ext = t.agg(*[F.min(c).alias(f"lo_{c}") for c in REGIONS],
                *[F.max(c).alias(f"hi_{c}") for c in REGIONS]).first()
    binned = []
    for c in REGIONS:
        lo, hi = ext[f"lo_{c}"], ext[f"hi_{c}"]
        if lo is None:
            binned.append(F.lit(None).cast("int"))
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        width = (hi - lo) / PAIR_BINS
        b = F.least(F.floor((F.col(c) - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(PAIR_BINS))
        binned.append(F.when(F.col(c).isNotNull(), b))
    bins = t.select(*[b.alias(c) for b, c in zip(binned, REGIONS)])
    pairs = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                      F.col(a).alias("bx"), F.col(b).alias("by"))
             for a, b in itertools.combinations(REGIONS, 2)]
    cells = bins.select(F.inline(F.array(*pairs))).where(F.col("bx").isNotNull() & F.col("by").isNotNull())
    return cells.groupBy("col_a", "col_b", "bx", "by").agg(F.count(F.lit(1)).alias("n"))


PAIRWISE_BINS_SQL = """
WITH t AS (SELECT * FROM nutrient_table),
l AS (SELECT product_id, r, v FROM t UNPIVOT (v FOR r IN (north, south, east, west, central, islands))),
e AS (SELECT r, min(v) AS lo, max(v) AS hi FROM l GROUP BY r),
b AS (SELECT product_id, l.r, least(CAST(floor((v - lo) / ((hi - lo) / 10)) AS INTEGER) + 1, 10) AS bin
      FROM l JOIN e USING (r)),
o AS (SELECT * FROM (VALUES ('north', 0), ('south', 1), ('east', 2), ('west', 3), ('central', 4),
                            ('islands', 5)) AS o(r, k))
SELECT a.r AS col_a, c.r AS col_b, a.bin AS bx, c.bin AS by, count(*)::BIGINT AS n
FROM b a JOIN b c USING (product_id) JOIN o oa ON a.r = oa.r JOIN o oc ON c.r = oc.r
WHERE oa.k < oc.k GROUP BY 1, 2, 3, 4"""


REGION_LONG_FORM_SQL = """
SELECT region, product_id, value FROM
(SELECT * FROM (SELECT product_id, north, south, east, west, central, islands FROM nutrient_table)
 UNPIVOT INCLUDE NULLS (value FOR region IN (north, south, east, west, central, islands)))"""

DESCRIBE_COLUMNS_SQL = """
WITH l AS (SELECT * FROM (SELECT product_id, north, south, east, west, central, islands FROM nutrient_table)
           UNPIVOT (value FOR feature IN (north, south, east, west, central, islands)))
SELECT feature, count(value)::BIGINT AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM l GROUP BY 1"""

COVARIANCE_MATRIX_SQL = """
WITH c AS (SELECT * FROM nutrient_table WHERE north IS NOT NULL AND south IS NOT NULL AND east IS NOT NULL
           AND west IS NOT NULL AND central IS NOT NULL AND islands IS NOT NULL),
l AS (SELECT product_id, r, v FROM c UNPIVOT (v FOR r IN (north, south, east, west, central, islands))),
m AS (SELECT r, avg(v) AS mu FROM l GROUP BY r),
z AS (SELECT product_id, l.r, v - mu AS z FROM l JOIN m USING (r))
SELECT a.r AS row_feature, b.r AS col_feature, sum(a.z * b.z) / (SELECT count(*) FROM c) AS value
FROM z a JOIN z b USING (product_id) GROUP BY 1, 2"""
