"""Chart statistics and summaries: quantiles, histograms, box plots, intervals, SQL oracles."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import stats
from quarry.plans import nutrients, points
from tests.oracle import assert_matches_sql


def _values(spark, groups):
    rows = [(g, float(v) if v is not None else None) for g, vs in groups.items() for v in vs]
    return spark.createDataFrame(rows, "g string, v double")


def test_group_quantiles_interpolate_like_numpy(spark):
    rng = np.random.default_rng(2)
    groups = {"hot": list(rng.normal(size=700)), "a": [1.0, 2.0, 3.0, 4.0], "one": [5.0], "nulls": [None, 2.0]}
    got = {r["g"]: (r["q1"], r["q2"], r["q3"]) for r in
           stats.group_quantiles(_values(spark, groups), ["g"], "v", [0.25, 0.5, 0.75], ["q1", "q2", "q3"]).collect()}
    for g, vs in groups.items():
        vals = [v for v in vs if v is not None]
        assert got[g] == pytest.approx(tuple(np.percentile(vals, [25, 50, 75])), rel=1e-12)
    assert got["a"] == (1.75, 2.5, 3.25)


def test_histogram_has_equal_widths_a_closed_last_bin_and_empty_bins(spark):
    df = _values(spark, {"s": [0.0, 1.0, 1.0, 10.0], "c": [3.0, 3.0]})
    got = {(r["g"], r["bin"]): (r["lo"], r["hi"], r["n"]) for r in stats.histogram(df, "g", "v", 5).collect()}
    assert [got[("s", b)][2] for b in range(1, 6)] == [3, 0, 0, 0, 1]
    assert all(got[("s", b)][:2] == (0.0, 10.0) for b in range(1, 6))
    assert sum(got[("c", b)][2] for b in range(1, 6)) == 2 and got[("c", 1)][0] == 2.5


def test_box_stats_whiskers_and_outliers(spark):
    df = _values(spark, {"g": [1, 2, 3, 4, 5, 6, 7, 8, 100]})
    r = stats.box_stats(df, "g", "v").first()
    assert (r["q1"], r["median"], r["q3"]) == (3.0, 5.0, 7.0)
    assert (r["whisker_lo"], r["whisker_hi"], r["n_outliers"]) == (1.0, 8.0, 1)


def test_mean_interval(spark):
    vals = [1.0, 2.0, 3.0, 4.0]
    r = stats.mean_interval(_values(spark, {"g": vals, "one": [7.0]}), "g", "v").orderBy("g").collect()
    half = stats.Z95 * np.std(vals, ddof=1) / 2
    assert r[0]["mean"] == 2.5 and r[0]["hi"] == pytest.approx(2.5 + half)
    assert r[1]["n"] == 1 and r[1]["lo"] is None


def test_sample_per_group_takes_at_most_k_per_group(spark):
    df = spark.range(3000).select(F.col("id"), (F.when(F.col("id") % 10 == 0, "small").otherwise("hot")).alias("g"))
    got = stats.sample_per_group(df, "g", "id", 200, 1).groupBy("g").count().collect()
    assert {r["g"]: r["count"] for r in got} == {"hot": 200, "small": 200}
    few = stats.sample_per_group(df.where("g = 'small'"), "g", "id", 1000, 1)
    assert few.count() == 300


SQL_CHECKED = {
    "column_extent": (points, points.COLUMN_EXTENT_SQL),
    "describe_by_class": (points, points.DESCRIBE_BY_CLASS_SQL),
    "predict_labels": (points, points.PREDICT_LABELS_SQL),
    "misclassified_points": (points, points.MISCLASSIFIED_POINTS_SQL),
    "log_likelihood": (points, points.LOG_LIKELIHOOD_SQL),
    "logistic_gradient": (points, points.LOGISTIC_GRADIENT_SQL),
    "likelihood_hessian": (points, points.LIKELIHOOD_HESSIAN_SQL),
    "cluster_assignment": (points, points.CLUSTER_ASSIGNMENT_SQL),
    "gram_matrix": (points, points.GRAM_MATRIX_SQL),
    "hexbin_counts": (points, points.HEXBIN_COUNTS_SQL),
    "region_long_form": (nutrients, nutrients.REGION_LONG_FORM_SQL),
    "describe_columns": (nutrients, nutrients.DESCRIBE_COLUMNS_SQL),
    "covariance_matrix": (nutrients, nutrients.COVARIANCE_MATRIX_SQL),
    "pairwise_bins": (nutrients, nutrients.PAIRWISE_BINS_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CHECKED))
def test_statistics_query_matches_sql(spark, sf_small, name):
    module, sql = SQL_CHECKED[name]
    assert_matches_sql(getattr(module, name)(spark, sf_small), sf_small, sql)


def test_pca_components_match_numpy(spark, sf_small):
    import duckdb

    cols = list(nutrients.REGIONS)
    con = duckdb.connect()
    x = np.array(con.sql(f"SELECT {', '.join(cols)} FROM '{sf_small}/nutrient_table.parquet' "
                         f"WHERE {' AND '.join(c + ' IS NOT NULL' for c in cols)}").fetchall(), dtype=float)
    _, s, vt = np.linalg.svd(x - x.mean(0), full_matrices=False)
    got = nutrients.pca_components(spark, sf_small).collect()
    by = {(r["component"], r["feature"]): r for r in got}
    for k in range(len(cols)):
        v = np.array([by[(k + 1, c)]["loading"] for c in cols])
        assert abs(abs(v @ vt[k]) - 1) < 1e-8
        assert by[(k + 1, cols[0])]["variance"] == pytest.approx(s[k] ** 2 / len(x), rel=1e-8)


def test_sample_fallback_for_short_groups_gives_the_same_rows(spark):
    df = spark.range(3000).select(F.col("id"), F.when(F.col("id") % 10 == 0, None).otherwise(
        F.when(F.col("id") % 3 == 0, "a").otherwise("b")).alias("g"))
    normal = stats.sample_per_group(df, "g", "id", 200, 9)
    # With no oversampling most groups fall short of 200 survivors and are taken whole.
    forced = stats.sample_per_group(df, "g", "id", 200, 9, oversample=0.0)
    a = sorted((r["g"] or "", r["id"]) for r in normal.collect())
    b = sorted((r["g"] or "", r["id"]) for r in forced.collect())
    assert a == b and len(a) == 600


def test_approximate_quartiles_are_observed_values_of_nearby_rank(spark):
    rng = np.random.default_rng(6)
    vals = list(rng.normal(size=5000))
    df = _values(spark, {"g": vals})
    got = stats.describe(df, ["g"], "v", approximate=True).first()
    ordered = np.sort(vals)
    for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        assert got[name] in set(vals)
        rank = int(np.searchsorted(ordered, got[name]))
        assert abs(rank - p * (len(vals) - 1)) <= 5000 / 10_000 * 2 + 1
