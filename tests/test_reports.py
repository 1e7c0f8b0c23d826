"""Reports over single tables against plain versions in SQL and NumPy, and their edge cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.oracle import assert_matches_sql, duck_rows
from quarry.functions.listings import extract_listings
from quarry.operators import tidy
from quarry.plans import cases, nutrients, points


def test_prevalence_keeps_every_population_record(spark, sf_mid):
    assert_matches_sql(cases.tb_prevalence(spark, sf_mid), sf_mid, cases.TB_PREVALENCE_SQL)


def test_class_axis_projection_matches_sql(spark, sf_small):
    assert_matches_sql(points.class_axis_projection(spark, sf_small), sf_small, points.CLASS_AXIS_PROJECTION_SQL)


def test_left_singular_vectors_rebuild_the_table(spark, sf_mid):
    u = {r.product_id: r.u for r in nutrients.left_singular_vectors(spark, sf_mid).collect()}
    rows = duck_rows(sf_mid, "SELECT product_id, north, south, east, west, central, islands FROM nutrient_table")[1]
    kept = [r for r in rows if None not in r]
    x = np.array([r[1:] for r in kept])
    x = x - x.mean(axis=0)
    found = np.array([u[r[0]] for r in kept])
    assert u.keys() == {r[0] for r in kept}
    assert np.allclose(found.T @ found, np.eye(6), atol=1e-9)
    assert np.allclose(found @ (found.T @ x), x, atol=1e-6 * np.abs(x).max())


def _points_folder(spark, tmp_path, rows) -> str:
    spark.createDataFrame(rows, "point_id long, x_0 double, x_1 double, label int").write.parquet(
        f"{tmp_path}/labeled_points.parquet")
    return str(tmp_path)


def test_violins_of_small_and_constant_classes_have_quartiles(spark, tmp_path):
    folder = _points_folder(spark, tmp_path, [(1, 2.0, 0.0, 0), (2, 3.0, 0.0, 1), (3, 3.0, 1.0, 1), (4, 0.0, 1.0, 2),
                                              (5, 4.0, 1.0, 2)])
    got = points.violin_stats(spark, folder).collect()
    assert len(got) == 300
    for label, quartiles in ((0, (2.0, 2.0, 2.0)), (1, (3.0, 3.0, 3.0)), (2, (1.0, 2.0, 3.0))):
        own = [r for r in got if r.label == label]
        assert {(r.q1, r.median, r.q3) for r in own} == {quartiles}
        assert all((r.density is None) == (label < 2) for r in own)


@pytest.mark.parametrize("rows", [[(1, 2.0, 0.0, 1)], [(1, 2.0, 0.0, 1), (2, 2.0, 0.0, 0)]])
def test_no_axis_between_missing_or_equal_means(spark, tmp_path, rows):
    got = points.class_axis_projection(spark, _points_folder(spark, tmp_path, rows)).collect()
    assert [r[1:] for r in got] == [(None, None, None)] * len(rows)


def test_listing_names_may_be_empty_or_hold_line_breaks(spark):
    # A made-up page.
    item = '<li class="result-entry"><a class="entry-name" href="x"><span>{}</span></a> 3 reviews</li>'
    page = item.format("Two\nlines &amp; more") + item.format("") + '<li class="result-entry">no name</li>'
    got = extract_listings(spark.createDataFrame([(1, page)], "page_id long, html string"), "page_id", "html").collect()
    assert [(r["rank"], r["name"], r["stars"], r["reviews"]) for r in got] == [
        (1, "Two\nlines &amp; more", None, 3), (2, "", None, 3), (3, None, None, None)]


def test_two_rows_for_one_cell_are_an_error(spark):
    rows = spark.createDataFrame([("a", "x", 1), ("a", "x", 2), ("b", "y", 3)], "id string, key string, value int")
    with pytest.raises(PySparkException, match="two rows for one cell"):
        tidy.cast_wide(rows, "key", "value", ["x", "y"]).collect()


def test_codebook_is_as_good_as_plain_k_means(spark, sf_small):
    got = points.kmeans_codebook(spark, sf_small).orderBy("code").collect()
    x = np.array([r for r in duck_rows(sf_small, "SELECT x_0, x_1 FROM labeled_points")[1] if None not in r])
    gaps = np.linalg.norm(x[:, None] - np.array([[r.c_0, r.c_1] for r in got]), axis=2).min(axis=1)
    assert got[0].distortion == pytest.approx(gaps.mean()) and got[0].wcss == pytest.approx((gaps ** 2).sum())
    centers = x[:2]
    for _ in range(100):
        own = np.linalg.norm(x[:, None] - centers, axis=2).argmin(axis=1)
        centers = np.array([x[own == c].mean(axis=0) for c in range(2)])
    assert got[0].wcss <= 1.01 * ((x - centers[own]) ** 2).sum()


def test_a_review_count_beyond_the_integers_is_missing_and_stops_nothing(spark):
    # made-up page with an impossible number of reviews
    html = '<li class="result-entry">99999999999 reviews</li><li class="result-entry">12 reviews</li>'
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    assert [r.reviews for r in extract_listings(pages, "page_id", "html").orderBy("rank").collect()] == [None, 12]
