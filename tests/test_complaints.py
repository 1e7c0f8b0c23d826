"""Request-log ingest and reports: parsing rules, copy collapsing, top-k, SQL oracles."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.operators import ingest as ing
from quarry.operators import relational as rel
from quarry.plans import complaints as plans
from tests.oracle import assert_matches_sql


def test_parse_stamp_is_strict(spark):
    texts = ["2024-02-29 13:05:09.123", "2023-02-29 10:00:00.000", "2024-01-01 10:00:60.000",
             "2024-13-01 00:00:00.000", "2024-01-01 00:00:00", "unknown", None,
             "2024-01-01 00:00:00.000"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["ts"] for r in df.select(ing.parse_stamp(F.col("t")).alias("ts")).collect()]
    assert got[0] == dt.datetime(2024, 2, 29, 13, 5, 9, 123000)
    assert got[1:7] == [None] * 6
    assert got[7] == dt.datetime(2024, 1, 1)


def test_untimed_flags_exact_midnight_only(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1),), (dt.datetime(2024, 1, 1, 0, 0, 0, 1000),)],
                               "ts timestamp_ntz")
    assert [r[0] for r in df.select(ing.untimed(F.col("ts"))).collect()] == [True, False]


def test_collapse_copies_keeps_latest_then_least_row(spark):
    rows = [(1, "b", dt.datetime(2024, 1, 2)), (1, "a", dt.datetime(2024, 1, 3)),
            (1, "c", dt.datetime(2024, 1, 3)), (2, "z", dt.datetime(2024, 1, 1)),
            (2, "z", dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "k long, v string, loaded timestamp_ntz")
    got = {r["k"]: r["v"] for r in rel.collapse_copies(df, "k", "loaded").collect()}
    assert got == {1: "a", 2: "z"}


def test_clean_and_quarantine_split_every_row(spark):
    # Made-up log rows: a copy, an untimed row, a null date and a bad date.
    loaded = dt.datetime(2024, 5, 1)
    rows = [(1, "2024-01-01 10:00:00.000", "A", "Noise", None, "X", loaded),
            (1, "2024-01-01 10:00:00.000", "A", "Noise", None, "X", loaded),
            (2, "2024-01-02 00:00:00.000", "B", "Heat", "d", None, loaded),
            (3, None, "B", "Heat", None, None, loaded),
            (4, "unknown", "C", "Heat", None, "Y", loaded)]
    raw = spark.createDataFrame(rows, ing.RAW_COMPLAINT_SCHEMA)
    clean = {r["complaint_id"]: r["untimed"] for r in ing.clean_requests(raw).collect()}
    assert clean == {1: False, 2: True}
    bad = {r["complaint_id"]: r["reason"] for r in ing.quarantined_rows(raw).collect()}
    assert bad == {3: "null_date", 4: "bad_date"}


def test_ingest_rerun_gives_the_same_table(spark):
    loaded = dt.datetime(2024, 5, 1)
    rows = [(i, f"2024-01-{1 + i % 28:02d} 10:00:00.000", "A", "T", None, None, loaded) for i in range(50)]
    raw = spark.createDataFrame(rows + rows[:5], ing.RAW_COMPLAINT_SCHEMA)
    out = tempfile.mkdtemp(prefix="ingest-test-")
    first = sorted(ing.ingest(raw, out).collect())
    second = sorted(ing.ingest(raw, out).collect())
    assert first == second and len(first) == 50
    assert os.path.isdir(f"{out}/quarantine")


def test_running_bounds_stack_values_in_order(spark):
    df = spark.createDataFrame([("w1", "a", 20), ("w1", "b", 30), ("w1", "c", 40), ("w2", "a", 5)],
                               "week string, category string, n long")
    got = {(r["week"], r["category"]): (r["bottom"], r["top"])
           for r in rel.running_bounds(df, "week", "category", "n").collect()}
    assert [got[("w1", c)][1] for c in "abc"] == [20, 50, 90]
    assert got[("w1", "a")][0] == 0 and got[("w2", "a")] == (0, 5)


def test_top_k_ranks_with_tie_breaker(spark):
    df = spark.createDataFrame([("x", 3), ("y", 5), ("z", 3), (None, 9)], "k string, n long")
    got = [(r["k"], r["rank"]) for r in
           rel.top_k(df, [F.col("n").desc(), F.col("k").asc_nulls_first()], 3).orderBy("rank").collect()]
    assert got == [(None, 1), ("y", 2), ("x", 3)]


def test_exact_sample_is_exact_and_layout_independent(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    a = rel.exact_sample(df.repartition(1), "k", 100, 3)
    b = rel.exact_sample(df.repartition(7), "k", 100, 3)
    ka, kb = sorted(r["k"] for r in a.collect()), sorted(r["k"] for r in b.collect())
    assert ka == kb and len(set(ka)) == 100
    assert rel.exact_sample(df, "k", 10_000, 3).count() == 5000


def test_half_open_window_excludes_its_end(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1),), (dt.datetime(2024, 3, 8),)], "t timestamp_ntz")
    assert df.where(rel.half_open("t", "2024-03-01 00:00:00", "2024-03-08 00:00:00")).count() == 1


SQL_CHECKED = {
    "complaint_ingest": plans.COMPLAINT_INGEST_SQL,
    "distinct_agencies": plans.DISTINCT_AGENCIES_SQL,
    "city_distinct_counts": plans.CITY_DISTINCT_COUNTS_SQL,
    "type_case_variants": plans.TYPE_CASE_VARIANTS_SQL,
    "type_frequency": plans.TYPE_FREQUENCY_SQL,
    "noise_type_counts": plans.NOISE_TYPE_COUNTS_SQL,
    "top_cities": plans.TOP_CITIES_SQL,
    "top_city_values": plans.TOP_CITY_VALUES_SQL,
    "type_city_shares": plans.TYPE_CITY_SHARES_SQL,
    "top_city_type_counts": plans.TOP_CITY_TYPE_COUNTS_SQL,
    "stacked_city_totals": plans.STACKED_CITY_TOTALS_SQL,
    "hourly_counts": plans.HOURLY_COUNTS_SQL,
    "untimed_count": plans.UNTIMED_COUNT_SQL,
    "noise_by_hour": plans.NOISE_BY_HOUR_SQL,
    "top_type_hourly_profile": plans.TOP_TYPE_HOURLY_PROFILE_SQL,
    "complaints_in_window": plans.COMPLAINTS_IN_WINDOW_SQL,
    "agency_representative": plans.AGENCY_REPRESENTATIVE_SQL,
    "agency_type_counts": plans.AGENCY_TYPE_COUNTS_SQL,
    "shares_export_check": plans.SHARES_EXPORT_CHECK_SQL,
    "type_city_matrix": plans.TYPE_CITY_MATRIX_SQL,
    "type_year_change": plans.TYPE_YEAR_CHANGE_SQL,
    "load_delay_extremes": plans.LOAD_DELAY_EXTREMES_SQL,
    "load_delay_pairs": plans.LOAD_DELAY_PAIRS_SQL,
    "complaint_slice": plans.COMPLAINT_SLICE_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL_CHECKED))
def test_report_matches_sql(spark, sf_small, name):
    assert_matches_sql(getattr(plans, name)(spark, sf_small), sf_small, SQL_CHECKED[name])


def test_csv_export_round_trips_the_clean_table(spark, sf_small):
    assert_matches_sql(plans.complaint_csv_export(spark, sf_small), sf_small, plans.COMPLAINT_INGEST_SQL)


def test_sample_has_exactly_1000_distinct_requests(spark, sf_mid):
    rows = plans.complaint_sample(spark, sf_mid).collect()
    assert len(rows) == 1000 and len({r["complaint_id"] for r in rows}) == 1000
    again = plans.complaint_sample(spark, sf_mid).collect()
    assert sorted(r["complaint_id"] for r in rows) == sorted(r["complaint_id"] for r in again)
