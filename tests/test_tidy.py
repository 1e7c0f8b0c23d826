"""Reshaping: melt and cast, separate and unite, code decoding, canonical form, equivalence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import tidy
from quarry.plans import cases as plans
from tests.oracle import assert_matches_sql

# A small country-year table with cases and population (three countries, two years).
TABLE1 = [("Afghanistan", 1999, 745, 19987071), ("Afghanistan", 2000, 2666, 20595360),
          ("Brazil", 1999, 37737, 172006362), ("Brazil", 2000, 80488, 174504898),
          ("China", 1999, 212258, 1272915272), ("China", 2000, 213766, 1280428583)]
SCHEMA1 = "country string, year int, cases long, population long"


def test_melt_then_cast_round_trips(spark):
    t1 = spark.createDataFrame(TABLE1, SCHEMA1)
    long = tidy.melt(t1, ["cases", "population"], "type", "count")
    assert long.count() == 12
    back = tidy.cast_wide(long, "type", "count", ["cases", "population"])
    eq = tidy.tables_equivalent(back, t1).first()
    assert eq["equivalent"] and eq["only_in_a"] == 0 and eq["only_in_b"] == 0


def test_melt_keeps_nulls(spark):
    df = spark.createDataFrame([("a", 1, None), ("b", None, 2)], "k string, x long, y long")
    assert tidy.melt(df, ["x", "y"], "key", "value").where(F.col("value").isNull()).count() == 2


def test_separate_then_unite_round_trips_with_missing_parts(spark):
    df = spark.createDataFrame([(1, "745/19987071"), (2, "12/"), (3, "/"), (4, "/7")],
                               "id int, rate string")
    parts = tidy.separate(df, "rate", ["cases", "population"], "/")
    got = {r["id"]: (r["cases"], r["population"]) for r in parts.collect()}
    assert got == {1: ("745", "19987071"), 2: ("12", None), 3: (None, None), 4: (None, "7")}
    assert "rate" not in parts.columns
    united = {r["id"]: r["rate"] for r in tidy.unite(parts, ["cases", "population"], "rate", "/").collect()}
    assert united == {1: "745/19987071", 2: "12", 3: "", 4: "7"}


@pytest.mark.parametrize("code,expected", [
    ("new_sp_m014", ("sp", "male", "0-14")),
    ("newrel_f65", ("rel", "female", "65+")),
    ("new_ep_f1524", ("ep", "female", "15-24")),
    ("new_sn_m5564", ("sn", "male", "55-64")),
    ("new_xx_m014", ("", "", "")),
    ("iso2", ("", "", "")),
])
def test_decode_code(spark, code, expected):
    df = spark.createDataFrame([(code,)], "code string")
    assert tuple(df.select(*tidy.decode_code(F.col("code"))).first()) == expected


def test_canonicalize_orders_columns_and_rows(spark):
    df = spark.createDataFrame([("y", "rat", 4), ("x", "cat", 2), ("x", "hat", 1), ("x", "bat", 2)],
                               "c string, a string, b int")
    got = tidy.canonicalize(df).orderBy("pos").collect()
    assert got[0].__fields__ == ["a", "b", "c", "pos"]
    assert [(r["c"], r["b"], r["a"], r["pos"]) for r in got] == [
        ("x", 2, "bat", 0), ("x", 2, "cat", 1), ("x", 1, "hat", 2), ("y", 4, "rat", 3)]


def test_equivalence_compares_whole_rows(spark):
    a = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("c", 3, None), ("c", 3, None)],
                              "a string, b int, c string")
    permuted = a.select("c", "b", "a").orderBy(F.desc("a"))
    assert tidy.tables_equivalent(a, permuted).first()["equivalent"]
    # Same column values but paired differently: not equivalent.
    swapped = spark.createDataFrame([("a", 2, "x"), ("b", 1, "y"), ("c", 3, None), ("c", 3, None)],
                                    "a string, b int, c string")
    res = tidy.tables_equivalent(a, swapped).first()
    assert not res["equivalent"] and res["only_in_a"] == 2 and res["only_in_b"] == 2
    renamed = a.withColumnRenamed("b", "z")
    assert not tidy.tables_equivalent(a, renamed).first()["equivalent"]
    # Multiplicity matters.
    assert not tidy.tables_equivalent(a, a.dropDuplicates()).first()["equivalent"]


def test_short_year(spark):
    df = spark.createDataFrame([(1985,), (2000,), (2013,)], "year int")
    assert [r[0] for r in df.select(tidy.short_year(F.col("year"))).collect()] == ["'85", "'00", "'13"]


def test_sum_present_is_null_only_when_all_missing(spark):
    df = spark.createDataFrame([(1, None), (None, None), (2, 3)], "a long, b long")
    assert [r[0] for r in df.select(tidy.sum_present(["a", "b"])).collect()] == [1, None, 5]


SQL_CHECKED = {
    "tb_tidy": plans.TB_TIDY_SQL,
    "tb_melt": plans.TB_MELT_SQL,
    "tb_cast_sex": plans.TB_CAST_SEX_SQL,
    "tb_type_year_mean": plans.TB_TYPE_YEAR_MEAN_SQL,
    "tb_short_year": plans.TB_SHORT_YEAR_SQL,
    "tb_canonicalize": plans.TB_CANONICALIZE_SQL,
    "tables_equivalent": plans.TABLES_EQUIVALENT_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL_CHECKED))
def test_case_table_query_matches_sql(spark, sf_small, name):
    assert_matches_sql(getattr(plans, name)(spark, sf_small), sf_small, SQL_CHECKED[name])


def test_decode_covers_every_count_column(spark, sf_small):
    rows = plans.tb_decode_codes(spark, sf_small).collect()
    assert len(rows) == 56 and all(r["type"] in plans.TYPES for r in rows)


def test_sex_ratio_sums_sexes(spark, sf_small):
    ratio = plans.tb_sex_ratio(spark, sf_small)
    tidy_rows = plans.tb_tidy(spark, sf_small)
    want = {(r["country"], r["year"], r["sex"]): r["n"] for r in
            tidy_rows.groupBy("country", "year", "sex").agg(F.sum("count").alias("n")).collect()}
    for r in ratio.collect():
        assert r["male"] == want.get((r["country"], r["year"], "male"))
        assert r["female"] == want.get((r["country"], r["year"], "female"))
