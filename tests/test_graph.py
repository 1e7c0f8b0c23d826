"""Graphs as edge tables and sparse matrices: symmetrising, ids, products, row-compressed form."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.operators.positions import exclusive_prefix_sum, global_position, position_within_group
from quarry.plans import friends as plans
from tests.oracle import assert_matches_sql

# A 3 x 3 matrix as (i, j, v) entries and x = (1, 2, 3); A x = (-1.4, 2.1, 4.0).
ENTRIES = [(0, 0, 0.0), (0, 1, -2.5), (0, 2, 1.2), (1, 0, 0.1), (1, 1, 1.0), (1, 2, 0.0),
           (2, 0, 6.0), (2, 1, -1.0), (2, 2, 0.0)]


def test_spmv_on_a_small_matrix(spark):
    coo = spark.createDataFrame(ENTRIES, "i long, j long, v double")
    x = spark.createDataFrame([(0, 1.0), (1, 2.0), (2, 3.0)], "j long, x double")
    rows = spark.range(4).withColumnRenamed("id", "i")
    got = {r["i"]: r["y"] for r in graph.spmv(coo, x, rows).collect()}
    assert got[0] == pytest.approx(-1.4, abs=1e-14)
    assert got[1] == pytest.approx(2.1, abs=1e-14)
    assert got[2] == pytest.approx(4.0, abs=1e-14)
    assert got[3] == 0.0


def test_spmv_adds_repeated_entries_and_rejects_missing_x(spark):
    coo = spark.createDataFrame([(0, 0, 1.0), (0, 0, 2.0), (0, 1, 1.0)], "i long, j long, v double")
    x = spark.createDataFrame([(0, 10.0), (1, 1.0)], "j long, x double")
    rows = spark.range(1).withColumnRenamed("id", "i")
    assert graph.spmv(coo, x, rows).first()["y"] == 31.0
    with pytest.raises(Exception):
        graph.spmv(coo, x.where("j = 0"), rows).collect()


def test_spmv_keyed_and_over_row_lists_agree(spark):
    coo = spark.createDataFrame(ENTRIES, "i long, j long, v double")
    x = spark.createDataFrame([(0, 1.0), (1, 2.0), (2, 3.0)], "j long, x double")
    rows = spark.range(4).withColumnRenamed("id", "i")
    lists = graph.adjacency_lists(coo, rows)
    by_lists = {r["i"]: r["y"] for r in graph.spmv_lists(lists, x).collect()}
    keyed_m = coo.select(F.concat(F.lit("r"), "i").alias("src"), F.concat(F.lit("r"), "j").alias("dst"), "v")
    keyed_x = x.select(F.concat(F.lit("r"), "j").alias("key"), "x")
    by_name = {r["name"]: r["y"] for r in graph.spmv_keyed(keyed_m, keyed_x, value="v").collect()}
    for i, want in [(0, -1.4), (1, 2.1), (2, 4.0)]:
        assert by_lists[i] == pytest.approx(want, abs=1e-14)
        assert by_name[f"r{i}"] == pytest.approx(want, abs=1e-14)
    assert by_lists[3] == 0.0 and "r3" not in by_name


def test_row_offsets_repeat_for_empty_rows(spark):
    row_idx = [2, 2, 2, 5, 5, 5, 6, 6]
    coo = spark.createDataFrame([(i, k, 1.0) for k, i in enumerate(row_idx)], "i long, j long, v double")
    rows = spark.range(7).withColumnRenamed("id", "i")
    got = graph.adjacency_lists(coo, rows).orderBy("i").collect()
    assert [r["offset"] for r in got] == [0, 0, 0, 3, 3, 3, 6]
    assert got[-1]["offset"] + len(got[-1]["cols"]) == 8
    assert got[2]["cols"] == [0, 1, 2]


def test_symmetrize_keeps_self_links_once(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("a", "b"), ("c", "c"), ("b", "c")],
                                  "src string, dst string")
    got = sorted(tuple(r) for r in graph.symmetrize(edges).collect())
    assert got == [("a", "b"), ("b", "a"), ("b", "c"), ("c", "b"), ("c", "c")]
    size = graph.graph_size(graph.symmetrize(edges)).first()
    assert (size["n_vertices"], size["n_edges"]) == (3, 5)


@pytest.mark.parametrize("parts", [1, 7])
def test_global_position_equals_row_number(spark, parts):
    rnd = random.Random(parts)
    data = [(rnd.randint(0, 50), k) for k in range(2000)]
    df = spark.createDataFrame(data, "v long, k long")
    got = global_position(df, [F.col("v").asc(), F.col("k").asc()], "pos", partitions=parts)
    want = df.withColumn("rn", F.row_number().over(Window.orderBy("v", "k")) - 1)
    assert sorted((r["k"], r["pos"]) for r in got.collect()) == sorted((r["k"], r["rn"]) for r in want.collect())


def test_position_within_group_and_prefix_sum(spark):
    # One hot group holding most rows, as skewed keys do.
    data = [("hot" if k % 10 else f"g{k % 3}", k, k % 5) for k in range(1000)]
    df = spark.createDataFrame(data, "g string, k long, n long")
    got = position_within_group(df, ["g"], [F.col("k").asc()], "p", partitions=5)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("k")) - 1)
    assert sorted((r["k"], r["p"]) for r in got.collect()) == sorted((r["k"], r["rn"]) for r in want.collect())
    sums = {r["k"]: r["before"] for r in exclusive_prefix_sum(df, "k", "n", "before", partitions=4).collect()}
    running = 0
    for k, (_, _, n) in enumerate(data):
        assert sums[k] == running
        running += n


SQL_CHECKED = {
    "graph_symmetrize": plans.GRAPH_SYMMETRIZE_SQL,
    "graph_size": plans.GRAPH_SIZE_SQL,
    "vertex_ids": plans.VERTEX_IDS_SQL,
    "adjacency_coo": plans.ADJACENCY_COO_SQL,
    "vertex_degrees": plans.VERTEX_DEGREES_SQL,
    "spmv_ones": plans.SPMV_ONES_SQL,
    "adjacency_lists": plans.ADJACENCY_LISTS_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL_CHECKED))
def test_graph_query_matches_sql(spark, sf_small, name):
    assert_matches_sql(getattr(plans, name)(spark, sf_small), sf_small, SQL_CHECKED[name])
