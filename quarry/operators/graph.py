"""Graphs as edge tables and sparse matrices as (i, j, v) tables.

Products are joins on the column index followed by a sum per row.  Vertex
tables grow with the data and are joined, not broadcast; adaptive execution
splits a partition made large by a hub vertex (skew join), and sums are
partially aggregated before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.positions import exclusive_prefix_sum, global_position


def symmetrize(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Every link in both directions, each distinct pair once (a self link once)."""
    both = F.array(F.struct(F.col(src).alias("src"), F.col(dst).alias("dst")),
                   F.struct(F.col(dst).alias("src"), F.col(src).alias("dst")))
    return edges.select(F.inline(both)).distinct()


def graph_size(sym: DataFrame) -> DataFrame:
    """Vertices (every vertex is a source after symmetrising) and directed links."""
    return sym.agg(F.count_distinct("src").cast("long").alias("n_vertices"),
                   F.count(F.lit(1)).cast("long").alias("n_edges"))


def vertex_names(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct names appearing at either end."""
    return edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias("name")).distinct()


def vertex_ids(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Names numbered 0..n-1 in ascending binary order."""
    return global_position(vertex_names(edges, src, dst), [F.col("name").asc()], "id")


def adjacency_coo(sym: DataFrame, ids: DataFrame) -> DataFrame:
    """(i, j, 1.0) per symmetrised link, keyed by vertex id."""
    s = ids.select(F.col("name").alias("src"), F.col("id").alias("i"))
    d = ids.select(F.col("name").alias("dst"), F.col("id").alias("j"))
    return (sym.join(s, "src").join(d, "dst")
            .select("i", "j", F.lit(1.0).alias("v")))


def degrees(sym: DataFrame) -> DataFrame:
    """Distinct neighbours per source name."""
    return sym.groupBy(F.col("src").alias("name")).agg(F.count(F.lit(1)).alias("degree"))


def spmv(coo: DataFrame, x: DataFrame, rows: DataFrame) -> DataFrame:
    """y = A x for A as (i, j, v) and x as (j, x); one row per id in ``rows`` (i).

    Repeated entries add; a row with no entries gives 0.  A column index
    missing from ``x`` is an error.
    """
    joined = coo.join(x, "j", "left")
    checked = F.when(F.col("x").isNull(), F.raise_error(F.lit("vector has no entry for a column")))
    partial = (joined.select("i", F.coalesce(checked.cast("double"), F.col("v") * F.col("x")).alias("p"))
               .groupBy("i").agg(F.sum("p").alias("y")))
    return (rows.join(partial, "i", "left")
            .select("i", F.coalesce(F.col("y"), F.lit(0.0)).alias("y")))


def spmv_keyed(matrix: DataFrame, x: DataFrame, row: str = "src", col: str = "dst",
               value: str | None = None) -> DataFrame:
    """y = A x with names as keys; output only for rows of A; missing x is an error."""
    v = F.col(value) if value else F.lit(1.0)
    a = matrix.select(F.col(row).alias("name"), F.col(col).alias("key"), v.alias("v"))
    joined = a.join(x.select("key", "x"), "key", "left")
    checked = F.when(F.col("x").isNull(), F.raise_error(F.lit("vector has no entry for a key")))
    return (joined.select("name", F.coalesce(checked.cast("double"), F.col("v") * F.col("x")).alias("p"))
            .groupBy("name").agg(F.sum("p").alias("y")))


def adjacency_lists(coo: DataFrame, rows: DataFrame) -> DataFrame:
    """Row-compressed form: per row id, sorted column indices, values and start offset.

    Rows without entries are kept (empty arrays).  Offsets are an exclusive
    prefix sum of row lengths in id order, computed from the lengths alone; a list
    is only sent to the task that builds it.
    """
    lengths = rows.join(coo.groupBy("i").agg(F.count("*").alias("n")), "i", "left").select(
        "i", F.coalesce("n", F.lit(0)).alias("n"))
    offsets = exclusive_prefix_sum(lengths, "i", "n", "offset").select("i", "offset")
    lists = coo.groupBy("i").agg(F.sort_array(F.collect_list(F.struct("j", "v"))).alias("e"))
    entries = F.coalesce(F.col("e"), F.array().cast("array<struct<j:bigint,v:double>>"))
    return offsets.join(lists, "i", "left").select("i", "offset", entries["j"].alias("cols"), entries["v"].alias("vals"))


def spmv_lists(lists: DataFrame, x: DataFrame) -> DataFrame:
    """y = A x over the row-compressed form; 0 for an empty row."""
    entries = lists.select("i", F.inline_outer(F.arrays_zip(F.col("cols").alias("j"),
                                                             F.col("vals").alias("v"))))
    joined = entries.join(x, "j", "left")
    missing = F.col("j").isNotNull() & F.col("x").isNull()
    checked = F.when(missing, F.raise_error(F.lit("vector has no entry for a column")))
    term = F.coalesce(checked.cast("double"), F.col("v") * F.col("x"), F.lit(0.0))
    return joined.groupBy("i").agg(F.sum(term).alias("y"))
