"""Friendship-graph jobs: symmetrising, size, ids, adjacency, degrees, products.

Every function takes ``(spark, data_dir)`` and reads ``friend_edges``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.session import read_table


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "friend_edges")


def graph_symmetrize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each link in both directions, each pair once."""
    return graph.symmetrize(_edges(spark, data_dir))


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """People and directed links of the symmetrised graph."""
    return graph.graph_size(graph_symmetrize(spark, data_dir))


def vertex_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person numbered 0..n-1 by name."""
    return graph.vertex_ids(_edges(spark, data_dir))


def adjacency_coo(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graph as (i, j, 1.0) entries keyed by vertex id."""
    return graph.adjacency_coo(graph_symmetrize(spark, data_dir), vertex_ids(spark, data_dir))


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct friends per person."""
    return graph.degrees(graph_symmetrize(spark, data_dir))


def _matrix(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    ids = vertex_ids(spark, data_dir)
    coo = graph.adjacency_coo(graph_symmetrize(spark, data_dir), ids)
    return coo, ids.select(F.col("id").alias("i"))


def spmv_ones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency matrix times the all-ones vector, one row per vertex id."""
    coo, rows = _matrix(spark, data_dir)
    ones = rows.select(F.col("i").alias("j"), F.lit(1.0).alias("x"))
    return graph.spmv(coo, ones, rows)


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-compressed adjacency: sorted entries and start offset per vertex id."""
    coo, rows = _matrix(spark, data_dir)
    return graph.adjacency_lists(coo, rows)


_SYM_SQL = """
s AS (SELECT src, dst FROM friend_edges UNION SELECT dst, src FROM friend_edges),
ids AS (SELECT name, (row_number() OVER (ORDER BY name) - 1)::BIGINT AS id
        FROM (SELECT src AS name FROM friend_edges UNION SELECT dst FROM friend_edges))"""

GRAPH_SYMMETRIZE_SQL = f"WITH {_SYM_SQL} SELECT src, dst FROM s"
GRAPH_SIZE_SQL = f"""WITH {_SYM_SQL}
SELECT count(DISTINCT src)::BIGINT AS n_vertices, count(*)::BIGINT AS n_edges FROM s"""
VERTEX_IDS_SQL = f"WITH {_SYM_SQL} SELECT name, id FROM ids"
ADJACENCY_COO_SQL = f"""WITH {_SYM_SQL}
SELECT a.id AS i, b.id AS j, 1.0::DOUBLE AS v FROM s JOIN ids a ON s.src = a.name JOIN ids b ON s.dst = b.name"""
VERTEX_DEGREES_SQL = f"WITH {_SYM_SQL} SELECT src AS name, count(*)::BIGINT AS degree FROM s GROUP BY 1"
SPMV_ONES_SQL = f"""WITH {_SYM_SQL},
c AS (SELECT a.id AS i, count(*) AS n FROM s JOIN ids a ON s.src = a.name GROUP BY 1)
SELECT ids.id AS i, coalesce(c.n, 0)::DOUBLE AS y FROM ids LEFT JOIN c ON ids.id = c.i"""
ADJACENCY_LISTS_SQL = f"""WITH {_SYM_SQL},
coo AS (SELECT a.id AS i, b.id AS j FROM s JOIN ids a ON s.src = a.name JOIN ids b ON s.dst = b.name),
l AS (SELECT i, list(j ORDER BY j) AS cols FROM coo GROUP BY i),
r AS (SELECT ids.id AS i, coalesce(l.cols, []::BIGINT[]) AS cols FROM ids LEFT JOIN l ON ids.id = l.i)
SELECT i, (coalesce(sum(len(cols)) OVER (ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::BIGINT AS offset,
       cols, list_transform(cols, lambda c: 1.0::DOUBLE) AS vals FROM r"""
