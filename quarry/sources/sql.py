"""SQL text over named tables, with values bound as parameters rather than pasted in."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_query(spark: SparkSession, query: str, tables: Mapping[str, DataFrame],
              args: Mapping[str, object] | None = None) -> DataFrame:
    """Run ``query`` with each of ``tables`` visible under its name.

    Named parameters (``:name``) are bound from ``args``; a list becomes an
    array, so ``array_contains(:values, col)`` expresses an IN list of any
    length without building SQL text.  The views are session-scoped.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(args or {}))
