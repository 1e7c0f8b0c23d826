"""Relational building blocks: copy collapsing, frequencies, top-k, shares.

All are aggregations with partial (map-side) combining, so a key holding a
large share of the rows is reduced inside each task before the exchange.
Lists of top keys are bounded by ``k`` and are the only frames broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ntz_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without zone (no zone applied)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def collapse_copies(df: DataFrame, key: str, latest_col: str | None = None) -> DataFrame:
    """One row per ``key``: the one with the latest ``latest_col``, then the least row.

    Written as ``min(struct(...))`` per key so the choice is deterministic and
    partially aggregated: a key re-sent many times is reduced in every task.
    """
    others = [c for c in df.columns if c != key]
    parts = []
    if latest_col is not None:
        latest_type = dict(df.dtypes)[latest_col]
        if latest_type.startswith("timestamp"):
            order_value = -ntz_micros(F.col(latest_col).cast("timestamp_ntz"))
        else:
            order_value = -F.col(latest_col)
        parts.append(order_value.alias("_order"))
    parts += [F.col(c) for c in others]
    best = F.min(F.struct(*parts)).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in others])


def distinct_rows_per_key(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Project to ``key`` and ``cols`` then keep one row per key.

    Valid when rows with equal ``key`` are copies: they are then equal in
    ``cols`` too, and a hash aggregation removes them without sorting.
    """
    return df.select(key, *cols).distinct()


def frequency(df: DataFrame, key: Column, name: str, count_name: str = "n") -> DataFrame:
    """Rows per value of ``key`` (null is a group of its own)."""
    return df.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias(count_name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k (TakeOrderedAndProject);
    the rank window then runs over at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def distinct_count_with_null(col: Column) -> Column:
    """Distinct values of ``col`` with null counted as one more value if present."""
    has_null = F.max(col.isNull().cast("int"))
    return F.count_distinct(col) + has_null


def case_variants(df: DataFrame, col: str, folded_name: str, count_name: str) -> DataFrame:
    """Groups of distinct values that fold to the same lower case, 2+ spellings."""
    return (df.select(col).distinct()
            .groupBy(F.lower(F.col(col)).alias(folded_name))
            .agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) >= 2))


def least_row_per_group(df: DataFrame, group: str, order_col: str, cols: Sequence[str]) -> DataFrame:
    """For each ``group`` value, the row with the least ``order_col``."""
    best = F.min(F.struct(F.col(order_col), *[F.col(c) for c in cols])).alias("_best")
    return df.groupBy(group).agg(best).select(
        group, F.col(f"_best.{order_col}").alias(order_col),
        *[F.col(f"_best.{c}").alias(c) for c in cols])


def seeded_uniform(seed: int, *cols: Column | str) -> Column:
    """A value in [0, 1) from a 64-bit hash of the seed and the given columns.

    It depends only on the row's values, never on partitioning or order.
    """
    h = F.xxhash64(F.lit(seed), *cols)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def exact_sample(df: DataFrame, id_col: str, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, the same for a seed whatever the layout.

    Each row's rank is a seeded hash of its id; the ``n`` smallest are taken by
    a distributed top-k, giving every row the same chance.
    """
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    return df.orderBy(h, F.col(id_col)).limit(n)


def running_bounds(df: DataFrame, group: str, order_col: str, value: str,
                   bottom: str = "bottom", top: str = "top") -> DataFrame:
    """Stacked-bar bounds: ``bottom`` is the sum of earlier values in the group."""
    w = (Window.partitionBy(group).orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, -1))
    b = F.coalesce(F.sum(value).over(w), F.lit(0)).cast("long")
    return df.withColumn(bottom, b).withColumn(top, (F.col(bottom) + F.col(value)).cast("long"))


def half_open(col: str, start: str, end: str) -> Column:
    """``start <= col < end`` on the bare column, so the scan can prune by it."""
    c = F.col(col)
    return (c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(end).cast("timestamp_ntz"))
