"""Global row positions, positions within groups and prefix sums.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
task.  These helpers instead range-partition on the ordering, sort each
partition, materialise the result once (so partition contents are fixed), then
add to each partition's local numbering the number of rows in all earlier
partitions.  Only one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpointed, shuffle_partitions

_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _staged(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    n = partitions or shuffle_partitions(df.sparkSession)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return checkpointed(ranged)


def _with_offset(df: DataFrame, sizes: list[tuple[int, int]]) -> DataFrame:
    """``df`` with ``_offset``: the sum of the sizes of all partitions before its ``_part``.

    The offsets, one row per partition, are joined as a broadcast table.
    """
    running, rows = 0, []
    for part, n in sorted(sizes):
        rows.append((part, running))
        running += n
    offsets = df.sparkSession.createDataFrame(rows, "_part long, _offset long")
    return df.join(F.broadcast(offsets), "_part")


def global_position(df: DataFrame, order: Sequence[Column], name: str = "pos",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name``: the zero-based position of each row in ``order``.

    ``order`` should be a total order (break ties with a key); rows that tie
    still get distinct positions, in an unspecified order among themselves.
    """
    staged = _staged(df, order, partitions)
    mid = F.monotonically_increasing_id()
    numbered = (staged.withColumn("_mid", mid)
                .withColumn("_part", F.shiftright("_mid", _PART_BITS))
                .withColumn("_local", F.col("_mid") - F.shiftleft("_part", _PART_BITS)))
    counts = [(r["_part"], r["n"]) for r in
              staged.select(F.shiftright(mid, _PART_BITS).alias("_part"))
              .groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()]
    return (_with_offset(numbered, counts).select(*df.columns, (F.col("_local") + F.col("_offset")).alias(name)))


def position_within_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                          name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Zero-based position of each row inside its group, by ``order``.

    Built on :func:`global_position` over (group, order), so a group holding a
    large share of all rows is still spread over many range partitions.
    """
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    positioned = global_position(df, keys, "_gpos", partitions)
    starts = positioned.groupBy(*group_cols).agg(F.min("_gpos").alias("_start"))
    starts = starts.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)], "_start")
    on = [F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(group_cols)]
    return (positioned.join(starts, on)
            .select(*[c for c in positioned.columns if c != "_gpos"],
                    (F.col("_gpos") - F.col("_start")).alias(name)))


def exclusive_prefix_sum(df: DataFrame, order_col: str, value_col: str, name: str,
                         partitions: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``value_col`` over all rows earlier in ``order_col``.

    ``order_col`` must be unique.  Per-partition totals are summed on the
    driver (one number per partition); the running sum inside a partition is a
    window over that partition only.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    order = F.col(order_col).asc()
    ranged = df.repartitionByRange(n, order).sortWithinPartitions(order)
    with_part = checkpointed(ranged.withColumn("_part", F.spark_partition_id()))
    totals = [(r["_part"], r["t"]) for r in
              with_part.groupBy("_part").agg(F.sum(value_col).alias("t")).collect()]
    with_part = _with_offset(with_part, [(p, t or 0) for p, t in totals])
    w = (Window.partitionBy("_part").orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, -1))
    running = F.coalesce(F.sum(value_col).over(w), F.lit(0))
    return with_part.select(*df.columns, (running + F.col("_offset")).cast("long").alias(name))


def rank_small(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based rank of the rows of a small, bounded frame (e.g. a top-k result)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
