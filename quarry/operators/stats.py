"""Exact grouped statistics: quantiles, summaries, histograms, box plots, intervals.

Exact quantiles use a distributed sort instead of holding a group's values in
one task: rows are globally numbered in (group, value) order, each group's
first position and size come from a small aggregate, and only the order
statistics needed for interpolation are fetched back by position.  A group
holding a large share of the rows is therefore spread over many range
partitions.  Per-group samples rank only rows under a per-group hash
threshold, never a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.positions import global_position
from quarry.operators.relational import seeded_uniform

Z95 = 1.959964  # two-sided 95% normal quantile


def group_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                    probs: Sequence[float], names: Sequence[str],
                    approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Per group, linear-interpolation quantiles of non-null ``value``.

    The p-quantile of n sorted values v[0..n-1] is v[lo] + (h - lo)(v[hi] - v[lo])
    with h = (n - 1) p, lo = floor(h), hi = ceil(h).

    With ``approximate`` the quantiles come from ``percentile_approx`` in one
    partially aggregated pass instead: an observed value whose rank is within
    about n / ``accuracy`` of the exact one, with no interpolation.
    """
    groups = list(groups)
    if approximate:
        q = F.percentile_approx(F.col(value).cast("double"), [float(p) for p in probs], accuracy)
        per = df.where(F.col(value).isNotNull()).groupBy(*groups).agg(q.alias("_q"))
        return per.select(*groups, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    data = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_v"))
    # Equal values may take any order, so a seeded random key spreads a frequent one over partitions.
    order = [F.col(g).asc_nulls_first() for g in groups] + [F.col("_v").asc(), F.col("_tie")]
    pos = global_position(data.withColumn("_tie", F.rand(1)), order, "_gp")
    sizes = pos.groupBy(*groups).agg(F.min("_gp").alias("_start"), F.count(F.lit(1)).alias("_n"))
    wanted = []
    for i, p in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(float(p))
        wanted.append(F.struct(F.lit(i).alias("q"), F.lit("lo").alias("side"),
                               (F.col("_start") + F.floor(h)).cast("long").alias("_gp"),
                               (h - F.floor(h)).alias("frac")))
        wanted.append(F.struct(F.lit(i).alias("q"), F.lit("hi").alias("side"),
                               (F.col("_start") + F.ceil(h)).cast("long").alias("_gp"),
                               (h - F.floor(h)).alias("frac")))
    needed = sizes.select(*groups, "_n", F.inline(F.array(*wanted)))
    fetched = needed.join(pos.select("_gp", "_v"), "_gp")
    aggs = []
    for i, name in enumerate(names):
        lo = F.max(F.when((F.col("q") == i) & (F.col("side") == "lo"), F.col("_v")))
        hi = F.max(F.when((F.col("q") == i) & (F.col("side") == "hi"), F.col("_v")))
        frac = F.max(F.when(F.col("q") == i, F.col("frac")))
        aggs.append((lo + frac * (hi - lo)).alias(name))
    return fetched.groupBy(*groups).agg(*aggs)


def describe(df: DataFrame, groups: Sequence[str], value: str, approximate: bool = False) -> DataFrame:
    """count, mean, std (n - 1), min, q25, q50, q75, max of non-null ``value`` per group.

    ``approximate`` takes the quartiles from ``percentile_approx`` (see
    :func:`group_quantiles`).
    """
    groups = list(groups)
    v = F.col(value)
    basic = df.where(v.isNotNull()).groupBy(*groups).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).cast("double").alias("min"), F.max(v).cast("double").alias("max"))
    quart = group_quantiles(df, groups, value, [0.25, 0.5, 0.75], ["q25", "q50", "q75"], approximate)
    return basic.join(quart, groups).select(*groups, "count", "mean", "std", "min", "q25", "q50",
                                            "q75", "max")


def histogram(df: DataFrame, group: str, value: str, bins: int) -> DataFrame:
    """Equal-width bins per group over [min, max], the last closed; empty bins kept.

    ``lo`` and ``hi`` are the group's range, the same on all of its rows; bin b
    starts at lo + (b - 1) (hi - lo) / bins.  A constant group is widened to
    [v - 0.5, v + 0.5].
    """
    data = df.where(F.col(value).isNotNull()).select(group, F.col(value).cast("double").alias("_v"))
    ext = data.groupBy(group).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    same = F.col("_lo") == F.col("_hi")
    ext = ext.select(group, F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
                     F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    b = F.least(F.floor((F.col("_v") - F.col("_lo")) / width).cast("int") + 1, F.lit(bins))
    counts = data.join(ext, group).groupBy(group, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = ext.select(group, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, [group, "bin"], "left")
            .select(group, F.col("bin").cast("int"), F.col("_lo").alias("lo"), F.col("_hi").alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count per group."""
    data = df.where(F.col(value).isNotNull()).select(group, F.col(value).cast("double").alias("_v"))
    q = group_quantiles(data, [group], "_v", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("*", (F.col("q1") - 1.5 * iqr).alias("_f_lo"), (F.col("q3") + 1.5 * iqr).alias("_f_hi"))
    joined = data.join(fences.select(group, "_f_lo", "_f_hi"), group)
    v = F.col("_v")
    wh = joined.groupBy(group).agg(
        F.min(F.when(v >= F.col("_f_lo"), v)).alias("whisker_lo"),
        F.max(F.when(v <= F.col("_f_hi"), v)).alias("whisker_hi"),
        F.count_if((v < F.col("_f_lo")) | (v > F.col("_f_hi"))).cast("long").alias("n_outliers"))
    return q.join(wh, group).select(group, "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")


def mean_interval(df: DataFrame, group: str, value: str, z: float = Z95) -> DataFrame:
    """Mean and normal interval mean +- z sd / sqrt(n) per group; null bounds when n < 2."""
    v = F.col(value)
    s = df.where(v.isNotNull()).groupBy(group).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("_sd"))
    half = F.when(F.col("n") >= 2, F.lit(z) * F.col("_sd") / F.sqrt(F.col("n")))
    return s.select(group, "n", "mean", (F.col("mean") - half).alias("lo"), (F.col("mean") + half).alias("hi"))


def sample_per_group(df: DataFrame, group: str, id_col: str, k: int, seed: int,
                     oversample: float = 4.0) -> DataFrame:
    """Up to ``k`` rows per group: the ones with the smallest seeded hash of their id.

    Exact without sorting whole groups.  A small aggregate gives each group's
    size; rows are kept when their hash is below a per-group threshold sized
    for about ``oversample * k`` survivors, and only the survivors are ranked
    by a window, so a group holding most rows sends ~4k rows, not all of them,
    to one task.  A group left with fewer than min(k, size) survivors (vanishingly
    rare) is taken whole instead, so the result is always exact.
    """
    keyed = df.withColumn("_u", seeded_uniform(seed, F.col(id_col)))
    sizes = keyed.groupBy(F.col(group).alias("_g")).agg(F.count(F.lit(1)).alias("_n"))
    margin = oversample * k + 8.0 * k ** 0.5
    thresholds = sizes.select("_g", "_n", F.least(F.lit(1.0), F.lit(margin) / F.col("_n")).alias("_t"))
    same_group = F.col(group).eqNullSafe(F.col("_g"))
    candidates = keyed.join(thresholds, same_group).where(F.col("_u") < F.col("_t"))
    got = candidates.groupBy(F.col("_g").alias("_gg")).agg(F.count(F.lit(1)).alias("_got"))
    short = (thresholds.join(got, F.col("_g").eqNullSafe(F.col("_gg")), "left")
             .where(F.coalesce(F.col("_got"), F.lit(0)) < F.least(F.col("_n"), F.lit(k)))
             .select(F.col("_g").alias("_s")))
    if short.limit(1).count():
        whole = keyed.join(short, F.col(group).eqNullSafe(F.col("_s")), "left_semi")
        candidates = (candidates.join(short, F.col("_g").eqNullSafe(F.col("_s")), "left_anti")
                      .drop("_g", "_n", "_t").unionByName(whole))
    else:
        candidates = candidates.drop("_g", "_n", "_t")
    rank = F.row_number().over(Window.partitionBy(group).orderBy("_u", id_col))
    return candidates.withColumn("_r", rank).where(F.col("_r") <= k).drop("_u", "_r")


def category_index(df: DataFrame, col: str, name: str) -> DataFrame:
    """Zero-based rank of each distinct value of ``col`` in binary order."""
    return global_position(df.select(col).distinct(), [F.col(col).asc_nulls_first()], name).withColumn(
        name, F.col(name).cast("int"))
