"""General table operations: joins, column binding, ratios, type conversion, slices, closeness.

These are thin, explicit forms of what a user writes with the DataFrame API,
with the choices a single-machine frame makes implicitly stated as arguments:
whether null keys match, what an unparsable value becomes, and which column
gives rows their order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.positions import global_position

JOIN_KINDS = ("inner", "left", "right", "full", "left_semi", "left_anti")


def join_tables(a: DataFrame, b: DataFrame, on: Sequence[str], how: str = "inner",
                null_safe: bool = False) -> DataFrame:
    """Equi-join on the columns ``on``, which appear once in the result.

    With ``null_safe`` a null key matches a null key (as a pandas merge does);
    otherwise SQL rules apply and null keys never match.
    """
    if how not in JOIN_KINDS:
        raise ValueError(f"unknown join kind {how!r}")
    on = list(on)
    if not null_safe:
        return a.join(b, on, how)
    left = a.alias("_l")
    right = b.select(*[F.col(c).alias(f"_r_{c}") for c in on],
                     *[c for c in b.columns if c not in on])
    cond = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in on])
    joined = left.join(right, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    keys = [F.coalesce(F.col(c), F.col(f"_r_{c}")).alias(c) if how in ("right", "full")
            else F.col(c) for c in on]
    rest = [c for c in a.columns if c not in on] + [c for c in b.columns if c not in on]
    return joined.select(*keys, *rest)


def bind_columns(a: DataFrame, b: DataFrame, id_col: str, diff: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """Put the columns of ``a`` and ``b`` side by side, aligned on ``id_col``.

    Rows missing on one side get nulls there.  ``diff`` adds
    ``(name, left, right)`` difference columns left - right.
    """
    out = a.join(b, id_col, "full")
    for name, left, right in diff:
        out = out.withColumn(name, F.col(left) - F.col(right))
    return out


def ratio_column(df: DataFrame, name: str, numerator: str, denominator: str) -> DataFrame:
    """A copy with ``name`` = numerator / denominator, null when the denominator is 0 or null."""
    return df.withColumn(name, F.try_divide(F.col(numerator).cast("double"), F.col(denominator)))


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null in ``subset`` (all columns when omitted)."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def convert_types(df: DataFrame, cols: Sequence[str], to: str, strict: bool = True) -> DataFrame:
    """Cast ``cols`` to ``to``; a bad value fails the job when ``strict``, else becomes null."""
    wanted = set(cols)
    cast = (lambda c: F.col(c).cast(to)) if strict else (lambda c: F.col(c).try_cast(to))
    return df.select(*[cast(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def slice_by_position(df: DataFrame, order: Sequence[Column], start: int, stop: int,
                      pos: str = "pos") -> DataFrame:
    """Rows at zero-based positions ``start`` <= p < ``stop`` of ``order``, with ``pos``.

    Positions come from a distributed numbering, so any slice of a large table
    is found without moving the table through one task.
    """
    numbered = global_position(df, order, pos)
    return numbered.where((F.col(pos) >= start) & (F.col(pos) < stop))


def slice_by_label(df: DataFrame, order: Sequence[Column], label_col: str, first, last,
                   pos: str = "pos") -> DataFrame:
    """Rows from the one labelled ``first`` through the one labelled ``last`` in ``order``.

    Labels must be unique.  Both ends are included, as label slicing does;
    an end label that is absent gives an empty result.
    """
    numbered = global_position(df, order, pos)
    ends = numbered.where(F.col(label_col).isin(first, last)).agg(
        F.min(F.when(F.col(label_col) == F.lit(first), F.col(pos))).alias("_from"),
        F.max(F.when(F.col(label_col) == F.lit(last), F.col(pos))).alias("_to"))
    bounds = ends.first()
    if bounds["_from"] is None or bounds["_to"] is None:
        return numbered.where(F.lit(False))
    return numbered.where((F.col(pos) >= F.lit(bounds["_from"])) & (F.col(pos) <= F.lit(bounds["_to"])))


def top_rows(df: DataFrame, col: str, k: int, tie_breaker: str) -> DataFrame:
    """The ``k`` rows with the largest ``col`` (ties by ascending ``tie_breaker``)."""
    return df.orderBy(F.col(col).desc_nulls_last(), F.col(tie_breaker).asc()).limit(k)


def head_tail(df: DataFrame, order_cols: Sequence[str], n: int, tail: bool = False) -> DataFrame:
    """First ``n`` rows in ascending ``order_cols``, or the last ``n`` (returned in that order)."""
    if not tail:
        return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols]).limit(n)
    last = df.orderBy(*[F.col(c).desc_nulls_last() for c in order_cols]).limit(n)
    return last.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])


def union_distinct(df: DataFrame, a: str, b: str, name: str = "value") -> DataFrame:
    """The set of values found in column ``a`` or column ``b``."""
    return df.select(F.explode(F.array(F.col(a), F.col(b))).alias(name)).distinct()


def tables_close(a: DataFrame, b: DataFrame, keys: Sequence[str], tol: float = 1e-13) -> DataFrame:
    """Compare two tables keyed by ``keys``: floats within ``tol``, other columns exactly.

    Returns one row: rows only in ``a``, only in ``b``, matched rows whose
    non-float columns differ, the largest absolute float difference, and
    ``close`` when nothing is unmatched, nothing differs and the largest
    difference is at most ``tol``.
    """
    keys = list(keys)
    cols = [c for c in a.columns if c not in keys]
    if sorted(cols) != sorted(c for c in b.columns if c not in keys):
        raise ValueError("tables have different columns")
    kinds = dict(a.dtypes)
    floats = [c for c in cols if kinds[c] in ("double", "float")]
    others = [c for c in cols if c not in floats]
    left = a.select(*keys, *[F.col(c).alias(f"_a_{c}") for c in cols], F.lit(1).alias("_in_a"))
    right = b.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                     *[F.col(c).alias(f"_b_{c}") for c in cols], F.lit(1).alias("_in_b"))
    cond = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys])
    joined = left.join(right, cond, "full")
    both = F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull()
    differ = reduce(lambda x, y: x | y,
                    [~F.col(f"_a_{c}").eqNullSafe(F.col(f"_b_{c}")) for c in others], F.lit(False))
    gaps = [F.abs(F.col(f"_a_{c}") - F.col(f"_b_{c}")) for c in floats]
    one_null = reduce(lambda x, y: x | y,
                      [F.col(f"_a_{c}").isNull() != F.col(f"_b_{c}").isNull() for c in floats],
                      F.lit(False))
    gap = F.greatest(*gaps, F.lit(0.0)) if gaps else F.lit(0.0)
    summary = joined.agg(
        F.count_if(F.col("_in_b").isNull()).cast("long").alias("only_in_a"),
        F.count_if(F.col("_in_a").isNull()).cast("long").alias("only_in_b"),
        F.count_if(both & (differ | one_null)).cast("long").alias("n_differ"),
        F.coalesce(F.max(F.when(both, gap)), F.lit(0.0)).alias("max_abs_diff"))
    ok = ((F.col("only_in_a") == 0) & (F.col("only_in_b") == 0) & (F.col("n_differ") == 0)
          & (F.col("max_abs_diff") <= F.lit(tol)))
    return summary.select("*", ok.alias("close"))
