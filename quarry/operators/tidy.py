"""Reshaping toward tidy tables: melt, cast, separate, unite, decode, compare.

Melting is a row-local ``unpivot`` (no shuffle).  Casting wide groups by the
fixed columns with an explicit value list, so the output schema never
depends on the data.  Equivalence compares whole rows as multisets in one
aggregation, nulls equal to nulls.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.positions import global_position

# Count-column codes: 'new', optional '_', diagnosis type, '_', sex letter, age digits.
CODE_PATTERN = r"^new_?(rel|ep|sn|sp)_(f|m)(\d{2,4})$"
SEX_NAMES = {"f": "female", "m": "male"}


def melt(df: DataFrame, value_cols: Sequence[str], key: str, value: str) -> DataFrame:
    """Columns ``value_cols`` become (key, value) rows; every other column is an id.

    Nulls are kept; drop them afterwards if wanted.
    """
    ids = [c for c in df.columns if c not in set(value_cols)]
    return df.unpivot(ids, list(value_cols), key, value)


def cast_wide(df: DataFrame, key: str, value: str, keys: Sequence[str],
              names: Sequence[str] | None = None) -> DataFrame:
    """Rows become columns: one column per listed key value, no aggregation.

    Groups by all other columns.  Two rows for one cell, that is with the same
    (group, key), are an error.
    """
    fixed = [c for c in df.columns if c not in (key, value)]
    names = list(names or keys)

    def cell(k: str) -> Column:
        own = F.col(key) == F.lit(k)
        return F.when(F.count_if(own) > 1, F.raise_error(F.lit(f"two rows for one cell of {key} {k}"))).otherwise(
            F.max(F.when(own, F.col(value))))

    aggs = [cell(k).alias(n) for k, n in zip(keys, names)]
    return df.groupBy(*fixed).agg(*aggs)


def pivot_mean(df: DataFrame, index: str, key: str, value: str, keys: Sequence[str]) -> DataFrame:
    """Mean of ``value`` per (index, key), one column per listed key."""
    aggs = [F.avg(F.when(F.col(key) == F.lit(k), F.col(value))).alias(k) for k in keys]
    return df.groupBy(index).agg(*aggs)


def separate(df: DataFrame, col: str, into: Sequence[str], sep: str = "/") -> DataFrame:
    """Split ``col`` at the first ``sep`` into ``into``; empty parts become null; drop ``col``."""
    c = F.col(col)
    pos = F.instr(c, sep)
    first = F.when(pos > 0, F.substring(c, F.lit(1), pos - 1)).otherwise(c)
    rest = F.when(pos > 0, F.expr(f"substring({col}, instr({col}, '{sep}') + {len(sep)})"))
    parts = [F.nullif(first, F.lit("")), F.nullif(rest, F.lit(""))]
    out = df
    for name, part in zip(into, parts):
        out = out.withColumn(name, part)
    return out.drop(col)


def unite(df: DataFrame, cols: Sequence[str], new_col: str, sep: str = "/",
          keep: bool = False) -> DataFrame:
    """Join ``cols`` as text with ``sep``, skipping nulls and their separators."""
    out = df.withColumn(new_col, F.concat_ws(sep, *[F.col(c) for c in cols]))
    return out if keep else out.drop(*cols)


def _age_group(digits: Column) -> Column:
    return (F.when(digits == "014", F.lit("0-14"))
            .when(digits == "65", F.lit("65+"))
            .when(F.length(digits) == 4,
                  F.concat(F.substring(digits, 1, 2), F.lit("-"), F.substring(digits, 3, 2)))
            .otherwise(digits))


def decode_code(code: Column, pattern: str = CODE_PATTERN) -> tuple[Column, Column, Column]:
    """(type, sex, age group) of a count-column code; three empty strings if it does not match."""
    matched = code.rlike(pattern)
    type_ = F.regexp_extract(code, pattern, 1)
    letter = F.regexp_extract(code, pattern, 2)
    sex = F.when(letter == "f", F.lit(SEX_NAMES["f"])).when(letter == "m", F.lit(SEX_NAMES["m"]))
    age = _age_group(F.regexp_extract(code, pattern, 3))
    empty = F.lit("")
    return (F.when(matched, type_).otherwise(empty), F.when(matched, sex).otherwise(empty),
            F.when(matched, age).otherwise(empty))


def sum_present(cols: Sequence[str]) -> Column:
    """Sum of the non-null columns; null when all are null."""
    if not cols:
        return F.lit(None).cast("long")
    total = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)) for c in cols])
    return F.when(F.coalesce(*[F.col(c) for c in cols]).isNotNull(), total)


def canonicalize(df: DataFrame, pos: str = "pos") -> DataFrame:
    """Columns in name order, rows in lexicographic order (nulls last), numbered 0..n-1."""
    cols = sorted(df.columns)
    ordered = df.select(*cols)
    return global_position(ordered, [F.col(c).asc_nulls_last() for c in cols], pos)


def tables_equivalent(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: whether ``a`` and ``b`` hold the same rows up to row and column order.

    Rows are compared whole, as multisets, nulls equal to nulls, in a single
    grouped count over both tables.  ``only_in_a`` counts rows of ``a``
    beyond their multiplicity in ``b``; ``only_in_b`` the reverse.
    """
    names_match = sorted(a.columns) == sorted(b.columns)
    if not names_match:
        # Different column names: no row can match, so every row is unmatched.
        return a.sparkSession.createDataFrame(
            [(False, a.count(), b.count())],
            "equivalent boolean, only_in_a bigint, only_in_b bigint")
    cols = sorted(a.columns)
    tagged = (a.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
              .unionByName(b.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
    per_row = tagged.groupBy(*cols).agg(F.sum("_a").alias("ca"), F.sum("_b").alias("cb"))
    diff = per_row.agg(
        F.coalesce(F.sum(F.greatest(F.col("ca") - F.col("cb"), F.lit(0))), F.lit(0)).cast("long").alias("only_in_a"),
        F.coalesce(F.sum(F.greatest(F.col("cb") - F.col("ca"), F.lit(0))), F.lit(0)).cast("long").alias("only_in_b"))
    return diff.select(((F.col("only_in_a") == 0) & (F.col("only_in_b") == 0)).alias("equivalent"),
                       "only_in_a", "only_in_b")


def short_year(year: Column) -> Column:
    """An apostrophe and the two last digits of the year, e.g. '85."""
    return F.format_string("'%02d", F.pmod(year, F.lit(100)))
