"""Array-column vector functions: element-wise arithmetic, norms, projections, design rows.

Vectors are ``array<double>`` columns and every function is a native
higher-order expression (``zip_with``, ``aggregate``, ``transform``), so it
runs inside generated code on every row of a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def log10_square(x: Column) -> Column:
    """log10(x²) as 2·log10(|x|): no overflow for large |x|, valid for negative x."""
    return F.lit(2.0) * F.log10(F.abs(x))


def multiply(a: Column, b: Column) -> Column:
    """Element-wise product of two equal-length vectors."""
    return F.zip_with(a, b, lambda x, y: x * y)


def add(a: Column, b: Column) -> Column:
    """Element-wise sum of two equal-length vectors."""
    return F.zip_with(a, b, lambda x, y: x + y)


def scale(a: Column, s: Column) -> Column:
    """Every element of ``a`` times the scalar ``s``."""
    return F.transform(a, lambda x: x * s)


def dot(a: Column, b: Column) -> Column:
    """Inner product of two equal-length vectors."""
    return F.aggregate(multiply(a, b), F.lit(0.0), lambda acc, x: acc + x)


def norm(a: Column) -> Column:
    """Euclidean length."""
    return F.sqrt(dot(a, a))


def unit(a: Column) -> Column:
    """``a`` divided by its length (null for the zero vector)."""
    n = norm(a)
    return F.when(n > 0, scale(a, F.lit(1.0) / n))


def project(x: Column, direction: Column) -> Column:
    """Projection (x·u)u of ``x`` onto the unit vector u along ``direction``."""
    u = unit(direction)
    return scale(u, dot(x, u))


def assemble(cols: Sequence[str], constant: str | None = "last") -> Column:
    """Feature columns as one vector, with a constant 1 appended, prepended or omitted."""
    parts = [F.col(c).cast("double") for c in cols]
    if constant == "last":
        parts.append(F.lit(1.0))
    elif constant == "first":
        parts.insert(0, F.lit(1.0))
    return F.array(*parts)


def unpack(vector: Column, names: Sequence[str]) -> list[Column]:
    """Elements of a vector as named columns (null beyond its length)."""
    return [F.get(vector, i).alias(n) for i, n in enumerate(names)]
