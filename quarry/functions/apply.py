"""Users' own Python functions applied to columns, rows or into several columns.

Each wrapper builds an Arrow-batched ``pandas_udf``: values cross to Python
workers a batch at a time and the function runs on pandas objects.  Built-in
column functions stay faster and should be preferred; these are for logic
that has no column-expression form.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def apply_column(fn: Callable, return_type: str) -> Callable[[Column], Column]:
    """``fn`` of one value, applied to every value of a column."""
    @pandas_udf(return_type)
    def run(values: pd.Series) -> pd.Series:
        return values.map(fn)
    return run


def apply_rows(fn: Callable[[pd.Series], object], cols: Sequence[str], return_type: str) -> Column:
    """``fn`` of a whole row (a pandas Series indexed by column name), one value per row."""
    names = list(cols)

    @pandas_udf(return_type)
    def run(rows: pd.DataFrame) -> pd.Series:
        return rows[names].apply(fn, axis=1)
    return run(F.struct(*[F.col(c) for c in names]))


def apply_expand(fn: Callable[[object], Sequence], source: str, schema: str) -> Column:
    """``fn`` of one value returning several; a struct column with ``schema``'s fields.

    Select ``"name.*"`` from the result to spread the fields into columns.
    """
    from pyspark.sql.types import _parse_datatype_string

    fields = [f.name for f in _parse_datatype_string(schema).fields]

    @pandas_udf(schema)
    def run(values: pd.Series) -> pd.DataFrame:
        out = [tuple(fn(v)) for v in values]
        return pd.DataFrame(out, columns=fields, index=values.index)
    return run(F.col(source))
