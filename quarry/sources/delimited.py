"""Delimited text sources and sinks: headered CSV and white-space separated text.

CSV is written RFC 4180 style (quotes doubled, fields with separators, quotes
or line breaks quoted, null as an empty field) and read back with a declared
schema, never with type inference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.tidy import tables_equivalent
from quarry.sources.records import read_records

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On write an empty string is a quoted empty field, so it stays apart from null
# (an unquoted empty field).  On read the quoted empty field is first turned
# into a marker, since the reader would otherwise also match it to the null
# text, and the marker is then replaced by the empty string.
_EMPTY_MARK = "\u0000empty\u0000"
_WRITE_OPTIONS = {**_CSV_OPTIONS, "emptyValue": '""'}
_READ_OPTIONS = {**_CSV_OPTIONS, "emptyValue": _EMPTY_MARK}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of headered CSV files (overwriting ``path``)."""
    (df.write.mode("overwrite").options(**_WRITE_OPTIONS)
     .option("quoteAll", "false").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read every CSV file under ``path`` with a declared schema, header rows skipped.

    Line breaks inside quoted fields are kept.  A large file is read by many tasks
    (see ``records``).  A record that does not fit the schema is an error.
    """
    parsed = read_records(spark, path).select(
        F.from_csv("record", schema.simpleString(), {**_READ_OPTIONS, "mode": "FAILFAST"}).alias("r")).select("r.*")
    return parsed.select(*[
        F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields])


def read_whitespace_table(spark: SparkSession, path: str,
                          columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Headerless lines whose fields are separated by runs of white space.

    Fields are the maximal non-white-space runs in order; each is cast with
    ``try_cast`` to its declared type, so an unparsable or missing field is
    null.  Blank lines give no row.
    """
    lines = spark.read.text(path)
    fields = F.regexp_extract_all(F.col("value"), F.lit(r"\S+"), 0)
    parsed = lines.where(F.col("value").rlike(r"\S")).select(fields.alias("_f"))
    return parsed.select(*[
        F.get(F.col("_f"), i).try_cast(type_name).alias(name)
        for i, (name, type_name) in enumerate(columns)])


def verified_csv_export(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV to ``path`` and return it as read back; fail if the two hold different rows."""
    write_csv(df, path)
    copy = read_csv(df.sparkSession, path, df.schema)
    found = tables_equivalent(df, copy).first()
    if not found["equivalent"]:
        raise ValueError(f"the CSV copy in {path} differs: {found['only_in_a']} rows are missing from it, "
                         f"{found['only_in_b']} are new")
    return copy
