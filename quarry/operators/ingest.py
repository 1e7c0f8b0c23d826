"""Validating ingest of a raw request log into a clean, keyed table.

A raw row is valid when its creation text parses, strictly, as
``YYYY-MM-DD HH:MM:SS.fff`` to a real calendar time.  Valid rows are collapsed
to one per key; invalid ones are set aside with a reason.  The output is
published as a new version, so running again, or again after a failed run, gives
exactly the same table, and readers always find a whole one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.relational import collapse_copies
from quarry.operators.versions import publish

RAW_COMPLAINT_SCHEMA = T.StructType([
    T.StructField("complaint_id", T.LongType()),
    T.StructField("created_date", T.StringType()),
    T.StructField("agency", T.StringType()),
    T.StructField("complaint_type", T.StringType()),
    T.StructField("descriptor", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

REQUEST_COLUMNS = ("complaint_id", "created_ts", "agency", "complaint_type", "descriptor", "city", "loaded_at")

# Text layout of a creation time: date, a space, time with exactly three fraction digits.
STAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}\.\d{3})\z"


def parse_stamp(text: Column) -> Column:
    """Strictly parse ``YYYY-MM-DD HH:MM:SS.fff`` to timestamp_ntz, null if invalid.

    The layout is checked by one pattern match; the fields are then cut at
    their fixed offsets and the calendar is checked by
    ``try_make_timestamp_ntz``.  A seconds field of 60 or more is rejected
    rather than rolled into the next minute.
    """
    def part(start: int, length: int, kind: str = "int") -> Column:
        return F.substring(text, start, length).try_cast(kind)

    seconds = part(18, 6, "decimal(8,6)")
    made = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds)
    return F.when(text.rlike(STAMP_PATTERN) & (seconds < 60), made)


def untimed(ts: Column) -> Column:
    """True when a time of day is exactly 00:00:00.000 (the time was not recorded)."""
    return F.date_format(ts, "HH:mm:ss.SSSSSS") == F.lit("00:00:00.000000")


def hour_text(ts: Column) -> Column:
    """Two-digit hour of day, '00' to '23'."""
    return F.date_format(ts, "HH")


def with_parsed_stamp(raw: DataFrame, text_col: str = "created_date") -> DataFrame:
    return raw.withColumn("created_ts", parse_stamp(F.col(text_col)))


def clean_requests(raw: DataFrame) -> DataFrame:
    """Valid requests, one per complaint_id, with parsed time and untimed flag.

    Copies collapse to the row with the latest ``loaded_at``, then the least
    row, in one partially aggregated pass.
    """
    return latest_requests(with_parsed_stamp(raw).where(F.col("created_ts").isNotNull()))


def latest_requests(valid: DataFrame) -> DataFrame:
    """The latest copy of each request among valid rows with a parsed ``created_ts``."""
    one = collapse_copies(valid.select(*REQUEST_COLUMNS), "complaint_id", "loaded_at")
    return one.select("complaint_id", "created_ts", untimed(F.col("created_ts")).alias("untimed"),
                      "agency", "complaint_type", "descriptor", "city", "loaded_at")


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Rows whose creation time is missing (``null_date``) or unparsable (``bad_date``)."""
    parsed = with_parsed_stamp(raw)
    reason = (F.when(F.col("created_date").isNull(), F.lit("null_date"))
              .when(F.col("created_ts").isNull(), F.lit("bad_date")))
    return (parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .drop("created_ts"))


def ingest(raw: DataFrame, out_dir: str) -> DataFrame:
    """Publish rejects in ``out_dir/quarantine`` and then the clean table in ``out_dir/clean``.

    Returns the clean table as read back from storage.
    """
    publish(quarantined_rows(raw), f"{out_dir}/quarantine")
    return publish(clean_requests(raw), f"{out_dir}/clean")
