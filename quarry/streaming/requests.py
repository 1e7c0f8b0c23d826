"""Keep the clean request table current from a stream of raw log rows.

Rows are validated exactly as in the batch ingest.  Every valid row is appended
to an arrivals table with the time of its batch.  A merge takes what arrived since
the last one into the stored clean table: per request the latest copy wins, by the
rule of the batch ingest.  So a row may arrive however late, a corrected copy
replaces the earlier one, and merging a row twice changes nothing.  Rows with a missing
or unparsable creation time go to a quarantine sink.  Both sinks are file sinks
with a checkpoint, so a restart from the saved progress neither loses nor
repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import ingest as ing
from quarry.operators.versions import latest_version, publish


def merge_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Take the arrivals since the last merge into the clean table of ``out_dir``, and return it."""
    folder = f"{out_dir}/clean"
    arrivals, stored = spark.read.parquet(f"{out_dir}/arrivals"), latest_version(spark, folder)
    if stored:
        path, moment = stored
        # the last batch merged is taken again: another one may bear the same time
        arrivals = arrivals.where(F.col("arrived") >= F.timestamp_micros(F.lit(moment)))
    newest = arrivals.agg(F.unix_micros(F.max("arrived"))).first()[0]
    if stored and newest in (None, moment):
        return spark.read.parquet(path)
    rows = arrivals.select(*ing.REQUEST_COLUMNS)
    if stored:
        rows = rows.union(spark.read.parquet(path).select(*ing.REQUEST_COLUMNS))
    return publish(ing.latest_requests(rows), folder, newest or 0)


def run_ingest_stream(spark: SparkSession, source: str, schema: T.StructType, out_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every raw file now available under ``source`` (a folder or glob) and stop.

    ``out_dir`` holds the valid rows (``arrivals``), the quarantine (``quarantine``),
    the versions of the clean table (``clean``) and the checkpoints; running again
    resumes from them.
    Returns the current clean table.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.parquet(source)
    valid = ing.with_parsed_stamp(raw).where(F.col("created_ts").isNotNull()).select(
        *ing.REQUEST_COLUMNS, F.current_timestamp().alias("arrived"))
    sinks = [(valid, "arrivals"), (ing.quarantined_rows(raw), "quarantine")]
    queries = [(rows.writeStream.format("parquet").option("path", f"{out_dir}/{name}")
                .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
                .outputMode("append").trigger(availableNow=True).start()) for rows, name in sinks]
    for query in queries:
        query.awaitTermination()
    return merge_arrivals(spark, out_dir)
