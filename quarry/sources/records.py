"""Records of delimited text files, each file read by many tasks.

A line break inside quotes does not end a record, so a task that starts in the middle
of a file cannot tell from its own text where records begin.  A first pass counts the
quotes in each part of a file; an odd number before a part means that it starts
inside quotes.  Then every task puts its own lines together, and only the pieces of
records that reach over the border of two parts meet in a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PIECE = "record string, part long, opens boolean"


def _runs(parts: np.ndarray):
    """``(first, last + 1)`` of the stretches of equal values."""
    cuts = np.flatnonzero(np.diff(parts)) + 1
    return zip([0, *cuts], [*cuts, len(parts)])


def _joined(quote: str):
    """Put lines together to records; pieces without an end or a beginning name their part of the file."""
    def records(batches):
        part, inside, skipping, pieces, headless = None, False, False, [], False
        found: list[tuple[str, int | None, bool | None]] = []

        for batch in batches:
            if not batch.num_rows:
                continue
            lines, quotes = batch.column(0), pc.count_substring(batch.column(0), quote).to_numpy(zero_copy_only=False)
            whole = []
            for first, stop in _runs(batch.column(1).to_numpy()):
                if batch.column(1)[first].as_py() != part:
                    if pieces:
                        found.append(("\n".join(pieces), part, not headless))
                    part, inside = batch.column(1)[first].as_py(), batch.column(2)[first].as_py()
                    pieces, headless, skipping = [], inside, batch.column(3)[first].as_py()
                after = (inside + np.cumsum(quotes[first:stop])) % 2 == 1
                before = np.concatenate([[inside], after[:-1]])
                inside = bool(after[-1])
                if skipping:  # the header ends with the first line that leaves no quote open
                    ends = np.flatnonzero(~after)
                    if not len(ends):
                        continue
                    first, after, before, skipping = first + ends[0] + 1, after[ends[0] + 1:], before[ends[0] + 1:], False
                whole.append(first + np.flatnonzero(~before & ~after))
                for at in np.flatnonzero(before | after).tolist():
                    pieces.append(lines[first + at].as_py())
                    if not after[at]:
                        found.append(("\n".join(pieces), part if headless else None, False if headless else None))
                        pieces, headless = [], False
            complete = lines.take(pa.array(np.concatenate(whole))) if whole else lines.slice(0, 0)
            rows = len(complete)
            yield pa.RecordBatch.from_arrays([complete, pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.bool_())],
                                             ["record", "part", "opens"])
            if found:
                yield _pieces(found)
                found = []
        if pieces:
            yield _pieces([("\n".join(pieces), part, not headless)])

    return records


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
        (pa.string(), pa.int64(), pa.bool_()))], ["record", "part", "opens"])


def read_records(spark: SparkSession, path: str, quote: str = '"') -> DataFrame:
    """``(record)``: every record under ``path`` as text, line breaks inside quotes kept, without each file's header.

    Blank lines are no records, and a carriage return before a record's end is
    dropped.  One row for each part of a file (by default 128 MB) is broadcast.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit(quote), F.lit("")))
    along = Window.partitionBy("file").orderBy("start")
    before = F.coalesce(F.sum("quotes").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes")).select(
        "file", "start", F.xxhash64("file", "start").alias("part"), (before % 2 == 1).alias("inside"),
        ((before + F.col("quotes")) % 2 == 1).alias("open"))

    def joined(of_parts: DataFrame) -> DataFrame:
        return lines.join(F.broadcast(of_parts), ["file", "start"]).select(
            "value", "part", "inside", (F.col("start") == 0).alias("first")).mapInArrow(_joined(quote), _PIECE)

    # a piece that opens a record is followed by pieces of the next parts until one closes it
    order = Window.partitionBy("file").orderBy("start", "opens")
    pieces = joined(parts.where("inside OR open")).where("part IS NOT NULL").join(
        parts.select("file", "start", "part"), "part").withColumn(
        "number", F.count_if("opens").over(order))
    bridged = pieces.groupBy("file", "number").agg(
        F.sort_array(F.collect_list(F.struct("start", "opens", "record"))).alias("all")).select(
        F.array_join(F.col("all.record"), "\n").alias("record"))
    records = joined(parts).where("part IS NULL").select("record").union(bridged)
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where(F.col("record") != "")
