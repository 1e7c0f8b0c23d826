"""Removal of stretches of lines that already occurred earlier, found by winnowing over line hashes.

Every minimal window of consecutive lines with at least ``WINDOW_WORDS`` words
is fingerprinted at its line of smallest hash, so any repeated stretch with that
many words is guaranteed to hold a fingerprint in all of its places.  A longer
line is a window of its own.  Fingerprints are joined with their first place in
the corpus, the match is extended line by line both ways, and the later place
loses the whole stretch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpointed, read_table

WINDOW_WORDS = 5

_LINES = "doc_id long, text_hash long, lines array<long>, words array<int>"
_PRINTS = "array<struct<key: long, at: int>>"


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _fingerprints(lines: list[int], words: list[int], window_words: int) -> list[dict[str, int]]:
    """The windows' fingerprints: ``at`` is the line of smallest hash; ``key`` tells it and its window apart.

    Lines without words are in no window's count and equal each other.
    """
    out, stop, total = [], 0, 0
    for start in range(len(lines)):
        while stop < len(lines) and total < window_words:
            total += words[stop]
            stop += 1
        if total < window_words:
            break
        if words[start]:
            window = lines[start:stop]
            at = min(range(len(window)), key=window.__getitem__)
            key = window[0] if len(window) == 1 else xxhash.xxh3_64_intdigest(np.array([at, *window]).tobytes())
            out.append({"key": _signed(key & (1 << 64) - 1), "at": start + at})
        total -= words[start]
    return out


def _line_table(docs: DataFrame, window_words: int) -> DataFrame:
    """Per row of ``docs(doc_id, text_hash, text)``: hash and word count of each line, and the fingerprints."""
    def profile(batches):
        for batch in batches:
            hashes, counts, prints = [], [], []
            for text in batch.column(2):
                split = [line.split() for line in (text.as_py() or "").encode().split(b"\n")]
                hashes.append([_signed(xxhash.xxh3_64_intdigest(b" ".join(line))) for line in split])
                counts.append([len(line) for line in split])
                prints.append(_fingerprints(hashes[-1], counts[-1], window_words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(hashes, pa.list_(pa.int64())),
                 pa.array(counts, pa.list_(pa.int32())),
                 pa.array(prints, pa.list_(pa.struct([("key", pa.int64()), ("at", pa.int32())])))],
                ["doc_id", "text_hash", "lines", "words", "prints"])

    return docs.mapInArrow(profile, f"{_LINES}, prints {_PRINTS}")


def _equal_run(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values two arrays share, compared in growing steps."""
    n, done, step = min(len(a), len(b)), 0, 16
    while done < n:
        stop = min(n, done + step)
        differ = np.flatnonzero(a[done:stop] != b[done:stop])
        if len(differ):
            return done + int(differ[0])
        done, step = stop, 2 * step
    return n


def _matched(lines, earlier, words, pairs, window_words: int) -> list[int]:
    """Lines that belong to a stretch equal to one around an earlier place; ``pairs`` has the places that match.

    Every pair is extended, unless a match at the same distance ran through it:
    a line that is gone already may still lead to others.
    """
    lines, earlier = np.array(lines, np.int64), np.array(earlier, np.int64)
    total = np.concatenate([[0], np.cumsum(words)])
    gone, reached = np.zeros(len(lines), bool), {}
    for at, first in sorted(pairs):
        if at < reached.get(at - first, 0):
            continue
        start = at - _equal_run(lines[:at][::-1], earlier[:first][::-1])
        stop = reached[at - first] = at + _equal_run(lines[at:], earlier[first:])
        if total[stop] - total[start] >= window_words:
            gone[start:stop] = True
    return np.flatnonzero(gone).tolist()


def repeated_lines(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, text_hash, gone)``: the line numbers that each text loses; texts that lose none are left out.

    ``docs`` is ``(doc_id, text_hash, text)``.  Earlier means a smaller ``doc_id``
    (null first), then a smaller ``text_hash``, then a smaller line number.  Rows
    equal in id and text are one document.
    """
    table = checkpointed(_line_table(docs, window_words))
    prints = table.select("doc_id", "text_hash", F.inline("prints"))
    first = prints.groupBy("key").agg(F.min(F.struct("doc_id", "text_hash", "at")).alias("first"))
    place = F.struct("doc_id", "text_hash", "at")
    pairs = (prints.join(first, "key").filter(place > F.col("first"))
             .groupBy("doc_id", "text_hash", F.col("first.doc_id").alias("early_id"),
                      F.col("first.text_hash").alias("early_hash"))
             .agg(F.collect_set(F.struct("at", F.col("first.at").alias("first"))).alias("pairs")))
    lines = table.select("doc_id", "text_hash", "lines", "words").dropDuplicates(["doc_id", "text_hash"])
    early = lines.select(F.col("doc_id").alias("early_id"), F.col("text_hash").alias("early_hash"),
                         F.col("lines").alias("earlier"))
    l, p, e = lines.alias("l"), pairs.alias("p"), early.alias("e")
    matched = (p.join(l, F.expr("p.text_hash = l.text_hash and p.doc_id <=> l.doc_id"))
               .join(e, F.expr("p.early_hash = e.early_hash and p.early_id <=> e.early_id"))
               .select("p.doc_id", "p.text_hash", "lines", "earlier", "words", "pairs"))

    def extend(batches):
        for batch in batches:
            gone = []
            for row in batch.select(["lines", "earlier", "words", "pairs"]).to_pylist():
                at = [(p["at"], p["first"]) for p in row["pairs"]]
                gone.append(_matched(row["lines"], row["earlier"], row["words"], at, window_words))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(gone, pa.list_(pa.int32()))],
                                             ["doc_id", "text_hash", "gone"])

    return (matched.mapInArrow(extend, "doc_id long, text_hash long, gone array<int>")
            .groupBy("doc_id", "text_hash").agg(F.array_distinct(F.flatten(F.collect_list("gone"))).alias("gone")))


def drop_repeated_lines(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with repeated stretches of lines cut from ``text``; ``n_lines`` and ``n_removed`` are added or replaced.

    Lines match when their words do.  Stretches with fewer than ``window_words``
    words stay, as do lines without words outside a stretch.  A text that occurred
    as a whole before becomes empty; a null text stays null.
    """
    own = F.xxhash64("text").alias("text_hash")
    d = docs.alias("d")
    g = repeated_lines(docs.select(F.col("doc_id").cast("long"), own, "text"), window_words).alias("g")
    joined = d.join(g, (F.xxhash64("d.text") == F.col("g.text_hash"))
                    & F.col("d.doc_id").eqNullSafe(F.col("g.doc_id")), "left")
    lines = F.split("d.text", "\n")
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("g.gone", i)), "\n")
    text = F.when(F.col("g.gone").isNull(), F.col("d.text")).otherwise(kept).alias("text")
    return joined.select(
        *[text if c == "text" else F.col(f"d.`{c}`") for c in docs.columns if c not in ("n_lines", "n_removed")],
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(F.size("g.gone"), F.lit(0)).alias("n_removed"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text after removal of repeated lines."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed", "text")
