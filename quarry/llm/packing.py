"""Best-fit packing of documents into fixed-length training sequences by minimum bin slack.

Only lengths matter for packing, and there are at most ``SEQUENCE_TOKENS`` of
them.  So the corpus is reduced to a count per length, the sequences are planned
from these counts, and the plan, a short list of length combinations with the
number of times each is used, is applied to the pieces where they lie.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import byte_bpe, tokenizer_folder
from quarry.session import checkpointed, read_table, shuffle_partitions

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def token_pieces(docs: DataFrame, folder: str | None = None, limit: int = SEQUENCE_TOKENS,
                 with_ids: bool = True) -> DataFrame:
    """Pieces of at most ``limit`` tokens: ``(doc_id, piece, start, length, ids_crc32[, ids])``.

    A document is the ids of its text and then ``END_OF_DOCUMENT``; a null text is
    empty.  Only longer documents are cut, into pieces of ``limit`` tokens after a
    first piece that takes the remainder.  ``ids`` holds the tokens as
    little-endian 32-bit integers, and ``ids_crc32`` is their checksum.
    """
    folder = tokenizer_folder(folder)
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def cut(batches):
        tokenizer = byte_bpe(folder)
        for batch in batches:
            columns: list[list] = [[] for _ in range(6)]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "") + end
                total = len(ids) // 4
                first = total % limit or limit
                starts = [0, *range(first, total, limit)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], total])):
                    part = ids[4 * start: 4 * stop]
                    for column, value in zip(columns, (doc_id, piece, start, stop - start, zlib.crc32(part), part)):
                        column.append(value)
                if len(columns[0]) >= 2_000:
                    yield batch_of(columns)
                    columns = [[] for _ in range(6)]
            yield batch_of(columns)

    def batch_of(columns):
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
        return pa.RecordBatch.from_arrays(arrays[:5 + with_ids], names[:5 + with_ids])

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of available lengths with the largest sum up to ``capacity``.

    Bit s of ``sums`` tells whether some combination adds up to s.  Each length
    enters in groups of 1, 2, 4, ... copies, and the combination is read off
    backwards.  Long lengths come first, as they are the hardest to place later.
    """
    sums, mask, steps = 1, (1 << (capacity + 1)) - 1, []
    for length in sorted(counts, reverse=True):
        left, group = min(counts[length], capacity // length), 1
        while left > 0:
            take = min(group, left)
            steps.append((length, take, sums))
            sums |= (sums << (length * take)) & mask
            left -= take
            group *= 2
        if sums >> capacity & 1:
            break
    best, chosen = sums.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> best & 1:
            best -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, dict[int, int]]]:
    """``(times, {length: copies})`` for sequences that together hold ``counts`` pieces of each length.

    Each sequence starts with the longest piece left, and the fullest combination
    joins it.  A combination is used as often as the counts allow, so the number
    of steps depends on the number of lengths, not on that of pieces.
    """
    left, plan = {length: n for length, n in counts.items() if n}, []
    while left:
        longest = max(left)
        rest = dict(left)
        rest[longest] -= 1
        if not rest[longest]:
            del rest[longest]
        chosen = fullest(rest, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[length] // copies for length, copies in chosen.items())
        plan.append((times, chosen))
        for length, copies in chosen.items():
            left[length] -= times * copies
            if not left[length]:
                del left[length]
    return plan


@dataclass
class _Places:
    """Where the pieces of one length go, by their number among the pieces of that length."""

    first: np.ndarray
    copies: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def _places(plan: list[tuple[int, dict[int, int]]]) -> dict[int, _Places]:
    rows: dict[int, list] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for times, chosen in plan:
        offset = 0
        for length, copies in chosen.items():
            rows.setdefault(length, []).append((taken.get(length, 0), copies, sequence, offset))
            taken[length] = taken.get(length, 0) + times * copies
            offset += length * copies
        sequence += times
    return {length: _Places(*np.array(r, np.int64).T) for length, r in rows.items()}


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their place in sequences of at most ``capacity``.

    ``pieces`` has a ``length`` from 1 to ``capacity`` and any other columns but
    these two.  The pieces of a sequence follow each other from 0 without gaps.
    """
    pieces = checkpointed(pieces)
    slots = shuffle_partitions(pieces.sparkSession)
    columns = pieces.columns
    plain = [c for c in columns if c != "ids"]
    # A frequent length is numbered in many slots, each starting where the one before ends.
    pieces = pieces.withColumn("_slot", F.pmod(F.xxhash64(*plain), F.lit(slots)))
    sizes = pieces.groupBy("length", "_slot").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_slot", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    totals = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_sequences(totals, capacity)))
    within = Window.partitionBy("length", "_slot").orderBy(*plain)
    numbered = (pieces.withColumn("_row", F.row_number().over(within)).join(sizes, ["length", "_slot"])
                .select(*columns, (F.col("_before") + F.col("_row") - 1).alias("_number")))

    def place(batches):
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            numbers = batch.column("_number").to_numpy()
            sequence, offset = np.zeros_like(numbers), np.zeros_like(numbers)
            for length in np.unique(lengths):
                at, where = np.flatnonzero(lengths == length), places.value[int(length)]
                step = np.searchsorted(where.first, numbers[at], "right") - 1
                past = numbers[at] - where.first[step]
                sequence[at] = where.sequence[step] + past // where.copies[step]
                offset[at] = where.offset[step] + past % where.copies[step] * length
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)],
                                             [*columns, "sequence_id", "offset"])

    schema = pieces.select(*columns).schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(place, schema)


def packed_sequences(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Every document's token pieces, ``ids`` included, with their places in the training sequences."""
    return pack(token_pieces(docs, folder))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place and checksum of every document's token pieces in sequences of ``SEQUENCE_TOKENS``."""
    return pack(token_pieces(read_table(spark, data_dir, "documents"), with_ids=False))
