"""Removal of passages that occur more than once in a corpus, located by Aho-Corasick automata.

A window of ``PASSAGE_WORDS`` consecutive words is repeated when its words also
start anywhere else.  The steps:

1. Anchors: of the short phrases in each window, the one with the smallest hash.
   A repeated window has the same anchor at both places, so only text around
   anchors that occur twice (a zone) can hold repeated windows.
2. Passages: equal zones are merged, the windows of the zones are counted, and
   runs of repeated windows become passages.
3. Documents that hold a passage are dealt into shards of bounded size.  Each
   shard gets the passages that occur in it, once however many of its documents
   share them, compiles them into an automaton, and streams its documents
   through it.  The other documents have nothing to lose and are not moved.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import mix, window_hashes, word_chunks
from quarry.session import new_output_dir, read_table

PASSAGE_WORDS = 35
ANCHOR_WORDS = 20
#: Bits of the fixed-size tables of repeated anchors and of documents with passages.
#: When they fill up, zones grow and more documents move, but nothing is missed.
TABLE_BITS = 25
#: Text that one automaton serves.
SHARD_BYTES = 3_000_000


def _sliding(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``size`` consecutive values, by doubling."""
    span = 1
    while span * 2 <= size:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return pick(values[:-rest], values[rest:]) if rest else values


def _windows(texts: pa.Array, passage: int):
    """``(row, word hashes, phrase hashes, anchor of each window)`` for the texts that hold a window."""
    for chunk in word_chunks(texts):
        words = chunk.hashes()
        if len(words) < passage:
            continue
        phrase = min(ANCHOR_WORDS, passage)
        phrases = window_hashes(words, phrase)
        anchors = _sliding(np.minimum, phrases, passage - phrase + 1)
        for row, (start, stop) in enumerate(zip(chunk.bounds[:-1], chunk.bounds[1:])):
            if stop - start >= passage:
                yield (chunk.first_row + row, words[start:stop], phrases[start: stop - phrase + 1],
                       anchors[start: stop - passage + 1])


def _anchor_places(phrases: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """The phrases that are the anchor of a window, one for each place."""
    size = len(phrases) - len(anchors) + 1
    around = np.zeros(size - 1, np.uint64)
    return phrases[phrases == _sliding(np.maximum, np.concatenate([around, anchors, around]), size)]


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a compressed table in the shared folder."""
    folder = new_output_dir(df.sparkSession, "passages")
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _flag_table(hashes: DataFrame) -> np.ndarray:
    """``2 ** TABLE_BITS`` flags, eight to a byte, set for the last bits of every row of ``hashes(hash)``.

    Anchors are the smallest of many hashes, so their leading bits are mostly zeros.
    """
    rows = (hashes.select(F.col("hash").bitwiseAND((1 << TABLE_BITS) - 1).alias("mark"))
            .groupBy(F.shiftright("mark", 6).alias("at"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(mark & 63 as int)))").alias("bits")).toPandas())
    bits = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    bits[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return bits.view(np.uint8)


def _flagged(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    marks = (hashes & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)
    return (table[marks >> 3] >> (marks & 7).astype(np.uint8)) & 1 > 0


def _repeated_anchors(docs: DataFrame, passage: int) -> DataFrame:
    """``(hash)`` of every anchor with two or more places."""
    def places(batches):
        for batch in batches:
            found = [_anchor_places(phrases, anchors)
                     for _, _, phrases, anchors in _windows(batch.column(0), passage)]
            anchors, counts = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64),
                                        return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(counts)], ["anchor", "n"])

    return (docs.select("text").mapInArrow(places, "anchor long, n long")
            .groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1").select(F.col("anchor").alias("hash")))


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of set flags."""
    edges = np.flatnonzero(np.diff(np.r_[0, flags.astype(np.int8), 0]))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _letters(words: np.ndarray) -> np.ndarray:
    """The low half of each word hash: enough to tell sequences of many words apart."""
    return np.ascontiguousarray(words).view(np.uint32)[::2]


def _zones(docs: DataFrame, repeated, passage: int) -> DataFrame:
    """``(zone, key, words)``: the letters around repeated anchors; ``docs`` is ``(key, text)``.

    A task sends the letters of equal zones once, and null after that.
    """
    def cut(batches):
        sent = set()
        for batch in batches:
            keys, out = batch.column(0).to_pylist(), ([], [], [])
            for row, words, _, anchors in _windows(batch.column(1), passage):
                for start, stop in _runs(_flagged(repeated.value, anchors)):
                    part = words[start: stop + passage - 1]
                    zone = int(mix(window_hashes(part, len(part)) + np.uint64(len(part)))[0].view(np.int64))
                    out[0].append(zone)
                    out[1].append(keys[row])
                    out[2].append(None if zone in sent else _letters(part).tobytes())
                    sent.add(zone)
            yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()),
                                              pa.array(out[2], pa.binary())], ["zone", "key", "words"])

    return docs.mapInArrow(cut, "zone long, key long, words binary")


def _passages(zones: DataFrame, passage: int) -> DataFrame:
    """``(zone, words)`` for every run of repeated windows in ``zones(zone, n, words)``, n places each."""
    def windows(batches):
        for batch in batches:
            for zone, n, words in zip(*(c.to_pylist() for c in batch.columns)):
                letters = np.frombuffer(words, np.uint32).astype(np.uint64)
                hashes = window_hashes(letters, passage).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(hashes), zone)), pa.array(np.arange(len(hashes), dtype=np.int32)),
                     pa.array(np.full(len(hashes), n)), pa.array(hashes)], ["zone", "place", "n", "window"])

    def cut(batches):
        for batch in batches:
            out = ([], [])
            for zone, words, places in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                words = np.frombuffer(words, np.uint32)
                flags = np.zeros(len(words) - passage + 1, bool)
                flags[places.values.to_numpy()] = True
                for start, stop in _runs(flags):
                    out[0].append(zone)
                    out[1].append(words[start: stop + passage - 1].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.int64()), pa.array(out[1], pa.binary())],
                                             ["zone", "words"])

    placed = zones.select("zone", "n", "words").mapInArrow(windows, "zone long, place int, n long, window long")
    repeated = placed.groupBy("window").agg(F.sum("n").alias("places")).filter("places > 1").select("window")
    # A zone with several places is repeated as a whole.
    places = (placed.filter("n = 1").join(repeated, "window").groupBy("zone")
              .agg(F.collect_list("place").alias("places")))
    single = zones.select("zone", "words").join(places, "zone").mapInArrow(cut, "zone long, words binary")
    return single.union(zones.filter("n > 1").select("zone", "words"))


def _covered(automaton, letters: list[int]) -> np.ndarray:
    """Which words lie in an occurrence of any of the automaton's passages."""
    change = np.zeros(len(letters) + 1, np.int64)
    for last, length in automaton.iter(tuple(letters)):
        change[last + 1 - length] += 1
        change[last + 1] -= 1
    return np.cumsum(change[:-1]) > 0


def _automaton(passages: set[bytes]):
    import ahocorasick

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for words in passages:
        letters = np.frombuffer(words, np.uint32).tolist()
        automaton.add_word(tuple(letters), len(letters))
    automaton.make_automaton()
    return automaton


def _cleaned(doc_ids, texts, passages: set[bytes]) -> dict[str, pa.Array]:
    """The result columns for some documents that may hold ``passages``."""
    automaton = _automaton(passages) if passages else None
    n_words, n_removed, kept = [], [], []
    for chunk in word_chunks(texts):
        letters = _letters(chunk.hashes()) if automaton else None
        for row, (start, stop) in enumerate(zip(chunk.bounds[:-1].tolist(), chunk.bounds[1:].tolist())):
            words = chunk.row_words(row)
            if automaton:
                gone = _covered(automaton, letters[start:stop].tolist())
                words = [w for w, covered in zip(words, gone.tolist()) if not covered]
            n_words.append(stop - start)
            n_removed.append(stop - start - len(words))
            kept.append(b" ".join(words).decode())
    return {"doc_id": doc_ids, "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
            "kept": pa.array(kept, pa.string())}


def remove_repeated_passages(docs: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row of ``docs(doc_id, text, ...)``.

    Every word inside a repeated window of ``passage`` words goes, at all of the
    window's places.  ``kept`` joins the other words by one space.  Windows are
    judged on the texts as given; one never reaches over the end of a text.  A
    null or blank text has no words.  Repeated rows are each other's copies.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    docs = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard = F.pmod("key", F.lit(size // SHARD_BYTES + 1)).alias("shard")

    anchors = broadcast(_flag_table(_repeated_anchors(docs, passage)))
    zones = _written(_zones(docs.select("key", "text"), anchors, passage))
    merged = _written(zones.groupBy("zone").agg(F.count("*").alias("n"),
                                                F.first("words", ignorenulls=True).alias("words")))
    passages = _written(_passages(merged, passage))
    places = zones.select("zone", "key")
    holders = broadcast(_flag_table(places.join(passages.select("zone"), "zone", "left_semi")
                                    .select(F.col("key").alias("hash"))))

    @F.arrow_udf("boolean")
    def holds_passage(key: pa.Array) -> pa.Array:
        return pa.array(_flagged(holders.value, key.to_numpy().view(np.uint64)))

    def locate(texts: pa.Table, found: pa.Table) -> pa.Table:
        return pa.table(_cleaned(texts["doc_id"], texts["text"], set(found["words"].to_pylist())))

    def keep(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict(_cleaned(batch["doc_id"], batch["text"], set()))

    columns = "doc_id long, n_words long, n_removed long, kept string"
    shared = places.select("zone", shard).distinct().join(passages, "zone").select("shard", "words")
    searched = (docs.filter(holds_passage("key")).select(shard, "doc_id", "text").groupBy("shard")
                .cogroup(shared.groupBy("shard")).applyInArrow(locate, columns))
    return docs.filter(~holds_passage("key")).select("doc_id", "text").mapInArrow(keep, columns).union(searched)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many repeated passages took, and a digest of the rest."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
