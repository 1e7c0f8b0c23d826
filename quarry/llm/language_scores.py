"""How well a language model of the corpus predicts each text: prediction by partial matching over bytes.

The model is a trie of byte contexts with the symbols that followed them.  A byte is
predicted from its longest known context.  If the context never had that byte, the
model escapes to the next shorter one, where the symbols of the longer context no
longer count (exclusion).  The escape probability is the share of distinct symbols
in a context's count (method C).  A text's end is a symbol too, so the probabilities
of all texts add up to one.

The trie grows with the corpus and no task holds it whole.  Documents are packed
into blocks; a block asks for the few windows (context and byte) and words that its
texts hold, gets their values by a join, and scores its texts with them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import text_features as tf
from quarry.llm.words import word_chunks
from quarry.session import checkpointed, new_output_dir, read_table

#: Bytes of the longest context.
ORDER = 4
#: Bytes that UTF-8 never uses: before a text's start, and after its end.
PAD, END = 0xFF, 0xFE
#: All byte values but ``PAD`` can be predicted.
SYMBOLS = 255
#: Text in one block, about, and text that is read at once.
BLOCK_BYTES, CHUNK_BYTES = 16 << 20, 1 << 19
FOLDS, HELD_FOLD = 5, 1
#: The key of a text's end among the words, whose keys are all negative.
END_WORD = -1

_BLOCK = "block long, key long, n long, documents binary"


def _slices(texts: pa.Array, size: int):
    """``(first row, next row)`` of parts with about ``size`` bytes of text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + size, "right")))
        yield row, stop
        row = stop


def byte_windows(texts: pa.Array):
    """``(first row, bounds, windows)`` for parts of a text column without nulls.

    A window packs ``ORDER`` bytes of context and the byte after them into an integer.
    """
    for row, stop in _slices(texts, CHUNK_BYTES):
        part = texts[row:stop].cast(pa.large_binary())
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, np.int64)[part.offset: part.offset + len(part) + 1]
        lengths = np.diff(offsets)
        before = (ORDER + 1) * np.arange(len(part)) + ORDER  # bytes that are put in before each text
        framed = np.full(int(lengths.sum()) + (ORDER + 1) * len(part), PAD, np.uint8)
        if lengths.any():
            framed[np.arange(lengths.sum()) + np.repeat(before, lengths)] = np.frombuffer(data, np.uint8)[
                offsets[0]: offsets[-1]]
        framed[np.cumsum(lengths) + before] = END
        windows = np.zeros(len(framed) - ORDER, np.int64)
        for i in range(ORDER + 1):
            windows = windows << 8 | framed[i: i + len(windows)]
        yield row, np.concatenate([[0], np.cumsum(lengths + 1)]), windows[framed[ORDER:] != PAD]


def word_keys(texts: pa.Array):
    """``(first row, bounds, keys)`` of the words, A-Z read as a-z."""
    for chunk in word_chunks(texts):
        yield chunk.first_row, chunk.bounds, (chunk.hashes(fold_case=True) | np.uint64(1 << 63)).view(np.int64)


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    keys, counts = (np.concatenate(p) for p in zip(*parts))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


class ValueTable:
    """Look up values by integer keys, all of which must be known.

    A key's bits name its slot; where another key took that, a binary search finds it.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.shift = np.uint64(62 - len(keys).bit_length())
        self.slots = np.zeros(1 << 64 - int(self.shift), np.int32)
        self.slots[self._slot(self.keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        at = self.slots[self._slot(keys)]
        other = np.flatnonzero(self.keys[at] != keys)
        at[other] = np.searchsorted(self.keys, keys[other])
        return self.values[at]


def _asked(texts: pa.Array, held: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The windows and words of some texts, with how often the training texts among them hold each."""
    parts = [(np.array([END_WORD]), np.array([len(held) - held.true_count]))]
    for learn, own in ((1, texts.filter(pc.invert(held))), (0, texts.filter(held))):
        for made in (byte_windows, word_keys):
            for _, _, keys in made(own):
                keys, counts = np.unique(keys, return_counts=True)
                parts.append((keys, learn * counts))
    return parts


def _packed(documents: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(documents)
    return sink.getvalue().to_pybytes()


def _blocks(batches):
    """Pack rows ``(doc_id, held_out, text)`` into blocks: rows with packed documents, and one for each key they ask for."""
    block, size, parts = TaskContext.get().partitionId() << 32, 0, []

    def asked():
        keys, counts = _added(parts)
        for at in range(0, len(keys), 100_000):
            own = keys[at: at + 100_000]
            yield pa.RecordBatch.from_pydict({"block": np.full(len(own), block), "key": own,
                                              "n": counts[at: at + 100_000], "documents": pa.nulls(len(own), pa.binary())})

    for batch in batches:
        for row, stop in _slices(batch.column(2).fill_null(""), CHUNK_BYTES):
            ids, held, texts = batch.slice(row, stop - row).columns
            texts = texts.fill_null("").cast(pa.large_string())
            size += pc.sum(pc.binary_length(texts)).as_py()
            parts += _asked(texts, held)
            packed = _packed(pa.RecordBatch.from_arrays([ids, held, texts], ["doc_id", "held_out", "text"]))
            yield pa.RecordBatch.from_pydict({"block": pa.array([block]), "key": pa.array([None], pa.int64()),
                                              "n": pa.array([None], pa.int64()), "documents": pa.array([packed])})
            if size >= BLOCK_BYTES:
                yield from asked()
                block, size, parts = block + 1, 0, []
    if parts:
        yield from asked()


def _last_bytes(order: int) -> Column:
    """The window ``key`` with no more than ``order`` bytes of context."""
    return F.col("key").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1))


def window_probabilities(windows: DataFrame) -> DataFrame:
    """``(key, value)``: the base-10 logarithm of each window's probability.

    ``windows(key, n)`` holds every window that is asked for, with its count in the
    training texts; those with a count make up the trie.
    """
    seen = windows.filter("n > 0")
    suffixes = F.array(*(F.struct(F.lit(order).alias("o"), _last_bytes(order).alias("key")) for order in range(ORDER + 1)))
    trie = checkpointed(seen.select(F.inline(suffixes), "n").groupBy("o", "key").agg(F.sum("n").alias("n")))
    # what a context's symbols count in the next shorter context, where they are excluded
    shorter = trie.select((F.col("o") + 1).alias("o"), F.col("key").alias("shorter"), F.col("n").alias("below"))
    longer = trie.withColumn("shorter", F.expr("key & (shiftleft(1L, 8 * o) - 1)"))
    contexts = checkpointed(
        longer.join(shorter, ["o", "shorter"], "left").groupBy("o", F.shiftright("key", 8).alias("context"))
        .agg(F.sum("n").alias("total"), F.count("*").alias("kinds"), F.sum("below").alias("taken")))

    def context_of(order: int) -> DataFrame:
        found = contexts.filter(F.col("o") == order).select(
            F.col("context").alias(f"c{order}"), *(F.col(x).alias(f"{x}{order}") for x in ("total", "kinds", "taken")))
        return F.broadcast(found) if order < 2 else found  # at most 256 contexts of one byte

    def symbol_of(order: int) -> DataFrame:
        found = trie.filter(F.col("o") == order).select(F.col("key").alias(f"k{order}"), F.col("n").alias(f"n{order}"))
        return F.broadcast(found) if order < 2 else found  # at most 65,536 pairs of bytes

    def at(name: str, order: int) -> Column:
        return F.coalesce(F.col(f"{name}{order}"), F.lit(0)) if order <= ORDER else F.lit(0)

    known = seen.withColumn(f"c{ORDER}", F.shiftright("key", 8)).join(context_of(ORDER), f"c{ORDER}").select(
        "key", F.log10(F.col("n") / (F.col(f"total{ORDER}") + F.col(f"kinds{ORDER}"))).alias("value"))
    new = windows.filter("n = 0").select("key")
    value = -F.log10(SYMBOLS - at("kinds", 0))
    for order in range(ORDER + 1):
        new = new.withColumn(f"c{order}", F.shiftright(_last_bytes(order), 8)).join(
            context_of(order), f"c{order}", "left")
        fresh = at("kinds", order) - at("kinds", order + 1)
        room = at("total", order) - at("taken", order + 1) + fresh
        value = F.when(fresh > 0, F.log10(fresh / room)).otherwise(0) + value
        if order < ORDER:
            new = new.withColumn(f"k{order}", _last_bytes(order)).join(symbol_of(order), f"k{order}", "left")
            value = F.when(at("n", order) > 0, F.log10(F.col(f"n{order}") / room)).otherwise(value)
    return known.union(new.select("key", value.alias("value")))


def _sums(bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), values, len(bounds) - 1)


def _scored(tokens: int, kinds: int):
    """Score the documents of a block with the values that it asked for."""
    smoothed = tokens + 0.5 * (kinds + 1)

    def score(documents: pa.Table, values: pa.Table) -> pa.Table:
        table, out = ValueTable(values["key"].to_numpy(), values["value"].to_numpy()), []
        end = table[np.array([END_WORD])][0]
        for packed in documents["documents"]:
            for ids, held, texts in (b.columns for b in pa.ipc.open_stream(packed.as_buffer())):
                n = len(ids)
                total, base, known, words = np.zeros(n), np.zeros(n), np.zeros(n, np.int64), np.zeros(n, np.int64)
                for row, bounds, windows in byte_windows(texts):
                    total[row: row + len(bounds) - 1] = _sums(bounds, table[windows])
                for row, bounds, keys in word_keys(texts):
                    count, part = table[keys], slice(row, row + len(bounds) - 1)
                    base[part] = _sums(bounds, np.log10((count + 0.5) / smoothed))
                    known[part], words[part] = _sums(bounds, count > 0), np.diff(bounds)
                out.append(pa.table({
                    "doc_id": ids, "held_out": held, "n_tokens": words + 1, "n_known": known + int(end > 0),
                    "train_tokens": np.full(n, tokens, np.int64),
                    "base_score": base + np.log10((end + 0.5) / smoothed), "score": total}))
        return pa.concat_tables(out)

    return score


def language_scores(docs: DataFrame, folds: int = FOLDS, held_fold: int = HELD_FOLD) -> DataFrame:
    """Score every row of ``docs(doc_id, text, ...)`` by a model of all documents outside the held-out fold.

    ``score`` is the log10 probability of the whole text.  ``base_score`` is that of a
    smoothed count of single words, where A-Z read as a-z and a text's end is a token
    too; ``n_tokens`` counts those tokens and ``n_known`` the ones that occur in the
    ``train_tokens`` of training.  A null text counts as empty, a document without an
    id is learnt from, and repeated rows count as often as they occur.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "language-blocks")
    held = tf.in_fold("doc_id", folds, held_fold).alias("held_out")
    docs.select(F.col("doc_id").cast("long"), held, "text").mapInArrow(_blocks, _BLOCK).write.parquet(folder)
    blocks = spark.read.schema(_BLOCK).parquet(folder)
    asked = blocks.filter("key is not null").select("block", "key", "n")
    counts = checkpointed(asked.groupBy("key").agg(F.sum("n").alias("n")))
    words = counts.filter("key < 0")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    values = words.select("key", F.col("n").cast("double").alias("value")).union(
        window_probabilities(counts.filter("key >= 0")))
    answers = asked.select("block", "key").join(values, "key").select(F.col("block").alias("asked_by"), "key", "value")
    return (blocks.filter("documents is not null").select("block", "documents").groupBy("block")
            .cogroup(answers.groupBy("asked_by"))
            .applyInArrow(_scored(tokens, kinds), "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                                  "train_tokens long, base_score double, score double"))


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under the byte model and under single words."""
    return language_scores(read_table(spark, data_dir, "documents"))
