"""Dense per-text measurements for classifiers, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import WordChunk, window_hashes


def _class_of(characters: str) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[[ord(c) for c in characters]] = 1
    return table


CAPITALS = _class_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS = CAPITALS + _class_of("abcdefghijklmnopqrstuvwxyz")
LETTERS[128:] = 1  # parts of letters beyond ASCII
DIGITS = _class_of("0123456789")
SYMBOLS = _class_of("#*$%&<>@^~=+_{}[]\\")
BARS = _class_of("|")
SHOUTS = _class_of("!")
MARKS = _class_of(".,;:?'\"()-!")
LINE_ENDS = _class_of("\n")


def per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``bounds``."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def bytes_in(chunk: WordChunk, kind: np.ndarray) -> np.ndarray:
    """How many bytes of a class each text has."""
    return per_row(kind[chunk.data], chunk.rows)


def hidden_letters(chunk: WordChunk) -> np.ndarray:
    """Digits, symbols and points between two letters, as in disguised words, per text."""
    letter = LETTERS[chunk.data].astype(bool)
    odd = (DIGITS + SYMBOLS + _class_of(".*!"))[chunk.data].astype(bool)
    inside = np.zeros(len(letter), np.int64)
    if len(letter) > 2:
        inside[1:-1] = odd[1:-1] & letter[:-2] & letter[2:]
    return per_row(inside, chunk.rows)


def repeated_parts(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: the part of its three-word windows that occurred before, and of words equal to the one before."""
    windows, again, same = window_hashes(words, 3), [], []
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        own = windows[start: max(start, stop - 2)]
        again.append(1 - len(np.unique(own)) / len(own) if len(own) else 0.0)
        same.append(float(np.mean(words[start + 1: stop] == words[start: stop - 1])) if stop - start > 1 else 0.0)
    return np.array(again), np.array(same)


def feature_rows(batch: pa.RecordBatch, names: list[str], features: list[np.ndarray]) -> pa.RecordBatch:
    """``batch`` without its text column, with the features as an array column."""
    matrix = np.concatenate(features) if features else np.zeros((0, 1))
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), column], [*names, "features"])


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def labelled(labels: DataFrame, label: str) -> DataFrame:
    """``(doc_id, label)``: the highest label of every labelled document."""
    return labels.filter(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``(doc_id, text, label)``: about ``rows`` labelled documents, chosen by a hash of their id."""
    marked = labelled(labels, label)
    share = rows / max(1, marked.count())
    chosen = marked.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    return docs.select("doc_id", "text").join(chosen, "doc_id")
