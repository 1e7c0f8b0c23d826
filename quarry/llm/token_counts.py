"""Token counts by a map-side two-tier lookup.

The first tier is a compact table of the corpus's frequent pre-tokens and their
token counts, sent to every worker.  The second tier is the worker's own cache
of what the table misses.  Texts are never shuffled; only each task's short list
of frequent pre-tokens is.
"""

from __future__ import annotations

import os
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tokens import PieceCounter, tokenizer_folder
from quarry.session import read_table

MODEL = "piece_bpe_32k.model"
#: Size of the table sent to the workers, for any corpus.
FREQUENT = 50_000
#: Pre-tokens that one task reports, and that it counts at once.
REPORTED, COUNTED = 5_000, 200_000
TOKEN_LIMIT = 4096


@lru_cache(maxsize=1)
def _counter(path: str, table_id: int, table) -> PieceCounter:
    return PieceCounter(path, table.value)


def frequent_pretokens(docs: DataFrame, model_path: str, size: int = FREQUENT) -> dict[str, int]:
    """Token counts of the ``size`` pre-tokens that the tasks report most often, over all of ``docs(text)``."""
    def tally(batches):
        seen: Counter[str] = Counter()
        model = PieceCounter(model_path)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    seen.update(model.pieces(text))
                if len(seen) > COUNTED:  # keep the frequent half; a frequent word soon makes up for it
                    seen = Counter(dict(seen.most_common(COUNTED // 2)))
        top = [(w, n) for w, n in seen.most_common(REPORTED) if n > 1 and len(w) <= 64]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()),
                                          pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    rows = (docs.select("text").mapInArrow(tally, "word string, n long").groupBy("word")
            .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size).collect())
    model = PieceCounter(model_path)
    return {row.word: model.lengths[row.word] for row in rows}


def token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs(doc_id, text, ...)``.

    Counts are those of the SentencePiece model for the whole text, without begin
    or end tokens.  A null text counts as empty: 0 bytes and 0 tokens.
    """
    table = docs.sparkSession.sparkContext.broadcast(frequent_pretokens(docs, model_path))
    table_id = id(table)

    def count(batches):
        counter = _counter(model_path, table_id, table)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array([counter.count(t) for t in texts], pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``TOKEN_LIMIT``."""
    counts = token_counts(read_table(spark, data_dir, "documents"), os.path.join(tokenizer_folder(), MODEL))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
