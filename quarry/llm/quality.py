"""Document quality by Bradley-Terry ranking.

The probability that a good document beats a bad one is the logistic function of
the difference of their scores, and a score is linear in a text's measurements.
So the weights come from logistic regression on feature differences of labelled
pairs.  The cut-off is the score quantile that matches the share of bad documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from quarry.llm import text_features as tf
from quarry.llm.words import word_chunks
from quarry.operators.blocks import NumericBlocks
from quarry.operators.stats import group_quantiles
from quarry.session import checkpointed, read_table

#: Labelled documents that are paired with each other, about; documents are dealt to such pools by a hash.
POOL_ROWS = 20_000
#: Documents of the rarer label that a pool has at least, about; they go to several pools if need be.
POOL_RARE = 50
#: Good documents that each bad one is paired with, at least.
RIVALS = 8
FOLDS, HELD_FOLD = 5, 0
#: Score from which a document is kept.
KEEP_SCORE = 0.3


def quality_features(texts: pa.Array) -> list[np.ndarray]:
    """One matrix of measurements for each part of the column, rates squashed by a square root."""
    out = []
    for chunk in word_chunks(texts):
        words = chunk.hashes(fold_case=True)
        n = np.diff(chunk.bounds).astype(float)
        per_word = [tf.bytes_in(chunk, kind) / np.maximum(n, 1)
                    for kind in (tf.SYMBOLS, tf.BARS, tf.SHOUTS, tf.MARKS, tf.DIGITS, tf.LINE_ENDS)]
        letters = np.maximum(tf.bytes_in(chunk, tf.LETTERS), 1)
        again, same = tf.repeated_parts(words, chunk.bounds)
        capitals = tf.bytes_in(chunk, tf.CAPITALS) / letters
        columns = [*(np.sqrt(np.minimum(x, 4)) for x in per_word), np.sqrt(capitals), again, same,
                   np.log1p(n) / 10, (n < 5).astype(float), np.minimum(letters / np.maximum(n, 1), 30) / 10]
        out.append(np.column_stack(columns))
    return out


@dataclass
class QualityModel:
    """Weights of the measurements and the score at the cut-off."""

    weights: np.ndarray
    cut: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """0 to 1, with ``KEEP_SCORE`` at the cut-off."""
        margin = features @ self.weights - self.cut + np.log(KEEP_SCORE / (1 - KEEP_SCORE))
        return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def pair_differences(good: np.ndarray, bad: np.ndarray, rivals: int = RIVALS) -> np.ndarray:
    """Feature differences of pairs of a good and a bad row; every row is in a pair, a bad one in ``rivals`` or more."""
    if not len(good) or not len(bad):
        return np.zeros((0, good.shape[1]))
    rng = np.random.default_rng(7)
    pairs = max(len(good), rivals * len(bad))
    better = np.concatenate([rng.permutation(len(good)) for _ in range(-(-pairs // len(good)))])[:pairs]
    return good[better] - bad[np.arange(pairs) % len(bad)]


def fit_pairs(differences: NumericBlocks, penalty: float = 1e-3) -> np.ndarray:
    """Weights that maximise the likelihood of each good row beating its bad rivals, by Newton steps."""
    width = differences.merged(lambda x: np.array([x.shape[1]]), np.maximum)[0]
    weights = np.zeros(width)
    for _ in range(25):
        def sums(x: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            lost = 1 / (1 + np.exp(np.clip(x @ weights, -50, 50)))
            return np.vstack([(x * (lost * (1 - lost))[:, None]).T @ x, x.T @ lost, np.full(len(weights), len(x))])

        total = differences.merged(sums)
        curve, slope = total[:-2] / total[-1, 0], total[-2] / total[-1, 0] - penalty * weights
        step = np.linalg.solve(curve + penalty * np.eye(width), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _pools(train: DataFrame, good: int, bad: int) -> DataFrame:
    """``train`` with a column ``pool``, so that each pool holds documents of both labels."""
    pools = -(-(good + bad) // POOL_ROWS)
    copies = min(pools, -(-POOL_RARE * pools // min(good, bad)))
    times = F.when(F.col("label") == int(good < bad), copies).otherwise(1)
    return train.withColumn("copy", F.explode(F.sequence(F.lit(1), times))).withColumn(
        "pool", F.pmod(F.pmod(F.xxhash64("doc_id", "features"), F.lit(pools)) + F.col("copy"), F.lit(pools)))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all labelled documents outside the held-out fold.

    With no good or no bad document to learn from, every score is ``KEEP_SCORE``.
    """
    marked = tf.labelled(labels.filter(~tf.in_fold("doc_id", FOLDS, HELD_FOLD)), "quality")
    train = checkpointed(_with_features(docs, ["doc_id"]).join(marked, "doc_id"))
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good or not bad:
        return QualityModel(np.zeros(1), 0.0)

    def pair(pool: pa.Table) -> pa.Table:
        features = np.stack(pool["features"].to_numpy())
        order = np.lexsort(features.T)  # rows arrive in any order
        label, features = pool["label"].to_numpy()[order], features[order]
        found = pair_differences(features[label == 1], features[label == 0])
        ends = np.arange(len(found) + 1, dtype=np.int32) * features.shape[1]
        return pa.table({"difference": pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))})

    pairs = _pools(train, good, bad).groupBy("pool").applyInArrow(pair, "difference array<double>")
    with NumericBlocks(pairs) as differences:
        weights = fit_pairs(differences)
    score = sum(F.col("features")[i] * float(w) for i, w in enumerate(weights))
    cut = group_quantiles(train.select(F.lit(0).alias("all"), score.alias("score")), ["all"], "score",
                          [bad / sum(counts.values())], ["cut"]).first()["cut"]
    return QualityModel(weights, float(cut))


def _with_features(docs: DataFrame, names: list[str]) -> DataFrame:
    def measure(batches):
        for batch in batches:
            yield tf.feature_rows(batch, names, quality_features(batch.column("text")))

    schema = docs.select(*names).schema.add("features", ArrayType(DoubleType()))
    return docs.select(*names, "text").mapInArrow(measure, schema)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs(doc_id, text, ...)``.

    The model is fitted on ``labels(doc_id, quality)``; held-out documents took no
    part in that.  A null text is scored like an empty one.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels))

    def score(batches):
        for batch in batches:
            parts = quality_features(batch.column(1))
            known = model.value
            scores = [known.scores(x[:, : len(known.weights)]) for x in parts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(scores) if scores else np.zeros(0))], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", tf.in_fold("doc_id", FOLDS, HELD_FOLD).alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose quality score reaches ``KEEP_SCORE``."""
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels))
    text = docs.columns.index("text")

    def choose(batches):
        known = model.value
        for batch in batches:
            scores = [known.scores(x[:, : len(known.weights)]) for x in quality_features(batch.column(text))]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) >= KEEP_SCORE))

    return docs.mapInArrow(choose, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
