"""Toxicity scores by gradient-boosted trees over dense features, calibrated by isotonic regression.

A lexicon of words and word beginnings that mark toxic texts is learned from the
labels first.  The trees see how much of a text the lexicon covers, how close its
words are to a second person, and rates of capitals, punctuation and disguise.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from quarry.llm import text_features as tf
from quarry.llm.words import word_chunks
from quarry.session import checkpointed, read_table

#: Labelled documents that the model is fitted on, about.
FIT_ROWS = 20_000
#: Entries of the learned lexicon at most, and texts that an entry must mark.
LEXICON_SIZE, LEXICON_TEXTS = 5_000, 4
#: How much likelier an entry's texts are toxic than others.
LEXICON_RATIO = 5
STEM_BYTES = 4
FOLDS, HELD_FOLD = 4, 2
TOXIC_SCORE = 0.3

INSULTS = ("idiot", "moron", "stupid", "loser", "pathetic", "worthless", "disgusting", "scum", "trash", "clown")
SECOND_PERSON = ("you", "your", "yours", "u", "tu", "te", "toi", "ton", "vous", "votre", "du", "dich", "dir", "dein",
                 "ihr", "usted", "ustedes", "ti", "tus")


def _word_hashes(words: tuple[str, ...]) -> np.ndarray:
    return next(word_chunks(pa.array([" ".join(words)]))).hashes(plain=True)


def learn_lexicon(train: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the words, and of the word beginnings, that mark toxic texts in ``train(text, label)``."""
    def entries(batches):
        for batch in batches:
            found, labels, label = [], [], batch.column(1).to_numpy()
            for chunk in word_chunks(batch.column(0)):
                kinds = chunk.hashes(plain=True) | np.uint64(1), chunk.hashes(plain=True, first_bytes=STEM_BYTES) & ~np.uint64(1)
                for row, (start, stop) in enumerate(zip(chunk.bounds[:-1], chunk.bounds[1:])):
                    own = np.unique(np.concatenate([k[start:stop] for k in kinds]))
                    found.append(own)
                    labels.append(np.full(len(own), label[chunk.first_row + row]))
            yield pa.RecordBatch.from_arrays(
                [pa.array((np.concatenate(found) if found else np.zeros(0, np.uint64)).view(np.int64)),
                 pa.array(np.concatenate(labels) if labels else np.zeros(0), pa.int32())], ["entry", "label"])

    texts = {r.label: r.n for r in train.groupBy("label").agg(F.count("*").alias("n")).collect()}
    odds = (F.col("toxic") + 0.5) * (texts.get(0, 0) + 1) / ((F.col("clean") + 0.5) * (texts.get(1, 0) + 1))
    rows = (train.select("text", "label").mapInArrow(entries, "entry long, label int").groupBy("entry")
            .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
            .filter((F.col("toxic") >= LEXICON_TEXTS) & (odds >= LEXICON_RATIO))
            .orderBy(F.desc("toxic"), "entry").limit(LEXICON_SIZE).toPandas())
    learned = rows["entry"].to_numpy(np.int64).view(np.uint64)
    words = np.concatenate([learned[learned & np.uint64(1) == 1], _word_hashes(INSULTS) | np.uint64(1)])
    return np.unique(words), np.unique(learned[learned & np.uint64(1) == 0])


def toxicity_features(texts: pa.Array, lexicon: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """One matrix of measurements for each part of the column."""
    words, stems = lexicon
    second = _word_hashes(SECOND_PERSON)
    out = []
    for chunk in word_chunks(texts):
        hashes = chunk.hashes(plain=True)
        hit = np.isin(hashes | np.uint64(1), words)
        stem = np.isin(chunk.hashes(plain=True, first_bytes=STEM_BYTES) & ~np.uint64(1), stems)
        n = np.maximum(np.diff(chunk.bounds), 1)
        hits, stem_hits = (tf.per_row(x.astype(np.int64), chunk.bounds) for x in (hit, stem))
        # lexicon words with a second-person word within five words of the same text
        person = np.isin(hashes, second).astype(np.int64)
        total = np.concatenate([[0], np.cumsum(person)])
        place, row = np.arange(len(hashes)), np.repeat(np.arange(len(n)), np.diff(chunk.bounds))
        low, high = np.maximum(place - 5, chunk.bounds[row]), np.minimum(place + 6, chunk.bounds[row + 1])
        near = tf.per_row(((hit | stem) & (total[high] > total[low])).astype(np.int64), chunk.bounds)
        letters = np.maximum(tf.bytes_in(chunk, tf.LETTERS), 1)
        out.append(np.column_stack([
            hits, stem_hits, hits / n, stem_hits / n, near, tf.bytes_in(chunk, tf.CAPITALS) / letters,
            tf.bytes_in(chunk, tf.SHOUTS) / n, tf.bytes_in(chunk, tf.MARKS) / n, tf.hidden_letters(chunk) / n,
            np.log1p(n)]).astype(float))
    return out


def _with_features(docs: DataFrame, names: list[str], lexicon) -> DataFrame:
    def measure(batches):
        for batch in batches:
            yield tf.feature_rows(batch, names, toxicity_features(batch.column("text"), lexicon.value))

    schema = docs.select(*names).schema.add("features", ArrayType(DoubleType()))
    measured = docs.select(*names, "text").mapInArrow(measure, schema)
    return measured.withColumn("features", array_to_vector("features"))


def score_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs(doc_id, text, ...)``.

    The model is fitted on about ``rows`` documents of ``labels(doc_id, toxic)``
    outside the held-out fold: half of them give the lexicon, and of the other
    half most fit the trees and the rest the calibration.  Unless each part has
    both labels, the score is 1 for texts with a lexicon word and 0 for others.
    A null text is scored like an empty one.
    """
    spark = docs.sparkSession
    train = checkpointed(tf.labelled_sample(docs, labels.filter(~tf.in_fold("doc_id", FOLDS, HELD_FOLD)), "toxic", rows))
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(6))
    lexicon = spark.sparkContext.broadcast(learn_lexicon(train.filter(part < 3)))
    fitted = checkpointed(_with_features(train.filter(part >= 3).withColumn("part", part), ["part", "label"], lexicon)
                          .coalesce(4))
    trees, calibration = fitted.filter("part < 5"), fitted.filter("part = 5")
    measured = _with_features(docs.withColumn("doc_id", F.col("doc_id").cast("long")), ["doc_id"], lexicon)
    if min(x.select("label").distinct().count() for x in (trees, calibration)) < 2:
        scored = measured.withColumn("score", (vector_to_array("features")[0] > 0).cast("double"))
    else:
        model = GBTClassifier(maxIter=20, maxDepth=3, seed=7).fit(trees)
        margin = vector_to_array("rawPrediction")[1]
        calibrated = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score").fit(
            model.transform(calibration).select(margin.alias("margin"), F.col("label").cast("double")))
        scored = calibrated.transform(model.transform(measured).select("doc_id", margin.alias("margin")))
    return scored.select("doc_id", tf.in_fold("doc_id", FOLDS, HELD_FOLD).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
