"""Document text jobs: normalising, words, numbers and letter association rules.

Every function takes ``(spark, data_dir)`` and reads ``documents``.  Whole
texts are processed; word occurrences are counted per (language, word) before
any pair counting, so a frequent word costs one basket, not one per use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import text as tx
from quarry.operators import baskets as bk
from quarry.session import read_table, spread

LETTER_THRESHOLD = 0.75   # least confidence of a kept letter rule


def _docs(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Documents projected to ``cols`` and spread over the cores for the regex work."""
    return spread(read_table(spark, data_dir, "documents").select(*cols))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document lower-cased with ASCII punctuation deleted."""
    return _docs(spark, data_dir, "doc_id", "text").select("doc_id", tx.normalize_text(F.col("text")).alias("text_norm"))


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence of each normalised document with its position."""
    norm = normalize_text(spark, data_dir)
    return norm.select("doc_id", F.posexplode(tx.words(F.col("text_norm"))).alias("pos", "word")
                       ).select("doc_id", F.col("pos").cast("int"), "word")


def extract_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric substrings (two digits or more) of each document, in order."""
    return _docs(spark, data_dir, "doc_id", "text").select(
        "doc_id", F.posexplode(tx.numbers(F.col("text"))).alias("pos", "number")
    ).select("doc_id", F.col("pos").cast("int"), "number")


def letter_rules_by_group(docs: DataFrame, group: str, text: str, threshold: float) -> DataFrame:
    """Rules between letters, each word occurrence being a basket of its letters.

    Words are counted per group first; each distinct word then stands for all
    its occurrences through a weight.
    """
    occurrences = (docs.where(F.col(text).isNotNull() & F.col(group).isNotNull())
                   .select(group, F.explode(tx.words(tx.normalize_text(F.col(text)))).alias("word")))
    weighted = occurrences.groupBy(group, "word").agg(F.count(F.lit(1)).alias("w"))
    letters = F.array_sort(F.array_distinct(F.regexp_extract_all(F.col("word"), F.lit("(?s)."), 0)))
    baskets = weighted.select(group, letters.alias("items"), "w")
    return bk.association_rules(baskets, threshold, weight_col="w", group_cols=(group,))


def letter_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter rules with confidence >= 0.75 per document language."""
    return letter_rules_by_group(_docs(spark, data_dir, "lang", "text"), "lang", "text", LETTER_THRESHOLD)


def common_letter_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter rules holding in both the English and the French documents."""
    docs = _docs(spark, data_dir, "lang", "text").where(F.col("lang").isin("en", "fr"))
    rules = letter_rules_by_group(docs, "lang", "text", LETTER_THRESHOLD)
    en = rules.where(F.col("lang") == "en").select("antecedent", "consequent",
                                                    F.col("confidence").alias("conf_en"))
    fr = rules.where(F.col("lang") == "fr").select("antecedent", "consequent",
                                                    F.col("confidence").alias("conf_fr"))
    return en.join(fr, ["antecedent", "consequent"])


NORMALIZE_TEXT_SQL = r"""
SELECT doc_id, lower(regexp_replace(text, '[!-/:-@\[-`{-~]', '', 'g')) AS text_norm FROM documents"""

# Unicode white space, as Java's (?U)\s sees it.
_WS = r"\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

TOKENIZE_WORDS_SQL = rf"""
WITH n AS (SELECT doc_id, regexp_extract_all(lower(regexp_replace(text, '[!-/:-@\[-`{{-~]', '', 'g')),
                                             '[^{_WS}]+') AS w FROM documents)
SELECT doc_id, unnest(range(len(w)))::INT AS pos, unnest(w) AS word FROM n"""

EXTRACT_NUMBERS_SQL = r"""
WITH n AS (SELECT doc_id, regexp_extract_all(text, '[0-9]+\.?[0-9]+') AS l FROM documents)
SELECT doc_id, unnest(range(len(l)))::INT AS pos, unnest(l) AS number FROM n"""
