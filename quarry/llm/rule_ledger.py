"""Quality rules kept as a ledger: every rule is evaluated once, and policies choose among them later.

The ledger holds a text's measurements and one bit per failed rule.  A policy is
a set of rules, so a new policy version, or the effect of leaving a rule out, is
a bitwise operation over the ledger and never reads the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]"

#: Rule name -> when a text fails, over the ledger's measurements.  A rule's place is its bit; add new ones at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 20 * n_words",
    "capitals": "2 * n_capitals > word_chars",
}
BASE_RULES = ("few_words", "repeated_windows")
#: Policy version -> the rules that it applies.
POLICIES = {
    1: BASE_RULES,
    2: tuple(RULES),
}
LATEST_POLICY = max(POLICIES)


def rule_mask(names) -> int:
    """The bits of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(name) for name in set(names))


def _window_hashes(words: Column) -> Column:
    """A hash for every three consecutive words.

    ``words`` must be a name bound by an enclosing ``transform``: a filter on the
    ledger may copy a column's expression to where it is used, here for each word.
    """
    return F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))).otherwise(
        F.array().cast("array<long>"))


def _repeated_words(windows: Column) -> Column:
    """Words in three-word windows that occur twice or more; ``windows`` holds a hash for each window in order."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(places: Column) -> Column:
        own = F.transform(places, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - at, F.lit(3))))
        return F.aggregate(own, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated(pairs: Column) -> Column:
        twice = F.filter(pairs, lambda x, k: (F.get(pairs, k - 1)["h"] == x["h"]) | (F.get(pairs, k + 1)["h"] == x["h"]))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    # A one-element array binds a value to a name, so it is computed once.
    bound = F.transform(F.array(ordered), repeated)
    return F.transform(bound, starts)[0]


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines, n_capitals, failures)``.

    One row for every row of ``docs(doc_id, text, ...)``; a null text has no words.
    ``failures`` has the bit of each rule in ``RULES`` that the text fails.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, WHITE_SPACE + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select("doc_id", text.alias("text"), words.alias("words"), lines.alias("lines"))
    hashed = split.withColumn("windows", F.transform(F.array("words"), _window_hashes)[0])
    measured = hashed.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _repeated_words(F.col("windows")))
        .otherwise(F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def apply_policy(ledger: DataFrame, version: int = LATEST_POLICY) -> DataFrame:
    """``ledger`` with ``kept``: whether a text passes every rule of the policy."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES[version]))) == 0)


def rule_ablation(ledger: DataFrame, version: int = LATEST_POLICY) -> DataFrame:
    """``(rule, failed, only_this)`` for each rule of a policy: texts that fail it, and texts it alone rejects.

    The ledger is first reduced to a count per combination of failed rules.
    """
    mask = rule_mask(POLICIES[version])
    combined = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(rule_mask([name])).cast("long").alias("bit"))
                      for name in POLICIES[version]])
    each = combined.select("bits", "n", F.inline(rules))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("only_this"))


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, base verdict and latest policy verdict of every document, with its failure bits."""
    judged = apply_policy(rule_ledger(read_table(spark, data_dir, "documents")))
    base = F.col("failures").bitwiseAND(F.lit(rule_mask(BASE_RULES))) != 0
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), "kept", "failures")
