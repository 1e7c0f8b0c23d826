"""Shop-receipt jobs: baskets, item and pair counts, one-item rules, report.

Every function takes ``(spark, data_dir)`` and reads ``receipt_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import baskets as ops
from quarry.session import read_table

THRESHOLD = 0.5   # least confidence of a kept rule
MIN_COUNT = 10    # least number of receipts holding a rule's antecedent


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.baskets_from_lines(read_table(spark, data_dir, "receipt_lines"),
                                  "receipt_id", "line")


def basket_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each receipt as its sorted set of distinct items."""
    return _baskets(spark, data_dir)


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts holding each item."""
    return ops.item_counts(_baskets(spark, data_dir))


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts holding each ordered pair of distinct items."""
    return ops.pair_counts(_baskets(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rules a => b with confidence >= 0.5, no support floor."""
    return ops.association_rules(_baskets(spark, data_dir), THRESHOLD)


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules with confidence >= 0.5 whose antecedent is on >= 10 receipts."""
    return ops.association_rules(_baskets(spark, data_dir), THRESHOLD, MIN_COUNT)


def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled basket rules, numbered by falling confidence."""
    return ops.rule_report(basket_rules(spark, data_dir))


BASKET_RULES_SQL = """
WITH b AS (
  SELECT receipt_id, list_distinct(list_filter(string_split(line, ','), lambda x: x <> '')) AS items
  FROM receipt_lines),
e AS (SELECT receipt_id, unnest(items) AS item FROM b),
ic AS (SELECT item, count(*) AS item_count FROM e GROUP BY item),
pc AS (SELECT x.item AS a, y.item AS b, count(*) AS pair_count
       FROM e x JOIN e y ON x.receipt_id = y.receipt_id AND x.item <> y.item GROUP BY 1, 2)
SELECT a AS antecedent, b AS consequent, pair_count, item_count AS antecedent_count,
       pair_count / item_count AS confidence
FROM pc JOIN ic ON pc.a = ic.item
WHERE pair_count / item_count >= 0.5 AND item_count >= 10
"""

ITEM_COUNTS_SQL = """
WITH b AS (
  SELECT receipt_id, list_distinct(list_filter(string_split(line, ','), lambda x: x <> '')) AS items
  FROM receipt_lines)
SELECT item, count(*)::BIGINT AS item_count FROM (SELECT unnest(items) AS item FROM b) GROUP BY item
"""
