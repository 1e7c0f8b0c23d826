"""Association rules with one item on each side.

Items and pairs are counted apart: items by a plain explode, pairs by one
explode of every item with the items after it, so pairs are generated once.
Partial aggregation collapses hot items (an item on most baskets) before the
exchange.  Work per basket is quadratic in its number of distinct items, as for
any pair counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets_from_lines(df: DataFrame, id_col: str, line_col: str, sep: str = ",",
                       items_col: str = "items") -> DataFrame:
    """Split a delimited line into its set of items, sorted in binary order.

    Empty pieces are dropped and repeats collapsed; no trimming or case change.
    """
    pieces = F.split(F.col(line_col), _regex_literal(sep), -1)
    items = F.array_sort(F.array_distinct(F.filter(pieces, lambda x: x != F.lit(""))))
    return df.select(F.col(id_col), items.alias(items_col))


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def item_counts(baskets: DataFrame, items_col: str = "items", weight_col: str | None = None,
                group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Number of baskets holding each item; ``weight_col`` counts a basket that many times."""
    weight = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    return (baskets.select(*group_cols, weight.alias("_w"), F.explode(F.array_distinct(items_col)).alias("item"))
            .groupBy(*group_cols, "item").agg(F.sum("_w").alias("item_count")))


def pair_counts(baskets: DataFrame, items_col: str = "items", weight_col: str | None = None,
                group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Ordered pairs of distinct co-occurring items with their basket counts.

    Unordered pairs are counted and then turned both ways, so half as many keys
    are shuffled.  An item pairs with every later item of the sorted basket.
    """
    items = F.array_sort(F.array_distinct(F.col(items_col)))
    weight = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    firsts = baskets.select(*group_cols, weight.alias("_w"), items.alias("_items")).select(
        *group_cols, "_w", "_items", F.posexplode("_items").alias("_p", "a"))
    later = F.slice(F.col("_items"), F.col("_p") + 2, F.size("_items") - F.col("_p") - 1)
    counts = (firsts.select(*group_cols, "_w", "a", F.explode(later).alias("b"))
              .groupBy(*group_cols, "a", "b").agg(F.sum("_w").alias("pair_count")))
    both = F.array(F.struct(F.col("a").alias("a"), F.col("b").alias("b")),
                   F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return (counts.select(*group_cols, "pair_count", F.inline(both))
            .select(*group_cols, "a", "b", "pair_count"))


def association_rules(baskets: DataFrame, threshold: float, min_count: int = 0, items_col: str = "items",
                      weight_col: str | None = None, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Rules a => b with pair_count / antecedent_count >= ``threshold``, within each group.

    ``min_count`` filters antecedents only (rare consequents stay); the filter
    is applied to the item counts before the join, shrinking its build side.
    """
    items = (item_counts(baskets, items_col, weight_col, group_cols).where(F.col("item_count") >= min_count)
             .withColumnsRenamed({"item": "antecedent", "item_count": "antecedent_count"}))
    pairs = (pair_counts(baskets, items_col, weight_col, group_cols)
             .withColumnsRenamed({"a": "antecedent", "b": "consequent"}))
    confidence = F.col("pair_count") / F.col("antecedent_count")
    return (pairs.join(items, [*group_cols, "antecedent"]).withColumn("confidence", confidence)
            .where(F.col("confidence") >= F.lit(threshold))
            .select(*group_cols, "antecedent", "consequent", "pair_count", "antecedent_count", "confidence"))


def rule_report(rules: DataFrame, decimals: int = 3) -> DataFrame:
    """Readable labels ``conf(a => b) = 0.xyz`` numbered by falling confidence.

    The rule set is ordered with a distributed sort and numbered with
    :func:`quarry.operators.positions.global_position`.
    """
    from quarry.operators.positions import global_position

    rounded = F.round(F.col("confidence"), decimals)  # half away from zero
    label = F.concat(F.lit("conf("), F.col("antecedent"), F.lit(" => "), F.col("consequent"),
                     F.lit(") = "), F.format_string(f"%.{decimals}f", rounded))
    labelled = rules.select(label.alias("label"), "confidence", "antecedent", "consequent")
    ordered = global_position(labelled, [F.col("confidence").desc(), F.col("antecedent").asc(),
                                         F.col("consequent").asc()], "pos0")
    return ordered.select((F.col("pos0") + 1).alias("pos"), "label", "confidence")
