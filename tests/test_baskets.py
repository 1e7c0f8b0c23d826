"""Item, pair and rule counting on small literal baskets and on the receipt table."""

from __future__ import annotations

import pytest

from quarry.operators import baskets as ops
from quarry.plans import baskets as plans
from tests.oracle import assert_matches_sql


def _baskets(spark, sets):
    rows = [(i, sorted(set(s))) for i, s in enumerate(sets)]
    return spark.createDataFrame(rows, "basket_id long, items array<string>")


def test_item_and_pair_counts_of_two_words(spark):
    # The letters of 'error' and 'dolor' as two baskets.
    b = _baskets(spark, ["error", "dolor"])
    items = {r["item"]: r["item_count"] for r in ops.item_counts(b).collect()}
    assert items == {"o": 2, "r": 2, "d": 1, "e": 1, "l": 1}
    pairs = {(r["a"], r["b"]): r["pair_count"] for r in ops.pair_counts(b).collect()}
    assert len(pairs) == 16
    assert pairs[("o", "r")] == pairs[("r", "o")] == 2
    assert all(a != b for a, b in pairs)
    assert all(pairs[(b, a)] == n for (a, b), n in pairs.items())


def test_pairs_are_generated_once(spark):
    rules = ops.association_rules(_baskets(spark, ["error", "dolor"]), 0.5)
    plan = rules._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Generate posexplode") == 1


def test_rules_of_three_baskets(spark):
    b = _baskets(spark, [{"a", "b", "c"}, {"a", "c"}, {"a"}])
    rules = {(r["antecedent"], r["consequent"]) for r in ops.association_rules(b, 0.6).collect()}
    assert rules == {("b", "a"), ("b", "c"), ("a", "c"), ("c", "a")}


def test_threshold_is_inclusive_and_min_count_filters_antecedents_only(spark):
    # x is on 4 baskets, y on 2 of them; z is rare but may be a consequent.
    b = _baskets(spark, [{"x", "y"}, {"x", "y", "z"}, {"x"}, {"x"}])
    rules = {(r["antecedent"], r["consequent"]): r["confidence"]
             for r in ops.association_rules(b, 0.5, min_count=2).collect()}
    assert rules[("x", "y")] == 0.5
    assert rules[("y", "z")] == 0.5
    assert ("z", "x") not in rules          # antecedent z is on one basket only
    assert ("x", "z") not in rules          # 1/4 is below the threshold


def test_lines_split_into_sets_without_empty_items(spark):
    df = spark.createDataFrame([(1, "milk,bread,milk"), (2, ""), (3, "a,,b,")],
                               "receipt_id long, line string")
    got = {r["receipt_id"]: r["items"] for r in ops.baskets_from_lines(df, "receipt_id", "line").collect()}
    assert got == {1: ["bread", "milk"], 2: [], 3: ["a", "b"]}


def test_rule_report_labels_and_order(spark):
    rules = spark.createDataFrame(
        [("a", "b", 1, 16, 0.0625), ("c", "d", 3, 4, 0.75), ("b", "a", 3, 4, 0.75)],
        "antecedent string, consequent string, pair_count long, antecedent_count long, confidence double")
    got = [(r["pos"], r["label"]) for r in ops.rule_report(rules).orderBy("pos").collect()]
    assert got == [(1, "conf(b => a) = 0.750"), (2, "conf(c => d) = 0.750"),
                   (3, "conf(a => b) = 0.063")]


def test_pair_counting_matches_a_brute_force_on_random_baskets(spark):
    import random

    rnd = random.Random(7)
    sets = [{rnd.choice("abcdefg") for _ in range(rnd.randint(0, 6))} for _ in range(300)]
    b = _baskets(spark, sets)
    want = {}
    for s in sets:
        for x in s:
            for y in s:
                if x != y:
                    want[(x, y)] = want.get((x, y), 0) + 1
    got = {(r["a"], r["b"]): r["pair_count"] for r in ops.pair_counts(b).collect()}
    assert got == want


@pytest.mark.parametrize("name", ["basket_rules", "item_counts"])
def test_receipt_queries_match_sql(spark, sf_small, name):
    sql = {"basket_rules": plans.BASKET_RULES_SQL, "item_counts": plans.ITEM_COUNTS_SQL}[name]
    assert_matches_sql(getattr(plans, name)(spark, sf_small), sf_small, sql)


def test_rule_report_numbers_every_basket_rule(spark, sf_small):
    report = plans.rule_report(spark, sf_small)
    rules = plans.basket_rules(spark, sf_small)
    n = rules.count()
    assert report.count() == n
    assert sorted(r["pos"] for r in report.collect()) == list(range(1, n + 1))
