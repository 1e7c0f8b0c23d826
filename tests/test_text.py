"""Text functions, listing extraction and letter rules on literal inputs and the document table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions import listings
from quarry.functions import text as tx
from quarry.plans import documents as plans
from quarry.plans import listings as listing_plans
from tests.oracle import assert_matches_sql


def _one(spark, value, expr):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t"))).first()[0]


def test_normalize_deletes_ascii_punctuation_and_lowercases(spark):
    assert _one(spark, "Hello, World! It's 3.5$ «Été»", tx.normalize_text) == "hello world its 35 «été»"


def test_words_split_on_unicode_space_and_keep_order(spark):
    assert _one(spark, "one two  three\tfour\n", tx.words) == ["one", "two", "three", "four"]
    assert _one(spark, "   ", tx.words) == []


def test_numbers_need_two_digits_by_default(spark):
    got = _one(spark, "It cost $10.52 for 91 items in 7 boxes", tx.numbers)
    assert got == ["10.52", "91"]


def test_letter_set(spark):
    assert _one(spark, "dolor", tx.letter_set) == ["d", "l", "o", "r"]


def test_letter_rules_match_a_brute_force_over_occurrences(spark):
    texts = [("la", "Quick quiet queens quote: quite unique!"), ("la", "Exe exes, vex next text."),
             ("lb", "Queue quota; extra exit."), ("lb", None)]
    docs = spark.createDataFrame([(i, g, t) for i, (g, t) in enumerate(texts)],
                                 "doc_id long, lang string, text string")
    got = {(r["lang"], r["antecedent"], r["consequent"]): r["confidence"]
           for r in plans.letter_rules_by_group(docs, "lang", "text", 0.75).collect()}
    want = {}
    for g in ("la", "lb"):
        items, pairs = {}, {}
        for grp, t in texts:
            if grp != g or t is None:
                continue
            for w in "".join(c for c in t if not (c.isascii() and not c.isalnum() and not c.isspace())).lower().split():
                s = set(w)
                for a in s:
                    items[a] = items.get(a, 0) + 1
                    for b in s - {a}:
                        pairs[(a, b)] = pairs.get((a, b), 0) + 1
        for (a, b), n in pairs.items():
            if n / items[a] >= 0.75:
                want[(g, a, b)] = n / items[a]
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
    assert ("la", "q", "u") in got and ("lb", "q", "u") in got


def test_listing_fields_are_found_within_each_item(spark):
    # A made-up result page: the second item has no stars, the third no price.
    html = ('<ul><li class="sponsored-entry">ad</li>'
            '<li class="result-entry"><a class="entry-name" href="/a"><span>Bread &amp; Butter</span></a>'
            '<img alt="4.5 star rating"> 12 reviews <span class="price-band">$$</span></li>'
            '<li class="result-entry"><a class="entry-name"><span>Café Ümlaut</span></a> 1 review '
            '<span class="price-band"> $ </span></li>'
            '<li class="result-entry"><a class="entry-name"><span>' + "N" * 70 + '</span></a>'
            '<img alt="3.0 star rating"> 7 reviews</li></ul>')
    pages = spark.createDataFrame([(1, html), (2, "<html>no results</html>")], "page_id long, html string")
    got = listings.extract_listings(pages, "page_id", "html").orderBy("rank").collect()
    assert [(r["rank"], r["name"], r["stars"], r["reviews"], r["price"]) for r in got] == [
        (1, "Bread &amp; Butter", "4.5", 12, "$$"),
        (2, "Café Ümlaut", None, 1, "$"),
        (3, "N" * 70, "3.0", 7, None)]


SQL_CHECKED = {
    "normalize_text": plans.NORMALIZE_TEXT_SQL,
    "tokenize_words": plans.TOKENIZE_WORDS_SQL,
    "extract_numbers": plans.EXTRACT_NUMBERS_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL_CHECKED))
def test_document_query_matches_sql(spark, sf_small, name):
    assert_matches_sql(getattr(plans, name)(spark, sf_small), sf_small, SQL_CHECKED[name])


def test_listing_extract_matches_sql(spark, sf_small):
    assert_matches_sql(listing_plans.listing_extract(spark, sf_small), sf_small,
                       listing_plans.LISTING_EXTRACT_SQL)


def test_common_rules_hold_in_both_languages(spark, sf_small):
    common = plans.common_letter_rules(spark, sf_small).collect()
    per_lang = plans.letter_rules(spark, sf_small)
    en = {(r["antecedent"], r["consequent"]) for r in per_lang.where("lang = 'en'").collect()}
    fr = {(r["antecedent"], r["consequent"]) for r in per_lang.where("lang = 'fr'").collect()}
    assert {(r["antecedent"], r["consequent"]) for r in common} == en & fr
