"""Properties over generated inputs: symmetric pair counts, round trips, layout independence."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators import baskets as bk
from quarry.operators import tidy

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
item_sets = st.lists(st.sets(st.sampled_from("abcdefgh"), max_size=6), min_size=1, max_size=40)


@SETTINGS
@given(sets=item_sets)
def test_pair_counts_are_symmetric_and_match_brute_force(spark, sets):
    df = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "id long, items array<string>")
    got = {(r["a"], r["b"]): r["pair_count"] for r in bk.pair_counts(df).collect()}
    want = {}
    for s in sets:
        for a in s:
            for b in s - {a}:
                want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want
    items = {r["item"]: r["item_count"] for r in bk.item_counts(df).collect()}
    assert items == {x: sum(x in s for s in sets) for s in sets for x in s}


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 999), st.one_of(st.none(), st.integers(0, 10**6)),
                               st.one_of(st.none(), st.integers(0, 10**6))),
                     min_size=1, max_size=30, unique_by=lambda r: r[0]))
def test_melt_cast_and_separate_unite_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "k long, cases long, population long")
    back = tidy.cast_wide(tidy.melt(df, ["cases", "population"], "type", "n"), "type", "n",
                          ["cases", "population"])
    assert tidy.tables_equivalent(back, df).first()["equivalent"]
    as_text = df.select("k", F.concat_ws("/", F.col("cases").cast("string"),
                                         F.col("population").cast("string")).alias("rate"))
    both = df.where(F.col("cases").isNotNull() & F.col("population").isNotNull()).select("k")
    parts = tidy.separate(as_text.join(both, "k"), "rate", ["cases", "population"], "/")
    united = tidy.unite(parts, ["cases", "population"], "rate", "/")
    assert tidy.tables_equivalent(united, as_text.join(both, "k")).first()["equivalent"]


@SETTINGS
@given(parts=st.integers(1, 7))
def test_rules_do_not_depend_on_partitioning(spark, parts):
    sets = [sorted({"milk", "bread"} | ({"eggs"} if i % 3 else set()) | ({"tea"} if i % 5 == 0 else set()))
            for i in range(60)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(sets)], "id long, items array<string>")
    base = sorted(tuple(r) for r in bk.association_rules(df, 0.3, 5).collect())
    again = sorted(tuple(r) for r in bk.association_rules(df.repartition(parts), 0.3, 5).collect())
    assert base == again
