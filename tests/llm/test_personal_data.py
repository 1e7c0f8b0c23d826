"""Personal data in odd and very long texts, and how many disguised forms are found.  All names and numbers are made up."""

from __future__ import annotations

import random
import re
import time

import pytest

from quarry.llm import personal_data

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def checksum_holds(digits: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def plain(text: str):
    out = [("email", *m.span()) for m in EMAIL.finditer(text)]
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and checksum_holds(digits):
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(re.findall("[0-9]", m[0])) <= 15]


@pytest.mark.parametrize("letters", ["ab@@..12  +-_%(é\n", "0125..  -+", "a@.b"])
def test_usual_forms_equal_the_patterns(letters):
    rng = random.Random(letters)
    for _ in range(20_000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 40)))
        assert personal_data.plain_spans(text) == plain(text), text


@pytest.mark.parametrize("unit", ["7", "a", "1.", "x@y", "a@b.c_", "@", "+1(", "7" * 999 + " "])
def test_long_runs_take_time_in_proportion(unit):
    text = unit * (200_000 // len(unit))
    start = time.perf_counter()
    personal_data.plain_spans(text + "@")
    assert time.perf_counter() - start < 5


def test_addresses_with_endless_zeros(spark):
    zeros = "0" * 5_000
    docs = spark.createDataFrame([(1, f"1.2.3.{zeros}1"), (2, f"1.2.3.{zeros}256"), (3, "9" * 50_000)],
                                 "doc_id long, text string")
    got = {r.doc_id: [s.kind for s in r.spans if s.plain] for r in personal_data.personal_spans(docs).collect()}
    assert got == {1: ["ip"], 2: [], 3: []}


@pytest.fixture(params=[0, 25_000], ids=["short texts", "long texts only"])
def corpus(request):
    """Texts with data in usual forms, and others in which the same kinds are disguised."""
    rng = random.Random(8)

    def word():
        return "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8)))

    def values():
        digits = "4" + "".join(rng.choices("0123456789", k=14))
        card = next(digits + c for c in "0123456789" if checksum_holds(digits + c))
        return {"email": f"{word()}.{word()}@{word()}.com", "ip": ".".join(str(rng.randint(1, 255)) for _ in range(4)),
                "card": card, "phone": f"+1 {rng.randint(200, 999)} {rng.randint(200, 999)} {rng.randint(1000, 9999)}"}

    def text(value):
        around = [" ".join(word() for _ in range(rng.randint(3, 12))) for _ in range(2)]
        return f"{around[0]} ", value, f" {around[1]}" + " word" * (request.param // 5)

    usual = ["".join(text(v)) for _ in range(40) for v in values().values()]
    hidden = [(kind, text(personal_data.disguised(kind, v, rng))) for _ in range(40) for kind, v in values().items()]
    return usual, hidden


def test_most_disguised_forms_are_found(spark, corpus):
    usual, hidden = corpus
    learnt = personal_data.fit_span_field(spark.createDataFrame([(t,) for t in usual], "text string"))
    found = 0
    for kind, (before, value, after) in hidden:
        text, place = before + value + after, (len(before), len(before) + len(value))
        spans = [(k, a, b) for words in personal_data._windows(text) for k, a, b in learnt.best(text, words)]
        found += any(k == kind and a < place[1] and b > place[0] for k, a, b in spans + plain(text))
    assert found >= 0.9 * len(hidden)
