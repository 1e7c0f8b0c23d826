"""Line dedup against a plain search of every earlier place of every stretch of lines."""

from __future__ import annotations

import random

import pytest

from quarry.llm import line_dedup


def repeats(texts: list[str]) -> tuple[set, set]:
    """Lines that must go (in a shortest window of five words that occurred before) and those that may go."""
    lines = [[line.split() for line in text.split("\n")] for text in texts]
    places = [(d, i) for d, doc in enumerate(lines) for i in range(len(doc))]
    must, may = set(), set()
    for d, i in places:
        for e, j in places:
            if (e, j) >= (d, i):
                break
            n = words = 0
            while i + n < len(lines[d]) and j + n < len(lines[e]) and lines[d][i + n] == lines[e][j + n]:
                words += len(lines[d][i + n])
                n += 1
                if lines[d][i] and words >= 5 > words - len(lines[d][i + n - 1]):
                    must |= {(d, k) for k in range(i, i + n)}
            if words >= 5:
                may |= {(d, k) for k in range(i, i + n)}
    return must, may


@pytest.mark.parametrize("seed", range(4))
def test_repeated_stretches_go_and_nothing_else(spark, seed):
    rng = random.Random(seed)
    pool = ["", "a", "b c", "d e f", "g h i j", "k l m n o", "p q r s t u v"]
    texts = ["\n".join(rng.choices(pool, [1, 3, 3, 3, 3, 1, 1], k=rng.randint(1, 9))) for _ in range(25)]
    got = line_dedup.repeated_lines(line_dedup_input(spark, texts)).collect()
    gone = {(r.doc_id, line) for r in got for line in r.gone}
    must, may = repeats(texts)
    assert must <= gone <= may


def line_dedup_input(spark, texts):
    return spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "doc_id long, text_hash long, text string")
