"""Greedy string tiling against a plain version that looks for the longest free match again and again."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quarry.llm import decontamination


def longest_first(doc: list[int], item: list[int], shortest: int) -> list[tuple[int, int, int]]:
    free_doc, free_item, tiles = [True] * len(doc), [True] * len(item), []
    while True:
        best = (0, 0, 0)
        for i in range(len(doc)):
            for j in range(len(item)):
                n = 0
                while (i + n < len(doc) and j + n < len(item) and free_doc[i + n] and free_item[j + n]
                       and doc[i + n] == item[j + n]):
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        length, i, j = best
        if length < shortest:
            return tiles
        tiles.append(best)
        free_doc[i: i + length] = free_item[j: j + length] = [False] * length


@pytest.mark.parametrize("letters", [2, 3, 6])
def test_tiles_equal_longest_first(letters, monkeypatch):
    monkeypatch.setattr(decontamination, "FIRST_LENGTH", 8)
    rng = random.Random(letters)
    for _ in range(150):
        item = rng.choices(range(letters), k=rng.randint(0, 30))
        cut = rng.randint(0, len(item))
        doc = [*rng.choices(range(letters), k=rng.randint(0, 15)), *item[cut:], rng.randrange(letters), *item[:cut]]
        got = decontamination.string_tiles(np.array(doc, np.uint64), np.array(item, np.uint64), 3)
        assert got == longest_first(doc, item, 3), (doc, item)
