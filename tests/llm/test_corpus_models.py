"""Language scores, lexical search and vector clusters against plain versions, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import centroid_clusters, language_scores, lexical_search

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, key long, score double, block string, rank int"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with copies, blanks, a null, a long one, a null id, a repeated row and clashing column names."""
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choice("abcé") for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(1, 60)))
             for _ in range(60)]
    texts += [texts[0], texts[0].upper(), "", " \n\t ", None, "漢字 a-b_c", " ".join(texts) * 40, "unlike anything: ÿþ\x00\x7f"]
    rows = [(i, t, i, 1.0, "b", 1) for i, t in enumerate(texts)] + [(None, texts[3], 0, None, None, None)]
    return spark.createDataFrame([*rows, rows[2]], DOCS)


def plain_window_values(texts: list[str]):
    """Probabilities by a trie of Counters, each context asked in turn without the symbols of longer ones."""
    trie = [defaultdict(Counter) for _ in range(5)]
    for text in texts:
        framed = b"\xff" * 4 + text.encode() + b"\xfe"
        for p in range(4, len(framed)):
            for order in range(5):
                trie[order][framed[p - order: p]][framed[p]] += 1

    def value(context: bytes, symbol: int) -> float:
        gone, out = set(), 1.0
        for order in range(4, -1, -1):
            left = {s: n for s, n in trie[order].get(context[4 - order:], {}).items() if s not in gone}
            if left:
                total = sum(left.values()) + len(left)
                if symbol in left:
                    return out * left[symbol] / total
                out *= len(left) / total
                gone |= set(left)
        return out / (255 - len(gone))

    return value


def test_language_scores_equal_a_plain_trie(docs, monkeypatch):
    monkeypatch.setattr(language_scores, "BLOCK_BYTES", 3_000)
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    held = {i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows}
    train = [t for i, t in rows if not held[i]]
    value = plain_window_values(train)
    counts = Counter(w for t in train for w in [*WORDS.findall(lower(t)), None])
    tokens, kinds = sum(counts.values()), len(counts)
    want = []
    for i, text in rows:
        words, framed = [*WORDS.findall(lower(text)), None], b"\xff" * 4 + text.encode() + b"\xfe"
        want.append((i, held[i], len(words), sum(counts[w] > 0 for w in words), tokens,
                     sum(math.log10((counts[w] + 0.5) / (tokens + 0.5 * (kinds + 1))) for w in words),
                     sum(math.log10(value(framed[p - 4: p], framed[p])) for p in range(4, len(framed)))))
    key = lambda r: (r[0] is None, r[0] or 0, r[2])
    got = [tuple(r) for r in language_scores.language_scores(docs).collect()]
    assert len(got) == len(want)
    for a, b in zip(sorted(got, key=key), sorted(want, key=key)):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:], rel=1e-9)


def test_probabilities_after_a_context_add_up_to_one(spark):
    texts = ["abracadabra", "abc", "a", "brac"]
    seen = Counter(w for t in texts for _, _, ws in language_scores.byte_windows(
        language_scores.pa.array([t], "large_string")) for w in ws.tolist())
    for context in (b"abra", b"zbra", b"zzza", b"zzzz", b"\xff\xff\xffa"):
        keys = [int.from_bytes(context + bytes([s]), "big") for s in range(255)]
        rows = {**dict.fromkeys(keys, 0), **seen}
        windows = spark.createDataFrame(list(rows.items()), "key long, n long")
        found = dict(map(tuple, language_scores.window_probabilities(windows).collect()))
        assert sum(10 ** found[k] for k in keys) == pytest.approx(1)


def test_search_ranks_like_scoring_every_document(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "RANGE_DOCUMENTS", 16)
    monkeypatch.setattr(lexical_search, "OPENED", 3)
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 150)
    rng, rows = random.Random(4), [(r.doc_id, Counter(TERMS.findall(lower(r.text or "")))) for r in docs.collect()]
    items = [(k, " ".join(rng.choice([*c] or ["none"]) for _ in range(9))) for k, (_, c) in enumerate(rows[:12])]
    items += [(20, None), (21, ""), (22, "nowhere"), (23, "漢字"), (24, "a A a"), (24, "a A a")]
    known = [(i, c) for i, c in rows if c]
    n, length = len(known), sum(sum(c.values()) for _, c in known)
    want = []
    for item, text in items:
        scores = []
        for i, c in known:
            m = 10 + 90 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in o for _, o in known) + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(TERMS.findall(lower(text or ""))) if c[t])
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        want += [(item, rank + 1, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores)[:10])]
    got = lexical_search.ranked_documents(docs, spark.createDataFrame(items, "item_id long, text string"))
    order = lambda r: (r[0], r[1])
    assert sorted(map(tuple, got.collect()), key=order) == sorted(want, key=order)


@pytest.mark.parametrize("size", [0, 3, 400])
def test_clusters_equal_plain_rounds(spark, size):
    rng = np.random.default_rng(size)
    places = rng.normal(0, 1, (6, 5)) + rng.normal(0, 0.4, (size, 1, 5)) if size else np.zeros((0, 6, 5))
    kept = [(i, [float(x) for x in v[i % 6]]) for i, v in enumerate(places)]
    kept += [kept[0], (None, kept[1][1]), (7_001, kept[2][1])] if size else []
    odd = [(8_000, None), (8_001, []), (8_002, [1.0] * 4), (8_003, [1.0, None, 1.0, 1.0, 1.0]),
           (8_004, [math.nan] * 5), (8_005, [math.inf] * 5), (8_006, [1e9] * 5)]
    table = spark.createDataFrame([(*r, 1, 1.0) for r in kept + odd],
                                  "vec_id long, embedding array<double>, cluster int, distance double").repartition(3)
    x = np.floor(1024 * np.array([v for _, v in kept]).reshape(-1, 5)).astype(int)
    first = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, hashlib.sha256(
        f"3:{kept[i][0]}".encode()).hexdigest(), kept[i][1]))[:4]
    at = x[first]
    for _ in range(6):
        nearest = ((x[:, None] - at) ** 2).sum(axis=2).argmin(axis=1) if size else np.zeros(0, int)
        at = np.array([x[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else old
                       for c, old in enumerate(at)])
    distance = ((x[:, None] - at) ** 2).sum(axis=2) if size else np.zeros((0, 1))
    want = [(i, int(d.argmin()), int(d.min())) for (i, _), d in zip(kept, distance)]
    got, centroids = centroid_clusters.cluster_vectors(table, k=4, rounds=6, dimensions=5)
    order = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, got.collect()), key=order) == sorted(want, key=order)
    assert np.array_equal(centroids, at) or not size


def test_distances_of_long_vectors_are_exact():
    vectors = np.array([[1 << 27, -(1 << 27) + 1], [3, 4]])
    assert centroid_clusters.squared_distances(vectors, np.array([[-(1 << 27), 1 << 27], [0, 0]])).tolist() == [
        [(1 << 28) ** 2 + ((1 << 28) - 1) ** 2, (1 << 54) + ((1 << 27) - 1) ** 2],
        [((1 << 27) + 3) ** 2 + ((1 << 27) - 4) ** 2, 25]]


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert language_scores.language_scores(none).count() == 0
    assert lexical_search.ranked_documents(none, items).count() == 0
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0
