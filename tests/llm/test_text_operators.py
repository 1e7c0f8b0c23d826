"""Each training-text operator against a plain version, on small rows with nulls, blanks and repeats."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import (decontamination, line_dedup, packing, personal_data, quality, repeated_passages,
                        rule_ledger, token_counts, toxicity)
from quarry.llm.tokens import ByteBpe

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LABELS = "doc_id long, quality int, toxic int"


def _prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near and exact copies, shared passages, blanks, a very long text and a null."""
    rng = random.Random(5)
    base, passage = _prose(rng, 120).split(), _prose(rng, 40)
    near = [" ".join(w if i != k * 17 % 120 else "changed" for i, w in enumerate(base)) for k in range(6)]
    shared = [f"{_prose(rng, 20)}\n{passage}\n{_prose(rng, 15)}" for _ in range(4)]
    return [*near, near[0], near[0].upper(), *shared, "", " \n\t ", None, "one two", "one two", "x " * 300,
            _prose(rng, 20_000), f"{passage} {passage}", "a  b <|endoftext|> 漢字 \n c "]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with a null id, a repeated row and columns named like those the operators use."""
    rows = [(i, t, i, "x", 1.0, 7) for i, t in enumerate(texts)]
    rows += [(None, texts[0], 0, None, None, None), rows[3], (9_000, "lonely text", 0, "y", 0.0, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, node long, words string, score double, length long")


def _rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def test_repeated_passages_equal_a_plain_count(docs):
    rows = [(d, WORDS.findall(t)) for d, t in _rows(docs)]
    seen = Counter(tuple(w[i: i + 35]) for _, w in rows for i in range(len(w) - 34))
    expected = Counter()
    for doc_id, words in rows:
        gone = {j for i in range(len(words) - 34) if seen[tuple(words[i: i + 35])] > 1 for j in range(i, i + 35)}
        expected[doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    assert Counter(map(tuple, repeated_passages.remove_repeated_passages(docs).collect())) == expected


def test_tokenizer_keeps_no_words_of_latin_texts():
    tokenizer = ByteBpe(os.environ["TOKENIZER_DIR"])
    tokenizer.encode("First words — “quoted”.")
    tracemalloc.start()
    for i in range(1_000):
        tokenizer.encode(" ".join(f"w{i * 50 + k}é" for k in range(50)))  # made up: no word comes twice
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 100_000


def test_tokenizer_mixes_scripts_as_the_library_does():
    from tokenizers import Tokenizer

    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(5)
    tokenizer, library = ByteBpe(folder), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    parts = [" ", " ", "  ", "\n", "\u3000", "\x85", "—", "“q”", "слово", "漢字", "it's", "Ünï", "12", "<|endoftext|>", "😀"]
    for _ in range(3_000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_returns_every_token_once(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter()
    for doc_id, text in _rows(docs):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        first = len(ids) % 1024 or 1024
        for piece, start in enumerate([0, *range(first, len(ids), 1024)]):
            part = np.array(ids[start: first + 1024 * piece], "<u4").tobytes()
            expected[doc_id, piece, start, len(part) // 4, zlib.crc32(part)] += 1
    packed = packing.packed_sequences(docs).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == expected
    assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in packed)
    by_sequence = defaultdict(list)
    for r in packed:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_fullest_combination_is_the_best_of_all():
    rng = random.Random(2)
    for _ in range(50):
        counts = {rng.randint(1, 30): rng.randint(1, 4) for _ in range(5)}
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1) if s + k * length <= 60}
        chosen = packing.fullest(counts, 60)
        assert sum(k * n for k, n in chosen.items()) == max(sums)
        assert all(n <= counts[k] for k, n in chosen.items())


def test_token_counts_equal_the_library(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = Counter((d, len(t.encode()), len(model.encode(t))) for d, t in _rows(docs))
    assert Counter(map(tuple, token_counts.token_counts(docs, path).collect())) == expected


def test_line_dedup_keeps_the_first_place_of_each_long_line(spark):
    a, b, short = "first long line with words", "second long line with words", "Thanks."
    rows = [(1, f"{a}\n{short}\n{b}"), (2, f"new text of another document\n{a}\n{short}"), (3, f"{short}\n{b}\n\n{b}"),
            (4, None), (5, ""), (6, f"{a}\n{short}\n{b}"), (7, f"a b\nc d\ne f {short}"), (8, f"x\na b\nc d\ne f {short}")]
    docs = spark.createDataFrame([(*r, "t") for r in rows], "doc_id long, text string, text_hash string")
    got = {r.doc_id: (r.text, r.text_hash) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: (rows[0][1], "t"), 2: ("new text of another document", "t"), 3: ("", "t"),
                   4: (None, "t"), 5: ("", "t"), 6: ("", "t"), 7: (rows[6][1], "t"), 8: ("x", "t")}


def test_line_dedup_follows_every_match_of_a_short_line(spark):
    rows = []
    for i in range(12):  # which line is the anchor depends on the hashes, so several triples are tried
        a, b, c = f"a{i} b c", f"d{i} e f", f"g{i} h i"
        rows += [(2 * i, f"{a}\n{b}\nx{i} y z q r s\n{b}\n{c}"), (2 * i + 1, f"{a}\n{b}\n{c}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {i: "" if i % 2 else text for i, text in rows}


def test_reordered_benchmark_items_are_found(spark):
    rng = random.Random(9)
    halves = [_prose(rng, 12), _prose(rng, 14)]
    items = spark.createDataFrame([(1, " ".join(halves)), (2, _prose(rng, 30)), (3, "too short"), (4, None)],
                                  "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"{_prose(rng, 50)} {halves[1].capitalize()}. {_prose(rng, 5)} {halves[0]}, {_prose(rng, 9)}"),
        (2, _prose(rng, 300)), (3, None), (4, ""), (5, "too short"), (6, " ".join(halves[0].split()[:8]))],
        "doc_id long, text string")
    found = decontamination.benchmark_leaks(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in found] == [(1, 1, 1.0, 2)]
    assert [r.doc_id for r in decontamination.drop_leaks(docs, items).orderBy("doc_id").collect()] == [2, 3, 4, 5, 6]
    assert decontamination.benchmark_leaks(docs, items.limit(0)).count() == 0
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert decontamination.drop_leaks(unnamed, items).count() == 5


def test_benchmark_items_without_spaces_are_found(spark):
    texts = ["水在標準大氣壓下的沸點是多少度？", "日本で一番高い山は何ですか。", "เมืองหลวงของประเทศไทยคืออะไร", "𠀀𠀁𠀂𠀃𠀄𠀅𠀆"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame([(i, f"Some words,問題{t}x and more") for i, t in enumerate(texts)] + [
        (8, "水 is water"), (9, "今天天氣很好，我們去公園散步。")], "doc_id long, text string")
    found = decontamination.benchmark_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found) == [(i, i, 1.0) for i in range(4)]


def test_rule_ledger_measures_and_ablation(docs):
    ledger = rule_ledger.rule_ledger(docs)
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) for r in ledger.collect())
    expected = Counter()
    for doc_id, text in _rows(docs):
        words = WORDS.findall(text)
        windows = Counter(tuple(words[i: i + 3]) for i in range(len(words) - 2))
        again = {j for i in range(len(words) - 2) if windows[tuple(words[i: i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        expected[doc_id, len(words), sum(map(len, words)), len(again), len(lines) - len(set(lines))] += 1
    assert got == expected
    judged = rule_ledger.apply_policy(ledger, 1)
    few = {r.rule: (r.failed, r.only_this) for r in rule_ledger.rule_ablation(ledger, 1).collect()}
    assert few["few_words"][0] == judged.where("n_words < 50").count()
    assert sum(f[1] for f in few.values()) <= judged.where("not kept").count()


def test_personal_data_in_usual_and_disguised_forms(spark):
    # Made-up addresses and numbers.
    rng = random.Random(4)
    cards = ["4111 1111 1111 1111", "5500-0000-0000-0004", "4012888888881881"]
    usual = [f"{_prose(rng, 9)} joe.{i}@mail{i}.example.com {_prose(rng, 6)} 10.2.{i}.7 {_prose(rng, 6)} "
             f"{cards[i % 3]} {_prose(rng, 6)} +1 (202) 555-01{i:02d} {_prose(rng, 5)}" for i in range(60)]
    numbers = [f"(202) 555-01{i}" for i in range(40, 70)]
    texts = [*usual, None, "", "see version 2.0. of it", "write to ann at mail7 dot example dot com today",
             "\n".join(f"Ann B. Lee {number}" for number in numbers), "word\n" * 30 + "ann[at]mail[dot]com"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start: s.end], s.plain) for s in r.spans]
           for r in personal_data.personal_spans(docs).collect()}
    assert all([s[0] for s in got[i] if s[2]] == ["email", "ip", "card", "phone"] for i in range(60))
    assert got[60] == got[61] == got[62] == []
    assert got[63] == [("email", "ann at mail7 dot example dot com", False)]
    assert got[64] == [("phone", number, False) for number in numbers]
    assert got[65] == [("email", "ann[at]mail[dot]com", False)]


def test_classifiers_rank_held_out_documents(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        text, bad, toxic = _prose(rng, 60), i % 4 == 0, i % 5 == 0
        text = " ".join(w + "###" for w in text.split()) if bad else text
        rows.append((i, text + " you stupid idiot" if toxic else text))
        labels.append((i, int(not bad), int(toxic)))
    rows += [(1000, None), (1001, ""), (None, "some words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([*labels, (1001, None, None)], LABELS)
    for score, label in ((quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")):
        scored = score(docs, marks)
        assert scored.count() == len(rows) and scored.where("score is null or score < 0 or score > 1").count() == 0
        held = scored.where("held_out").join(marks, "doc_id").where(F.col(label).isNotNull())
        assert held.where(F.col("predicted") != F.col(label)).count() <= 0.05 * held.count()


def test_digest_of_no_personal_data_is_that_of_an_empty_list(spark, tmp_path):
    spark.createDataFrame([(1, "plain words")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    row = personal_data.document_personal_data(spark, str(tmp_path)).first()
    assert (row.n_email, row.spans, row.base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())


def test_a_lone_bad_document_is_learnt_from(spark):
    # made-up texts: one bad document among more good ones than are paired at once
    docs = spark.range(45_000).selectExpr("id AS doc_id", """CASE WHEN id = 7 THEN '### $$$ ||| ###'
        ELSE concat('A calm line of plain words, number ', id, '.') END AS text""")
    labels = docs.selectExpr("doc_id", "int(doc_id <> 7) AS quality")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, labels).filter("doc_id IN (7, 8)").collect()}
    assert scores[7] < scores[8]
