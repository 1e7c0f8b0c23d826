"""Personal data in texts: plain patterns, and a semi-Markov conditional random field for disguised forms.

Patterns find what is written in the usual way.  The random field then reads the
words around digits and at-signs, scores whole candidate spans (how many digits,
which separators, does the checksum hold) and chooses boundaries and kinds
jointly.  It is trained on the spans that the patterns find in the corpus, as
they are and rewritten the way people disguise them, so it needs no labels.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import read_table

KINDS = ("email", "ip", "card", "phone")
#: Documents whose spans the random field learns from, about.
FIT_DOCUMENTS = 3_000
#: Parts of texts that it is fitted on, and their most words; a span has at most ``SPAN_WORDS`` of them.
FIT_WINDOWS, WINDOW_WORDS, SPAN_WORDS = 600, 24, 7
#: Length to which the words of these parts are cut.
FIT_WORD = 64
#: Words read on both sides of a digit or at-sign.
CONTEXT_WORDS = 4

_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")  # one that starts inside a number starts before, too
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_WORD = re.compile(r"\S+")
_TRIGGER = re.compile(r"[0-9]|@|[\[(](?:at|dot)[\])]| dot ", re.IGNORECASE)
_AT = re.compile(r"@|[\[(]at[\])]| at ", re.IGNORECASE)
_DOT = re.compile(r"[\[(]dot[\])]| dot ", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn checksum."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str):
    """``(start, end)`` of the addresses, found from their at-signs: what can stand before one, then a domain."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_NAME))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of everything written in the usual way, by kind and then start."""
    spans = [("email", *span) for span in _emails(text)]
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(p) < 4 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text)
                  if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


FEATURES = ("bias", "digits 0", "digits 1-3", "digits 4-8", "digits 9-12", "digits 13-19", "digits 20+", "letters",
            "long word", "at", "at with a name on both sides", "dot word", "ends like a domain", "plus", "brackets",
            "four small numbers", "checksum", "one word", "two or three words", "more words", "equals or quote",
            "ends in a digit", "starts with a digit or bracket", "dots", "spaces or hyphens")


def span_features(span: str) -> tuple[int, ...]:
    """The features that hold for a whole candidate span, remembered for short ones."""
    return _short_features(span) if len(span) <= 100 else _features(span)


def _features(span: str) -> tuple[int, ...]:
    digits = re.sub("[^0-9]", "", span)
    letters = len(re.findall(r"[^\W\d_]", span))
    words = len(span.split())
    at = list(_AT.finditer(span))
    numbers = re.split(r"[^0-9]+", span)
    has = (
        True, not digits, 1 <= len(digits) <= 3, 4 <= len(digits) <= 8, 9 <= len(digits) <= 12,
        13 <= len(digits) <= 19, len(digits) > 19, letters > 0, any(len(w) > 18 for w in span.split()),
        bool(at), len(at) == 1 and bool(span[:at[0].start()].strip()) and bool(span[at[0].end():].strip()),
        bool(_DOT.search(span)), bool(re.search(r"(?:\.|[\])]| dot )\s*[A-Za-z]{2,6}$", span, re.IGNORECASE)),
        "+" in span, "(" in span and bool(re.search(r"\([0-9]+\)", span)),
        not letters and len(numbers) == 4 and all(0 < len(n) < 4 and int(n) < 256 for n in numbers),
        13 <= len(digits) <= 19 and luhn(digits), words == 1, 2 <= words <= 3, words > 3, bool(re.search("[=\"']", span)),
        span[-1:].isdigit(), span[:1].isdigit() or span[:1] in "(+", span.count(".") > 1, bool(re.search("[0-9][ -]+[0-9(]", span)))
    return tuple(i for i, x in enumerate(has) if x)


_short_features = lru_cache(maxsize=100_000)(_features)


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """A span without the punctuation around it."""
    while end > start and text[end - 1] in ".,;:!?\"'":
        end -= 1
    while start < end and text[start] in ",;:\"'":
        start += 1
    return start, end


class SpanField:
    """Weights of each feature for each kind; words outside any span score 0."""

    def __init__(self) -> None:
        self.weights = np.zeros((len(KINDS), len(FEATURES)))

    def _segments(self, text: str, words: list[tuple[int, int]]):
        """``(first, last + 1, features, scores)`` for every candidate span."""
        for i, (start, _) in enumerate(words):
            for j in range(i + 1, min(len(words), i + SPAN_WORDS) + 1):
                a, b = _trimmed(text, start, words[j - 1][1])
                if b > a:
                    features = list(span_features(text[a:b]))
                    yield i, j, features, self.weights[:, features].sum(axis=1)

    def best(self, text: str, words: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
        """The highest-scoring choice of non-overlapping spans, by dynamic programming over their ends."""
        value, back, done = [0.0] * (len(words) + 1), [None] * (len(words) + 1), 0

        def settle(upto: int) -> int:
            """Let every end up to this one skip its word where that scores no less."""
            for j in range(done + 1, upto + 1):
                if value[j - 1] >= value[j]:
                    value[j], back[j] = value[j - 1], None
            return upto

        for i, j, _, scores in self._segments(text, words):  # by start, so value[i] is final once its turn comes
            if i > done:
                done = settle(i)
            score = value[i] + float(scores.max())
            if score > value[j]:
                value[j], back[j] = score, (i, int(scores.argmax()))
        settle(len(words))
        spans, j = [], len(words)
        while j:
            if back[j]:
                i, kind = back[j]
                spans.append((KINDS[kind], *_trimmed(text, words[i][0], words[j - 1][1])))
                j = i
            else:
                j -= 1
        return spans[::-1]

    def fit(self, examples: list[tuple[str, list[tuple[str, int, int]]]], rounds: int = 6) -> SpanField:
        """Maximise the likelihood of the examples' spans; expectations come from forward and backward sums."""
        steps = np.full_like(self.weights, 1e-6)
        for _ in range(rounds):
            for text, spans in examples:
                words = [m.span() for m in _WORD.finditer(text)]
                segments, n = list(self._segments(text, words)), len(words)
                ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
                ahead[0] = behind[n] = 0
                totals = [np.logaddexp.reduce(s[3]) for s in segments]
                for j in range(1, n + 1):
                    ends = [ahead[s[0]] + t for s, t in zip(segments, totals) if s[1] == j]
                    ahead[j] = np.logaddexp.reduce([ahead[j - 1], *ends])
                for i in range(n - 1, -1, -1):
                    begins = [behind[s[1]] + t for s, t in zip(segments, totals) if s[0] == i]
                    behind[i] = np.logaddexp.reduce([behind[i + 1], *begins])
                gradient = -0.002 * self.weights
                wanted = set(spans)
                for i, j, features, scores in segments:
                    gradient[:, features] -= np.exp(ahead[i] + scores + behind[j] - ahead[n])[:, None]
                    a, b = _trimmed(text, words[i][0], words[j - 1][1])
                    for k, kind in enumerate(KINDS):
                        if (kind, a, b) in wanted:
                            gradient[k, features] += 1
                steps += gradient ** 2
                self.weights += 0.5 * gradient / np.sqrt(steps)
        return self


def _context_start(text: str, end: int) -> int:
    """Start of the word ``CONTEXT_WORDS`` before the one that ``end`` lies in or follows."""
    for _ in range(CONTEXT_WORDS + 1):
        while end and text[end - 1].isspace():
            end -= 1
        while end and not text[end - 1].isspace():
            end -= 1
    return end


def _windows(text: str, apart: int = 2 * CONTEXT_WORDS) -> list[list[tuple[int, int]]]:
    """Positions of the words around digits and at-signs; a window ends where ``apart`` words have none.

    By default, those whose surroundings meet share a window.  So no border cuts a
    span, however long a list of numbers or addresses is.
    """
    windows, done = [], 0
    for trigger in _TRIGGER.finditer(text):
        if trigger.start() < done:
            continue
        words, last = [], 0
        for word in _WORD.finditer(text, _context_start(text, trigger.end())):
            words.append(word.span())
            if _TRIGGER.search(text, max(0, word.start() - 1), word.end() + 1):
                last = len(words)
            elif last and len(words) == last + apart:
                break
        done = words[last - 1][1]
        windows.append(words[:last + CONTEXT_WORDS])
    return windows


def disguised(kind: str, value: str, rng: random.Random) -> str:
    """``value`` rewritten the way people hide such data from a search."""
    if kind == "email":
        at, dot = rng.choice(((" at ", " dot "), ("[at]", "[dot]"), (" (at) ", " (dot) "), (" [at] ", "."), ("(at)", ".")))
        name, _, domain = value.partition("@")
        return name + at + domain.replace(".", dot)
    if kind == "ip":
        return value.replace(".", rng.choice((" . ", "[.]", "(.)")))
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        return rng.choice((".", "/", "  ", "_")).join(digits[i: i + 4] for i in range(0, len(digits), 4))
    local = digits[-10:]
    return rng.choice(("({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "00{} {} {}")).format(local[:3], local[3:6], local[6:])


def training_windows(text: str) -> list[str]:
    """The parts of a text around digits and at-signs, a few words each, long words and gaps cut short."""
    spans, out = plain_spans(text), []
    for words in _windows(text, CONTEXT_WORDS):
        for own in (words[i: i + WINDOW_WORDS] for i in range(0, len(words), WINDOW_WORDS)):
            start, end = own[0][0], own[-1][1]
            if not any(a < start < b or a < end < b for _, a, b in spans):
                gaps = [0, *(min(b[0] - a[1], 2) for a, b in zip(own, own[1:]))]
                out.append("".join(text[a - gap: min(b, a + FIT_WORD)] for gap, (a, b) in zip(gaps, own)))
    return out


def training_examples(windows: list[str]) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Each window with its spans; one with a single span also disguised."""
    rng, out = random.Random(11), []
    for window in windows:
        spans = plain_spans(window)
        out.append((window, spans))
        if len(spans) == 1:
            (kind, a, b), = spans
            hidden = disguised(kind, window[a:b], rng)
            out.append((window[:a] + hidden + window[b:], [(kind, a, a + len(hidden))]))
    return out


def fit_span_field(docs: DataFrame, documents: int = FIT_DOCUMENTS, windows: int = FIT_WINDOWS) -> SpanField:
    """Fit on ``windows`` parts of about ``documents`` texts with numbers or at-signs, chosen by a hash.

    Each kind of span gets a fifth of the parts at most, and so do parts without any.
    """
    known = docs.select("text", F.xxhash64("text").alias("h")).filter(F.col("text").rlike(r"[0-9]{3}|[0-9]\.[0-9]|@"))
    share = F.lit(documents / max(1, known.count()) * (1 << 20))

    def parts(batches):
        for batch in batches:
            found = [w for text in batch.column(0).to_pylist() for w in training_windows(text)]
            kinds = [next((span[0] for span in plain_spans(w)), "none") for w in found]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(kinds, pa.string())], ["part", "kind"])

    found = (known.filter(F.pmod("h", F.lit(1 << 20)) < share).select("text")
             .mapInArrow(parts, "part string, kind string").distinct())
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("part"), "part"))
    rows = found.withColumn("place", place).filter(F.col("place") <= windows // 5).orderBy("place", "kind").collect()
    return SpanField().fit(training_examples([row.part for row in rows]))


def personal_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs(doc_id, text, ...)``.

    ``spans`` is an array of ``(kind, start, end, plain)`` in the order of ``KINDS``
    and then of ``start``; positions count code points, and ``end`` is exclusive.
    ``plain`` spans come from the patterns; the random field adds others only where
    no plain span lies.  A null or empty text has none.
    """
    field = docs.sparkSession.sparkContext.broadcast(fit_span_field(docs))
    order = {kind: i for i, kind in enumerate(KINDS)}
    kind_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                    ("plain", pa.bool_())]))

    def find(batches):
        for batch in batches:
            out = []
            for text in batch.column(1):
                text = text.as_py() or ""
                plain = plain_spans(text)
                spans = [(*span, True) for span in plain]
                for words in _windows(text):
                    spans += [(k, a, b, False) for k, a, b in field.value.best(text, words)
                              if not any(a < d and c < b for _, c, d in plain)]
                spans.sort(key=lambda s: (order[s[0]], s[1]))
                out.append([dict(zip(("kind", "start", "end", "plain"), s)) for s in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, kind_type)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, spans array<struct<kind: string, start: int, end: int, plain: boolean>>")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and a digest of the plain spans of every document, and the list of all its spans."""
    found = personal_spans(read_table(spark, data_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: s["plain"])
    counts = [number(kind) for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
