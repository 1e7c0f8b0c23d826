"""Vectorised word splitting and hashing over Arrow text columns.

A word is a maximal run of bytes other than space and the controls 9 to 13, so
words never cut a UTF-8 character.  A word's hash is a polynomial in its bytes
modulo 2^64, read off one running sum over the whole buffer, then mixed.
Every function keeps its temporary arrays in proportion to a chunk of about
``CHUNK_BYTES`` of text (a longer text is a chunk of its own).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False

#: First two UTF-8 bytes of characters from scripts written without spaces: Thai to Burmese, Khmer,
#: Chinese and Japanese with their punctuation and full-width forms.
_UNSPACED = np.zeros(1 << 16, dtype=bool)
for _first, _stop in ((0x0E00, 0x1080), (0x1780, 0x1800), (0x3000, 0x3100), (0x3400, 0xA000), (0xF900, 0xFB00),
                      (0xFF00, 0xFFC0), (0x20000, 0x40000)):
    for _point in range(_first, _stop, 64):
        _UNSPACED[int.from_bytes(chr(_point).encode()[:2], "big")] = True

_rng = np.random.default_rng(20240229)
_BYTE_VALUE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]  # A-Z hash as a-z
_PLAIN_VALUE = _FOLDED_VALUE.copy()
_PLAIN_VALUE[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 0

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base^i and base^-i modulo 2^64 for i < n, kept for the next chunk."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, 2 * CHUNK_BYTES)
        step = np.full(size, base, dtype=np.uint64)
        step[0] = 1
        back = np.full(size, pow(base, -1, 1 << 64), dtype=np.uint64)
        back[0] = 1
        have = _powers[base] = np.multiply.accumulate(step), np.multiply.accumulate(back)
        if size > 16 * CHUNK_BYTES:  # a single huge text: do not keep its tables
            del _powers[base]
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all of their bits depend on all input bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


@dataclass
class WordChunk:
    """The words of some consecutive rows of a text column.

    ``bounds[r] : bounds[r + 1]`` are the words of row ``first_row + r``;
    ``starts`` and ``ends`` are their byte positions in ``data``.
    """

    first_row: int
    data: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, fold_case: bool = False, plain: bool = False, first_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash for each word.

        ``fold_case`` treats A-Z as a-z; ``plain`` does so too and ignores ASCII
        punctuation at a word's end.  ``first_bytes`` hashes only the beginning of each word.
        """
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        power, inverse = _power_tables(_BYTE_BASE, len(self.data))
        total = (_PLAIN_VALUE if plain else _FOLDED_VALUE if fold_case else _BYTE_VALUE)[self.data]
        total *= power[: len(total)]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(total, dtype=np.uint64)])
        ends = self.ends if first_bytes is None else np.minimum(self.ends, self.starts + first_bytes)
        return mix((total[ends] - total[self.starts]) * inverse[self.starts])

    def row_words(self, row: int) -> list[bytes]:
        lo, hi = self.rows[row], self.rows[row + 1]
        return self.data[lo:hi].tobytes().split()


def _part_unspaced(part: np.ndarray, inside: np.ndarray, begins: np.ndarray, finishes: np.ndarray) -> None:
    """Make each character of a script without spaces a word, in the marks of where words begin and finish."""
    lead = np.flatnonzero(part >= 0xE0)
    lead = lead[_UNSPACED[part[lead].astype(np.int64) << 8 | part[lead + 1]]]
    after = lead + 3 + (part[lead] >= 0xF0)
    begins[lead] = finishes[after - 1] = True
    after, before = after[after < len(part)], lead[lead > 0] - 1
    begins[after] = inside[after]
    finishes[before] = inside[before]


def word_chunks(texts: pa.Array | pa.ChunkedArray, part_unspaced: bool = False,
                word_bytes: np.ndarray = _IS_WORD) -> Iterator[WordChunk]:
    """Split a text column into words, about ``CHUNK_BYTES`` of text at a time.

    Null and empty texts have no words.  With ``part_unspaced``, each character of
    a script written without spaces is a word.  ``word_bytes`` tells for each of the
    256 byte values whether it belongs to words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        stop = min(stop, len(texts))
        part = data[offsets[row]: offsets[stop]]
        rows = offsets[row: stop + 1] - offsets[row]
        inside = word_bytes[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        finishes = inside.copy()
        finishes[:-1] &= ~inside[1:]
        cuts = rows[(rows > 0) & (rows < len(part))]
        begins[cuts] = inside[cuts]
        finishes[cuts - 1] = inside[cuts - 1]
        if part_unspaced:
            _part_unspaced(part, inside, begins, finishes)
        starts = np.flatnonzero(begins)
        yield WordChunk(row, part, rows, starts, np.flatnonzero(finishes) + 1,
                        np.searchsorted(starts, rows))
        row = stop


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive word hashes; window i starts at word i."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    power, inverse = _power_tables(_WORD_BASE, len(words))
    total = np.concatenate([np.zeros(1, np.uint64),
                            np.cumsum(words * power[: len(words)], dtype=np.uint64)])
    return mix((total[size:] - total[:n]) * inverse[:n])
