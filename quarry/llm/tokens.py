"""Tokenizers for whole texts, with a cache of pieces where the tokenizer is slow.

Texts repeat most of their words, so each worker encodes such a word once and looks
it up from then on.  Texts are only cut at spaces where the tokenizer itself never
joins the two sides, so the ids equal those of the whole text.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import cached_property, lru_cache
from itertools import groupby

#: Entries that a worker's cache holds at most; further pieces are encoded each time they occur.
CACHE_PIECES = 500_000
#: The same for words beyond the Latin script in the byte-level vocabulary.
OTHER_WORDS = 100_000
#: Longer pieces are not worth a place in the cache.
CACHED_LENGTH = 64

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class PieceCache(dict):
    """``cache[piece]`` is ``encode(piece)``, remembered while there is room."""

    def __init__(self, encode, known=(), room: int = CACHE_PIECES) -> None:
        super().__init__(known)
        self.encode = encode
        self.room = room + len(self)

    def __missing__(self, piece: str):
        value = self.encode(piece)
        if len(self) < self.room and len(piece) <= CACHED_LENGTH:
            self[piece] = value
        return value


def tokenizer_folder(folder: str | None = None) -> str:
    """``folder``, or the one that the environment variable TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


class ByteBpe:
    """Ids of the byte-level BPE vocabulary ``byte_bpe_50k``, as little-endian 32-bit integers.

    ``<|endoftext|>`` inside a text becomes its special id.  Latin text, with its
    quotation marks and dashes, is encoded in one go and not remembered.  Words with
    other characters go through the ``tokenizers`` library itself, whose idea of a
    letter may be of another Unicode version; it is loaded at the first such word.
    """

    _cut = re.compile(r"(?<=\S) (?=\S)")
    _beyond_latin = re.compile("[^\0-\u024f\u2010-\u2027]")

    def __init__(self, folder: str) -> None:
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._latin = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                        special_tokens={"<|endoftext|>": 50256})
        self._file = os.path.join(folder, "byte_bpe_50k.json")
        self._after_space = PieceCache(lambda word: self._encode_any(" " + word), room=OTHER_WORDS)

    @cached_property
    def _any(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self._file)

    def _encode_any(self, text: str) -> bytes:
        return array("I", self._any.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_latin(self, text: str) -> bytes:
        return self._latin.encode_to_numpy(text, allowed_special="all").tobytes()

    def encode(self, text: str) -> bytes:
        if text.isascii() or not self._beyond_latin.search(text):
            return self._encode_latin(text)
        first, *rest = self._cut.split(text)
        parts = [self._encode_any(first)]
        for other, words in groupby(rest, lambda word: bool(self._beyond_latin.search(word))):
            parts += map(self._after_space.__getitem__, words) if other else [self._encode_latin(" " + " ".join(words))]
        return b"".join(parts)


class PieceCounter:
    """Token counts of a SentencePiece model whose pieces hold a space mark at their start only."""

    _cut = re.compile("(?<=[^ ▁]) (?=[^ ▁])")

    def __init__(self, path: str, known=()) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.lengths = PieceCache(lambda piece: len(model.encode(piece)), known)

    def pieces(self, text: str) -> list[str]:
        """The parts of ``text`` whose token counts add up to that of the text."""
        if "  " in text or "▁" in text or text[:1] == " " or text[-1:] == " ":
            return self._cut.split(text)
        return text.split(" ")

    def count(self, text: str) -> int:
        return sum(map(self.lengths.__getitem__, self.pieces(text)))


@lru_cache(maxsize=2)
def byte_bpe(folder: str) -> ByteBpe:
    """The worker's tokenizer, loaded once."""
    return ByteBpe(folder)
