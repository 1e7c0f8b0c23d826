"""Text column functions: normalising, word splitting, number and record extraction.

All are native Spark expressions (regular expressions and array functions),
so they stay inside whole-stage code generation and process whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters: ! " # $ % & ' ( ) * + , - . / : ; < = > ? @ [ \ ] ^ _ ` { | } ~
ASCII_PUNCTUATION = r"""[!-/:-@\[-`{-~]"""
# Maximal runs of characters that are not white space, Unicode spaces included.
WORD = r"(?U)\S+"
# Digits, an optional '.', digits: every match has at least two digits.
NUMBER = r"[0-9]+\.?[0-9]+"


def normalize_text(text: Column) -> Column:
    """Delete ASCII punctuation (leaving no space) and lower-case by Unicode rules."""
    return F.lower(F.regexp_replace(text, ASCII_PUNCTUATION, ""))


def words(text: Column) -> Column:
    """Array of the words of ``text`` in order (empty for blank text)."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def numbers(text: Column, pattern: str = NUMBER) -> Column:
    """Array of the non-overlapping numeric substrings of ``text``, as text."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def letter_set(word: Column) -> Column:
    """Distinct characters of a word, sorted."""
    return F.array_sort(F.array_distinct(F.split(word, "")))


def nullif_empty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))
