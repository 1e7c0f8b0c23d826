"""Ranked records from search-result pages, extracted with column expressions.

A page is cut at each opening tag of a result item; each piece, up to the
item's closing tag, is one record.  Fields are found inside their own item,
so a missing field is null rather than shifting the others.  The markup
patterns are parameters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ListingMarkup:
    """Where each field sits in an item's markup."""

    item_open: str = '<li class="result-entry">'
    item_close: str = "</li>"
    name: str = r'(?s)<a class="entry-name"[^>]*><span>(.*?)</span>'
    stars: str = r'alt="([^"]*?) star rating"'
    reviews: str = r"(\d+) reviews?\b"
    price: str = r'<span class="price-band">\s*(\$+)\s*</span>'


def _field(item: Column, pattern: str) -> Column:
    """The pattern's first group, empty or not; null where the pattern does not occur."""
    return F.when(item.rlike(pattern), F.regexp_extract(item, pattern, 1))


def extract_listings(pages: DataFrame, id_col: str, html_col: str,
                     markup: ListingMarkup = ListingMarkup()) -> DataFrame:
    """One row per result item: page id, 1-based rank, name, stars, reviews, price."""
    pieces = F.split(F.col(html_col), _literal(markup.item_open), -1)
    items = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))
    exploded = pages.select(F.col(id_col), F.posexplode(items).alias("_i", "_item"))
    item = F.substring_index(F.col("_item"), markup.item_close, 1)
    return exploded.select(
        F.col(id_col),
        (F.col("_i") + 1).cast("int").alias("rank"),
        _field(item, markup.name).alias("name"),
        _field(item, markup.stars).alias("stars"),
        _field(item, markup.reviews).try_cast("int").alias("reviews"),
        _field(item, markup.price).alias("price"))


def _literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in text)
