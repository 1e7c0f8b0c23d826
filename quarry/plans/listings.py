"""Search-result page jobs: ranked business records from every fetched page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.listings import extract_listings
from quarry.session import read_table


def listing_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per result item of every page in ``listing_pages``."""
    pages = read_table(spark, data_dir, "listing_pages").select("page_id", "html")
    return extract_listings(pages, "page_id", "html")


LISTING_EXTRACT_SQL = r"""
WITH p AS (SELECT page_id, string_split(html, '<li class="result-entry">') AS parts FROM listing_pages),
i AS (SELECT page_id, unnest(range(1, len(parts)))::INT AS rank, unnest(parts[2:]) AS piece FROM p),
j AS (SELECT page_id, rank, split_part(piece, '</li>', 1) AS item FROM i)
SELECT page_id, rank,
  CASE WHEN regexp_matches(item, '(?s)<a class="entry-name"[^>]*><span>.*?</span>')
    THEN regexp_extract(item, '(?s)<a class="entry-name"[^>]*><span>(.*?)</span>', 1) END AS name,
  CASE WHEN regexp_matches(item, 'alt="[^"]*? star rating"')
    THEN regexp_extract(item, 'alt="([^"]*?) star rating"', 1) END AS stars,
  CAST(nullif(regexp_extract(item, '(\d+) reviews?\b', 1), '') AS INTEGER) AS reviews,
  nullif(regexp_extract(item, '<span class="price-band">\s*(\$+)\s*</span>', 1), '') AS price
FROM j"""
