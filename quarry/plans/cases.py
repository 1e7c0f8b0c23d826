"""Yearly case-count table jobs: tidy form, melt, decode, cast, pivot, compare.

Every function takes ``(spark, data_dir)`` and reads ``tb_cases_wide``: one
row per (country, year) with 56 count columns whose names encode diagnosis
type, sex and age group.  Exact copies of rows are collapsed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import tidy
from quarry.operators.frames import join_tables, ratio_column
from quarry.session import read_table

ID_COLS = ("country", "iso2", "iso3", "year")
TYPES = ("sp", "sn", "ep", "rel")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tb_cases_wide")


def _distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).dropDuplicates()


def count_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ID_COLS]


def tb_melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 56 count columns as (code, count) rows, missing counts kept."""
    wide = _distinct(spark, data_dir)
    return tidy.melt(wide, count_columns(wide), "code", "count").select(
        *ID_COLS, "code", F.col("count").cast("long"))


def tb_decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each count column name decoded into (type, sex, age group)."""
    names = count_columns(_raw(spark, data_dir))
    codes = spark.createDataFrame([(n,) for n in names], "code string")
    type_, sex, age = tidy.decode_code(F.col("code"))
    return codes.select("code", type_.alias("type"), sex.alias("sex"), age.alias("age_group"))


def tidy_cases(wide: DataFrame) -> DataFrame:
    """Drop redundant ids, melt, drop missing counts, decode the code."""
    long = tidy.melt(wide.drop("iso2", "iso3"), count_columns(wide), "code", "count")
    present = long.where(F.col("count").isNotNull())
    type_, sex, age = tidy.decode_code(F.col("code"))
    return present.select("country", "year", type_.alias("type"), sex.alias("sex"),
                          age.alias("age_group"), F.col("count").cast("long").alias("count"))


def tb_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tidy rows of country, year, type, sex, age group and non-null count."""
    return tidy_cases(_distinct(spark, data_dir))


def tb_cast_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tidy counts spread into one male and one female column."""
    wide = tidy.cast_wide(tb_tidy(spark, data_dir), "sex", "count", ["male", "female"])
    return wide.select("country", "year", "type", "age_group", "male", "female")


def tb_type_year_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean count per year for each diagnosis type, one column per type."""
    return tidy.pivot_mean(tb_tidy(spark, data_dir), "year", "type", "count", TYPES)


def tb_sex_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male and female totals per country and year, and their ratio."""
    wide = _distinct(spark, data_dir)
    codes = count_columns(wide)
    male_cols = [c for c in codes if _sex_letter(c) == "m"]
    female_cols = [c for c in codes if _sex_letter(c) == "f"]
    out = wide.select("country", "year",
                      tidy.sum_present(male_cols).cast("long").alias("male"),
                      tidy.sum_present(female_cols).cast("long").alias("female"))
    ratio = F.when(F.col("female") != 0, F.col("male") / F.col("female"))
    return out.withColumn("ratio", ratio)


def tb_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported cases as a share of the population, for every country and year with a population record."""
    wide = _distinct(spark, data_dir)
    cases = wide.select("country", "year", tidy.sum_present(count_columns(wide)).cast("long").alias("cases"))
    population = read_table(spark, data_dir, "country_population").dropDuplicates()
    both = join_tables(cases, population, ["country", "year"], "right")
    return ratio_column(both.select("country", "year", "cases", "population"), "prevalence", "cases", "population")


def _sex_letter(code: str) -> str | None:
    import re

    m = re.match(tidy.CODE_PATTERN, code)
    return m.group(2) if m else None


def tb_short_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct year as an apostrophe and two digits."""
    years = _raw(spark, data_dir).select("year").distinct()
    return years.select("year", tidy.short_year(F.col("year")).alias("short"))


def tb_canonicalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tidy table with columns by name and rows numbered in lexicographic order."""
    return tidy.canonicalize(tb_tidy(spark, data_dir))


def tables_equivalent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the raw table equals its de-duplicated copy up to order."""
    raw = _raw(spark, data_dir)
    return tidy.tables_equivalent(raw, raw.dropDuplicates())


def separate_rate(rated: DataFrame) -> DataFrame:
    """Split the 'male/female' rate text into two parts (null when empty)."""
    return tidy.separate(rated, "rate", ["male_part", "female_part"], "/")


def unite_rate(parts: DataFrame) -> DataFrame:
    """Join the two rate parts with '/', skipping missing parts."""
    return tidy.unite(parts, ["male_part", "female_part"], "rate", "/")


_TIDY_SQL = """
d AS (SELECT DISTINCT * FROM tb_cases_wide),
m AS (UNPIVOT (SELECT * EXCLUDE (iso2, iso3) FROM d) ON COLUMNS(* EXCLUDE (country, year))
      INTO NAME code VALUE count),
t AS (SELECT country, year,
        regexp_extract(code, '^new_?(rel|ep|sn|sp)_(f|m)(\\d{2,4})$', 1) AS type,
        CASE regexp_extract(code, '^new_?(rel|ep|sn|sp)_(f|m)(\\d{2,4})$', 2)
             WHEN 'f' THEN 'female' WHEN 'm' THEN 'male' ELSE '' END AS sex,
        regexp_extract(code, '^new_?(rel|ep|sn|sp)_(f|m)(\\d{2,4})$', 3) AS digits,
        count::BIGINT AS count
      FROM m WHERE count IS NOT NULL),
tt AS (SELECT country, year, type, sex,
        CASE WHEN digits = '014' THEN '0-14' WHEN digits = '65' THEN '65+'
             WHEN length(digits) = 4 THEN substr(digits, 1, 2) || '-' || substr(digits, 3, 2)
             ELSE digits END AS age_group, count FROM t)"""

TB_TIDY_SQL = f"WITH {_TIDY_SQL} SELECT country, year, type, sex, age_group, count FROM tt"

TB_PREVALENCE_SQL = f"""WITH {_TIDY_SQL},
c AS (SELECT country, year, sum(count)::BIGINT AS cases FROM tt GROUP BY 1, 2)
SELECT country, year, cases, population, cases / nullif(population, 0) AS prevalence
FROM (SELECT DISTINCT * FROM country_population) LEFT JOIN c USING (country, year)"""

TB_CAST_SEX_SQL = f"""WITH {_TIDY_SQL}
SELECT country, year, type, age_group, max(count) FILTER (WHERE sex = 'male') AS male,
       max(count) FILTER (WHERE sex = 'female') AS female
FROM tt GROUP BY ALL"""

TB_TYPE_YEAR_MEAN_SQL = f"""WITH {_TIDY_SQL}
SELECT year, avg(count) FILTER (WHERE type = 'sp') AS sp, avg(count) FILTER (WHERE type = 'sn') AS sn,
       avg(count) FILTER (WHERE type = 'ep') AS ep, avg(count) FILTER (WHERE type = 'rel') AS rel
FROM tt GROUP BY year"""

TB_CANONICALIZE_SQL = f"""WITH {_TIDY_SQL}
SELECT age_group, count, country, sex, type, year,
       (row_number() OVER (ORDER BY age_group, count, country, sex, type, year) - 1)::BIGINT AS pos
FROM tt"""

TB_MELT_SQL = """
WITH d AS (SELECT DISTINCT * FROM tb_cases_wide)
SELECT country, iso2, iso3, year, code, count::BIGINT AS count FROM
(SELECT * FROM d UNPIVOT INCLUDE NULLS (count FOR code IN (COLUMNS(* EXCLUDE (country, iso2, iso3, year)))))"""

TB_SHORT_YEAR_SQL = """
SELECT year, '''' || lpad(CAST(year % 100 AS VARCHAR), 2, '0') AS short
FROM (SELECT DISTINCT year FROM tb_cases_wide)"""

TABLES_EQUIVALENT_SQL = """
WITH a AS (SELECT *, count(*) AS ca FROM tb_cases_wide GROUP BY ALL),
b AS (SELECT DISTINCT * FROM tb_cases_wide)
SELECT sum(ca - 1) = 0 AS equivalent, sum(ca - 1)::BIGINT AS only_in_a, 0::BIGINT AS only_in_b FROM a"""
