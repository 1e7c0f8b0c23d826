"""Service-request log jobs: ingest, frequency and top-k reports, hourly profiles.

Every function takes ``(spark, data_dir)`` and reads ``complaint_log``.
"Requests" are log rows with re-sent copies collapsed to one per
``complaint_id``; reports that need a creation time use only rows whose time
parses.  Each report projects the few columns it needs before collapsing
copies, so wide free-text columns never reach a shuffle.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ingest as ing
from quarry.operators import relational as rel
from quarry.operators.frames import bind_columns, head_tail, ratio_column, tables_close, top_rows
from quarry.operators.positions import global_position, rank_small
from quarry.operators.tidy import cast_wide
from quarry.session import new_output_dir, read_table, shared_root
from quarry.sources.delimited import read_csv, verified_csv_export, write_csv

TOP_TYPES = 25          # complaint types shown in the city breakdowns
TOP_CITIES = 7          # busiest cities in the city breakdowns
TOP_PROFILE_TYPES = 5   # types in the hour-of-day profile
WINDOW_START = "2024-03-01 00:00:00"
WINDOW_END = "2024-03-08 00:00:00"
COMPARED_YEARS = (2023, 2024)
DELAY_EXTREMES = 100    # slowest and quickest requests reported
SAMPLE_SIZE = 1000
SAMPLE_SEED = 42


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "complaint_log")


def _requests(spark: SparkSession, data_dir: str, *cols: str, where: Column | None = None) -> DataFrame:
    """Requests (copies collapsed per id) projected to ``cols``.

    Copies are identical, so ``where`` filters the raw rows, before any shuffle.
    """
    raw = _raw(spark, data_dir)
    return rel.distinct_rows_per_key(raw if where is None else raw.where(where), "complaint_id", cols)


def _valid_requests(spark: SparkSession, data_dir: str, *cols: str, where: Column | None = None) -> DataFrame:
    """Requests with a parsable creation time, with ``created_ts`` and ``untimed``; ``where`` filters raw rows."""
    raw = _raw(spark, data_dir)
    raw = (raw if where is None else raw.where(where)).select("complaint_id", "created_date", "loaded_at", *cols)
    parsed = ing.with_parsed_stamp(raw).where(F.col("created_ts").isNotNull())
    picked = rel.collapse_copies(parsed.select("complaint_id", "created_ts", "loaded_at", *cols),
                                 "complaint_id", "loaded_at")
    return picked.withColumn("untimed", ing.untimed(F.col("created_ts")))


def _folded(col: str) -> Column:
    return F.lower(F.col(col))


def _store_dir(spark: SparkSession, data_dir: str) -> str:
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{shared_root(spark)}/complaint_requests-{tag}"


# ---------------------------------------------------------------- ingest


def complaint_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean request table: valid dates, one row per id; bad dates quarantined.

    Published under the shared folder at a path fixed by the input, so a rerun
    replaces it with the same content.
    """
    raw = spark.read.schema(ing.RAW_COMPLAINT_SCHEMA).parquet(f"{data_dir.rstrip('/')}/complaint_log.parquet")
    return ing.ingest(raw, _store_dir(spark, data_dir))


def complaint_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean request table as headered CSV and return it as read back."""
    return verified_csv_export(ing.clean_requests(_raw(spark, data_dir)), new_output_dir(spark, "complaint_csv"))


def complaint_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two slices of the requests in order of creation: the second quarter, and from the least id to the greatest."""
    clean = ing.clean_requests(_raw(spark, data_dir)).select("complaint_id", "created_ts", "complaint_type", "city")
    placed = global_position(clean, [F.col("created_ts"), F.col("complaint_id")]).select(
        "complaint_id", "pos", "created_ts", "complaint_type", "city")
    ends = placed.agg(F.count("*").alias("n"), F.min_by("pos", "complaint_id").alias("first"),
                      F.max_by("pos", "complaint_id").alias("last")).first()
    by_position = placed.where((F.col("pos") >= ends["n"] // 4) & (F.col("pos") < ends["n"] // 2))
    by_label = placed.where(F.col("pos").between(ends["first"], ends["last"]))
    return (by_position.select(F.lit("position").alias("slice"), "*")
            .union(by_label.select(F.lit("label").alias("slice"), "*")))


# ---------------------------------------------------------------- value reports


def distinct_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct agency codes, compared exactly."""
    return _raw(spark, data_dir).select("agency").distinct()


def city_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct city spellings raw and lower-cased (null counted once), and the gap."""
    city = F.col("city")
    counts = _raw(spark, data_dir).agg(
        rel.distinct_count_with_null(city).alias("n_raw"),
        rel.distinct_count_with_null(F.lower(city)).alias("n_folded"))
    return counts.select(F.col("n_raw").cast("long"), F.col("n_folded").cast("long"),
                         (F.col("n_raw") - F.col("n_folded")).cast("long").alias("gap"))


def type_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint types spelt in two or more casings."""
    return rel.case_variants(_raw(spark, data_dir), "complaint_type", "folded_type", "n_spellings")


def _type_counts(spark: SparkSession, data_dir: str, req: DataFrame | None = None) -> DataFrame:
    req = req if req is not None else _requests(spark, data_dir, "complaint_type")
    return rel.frequency(req, _folded("complaint_type"), "complaint_type", "freq")


def type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per lower-cased type, ranked by count then name."""
    ranked = global_position(_type_counts(spark, data_dir),
                             [F.col("freq").desc(), F.col("complaint_type").asc()], "pos")
    return ranked.select("complaint_type", "freq", (F.col("pos") + 1).cast("int").alias("rank"))


def _top_types(spark: SparkSession, data_dir: str, k: int, req: DataFrame | None = None) -> DataFrame:
    return rel.top_k(_type_counts(spark, data_dir, req),
                     [F.col("freq").desc(), F.col("complaint_type").asc()], k)


def noise_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per exact spelling of types mentioning 'noise' in any case."""
    noisy = _requests(spark, data_dir, "complaint_type", where=F.col("complaint_type").ilike("%noise%"))
    return rel.frequency(noisy, F.col("complaint_type"), "complaint_type", "n")


def _top_city_groups(spark: SparkSession, data_dir: str, k: int,
                     req: DataFrame | None = None) -> DataFrame:
    req = req if req is not None else _requests(spark, data_dir, "city")
    named = req.where(F.col("city").isNotNull() & (F.col("city") != F.lit("None")))
    groups = rel.frequency(named, _folded("city"), "folded_city", "n")
    return rel.top_k(groups, [F.col("n").desc(), F.col("folded_city").asc()], k)


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten cities with most requests, names grouped regardless of case."""
    top = _top_city_groups(spark, data_dir, 10)
    return top.select(F.upper("folded_city").alias("city"), "n", "rank")


def top_city_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent raw city values, the missing value ranked too."""
    req = _requests(spark, data_dir, "city")
    groups = rel.frequency(req, F.col("city"), "city", "n")
    return rel.top_k(groups, [F.col("n").desc(), F.col("city").asc_nulls_first()], 10)


def _type_city_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests projected to (type, city).

    The city and type breakdowns derive their top-k lists and their counts
    from this one frame, so the copy-collapsing shuffle runs once and its
    exchange is reused by every branch of the plan.
    """
    return _requests(spark, data_dir, "complaint_type", "city")


def _city_type_counts(spark: SparkSession, data_dir: str, req: DataFrame) -> DataFrame:
    cities = _top_city_groups(spark, data_dir, TOP_CITIES, req).select("folded_city")
    return (req.join(F.broadcast(cities), _folded("city") == F.col("folded_city"))
            .groupBy(F.upper("folded_city").alias("city"), _folded("complaint_type").alias("complaint_type"))
            .agg(F.count(F.lit(1)).alias("n")))


def top_city_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per (city, lower-cased type) within the seven busiest cities."""
    return _city_type_counts(spark, data_dir, _type_city_requests(spark, data_dir))


def type_city_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """For top types and busiest cities, each city's share of the type's total."""
    req = _type_city_requests(spark, data_dir)
    types = _top_types(spark, data_dir, TOP_TYPES, req).select(
        "complaint_type", F.col("freq").alias("type_total"))
    joined = _city_type_counts(spark, data_dir, req).join(F.broadcast(types), "complaint_type")
    return joined.select("complaint_type", "city", "n", "type_total",
                         (F.col("n") / F.col("type_total")).alias("share"))


def stacked_city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bottom and top of each top type's bar segment within each busy city."""
    req = _type_city_requests(spark, data_dir)
    types = _top_types(spark, data_dir, TOP_TYPES, req).select("complaint_type")
    counts = _city_type_counts(spark, data_dir, req).join(F.broadcast(types), "complaint_type")
    stacked = rel.running_bounds(counts, "city", "complaint_type", "n")
    return stacked.select("city", "complaint_type", "n", "bottom", "top")


def type_city_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of the top types in the seven busiest cities, one column per city by rank.

    ``cities`` names the columns, the same on every row.  A type has null where
    it has no request, and columns without a city are null.
    """
    req = _type_city_requests(spark, data_dir)
    ranked = _top_city_groups(spark, data_dir, TOP_CITIES, req).select(F.upper("folded_city").alias("city"), "rank")
    cities = [row["city"] for row in ranked.orderBy("rank").collect()]
    types = _top_types(spark, data_dir, TOP_TYPES, req).select("complaint_type")
    counts = _city_type_counts(spark, data_dir, req).join(F.broadcast(types), "complaint_type")
    columns = [f"city_{k + 1}" for k in range(TOP_CITIES)]
    wide = cast_wide(counts, "city", "n", cities, columns[:len(cities)])
    return wide.select("complaint_type", *(F.col(c) if c in wide.columns else F.lit(None).cast("long").alias(c)
                                           for c in columns),
                       F.array(*map(F.lit, cities)).cast("array<string>").alias("cities"))


def type_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per lower-cased type in two years side by side, with the change and the growth between them."""
    first, second = COMPARED_YEARS
    text = (F.col("created_date") >= str(first)) & (F.col("created_date") < str(second + 1))
    year = F.year("created_ts")
    counts = (_valid_requests(spark, data_dir, "complaint_type", where=text).where(year.between(first, second))
              .groupBy(_folded("complaint_type").alias("complaint_type"))
              .agg(F.count_if(year == first).alias(f"n_{first}"), F.count_if(year == second).alias(f"n_{second}")))
    change = F.col(f"n_{second}") - F.col(f"n_{first}")
    return ratio_column(counts.withColumn("change", change), "growth", "change", f"n_{first}")


SHARES_TOLERANCE = 1e-12  # largest share difference accepted between the report and its export


def shares_export_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the city-share report as CSV, read the files back and compare them with the report.

    Keys are (complaint type, city); counts must match exactly and shares
    within ``SHARES_TOLERANCE``.  One row: unmatched rows on each side,
    differing rows, the largest share difference and whether the copy is close.
    """
    report = type_city_shares(spark, data_dir)
    out = new_output_dir(spark, "type_city_shares_csv")
    write_csv(report, out)
    copy = read_csv(spark, out, report.schema)
    return tables_close(report, copy, ["complaint_type", "city"], SHARES_TOLERANCE)


# ---------------------------------------------------------------- time reports


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per two-digit hour of creation; untimed ones count in '00'."""
    req = _valid_requests(spark, data_dir)
    return rel.frequency(req, ing.hour_text(F.col("created_ts")), "hour", "n")


def untimed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with no recorded time of day, and all requests."""
    req = _valid_requests(spark, data_dir)
    return req.agg(F.count_if(F.col("untimed")).cast("long").alias("n_untimed"),
                   F.count(F.lit(1)).cast("long").alias("n_total"))


def noise_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of timed requests whose type mentions noise."""
    noise = F.col("complaint_type").ilike("%noise%")
    noisy = _valid_requests(spark, data_dir, "complaint_type", where=noise).where(~F.col("untimed"))
    return rel.frequency(noisy, ing.hour_text(F.col("created_ts")), "hour", "n")


def top_type_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-of-day counts and fractions of the five most frequent types (timed requests)."""
    req = (_valid_requests(spark, data_dir, "complaint_type").where(~F.col("untimed"))
           .select(_folded("complaint_type").alias("complaint_type"),
                   ing.hour_text(F.col("created_ts")).alias("hour")))
    totals = rel.frequency(req, F.col("complaint_type"), "complaint_type", "type_n")
    top = rel.top_k(totals, [F.col("type_n").desc(), F.col("complaint_type").asc()],
                    TOP_PROFILE_TYPES).select("complaint_type", "type_n")
    counts = (req.join(F.broadcast(top), "complaint_type")
              .groupBy("complaint_type", "hour", "type_n").agg(F.count(F.lit(1)).alias("n")))
    return counts.select("complaint_type", "hour", "n",
                         (F.col("n") / F.col("type_n")).alias("fraction"))


def complaints_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests created in [start, end), numbered by time then id."""
    # Valid creation texts sort as their times do, so the scan can prune by the text.
    text = (F.col("created_date") >= WINDOW_START) & (F.col("created_date") < WINDOW_END)
    req = _valid_requests(spark, data_dir, "complaint_type", "city", where=text)
    inside = req.where(rel.half_open("created_ts", WINDOW_START, WINDOW_END))
    numbered = global_position(
        inside.select("complaint_id", "created_ts", "complaint_type", "city"),
        [F.col("created_ts").asc(), F.col("complaint_id").asc()], "pos0")
    return numbered.select("complaint_id", "created_ts", "complaint_type", "city",
                           (F.col("pos0") + 1).alias("pos"))


# ---------------------------------------------------------------- picks


def _delay_extremes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The timed requests that took longest from creation to the store, and those that took least."""
    timed = _valid_requests(spark, data_dir, "agency").where(~F.col("untimed")).select(
        "complaint_id", "agency", (rel.ntz_micros(F.col("loaded_at")) - rel.ntz_micros(F.col("created_ts")))
        .alias("delay_us"))
    by_id = F.col("complaint_id").asc()
    return (rank_small(top_rows(timed, "delay_us", DELAY_EXTREMES, "complaint_id"), [F.desc("delay_us"), by_id], "pos"),
            rank_small(head_tail(timed, ["delay_us", "complaint_id"], DELAY_EXTREMES), [F.asc("delay_us"), by_id], "pos"))


def load_delay_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 slowest and the 100 quickest requests on their way to the store, numbered from the extreme."""
    slowest, quickest = (rows.select("pos", "complaint_id", "agency", "delay_us")
                         for rows in _delay_extremes(spark, data_dir))
    return slowest.select(F.lit("slowest").alias("side"), "*").union(
        quickest.select(F.lit("quickest").alias("side"), "*"))


def load_delay_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slowest and the quickest requests side by side by position, with the gap between their delays."""
    slowest, quickest = (rows.select("pos", F.col("complaint_id").alias(f"{side}_id"), F.col("delay_us").alias(f"{side}_us"))
                         for side, rows in zip(("slowest", "quickest"), _delay_extremes(spark, data_dir)))
    return bind_columns(slowest, quickest, "pos", [("gap_us", "slowest_us", "quickest_us")])


def agency_representative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency, the request with the least id."""
    req = _requests(spark, data_dir, "agency", "complaint_type", "city")
    best = rel.least_row_per_group(req, "agency", "complaint_id", ["complaint_type", "city"])
    return best.select("agency", "complaint_id", "complaint_type", "city")


def complaint_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable uniform sample of exactly 1000 requests without replacement."""
    req = _requests(spark, data_dir, "complaint_type")
    return rel.exact_sample(req, "complaint_id", SAMPLE_SIZE, SAMPLE_SEED).select(
        "complaint_id", "complaint_type")


AGENCY_TYPES = ("noise - street", "pothole", "heat/hot water")  # types compared across agencies

AGENCY_TYPE_COUNTS_QUERY = """
SELECT agency, lower(complaint_type) AS complaint_type, count(*) AS n
FROM requests
WHERE array_contains(:types, lower(complaint_type))
GROUP BY agency, lower(complaint_type)"""


def agency_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per agency for a chosen list of case-folded complaint types.

    Written as SQL text over a view of the requests, with the type list bound
    as an array parameter instead of pasted into the text.
    """
    from quarry.sources.sql import sql_query

    chosen = F.lower("complaint_type").isin(list(AGENCY_TYPES))
    req = _requests(spark, data_dir, "agency", "complaint_type", where=chosen)
    return sql_query(spark, AGENCY_TYPE_COUNTS_QUERY, {"requests": req}, {"types": list(AGENCY_TYPES)})


# ---------------------------------------------------------------- SQL stating the same results, for checking

_VALID_SQL = r"""
v AS (
  SELECT * FROM (
    SELECT *, CAST(try_strptime(created_date, '%Y-%m-%d %H:%M:%S.%g') AS TIMESTAMP) AS created_ts
    FROM complaint_log
    WHERE regexp_full_match(created_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}'))
  WHERE created_ts IS NOT NULL),
r AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY complaint_id ORDER BY loaded_at DESC,
           created_ts, agency, complaint_type, descriptor, city) AS rn FROM v)
  WHERE rn = 1)"""

_REQ_SQL = """
q AS (SELECT DISTINCT ON (complaint_id) * FROM complaint_log ORDER BY complaint_id)"""

COMPLAINT_INGEST_SQL = f"""
WITH {_VALID_SQL}
SELECT complaint_id, created_ts, strftime(created_ts, '%H:%M:%S.%f') = '00:00:00.000000' AS untimed,
       agency, complaint_type, descriptor, city, loaded_at
FROM r"""

COMPLAINT_SLICE_SQL = f"""
WITH c AS ({COMPLAINT_INGEST_SQL}),
p AS (SELECT complaint_id, row_number() OVER (ORDER BY created_ts, complaint_id) - 1 AS pos, created_ts,
             complaint_type, city, count(*) OVER () AS n FROM c),
e AS (SELECT arg_min(pos, complaint_id) AS first, arg_max(pos, complaint_id) AS last FROM p)
SELECT 'position' AS slice, * EXCLUDE n FROM p WHERE pos >= n // 4 AND pos < n // 2
UNION ALL SELECT 'label', p.* EXCLUDE n FROM p, e WHERE pos BETWEEN first AND last"""

LOAD_DELAY_EXTREMES_SQL = f"""
WITH c AS ({COMPLAINT_INGEST_SQL}),
d AS (SELECT complaint_id, agency, date_diff('microsecond', created_ts, loaded_at)::BIGINT AS delay_us
      FROM c WHERE NOT untimed),
p AS (SELECT *, row_number() OVER (ORDER BY delay_us DESC, complaint_id) AS slow,
             row_number() OVER (ORDER BY delay_us, complaint_id) AS quick FROM d)
SELECT 'slowest' AS side, slow::INT AS pos, complaint_id, agency, delay_us FROM p WHERE slow <= 100
UNION ALL SELECT 'quickest', quick::INT, complaint_id, agency, delay_us FROM p WHERE quick <= 100"""

LOAD_DELAY_PAIRS_SQL = f"""
WITH e AS ({LOAD_DELAY_EXTREMES_SQL})
SELECT a.pos, a.complaint_id AS slowest_id, a.delay_us AS slowest_us, b.complaint_id AS quickest_id,
       b.delay_us AS quickest_us, a.delay_us - b.delay_us AS gap_us
FROM e a JOIN e b ON a.pos = b.pos WHERE a.side = 'slowest' AND b.side = 'quickest'"""

TYPE_YEAR_CHANGE_SQL = f"""
WITH c AS ({COMPLAINT_INGEST_SQL}),
n AS (SELECT lower(complaint_type) AS complaint_type, count(*) FILTER (year(created_ts) = 2023) AS n_2023,
             count(*) FILTER (year(created_ts) = 2024) AS n_2024
      FROM c WHERE year(created_ts) IN (2023, 2024) GROUP BY 1)
SELECT *, n_2024 - n_2023 AS change, (n_2024 - n_2023) / nullif(n_2023, 0) AS growth FROM n"""

DISTINCT_AGENCIES_SQL = "SELECT DISTINCT agency FROM complaint_log"

CITY_DISTINCT_COUNTS_SQL = """
WITH c AS (
  SELECT (SELECT count(*) FROM (SELECT DISTINCT city FROM complaint_log)) AS n_raw,
         (SELECT count(*) FROM (SELECT DISTINCT lower(city) FROM complaint_log)) AS n_folded)
SELECT n_raw::BIGINT AS n_raw, n_folded::BIGINT AS n_folded, (n_raw - n_folded)::BIGINT AS gap FROM c"""

TYPE_CASE_VARIANTS_SQL = """
SELECT lower(complaint_type) AS folded_type, count(*)::BIGINT AS n_spellings
FROM (SELECT DISTINCT complaint_type FROM complaint_log)
GROUP BY 1 HAVING count(*) >= 2"""

TYPE_FREQUENCY_SQL = f"""
WITH {_REQ_SQL},
f AS (SELECT lower(complaint_type) AS complaint_type, count(*)::BIGINT AS freq FROM q GROUP BY 1)
SELECT complaint_type, freq,
       CAST(row_number() OVER (ORDER BY freq DESC, complaint_type) AS INTEGER) AS rank
FROM f"""

NOISE_TYPE_COUNTS_SQL = f"""
WITH {_REQ_SQL}
SELECT complaint_type, count(*)::BIGINT AS n FROM q
WHERE complaint_type ILIKE '%noise%' GROUP BY 1"""

TOP_CITIES_SQL = f"""
WITH {_REQ_SQL},
g AS (SELECT lower(city) AS fc, count(*)::BIGINT AS n FROM q
      WHERE city IS NOT NULL AND city <> 'None' GROUP BY 1)
SELECT upper(fc) AS city, n, CAST(row_number() OVER (ORDER BY n DESC, fc) AS INTEGER) AS rank
FROM g ORDER BY n DESC, fc LIMIT 10"""

TOP_CITY_VALUES_SQL = f"""
WITH {_REQ_SQL},
g AS (SELECT city, count(*)::BIGINT AS n FROM q GROUP BY 1)
SELECT city, n, CAST(row_number() OVER (ORDER BY n DESC, city ASC NULLS FIRST) AS INTEGER) AS rank
FROM g ORDER BY n DESC, city ASC NULLS FIRST LIMIT 10"""

_BUSY_CITIES_TOP_TYPES_SQL = """
c7 AS (SELECT lower(city) AS fc, count(*) AS n FROM q
       WHERE city IS NOT NULL AND city <> 'None' GROUP BY 1 ORDER BY n DESC, fc LIMIT 7),
t25 AS (SELECT lower(complaint_type) AS ft, count(*) AS type_total FROM q
        GROUP BY 1 ORDER BY type_total DESC, ft LIMIT 25),
ct AS (SELECT upper(c7.fc) AS city, lower(q.complaint_type) AS complaint_type, count(*)::BIGINT AS n
       FROM q JOIN c7 ON lower(q.city) = c7.fc GROUP BY 1, 2)"""

TOP_CITY_TYPE_COUNTS_SQL = f"""
WITH {_REQ_SQL}, {_BUSY_CITIES_TOP_TYPES_SQL}
SELECT city, complaint_type, n FROM ct"""

TYPE_CITY_SHARES_SQL = f"""
WITH {_REQ_SQL}, {_BUSY_CITIES_TOP_TYPES_SQL}
SELECT ct.complaint_type, ct.city, ct.n, t25.type_total::BIGINT AS type_total,
       ct.n / t25.type_total AS share
FROM ct JOIN t25 ON ct.complaint_type = t25.ft"""

TYPE_CITY_MATRIX_SQL = f"""
WITH s AS ({TYPE_CITY_SHARES_SQL}), c AS ({TOP_CITIES_SQL})
SELECT complaint_type, {", ".join(f"max(s.n) FILTER (c.rank = {k}) AS city_{k}" for k in range(1, 8))},
       (SELECT list(city ORDER BY rank) FROM c WHERE rank <= 7) AS cities
FROM s JOIN c USING (city) GROUP BY 1"""

STACKED_CITY_TOTALS_SQL = f"""
WITH {_REQ_SQL}, {_BUSY_CITIES_TOP_TYPES_SQL},
s AS (SELECT ct.* FROM ct JOIN t25 ON ct.complaint_type = t25.ft)
SELECT city, complaint_type, n,
       (coalesce(sum(n) OVER (PARTITION BY city ORDER BY complaint_type
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::BIGINT AS bottom,
       (coalesce(sum(n) OVER (PARTITION BY city ORDER BY complaint_type
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + n)::BIGINT AS top
FROM s"""

HOURLY_COUNTS_SQL = f"""
WITH {_VALID_SQL}
SELECT strftime(created_ts, '%H') AS hour, count(*)::BIGINT AS n FROM r GROUP BY 1"""

UNTIMED_COUNT_SQL = f"""
WITH {_VALID_SQL}
SELECT count(*) FILTER (WHERE strftime(created_ts, '%H:%M:%S.%f') = '00:00:00.000000')::BIGINT AS n_untimed,
       count(*)::BIGINT AS n_total FROM r"""

NOISE_BY_HOUR_SQL = f"""
WITH {_VALID_SQL}
SELECT strftime(created_ts, '%H') AS hour, count(*)::BIGINT AS n FROM r
WHERE complaint_type ILIKE '%noise%' AND strftime(created_ts, '%H:%M:%S.%f') <> '00:00:00.000000'
GROUP BY 1"""

TOP_TYPE_HOURLY_PROFILE_SQL = f"""
WITH {_VALID_SQL},
t AS (SELECT lower(complaint_type) AS complaint_type, strftime(created_ts, '%H') AS hour FROM r
      WHERE strftime(created_ts, '%H:%M:%S.%f') <> '00:00:00.000000'),
top AS (SELECT complaint_type, count(*) AS type_n FROM t GROUP BY 1
        ORDER BY type_n DESC, complaint_type LIMIT 5)
SELECT t.complaint_type, hour, count(*)::BIGINT AS n, count(*) / any_value(type_n) AS fraction
FROM t JOIN top USING (complaint_type) GROUP BY 1, 2"""

COMPLAINTS_IN_WINDOW_SQL = f"""
WITH {_VALID_SQL}
SELECT complaint_id, created_ts, complaint_type, city,
       row_number() OVER (ORDER BY created_ts, complaint_id)::BIGINT AS pos
FROM r WHERE created_ts >= TIMESTAMP '2024-03-01 00:00:00' AND created_ts < TIMESTAMP '2024-03-08 00:00:00'"""

AGENCY_REPRESENTATIVE_SQL = f"""
WITH {_REQ_SQL}
SELECT agency, complaint_id, complaint_type, city FROM (
  SELECT *, row_number() OVER (PARTITION BY agency ORDER BY complaint_id) AS rn FROM q)
WHERE rn = 1"""

AGENCY_TYPE_COUNTS_SQL = f"""
WITH {_REQ_SQL}
SELECT agency, lower(complaint_type) AS complaint_type, count(*)::BIGINT AS n FROM q
WHERE lower(complaint_type) IN ('noise - street', 'pothole', 'heat/hot water')
GROUP BY 1, 2"""

SHARES_EXPORT_CHECK_SQL = """
SELECT 0::BIGINT AS only_in_a, 0::BIGINT AS only_in_b, 0::BIGINT AS n_differ,
       0.0::DOUBLE AS max_abs_diff, true AS close"""
