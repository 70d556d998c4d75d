"""Table jobs that derive columns: text, keys, casts, calendar, boundaries, numbers, URLs.

Each is a single projection or a partial-then-final aggregate of built-in
expressions, so it runs in whole-stage codegen without Python workers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.dates import (
    add_units,
    boundaries_crossed,
    month_start,
    parse_day,
    period_end,
    week_start,
)
from searchlens.functions.keys import bool_to_text, surrogate_key
from searchlens.functions.numeric import haversine, safe_add, width_bucket
from searchlens.functions.text import first_word, url_host, url_parameter, url_path
from searchlens.sources.tables import read_table

# Units reported by `datediff_boundaries`, with their output column names.
BOUNDARY_UNITS = (("second", "seconds"), ("minute", "minutes"), ("hour", "hours"),
                  ("day", "days"), ("week", "weeks"), ("month", "months"), ("year", "years"))
# Topic-list labels counted by `numeric_columns`.
TOPIC_LABELS = (("top", "top_rows"), ("rising", "rising_rows"), ("risig", "risig_rows"))
# Explore-link parameters split out by `url_columns`.
URL_PARAMETERS = (("q", "param_q"), ("geo", "param_geo"), ("hl", "param_hl"))


def string_columns(related_queries: DataFrame) -> DataFrame:
    q = F.col("query")
    return related_queries.select(
        "query", "geo", "search_term",
        F.length(q).alias("query_chars"),
        F.position(F.col("search_term"), q).alias("term_pos"),
        F.replace(q, F.lit(" "), F.lit("-")).alias("query_dashed"),
        F.right(q, F.lit(3)).alias("last_three"),
        first_word(q).alias("first_word"),
        F.concat(F.col("geo"), F.lit(":"), q).alias("geo_query"))


def string_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, term position, dashes, last three characters, first word, labelled text."""
    return string_columns(read_table(spark, tables_dir, "related_queries"))


def entry_keys(related_queries: DataFrame) -> DataFrame:
    fields = ["date", "geo", "search_term", "results_type", "query"]
    return related_queries.select(surrogate_key(*fields).alias("entry_key"), *fields)


def surrogate_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable hashed key per related-query list entry."""
    return entry_keys(read_table(spark, tables_dir, "related_queries"))


def cast_region_fields(trend_regions: DataFrame) -> DataFrame:
    return trend_regions.select(
        "source_file", "geoCode", "date",
        parse_day("date").alias("day"),
        F.col("value").cast("string").alias("value_text"),
        bool_to_text(F.col("value") == 100).alias("is_peak_text"))


def cast_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region fields converted without failing: day as date, value and peak flag as text."""
    return cast_region_fields(read_table(spark, tables_dir, "trend_regions"))


def calendar_fields(fetch_runs: DataFrame) -> DataFrame:
    ts = F.col("started_at")
    return fetch_runs.select(
        "run_id", "started_at",
        week_start(ts).alias("week_start"),
        month_start(ts).cast("timestamp_ntz").alias("month_start"),
        add_units("day", 90, ts).alias("plus_90_days"),
        add_units("month", 1, ts).alias("plus_1_month"),
        period_end("month", ts).alias("month_end"),
        period_end("quarter", ts).alias("quarter_end"))


def calendar_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar fields of each fetch attempt's start."""
    return calendar_fields(read_table(spark, tables_dir, "fetch_runs"))


def boundary_counts(fetch_runs: DataFrame) -> DataFrame:
    return fetch_runs.select(
        "run_id", *[boundaries_crossed(unit, "started_at", "ended_at").alias(name)
                    for unit, name in BOUNDARY_UNITS])


def datediff_boundaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit boundaries each fetch attempt crossed between start and end."""
    return boundary_counts(read_table(spark, tables_dir, "fetch_runs"))


def label_counts(related_topics: DataFrame) -> DataFrame:
    """Rows per label per (geo, date); NULL when a label is absent; null-safe total."""
    label = F.col("results_type")
    counts = related_topics.groupBy("geo", "date").agg(
        *[F.sum(F.when(label == value, F.lit(1))).cast("long").alias(name)
          for value, name in TOPIC_LABELS])
    names = [name for _, name in TOPIC_LABELS]
    return counts.withColumn("total", safe_add(*names).cast("long"))


def numeric_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market and day, topic rows per label and their null-safe total."""
    return label_counts(read_table(spark, tables_dir, "related_topics"))


def interest_histogram(trend_regions: DataFrame, buckets: int = 10) -> DataFrame:
    return (trend_regions.filter(F.col("value").isNotNull())
            .groupBy(width_bucket("value", 0, 100, buckets).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows")))


def width_bucket_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of region interest in ten equal-width buckets over [0, 100)."""
    return interest_histogram(read_table(spark, tables_dir, "trend_regions"))


def home_distances(markets: DataFrame, countries: DataFrame) -> DataFrame:
    """Distance in km from each market's home country to every country.

    Every pair is wanted, of two reference tables whose size doesn't grow with the landed data.
    """
    homes = markets.join(countries, markets["geo"] == countries["geo_code"]).select(
        markets["geo"], countries["lat"].alias("home_lat"), countries["lon"].alias("home_lon"))
    return countries.crossJoin(homes).select(
        "geo", "geo_code", haversine("home_lat", "home_lon", "lat", "lon", unit="km").alias("distance_km"))


def haversine_distance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle distance from each market's home country to every listed country."""
    return home_distances(read_table(spark, tables_dir, "markets"),
                          read_table(spark, tables_dir, "countries"))


def explore_url_parts(tracked_terms: DataFrame) -> DataFrame:
    url = F.col("explore_url")
    return tracked_terms.select(
        "term_id", "explore_url", url_host(url).alias("host"), url_path(url).alias("path"),
        *[url_parameter(url, name).alias(alias) for name, alias in URL_PARAMETERS])


def url_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tracked term's explore link split into host, path and parameters."""
    return explore_url_parts(read_table(spark, tables_dir, "tracked_terms"))


# --- reference SQL (DuckDB) over the landed tables ---------------------------------------

STRING_COLUMNS_SQL = """
SELECT query, geo, search_term, CAST(length(query) AS INTEGER) AS query_chars,
       CAST(position(search_term IN query) AS INTEGER) AS term_pos,
       replace(query, ' ', '-') AS query_dashed, right(query, 3) AS last_three,
       split_part(query, ' ', 1) AS first_word, geo || ':' || query AS geo_query
FROM related_queries
"""
SURROGATE_KEY_SQL = """
SELECT md5(concat_ws('-', coalesce(CAST(date AS VARCHAR), ''), coalesce(geo, ''),
                     coalesce(search_term, ''), coalesce(results_type, ''),
                     coalesce(query, ''))) AS entry_key,
       date, geo, search_term, results_type, query
FROM related_queries
"""
CAST_COLUMNS_SQL = """
SELECT source_file, geoCode, date,
       CASE WHEN regexp_full_match(CAST(date AS VARCHAR), '[0-9]{8}')
            THEN try_strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE END AS day,
       CAST(value AS VARCHAR) AS value_text,
       CASE WHEN value IS NULL THEN NULL WHEN value = 100 THEN 'true' ELSE 'false' END
         AS is_peak_text
FROM trend_regions
"""
CALENDAR_COLUMNS_SQL = """
SELECT run_id, started_at,
       CAST(CAST(started_at AS DATE) - CAST(dayofweek(started_at) AS INTEGER) AS TIMESTAMP)
         AS week_start,
       date_trunc('month', started_at)::TIMESTAMP AS month_start,
       started_at + INTERVAL 90 DAY AS plus_90_days,
       started_at + INTERVAL 1 MONTH AS plus_1_month,
       last_day(started_at) AS month_end,
       CAST(date_trunc('quarter', started_at) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE)
         AS quarter_end
FROM fetch_runs
"""
DATEDIFF_BOUNDARIES_SQL = """
WITH u AS (
  SELECT run_id,
    CAST(started_at AS DATE) - DATE '1970-01-01' AS d1, CAST(ended_at AS DATE) - DATE '1970-01-01' AS d2,
    started_at AS a, ended_at AS b FROM fetch_runs)
SELECT run_id,
  (d2 * 86400 + hour(b) * 3600 + minute(b) * 60 + second(b))
    - (d1 * 86400 + hour(a) * 3600 + minute(a) * 60 + second(a)) AS seconds,
  (d2 * 1440 + hour(b) * 60 + minute(b)) - (d1 * 1440 + hour(a) * 60 + minute(a)) AS minutes,
  (d2 * 24 + hour(b)) - (d1 * 24 + hour(a)) AS hours,
  d2 - d1 AS days,
  floor((d2 - 3) / 7) - floor((d1 - 3) / 7) AS weeks,
  (year(b) * 12 + month(b)) - (year(a) * 12 + month(a)) AS months,
  year(b) - year(a) AS years
FROM u
"""
NUMERIC_COLUMNS_SQL = """
WITH c AS (
  SELECT geo, date,
    sum(CASE WHEN results_type = 'top' THEN 1 END) AS top_rows,
    sum(CASE WHEN results_type = 'rising' THEN 1 END) AS rising_rows,
    sum(CASE WHEN results_type = 'risig' THEN 1 END) AS risig_rows
  FROM related_topics GROUP BY geo, date)
SELECT geo, date, top_rows, rising_rows, risig_rows,
       coalesce(top_rows, 0) + coalesce(rising_rows, 0) + coalesce(risig_rows, 0) AS total
FROM c
"""
WIDTH_BUCKET_HISTOGRAM_SQL = """
SELECT CASE WHEN value < 0 THEN 0 WHEN value >= 100 THEN 11
            ELSE CAST(floor(value / 10) AS BIGINT) + 1 END AS bucket,
       count(*) AS rows
FROM trend_regions WHERE value IS NOT NULL GROUP BY 1
"""
HAVERSINE_DISTANCE_SQL = """
WITH h AS (SELECT m.geo, c.lat AS lat1, c.lon AS lon1 FROM markets m
           JOIN countries c ON c.geo_code = m.geo),
p AS (SELECT h.geo, c.geo_code, radians(h.lat1) AS p1, radians(c.lat) AS p2,
             radians(c.lat) - radians(h.lat1) AS dlat, radians(c.lon) - radians(h.lon1) AS dlon
      FROM h, countries c)
SELECT geo, geo_code,
       2 * 3961 * asin(least(1, sqrt(pow(sin(dlat / 2), 2)
                                     + cos(p1) * cos(p2) * pow(sin(dlon / 2), 2)))) * 1.60934
         AS distance_km
FROM p
"""
URL_COLUMNS_SQL = """
WITH s AS (
  SELECT term_id, explore_url,
    replace(replace(replace(explore_url, 'android-app://', ''), 'http://', ''), 'https://', '')
      AS host_src,
    replace(replace(explore_url, 'http://', ''), 'https://', '') AS path_src
  FROM tracked_terms)
SELECT term_id, explore_url,
  split_part(split_part(host_src, '/', 1), '?', 1) AS host,
  CASE WHEN strpos(path_src, '/') > 0
         THEN split_part(substr(path_src, strpos(path_src, '/') + 1), '?', 1)
       WHEN strpos(path_src, '?') > 0 THEN ''
       ELSE path_src END AS path,
  nullif(regexp_extract(explore_url, '^(?s:.*?)q=([^&]*)', 1), '') AS param_q,
  nullif(regexp_extract(explore_url, '^(?s:.*?)geo=([^&]*)', 1), '') AS param_geo,
  nullif(regexp_extract(explore_url, '^(?s:.*?)hl=([^&]*)', 1), '') AS param_hl
FROM s
"""
