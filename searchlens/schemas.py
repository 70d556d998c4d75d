"""Declared schemas of the landed and lookup tables.

Every read uses one of these, so no job depends on schema inference: a `date`
written as text stays a bigint, the country code `NA` stays a string, and
landing times are wall-clock UTC timestamps without a zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TREND_REGIONS = _struct(
    ("geoName", StringType()),
    ("geoCode", StringType()),
    ("value", LongType()),
    ("date", LongType()),
    ("hl", StringType()),
    ("search_term", StringType()),
    ("source_file", StringType()),
    ("loaded_at", TimestampNTZType()),
)

RELATED_QUERIES = _struct(
    ("query", StringType()),
    ("value", LongType()),
    ("results_type", StringType()),
    ("date", LongType()),
    ("geo", StringType()),
    ("search_term", StringType()),
    ("source_file", StringType()),
    ("loaded_at", TimestampNTZType()),
)

RELATED_TOPICS = _struct(
    ("topic_title", StringType()),
    ("value", LongType()),
    ("results_type", StringType()),
    ("date", LongType()),
    ("geo", StringType()),
    ("search_term", StringType()),
    ("source_file", StringType()),
    ("loaded_at", TimestampNTZType()),
)

MARKETS = _struct(
    ("geo", StringType()),
    ("hl", StringType()),
    ("search_term", StringType()),
)

COUNTRIES = _struct(
    ("geo_code", StringType()),
    ("geo_name", StringType()),
    ("continent", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
)

TRACKED_TERMS = _struct(
    ("term_id", LongType()),
    ("geo", StringType()),
    ("search_term", StringType()),
    ("category", StringType()),
    ("added_on", DateType()),
    ("retired_on", DateType()),
    ("explore_url", StringType()),
)

FETCH_RUNS = _struct(
    ("run_id", LongType()),
    ("term_id", LongType()),
    ("geo", StringType()),
    ("kind", StringType()),
    ("date", LongType()),
    ("try_number", IntegerType()),
    ("state", StringType()),
    ("started_at", TimestampNTZType()),
    ("ended_at", TimestampNTZType()),
    ("source_file", StringType()),
)

# Raw landing files: one row per landed file, with its whole text.
LANDING_FILES = _struct(
    ("source_file", StringType()),
    ("loaded_at", TimestampNTZType()),
    ("content", StringType()),
)

# The three landed kinds: table name, schema and the column holding the list item.
LANDED_KINDS: dict[str, tuple[str, StructType, str]] = {
    "trends": ("trend_regions", TREND_REGIONS, "geoCode"),
    "related_queries": ("related_queries", RELATED_QUERIES, "query"),
    "related_topics": ("related_topics", RELATED_TOPICS, "topic_title"),
}

TABLE_SCHEMAS: dict[str, StructType] = {
    "trend_regions": TREND_REGIONS,
    "related_queries": RELATED_QUERIES,
    "related_topics": RELATED_TOPICS,
    "markets": MARKETS,
    "countries": COUNTRIES,
    "tracked_terms": TRACKED_TERMS,
    "fetch_runs": FETCH_RUNS,
    "landing_files": LANDING_FILES,
}

# Shape of the long-form leaderboard union shared by backfill, daily and
# incremental refreshes.
LEADERBOARD_LONG = _struct(
    ("board", StringType()),
    ("date", DateType()),
    ("hl", StringType()),
    ("search_term", StringType()),
    ("item", StringType()),
    ("value", LongType()),
    ("rank", LongType()),
)
