"""Reshaping and set-operation jobs on the landed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlens.functions.text import normalize_text
from searchlens.operators import reshape, setops
from searchlens.plans.staging import RISING, STG_TOPICS_SQL, TOP, stage_related_topics
from searchlens.schemas import TABLE_SCHEMAS
from searchlens.sources.catalog import offer_folder
from searchlens.sources.fs import exists
from searchlens.sources.tables import read_table, table_path

LANDED_TABLES = ("trend_regions", "related_queries", "related_topics")
# Labels pivoted into columns by `pivot_results_type_counts`, matched exactly.
TOPIC_LABELS = ("top", "rising", "risig")


def star_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region columns except the country name and file, prefixed ``tr_``."""
    return reshape.star(read_table(spark, tables_dir, "trend_regions"),
                        exclude=["GEONAME", "source_file"], prefix="tr_")


def nullcheck_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Related queries with empty strings turned into NULL."""
    return reshape.nullcheck_table(read_table(spark, tables_dir, "related_queries"))


def unpivot_fetch_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch attempts as (run_id, kind, field_name, value) rows, values as text."""
    return reshape.unpivot(read_table(spark, tables_dir, "fetch_runs"),
                           exclude=["run_id", "kind"],
                           remove=["term_id", "geo", "date", "source_file"])


def group_by_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Related-query rows and best value per market, day and list type."""
    selected = read_table(spark, tables_dir, "related_queries").select(
        "geo", "date", "results_type", "value")
    return reshape.group_by_ordinal(selected, 3, F.count(F.lit(1)).alias("entries"),
                                    F.max("value").alias("max_value"))


def pivot_results_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Related-topic rows per market and day, one count column per list label."""
    out = reshape.pivot(read_table(spark, tables_dir, "related_topics"), ["geo", "date"],
                        "results_type", TOPIC_LABELS)
    return out.select("geo", "date", *[F.col(v).cast("long").alias(v) for v in TOPIC_LABELS])


# Kinds of related topics that have a column of their own; a title ends in " - " and its kind.
TOPIC_KINDS = ("Company", "Software", "Topic", "Book", "Mobile app", "Genre", "Website", "Profession", "Language", "Product")


def topic_kinds(topics: DataFrame, kinds: Sequence[str] = TOPIC_KINDS) -> DataFrame:
    """Staged topics per market and month: all entries, and those of each kind in a column named after it."""
    title = F.col("topic_title")
    kind = F.when(F.contains(title, F.lit(" - ")), normalize_text(F.substring_index(title, " - ", -1)))
    rows = topics.select("geo", F.trunc("date", "month").alias("month"), kind.alias("kind"))
    return reshape.pivot(rows, ["geo", "month"], "kind", [kind.lower() for kind in kinds], quote_identifiers=False,
                         also=[F.count("*").alias("entries")])


def topic_kinds_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What people look for around the terms, by market and month."""
    return topic_kinds(stage_related_topics(read_table(spark, tables_dir, "related_topics")))


def category_choices(spark: SparkSession, tables_dir: str, default: Sequence[str] = ("Topic",)) -> DataFrame:
    """Categories to offer for a new term, most recently tracked first; ``default`` while there are no terms."""
    known = exists(spark, table_path(tables_dir, "tracked_terms"))
    terms = read_table(spark, tables_dir, "tracked_terms") if known else spark.createDataFrame([], TABLE_SCHEMAS["tracked_terms"])
    values = reshape.column_values(terms, "category", order_by=F.max("added_on"), order_name="last_added", default=default)
    # One row per category, in order: numbering them in one task is no burden.
    return values.withColumn("at", F.monotonically_increasing_id()).select(
        F.row_number().over(Window.orderBy("at")).cast("long").alias("position"), "category", "last_added")


def column_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct topic-list labels with row counts, most frequent first."""
    return reshape.column_values(read_table(spark, tables_dir, "related_topics"), "results_type")


def union_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three landed tables stacked by column name, each row labelled with its table."""
    return setops.union_relations([(name, read_table(spark, tables_dir, name))
                                   for name in LANDED_TABLES])


# Database of the landed tables as they were delivered; all runs share it.
SOURCE_DATABASE = "delivered"


def register_landed_tables(spark: SparkSession, tables_dir: str, database: str = SOURCE_DATABASE) -> str:
    """Register the landed tables of a folder as external tables of one catalog schema."""
    for name in LANDED_TABLES:
        offer_folder(spark, f"{database}.{name}", table_path(tables_dir, name), TABLE_SCHEMAS[name])
    return database


def union_by_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog tables named like 'RELATED%' stacked by name, labelled with their names."""
    database = register_landed_tables(spark, tables_dir)
    return setops.union_by_pattern(spark, database, "RELATED%")


def _list_entries(related_queries: DataFrame, label: str) -> DataFrame:
    return (related_queries.filter(F.col("results_type") == label)
            .select("geo", "search_term", "query"))


def except_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries that rose for a market and term but never made its top list."""
    queries = read_table(spark, tables_dir, "related_queries")
    return setops.except_distinct(_list_entries(queries, RISING), _list_entries(queries, TOP))


def intersect_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries that were both rising and top for a market and term."""
    queries = read_table(spark, tables_dir, "related_queries")
    return setops.intersect_distinct(_list_entries(queries, RISING), _list_entries(queries, TOP))


# --- reference SQL (DuckDB) over the landed tables ---------------------------------------

STAR_SELECT_SQL = """
SELECT geoCode AS tr_geoCode, value AS tr_value, date AS tr_date, hl AS tr_hl,
       search_term AS tr_search_term, loaded_at AS tr_loaded_at FROM trend_regions
"""
NULLCHECK_TABLE_SQL = """
SELECT nullif(query, '') AS query, value, nullif(results_type, '') AS results_type, date,
       nullif(geo, '') AS geo, nullif(search_term, '') AS search_term,
       nullif(source_file, '') AS source_file, loaded_at
FROM related_queries
"""
UNPIVOT_SQL = """
WITH t AS (
  SELECT run_id, kind, CAST(try_number AS VARCHAR) AS try_number, state,
         regexp_replace(regexp_replace(strftime(started_at, '%Y-%m-%d %H:%M:%S.%f'),
                                       '0+$', ''), '\\.$', '') AS started_at,
         regexp_replace(regexp_replace(strftime(ended_at, '%Y-%m-%d %H:%M:%S.%f'),
                                       '0+$', ''), '\\.$', '') AS ended_at
  FROM fetch_runs)
SELECT run_id, kind, 'try_number' AS field_name, try_number AS value FROM t
UNION ALL SELECT run_id, kind, 'state', state FROM t
UNION ALL SELECT run_id, kind, 'started_at', started_at FROM t
UNION ALL SELECT run_id, kind, 'ended_at', ended_at FROM t
"""
GROUP_BY_ORDINAL_SQL = """
SELECT geo, date, results_type, count(*) AS entries, max(value) AS max_value
FROM related_queries GROUP BY 1, 2, 3
"""
PIVOT_RESULTS_TYPE_COUNTS_SQL = """
SELECT geo, date,
       CAST(sum(CASE WHEN results_type = 'top' THEN 1 ELSE 0 END) AS BIGINT) AS top,
       CAST(sum(CASE WHEN results_type = 'rising' THEN 1 ELSE 0 END) AS BIGINT) AS rising,
       CAST(sum(CASE WHEN results_type = 'risig' THEN 1 ELSE 0 END) AS BIGINT) AS risig
FROM related_topics GROUP BY geo, date
"""
COLUMN_VALUES_SQL = """
SELECT results_type, count(*) AS rows FROM related_topics GROUP BY results_type
ORDER BY rows DESC, results_type ASC NULLS LAST
"""
UNION_RELATIONS_SQL = """
SELECT 'trend_regions' AS _source_relation, geoName, geoCode, value, date, hl, search_term,
       source_file, loaded_at, NULL::VARCHAR AS query, NULL::VARCHAR AS results_type,
       NULL::VARCHAR AS geo, NULL::VARCHAR AS topic_title FROM trend_regions
UNION ALL
SELECT 'related_queries', NULL, NULL, value, date, NULL, search_term, source_file, loaded_at,
       query, results_type, geo, NULL FROM related_queries
UNION ALL
SELECT 'related_topics', NULL, NULL, value, date, NULL, search_term, source_file, loaded_at,
       NULL, results_type, geo, topic_title FROM related_topics
"""
UNION_BY_PATTERN_SQL = """
SELECT 'related_queries' AS _source_relation, query, value, results_type, date, geo,
       search_term, source_file, loaded_at, NULL::VARCHAR AS topic_title FROM related_queries
UNION ALL
SELECT 'related_topics', NULL, value, results_type, date, geo, search_term, source_file,
       loaded_at, topic_title FROM related_topics
"""
EXCEPT_DISTINCT_SQL = """
SELECT geo, search_term, query FROM related_queries WHERE results_type = 'rising'
EXCEPT
SELECT geo, search_term, query FROM related_queries WHERE results_type = 'top'
"""
INTERSECT_DISTINCT_SQL = """
SELECT geo, search_term, query FROM related_queries WHERE results_type = 'rising'
INTERSECT
SELECT geo, search_term, query FROM related_queries WHERE results_type = 'top'
"""
TOPIC_KINDS_MONTHLY_SQL = f"""
WITH kinds AS (SELECT geo, date_trunc('month', date)::DATE AS month, CASE WHEN contains(topic_title, ' - ') THEN
  lower(trim(regexp_replace(list_last(string_split(topic_title, ' - ')), '\\s+', ' ', 'g'))) END AS kind FROM ({STG_TOPICS_SQL}))
SELECT geo, month, count(*) AS entries,
  {", ".join(f"count(*) FILTER (kind = '{kind.lower()}') AS {reshape.slug(kind)}" for kind in TOPIC_KINDS)}
FROM kinds GROUP BY geo, month
"""
CATEGORY_CHOICES_SQL = """
SELECT row_number() OVER (ORDER BY last_added DESC, category ASC NULLS LAST) AS position, category, last_added
FROM (SELECT category, max(added_on) AS last_added FROM tracked_terms GROUP BY category)
"""
