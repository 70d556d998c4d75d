"""Staging: the current landing of each file, a parsed day and a rank per list.

Each staged table keeps every row of the current landings whose day is a real
calendar day and numbers it within its list:

* region interest: per (hl, search_term, date), by value, then country code;
* related queries / topics: per (geo, search_term, date, results_type), by
  value, then the item text.

Values rank descending with NULL last; remaining ties go to the source file,
so ranks are 1..n without gaps or repeats.  Topics landed under the misspelled
rising label ``risig`` are repaired to ``rising`` before ranking, so rising
topic leaderboards are not empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.dates import parse_day
from searchlens.operators.ranking import current_landings, rank_within
from searchlens.sources.tables import read_table

# The rising label as the fetcher wrote it for most of the span, and its repair.
MISSPELLED_RISING = "risig"
RISING = "rising"
TOP = "top"


def _current(rows: DataFrame, deduplicated: bool) -> DataFrame:
    """The current landings, unless the rows already are (as the raw zone's are)."""
    return rows if deduplicated else current_landings(rows)


def stage_region_interest(trend_regions: DataFrame, deduplicated: bool = False) -> DataFrame:
    """date, geoCode, value, hl, search_term, rank.

    ``deduplicated`` says the rows are already current landings, each once
    (true of the raw zone), which skips the de-duplication and its shuffle.
    """
    rows = (_current(trend_regions, deduplicated)
            .select(parse_day("date").alias("date"), "geoCode", "value", "hl",
                    "search_term", "source_file")
            .filter(F.col("date").isNotNull()))
    ranked = rank_within(rows, ["hl", "search_term", "date"],
                         [F.col("value").desc_nulls_last(), F.col("geoCode").asc(),
                          F.col("source_file").asc()])
    return ranked.select("date", "geoCode", "value", "hl", "search_term", "rank")


def _stage_related(related: DataFrame, item_col: str, results_type,
                   deduplicated: bool = False) -> DataFrame:
    rows = (_current(related, deduplicated)
            .select(parse_day("date").alias("date"), "geo", "search_term", item_col,
                    "value", results_type.alias("results_type"), "source_file")
            .filter(F.col("date").isNotNull()))
    ranked = rank_within(rows, ["geo", "search_term", "date", "results_type"],
                         [F.col("value").desc_nulls_last(), F.col(item_col).asc(),
                          F.col("source_file").asc()])
    return ranked.select("date", "geo", "search_term", item_col, "value", "results_type", "rank")


def stage_related_queries(related_queries: DataFrame, deduplicated: bool = False) -> DataFrame:
    """date, geo, search_term, query, value, results_type, rank."""
    return _stage_related(related_queries, "query", F.col("results_type"), deduplicated)


def repaired_results_type(c="results_type"):
    """The list label with the misspelled rising label repaired."""
    label = F.col(c) if isinstance(c, str) else c
    return F.when(label == MISSPELLED_RISING, F.lit(RISING)).otherwise(label)


def stage_related_topics(related_topics: DataFrame, repair_rising: bool = True,
                         deduplicated: bool = False) -> DataFrame:
    """date, geo, search_term, topic_title, value, results_type, rank.

    With ``repair_rising=False`` the landed label is kept, which leaves the
    rising topic leaderboard empty for the days landed under ``risig``.
    """
    label = repaired_results_type() if repair_rising else F.col("results_type")
    return _stage_related(related_topics, "topic_title", label, deduplicated)


def stg_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged region interest of a tables folder."""
    return stage_region_interest(read_table(spark, tables_dir, "trend_regions"))


def stg_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged related queries of a tables folder."""
    return stage_related_queries(read_table(spark, tables_dir, "related_queries"))


def stg_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged related topics of a tables folder."""
    return stage_related_topics(read_table(spark, tables_dir, "related_topics"))


def register_staging_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Name the three staged tables as temporary views for SQL users.

    The views are lazy: each query over them plans the staging afresh, so
    filters on day, language or market reach the scan.
    """
    views = {"stg_trends": stg_trends, "stg_queries": stg_queries, "stg_topics": stg_topics}
    for name, job in views.items():
        job(spark, tables_dir).createOrReplaceTempView(name)
    return list(views)


# Reference SQL (DuckDB) for the staged tables, used to test the jobs above.
CURRENT_LANDINGS_SQL = """
SELECT DISTINCT t.* FROM {table} t
JOIN (SELECT source_file, max(loaded_at) AS latest FROM {table} GROUP BY source_file) l
  ON t.source_file = l.source_file AND t.loaded_at = l.latest
"""

STG_TRENDS_SQL = f"""
WITH cur AS ({CURRENT_LANDINGS_SQL.format(table='trend_regions')}),
parsed AS (
  SELECT try_strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS day, * FROM cur
  WHERE regexp_full_match(CAST(date AS VARCHAR), '[0-9]{{8}}'))
SELECT day AS date, geoCode, value, hl, search_term,
  row_number() OVER (PARTITION BY hl, search_term, day
                     ORDER BY value DESC NULLS LAST, geoCode, source_file) AS rank
FROM parsed WHERE day IS NOT NULL
"""

STG_QUERIES_SQL = f"""
WITH cur AS ({CURRENT_LANDINGS_SQL.format(table='related_queries')}),
parsed AS (
  SELECT try_strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS day, * FROM cur
  WHERE regexp_full_match(CAST(date AS VARCHAR), '[0-9]{{8}}'))
SELECT day AS date, geo, search_term, query, value, results_type,
  row_number() OVER (PARTITION BY geo, search_term, day, results_type
                     ORDER BY value DESC NULLS LAST, query, source_file) AS rank
FROM parsed WHERE day IS NOT NULL
"""

STG_TOPICS_SQL = f"""
WITH cur AS ({CURRENT_LANDINGS_SQL.format(table='related_topics')}),
parsed AS (
  SELECT try_strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS day,
         CASE WHEN results_type = 'risig' THEN 'rising' ELSE results_type END AS label, *
  FROM cur WHERE regexp_full_match(CAST(date AS VARCHAR), '[0-9]{{8}}'))
SELECT day AS date, geo, search_term, topic_title, value, label AS results_type,
  row_number() OVER (PARTITION BY geo, search_term, day, label
                     ORDER BY value DESC NULLS LAST, topic_title, source_file) AS rank
FROM parsed WHERE day IS NOT NULL
"""
