"""Data-quality checks on the landed tables, and the suite that runs them in one job.

Run the suite from the command line to gate a pipeline run:

    python -m searchlens.plans.checks TABLES_DIR OUTPUT_DIR

It stores each check's failing rows under OUTPUT_DIR/<check>/, prints the
summary and exits with status 1 when any check fails.
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.dates import parse_day
from searchlens.operators import quality
from searchlens.plans.staging import MISSPELLED_RISING, TOP
from searchlens.schemas import LANDED_KINDS
from searchlens.session import run_concurrently, run_dir
from searchlens.sources import raw_zone
from searchlens.sources.tables import read_table

# Check time of the recency check (in place of "now", so results can be compared).
RECENCY_AS_OF = dt.datetime(2025, 1, 10)
# Upper bound of a tracking period that is still open.
OPEN_PERIOD_END = dt.date(2025, 1, 1)
# Labels that must not appear in the topic table's list-type column.
FORBIDDEN_TOPIC_LABELS = ("risig", "Top", "RISING")
# The list labels of the related tables.
LIST_LABELS = ("top", "rising")
# The country code that holds the largest share of region rows.
HOT_COUNTRY = "US"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def dq_accepted_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-list related-query rows whose value lies outside 0..100."""
    return quality.accepted_range(_t(spark, tables_dir, "related_queries"), "value", 0, 100,
                                  where=F.col("results_type") == "top")


def dq_at_least_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fails when no region row carries a country name."""
    return quality.at_least_one(_t(spark, tables_dir, "trend_regions"), "geoName")


def dq_cardinality_equality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day row counts that differ between related queries and related topics."""
    return quality.cardinality_equality(_t(spark, tables_dir, "related_queries"), "date",
                                        _t(spark, tables_dir, "related_topics"), "date")


def dq_equal_rowcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of related queries and related topics; always one row."""
    return quality.equal_rowcount(_t(spark, tables_dir, "related_queries"),
                                  _t(spark, tables_dir, "related_topics"))


def dq_equality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked term ids never fetched, and fetched term ids never tracked."""
    return quality.equality(_t(spark, tables_dir, "tracked_terms"),
                            _t(spark, tables_dir, "fetch_runs"), ["term_id"])


def dq_expression_is_true(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished fetch attempts that end before they start."""
    return quality.expression_is_true(_t(spark, tables_dir, "fetch_runs"),
                                      F.col("ended_at") >= F.col("started_at"),
                                      condition=F.col("state") != "running")


def dq_fewer_rows_than(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Related topics must have fewer rows than region interest; always one row."""
    return quality.fewer_rows_than(_t(spark, tables_dir, "related_topics"),
                                   _t(spark, tables_dir, "trend_regions"))


def dq_mutually_exclusive_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked terms whose tracking periods overlap another period of the same text."""
    upper = F.coalesce(F.col("retired_on"), F.lit(OPEN_PERIOD_END))
    return quality.mutually_exclusive_ranges(_t(spark, tables_dir, "tracked_terms"),
                                             F.col("added_on"), upper,
                                             partition_by="search_term")


def dq_not_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forbidden list labels present in the topic table, such as the misspelled one."""
    return quality.not_accepted_values(_t(spark, tables_dir, "related_topics"), "results_type",
                                       FORBIDDEN_TOPIC_LABELS)


def dq_not_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fails when region interest holds a single host language."""
    return quality.not_constant(_t(spark, tables_dir, "trend_regions"), "hl")


def dq_not_null_proportion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fails when under 99.9% of region rows carry a value."""
    return quality.not_null_proportion(_t(spark, tables_dir, "trend_regions"), "value",
                                       0.999, 1.0)


def dq_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fails when the newest fetch attempt started more than two days before the check."""
    return quality.recency(_t(spark, tables_dir, "fetch_runs"), "started_at", "day", 2,
                           RECENCY_AS_OF)


def dq_relationships_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful fetch attempts whose term is not among the active tracked terms."""
    return quality.relationships_where(_t(spark, tables_dir, "fetch_runs"), "term_id",
                                       _t(spark, tables_dir, "tracked_terms"), "term_id",
                                       from_condition=F.col("state") == "success",
                                       to_condition=F.col("retired_on").isNull())


def dq_sequential_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed days whose previous landed day is not exactly one day earlier."""
    days = (_t(spark, tables_dir, "trend_regions").select(parse_day("date").alias("date_day"))
            .filter(F.col("date_day").isNotNull()).distinct())
    return quality.sequential_values(days, "date_day", 1, datepart="day").select(
        "date_day", F.col("previous_date_day").cast("date").alias("previous_date_day"))


def dq_not_null_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region rows of the hot country that lack a value."""
    return quality.not_null_where(_t(spark, tables_dir, "trend_regions"), "value",
                                  where=F.col("geoCode") == HOT_COUNTRY)


def dq_unique_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active tracked-term texts tracked more than once."""
    return quality.unique_where(_t(spark, tables_dir, "tracked_terms"), "search_term",
                                where=F.col("retired_on").isNull())


def dq_unique_combination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region landings that hold the same country more than once."""
    return quality.unique_combination(_t(spark, tables_dir, "trend_regions"),
                                      ["source_file", "loaded_at", "geoCode"])


def dq_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Related-query list labels other than top and rising, with counts."""
    return quality.accepted_values(_t(spark, tables_dir, "related_queries"), "results_type",
                                   LIST_LABELS)


def dq_not_empty_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Related-query rows whose text is the empty string."""
    return quality.not_empty_string(_t(spark, tables_dir, "related_queries"), "query")


# The standard checks run on every landing, by name; scores of the two row-count
# comparisons come from a column of their single row.
SUITE = {
    "dq_accepted_range": (dq_accepted_range, "rows"),
    "dq_not_null_proportion": (dq_not_null_proportion, "rows"),
    "dq_not_accepted_values": (dq_not_accepted_values, "rows"),
    "dq_unique_combination": (dq_unique_combination, "rows"),
    "dq_relationships_where": (dq_relationships_where, "rows"),
    "dq_equal_rowcount": (dq_equal_rowcount, "diff_count"),
    "dq_fewer_rows_than": (dq_fewer_rows_than, "row_count_delta"),
}


def run_suite(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Run the standard checks, store each one's failing rows, return the summary.

    Summary columns: check_name, failures (the failure score), status.
    The summary is computed from the stored rows, so it is what was kept.
    """
    def store(name: str) -> None:
        check, _ = SUITE[name]
        check(spark, tables_dir).write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/{name}")

    # The checks are independent jobs: run them side by side.
    run_concurrently(store, list(SUITE))
    parts = []
    for name, (_, score) in SUITE.items():
        stored = spark.read.parquet(f"{output_dir.rstrip('/')}/{name}")
        failures = (F.count(F.lit(1)) if score == "rows"
                    else F.coalesce(F.sum(score), F.lit(0)))
        parts.append(stored.agg(failures.cast("long").alias("failures"))
                     .select(F.lit(name).alias("check_name"), "failures"))
    summary = parts[0]
    for part in parts[1:]:
        summary = summary.unionByName(part)
    return summary.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def dq_suite_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard checks on the landed tables, with stored failing rows."""
    return run_suite(spark, tables_dir, f"{run_dir(spark, 'dq_suite_raw')}/failures")


def row_rules(kind: str) -> dict[str, Column]:
    """Rules for single landed rows of a kind, by the condition that a failing row meets."""
    rules = {"real_day": parse_day("date").isNull()}
    if kind == "trends":
        return rules | {"value_in_range": quality.out_of_range("value", 0, 100), "value_present": F.col("value").isNull()}
    labels = LIST_LABELS if kind == "related_queries" else (*LIST_LABELS, MISSPELLED_RISING)
    return rules | {"known_label": quality.is_unlisted("results_type", labels), "item_not_empty": F.col(LANDED_KINDS[kind][2]) == "",
                    "top_value_in_range": (F.col("results_type") == TOP) & quality.out_of_range("value", 0, 100)}


def land_checked(spark: SparkSession, rows: DataFrame, kind: str, zone_path: str) -> dict[str, int]:
    """Land rows of a kind and return how many rows of the days written fail each of the kind's rules.

    The rows are counted as they are written, so no check scans the zone again. Rows without any day give no counts.
    """
    seen = Observation(f"{kind} rules")
    days = raw_zone.land(spark, rows, zone_path, LANDED_KINDS[kind][1], (seen, quality.failure_counts(row_rules(kind))))
    return seen.get if days else {}


def main(argv: list[str]) -> int:
    from searchlens.session import build_session
    if len(argv) != 2:
        print("usage: python -m searchlens.plans.checks TABLES_DIR OUTPUT_DIR", file=sys.stderr)
        return 2
    spark = build_session("searchlens-checks")
    rows = run_suite(spark, argv[0], argv[1]).collect()
    for r in rows:
        print(f"{r.check_name:28s} {r.failures:>12d} {r.status}")
    return 1 if any(r.status == "fail" for r in rows) else 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))


# --- reference SQL (DuckDB) over the landed tables ---------------------------------------

DQ_ACCEPTED_RANGE_SQL = """
SELECT * FROM related_queries WHERE results_type = 'top' AND (value < 0 OR value > 100)
"""
DQ_AT_LEAST_ONE_SQL = """
SELECT 0::BIGINT AS filler_column FROM (SELECT count(geoName) AS n FROM trend_regions) WHERE n = 0
"""
DQ_CARDINALITY_EQUALITY_SQL = """
WITH a AS (SELECT date, count(*) AS num_rows FROM related_queries GROUP BY date),
b AS (SELECT date, count(*) AS num_rows FROM related_topics GROUP BY date)
(SELECT * FROM a EXCEPT SELECT * FROM b) UNION ALL (SELECT * FROM b EXCEPT SELECT * FROM a)
"""
DQ_EQUAL_ROWCOUNT_SQL = """
SELECT a.n AS count_a, b.n AS count_b, abs(a.n - b.n) AS diff_count
FROM (SELECT count(*) AS n FROM related_queries) a, (SELECT count(*) AS n FROM related_topics) b
"""
DQ_EQUALITY_SQL = """
(SELECT 'a_minus_b' AS which_diff, term_id FROM
   (SELECT term_id FROM tracked_terms EXCEPT SELECT term_id FROM fetch_runs))
UNION ALL
(SELECT 'b_minus_a', term_id FROM
   (SELECT term_id FROM fetch_runs EXCEPT SELECT term_id FROM tracked_terms))
"""
DQ_EXPRESSION_IS_TRUE_SQL = """
SELECT * FROM fetch_runs WHERE state <> 'running' AND NOT (ended_at >= started_at)
"""
DQ_FEWER_ROWS_THAN_SQL = """
SELECT a.n AS count_our_model, b.n AS count_comparison_model,
       CASE WHEN a.n > b.n THEN a.n - b.n WHEN a.n = b.n THEN 1 ELSE 0 END AS row_count_delta
FROM (SELECT count(*) AS n FROM related_topics) a, (SELECT count(*) AS n FROM trend_regions) b
"""
DQ_MUTUALLY_EXCLUSIVE_RANGES_SQL = """
WITH periods AS (
  SELECT search_term, added_on, coalesce(retired_on, DATE '2025-01-01') AS ends,
         row_number() OVER (PARTITION BY search_term ORDER BY added_on, ends) AS place
  FROM tracked_terms)
SELECT a.search_term, a.added_on, a.ends, b.added_on, b.place IS NULL, a.added_on < a.ends,
       b.place IS NULL OR a.ends <= b.added_on
FROM periods a LEFT JOIN periods b ON b.search_term = a.search_term AND b.place = a.place + 1
WHERE a.added_on >= a.ends OR a.ends > b.added_on
"""
DQ_NOT_ACCEPTED_VALUES_SQL = """
SELECT DISTINCT results_type AS value_field FROM related_topics
WHERE results_type IN ('risig', 'Top', 'RISING')
"""
DQ_NOT_CONSTANT_SQL = """
SELECT 1::BIGINT AS filler_column FROM (SELECT count(DISTINCT hl) AS n FROM trend_regions)
WHERE n = 1
"""
DQ_NOT_EMPTY_STRING_SQL = "SELECT * FROM related_queries WHERE query = ''"
DQ_NOT_NULL_PROPORTION_SQL = """
SELECT p AS not_null_proportion FROM
  (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE count(value) / count(*) END AS p
   FROM trend_regions)
WHERE p < 0.999 OR p > 1
"""
DQ_RECENCY_SQL = """
SELECT most_recent, TIMESTAMP '2025-01-10 00:00:00' - INTERVAL 2 DAY AS threshold
FROM (SELECT max(started_at) AS most_recent FROM fetch_runs)
WHERE most_recent < TIMESTAMP '2025-01-10 00:00:00' - INTERVAL 2 DAY
"""
DQ_RELATIONSHIPS_WHERE_SQL = """
SELECT f.term_id AS id, CAST(NULL AS BIGINT) AS right_id FROM fetch_runs f
WHERE f.state = 'success' AND f.term_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tracked_terms t
                  WHERE t.retired_on IS NULL AND t.term_id = f.term_id)
"""
DQ_SEQUENTIAL_VALUES_SQL = """
WITH d AS (SELECT DISTINCT try_strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS date_day
           FROM trend_regions WHERE regexp_full_match(CAST(date AS VARCHAR), '[0-9]{8}')),
w AS (SELECT date_day, lag(date_day) OVER (ORDER BY date_day) AS previous_date_day
      FROM d WHERE date_day IS NOT NULL)
SELECT * FROM w WHERE NOT (date_day = previous_date_day + INTERVAL 1 DAY)
"""
DQ_NOT_NULL_WHERE_SQL = "SELECT * FROM trend_regions WHERE geoCode = 'US' AND value IS NULL"
DQ_UNIQUE_WHERE_SQL = """
SELECT search_term AS unique_field, count(*) AS n_records FROM tracked_terms
WHERE retired_on IS NULL AND search_term IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""
DQ_UNIQUE_COMBINATION_SQL = """
SELECT source_file, loaded_at, geoCode FROM trend_regions GROUP BY ALL HAVING count(*) > 1
"""
DQ_ACCEPTED_VALUES_SQL = """
SELECT results_type AS value_field, count(*) AS n_records FROM related_queries
WHERE results_type IS NOT NULL AND results_type NOT IN ('top', 'rising') GROUP BY 1
"""
DQ_SUITE_RAW_SQL = f"""
WITH s AS (
  SELECT 'dq_accepted_range' AS check_name, (SELECT count(*) FROM ({DQ_ACCEPTED_RANGE_SQL}))
    AS failures
  UNION ALL SELECT 'dq_not_null_proportion', (SELECT count(*) FROM ({DQ_NOT_NULL_PROPORTION_SQL}))
  UNION ALL SELECT 'dq_not_accepted_values', (SELECT count(*) FROM ({DQ_NOT_ACCEPTED_VALUES_SQL}))
  UNION ALL SELECT 'dq_unique_combination', (SELECT count(*) FROM ({DQ_UNIQUE_COMBINATION_SQL}))
  UNION ALL SELECT 'dq_relationships_where', (SELECT count(*) FROM ({DQ_RELATIONSHIPS_WHERE_SQL}))
  UNION ALL SELECT 'dq_equal_rowcount', (SELECT diff_count FROM ({DQ_EQUAL_ROWCOUNT_SQL}))
  UNION ALL SELECT 'dq_fewer_rows_than', (SELECT row_count_delta FROM ({DQ_FEWER_ROWS_THAN_SQL})))
SELECT check_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM s
"""
