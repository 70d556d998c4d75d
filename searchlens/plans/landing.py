"""Landing jobs: raw-zone loads, validation with quarantine, routing by kind, market context, upserts.

Every job reads the landed tables with their declared schemas and writes under
a folder it is given (the ``*_job`` wrappers take a fresh folder under the
shared checkpoint folder).

Command line, landing one fetched day's ';'-separated files into the raw zone
(``--from-file`` when the files hold only the fetched columns):

    python -m searchlens.plans.landing LANDING_DIR ZONE_DIR 20240315 [--from-file]
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlens.functions.dates import parse_day, wall_clock
from searchlens.schemas import LANDED_KINDS, TREND_REGIONS
from searchlens.session import checkpointed, run_concurrently, run_dir
from searchlens.sources import raw_zone
from searchlens.sources.fs import exists, is_committed, list_subdirs
from searchlens.sources.landing_csv import read_landing_csv
from searchlens.sources.landing_text import kind_of_file
from searchlens.sources.tables import read_table

# List labels a related row may carry: the two real ones and the old misspelling.
KNOWN_LABELS = ("top", "rising", "risig")
# Key of the merged region-interest table.
UPSERT_KEY = ("date", "hl", "search_term", "geoCode")
# Folder name of a note on merged landings.
NOTE_FORMAT = "%Y%m%dT%H%M%S%f"


# --- raw-zone loads ----------------------------------------------------------------------

# Catalog tables over the raw zone, by kind; all runs share them.
EXTERNAL_TABLES = {"trends": "landing.trends_external_table", "related_queries": "landing.queries_external_table",
                   "related_topics": "landing.topics_external_table"}


def land_kind(spark: SparkSession, rows: DataFrame, kind: str, zone_dir: str) -> DataFrame:
    """Land rows of one kind in ``zone_dir/<table>``, serve their days in its catalog table, and read that back."""
    table, schema, _ = LANDED_KINDS[kind]
    path = f"{zone_dir.rstrip('/')}/{table}"
    days = raw_zone.land(spark, rows, path, schema)
    raw_zone.register(spark, EXTERNAL_TABLES[kind], path, schema, days)
    return raw_zone.read_registered(spark, EXTERNAL_TABLES[kind], schema)


def _land_job(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    return land_kind(spark, read_table(spark, tables_dir, LANDED_KINDS[kind][0]), kind, f"{run_dir(spark, f'land_{kind}')}/raw")


def served_days(spark: SparkSession) -> DataFrame:
    """Files and rows of every day that the three catalog tables serve."""
    parts = [spark.table(table).groupBy("date").agg(F.count_distinct("source_file").alias("files"), F.count("*").alias("rows"))
             .select(F.lit(table.split(".")[1]).alias("table_name"), "date", "files", "rows") for table in EXTERNAL_TABLES.values()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def external_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all three kinds, offer them as catalog tables, and report what these serve."""
    zone = f"{run_dir(spark, 'external_tables')}/raw"
    run_concurrently(lambda kind: land_kind(spark, read_table(spark, tables_dir, LANDED_KINDS[kind][0]), kind, zone), list(LANDED_KINDS))
    return served_days(spark)


def land_trend_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land region interest into a day-partitioned raw zone; refetches replace earlier landings."""
    return _land_job(spark, tables_dir, "trends")


def land_related_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land related queries into a day-partitioned raw zone."""
    return _land_job(spark, tables_dir, "related_queries")


def land_related_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land related topics into a day-partitioned raw zone, labels as landed."""
    return _land_job(spark, tables_dir, "related_topics")


def land_landing_files(spark: SparkSession, landing_dir: str, zone_dir: str,
                       day: int | None = None, from_file: bool = False) -> dict[str, list[int]]:
    """Land the ';'-separated landing files of all kinds (or of one fetched day).

    Each kind's files are read with its declared schema and merged into
    ``zone_dir/<table>``; the kinds land side by side.  Returns the days
    rewritten per kind.  ``from_file``: see `sources.landing_csv.read_landing_csv`.
    """
    def land_files(kind: str) -> tuple[str, list[int]]:
        table, schema, _ = LANDED_KINDS[kind]
        rows = read_landing_csv(spark, landing_dir, kind, day, from_file=from_file)
        return kind, raw_zone.land(spark, rows, f"{zone_dir.rstrip('/')}/{table}", schema)

    return dict(run_concurrently(land_files, list(LANDED_KINDS)))


# --- validation --------------------------------------------------------------------------

def _blank(c: Column) -> Column:
    return c.isNull() | (F.regexp_replace(c, r"(?U)^\s+|\s+$", "") == "")


def failure_reasons(rows: DataFrame, kind: str, known_markets: DataFrame) -> DataFrame:
    """Rows of one kind with ``reasons``: the array of rules each row fails."""
    _, _, item = LANDED_KINDS[kind]
    market_col = "hl" if kind == "trends" else "geo"
    known = known_markets.select(F.col(market_col).alias("__market"), F.lit(True).alias("__known")).distinct()
    value = F.col("value")
    if kind == "trends":
        too_high = value > 100
        bad_label = F.lit(False)
    else:
        too_high = (value > 100) & (F.col("results_type") == "top")
        bad_label = ~F.coalesce(F.col("results_type").isin(list(KNOWN_LABELS)), F.lit(False))
    checks = [
        ("bad_date", parse_day("date").isNull()),
        ("null_value", value.isNull()),
        ("value_out_of_range", F.coalesce((value < 0) | too_high, F.lit(False))),
        ("unknown_market", F.col("__known").isNull()),
        ("bad_results_type", bad_label),
        ("empty_item", _blank(F.col(item))),
    ]
    flagged = rows.join(known, rows[market_col] == known["__market"], "left")
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda r: r.isNotNull())
    return flagged.withColumn("reasons", reasons).drop("__market", "__known")


def validation_failures(landed: dict[str, DataFrame], markets: DataFrame) -> DataFrame:
    """One row per (landed row, failed rule): kind, source_file, loaded_at, item, reason."""
    return _explode_failures({kind: failure_reasons(rows, kind, markets)
                              for kind, rows in landed.items()})


def _explode_failures(flagged: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for kind, rows in flagged.items():
        _, _, item = LANDED_KINDS[kind]
        parts.append(rows.select(F.lit(kind).alias("kind"), "source_file", "loaded_at",
                                 F.col(item).alias("item"), F.explode("reasons").alias("reason")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def quarantine_and_land(spark: SparkSession, landed: dict[str, DataFrame], markets: DataFrame,
                        quarantine_dir: str, zone_dir: str) -> DataFrame:
    """Write failing rows (with reasons) to quarantine, land the accepted rows; return failures.

    The failures come from a scan of the checked columns alone, the accepted rows from a second
    scan; the three kinds land concurrently as independent jobs.  Rows are rejected before the
    current landing of a file is chosen: where a refetch is rejected whole, the older landing stands.
    """
    flagged = {kind: failure_reasons(rows, kind, markets)
               for kind, rows in landed.items()}
    failures = _explode_failures(flagged)
    failures.write.mode("overwrite").parquet(quarantine_dir)

    def land_accepted(kind: str) -> None:
        table, schema, _ = LANDED_KINDS[kind]
        accepted = flagged[kind].filter(F.size("reasons") == 0).select(*schema.fieldNames())
        raw_zone.land(spark, accepted, f"{zone_dir.rstrip('/')}/{table}", schema)

    run_concurrently(land_accepted, list(flagged))
    return spark.read.parquet(quarantine_dir).select(*failures.columns)


def validate_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failing landed row with its reason; failures quarantined, the rest landed."""
    folder = run_dir(spark, "validate_landing")
    landed = {kind: read_table(spark, tables_dir, table)
              for kind, (table, _, _) in LANDED_KINDS.items()}
    markets = read_table(spark, tables_dir, "markets")
    return quarantine_and_land(spark, landed, markets, f"{folder}/quarantine", f"{folder}/raw")


# --- routing a mixed zone ----------------------------------------------------------------

def regroup(spark: SparkSession, mixed: DataFrame, out_dir: str) -> DataFrame:
    """Copy each landing of a mixed zone into ``out_dir/kind=<kind>/`` by file-name suffix; other files are left out.

    The source is only read, and only once: one write deals its rows out by kind and day.  They are rebalanced by
    both, so a day is written as few files (split only when large).  Columns that a kind lacks are NULL in its files.
    Returns one row per landing routed: source_file, loaded_at, kind, file_date, geo, rows.
    """
    kind = kind_of_file(F.col("source_file"))
    (mixed.withColumn("kind", kind).filter("kind is not null").hint("rebalance", "kind", "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("kind", "date").parquet(out_dir))
    if not list_subdirs(spark, out_dir):
        return spark.createDataFrame([], "source_file string, loaded_at timestamp_ntz, kind string, file_date long, geo string, rows long")
    copied = spark.read.schema("source_file string, loaded_at timestamp_ntz, kind string, date long").parquet(out_dir)
    name = F.col("source_file")
    return copied.groupBy("source_file", "loaded_at", "kind").agg(F.count("*").alias("rows")).select(
        "source_file", "loaded_at", "kind",
        F.substring(name, 1, 8).try_cast("long").alias("file_date"),
        F.substring_index(F.expr("substring(source_file, 9)"), "_", 1).alias("geo"),
        "rows")


def regroup_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route the three landed tables, taken as one mixed zone, into one folder per kind."""
    from searchlens.operators.setops import union_relations
    mixed = union_relations([(table, read_table(spark, tables_dir, table))
                             for table, _, _ in LANDED_KINDS.values()], source_column_name=None)
    return regroup(spark, mixed, f"{run_dir(spark, 'regroup_by_kind')}/by_kind")


# --- market context ----------------------------------------------------------------------

def with_market_context(related: DataFrame, markets: DataFrame) -> DataFrame:
    """Each row plus its market's ``hl`` and default term; unknown markets keep NULLs."""
    context = markets.select("geo", "hl", F.col("search_term").alias("market_term"))
    return related.join(context, "geo", "left").select(*related.columns, "hl", "market_term")


def attach_market_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Related queries labelled with their market's language and default term."""
    return with_market_context(read_table(spark, tables_dir, "related_queries"),
                               read_table(spark, tables_dir, "markets"))


# --- upserts -----------------------------------------------------------------------------

def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per key: latest loaded_at, then highest value (NULL lowest), then smallest name."""
    order = [F.col("loaded_at").desc(), F.col("value").desc_nulls_last(),
             F.col("geoName").asc_nulls_last(), F.col("source_file").asc()]
    w = Window.partitionBy(*UPSERT_KEY).orderBy(*order)
    return rows.withColumn("__n", F.row_number().over(w)).filter("__n = 1").drop("__n")


UPSERT_COLUMNS = ("date", "hl", "search_term", "geoCode", "geoName", "value", "source_file",
                  "loaded_at")


def merge_region_interest(spark: SparkSession, batch: DataFrame, path: str) -> list[int]:
    """Merge a batch into the keyed table at ``path`` (partitioned by day); return days touched.

    New keys are inserted, older readings of existing keys replaced; keys the
    batch lacks keep their rows.  Merging the same batch twice changes nothing.
    """
    batch = batch.select(*UPSERT_COLUMNS)
    if not exists(spark, path):
        _write_by_day(latest_per_key(batch), path)
        return raw_zone.zone_days(spark, path)
    days = raw_zone.touched_days(batch)
    if not days:
        return []
    stored = raw_zone.read_zone(spark, path, TREND_REGIONS, days).select(*UPSERT_COLUMNS)
    # Checkpointed: the write below replaces the partitions this plan reads.
    _write_by_day(checkpointed(latest_per_key(stored.unionByName(batch))), path)
    return days


def _write_by_day(rows: DataFrame, path: str) -> None:
    (rows.hint("rebalance", "date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path))


def upsert_in_batches(spark: SparkSession, landings: DataFrame, path: str,
                      batch_unit: str = "quarter") -> DataFrame:
    """Apply landings in loaded_at order, one ``batch_unit`` of landing time per merge.

    ``batch_unit`` is a calendar unit of the landing day: week, month, quarter or year.

    The latest loaded_at of a batch is noted beside the table once its merge is written, and the next run
    goes on after it; a batch that stopped half-way is merged again.
    """
    notes = f"{path.rstrip('/')}-merged"
    merged = [dt.datetime.strptime(name, NOTE_FORMAT) for name in list_subdirs(spark, notes)
              if is_committed(spark, f"{notes}/{name}")]
    todo = landings.filter(F.col("loaded_at") > wall_clock(max(merged))) if merged else landings
    period = F.trunc(F.to_date("loaded_at"), batch_unit)
    for start, last in sorted(todo.groupBy(period.alias("p")).agg(F.max("loaded_at")).collect()):
        first = F.lit(start).cast("timestamp_ntz")
        merge_region_interest(spark, todo.filter(F.col("loaded_at").between(first, wall_clock(last))), path)
        spark.range(1).write.mode("overwrite").parquet(f"{notes}/{last.strftime(NOTE_FORMAT)}")
    return spark.read.schema(TREND_REGIONS).parquet(path).select(*UPSERT_COLUMNS)


def upsert_region_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region interest merged by (day, language, term, country); the latest reading wins.

    The whole landed history is applied in yearly merge batches of landing time.
    """
    path = f"{run_dir(spark, 'upsert_region_interest')}/region_interest"
    return upsert_in_batches(spark, read_table(spark, tables_dir, "trend_regions"), path,
                             batch_unit="year")


# --- reference SQL (DuckDB) over the landed tables ---------------------------------------

_CURRENT = """
SELECT DISTINCT t.* FROM {table} t
JOIN (SELECT source_file, max(loaded_at) AS latest FROM {table} GROUP BY source_file) l
  ON t.source_file = l.source_file AND t.loaded_at = l.latest
"""
LAND_TREND_REGIONS_SQL = _CURRENT.format(table="trend_regions")
LAND_RELATED_QUERIES_SQL = _CURRENT.format(table="related_queries")
LAND_RELATED_TOPICS_SQL = _CURRENT.format(table="related_topics")

EXTERNAL_TABLE_SCAN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, date, count(DISTINCT source_file) AS files, count(*) AS rows FROM ({sql}) GROUP BY date"
    for name, sql in (("trends_external_table", LAND_TREND_REGIONS_SQL), ("queries_external_table", LAND_RELATED_QUERIES_SQL),
                      ("topics_external_table", LAND_RELATED_TOPICS_SQL)))

_BAD_DATE = ("NOT coalesce(regexp_full_match(CAST(date AS VARCHAR), '[0-9]{8}') "
             "AND try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NOT NULL, false)")
_BLANK = "({c} IS NULL OR regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = '')"
VALIDATE_LANDING_SQL = f"""
WITH t AS (
  SELECT 'trends' AS kind, source_file, loaded_at, geoCode AS item, [
    CASE WHEN {_BAD_DATE} THEN 'bad_date' END,
    CASE WHEN value IS NULL THEN 'null_value' END,
    CASE WHEN value < 0 OR value > 100 THEN 'value_out_of_range' END,
    CASE WHEN hl NOT IN (SELECT hl FROM markets) OR hl IS NULL THEN 'unknown_market' END,
    CASE WHEN {_BLANK.format(c='geoCode')} THEN 'empty_item' END] AS reasons
  FROM trend_regions
  UNION ALL
  SELECT 'related_queries', source_file, loaded_at, query, [
    CASE WHEN {_BAD_DATE} THEN 'bad_date' END,
    CASE WHEN value IS NULL THEN 'null_value' END,
    CASE WHEN value < 0 OR (value > 100 AND results_type = 'top') THEN 'value_out_of_range' END,
    CASE WHEN geo NOT IN (SELECT geo FROM markets) OR geo IS NULL THEN 'unknown_market' END,
    CASE WHEN results_type IS NULL OR results_type NOT IN ('top', 'rising', 'risig')
         THEN 'bad_results_type' END,
    CASE WHEN {_BLANK.format(c='query')} THEN 'empty_item' END]
  FROM related_queries
  UNION ALL
  SELECT 'related_topics', source_file, loaded_at, topic_title, [
    CASE WHEN {_BAD_DATE} THEN 'bad_date' END,
    CASE WHEN value IS NULL THEN 'null_value' END,
    CASE WHEN value < 0 OR (value > 100 AND results_type = 'top') THEN 'value_out_of_range' END,
    CASE WHEN geo NOT IN (SELECT geo FROM markets) OR geo IS NULL THEN 'unknown_market' END,
    CASE WHEN results_type IS NULL OR results_type NOT IN ('top', 'rising', 'risig')
         THEN 'bad_results_type' END,
    CASE WHEN {_BLANK.format(c='topic_title')} THEN 'empty_item' END]
  FROM related_topics)
SELECT kind, source_file, loaded_at, item, reason
FROM (SELECT kind, source_file, loaded_at, item, unnest(reasons) AS reason FROM t)
WHERE reason IS NOT NULL
"""

REGROUP_BY_KIND_SQL = """
WITH l AS (
  SELECT source_file, loaded_at, count(*) AS rows FROM (
    SELECT source_file, loaded_at FROM trend_regions
    UNION ALL SELECT source_file, loaded_at FROM related_queries
    UNION ALL SELECT source_file, loaded_at FROM related_topics) GROUP BY ALL)
SELECT source_file, loaded_at,
  CASE WHEN ends_with(source_file, '_related_topics.csv') THEN 'related_topics'
       WHEN ends_with(source_file, '_related_queries.csv') THEN 'related_queries'
       WHEN ends_with(source_file, '_trends.csv') THEN 'trends' END AS kind,
  TRY_CAST(substr(source_file, 1, 8) AS BIGINT) AS file_date,
  split_part(substr(source_file, 9), '_', 1) AS geo, rows
FROM l
"""

ATTACH_MARKET_CONTEXT_SQL = """
SELECT q.*, m.hl, m.search_term AS market_term
FROM related_queries q LEFT JOIN markets m ON m.geo = q.geo
"""

UPSERT_REGION_INTEREST_SQL = """
SELECT date, hl, search_term, geoCode, geoName, value, source_file, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY date, hl, search_term, geoCode
      ORDER BY loaded_at DESC, value DESC NULLS LAST, geoName ASC NULLS LAST,
               source_file ASC) AS n
  FROM trend_regions)
WHERE n = 1
"""


def main(argv: list[str]) -> int:
    from searchlens.session import build_session
    args = [a for a in argv if not a.startswith("--")]
    if len(args) not in (2, 3):
        print(__doc__, file=sys.stderr)
        return 2
    spark = build_session("searchlens-landing")
    day = int(args[2]) if len(args) == 3 else None
    landed = land_landing_files(spark, args[0], args[1], day, from_file="--from-file" in argv)
    for kind, days in landed.items():
        print(f"{kind}: {len(days)} day(s) rewritten")
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
