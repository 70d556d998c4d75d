"""The six published leaderboards, built from the staged tables.

* ``top_trends``: the 20 countries with most interest per day, language and term.
* ``top_trends_hl``: each market's own country in its own language, with its
  rank among all countries (no limit), per day and term.
* ``top_queries`` / ``top_topics``: the 10 top related items per market, day and term.
* ``top_queries_rising`` / ``top_topics_rising``: the 5 fastest-rising ones.

Related lists are labelled with the market's host language; a market missing
from the configuration keeps its rows with a NULL language.  The market table is
configuration (one row per market) and is broadcast after a size check, so no
leaderboard shuffles the fact rows for a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from searchlens.plans.staging import (
    RISING,
    STG_QUERIES_SQL,
    STG_TOPICS_SQL,
    STG_TRENDS_SQL,
    TOP,
    stage_region_interest,
    stage_related_queries,
    stage_related_topics,
)
from searchlens.schemas import LEADERBOARD_LONG
from searchlens.session import run_dir
from searchlens.sources.core_tables import publish_tables, read_core_table
from searchlens.sources.tables import read_table

TOP_TRENDS_K = 20
TOP_LIST_K = 10
RISING_LIST_K = 5


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


_S, _L, _D = StringType(), LongType(), DateType()

# Output columns of each leaderboard, those not partitioned by month, and
# the column that becomes ``item`` in the long form.
BOARD_SCHEMAS: dict[str, StructType] = {
    "top_trends": _schema(("date", _D), ("geoCode", _S), ("rank", _L), ("value", _L),
                          ("hl", _S), ("search_term", _S)),
    "top_trends_hl": _schema(("date", _D), ("geoCode", _S), ("value", _L), ("rank", _L),
                             ("search_term", _S)),
    "top_queries": _schema(("date", _D), ("hl", _S), ("search_term", _S), ("query", _S),
                           ("value", _L), ("rank", _L)),
    "top_queries_rising": _schema(("date", _D), ("hl", _S), ("search_term", _S),
                                  ("query", _S), ("value", _L), ("rank", _L)),
    "top_topics": _schema(("date", _D), ("hl", _S), ("search_term", _S),
                          ("topic_title", _S), ("value", _L), ("rank", _L)),
    "top_topics_rising": _schema(("date", _D), ("hl", _S), ("search_term", _S),
                                 ("topic_title", _S), ("value", _L), ("rank", _L)),
}
WHOLE_BOARDS = ("top_trends",)
BOARD_ITEM = {
    "top_trends": "geoCode", "top_trends_hl": "geoCode",
    "top_queries": "query", "top_queries_rising": "query",
    "top_topics": "topic_title", "top_topics_rising": "topic_title",
}
BOARDS = tuple(BOARD_SCHEMAS)


def top_trends(staged_trends: DataFrame) -> DataFrame:
    return (staged_trends.filter(F.col("rank") <= TOP_TRENDS_K)
            .select(*BOARD_SCHEMAS["top_trends"].fieldNames()))


def home_country_rows(staged_trends: DataFrame, markets: DataFrame) -> DataFrame:
    """Staged rows whose (geoCode, hl) is a market's own (geo, hl); keeps ``hl``."""
    homes = markets.select(F.col("geo").alias("geoCode"), "hl")
    return staged_trends.join(homes, ["geoCode", "hl"], "left_semi")


def top_trends_hl(staged_trends: DataFrame, markets: DataFrame) -> DataFrame:
    return home_country_rows(staged_trends, markets).select(
        *BOARD_SCHEMAS["top_trends_hl"].fieldNames())


def _related_board(staged: DataFrame, markets: DataFrame, item_col: str, label: str,
                   k: int) -> DataFrame:
    languages = markets.select("geo", "hl")
    return (staged.filter((F.col("results_type") == label) & (F.col("rank") <= k))
            .join(languages, "geo", "left")
            .select("date", "hl", "search_term", item_col, "value", "rank"))


def top_queries(staged_queries: DataFrame, markets: DataFrame) -> DataFrame:
    return _related_board(staged_queries, markets, "query", TOP, TOP_LIST_K)


def top_queries_rising(staged_queries: DataFrame, markets: DataFrame) -> DataFrame:
    return _related_board(staged_queries, markets, "query", RISING, RISING_LIST_K)


def top_topics(staged_topics: DataFrame, markets: DataFrame) -> DataFrame:
    return _related_board(staged_topics, markets, "topic_title", TOP, TOP_LIST_K)


def top_topics_rising(staged_topics: DataFrame, markets: DataFrame) -> DataFrame:
    return _related_board(staged_topics, markets, "topic_title", RISING, RISING_LIST_K)


def build_boards(trend_regions: DataFrame, related_queries: DataFrame,
                 related_topics: DataFrame, markets: DataFrame,
                 deduplicated: bool = False) -> dict[str, DataFrame]:
    """All six leaderboards from landed rows, keyed by name.

    ``deduplicated``: the rows are already current landings (raw-zone rows).
    """
    return boards_from_staged(stage_region_interest(trend_regions, deduplicated),
                              stage_related_queries(related_queries, deduplicated),
                              stage_related_topics(related_topics,
                                                   deduplicated=deduplicated), markets)


def boards_from_staged(trends: DataFrame, queries: DataFrame, topics: DataFrame,
                       markets: DataFrame) -> dict[str, DataFrame]:
    """All six leaderboards from the three staged tables, keyed by name."""
    return {
        "top_trends": top_trends(trends),
        "top_trends_hl": top_trends_hl(trends, markets),
        "top_queries": top_queries(queries, markets),
        "top_queries_rising": top_queries_rising(queries, markets),
        "top_topics": top_topics(topics, markets),
        "top_topics_rising": top_topics_rising(topics, markets),
    }


def _related_long(staged: DataFrame, markets: DataFrame, item_col: str, top: str, rising: str) -> DataFrame:
    """The boards of top and of rising items in the long layout, from one pass over the staged table."""
    label, rank = F.col("results_type"), F.col("rank")
    board = F.when(label == TOP, top).when((label == RISING) & (rank <= RISING_LIST_K), rising)
    return (staged.filter(label.isin(TOP, RISING) & (rank <= TOP_LIST_K))
            .withColumn("board", board).filter("board is not null")
            .join(markets.select("geo", "hl"), "geo", "left").withColumn("item", F.col(item_col))
            .select(*LEADERBOARD_LONG.fieldNames()))


def leaderboards_long(trend_regions: DataFrame, related_queries: DataFrame,
                      related_topics: DataFrame, markets: DataFrame,
                      deduplicated: bool = False) -> DataFrame:
    """The union of the six leaderboards in the long layout.

    Each table is staged once for both of its boards.
    ``top_trends_hl`` carries the market's language, which equals the row's own
    ``hl`` because home rows match the market on it.  ``deduplicated``: the
    rows are already current landings (raw-zone rows).
    """
    homes = markets.select(F.col("geo").alias("geoCode"), "hl", F.lit(True).alias("home")).distinct()
    listed_on = F.array_compact(F.array(F.when(F.col("rank") <= TOP_TRENDS_K, "top_trends"), F.when(F.col("home"), "top_trends_hl")))
    regions = (stage_region_interest(trend_regions, deduplicated).join(homes, ["geoCode", "hl"], "left")
               .filter((F.col("rank") <= TOP_TRENDS_K) | F.col("home"))
               .withColumn("board", F.explode(listed_on)).withColumn("item", F.col("geoCode"))
               .select(*LEADERBOARD_LONG.fieldNames()))
    queries = stage_related_queries(related_queries, deduplicated)
    topics = stage_related_topics(related_topics, deduplicated=deduplicated)
    return (regions.unionByName(_related_long(queries, markets, "query", "top_queries", "top_queries_rising"))
            .unionByName(_related_long(topics, markets, "topic_title", "top_topics", "top_topics_rising")))


def publish_board(spark: SparkSession, name: str, board: DataFrame, store: str) -> DataFrame:
    """Write one leaderboard as a core table and return it read back."""
    publish_tables(spark, store, {name: board}, whole=WHOLE_BOARDS)
    return read_core_table(spark, store, name, BOARD_SCHEMAS[name])


def _published(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    markets = read_table(spark, tables_dir, "markets")
    if name.startswith("top_trends"):
        staged = stage_region_interest(read_table(spark, tables_dir, "trend_regions"))
        board = top_trends(staged) if name == "top_trends" else top_trends_hl(staged, markets)
    elif name.startswith("top_queries"):
        staged = stage_related_queries(read_table(spark, tables_dir, "related_queries"))
        board = (top_queries if name == "top_queries" else top_queries_rising)(staged, markets)
    else:
        staged = stage_related_topics(read_table(spark, tables_dir, "related_topics"))
        board = (top_topics if name == "top_topics" else top_topics_rising)(staged, markets)
    return publish_board(spark, name, board, f"{run_dir(spark, name)}/core")


def top_trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish ``top_trends`` (rebuilt whole); rows ordered by date desc, hl, term, rank."""
    out = _published(spark, tables_dir, "top_trends")
    return out.orderBy(F.col("date").desc(), "hl", "search_term", "rank")


def top_trends_hl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish ``top_trends_hl`` partitioned by month and read it back."""
    return _published(spark, tables_dir, "top_trends_hl")


def top_queries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish ``top_queries`` partitioned by month and read it back."""
    return _published(spark, tables_dir, "top_queries")


def top_queries_rising_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish ``top_queries_rising`` partitioned by month and read it back."""
    return _published(spark, tables_dir, "top_queries_rising")


def top_topics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish ``top_topics`` partitioned by month and read it back."""
    return _published(spark, tables_dir, "top_topics")


def top_topics_rising_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish ``top_topics_rising`` partitioned by month and read it back."""
    return _published(spark, tables_dir, "top_topics_rising")


# Reference SQL (DuckDB) for the leaderboards over the landed tables.
TOP_TRENDS_SQL = f"""
WITH stg_trends AS ({STG_TRENDS_SQL})
SELECT date, geoCode, rank, value, hl, search_term FROM stg_trends WHERE rank <= 20
"""
TOP_TRENDS_HL_SQL = f"""
WITH stg_trends AS ({STG_TRENDS_SQL})
SELECT s.date, s.geoCode, s.value, s.rank, s.search_term FROM stg_trends s
WHERE EXISTS (SELECT 1 FROM markets m WHERE m.geo = s.geoCode AND m.hl = s.hl)
"""
_RELATED_BOARD_SQL = """
WITH staged AS ({staged_sql})
SELECT s.date, m.hl, s.search_term, s.{item}, s.value, s.rank FROM staged s
LEFT JOIN markets m ON m.geo = s.geo
WHERE s.results_type = '{label}' AND s.rank <= {k}
"""
TOP_QUERIES_SQL = _RELATED_BOARD_SQL.format(staged_sql=STG_QUERIES_SQL, item="query",
                                            label="top", k=10)
TOP_QUERIES_RISING_SQL = _RELATED_BOARD_SQL.format(staged_sql=STG_QUERIES_SQL, item="query",
                                                   label="rising", k=5)
TOP_TOPICS_SQL = _RELATED_BOARD_SQL.format(staged_sql=STG_TOPICS_SQL, item="topic_title",
                                           label="top", k=10)
TOP_TOPICS_RISING_SQL = _RELATED_BOARD_SQL.format(staged_sql=STG_TOPICS_SQL,
                                                  item="topic_title", label="rising", k=5)

# The six leaderboards in the long layout, as one query.
LEADERBOARDS_LONG_SQL = f"""
WITH stg_trends AS ({STG_TRENDS_SQL}),
stg_queries AS ({STG_QUERIES_SQL}),
stg_topics AS ({STG_TOPICS_SQL})
SELECT 'top_trends' AS board, date, hl, search_term, geoCode AS item, value, rank
  FROM stg_trends WHERE rank <= 20
UNION ALL
SELECT 'top_trends_hl', s.date, s.hl, s.search_term, s.geoCode, s.value, s.rank FROM stg_trends s
  WHERE EXISTS (SELECT 1 FROM markets m WHERE m.geo = s.geoCode AND m.hl = s.hl)
UNION ALL
SELECT 'top_queries', s.date, m.hl, s.search_term, s.query, s.value, s.rank FROM stg_queries s
  LEFT JOIN markets m ON m.geo = s.geo WHERE s.results_type = 'top' AND s.rank <= 10
UNION ALL
SELECT 'top_queries_rising', s.date, m.hl, s.search_term, s.query, s.value, s.rank
  FROM stg_queries s LEFT JOIN markets m ON m.geo = s.geo
  WHERE s.results_type = 'rising' AND s.rank <= 5
UNION ALL
SELECT 'top_topics', s.date, m.hl, s.search_term, s.topic_title, s.value, s.rank
  FROM stg_topics s LEFT JOIN markets m ON m.geo = s.geo
  WHERE s.results_type = 'top' AND s.rank <= 10
UNION ALL
SELECT 'top_topics_rising', s.date, m.hl, s.search_term, s.topic_title, s.value, s.rank
  FROM stg_topics s LEFT JOIN markets m ON m.geo = s.geo
  WHERE s.results_type = 'rising' AND s.rank <= 5
"""
