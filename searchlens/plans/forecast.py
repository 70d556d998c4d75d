"""How likely a rising query is to reach its market's top list within a week.

A query that stood on the top list on many recent days is likely to come back. The estimator is a small table: the share
of past rising days that were followed by a top list, by the number of days listed during the four weeks before. It
is stored, so that later days are scored without learning again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlens.plans.reports import PROMOTION_DAYS, rising_to_top_promotions
from searchlens.plans.staging import RISING, TOP, stage_related_queries
from searchlens.session import run_dir
from searchlens.sources.tables import read_table

KEYS = ("geo", "search_term", "query")
HISTORY_DAYS = 28
# Past rising days that the overall share counts for, so that rare numbers of days don't mislead.
PRIOR_ROWS = 20
ESTIMATOR = "listed_days long, probability double"
# Rising days scored by the registered job; it learns from the days before.
FIRST_DAY, LAST_DAY = dt.date(2024, 3, 1), dt.date(2024, 3, 31)


def rising_days(staged_queries: DataFrame) -> DataFrame:
    """Every rising day of a query, with ``listed_days``: how many of the four weeks up to it saw the query on the top list."""
    days = staged_queries.groupBy(*KEYS, "date").agg(
        F.bool_or(F.col("results_type") == RISING).alias("rises"), F.max(F.when(F.col("results_type") == TOP, 1).otherwise(0)).alias("listed"))
    recent = Window.partitionBy(*KEYS).orderBy(F.unix_date("date")).rangeBetween(1 - HISTORY_DAYS, 0)
    return days.withColumn("listed_days", F.sum("listed").over(recent)).filter("rises").select(
        *KEYS, F.col("date").alias("rising_day"), "listed_days")


def learn_promotions(staged_queries: DataFrame, before: dt.date, path: str) -> None:
    """Learn from staged rows dated before a day, and store the estimator at ``path``, a new folder.

    The last week before that day has no known outcome yet, and isn't learned from.
    """
    past = staged_queries.filter(F.col("date") < F.lit(before))
    known = rising_days(past).filter(F.col("rising_day") < F.lit(before - dt.timedelta(days=PROMOTION_DAYS)))
    promoted = rising_to_top_promotions(past).select(*KEYS, "rising_day", F.lit(1).alias("promoted"))
    outcomes = known.join(promoted, [*KEYS, "rising_day"], "left").groupBy("listed_days").agg(
        F.count("*").alias("rows"), F.count("promoted").alias("promoted"))
    # At most one row per number of days; the one without a number is the overall share.
    overall = outcomes.agg(F.try_divide(F.sum("promoted"), F.sum("rows")).alias("overall"))
    shares = outcomes.crossJoin(overall).select("listed_days", (
        (F.col("promoted") + PRIOR_ROWS * F.col("overall")) / (F.col("rows") + PRIOR_ROWS)).alias("probability"))
    shares.union(overall.select(F.lit(None).cast("long"), F.coalesce("overall", F.lit(0.5)))).coalesce(1).write.parquet(path)


def forecast_promotions(staged_queries: DataFrame, path: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """The probability of each rising day of a range, by a stored estimator, from nothing later than that day."""
    estimator = staged_queries.sparkSession.read.schema(ESTIMATOR).parquet(path)
    overall = estimator.filter("listed_days is null").first().probability
    recent = staged_queries.filter(F.col("date").between(F.lit(first_day - dt.timedelta(days=HISTORY_DAYS)), F.lit(last_day)))
    days = rising_days(recent).filter(F.col("rising_day") >= F.lit(first_day))
    return days.join(estimator, "listed_days", "left").select(*KEYS, "rising_day", F.coalesce("probability", F.lit(overall)).alias("probability"))


def promotion_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from the days before March 2024 and score the rising queries of that month."""
    staged, path = stage_related_queries(read_table(spark, tables_dir, "related_queries")), f"{run_dir(spark, 'promotions')}/estimator"
    learn_promotions(staged, FIRST_DAY, path)
    return forecast_promotions(staged, path, FIRST_DAY, LAST_DAY)
