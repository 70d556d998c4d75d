"""Generated rows: number series and date spines, built with ``spark.range`` (no self joins)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.dates import boundaries_crossed, wall_clock


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` = 1 .. upper_bound."""
    if upper_bound < 1:
        raise ValueError("upper_bound must be at least 1")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def date_spine(spark: SparkSession, datepart: str, start_date, end_date) -> DataFrame:
    """``date_<datepart>`` = start + i units for 0 <= i < (units between start and end).

    ``start_date`` and ``end_date`` are Python dates or datetimes (wall clock).
    The end is excluded; an empty span is an error.  Months clamp to month ends.
    """
    start, end = wall_clock(start_date), wall_clock(end_date)
    n = spark.range(1).select(boundaries_crossed(datepart, start, end)).first()[0]
    if n is None or n <= 0:
        raise ValueError(f"empty date spine from {start_date} to {end_date}")
    column = f"date_{datepart}"
    values = spark.range(n).select(F.timestamp_add(datepart.upper(), F.col("id"), start)
                                   .alias(column))
    if isinstance(start_date, dt.date) and not isinstance(start_date, dt.datetime) \
            and datepart in ("day", "week", "month", "quarter", "year"):
        return values.select(F.col(column).cast("date").alias(column))
    return values
