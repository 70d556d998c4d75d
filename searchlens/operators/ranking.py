"""Landing de-duplication and ranking within groups.

`current_landings` keeps, for every landing file, only the rows of its latest
landing, each distinct row once.  Rows are shuffled once, by landing, into as
many parts as their number asks for, so that a task holds about the same number
of rows however large the table is.  The latest landings are looked up in a hash
table, and identical copies collapse as they are read; neither needs a sort.
The shuffles that follow, such as that of a ranking, may have as many parts.

`rank_within` numbers rows inside groups with ``row_number``; a filter
``rank <= k`` right above it is planned by Catalyst as a ``WindowGroupLimit``
on both sides of the shuffle, so top-k lists never shuffle whole groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.session import allow_tasks

# Landed rows that one task compares; they take some 200 bytes each, twice.
ROWS_PER_TASK = 500_000


def current_landings(df: DataFrame, file_col: str = "source_file",
                     time_col: str = "loaded_at") -> DataFrame:
    """Rows of each file's latest landing; identical rows once.

    Older landings of a refetched file leave no rows; a file landed twice with
    identical rows counts once.  Column order is kept.  The rows are counted at once.
    """
    latest = df.groupBy(file_col).agg(F.max(time_col).alias(time_col)).hint("shuffle_hash")
    tasks = math.ceil(df.count() / ROWS_PER_TASK)
    allow_tasks(df.sparkSession, tasks)
    # Fewer rows are dealt out evenly to all cores anyway.
    landings = df.repartition(tasks, file_col, time_col) if tasks > df.sparkSession.sparkContext.defaultParallelism else df
    # A file has one latest landing, so no row is joined twice. A semi join would be moved below the shuffle and need one more.
    current = landings.join(latest, [file_col, time_col]).dropDuplicates()
    return current.select(*df.columns)


def rank_within(df: DataFrame, partition_cols: Sequence[str | Column],
                order_cols: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add the 1-based ``row_number`` of each row in its group, as bigint."""
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(window).cast("long"))


def top_k_per_group(df: DataFrame, partition_cols: Sequence[str | Column],
                    order_cols: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by the given order, with their rank."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return rank_within(df, partition_cols, order_cols, rank_col).filter(F.col(rank_col) <= k)
