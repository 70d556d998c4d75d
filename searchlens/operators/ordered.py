"""Neighbours in a global order without a single-partition window.

An unpartitioned ``lag``/``lead`` window makes Spark move every row into one
task.  Here rows are cut into range buckets by the order key (edges from
``approxQuantile``, a handful of numbers on the driver); the neighbour is taken
inside each bucket, and each bucket's edge row borrows from the closest
non-empty bucket before or after it, using a per-bucket summary that has one
row per bucket.  Equal keys always share a bucket, so ties stay together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from searchlens.functions.dates import epoch_micros
from searchlens.session import checkpointed

DEFAULT_BUCKETS = 64
QUANTILE_ERROR = 0.001


def _numeric_key(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, DateType):
        return F.datediff(F.col(name), F.lit("1970-01-01").cast("date")).cast("double")
    if isinstance(dtype, TimestampNTZType):
        return epoch_micros(name).cast("double")
    if isinstance(dtype, TimestampType):
        return F.unix_micros(F.col(name)).cast("double")
    return F.col(name).cast("double")


def _bucket_of(key: Column, edges: list[float]) -> Column:
    """Index of the bucket holding ``key``: the number of edges <= key (binary CASE tree)."""
    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key >= F.lit(edges[mid]), build(mid + 1, hi)).otherwise(build(lo, mid))
    return build(0, len(edges))


def with_global_neighbor(df: DataFrame, order_col: str, out_col: str, direction: str = "lag",
                         tiebreak: list[str] | None = None,
                         buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``out_col`` = the previous (``lag``) or next (``lead``) row's ``order_col``.

    Rows are ordered by ``order_col`` then ``tiebreak``; rows whose key is NULL
    sort first and get a NULL neighbour.  Matches an unpartitioned
    ``lag``/``lead(order_col) OVER (ORDER BY order_col, tiebreak...)`` on the
    non-NULL rows.
    """
    if direction not in ("lag", "lead"):
        raise ValueError("direction must be 'lag' or 'lead'")
    tiebreak = tiebreak or []
    key = "__order_key"
    bucket = "__bucket"
    keyed = df.withColumn(key, _numeric_key(df, order_col))
    present = keyed.filter(F.col(order_col).isNotNull())
    probs = [i / buckets for i in range(1, buckets)]
    edges = sorted({e for e in present.approxQuantile(key, probs, QUANTILE_ERROR)
                    if e is not None})
    bucketed = present.withColumn(bucket, _bucket_of(F.col(key), edges) if edges else F.lit(0))

    window = Window.partitionBy(bucket).orderBy(F.col(order_col), *[F.col(c) for c in tiebreak])
    fn = F.lag if direction == "lag" else F.lead
    local = (bucketed.withColumn(out_col, fn(order_col).over(window))
             .withColumn("__edge_row", fn(F.lit(1)).over(window).isNull()))

    # One row per non-empty bucket: its extreme key, handed to the next/previous bucket.
    ends = bucketed.groupBy(bucket).agg(
        (F.max(order_col) if direction == "lag" else F.min(order_col)).alias("__edge"))
    across = Window.orderBy(bucket)
    handed = ends.select(bucket, (F.lag("__edge") if direction == "lag" else F.lead("__edge"))
                         .over(across).alias("__from_neighbour"))
    # `handed` has at most `buckets` rows, so broadcasting it is bounded.
    joined = local.join(F.broadcast(handed), bucket, "left")
    filled = joined.withColumn(
        out_col, F.when(F.col("__edge_row"), F.col("__from_neighbour")).otherwise(F.col(out_col)))
    out_cols = [*df.columns, out_col]
    nulls = (keyed.filter(F.col(order_col).isNull())
             .withColumn(out_col, F.lit(None).cast(df.schema[order_col].dataType)))
    return filled.select(*out_cols).unionByName(nulls.select(*out_cols))


def number_in_order(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                    out_col: str = "position") -> DataFrame:
    """Number each group's rows from 1 in the given order, without one task per group.

    Rows are cut into ranges by group and order, numbered within their range and moved up by the rows
    of the group in earlier ranges. The cut is kept as a checkpoint, so a retried task sees the same ranges.
    """
    part = "__range"
    cut = checkpointed(df.repartitionByRange(*[F.col(c) for c in group_cols], *order_cols)
                       .withColumn(part, F.spark_partition_id()))
    # At most one row per range and group.
    sizes = cut.groupBy(*group_cols, part).agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy(*group_cols).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group_cols, part, F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy(*group_cols, part).orderBy(*order_cols))
    return (cut.withColumn("__n", within).join(offsets, [*group_cols, part])
            .select(*df.columns, (F.col("__n") + F.col("__before")).alias(out_col)))
