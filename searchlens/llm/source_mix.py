"""Mix sources to target weights by hash thresholds, without a sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlens.session import checkpointed

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# The draw is a hash of HASH_BITS bits. Each level splits a bucket by LEVEL_BITS more.
HASH_BITS, LEVEL_BITS = 48, 12
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space (none for NULL)."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda word: word != "")


# Sources whose plan is sent to all executors: a few megabytes.
MAX_SENT = 100_000


def draw(doc_id: Column, seed: int) -> Column:
    """A document's fixed place in ``[0, 2**HASH_BITS)``."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 64 - HASH_BITS)


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``, one row per source.

    Sources in code-point order, NULL last, take the weights in turn and share the sum of
    all sizes. None gets more than MAX_REPEATS times its size; the excess goes to the
    others by weight. With sources ordered by size per weight, the capped ones come
    first, and the level of the rest follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before, everything = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    cap = F.col("source_size") * MAX_REPEATS
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levelled = totals.withColumn("weight", weight).withColumn("room", cap / F.col("weight")).withColumn(
        "level", left / left_weight)
    level = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", F.col("source").isNull(), "source", "level"))
                  ).over(everything)["level"]
    return levelled.withColumn("level", level).select(
        "source", "source_size", F.least(cap.cast("double"), F.col("weight") * F.col("level")).alias("target"))


def _small(plan: DataFrame) -> DataFrame:
    """A stored plan, sent to all executors unless there are very many sources: then rows are shuffled by source."""
    return F.broadcast(plan) if plan.count() <= MAX_SENT else plan


def mixing_plan(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``(source, source_size, target, repeats, threshold)``, one row per source.

    ``sizes`` has ``(source, size, draw)`` for every document. A document is taken
    ``repeats`` times, and once more if its draw lies below the threshold. To find the
    threshold, sizes are summed by source and bucket of the draw; only the bucket in
    which the budget runs out is split further, until it is one draw in 2**36.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = source_targets(totals, weights).withColumn("repeats", F.least(F.floor(ratio), F.lit(MAX_REPEATS))).select(
        "*", F.lit(0).cast("long").alias("prefix"),
        (F.col("target") - F.col("repeats") * F.col("source_size")).alias("budget"), F.lit(None).cast("long").alias("size"))
    plan = checkpointed(plan)
    bits = 0
    for _ in range(3):
        bits += LEVEL_BITS
        inside = sizes.join(_small(plan.select(F.col("source").alias("of"), "prefix")),
                            F.col("source").eqNullSafe(F.col("of"))
                            & (F.shiftrightunsigned("draw", HASH_BITS - bits + LEVEL_BITS) == F.col("prefix")))
        sums = inside.groupBy("of", F.shiftrightunsigned("draw", HASH_BITS - bits).alias("bucket")).agg(
            F.sum("size").alias("size"))
        running = F.sum("size").over(Window.partitionBy("of").orderBy("bucket"))
        spent = sums.withColumn("upto", running).join(
            plan.select(F.col("source").alias("source_"), "budget"), F.col("of").eqNullSafe(F.col("source_")))
        fits = F.col("upto") <= F.col("budget")
        found = spent.groupBy("of").agg(
            F.min(F.when(~fits, F.struct("bucket", "size"))).alias("next"), F.max("bucket").alias("last"),
            F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0)).alias("spent"))
        plan = checkpointed(plan.join(found, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "repeats",
            F.coalesce("next.bucket", F.col("last") + 1, F.lit(0)).alias("prefix"),
            (F.col("budget") - F.coalesce("spent", F.lit(0))).alias("budget"), F.col("next.size").alias("size")))
    # The draw at which the budget runs out is taken too if that comes nearer.
    nearer = F.when(F.col("budget") > F.col("size") / 2, 1).otherwise(0)
    return plan.select("source", "source_size", "target", "repeats",
                       F.shiftleft(F.col("prefix") + nearer, HASH_BITS - bits).alias("threshold"))


def with_repeats(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's ``source_size``, ``target`` and each row's number of ``copies`` to rows with ``source, draw``."""
    plan = _small(plan.withColumnRenamed("source", "_planned"))
    copies = (F.col("repeats") + F.when(F.col("draw") < F.col("threshold"), 1).otherwise(0)).cast("long")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("_planned"))).withColumn("copies", copies).drop(
        "_planned", "repeats", "threshold")


def document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    """``(doc_id, source, size, draw)``: words per document and its place in the draw."""
    return docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"),
                       draw(F.col("doc_id"), seed).alias("draw"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """The mixed corpus: rows of ``docs`` (with ``doc_id, source, text``), each as often as the mix takes it.

    The taken words of each source come within about one document of its target. Equal
    rows move together; NULL sources count as one source; documents without words follow
    their draw. An empty table stays empty. Reruns give the same rows.
    """
    plan = mixing_plan(checkpointed(document_sizes(docs, seed)), weights)
    keyed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("_row"), "source", draw(F.col("doc_id"), seed).alias("draw"))
    taken = with_repeats(keyed, plan).filter("copies > 0")
    return taken.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("_row.*")


def document_mix(spark: SparkSession, tables_dir: str, seed: int = 17) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    sizes = checkpointed(document_sizes(spark.read.parquet(f"{tables_dir}/documents.parquet"), seed))
    return with_repeats(sizes, mixing_plan(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
