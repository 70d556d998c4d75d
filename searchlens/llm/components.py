"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.session import checkpointed


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on its smallest neighbour."""
    if larger:
        near = links.union(links.select("b", "a")).toDF("node", "near")
    else:
        near = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    lowest = near.groupBy("node").agg(F.min("near").alias("low")).select(
        "node", F.least("node", "low").alias("low"))
    joined = near.join(lowest, "node")
    if larger:
        hung = joined.filter("near > node").select(F.col("near").alias("a"), F.col("low").alias("b"))
    else:
        hung = joined.select(F.col("near").alias("a"), F.col("low").alias("b")).union(
            lowest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return hung.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component_id)`` for every node of ``links`` (two columns of long ids).

    The component is the smallest id that links reach. Alternates the large-star and
    small-star steps, which halve distances, until the links no longer change; each
    round is a checkpoint in the shared folder. Links may repeat, and a link of a node
    with itself or a NULL is ignored; no links give no rows.
    """
    links = checkpointed(links.toDF("a", "b").filter("a <> b").distinct())
    state = None
    while True:
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        links = checkpointed(_stars(_stars(links, larger=True), larger=False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component_id")).union(
        links.select("b", "b").distinct())
