"""Session settings and the shared work folder.

Jobs that write (raw zone, core tables, checkpoints of streams) write under the
folder the cluster names in ``spark.checkpoint.dir``.  That folder must be on
storage every executor can reach; a machine-local fallback is used only for a
local-mode session that has none configured.
"""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock for timestamp arithmetic and AQE
# so shuffle partitions are coalesced and skewed join partitions split at run time.
SESSION_SETTINGS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join partition even when the operator after the join then
    # needs a shuffle of its own (e.g. de-duplicating a hot landing file).
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Floor for AQE's partition coalescing: small shuffles (e.g. a day-partitioned
    # write of a light day) still get parallel writers; large ones are unaffected.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "searchlens", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def allow_tasks(spark: SparkSession, tasks: int) -> None:
    """Let the session's shuffles have at least ``tasks`` parts, never fewer than it is set to.

    With a fixed number of parts, what one task sorts or groups grows with the tables.  Parts that turn out
    small are merged at run time.
    """
    parts = "spark.sql.shuffle.partitions"
    if tasks > int(spark.conf.get(parts)):
        spark.conf.set(parts, tasks)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``, else the context's checkpoint folder.  Only a
    local-mode session without either gets a fresh folder of its own, which the context keeps.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="searchlens-"))
        base = context.getCheckpointDir()
    elif not context.getCheckpointDir():
        context.setCheckpointDir(base)
    return base.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised as a reliable checkpoint in the shared folder.

    Cuts the plan's lineage, e.g. before overwriting partitions the plan reads,
    and survives the loss of the executors that computed it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/searchlens/{label}-{uuid.uuid4().hex[:12]}"


def run_concurrently(fn, items: list) -> list:
    """Run ``fn`` on each item from its own driver thread.

    For independent Spark jobs (writes of different tables): the scheduler
    runs their tasks side by side instead of one job after the other.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        return list(pool.map(fn, items))
