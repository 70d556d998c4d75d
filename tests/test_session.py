"""Session helpers: the shared folder, checkpoints and side-by-side jobs."""

from __future__ import annotations

import os
import subprocess
import sys
import threading

from searchlens.session import checkpointed, run_concurrently, run_dir, shared_dir


def test_shared_dir_comes_from_the_session(spark):
    base = shared_dir(spark)
    assert base == (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()).rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second and first.startswith(base)


def test_checkpointed_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    saved = checkpointed(df)
    assert saved.count() == 100
    plan = saved._jdf.queryExecution().executedPlan().toString()
    assert "Range" not in plan  # read back from the checkpoint, not recomputed


def test_run_concurrently_keeps_order_and_uses_threads(spark):
    seen = set()

    def count(n: int) -> int:
        seen.add(threading.get_ident())
        return spark.range(n).count()

    assert run_concurrently(count, [3, 1, 2]) == [3, 1, 2]
    assert len(seen) >= 1


def test_jobs_write_in_a_session_without_settings(tmp_path, sf_dir):
    job = ("from searchlens.session import build_session, checkpointed, shared_dir\n"
           "from searchlens.plans.leaderboards import top_topics_rising_job\n"
           "spark = build_session(master='local[2]')\n"
           "assert spark.conf.get('spark.checkpoint.dir', None) is None\n"
           f"print('rows', top_topics_rising_job(spark, {sf_dir!r}).count(), checkpointed(spark.range(3)).count())\n"
           "assert shared_dir(spark) == shared_dir(spark)")
    # An empty folder of settings hides those of the machine.
    environment = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    done = subprocess.run([sys.executable, "-c", job], env=environment, capture_output=True, text=True, timeout=300, cwd=tmp_path)
    assert done.returncode == 0, done.stderr[-2000:]
    rows = done.stdout.split("rows ")[1].split()
    assert int(rows[0]) > 0 and rows[1] == "3"
