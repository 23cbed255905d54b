"""Spark session defaults and the shared work folder.

The jobs rely on Catalyst and adaptive query execution rather than hand
tuning: AQE coalesces small shuffle partitions, splits skewed join
partitions and turns sort-merge joins into broadcast joins when a side turns
out small at run time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

SCALE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoint files of datasets no longer referenced are removed by Spark.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app: str = "ghgspark",
    driver_memory: str | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the defaults the jobs are written for.

    On a cluster the master, memory and shuffle partition count come from
    the submit command; ``shuffle_partitions`` should then be sized so that
    one shuffle partition holds roughly 128-256 MB.  ``driver_memory`` only
    takes effect when this call starts the JVM (in local mode the driver
    runs every task).  ``checkpoint_dir`` is the folder for intermediate
    tables, on storage that all executors share; without it the setting
    ``spark.checkpoint.dir`` of the submit command holds.
    """
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in SCALE_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    It must be on storage that every executor can reach and is set when the
    session is built; a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not root and context is not None:
        root = context.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("build the session with spark.checkpoint.dir: a folder on storage shared by all executors")
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
