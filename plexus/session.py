"""Session construction and shared-storage helpers.

Jobs never pick a machine-local scratch folder: anything that must outlive a
task (stream checkpoints, lineage cuts, stream sinks written by a query) goes
below the folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every plexus job relies on: adaptive execution (runtime coalescing,
# broadcast conversion and skew-join splitting) and UTC timestamps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Heap for a session started here in local mode, where the driver JVM also runs
# every task. Ignored when the JVM is already running (a cluster launch sets it).
LOCAL_DRIVER_MEMORY = "8g"


def build_session(master: str | None = None, app_name: str = "plexus",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if master and master.startswith("local"):
        settings["spark.driver.memory"] = LOCAL_DRIVER_MEMORY
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the cluster.

    Reads ``spark.checkpoint.dir`` (or a directory set with
    ``SparkContext.setCheckpointDir``). On a cluster it raises if neither is
    set, since a machine-local folder would not survive the loss of an
    executor; a local-mode session gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no executors to lose, so a fresh local
        # folder is as durable as the session itself.
        folder = tempfile.mkdtemp(prefix="plexus-checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; configure a shared folder for checkpoints")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/plexus/{job}/{uuid.uuid4().hex}"
