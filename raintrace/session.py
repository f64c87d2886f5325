"""Session settings and the shared work folder.

Every job that cuts lineage writes under the folder the cluster names in
``spark.checkpoint.dir``; the setting is read from the session.  Only a local
session without the setting (tests, a laptop) gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
    # First-arrival state is kept per sample key without a time limit: keep it on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "raintrace", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (UTC wall clock, AQE on, UI off)."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local session without one gets a new temporary folder; a cluster session
    without one is an error, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = current
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
        base = tempfile.mkdtemp(prefix="raintrace-")
        sc.setCheckpointDir(base)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the work folder for one run of one job."""
    return f"{work_dir(spark)}/raintrace/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex[:12]}"


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It does so once the driver's garbage collector finds that nothing refers to them,
    which can take long on a driver with free memory, while the executors' disks fill up.
    """
    spark.sparkContext._jvm.System.gc()


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
