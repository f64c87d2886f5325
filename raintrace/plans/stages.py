"""Written intermediate tables shared by the jobs of one session.

The clean run's stages (clean samples, clean weather, geolocated samples, the
linked table) feed dozens of analysis jobs.  Each is computed once per session
and state of the input tables, written as Parquet under the shared work folder, and read
back -- which also cuts lineage, so a lost executor recomputes from the written
table instead of from the raw inputs.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from raintrace.session import work_dir

_LOCK = threading.RLock()
_WRITTEN: dict[tuple[str, str, str], str] = {}
INPUTS = ("rad_samples", "commune_gazetteer", "weather_daily")


def input_state(spark: SparkSession, base_dir: str) -> str:
    """The folder with its tables' file counts, sizes and times of change."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    state = [base_dir.rstrip("/")]
    for name in INPUTS:
        path = jvm.org.apache.hadoop.fs.Path(f"{state[0]}/{name}.parquet")
        files = path.getFileSystem(conf)
        if files.exists(path):
            held = files.getContentSummary(path)
            state.append(f"{name} {held.getFileCount()} {held.getLength()} {files.getFileStatus(path).getModificationTime()}")
    return "\n".join(state)


def _key(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str, str]:
    return spark.sparkContext.applicationId, input_state(spark, base_dir), name


def stage_path(spark: SparkSession, base_dir: str, name: str) -> str:
    digest = hashlib.sha1(input_state(spark, base_dir).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/raintrace/{spark.sparkContext.applicationId}/stages/{digest}/{name}"


def written_stage(spark: SparkSession, base_dir: str, name: str,
                  build: Callable[[], DataFrame]) -> DataFrame:
    """The stage ``name`` for ``base_dir``: written on first use, then read back."""
    key = _key(spark, base_dir, name)
    with _LOCK:
        path = _WRITTEN.get(key)
        if path is None:
            path = stage_path(spark, base_dir, name)
            build().write.mode("overwrite").parquet(path, compression="zstd")
            _WRITTEN[key] = path
    return spark.read.parquet(path)


def remember(spark: SparkSession, base_dir: str, name: str, path: str) -> None:
    """Record a table written elsewhere (e.g. by the clean run) as a stage."""
    with _LOCK:
        _WRITTEN[_key(spark, base_dir, name)] = path


def known_path(spark: SparkSession, base_dir: str, name: str) -> str | None:
    with _LOCK:
        return _WRITTEN.get(_key(spark, base_dir, name))
