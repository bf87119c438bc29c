"""Session helpers: a configured SparkSession and the shared folders jobs write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "racestar",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or get) a SparkSession with the settings the jobs assume: UTC session time,
    adaptive execution with skew-join splitting, and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _strip_file_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def warehouse_dir(spark: SparkSession) -> str:
    """The catalog's warehouse folder (shared storage on a cluster)."""
    return spark.conf.get("spark.sql.warehouse.dir")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``; it is only set here, under the warehouse
    folder, when the session has none (as in a bare local session).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or os.path.join(warehouse_dir(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder under the warehouse for one run of a job family."""
    safe = "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in label)[-60:]
    return os.path.join(warehouse_dir(spark), "racestar", f"{safe}-{uuid.uuid4().hex[:12]}")


def file_marks(spark: SparkSession, path: str) -> tuple:
    """Name, length and modification time of the file at ``path``, or of each file in that folder;
    empty if there is none. They change when the data do."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.listStatus(target) if files.exists(target) else []
    return tuple(sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in found))
