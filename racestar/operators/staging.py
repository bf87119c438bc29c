"""Intermediate tables on shared storage.

A job that reads an intermediate result more than once, or loops over it, writes it as Parquet
below the session's checkpoint folder and goes on from the files. That cuts the lineage, and a
lost executor costs only the tasks it was running.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from racestar.session import ensure_checkpoint_dir


class Staging:
    """A folder of one run's intermediate tables.

    ``drop`` frees a table as soon as nothing reads it any more; whatever is left goes when the
    application ends. Only tables that this object wrote are ever removed.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = os.path.join(ensure_checkpoint_dir(spark), "staged", uuid.uuid4().hex)
        self._paths: dict[int, str] = {}
        path = spark._jvm.org.apache.hadoop.fs.Path(self.root)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)

    def path(self, name: str) -> str:
        """A fresh path inside this run's folder."""
        return os.path.join(self.root, f"{name}-{uuid.uuid4().hex[:8]}")

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return it as read back from storage.

        What was shuffled to make it is freed right away: later steps read the table instead."""
        path = self.path("table")
        free = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        before = self.spark.conf.get(free, "false")
        self.spark.conf.set(free, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(free, before)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(kept)] = path
        return kept

    def clear(self) -> None:
        """Remove all tables that ``keep`` returned so far."""
        self._fs.delete(self.spark._jvm.org.apache.hadoop.fs.Path(self.root), True)
        self._paths.clear()

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables returned by ``keep``; frames derived from them can't be read afterwards."""
        for table in tables:
            path = self._paths.pop(id(table), None)
            if path:
                self._fs.delete(self.spark._jvm.org.apache.hadoop.fs.Path(path), True)
