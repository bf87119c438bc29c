"""Layer tables (bronze, silver, gold) stored as Parquet folders and registered by name.

Every overwrite lands in a new version folder and the name is then re-pointed at it, so a
table can be rebuilt from a plan that reads its previous version, and a failed write never
leaves a half-replaced table behind the name.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    """Tables named ``layer.table`` under one root folder."""

    def __init__(self, spark: SparkSession, root: str, register: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register = register
        self._current: dict[str, str] = {}
        self._columns: dict[str, list[str]] = {}
        self._versions: dict[str, int] = {}
        self._appended: set[str] = set()
        self._partition_by: dict[str, list[str]] = {}
        self._schemas: dict[str, T.StructType] = {}
        self._written: set[str] = set()

    # -- naming -------------------------------------------------------------------------
    @staticmethod
    def split(name: str) -> tuple[str, str]:
        layer, _, table = name.partition(".")
        if not table:
            raise ValueError(f"table name must be layer.table: {name!r}")
        return layer, table

    def path(self, name: str) -> str:
        if not self.exists(name):
            raise KeyError(f"table {name} has not been written")
        return self._current[name]

    def exists(self, name: str) -> bool:
        """Whether the table has been written, by this object or by an earlier run."""
        if name not in self._current:
            self._find_stored(name)
        return name in self._current

    def _find_stored(self, name: str) -> None:
        """Take up the table's versions in storage: the latest complete one is current, and new
        ones are numbered after the last, complete or not."""
        if name in self._versions:
            return
        layer, table = self.split(name)
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, layer, table))
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = files.listStatus(folder) if files.exists(folder) else []
        versions = sorted(s.getPath().getName() for s in found if s.getPath().getName().startswith("v"))
        self._versions[name] = int(versions[-1][1:]) if versions else 0
        for version in reversed(versions):
            target = os.path.join(self.root, layer, table, version)
            if files.exists(self.spark._jvm.org.apache.hadoop.fs.Path(target, "_SUCCESS")):
                stored = self.spark.read.parquet(target)
                parts = [s.getPath().getName().partition("=") for s in files.listStatus(
                    self.spark._jvm.org.apache.hadoop.fs.Path(target)) if s.isDirectory()]
                self._current[name], self._schemas[name], self._columns[name] = target, stored.schema, stored.columns
                self._partition_by[name] = sorted({column for column, equals, _ in parts if equals})
                return

    def partition_columns(self, name: str) -> list[str]:
        """The columns the stored table is partitioned by."""
        return self._partition_by[name] if self.exists(name) else []

    # -- writing ------------------------------------------------------------------------
    def write(self, df: DataFrame, name: str, mode: str = "overwrite",
              partition_by: Sequence[str] | None = None) -> DataFrame:
        """Save ``df`` as table ``name``; ``overwrite`` replaces rows and schema, ``append``
        adds rows, ``ignore`` leaves a table that exists as it is, and ``error`` refuses to touch
        one. Returns the table as stored."""
        if mode not in ("overwrite", "append", "ignore", "error", "errorifexists"):
            raise ValueError(f"unknown save mode: {mode}")
        layer, table = self.split(name)
        if self.exists(name) and mode == "ignore":
            return self.read(name)
        if self.exists(name) and mode.startswith("error"):
            raise FileExistsError(f"table {name} exists")
        if mode == "append" and name in self._current:
            target = self._current[name]
            self._appended.add(name)
        else:
            version = self._versions.get(name, 0) + 1
            self._versions[name] = version
            target = os.path.join(self.root, layer, table, f"v{version:04d}")
        writer = df.write.mode("append" if mode == "append" else "errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)
        self._written.add(target)
        if mode != "append" or name not in self._columns:
            self._columns[name] = list(df.columns)
            stored = [f for f in df.schema.fields if f.name not in set(partition_by or [])]
            stored += [df.schema[c] for c in partition_by or []]
            self._schemas[name] = T.StructType(stored)
            self._partition_by[name] = list(partition_by or [])
        self._current[name] = target
        if self.register:
            self._register(layer, table, target, name)
        return self.read(name)

    def drop_superseded(self) -> None:
        """Remove the versions that this object wrote and has replaced since. Frames that were read
        from them can't be used afterwards."""
        for target in self._written - set(self._current.values()):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(target)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.discard(target)

    def overwrite_partitions(self, df: DataFrame, name: str) -> DataFrame:
        """Replace, in the table's current version, only the partitions that ``df`` has rows
        for (dynamic partition overwrite); other partitions stay as they are. ``df`` may read the
        table itself: old files are only replaced once all new ones are written. Returns the table."""
        parts = self._partition_by.get(name)
        if not parts:
            raise ValueError(f"{name} is not partitioned")
        (df.select(*self._columns[name]).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*parts)
         .format("parquet").save(self.path(name)))
        if self.register:
            layer, table = self.split(name)
            self._register(layer, table, self.path(name), name)
        return self.read(name)

    def register_stored(self, name: str) -> None:
        """Make a table of an earlier run readable by name in this catalog."""
        self._register(*self.split(name), self.path(name), name)

    def _register(self, layer: str, table: str, target: str, name: str) -> None:
        """Point ``layer.table`` at the written folder, with the known schema so that no
        schema inference job runs."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(layer)}")
        qualified = f"{quoted(layer)}.{quoted(table)}"
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        schema = self._schemas[name]
        if self._partition_by.get(name):
            parts = self._partition_by[name]
            columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
            location = target.replace("'", "\\'")
            self.spark.sql(f"CREATE TABLE {qualified} ({columns}) USING parquet "
                           f"PARTITIONED BY ({', '.join(quoted(p) for p in parts)}) LOCATION '{location}'")
            self.spark.catalog.recoverPartitions(f"{layer}.{table}")
        else:
            self.spark.catalog.createTable(f"{layer}.{table}", path=target, source="parquet", schema=schema)
        self.spark.sql(f"REFRESH TABLE {qualified}")

    # -- reading ------------------------------------------------------------------------
    def read(self, name: str, row_key: str | None = None) -> DataFrame:
        """The table's current version, columns in the order they were written. With
        ``row_key`` a column of that name carries a deterministic hash unique to each stored
        row (file path and row index), e.g. to split runs of identical rows."""
        path, reader = self.path(name), self.spark.read
        if name in self._appended:
            # Appends may have widened the schema; merging footers costs a job, so only here.
            reader = reader.option("mergeSchema", "true")
        else:
            reader = reader.schema(self._schemas[name])
        df = reader.parquet(path)
        if row_key:
            from racestar.operators.partitioning import file_row_key

            df = df.select("*", file_row_key().alias(row_key))
        cols = self._columns.get(name)
        present = set(df.columns)
        if cols and all(c in present for c in cols):
            extra = [c for c in df.columns if c not in set(cols) and c != row_key]
            extra += [row_key] if row_key else []
            df = df.select(*[F.col(quoted(c)) for c in cols + extra])
        return df

    def store_view(self, name: str, query: str) -> None:
        """Keep a view as SQL in the catalog, where every session and later run finds it."""
        layer, view = self.split(name)
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(layer)}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {quoted(layer)}.{quoted(view)} AS {query}")

    def publish_view(self, df: DataFrame, view_name: str) -> DataFrame:
        """Register ``df`` as a session view and return the view queried by name."""
        df.createOrReplaceTempView(view_name)
        return self.spark.table(view_name)
