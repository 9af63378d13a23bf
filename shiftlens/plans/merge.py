"""Keyed merges, and Parquet tables that survive a writer killed at any moment.

The merge rules are pure functions of two DataFrames. The tables persist their results without ever
changing a stored file: a write adds folders of a new version, and then one small commit file, put in place by an
atomic rename, says which folders make up the table from now on. Before that moment readers see the old
table, after it the new one, and what a killed write left behind is never read. A reader keeps the version it began with.
Folders of earlier versions stay until the storage's own retention removes them.
"""

from __future__ import annotations

import json
import uuid
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def upsert(target: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Replace rows whose key appears in ``updates`` and add the new keys (last write wins)."""
    return target.join(updates.select(*key), key, "left_anti").unionByName(updates)


def insert_missing(target: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """Add only rows whose key is not yet present; existing rows never change."""
    return target.unionByName(rows.join(target.select(*key), key, "left_anti"))


def latched_upsert(target: DataFrame, updates: DataFrame, key: list[str], frozen: Column) -> DataFrame:
    """Upsert, except that target rows satisfying ``frozen`` are never changed."""
    settled = target.filter(frozen).select(*key)
    return upsert(target, updates.join(settled, key, "left_anti"), key)


class VersionedTable:
    """Folders of Parquet files, and numbered commits that each list the folders in force."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _hadoop_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def _commits(self) -> list[int]:
        fs, folder = self._hadoop_path(f"{self.path}/_commits")
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit())

    def _folders(self) -> dict[str, str]:
        """The folder in force for each partition."""
        commits = self._commits()
        if not commits:
            return {}
        fs, file = self._hadoop_path(f"{self.path}/_commits/{commits[-1]:010d}.json")
        stream = fs.open(file)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, folders: dict[str, str]) -> None:
        """Put the next commit in place; fails if another writer was faster."""
        number = max(self._commits(), default=0) + 1
        fs, draft = self._hadoop_path(f"{self.path}/_commits/{uuid.uuid4().hex}.draft")
        stream = fs.create(draft)
        stream.write(json.dumps(folders).encode())
        stream.close()
        jvm, gateway = self.spark.sparkContext._jvm, self.spark.sparkContext._gateway
        hadoop = jvm.org.apache.hadoop.fs
        files = hadoop.FileContext.getFileContext(draft.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        never_overwrite = gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        files.rename(draft, hadoop.Path(f"{self.path}/_commits/{number:010d}.json"), never_overwrite)

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        schema = StructType([*self.schema.fields, StructField("version", StringType())])
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(*self.schema.fieldNames())

    def exists(self) -> bool:
        return bool(self._commits())

    def read(self) -> DataFrame:
        """Current content; an empty frame with the table's schema before the first write."""
        return self._read(list(self._folders().values()))


class PartitionedTable(VersionedTable):
    """A Parquet table partitioned by one column and maintained by keyed merges."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: list[str], partition: str):
        super().__init__(spark, path, schema)
        self.key = key
        self.partition = partition

    def _write(self, rows: DataFrame, version: str) -> dict[str, str]:
        """Write ``rows`` as folders of a version, which are not yet in force."""
        # Rebalanced by date: a small date ends up in one file, a large one is split over several writers.
        laid_out = rows.hint("rebalance", F.col(self.partition)).withColumn("version", F.lit(version))
        laid_out.write.mode("append").partitionBy(self.partition, "version").parquet(self.path)
        fs, pattern = self._hadoop_path(f"{self.path}/{self.partition}=*/version={version}")
        names = [f.getPath().getParent().getName() for f in fs.globStatus(pattern) or []]
        return {name: f"{name}/version={version}" for name in names}

    def merge(
        self,
        updates: DataFrame,
        rule: Callable[[DataFrame, DataFrame], DataFrame],
        partitions: DataFrame | None = None,
    ) -> None:
        """Apply ``rule(existing, updates)`` to the partitions ``updates`` touches.

        ``partitions`` (one column, named as the partition column) adds more of them, which ``rule`` may
        leave without rows.
        """
        updates = updates.select(*self.schema.fieldNames())
        stored = self._folders()
        touched: set[str] = set()
        if stored:
            values = updates.select(self.partition)
            values = (values if partitions is None else values.union(partitions)).distinct()
            value = F.coalesce(F.col(self.partition).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
            touched = {f"{self.partition}={row[0]}" for row in values.select(value).collect()}
        existing = self._read([folder for name, folder in stored.items() if name in touched])
        written = self._write(rule(existing, updates), uuid.uuid4().hex)
        self._publish({name: folder for name, folder in stored.items() if name not in touched} | written)

    def replace(self, rows: DataFrame, scope: DataFrame) -> None:
        """Make ``rows`` the whole content within ``scope``: partition values, or combinations with other columns."""
        self.merge(
            rows,
            lambda old, new: old.join(scope, scope.columns, "left_anti").unionByName(new),
            scope.select(self.partition),
        )

    def upsert(self, updates: DataFrame) -> None:
        self.merge(updates, lambda t, u: upsert(t, u, self.key))

    def insert_missing(self, rows: DataFrame) -> None:
        self.merge(rows, lambda t, u: insert_missing(t, u, self.key))

    def latched_upsert(self, updates: DataFrame, frozen: Column) -> None:
        self.merge(updates, lambda t, u: latched_upsert(t, u, self.key, frozen))


class SnapshotTable(VersionedTable):
    """A small unpartitioned table rewritten whole (control rows, settings)."""

    def write(self, df: DataFrame) -> None:
        folder = f"version={uuid.uuid4().hex}"
        df.select(*self.schema.fieldNames()).write.parquet(f"{self.path}/{folder}")
        self._publish({"": folder})
