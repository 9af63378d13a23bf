"""Stream sources, the judgeable shifts and the batch-keyed span store shared by the streams."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from shiftlens.config import EngineConfig
from shiftlens.operators import identity, roster
from shiftlens.plans.merge import VersionedTable
from shiftlens.sources.tables import SCHEMAS, Tables, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_feed(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet files with an explicit schema.

    ``path`` is a landing folder that files arrive in, a glob over such
    folders, or a single Parquet file (read through a one-file glob).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if any(ch in path for ch in "*?[") or _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("basePath", folder).parquet(os.path.join(folder, name[:-1] + f"[{name[-1]}]"))


def read_table_feed(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_feed(spark, table_path(tables_dir, name), SCHEMAS[name], max_files_per_trigger)


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def judgeable_shifts(t: Tables, config: EngineConfig, keys: DataFrame | None = None) -> DataFrame:
    """Judgeable roster rows, limited to the ``(run_date, employee_sk)`` pairs of ``keys`` if given."""
    ids = identity.employees_with_identity(t.employees, t.wfm_users)
    built = roster.daily_roster(
        t.schedule_spans, t.segment_summaries, ids, config.perspective_sk, config.default_state_sk, keys
    )
    return roster.judgeable(built, config.identity_mode)


class SpanStore(VersionedTable):
    """Every feed row seen so far, in folders by day and batch.

    Storing a batch again replaces what it stored before. A day that has gathered ``most_parts`` batches has them
    merged into one folder, of which ``keep`` says what still counts, so that a day restated over and over
    takes no more files and rows to read than one delivered once. Batch and merged folder take effect with one commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day_of: str,
        keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        most_parts: int = 8,
    ):
        super().__init__(spark, path, schema)
        self.day_of = day_of
        self.keep = keep
        self.most_parts = most_parts

    def _rows(self, folders: Iterable[str]) -> DataFrame:
        """Stored rows with the ``day`` they are filed under."""
        layout = [StructField("day", DateType()), StructField("version", StringType())]
        reader = self.spark.read.schema(StructType([*self.schema.fields, *layout])).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).drop("version")

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write rows that have a ``day``; the new folder of each day."""
        version = uuid.uuid4().hex
        rows.withColumn("version", F.lit(version)).write.mode("append").partitionBy("day", "version").parquet(self.path)
        fs, pattern = self._hadoop_path(f"{self.path}/day=*/version={version}")
        days = [f.getPath().getParent().getName() for f in fs.globStatus(pattern) or []]
        return {day: f"{day}/version={version}" for day in days}

    def append(self, batch: DataFrame, batch_id: int, day=None) -> None:
        """Store a batch; ``day`` may be a generator (``explode``) to file a row under several days."""
        day = F.to_date(self.day_of) if day is None else day
        written = self._write(batch.select(*self.schema.fieldNames(), day.alias("day")))
        # The batch's own rows stay apart until the next one, as it may be delivered again.
        parts = {name: folder for name, folder in self._folders().items() if not name.endswith(f"/batch={batch_id}")}
        full = {d: [name for name in parts if name.startswith(f"{d}/")] for d in written}
        full = {d: names for d, names in full.items() if len(names) >= self.most_parts}
        if full:
            merged = self._write(self.keep(self._rows(parts.pop(name) for names in full.values() for name in names)))
            parts |= {f"{d}/merged": folder for d, folder in merged.items()}
        self._publish(parts | {f"{d}/batch={batch_id}": folder for d, folder in written.items()})

    def read_days(self, days: DataFrame) -> DataFrame:
        """Rows of the given days (``days`` has one column ``day``); other days' files are not even listed."""
        wanted = {f"day={row[0]}" for row in days.distinct().collect()}
        return self._read([folder for name, folder in self._folders().items() if name.split("/")[0] in wanted])
