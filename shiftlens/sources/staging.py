"""Service replies kept as tables: what was usable flattened per endpoint, what was not with its reason.

Every row is stamped with the site, run date and fetch time of its reply. Rows are filed by run date and
batch, so landing a batch again replaces its own rows, and a failed reply leaves earlier ones in place.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.sources import replies as intake
from shiftlens.sources import xml

PARSERS = {
    "sites": ("SysInfo", xml.parse_site_replies),
    "supergroups": ("EmployeeSuperGroups", xml.parse_supergroup_replies),
    "employees": ("Employees", xml.parse_employee_replies),
    "users": ("Users", xml.parse_user_replies),
    "perspective_states": ("Perspectives", xml.parse_perspective_replies),
    "segment_summaries": ("Summaries", xml.parse_summary_replies),
    "schedule_spans": ("TimePeriodResolution", xml.parse_schedule_replies),
    "container_spans": ("ContainerSpans", xml.parse_container_spans),
    "state_statistics": ("ContainerSpans", xml.parse_state_statistics),
}
REJECTS = {
    "sites": ("SysInfo", xml.site_rejects),
    "employees": ("Employees", xml.employee_rejects),
    "users": ("Users", xml.user_rejects),
    "segment_summaries": ("Summaries", xml.summary_rejects),
    "schedule_spans": ("TimePeriodResolution", xml.schedule_rejects),
}
STAMP = ["request_id", "site_id", "run_date", "fetched_at"]


def rejected_elements(usable: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Elements that no table can take, with the table they were meant for and the reason."""
    found = [
        reject(intake.usable(usable, endpoint)).select("request_id", F.lit(table).alias("table"), "reason")
        for table, (endpoint, reject) in REJECTS.items()
        if tables is None or table in tables
    ]
    return reduce(DataFrame.unionAll, found)


class ReplyStaging:
    """The staging tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._schemas = {}

    def _write(self, rows: DataFrame, table: str, batch_id: int, *folders: str) -> None:
        rows = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        self._schemas[table] = rows.schema
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            *folders, "batch_id"
        ).parquet(os.path.join(self.root, table))

    def read(self, table: str) -> DataFrame:
        """All rows landed so far, by this object or by an earlier run."""
        reader = self.spark.read
        if table in self._schemas:
            reader = reader.schema(self._schemas[table])
        return reader.parquet(os.path.join(self.root, table))

    def land(self, replies: DataFrame, batch_id: int, tables: list[str] | None = None) -> DataFrame:
        """Classify and file a batch of replies, flattened into ``tables`` (default: all); return its replies.

        The batch is written by endpoint first, so each parser reads only the replies it understands.
        """
        self._write(intake.classify_replies(replies), "replies", batch_id, "endpoint")
        landed = self.read("replies").filter(F.col("batch_id") == batch_id).drop("batch_id")
        self._write(intake.quarantine(landed), "quarantine", batch_id)
        usable = intake.usable(landed)
        stamp = usable.select(*STAMP)

        def stamped(rows: DataFrame) -> DataFrame:
            return rows.drop("site_id").join(stamp, "request_id")

        for table, (endpoint, parse) in PARSERS.items():
            if tables is None or table in tables:
                # The three kinds of spans become three tables: one folder each, filled in one pass.
                folders = ["kind", "run_date"] if table == "container_spans" else ["run_date"]
                self._write(stamped(parse(intake.usable(usable, endpoint))), table, batch_id, *folders)
        self._write(stamped(rejected_elements(usable, tables)), "rejects", batch_id, "run_date")
        self._write(stamped(xml.named_employees(usable)), "named_employees", batch_id)
        return landed
