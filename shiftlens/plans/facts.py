"""The two fact tables, the written roster and the reject table.

* ``attendance``: one row per agent and nominal date, partitioned by nominal date.
* ``adherence``: one row per agent, run date and nominal date, partitioned by run date.

Both keys contain their partition column, so a merge only ever rewrites the
partitions its updates touch.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.functions import ntz_literal
from shiftlens.operators.feeds import SITE_DAY, failed_days, feed_ledger
from shiftlens.operators.roster import ROSTER_KEY, roster_rejects
from shiftlens.plans.merge import PartitionedTable, SnapshotTable, insert_missing, latched_upsert
from shiftlens.session import materialize, new_run_dir
from shiftlens.sources.tables import SCHEMAS, flat_schema

ADHERENCE_FACT = flat_schema(
    "session_id string, date_orig timestamp_ntz, date_proc timestamp_ntz, agent string, campaign string, "
    "in_seconds bigint, out_seconds bigint, run_date date"
)
ATTENDANCE_FACT = flat_schema(
    "session_id string, date_orig timestamp_ntz, date_proc timestamp_ntz, agent string, campaign string, "
    "rostered boolean, absent boolean, tardy boolean, nominal_date date"
)
ROSTER = flat_schema(
    "employee_sk string, nominal_date date, span_start timestamp_ntz, span_stop timestamp_ntz, "
    "shift_start timestamp_ntz, shift_stop timestamp_ntz, site_id string, external_id string, "
    "site_agent string, run_date date"
)
FEEDS = flat_schema(
    "site_id string, endpoint string, usable bigint, failed bigint, last_usable timestamp_ntz, run_date date"
)
REJECTS = flat_schema("employee_sk string, nominal_date date, site_id string, reason string, run_date date")


class FactStore:
    """Locations of the maintained tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_run_dir(spark, "facts")
        self.adherence = PartitionedTable(spark, self._p("adherence"), ADHERENCE_FACT, ["session_id"], "run_date")
        self.attendance = PartitionedTable(
            spark, self._p("attendance"), ATTENDANCE_FACT, ["session_id"], "nominal_date"
        )
        self.roster = PartitionedTable(
            spark, self._p("roster"), ROSTER, ["run_date", "employee_sk", "nominal_date"], "run_date"
        )
        self.rejects = PartitionedTable(
            spark, self._p("roster_rejects"), REJECTS, ["run_date", "employee_sk", "nominal_date", "reason"],
            "run_date",
        )
        self.feeds = PartitionedTable(
            spark, self._p("feeds"), FEEDS, ["site_id", "run_date", "endpoint"], "run_date"
        )
        self.control = SnapshotTable(spark, self._p("run_control"), SCHEMAS["run_control"])

    def _p(self, name: str) -> str:
        return os.path.join(self.root, name)


def record_feeds(store: FactStore, classified: DataFrame) -> None:
    """Enter all replies known for some days in the ledger of feeds, in place of what it says of these days."""
    store.feeds.upsert(feed_ledger(classified))


def without_failed_days(store: FactStore, rows: DataFrame) -> DataFrame:
    """``rows`` except those of sites and run dates that lack a required feed, so that their facts stay as they are."""
    return rows.join(failed_days(store.feeds.read()), SITE_DAY, "left_anti") if store.feeds.exists() else rows


def _clock(as_of: datetime):
    return ntz_literal(as_of)


def write_adherence(store: FactStore, totals: DataFrame, as_of: datetime) -> None:
    """Upsert adherence totals."""
    rows = totals.select(
        "session_id", _clock(as_of).alias("date_orig"), "date_proc", "agent", "campaign",
        "in_seconds", "out_seconds", "run_date",
    )
    store.adherence.upsert(rows)


def write_attendance(store: FactStore, seeds: DataFrame, verdicts: DataFrame, as_of: datetime) -> None:
    """Seed missing keys, then upsert judged verdicts without touching tardy or absent rows.

    Both steps run as one merge over the partitions the seeds touch.
    """
    cols = ATTENDANCE_FACT.fieldNames()
    seed_rows = seeds.withColumn("date_orig", _clock(as_of)).select(*cols)
    verdict_rows = verdicts.filter(F.col("judged")).withColumn("date_orig", _clock(as_of)).select(*cols)
    frozen = F.col("absent") | F.col("tardy")
    store.attendance.merge(
        seed_rows,
        lambda t, s: latched_upsert(insert_missing(t, s, ["session_id"]), verdict_rows, ["session_id"], frozen),
    )


def write_roster(store: FactStore, roster: DataFrame, scope: DataFrame | None = None) -> DataFrame:
    """Replace the roster within ``scope``, and its rejects with it; return the written rows.

    ``scope`` holds run dates, alone or with site ids; without it the whole stored roster is replaced. A
    shift that was cancelled since the last run so leaves the roster, and a mended row leaves the rejects.
    """
    if scope is None:
        scope = roster.select("run_date").union(store.roster.read().select("run_date")).distinct()
    scope = materialize(scope, "roster-scope")
    store.roster.replace(roster, scope)
    written = store.roster.read().join(scope, scope.columns, "left_semi")
    sites = written.select(*ROSTER_KEY, "site_id")
    rejects = roster_rejects(written).drop("site_id").join(sites, ROSTER_KEY)
    store.rejects.replace(rejects, scope)
    return written


def current_control(store: FactStore, delivered: DataFrame) -> DataFrame:
    """The control table as the last run left it; before the first run, the delivered one."""
    if not store.control.exists():
        store.control.write(delivered)
    return materialize(store.control.read(), "control")
