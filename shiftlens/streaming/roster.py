"""Rebuild the roster and seed attendance whenever schedule data lands.

Schedule spans arrive as a stream; summaries, employees and users are
re-read at every refresh. Each batch recomputes the roster rows of the
(employee, run date) pairs it touched from every span stored so far,
upserts them, and seeds attendance keys not yet present.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.config import DEFAULT, EngineConfig
from shiftlens.functions import ntz_literal
from shiftlens.operators import attendance as att
from shiftlens.operators import identity, roster
from shiftlens.plans.facts import FactStore
from shiftlens.session import new_run_dir
from shiftlens.sources.tables import SCHEMAS, Tables
from shiftlens.streaming.common import SpanStore, read_table_feed, run_available


def stream_roster_refresh(
    spark: SparkSession,
    tables_dir: str,
    config: EngineConfig = DEFAULT,
    root: str | None = None,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Consume schedule spans as a stream; return the final roster."""
    root = root or new_run_dir(spark, "stream-roster")
    store = FactStore(spark, os.path.join(root, "tables"))
    spans = SpanStore(spark, os.path.join(root, "schedule_spans"), SCHEMAS["schedule_spans"], "start")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Filed under every date it touches, so one day's read finds all its spans.
        spans.append(batch, batch_id, F.explode(roster.touching_dates(F.col("start"), F.col("stop"))))
        t = Tables(spark, tables_dir)
        touched = batch.filter(F.col("employee_sk").isNotNull()).select(
            "employee_sk", F.explode(roster.touching_dates(F.col("start"), F.col("stop"))).alias("run_date")
        ).distinct()
        seen = spans.read_days(touched.select(F.col("run_date").alias("day")).distinct()).join(
            touched.select("employee_sk").distinct(), "employee_sk", "left_semi"
        )
        ids = identity.employees_with_identity(t.employees, t.wfm_users)
        rows = roster.daily_roster(
            seen, t.segment_summaries, ids, config.perspective_sk, config.default_state_sk, touched
        )
        store.roster.upsert(rows)
        fresh = store.roster.read().join(touched, ["employee_sk", "run_date"], "left_semi")
        seeds = att.attendance_seed(roster.judgeable(fresh, config.identity_mode), config.campaign)
        store.attendance.insert_missing(
            seeds.withColumn("date_orig", ntz_literal(config.as_of))
        )

    feed = feed if feed is not None else read_table_feed(spark, tables_dir, "schedule_spans")
    run_available(feed.writeStream.foreachBatch(on_batch), os.path.join(root, "checkpoint"))
    return store.roster.read().select(*roster.ROSTER_COLUMNS)
