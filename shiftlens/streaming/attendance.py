"""Judge attendance from the activity feed read as a stream.

A verdict rests on all spans stored so far. Every shift whose run date has ended starts out absent, since
absence is the lack of an event. A batch of activity then has the verdicts of the shifts around it derived
again over all their run dates, and these replace the stored rows. So neither the order of arrival nor the
size of batches nor a restart shows in the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.config import DEFAULT, EngineConfig
from shiftlens.functions import ntz_literal
from shiftlens.operators import attendance as att
from shiftlens.operators.snapshots import latest_snapshot
from shiftlens.plans.facts import ATTENDANCE_FACT, FactStore
from shiftlens.session import materialize, new_run_dir, shared_dir
from shiftlens.sources.tables import SCHEMAS, Tables
from shiftlens.streaming.common import SpanStore, judgeable_shifts, read_table_feed, run_available


def stream_attendance(
    spark: SparkSession,
    tables_dir: str,
    config: EngineConfig = DEFAULT,
    root: str | None = None,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Consume the activity feed and return the attendance table.

    ``feed`` defaults to the tables folder's ``actual_spans`` read as a stream. Reusing ``root`` resumes
    from its checkpoint.
    """
    shared_dir(spark)
    root = root or new_run_dir(spark, "stream-attendance")
    store = FactStore(spark, os.path.join(root, "tables"))
    spans = SpanStore(
        spark, os.path.join(root, "actual_spans"), SCHEMAS["actual_spans"], "container_start", keep=latest_snapshot
    )
    shifts = materialize(judgeable_shifts(Tables(spark, tables_dir), config), "shifts")

    def judge(rows: DataFrame) -> None:
        """Derive and store the verdicts of all keys in ``rows``, which holds every roster row of each key."""
        rows = materialize(rows, "touched-shifts")
        around = rows.select(
            "employee_sk", F.explode(F.sequence(F.date_sub("run_date", 1), F.date_add("run_date", 1))).alias("day")
        ).distinct()
        seen = spans.read_days(around.select("day").distinct())
        seen = seen.join(around.select("employee_sk").distinct(), "employee_sk", "left_semi")
        candidates = att.arrival_candidates(rows, seen, config.default_state_sk, config.band_minutes)
        replay = att.attendance_replay(att.first_arrival(rows, candidates), config.grace_minutes, config.campaign)
        ended = F.timestamp_add("SECOND", F.lit(86399), F.col("run_date").cast("timestamp_ntz"))
        replay = replay.withColumn("judged", F.col("judged") & (ended <= ntz_literal(config.as_of)))
        verdicts = att.attendance_verdicts(att.attendance_seed(rows, config.campaign), replay)
        store.attendance.upsert(
            verdicts.withColumn("date_orig", ntz_literal(config.as_of)).select(*ATTENDANCE_FACT.fieldNames())
        )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spans.append(batch, batch_id)
        day = F.to_date("container_start")
        near = batch.select(
            "employee_sk", F.explode(F.sequence(F.date_sub(day, 1), F.date_add(day, 1))).alias("run_date")
        ).distinct()
        keys = ["agent", "nominal_date"]
        judge(shifts.join(shifts.join(near, ["employee_sk", "run_date"], "left_semi").select(*keys).distinct(), keys, "left_semi"))

    known = store.attendance.read().select("agent", "nominal_date")
    judge(shifts.join(known, ["agent", "nominal_date"], "left_anti"))
    feed = feed if feed is not None else read_table_feed(spark, tables_dir, "actual_spans")
    run_available(feed.writeStream.foreachBatch(on_batch), os.path.join(root, "checkpoint"))
    return store.attendance.read()
