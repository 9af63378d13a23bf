"""Judge each shift when it falls due, while the activity feed keeps running.

Absence is the lack of an event, so no event can report it. Here the feed's own clock does: published shifts
wait in the stream's state, joined with the arrivals around their start. An arrival settles its shift at once. A
shift without one leaves the state as absent when the feed has passed the last moment at which an arrival would have
counted. Any agent's activity moves the clock, and neither a restart nor an event of the absent agent is needed.

A verdict is what the hourly live check would find. Activity that lands more than ``delay`` behind the feed comes too
late to prevent an absence; a refresh of late data or a replay sees to that.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from shiftlens.config import DEFAULT, EngineConfig
from shiftlens.functions import attendance_key, epoch_micros, from_epoch_micros
from shiftlens.operators import attendance as att
from shiftlens.operators.roster import ROSTER_KEY
from shiftlens.plans.merge import PartitionedTable
from shiftlens.session import materialize, new_run_dir
from shiftlens.sources.tables import Tables, flat_schema
from shiftlens.streaming.common import judgeable_shifts, read_feed, read_table_feed

WAITING = flat_schema(
    "run_date date, employee_sk string, nominal_date date, agent string, shift_start timestamp_ntz, "
    "deadline timestamp_ntz, check timestamp_ntz"
).add("until", TimestampType())
JUDGED = flat_schema(
    "run_date date, employee_sk string, nominal_date date, agent string, shift_start timestamp_ntz, "
    "deadline timestamp_ntz, check timestamp_ntz, arrival timestamp_ntz"
)
SHIFT = [*ROSTER_KEY, "shift_start"]


def _instant(wall_clock) -> F.Column:
    """A UTC wall-clock time as the kind of timestamp that watermarks need, whatever the session's zone."""
    return F.timestamp_micros(epoch_micros(wall_clock))


def waiting_shifts(shifts: DataFrame, config: EngineConfig) -> DataFrame:
    """Shifts with their deadline, the check that judges them, and ``until``, the last moment an arrival counts."""
    deadline = F.timestamp_add("MINUTE", F.lit(config.grace_minutes), "shift_start")
    band_end = F.timestamp_add("MINUTE", F.lit(config.band_minutes), "shift_start")
    due = shifts.withColumn("deadline", deadline).withColumn("check", att.first_check(F.col("run_date"), F.col("deadline")))
    due = due.filter(F.col("check").isNotNull())
    return due.withColumn("until", _instant(F.least("check", band_end))).select(*WAITING.fieldNames())


def publish_shifts(spark: SparkSession, tables_dir: str, root: str, config: EngineConfig = DEFAULT) -> None:
    """Hand the roster's new and moved shifts to the stream under ``root``, also while it runs."""
    path = os.path.join(root, "shifts")
    shifts = waiting_shifts(judgeable_shifts(Tables(spark, tables_dir), config), config)
    # The slower of two streams sets the clock. This row without a shift keeps the roster from ever being the slower one.
    end = spark.range(1).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in WAITING.fields[:-1]),
        F.lit("9999-01-01 00:00:00").cast("timestamp").alias("until"),
    )
    known = spark.read.schema(WAITING).parquet(path) if _has_files(spark, path) else spark.createDataFrame([], WAITING)
    fresh = materialize(shifts.join(known, SHIFT, "left_anti").unionByName(end), "new-shifts")
    fresh.write.mode("append").parquet(path)


def _has_files(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def seen_arrivals(shifts: DataFrame, activity: DataFrame, config: EngineConfig, delay: str) -> DataFrame:
    """Streaming ``shifts`` (as ``WAITING``) with each ``arrival`` as it comes in, or null once none can come any more."""
    working = activity.filter(F.col("start").isNotNull() & ~F.col("state_sk").eqNullSafe(F.lit(config.default_state_sk)))
    arrivals = working.select(F.col("employee_sk").alias("who"), _instant("start").alias("at")).withWatermark("at", delay)
    waiting = shifts.withWatermark("until", "0 seconds")
    # The band reaches as far before the shift's start as after it; the third condition bounds how long arrivals are kept.
    band = F.expr(f"INTERVAL {config.band_minutes} MINUTES")
    near = (
        (F.col("employee_sk") == F.col("who"))
        & (F.col("at") <= F.col("until"))
        & (F.col("at") >= F.col("until") - band - band)
        & (F.col("at") >= _instant("shift_start") - band)
    )
    arrival = from_epoch_micros(F.unix_micros("at")).alias("arrival")
    return waiting.join(arrivals, near, "left_outer").select(*JUDGED.fieldNames()[:-1], arrival)


def earliest_arrival(stored: DataFrame, seen: DataFrame) -> DataFrame:
    """One row per shift with its first arrival. Merging rows again changes nothing."""
    return stored.unionByName(seen).groupBy(*JUDGED.fieldNames()[:-1]).agg(F.min("arrival").alias("arrival"))


def judged_table(spark: SparkSession, root: str) -> PartitionedTable:
    """The shifts settled so far, each with its arrival, or null for an absence."""
    return PartitionedTable(spark, os.path.join(root, "judged"), JUDGED, SHIFT, "nominal_date")


def due_verdicts(judged: DataFrame, campaign: str) -> DataFrame:
    """A row per attendance key of the judged shifts: its first tardy or absent check, else its first check.

    ``first_final_check`` is the time of the check that found an absence or a late arrival, null if none did.
    """
    absent, tardy = att.verdict_at(F.col("arrival"), F.col("deadline"), F.col("check"))
    on_time = (~(absent | tardy)).alias("on_time")
    row = F.struct(on_time, "check", absent.alias("absent"), tardy.alias("tardy"), "agent", "nominal_date")
    key = attendance_key("agent", "nominal_date", campaign).alias("session_id")
    first = judged.groupBy(key).agg(F.min(row).alias("r"))
    return first.select(
        "session_id", "r.agent", "r.nominal_date", "r.absent", "r.tardy",
        F.when(~F.col("r.on_time"), F.col("r.check")).alias("first_final_check"),
    )


def watch_attendance(
    spark: SparkSession,
    tables_dir: str,
    root: str,
    config: EngineConfig = DEFAULT,
    feed: DataFrame | None = None,
    delay: str = "30 minutes",
    **trigger,
) -> StreamingQuery:
    """Start the stream, which keeps ``judged_table`` current until it is stopped; reusing ``root`` resumes it.

    ``trigger`` is passed on to the stream's trigger, for example ``processingTime="1 minute"``.
    """
    publish_shifts(spark, tables_dir, root, config)
    table = judged_table(spark, root)

    def on_batch(seen: DataFrame, batch_id: int) -> None:
        seen = materialize(earliest_arrival(seen.limit(0), seen), "due-shifts")
        if seen.isEmpty():
            return
        # A shift that was moved or cancelled while it waited is not judged by its old start.
        roster = judgeable_shifts(Tables(spark, tables_dir), config, seen.select("run_date", "employee_sk").distinct())
        table.merge(seen.join(roster, SHIFT, "left_semi"), earliest_arrival)

    feed = feed if feed is not None else read_table_feed(spark, tables_dir, "actual_spans")
    seen = seen_arrivals(read_feed(spark, os.path.join(root, "shifts"), WAITING), feed, config, delay)
    writer = seen.writeStream.foreachBatch(on_batch).option("checkpointLocation", os.path.join(root, "due-checkpoint"))
    return (writer.trigger(**trigger) if trigger else writer).start()


def stream_due_attendance(
    spark: SparkSession,
    tables_dir: str,
    config: EngineConfig = DEFAULT,
    root: str | None = None,
    feed: DataFrame | None = None,
    delay: str = "30 minutes",
) -> DataFrame:
    """Consume the activity available now; return the verdicts of the shifts that it settles."""
    root = root or new_run_dir(spark, "due-attendance")
    watch_attendance(spark, tables_dir, root, config, feed, delay, availableNow=True).awaitTermination()
    return due_verdicts(judged_table(spark, root).read(), config.campaign)
