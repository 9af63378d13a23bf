"""Run control: settings, replay requests, outage detection and processing windows.

The control table holds one row per site: the end of the last processing
cycle (``lasttime``) and an optional requested replay range. All checks are
column expressions evaluated on every site at once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.functions import day_end, day_start, ntz_literal

SETTING_NAMES = ("via_deployment", "use_alerts", "grace_minutes", "frequency_minutes", "campaign")


def _ts(value: datetime) -> Column:
    return ntz_literal(value)


def setting_lookup(spark: SparkSession, settings: DataFrame, names=SETTING_NAMES) -> DataFrame:
    """Named settings: smallest trimmed non-null value, ``'0'`` when none; identity mode.

    ``identity_mode`` is given on the ``via_deployment`` row: ``'site'`` for
    value ``'0'``, ``'external'`` for any other value.
    """
    wanted = spark.createDataFrame([(n,) for n in names], "name string")
    trimmed = F.regexp_replace("value", r"^\s+|\s+$", "")
    found = settings.filter(F.col("value").isNotNull()).groupBy("name").agg(F.min(trimmed).alias("value"))
    value = F.coalesce(F.col("value"), F.lit("0"))
    return wanted.join(found, "name", "left").select(
        "name",
        value.alias("value"),
        F.when(F.col("name") == "via_deployment", F.when(value == "0", "site").otherwise("external")).alias(
            "identity_mode"
        ),
    )


def rerun_outcome(as_of: datetime, max_days: int) -> Column:
    """``none``, ``too_old``, ``reversed`` or ``ok`` for a control row's replay range."""
    today = F.to_date(_ts(as_of))
    return (
        F.when(F.col("rerun_from").isNull() | F.col("rerun_to").isNull(), "none")
        .when(F.col("rerun_from") < F.date_sub(today, max_days), "too_old")
        .when(F.col("rerun_from") > F.col("rerun_to"), "reversed")
        .otherwise("ok")
    )


def rerun_validation(control: DataFrame, as_of: datetime, max_days: int) -> DataFrame:
    """Outcome and day count of each site's replay request."""
    outcome = rerun_outcome(as_of, max_days)
    days = F.when(outcome == "ok", F.datediff("rerun_to", "rerun_from") + 1).otherwise(0)
    return control.select("site_id", outcome.alias("outcome"), days.cast("int").alias("days"))


def rerun_dates(control: DataFrame, as_of: datetime, max_days: int) -> DataFrame:
    """One row per date of every accepted replay range, both ends included.

    The range is validated before it is expanded, so a reversed range never counts down.
    """
    return control.filter(rerun_outcome(as_of, max_days) == "ok").select(
        "site_id", F.explode(F.sequence("rerun_from", "rerun_to")).alias("run_date")
    )


def outage(as_of: datetime, frequency_minutes: int, slack_minutes: int) -> Column:
    """True when the last cycle ran on another date and longer ago than one refresh plus slack."""
    limit = F.timestamp_add("MINUTE", F.lit(-(frequency_minutes + slack_minutes)), _ts(as_of))
    return (
        F.col("lasttime").isNotNull()
        & (F.to_date("lasttime") != F.to_date(_ts(as_of)))
        & (F.col("lasttime") < limit)
    )


def recovery_ranges(control: DataFrame, as_of: datetime, frequency_minutes: int, slack_minutes: int) -> DataFrame:
    """Sites whose processing stopped across a date change, with the dates to replay."""
    return control.filter(outage(as_of, frequency_minutes, slack_minutes)).select(
        "site_id",
        F.to_date("lasttime").alias("replay_from"),
        F.to_date(_ts(as_of)).alias("replay_to"),
    )


def recovery_dates(ranges: DataFrame) -> DataFrame:
    return ranges.select("site_id", F.explode(F.sequence("replay_from", "replay_to")).alias("run_date"))


def run_windows(
    control: DataFrame,
    as_of: datetime,
    max_days: int,
    frequency_minutes: int,
    slack_minutes: int,
    margin_days: int = 2,
) -> DataFrame:
    """Processing windows per site: today, accepted replays and outage replays."""
    today = control.select("site_id", F.to_date(_ts(as_of)).alias("run_date"))
    dates = today.unionByName(rerun_dates(control, as_of, max_days)).unionByName(
        recovery_dates(recovery_ranges(control, as_of, frequency_minutes, slack_minutes))
    ).distinct()
    cutoff = F.least(_ts(as_of), day_end("run_date"))
    return dates.select(
        "site_id",
        "run_date",
        day_start("run_date").alias("day_start"),
        F.date_sub("run_date", margin_days).alias("sched_from"),
        F.date_add("run_date", margin_days).alias("sched_to"),
        cutoff.alias("cutoff"),
        (cutoff < _ts(as_of)).alias("replay"),
    )


def run_control_advance(
    control: DataFrame, as_of: datetime, max_days: int, frequency_minutes: int, slack_minutes: int
) -> DataFrame:
    """The control table after a completed cycle at ``as_of``.

    ``lasttime`` becomes ``as_of``; a replay range is cleared when it was
    served or rejected (``ok``, ``too_old``, ``reversed``) or when an outage
    replay ran. Idempotent at a fixed ``as_of``.
    """
    clear = (rerun_outcome(as_of, max_days) != "none") | outage(as_of, frequency_minutes, slack_minutes)
    return control.select(
        "site_id",
        _ts(as_of).alias("lasttime"),
        F.when(clear, F.lit(None)).otherwise(F.col("rerun_from")).cast("date").alias("rerun_from"),
        F.when(clear, F.lit(None)).otherwise(F.col("rerun_to")).cast("date").alias("rerun_to"),
    )


def record_recovery(
    control: DataFrame, as_of: datetime, frequency_minutes: int, slack_minutes: int, max_days: int = 31
) -> DataFrame:
    """Control table with each outage's replay range written into the rerun columns.

    A requested range that would be accepted is not lost: the range written then covers both.
    """
    hit = outage(as_of, frequency_minutes, slack_minutes)
    asked = rerun_outcome(as_of, max_days) == "ok"
    return control.select(
        "site_id",
        "lasttime",
        F.when(hit, F.least(F.to_date("lasttime"), F.when(asked, F.col("rerun_from")))).otherwise(F.col("rerun_from")).alias("rerun_from"),
        F.when(hit, F.greatest(F.to_date(_ts(as_of)), F.when(asked, F.col("rerun_to")))).otherwise(F.col("rerun_to")).alias("rerun_to"),
    )
