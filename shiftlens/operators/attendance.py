"""Attendance: was each rostered agent on time, tardy or absent?

Arrival is the earliest start of a working actual span within a band around
the shift start. Absence is the lack of such a span, so every verdict is
driven from the roster with a left join. Tardy and absent are final: once a
check finds either, later checks and reruns do not change it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftlens.functions import (
    attendance_key,
    cutoff,
    day_end,
    day_start,
    minutes_between,
    span_seconds,
    trunc_hour,
    week_start,
)
from shiftlens.operators.roster import ROSTER_KEY
from shiftlens.operators.snapshots import CONTAINER, latest_fetch

SHIFT = ROSTER_KEY + ["shift_start", "shift_stop", "agent"]
VERDICT = ["absent", "tardy"]


def working_arrivals(actual_spans: DataFrame, default_state_sk: str | None) -> DataFrame:
    """Newest-snapshot actual spans with a start, outside the default state if one is given."""
    spans = actual_spans.filter(F.col("start").isNotNull())
    if default_state_sk is not None:
        spans = spans.filter(~F.col("state_sk").eqNullSafe(F.lit(default_state_sk)))
    return spans.join(latest_fetch(actual_spans), CONTAINER + ["fetched_at"], "left_semi")


def arrival_candidates(
    shifts: DataFrame,
    actual_spans: DataFrame,
    default_state_sk: str | None,
    band_minutes: int,
    as_of: datetime | None = None,
) -> DataFrame:
    """(shift, span) pairs whose span starts within ``band_minutes`` of the shift start.

    The band join is bucketed: each shift is expanded to the (at most two)
    dates its band covers and joined on ``(employee_sk, start date)``, then
    the band, inclusive at both ends, and the run date's cutoff are applied, which is ``as_of`` in a live run.
    """
    lo = F.timestamp_add("MINUTE", F.lit(-band_minutes), "shift_start")
    hi = F.timestamp_add("MINUTE", F.lit(band_minutes), "shift_start")
    banded = shifts.select(
        *SHIFT, lo.alias("band_lo"), hi.alias("band_hi"),
        F.explode(F.sequence(F.to_date(lo), F.to_date(hi))).alias("day"),
    )
    spans = working_arrivals(actual_spans, default_state_sk).select(
        "employee_sk", F.to_date("start").alias("day"), F.col("start").alias("span_start"), "state_sk"
    )
    return spans.join(banded, ["employee_sk", "day"], "inner").filter(
        (F.col("span_start") >= F.col("band_lo"))
        & (F.col("span_start") <= F.col("band_hi"))
        & (F.col("span_start") <= cutoff("run_date", as_of))
    ).select(*SHIFT, "span_start", "state_sk")


def first_arrival(shifts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each shift with its arrival (earliest candidate start), null when none."""
    earliest = candidates.groupBy(*ROSTER_KEY).agg(F.min("span_start").alias("arrival"))
    return shifts.join(earliest, ROSTER_KEY, "left")


def verdict_at(arrival: Column, deadline: Column, check: Column) -> tuple[Column, Column]:
    """(absent, tardy) of a check at ``check`` seeing arrivals up to it."""
    seen = arrival.isNotNull() & (arrival <= check)
    absent = ~seen
    tardy = seen & (arrival > deadline)
    return absent, tardy


def attendance_replay(
    arrivals: DataFrame, grace_minutes: int, campaign: str, as_of: datetime | None = None
) -> DataFrame:
    """Judge each shift of each run date at the run date's end (23:59:59) or, in a live run, at ``as_of`` if earlier.

    A shift is judged once the cutoff has reached ``shift_start + grace``.
    The internal ``employee_sk`` and ``shift_start`` columns are kept for the merge.
    """
    deadline = F.timestamp_add("MINUTE", F.lit(grace_minutes), "shift_start")
    check = cutoff("run_date", as_of)
    judged = check >= deadline
    absent, tardy = verdict_at(F.col("arrival"), deadline, check)
    return arrivals.select(
        "run_date",
        attendance_key("agent", "nominal_date", campaign).alias("session_id"),
        "agent",
        F.lit(campaign).alias("campaign"),
        "nominal_date",
        F.col("shift_start").alias("date_proc"),
        judged.alias("judged"),
        F.lit(True).alias("rostered"),
        (judged & absent).alias("absent"),
        (judged & tardy).alias("tardy"),
        "employee_sk",
    )


def attendance_seed(shifts: DataFrame, campaign: str) -> DataFrame:
    """One seed row per attendance key: rostered, not absent, not tardy.

    The key's earliest roster row (by run date, then employee) gives the
    shift start. Future shifts are seeded too.
    """
    keyed = shifts.select(
        attendance_key("agent", "nominal_date", campaign).alias("session_id"),
        F.struct("run_date", "employee_sk", "shift_start", "agent", "nominal_date").alias("r"),
    )
    return keyed.groupBy("session_id").agg(F.min("r").alias("r")).select(
        "session_id",
        F.col("r.agent").alias("agent"),
        F.lit(campaign).alias("campaign"),
        F.col("r.nominal_date").alias("nominal_date"),
        F.col("r.shift_start").alias("date_proc"),
        F.lit(True).alias("rostered"),
        F.lit(False).alias("absent"),
        F.lit(False).alias("tardy"),
        F.col("r.employee_sk").alias("employee_sk"),
    )


def attendance_verdicts(seeds: DataFrame, replay: DataFrame) -> DataFrame:
    """Final verdict per key over all judged replay rows, tardy or absent being final.

    Judged rows are ordered by (run date, employee). The earliest tardy or
    absent row wins; otherwise the latest judged row; otherwise the seed.
    One aggregate per key, no window: the order lives in the struct compared.
    """
    judged = replay.filter(F.col("judged"))
    row = F.struct("run_date", "employee_sk", "absent", "tardy", "date_proc")
    latched = F.col("absent") | F.col("tardy")
    picks = judged.groupBy("session_id").agg(
        F.min(F.when(latched, row)).alias("first_final"),
        F.max(row).alias("last_judged"),
    )
    chosen = F.coalesce("first_final", "last_judged")
    return seeds.join(picks, "session_id", "left").select(
        "session_id",
        F.coalesce(chosen.getField("date_proc"), seeds["date_proc"]).alias("date_proc"),
        "agent",
        "campaign",
        F.lit(True).alias("rostered"),
        F.coalesce(chosen.getField("absent"), F.lit(False)).alias("absent"),
        F.coalesce(chosen.getField("tardy"), F.lit(False)).alias("tardy"),
        "nominal_date",
        "employee_sk",
        F.col("last_judged").isNotNull().alias("judged"),
    )


def first_check(run_date: Column, deadline: Column) -> Column:
    """The first hourly check (01:00 … 23:00, then 23:59:59) of a run date at or after ``deadline``."""
    midnight = day_start(run_date)
    one = F.timestamp_add("HOUR", F.lit(1), midnight)
    eleven_pm = F.timestamp_add("HOUR", F.lit(23), midnight)
    last = day_end(run_date)
    hour = trunc_hour(deadline)
    ceil_hour = F.when(hour == deadline, hour).otherwise(F.timestamp_add("HOUR", F.lit(1), hour))
    return (
        F.when(deadline <= one, one)
        .when(deadline <= eleven_pm, ceil_hour)
        .when(deadline <= last, last)
    )


def attendance_check_sequence(arrivals: DataFrame, grace_minutes: int, campaign: str) -> DataFrame:
    """Verdicts as hourly live checks would leave them.

    A check judges a key only while it is neither tardy nor absent and the
    shift is due; it sees arrivals up to the check time. Arrivals only ever
    appear, so a shift's verdict is settled at its first due check: absent or
    tardy there latch, on time stays on time. The final verdict of a key is
    the earliest latched check across its run dates, else on time when any
    check was due, else the seed. Closed form, no per-check rows.
    """
    deadline = F.timestamp_add("MINUTE", F.lit(grace_minutes), "shift_start")
    check = first_check(F.col("run_date"), deadline)
    absent, tardy = verdict_at(F.col("arrival"), deadline, check)
    rows = arrivals.select(
        attendance_key("agent", "nominal_date", campaign).alias("session_id"),
        F.struct("run_date", "employee_sk", "agent", "nominal_date").alias("first_row"),
        check.alias("check"),
        absent.alias("c_absent"),
        tardy.alias("c_tardy"),
    )
    latched = F.col("check").isNotNull() & (F.col("c_absent") | F.col("c_tardy"))
    per_key = rows.groupBy("session_id").agg(
        F.min("first_row").alias("first_row"),
        F.min(F.when(latched, F.struct("check", "c_absent", "c_tardy"))).alias("latch"),
    )
    return per_key.select(
        "session_id",
        F.col("first_row.agent").alias("agent"),
        F.col("first_row.nominal_date").alias("nominal_date"),
        F.coalesce(F.col("latch.c_absent"), F.lit(False)).alias("absent"),
        F.coalesce(F.col("latch.c_tardy"), F.lit(False)).alias("tardy"),
        F.col("latch.check").alias("first_final_check"),
    )


def attendance_daily_summary(verdicts: DataFrame, identities: DataFrame) -> DataFrame:
    """Per site and nominal date: rostered, on time, tardy, absent, pending and absence rate."""
    sites = identities.select("employee_sk", "site_id")
    return verdicts.join(sites, "employee_sk", "left").groupBy("site_id", "nominal_date").agg(
        F.count(F.lit(1)).alias("rostered"),
        F.count_if(F.col("tardy")).alias("tardy"),
        F.count_if(F.col("absent")).alias("absent"),
        F.count_if(~F.col("judged")).alias("pending"),
    ).select(
        "site_id", "nominal_date",
        F.col("rostered").cast("bigint"),
        (F.col("rostered") - F.col("tardy") - F.col("absent") - F.col("pending")).cast("bigint").alias("on_time"),
        F.col("tardy").cast("bigint"), F.col("absent").cast("bigint"), F.col("pending").cast("bigint"),
        (F.col("absent") / F.col("rostered")).cast("double").alias("absent_rate"),
    )


def absence_streaks(verdicts: DataFrame, min_length: int = 3) -> DataFrame:
    """Runs of ``min_length`` or more consecutive absent shifts per agent.

    Gaps and islands: the difference of two row numbers is constant within a
    run of equal ``absent`` values. Missing days do not break a run.
    """
    order = ["nominal_date", "date_proc", "session_id"]
    every = Window.partitionBy("agent").orderBy(*order)
    same = Window.partitionBy("agent", "absent").orderBy(*order)
    islands = verdicts.select(
        "agent", "nominal_date", "absent",
        (F.row_number().over(every) - F.row_number().over(same)).alias("island"),
    ).filter(F.col("absent"))
    return islands.groupBy("agent", "island").agg(
        F.min("nominal_date").alias("streak_start"),
        F.max("nominal_date").alias("streak_end"),
        F.count(F.lit(1)).alias("shifts"),
    ).filter(F.col("shifts") >= min_length).select(
        "agent", "streak_start", "streak_end", F.col("shifts").cast("bigint")
    )


def tardy_top_k(verdicts: DataFrame, identities: DataFrame, k: int = 10) -> DataFrame:
    """Per site and week, the ``k`` agents with the most tardy shifts (ties by agent).

    Counts are aggregated first; the rank filter then lets Spark keep only
    the top rows of each group before the window's shuffle.
    """
    sites = identities.select("employee_sk", "site_id")
    counts = verdicts.filter(F.col("tardy")).join(sites, "employee_sk", "left").groupBy(
        "site_id", week_start("nominal_date").alias("week_start"), "agent"
    ).agg(F.count(F.lit(1)).alias("tardy_shifts"))
    rank = Window.partitionBy("site_id", "week_start").orderBy(F.desc("tardy_shifts"), F.asc("agent"))
    return counts.withColumn("tardy_rank", F.row_number().over(rank)).filter(
        F.col("tardy_rank") <= k
    ).select(
        "site_id", "week_start", F.col("tardy_rank").cast("int"), "agent",
        F.col("tardy_shifts").cast("bigint"),
    )


def absent_but_arrived(checks: DataFrame, arrivals: DataFrame, campaign: str) -> DataFrame:
    """Keys left absent by the check sequence although an arrival exists in the band."""
    seen = arrivals.filter(F.col("arrival").isNotNull()).select(
        attendance_key("agent", "nominal_date", campaign).alias("session_id"),
        F.struct("arrival", "shift_start").alias("a"),
    ).groupBy("session_id").agg(F.min("a").alias("a"))
    return checks.filter(F.col("absent")).join(seen, "session_id", "inner").select(
        "session_id", "agent", "nominal_date",
        F.col("a.arrival").alias("arrival"),
        minutes_between(F.col("a.shift_start"), F.col("a.arrival")).cast("bigint").alias("late_minutes"),
        "first_final_check",
    )


def lateness_quantiles(arrivals: DataFrame, identities: DataFrame, accuracy: int) -> DataFrame:
    """Approximate p50, p90, p99 of arrival lateness (seconds) per site and week.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so no group is ever collected whole.
    """
    sites = identities.select("employee_sk", "site_id")
    late = F.timestamp_diff("MICROSECOND", F.col("shift_start"), F.col("arrival")) / F.lit(1e6)
    values = arrivals.drop("site_id").filter(F.col("arrival").isNotNull()).join(sites, "employee_sk", "left").select(
        "site_id", week_start("nominal_date").alias("week_start"), late.cast("double").alias("lateness")
    )
    q = F.percentile_approx("lateness", [0.5, 0.9, 0.99], accuracy)
    return values.groupBy("site_id", "week_start").agg(
        F.count(F.lit(1)).alias("arrivals"), q.alias("q")
    ).select(
        "site_id", "week_start", F.col("arrivals").cast("bigint"),
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


__all__ = [
    "arrival_candidates", "first_arrival", "attendance_replay", "attendance_seed",
    "attendance_verdicts", "attendance_check_sequence", "attendance_daily_summary",
    "absence_streaks", "tardy_top_k", "absent_but_arrived", "lateness_quantiles",
    "span_seconds",
]


def agent_day_scorecard(verdicts: DataFrame, totals: DataFrame) -> DataFrame:
    """Per agent and nominal date: the attendance verdict and the shift's adherence.

    Adherence seconds of all run dates a shift touches are added up, so an
    overnight shift shows its whole length. A shift not yet judged shows
    ``verdict`` 'pending'.
    """
    seconds = totals.groupBy("agent", "nominal_date").agg(
        F.sum("in_seconds").alias("in_seconds"), F.sum("out_seconds").alias("out_seconds")
    )
    verdict = (
        F.when(F.col("absent"), "absent").when(F.col("tardy"), "tardy")
        .when(F.col("judged"), "on_time").otherwise("pending")
    )
    total = F.col("in_seconds") + F.col("out_seconds")
    return verdicts.select("agent", "nominal_date", verdict.alias("verdict")).join(
        seconds, ["agent", "nominal_date"], "left"
    ).select(
        "agent", "nominal_date", "verdict",
        F.coalesce("in_seconds", F.lit(0)).cast("bigint").alias("in_seconds"),
        F.coalesce("out_seconds", F.lit(0)).cast("bigint").alias("out_seconds"),
        F.when(total != 0, F.lit(100.0) * F.col("in_seconds") / total).cast("double").alias("adherence_pct"),
    )
