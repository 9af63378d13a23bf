"""Daily roster: who is rostered on each run date, for which shift.

A run date D covers every schedule span or shift that starts or stops on D,
so a shift crossing midnight belongs to two run dates. All run dates are
handled in one plan: dates are data, never a loop over days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROSTER_KEY = ["run_date", "employee_sk", "nominal_date"]
ROSTER_COLUMNS = ROSTER_KEY + [
    "span_start", "span_stop", "shift_start", "shift_stop", "site_id", "external_id", "site_agent",
]


def touching_dates(start: Column, stop: Column) -> Column:
    """Distinct non-null dates of the two endpoints (a one- or two-element array)."""
    return F.array_compact(F.array_distinct(F.array(F.to_date(start), F.to_date(stop))))


def day_shifts(segment_summaries: DataFrame) -> DataFrame:
    """Distinct shifts per run date they start or stop on."""
    return segment_summaries.filter(F.col("employee_sk").isNotNull()).select(
        F.explode(touching_dates(F.col("shift_start"), F.col("shift_stop"))).alias("run_date"),
        "employee_sk", "nominal_date", "shift_start", "shift_stop",
    ).distinct()


def schedule_envelope(shifts: DataFrame) -> DataFrame:
    """Per run date: earliest start, latest stop and number of employees with a shift."""
    return shifts.groupBy("run_date").agg(
        F.min("shift_start").alias("envelope_start"),
        F.max("shift_stop").alias("envelope_stop"),
        F.count_distinct("employee_sk").alias("employees"),
    )


def scheduled_employees(shifts: DataFrame) -> DataFrame:
    """Distinct (run_date, employee_sk) with a shift touching the run date."""
    return shifts.select("run_date", "employee_sk").distinct()


def working_schedule(
    schedule_spans: DataFrame, perspective_sk: str | Column, default_state_sk: str | Column
) -> DataFrame:
    """Schedule spans of one perspective outside the default ("off") state.

    A null state counts as working. Both keys may be columns of the spans, where they differ between rows.
    """
    return schedule_spans.filter(
        (F.col("perspective_sk") == F.lit(perspective_sk))
        & ~F.col("state_sk").eqNullSafe(F.lit(default_state_sk))
    )


def daily_roster(
    schedule_spans: DataFrame,
    segment_summaries: DataFrame,
    identities: DataFrame,
    perspective_sk: str | Column,
    default_state_sk: str | Column,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Roster rows per (run_date, employee_sk, nominal_date) with shift bounds and identity.

    Membership comes from working schedule spans touching the run date; the
    shift bounds come from the smallest segment summary of the same employee,
    nominal date and run date (null when the summary is missing).

    ``keys`` limits the roster to its ``(run_date, employee_sk)`` pairs, or to
    its run dates when it has no ``employee_sk`` column. Both the spans and
    the summaries are restricted before they are aggregated, so a stream
    batch or a replay of a few days does roster work in proportion to those
    days, not to the whole history.
    """
    spans = working_schedule(schedule_spans, perspective_sk, default_state_sk).filter(
        F.col("employee_sk").isNotNull() & F.col("nominal_date").isNotNull()
    ).select(
        F.explode(touching_dates(F.col("start"), F.col("stop"))).alias("run_date"),
        "employee_sk", "nominal_date", "start", "stop",
    )
    summaries = day_shifts(segment_summaries)
    if keys is not None:
        on = [c for c in ("run_date", "employee_sk") if c in keys.columns]
        wanted = keys.select(*on)
        spans = spans.join(wanted, on, "left_semi")
        summaries = summaries.join(wanted, on, "left_semi")
    roster = spans.groupBy(*ROSTER_KEY).agg(
        F.min("start").alias("span_start"), F.max("stop").alias("span_stop")
    )
    shifts = summaries.groupBy(*ROSTER_KEY).agg(
        F.min(F.struct("shift_start", "shift_stop")).alias("s")
    ).select(*ROSTER_KEY, F.col("s.shift_start").alias("shift_start"), F.col("s.shift_stop").alias("shift_stop"))
    return roster.join(shifts, ROSTER_KEY, "left").join(
        identities.select("employee_sk", "site_id", "external_id", "site_agent"), "employee_sk", "left"
    ).select(*ROSTER_COLUMNS)


def agent_column(mode: str) -> Column:
    """The agent identity of a roster row: ``site_agent`` or ``external_id``."""
    if mode == "site":
        return F.col("site_agent")
    if mode == "external":
        return F.col("external_id")
    raise ValueError(f"unknown identity mode {mode!r}")


def judgeable(roster: DataFrame, mode: str = "site") -> DataFrame:
    """Roster rows with shift bounds and an agent identity, plus an ``agent`` column."""
    return roster.filter(
        F.col("shift_start").isNotNull() & F.col("shift_stop").isNotNull() & agent_column(mode).isNotNull()
    ).withColumn("agent", agent_column(mode))


def roster_rejects(roster: DataFrame) -> DataFrame:
    """One row per roster row and reason it cannot be judged or totalled."""
    reasons = F.array_compact(F.array(
        F.when(F.col("shift_start").isNull() | F.col("shift_stop").isNull(), F.lit("no_shift")),
        F.when(F.col("site_agent").isNull(), F.lit("no_site_identity")),
        F.when(F.col("external_id").isNull(), F.lit("no_external_identity")),
    ))
    return roster.select(*ROSTER_KEY, F.explode(reasons).alias("reason"))


def earliest_shift(roster: DataFrame, band_minutes: int) -> DataFrame:
    """Per run date: earliest shift start and the start of the activity window it implies."""
    return roster.filter(F.col("shift_start").isNotNull()).groupBy("run_date").agg(
        F.min("shift_start").alias("earliest_start")
    ).withColumn("activity_from", F.timestamp_add("MINUTE", F.lit(-band_minutes), "earliest_start"))
