"""End-to-end processing: roster, seeding, attendance and adherence for many days.

The days to process are a DataFrame joined into one plan rather than a loop
over days, so a month-long backfill is one job with the same shuffles as a
single day.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.config import DEFAULT, EngineConfig
from shiftlens.functions import ntz_literal
from shiftlens.operators import adherence as adh
from shiftlens.operators import attendance as att
from shiftlens.operators import control, identity, perspective, roster
from shiftlens.plans.facts import (
    FactStore, current_control, without_failed_days, write_adherence, write_attendance, write_roster,
)
from shiftlens.session import materialize
from shiftlens.sources.tables import Tables

COUNTS_SCHEMA = "run_date date, roster_rows bigint, rejected bigint, adherence_rows bigint, judged bigint"
SITE_COUNTS_SCHEMA = "site_id string, run_date date, roster_rows bigint, adherence_rows bigint, judged bigint"


def resolved_config(t: Tables, config: EngineConfig) -> EngineConfig | None:
    """The configuration with the perspective and default state resolved from its code.

    Returns None when the code has no runnable perspective. The lookup reads
    one row of a fixed-size dimension.
    """
    rows = perspective.resolve_perspective(t.perspective_states).filter(
        (F.col("code") == F.lit(config.perspective_code)) & F.col("runnable")
    ).select("perspective_sk", "default_state_sk").limit(1).collect()
    if not rows:
        return None
    return config.with_(perspective_sk=rows[0]["perspective_sk"], default_state_sk=rows[0]["default_state_sk"])


def spans_of_shifts(t: Tables, shifts: DataFrame, band_minutes: int) -> tuple[DataFrame, DataFrame]:
    """Adherence and activity spans of the containers that the shifts' run dates and arrival bands can touch.

    The bounds are two dates, so they reach the scans as filters, and a replay of one day does not read the
    whole history. Activity is read a day wider on both sides, for spans kept in a neighbouring day's container.
    """
    first, last, start = shifts.agg(F.min("run_date"), F.max("run_date"), F.min("shift_start")).first()
    if first is None or start is None:
        return t.adherence_spans.filter(F.lit(False)), t.actual_spans.filter(F.lit(False))
    day = timedelta(days=1)
    early = min(first, (start - timedelta(minutes=band_minutes)).date())

    def within(spans: DataFrame, low: date, high: date) -> DataFrame:
        low, high = (ntz_literal(datetime.combine(d, time())) for d in (low, high))
        return spans.filter((F.col("container_start") >= low) & (F.col("container_start") < high))

    return within(t.adherence_spans, first, last + day), within(t.actual_spans, early - day, last + 2 * day)


def refresh_facts(
    store: FactStore, t: Tables, roster_rows: DataFrame, config: EngineConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write both facts for the given roster rows; return (shifts, totals, replay).

    Sites and run dates whose feeds failed are left out.
    """
    shifts = roster.judgeable(without_failed_days(store, roster_rows), config.identity_mode)
    # Written once and reused by the fact merges and the returned counts.
    now = config.live_as_of
    adherence_spans, actual_spans = spans_of_shifts(t, shifts, config.band_minutes)
    totals = adh.adherence_totals(shifts, adherence_spans, config.campaign, now)
    if config.identity_mode == "external":
        totals = adh.one_per_session(totals)
    totals = materialize(totals, "totals")
    candidates = att.arrival_candidates(shifts, actual_spans, config.default_state_sk, config.band_minutes, now)
    replay = materialize(
        att.attendance_replay(att.first_arrival(shifts, candidates), config.grace_minutes, config.campaign, now), "replay"
    )
    seeds = att.attendance_seed(shifts, config.campaign)
    verdicts = att.attendance_verdicts(seeds, replay)
    write_adherence(store, totals, config.as_of)
    write_attendance(store, seeds, verdicts, config.as_of)
    return shifts, totals, replay


def _per_day(df: DataFrame, keys: list[str], name: str, cond=None) -> DataFrame:
    rows = df if cond is None else df.filter(cond)
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def process_all_days(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """Roster, seed, judge and total every run date in one job and write both facts, then the control table.

    Nothing is written when the configured perspective has no default state.
    Returns per run date: roster rows, rejected rows, adherence rows, judged shifts.
    """
    t = Tables(spark, tables_dir)
    cfg = resolved_config(t, config)
    if cfg is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    store = FactStore(spark, root)
    ids = identity.employees_with_identity(t.employees, t.wfm_users)
    built = roster.daily_roster(t.schedule_spans, t.segment_summaries, ids, cfg.perspective_sk, cfg.default_state_sk)
    ctl = current_control(store, t.run_control)
    written = write_roster(store, built)
    rejects = store.rejects.read()
    _, totals, replay = refresh_facts(store, t, written, cfg)
    store.control.write(
        control.run_control_advance(
            ctl, cfg.as_of, cfg.max_rerun_days, cfg.frequency_minutes, cfg.outage_slack_minutes
        )
    )
    blocking = rejects.filter(F.col("reason") != "no_external_identity").select(*roster.ROSTER_KEY).distinct()
    counts = (
        _per_day(written, ["run_date"], "roster_rows")
        .join(_per_day(blocking, ["run_date"], "rejected"), "run_date", "left")
        .join(_per_day(totals, ["run_date"], "adherence_rows"), "run_date", "left")
        .join(_per_day(replay, ["run_date"], "judged", F.col("judged")), "run_date", "left")
    )
    return counts.select(
        "run_date",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["roster_rows", "rejected", "adherence_rows", "judged"]],
    )


def roster_of(t: Tables, store: FactStore, dates: DataFrame, config: EngineConfig) -> DataFrame:
    """Build and store the roster of ``dates``: run dates, alone or each with a site."""
    ids = identity.employees_with_identity(t.employees, t.wfm_users)
    built = roster.daily_roster(
        t.schedule_spans, t.segment_summaries, ids, config.perspective_sk, config.default_state_sk,
        dates.select("run_date"),
    ).join(dates, dates.columns, "left_semi")
    return write_roster(store, built, dates.distinct())


def replay_dates(
    spark: SparkSession,
    t: Tables,
    store: FactStore,
    dates: DataFrame,
    config: EngineConfig,
) -> DataFrame:
    """Replay (site_id, run_date) pairs into both facts; return counts per pair.

    The building block of backfills and outage recovery: any set of site
    days, in one plan.
    """
    keys = ["site_id", "run_date"]
    written = roster_of(t, store, dates.select(*keys), config)
    shifts, totals, replay = refresh_facts(store, t, written, config)
    sites = identity.employees_with_identity(t.employees, t.wfm_users).select("employee_sk", "site_id")
    return dates.join(_per_day(written, keys, "roster_rows"), keys, "left").join(
        _per_day(totals.join(sites, "employee_sk"), keys, "adherence_rows"), keys, "left"
    ).join(
        _per_day(replay.join(sites, "employee_sk"), keys, "judged", F.col("judged")), keys, "left"
    ).select(
        "site_id", "run_date",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["roster_rows", "adherence_rows", "judged"]],
    )


def backfill_rerun(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """Replay every accepted rerun range into both facts, then clear the handled ranges.

    Ranges come from the control table that earlier runs left under ``root``, or from the delivered one
    on the first run, and are validated before expansion. Served, too-old and reversed
    ranges are cleared in the control table, which is written after the facts. Nothing happens when the
    configured perspective has no default state.
    """
    t = Tables(spark, tables_dir)
    config = resolved_config(t, config)
    if config is None:
        return spark.createDataFrame([], SITE_COUNTS_SCHEMA)
    store = FactStore(spark, root)
    ctl = current_control(store, t.run_control)
    dates = control.rerun_dates(ctl, config.as_of, config.max_rerun_days)
    counts = replay_dates(spark, t, store, dates, config)
    outcome = control.rerun_outcome(config.as_of, config.max_rerun_days)
    cleared = ctl.select(
        "site_id", "lasttime",
        F.when(outcome != "none", F.lit(None)).otherwise(F.col("rerun_from")).cast("date").alias("rerun_from"),
        F.when(outcome != "none", F.lit(None)).otherwise(F.col("rerun_to")).cast("date").alias("rerun_to"),
    )
    store.control.write(cleared)
    return counts


def outage_recovery(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """Replay from the last run's date to today for sites whose processing stopped overnight.

    The replay range is recorded in the control table first, so a crash
    during the replay leaves a rerun request behind; after both facts are
    written the range is cleared and ``lasttime`` advanced. A replay request that the outage's days do not
    cover stays for the next backfill. Nothing happens when the configured perspective has no default state.
    """
    t = Tables(spark, tables_dir)
    config = resolved_config(t, config)
    if config is None:
        return spark.createDataFrame([], SITE_COUNTS_SCHEMA)
    store = FactStore(spark, root)
    ctl = current_control(store, t.run_control)
    ranges = control.recovery_ranges(ctl, config.as_of, config.frequency_minutes, config.outage_slack_minutes)
    store.control.write(
        control.record_recovery(ctl, config.as_of, config.frequency_minutes, config.outage_slack_minutes)
    )
    recorded = store.control.read()
    counts = replay_dates(spark, t, store, control.recovery_dates(ranges), config)
    asked = ctl.filter(control.rerun_outcome(config.as_of, config.max_rerun_days) == "ok")
    asked = asked.select("site_id", F.col("rerun_from").alias("asked_from"), F.col("rerun_to").alias("asked_to"))
    left = (F.col("asked_from") < F.col("replay_from")) | (F.col("asked_to") > F.col("replay_to"))
    hit = ranges.join(asked, "site_id", "left").select(
        "site_id", F.lit(True).alias("hit"),
        F.when(left, F.col("asked_from")).alias("left_from"), F.when(left, F.col("asked_to")).alias("left_to"),
    )
    advanced = recorded.join(hit, "site_id", "left").select(
        "site_id",
        F.when(F.col("hit"), ntz_literal(config.as_of)).otherwise(F.col("lasttime")).alias("lasttime"),
        F.when(F.col("hit"), F.col("left_from")).otherwise(F.col("rerun_from")).alias("rerun_from"),
        F.when(F.col("hit"), F.col("left_to")).otherwise(F.col("rerun_to")).alias("rerun_to"),
    )
    store.control.write(advanced)
    return counts
