"""Jobs over a folder of staging tables.

Every job takes ``(spark, tables_dir)`` plus an optional ``EngineConfig`` and
returns a lazy DataFrame; jobs that maintain tables also write them (see
``shiftlens.plans.facts`` and ``shiftlens.plans.pipeline``). Run dates are
data: one plan covers every run date found in the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftlens.config import DEFAULT, EngineConfig
from shiftlens.operators import adherence as adh
from shiftlens.operators import attendance as att
from shiftlens.operators import audit, control, identity, membership, perspective, roster, snapshots
from shiftlens.session import materialize, shared_dir
from shiftlens.sources.tables import Tables


class Inputs:
    """Shared derivations of one tables folder under one configuration."""

    def __init__(self, spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT):
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self.cfg = config
        self._roster: DataFrame | None = None

    def identities(self) -> DataFrame:
        return identity.employees_with_identity(self.t.employees, self.t.wfm_users)

    def plain_roster(self) -> DataFrame:
        """The roster as a lazy plan, for jobs that read it once."""
        return roster.daily_roster(
            self.t.schedule_spans, self.t.segment_summaries, self.identities(),
            self.cfg.perspective_sk, self.cfg.default_state_sk,
        )

    def roster(self) -> DataFrame:
        """The roster, written once per job in the shared folder.

        Every attendance and adherence plan uses it at least twice (to pair
        spans with shifts and to restore shifts without spans); materialising
        it avoids rescanning the schedule and dimensions for each use, and
        cuts the lineage a lost executor would otherwise replay.
        """
        if self._roster is None:
            shared_dir(self.spark)
            self._roster = materialize(self.plain_roster(), "roster")
        return self._roster

    def shifts(self, mode: str | None = None) -> DataFrame:
        return roster.judgeable(self.roster(), mode or self.cfg.identity_mode)

    def totals(self, mode: str | None = None) -> DataFrame:
        return adh.adherence_totals(self.shifts(mode), self.t.adherence_spans, self.cfg.campaign, self.cfg.live_as_of)

    def candidates(self, mode: str | None = None) -> DataFrame:
        return att.arrival_candidates(
            self.shifts(mode), self.t.actual_spans, self.cfg.default_state_sk, self.cfg.band_minutes,
            self.cfg.live_as_of,
        )

    def arrivals(self, mode: str | None = None) -> DataFrame:
        return att.first_arrival(self.shifts(mode), self.candidates(mode))

    def replay(self, mode: str | None = None) -> DataFrame:
        return att.attendance_replay(
            self.arrivals(mode), self.cfg.grace_minutes, self.cfg.campaign, self.cfg.live_as_of
        )

    def seeds(self, mode: str | None = None) -> DataFrame:
        return att.attendance_seed(self.shifts(mode), self.cfg.campaign)

    def verdicts(self, mode: str | None = None) -> DataFrame:
        return att.attendance_verdicts(self.seeds(mode), self.replay(mode))

    def checks(self) -> DataFrame:
        return att.attendance_check_sequence(self.arrivals(), self.cfg.grace_minutes, self.cfg.campaign)


# --- snapshots -------------------------------------------------------------

def latest_container_snapshot(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Newest snapshot per container of the activity and adherence feeds."""
    t = Tables(spark, tables_dir)
    return snapshots.latest_container_snapshot(t.actual_spans, t.adherence_spans)


def late_containers(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Containers per date whose newest snapshot came late or never covered the day."""
    t = Tables(spark, tables_dir)
    return snapshots.late_containers(snapshots.latest_container_snapshot(t.actual_spans, t.adherence_spans))


# --- identity and scope ------------------------------------------------------

def employees_with_identity(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Current employee versions with site and agent identities."""
    return Inputs(spark, tables_dir, config).identities()


def active_users(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Active user logins."""
    return identity.active_users(Tables(spark, tables_dir).wfm_users)


def employee_user_conflicts(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Employees with a missing or ambiguous agent identity."""
    t = Tables(spark, tables_dir)
    return identity.employee_user_conflicts(t.employees, t.wfm_users)


def resolve_perspective(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Perspective and default state per perspective code."""
    return perspective.resolve_perspective(Tables(spark, tables_dir).perspective_states)


def spans_in_scope(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Schedule spans of the configured perspective code in the first replay week."""
    from datetime import datetime, timedelta

    t = Tables(spark, tables_dir)
    start = datetime.combine(config.calendar_start, datetime.min.time()) + timedelta(days=7)
    return perspective.spans_in_scope(
        t.schedule_spans, perspective.resolve_perspective(t.perspective_states),
        config.perspective_code, start, start + timedelta(days=7),
    )


def group_members_in_window(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Members of the configured supergroup per run date of the calendar."""
    t = Tables(spark, tables_dir)
    return membership.group_members_in_window(
        t.supergroups, t.group_memberships, config.supergroup_code,
        config.calendar_start, config.calendar_end, config.schedule_margin_days,
    )


# --- roster ----------------------------------------------------------------

def day_shifts(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Distinct shifts per run date they touch."""
    return roster.day_shifts(Tables(spark, tables_dir).segment_summaries)


def schedule_envelope(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Earliest start and latest stop of the shifts touching each run date."""
    return roster.schedule_envelope(roster.day_shifts(Tables(spark, tables_dir).segment_summaries))


def scheduled_employees(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Employees with a shift touching each run date."""
    return roster.scheduled_employees(roster.day_shifts(Tables(spark, tables_dir).segment_summaries))


def daily_roster(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """The roster of every run date with shift bounds and identity, written by run date for later runs."""
    from shiftlens.plans.facts import FactStore, write_roster

    built = Inputs(spark, tables_dir, config).roster()
    return write_roster(FactStore(spark, root), built).select(*built.columns)


def earliest_shift(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Earliest rostered shift start per run date and the activity window it implies."""
    return roster.earliest_shift(Inputs(spark, tables_dir, config).plain_roster(), config.band_minutes)


def roster_rejects(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Roster rows that cannot be judged or totalled, with reasons."""
    return roster.roster_rejects(Inputs(spark, tables_dir, config).plain_roster())


def member_roster(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """The roster limited to members of the configured supergroup."""
    inputs = Inputs(spark, tables_dir, config)
    members = group_members_in_window(spark, tables_dir, config)
    return membership.member_roster(inputs.plain_roster(), members)


# --- adherence ---------------------------------------------------------------

def spans_within_shift(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Shifts paired with the adherence spans they wholly contain."""
    inputs = Inputs(spark, tables_dir, config)
    return adh.spans_within_shift(inputs.shifts(), inputs.t.adherence_spans)


def adherence_totals(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Seconds in and out of adherence per shift and run date."""
    return Inputs(spark, tables_dir, config).totals().drop("employee_sk")


def adherence_external_identity(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Adherence totals keyed by external identity (last employee wins a shared key)."""
    totals = Inputs(spark, tables_dir, config).totals("external")
    return adh.one_per_session(totals).drop("employee_sk")


def running_adherence(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Day-to-date running totals per session and span stop."""
    inputs = Inputs(spark, tables_dir, config)
    return adh.running_adherence(inputs.shifts(), inputs.t.adherence_spans, config.campaign)


def shift_state_timeline(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Each shift's spans in time order, scheduled against actual state, for reviewing an agent's day."""
    inputs = Inputs(spark, tables_dir, config)
    return adh.shift_state_timeline(inputs.shifts(), inputs.t.adherence_spans, config.campaign)


def adherence_rate_by_site_day(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Adherence per site and run date."""
    inputs = Inputs(spark, tables_dir, config)
    return adh.adherence_rate_by_site_day(inputs.totals(), inputs.identities())


def adherence_state_matrix(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Seconds by scheduled against actual state inside shifts, per run date."""
    inputs = Inputs(spark, tables_dir, config)
    return adh.adherence_state_matrix(inputs.shifts(), inputs.t.adherence_spans)


def weekly_adherence(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Adherence per agent and week."""
    return adh.weekly_adherence(Inputs(spark, tables_dir, config).totals())


def adherence_exceptions(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Out-of-adherence spans of ten minutes or more inside shifts."""
    inputs = Inputs(spark, tables_dir, config)
    return adh.adherence_exceptions(inputs.shifts(), inputs.t.adherence_spans, config.campaign)


def state_time_totals(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Seconds scheduled, actual and in adherence per employee, day and state."""
    return adh.state_time_totals(Tables(spark, tables_dir).adherence_spans)


def adherence_spans_from_overlap(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Adherence spans derived from schedule and actual spans."""
    t = Tables(spark, tables_dir)
    return adh.adherence_spans_from_overlap(t.schedule_spans, t.actual_spans, config.perspective_sk)


# --- attendance --------------------------------------------------------------

def arrival_candidates(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Working actual spans starting within the arrival band of each shift."""
    return Inputs(spark, tables_dir, config).candidates().select(
        "run_date", "employee_sk", "nominal_date", "shift_start", "span_start", "state_sk"
    )


def first_arrival(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Each shift's arrival, null when nobody arrived within the band."""
    return Inputs(spark, tables_dir, config).arrivals().select(
        "run_date", "employee_sk", "nominal_date", "shift_start", "arrival"
    )


def attendance_replay(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Verdicts of every shift judged at the end of each run date."""
    return Inputs(spark, tables_dir, config).replay().drop("employee_sk")


def attendance_check_sequence(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Verdicts as hourly live checks leave them."""
    return Inputs(spark, tables_dir, config).checks()


def attendance_daily_summary(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """On time, tardy, absent and pending per site and nominal date."""
    inputs = Inputs(spark, tables_dir, config)
    return att.attendance_daily_summary(inputs.verdicts(), inputs.identities())


def absence_streaks(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Agents absent on three or more consecutive rostered shifts."""
    return att.absence_streaks(Inputs(spark, tables_dir, config).verdicts())


def tardy_top_k(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Ten agents with the most tardy shifts per site and week."""
    inputs = Inputs(spark, tables_dir, config)
    return att.tardy_top_k(inputs.verdicts(), inputs.identities(), 10)


def absent_but_arrived(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Keys held absent by an early check although the agent arrived in the band."""
    inputs = Inputs(spark, tables_dir, config)
    return att.absent_but_arrived(inputs.checks(), inputs.arrivals(), config.campaign)


def lateness_quantiles(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Approximate lateness percentiles per site and week."""
    inputs = Inputs(spark, tables_dir, config)
    return att.lateness_quantiles(inputs.arrivals(), inputs.identities(), config.percentile_accuracy)


# --- control -----------------------------------------------------------------

def setting_lookup(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Named settings with defaults and the identity mode."""
    return control.setting_lookup(spark, Tables(spark, tables_dir).app_settings)


def rerun_validation(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Outcome of each site's replay request."""
    return control.rerun_validation(Tables(spark, tables_dir).run_control, config.as_of, config.max_rerun_days)


def rerun_dates(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Dates of every accepted replay range."""
    return control.rerun_dates(Tables(spark, tables_dir).run_control, config.as_of, config.max_rerun_days)


def recovery_ranges(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Sites whose processing stopped across a date change."""
    return control.recovery_ranges(
        Tables(spark, tables_dir).run_control, config.as_of,
        config.frequency_minutes, config.outage_slack_minutes,
    )


def run_windows(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Processing windows a cycle must run per site."""
    return control.run_windows(
        Tables(spark, tables_dir).run_control, config.as_of, config.max_rerun_days,
        config.frequency_minutes, config.outage_slack_minutes, config.schedule_margin_days,
    )


def run_control_advance(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """The control table after a completed cycle."""
    return control.run_control_advance(
        Tables(spark, tables_dir).run_control, config.as_of, config.max_rerun_days,
        config.frequency_minutes, config.outage_slack_minutes,
    )


# --- audits ------------------------------------------------------------------

def duplicate_span_audit(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Repeated, overlapping and reversed spans per employee."""
    t = Tables(spark, tables_dir)
    return audit.duplicate_span_audit(t.schedule_spans, t.actual_spans, config.perspective_sk)


def summary_from_schedule(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Shift bounds derived from schedule spans against delivered summaries."""
    t = Tables(spark, tables_dir)
    return audit.summary_from_schedule(
        t.schedule_spans, t.segment_summaries, config.perspective_sk, config.default_state_sk
    )


def stored_attendance_audit(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Stored attendance that a rebuild does not confirm, and whether a replay would correct it."""
    inputs = Inputs(spark, tables_dir, config)
    rebuilt = materialize(inputs.verdicts(), "rebuilt")
    return audit.stored_attendance_audit(inputs.t.attendance_history, rebuilt, inputs.identities())


def interval_headcount(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Scheduled against working agents per site and quarter hour."""
    t = Tables(spark, tables_dir)
    return audit.interval_headcount(
        t.schedule_spans, t.actual_spans, identity.current_employees(t.employees),
        config.perspective_sk, config.default_state_sk,
    )


# --- maintained tables -------------------------------------------------------

def _store(spark: SparkSession, root: str | None):
    from shiftlens.plans.facts import FactStore

    return FactStore(spark, root)


def adherence_fact_build(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """Upsert adherence totals of every run date into the adherence table and return its content.

    A site's run date writes nothing if the ledger of feeds under ``root`` says that a feed failed for it.
    """
    from shiftlens.plans.facts import without_failed_days, write_adherence

    inputs = Inputs(spark, tables_dir, config)
    store = _store(spark, root)
    shifts = without_failed_days(store, inputs.shifts())
    write_adherence(store, adh.adherence_totals(shifts, inputs.t.adherence_spans, config.campaign), config.as_of)
    return store.adherence.read()


def _attendance_fact(spark, tables_dir, config, root, mode):
    from shiftlens.plans.facts import write_attendance, write_roster

    inputs = Inputs(spark, tables_dir, config)
    store = _store(spark, root)
    write_roster(store, inputs.roster())
    write_attendance(store, inputs.seeds(mode), inputs.verdicts(mode), config.as_of)
    return store.attendance.read()


def attendance_fact_build(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """Seed, judge and merge attendance of every run date; tardy and absent are final."""
    return _attendance_fact(spark, tables_dir, config, root, "site")


def attendance_external_identity(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """The attendance table as external-identity deployments key it."""
    return _attendance_fact(spark, tables_dir, config, root, "external").select(
        "session_id", "date_proc", "agent", "campaign", "rostered", "absent", "tardy", "nominal_date"
    )


def attendance_seed(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """Insert one seed row per attendance key not yet present and return the seeded table."""
    from shiftlens.functions import ntz_literal

    inputs = Inputs(spark, tables_dir, config)
    store = _store(spark, root)
    seeds = inputs.seeds().withColumn("date_orig", ntz_literal(config.as_of))
    store.attendance.insert_missing(seeds)
    return store.attendance.read().select(
        "session_id", "agent", "campaign", "nominal_date", "date_proc", "rostered", "absent", "tardy"
    )


def process_all_days(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """Roster, seeding, attendance and adherence for every run date in one job."""
    from shiftlens.plans import pipeline

    return pipeline.process_all_days(spark, tables_dir, config, root)


def backfill_rerun(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """Replay accepted rerun ranges into both facts and clear them."""
    from shiftlens.plans import pipeline

    return pipeline.backfill_rerun(spark, tables_dir, config, root)


def outage_recovery(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """Replay the days an overnight outage left unprocessed."""
    from shiftlens.plans import pipeline

    return pipeline.outage_recovery(spark, tables_dir, config, root)


def live_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored facts after a refresh in the middle of the last delivered day."""
    from shiftlens.plans import cycle

    return cycle.live_cycle(spark, tables_dir)


def restart_cycle(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """The stored facts after a restart that catches up on replays and missed days."""
    from shiftlens.plans import cycle

    return cycle.restart_cycle(spark, tables_dir, config)


# --- service replies ---------------------------------------------------------

def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shiftlens.sources import replies

    return replies.classify_replies(Tables(spark, tables_dir).wfm_replies)


def _ok(spark: SparkSession, tables_dir: str, endpoint: str) -> DataFrame:
    from shiftlens.sources import replies

    return replies.usable(_classified(spark, tables_dir), endpoint)


def reply_intake_validation(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """Classify every reply, write the quarantine and the usable replies, return the classification."""
    import os

    from shiftlens.session import new_run_dir
    from shiftlens.sources import replies

    out = root or new_run_dir(spark, "intake")
    landed = os.path.join(out, "classified")
    replies.classify_replies(Tables(spark, tables_dir).wfm_replies).write.mode("overwrite").partitionBy(
        "status"
    ).parquet(landed)
    classified = spark.read.parquet(landed)
    replies.quarantine(classified).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    replies.usable(classified).drop("status").write.mode("overwrite").partitionBy("endpoint").parquet(
        os.path.join(out, "usable")
    )
    return classified.select("request_id", "site_id", "endpoint", "run_date", "status", "root")


def reply_coverage(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Usable and failed replies per site, endpoint and day of the calendar."""
    from shiftlens.sources import replies

    classified = _classified(spark, tables_dir)
    return replies.reply_coverage(
        classified, Tables(spark, tables_dir).wfm_replies, config.calendar_start, config.calendar_end
    )


def _parsed(spark: SparkSession, tables_dir: str, table: str, root: str | None) -> DataFrame:
    """Rows of a staging table from the usable replies; what it cannot take is written under ``root``."""
    import os

    from shiftlens.session import new_run_dir
    from shiftlens.sources.staging import PARSERS, REJECTS, rejected_elements

    endpoint, parse = PARSERS[table]
    ok = _ok(spark, tables_dir, endpoint)
    if table in REJECTS:
        ok = materialize(ok, "usable-replies")
        rejects = os.path.join(root or new_run_dir(spark, "parsed"), "rejects", table)
        rejected_elements(ok, [table]).write.mode("overwrite").parquet(rejects)
    return parse(ok)


def parse_site_replies(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """Site identifier reported by each usable SysInfo reply; those without one are written as rejects."""
    return _parsed(spark, tables_dir, "sites", root)


def parse_supergroup_replies(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """Member groups of every supergroup reply."""
    return _parsed(spark, tables_dir, "supergroups", root)


def parse_employee_replies(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """Employees of every employee reply; elements without a key are written as rejects."""
    return _parsed(spark, tables_dir, "employees", root)


def parse_user_replies(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """User logins of every user reply; elements without a key are written as rejects."""
    return _parsed(spark, tables_dir, "users", root)


def parse_perspective_replies(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """States of every perspective reply."""
    return _parsed(spark, tables_dir, "perspective_states", root)


def parse_summary_replies(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """Segment summaries of every summary reply; those without employee or date are written as rejects."""
    return _parsed(spark, tables_dir, "segment_summaries", root)


def parse_schedule_replies(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """Schedule spans of every time-period reply; those without an employee are written as rejects."""
    return _parsed(spark, tables_dir, "schedule_spans", root)


def parse_container_spans(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """Scheduled, actual and adherence spans of every adherence reply."""
    return _parsed(spark, tables_dir, "container_spans", root)


def parse_state_statistics(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """Per-state statistics of every adherence reply."""
    return _parsed(spark, tables_dir, "state_statistics", root)


def facts_from_replies(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Attendance verdict and adherence seconds of every rostered shift, from raw replies."""
    from shiftlens.plans import reply_facts

    return reply_facts.facts_from_replies(spark, tables_dir, config)


# --- streams -----------------------------------------------------------------

def stream_adherence(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """The adherence table kept current from the adherence feed read as a stream."""
    from shiftlens.streaming.adherence import stream_adherence as run

    return run(spark, tables_dir, config)


def stream_attendance(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """The attendance table judged from the activity feed read as a stream."""
    from shiftlens.streaming.attendance import stream_attendance as run

    return run(spark, tables_dir, config)


def stream_due_attendance(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Shifts judged as they fall due, by the clock of the activity feed read as a stream."""
    from shiftlens.streaming.due_attendance import stream_due_attendance as run

    return run(spark, tables_dir, config)


def stream_roster_refresh(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """The roster rebuilt from schedule spans read as a stream."""
    from shiftlens.streaming.roster import stream_roster_refresh as run

    return run(spark, tables_dir, config)


def stream_reply_intake(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Replies validated, quarantined and flattened as they arrive."""
    from shiftlens.streaming.replies import stream_reply_intake as run

    return run(spark, tables_dir, config)


def stream_replies_to_facts(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Attendance and adherence kept current from service replies read as a stream."""
    from shiftlens.streaming.reply_facts import stream_replies_to_facts as run

    return run(spark, tables_dir, config)


def merge_reply_facts(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """The stored facts brought up to date from saved replies, for the days whose feeds all arrived."""
    from shiftlens.plans import cycle

    return cycle.merge_reply_facts(spark, tables_dir, config)


def late_data_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored facts corrected where activity or adherence data arrived late."""
    from shiftlens.plans import cycle

    return cycle.late_data_refresh(spark, tables_dir)


def shift_changes(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Shifts whose bounds the service changed between replies."""
    from shiftlens.operators import reply_review
    from shiftlens.sources.replies import classify_replies

    return reply_review.shift_changes(materialize(classify_replies(Tables(spark, tables_dir).cycle_replies), "classified"))


def adherence_feed_check(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Employee days whose delivered adherence spans disagree with schedule and activity."""
    t = Tables(spark, tables_dir)
    derived = adh.adherence_spans_from_overlap(t.schedule_spans, t.actual_spans, config.perspective_sk)
    return adh.adherence_feed_check(t.adherence_spans, derived)


# --- requests ----------------------------------------------------------------

def plan_cycle_requests(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """All requests of a processing cycle, one row per key."""
    from shiftlens.plans import fetching

    return fetching.plan_cycle_requests(spark, tables_dir, config)


def resume_fetch(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Employees whom each site must still ask the service about."""
    from shiftlens.plans import fetching

    return fetching.resume_fetch(spark, tables_dir, config)


def build_fetch_requests(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Adherence request documents of bounded size per run date."""
    from shiftlens.sources import fetch

    keys = roster.scheduled_employees(roster.day_shifts(Tables(spark, tables_dir).segment_summaries))
    return fetch.build_fetch_requests(keys, config.perspective_sk, config.request_chunk)


def fetch_upstream_replies(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, transport=None
) -> DataFrame:
    """Post the request documents to the workforce service and land each reply or error.

    Without a transport the service address is unset and every request lands
    as a transport error, which is how an unreachable service is recorded.
    """
    from shiftlens.sources import fetch

    requests = build_fetch_requests(spark, tables_dir, config)
    return fetch.fetch_replies(requests, transport or fetch.HttpTransport(url=None))


# --- further reports -----------------------------------------------------------

def agent_day_scorecard(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Attendance verdict and adherence per agent and nominal date."""
    inputs = Inputs(spark, tables_dir, config)
    return att.agent_day_scorecard(inputs.verdicts(), inputs.totals())


def missing_adherence_containers(spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT) -> DataFrame:
    """Shifts per site and run date whose adherence container is missing or partial."""
    inputs = Inputs(spark, tables_dir, config)
    return adh.missing_adherence_containers(inputs.shifts(), inputs.t.adherence_spans)
