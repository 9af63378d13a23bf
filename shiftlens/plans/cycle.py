"""Cycles over stored facts: the refresh in the middle of a day, and the restart after an outage.

Both start from the attendance, adherence and control tables that earlier runs left, and merge into them.
Nothing after a run date's cutoff counts: the end of that day or, for the current day, the moment of the run.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.config import DEFAULT, EngineConfig
from shiftlens.functions import attendance_key, ntz_literal
from shiftlens.operators import adherence as adh
from shiftlens.operators import attendance as att
from shiftlens.operators import control, feeds, identity, roster
from shiftlens.operators.snapshots import CONTAINER, latest_fetch
from shiftlens.plans.facts import FactStore, current_control, write_adherence, write_attendance
from shiftlens.plans.pipeline import refresh_facts, resolved_config, roster_of
from shiftlens.plans.reply_facts import ReplyFacts
from shiftlens.session import materialize, new_run_dir
from shiftlens.sources.tables import Tables

# The middle of the last delivered day, so that the cycle has both ended and running shifts to judge.
MIDDAY = DEFAULT.with_(as_of=datetime(2026, 4, 5, 13, 20))
# After the latest of the late deliveries.
LATE = DEFAULT.with_(as_of=datetime(2026, 4, 16))


def opened_store(spark: SparkSession, t: Tables, root: str | None) -> FactStore:
    """The maintained tables under ``root``; on first use they take over the delivered history."""
    store = FactStore(spark, root)
    if not store.attendance.exists():
        store.attendance.upsert(t.attendance_history)
    if not store.adherence.exists():
        store.adherence.upsert(t.adherence_history)
    return store


def live_config(t: Tables, config: EngineConfig) -> EngineConfig | None:
    """The configuration of a live run, with perspective and identity mode as the tables set them.

    None when the perspective has no default state, so that nothing can be judged.
    """
    resolved = resolved_config(t, config)
    if resolved is None:
        return None
    mode = control.setting_lookup(t.spark, t.app_settings, ["via_deployment"]).first()["identity_mode"]
    return resolved.with_(identity_mode=mode, live=True)


def stored_facts(store: FactStore) -> DataFrame:
    """Both fact tables in one, with the columns of the other fact null."""
    attendance = store.attendance.read().select(
        F.lit("attendance").alias("fact"), "session_id", "agent", "date_orig", "date_proc", "absent", "tardy"
    )
    adherence = store.adherence.read().select(
        F.lit("adherence").alias("fact"), "session_id", "agent", "date_orig", "date_proc", "in_seconds", "out_seconds"
    )
    return attendance.unionByName(adherence, allowMissingColumns=True)


def live_cycle(
    spark: SparkSession, tables_dir: str, config: EngineConfig = MIDDAY, root: str | None = None
) -> DataFrame:
    """Judge the current day's shifts that are due, total adherence up to now, and return the stored facts."""
    t = Tables(spark, tables_dir)
    store = opened_store(spark, t, root)
    last = current_control(store, t.run_control)
    cfg = live_config(t, config)
    if cfg is not None:
        today = spark.range(1).select(F.lit(cfg.as_of.date()).alias("run_date"))
        refresh_facts(store, t, roster_of(t, store, today, cfg), cfg)
        store.control.write(last.withColumn("lasttime", ntz_literal(cfg.as_of)))
    return stored_facts(store)


def restart_cycle(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """Serve requested replays, missed days and the current day of each site, and return the stored facts.

    Missed days are recorded as replay requests first, so a crash on the way leaves them for the next run. All
    days run in one plan; the earliest day that finds an agent absent or tardy decides, as if run in turn.
    """
    t = Tables(spark, tables_dir)
    store = opened_store(spark, t, root)
    last = current_control(store, t.run_control)
    cfg = live_config(t, config)
    if cfg is not None:
        limits = (cfg.frequency_minutes, cfg.outage_slack_minutes)
        store.control.write(control.record_recovery(last, cfg.as_of, *limits))
        windows = control.run_windows(last, cfg.as_of, cfg.max_rerun_days, *limits)
        refresh_facts(store, t, roster_of(t, store, windows.select("site_id", "run_date"), cfg), cfg)
        store.control.write(control.run_control_advance(last, cfg.as_of, cfg.max_rerun_days, *limits))
    return stored_facts(store)


def merge_reply_facts(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """Bring the stored facts up to date from saved replies, and return them.

    The ledger of feeds decides which sites and run dates are ready: those with a usable reply of every kind the
    facts rest on. All others keep their stored facts. Replies that cannot be used are set aside with a reason.
    """
    root = root or new_run_dir(spark, "merged-replies")
    t = Tables(spark, tables_dir)
    store = opened_store(spark, t, os.path.join(root, "stored"))
    replies = ReplyFacts(spark, os.path.join(root, "replies"), config)
    replies.land(t.cycle_replies)
    ready = feeds.ready_days(replies.store.feeds.read())
    shifts = materialize(replies.shifts.read().join(ready, feeds.SITE_DAY, "left_semi"), "ready-shifts")
    key = attendance_key("agent", "nominal_date", config.campaign)
    judged = shifts.withColumns({"session_id": key, "date_proc": F.col("shift_start")})
    seeds = att.attendance_seed(shifts, config.campaign)
    write_attendance(store, seeds, att.attendance_verdicts(seeds, judged), config.as_of)
    totals = adh.adherence_key("agent", "run_date", "nominal_date", config.campaign).alias("session_id")
    write_adherence(store, judged.select("*", F.lit(config.campaign).alias("campaign")).drop("session_id").select("*", totals), config.as_of)
    return stored_facts(store)


def new_containers(spans: DataFrame, ids: DataFrame, last: DataFrame) -> DataFrame:
    """Containers fetched since their site's last run; all those of a site that never ran."""
    since = ids.join(last, "site_id", "left").select("employee_sk", "lasttime")
    found = latest_fetch(spans).join(since, "employee_sk", "left")
    return found.filter(F.col("lasttime").isNull() | (F.col("fetched_at") > F.col("lasttime"))).select(*CONTAINER)


def late_data_refresh(
    spark: SparkSession, tables_dir: str, config: EngineConfig = LATE, root: str | None = None
) -> DataFrame:
    """Correct the stored facts where data arrived since the last run, without a replay request, and return them.

    Only shifts of employees with new containers are judged and totalled again. The control table notes the run
    once both facts are written, so a run that was killed does the same work again.
    """
    t = Tables(spark, tables_dir)
    store = opened_store(spark, t, root)
    last = current_control(store, t.run_control)
    ids = identity.employees_with_identity(t.employees, t.wfm_users)
    seen = last.select("site_id", "lasttime")
    compared = materialize(new_containers(t.adherence_spans, ids, seen), "new-adherence")
    active = materialize(new_containers(t.actual_spans, ids, seen), "new-activity")
    built = roster.daily_roster(t.schedule_spans, t.segment_summaries, ids, config.perspective_sk, config.default_state_sk)
    shifts = materialize(roster.judgeable(built, config.identity_mode), "shifts")

    days = compared.select("employee_sk", F.to_date("container_start").alias("run_date"))
    restated = shifts.join(days, ["employee_sk", "run_date"], "left_semi")
    spans = t.adherence_spans.join(compared, CONTAINER, "left_semi")
    write_adherence(store, adh.adherence_totals(restated, spans, config.campaign), config.as_of)

    touched = shifts.join(active, "employee_sk", "left_semi")
    activity = t.actual_spans.join(active.select("employee_sk").distinct(), "employee_sk", "left_semi")
    candidates = att.arrival_candidates(touched, activity, config.default_state_sk, config.band_minutes)
    replay = att.attendance_replay(att.first_arrival(touched, candidates), config.grace_minutes, config.campaign)
    verdicts = att.attendance_verdicts(att.attendance_seed(touched, config.campaign), replay)
    edges = [F.to_date(F.timestamp_add("MINUTE", F.lit(m), F.col("date_proc"))) for m in (-config.band_minutes, config.band_minutes)]
    reached = verdicts.select("session_id", "employee_sk", F.explode(F.sequence(*edges)).alias("day"))
    changed = reached.join(active.select("employee_sk", F.to_date("container_start").alias("day")), ["employee_sk", "day"], "left_semi")
    verdicts = materialize(verdicts.join(changed, "session_id", "left_semi"), "late-verdicts")
    rows = verdicts.withColumn("date_orig", ntz_literal(config.as_of))
    store.attendance.latched_upsert(rows, F.col("absent") | F.col("tardy"))
    store.control.write(last.withColumn("lasttime", ntz_literal(config.as_of)))
    return stored_facts(store)
