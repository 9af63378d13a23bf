"""Backfill and outage recovery: facts, control table and reruns."""

import os
import tempfile

from pyspark.sql import functions as F

from shiftlens.plans import jobs, pipeline
from shiftlens.plans.facts import FactStore
from shiftlens.sources.tables import read_table

FACT_ADH = ["session_id", "date_proc", "agent", "campaign", "in_seconds", "out_seconds", "run_date"]


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_backfill_serves_each_range_once(spark, sf):
    root = tempfile.mkdtemp(prefix="facts-")
    first = _rows(pipeline.backfill_rerun(spark, sf, root=root), ["site_id", "run_date", "roster_rows"])
    store = FactStore(spark, root)
    facts = _rows(store.adherence.read(), FACT_ADH)
    control = {r.site_id: r for r in store.control.read().collect()}
    validation = {r.site_id: r.outcome for r in jobs.rerun_validation(spark, sf).collect()}
    for site, outcome in validation.items():
        if outcome != "none":
            assert control[site].rerun_from is None and control[site].rerun_to is None
    # The ranges are served: a second run finds nothing to replay and changes nothing.
    assert pipeline.backfill_rerun(spark, sf, root=root).count() == 0
    assert _rows(store.adherence.read(), FACT_ADH) == facts
    replayed = {(r[0], r[1]) for r in first}
    full = jobs.adherence_totals(spark, sf).collect()
    want = sorted(
        (r.session_id, r.date_proc, r.agent, r.campaign, r.in_seconds, r.out_seconds, r.run_date)
        for r in full if (r.agent.split("_")[0], r.run_date) in replayed
    )
    assert facts == want


def test_outage_recovery_advances_control(spark, sf):
    root = tempfile.mkdtemp(prefix="facts-")
    counts = pipeline.outage_recovery(spark, sf, root=root).collect()
    outages = {r.site_id for r in jobs.recovery_ranges(spark, sf).collect()}
    assert {r.site_id for r in counts} == outages
    control = {r.site_id: r for r in FactStore(spark, root).control.read().collect()}
    for site in outages:
        assert control[site].rerun_from is None
        assert control[site].lasttime is not None
    days = FactStore(spark, root).adherence.read().select("run_date").distinct().count()
    assert days == len({r.run_date for r in counts if r.adherence_rows > 0})


def test_no_runnable_perspective_writes_nothing(spark, sf):
    from shiftlens.config import DEFAULT

    root = tempfile.mkdtemp(prefix="facts-")
    counts = pipeline.process_all_days(spark, sf, DEFAULT.with_(perspective_code="LEGACY"), root=root)
    assert counts.count() == 0
    assert not FactStore(spark, root).adherence.exists()


def test_recovery_starts_from_the_stored_control_table(spark, sf):
    root = tempfile.mkdtemp(prefix="facts-")
    pipeline.backfill_rerun(spark, sf, root=root)
    served = {r.site_id for r in jobs.rerun_validation(spark, sf).collect() if r.outcome != "none"}
    pipeline.outage_recovery(spark, sf, root=root)
    control = {r.site_id: r for r in FactStore(spark, root).control.read().collect()}
    assert all(control[site].rerun_from is None for site in served)
    assert pipeline.outage_recovery(spark, sf, root=root).count() == 0


def test_cancelled_shift_leaves_the_roster(spark, tiny, tmp_path):
    root = str(tmp_path / "facts")
    changed = str(tmp_path / "tables")
    pipeline.process_all_days(spark, tiny, root=root)
    before = FactStore(spark, root).roster.read()
    gone = before.groupBy("employee_sk").count().orderBy("count", "employee_sk").first().employee_sk
    for name in os.listdir(tiny):
        os.makedirs(changed, exist_ok=True)
        if name != "schedule_spans.parquet":
            os.symlink(os.path.join(tiny, name), os.path.join(changed, name))
    spans = read_table(spark, tiny, "schedule_spans")
    spans.filter(F.col("employee_sk") != gone).coalesce(1).write.parquet(os.path.join(changed, "schedule_spans.parquet"))
    counts = pipeline.process_all_days(spark, changed, root=root)
    want = jobs.daily_roster(spark, changed)
    stored = FactStore(spark, root).roster.read()
    assert _rows(stored, want.columns) == _rows(want, want.columns)
    assert counts.agg(F.sum("roster_rows")).first()[0] == want.count()


def test_live_run_leaves_later_shifts_open(spark, tiny, tmp_path):
    """At noon the afternoon's shifts are only seeded; a later run judges them."""
    from datetime import datetime, time

    from shiftlens.config import DEFAULT

    root = str(tmp_path / "facts")
    days = [r.run_date for r in jobs.day_shifts(spark, tiny).select("run_date").distinct().orderBy("run_date").collect()]
    noon = datetime.combine(days[len(days) // 2], time(12))
    pipeline.process_all_days(spark, tiny, DEFAULT.with_(as_of=noon, live=True), root=root)
    live = {r.session_id: r for r in FactStore(spark, root).attendance.read().collect()}
    later = [r for r in live.values() if r.date_proc > noon]
    assert later and not any(r.absent or r.tardy for r in later)
    assert any(r.absent or r.tardy for r in live.values())
    assert all(
        r.in_seconds + r.out_seconds == 0 for r in FactStore(spark, root).adherence.read().collect() if r.date_proc > noon
    )
    pipeline.process_all_days(spark, tiny, root=root)
    whole = {r.session_id: r for r in jobs.attendance_fact_build(spark, tiny).collect()}
    judged = {r.session_id: r for r in FactStore(spark, root).attendance.read().collect()}
    assert any(whole[r.session_id].absent for r in later)
    for r in later:
        assert (judged[r.session_id].absent, judged[r.session_id].tardy) == (whole[r.session_id].absent, whole[r.session_id].tardy)


def test_replayed_days_limit_the_span_scans(spark, tiny, capsys):
    from shiftlens.operators import roster
    from shiftlens.sources.tables import Tables

    shifts = roster.judgeable(jobs.Inputs(spark, tiny).roster(), "site")
    day = shifts.agg(F.max("run_date")).first()[0]
    for spans in pipeline.spans_of_shifts(Tables(spark, tiny), shifts.filter(F.col("run_date") == F.lit(day)), 180):
        spans.explain("formatted")
        plan = capsys.readouterr().out
        assert "GreaterThanOrEqual(container_start" in plan and "LessThan(container_start" in plan
