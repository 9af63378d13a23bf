"""Physical plan checks: no quadratic joins anywhere, Python only where XML or HTTP needs it."""

import pytest

from shiftlens.plans import jobs

PYTHON_ALLOWED = {
    "reply_intake_validation", "reply_coverage", "fetch_upstream_replies",
    "parse_site_replies", "parse_supergroup_replies", "parse_employee_replies", "parse_user_replies",
    "parse_perspective_replies", "parse_summary_replies", "parse_schedule_replies",
    "parse_container_spans", "parse_state_statistics",
}
LAZY_JOBS = [
    "latest_container_snapshot", "late_containers", "employees_with_identity", "active_users",
    "employee_user_conflicts", "resolve_perspective", "spans_in_scope", "group_members_in_window",
    "day_shifts", "schedule_envelope", "scheduled_employees", "daily_roster", "earliest_shift",
    "roster_rejects", "member_roster", "spans_within_shift", "adherence_totals",
    "adherence_external_identity", "running_adherence", "adherence_rate_by_site_day",
    "adherence_state_matrix", "weekly_adherence", "adherence_exceptions", "state_time_totals",
    "adherence_spans_from_overlap", "arrival_candidates", "first_arrival", "attendance_replay",
    "attendance_check_sequence", "attendance_daily_summary", "absence_streaks", "tardy_top_k",
    "absent_but_arrived", "lateness_quantiles", "setting_lookup", "rerun_validation", "rerun_dates",
    "recovery_ranges", "run_windows", "run_control_advance", "duplicate_span_audit",
    "summary_from_schedule", "interval_headcount", "build_fetch_requests", "agent_day_scorecard",
    "missing_adherence_containers", "shift_state_timeline", *sorted(PYTHON_ALLOWED),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_shape(spark, tiny, name):
    plan = _plan(getattr(jobs, name)(spark, tiny))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, plan
    if name not in PYTHON_ALLOWED:
        assert "EvalPython" not in plan and "MapInPandas" not in plan, plan


def test_span_scans_push_filters_and_prune_columns(spark, tiny):
    plan = _plan(jobs.adherence_totals(spark, tiny))
    assert "PushedFilters: [IsNotNull(start), IsNotNull(stop)" in plan
    assert "is_within_scheduled" not in plan


def test_local_session_gets_a_registered_shared_folder(spark):
    from shiftlens.session import new_run_dir, shared_dir

    base = shared_dir(spark)
    assert base and spark.sparkContext.getCheckpointDir()
    first, second = new_run_dir(spark, "t"), new_run_dir(spark, "t")
    assert first != second and first.startswith(base.rstrip("/"))
