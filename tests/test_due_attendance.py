"""The running attendance stream: verdicts appear when shifts fall due, and equal the hourly checks of a batch run."""

from datetime import datetime

import pytest

from shiftlens.config import DEFAULT
from shiftlens.plans import jobs
from shiftlens.sources.tables import SCHEMAS, read_table
from shiftlens.streaming.common import read_feed
from shiftlens.streaming.due_attendance import (
    due_verdicts,
    judged_table,
    publish_shifts,
    stream_due_attendance,
    watch_attendance,
)
from tests.builders import D, frame, ts

CONFIG = DEFAULT.with_(perspective_sk="P1", default_state_sk="off")
PEOPLE = ("1", "2", "3")


def _shifts(spark, folder, starts):
    """Write the tables of a site whose employees (made up for this test) start at the given times."""
    rows = [{"employee_sk": e, "perspective_sk": "P1", "start": ts(s), "stop": ts("17:00"), "state_sk": "work",
             "nominal_date": D} for e, s in starts.items()]
    summaries = [{"employee_sk": e, "nominal_date": D, "shift_start": ts(s), "shift_stop": ts("17:00")}
                 for e, s in starts.items()]
    frame(spark, "schedule_spans", rows).write.mode("overwrite").parquet(f"{folder}/schedule_spans.parquet")
    frame(spark, "segment_summaries", summaries).write.mode("overwrite").parquet(f"{folder}/segment_summaries.parquet")


@pytest.fixture
def site(spark, tmp_path):
    people = [{"employee_sk": e, "site_id": "S1", "updated_on": datetime(2024, 1, 1)} for e in PEOPLE]
    users = [{"user_sk": f"U{e}", "external_id": f"X{e}", "active": True, "employee_sk": e} for e in PEOPLE]
    frame(spark, "employees", people).write.parquet(f"{tmp_path}/employees.parquet")
    frame(spark, "wfm_users", users).write.parquet(f"{tmp_path}/wfm_users.parquet")
    return str(tmp_path)


def _land(spark, site, *starts):
    rows = [{"employee_sk": e, "container_start": ts("00:00"), "container_stop": ts(s), "start": ts(s), "state_sk": "work",
             "fetched_at": ts(s)} for e, s in starts]
    frame(spark, "actual_spans", rows).coalesce(1).write.mode("append").parquet(f"{site}/landing")


def test_absence_appears_without_an_event_or_a_restart(spark, site):
    _shifts(spark, site, {"1": "09:00", "2": "09:00", "3": "15:00"})
    _land(spark, site, ("1", "08:55"))
    root = f"{site}/run"
    feed = read_feed(spark, f"{site}/landing", SCHEMAS["actual_spans"])
    query = watch_attendance(spark, site, root, CONFIG, feed)

    def judged():
        query.processAllAvailable()
        rows = due_verdicts(judged_table(spark, root).read(), CONFIG.campaign).collect()
        return {r.agent: (r.absent, r.tardy, r.first_final_check) for r in rows}

    try:
        arrived = {"S1_1": (False, False, None)}
        assert judged() == arrived
        # Only the first employee does anything, yet the second is found absent, by the check at ten.
        _land(spark, site, ("1", "12:00"))
        due = arrived | {"S1_2": (True, False, ts("10:00"))}
        assert judged() == due
        # Coming in later does not change that. The third shift moves from three to two o'clock before it is due.
        _land(spark, site, ("2", "12:20"))
        assert judged() == due
        _shifts(spark, site, {"1": "09:00", "2": "09:00", "3": "14:00"})
        publish_shifts(spark, site, root, CONFIG)
        _land(spark, site, ("3", "14:20"), ("1", "16:50"))
        assert judged() == due | {"S1_3": (False, True, ts("15:00"))}
    finally:
        query.stop()


def _checks(verdicts):
    return {r.session_id: (r.absent, r.tardy, r.first_final_check) for r in verdicts.collect()}


def test_verdicts_equal_hourly_checks_in_any_order_and_after_a_restart(spark, tiny, tmp_path):
    landing, root = f"{tmp_path}/landing", f"{tmp_path}/run"
    want = _checks(jobs.attendance_check_sequence(spark, tiny))
    spans = read_table(spark, tiny, "actual_spans")
    # One made-up span long after all shifts moves the clock past them.
    last = frame(spark, "actual_spans", [{"employee_sk": "x", "start": datetime(2026, 8, 1), "state_sk": "1"}])
    for part in (spans.filter("xxhash64(start) % 2 = 0"), spans.filter("xxhash64(start) % 2 <> 0").union(last)):
        part.coalesce(1).write.mode("append").parquet(landing)
        feed = read_feed(spark, landing, SCHEMAS["actual_spans"])
        got = _checks(stream_due_attendance(spark, tiny, root=root, feed=feed, delay="60 days"))
    assert got == want


def test_one_batch_equals_hourly_checks(spark, sf):
    want = _checks(jobs.attendance_check_sequence(spark, sf))
    got = _checks(stream_due_attendance(spark, sf))
    assert got and got.items() <= want.items()
    assert not any(absent or tardy for key, (absent, tardy, _) in want.items() if key not in got)
