"""Hand-worked cases for roster, attendance and adherence semantics."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shiftlens.operators import adherence as adh
from shiftlens.operators import attendance as att
from shiftlens.operators import identity, roster
from tests.builders import D, ts, world

GRACE, BAND = 15, 180


def _shifts(w, mode="site"):
    ids = identity.employees_with_identity(w["employees"], w["wfm_users"])
    built = roster.daily_roster(w["schedule_spans"], w["segment_summaries"], ids, "P1", "0")
    return roster.judgeable(built, mode)


def _replay(spark, starts, state="1"):
    w = world(spark, actual=[(ts(s), ts("23:00"), state) for s in starts])
    shifts = _shifts(w)
    cands = att.arrival_candidates(shifts, w["actual_spans"], "0", BAND)
    return att.attendance_replay(att.first_arrival(shifts, cands), GRACE, "XXXX").filter(
        F.col("run_date") == F.lit(D)
    ).collect()


@pytest.mark.parametrize("starts, absent, tardy", [
    (["09:15:00"], False, False),
    (["09:15:01"], False, True),
    (["06:00:00"], False, False),
    (["05:59:59"], True, False),
    (["12:00:00"], False, True),
    (["12:00:01"], True, False),
    (["08:50:00", "10:00:00"], False, False),
    ([], True, False),
])
def test_attendance_boundaries(spark, starts, absent, tardy):
    (row,) = _replay(spark, starts)
    assert (row.absent, row.tardy, row.judged, row.rostered) == (absent, tardy, True, True)
    assert row.session_id == "S1_1_011524_XXXX_0"


def test_default_state_span_is_no_arrival(spark):
    (row,) = _replay(spark, ["09:00:00"], state="0")
    assert (row.absent, row.tardy) == (True, False)


def test_missing_state_counts_as_working(spark):
    (row,) = _replay(spark, ["09:00:00"], state=None)
    assert (row.absent, row.tardy) == (False, False)


def test_check_sequence_latches_absent(spark):
    w = world(spark, actual=[(ts("10:30"), ts("12:00"), "1")])
    shifts = _shifts(w)
    arrivals = att.first_arrival(shifts, att.arrival_candidates(shifts, w["actual_spans"], "0", BAND))
    (row,) = att.attendance_check_sequence(arrivals, GRACE, "XXXX").collect()
    assert (row.absent, row.tardy, row.first_final_check) == (True, False, ts("10:00"))


def test_external_mode_without_identity_has_no_row(spark):
    w = world(spark, external_id="  ", actual=[(ts("09:00"), ts("10:00"), "1")])
    assert _shifts(w, "external").count() == 0
    reasons = {r.reason for r in roster.roster_rejects(
        roster.daily_roster(w["schedule_spans"], w["segment_summaries"],
                            identity.employees_with_identity(w["employees"], w["wfm_users"]), "P1", "0")
    ).collect()}
    assert reasons == {"no_external_identity"}


@pytest.mark.parametrize("span, states, seconds_in, seconds_out", [
    (("09:00", "10:00"), ("1", "1"), 3600, 0),
    (("16:30", "17:00"), ("1", "2"), 0, 1800),
    (("08:59", "10:00"), ("1", "1"), 0, 0),
    (("10:00", "10:10"), (None, None), 600, 0),
    (("10:00", "10:10"), ("1", None), 0, 600),
    (("10:00:00.9", "10:00:02.1"), ("1", "1"), 1, 0),
])
def test_adherence_cases(spark, span, states, seconds_in, seconds_out):
    w = world(spark, adherence=[(ts(span[0]), ts(span[1]), states[0], states[1])])
    (row,) = adh.adherence_totals(_shifts(w), w["adherence_spans"], "XXXX").collect()
    assert (row.in_seconds, row.out_seconds) == (seconds_in, seconds_out)
    assert row.session_id == "S1_1_011524_011524_XXXX_0"


def test_shift_without_spans_totals_zero(spark):
    (row,) = adh.adherence_totals(_shifts(world(spark)), world(spark)["adherence_spans"], "XXXX").collect()
    assert (row.in_seconds, row.out_seconds) == (0, 0)


def test_overnight_shift_two_run_dates(spark):
    nominal = D
    w = world(spark, shift=("22:00", "23:59:59"), nominal=nominal)
    # Replace the shift with a 22:00-06:00 night shift crossing midnight.
    night_start, night_stop = ts("22:00"), ts("06:00", date(2024, 1, 16))
    w["schedule_spans"] = w["schedule_spans"].withColumn("stop", F.lit(night_stop))
    w["segment_summaries"] = w["segment_summaries"].withColumn("shift_stop", F.lit(night_stop))
    fetched = datetime(2024, 1, 17)
    rows = [("1", datetime(2024, 1, 15), fetched, None, night_start, ts("23:59:59"), "1", "1", fetched),
            ("1", datetime(2024, 1, 16), fetched, None, datetime(2024, 1, 16), night_stop, "1", "1", fetched)]
    spans = spark.createDataFrame(rows, w["adherence_spans"].schema)
    got = {r.session_id: (r.in_seconds, r.out_seconds)
           for r in adh.adherence_totals(_shifts(w), spans, "XXXX").collect()}
    assert got == {"S1_1_011524_011524_XXXX_0": (7199, 0), "S1_1_011624_011524_XXXX_0": (21600, 0)}
    replay = att.attendance_replay(
        att.first_arrival(_shifts(w), att.arrival_candidates(_shifts(w), w["actual_spans"], "0", BAND)),
        GRACE, "XXXX").collect()
    assert {r.session_id for r in replay} == {"S1_1_011524_XXXX_0"}
    assert len(replay) == 2


def test_shift_state_timeline_numbers_spans_across_hours(spark):
    spans = [
        (ts("11:30"), ts("11:45"), "1", "2"),
        (ts("09:00"), ts("09:40"), "1", "1"),
        (ts("09:40"), ts("10:05"), "1", None),
        (ts("09:40"), ts("10:05"), "1", None),  # repeated row: both kept, numbered in turn
        (ts("10:05"), ts("10:06"), None, None),
        (ts("16:50"), ts("17:10"), "1", "1"),  # crosses the shift end: dropped
    ]
    w = world(spark, adherence=spans)
    got = [
        (r.seq, r.start, r.stop, r.actual_sk, r.seconds, r.in_adherence, r.offset_seconds)
        for r in adh.shift_state_timeline(_shifts(w), w["adherence_spans"], "XXXX").orderBy("seq").collect()
    ]
    assert got == [
        (1, ts("09:00"), ts("09:40"), "1", 2400, True, 0),
        (2, ts("09:40"), ts("10:05"), None, 1500, False, 2400),
        (3, ts("09:40"), ts("10:05"), None, 1500, False, 2400),
        (4, ts("10:05"), ts("10:06"), None, 60, True, 3900),
        (5, ts("11:30"), ts("11:45"), "2", 900, False, 9000),
    ]
