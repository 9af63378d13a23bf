"""Properties of the engine's results."""

import tempfile
from collections import defaultdict
from datetime import date, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiftlens.config import DEFAULT
from shiftlens.functions import span_seconds
from shiftlens.plans import jobs, pipeline
from shiftlens.plans.facts import ATTENDANCE_FACT, FactStore
from shiftlens.plans.merge import insert_missing, latched_upsert, upsert
from shiftlens.sources.tables import Tables


def test_in_plus_out_equals_contained_seconds(spark, sf):
    pairs = jobs.spans_within_shift(spark, sf).filter(F.col("start").isNotNull())
    contained = defaultdict(int)
    for r in pairs.select("run_date", "employee_sk", "nominal_date", span_seconds("start", "stop").alias("s")).collect():
        contained[(r.run_date, r.employee_sk, r.nominal_date)] += r.s
    inputs = jobs.Inputs(spark, sf)
    for r in inputs.totals().collect():
        assert r.in_seconds + r.out_seconds == contained.get((r.run_date, r.employee_sk, r.nominal_date), 0)


def test_absent_and_tardy_exclude_each_other(spark, sf):
    for df in (jobs.attendance_replay(spark, sf), jobs.attendance_check_sequence(spark, sf)):
        assert df.filter(F.col("absent") & F.col("tardy")).count() == 0


def test_multi_day_run_equals_day_by_day(spark, sf):
    t = Tables(spark, sf)
    dates = spark.createDataFrame(
        [("NRT01", date(2026, 3, 10)), ("NRT01", date(2026, 3, 11)), ("BRV02", date(2026, 3, 11))],
        "site_id string, run_date date",
    )
    together = FactStore(spark, tempfile.mkdtemp(prefix="facts-"))
    pipeline.replay_dates(spark, t, together, dates, DEFAULT)
    apart = FactStore(spark, tempfile.mkdtemp(prefix="facts-"))
    for row in dates.orderBy("run_date", "site_id").collect():
        one = spark.createDataFrame([(row.site_id, row.run_date)], "site_id string, run_date date")
        pipeline.replay_dates(spark, t, apart, one, DEFAULT)
    cols = ["session_id", "date_proc", "agent", "in_seconds", "out_seconds", "run_date"]
    assert sorted(together.adherence.read().select(*cols).collect()) == sorted(apart.adherence.read().select(*cols).collect())
    cols = ["session_id", "date_proc", "agent", "absent", "tardy", "nominal_date"]
    assert sorted(together.attendance.read().select(*cols).collect()) == sorted(
        apart.attendance.read().select(*cols).collect())


verdict = st.tuples(st.sampled_from("abcdef"), st.booleans(), st.booleans()).filter(lambda v: not (v[1] and v[2]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.lists(verdict, max_size=6, unique_by=lambda v: v[0]),
       updates=st.lists(verdict, max_size=6, unique_by=lambda v: v[0]))
def test_merges_are_idempotent(spark, target, updates):
    def frame(rows):
        return spark.createDataFrame(
            [(k, datetime(2024, 1, 15), datetime(2024, 1, 15, 9), "A", "XXXX", True, a, t, date(2024, 1, 15))
             for k, a, t in rows], ATTENDANCE_FACT)

    key = ["session_id"]
    frozen = F.col("absent") | F.col("tardy")
    tgt, upd = frame(target), frame(updates)
    for rule in (lambda x: upsert(x, upd, key), lambda x: insert_missing(x, upd, key),
                 lambda x: latched_upsert(x, upd, key, frozen)):
        once = sorted(rule(tgt).collect())
        assert sorted(rule(spark.createDataFrame(once, ATTENDANCE_FACT)).collect()) == once
    latched = {k for k, a, t in target if a or t}
    after = {r.session_id: (r.absent, r.tardy) for r in latched_upsert(tgt, upd, key, frozen).collect()}
    for k, a, t in target:
        if k in latched:
            assert after[k] == (a, t)


def test_roster_limited_to_keys_equals_roster_restricted_afterwards(spark, sf):
    from shiftlens.operators import identity, roster

    t = Tables(spark, sf)
    cfg = pipeline.resolved_config(t, DEFAULT)
    ids = identity.employees_with_identity(t.employees, t.wfm_users)

    def build(keys=None):
        return roster.daily_roster(
            t.schedule_spans, t.segment_summaries, ids, cfg.perspective_sk, cfg.default_state_sk, keys
        )

    full = build()
    # Every third pair, plus a pair no roster row has.
    keys = full.select("run_date", "employee_sk").distinct().filter(
        F.abs(F.hash("run_date", "employee_sk")) % 3 == 0
    ).unionByName(spark.createDataFrame([(date(1999, 1, 1), "nobody")], "run_date date, employee_sk string"))
    expected = full.join(keys, ["run_date", "employee_sk"], "left_semi")
    got = build(keys)
    assert got.count() > 0
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_roster_limited_to_dates_equals_roster_restricted_afterwards(spark, sf):
    from shiftlens.operators import identity, roster

    t = Tables(spark, sf)
    cfg = pipeline.resolved_config(t, DEFAULT)
    ids = identity.employees_with_identity(t.employees, t.wfm_users)

    def build(keys=None):
        return roster.daily_roster(
            t.schedule_spans, t.segment_summaries, ids, cfg.perspective_sk, cfg.default_state_sk, keys
        )

    full = build()
    dates = full.select("run_date").distinct().filter(F.dayofmonth("run_date") % 2 == 0)
    expected = full.join(dates, "run_date", "left_semi")
    got = build(dates)
    assert got.count() > 0
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
