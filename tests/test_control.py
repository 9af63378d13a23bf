"""Replay requests and outage detection at a fixed processing clock."""

from datetime import date, datetime

import pytest

from shiftlens.operators import control
from tests.builders import frame

AS_OF = datetime(2024, 2, 15, 0, 10)


def _ctl(spark, lasttime=None, rerun_from=None, rerun_to=None):
    return frame(spark, "run_control", [
        {"site_id": "S1", "lasttime": lasttime, "rerun_from": rerun_from, "rerun_to": rerun_to},
    ])


@pytest.mark.parametrize("rerun_from, rerun_to, outcome, days", [
    (date(2024, 1, 15), date(2024, 1, 17), "ok", 3),
    (date(2024, 1, 14), date(2024, 1, 17), "too_old", 0),
    (date(2024, 2, 10), date(2024, 2, 9), "reversed", 0),
    (date(2024, 2, 10), None, "none", 0),
])
def test_rerun_validation(spark, rerun_from, rerun_to, outcome, days):
    (row,) = control.rerun_validation(_ctl(spark, rerun_from=rerun_from, rerun_to=rerun_to), AS_OF, 31).collect()
    assert (row.outcome, row.days) == (outcome, days)
    dates = control.rerun_dates(_ctl(spark, rerun_from=rerun_from, rerun_to=rerun_to), AS_OF, 31).collect()
    assert len(dates) == days


@pytest.mark.parametrize("lasttime, as_of, expected", [
    (datetime(2024, 2, 14, 23, 45), AS_OF, None),
    (datetime(2024, 2, 14, 23, 44, 59), AS_OF, (date(2024, 2, 14), date(2024, 2, 15))),
    (datetime(2024, 2, 15, 0, 0), datetime(2024, 2, 15, 12, 0), None),
    (None, AS_OF, None),
])
def test_recovery_ranges(spark, lasttime, as_of, expected):
    rows = control.recovery_ranges(_ctl(spark, lasttime=lasttime), as_of, 5, 20).collect()
    assert (None if not rows else (rows[0].replay_from, rows[0].replay_to)) == expected


def test_advance_is_idempotent(spark):
    ctl = _ctl(spark, lasttime=datetime(2024, 2, 14, 1), rerun_from=date(2024, 2, 1), rerun_to=date(2024, 2, 2))
    once = control.run_control_advance(ctl, AS_OF, 31, 5, 20)
    twice = control.run_control_advance(once, AS_OF, 31, 5, 20)
    assert once.collect() == twice.collect()
    (row,) = once.collect()
    assert (row.lasttime, row.rerun_from, row.rerun_to) == (AS_OF, None, None)


def test_setting_lookup_trims_and_defaults(spark):
    # Made-up settings rows: repeated names, blanks, other case and nulls.
    settings = frame(spark, "app_settings", [
        {"name": "via_deployment", "value": " 0 "}, {"name": "via_deployment", "value": "1"},
        {"name": "VIA_DEPLOYMENT", "value": "0"}, {"name": "campaign", "value": None},
    ])
    got = {r.name: (r.value, r.identity_mode) for r in control.setting_lookup(spark, settings).collect()}
    assert got["via_deployment"] == ("0", "site")
    assert got["campaign"] == ("0", None)


def test_outage_keeps_an_unserved_replay_request(spark, sf, tmp_path):
    from shiftlens.plans import pipeline
    from shiftlens.plans.facts import FactStore

    rows = [("1", datetime(2026, 4, 5, 12), date(2026, 3, 20), date(2026, 3, 21)), ("2", datetime(2026, 4, 5, 12), None, None)]
    store = FactStore(spark, str(tmp_path))
    store.control.write(spark.createDataFrame(rows, store.control.schema))
    during = control.record_recovery(store.control.read(), datetime(2026, 4, 6, 0, 40), 5, 20).collect()
    assert {(r.site_id, r.rerun_from, r.rerun_to) for r in during} == {
        ("1", date(2026, 3, 20), date(2026, 4, 6)), ("2", date(2026, 4, 5), date(2026, 4, 6))}
    pipeline.outage_recovery(spark, sf, root=str(tmp_path))
    after = store.control.read().collect()
    assert {(r.site_id, r.rerun_from, r.rerun_to) for r in after} == {("1", *rows[0][2:]), ("2", None, None)}
