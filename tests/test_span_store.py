"""The streams' span store: restated days stay small, and a batch delivered twice counts once."""

from datetime import timedelta

from shiftlens.operators.snapshots import latest_snapshot
from shiftlens.sources.tables import SCHEMAS
from shiftlens.streaming.common import SpanStore
from tests.builders import D, frame, ts


def _store(spark, path, **options):
    return SpanStore(spark, f"{path}/spans", SCHEMAS["actual_spans"], "container_start", **options)


def _fetch(spark, minute, employees=("1", "2"), day=D):
    """The day so far, as each made-up employee's container states it at one fetch."""
    return frame(spark, "actual_spans", [
        {"employee_sk": e, "container_start": ts("00:00", day), "container_stop": ts("23:59", day),
         "start": ts("08:00", day), "stop": ts("09:00", day), "state_sk": str(minute),
         "fetched_at": ts("10:00", day) + timedelta(minutes=minute)}
        for e in employees for _ in range(2)
    ])


def _days(spark, *days):
    return spark.createDataFrame([(d,) for d in days], "day date")


def test_a_restated_day_stays_small(spark, tmp_path):
    store = _store(spark, tmp_path, keep=latest_snapshot, most_parts=3)
    other = D + timedelta(days=1)
    store.append(_fetch(spark, 0, ("9",), other), 0)
    sizes = []
    for batch in range(1, 12):
        store.append(_fetch(spark, batch, ("1", "2") if batch < 11 else ("1",)), batch)
        sizes.append((len(store._folders()), store.read_days(_days(spark, D)).count()))
    assert max(sizes) <= (5, 16) and sizes[3:5] == sizes[5:7]
    newest = {(r.employee_sk, r.state_sk) for r in latest_snapshot(store.read_days(_days(spark, D))).collect()}
    assert newest == {("1", "11"), ("2", "10")}
    # Rows that the feed repeats stay repeated, and other days are as they were.
    assert latest_snapshot(store.read_days(_days(spark, D))).count() == 4
    assert store.read_days(_days(spark, other)).count() == 2 and store.read_days(_days(spark)).count() == 0


def test_a_batch_delivered_again_counts_once(spark, tmp_path):
    store = _store(spark, tmp_path, most_parts=2)
    for batch in (0, 1, 2, 2, 2, 3, 3):
        store.append(_fetch(spark, batch), batch)
    states = [r.state_sk for r in store.read_days(_days(spark, D)).collect()]
    assert sorted(states) == sorted(["0", "1", "2", "3"] * 4)
