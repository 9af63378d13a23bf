"""Keyed merges: idempotent upserts, insert-only seeding and the tardy-or-absent latch."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shiftlens.plans.facts import ATTENDANCE_FACT, FactStore
from shiftlens.plans.merge import PartitionedTable, SnapshotTable, VersionedTable, insert_missing, latched_upsert, upsert
from shiftlens.sources.tables import flat_schema


def _rows(spark, rows):
    full = [(k, datetime(2024, 1, 15), datetime(2024, 1, 15, 9), "A", "XXXX", True, a, t, date(2024, 1, 15))
            for k, a, t in rows]
    return spark.createDataFrame(full, ATTENDANCE_FACT)


def _state(df):
    return sorted((r.session_id, r.absent, r.tardy) for r in df.collect())


def test_rules(spark):
    target = _rows(spark, [("a", False, False), ("b", True, False)])
    updates = _rows(spark, [("a", False, True), ("b", False, False), ("c", False, False)])
    key = ["session_id"]
    assert _state(upsert(target, updates, key)) == [("a", False, True), ("b", False, False), ("c", False, False)]
    assert _state(insert_missing(target, updates, key)) == [("a", False, False), ("b", True, False), ("c", False, False)]
    frozen = F.col("absent") | F.col("tardy")
    assert _state(latched_upsert(target, updates, key, frozen)) == [
        ("a", False, True), ("b", True, False), ("c", False, False)]


def test_partitioned_table_is_idempotent(spark):
    store = FactStore(spark)
    seeds = _rows(spark, [("a", False, False), ("b", False, False)])
    store.attendance.insert_missing(seeds)
    store.attendance.latched_upsert(_rows(spark, [("a", True, False)]), F.col("absent") | F.col("tardy"))
    first = _state(store.attendance.read())
    store.attendance.insert_missing(seeds)
    store.attendance.latched_upsert(_rows(spark, [("a", False, False)]), F.col("absent") | F.col("tardy"))
    assert _state(store.attendance.read()) == first == [("a", True, False), ("b", False, False)]


def test_large_date_has_several_writers(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "t"), flat_schema("k bigint, text string, d date"), ["k"], "d")
    rows = spark.range(40_000).selectExpr("id k", "sha2(string(id), 512) text", "date'2026-03-02' d").repartition(8)
    advisory = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        table.upsert(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory)
    assert len(list((tmp_path / "t" / "d=2026-03-02").rglob("*.parquet"))) > 1
    assert table.read().count() == 40_000


def test_replace_empties_dates_without_rows(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "t"), flat_schema("k bigint, d date"), ["k"], "d")
    rows = spark.sql("select id k, date_add(date'2026-03-02', int(id)) d from range(3)")
    table.upsert(rows)
    table.replace(rows.filter("k = 0"), rows.filter("k < 2").select("d"))
    assert sorted(r.k for r in table.read().collect()) == [0, 2]


class Killed(Exception):
    pass


def _kill(monkeypatch, step):
    """Let the writer die before or after a step."""
    owner, name, after = step
    whole = getattr(owner, name)

    def dying(*args):
        if after:
            whole(*args)
        raise Killed

    monkeypatch.setattr(owner, name, dying)


STEPS = [(PartitionedTable, "_write", False), (PartitionedTable, "_write", True), (VersionedTable, "_publish", False)]


@pytest.mark.parametrize("step", STEPS)
def test_killed_merge_loses_no_row(spark, tmp_path, monkeypatch, step):
    table = PartitionedTable(spark, str(tmp_path / "t"), flat_schema("k bigint, n bigint, d date"), ["k"], "d")
    rows = spark.sql("select id k, 0L n, date_add(date'2026-03-02', int(id % 3)) d from range(9)")
    table.upsert(rows)
    held = table.read()
    changed = rows.filter("k < 2").withColumn("n", F.lit(1))
    with monkeypatch.context() as patch, pytest.raises(Killed):
        _kill(patch, step)
        table.upsert(changed)
    assert sorted((r.k, r.n) for r in table.read().collect()) == [(k, 0) for k in range(9)]
    table.upsert(changed)
    assert sorted((r.k, r.n) for r in table.read().collect()) == [(0, 1), (1, 1)] + [(k, 0) for k in range(2, 9)]
    assert {r.n for r in held.collect()} == {0}


def test_killed_control_write_keeps_the_sites(spark, tmp_path, monkeypatch):
    table = SnapshotTable(spark, str(tmp_path / "t"), flat_schema("site_id string"))
    table.write(spark.sql("select string(id) site_id from range(6)"))
    with monkeypatch.context() as patch, pytest.raises(Killed):
        _kill(patch, (VersionedTable, "_publish", False))
        table.write(spark.sql("select 'x' site_id"))
    assert table.read().count() == 6


def test_second_writer_of_one_commit_fails(spark, tmp_path, monkeypatch):
    table = SnapshotTable(spark, str(tmp_path / "t"), flat_schema("k string"))
    table.write(spark.sql("select 'a' k"))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="exist"):
        patch.setattr(VersionedTable, "_commits", lambda self: [])
        table.write(spark.sql("select 'b' k"))
    assert [r.k for r in table.read().collect()] == ["a"]
