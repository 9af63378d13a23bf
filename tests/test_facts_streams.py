"""Fact tables, multi-day runs and streams against their batch definitions."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from shiftlens.plans import jobs, pipeline
from shiftlens.sources import replies as intake
from shiftlens.sources.staging import ReplyStaging
from shiftlens.sources.tables import SCHEMAS, read_table
from shiftlens.streaming.adherence import stream_adherence
from shiftlens.streaming.attendance import stream_attendance
from shiftlens.streaming.common import read_feed, run_available
from shiftlens.streaming.replies import stream_reply_intake
from shiftlens.streaming.roster import stream_roster_refresh
from tests.builders import long_replies

FACT_ADH = ["session_id", "date_proc", "agent", "campaign", "in_seconds", "out_seconds", "run_date"]
FACT_ATT = ["session_id", "date_proc", "agent", "campaign", "rostered", "absent", "tardy", "nominal_date"]


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _land(spark, tiny, name, parts, order_col):
    """Split a table into ``parts`` files, newest rows first, as a feed arriving out of order."""
    folder = tempfile.mkdtemp(prefix=f"feed-{name}-")
    df = read_table(spark, tiny, name).withColumn("_part", F.abs(F.xxhash64(order_col)) % parts)
    for i in range(parts):
        df.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def test_adherence_fact_matches_totals(spark, tiny):
    fact = jobs.adherence_fact_build(spark, tiny)
    totals = jobs.adherence_totals(spark, tiny)
    assert _rows(fact, FACT_ADH) == _rows(totals.withColumnRenamed("run_date", "run_date"), FACT_ADH)


def test_attendance_fact_rerun_is_stable(spark, tiny):
    root = tempfile.mkdtemp(prefix="facts-")
    first = _rows(jobs.attendance_fact_build(spark, tiny, root=root), FACT_ATT)
    again = _rows(jobs.attendance_fact_build(spark, tiny, root=root), FACT_ATT)
    assert first == again
    assert not any(r[5] and r[6] for r in first)


def test_process_all_days_writes_both_facts(spark, tiny):
    root = tempfile.mkdtemp(prefix="facts-")
    counts = pipeline.process_all_days(spark, tiny, root=root).collect()
    assert counts
    from shiftlens.plans.facts import FactStore

    store = FactStore(spark, root)
    assert _rows(store.adherence.read(), FACT_ADH) == _rows(jobs.adherence_fact_build(spark, tiny), FACT_ADH)
    assert _rows(store.attendance.read(), FACT_ATT) == _rows(jobs.attendance_fact_build(spark, tiny), FACT_ATT)


def test_stream_adherence_equals_batch_after_restart(spark, tiny):
    folder = _land(spark, tiny, "adherence_spans", 4, "fetched_at")
    root = tempfile.mkdtemp(prefix="stream-")
    parts = sorted(os.listdir(folder))
    schema = SCHEMAS["adherence_spans"]
    # First run sees two files; the restart resumes from the checkpoint and sees the rest.
    staged = tempfile.mkdtemp(prefix="landing-")
    for p in parts[:2]:
        os.rename(os.path.join(folder, p), os.path.join(staged, p))
    stream_adherence(spark, tiny, root=root, feed=read_feed(spark, staged + "/*", schema, 1))
    for p in parts[2:]:
        os.rename(os.path.join(folder, p), os.path.join(staged, p))
    got = stream_adherence(spark, tiny, root=root, feed=read_feed(spark, staged + "/*", schema, 1))
    assert _rows(got, FACT_ADH) == _rows(jobs.adherence_fact_build(spark, tiny), FACT_ADH)


def test_stream_attendance_equals_batch_in_any_order(spark, tiny):
    """Each employee's days arrive in parts, in one run and with a restart in between."""
    folder = _land(spark, tiny, "actual_spans", 2, "fetched_at")
    schema = SCHEMAS["actual_spans"]
    want = _rows(jobs.attendance_fact_build(spark, tiny), FACT_ATT)
    got = stream_attendance(spark, tiny, feed=read_feed(spark, folder + "/*", schema, 1))
    assert _rows(got, FACT_ATT) == want
    root, landing = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="landing-")
    for part in sorted(os.listdir(folder), reverse=True):
        os.rename(os.path.join(folder, part), os.path.join(landing, part))
        got = stream_attendance(spark, tiny, root=root, feed=read_feed(spark, landing + "/*", schema, 1))
    assert _rows(got, FACT_ATT) == want


def test_stream_roster_equals_batch(spark, tiny):
    folder = _land(spark, tiny, "schedule_spans", 3, "employee_sk")
    got = stream_roster_refresh(spark, tiny, feed=read_feed(spark, folder + "/*", SCHEMAS["schedule_spans"], 1))
    want = jobs.daily_roster(spark, tiny)
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_stream_reply_intake_equals_batch(spark, sf):
    root = tempfile.mkdtemp(prefix="stream-")
    got = stream_reply_intake(spark, sf, root=root)
    want = jobs.reply_intake_validation(spark, sf)
    assert _rows(got, want.columns) == _rows(want, want.columns)
    for table, job in (("container_spans", jobs.parse_container_spans), ("users", jobs.parse_user_replies),
                       ("schedule_spans", jobs.parse_schedule_replies)):
        batch = job(spark, sf)
        staged = spark.read.parquet(os.path.join(root, table)).drop("batch_id")
        assert _rows(staged, batch.columns) == _rows(batch, batch.columns)


def test_streamed_replies_are_checked_a_few_at_a_time(spark, tmp_path, monkeypatch):
    @F.pandas_udf("string")
    def batch_size(bodies: pd.Series) -> pd.Series:
        return pd.Series([str(len(bodies))] * len(bodies))

    long_replies(spark, 24).write.parquet(str(tmp_path / "feed"))
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    monkeypatch.setattr(intake, "xml_root", batch_size)
    staging = ReplyStaging(spark, str(tmp_path / "staged"))
    feed = read_feed(spark, str(tmp_path / "feed"), SCHEMAS["wfm_replies"])
    run_available(feed.writeStream.foreachBatch(lambda rows, i: staging.land(rows, i, ["users"])), str(tmp_path / "seen"))
    sizes = [int(row.root) for row in staging.read("replies").select("root").collect()]
    assert len(sizes) == 24 and max(sizes) <= 5
