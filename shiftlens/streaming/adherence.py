"""Keep the adherence fact current from the adherence feed read as a stream.

Replies restate a whole day, so the feed is not additive: each batch stores
its rows, recomputes the newest snapshot of every container it touched, and
re-totals the shifts of those containers before upserting them. An older
snapshot arriving after a newer one therefore changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.config import DEFAULT, EngineConfig
from shiftlens.functions import adherence_key, ntz_literal
from shiftlens.operators import adherence as adh
from shiftlens.operators.snapshots import latest_snapshot
from shiftlens.plans.facts import FactStore, write_adherence
from shiftlens.plans.merge import insert_missing
from shiftlens.session import new_run_dir
from shiftlens.sources.tables import SCHEMAS, Tables
from shiftlens.streaming.common import SpanStore, judgeable_shifts, read_table_feed, run_available


def stream_adherence(
    spark: SparkSession,
    tables_dir: str,
    config: EngineConfig = DEFAULT,
    root: str | None = None,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Consume the adherence feed and return the adherence table.

    ``feed`` defaults to the tables folder's ``adherence_spans`` read as a
    stream; pass another streaming DataFrame (a landing folder) to change it.
    Reusing ``root`` resumes from its checkpoint.
    """
    root = root or new_run_dir(spark, "stream-adherence")
    t = Tables(spark, tables_dir)
    store = FactStore(spark, os.path.join(root, "tables"))
    spans = SpanStore(
        spark, os.path.join(root, "adherence_spans"), SCHEMAS["adherence_spans"], "container_start", keep=latest_snapshot
    )

    # Zero rows for every shift first, so shifts whose container never arrives are reported.
    zero = judgeable_shifts(t, config).select(
        "run_date",
        adherence_key("agent", "run_date", "nominal_date", config.campaign).alias("session_id"),
        "agent", F.lit(config.campaign).alias("campaign"), "nominal_date",
        F.col("shift_start").alias("date_proc"),
        F.lit(0).cast("bigint").alias("in_seconds"), F.lit(0).cast("bigint").alias("out_seconds"),
    ).withColumn("date_orig", ntz_literal(config.as_of))
    store.adherence.merge(zero.select(*store.adherence.schema.fieldNames()),
                          lambda existing, rows: insert_missing(existing, rows, ["session_id"]))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spans.append(batch, batch_id)
        touched = batch.select("employee_sk", "container_start").distinct()
        days = touched.select(F.to_date("container_start").alias("day")).distinct()
        rows = spans.read_days(days).join(touched, ["employee_sk", "container_start"], "left_semi")
        shifts = judgeable_shifts(
            Tables(spark, tables_dir), config,
            touched.select(F.to_date("container_start").alias("run_date"), "employee_sk"),
        )
        totals = adh.adherence_totals(shifts, rows, config.campaign)
        write_adherence(store, totals, config.as_of)

    feed = feed if feed is not None else read_table_feed(spark, tables_dir, "adherence_spans")
    run_available(feed.writeStream.foreachBatch(on_batch), os.path.join(root, "checkpoint"))
    return store.adherence.read()

