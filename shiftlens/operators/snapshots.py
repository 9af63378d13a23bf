"""Snapshot handling for restated day containers.

The activity and adherence feeds deliver one container per employee and day;
each reply restates the day so far, so a later fetch supersedes an earlier
one. Only the rows of a container's newest fetch may be used; summing across
snapshots would multiply totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTAINER = ["employee_sk", "container_start"]


def latest_fetch(spans: DataFrame) -> DataFrame:
    """``(employee_sk, container_start, fetched_at)`` of each container's newest fetch.

    A plain aggregate: partial aggregation collapses every container to one
    row per task before the shuffle, so a container holding a large share of
    the rows costs no more than any other.
    """
    return spans.groupBy(*CONTAINER).agg(F.max("fetched_at").alias("fetched_at"))


def latest_snapshot(spans: DataFrame) -> DataFrame:
    """Rows of each container's newest fetch (repeated rows kept)."""
    return spans.join(latest_fetch(spans), CONTAINER + ["fetched_at"], "left_semi")


def container_snapshots(spans: DataFrame, source: str) -> DataFrame:
    """Per container: newest fetch, its stop, snapshot count and row counts."""
    per_fetch = spans.groupBy(*CONTAINER, "fetched_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("container_stop").alias("stop"),
    )
    return per_fetch.groupBy(*CONTAINER).agg(
        F.max(F.struct("fetched_at", "stop", "rows")).alias("latest"),
        F.count(F.lit(1)).alias("snapshots"),
        F.sum("rows").alias("all_rows"),
    ).select(
        F.lit(source).alias("source"),
        "employee_sk",
        "container_start",
        F.col("latest.fetched_at").alias("latest_fetched_at"),
        F.col("latest.stop").alias("latest_stop"),
        F.col("snapshots").cast("bigint").alias("snapshots"),
        F.col("latest.rows").cast("bigint").alias("latest_rows"),
        (F.col("all_rows") - F.col("latest.rows")).cast("bigint").alias("superseded_rows"),
    )


def latest_container_snapshot(actual_spans: DataFrame, adherence_spans: DataFrame) -> DataFrame:
    """Newest snapshot of every container of both feeds, with superseded row counts."""
    return container_snapshots(actual_spans, "actual").unionByName(
        container_snapshots(adherence_spans, "adherence")
    )


def late_containers(snapshots: DataFrame) -> DataFrame:
    """Per feed and container date: containers, late ones, partial-only ones, last fetch.

    A container is late when its newest fetch came more than two days after
    the container start, and partial-only when no fetch covered the whole day.
    """
    start = F.col("container_start")
    return snapshots.groupBy(
        "source", F.to_date(start).alias("container_date")
    ).agg(
        F.count(F.lit(1)).alias("containers"),
        F.count_if(F.col("latest_fetched_at") > F.timestamp_add("DAY", F.lit(2), start)).alias("late"),
        F.count_if(F.col("latest_stop") < F.timestamp_add("SECOND", F.lit(86399), start)).alias("partial_only"),
        F.max("latest_fetched_at").alias("last_fetch"),
    ).select(
        "source", "container_date",
        F.col("containers").cast("bigint"), F.col("late").cast("bigint"),
        F.col("partial_only").cast("bigint"), "last_fetch",
    )
