"""What to ask the service again, and what it changed its mind about, from its replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftlens.operators.feeds import SITE_DAY
from shiftlens.sources import replies as intake
from shiftlens.sources import xml

STAMP = ["request_id", "site_id", "run_date", "fetched_at"]


def shift_changes(classified: DataFrame) -> DataFrame:
    """Shifts whose bounds differ from those of the reply before, one row for each change.

    A reply's version of a shift is its earliest pair of bounds; replies that leave the shift out do not count.
    ``after_start`` says whether the change became known after the old start, when a verdict may rest on it.
    """
    summaries = intake.usable(classified, "Summaries")
    shifts = xml.parse_summary_replies(summaries).filter("shift_start is not null and shift_stop is not null")
    shift = ["site_id", "employee_sk", "nominal_date"]
    versions = shifts.join(summaries.select(*STAMP), "request_id").groupBy(*shift, "fetched_at", "request_id").agg(
        F.min(F.struct("shift_start", "shift_stop")).alias("new")
    )
    old = F.lag("new").over(Window.partitionBy(*shift).orderBy("fetched_at", "request_id"))
    changed = versions.withColumn("old", old).filter(F.col("old").isNotNull() & (F.col("old") != F.col("new")))
    return changed.select(
        *shift, "request_id", F.col("fetched_at").alias("changed_at"),
        F.col("old.shift_start").alias("old_start"), F.col("old.shift_stop").alias("old_stop"),
        F.col("new.shift_start").alias("new_start"), F.col("new.shift_stop").alias("new_stop"),
        (F.col("fetched_at") > F.col("old.shift_start")).alias("after_start"),
    )


def open_requests(classified: DataFrame) -> DataFrame:
    """Employees whom a site must still be asked about before a run date can be processed.

    ``missing``: no usable reply names them. ``partial``: the newest one ends before the day does. An endpoint
    that is asked without keys and has no usable reply gives one row without an employee.
    """
    usable = intake.usable(classified)
    stamp = usable.select(*STAMP)
    days = classified.filter(F.col("endpoint") == "Employees").select(*SITE_DAY).distinct()
    asked = days.select(*SITE_DAY, F.explode(F.array(F.lit("Perspectives"), F.lit("Employees"))).alias("endpoint"))
    whole = asked.join(usable.select(*SITE_DAY, "endpoint").distinct(), [*SITE_DAY, "endpoint"], "left_anti").select(
        *SITE_DAY, "endpoint", F.lit(None).cast("string").alias("employee_sk"), F.lit("missing").alias("reason")
    )

    person = [*SITE_DAY, "employee_sk"]
    employees = intake.usable(usable, "Employees")
    people = xml.parse_employee_replies(employees).drop("site_id").join(stamp, "request_id").select(*person).distinct()
    named = xml.named_employees(usable).join(stamp, "request_id")
    newest = named.groupBy("endpoint", *person).agg(F.max(F.struct("fetched_at", "request_id")).alias("newest")).select(
        "endpoint", *person, F.col("newest.request_id").alias("request_id")
    )

    def newest_of(endpoint: str) -> DataFrame:
        return newest.filter(F.col("endpoint") == endpoint).drop("endpoint")

    def missing(wanted: DataFrame, endpoint: str) -> DataFrame:
        found = wanted.join(newest_of(endpoint), person, "left_anti")
        return found.select(*SITE_DAY, F.lit(endpoint).alias("endpoint"), "employee_sk", F.lit("missing").alias("reason"))

    shifts = xml.parse_summary_replies(intake.usable(usable, "Summaries")).join(
        newest_of("Summaries"), ["request_id", "employee_sk"]
    )
    day = F.col("run_date")
    touching = shifts.filter((F.to_date("shift_start") == day) | (F.to_date("shift_stop") == day)).select(*person).distinct()
    due = people.join(touching, person, "left_semi")
    held = xml.parse_containers(intake.usable(usable, "ContainerSpans")).join(
        newest_of("ContainerSpans"), ["request_id", "employee_sk"]
    ).groupBy(*person).agg(F.max("container_stop").alias("stop"))
    ends = F.timestamp_add("SECOND", F.lit(86399), F.col("run_date").cast("timestamp_ntz"))
    partial = due.join(held, person).filter(F.col("stop") < ends).select(
        *SITE_DAY, F.lit("ContainerSpans").alias("endpoint"), "employee_sk", F.lit("partial").alias("reason")
    )
    found = [missing(people, "Summaries"), missing(due, "TimePeriodResolution"), missing(due, "ContainerSpans"), partial]
    for rows in found:
        whole = whole.unionByName(rows)
    return whole
