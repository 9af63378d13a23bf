"""Plan requests to the workforce service, send them until they are answered, and derive facts from the replies."""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from shiftlens.config import DEFAULT, EngineConfig
from shiftlens.functions import day_start
from shiftlens.operators import control, identity, membership, reply_review, roster
from shiftlens.operators.feeds import SITE_DAY
from shiftlens.plans.merge import PartitionedTable
from shiftlens.plans.reply_facts import ReplyFacts
from shiftlens.session import materialize, new_run_dir
from shiftlens.sources import replies as intake
from shiftlens.sources import xml
from shiftlens.sources.fetch import HttpTransport
from shiftlens.sources.requests import ServicePages, post_requests, request_documents
from shiftlens.sources.tables import SCHEMAS, Tables, flat_schema

REQUESTS = StructType([
    *flat_schema(
        "request_id bigint, site_id string, endpoint string, requested_from timestamp_ntz, requested_to timestamp_ntz, "
        "body string, run_date date"
    ),
    StructField("keys", ArrayType(StringType())),
])
REPLIES = StructType([*SCHEMAS["wfm_replies"], *flat_schema("attempt int, status string")])


def never() -> Column:
    return F.lit(None).cast("timestamp_ntz")


def no_key() -> Column:
    return F.lit(None).cast("string")


class RequestQueue:
    """Requests and their replies under one folder.

    ``send`` turns open requests into replies; each request has the number of its ``attempt``. A queue opened again
    under the same folder knows what was answered, and only sends the rest.
    """

    def __init__(
        self, spark: SparkSession, root: str, send: Callable[[DataFrame], DataFrame], config: EngineConfig = DEFAULT,
        attempts: int = 5, pause_seconds: float = 0.0,
    ):
        self.send, self.cfg, self.attempts, self.pause = send, config, attempts, pause_seconds
        self.requests = PartitionedTable(spark, os.path.join(root, "requests"), REQUESTS, ["request_id"], "run_date")
        self.replies = PartitionedTable(
            spark, os.path.join(root, "replies"), REPLIES, ["request_id", "attempt"], "run_date"
        )

    def fetch(self, wanted: DataFrame) -> None:
        """Ask for the ``key`` values wanted and repeat what fails, with pauses that double each time."""
        asked = materialize(request_documents(wanted, self.cfg), "asked")
        self.requests.insert_missing(asked)
        for turn in range(self.attempts):
            known = self.replies.read().join(asked, "request_id", "left_semi")
            tried = known.groupBy("request_id").agg(F.max("attempt").alias("tried"), F.bool_or(F.col("status") == "ok").alias("ok"))
            left = asked.join(tried, "request_id", "left").filter(~F.coalesce("ok", F.lit(False)))
            left = materialize(left.withColumn("attempt", F.coalesce("tried", F.lit(0)) + 1).drop("tried", "ok"), "open-requests")
            if left.isEmpty():
                return
            if turn:
                time.sleep(self.pause * 2 ** (turn - 1))
            # Written before anything else looks at it, so that nothing is sent twice.
            answers = materialize(self.send(left), "answers")
            landed = intake.classify_replies(answers).join(left.select("request_id", "attempt"), "request_id")
            self.replies.upsert(landed.select(*REPLIES.fieldNames()))

    def usable(self, endpoint: str) -> DataFrame:
        return intake.usable(self.replies.read(), endpoint)


def fetch_days(queue: RequestQueue, days: DataFrame) -> None:
    """Fetch all that the facts of ``days`` (``site_id``, ``run_date``) rest on; each reply gives the next keys."""
    day = day_start("run_date")

    def around(margin: int):
        return [F.timestamp_add("DAY", F.lit(n), day) for n in (-margin, margin)]

    def ask(keys: DataFrame, endpoint: str, start, stop) -> None:
        queue.fetch(keys.select(
            *SITE_DAY, F.lit(endpoint).alias("endpoint"), start.alias("requested_from"), stop.alias("requested_to"), "key"
        ))

    def named(endpoint: str) -> DataFrame:
        replies = queue.usable(endpoint).join(days, SITE_DAY, "left_semi")
        found = xml.parse_employee_replies(replies) if endpoint == "Employees" else xml.named_employees(replies)
        stamp = replies.select("request_id", *SITE_DAY)
        found = found.select("request_id", F.col("employee_sk").alias("key")).join(stamp, "request_id")
        return materialize(found.select(*SITE_DAY, "key").distinct(), "named")

    margin = queue.cfg.schedule_margin_days
    everyone = days.select(*SITE_DAY, no_key().alias("key"))
    ask(everyone, "Perspectives", never(), never())
    ask(everyone, "Employees", *around(margin))
    ask(named("Employees"), "Summaries", *around(margin))
    ask(named("Summaries"), "TimePeriodResolution", *around(1))
    # Night shifts begin on the day before.
    watched = named("TimePeriodResolution")
    before = watched.withColumn("run_date", F.date_sub("run_date", 1))
    ask(watched.unionByName(before).distinct(), "ContainerSpans", day, F.timestamp_add("SECOND", F.lit(86399), day))


def fetch_to_facts(
    spark: SparkSession, days: DataFrame, send: Callable[[DataFrame], DataFrame] | None = None,
    config: EngineConfig = DEFAULT, root: str | None = None,
) -> DataFrame:
    """Fetch ``days`` from the service and return the facts of every rostered shift.

    Without ``send``, requests go to an unset address and land as transport errors.
    """
    root = root or new_run_dir(spark, "fetched")
    send = send or (lambda requests: post_requests(requests, ServicePages(HttpTransport(url=None))))
    queue = RequestQueue(spark, os.path.join(root, "queue"), send, config)
    fetch_days(queue, materialize(days.select(*SITE_DAY).distinct(), "days"))
    facts = ReplyFacts(spark, os.path.join(root, "facts"), config)
    facts.land(queue.replies.read().select(*SCHEMAS["wfm_replies"].fieldNames()))
    return facts.shifts.read()


def resume_fetch(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """Employees whom each site must still ask about, by endpoint; the requests for them are written too."""
    classified = materialize(intake.classify_replies(Tables(spark, tables_dir).cycle_replies), "classified")
    left = materialize(reply_review.open_requests(classified), "still-to-ask")
    day = day_start("run_date")
    wanted = left.select(
        *SITE_DAY, "endpoint", day.alias("requested_from"), F.timestamp_add("SECOND", F.lit(86399), day).alias("requested_to"),
        F.col("employee_sk").alias("key"),
    )
    _write_requests(spark, request_documents(wanted, config), root)
    return left


def _write_requests(spark: SparkSession, documents: DataFrame, root: str | None) -> None:
    path = os.path.join(root or new_run_dir(spark, "requests"), "requests")
    PartitionedTable(spark, path, REQUESTS, ["request_id"], "run_date").upsert(documents)


def cycle_requests(t: Tables, config: EngineConfig, external: bool) -> DataFrame:
    """Every key that a processing cycle asks for, step by step, per site and run date."""
    windows = control.run_windows(
        t.run_control, config.as_of, config.max_rerun_days, config.frequency_minutes, config.outage_slack_minutes,
        config.schedule_margin_days,
    )
    windows = materialize(windows, "windows")
    ids = identity.employees_with_identity(t.employees, t.wfm_users)
    first, last = windows.agg(F.min("run_date"), F.max("run_date")).first()
    start, stop = day_start("sched_from"), day_start("sched_to")

    def step(rows: DataFrame, number: int, endpoint: str, key=None, low=None, high=None) -> DataFrame:
        key, low, high = (x if y is None else y for x, y in ((no_key(), key), (never(), low), (never(), high)))
        return rows.select(
            *SITE_DAY, F.lit(number).alias("step"), F.lit(endpoint).alias("endpoint"), key.alias("key"),
            low.alias("requested_from"), high.alias("requested_to"),
        )

    # A handful of groups, all of which go into one document anyway.
    groups = [row.group_sk for row in membership.supergroup_groups(t.supergroups, config.supergroup_code).collect()]
    grouped = windows.withColumn("group_sk", F.explode(F.array(*map(F.lit, groups)).cast("array<string>")))
    plan = step(windows, 1, "Perspectives").unionByName(step(windows, 2, "EmployeeSuperGroups"))
    plan = plan.unionByName(step(grouped, 3, "Employees", F.col("group_sk"), start, stop))
    if external:
        plan = plan.unionByName(step(windows, 4, "Users"))
    if first is None:
        return plan
    members = membership.group_members_in_window(
        t.supergroups, t.group_memberships, config.supergroup_code, first, last, config.schedule_margin_days
    )
    people = windows.join(ids.select("site_id", "employee_sk"), "site_id").join(members, ["run_date", "employee_sk"])
    people = materialize(people, "site-members")
    person = F.col("employee_sk")
    plan = plan.unionByName(step(people, 5, "Summaries", person, start, stop))

    shifts = people.join(roster.day_shifts(t.segment_summaries), ["run_date", "employee_sk"])
    shifts = materialize(shifts, "shifts-to-ask")
    due = shifts.select(*SITE_DAY, "employee_sk", "cutoff").distinct()
    bounds = shifts.groupBy(*SITE_DAY).agg(F.min("shift_start").alias("low"), F.max("shift_stop").alias("high"))
    rostered = roster.daily_roster(
        t.schedule_spans, t.segment_summaries, ids, config.perspective_sk, config.default_state_sk, windows.select("run_date")
    ).select("run_date", "employee_sk", "shift_start")
    band = F.timestamp_add("MINUTE", F.lit(-config.band_minutes), F.min("shift_start"))
    active = due.join(rostered, ["run_date", "employee_sk"]).groupBy(*SITE_DAY).agg(band.alias("low"))
    later = step(due.join(bounds, SITE_DAY), 6, "TimePeriodResolution", person, F.col("low"), F.col("high"))
    later = later.unionByName(step(due.join(active, SITE_DAY), 7, "ContainerSpans", person, F.col("low"), F.col("cutoff")))
    later = later.unionByName(step(due, 8, "ContainerSpans", person, day_start("run_date"), F.col("cutoff")))
    return plan.unionByName(later.filter("requested_from <= requested_to"))


def plan_cycle_requests(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """All requests of a processing cycle, one row per key; their documents are written too.

    Where agents are known by their site, each site is also asked once who it is, for the start.
    """
    t = Tables(spark, tables_dir)
    external = control.setting_lookup(spark, t.app_settings, ["via_deployment"]).first()["identity_mode"] == "external"
    plan = materialize(cycle_requests(t, config, external), "cycle-requests")
    wanted = plan.drop("step")
    if not external:
        sites = t.run_control.select("site_id", F.lit(config.as_of.date()).alias("run_date"), F.lit("SysInfo").alias("endpoint"))
        wanted = wanted.unionByName(sites.select("*", no_key().alias("key"), never().alias("requested_from"), never().alias("requested_to")))
    _write_requests(spark, request_documents(wanted, config), root)
    return plan
