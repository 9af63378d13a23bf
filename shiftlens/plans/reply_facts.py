"""From service replies to attendance verdicts and adherence seconds.

Replies restate what earlier ones said, so for each employee only the newest reply of an endpoint counts, per
site and run date. Facts follow from all replies landed so far: a batch that lands later has the run dates
around it derived again, and the order of replies does not show in the result.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.config import DEFAULT, EngineConfig
from shiftlens.functions import attendance_key, ntz_literal
from shiftlens.operators import adherence as adh
from shiftlens.operators import attendance as att
from shiftlens.operators import perspective, roster
from shiftlens.operators.feeds import SITE_DAY
from shiftlens.plans.facts import ADHERENCE_FACT, ATTENDANCE_FACT, FactStore, record_feeds
from shiftlens.plans.merge import PartitionedTable
from shiftlens.session import materialize, new_run_dir
from shiftlens.sources.staging import ReplyStaging
from shiftlens.sources.tables import Tables, flat_schema

TABLES = ["employees", "perspective_states", "segment_summaries", "schedule_spans", "container_spans"]
SHIFT_FACTS = flat_schema(
    "site_id string, run_date date, employee_sk string, nominal_date date, agent string, shift_start timestamp_ntz, "
    "shift_stop timestamp_ntz, arrival timestamp_ntz, judged boolean, absent boolean, tardy boolean, "
    "in_seconds bigint, out_seconds bigint"
)
REJECTED = flat_schema("site_id string, run_date date, employee_sk string, nominal_date date, reason string")


class ReplyFacts:
    """Staging, shift facts, and the attendance and adherence tables kept from replies under one folder."""

    def __init__(self, spark: SparkSession, root: str, config: EngineConfig = DEFAULT):
        self.cfg = config
        self.staging = ReplyStaging(spark, os.path.join(root, "staging"))
        self.store = FactStore(spark, os.path.join(root, "tables"))
        key = [*SITE_DAY, "employee_sk", "nominal_date"]
        self.shifts = PartitionedTable(spark, os.path.join(root, "shift_facts"), SHIFT_FACTS, key, "run_date")
        self.rejects = PartitionedTable(spark, os.path.join(root, "rejected_shifts"), REJECTED, key, "run_date")

    def land(self, replies: DataFrame, batch_id: int = 0) -> None:
        """File a batch of replies and bring all tables up to date with it."""
        self.staging.land(replies, batch_id, TABLES)
        batch = F.col("batch_id") == batch_id
        landed = self.staging.read("replies")
        asked = landed.filter(batch).select("run_date").distinct()
        record_feeds(self.store, landed.join(asked, "run_date", "left_semi"))
        named = self.staging.read("named_employees").filter(batch).select("run_date")
        held = self.staging.read("container_spans").filter(batch).select(F.to_date("container_start").alias("run_date"))
        # Activity counts for shifts that start up to a band before or after it, so for the neighbouring days too.
        near = F.explode(F.sequence(F.date_sub("run_date", 1), F.date_add("run_date", 1)))
        days = materialize(named.union(held).distinct().select(near.alias("run_date")).distinct(), "touched-days")
        if days.isEmpty():
            return
        facts = materialize(self._derive(days), "shift-facts")
        self.shifts.replace(facts, days)
        self._merge(facts)

    def _newest(self) -> DataFrame:
        """The reply that counts for each employee, per endpoint, site and run date."""
        named = self.staging.read("named_employees")
        return named.groupBy("endpoint", *SITE_DAY, "employee_sk").agg(
            F.max(F.struct("fetched_at", "request_id")).alias("newest")
        ).select("endpoint", *SITE_DAY, "employee_sk", F.col("newest.request_id").alias("request_id"))

    def _roster(self, newest: DataFrame, days: DataFrame) -> DataFrame:
        """Shifts of each site and run date as that day's own replies state them, with the day's default state."""

        def current(table: str, endpoint: str, *keys: str) -> DataFrame:
            counts = newest.filter(F.col("endpoint") == endpoint).join(days, "run_date", "left_semi")
            return self.staging.read(table).join(counts, [*SITE_DAY, "request_id", *keys], "left_semi")

        states = current("perspective_states", "Perspectives").withColumnRenamed("persp_pos", "perspective_pos")
        core = perspective.resolve_perspective(states, tuple(SITE_DAY)).filter(
            (F.col("code") == self.cfg.perspective_code) & F.col("runnable")
        ).select(*SITE_DAY, F.col("perspective_sk").alias("core_sk"), F.col("default_state_sk").alias("off_sk"))

        # The roster is built per employee; here each site and run date has employees of its own.
        own = F.concat_ws("_", "site_id", "run_date", "employee_sk")
        spans = current("schedule_spans", "TimePeriodResolution", "employee_sk").join(core, SITE_DAY)
        summaries = current("segment_summaries", "Summaries", "employee_sk")
        tracked = newest.filter(F.col("endpoint") == "ContainerSpans").select(
            *SITE_DAY, "employee_sk", F.concat_ws("_", "site_id", "employee_sk").alias("site_agent")
        )
        people = newest.filter(F.col("endpoint") == "TimePeriodResolution").select(*SITE_DAY, "employee_sk").join(
            tracked, [*SITE_DAY, "employee_sk"], "left"
        ).join(core, SITE_DAY).select(
            own.alias("own"), "site_id", F.col("run_date").alias("reply_date"), F.col("employee_sk").alias("person"),
            "site_agent", "off_sk",
        )
        built = roster.daily_roster(
            spans.withColumn("employee_sk", own), summaries.withColumn("employee_sk", own),
            people.select(F.col("own").alias("employee_sk"), "site_id", F.lit(None).alias("external_id"), "site_agent"),
            F.col("core_sk"), F.col("off_sk"),
        )
        who = people.select(F.col("own").alias("employee_sk"), "reply_date", "person", "off_sk")
        return built.join(who, "employee_sk").filter(F.col("run_date") == F.col("reply_date"))

    def _derive(self, days: DataFrame) -> DataFrame:
        """Shift facts of the given run dates from all replies landed so far."""
        newest = materialize(self._newest(), "newest-replies")
        rostered = materialize(self._roster(newest, days), "reply-roster")
        reason = F.when(F.col("shift_start").isNull() | F.col("shift_stop").isNull(), "no_shift").when(
            F.col("site_agent").isNull(), "no_container"
        )
        self.rejects.replace(
            rostered.select(*SITE_DAY, F.col("person").alias("employee_sk"), "nominal_date", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()),
            days,
        )
        # From here on an employee is known by site and key, as keys may repeat between sites.
        shifts = roster.judgeable(rostered).withColumn("employee_sk", F.col("agent"))

        first, last = days.agg(F.min("run_date"), F.max("run_date")).first()
        day = F.to_date("container_start")
        counts = newest.filter(F.col("endpoint") == "ContainerSpans")
        spans = self.staging.read("container_spans").filter(
            day.between(F.lit(first - timedelta(days=1)), F.lit(last + timedelta(days=1)))
        ).join(counts, [*SITE_DAY, "request_id", "employee_sk"], "left_semi").withColumn(
            "employee_sk", F.concat_ws("_", "site_id", "employee_sk")
        )
        activity = spans.filter(F.col("kind") == "actual")
        compared = spans.filter((F.col("kind") == "adherence") & (day == F.col("run_date")))

        off = shifts.select(*roster.ROSTER_KEY, "off_sk")
        candidates = att.arrival_candidates(shifts, activity, None, self.cfg.band_minutes).join(
            off, roster.ROSTER_KEY
        ).filter(~F.col("state_sk").eqNullSafe(F.col("off_sk")))
        arrivals = materialize(att.first_arrival(shifts, candidates), "arrivals")
        verdicts = att.attendance_replay(arrivals, self.cfg.grace_minutes, self.cfg.campaign)
        totals = adh.adherence_totals(shifts, compared, self.cfg.campaign)
        return arrivals.join(
            verdicts.select(*roster.ROSTER_KEY, "judged", "absent", "tardy"), roster.ROSTER_KEY
        ).join(
            totals.select(*roster.ROSTER_KEY, "in_seconds", "out_seconds"), roster.ROSTER_KEY
        ).withColumn("employee_sk", F.col("person")).select(*SHIFT_FACTS.fieldNames())

    def _merge(self, facts: DataFrame) -> None:
        """Merge into both fact tables; a verdict rests on all run dates of its shift."""
        campaign, now = self.cfg.campaign, ntz_literal(self.cfg.as_of)
        key = ["agent", "nominal_date"]
        touched = self.shifts.read().join(facts.select(*key).distinct(), key, "left_semi")
        judged = touched.withColumn("session_id", attendance_key(*key, campaign)).withColumn(
            "date_proc", F.col("shift_start")
        )
        verdicts = att.attendance_verdicts(att.attendance_seed(touched, campaign), judged)
        self.store.attendance.upsert(verdicts.withColumn("date_orig", now).select(*ATTENDANCE_FACT.fieldNames()))
        totals = facts.select(
            adh.adherence_key("agent", "run_date", "nominal_date", campaign).alias("session_id"), now.alias("date_orig"),
            F.col("shift_start").alias("date_proc"), "agent", F.lit(campaign).alias("campaign"),
            "in_seconds", "out_seconds", "run_date",
        )
        self.store.adherence.upsert(totals.select(*ADHERENCE_FACT.fieldNames()))


def facts_from_replies(
    spark: SparkSession, tables_dir: str, config: EngineConfig = DEFAULT, root: str | None = None
) -> DataFrame:
    """Land all replies at once and return the facts of every rostered shift."""
    facts = ReplyFacts(spark, root or new_run_dir(spark, "reply-facts"), config)
    facts.land(Tables(spark, tables_dir).cycle_replies)
    return facts.shifts.read()
