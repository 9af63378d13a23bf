"""Schedule adherence: seconds in and out of adherence per rostered shift.

Spans are paired with shifts by an equi-join on ``(employee_sk, container
day)`` plus a containment residual, so no join is ever keyed on the
employee alone (which would grow with the square of the days held). The big
span side is always the streamed side of an inner join, which adaptive
execution can split when one employee holds a large share of the spans;
shifts without spans are restored afterwards at roster grain.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftlens.functions import adherence_key, cutoff, day_start, span_seconds, trunc_hour, week_start
from shiftlens.operators.roster import ROSTER_KEY
from shiftlens.operators.snapshots import latest_fetch
from shiftlens.session import materialize

SHIFT = ROSTER_KEY + ["shift_start", "shift_stop", "agent"]
SPAN_COLUMNS = ["start", "stop", "scheduled_sk", "actual_sk"]


def in_adherence(scheduled: Column, actual: Column) -> Column:
    """True when the scheduled and actual states are equal; two nulls are equal."""
    return scheduled.eqNullSafe(actual)


def shift_containers(shifts: DataFrame, adherence_spans: DataFrame) -> DataFrame:
    """Shifts with the newest fetch of their run date's adherence container."""
    fetch = latest_fetch(adherence_spans)
    keyed = shifts.select(*SHIFT, day_start("run_date").alias("container_start"))
    return keyed.join(fetch, ["employee_sk", "container_start"], "inner")


def matched_spans(shifts: DataFrame, adherence_spans: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """(shift, span) pairs: newest-snapshot spans of the run date wholly inside the shift.

    Output has the shift columns, the span columns and ``seconds``.
    A span crossing a shift edge is dropped, not cut. A live run leaves out what starts after its cutoff, and
    takes a span still going on then as ending there.
    """
    containers = shift_containers(shifts, adherence_spans)
    spans = adherence_spans.select(
        "employee_sk", "container_start", "fetched_at", *SPAN_COLUMNS
    ).filter(F.col("start").isNotNull() & F.col("stop").isNotNull())
    pairs = spans.join(containers, ["employee_sk", "container_start", "fetched_at"], "inner")
    if as_of is not None:
        end = cutoff("run_date", as_of)
        pairs = pairs.filter(F.col("start") <= end).withColumn("stop", F.least("stop", end))
    pairs = pairs.filter((F.col("start") >= F.col("shift_start")) & (F.col("stop") <= F.col("shift_stop")))
    return pairs.select(*SHIFT, *SPAN_COLUMNS, span_seconds("start", "stop").alias("seconds"))


def spans_within_shift(shifts: DataFrame, adherence_spans: DataFrame) -> DataFrame:
    """Every shift with its contained spans; a shift without spans keeps one null-span row."""
    pairs = matched_spans(shifts, adherence_spans)
    out = ["run_date", "employee_sk", "nominal_date", *SPAN_COLUMNS]
    hit = pairs.select(*ROSTER_KEY).distinct()
    alone = shifts.join(hit, ROSTER_KEY, "left_anti").select(
        *ROSTER_KEY, *[F.lit(None).cast(t).alias(c) for c, t in
                       [("start", "timestamp_ntz"), ("stop", "timestamp_ntz"),
                        ("scheduled_sk", "string"), ("actual_sk", "string")]]
    )
    return pairs.select(*out).unionByName(alone)


def adherence_totals(
    shifts: DataFrame, adherence_spans: DataFrame, campaign: str, as_of: datetime | None = None
) -> DataFrame:
    """Seconds in and out of adherence per shift and run date, keyed as the adherence fact.

    Spans are summed per shift before the result meets the roster again, so
    the shuffle carries one partial sum per shift and task instead of the
    spans themselves. Shifts without spans get 0 and 0. The internal
    ``employee_sk`` column is kept for site reports.
    """
    pairs = matched_spans(shifts, adherence_spans, as_of)
    inside = in_adherence(F.col("scheduled_sk"), F.col("actual_sk"))
    sums = pairs.groupBy(*ROSTER_KEY).agg(
        F.sum(F.when(inside, F.col("seconds")).otherwise(0)).alias("in_seconds"),
        F.sum(F.when(inside, 0).otherwise(F.col("seconds"))).alias("out_seconds"),
    )
    return shifts.join(sums, ROSTER_KEY, "left").select(
        "run_date",
        adherence_key("agent", "run_date", "nominal_date", campaign).alias("session_id"),
        "agent",
        F.lit(campaign).alias("campaign"),
        "nominal_date",
        F.col("shift_start").alias("date_proc"),
        F.coalesce("in_seconds", F.lit(0)).cast("bigint").alias("in_seconds"),
        F.coalesce("out_seconds", F.lit(0)).cast("bigint").alias("out_seconds"),
        "employee_sk",
    )


def one_per_session(totals: DataFrame) -> DataFrame:
    """Keep one row per session_id: the one of the largest employee_sk (last write wins)."""
    pick = totals.groupBy("session_id").agg(F.max("employee_sk").alias("employee_sk"))
    return totals.join(pick, ["session_id", "employee_sk"], "left_semi").select(*totals.columns)


def running_adherence(shifts: DataFrame, adherence_spans: DataFrame, campaign: str) -> DataFrame:
    """Day-to-date running totals per session at each distinct span stop.

    Per-stop sums are formed first (partial aggregation), then the running sum
    is split in two phases so no window partition ever holds a whole shift:
    hourly bucket totals give each bucket's offset, and the window runs within
    ``(session, hour)``.
    """
    pairs = matched_spans(shifts, adherence_spans)
    inside = in_adherence(F.col("scheduled_sk"), F.col("actual_sk"))
    per_stop = pairs.select(
        adherence_key("agent", "run_date", "nominal_date", campaign).alias("session_id"),
        F.col("stop").alias("span_stop"),
        F.when(inside, F.col("seconds")).otherwise(0).alias("in_s"),
        F.when(inside, 0).otherwise(F.col("seconds")).alias("out_s"),
    ).groupBy("session_id", "span_stop").agg(
        F.sum("in_s").alias("in_s"), F.sum("out_s").alias("out_s")
    ).withColumn("bucket", trunc_hour("span_stop"))
    # Used twice below (bucket offsets and the final pass): materialise once.
    per_stop = materialize(per_stop, "per-stop-sums")
    buckets = per_stop.groupBy("session_id", "bucket").agg(
        F.sum("in_s").alias("b_in"), F.sum("out_s").alias("b_out")
    )
    before = Window.partitionBy("session_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(
        "session_id", "bucket",
        F.coalesce(F.sum("b_in").over(before), F.lit(0)).alias("off_in"),
        F.coalesce(F.sum("b_out").over(before), F.lit(0)).alias("off_out"),
    )
    within = Window.partitionBy("session_id", "bucket").orderBy("span_stop").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return per_stop.join(offsets, ["session_id", "bucket"]).select(
        "session_id",
        "span_stop",
        (F.col("off_in") + F.sum("in_s").over(within)).cast("bigint").alias("cum_in"),
        (F.col("off_out") + F.sum("out_s").over(within)).cast("bigint").alias("cum_out"),
    )


def shift_state_timeline(shifts: DataFrame, adherence_spans: DataFrame, campaign: str) -> DataFrame:
    """Per shift, its contained spans in time order: scheduled against actual state.

    ``seq`` numbers a shift's spans from 1 by (start, stop, states);
    ``offset_seconds`` is the span start's distance from the shift start.
    Numbers are assigned in two phases so no window partition holds a whole
    shift: span counts per hour bucket give each bucket's first number, and
    ``row_number`` runs within ``(shift, hour)``. Both phases read the matched
    spans, which are written once.
    """
    rows = matched_spans(shifts, adherence_spans).select(
        *ROSTER_KEY,
        adherence_key("agent", "run_date", "nominal_date", campaign).alias("session_id"),
        "agent",
        *SPAN_COLUMNS,
        F.col("seconds").cast("bigint").alias("seconds"),
        in_adherence(F.col("scheduled_sk"), F.col("actual_sk")).alias("in_adherence"),
        span_seconds("shift_start", "start").cast("bigint").alias("offset_seconds"),
        trunc_hour("start").alias("bucket"),
    )
    rows = materialize(rows, "shift-spans")
    counts = rows.groupBy(*ROSTER_KEY, "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(*ROSTER_KEY).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*ROSTER_KEY, "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy(*ROSTER_KEY, "bucket").orderBy(*SPAN_COLUMNS)
    return rows.join(offsets, [*ROSTER_KEY, "bucket"]).select(
        "session_id", "agent", "run_date", "nominal_date",
        (F.col("first") + F.row_number().over(within)).cast("bigint").alias("seq"),
        *SPAN_COLUMNS, "seconds", "in_adherence", "offset_seconds",
    )


def adherence_pct(in_col: str = "in_seconds", out_col: str = "out_seconds") -> Column:
    total = F.col(in_col) + F.col(out_col)
    return F.when(total != 0, F.lit(100.0) * F.col(in_col) / total).cast("double")


def adherence_rate_by_site_day(totals: DataFrame, identities: DataFrame) -> DataFrame:
    """Per site and run date: shifts, seconds in and out, adherence percentage."""
    sites = identities.select("employee_sk", "site_id")
    return totals.join(sites, "employee_sk", "left").groupBy("site_id", "run_date").agg(
        F.count(F.lit(1)).alias("shifts"),
        F.sum("in_seconds").alias("in_seconds"),
        F.sum("out_seconds").alias("out_seconds"),
    ).select(
        "site_id", "run_date", F.col("shifts").cast("bigint"),
        F.col("in_seconds").cast("bigint"), F.col("out_seconds").cast("bigint"),
        adherence_pct().alias("adherence_pct"),
    )


def adherence_state_matrix(shifts: DataFrame, adherence_spans: DataFrame) -> DataFrame:
    """Per run date: spans and seconds by (scheduled state, actual state) inside shifts."""
    return matched_spans(shifts, adherence_spans).groupBy(
        "run_date", "scheduled_sk", "actual_sk"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("spans"),
        F.sum("seconds").cast("bigint").alias("seconds"),
    )


def weekly_adherence(totals: DataFrame) -> DataFrame:
    """Per agent and week (Monday start): shifts, seconds in and out, percentage."""
    return totals.groupBy("agent", week_start("run_date").alias("week_start")).agg(
        F.count_distinct("nominal_date").alias("shifts"),
        F.sum("in_seconds").alias("in_seconds"),
        F.sum("out_seconds").alias("out_seconds"),
    ).select(
        "agent", "week_start", F.col("shifts").cast("bigint"),
        F.col("in_seconds").cast("bigint"), F.col("out_seconds").cast("bigint"),
        adherence_pct().alias("adherence_pct"),
    )


def adherence_exceptions(
    shifts: DataFrame, adherence_spans: DataFrame, campaign: str, min_seconds: int = 600
) -> DataFrame:
    """Out-of-adherence spans of at least ``min_seconds`` inside shifts."""
    return matched_spans(shifts, adherence_spans).filter(
        ~in_adherence(F.col("scheduled_sk"), F.col("actual_sk")) & (F.col("seconds") >= min_seconds)
    ).select(
        adherence_key("agent", "run_date", "nominal_date", campaign).alias("session_id"),
        "start", "stop", "scheduled_sk", "actual_sk", F.col("seconds").cast("bigint"),
    )


def state_time_totals(adherence_spans: DataFrame) -> DataFrame:
    """Per employee, container and state: seconds scheduled, actual and in adherence.

    Uses each container's newest snapshot and every span, inside shifts or not.
    Each span contributes one entry per distinct state it names; a span with a
    missing bound names its states with zero seconds.
    """
    from shiftlens.operators.snapshots import latest_snapshot

    spans = latest_snapshot(adherence_spans)
    secs = F.coalesce(span_seconds("start", "stop"), F.lit(0))
    same = in_adherence(F.col("scheduled_sk"), F.col("actual_sk"))
    entry = "struct<state_sk:string,scheduled:bigint,actual:bigint,in_adherence:bigint>"
    both = F.array(F.struct(
        F.col("scheduled_sk").alias("state_sk"), secs.alias("scheduled"), secs.alias("actual"),
        secs.alias("in_adherence"),
    ).cast(entry))
    split = F.array(
        F.struct(F.col("scheduled_sk").alias("state_sk"), secs.alias("scheduled"),
                 F.lit(0).alias("actual"), F.lit(0).alias("in_adherence")).cast(entry),
        F.struct(F.col("actual_sk").alias("state_sk"), F.lit(0).alias("scheduled"),
                 secs.alias("actual"), F.lit(0).alias("in_adherence")).cast(entry),
    )
    return spans.select(
        "employee_sk", "container_start", F.explode(F.when(same, both).otherwise(split)).alias("e")
    ).groupBy("employee_sk", "container_start", F.col("e.state_sk").alias("state_sk")).agg(
        F.sum("e.scheduled").cast("bigint").alias("scheduled"),
        F.sum("e.actual").cast("bigint").alias("actual"),
        F.sum("e.in_adherence").cast("bigint").alias("in_adherence"),
    )


def span_days(start: Column, stop: Column) -> Column:
    """Dates from start to stop, inclusive; empty for a reversed or open span."""
    return F.when(
        start.isNotNull() & stop.isNotNull() & (start <= stop),
        F.sequence(F.to_date(start), F.to_date(stop)),
    ).otherwise(F.array().cast("array<date>"))


def adherence_spans_from_overlap(
    schedule_spans: DataFrame, actual_spans: DataFrame, perspective_sk: str
) -> DataFrame:
    """Adherence pieces from the overlap of schedule spans and newest actual spans.

    The interval join is bucketed by day: both sides are expanded to the dates
    they cover and joined on ``(employee_sk, day)``; a pair is kept only in the
    bucket of its overlap start, so each overlap is produced exactly once.
    """
    from shiftlens.operators.snapshots import latest_snapshot

    sched = schedule_spans.filter(F.col("perspective_sk") == F.lit(perspective_sk)).select(
        "employee_sk",
        F.col("start").alias("s_start"), F.col("stop").alias("s_stop"),
        F.col("state_sk").alias("scheduled_sk"),
        F.explode(span_days(F.col("start"), F.col("stop"))).alias("day"),
    )
    actual = latest_snapshot(actual_spans).select(
        "employee_sk", "container_start",
        F.col("start").alias("a_start"), F.col("stop").alias("a_stop"),
        F.col("state_sk").alias("actual_sk"),
        F.explode(span_days(F.col("start"), F.col("stop"))).alias("day"),
    )
    lo = F.greatest("s_start", "a_start")
    hi = F.least("s_stop", "a_stop")
    return actual.join(sched, ["employee_sk", "day"], "inner").filter(
        (lo < hi) & (F.to_date(lo) == F.col("day"))
    ).select(
        "employee_sk", "container_start", lo.alias("start"), hi.alias("stop"), "scheduled_sk", "actual_sk"
    )


def missing_adherence_containers(shifts: DataFrame, adherence_spans: DataFrame) -> DataFrame:
    """Per site and run date: shifts, shifts with no adherence container, shifts with only a partial one.

    A partial container's newest snapshot stops before 23:59:59, so its
    totals may still grow; both counts point at run dates worth replaying.
    """
    from shiftlens.functions import day_end

    newest = adherence_spans.groupBy("employee_sk", "container_start").agg(
        F.max(F.struct("fetched_at", "container_stop")).alias("n")
    ).select("employee_sk", "container_start", F.col("n.container_stop").alias("stop"))
    keyed = shifts.select("site_id", "run_date", "employee_sk", day_start("run_date").alias("container_start"))
    joined = keyed.join(newest, ["employee_sk", "container_start"], "left")
    return joined.groupBy("site_id", "run_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("shifts"),
        F.count_if(F.col("stop").isNull()).cast("bigint").alias("missing"),
        F.count_if(F.col("stop") < day_end("run_date")).cast("bigint").alias("partial_only"),
    )


def adherence_feed_check(delivered: DataFrame, derived: DataFrame, slack_seconds: int = 60) -> DataFrame:
    """Employee days whose delivered adherence spans disagree with schedule and activity.

    Both sides are summed per container, inside and outside shifts, in and out of adherence. A day counts if
    either sum differs by more than ``slack_seconds``; a side without spans has 0.
    """
    from shiftlens.operators.snapshots import CONTAINER, latest_snapshot

    inside = in_adherence(F.col("scheduled_sk"), F.col("actual_sk"))
    seconds = F.coalesce(span_seconds("start", "stop"), F.lit(0))

    def summed(spans: DataFrame, side: str) -> DataFrame:
        return spans.groupBy(*CONTAINER).agg(
            F.sum(F.when(inside, seconds).otherwise(0)).cast("bigint").alias(f"{side}_in"),
            F.sum(F.when(inside, 0).otherwise(seconds)).cast("bigint").alias(f"{side}_out"),
        )

    sides = ["delivered_in", "delivered_out", "derived_in", "derived_out"]
    both = summed(latest_snapshot(delivered), "delivered").join(summed(derived, "derived"), CONTAINER, "full")
    both = both.select(*CONTAINER, *(F.coalesce(c, F.lit(0)).alias(c) for c in sides))
    off = [F.abs(F.col(f"delivered_{k}") - F.col(f"derived_{k}")) > slack_seconds for k in ("in", "out")]
    return both.filter(off[0] | off[1])
