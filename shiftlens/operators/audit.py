"""Data-quality audits and planning views over the span tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftlens.functions import epoch_micros, from_epoch_micros, span_seconds, trunc_hour
from shiftlens.operators.roster import working_schedule
from shiftlens.operators.snapshots import latest_snapshot
from shiftlens.session import materialize


def _span_faults(spans: DataFrame, group: list[str], source: str) -> DataFrame:
    """Per employee: repeated, overlapping and reversed rows within each group.

    Rows lacking a bound are left out of every count. ``overlapping`` marks a
    row starting before the greatest stop of the rows ordered before it.
    """
    rows = spans.filter(F.col("start").isNotNull() & F.col("stop").isNotNull())
    everything = rows.columns
    dup = rows.groupBy(*everything).agg(F.count(F.lit(1)).alias("n")).groupBy("employee_sk").agg(
        F.sum(F.col("n") - 1).alias("repeated")
    )
    # Greatest stop of the rows ordered before each row, in two phases so that
    # no window partition holds a whole group: the greatest stop of all earlier
    # hour buckets, then a running maximum within the row's own bucket.
    keyed = rows.withColumn("bucket", trunc_hour("start"))
    per_bucket = keyed.groupBy(*group, "bucket").agg(F.max("stop").alias("bucket_max"))
    earlier = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*group, "bucket", F.max("bucket_max").over(earlier).alias("earlier_max"))
    within = Window.partitionBy(*group, "bucket").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.greatest(F.col("earlier_max"), F.max("stop").over(within))
    flagged = keyed.join(offsets, [*group, "bucket"]).select(
        "employee_sk",
        F.coalesce(F.col("start") < prior, F.lit(False)).alias("overlap"),
        (F.col("stop") < F.col("start")).alias("reversed"),
    ).groupBy("employee_sk").agg(
        F.count_if(F.col("overlap")).alias("overlapping"),
        F.count_if(F.col("reversed")).alias("reversed"),
    )
    return flagged.join(dup, "employee_sk", "full").select(
        F.lit(source).alias("source"),
        "employee_sk",
        F.coalesce("repeated", F.lit(0)).cast("bigint").alias("repeated"),
        F.coalesce("overlapping", F.lit(0)).cast("bigint").alias("overlapping"),
        F.coalesce("reversed", F.lit(0)).cast("bigint").alias("reversed"),
    )


def duplicate_span_audit(schedule_spans: DataFrame, actual_spans: DataFrame, perspective_sk: str) -> DataFrame:
    """Repeated, overlapping and reversed spans per employee, for both span feeds."""
    sched = schedule_spans.filter(F.col("perspective_sk") == F.lit(perspective_sk))
    # Three aggregations read the newest snapshots, so they are picked once and written.
    actual = materialize(latest_snapshot(actual_spans), "newest-actual-spans")
    both = _span_faults(sched, ["employee_sk"], "schedule").unionByName(
        _span_faults(actual, ["employee_sk", "container_start"], "actual")
    )
    return both.filter((F.col("repeated") > 0) | (F.col("overlapping") > 0) | (F.col("reversed") > 0))


def summary_from_schedule(
    schedule_spans: DataFrame, segment_summaries: DataFrame, perspective_sk: str, default_state_sk: str
) -> DataFrame:
    """Shift bounds and worked minutes from schedule spans, against the delivered summaries."""
    key = ["employee_sk", "nominal_date"]
    spans = working_schedule(schedule_spans, perspective_sk, default_state_sk).filter(
        F.col("employee_sk").isNotNull() & F.col("nominal_date").isNotNull()
        & F.col("start").isNotNull() & F.col("stop").isNotNull()
    )
    derived = spans.groupBy(*key).agg(
        F.min("start").alias("first_start"),
        F.max("stop").alias("last_stop"),
        F.sum(span_seconds("start", "stop")).alias("secs"),
    )
    delivered = segment_summaries.filter(F.col("employee_sk").isNotNull()).groupBy(*key).agg(
        F.min(F.struct("shift_start", "shift_stop")).alias("s")
    )
    summary_start = F.col("s.shift_start")
    summary_stop = F.col("s.shift_stop")
    return derived.join(delivered, key, "left").select(
        *key,
        "first_start",
        "last_stop",
        F.floor(F.col("secs") / 60).cast("bigint").alias("scheduled_minutes"),
        summary_start.alias("summary_start"),
        summary_stop.alias("summary_stop"),
        F.coalesce(
            (summary_start == F.col("first_start")) & (summary_stop == F.col("last_stop")), F.lit(False)
        ).alias("matches"),
    )


_QUARTER_US = 15 * 60 * 1_000_000


def _quarter_instants(df: DataFrame) -> DataFrame:
    """Expand each span into the quarter hours t with start <= t < stop."""
    s = epoch_micros("start")
    e = epoch_micros("stop")
    first = F.ceil(s / F.lit(_QUARTER_US))
    last = F.ceil(e / F.lit(_QUARTER_US)) - 1
    return df.filter(F.col("start").isNotNull() & F.col("stop").isNotNull()).select(
        "employee_sk", first.alias("q0"), last.alias("q1")
    ).filter(F.col("q0") <= F.col("q1")).select(
        "employee_sk", F.explode(F.sequence("q0", "q1")).alias("q")
    )


def interval_headcount(
    schedule_spans: DataFrame,
    actual_spans: DataFrame,
    employees_current: DataFrame,
    perspective_sk: str,
    default_state_sk: str,
) -> DataFrame:
    """Scheduled against working agents per site and UTC quarter hour.

    Each working span expands to the quarter hours it covers; distinct
    (quarter, employee) pairs are counted, so overlapping or repeated spans
    count an employee once.
    """
    sched = _quarter_instants(working_schedule(schedule_spans, perspective_sk, default_state_sk))
    working = latest_snapshot(actual_spans).filter(~F.col("state_sk").eqNullSafe(F.lit(default_state_sk)))
    act = _quarter_instants(working)
    both = sched.select("q", "employee_sk", F.lit(1).alias("s"), F.lit(0).alias("w")).unionByName(
        act.select("q", "employee_sk", F.lit(0).alias("s"), F.lit(1).alias("w"))
    ).groupBy("q", "employee_sk").agg(F.max("s").alias("s"), F.max("w").alias("w"))
    sites = employees_current.select("employee_sk", "site_id")
    return both.join(sites, "employee_sk", "left").groupBy("site_id", "q").agg(
        F.sum("s").cast("bigint").alias("scheduled"),
        F.sum("w").cast("bigint").alias("working"),
    ).select(
        "site_id",
        from_epoch_micros(F.col("q") * F.lit(_QUARTER_US)).alias("interval_start"),
        "scheduled",
        "working",
    )


def stored_attendance_audit(stored: DataFrame, rebuilt: DataFrame, identities: DataFrame) -> DataFrame:
    """Stored attendance rows that a rebuild from the feeds does not confirm, and whether a replay would help.

    Issues are, first match: ``missing`` (never stored), ``no_shift`` (stored for a shift that no longer
    exists), ``verdict`` (absent or tardy differs) and ``moved`` (the shift start differs). A stored absent or
    tardy is final, and rows are never deleted, so a replay mends neither. Rows older than the rebuild are left out.
    """
    first = rebuilt.agg(F.min("nominal_date")).first()[0]
    if first is not None:
        stored = stored.filter(~F.coalesce(F.col("nominal_date") < F.lit(first), F.lit(False)))

    def side(rows: DataFrame, name: str, *more: str) -> DataFrame:
        row = F.struct("nominal_date", "absent", "tardy", "date_proc", *more)
        return rows.select("session_id", row.alias(name))

    both = side(rebuilt, "r", "employee_sk").join(side(stored, "s"), "session_id", "full")
    differs = ~F.col("r.absent").eqNullSafe(F.col("s.absent")) | ~F.col("r.tardy").eqNullSafe(F.col("s.tardy"))
    issue = (
        F.when(F.col("s").isNull(), "missing")
        .when(F.col("r").isNull(), "no_shift")
        .when(differs, "verdict")
        .when(~F.col("r.date_proc").eqNullSafe(F.col("s.date_proc")), "moved")
    )
    final = F.coalesce(F.col("s.absent"), F.lit(False)) | F.coalesce(F.col("s.tardy"), F.lit(False))
    found = both.withColumn("issue", issue).filter(F.col("issue").isNotNull())
    found = found.withColumn("employee_sk", F.col("r.employee_sk"))
    return found.join(identities.select("employee_sk", "site_id"), "employee_sk", "left").select(
        "session_id",
        "site_id",
        F.coalesce("r.nominal_date", "s.nominal_date").alias("nominal_date"),
        "issue",
        F.col("s.absent").alias("stored_absent"),
        F.col("s.tardy").alias("stored_tardy"),
        F.col("r.absent").alias("rebuilt_absent"),
        F.col("r.tardy").alias("rebuilt_tardy"),
        ((F.col("issue") != "no_shift") & ~final).alias("replay_helps"),
    )
