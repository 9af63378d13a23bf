"""Small hand-made inputs for operator tests. All rows are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from shiftlens.sources.tables import SCHEMAS

D = date(2024, 1, 15)


def ts(hhmmss: str, day: date = D) -> datetime:
    parts = hhmmss.split(":")
    sec = float(parts[2]) if len(parts) > 2 else 0.0
    whole = int(sec)
    return datetime(day.year, day.month, day.day, int(parts[0]), int(parts[1]), whole, int(round((sec - whole) * 1e6)))


def frame(spark, name, rows):
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def long_replies(spark, count):
    """Replies of a million characters each, all in one partition."""
    number = F.col("id")
    made = {"request_id": number, "site_id": F.lit("S1"), "endpoint": F.lit("Users"), "body": F.repeat(F.lit("x"), F.lit(1_000_000))}
    made |= {"run_date": F.lit(D)}
    made |= {c: F.lit(datetime(2024, 1, 16)) for c in ("requested_from", "requested_to", "requested_at", "fetched_at")}
    fields = SCHEMAS["wfm_replies"]
    return spark.range(0, count, 1, 1).select(*(made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fields))


def world(spark, *, shift=("09:00", "17:00"), actual=(), adherence=(), external_id="X1", site="S1",
          schedule_state="1", nominal=D):
    """One employee (``1``) with one shift on ``D`` and the given activity."""
    start, stop = ts(shift[0], nominal), ts(shift[1], nominal)
    schedule = frame(spark, "schedule_spans", [
        {"employee_sk": "1", "perspective_sk": "P1", "start": start, "stop": stop, "state_sk": schedule_state,
         "nominal_date": nominal},
    ])
    summaries = frame(spark, "segment_summaries", [
        {"nominal_date": nominal, "employee_sk": "1", "shift_start": start, "shift_stop": stop},
    ])
    employees = frame(spark, "employees", [{"employee_sk": "1", "site_id": site, "updated_on": datetime(2024, 1, 1)}])
    users = frame(spark, "wfm_users", [
        {"user_sk": "U1", "external_id": external_id, "active": True, "employee_sk": "1"},
    ])
    fetched = datetime(2024, 1, 16, 1, 0)
    act = frame(spark, "actual_spans", [
        {"employee_sk": "1", "container_start": datetime(s.year, s.month, s.day), "container_stop": fetched,
         "start": s, "stop": e, "state_sk": st, "fetched_at": fetched}
        for s, e, st in actual
    ])
    adh = frame(spark, "adherence_spans", [
        {"employee_sk": "1", "container_start": datetime(s.year, s.month, s.day), "container_stop": fetched,
         "start": s, "stop": e, "scheduled_sk": a, "actual_sk": b, "fetched_at": fetched}
        for s, e, a, b in adherence
    ])
    return {"schedule_spans": schedule, "segment_summaries": summaries, "employees": employees,
            "wfm_users": users, "actual_spans": act, "adherence_spans": adh}
