"""Facts derived from raw replies, against a plain reading of the same XML, in one go and as a stream."""

import os
import re
from datetime import date, datetime, timedelta
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from shiftlens.plans import jobs
from shiftlens.plans.reply_facts import ReplyFacts
from shiftlens.sources.tables import SCHEMAS, Tables
from shiftlens.streaming.common import read_feed
from shiftlens.streaming.reply_facts import stream_replies_to_facts


def _time(text):
    found = re.match(r"\s*(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d(?:\.\d{1,6})?)", text or "")
    return datetime.fromisoformat(f"{found[1]} {found[2]}") if found else None


def _sk(element, path):
    found = element.find(path)
    return None if found is None else (found.get("SK") or "").strip() or None


def _by_person(replies, endpoint, element):
    """{(site, run date): {employee: that employee's elements in the newest reply naming them}}"""
    days = {}
    for r in sorted(replies, key=lambda r: (r.fetched_at, r.request_id)):
        if r.endpoint == endpoint:
            people = {}
            for e in r.tree.findall(element):
                if _sk(e, "Employee"):
                    people.setdefault(_sk(e, "Employee"), []).append(e)
            days.setdefault((r.site_id, r.run_date), {}).update(people)
    return days


class _Reply:
    def __init__(self, row, tree):
        self.__dict__.update(row.asDict(), tree=tree)


def _expected(rows):
    replies = []
    for row in rows:
        if row.body is None or row.http_status not in (None, 200):
            continue
        try:
            tree = ElementTree.fromstring(row.body.strip())
        except ElementTree.ParseError:
            continue
        if tree.tag == row.endpoint:
            replies.append(_Reply(row, tree))
    schedules = _by_person(replies, "TimePeriodResolution", "EmployeeResolution")
    summaries = _by_person(replies, "Summaries", "Summary")
    containers = _by_person(replies, "ContainerSpans", "ContainerSpan")
    states = {}
    for r in sorted(replies, key=lambda r: (r.fetched_at, r.request_id)):
        if r.endpoint == "Perspectives":
            core = [p for p in r.tree.findall("Perspective") if (p.findtext("Code") or "").strip() == "CORE"]
            off = [s.get("SK") for p in core[:1] for s in p.findall("State") if s.get("Default") == "true"]
            states[r.site_id, r.run_date] = (core[0].get("SK"), off[-1]) if off else None
    out = set()
    for (site, day), people in schedules.items():
        if not states.get((site, day)):
            continue
        core, off = states[site, day]
        for person, resolutions in people.items():
            nominals = set()
            for p in (p for e in resolutions for p in e.findall("PerspectiveResolution") if _sk(p, "Perspective") == core):
                state = None
                for s in p.findall("StateSpan"):
                    state = state if s.find("State") is None else _sk(s, "State") or state
                    ends = [t.date() for t in (_time(s.findtext("Start")), _time(s.findtext("Stop"))) if t]
                    own = None if s.find("State") is not None and _sk(s, "State") is None else state
                    if day in ends and own != off and s.findtext("NominalDate"):
                        nominals.add(date.fromisoformat(s.findtext("NominalDate").strip()))
            for nominal in nominals:
                bounds = [
                    (_time(s.findtext("EarliestStart")), _time(s.findtext("LatestStop")))
                    for s in summaries.get((site, day), {}).get(person, [])
                    if (s.findtext("NominalDate") or "").strip() == nominal.isoformat()
                ]
                bounds = [b for b in bounds if None not in b and day in (b[0].date(), b[1].date())]
                held = containers.get((site, day), {}).get(person)
                if bounds and held:
                    out.add((site, day, person, nominal, *_judge(min(bounds), day, off, held, [
                        c for (s, _), who in containers.items() if s == site for c in who.get(person, [])
                    ])))
    return out


def _judge(bounds, day, off, held, everything):
    start, stop = bounds
    end, band, due = datetime.combine(day, datetime.max.time()).replace(microsecond=0), timedelta(hours=3), start + timedelta(minutes=15)
    begun = [
        _time(s.findtext("Start")) for c in everything for s in c.findall("ActualSpans/ActualSpan") if _sk(s, "State") != off
    ]
    arrival = min((t for t in begun if t and start - band <= t <= min(start + band, end)), default=None)
    seconds = {True: 0, False: 0}
    for s in (s for c in held for s in c.findall("AdherenceSpans/AdherenceSpan")):
        a, b = _time(s.findtext("Start")), _time(s.findtext("Stop"))
        if a and b and start <= a and b <= stop:
            seconds[_sk(s, "Scheduled") == _sk(s, "Actual")] += int((b - a).total_seconds())
    judged = end >= due
    return arrival, judged, judged and arrival is None, judged and arrival is not None and arrival > due, seconds[True], seconds[False]


FIXED = [
    "site_id", "run_date", "employee_sk", "nominal_date", "arrival", "judged", "absent", "tardy", "in_seconds", "out_seconds",
]


def _rows(df):
    return {tuple(r) for r in df.select(*FIXED).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_facts_match_a_plain_reading_of_the_replies(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = jobs.facts_from_replies(spark, tables)
    want = _expected(Tables(spark, tables).cycle_replies.collect())
    assert want and _rows(got) == want and got.count() == len(want)


def test_stream_equals_batch_in_any_order_and_after_a_restart(spark, tiny, tmp_path):
    """Containers land before the schedule, later replies before earlier ones, and the first day last."""
    replies = Tables(spark, tiny).cycle_replies
    first = replies.agg(F.min("run_date")).first()[0]
    part = F.when(F.col("run_date") == first, 2).when(F.col("endpoint") == "ContainerSpans", 0).otherwise(
        F.pmod(F.col("request_id"), F.lit(2)).cast("int")
    )
    landing, root = str(tmp_path / "landing"), str(tmp_path / "facts")
    for i in range(3):
        replies.filter(part == i).coalesce(1).write.mode("append").parquet(landing)
        feed = read_feed(spark, landing, SCHEMAS["cycle_replies"])
        got = stream_replies_to_facts(spark, tiny, root=root, feed=feed)
    assert _rows(got) == _rows(jobs.facts_from_replies(spark, tiny))


def test_failed_replies_change_nothing(spark, tiny, tmp_path):
    facts = ReplyFacts(spark, str(tmp_path / "facts"))
    replies = Tables(spark, tiny).cycle_replies
    facts.land(replies, 0)
    stored = [facts.shifts, facts.store.attendance, facts.store.adherence]
    before = [sorted(map(str, t.read().collect())) for t in stored]
    facts.land(replies.withColumn("http_status", F.lit(503)), 1)
    assert before[0] and before == [sorted(map(str, t.read().collect())) for t in stored]
    assert facts.staging.read("quarantine").filter("batch_id = 1").count() == replies.count()
