"""Reviews of the replies, and stored facts merged from them, against a plain reading of the same XML."""

import re
from datetime import date, datetime, timedelta
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from shiftlens.config import DEFAULT
from shiftlens.operators.feeds import REQUIRED
from shiftlens.plans import cycle, jobs
from shiftlens.plans.facts import FEEDS, FactStore
from shiftlens.plans.fetching import RequestQueue, fetch_days
from shiftlens.sources import xml
from shiftlens.sources.replies import classify_replies, usable
from shiftlens.sources.requests import PAGES, post_requests, request_documents
from shiftlens.sources.tables import Tables


def _time(text):
    found = re.match(r"\s*(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d(?:\.\d{1,6})?)", text or "")
    return datetime.fromisoformat(f"{found[1]} {found[2]}") if found else None


def _sk(element):
    return ((element.get("SK") or "").strip() or None) if element is not None else None


@pytest.fixture(scope="module")
def replies(spark, sf):
    """All replies by order of fetching, with their tree if they are usable."""
    rows = classify_replies(Tables(spark, sf).cycle_replies).collect()
    trees = [(r, ElementTree.fromstring(r.body.strip()) if r.status == "ok" else None) for r in rows]
    return sorted(trees, key=lambda x: (x[0].fetched_at, x[0].request_id))


def _shifts(tree):
    for s in tree.findall("Summary"):
        day = re.match(r"\s*(\d{4}-\d\d-\d\d)", s.findtext("NominalDate") or "")
        if _sk(s.find("Employee")) and day:
            yield _sk(s.find("Employee")), date.fromisoformat(day[1]), _time(s.findtext("EarliestStart")), _time(s.findtext("LatestStop"))


def test_shift_changes(spark, sf, replies):
    last, want = {}, set()
    for row, tree in replies:
        if tree is None or row.endpoint != "Summaries":
            continue
        versions = {}
        for person, day, start, stop in _shifts(tree):
            if start and stop:
                key = (row.site_id, person, day)
                versions[key] = min(versions.get(key, (start, stop)), (start, stop))
        for key, new in versions.items():
            old = last.get(key, new)
            if old != new:
                want.add((*key, row.request_id, row.fetched_at, *old, *new, row.fetched_at > old[0]))
            last[key] = new
    got = [tuple(r) for r in jobs.shift_changes(spark, sf).collect()]
    assert len(got) == len(want) > 0 and set(got) == want


def test_employees_still_to_ask_for(spark, sf, replies):
    days = {(r.site_id, r.run_date) for r, _ in replies if r.endpoint == "Employees"}
    named, newest, people, answered = {}, {}, {}, set()
    elements = {"Summaries": "Summary", "TimePeriodResolution": "EmployeeResolution", "ContainerSpans": "ContainerSpan"}
    for row, tree in replies:
        day = (row.site_id, row.run_date)
        if tree is None:
            continue
        answered.add((*day, row.endpoint))
        if row.endpoint == "Employees":
            people.setdefault(day, set()).update(_sk(e) for e in tree.findall("Employee") if _sk(e))
        for e in tree.findall(elements.get(row.endpoint, "none")):
            if _sk(e.find("Employee")):
                named.setdefault((*day, row.endpoint), set()).add(_sk(e.find("Employee")))
                newest[(*day, row.endpoint, _sk(e.find("Employee")))] = tree
    want = set()
    for site, day in days:
        want |= {(site, day, e, None, "missing") for e in ("Perspectives", "Employees") if (site, day, e) not in answered}
        for person in people.get((site, day), ()):
            tree = newest.get((site, day, "Summaries", person))
            if tree is None:
                want.add((site, day, "Summaries", person, "missing"))
                continue
            if not any(who == person and day in {t.date() for t in (a, b) if t} for who, _, a, b in _shifts(tree)):
                continue
            for endpoint in ("TimePeriodResolution", "ContainerSpans"):
                if person not in named.get((site, day, endpoint), ()):
                    want.add((site, day, endpoint, person, "missing"))
            held = newest.get((site, day, "ContainerSpans", person))
            stops = [] if held is None else [
                _time(c.findtext("Stop")) for c in held.findall("ContainerSpan") if _sk(c.find("Employee")) == person
            ]
            if any(stops) and max(s for s in stops if s) < datetime.combine(day, datetime.min.time()) + timedelta(seconds=86399):
                want.add((site, day, "ContainerSpans", person, "partial"))
    got = [tuple(r) for r in jobs.resume_fetch(spark, sf).collect()]
    assert len(got) == len(want) > 0 and set(got) == want


def test_merged_reply_facts(spark, sf, replies, tmp_path):
    t = Tables(spark, sf)
    stored = {r.session_id: (r.absent, r.tardy) for r in t.attendance_history.collect()}
    seconds = {r.session_id: (r.in_seconds, r.out_seconds) for r in t.adherence_history.collect()}
    fed = {}
    for row, tree in replies:
        if tree is not None:
            fed.setdefault((row.site_id, row.run_date), set()).add(row.endpoint)
    for r in sorted(jobs.facts_from_replies(spark, sf).collect(), key=lambda r: r.run_date):
        if not fed.get((r.site_id, r.run_date), set()).issuperset(REQUIRED):
            continue
        key = f"{r.agent}_{r.nominal_date:%m%d%y}_XXXX_0"
        before = stored.setdefault(key, (False, False))
        if r.judged and not any(before):
            stored[key] = (r.absent, r.tardy)
        seconds[f"{r.agent}_{r.run_date:%m%d%y}_{r.nominal_date:%m%d%y}_XXXX_0"] = (r.in_seconds, r.out_seconds)
    for _ in range(2):  # merging again changes nothing
        got = cycle.merge_reply_facts(spark, sf, root=str(tmp_path / "facts")).collect()
        assert {r.session_id: (r.absent, r.tardy) for r in got if r.fact == "attendance"} == stored
        assert {r.session_id: (r.in_seconds, r.out_seconds) for r in got if r.fact == "adherence"} == seconds


def test_failed_feed_leaves_its_day_alone(spark, sf, tmp_path):
    whole = jobs.adherence_fact_build(spark, sf).collect()
    agent = next(r.agent for r in whole if r.in_seconds)
    site, day = agent.split("_")[0], date(2026, 3, 17)
    store = FactStore(spark, str(tmp_path))
    store.feeds.upsert(spark.createDataFrame([(site, "ContainerSpans", 0, 3, None, day)], FEEDS))
    got = {r.session_id for r in jobs.adherence_fact_build(spark, sf, root=str(tmp_path)).collect()}
    assert got == {r.session_id for r in whole if not (r.agent.startswith(f"{site}_") and r.run_date == day)} != set()
    # A day without any container, which no ledger calls failed, has its rows with no seconds.
    assert any(r.run_date == date(2026, 4, 6) and r.in_seconds == r.out_seconds == 0 for r in whole)


def test_queue_sends_only_what_is_open(spark, tmp_path):
    sent = tmp_path / "sent"
    sent.mkdir()
    folder = str(sent)

    def service(endpoint, document):
        """A made-up service: the first attempt at each document fails."""
        import hashlib
        import os

        name = os.path.join(folder, f"{endpoint}-{hashlib.md5(document.encode()).hexdigest()}")
        tries = len(open(name).read()) if os.path.exists(name) else 0
        with open(name, "a") as log:
            log.write("x")
        if tries == 0:
            return None, None, "connection refused"
        people = "".join(f'<Employee SK="{n}"/>' for n in range(7))
        named = "".join(f"<Summary>{e}</Summary>" for e in re.findall("<Employee [^>]*>", document))
        body = {"Employees": people, "Summaries": named}.get(endpoint, "")
        return 200, f"<{endpoint}>{body}</{endpoint}>", None

    days = spark.createDataFrame([("s<1", date(2026, 3, 17))], "site_id string, run_date date")
    for _ in range(2):
        queue = RequestQueue(spark, str(tmp_path / "queue"), lambda r: post_requests(r, service, 2), DEFAULT.with_(request_chunk=3))
        fetch_days(queue, days)
        tries = {f.name: len(f.read_text()) for f in sent.iterdir()}
        assert set(tries.values()) == {2}
    asked = queue.requests.read().collect()
    assert {r.endpoint for r in asked} == {"Perspectives", "Employees", "Summaries", "TimePeriodResolution"}
    assert sorted(k for r in asked if r.endpoint == "Summaries" for k in r["keys"]) == [str(n) for n in range(7)]
    landed = queue.replies.read().collect()
    assert {(r.attempt, r.status) for r in landed} == {(1, "transport_error"), (2, "ok")}
    assert {r.site_id for r in landed} == {"s<1"}


def test_replies_are_handed_on_one_by_one(spark):
    def service(endpoint, document):
        """A made-up service that takes a while."""
        import time

        time.sleep(0.02)
        return 200, document, None

    rows = [(i, "1", e, f"<{e}/>", ["a"]) for i, e in enumerate(["Users", "Summaries"] * 3)]
    requests = spark.createDataFrame(rows, "request_id long, site_id string, endpoint string, body string, keys array<string>")
    requests = requests.select("*", *(F.lit(None).cast(t).alias(c) for c, t in (
        ("run_date", "date"), ("requested_from", "timestamp_ntz"), ("requested_to", "timestamp_ntz"),
    )))
    landed = sorted(post_requests(requests, service, 1).collect(), key=lambda r: r.requested_at)
    assert sorted((r.request_id, r.endpoint, r.body) for r in landed) == [(i, e, body) for i, _, e, body, _ in rows]
    assert all(a.fetched_at <= b.requested_at for a, b in zip(landed, landed[1:]))


def test_request_documents_are_xml_with_escaped_keys(spark):
    rows = [("1", date(2026, 3, 17), e, datetime(2026, 3, 16), datetime(2026, 3, 18), k) for e in PAGES for k in ('a"<&', "b")]
    wanted = spark.createDataFrame(rows, "site_id string, run_date date, endpoint string, requested_from timestamp_ntz, requested_to timestamp_ntz, key string")
    for r in request_documents(wanted).collect():
        if r.endpoint == "SysInfo":
            assert r.body == ""
            continue
        tree = ElementTree.fromstring(r.body)
        keys = [e.get("SK") for e in tree.iter() if e.tag in ("Employee", "EmployeeGroup")]
        assert sorted(keys) == (['a"<&', "b"] if r.endpoint not in ("Perspectives", "EmployeeSuperGroups", "Users") else [])


@pytest.mark.parametrize("endpoint, parse, element, key", [
    ("Employees", xml.parse_employee_replies, "Employee", "employee_sk"),
    ("EmployeeSuperGroups", xml.parse_supergroup_replies, "EmployeeSuperGroup/EmployeeGroup", "group_sk"),
    ("Summaries", xml.parse_summary_replies, "Summary", "employee_sk"),
])
def test_parsed_values(spark, sf, endpoint, parse, element, key):
    texts = {"Employees": {"last_name": "LastName", "id": "ID"}, "Summaries": {"duration": "Duration"}}.get(endpoint, {})
    ok = usable(classify_replies(Tables(spark, sf).wfm_replies), endpoint)
    want = []
    for r in ok.collect():
        for e in ElementTree.fromstring(re.sub(r"^<\?xml[^>]*\?>", "", r.body.strip())).findall(element):
            sk = _sk(e.find("Employee") if endpoint == "Summaries" else e)
            if sk and (endpoint != "Summaries" or re.match(r"\s*\d{4}-\d\d-\d\d", e.findtext("NominalDate") or "")):
                times = [_time(e.findtext(x)) for x in ("EarliestStart", "LatestStop")] if endpoint == "Summaries" else []
                want.append((r.request_id, sk, *((e.findtext(x) or "").strip() or None for x in texts.values()), *times))
    columns = ["request_id", key, *texts, *(["shift_start", "shift_stop"] if endpoint == "Summaries" else [])]
    got = [tuple(r) for r in parse(ok).select(*columns).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) != []
