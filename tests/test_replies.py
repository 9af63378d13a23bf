"""Reply intake and XML flattening against a plain ElementTree reading of the same bodies."""

import re
import xml.etree.ElementTree as ET

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shiftlens.plans import jobs
from shiftlens.sources import replies as intake
from shiftlens.sources.tables import read_table
from tests.builders import long_replies


def _strip(text):
    text = text.strip()
    text = re.sub(r"^<\?xml[^>]*\?>", "", text, count=1)
    return re.sub(r"<!--.*?-->", "", text, flags=re.S).strip()


def _status(row):
    if row["body"] is None:
        return "transport_error", None
    root = None
    try:
        root = ET.fromstring(_strip(row["body"])).tag if _strip(row["body"]) else None
    except ET.ParseError:
        root = None
    if row["http_status"] is not None and row["http_status"] != 200:
        return "http_error", root
    if root is None:
        return "malformed", None
    if root != row["endpoint"]:
        return "wrong_root", root
    return "ok", root


@pytest.fixture(scope="module")
def replies(spark, sf):
    return [r.asDict() for r in read_table(spark, sf, "wfm_replies").collect()]


def test_intake_statuses_match_elementtree(spark, sf, replies):
    got = {r["request_id"]: (r["status"], r["root"]) for r in jobs.reply_intake_validation(spark, sf).collect()}
    want = {r["request_id"]: _status(r) for r in replies}
    assert got == want
    assert {s for s, _ in got.values()} >= {"ok", "malformed", "http_error"}


def test_long_replies_are_checked_a_few_at_a_time(spark, monkeypatch):
    @F.pandas_udf("string")
    def batch_size(bodies: pd.Series) -> pd.Series:
        return pd.Series([str(len(bodies))] * len(bodies))

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    monkeypatch.setattr(intake, "xml_root", batch_size)
    sizes = [int(row.root) for row in intake.classify_replies(long_replies(spark, 24)).select("root").collect()]
    assert len(sizes) == 24 and max(sizes) <= 5


def _clean(v):
    if v is None:
        return None
    v = v.strip()
    return v or None


def test_container_spans_match_elementtree(spark, sf, replies):
    want = []
    for r in replies:
        if _status(r)[0] != "ok" or r["endpoint"] != "ContainerSpans":
            continue
        root = ET.fromstring(_strip(r["body"]))
        for cpos, c in enumerate(root.findall("ContainerSpan")):
            emp = c.find("Employee")
            sk = _clean(emp.get("SK")) if emp is not None else None
            if sk is None:
                continue
            for kind, parent, child in (("scheduled", "ScheduledSpans", "ScheduledSpan"),
                                        ("actual", "ActualSpans", "ActualSpan"),
                                        ("adherence", "AdherenceSpans", "AdherenceSpan")):
                holder = c.find(parent)
                for spos, s in enumerate(holder.findall(child) if holder is not None else []):
                    if kind == "adherence":
                        sched, act = s.find("Scheduled"), s.find("Actual")
                        states = (None, _clean(sched.get("SK")) if sched is not None else None,
                                  _clean(act.get("SK")) if act is not None else None)
                    else:
                        st = s.find("State")
                        states = (_clean(st.get("SK")) if st is not None else None, None, None)
                    want.append((r["request_id"], cpos, kind, spos, sk) + states)
    got = [
        (x.request_id, x.container_pos, x.kind, x.span_pos, x.employee_sk, x.state_sk, x.scheduled_sk, x.actual_sk)
        for x in jobs.parse_container_spans(spark, sf).collect()
    ]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_users_match_elementtree(spark, sf, replies):
    want = []
    for r in replies:
        if _status(r)[0] != "ok" or r["endpoint"] != "Users":
            continue
        for pos, u in enumerate(ET.fromstring(_strip(r["body"])).findall("User")):
            sk = _clean(u.get("SK"))
            if sk is None:
                continue
            active = _clean(u.findtext("Active"))
            active = {"true": True, "false": False}.get(active.lower()) if active else None
            emp = u.find("Employee")
            want.append((r["request_id"], pos, sk, _clean(u.get("SnowflakeID")), active,
                         _clean(emp.get("SK")) if emp is not None else None, _clean(u.findtext("UserName"))))
    got = [(x.request_id, x.user_pos, x.user_sk, x.external_id, x.active, x.employee_sk, x.user_name)
           for x in jobs.parse_user_replies(spark, sf).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_schedule_state_carries_forward(spark, sf, replies):
    want = []
    for r in replies:
        if _status(r)[0] != "ok" or r["endpoint"] != "TimePeriodResolution":
            continue
        for epos, er in enumerate(ET.fromstring(_strip(r["body"])).findall("EmployeeResolution")):
            emp = er.find("Employee")
            esk = _clean(emp.get("SK")) if emp is not None else None
            for ppos, pr in enumerate(er.findall("PerspectiveResolution")):
                last = None
                for spos, s in enumerate(pr.findall("StateSpan")):
                    st = s.find("State")
                    if st is None:
                        state = last
                    else:
                        state = _clean(st.get("SK"))
                        last = state if state is not None else last
                    if esk is not None:
                        want.append((r["request_id"], epos, ppos, spos, esk, state))
    got = [(x.request_id, x.er_pos, x.pr_pos, x.span_pos, x.employee_sk, x.state_sk)
           for x in jobs.parse_schedule_replies(spark, sf).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_sysinfo_site(spark, sf, replies):
    rows = jobs.parse_site_replies(spark, sf).collect()
    assert rows and all(r.site_ok == (r.reported_site is not None) for r in rows)


def test_perspectives_match_elementtree(spark, sf, replies):
    want = []
    for r in replies:
        if _status(r)[0] != "ok" or r["endpoint"] != "Perspectives":
            continue
        for ppos, p in enumerate(ET.fromstring(_strip(r["body"])).findall("Perspective")):
            for spos, s in enumerate(p.findall("State")):
                flag = _clean(s.get("Default"))
                flag = {"true": True, "false": False}.get(flag.lower()) if flag else None
                want.append((r["request_id"], ppos, spos, _clean(p.get("SK")), _clean(p.findtext("Code")),
                             _clean(s.get("SK")), flag, _clean(s.findtext("Code"))))
    got = [(x.request_id, x.persp_pos, x.state_pos, x.perspective_sk, x.code, x.state_sk, x.is_default, x.state_code)
           for x in jobs.parse_perspective_replies(spark, sf).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_state_statistics_match_elementtree(spark, sf, replies):
    want = []
    for r in replies:
        if _status(r)[0] != "ok" or r["endpoint"] != "ContainerSpans":
            continue
        for cpos, c in enumerate(ET.fromstring(_strip(r["body"])).findall("ContainerSpan")):
            emp = c.find("Employee")
            sk = _clean(emp.get("SK")) if emp is not None else None
            stats = c.find("Statistics")
            if sk is None or stats is None:
                continue
            for spos, s in enumerate(stats.findall("StateStatistics")):
                st = s.find("State")
                want.append((r["request_id"], cpos, spos, sk, _clean(st.get("SK")) if st is not None else None,
                             _clean(s.findtext("InAdherence")), _clean(s.findtext("Percent"))))
    got = [(x.request_id, x.container_pos, x.stat_pos, x.employee_sk, x.state_sk, x.in_adherence, x.percent)
           for x in jobs.parse_state_statistics(spark, sf).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
