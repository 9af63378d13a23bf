"""Reports without a plain-SQL statement, checked against exact computations."""

import math
from collections import defaultdict

from shiftlens.plans import jobs
from shiftlens.sources.tables import read_table


def test_lateness_quantiles_within_rank_tolerance(spark, sf):
    arrivals = jobs.first_arrival(spark, sf).collect()
    ids = {r.employee_sk: r.site_id for r in jobs.employees_with_identity(spark, sf).collect()}
    groups = defaultdict(list)
    for r in arrivals:
        if r.arrival is None:
            continue
        week = r.nominal_date.toordinal() - r.nominal_date.weekday()
        groups[(ids.get(r.employee_sk), week)].append((r.arrival - r.shift_start).total_seconds())
    got = jobs.lateness_quantiles(spark, sf).collect()
    assert len(got) == len(groups)
    for row in got:
        values = sorted(groups[(row.site_id, row.week_start.toordinal())])
        assert row.arrivals == len(values)
        slack = max(1, math.ceil(0.01 * len(values)))
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_rank = max(1, math.ceil(q * len(values)))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (row, q)
            assert min(abs(r - exact_rank) for r in ranks) <= slack


def test_reply_coverage_counts(spark, sf):
    status = {r.request_id: r.status for r in jobs.reply_intake_validation(spark, sf).collect()}
    replies = read_table(spark, sf, "wfm_replies").collect()
    want = defaultdict(lambda: [0, 0, None])
    for r in replies:
        cell = want[(r.site_id, r.endpoint, r.run_date)]
        if status[r.request_id] == "ok":
            cell[0] += 1
            cell[2] = r.fetched_at if cell[2] is None else max(cell[2], r.fetched_at)
        else:
            cell[1] += 1
    got = jobs.reply_coverage(spark, sf).collect()
    sites = {r.site_id for r in replies}
    assert len(got) == len(sites) * 8 * 35
    for row in got:
        cell = want.get((row.site_id, row.endpoint, row.run_date), [0, 0, None])
        assert [row.ok_replies, row.failed_replies, row.last_ok_fetched_at] == cell


def test_fetch_requests_are_bounded_and_complete(spark, sf):
    from shiftlens.operators import roster

    docs = jobs.build_fetch_requests(spark, sf).collect()
    keys = roster.scheduled_employees(roster.day_shifts(read_table(spark, sf, "segment_summaries"))).collect()
    per_day = defaultdict(list)
    for k in keys:
        per_day[k.run_date].append(k.employee_sk)
    import xml.etree.ElementTree as ET

    for d in docs:
        assert 0 < d.n_keys <= 500
        doc = ET.fromstring(d.body)
        sks = [e.get("SK") for e in doc.iter("Employee")]
        assert len(sks) == d.n_keys and sks == sorted(sks)
        assert (sks[0], sks[-1]) == (d.first_key, d.last_key)
        assert doc.find("Perspective").get("SK") == "5001"
        assert doc.findtext("DateTimeRange/Stop").endswith("T23:59:59")
    assert sum(d.n_keys for d in docs) == len(keys)
    for day, ks in per_day.items():
        firsts = sorted((d.chunk, d.first_key) for d in docs if d.run_date == day)
        assert firsts[0] == (0, min(ks))


def test_fetch_lands_one_row_per_request(spark, sf):
    def transport(document):
        # Made-up transport standing in for the service: echoes a tiny valid reply.
        return 200, "<ContainerSpans/>", None

    from shiftlens.sources import fetch

    requests = jobs.build_fetch_requests(spark, sf)
    landed = fetch.fetch_replies(requests, transport, parallelism=4).collect()
    assert len(landed) == requests.count()
    assert all(r.http_status == 200 and r.body == "<ContainerSpans/>" for r in landed)
    failed = jobs.fetch_upstream_replies(spark, sf).collect()
    assert all(r.http_status is None and r.error for r in failed)


def test_request_keys_with_a_shared_prefix_are_split(spark):
    from shiftlens.sources import fetch

    keys = spark.range(2000).selectExpr("date'2026-03-02' AS run_date", "concat('100000', lpad(id, 5, '0')) AS employee_sk")
    ranked = fetch.chunk_keys(keys, 500)
    assert ranked.select("bucket").distinct().count() > 1
    rows = sorted((r.employee_sk, r.chunk) for r in ranked.collect())
    assert [chunk for _, chunk in rows] == [i // 500 for i in range(2000)]
