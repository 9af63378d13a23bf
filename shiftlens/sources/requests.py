"""Request documents for every endpoint of the workforce service.

A request names the keys it is about: employees, or employee groups when employees are looked up. Keys are dealt
over documents of about ``chunk``, so that no document grows with the population.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.config import DEFAULT, EngineConfig
from shiftlens.sources.fetch import HttpTransport, ts_text, xml_escape
from shiftlens.sources.tables import SCHEMAS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The page of the service that answers for each endpoint.
PAGES = {
    "SysInfo": "AdminSysInfo",
    "Perspectives": "SchedulePerspectiveLookup",
    "EmployeeSuperGroups": "EmployeeSuperGroups",
    "Employees": "EmployeeLookup",
    "Users": "AdminUserLookup",
    "Summaries": "ScheduleSegmentSummary",
    "TimePeriodResolution": "ScheduleTimePeriodResolution",
    "ContainerSpans": "AdherenceEmployeeAdherence",
}
SCOPE = ["site_id", "run_date", "endpoint", "requested_from", "requested_to"]


def _elements(name: str) -> Column:
    return F.array_join(F.transform("keys", lambda k: F.concat(F.lit(f'<{name} SK="'), xml_escape(k), F.lit('"/>'))), "")


def request_body(config: EngineConfig) -> Column:
    """The document for a row with ``endpoint``, ``keys``, ``requested_from`` and ``requested_to``."""
    start, stop = (F.coalesce(ts_text(F.col(c)), F.lit("")) for c in ("requested_from", "requested_to"))
    perspective = F.concat(F.lit('<Perspective SK="'), xml_escape(F.lit(config.perspective_sk)), F.lit('"/>'))
    people = _elements("Employee")
    times = F.concat(F.lit("<DateTimeRange><Start>"), start, F.lit("</Start><Stop>"), stop, F.lit("</Stop></DateTimeRange>"))
    bodies = {
        "SysInfo": F.lit(""),
        "Perspectives": F.concat(
            F.lit("<PerspectiveLookup><Code>"), xml_escape(F.lit(config.perspective_code)), F.lit("</Code></PerspectiveLookup>")
        ),
        "EmployeeSuperGroups": F.concat(
            F.lit("<EmployeeSuperGroupLookup><Code>"), xml_escape(F.lit(config.supergroup_code)),
            F.lit("</Code></EmployeeSuperGroupLookup>"),
        ),
        "Employees": F.concat(
            F.lit('<EmployeeSelector HideInactiveEmployees="true"><EmployeeFilter><EmployeeGroups>'), _elements("EmployeeGroup"),
            F.lit("<FromDate>"), start, F.lit("</FromDate><ToDate>"), stop,
            F.lit("</ToDate></EmployeeGroups></EmployeeFilter></EmployeeSelector>"),
        ),
        "Users": F.lit('<UserLookup HideInactiveUsers="true"/>'),
        "Summaries": F.concat(
            F.lit('<SegmentSummary><EmployeeSelector HideInactiveEmployees="true">'), people,
            F.lit("</EmployeeSelector><DateRange><Start>"), start, F.lit("</Start><Stop>"), stop,
            F.lit("</Stop></DateRange></SegmentSummary>"),
        ),
        "TimePeriodResolution": F.concat(
            F.lit("<TPR><EmployeeSelector>"), people, F.lit("</EmployeeSelector>"), perspective, times, F.lit("</TPR>")
        ),
        "ContainerSpans": F.concat(
            F.lit('<Adherence Source="RTA"><EmployeeSelector>'), people, F.lit("</EmployeeSelector>"), times,
            F.lit("<Interval>1440</Interval>"), perspective, F.lit("</Adherence>"),
        ),
    }
    body = F.lit(None).cast("string")
    for endpoint, text in bodies.items():
        body = F.when(F.col("endpoint") == endpoint, text).otherwise(body)
    return body


def request_documents(wanted: DataFrame, config: EngineConfig = DEFAULT) -> DataFrame:
    """Documents for the ``key`` values wanted per site, run date, endpoint and time range.

    A null key stands for a request without keys. ``request_id`` depends on what is asked alone, so planning
    the same requests again gives the same ids.
    """
    wanted = wanted.select(*SCOPE, "key").distinct()
    share = wanted.groupBy(*SCOPE).agg(F.ceil(F.count("key") / config.request_chunk).alias("documents"))
    named = [F.col(c).alias(f"{c}_") for c in SCOPE]
    same = F.lit(True)
    for c in SCOPE:
        same = same & F.col(c).eqNullSafe(F.col(f"{c}_"))
    dealt = wanted.join(share.select(*named, "documents"), same)
    part = F.coalesce(F.pmod(F.xxhash64("key"), F.greatest("documents", F.lit(1))), F.lit(0)).alias("part")
    grouped = dealt.groupBy(*SCOPE, part).agg(F.sort_array(F.collect_set("key")).alias("keys"))
    asked = F.xxhash64(*SCOPE, "part", "keys").bitwiseAND(F.lit((1 << 63) - 1))
    return grouped.select(asked.alias("request_id"), *SCOPE, "keys", request_body(config).alias("body"))


@dataclass(frozen=True)
class ServicePages:
    """Posts a document to the page that answers for its endpoint, under the address of ``service``."""

    service: HttpTransport

    def __call__(self, endpoint: str, document: str) -> tuple[int | None, str | None, str | None]:
        url = self.service.url and f"{self.service.url.rstrip('/')}/{PAGES[endpoint]}.ewfm"
        return replace(self.service, url=url)(document)


def post_requests(requests: DataFrame, transport, parallelism: int = 16) -> DataFrame:
    """Post every document from ``parallelism`` tasks; each reply or error keeps its request, site and day."""
    out = SCHEMAS["wfm_replies"]
    names = out.fieldNames()

    def post(batches):
        for pdf in batches:
            # Replies can be far longer than requests, so each is handed on before the next one is fetched.
            for i in range(len(pdf)):
                asked = pdf.iloc[i : i + 1].assign(requested_at=datetime.now(timezone.utc).replace(tzinfo=None))
                status, body, error = transport(asked["endpoint"].iloc[0], asked["body"].iloc[0])
                asked["fetched_at"] = datetime.now(timezone.utc).replace(tzinfo=None)
                asked["http_status"], asked["body"], asked["error"] = status, body, error
                yield asked.astype({"http_status": "Int32"})[names]

    spread = requests.drop("keys").repartition(parallelism, "request_id")
    return spread.mapInPandas(post, out)
