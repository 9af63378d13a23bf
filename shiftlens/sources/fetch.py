"""Request documents for the workforce service and the partitioned fetch.

Keys are folded into documents of at most ``chunk`` employees, so a request
never grows with the population. The fetch runs in ``mapInPandas`` on the
executors: requests are spread over tasks and each task posts its own,
landing the reply or the transport error as a row.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftlens.functions import day_end, day_start
from shiftlens.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPLY_SCHEMA = (
    "run_date date, chunk int, endpoint string, requested_at timestamp_ntz, fetched_at timestamp_ntz, "
    "http_status int, body string, error string"
)


def xml_escape(c: Column) -> Column:
    """Escape the five XML special characters of a text value."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, esc in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def ts_text(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")


def chunk_keys(keys: DataFrame, chunk: int) -> DataFrame:
    """Number each run date's keys in text order and cut them into chunks of ``chunk``.

    The rank is computed in two phases so that no task sorts a whole day:
    keys are split into ranges of about equal size, the sizes give each range's
    offset, and rows are numbered within ranges. The ranges come from a sample,
    so they are written once for both phases to see the same ones.
    """
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = keys.repartitionByRange(parts, "run_date", "employee_sk")
    bucketed = materialize(ranges.withColumn("bucket", F.spark_partition_id()), "request-keys")
    sizes = bucketed.groupBy("run_date", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("run_date").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("run_date", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("run_date", "bucket").orderBy("employee_sk")
    ranked = bucketed.join(offsets, ["run_date", "bucket"]).select(
        "run_date", "bucket", "employee_sk", (F.col("offset") + F.row_number().over(within) - 1).alias("rank")
    )
    return ranked.withColumn("chunk", F.floor(F.col("rank") / chunk).cast("int"))


def build_fetch_requests(keys: DataFrame, perspective_sk: str, chunk: int = 500) -> DataFrame:
    """Adherence request documents: one per run date and chunk of at most ``chunk`` keys."""
    grouped = chunk_keys(keys, chunk).groupBy("run_date", "chunk").agg(
        F.sort_array(F.collect_list("employee_sk")).alias("keys")
    )
    employees = F.array_join(
        F.transform("keys", lambda k: F.concat(F.lit('<Employee SK="'), xml_escape(k), F.lit('"/>'))), ""
    )
    body = F.concat(
        F.lit('<Adherence Source="RTA"><EmployeeSelector>'), employees,
        F.lit("</EmployeeSelector><DateTimeRange><Start>"), ts_text(day_start("run_date")),
        F.lit("</Start><Stop>"), ts_text(day_end("run_date")),
        F.lit("</Stop></DateTimeRange><Interval>1440</Interval><Perspective SK=\""),
        xml_escape(F.lit(perspective_sk)), F.lit('"/></Adherence>'),
    )
    return grouped.select(
        "run_date", "chunk",
        F.size("keys").cast("int").alias("n_keys"),
        F.element_at("keys", 1).alias("first_key"),
        F.element_at("keys", -1).alias("last_key"),
        body.alias("body"),
    )


@dataclass(frozen=True)
class HttpTransport:
    """Form-encoded POST with basic authentication and a client timeout."""

    url: str | None
    user: str | None = None
    password: str | None = None
    timeout_seconds: float = 20.0
    upstream_timeout: int = 5

    def __call__(self, document: str) -> tuple[int | None, str | None, str | None]:
        import base64
        import urllib.error
        import urllib.parse
        import urllib.request

        if not self.url:
            return None, None, "no service address configured"
        form = urllib.parse.urlencode(
            {"data_in": document, "NoStyle": "", "NoErrorStyle": "", "Timeout": str(self.upstream_timeout)}
        ).encode()
        request = urllib.request.Request(self.url, data=form, method="POST")
        request.add_header("Content-Type", "application/x-www-form-urlencoded")
        if self.user is not None:
            token = base64.b64encode(f"{self.user}:{self.password or ''}".encode()).decode()
            request.add_header("Authorization", f"Basic {token}")
        try:
            with urllib.request.urlopen(request, timeout=self.timeout_seconds) as reply:
                return reply.status, reply.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", errors="replace"), f"http {exc.code}"
        except Exception as exc:  # transport failures land as rows, they never stop the job
            return None, None, f"{type(exc).__name__}: {exc}"


def fetch_replies(requests: DataFrame, transport, endpoint: str = "ContainerSpans", parallelism: int = 16) -> DataFrame:
    """Post every request document through ``transport`` from ``parallelism`` tasks and land the replies."""

    def post(batches):
        for pdf in batches:
            # Replies can be far longer than requests, so each is handed on before the next one is fetched.
            for run_date, chunk, body in zip(pdf["run_date"], pdf["chunk"], pdf["body"]):
                asked = datetime.now(timezone.utc).replace(tzinfo=None)
                status, text, error = transport(body)
                got = datetime.now(timezone.utc).replace(tzinfo=None)
                yield pd.DataFrame([(run_date, chunk, endpoint, asked, got, status, text, error)], columns=[
                    "run_date", "chunk", "endpoint", "requested_at", "fetched_at", "http_status", "body", "error",
                ]).astype({"http_status": "Int32"})

    spread = requests.select("run_date", "chunk", "body").repartition(parallelism, "run_date", "chunk")
    return spread.mapInPandas(post, REPLY_SCHEMA)
