"""Intake of raw service replies: classify, quarantine, hand usable ones on.

A reply is usable when it arrived, carries HTTP 200 (or no status), is exactly
one well-formed XML element once a leading declaration, comments and outer
white space are removed, and its root element is the endpoint's name.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shiftlens.session import in_small_batches

ENDPOINTS = (
    "ContainerSpans", "TimePeriodResolution", "Summaries", "Employees", "Users", "Perspectives",
    "EmployeeSuperGroups", "SysInfo",
)

# Ship this module's Python helpers to the workers by value, so executors need
# no installed copy of the package to run the well-formedness check.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DECLARATION = re.compile(r"^<\?xml[^>]*\?>")
_COMMENT = re.compile(r"<!--.*?-->", re.S)


def _root_of(body: str | None) -> str | None:
    """Root element name of a single well-formed XML element, else None."""
    from xml.parsers import expat

    if body is None:
        return None
    text = _COMMENT.sub("", _DECLARATION.sub("", body.strip(), count=1)).strip()
    if not text:
        return None
    parser = expat.ParserCreate()
    names: list[str] = []
    parser.StartElementHandler = lambda name, attrs: names.append(name) if not names else None
    try:
        parser.Parse(text, True)
    except expat.ExpatError:
        return None
    return names[0] if names else None


@F.pandas_udf(StringType())
def xml_root(bodies: pd.Series) -> pd.Series:
    """Vectorised well-formedness check: the root element name, null when malformed."""
    return bodies.map(lambda b: _root_of(b) if isinstance(b, str) else None)


def reply_status(body: Column, http_status: Column, endpoint: Column, root: Column) -> Column:
    return (
        F.when(body.isNull(), "transport_error")
        .when(http_status.isNotNull() & (http_status != 200), "http_error")
        .when(root.isNull(), "malformed")
        .when(root != endpoint, "wrong_root")
        .otherwise("ok")
    )


def classify_replies(replies: DataFrame) -> DataFrame:
    """Replies with ``root`` and ``status`` added; every reply is classified, none stops the job."""
    with_root = in_small_batches(replies).withColumn("root", xml_root("body"))
    return with_root.withColumn(
        "status", reply_status(F.col("body"), F.col("http_status"), F.col("endpoint"), F.col("root"))
    )


def reply_intake_validation(replies: DataFrame) -> DataFrame:
    """One row per reply: identity, endpoint, run date, status and root."""
    return classify_replies(replies).select("request_id", "site_id", "endpoint", "run_date", "status", "root")


def usable(classified: DataFrame, endpoint: str | None = None) -> DataFrame:
    ok = classified.filter(F.col("status") == "ok")
    return ok if endpoint is None else ok.filter(F.col("endpoint") == F.lit(endpoint))


def quarantine(classified: DataFrame) -> DataFrame:
    """Unusable replies with their status and transport error, for inspection and refetch."""
    return classified.filter(F.col("status") != "ok").select(
        "request_id", "site_id", "endpoint", "run_date", "fetched_at", "http_status", "status", "error", "body"
    )


def reply_coverage(classified: DataFrame, sites: DataFrame, first_date, last_date) -> DataFrame:
    """Usable and failed replies per site, endpoint and calendar day, with the last usable fetch.

    The spine is every site × endpoint × date so that gaps show as zeros.
    """
    spine = sites.select("site_id").distinct().select(
        "site_id", F.explode(F.array(*[F.lit(e) for e in ENDPOINTS])).alias("endpoint")
    ).select(
        "site_id", "endpoint", F.explode(F.sequence(F.lit(first_date), F.lit(last_date))).alias("run_date")
    )
    ok = F.col("status") == "ok"
    counts = classified.groupBy("site_id", "endpoint", "run_date").agg(
        F.count_if(ok).alias("ok_replies"),
        F.count_if(~ok).alias("failed_replies"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("last_ok_fetched_at"),
    )
    return spine.join(counts, ["site_id", "endpoint", "run_date"], "left").select(
        "site_id", "endpoint", "run_date",
        F.coalesce("ok_replies", F.lit(0)).cast("bigint").alias("ok_replies"),
        F.coalesce("failed_replies", F.lit(0)).cast("bigint").alias("failed_replies"),
        "last_ok_fetched_at",
    )
