"""Typed readers for the staging and dimension tables.

Each table has one explicit schema; reading through it fixes column types at
the edge (no inference) and lets Catalyst prune columns and push filters
into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TS = "timestamp_ntz"
_TYPES = {
    "string": StringType(), "timestamp_ntz": TimestampNTZType(), "int": IntegerType(),
    "bigint": LongType(), "boolean": BooleanType(), "date": DateType(),
}


def flat_schema(ddl: str) -> StructType:
    """A flat schema from ``"name type, name type"`` text, built without a session.

    Schemas are module constants and modules are also imported inside Python
    workers, where no session exists to parse DDL.
    """
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)

SCHEMAS: dict[str, StructType] = {
    "perspective_states": flat_schema(
        f"perspective_sk string, code string, description string, updated_by_sk string, "
        f"updated_by_external_id string, updated_on {_TS}, perspective_pos int, state_sk string, "
        f"state_pos int, is_default boolean, state_code string, state_description string"
    ),
    "supergroups": flat_schema(
        f"supergroup_sk string, code string, description string, updated_by_sk string, "
        f"updated_by_external_id string, updated_on {_TS}, group_sk string"
    ),
    "run_control": flat_schema(
        f"site_id string, lasttime {_TS}, rerun_from date, rerun_to date"
    ),
    "app_settings": flat_schema("name string, value string"),
    "employees": flat_schema(
        f"employee_sk string, id string, name string, last_name string, first_name string, "
        f"short_name string, sort_name string, updated_by_sk string, updated_by_external_id string, "
        f"updated_on {_TS}, site_id string"
    ),
    "wfm_users": flat_schema(
        "user_sk string, external_id string, active boolean, user_name string, alt_user_name string, "
        "system_administrator boolean, filter_profile_sk string, security_profile_sk string, "
        "seat_filter_profile string, employee_sk string, first_name string, last_name string, "
        "first_day_of_week string, timezone_sk string, full_name string, secondary_login_id string"
    ),
    "group_memberships": flat_schema(
        "employee_sk string, group_sk string, from_date date, to_date date"
    ),
    "segment_summaries": flat_schema(
        f"nominal_date date, employee_sk string, shift_start {_TS}, shift_stop {_TS}, "
        f"duration string, general_segment_code string, work_segment_code_sk string"
    ),
    "schedule_spans": flat_schema(
        f"employee_sk string, perspective_sk string, start {_TS}, stop {_TS}, state_sk string, "
        f"nominal_date date"
    ),
    "actual_spans": flat_schema(
        f"employee_sk string, container_start {_TS}, container_stop {_TS}, start {_TS}, "
        f"stop {_TS}, state_sk string, fetched_at {_TS}"
    ),
    "adherence_spans": flat_schema(
        f"employee_sk string, container_start {_TS}, container_stop {_TS}, "
        f"is_within_scheduled boolean, start {_TS}, stop {_TS}, scheduled_sk string, "
        f"actual_sk string, fetched_at {_TS}"
    ),
    "wfm_replies": flat_schema(
        f"request_id bigint, site_id string, endpoint string, run_date date, "
        f"requested_from {_TS}, requested_to {_TS}, requested_at {_TS}, fetched_at {_TS}, "
        f"http_status int, body string, error string"
    ),
    "attendance_history": flat_schema(
        f"session_id string, date_orig {_TS}, date_proc {_TS}, agent string, campaign string, "
        f"rostered boolean, absent boolean, tardy boolean, nominal_date date"
    ),
    "adherence_history": flat_schema(
        f"session_id string, date_orig {_TS}, date_proc {_TS}, agent string, campaign string, "
        f"in_seconds bigint, out_seconds bigint, run_date date"
    ),
}
SCHEMAS["cycle_replies"] = SCHEMAS["wfm_replies"]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` through its explicit schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).schedule_spans``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
