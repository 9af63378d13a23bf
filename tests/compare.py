"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "perspective_states", "supergroups", "run_control", "app_settings", "employees", "wfm_users",
    "group_memberships", "segment_summaries", "schedule_spans", "actual_spans", "adherence_spans",
    "wfm_replies", "attendance_history", "adherence_history",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    out = [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_df, sql: str, tables_dir: str, limit: int = 5):
    """Return (n_spark, n_sql, sample of rows only in Spark, sample of rows only in SQL)."""
    columns = spark_df.columns
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(duck(tables_dir).execute(sql).df(), columns)
    from collections import Counter

    cg, cw = Counter(got), Counter(want)
    only_got = list((cg - cw).elements())[:limit]
    only_want = list((cw - cg).elements())[:limit]
    return len(got), len(want), only_got, only_want
