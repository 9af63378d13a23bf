"""Each job with a plain-SQL statement of its result must agree with DuckDB row for row.

Checked on the sf0.01 tables and on the odd tables, which carry nulls,
repeated rows and repeated keys.
"""

import os

import pytest

from shiftlens.plans import jobs, result_sql, result_sql_names
from tests.compare import diff


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", result_sql_names())
def test_job_matches_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    n_spark, n_sql, only_spark, only_sql = diff(getattr(jobs, name)(spark, tables), result_sql(name), tables)
    assert (only_spark, only_sql) == ([], []), f"{name}: spark={n_spark} sql={n_sql}"
    assert n_spark == n_sql


ZONE_SENSITIVE = [
    "attendance_check_sequence", "interval_headcount", "running_adherence", "duplicate_span_audit",
    "recovery_ranges", "run_windows", "run_control_advance", "spans_in_scope",
]
