"""Supergroup membership over run dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def supergroup_groups(supergroups: DataFrame, code: str) -> DataFrame:
    """Distinct group_sk listed for a supergroup code (exact text)."""
    return supergroups.filter(
        (F.col("code") == F.lit(code)) & F.col("group_sk").isNotNull()
    ).select("group_sk").distinct()


def group_members_in_window(
    supergroups: DataFrame,
    memberships: DataFrame,
    code: str,
    first_date: date,
    last_date: date,
    margin_days: int = 2,
) -> DataFrame:
    """(run_date, employee_sk) for members of the code's groups within ``margin_days``.

    Instead of joining memberships against a date list (a range join), each
    membership is expanded into the run dates it reaches: from
    ``from_date - margin`` to ``to_date + margin`` (open-ended to the last
    date), clipped to the calendar. The groups side is usually tiny; Spark
    broadcasts it only when its measured size is under the broadcast threshold
    and shuffles both sides otherwise.
    """
    lo = F.greatest(F.date_sub("from_date", margin_days), F.lit(first_date))
    hi = F.least(
        F.coalesce(F.date_add("to_date", margin_days), F.lit(last_date)), F.lit(last_date)
    )
    valid = (
        F.col("from_date").isNotNull()
        & (F.col("to_date").isNull() | (F.col("from_date") <= F.col("to_date")))
    )
    groups = supergroup_groups(supergroups, code)
    return memberships.filter(valid & F.col("employee_sk").isNotNull()).join(
        groups, "group_sk", "left_semi"
    ).select("employee_sk", lo.alias("lo"), hi.alias("hi")).filter(
        F.col("lo") <= F.col("hi")
    ).select(
        F.explode(F.sequence("lo", "hi")).alias("run_date"), "employee_sk"
    ).distinct()


def member_roster(roster: DataFrame, members: DataFrame) -> DataFrame:
    """Roster rows whose (run_date, employee_sk) is a member row."""
    return roster.join(members, ["run_date", "employee_sk"], "left_semi")
