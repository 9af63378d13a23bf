"""Employee versions, user logins and agent identities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.functions import clean_text


def current_employees(employees: DataFrame) -> DataFrame:
    """One row per employee_sk: the version with the greatest ``updated_on``."""
    return employees.filter(F.col("employee_sk").isNotNull()).groupBy("employee_sk").agg(
        F.max(F.struct("updated_on", "site_id")).alias("v")
    ).select("employee_sk", F.col("v.site_id").alias("site_id"))


def active_users(users: DataFrame) -> DataFrame:
    """Logins that count for identity: ``active`` is true. Values are kept as given."""
    return users.filter(F.col("active")).select(
        "user_sk", "external_id", "active", "user_name", "employee_sk", "full_name"
    )


def linked_user(users: DataFrame) -> DataFrame:
    """Per employee, the active login with the lowest user_sk and its cleaned external id."""
    return users.filter(F.col("active") & F.col("employee_sk").isNotNull()).groupBy(
        "employee_sk"
    ).agg(F.min(F.struct("user_sk", "external_id")).alias("u")).select(
        "employee_sk",
        F.col("u.user_sk").alias("user_sk"),
        clean_text(F.col("u.external_id")).alias("external_id"),
    )


def employees_with_identity(employees: DataFrame, users: DataFrame) -> DataFrame:
    """Current employee version with site, linked active user and both agent identities.

    ``site_agent`` (``<site>_<employee>``) is the agent in site identity mode,
    ``external_id`` in external mode.
    """
    return current_employees(employees).join(linked_user(users), "employee_sk", "left").select(
        "employee_sk",
        "site_id",
        "user_sk",
        "external_id",
        F.when(
            F.col("site_id").isNotNull(),
            F.concat("site_id", F.lit("_"), "employee_sk"),
        ).alias("site_agent"),
    )


def employee_user_conflicts(employees: DataFrame, users: DataFrame) -> DataFrame:
    """Employees whose identity is missing or ambiguous, with the reason."""
    logins = users.filter(F.col("active") & F.col("employee_sk").isNotNull()).groupBy(
        "employee_sk"
    ).agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_distinct(clean_text("external_id")).alias("usable_ids"),
    )
    found = employees.select("employee_sk").filter(F.col("employee_sk").isNotNull()).distinct()
    joined = found.join(logins, "employee_sk", "left").select(
        "employee_sk",
        F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
        F.coalesce("usable_ids", F.lit(0)).cast("bigint").alias("usable_ids"),
    )
    issue = (
        F.when(F.col("active_users") == 0, "no_user")
        .when(F.col("active_users") > 1, "several_users")
        .when(F.col("usable_ids") == 0, "no_external_id")
    )
    return joined.withColumn("issue", issue).filter(F.col("issue").isNotNull())
