"""Which feeds of a site and run date arrived, and so which days can be processed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SITE_DAY = ["site_id", "run_date"]
# What the facts of a day rest on.
REQUIRED = ("Perspectives", "Employees", "Summaries", "TimePeriodResolution", "ContainerSpans")


def feed_ledger(classified: DataFrame) -> DataFrame:
    """Usable and failed replies per site, run date and endpoint, and when the last usable one was fetched."""
    ok = F.col("status") == "ok"
    return classified.groupBy(*SITE_DAY, "endpoint").agg(
        F.count_if(ok).alias("usable"),
        F.count_if(~ok).alias("failed"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("last_usable"),
    )


def ready_days(ledger: DataFrame) -> DataFrame:
    """Sites and run dates for which every required feed has a usable reply."""
    usable = ledger.filter(F.col("endpoint").isin(*REQUIRED) & (F.col("usable") > 0))
    days = usable.groupBy(*SITE_DAY).agg(F.count_distinct("endpoint").alias("feeds"))
    return days.filter(F.col("feeds") == len(REQUIRED)).select(*SITE_DAY)


def failed_days(ledger: DataFrame) -> DataFrame:
    """Sites and run dates for which a required feed was asked for and only failed.

    A day that the ledger does not know is not among them, so tables delivered without replies are processed whole.
    """
    return ledger.filter(F.col("endpoint").isin(*REQUIRED) & (F.col("usable") == 0)).select(*SITE_DAY).distinct()
