"""Perspective resolution and request-style scoping of schedule spans."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.functions import ntz_literal


def resolve_perspective(perspective_states: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per perspective code: the perspective in document order and its default state.

    The perspective is the code's row with the lowest ``perspective_pos``; its
    default state is the ``is_default`` state with the highest ``state_pos``.
    A perspective without a default state is not runnable. ``by`` names columns within whose values the
    states are resolved on their own, such as the site that reported them.
    """
    chosen = perspective_states.filter(F.col("code").isNotNull()).groupBy(*by, "code").agg(
        F.min(F.struct("perspective_pos", "perspective_sk")).alias("p")
    ).select(*by, "code", F.col("p.perspective_sk").alias("perspective_sk"))
    defaults = perspective_states.filter(F.col("is_default")).groupBy(*by, "perspective_sk").agg(
        F.max(F.struct("state_pos", "state_sk")).alias("d")
    ).select(*by, "perspective_sk", F.col("d.state_sk").alias("default_state_sk"))
    return chosen.join(defaults, [*by, "perspective_sk"], "left").select(
        *by,
        "code",
        "perspective_sk",
        "default_state_sk",
        F.col("default_state_sk").isNotNull().alias("runnable"),
    )


def spans_in_scope(
    schedule_spans: DataFrame,
    resolved: DataFrame,
    code: str,
    range_start: datetime,
    range_end: datetime,
) -> DataFrame:
    """Schedule spans of one perspective code overlapping ``[range_start, range_end)``."""
    persp = resolved.filter(F.col("code") == F.lit(code)).select("perspective_sk")
    lo = ntz_literal(range_start)
    hi = ntz_literal(range_end)
    return schedule_spans.filter((F.col("start") < hi) & (F.col("stop") > lo)).join(
        persp, "perspective_sk", "left_semi"
    ).select(*schedule_spans.columns)
