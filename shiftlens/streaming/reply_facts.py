"""Keep attendance and adherence current from service replies as they land."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shiftlens.config import DEFAULT, EngineConfig
from shiftlens.plans.reply_facts import ReplyFacts
from shiftlens.session import new_run_dir
from shiftlens.streaming.common import read_table_feed, run_available


def stream_replies_to_facts(
    spark: SparkSession,
    tables_dir: str,
    config: EngineConfig = DEFAULT,
    root: str | None = None,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Consume replies as a stream; return the facts of every rostered shift.

    ``feed`` defaults to the tables folder's replies. Reusing ``root`` resumes from its checkpoint.
    """
    root = root or new_run_dir(spark, "stream-reply-facts")
    facts = ReplyFacts(spark, root, config)
    feed = feed if feed is not None else read_table_feed(spark, tables_dir, "cycle_replies")
    run_available(feed.writeStream.foreachBatch(facts.land), os.path.join(root, "checkpoint"))
    return facts.shifts.read()
