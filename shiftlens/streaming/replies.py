"""Validate and land service replies as they arrive.

Each batch files its replies, the quarantine and the flattened rows of every endpoint under the batch id, so a
batch replayed after a restart replaces its own output and no reply is landed twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shiftlens.config import DEFAULT, EngineConfig
from shiftlens.session import new_run_dir
from shiftlens.sources.staging import ReplyStaging
from shiftlens.streaming.common import read_table_feed, run_available


def stream_reply_intake(
    spark: SparkSession,
    tables_dir: str,
    config: EngineConfig = DEFAULT,
    root: str | None = None,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Consume replies as a stream; return the classification of every reply landed."""
    root = root or new_run_dir(spark, "stream-replies")
    staging = ReplyStaging(spark, root)
    feed = feed if feed is not None else read_table_feed(spark, tables_dir, "wfm_replies")
    run_available(feed.writeStream.foreachBatch(staging.land), os.path.join(root, "checkpoint"))
    return staging.read("replies").select("request_id", "site_id", "endpoint", "run_date", "status", "root")
