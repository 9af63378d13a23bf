"""shiftlens: workforce attendance and schedule-adherence analytics on Spark.

The package turns workforce-management schedules, agent activity and raw
service replies into typed DataFrames, builds daily rosters, judges every
shift on time, tardy or absent, totals the seconds spent in and out of
adherence, and keeps both fact tables current with keyed merges, date-range
backfills and Structured Streaming.

Layout:

* ``sources``   -- table readers, reply intake, XML flattening, request fetch
* ``functions`` -- Column helpers: timestamp parsing, keys, text cleaning
* ``operators`` -- DataFrame -> DataFrame building blocks (roster, adherence,
  attendance, control, audits)
* ``plans``     -- keyed merge writer and the end-to-end jobs
* ``streaming`` -- Structured Streaming versions of the refresh loops
"""

from shiftlens.config import EngineConfig

__all__ = ["EngineConfig"]
