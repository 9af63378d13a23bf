"""Engine parameters.

Every operator takes its parameters explicitly; ``EngineConfig`` bundles the
defaults a deployment normally runs with so jobs can be called with
``(spark, tables_dir)`` alone.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime


@dataclass(frozen=True)
class EngineConfig:
    # Minutes after shift start that still count as on time.
    grace_minutes: int = 15
    # Half-width, in minutes, of the band around shift start searched for an arrival.
    band_minutes: int = 180
    # Minutes between two adherence refreshes of the live loop.
    frequency_minutes: int = 5
    # Extra minutes of silence, beyond one refresh, that mark an outage.
    outage_slack_minutes: int = 20
    # Campaign segment written into every fact key.
    campaign: str = "XXXX"
    # Oldest replay a rerun request may ask for, in days before the processing date.
    max_rerun_days: int = 31
    # Perspective and supergroup codes that select the population.
    perspective_code: str = "CORE"
    supergroup_code: str = "CORE"
    # Perspective and default ("off") state the roster jobs read; they are what
    # resolving ``perspective_code`` yields and can be overridden per deployment.
    perspective_sk: str = "5001"
    default_state_sk: str = "7000"
    # "site" keys agents as <site>_<employee>; "external" uses the user's external id.
    identity_mode: str = "site"
    # Days either side of a run date for which schedules and memberships are read.
    schedule_margin_days: int = 2
    # Employee keys per request document sent to the adherence endpoint.
    request_chunk: int = 500
    # Processing clock of a batch replay. A live deployment passes the wall clock;
    # the default pins the clock after the last delivered day so replays are
    # reproducible.
    as_of: datetime = datetime(2026, 4, 6, 0, 10, 0)
    # A live run judges and totals only what has happened by ``as_of``; a replay takes each day to its end.
    live: bool = False
    # Business calendar covered by reports that need a spine of dates.
    calendar_start: date = date(2026, 3, 2)
    calendar_end: date = date(2026, 4, 5)
    # Relative accuracy parameter of approximate percentiles (1 / accuracy).
    percentile_accuracy: int = 10000

    @property
    def live_as_of(self) -> datetime | None:
        return self.as_of if self.live else None

    def with_(self, **changes) -> "EngineConfig":
        return replace(self, **changes)


DEFAULT = EngineConfig()
