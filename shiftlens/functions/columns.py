"""Built-in Column expressions for parsing, formatting and keys.

All helpers return JVM-side expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading "date, T or blank, clock time, optional fraction" of an ISO-8601
# timestamp; any zone designator after it is dropped and the clock time kept.
_TS_PREFIX = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)"
_DATE_ONLY = r"^(\d{4}-\d{2}-\d{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Strip outer white space (spaces, tabs, newlines); empty text becomes null."""
    stripped = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when(stripped != "", stripped)


def parse_ts(c) -> Column:
    """Text to ``timestamp_ntz``.

    Accepts ``T`` or a blank between date and time, fractional seconds and a
    trailing ``Z`` or offset (dropped, clock time kept). Anything else is null.
    """
    text = clean_text(c)
    day = F.regexp_extract(text, _TS_PREFIX, 1)
    clock = F.regexp_extract(text, _TS_PREFIX, 2)
    return F.when(day != "", F.concat(day, F.lit(" "), clock)).try_cast("timestamp_ntz")


def parse_date(c) -> Column:
    """Text ``yyyy-MM-dd`` to ``date``; anything else is null."""
    text = clean_text(c)
    day = F.regexp_extract(text, _DATE_ONLY, 1)
    return F.when(day != "", day).try_cast("date")


def parse_bool(c) -> Column:
    """``'true'`` / ``'false'`` (any case, trimmed) to boolean, else null."""
    text = F.lower(clean_text(c))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal for a naive ``datetime``, independent of any time zone.

    ``F.lit(datetime)`` builds a zoned timestamp from the Python process's
    zone and converting it depends on the session zone; going through text
    does not.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


_EPOCH = "1970-01-01 00:00:00"


def epoch_micros(c) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a ``timestamp_ntz``, zone-independent."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _col(c))


def from_epoch_micros(c) -> Column:
    """Inverse of ``epoch_micros``."""
    return F.timestamp_add("MICROSECOND", _col(c), F.lit(_EPOCH).cast("timestamp_ntz"))


def trunc_hour(c) -> Column:
    """A ``timestamp_ntz`` truncated to the hour, zone-independent (unlike ``date_trunc``)."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def day_start(d) -> Column:
    """Midnight at the start of a date, as ``timestamp_ntz``."""
    return _col(d).cast("timestamp_ntz")


def cutoff(run_date, as_of: datetime | None = None) -> Column:
    """Up to when a run date is judged: its end or, in a live run, ``as_of`` if that comes first."""
    return day_end(run_date) if as_of is None else F.least(ntz_literal(as_of), day_end(run_date))


def day_end(d) -> Column:
    """``23:59:59`` of a date, the cutoff of a replayed day."""
    return F.timestamp_add("SECOND", F.lit(86399), day_start(d))


def span_seconds(start, stop) -> Column:
    """Whole seconds from start to stop, truncated toward zero per span."""
    return F.timestamp_diff("SECOND", _col(start), _col(stop))


def minutes_between(start, stop) -> Column:
    """Whole minutes from start to stop, truncated toward zero."""
    return F.timestamp_diff("MINUTE", _col(start), _col(stop))


def mmddyy(d) -> Column:
    return F.date_format(_col(d), "MMddyy")


def week_start(d) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(F.next_day(_col(d), "Mon"), 7)


def adherence_key(agent, run_date, nominal_date, campaign: str) -> Column:
    """``<agent>_<run MMddyy>_<nominal MMddyy>_<campaign>_0``."""
    return F.concat(
        _col(agent), F.lit("_"), mmddyy(run_date), F.lit("_"), mmddyy(nominal_date),
        F.lit(f"_{campaign}_0"),
    )


def attendance_key(agent, nominal_date, campaign: str) -> Column:
    """``<agent>_<nominal MMddyy>_<campaign>_0``."""
    return F.concat(_col(agent), F.lit("_"), mmddyy(nominal_date), F.lit(f"_{campaign}_0"))
