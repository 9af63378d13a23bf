"""Column helpers shared by every operator."""

from shiftlens.functions.columns import (
    adherence_key,
    attendance_key,
    clean_text,
    cutoff,
    day_end,
    day_start,
    epoch_micros,
    from_epoch_micros,
    minutes_between,
    mmddyy,
    ntz_literal,
    parse_bool,
    parse_date,
    parse_ts,
    span_seconds,
    trunc_hour,
    week_start,
)

__all__ = [
    "adherence_key",
    "attendance_key",
    "clean_text",
    "cutoff",
    "day_end",
    "day_start",
    "epoch_micros",
    "from_epoch_micros",
    "minutes_between",
    "mmddyy",
    "ntz_literal",
    "parse_bool",
    "parse_date",
    "parse_ts",
    "span_seconds",
    "trunc_hour",
    "week_start",
]
