"""Find the spans of a text that match patterns, with DataFrame functions alone.

Offsets count code points, and ends are exclusive. Patterns are Java regular expressions; matches of
one kind are leftmost and do not overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,kind_order:int,stop:int,kind:string>"


@dataclass(frozen=True)
class Rule:
    """A kind of span.

    ``keep`` gets the group ``part`` of a match and says whether the match counts. Texts for which
    ``present``, a cheaper test than the pattern, is false are not searched.
    """

    kind: str
    pattern: str
    keep: Callable[[Column], Column] = lambda match: F.lit(True)
    part: int = 0
    present: Callable[[Column], Column] = lambda text: F.lit(True)


def nothing() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def matches(text: Column, pattern: Column, kind: str, order: int, keep=Rule.keep, part: int = 0) -> Column:
    """Array of the spans of one kind; their offsets add up the lengths of the matches and of the gaps."""
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, part).alias("part"),
    )
    begin = F.struct(F.lit(0).alias("at"), nothing().alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        stop = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(order).alias("kind_order"), stop.alias("stop"), F.lit(kind).alias("kind")
        )
        kept = piece["match"].isNotNull() & keep(piece["part"])
        spans = F.when(kept, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(stop.alias("at"), spans.alias("spans"))

    return F.aggregate(found, begin, step, lambda state: state["spans"])


def find_spans(text: Column, rules: Sequence[Rule], first_order: int = 0) -> Column:
    """All rules' spans in order of start, then of the rules; null counts as empty text."""
    text = F.coalesce(text, F.lit(""))
    found = [
        F.when(r.present(text) & text.rlike(r.pattern), matches(text, F.lit(r.pattern), r.kind, i, r.keep, r.part))
        .otherwise(nothing())
        for i, r in enumerate(rules, first_order)
    ]
    return F.array_sort(F.concat(*found))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")
