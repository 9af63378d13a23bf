"""Repair of conversations against a search through all edits."""

import hashlib
import random
import re
from itertools import groupby

import pytest

from shiftlens.llm.conversations import conversation_digests, repair_conversations


def plain(turns):
    """Counts, and the cheapest audit by trying every edit at every place, for turns in order."""
    seen, faults = set(), []
    for _, role, text in turns:
        faults.append(0 if not text.strip(" \t\n\v\f\r") else 1 if (role, text) in seen else 2 if text.strip()[-1] not in ".!?" else 3)
        seen.add((role, text))
    open_ways = {(0, "", ""): (0, "", ())}
    best = None
    while open_ways:
        key = min(open_ways, key=lambda k: open_ways[k][:2])
        cost, audit, kept = open_ways.pop(key)
        if best is not None and cost > best[0]:
            break
        at, roles, _ = key
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, audit, kept), (cost, audit, kept))
        ways = []
        if len(roles) < len(turns) + 3:
            ways += [(at, roles + r[0], cost + 3, audit + "I", (*kept, f"{r}:")) for r in ("user", "assistant")]
        if at < len(turns):
            _, role, text = turns[at]
            ways.append((at + 1, roles, cost + 4, audit + "D", kept))
            if faults[at] > 1:
                more = 3 if faults[at] == 2 else 0
                ways.append((at + 1, roles + role[:1], cost + more, audit + "K", (*kept, f"{role}:{text}")))
                ways += [(at + 1, roles + r[0], cost + 3 + more, audit + "R", (*kept, f"{r}:{text}")) for r in ("user", "assistant")]
        for at, roles, cost, audit, kept in ways:
            if re.fullmatch("s?(ua)*u?", roles):
                open_ways[at, roles, audit] = cost, audit, kept
    numbers = {t for t, *_ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [r[:1] for _, r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    text = hashlib.sha256("\n".join(best[2]).encode()).hexdigest()
    return gaps, *(faults.count(i) for i in range(3)), illegal, best[0], best[1], text


@pytest.mark.parametrize("most_turns", [1000, 2])
def test_repair(spark, most_turns):
    # Conversations made up for the test.
    rng = random.Random(5)
    rows = [(i, None if rng.random() < 0.1 else rng.randrange(6), rng.choice(["system", "user", "assistant", "user", "assistant", None]),
             rng.choice(["Made up.", "Cut off", "Yes! \n", "", None, "So?"])) for i in range(60) for _ in range(rng.randrange(1, 6))]
    rows += [(100, i, ["user", "assistant"][i % 2], f"Turn {i}.") for i in range(300)] + [(None, 1, "user", "Hm.")]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, piece int").repartition(5)
    got = conversation_digests(repair_conversations(turns, most_turns)).collect()
    blanks = [(i, t, r or " ", " " if x is None else x) for i, t, r, x in rows if i != 100]
    order = sorted(blanks, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, *r[2:]))
    want = {i: plain([r[1:] for r in part]) for i, part in groupby(order, lambda r: r[0])}
    found = {r.conv_id: tuple(r)[1:] for r in got}
    assert found.pop(100)[:7] == (0, 0, 0, 0, 0, 0, "K" * 300)
    assert found == want and len(got) == len(want) + 1
    assert repair_conversations(turns.limit(0)).count() == 0
