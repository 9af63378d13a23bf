"""Plain Python statements of the base span rules, to compare results with."""

import hashlib
import re

SECRETS = {
    "assign": (
        r"((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"
        r"|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        lambda m: len(m[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


def _digits(m):
    return re.sub("[^0-9]", "", m[0])


def _luhn(m):
    total = 0
    for i, c in enumerate(reversed(_digits(m))):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(_digits(m)) <= 19 and _luhn(m)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(_digits(m)) <= 15),
}


def expected(text, rules):
    """Counts by kind, then the hash of the written spans."""
    spans = sorted(
        (m.start(), order, f"{kind}:{m.start()}:{m.end()}", kind)
        for order, (kind, (pattern, keep)) in enumerate(rules.items())
        for m in re.finditer(pattern, text or "")
        if keep(m)
    )
    counts = [sum(s[3] == kind for s in spans) for kind in rules]
    return (*counts, hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest())
