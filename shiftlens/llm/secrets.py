"""Find credentials in whole texts with the help of a trigram index.

A pattern that contains literal text can only match where the trigrams of that text occur. They are
derived from each pattern as alternatives, each a set of trigrams that must all be present. Posting
lists tell which documents hold which trigrams; intersecting them leaves the candidates of the patterns.
Only these are searched, and few others: the texts stay where they are and learn from a small table of
hashed keys whether they may be candidates. Patterns without a mandatory trigram are searched for in
every text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.lookup import Held, fresh_name
from shiftlens.llm.spans import Rule, count_kind, find_spans, written
from shiftlens.session import materialize

BASE_RULES = (
    Rule(
        "assign",
        r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        keep=lambda value: F.length(value) >= 12,
        part=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Formats that name their issuer or purpose.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
_GAP = "\0"


def _literals(nodes) -> list[str]:
    """What a pattern can match, with a gap wherever the text is not fixed."""
    out = [""]
    for kind, value in nodes:
        kind = str(kind)
        if kind == "LITERAL":
            part = [chr(value)]
        elif kind == "SUBPATTERN":
            part = _literals(value[3])
        elif kind == "BRANCH":
            part = [x for branch in value[1] for x in _literals(branch)]
        elif kind == "IN" and len(value) <= 8 and all(str(k) == "LITERAL" for k, _ in value):
            part = [chr(x) for _, x in value]
        elif kind == "MAX_REPEAT" and value[:2] == (0, 1):
            part = ["", *_literals(value[2])]
        elif kind == "MAX_REPEAT" and value[0] > 0:
            part = [x + _GAP for x in _literals(value[2])]
        else:
            part = [_GAP]
        out = [a + b for a in out for b in part]
        if len(out) > 64:
            out = list({a[: a.find(_GAP)] + _GAP if _GAP in a else a for a in out})
    return out


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives of lower-case trigrams, one of which a matching text holds in full; none if all match."""
    query = set()
    for text in _literals(re._parser.parse(pattern)):
        runs = text.lower().split(_GAP)
        query.add(frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2)))
    return [] if frozenset() in query else sorted(sorted(q) for q in query if not any(other < q for other in query))


def trigram_postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Inverted index (``trigram``, ``doc_id``) over the lower-case form of whole texts."""
    known = F.array(*map(F.lit, trigrams))
    # The lambda variable holds the lower-case text, which is so made once and not for each trigram.
    held = F.transform(F.array(F.lower("text")), lambda text: F.filter(known, lambda t: F.contains(text, t)))
    return docs.select("doc_id", F.explode(held[0]).alias("trigram"))


def _is_candidate(held: Column, query: list[list[str]]) -> Column:
    whole = F.lit(False)
    for needed in query:
        whole = whole | (F.size(F.array_except(F.array(*map(F.lit, needed)), held)) == 0)
    return whole


def scan_secrets(docs: DataFrame, base: Sequence[Rule] = BASE_RULES, more: Sequence[Rule] = FORMAT_RULES) -> DataFrame:
    """``docs`` with ``base_spans`` and ``secret_spans`` (those of all rules), which replace columns so named.

    A null text counts as empty. Repeated rows each get their spans.
    """
    rules = [*base, *more]
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    trigrams = sorted({t for query in queries.values() for needed in query for t in needed})
    postings = materialize(trigram_postings(docs, trigrams), "trigram-postings")
    # A document holds each trigram of the rules once at most, however long it is.
    held = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    wanted = reduce(or_, [_is_candidate(F.col("held"), query) for query in queries.values() if query], F.lit(False))
    mark = fresh_name(docs, "candidate")
    marked = Held.by(held.filter(wanted), F.xxhash64("doc_id")).mark(docs, F.xxhash64("doc_id"), mark)

    def guarded(rule: Rule) -> Rule:
        if not queries[rule.kind]:
            return rule
        return Rule(rule.kind, rule.pattern, rule.keep, rule.part, lambda text: F.col(mark))

    base_spans = find_spans(F.col("text"), [guarded(r) for r in base])
    more_spans = find_spans(F.col("text"), [guarded(r) for r in more], len(base))
    found = marked.withColumn("base_spans", base_spans)
    found = found.withColumn("secret_spans", F.array_sort(F.concat("base_spans", more_spans)))
    return found.drop(mark)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the credentials in every document."""
    found = scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    counts = [count_kind(F.col("base_spans"), r.kind).alias(f"n_{r.kind}") for r in BASE_RULES]
    base = F.sha2(written(F.col("base_spans")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, written(F.col("secret_spans")).alias("spans"))
