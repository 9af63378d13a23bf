"""Repair the structure of conversations: turns that are blank, repeated, cut off, or out of order.

The roles of a conversation follow a grammar: nothing at all, or a user and an assistant turn, once or more
often, with or without a system turn in front. A generalised LR parser reads the turns. It keeps several
stack tops at a time, one for each way to mend what was read so far by keeping a turn, giving it the
role that fits, deleting it or inserting an empty one. Where two ways arrive at the same top, the
cheaper one stays; of equally cheap ones, that with the smaller audit. The grammar nests nothing, so the top
says all about a stack that matters for what follows.

Conversations are read in pieces of bounded size, each from every stack top that may come before it. A
second pass then goes through the pieces' results alone, which says how each piece has to be mended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.session import materialize

# Stack tops: nothing read, system read, user read, assistant read; and where each role leads from there.
START, ACCEPTED = 0, (0, 3)
GOTO = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
# How many turns to insert to get from one top to another.
INSERTED = {(0, 2): 1, (0, 3): 2, (1, 2): 1, (1, 3): 2, (2, 3): 1, (3, 2): 1}
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
FAULTS = ("blank", "duplicate", "truncated", "illegal")
_SPACE = " \t\n\v\f\r"

Way = tuple[int, str]  # cost and audit

_TURN = pa.struct([("role", pa.string()), ("text", pa.string()), ("fault", pa.string())])
_PATH = pa.struct([("top", pa.int32()), ("next", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
_COUNTS = [(name, pa.int64()) for name in FAULTS]
_PLACE = [("first_turn", pa.int64()), ("last_turn", pa.int64()), ("turns_seen", pa.int64())]


def in_batches(rows: Iterable[dict], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def as_rows(batches: Iterable[pa.RecordBatch], size: int = 500) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield from batch.slice(start, size).to_pylist()


def with_insertions(tops: dict[int, Way]) -> Iterator[tuple[int, Way]]:
    """All tops that can be reached without reading a turn."""
    for top, (cost, audit) in tops.items():
        yield top, (cost, audit)
        for (old, new), n in INSERTED.items():
            if old == top:
                yield new, (cost + n * INSERT, audit + "I" * n)


def read_turns(turns: list[dict], start: int) -> dict[int, Way]:
    """The best way from a stack top to each top after some turns; it may begin with insertions."""
    tops = {start: (0, "")}
    for turn in turns:
        ways: dict[int, Way] = {}

        def arrive(top: int, cost: int, audit: str) -> None:
            if top not in ways or (cost, audit) < ways[top]:
                ways[top] = cost, audit

        extra = TRUNCATED if turn["fault"] == "truncated" else 0
        for top, (cost, audit) in with_insertions(tops):
            arrive(top, cost + DELETE, audit + "D")
            if turn["fault"] in ("blank", "duplicate"):
                continue
            if (top, turn["role"][:1]) in GOTO:
                arrive(GOTO[top, turn["role"][:1]], cost + extra, audit + "K")
            for role in ROLES:
                if (top, role) in GOTO:
                    arrive(GOTO[top, role], cost + REROLE + extra, audit + "R")
        tops = ways
    return tops


def apply_audit(turns: list[dict], audit: str, top: int) -> Iterator[dict]:
    """The turns that an audit leaves, from a stack top on."""
    source = iter(turns)
    for edit in audit:
        turn = {"role": "", "text": ""} if edit == "I" else next(source)
        if edit == "D":
            continue
        role = turn["role"] if edit == "K" else next(name for r, name in ROLES.items() if (top, r) in GOTO)
        top = GOTO[top, role[:1]]
        yield {"role": role, "text": turn["text"]}


def cut_pieces(rows: Iterable[dict], most_turns: int, most_chars: int) -> Iterator[tuple[dict, tuple[int, ...]]]:
    """Pieces of conversations, whose turns come in order, and the tops that each may begin from."""
    for number, (conv_id, turns) in enumerate(groupby(rows, lambda row: row["conv_id"])):
        # Only the first conversation of a task may have begun in another.
        starts = (START,) if number else (0, 1, 2, 3)
        before: dict | None = None
        piece: dict = {}
        for row in turns:
            if not piece:
                piece = {"conv_id": conv_id, "turns": [], "turns_seen": 0, "first_turn": None, "last_turn": None}
                piece |= dict.fromkeys(FAULTS, 0)
                chars = 0
            text = row["text"].strip(_SPACE)
            again = row["again"] or (before and all(row[c] == before[c] for c in ("turn", "role", "text")))
            fault = "blank" if not text else "duplicate" if again else None if text[-1] in ".!?" else "truncated"
            if fault:
                piece[fault] += 1
            if piece["turns"] and piece["turns"][-1]["role"][:1] + row["role"][:1] not in ("su", "ua", "au"):
                piece["illegal"] += 1
            if row["turn"] is not None:
                piece["turns_seen"] += row["turn"] != piece["last_turn"]
                piece["last_turn"] = row["turn"]
                if piece["first_turn"] is None:
                    piece["first_turn"] = row["turn"]
            piece["turns"].append({"role": row["role"], "text": row["text"], "fault": fault})
            chars += len(row["text"])
            before = row
            if len(piece["turns"]) >= most_turns or chars >= most_chars:
                yield piece, starts
                starts, piece = (0, 1, 2, 3), {}
        if piece:
            yield piece, starts


def choose_paths(pieces: list[dict]) -> Iterator[dict]:
    """The path to take through each piece of a conversation, with the counts of the whole conversation."""
    # Audits up to a piece consist of as many turns and end with one, so none is the beginning of another.
    # Their order is therefore that of all longer ones, and a rank can stand for them.
    tops, steps = {START: (0, 0)}, []
    for piece in pieces:
        ways: dict[int, tuple] = {}
        for path in piece["paths"]:
            if path["top"] in tops:
                cost, rank = tops[path["top"]]
                way = cost + path["cost"], rank, path["audit"], path["top"]
                ways[path["next"]] = min(ways.get(path["next"], way), way)
        ranks = {audit: i for i, audit in enumerate(sorted({way[1:3] for way in ways.values()}))}
        tops = {top: (way[0], ranks[way[1:3]]) for top, way in ways.items()}
        steps.append({top: way[3] for top, way in ways.items()})
    cost, _, insertions, top = min(
        (cost + n * INSERT, rank, n, top)
        for top, (cost, rank) in tops.items()
        for n in [0 if top in ACCEPTED else INSERTED[top, 3]]
    )
    counts = {name: sum(piece[name] for piece in pieces) for name in FAULTS} | {"cost": cost, "gaps": 0}
    joints = [a["last_role"] + b["first_role"] for a, b in zip(pieces, pieces[1:])]
    counts["illegal"] += sum(joint not in ("su", "ua", "au") for joint in joints)
    dated = [piece for piece in pieces if piece["turns_seen"]]
    if dated:
        seen = sum(p["turns_seen"] for p in dated) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(dated, dated[1:]))
        counts["gaps"] = dated[-1]["last_turn"] - dated[0]["first_turn"] + 1 - seen
    for piece, step in zip(reversed(pieces), reversed(steps)):
        yield {"piece": piece["piece"], "top": step[top], "next": top, "insertions": insertions, **counts}
        top, insertions = step[top], 0


def repair_conversations(turns: DataFrame, most_turns: int = 1000, most_chars: int = 1 << 20) -> DataFrame:
    """Conversations with their ``repaired`` turns, in pieces of at most about ``most_turns`` and ``most_chars``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text counts as a blank, other
    columns are ignored. Turns go by number, null first, then by role and text. The first letter of a
    role, s, u or a, says what it is. The first fault of a turn counts: ``blank`` without any but white space;
    ``duplicate`` if role and text stood earlier in the conversation; ``truncated`` if it does not end with a
    full stop, exclamation or question mark. Blank turns and duplicates are deleted.

    The pieces of a conversation follow each other by ``piece``. Each has its ``audit``: a letter for each
    turn kept (K), with a new role (R), deleted (D) or inserted (I). The numbers of faults, of
    ``illegal`` neighbours and of ``gaps`` in the turn numbers, and the ``cost`` are those of the whole conversation.
    """
    blank = F.lit(" ")
    turns = turns.select("conv_id", F.col("turn").cast("long"), *(F.coalesce(c, blank).alias(c) for c in ("role", "text")))
    turns = turns.withColumn("same", F.xxhash64("role", "text"))
    first = turns.groupBy("conv_id", "same").agg(F.min(F.struct("turn")).alias("first"), F.max(F.struct("turn")).alias("last"))
    first = first.filter("first < last").select(F.col("conv_id").alias("id"), F.col("same").alias("hash"), "first")
    found = turns.join(first, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("same") == F.col("hash")), "left")
    again = F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("again")
    order = ["conv_id", "turn", "role", "text"]
    found = found.select(*order, again).repartitionByRange(*order).sortWithinPartitions(*order)

    id_type = turns.limit(0).select("conv_id").toArrow().schema.field(0).type
    read = pa.schema(
        [("conv_id", id_type), ("piece", pa.int64()), ("first_role", pa.string()), ("last_role", pa.string())]
        + [*_COUNTS, *_PLACE, ("turns", pa.list_(_TURN)), ("paths", pa.list_(_PATH))]
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parsed() -> Iterator[dict]:
            task = TaskContext.get().partitionId() << 40
            for number, (piece, starts) in enumerate(cut_pieces(as_rows(batches), most_turns, most_chars)):
                paths = [(top, to, *way) for top in starts for to, way in read_turns(piece["turns"], top).items()]
                piece["paths"] = [dict(zip(("top", "next", "cost", "audit"), path)) for path in paths]
                ends = {"first_role": piece["turns"][0]["role"][:1], "last_role": piece["turns"][-1]["role"][:1]}
                yield piece | ends | {"piece": task + number}

        yield from in_batches(parsed(), read, 50)

    pieces = materialize(found.mapInArrow(parse, _spark_schema(turns, read)), "conversation-pieces")
    chosen = pa.schema(
        [("piece", pa.int64()), ("top", pa.int32()), ("next", pa.int32()), ("insertions", pa.int32())]
        + [*_COUNTS, ("cost", pa.int64()), ("gaps", pa.int64())]
    )

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = groupby(as_rows(batches), lambda row: row["conv_id"])
        yield from in_batches((row for _, parts in whole for row in choose_paths(list(parts))), chosen)

    by_conversation = pieces.drop("turns").repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    paths = materialize(by_conversation.mapInArrow(choose, _spark_schema(turns, chosen)), "conversation-paths")

    @F.arrow_udf("audit string, repaired array<struct<role: string, text: string>>")
    def mend(turns: pa.Array, audits: pa.Array, tops: pa.Array) -> pa.Array:
        rows = zip(turns, audits.to_pylist(), tops.to_pylist())
        out = [{"audit": audit, "repaired": list(apply_audit(turn.as_py(), audit, top))} for turn, audit, top in rows]
        repaired = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.array(out, pa.struct([("audit", pa.string()), ("repaired", repaired)]))

    taken = F.filter("paths", lambda p: (p["top"] == F.col("top")) & (p["next"] == F.col("next")))[0]["audit"]
    audit = F.concat(taken, F.repeat(F.lit("I"), F.col("insertions")))
    joined = pieces.select("conv_id", "piece", "turns", "paths").join(paths, "piece")
    mended = joined.withColumn("mended", mend("turns", audit, "top"))
    return mended.select("conv_id", "piece", "gaps", *FAULTS, "cost", "mended.*")


def _spark_schema(turns: DataFrame, schema: pa.Schema):
    return turns.sparkSession.createDataFrame(schema.empty_table()).schema


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its counts, the whole ``audit`` and the SHA-256 of its repaired text.

    The text has a line ``role:text`` for each turn. A digest needs it in order, so a conversation's
    pieces pass through one task, one at a time.
    """
    counts = ["gaps", *FAULTS, "cost"]
    out = pa.schema(
        [("conv_id", repaired.limit(0).select("conv_id").toArrow().schema.field(0).type)]
        + [(name, pa.int64()) for name in counts]
        + [("audit", pa.string()), ("repaired_sha256", pa.string())]
    )
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    text = repaired.select("conv_id", "piece", *counts, "audit", F.when(F.size(lines) > 0, F.array_join(lines, "\n")).alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[dict]:
            for conv_id, pieces in groupby(as_rows(batches, 50), lambda row: row["conv_id"]):
                found, audits, joint = hashlib.sha256(), [], b""
                for row in pieces:
                    audits.append(row["audit"])
                    if row["text"] is not None:
                        found.update(joint + row["text"].encode())
                        joint = b"\n"
                yield {name: row[name] for name in counts} | {
                    "conv_id": conv_id,
                    "audit": "".join(audits),
                    "repaired_sha256": found.hexdigest(),
                }

        yield from in_batches(digests(), out)

    ordered = text.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return ordered.mapInArrow(digest, _spark_schema(repaired, out))
