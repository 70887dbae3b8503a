"""Repair the structure of conversations with the cheapest edits.

A repaired conversation is an optional system turn and then pairs of a user and an assistant turn.
Rows are kept, given another role or deleted, and empty turns are inserted.  The cheapest edits are
a shortest path (Viterbi) over four states: nothing yet, after the system turn, after a user turn,
after an assistant turn.

A conversation may be very long, so it is cut into chunks that work in parallel.  Each chunk walks
its rows backward from a speculative vector of the costs that may follow it, one for each state.
A fix-up pass then goes from the last chunk to the first with the true vectors.  It walks a chunk's
rows again only until the true vector differs from the speculative one by a constant; from there on
both lead to the same edits.  With the true costs stitched together, all chunks trace their edits in
parallel, from each state they may be entered in, and the last step follows the right ones.
Chunks hold one byte for each row; texts are shuffled once, for the result.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5       # costs; the last is that of a truncated row that stays
STATES = START, SYSTEM, USER, ASSISTANT = range(4)
WANTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}    # the state after the next role of a pair
NAMES = {USER: "user", ASSISTANT: "assistant"}
FAULTS = ("", "truncated", "duplicate", "blank")       # rows with the last two have to go
TURNS_PER_CHUNK = 4096
END = (0, 2 * INSERT, INSERT, 0)                       # costs from each state after the last row
Vector = tuple[int, int, int, int]


def _steps(state: int, code: int, after: Vector) -> Iterator[tuple[str, int, int]]:
    """What can be done with a row in a state: edit, cost of it and of all that follows, next state.

    ``code`` is the row's role (a state, or ``START`` for any other role) plus four times its fault.
    """
    role, fault = code % 4, code // 4
    yield "D", DELETE + after[state], state
    if fault < 2:
        stays, wanted = fault * TRUNCATED, WANTED[state]
        if role == wanted or (state, role) == (START, SYSTEM):
            yield "K", stays + after[role], role
        yield "R", RELABEL + stays + after[wanted], wanted


@lru_cache(maxsize=1 << 16)
def _before(code: int, after: Vector) -> tuple[Vector, int]:
    """Costs before a row from those after it, less the smallest one, which comes second."""
    costs = [min(cost for _, cost, _ in _steps(state, code, after)) for state in STATES]
    for _ in STATES:                                   # turns may be inserted first
        costs = [min(cost, INSERT + costs[WANTED[state]]) for state, cost in enumerate(costs)]
    least = min(costs)
    return tuple(cost - least for cost in costs), least


def walk_back(codes: bytes, after: Vector) -> Vector:
    """Costs before a chunk, up to a constant."""
    for code in reversed(codes):
        after, _ = _before(code, after)
    return after


def fix_up(codes: bytes, after: Vector, start: Vector) -> Vector:
    """Costs before a chunk from the true ones after it; ``start`` is what ``END`` had led to."""
    speculative = END
    for code in reversed(codes):
        if after == speculative:                       # both are free of constants
            return start
        after, speculative = _before(code, after)[0], _before(code, speculative)[0]
    return after


def trace(codes: bytes, after: Vector, state: int, last: bool) -> tuple[str, int]:
    """The cheapest edits from a state, of equally cheap ones the first in ASCII order, and the
    state they lead to.  Insertions at the very end belong to the last chunk."""
    costs = [after]
    for code in reversed(codes):
        costs.append(_before(code, costs[-1])[0])
    edits = []
    for code in codes:
        costs.pop()
        found, state = _choose(code, costs[-1], state)
        edits.append(found)
    while last and state not in (START, ASSISTANT):
        edits.append("I")
        state = WANTED[state]
    return "".join(edits), state


@lru_cache(maxsize=1 << 16)
def _choose(code: int, after: Vector, state: int) -> tuple[str, int]:
    """Insertions before a row and its own edit, as one string, and the state after them."""
    before, least = _before(code, after)
    steps = [step for step in _steps(state, code, after) if step[1] == before[state] + least]
    if steps and steps[0][0] == "D":
        return "D", state
    if before[state] == INSERT + before[WANTED[state]]:
        edits, end = _choose(code, after, WANTED[state])
        return "I" + edits, end
    return steps[0][0], steps[0][2]


def _by_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bool, dict]]:
    """Rows in order, each with whether it is the first of its conversation (column ``conv_id``)."""
    before: object = FAULTS                            # no id
    for batch in batches:
        names = batch.schema.names
        for values in zip(*(column.to_pylist() for column in batch.columns)):
            row = dict(zip(names, values))
            yield row["conv_id"] != before, row
            before = row["conv_id"]


def _batches(rows: Iterable[dict], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _map_rows(df: DataFrame, rows_of, ddl: str) -> DataFrame:
    """``df`` mapped by a function from its rows (see ``_by_conversation``) to those of schema ``ddl``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    schema = T._parse_datatype_string(f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {ddl}")
    arrow = to_arrow_schema(schema)
    return df.mapInArrow(lambda batches: _batches(rows_of(_by_conversation(batches)), arrow), schema)


def row_codes(rows: DataFrame) -> DataFrame:
    """``conv_id, turn, role, hash, code, copies``: equal rows of a turn together, without texts.

    A row repeats an earlier one when a row with its role and text stands in an earlier turn; all
    but one of the copies within a turn repeat it too.  Both are found by counting, so a text that
    a third of all rows have is no burden to one task.
    """
    ended = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    first = F.left("role", F.lit(1))
    role = F.when(first == "s", SYSTEM).when(first == "u", USER).when(first == "a", ASSISTANT).otherwise(START)
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), 3).when(ended, 0).otherwise(1)
    counted = (rows.select("conv_id", "turn", "role", "hash", (role + 4 * fault).alias("code"))
               .groupBy("conv_id", "turn", "role", "hash", "code").agg(F.count("*").alias("copies")))
    earliest = counted.groupBy("hash").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("turns"))
    later = ~F.struct("turn").eqNullSafe(F.col("first")) & (F.col("code") < 8)
    return (counted.join(earliest.where("turns > 1"), "hash", "left")
            .withColumn("code", F.when(F.col("first").isNotNull() & later, F.col("code") % 4 + 8)
                        .otherwise(F.col("code"))).drop("first", "turns"))


ORDER = ["conv_id", "turn", "role", "hash"]


def repair_conversations(rows: DataFrame, turns_per_chunk: int = TURNS_PER_CHUNK) -> DataFrame:
    """The edits that repair each conversation: ``conv_id, turn, old_role, fault, edit, role, text``.

    ``rows`` has ``conv_id, turn, role, text``; other columns are left out.  Rows go by turn (nulls
    first), within a turn by role and a hash of their text.  The ``edit`` is K (keep), R (new
    role), D (delete; ``role`` and ``text`` are null) or I (insert; ``turn`` and ``old_role`` are null).
    Blank rows, and rows whose role and text came earlier, are deleted.  Roles count by their first
    letter.  Missing roles and texts are empty; rows without ``conv_id`` are one conversation.

    The edits of a conversation stand in order in one partition; no table, no edits.
    """
    clean = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    clean = clean.withColumn("hash", F.md5(F.to_json(F.struct("conv_id", "role", "text"))))
    block = F.floor(F.col("turn") / turns_per_chunk)

    def chunks(ordered: Iterator[tuple[bool, dict]]) -> Iterator[dict]:
        held, part = None, 0
        for new, row in ordered:
            again = bytes([row["code"] % 4 + 8 if row["code"] < 8 else row["code"]])
            codes, at = bytes([row["code"]]) + again * min(row["copies"] - 1, turns_per_chunk), turns_per_chunk
            if held and (new or row["block"] != held["block"] or len(held["codes"]) >= turns_per_chunk):
                yield held | {"start": walk_back(held["codes"], END)}
                part, held = (0 if new or row["block"] != held["block"] else part + 1), None
            if held is None:
                held = row | {"part": part, "codes": b""}
            held["codes"] += codes
            while at < row["copies"] - 1:              # very many copies fill chunks of their own
                yield held | {"start": walk_back(held["codes"], END)}
                part += 1
                held = row | {"part": part, "codes": again * min(row["copies"] - 1 - at, turns_per_chunk)}
                at += turns_per_chunk
        if held:
            yield held | {"start": walk_back(held["codes"], END)}

    place = "turn long, role string, hash string, block long, part int, codes binary"
    speculated = _map_rows(row_codes(clean).withColumn("block", block).repartition("conv_id", "block")
                           .sortWithinPartitions("conv_id", "block", "turn", "role", "hash"),
                           chunks, place + ", start array<int>")

    def fixed(ordered: Iterator[tuple[bool, dict]]) -> Iterator[dict]:
        after = END
        for new, row in ordered:
            after = END if new else after
            yield row | {"after": after, "last": new}
            after = tuple(row["start"]) if new else fix_up(row["codes"], after, tuple(row["start"]))

    stitched = _map_rows(speculated.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.desc("block"), F.desc("part")), fixed, place + ", after array<int>, last boolean")

    def traced(ordered: Iterator[tuple[bool, dict]]) -> Iterator[dict]:
        for _, row in ordered:
            found = [trace(row["codes"], tuple(row["after"]), state, row["last"]) for state in STATES]
            yield row | {"edits": [edits for edits, _ in found], "ends": [end for _, end in found]}

    # the chunks of a long conversation are traced by many tasks
    paths = _map_rows(stitched.repartition("conv_id", "block", "part"), traced,
                      place + ", edits array<string>, ends array<int>")
    both = paths.unionByName(clean, allowMissingColumns=True)

    def applied(ordered: Iterator[tuple[bool, dict]]) -> Iterator[dict]:
        state, role, edits, codes, conv_id = START, START, deque(), deque(), None

        def inserted() -> Iterator[dict]:
            nonlocal role
            while edits and edits[0] == "I":
                edits.popleft()
                role = WANTED[role]
                yield {"conv_id": conv_id, "fault": "", "edit": "I", "role": NAMES[role], "text": ""}

        for new, row in ordered:
            if new:
                yield from inserted()
                state = role = START
                conv_id = row["conv_id"]
            if row["codes"] is not None:
                edits.extend(row["edits"][state])
                codes.extend(row["codes"])
                state = row["ends"][state]
                continue
            yield from inserted()
            edit, code = edits.popleft(), codes.popleft()
            out = {"conv_id": conv_id, "turn": row["turn"], "old_role": row["role"], "fault": FAULTS[code // 4], "edit": edit}
            if edit != "D":
                role = code % 4 if edit == "K" else WANTED[role]
                out |= {"role": row["role"] if edit == "K" else NAMES[role], "text": row["text"]}
            yield out
        yield from inserted()

    return _map_rows(both.repartition("conv_id").sortWithinPartitions(*ORDER, F.col("codes").isNull(), "block", "part"),
                     applied, "turn long, old_role string, fault string, edit string, role string, text string")


def repair_report(rows: DataFrame, turns_per_chunk: int = TURNS_PER_CHUNK) -> DataFrame:
    """What ``repair_conversations`` finds and does, one row for each conversation.

    ``gaps`` counts missing turn numbers, ``blank, duplicate, truncated`` rows by their first fault,
    ``illegal`` neighbours that no repaired conversation has; ``cost`` and ``audit`` are those of the
    edits, and ``repaired_sha256`` is the digest of the repaired lines ``role:text``.
    """
    def reported(ordered: Iterator[tuple[bool, dict]]) -> Iterator[dict]:
        out: dict = {}
        for new, row in ordered:
            if new:
                if out:
                    yield _closed(out)
                out = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost", "turns"), 0)
                out |= {"conv_id": row["conv_id"], "low": None, "high": None, "before": None, "audit": [],
                        "digest": hashlib.sha256(), "lines": 0}
            edit, fault = row["edit"], row["fault"]
            out["audit"].append(edit)
            out["cost"] += {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}[edit]
            if edit != "I":
                if fault:
                    out[fault] += 1
                if fault == "truncated" and edit != "D":
                    out["cost"] += TRUNCATED
                initial = row["old_role"][:1]
                out["illegal"] += out["before"] is not None and out["before"] + initial not in ("su", "ua", "au")
                out["before"] = initial
                if row["turn"] is not None:
                    out["turns"] += row["turn"] != out["high"]
                    out["low"], out["high"] = row["turn"] if out["low"] is None else out["low"], row["turn"]
            if edit != "D":
                out["digest"].update(f"{chr(10) if out['lines'] else ''}{row['role']}:{row['text']}".encode())
                out["lines"] += 1
        if out:
            yield _closed(out)

    return _map_rows(repair_conversations(rows, turns_per_chunk), reported,
                     "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                     "repaired_sha256 string")


def _closed(out: dict) -> dict:
    gaps = 0 if out["low"] is None else out["high"] - out["low"] + 1 - out["turns"]
    return out | {"gaps": gaps, "audit": "".join(out["audit"]), "repaired_sha256": out["digest"].hexdigest()}
