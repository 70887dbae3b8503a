"""Format chats of many layouts for training, with a loss mask over the assistant's words.

Chats come as records whose fields differ from source to source: lists of messages, prompts with
completions, instructions with inputs and outputs, or one row for each turn.  The nested field
paths of a record are hashed, and the hash picks a declarative mapping to turns of a role and a text.

Every turn becomes a piece of text of its own: ``<|im_start|>role``, a line end, the text and
``<|im_end|>``.  A chat is its pieces in order, so a very long one needs no single row or task.
Control strings of this and other common templates inside a text get a backslash after their last
opening bracket, and those that have backslashes there get one more; taking one out restores the text.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest

START, END = "<|im_start|>", "<|im_end|>"
# what follows the opening bracket in the control strings of common chat templates
CONTROLS = r"(?<=[<\[])(\\*)(?=\|[a-z_]+\|>|/?s>|/?INST\]|/?SYS>>)"
ESCAPED = r"(?<=[<\[])\\(?=\\*(?:\|[a-z_]+\|>|/?s>|/?INST\]|/?SYS>>))"
LOSS_ROLE = "assistant"
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """How records with some fields read as turns.

    ``turns`` names the role and the field of each turn in order; fields that belong to one turn are
    joined by an empty line.  A layout with ``each`` reads them from the items of that list instead,
    and a role that starts with ``@`` is the value of a field.
    """

    turns: tuple[tuple[str, tuple[str, ...]], ...]
    each: str = ""
    paths: frozenset[str] = field(init=False)

    def __post_init__(self) -> None:
        inside = f"{self.each}[]." if self.each else ""
        names = {name for role, fields in self.turns for name in (*fields, *([role[1:]] if role[0] == "@" else ()))}
        object.__setattr__(self, "paths", frozenset(inside + name for name in names))


def _flat(prompt: str, answer: str) -> list[Layout]:
    """Layouts of a prompt and an answer, with and without a system text."""
    turns = (("user", (prompt,)), ("assistant", (answer,)))
    return [Layout(turns), Layout((("system", ("system",)), *turns))]


LAYOUTS = [
    Layout((("@role", ("text",)),)),
    Layout((("@role", ("content",)),)),
    Layout((("@role", ("content",)),), "messages"),
    Layout((("@role", ("content.text",)),), "messages"),
    Layout((("@from", ("value",)),), "conversations"),
    Layout((("user", ("instruction", "input")), ("assistant", ("output",)))),
    *_flat("instruction", "output"), *_flat("instruction", "response"), *_flat("prompt", "completion"),
    *_flat("prompt", "response"), *_flat("question", "answer"), *_flat("data.prompt", "data.completion"),
]


def fingerprint(paths: frozenset[str]) -> str:
    """The hash of a set of nested field paths."""
    return xxh64_hexdigest("\n".join(sorted(paths)))


def field_paths(value: object, known: frozenset[str], prefix: str = "") -> set[str]:
    """The deepest paths of ``known`` in a record; ``[]`` stands for any item of a list."""
    if isinstance(value, dict):
        inner = [(f"{prefix}.{name}" if prefix else name, item) for name, item in value.items()]
    else:
        inner = [(prefix + "[]", item) for item in value] if isinstance(value, list) else []
    found = set().union(*(field_paths(item, known, path) for path, item in inner))
    return found or ({prefix} if prefix in known else set())


def _read(record: object, path: str) -> str:
    for name in path.split("."):
        record = record.get(name) if isinstance(record, dict) else None
    return "" if record is None else record if isinstance(record, str) else json.dumps(record, ensure_ascii=False)


def turns_of(record: object, layout: Layout) -> list[tuple[str, str]]:
    """Role and text of each turn of a record."""
    out = []
    for item in record[layout.each] or () if layout.each else [record]:
        for role, names in layout.turns:
            name = _read(item, role[1:]) if role[0] == "@" else role
            texts = [_read(item, path) for path in names]
            out.append((ROLES.get(name, name), texts[0] if len(texts) == 1 else "\n\n".join(filter(None, texts))))
    return out


def canonical_turns(records: DataFrame, layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """The turns of chat records: ``conv_id, turn, part, role, text, layout``.

    ``records`` has ``conv_id``, ``turn`` (the place of a record that is a part of a chat, else
    null) and ``record`` (JSON text); ``part`` is a turn's place in its record.  Fields that no
    layout names do not count.  ``layout`` is the fingerprint that picked the mapping.  A record
    that no layout fits, or that is no JSON, gives one row whose ``role`` is null, so that it can be
    counted and looked at; its ``text`` is the record.  A record with an empty list has no turns.
    """
    by_hash = {fingerprint(layout.paths): layout for layout in layouts}
    known = frozenset().union(*(layout.paths for layout in layouts))
    empty = {layout.each for layout in layouts if layout.each}
    hashes: dict[frozenset[str], str] = {}

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, rows = [], []
            for i, source in enumerate(batch.column(2).to_pylist()):
                try:
                    record = json.loads(source or "")
                except ValueError:
                    record = None
                paths = frozenset(field_paths(record, known))
                if paths not in hashes:
                    hashes[paths] = fingerprint(paths)
                layout = by_hash.get(hashes[paths])
                if layout:
                    turns = turns_of(record, layout)
                elif isinstance(record, dict) and not paths and any(record.get(name) == [] for name in empty):
                    turns = []
                else:
                    turns = [(None, source)]
                at += [i] * len(turns)
                rows += [(part, role, text, hashes[paths]) for part, (role, text) in enumerate(turns)]
            part, role, text, layout = zip(*rows) if rows else [()] * 4
            taken = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(taken), batch.column(1).take(taken), pa.array(part, pa.int32()),
                 *(pa.array(column, pa.string()) for column in (role, text, layout))],
                ["conv_id", "turn", "part", "role", "text", "layout"])

    id_type = records.schema["conv_id"].dataType.simpleString()
    return (records.select("conv_id", F.col("turn").cast("long"), F.col("record").cast("string"))
            .mapInArrow(convert, f"conv_id {id_type}, turn long, part int, role string, text string, layout string"))


def escape(text: Column) -> Column:
    """A text without control strings, from which ``unescape`` restores it."""
    return F.regexp_replace(text, CONTROLS, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "")


def write_chats(turns: DataFrame, path: str) -> None:
    """Write turns as the pieces of formatted chats: ``conv_id, turn, part, piece, loss_from, loss_chars``.

    The loss mask of a piece covers ``loss_chars`` characters after the first ``loss_from``: the
    assistant's text, or nothing.  Rows without a role are no turns and are left out.  Line ends in a
    role become spaces, as a line end closes it.
    """
    role, text = escape(F.translate("role", "\n", " ")), escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    rows = turns.where("role IS NOT NULL").select(
        "conv_id", "turn", "part", head.alias("head"), text.alias("body"), (F.col("role") == LOSS_ROLE).alias("learnt"))
    (rows.select("conv_id", "turn", "part", F.concat("head", "body", F.lit(END)).alias("piece"),
                 F.char_length("head").alias("loss_from"),
                 F.when(F.col("learnt"), F.char_length("body")).otherwise(0).alias("loss_chars"))
     .write.option("compression", "zstd").parquet(path))


def read_chats(spark: SparkSession, path: str) -> DataFrame:
    """The turns in written chats: the columns of the file with ``role``, ``text`` and ``learnt``
    (the text under the loss mask), all restored."""
    pieces = spark.read.parquet(path)
    inner = F.expr(f"substring(piece, {len(START) + 1}, char_length(piece) - {len(START) + len(END)})")
    ends = F.instr(inner, "\n")
    return pieces.select("*", unescape(F.left(inner, ends - 1)).alias("role"),
                         unescape(F.substr(inner, ends + 1)).alias("text"),
                         unescape(F.substr("piece", F.col("loss_from") + 1, F.col("loss_chars"))).alias("learnt"))


def chat_report(chats: DataFrame) -> DataFrame:
    """Digests of the chats that ``read_chats`` gives, one row for each ``conv_id``: ``n_turns,
    turns_sha256`` (each role and text, both with a line end), ``loss_chars, loss_sha256`` (the
    texts under the loss mask) and ``formatted_chars``.

    Turns go by ``turn`` (nulls first) and ``part``, those of one place by role and text.  A digest
    needs its chat in order, so one task reads it, row by row.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, out = None, []
        for batch in batches:
            for conv_id, role, text, learnt, size in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if current is None or current[0] != conv_id:
                    if current:
                        out.append(current)
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(learnt)
                current[4].update(learnt.encode())
                current[5] += size
            done, out = out, []
            yield _report(done, batch.schema.field(0).type, names)
        yield _report([current] if current else [], id_arrow, names)

    from pyspark.sql.pandas.types import to_arrow_type
    id_type = chats.schema["conv_id"].dataType
    id_arrow = to_arrow_type(id_type)
    rows = chats.select("conv_id", "role", "text", "learnt", F.char_length("piece").alias("size"), "turn", "part")
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part", "role", "text")
            .mapInArrow(digests, f"conv_id {id_type.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long"))


def _report(rows: list[list], id_type: pa.DataType, names: list[str]) -> pa.RecordBatch:
    ids, turns, digest, chars, learnt, size = zip(*rows) if rows else [()] * 6
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, id_type), pa.array(turns, pa.int64()), pa.array([d.hexdigest() for d in digest], pa.string()),
         pa.array(chars, pa.int64()), pa.array([d.hexdigest() for d in learnt], pa.string()), pa.array(size, pa.int64())],
        names)
