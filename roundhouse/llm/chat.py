"""Chat formatting: find each record's layout and write its turns in one template.

A record's layout is known by its schema fingerprint, a hash of its nested field
paths.  Declarative mappings say where each layout keeps its turns, so prompt,
instruction and message records all become the same canonical turns.  In the
formatted text, control strings inside a turn are escaped reversibly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Mapping:
    """Where a layout keeps its turns.

    Either ``turns`` names a list whose items hold ``role`` and ``text``, or
    ``fields`` lists ``(field, role)`` pairs in order; empty fields are left out.
    ``roles`` renames roles.
    """

    turns: str | None = None
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> set[str]:
        """The field paths that a record of this layout has."""
        if self.turns is None:
            return {f".{name}" for name, _ in self.fields}
        return {f".{self.turns}[]{name}" for name in ("", f".{self.role}", f".{self.text}")}


def field_paths(record: object, at: str = "") -> set[str]:
    """Nested field paths of a record; list items share one path."""
    if isinstance(record, dict):
        return set().union({at} if at else set(), *(field_paths(v, f"{at}.{k}") for k, v in record.items()))
    if isinstance(record, list):
        return set().union({f"{at}[]"}, *(field_paths(v, f"{at}[]") for v in record))
    return {at}


def schema_fingerprint(paths: set[str]) -> str:
    """The hash that names a layout."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


MAPPINGS = [
    Mapping("messages", "role", "content"),
    Mapping("conversations", "from", "value", roles=(("human", "user"), ("gpt", "assistant"))),
    Mapping("turns", "role", "text"),
    Mapping(fields=(("prompt", "user"), ("response", "assistant"))),
    Mapping(fields=(("prompt", "user"), ("completion", "assistant"))),
    Mapping(fields=(("instruction", "user"), ("output", "assistant"))),
    Mapping(fields=(("instruction", "user"), ("input", "user"), ("output", "assistant"))),
]
LAYOUTS = {schema_fingerprint(m.paths()): m for m in MAPPINGS}


def canonical_turns(record: dict, layouts: dict[str, Mapping] = LAYOUTS) -> list[tuple[str, str]] | None:
    """``(role, text)`` pairs of a record, or None if no mapping knows its layout.

    Fields that no mapping uses, such as an id beside the messages, do not count.
    """
    used = set().union(*(m.paths() for m in layouts.values()))
    mapping = layouts.get(schema_fingerprint(field_paths(record) & used))
    if mapping is None:
        return None
    if mapping.turns is None:
        return [(role, record[name]) for name, role in mapping.fields if record[name]]
    roles = dict(mapping.roles)
    return [(roles.get(t[mapping.role], t[mapping.role]) or "", t[mapping.text] or "") for t in record[mapping.turns]]


# A turn is "[TURN] role\ntext[/TURN]\n".  Inside roles and texts, control strings
# of this and other common templates get a backslash after their first character;
# strings that already look so get one more, which makes the change reversible.
_CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|\|)|/?(?:TURN|INST)\]|/?<SYS>>)")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|\|)|/?(?:TURN|INST)\]|/?<SYS>>)")
_TURN = re.compile(r"\[TURN\] (.*?)\n(.*?)\[/TURN\]\n", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def format_turns(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the spans of text the loss covers.

    Spans are code points and cover each ``learn`` turn's text alone.  A line
    break in a role is written as ``\\n`` there, like a backslash as two.
    """
    out, spans, at = [], [], 0
    for role, text in turns:
        head = "[TURN] " + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = escape(text)
        if role == learn:
            spans.append((at + len(head), at + len(head) + len(body)))
        out.append(head + body + "[/TURN]\n")
        at += len(out[-1])
    return "".join(out), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, as they were before formatting."""
    plain = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return [(plain(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_records(records: DataFrame, id_column: str, record_column: str = "record",
                   learn: str = "assistant") -> DataFrame:
    """``id, formatted, loss_spans`` for each JSON record; both null where no mapping fits.

    A null or broken record has no layout either.
    """
    id_type = records.schema[id_column].dataType.simpleString()
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, losses = [], []
            for raw in batch.column("record"):
                try:
                    turns = canonical_turns(json.loads(raw.as_py() or "null"))
                except ValueError:
                    turns = None
                text, loss = (None, None) if turns is None else format_turns(turns, learn)
                texts.append(text)
                losses.append(loss if loss is None else [{"start": a, "end": b} for a, b in loss])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string()), pa.array(losses, spans)],
                                             names=["id", "formatted", "loss_spans"])

    return records.select(F.col(id_column).alias("id"), F.col(record_column).alias("record")).mapInArrow(
        run, f"id {id_type}, formatted string, loss_spans array<struct<start long, end long>>")


def conversation_records(rows: DataFrame) -> DataFrame:
    """Gather rows ``conv_id, turn, role, text`` into one JSON record per conversation.

    Turns go by their number; null numbers come first, and ties go by role and
    text.  Repeated rows stay.  Null roles and texts count as empty.
    """
    empty = F.lit("")
    turn = F.struct(F.col("turn"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    turns = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(F.to_json(F.struct(turns.alias("turns"))).alias("record"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Read turns and loss text from formatted conversations alone, with digests of both.

    ``turns_sha256`` covers role, line break, text, line break for each turn;
    ``loss_sha256`` all text in the loss spans, unescaped, in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                turns = read_turns(text or "")
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in spans or [])
                out.append((len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss), len(text or "")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c) for c in zip(*out))], names=[
                "id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInArrow(run, f"id {formatted.schema['id'].dataType.simpleString()}, n_turns long, "
                                "turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
