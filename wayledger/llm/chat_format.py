"""Turns chat records of different layouts into one text format with a loss mask.

A record's layout is known by its schema fingerprint: a hash of its nested field paths, as far
as mappings use them. It selects the declarative mapping that says where roles and texts lie.
The canonical turns are written with a template whose control strings cannot occur inside a text:

    ### role: text</turn>

In roles and texts a backslash breaks up whatever could be read as a control string, and
reading takes it out again. The loss mask covers the texts of the assistant.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayledger.llm.common import on_arrow

ASSISTANT = "assistant"
_OPEN, _END = "### ", "</turn>\n"
#: Half of a character that takes two units in JSON's escapes, without the other half.
_HALF_CHARACTER = re.compile("[\ud800-\udfff]")
_SCHEMA = "conv_id long, text string, loss array<struct<start:long,end:long>>, layout string"


def field_paths(value: Any, path: str = "", depth: int = 4) -> set[str]:
    """Nested field paths of a record, as deep as mappings reach; the entries of a list share one path."""
    if isinstance(value, dict) and depth:
        return set().union(*(field_paths(v, f"{path}.{k}", depth - 1) for k, v in value.items())) or {path + "{}"}
    if isinstance(value, list) and depth:
        return set().union(*(field_paths(v, path + "[]", depth - 1) for v in value)) or {path + "[]"}
    return {path}


def fingerprint(paths: set[str]) -> str:
    """Hash of a set of field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


#: Names of roles in other layouts.
ROLES = {"human": "user", "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT}
#: Layouts by name. ``turns`` lists fixed turns as (role, field); ``each`` names a list of
#: turns and the fields of role and text in it, ``roles`` other names of roles there.
#: ``optional`` fields may be missing.
LAYOUTS: dict[str, dict] = {
    "prompt": {"turns": [("system", "system"), ("user", "prompt"), (ASSISTANT, "response")], "optional": {"system"}},
    "completion": {"turns": [("user", "prompt"), (ASSISTANT, "completion")]},
    "question": {"turns": [("user", "question"), (ASSISTANT, "answer")]},
    "instruction": {"turns": [("system", "system"), ("user", "instruction"), ("user", "input"), (ASSISTANT, "output")], "optional": {"system", "input"}},
    "messages": {"turns": [("system", "system")], "each": ("messages", "role", "content"), "optional": {"system"}},
    "conversations": {"turns": [("system", "system")], "each": ("conversations", "from", "value"), "optional": {"system"}, "roles": ROLES},
}
def _fields(layout: dict) -> set[str]:
    """Paths of the fields that a mapping uses."""
    fields = {f".{f}" for _, f in layout["turns"]}
    if "each" in layout:
        parent, role, text = layout["each"]
        fields |= {f".{parent}[].{role}", f".{parent}[].{text}"}
    return fields


class Mappings:
    """Chooses the mapping of a record by the fingerprint of its schema."""

    def __init__(self, layouts: dict[str, dict]):
        self.layouts = layouts
        self.fields = {name: _fields(layout) for name, layout in layouts.items()}
        self.schemas: dict[str, str] = {}
        for name, layout in layouts.items():
            optional = sorted(layout.get("optional", ()))
            for chosen in range(1 << len(optional)):
                left_out = {f".{f}" for i, f in enumerate(optional) if chosen >> i & 1}
                self.schemas.setdefault(fingerprint(self.fields[name] - left_out), name)

    def of(self, record: dict) -> str | None:
        """The mapping that uses the most of a record's fields, the first of equals; other fields don't matter."""
        paths = field_paths(record)
        used = sorted((paths & fields for fields in self.fields.values()), key=len, reverse=True)
        return next((self.schemas[f] for f in map(fingerprint, used) if f in self.schemas), None)


def _as_text(value: Any) -> str:
    """A role or text as such: null is empty, numbers and the like are as JSON writes them."""
    text = value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)
    return _HALF_CHARACTER.sub("\ufffd", text)


def canonical_turns(record: dict, mappings: Mappings) -> tuple[str, list[tuple[str, str]]]:
    """Name of the record's layout and its turns as (role, text); null roles and texts become empty."""
    name = mappings.of(record)
    if name is None:
        return "unknown", []
    layout = mappings.layouts[name]
    turns = [(role, _as_text(record[f])) for role, f in layout["turns"] if f in record]
    if "each" in layout:
        parent, role, text = layout["each"]
        for turn in record[parent]:
            said = turn if isinstance(turn, dict) else {text: turn}
            own = _as_text(said.get(role))
            turns.append((layout.get("roles", {}).get(own, own), _as_text(said.get(text))))
    return name, turns


def escape(text: str) -> str:
    """Break up control strings: afterwards the text holds neither ``##`` nor ``</``."""
    return re.sub(r"#(?=#)|<(?=/)", lambda m: m[0] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans, in code points, of what the assistant says."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{_OPEN}{escape(role).replace(':', chr(92) + 'c')}: ", escape(text)
        if role == ASSISTANT:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, _END]
        at += len(head) + len(body) + len(_END)
    return "".join(parts), spans


def read_turns(text: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    turns = []
    for turn in text.split(_END)[:-1]:
        role, _, body = turn.removeprefix(_OPEN).partition(": ")
        turns.append((re.sub(r"\\(\\|c)?", lambda m: {"\\": "\\", "c": ":"}.get(m[1], ""), role), unescape(body)))
    return turns


def format_records(records: DataFrame, layouts: dict[str, dict] = LAYOUTS) -> DataFrame:
    """Format chat records; one row per record.

    Takes ``conv_id`` and ``record`` (JSON text in any of ``layouts``, which may hold mappings
    of the caller's own). Fields that no mapping uses make no difference. Returns
    ``conv_id``, the formatted ``text``, ``loss`` (spans of code points that training counts)
    and ``layout``. Records that are null, no JSON object or of an unknown layout keep their
    row, with layout ``unknown`` and an empty text, so that none goes missing unseen. So do
    records nested too deeply to be read. Half a character becomes U+FFFD.
    Repeated records give repeated rows; other columns are ignored.
    """
    mappings = Mappings(layouts)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            texts, losses, layouts = [], [], []
            for raw in batch.column(1).to_pylist():
                try:
                    record = json.loads(raw or "null")
                except (ValueError, RecursionError):
                    record = None
                layout, turns = canonical_turns(record, mappings) if isinstance(record, dict) else ("unknown", [])
                text, spans = format_turns(turns)
                texts.append(text)
                losses.append([{"start": a, "end": b} for a, b in spans])
                layouts.append(layout)
            columns = [batch.column(0), pa.array(texts, pa.string()), pa.array(losses, span), pa.array(layouts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "text", "loss", "layout"])

    return on_arrow(records.select("conv_id", "record"), work, _SCHEMA)


def read_back(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations: their turns, and all text under the loss mask without its escapes."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts, spans = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            turns = [[{"role": r, "text": x} for r, x in read_turns(t)] for t in texts]
            loss = ["".join(unescape(t[s["start"] : s["end"]]) for s in ss) for t, ss in zip(texts, spans, strict=True)]
            columns = [batch.column(0), pa.array(turns, turn), pa.array(loss, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "turns", "loss_text", "formatted_chars"])

    return on_arrow(
        formatted.select("conv_id", "text", "loss"),
        work,
        "conv_id long, turns array<struct<role:string,text:string>>, loss_text string, formatted_chars long",
    )


def records_of_turns(turns: DataFrame) -> DataFrame:
    """Gather rows of single turns (``conv_id``, ``turn``, ``role``, ``text``) into one chat record each, by turn."""
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    messages = F.transform(ordered, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("content")))
    grouped = turns.groupBy("conv_id").agg(messages.alias("messages"))
    return grouped.select("conv_id", F.to_json(F.struct("messages")).alias("record"))
