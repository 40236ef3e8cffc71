"""Chat records of any known layout as canonical turns, formatted text and a loss mask.

Chat data comes as messages, prompts with answers, or instructions. The nested
field paths of a record are hashed to a fingerprint, and the fingerprint picks
the declared mapping that turns the record into (role, text) turns. Turns are
then written in a template whose control strings can't occur inside texts, so
the formatted text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fields of each layout as (role, path) in the order of the turns. A role that
#: starts with a dot is itself read from a field; [] marks a list of turns.
LAYOUTS = {
    "turn": [(".role", "text")],
    "turn_content": [(".role", "content")],
    "messages": [(".messages[].role", "messages[].content")],
    "conversations": [(".conversations[].from", "conversations[].value")],
    "prompt_completion": [("user", "prompt"), ("assistant", "completion")],
    "prompt_response": [("user", "prompt"), ("assistant", "response")],
    "question_answer": [("user", "question"), ("assistant", "answer")],
    "instruction": [("user", "instruction"), ("assistant", "output")],
    "instruction_input": [("user", "instruction"), ("user", "input"), ("assistant", "output")],
    "system_prompt": [("system", "system"), ("user", "prompt"), ("assistant", "response")],
}
#: What the layout "conversations" calls the roles.
SPEAKERS = {"human": "user", "gpt": "assistant"}
START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

TURNS = "array<struct<role:string,text:string>>"


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all leaves of a parsed JSON value; list items share one path."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in field_paths(v, f"{path}.{k}" if path else k)}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{path}[]")} or {f"{path}[]"}
    return {path}


def fingerprint(paths: set[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


def _needed(layout: list[tuple[str, str]]) -> set[str]:
    return {text for _, text in layout} | {role[1:] for role, _ in layout if role[0] == "."}


#: Paths that some layout reads. Others, such as sources or scores, don't change a fingerprint.
KNOWN_PATHS = set().union(*map(_needed, LAYOUTS.values()))
BY_FINGERPRINT = {fingerprint(_needed(layout)): name for name, layout in LAYOUTS.items()}


def _text(value: object) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def read_turns(record: object) -> tuple[str | None, list[tuple[str, str]]]:
    """Layout name and turns of a parsed record; (None, []) if no layout has its fields."""
    name = BY_FINGERPRINT.get(fingerprint(field_paths(record) & KNOWN_PATHS))
    turns = []
    for role, path in LAYOUTS.get(name, []):
        if "[]" in path:
            items, key = path.split("[].")
            role_key = role.split("[].")[1]
            turns += [(_text(i.get(role_key)), _text(i.get(key))) for i in record[items] if isinstance(i, dict)]
        else:
            turns.append((_text(record.get(role[1:])) if role[0] == "." else role, _text(record.get(path))))
    if name == "conversations":
        turns = [(SPEAKERS.get(role, role), text) for role, text in turns]
    return name, turns


def canonical_turns(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Add ``layout`` and ``turns`` to a table of JSON records; all its rows and columns stay.

    Null fields become empty texts. A record that isn't valid JSON or has no
    known layout gets a null layout and no turns.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            found = []
            for record in batch.column(batch.num_columns - 1):
                try:
                    found.append(read_turns(json.loads(record.as_py() or "null")))
                except ValueError:
                    found.append((None, []))
            turns = [[{"role": r, "text": t} for r, t in turns] for _, turns in found]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([n for n, _ in found], pa.string()),
                                              pa.array(turns, kind)], [*batch.schema.names[:-1], "layout", "turns"])

    kept = records.drop("layout", "turns")
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in kept.schema)}, layout string, turns {TURNS}"
    return kept.withColumn("_record_to_read", records[record_col]).mapInArrow(convert, schema)


def escape(text: str) -> str:
    """Put one more backslash between ``<`` and ``|``, so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn in the template, and the first and end position of what is learned from it."""
    name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    head, body = f"{START}{name}\n", escape(text)
    start = len(head)
    return f"{head}{body}{END}\n", start, start + len(body) if role == LEARNED_ROLE else start


class ReadTurn(NamedTuple):
    role: str
    text: str
    learned: str


def read_formatted(formatted: str, spans: list[tuple[int, int]]) -> Iterator[ReadTurn]:
    """The turns of formatted text, each with what the loss mask covers of it, unescaped."""
    at, spans = 0, [s for s in spans if s[1] > s[0]]
    while at < len(formatted):
        if not formatted.startswith(START, at):
            raise ValueError(f"no turn starts at {at}")
        line = formatted.index("\n", at)
        end = formatted.index(END, line)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(formatted[at + len(START):line]))
        learned = "".join(formatted[a:b] for a, b in spans if line < a and b <= end)
        yield ReadTurn(role, unescape(formatted[line + 1:end]), unescape(learned))
        at = end + len(END) + 1


def format_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` (start and end, in code points) to a table of JSON records.

    Only texts of the assistant are learned. A record without turns gives an
    empty text. Rows, their other columns and ``layout`` stay.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            texts, masks = [], []
            for turns in batch.column(batch.num_columns - 1).to_pylist():
                parts, spans, length = [], [], 0
                for turn in turns:
                    part, start, end = format_turn(turn["role"], turn["text"])
                    parts.append(part)
                    if end > start:
                        spans.append({"start": length + start, "end": length + end})
                    length += len(part)
                texts.append("".join(parts))
                masks.append(spans)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(masks, kind)],
                                             [*batch.schema.names[:-1], "formatted", "loss_spans"])

    turns = canonical_turns(records.drop("formatted", "loss_spans"), record_col)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in turns.schema if f.name != "turns")
    return turns.select(*[c for c in turns.columns if c != "turns"], "turns").mapInArrow(
        write, f"{schema}, formatted string, loss_spans array<struct<start:bigint,end:bigint>>")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format a table of single turns (``conv_id``, ``turn``, ``role``, ``text``) as ``format_records`` does.

    A conversation's formatted text is that of its rows in the order of turn,
    role and text, nulls first.
    """
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    return format_records(turns.select("conv_id", "turn", record.alias("record"))).drop("layout")


def summarise_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and describe each by counts and digests.

    Rows of a conversation meet in one task, which reads them one at a time:
    its memory doesn't depend on the length of a conversation.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        done: list[tuple] = []
        current, state = None, None
        row = lambda: (current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])
        for batch in batches:
            for conv_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv_id != current:
                    if state:
                        done.append(row())
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for turn in read_formatted(text, [(s["start"], s["end"]) for s in spans]):
                    state[0] += 1
                    state[1].update(f"{turn.role}\n{turn.text}\n".encode())
                    state[2] += len(turn.learned)
                    state[3].update(turn.learned.encode())
                state[4] += len(text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), fields)], schema=fields)
                done = []
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row(), fields)], schema=fields)

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted") \
        .select(F.col("conv_id").cast("long"), "formatted", "loss_spans") \
        .mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                            "formatted_chars long")


def summarise_formatted(turns: DataFrame) -> DataFrame:
    """Format a table of turns and describe every conversation from the formatted text."""
    return summarise_conversations(format_conversations(turns))
