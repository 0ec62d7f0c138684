"""Chat data in any known layout as one training format with a loss mask.

The nested field paths of a table's schema, hashed, are its fingerprint. Each
fingerprint selects a declarative mapping that says where turns, roles and texts
are. All layouts become the same rows, one per turn, and each row is formatted
alone, so a conversation of any length needs no grouping.

A turn reads ``### role: text</turn>`` and a line break. Inside roles and texts,
a backslash marks every control string, so formatted text reads back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, types
from pyspark.sql import functions as F

from cohortlens.llm import tables

OPEN, CLOSE = "### ", "</turn>\n"
CONTROL = re.compile(r"\\|###|: |</turn>")
ESCAPED = re.compile(r"\\(\\|###|: |</turn>)")
TURN = re.compile(r"### ((?:\\.|[^\\:]|:(?! ))*): ((?:\\.|[^\\<]|<(?!/turn>))*+)</turn>\n", re.S)
LEARNT_ROLES = ("assistant",)

# Where each layout keeps its turns: a list of messages, or columns by role.
# Joined columns make one text, parted by an empty line.
LAYOUTS = [
    {"paths": ("conv_id", "turn", "role", "text"), "turn": ("turn", "role", "text")},
    {"paths": ("conv_id", "messages[].role", "messages[].content"), "list": ("messages", "role", "content")},
    {"paths": ("conv_id", "conversations[].from", "conversations[].value"), "list": ("conversations", "from", "value")},
    {"paths": ("conv_id", "prompt", "response"), "columns": {"user": ("prompt",), "assistant": ("response",)}},
    {"paths": ("conv_id", "instruction", "input", "output"), "columns": {"user": ("instruction", "input"), "assistant": ("output",)}},
]
ROLE_NAMES = {"human": "user", "gpt": "assistant"}

FORMATTED = "conv_id long, turn long, formatted string, loss_start int, loss_end int"
READ = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def field_paths(kind: types.DataType, path: str = "") -> Iterator[str]:
    """Paths of all leaf fields; ``[]`` stands for the elements of a list."""
    if isinstance(kind, types.StructType):
        for field in kind.fields:
            yield from field_paths(field.dataType, f"{path}.{field.name}" if path else field.name)
    elif isinstance(kind, types.ArrayType):
        yield from field_paths(kind.elementType, f"{path}[]")
    else:
        yield path


def fingerprint(paths: Iterator[str] | tuple[str, ...]) -> str:
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()


_TOP = re.compile(r"^[^.\[]+")
_KNOWN = {_TOP.match(path)[0] for layout in LAYOUTS for path in layout["paths"]}
_BY_FINGERPRINT = {fingerprint(layout["paths"]): layout for layout in LAYOUTS}


def canonical_turns(chats: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) of a table in any known layout.

    Columns that no layout uses are ignored. An unknown layout is an error.
    """
    paths = [path for path in field_paths(chats.schema) if _TOP.match(path)[0] in _KNOWN]
    layout = _BY_FINGERPRINT.get(fingerprint(paths))
    if layout is None:
        raise ValueError(f"no mapping for chats with the fields {', '.join(sorted(paths))}")
    conv = F.col("conv_id").cast("long").alias("conv_id")
    if "turn" in layout:
        turn, role, text = layout["turn"]
        return chats.select(conv, F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    if "list" in layout:
        name, role, text = layout["list"]
        rows = chats.select(conv, F.posexplode(name).alias("turn", "message"))
        rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), F.col(f"message.{role}").alias("role"), F.col(f"message.{text}").alias("text"))
        return rows.replace(ROLE_NAMES, subset="role")
    parts = []
    for n, (role, columns) in enumerate(layout["columns"].items()):
        text = F.concat_ws("\n\n", *(F.when(F.col(c) != "", F.col(c)) for c in columns))
        parts.append(F.struct(F.lit(n).cast("long").alias("turn"), F.lit(role).alias("role"), text.alias("text")))
    return chats.select(conv, F.inline(F.array(*parts)))


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of formatted turns."""
    found, at = [], 0
    while at < len(formatted):
        turn = TURN.match(formatted, at)
        if turn is None:
            raise ValueError(f"no turn at character {at}")
        found.append((unescape(turn[1]), unescape(turn[2])))
        at = turn.end()
    return found


def write_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, starts, ends = [], [], []
        for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True):
            head, body = f"{OPEN}{escape(role or '')}: ", escape(text or "")
            texts.append(head + body + CLOSE)
            starts.append(len(head))
            ends.append(len(head) + len(body) if role in LEARNT_ROLES else len(head))
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["turn"], pa.array(texts, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
            names=["conv_id", "turn", "formatted", "loss_start", "loss_end"],
        )


def format_chats(chats: DataFrame) -> DataFrame:
    """Formatted turns of ``chats``, with the characters that the loss counts.

    Returns conv_id, turn, formatted, loss_start and loss_end (code points in
    ``formatted``; equal where nothing is learnt). A conversation is its turns
    joined in order. Null roles and texts count as empty; repeated turns are
    kept.
    """
    return canonical_turns(chats).mapInArrow(write_turns, FORMATTED)


class Conversation:
    """Running digests of one conversation that is read turn by turn."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.n_turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.turns, self.loss = sha256(), sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        for role, text in read_turns(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        learnt = unescape(formatted[start:end])
        self.loss.update(learnt.encode())
        self.loss_chars += len(learnt)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest sorted turns as a stream; one conversation is never held whole."""
    current, done = None, []

    def rows() -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*done, strict=True), kinds, strict=True)], names=[x.split()[0] for x in READ.split(", ")])

    for batch in batches:
        columns = (batch[n].to_pylist() for n in ("conv_id", "formatted", "loss_start", "loss_end"))
        for conv_id, formatted, start, end in zip(*columns, strict=True):
            if current is None or current.conv_id != conv_id:
                if current:
                    done.append(current.row())
                current = Conversation(conv_id)
            current.add(formatted, start, end)
        if done:
            yield rows()
            done = []
    if current:
        done.append(current.row())
        yield rows()


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and learnt text of each conversation, as counts and SHA-256 digests.

    Turns are taken in order of ``turn`` (null first), then of their text.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(read_conversations, READ)


def formatted_conversations(chats: DataFrame) -> DataFrame:
    """Write ``chats`` in the training format and report what reads back."""
    folder = tables.run_folder(chats.sparkSession, "chats")
    return read_back(tables.stored(format_chats(chats), folder, "formatted"))
