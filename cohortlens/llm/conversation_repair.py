"""The cheapest edits that bring a damaged conversation back into turns of user and assistant.

A sound conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn. Rows are read in order, and for every place in that
pattern the cheapest edits so far are kept. The edits are nodes that share their
prefixes: a row adds one node to the edits it extends and copies none. Where two
ways cost the same, the one whose letters come first stays. The first letter in
which they differ is found by hashes of their prefixes and by ancestors at growing
distances, in logarithmic time, and equal hashes are confirmed on the letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import tables
from cohortlens.llm.words import SPACES

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
WHITE, SENTENCE_ENDS = SPACES.decode(), ".!?"

# Places in the pattern: nothing yet, after the system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
SOUND_ENDS = (START, ASSISTANT)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
# The turn that an inserted or renamed row becomes at each place.
NEW_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
SOUND_PAIRS = {"su", "ua", "au"}

AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURNS = "conv_id long, place long, role string, text string"
HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1


class EditTree:
    """Sequences of edits that share their prefixes; node 0 is the empty one."""

    def __init__(self) -> None:
        self.parent, self.far, self.depth, self.hash, self.letter = [0], [0], [0], [0], [""]

    def add(self, node: int, letter: str) -> int:
        """The edits of ``node`` and one more. ``far`` makes any ancestor a logarithmic walk."""
        far = self.far[node]
        doubled = self.depth[node] - self.depth[far] == self.depth[far] - self.depth[self.far[far]]
        self.parent.append(node)
        self.far.append(self.far[far] if node and doubled else node)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * HASH_BASE + ord(letter)) % HASH_PRIME)
        self.letter.append(letter)
        return len(self.parent) - 1

    def ancestor(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.far[node] if self.depth[self.far[node]] >= depth else self.parent[node]
        return node

    def equal(self, a: int, b: int) -> bool:
        """Whether two nodes of one depth hold the same letters; shared prefixes need no reading."""
        if self.hash[a] != self.hash[b]:
            return False
        while a != b:
            if self.letter[a] != self.letter[b]:
                return False
            a, b = self.parent[a], self.parent[b]
        return True

    def first(self, a: int, b: int) -> int:
        """The node of ``a`` and ``b`` whose letters come first in ASCII order."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self.ancestor(a, depth), self.ancestor(b, depth)
        if self.equal(x, y):
            return a if self.depth[a] <= self.depth[b] else b
        while not self.equal(self.parent[x], self.parent[y]):
            step = self.parent if self.equal(self.far[x], self.far[y]) else self.far
            x, y = step[x], step[y]
        return a if self.letter[x] < self.letter[y] else b

    def letters(self, node: int) -> str:
        found = []
        while node:
            found.append(self.letter[node])
            node = self.parent[node]
        return "".join(reversed(found))


class Repair:
    """Faults and cheapest edits of one conversation that is read row by row."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.turns, self.least, self.latest = 0, None, None
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.initial = 0, None
        self.seen: set[bytes] = set()
        self.edits = EditTree()
        self.ways = self.with_inserts({START: (0, 0)})

    def offer(self, ways: dict[int, tuple[int, int]], place: int, cost: int, node: int, edit: str) -> None:
        """Add a way to reach ``place`` unless a better one is known."""
        if place in ways and ways[place][0] < cost:
            return
        node = self.edits.add(node, edit)
        if place in ways and ways[place][0] == cost:
            node = self.edits.first(ways[place][1], node)
        ways[place] = cost, node

    def with_inserts(self, ways: dict[int, tuple[int, int]]) -> dict[int, tuple[int, int]]:
        for place in (START, SYSTEM, ASSISTANT, USER):
            if place in ways:
                cost, node = ways[place]
                self.offer(ways, NEXT[place][NEW_ROLE[place][0]], cost + COST[INSERT], node, INSERT)
        return ways

    def fault(self, role: str, text: str) -> str | None:
        """The first fault of a row, if any."""
        key = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        repeated = key in self.seen
        self.seen.add(key)
        body = text.rstrip(WHITE)
        if not body:
            return "blank"
        return "duplicate" if repeated else None if body[-1] in SENTENCE_ENDS else "truncated"

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            self.turns += turn != self.latest
            self.least, self.latest = turn if self.least is None else self.least, turn
        if self.initial is not None and self.initial + role[:1] not in SOUND_PAIRS:
            self.illegal += 1
        self.initial = role[:1]
        fault = self.fault(role, text)
        if fault:
            self.faults[fault] += 1
        extra = TRUNCATED_COST if fault == "truncated" else 0
        ways: dict[int, tuple[int, int]] = {}
        for place, (cost, node) in self.ways.items():
            self.offer(ways, place, cost + COST[DELETE], node, DELETE)
            if fault not in ("blank", "duplicate"):
                if role[:1] in NEXT[place]:
                    self.offer(ways, NEXT[place][role[:1]], cost + COST[KEEP] + extra, node, KEEP)
                self.offer(ways, NEXT[place][NEW_ROLE[place][0]], cost + COST[REROLE] + extra, node, REROLE)
        self.ways = self.with_inserts(ways)

    def row(self) -> tuple:
        sound = [self.ways[place] for place in SOUND_ENDS if place in self.ways]
        cost = min(cost for cost, _ in sound)
        node = reduce(self.edits.first, [node for found, node in sound if found == cost])
        gaps = 0 if self.least is None else self.latest - self.least + 1 - self.turns
        return self.conv_id, gaps, *self.faults.values(), self.illegal, cost, self.edits.letters(node)


def record(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(v, kinds[kind]) for v, (_, kind) in zip(columns, fields, strict=True)], names=[name for name, _ in fields])


def find_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Audit sorted rows as a stream; texts are not kept."""
    current = None
    for batch in batches:
        done = []
        for conv_id, turn, role, text in zip(*(batch[n].to_pylist() for n in ("conv_id", "turn", "role", "text")), strict=True):
            if current is None or current.conv_id != conv_id:
                if current:
                    done.append(current.row())
                current = Repair(conv_id)
            current.add(turn, role or "", text or "")
        yield record(done, AUDIT)
    if current:
        yield record([current.row()], AUDIT)


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns of sorted rows; each conversation's edits stand before its first row."""
    audit, at, place, turn, conv_id = "", 0, START, 0, None
    out: list[tuple] = []

    def emit(role: str, text: str) -> None:
        nonlocal place, turn
        out.append((conv_id, turn, role, text))
        place, turn = NEXT[place][role[0]], turn + 1

    def inserts() -> None:
        nonlocal at
        while audit[at : at + 1] == INSERT:
            emit(NEW_ROLE[place], "")
            at += 1

    for batch in batches:
        for conv, is_turn, role, text in zip(*(batch[n].to_pylist() for n in ("conv_id", "is_turn", "role", "text")), strict=True):
            if not is_turn:
                inserts()
                audit, at, place, turn, conv_id = text, 0, START, 0, conv
                continue
            inserts()
            edit = audit[at]
            at += 1
            if edit != DELETE:
                emit(role or "" if edit == KEEP else NEW_ROLE[place], text or "")
        yield record(out, TURNS)
        out.clear()
    inserts()
    yield record(out, TURNS)


def digest_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the turns of each conversation as lines ``role:text``."""
    schema = "conv_id long, repaired_sha256 string"
    current, digest = None, None
    for batch in batches:
        done = []
        for conv_id, place, role, text in zip(*(batch[n].to_pylist() for n in ("conv_id", "place", "role", "text")), strict=True):
            if place == 0:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield record(done, schema)
    if digest:
        yield record([(current, digest.hexdigest())], schema)


def rows_of(conversations: DataFrame) -> DataFrame:
    columns = [F.col(name).cast(kind).alias(name) for name, kind in (("conv_id", "long"), ("turn", "long"), ("role", "string"), ("text", "string"))]
    return conversations.select(*columns)


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation of ``conversations`` (conv_id, turn, role, text).

    Rows count in order of turn (null first), then of role and text. A row's
    first fault is blank (nothing but white space), duplicate (role and text came
    before) or truncated (no end of a sentence). Blank and duplicate rows must
    go. Edits are K keep, R make it the user's or assistant's, D delete and I
    insert an empty turn. Returns conv_id, gaps (turn numbers left out), a count
    of each fault, illegal (neighbours whose roles cannot follow each other),
    cost and audit, the letters of the edits in order; of equal costs, the first
    in ASCII order. Null roles and texts count as empty; null ids are one
    conversation; other columns are ignored; an empty table gives an empty
    result. The edits of one conversation are one string, so one task reads it,
    as a stream that keeps some 200 bytes a row, however long the texts.
    """
    rows = rows_of(conversations)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(find_edits, AUDIT)


def repaired_turns(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """Turns (conv_id, place, role, text) of ``conversations`` after the edits of ``audits``.

    Each conversation's turns are in one partition, in order.
    """
    edits = audits.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    rows = rows_of(conversations).select("conv_id", F.lit(True).alias("is_turn"), "turn", "role", "text")
    both = edits.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text")
    return both.mapInArrow(apply_edits, TURNS)


def repair_report(conversations: DataFrame) -> DataFrame:
    """The audit of every conversation with a digest of its repaired turns."""
    folder = tables.run_folder(conversations.sparkSession, "conversation-repair")
    audits = tables.stored(audit_conversations(conversations), folder, "audits")
    digests = repaired_turns(conversations, audits).mapInArrow(digest_turns, "conv_id long, repaired_sha256 string")
    digests = digests.withColumnRenamed("conv_id", "repaired")
    joined = audits.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired")), "left").drop("repaired")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
