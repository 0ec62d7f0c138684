"""Best-fit decreasing packing of tokenized documents into fixed-length sequences.

Only the length of a piece matters for where it fits, so the placement of a
whole corpus follows from how many pieces have each length: one number for each
length up to the sequence length, whatever the size of the corpus. The plan
places the longest pieces first, each in the open sequence with the least room
that still holds it, which a segment tree over the remaining capacities finds in
logarithmic time. Pieces then look up their place by length and rank.
"""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm import tables, words

SEQUENCE_TOKENS = 2048
END_OF_TEXT = b"\0\0\0\0"
# Chunks whose ids a task remembers (about 60 MB); the newest go first, as common ones come early.
MEMO_CHUNKS = 1_600_000
# Those of them that are in a dictionary, at some 200 bytes each, until they move to flat arrays.
RECENT_CHUNKS = 100_000
# Stands between chunks that are tokenized in one call; a token of its own.
MARK = "\x01"
_PUNCTUATION = b".,;:!?#$%&*()-|\""
# Words of Latin letters in UTF-8, but for the one letter that two follow in lower case.
_LATIN = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|[\xc4\xc5][\x80-\xbf](?<!\xc4\xb0))+")
# How byte-level tokenizers write a byte: as its own character if that is visible, else from 256 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
_BYTE_LETTERS = "".join(chr(256 + _HIDDEN.index(byte) if byte in _HIDDEN else byte) for byte in range(256))
_SAMPLE_WORDS = ["Words", "stra\u00dfe", "\u00c9T\u00c9", "\u0141\u00f3d\u017a", "it"]

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank long"


class Memo:
    """Token ids of chunks by the hash of the chunk, most of them in blocks of flat arrays.

    A full block is never copied again, so remembering more needs no room for two copies.
    """

    def __init__(self) -> None:
        self.recent: dict[int, bytes] = {}
        # Sorted keys, where their ids start and end, and the ids.
        self.blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray, bytes]] = []

    def get(self, keys: np.ndarray) -> list[bytes | None]:
        """Ids of each chunk, or None for those not known."""
        found = [*map(self.recent.get, keys.tolist())]
        for held, starts, ends, ids in self.blocks:
            at = np.minimum(np.searchsorted(held, keys), len(held) - 1)
            hits = np.flatnonzero(held[at] == keys)
            at = at[hits]
            for k, a, b in zip(hits.tolist(), starts[at].tolist(), ends[at].tolist(), strict=True):
                found[k] = ids[a:b]
        return found

    def add(self, key: int, ids: bytes) -> None:
        self.recent[key] = ids

    def settle(self) -> None:
        """Move recent chunks to a block once there are many, or forget them if the blocks are full."""
        if len(self.recent) < RECENT_CHUNKS:
            return
        room = max(MEMO_CHUNKS - sum(len(block[0]) for block in self.blocks), 0)
        if room:
            values = list(self.recent.values())[:room]
            ends = np.cumsum(np.fromiter(map(len, values), np.int64, len(values)))
            keys = np.fromiter(self.recent, np.uint64, len(values))
            order = np.argsort(keys)
            self.blocks.append((keys[order], np.concatenate([[0], ends[:-1]])[order], ends[order], b"".join(values)))
        self.recent = {}


class ChunkTokenizer:
    """Token ids of texts as little-endian 32-bit bytes, remembered by chunk.

    For tokenizers whose tokens never cross white space: equal chunks between
    spaces then always have equal ids.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.memo = Memo()
        self.tails = {b"": b""}
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        sample = [word.encode() for word in _SAMPLE_WORDS]
        # Only for tokenizers that lower-case and take a word and the marks after it apart.
        self.plain = [self.word(x) for x in sample] == self.encode(sample) and self.encode([b"it", b"),", b"it),"]) == [
            *(pair := self.encode([b"it", b"),"])), b"".join(pair)
        ]

    def word(self, letters: bytes) -> bytes:
        """Ids of a word of Latin letters from the model alone, which is faster."""
        text = letters.decode().lower()
        if not letters.isascii():
            text = charmap_decode(text.encode(), "strict", _BYTE_LETTERS)[0]
        return array("I", [t.id for t in self.model.tokenize(text)]).tobytes()

    def encode(self, chunks: list[bytes]) -> list[bytes]:
        """Ids of each chunk. Chunks share a call unless one holds the mark itself."""
        texts = [x.decode("utf-8", "replace") for x in chunks]
        found = np.array(self.tokenizer.encode(f" {MARK} ".join(texts), add_special_tokens=False).ids, dtype="<u4")
        cuts = np.flatnonzero(found == self.mark[0])
        if len(self.mark) == 1 and len(cuts) == len(chunks) - 1:
            ids, ends = found.tobytes(), (4 * cuts).tolist()
            return [ids[a:b] for a, b in zip([0, *(x + 4 for x in ends)], [*ends, len(ids)], strict=True)]
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in encoded]

    def learn(self, chunks: list[bytes]) -> list[bytes]:
        """Ids of new chunks; a word of Latin letters and a few marks after it count apart."""
        found, rest = [b""] * len(chunks), []
        for k, chunk in enumerate(chunks):
            stem = chunk.rstrip(_PUNCTUATION)
            tail = chunk[len(stem) :]
            if self.plain and len(tail) < 4 and (stem.isalpha() or _LATIN.fullmatch(stem)):
                if tail not in self.tails:
                    self.tails[tail] = self.encode([tail])[0]
                found[k] = self.word(stem) + self.tails[tail]
            else:
                rest.append(k)
        for at in range(0, len(rest), 5000):
            part = rest[at : at + 5000]
            for k, ids in zip(part, self.encode([chunks[k] for k in part]), strict=True):
                found[k] = ids
        return found

    def ids(self, data: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """Ids of each text of ``data``; chunks are known by their hash, and new ones tokenized once."""
        texts: list[list[bytes]] = [[] for _ in bounds[1:]]
        for at, to, part, rows in words.segments(data, bounds):
            starts, ends = words.word_bounds(part, rows)
            keys, first, which = np.unique(words.hash_spans(part, starts, ends), return_index=True, return_inverse=True)
            known = self.memo.get(keys)
            new = [k for k, ids in enumerate(known) if ids is None]
            chunks = [part[a:b].tobytes() for a, b in zip(starts[first[new]], ends[first[new]], strict=True)]
            for k, key, ids in zip(new, keys[new].tolist(), self.learn(chunks), strict=True):
                known[k] = ids
                self.memo.add(key, ids)
            self.memo.settle()
            sizes = np.fromiter(map(len, known), dtype=np.int64, count=len(known)) // 4
            size = sizes[which]
            ends = np.concatenate([[0], np.cumsum(size)])
            source = np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], size) + np.arange(ends[-1])
            tokens = np.frombuffer(b"".join(known), dtype="<u4")[source]
            cuts = ends[np.searchsorted(starts, rows)]
            for k, a, b in zip(range(at, to), cuts[:-1], cuts[1:], strict=True):
                texts[k].append(tokens[a:b].tobytes())
        return [b"".join(parts) for parts in texts]


_TOKENIZERS: dict[str, ChunkTokenizer] = {}


def cut_pieces(tokenizer: str, keep_ids: bool):
    """Task that tokenizes documents and cuts those over the sequence length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _TOKENIZERS.get(tokenizer) or _TOKENIZERS.setdefault(tokenizer, ChunkTokenizer(tokenizer))
        part = TaskContext.get().partitionId()
        seen = [0] * (SEQUENCE_TOKENS + 1)
        size = 4 * SEQUENCE_TOKENS
        for whole in batches:
            # Arrow keeps freed memory for itself, that of earlier tasks of this process too.
            pa.default_memory_pool().release_unused()
            for first in range(0, len(whole), 200):
                batch = whole.slice(first, 200)
                data, bounds = words.text_bytes(batch["text"])
                rows, ids = [], []
                encoded = encoder.ids(data, bounds)
                for doc_id, tokens in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                    tokens += END_OF_TEXT
                    for piece, at in enumerate(range(0, len(tokens), size)):
                        held = tokens[at : at + size]
                        n = len(held) // 4
                        rows.append((doc_id, piece, at // 4, n, crc32(held), part, seen[n]))
                        ids.append(held)
                        seen[n] += 1
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"]
                columns = [pa.array(v, t) for v, t in zip(zip(*rows, strict=True), kinds, strict=True)]
                if keep_ids:
                    columns, names = [*columns, pa.array(ids, pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return cut


class OpenSequences:
    """Open sequences by remaining capacity, with a segment tree over the capacities."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.tree = [False] * (2 * self.leaves)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        node = self.leaves + room
        self.tree[node] = bool(self.ranges[room])
        while node > 1:
            node //= 2
            self.tree[node] = self.tree[2 * node] or self.tree[2 * node + 1]

    def put(self, room: int, first: int, n: int) -> None:
        if n and room:
            self.ranges[room].append((first, n))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        found = self.ranges[room].pop()
        self._mark(room)
        return found

    def tightest(self, length: int) -> int | None:
        """Least remaining capacity of at least ``length``."""
        node = self.leaves + length
        while not self.tree[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Places of ``counts[length]`` pieces of each length.

    Rows (length, first rank, number, first sequence, offset) say that so many
    pieces of a length, from a rank on, go to so many sequences at an offset.
    Equal pieces fill a sequence one after another, as one at a time would.
    """
    opened, total, places = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = opened.tightest(length)
            if room is None:
                room, n = capacity, -(-left // (capacity // length))
                opened.put(room, total, n)
                total += n
            first, n = opened.take(room)
            each = min(room // length, left)
            filled = min(n, left // each)
            for k in range(each):
                places.append((length, rank, filled, first, capacity - room + k * length))
                rank += filled
            left -= each * filled
            opened.put(room, first + filled, n - filled)
            opened.put(room - each * length, first, filled)
    return np.array(places, dtype=np.int64).reshape(-1, 5)


def place(plan: np.ndarray):
    """Task that looks up the sequence and offset of pieces by length and rank."""
    starts = plan[:, 0] << 44 | plan[:, 1]
    order = np.argsort(starts)
    starts, plan = starts[order], plan[order]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch["rank"].to_numpy()
            row = plan[np.searchsorted(starts, batch["length"].to_numpy() << 44 | rank, side="right") - 1]
            at = {"sequence_id": pa.array(row[:, 3] + rank - row[:, 1]), "offset": pa.array(row[:, 4])}
            names = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), *at.values()], names=[*names, *at])

    return look_up


def pack(documents: DataFrame, tokenizer: str, keep_ids: bool = False) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into sequences of at most 2048 tokens.

    A document is its token ids and an end token 0; one of more than 2048 is cut
    into pieces. Returns doc_id, piece, start, length, ids_crc32, sequence_id
    and offset per piece, and its ids as little-endian 32-bit numbers where
    ``keep_ids`` is set. Null and empty texts are one end token; repeated rows
    are packed each; other columns are ignored; an empty table gives an empty
    result. ``tokenizer`` is the path of a tokenizer file on every executor.
    """
    folder = tables.run_folder(documents.sparkSession, "packing")
    schema = PIECES + ", ids binary" * keep_ids
    pieces = tables.stored(documents.select("doc_id", "text").mapInArrow(cut_pieces(tokenizer, keep_ids), schema), folder, "pieces")
    counted = tables.stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), folder, "counts")
    counts = {row["length"]: row["n"] for row in counted.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counted.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("base"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]
    ranked = ranked.select(*columns, "rank")
    out = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return ranked.mapInArrow(place(best_fit_decreasing(counts)), f"{out}, sequence_id long, offset long")


def join_pieces(pieces: DataFrame) -> DataFrame:
    """Training sequences from packed pieces with ids: sequence_id, ids and the documents' places."""
    held = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids")))
    return pieces.groupBy("sequence_id").agg(held.alias("held")).select(
        "sequence_id",
        F.expr("aggregate(held, cast('' as binary), (all, x) -> concat(all, x.ids))").alias("ids"),
        F.expr("transform(held, x -> struct(x.doc_id, x.piece, x.offset, x.length))").alias("documents"),
    )


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document of the table ``documents``."""
    return pack(tables.read(spark, data_dir, "documents"), default_tokenizer())
