"""Exact duplicates by an extendible hash index whose key ranges have one owner each.

Texts count as equal when only spaces and ``\\t \\n \\v \\f \\r`` differ. The
tasks that read the documents fold the copies within each batch, so a text that
fills a third of the table reaches its owner once per batch. An owner task
indexes the texts of one range of hash keys: a directory of buckets that
doubles when an overfull bucket splits. Texts whose keys collide are chained in
their bucket and told apart by comparing bytes. The finished ranges are one
table on shared storage, which the documents then look up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import tables
from cohortlens.llm.words import SPACES

BUCKET_TEXTS = 64
# Bytes of different texts that one owner holds at a time.
OWNER_BYTES = 32 << 20

ROWS = "row long, doc_id long, n_chars long, text_sha256 string, entry long, copies long, best_row long, best_doc long, best_chars long, n_bytes long, stripped binary"
INDEX = "entry long, bucket string, key long, chained int, keep_row long, keep_id long, group_size long"


def text_key(stripped: bytes) -> int:
    """32-bit hash key of a text."""
    return int.from_bytes(blake2b(stripped, digest_size=4).digest(), "big")


def rank(n_chars: int, doc_id: int | None, row: int) -> tuple:
    """Order of equal texts: the longest original, then the least doc_id, stays."""
    return -n_chars, doc_id is None, doc_id or 0, row


def fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Point each row at the first equal text of its batch, which carries the text."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary()).fill_null(b"")
        lengths = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_pylist()
        rows, ids = batch["row"].to_pylist(), batch["doc_id"].to_pylist()
        groups: dict[bytes, list[int]] = {}
        for k, text in enumerate(texts):
            groups.setdefault(text.as_py().translate(None, SPACES), []).append(k)
        n = len(rows)
        out = {name: [None] * n for name in ("text_sha256", "entry", "copies", "best_row", "best_doc", "best_chars", "n_bytes", "stripped")}
        for stripped, members in groups.items():
            digest = sha256(stripped).hexdigest()
            first = members[0]
            for k in members:
                out["text_sha256"][k], out["entry"][k] = digest, rows[first]
            best = min(members, key=lambda k: rank(lengths[k], ids[k], rows[k]))
            out["copies"][first], out["n_bytes"][first], out["stripped"][first] = len(members), len(stripped), stripped
            out["best_row"][first], out["best_doc"][first], out["best_chars"][first] = rows[best], ids[best], lengths[best]
        columns = {"row": rows, "doc_id": ids, "n_chars": lengths} | out
        types = {"text_sha256": pa.string(), "stripped": pa.binary()}
        yield pa.RecordBatch.from_arrays([pa.array(v, types.get(k, pa.int64())) for k, v in columns.items()], names=list(columns))


class Bucket:
    """Chains of texts by key; ``depth`` leading key bits are common to all keys."""

    def __init__(self, depth: int, prefix: int) -> None:
        self.depth, self.prefix = depth, prefix
        self.chains: dict[int, list[Text]] = {}


class Text:
    """One distinct text with the entries that hold it and the row that stays."""

    def __init__(self, stripped: bytes) -> None:
        self.stripped, self.entries, self.copies, self.best = stripped, [], 0, None


class HashRange:
    """Extendible hash index of the keys that share ``owner_bits`` leading bits."""

    def __init__(self, owner_bits: int, key_bits: int = 32) -> None:
        self.free_bits = key_bits - owner_bits
        self.depth = 0
        self.directory = [Bucket(0, 0)]

    def slot(self, key: int, depth: int) -> int:
        return (key & ((1 << self.free_bits) - 1)) >> (self.free_bits - depth)

    def find(self, key: int, stripped: bytes) -> Text:
        """The entry of a text, added if it is new."""
        bucket = self.directory[self.slot(key, self.depth)]
        while key not in bucket.chains and len(bucket.chains) >= BUCKET_TEXTS and bucket.depth < self.free_bits:
            self.split(bucket)
            bucket = self.directory[self.slot(key, self.depth)]
        chain = bucket.chains.setdefault(key, [])
        for text in chain:
            if text.stripped == stripped:
                return text
        chain.append(Text(stripped))
        return chain[-1]

    def split(self, bucket: Bucket) -> None:
        """Part a full bucket by the next key bit; double the directory if it is too coarse."""
        if bucket.depth == self.depth:
            self.directory = [b for b in self.directory for _ in range(2)]
            self.depth += 1
        halves = [Bucket(bucket.depth + 1, 2 * bucket.prefix + bit) for bit in (0, 1)]
        for key, chain in bucket.chains.items():
            halves[self.slot(key, bucket.depth + 1) & 1].chains[key] = chain
        width = 1 << (self.depth - bucket.depth - 1)
        start = 2 * bucket.prefix * width
        self.directory[start : start + 2 * width] = [halves[0]] * width + [halves[1]] * width

    def buckets(self) -> Iterator[Bucket]:
        last = None
        for bucket in self.directory:
            if bucket is not last:
                yield bucket
            last = bucket


def index_ranges(owner_bits: int, key=text_key):
    """Task that indexes its key range and returns one row per entry."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges: dict[int, HashRange] = {}
        for batch in batches:
            for row in batch.to_pylist():
                k = key(row["stripped"])
                owner = k >> (32 - owner_bits)
                text = ranges.setdefault(owner, HashRange(owner_bits)).find(k, row["stripped"])
                text.entries.append(row["entry"])
                text.copies += row["copies"]
                best = rank(row["best_chars"], row["best_doc"], row["best_row"])
                if text.best is None or best < text.best[0]:
                    text.best = best, row["best_row"], row["best_doc"]
        names = ["entry", "bucket", "key", "chained", "keep_row", "keep_id", "group_size"]
        for owner, found in ranges.items():
            rows = []
            for bucket in found.buckets():
                bits = owner_bits + bucket.depth
                name = format((owner << bucket.depth) | bucket.prefix, f"0{bits}b") if bits else ""
                for k, chain in bucket.chains.items():
                    for chained, text in enumerate(chain):
                        rows += [(entry, name, k, chained, *text.best[1:], text.copies) for entry in text.entries]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    return index


def exact_duplicates(documents: DataFrame, key=text_key) -> DataFrame:
    """Group the rows of ``documents`` (doc_id, text) by text without white space.

    Returns row, doc_id, keep_id, group_size, kept and text_sha256, for every
    row. Of equal texts the one with the most code points stays, then the least
    doc_id (null last), then the first row, so of repeated rows one stays. Null
    and empty texts are equal. Other columns are ignored; an empty table gives
    an empty result. ``key`` is the 32-bit hash that the index goes by; a poor
    one costs time and changes no result.
    """
    folder = tables.run_folder(documents.sparkSession, "exact-duplicates")
    return row_groups(tables.numbered(documents, "doc_id", "text"), folder, key)


def row_groups(texts: DataFrame, folder: str, key=text_key) -> DataFrame:
    """Group of every row of ``texts`` (row, doc_id, text), as ``exact_duplicates`` returns it."""
    rows = tables.stored(texts.mapInArrow(fold_batches, ROWS), folder, "rows")
    size = rows.agg(F.sum("n_bytes")).first()[0] or 0
    owner_bits = min(24, max(3, (size // OWNER_BYTES).bit_length()))
    firsts = rows.filter("stripped is not null").select("entry", "copies", "best_row", "best_doc", "best_chars", "stripped")
    owner = F.udf(lambda stripped: key(bytes(stripped)) >> (32 - owner_bits), "int", useArrow=True)
    owned = firsts.repartitionById(1 << owner_bits, owner("stripped"))
    index = tables.stored(owned.mapInArrow(index_ranges(owner_bits, key), INDEX), folder, "index")
    return rows.select("row", "doc_id", "text_sha256", "entry").join(index, "entry").select(
        "row", "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )


def without_copies(documents: DataFrame) -> DataFrame:
    """Rows of ``documents``, all columns, with one row of each text."""
    folder = tables.run_folder(documents.sparkSession, "copies")
    rows = tables.stored_rows(documents, folder)
    texts = rows.select("row", "document.doc_id", "document.text")
    dropped = row_groups(texts, folder).filter("not kept").select("row")
    return tables.without(rows, tables.stored(dropped, folder, "dropped"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row that stays for every document of the table ``documents``."""
    return exact_duplicates(tables.read(spark, data_dir, "documents")).drop("row")
