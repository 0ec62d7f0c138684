"""WARC archives of web pages, written and read by Spark as streams of segments.

A payload is a table of chunks, by record and chunk number. Each chunk is one
WARC segment, so an oversized payload is never one piece of memory, and Spark's
text writer and reader handle the archives on any file system it knows. A cut is
also made wherever a payload holds the line that begins a record, so that line
parts records without fail. Equal large payloads are stored once; the other
records revisit them.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator
from functools import partial
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import tables

VERSION = b"WARC/1.1\r\n"
CHUNK_BYTES = 1 << 20
# Payloads from this size on are stored once.
REVISIT_BYTES = 1000

# What the format calls a revisit of a record with the same payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = "record long, chunk int, chunks int, page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, data binary"


def chunks(payload: bytes) -> Iterator[bytes]:
    """Cut a payload one by one into chunks that do not hold the line that begins a record."""
    at = 0
    while True:
        end = min(len(payload), at + CHUNK_BYTES)
        line = payload.find(VERSION, at, end + len(VERSION) - 1)
        end = end if line < 0 else line + 1
        # The line break after a record would complete such a line.
        if payload.endswith(VERSION.rstrip(), at, end):
            end -= len(VERSION.rstrip()) - 1
        yield payload[at:end]
        at = end
        if at >= len(payload):
            return


def record_text(fields: dict[str, object], data: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return VERSION + head.encode() + f"Content-Length: {len(data)}\r\n\r\n".encode() + data


def write_records(date: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out, held = [], 0

    def records() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])

    for batch in batches:
        for row in (batch.slice(k, 1).to_pylist()[0] for k in range(len(batch))):
            revisit = row["record_type"] == "revisit"
            payload = b"" if revisit else (row["html"] or "").encode()
            total = sum(1 for _ in chunks(payload))
            for n, data in enumerate(chunks(payload)):
                fields = {
                    "WARC-Type": row["record_type"] if n == 0 else "continuation",
                    "WARC-Record-ID": f"<urn:record:{row['record']}:{n}>",
                    "WARC-Date": date,
                    "WARC-Target-URI": re.sub(r"\s", "%20", row["url"] or "") or None,
                    "WARC-Page-ID": row["page_id"],
                    "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
                    "WARC-Payload-Length": row["payload_bytes"],
                    "WARC-Profile": SAME_PAYLOAD if revisit else None,
                    "WARC-Refers-To": f"<urn:record:{row['refers_to_record']}:0>" if revisit else None,
                    "WARC-Refers-To-Page-ID": row["refers_to"],
                    "WARC-Segment-Number": n + 1,
                    "WARC-Segment-Origin-ID": f"<urn:record:{row['record']}:0>" if n else None,
                    "WARC-Segment-Total": total,
                }
                out.append(record_text(fields, data))
                held += len(out[-1])
                if held >= CHUNK_BYTES:
                    yield records()
                    out, held = [], 0
    if out:
        yield records()


def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for value in batch["value"]:
            text = value.as_py()
            if not text:
                continue
            head, _, rest = text.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
            data = rest[: int(fields["Content-Length"])]
            if len(data) < int(fields["Content-Length"]):
                raise ValueError(f"record {fields['WARC-Record-ID']} is cut short")
            record = int(fields["WARC-Record-ID"].split(":")[2])
            number = lambda name: int(fields[name]) if name in fields else None
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            rows.append((record, number("WARC-Segment-Number") - 1, number("WARC-Segment-Total"), number("WARC-Page-ID"), fields["WARC-Type"], number("WARC-Refers-To-Page-ID"), number("WARC-Payload-Length"), digest, data))
        if rows:
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            names = [x.split()[0] for x in RECORDS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def check_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest chunks in order of record and number; a payload is never held whole."""
    digest, size, expected = sha1(), 0, 0
    for batch in batches:
        whole = []
        for k in range(len(batch)):
            row = batch.slice(k, 1).to_pylist()[0]
            if row["chunk"] == 0:
                digest, size, expected = sha1(), 0, 0
                first = row
            if row["chunk"] != expected:
                raise ValueError(f"record {row['record']} lacks chunk {expected}")
            digest.update(row["data"])
            size, expected = size + len(row["data"]), expected + 1
            if expected == row["chunks"]:
                revisit = first["record_type"] == "revisit"
                found = (first["payload_bytes"], first["payload_digest"]) if revisit else (size, digest.hexdigest())
                if found != (first["payload_bytes"], first["payload_digest"]):
                    raise ValueError(f"record {row['record']} does not match its digest")
                whole.append((first["page_id"], *found, first["record_type"], first["refers_to"]))
        if whole:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*whole, strict=True), kinds, strict=True)], names=names)


def write_archives(pages: DataFrame, path: str) -> None:
    """Archive ``pages`` (page_id, url, html) as WARC files in the folder ``path``.

    Of equal payloads of 1000 bytes or more, the one of the largest page_id is
    stored and the others revisit it; rows that repeat its page_id are stored
    too. Null payloads are empty; other columns are ignored.
    """
    size, digest = F.octet_length(F.coalesce("html", F.lit(""))), F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    pages = tables.numbered(pages, "page_id", "url", "html").withColumnRenamed("row", "record")
    pages = pages.withColumn("payload_bytes", size.cast("long")).withColumn("payload_digest", digest)
    copies = pages.filter(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("payload_digest").agg(F.max(F.struct("page_id", "record")).alias("_to"), F.count("*").alias("n"))
    marked = pages.join(copies.filter("n > 1").select("payload_digest", F.col("_to.page_id").alias("stored"), F.col("_to.record").alias("refers_to_record")), "payload_digest", "left")
    revisit = F.coalesce(F.col("stored") != F.coalesce("page_id", F.col("stored") - 1), F.lit(False))
    marked = marked.withColumn("record_type", F.when(revisit, "revisit").otherwise("response")).withColumn("refers_to", F.when(revisit, F.col("stored")))
    marked = marked.withColumn("html", F.when(~revisit, F.col("html")))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = marked.mapInArrow(partial(write_records, date), "value binary")
    records.select(F.col("value").cast("string")).write.options(lineSep="\r\n\r\n", compression="gzip").text(path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Chunk table of the archives in ``path``: a row per record and chunk number."""
    lines = spark.read.option("lineSep", VERSION.decode()).text(path)
    return lines.select(F.col("value").cast("binary").alias("value")).mapInArrow(parse_records, RECORDS)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Pages of the archives in ``path``, each payload checked against its digest.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    Only records of several chunks are brought together and put in order.
    """
    found = read_chunks(spark, path)
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    single = found.filter("chunks = 1").mapInArrow(check_chunks, schema)
    several = found.filter("chunks > 1").repartition("record").sortWithinPartitions("record", "chunk")
    return single.union(several.mapInArrow(check_chunks, schema))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the table ``pages`` and report every page as it reads back."""
    path = tables.run_folder(spark, "archives")
    write_archives(tables.read(spark, data_dir, "pages"), path)
    return read_archives(spark, path)
