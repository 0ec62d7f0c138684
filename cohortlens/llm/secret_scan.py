"""Secrets in texts: assignments, access keys, hex strings and confirmed encodings.

Plain patterns find the obvious secrets. Long base64 and hex strings are decoded
and reported only if their structure confirms them: a signed token whose header
names its algorithm, a private key in nested length-prefixed fields (DER or SSH), or
text that itself assigns a secret or holds an access key.
"""

from __future__ import annotations

import json
import re
from base64 import b64decode
from binascii import Error, unhexlify
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm import spans, tables
from cohortlens.llm.spans import Span

KINDS = ("assign", "access", "hex", "signed_token", "der_key", "ssh_key", "encoded_secret")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")
# First and last line of a key file, and what stands between them: header lines,
# escaped line breaks and padding, and pieces of base64.
KEY_MARK = re.compile(r"-----(BEGIN|END) ([A-Z0-9 ]+)-----")
KEY_PART = re.compile(r"[A-Za-z0-9-]++:\x20[^\r\n\\]*+|\\+(?:u003[dD]|[nrt])|([A-Za-z0-9+/]++=*+)")
# Base64 outside key files may break over lines as well.
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}(?:\r?\n[A-Za-z0-9+/_-]{16,})*={0,2}")
LONG_HEX = re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-fA-F]{2}){24,}(?![0-9A-Za-z])")
# Field tags of DER, the bit that marks fields of fields, and the first bytes of an SSH private key.
INTEGER, OCTETS, SEQUENCE, CONSTRUCTED = 0x02, 0x04, 0x30, 0x20
SSH_MARK = b"openssh-key-v1\0"
SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def base_spans(text: str) -> list[Span]:
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def from_base64(text: str) -> bytes:
    """Decode either alphabet, with or without padding; empty if it is not base64."""
    text = re.sub(r"[\r\n=]", "", text).replace("-", "+").replace("_", "/")
    try:
        return b64decode(text[: len(text) - (len(text) % 4 == 1)] + "=" * (-len(text) % 4 % 3), validate=True)
    except Error:
        return b""


def der_fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of the DER fields that fill ``data`` exactly; None if they do not."""
    at, fields = 0, []
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + size > len(data) or tag & 0x1F == 0x1F:
            return None
        fields.append((tag, data[at : at + size]))
        at += size
    return fields


def well_nested(fields: list[tuple[int, bytes]] | None, depth: int = 0) -> bool:
    """Whether all fields within fields have right lengths, too."""
    return fields is not None and depth <= 8 and all(not tag & CONSTRUCTED or well_nested(der_fields(body), depth + 1) for tag, body in fields)


def private_key(data: bytes) -> bool:
    """Whether ``data`` is a private key in DER, plain or encrypted.

    A plain one is a sequence that begins with a small version number, an
    encrypted one an algorithm and a string of bytes. Public keys and
    certificates begin otherwise.
    """
    outer = der_fields(data)
    if not outer or len(outer) > 1 or outer[0][0] != SEQUENCE or not well_nested(outer):
        return False
    fields = der_fields(outer[0][1]) or []
    versioned = len(fields) > 1 and fields[0][0] == INTEGER and len(fields[0][1]) == 1
    return versioned or [tag for tag, _ in fields] == [SEQUENCE, OCTETS]


def ssh_private_key(data: bytes) -> bool:
    """Whether ``data`` is an SSH private key file: three strings, a count of keys, the public keys and the private part."""
    at, left, counted = len(SSH_MARK), 3, False
    while data.startswith(SSH_MARK) and left and at + 4 <= len(data):
        at, left = at + 4 + int.from_bytes(data[at : at + 4], "big"), left - 1
        if not left and not counted:
            at, left, counted = at + 4, int.from_bytes(data[at : at + 4], "big") + 1, True
    return not left and at == len(data)


def structure(data: bytes) -> str | None:
    """What kind of secret decoded bytes are, if their structure shows it."""
    if len(data) >= 32 and private_key(data):
        return "der_key"
    if ssh_private_key(data):
        return "ssh_key"
    if data.isascii():
        text = data.decode()
        if ACCESS.search(text) or any(m.end(1) - m.start(1) >= 6 for m in ASSIGN.finditer(text)):
            return "encoded_secret"
    return None


def key_files(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and joined base64 of each body between a BEGIN and its END line.

    Lines may be of any length, indented, quoted or joined by escaped breaks.
    """
    begin = None
    for mark in KEY_MARK.finditer(text):
        if begin and mark[1] == "END" and mark[2] == begin[2]:
            parts = [m for m in KEY_PART.finditer(text, begin.end(), mark.start()) if m[1]]
            if parts:
                yield parts[0].start(), parts[-1].end(), "".join(m[1] for m in parts)
        begin = mark if mark[1] == "BEGIN" else None


def confirmed_spans(text: str, _: list[Span]) -> list[Span]:
    found: list[Span] = []
    if "eyJ" in text:
        for m in SIGNED.finditer(text):
            try:
                header = json.loads(from_base64(m[1]))
            except (ValueError, RecursionError):
                continue
            if isinstance(header, dict) and "alg" in header:
                found.append(("signed_token", *m.span()))
    files = []
    if "-----BEGIN " in text:
        for start, end, body in key_files(text):
            if kind := structure(from_base64(body)):
                files.append((kind, start, end))
    encoded: list[Span] = []
    for pattern, decode in ((BASE64, from_base64), (LONG_HEX, unhexlify)):
        for m in pattern.finditer(text):
            if kind := structure(decode(m[0])):
                encoded.append((kind, *m.span()))
    return found + spans.apart_from(encoded, files) + files


def secrets(documents: DataFrame) -> DataFrame:
    """Secrets in every text of ``documents`` (doc_id, text).

    Returns doc_id, the number of assignments, access keys and hex strings, a
    digest of those spans, and all spans as ``kind:start:end`` in code points.
    Null and empty texts have none; repeated rows are scanned each; other
    columns are ignored.
    """
    return documents.select("doc_id", "text").mapInArrow(spans.scan_texts(base_spans, confirmed_spans, KINDS, 3), SCHEMA)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document of the table ``documents``."""
    return secrets(tables.read(spark, data_dir, "documents"))
