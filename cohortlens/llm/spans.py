"""Spans that scans find in texts, and the columns reported about them."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa

Span = tuple[str, int, int]


def joined(found: list[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of each span, by start and then by kind."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(found, key=lambda x: (x[1], kinds.index(x[0]), x[2])))


def apart_from(found: list[Span], taken: list[Span]) -> list[Span]:
    """Spans of ``found`` that overlap none of ``taken``."""
    bounds = sorted((a, b) for _, a, b in taken)
    starts, reach = [a for a, _ in bounds], [0, *accumulate((b for _, b in bounds), max)]
    return [x for x in found if reach[bisect_left(starts, x[2])] <= x[1]]


def scan_texts(base: Callable[[str], list[Span]], added: Callable[[str, list[Span]], list[Span]], kinds: tuple[str, ...], n_base: int):
    """Task that reports the spans of whole texts; offsets count code points."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch["text"]:
                text = value.as_py() or ""
                found = base(text)
                counts = [sum(k == kind for k, _, _ in found) for kind in kinds[:n_base]]
                digest = sha256(joined(found, kinds).encode()).hexdigest()
                rows.append((*counts, digest, joined(found + added(text, found), kinds)))
            columns = [*zip(*rows, strict=True)] if rows else [()] * (n_base + 2)
            types = [pa.int64()] * n_base + [pa.string()] * 2
            names = [*(f"n_{kind}" for kind in kinds[:n_base]), "base_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns, types)], names=["doc_id", *names])

    return run
