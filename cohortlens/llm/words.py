"""Words of whole Arrow text columns as NumPy arrays.

A word is a maximal run of bytes other than space and ``\\t \\n \\v \\f \\r``.
Words are hashed to 64 bits without making a Python object for each, so the
operators that compare word sequences run at memory speed inside a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
# Bytes of text handled at once; bounds the memory of the arrays below.
BLOCK_BYTES = 1 << 18

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(SPACES)] = True
_CODES = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base modulo 2**64, and their inverses."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 4096)
        up = np.full(size, _BASE, dtype=np.uint64)
        down = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        up[0] = down[0] = 1
        _POWERS["up"], _POWERS["down"] = np.cumprod(up), np.cumprod(down)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8), bounds


def word_bounds(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word of ``data``; no word crosses a row boundary."""
    inside = ~IS_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = rows[(rows > 0) & (rows < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hash of each span of ``data``; ``lower`` folds A-Z to a-z."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER_CODES if lower else _CODES)[data] * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def blocks(bounds: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``limit`` bytes; a longer row stands alone."""
    at = 0
    while at < len(bounds) - 1:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
        yield at, to
        at = to


def hashed_windows(column: pa.Array, width: int, lower: bool = False) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row's number with the hashes of its windows of ``width`` words, in order.

    A row with fewer words is one window of its own; no words give no window.
    ``width`` 1 gives the words themselves.
    """
    data, bounds = text_bytes(column)
    for at, to in blocks(bounds):
        base, end = bounds[at], bounds[to]
        if end - base > 2 * BLOCK_BYTES:
            none = np.zeros(0, dtype=np.int64)
            words = np.concatenate([hash_spans(x, *word_bounds(x, none), lower) for x in long_row(data[base:end])])
            cuts = np.array([0, len(words)])
        else:
            part, rows = data[base:end], bounds[at : to + 1] - base
            starts, ends = word_bounds(part, rows)
            words, cuts = hash_spans(part, starts, ends, lower), np.searchsorted(starts, rows)
        joined = windows(words, width)
        for k in range(to - at):
            first, last = cuts[k], cuts[k + 1]
            yield at + k, joined[first : last - width + 1] if last - first >= width else windows(words[first:last], width)


def long_row(data: np.ndarray) -> Iterator[np.ndarray]:
    """Parts of one long text, cut between words."""
    at = 0
    while at < len(data):
        to = min(len(data), at + BLOCK_BYTES)
        while to < len(data):
            spaces = np.flatnonzero(IS_SPACE[data[max(at, to - BLOCK_BYTES) : to]])
            if len(spaces):
                to = max(at, to - BLOCK_BYTES) + int(spaces[-1]) + 1
                break
            to = min(len(data), to + BLOCK_BYTES)
        yield data[at:to]
        at = to


def segments(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Text of rows ``at`` to ``to`` with the rows' bounds in it.

    A long row comes in several segments, so sums over rows add up.
    """
    for at, to in blocks(bounds):
        part = data[bounds[at] : bounds[to]]
        if len(part) <= 2 * BLOCK_BYTES:
            yield at, to, part, bounds[at : to + 1] - bounds[at]
        else:
            for cut in long_row(part):
                yield at, to, cut, np.array([0, len(cut)])


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every window of ``width`` consecutive words, by its first word."""
    n = min(width, len(hashes))
    if not n or width == 1:
        return hashes
    total = hashes[: len(hashes) - n + 1] * _CODES[0]
    for k in range(1, n):
        total += hashes[k : k + len(total)] * _CODES[k]
    return mix(total + np.uint64(n))
