"""Stretches of words that repeat with a period, found while the words are appended.

Every completed block of 1, 2, 4, ... words becomes a catcher that waits for its
own next occurrence. An appended word completes one new block-long suffix per
block size, which is compared with the catchers one to two periods back: a match
is a caught square in the making. Squares of one period whose catchers follow
each other merge into a run. The comparisons that a batch of appended words
brings are made together as array operations, so the result does not depend on
how the words are dealt over calls.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import mix

# A run repeats its period at least this often and has at least so many words.
MIN_PERIODS, MIN_WORDS = 4, 6
# Words of several texts that one catcher sees together.
STREAM_WORDS = 1 << 16

FOUND = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


class Level:
    """Catchers for the periods from ``period`` to twice that, by blocks of half of it."""

    def __init__(self, period: int) -> None:
        self.period, self.block = period, max(1, period // 2)
        self.compared = 0
        # Squares being merged: period, first and last catcher that found itself again.
        self.open = np.zeros((3, 0), dtype=np.int64)


class SquareCatcher:
    """Runs of a stream of symbols; ``longest`` is the greatest length that a run can have."""

    def __init__(self, longest: int) -> None:
        self.symbols = np.zeros(0, dtype=np.uint64)
        self.levels = [Level(1 << k) for k in range(max(0, longest // MIN_PERIODS).bit_length())]
        self.runs: list[tuple[int, int, int]] = []

    def append(self, symbols: np.ndarray, last: bool = False) -> None:
        """Advance all catchers by ``symbols``; with ``last`` the stream ends here."""
        self.symbols = np.concatenate([self.symbols, mix(symbols.astype(np.uint64) + np.uint64(1))])
        end = len(self.symbols)
        active = [level for level in self.levels if end >= MIN_PERIODS * level.period]
        # Names of all stretches of one block length, equal where the stretches are.
        origin = min((max(0, level.compared - 2 * level.period) for level in active), default=end)
        names, length = self.symbols[origin:], 1
        for level in active:
            if length < level.block:
                names = mix(names[:-length] * np.uint64(0x9E3779B97F4A7C15) + mix(names[length:]))
                length = level.block
            self.catch(level, names, origin, end)
            self.merge(level, end, last)

    def catch(self, level: Level, names: np.ndarray, origin: int, end: int) -> None:
        """Compare the suffixes that are new to ``level`` with its catchers."""
        period, block = level.period, level.block
        found = [level.open]
        suffix = np.arange(max(level.compared, period), end - block + 1)
        for back in range(period // block):
            catcher = ((suffix - period) & -block) - back * block
            hit = (names[suffix - origin] == names[np.maximum(catcher, origin) - origin]) & (catcher >= 0)
            found.append(np.stack([(suffix - catcher)[hit], catcher[hit], catcher[hit]]))
        level.compared = max(level.compared, end - block + 1)
        squares = np.concatenate(found, axis=1)
        squares = squares[:, np.lexsort((squares[1], squares[0]))]
        apart = (np.diff(squares[0]) != 0) | (squares[1, 1:] != squares[2, :-1] + block)
        edge = np.ones(min(1, squares.shape[1]), dtype=bool)
        level.open = np.stack([*squares[:2, np.concatenate([edge, apart])], squares[2, np.concatenate([apart, edge])]])

    def merge(self, level: Level, end: int, last: bool) -> None:
        """Report the squares that no later symbol can extend as runs.

        Shorter periods end first, so a period that only repeats a shorter one
        lies within a run that is known by now.
        """
        period, first, final = level.open
        block = level.block
        done = np.full(len(period), last) | (final + period + 3 * block <= end)
        level.open = level.open[:, ~done]
        wide = done & (final - first + 3 * block - 2 >= np.maximum(MIN_WORDS - period, (MIN_PERIODS - 1) * period))
        if not wide.any():
            return
        period, first, final = period[wide], first[wide], final[wide]
        if known := sorted(run for run in self.runs if run[1] - run[0] >= 3 * level.period and run[2] < level.period):
            starts, ends, _ = np.array(known).T
            before = np.searchsorted(starts, first, side="right") - 1
            new = (before < 0) | (ends[before] < final + block + period)
            period, first, final = period[new], first[new], final[new]
        for q, a, b in zip(period.tolist(), first.tolist(), final.tolist(), strict=True):
            a, b = max(0, a - block), min(b + 2 * block, end - q)
            same = np.concatenate([[False], self.symbols[a:b] == self.symbols[a + q : b + q], [False]])
            edges = np.flatnonzero(same[1:] != same[:-1]) + a
            for start, stop in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
                if stop - start + q >= max(MIN_WORDS, MIN_PERIODS * q):
                    self.runs.append((start, stop + q, q))


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Runs (start, length, period) of each list of words, by start and period."""
    codes = {word: code for code, word in enumerate(set(chain.from_iterable(texts)))}
    bounds = np.cumsum([0, *(len(words) + 1 for words in texts)])
    # A symbol of its own parts each text from the next.
    symbols = (chain(map(codes.__getitem__, words), [len(codes) + k]) for k, words in enumerate(texts))
    catcher = SquareCatcher(max(map(len, texts), default=0))
    catcher.append(np.fromiter(chain.from_iterable(symbols), dtype=np.uint64, count=int(bounds[-1])), last=True)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, end, period in sorted(catcher.runs, key=lambda run: (run[0], run[2])):
        at = int(np.searchsorted(bounds, start, side="right")) - 1
        found[at].append((start - int(bounds[at]), end - start, period))
    return found


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, each run reduced to its first period, joined by one space."""
    if runs:
        keep = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[k] for k in np.flatnonzero(keep)]
    return b" ".join(words)


def streams(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[list[bytes]]]]:
    """Ids and words of the texts of a batch, a bounded number of words at a time."""
    ids, texts, n = [], [], 0
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.large_binary()), strict=True):
        words = (text.as_py() or b"").split()
        if n and n + len(words) > STREAM_WORDS:
            yield ids, texts
            ids, texts, n = [], [], 0
        ids.append(doc_id)
        texts.append(words)
        n += len(words)
    if ids:
        yield ids, texts


def collapse_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        for ids, texts in streams(batch):
            runs = find_runs(texts)
            shown = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in row] for row in runs]
            columns = [
                pa.array(ids, pa.int64()),
                pa.array(map(len, texts), pa.int64()),
                pa.array(shown, kind),
                pa.array([*map(collapse, texts, runs)], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Periodic runs of every text of ``documents`` (doc_id, text), and the text without them.

    Words are parted by spaces and ``\\t \\n \\v \\f \\r``. A run is a longest
    stretch with a smallest period q that holds q at least four times and has
    six words or more. Returns doc_id, n_words, runs (start, length, period) and
    collapsed, which keeps the first period of each run. Null and empty texts have
    no words and no run; a text of any length is one unit of work, whose memory
    grows with it; repeated rows are answered each; other columns are ignored; an
    empty table gives an empty result.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(collapse_texts, FOUND)


def run_report(documents: DataFrame) -> DataFrame:
    """The longest run of each document, with digests of all its runs and of the collapsed text."""
    longest = F.get(F.array_sort(F.transform("runs", lambda r: F.struct((-r.length).alias("order"), r.start.alias("start"), r.period.alias("period")))), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    found = collapse_runs(documents).withColumn("longest", longest)
    length, period = -F.col("longest.order"), F.col("longest.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

