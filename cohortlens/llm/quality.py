"""Quality rules: plain text measures and a logistic regression on hashed n-grams.

The model sees how often hashed words and three-byte sequences occur in a text.
It learns from a bounded sample of labelled rows; a part that the fit does not
see calibrates its probabilities. A text's score is a sum of table entries, so
whole texts are scored at memory speed in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import learning, tables, words

# Labelled rows that the model is fitted on.
TRAINING_ROWS = 4000
KEEP_PROBABILITY = 0.5
MIN_WORDS = 20
REPEAT_WINDOW = 8
REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
WORD_SLOTS = GRAM_SLOTS = 2048

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS)] = True
_WORD_CHARACTER = ~words.IS_SPACE
_WORD_CHARACTER[0x80:0xC0] = False

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, probability double"


def gram_slots(data: np.ndarray) -> np.ndarray:
    """Slot of the three bytes from each position on."""
    codes = data.astype(np.uint32)
    joined = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
    return (joined * np.uint32(0x9E3779B1)) >> np.uint32(21)


def repeated_words(hashes: np.ndarray) -> int:
    """Words covered by eight-word windows that occur twice or more in the text."""
    if len(hashes) <= REPEAT_WINDOW:
        return 0
    found = words.windows(hashes, REPEAT_WINDOW)
    order = np.sort(found)
    again = order[1:][order[1:] == order[:-1]]
    if not len(again):
        return 0
    change = np.zeros(len(hashes) + 1, dtype=np.int64)
    at = np.flatnonzero(np.isin(found, again))
    change[at] += 1
    np.subtract.at(change, at + REPEAT_WINDOW, 1)
    return int((np.cumsum(change) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def features(text: bytes) -> np.ndarray:
    """Share of each word slot and each three-byte slot, for the fit."""
    data = np.frombuffer(text, dtype=np.uint8)
    hashes = [words.hash_spans(x, *words.word_bounds(x, data[:0])) for x in words.long_row(data)]
    hashes = np.concatenate([np.zeros(0, np.uint64), *hashes])
    of_words = np.bincount((hashes >> np.uint64(53)).astype(np.int64), minlength=WORD_SLOTS) / max(1, len(hashes))
    of_grams = np.bincount(gram_slots(data), minlength=GRAM_SLOTS) / max(1, len(data))
    return np.concatenate([of_words, of_grams]).astype(np.float32)


def fit(texts: list[bytes], good: np.ndarray) -> tuple[np.ndarray, float]:
    """Calibrated weights of both slot tables and an intercept."""
    if min(good.sum(), len(good) - good.sum()) < 4:
        return np.zeros(WORD_SLOTS + GRAM_SLOTS), 4.0
    x = np.stack([features(text) for text in texts])
    # Every fourth text of each class calibrates.
    mixed = np.random.default_rng(1).permutation(len(x))
    apart = np.zeros(len(x), dtype=bool)
    apart[mixed[np.argsort(good[mixed], kind="stable")][::4]] = True
    w, b = learning.fit_logistic(x[~apart], good[~apart], penalty=0.01)
    slope, shift = learning.fit_logistic((x[apart] @ w + b)[:, None], good[apart], penalty=1e-4, steps=2000, balanced=False)
    return w * slope[0], b * slope[0] + shift


def measure(weights: np.ndarray, intercept: float):
    """Task that measures and scores whole texts."""
    of_word, of_gram = weights[:WORD_SLOTS], weights[WORD_SLOTS:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = words.text_bytes(batch["text"])
            characters, symbols, n_words = (np.zeros(len(batch), dtype=np.int64) for _ in range(3))
            word_score, gram_score = np.zeros(len(batch)), np.zeros(len(batch))
            hashes: list[list[np.ndarray]] = [[] for _ in range(len(batch))]
            for at, to, part, rows in words.segments(data, bounds):
                starts, ends = words.word_bounds(part, rows)
                found = words.hash_spans(part, starts, ends)
                cuts = np.searchsorted(starts, rows)
                grams = np.zeros(len(part))
                if len(part) > 2:
                    grams[:-2] = of_gram[gram_slots(part)]
                    for back in (1, 2):
                        grams[rows[rows >= back] - back] = 0
                characters[at:to] += row_sums(_WORD_CHARACTER[part], rows)
                symbols[at:to] += row_sums(_IS_SYMBOL[part], rows)
                n_words[at:to] += np.diff(cuts)
                word_score[at:to] += row_sums(of_word[(found >> np.uint64(53)).astype(np.int64)], cuts)
                gram_score[at:to] += row_sums(grams, rows)
                for k in range(to - at):
                    hashes[at + k].append(found[cuts[k] : cuts[k + 1]])
            lines = [repeated_lines(data[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            repeats = [repeated_words(x[0] if len(x) == 1 else np.concatenate(x)) if x else 0 for x in hashes]
            score = word_score / np.maximum(1, n_words) + gram_score / np.maximum(1, np.diff(bounds)) + intercept
            kept = [name for name in batch.schema.names if name != "text"]
            found = [n_words, characters, symbols, np.array(lines, np.int64), np.array(repeats, np.int64), learning.probability(score)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in kept), *map(pa.array, found)], names=[*kept, *(x.split()[0] for x in MEASURES.split(", "))]
            )

    return run


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Measure every text of ``documents`` (doc_id, text) and say which to keep.

    ``labels`` (doc_id, quality) marks some rows as good, 1, or poor, 0. Returns
    row, doc_id, the measures, the probability that the text is good,
    base_failed (fewer than 20 words, or over 30 % of them in repeated
    eight-word windows) and kept (not failed, and a probability of 0.5 or more).
    Null and empty texts have no words and fail. Repeated rows are scored each;
    other columns are ignored. With fewer than four labelled texts of either kind
    only the measures decide.
    """
    texts, good = learning.labelled_sample(documents, labels, F.col("quality"), TRAINING_ROWS)
    scored = tables.numbered(documents, "doc_id", "text").mapInArrow(measure(*fit(texts, good)), f"row long, doc_id long, {MEASURES}")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("probability") >= KEEP_PROBABILITY))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``documents``, all columns, that the rules and the model keep."""
    run = measure(*fit(*learning.labelled_sample(documents, labels, F.col("quality"), TRAINING_ROWS)))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = next(run(iter([batch.select(["text"])])))
            n_words, repeats, likely = (found[name].to_numpy() for name in ("n_words", "n_repeat_words", "probability"))
            failed = (n_words < MIN_WORDS) | (100 * repeats > REPEAT_PERCENT * n_words)
            yield batch.filter(pa.array(~failed & (likely >= KEEP_PROBABILITY)))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict for every document of the table ``documents``."""
    found = quality(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "labels"))
    return found.drop("row")
