"""Toxicity scores from a subsequence string kernel with Nyström landmarks.

Two words are alike by the three-byte subsequences they share. Gaps are allowed
within six bytes and count less the wider they are, so a word with an inserted
letter stays close to the plain one; marks between letters are skipped. A support vector machine learns from the words
of labelled sentences, mapped onto a set of landmark words. Its decision is a
weighted sum of landmark kernels, and so of subsequences: it collapses into one
table, and any word costs a few look-ups. The words of a text then give its
score through a logistic curve fitted on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import learning, tables, words

# Labelled texts of each class that the model is fitted on.
TRAINING_ROWS = 2000
# Different words that the word machine is fitted on; insults are all among them.
TRAINING_WORDS = 40_000
TOXIC_SCORE = 0.7
LANDMARKS = 384
SLOTS = 1 << 16
SPAN, DECAY = 6, 0.4
# Weight of all other words against that of all insults, and the decision value
# from which a word begins to count.
OTHERS_WEIGHT, WORD_MARGIN = 30.0, 0.0
# A word is an example of an insult when it is in so many toxic texts, and in
# so many times as many of them as of the clean texts. Rarer such words are left out.
RATIO, MIN_TEXTS = 5.0, 4
STEPS = [(j, k) for j in range(1, SPAN - 1) for k in range(j + 1, SPAN)]
MARKS = np.zeros(256, dtype=bool)
MARKS[[c for c in range(128) if not chr(c).isalnum()]] = True


def without_marks(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text without the marks between two letters, and the rows' bounds in it."""
    letter = ~(MARKS[data] | words.IS_SPACE[data])
    kept = np.ones(len(data), dtype=bool)
    kept[1:-1] = ~(MARKS[data[1:-1]] & ~words.IS_SPACE[data[1:-1]] & letter[:-2] & letter[2:])
    return data[kept], np.concatenate([[0], np.cumsum(kept)])[rows]


def spans_of_words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of words without outer marks; a run of single letters is one word."""
    starts, ends = words.word_bounds(data, rows)
    for _ in range(4):
        starts = starts + ((ends - starts > 1) & MARKS[data[starts]])
        ends = ends - ((ends - starts > 1) & MARKS[data[ends - 1]])
    single = ends - starts == 1
    joined = np.zeros(len(starts), dtype=bool)
    joined[1:] = single[1:] & single[:-1] & (starts[1:] - ends[:-1] == 1)
    joined[np.searchsorted(starts, rows[1:-1])[np.searchsorted(starts, rows[1:-1]) < len(starts)]] = False
    return starts[~joined], ends[~np.append(joined[1:], False)] if len(starts) else ends


def subsequences(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern: positions, table slots and weight of the subsequences.

    ``ends`` is the end of the word that holds each position, 0 outside words.
    """
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    at = np.arange(len(data))
    for j, k in STEPS:
        inside = np.flatnonzero(at + k < ends)
        codes = low[inside] | low[inside + j] << np.uint32(8) | low[inside + k] << np.uint32(16)
        yield inside, (codes * np.uint32(0x9E3779B1)) >> np.uint32(16), DECAY ** (k - 2)


def ends_by_position(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.zeros(n, dtype=np.int64)
    if len(starts):
        sizes = ends - starts
        first = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        out[first + np.arange(sizes.sum())] = np.repeat(ends, sizes)
    return out


def norms(sizes: np.ndarray) -> np.ndarray:
    """Length of a word of ``sizes`` bytes in the space of subsequences."""
    total = np.zeros(len(sizes))
    for _, k in STEPS:
        total += np.maximum(0, sizes - k) * DECAY ** (2 * (k - 2))
    return np.sqrt(np.maximum(total, 1))


def word_values(table: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum over ``table`` (slots, or slots by landmarks) of each word's subsequences."""
    total = np.zeros((len(data) + 1, *table.shape[1:]), dtype=np.float32)
    for at, slots, weight in subsequences(data, ends_by_position(len(data), starts, ends)):
        total[at] += np.float32(weight) * table[slots]
    sums = np.add.reduceat(total, np.stack([starts, ends], 1).ravel(), axis=0)[::2] if len(starts) else total[:0]
    return sums / norms(ends - starts).reshape(-1, *[1] * (table.ndim - 1))


class Model:
    """Subsequence table and offset for words; weights for texts."""

    def __init__(self) -> None:
        self.table, self.offset = np.zeros(SLOTS, np.float32), 0.0
        self.weights, self.intercept = np.zeros(3), -4.0

    def text_features(self, hits: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """How much insult a text holds, how dense it is and how long the text is."""
        return np.stack([np.minimum(hits, 8), np.log1p(50 * hits / np.maximum(20, n_words)), np.log1p(n_words)], 1)

    def hits(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Insults, each counted up to 1, and words of every text."""
        hits, n_words = np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1)
        for at, to, part, rows in words.segments(data, bounds):
            part, rows = without_marks(part, rows)
            starts, ends = spans_of_words(part, rows)
            cuts = np.searchsorted(starts, rows)
            value = np.clip(4 * (word_values(self.table, part, starts, ends) + self.offset - WORD_MARGIN), 0, 1)
            hits[at:to] += np.diff(np.concatenate([[0], np.cumsum(value)])[cuts])
            n_words[at:to] += np.diff(cuts)
        return hits, n_words

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return learning.probability(self.text_features(*self.hits(data, bounds)) @ self.weights + self.intercept)


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), dtype=np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in texts])]).astype(np.int64)


def vocabulary(texts: list[bytes], toxic: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Words of the labelled sentences and how many clean and toxic texts hold them."""
    counts: dict[bytes, list[int]] = {}
    for text, label in zip(texts, toxic, strict=True):
        data = np.frombuffer(text, dtype=np.uint8)
        held = set()
        for part in words.long_row(data):
            part, _ = without_marks(part, data[:0].astype(np.int64))
            held |= {part[a:b].tobytes().lower() for a, b in zip(*spans_of_words(part, np.array([0, len(part)])), strict=True)}
        for word in held:
            counts.setdefault(word, [0, 0])[label] += 1
    return [*counts], np.array([*counts.values()], dtype=np.float64).reshape(-1, 2)


def fit(texts: list[bytes], toxic: np.ndarray) -> Model:
    """Fit the word machine on three quarters of the texts, the curve on the rest."""
    model = Model()
    if len(texts) < 8 or toxic.min() == toxic.max():
        return model
    apart = np.random.default_rng(1).permutation(len(texts)) % 4 == 0
    found, counts = vocabulary([t for t, x in zip(texts, apart, strict=True) if not x], toxic[~apart])
    n_clean, n_toxic = np.bincount(toxic[~apart], minlength=2)
    insult = counts[:, 1] * n_clean > RATIO * (counts[:, 0] + 0.5) * n_toxic
    known = insult & (counts[:, 1] >= MIN_TEXTS)
    others = np.random.default_rng(2).permutation(np.flatnonzero(~insult))
    known[others[: max(0, TRAINING_WORDS - known.sum())]] = True
    # Landmarks: the insults in most texts, and the most frequent other words.
    order = np.argsort(-counts[:, 1] * insult - counts[:, 0] * ~insult / n_clean, kind="stable")
    chosen = np.concatenate([order[insult[order]][: LANDMARKS // 2], order[~insult[order]][: LANDMARKS // 2]])
    landmarks = np.zeros((SLOTS, len(chosen)), dtype=np.float32)
    for k, at in enumerate(chosen):
        data = np.frombuffer(found[at], dtype=np.uint8)
        for _, slots, weight in subsequences(data, np.full(len(data), len(data))):
            np.add.at(landmarks[:, k], slots, weight / norms(np.array([len(data)]))[0])
    kernel = landmarks.T @ landmarks
    values, vectors = np.linalg.eigh(kernel)
    keep = values > 1e-4 * values.max()
    whiten = (vectors[:, keep] / np.sqrt(values[keep])).astype(np.float32)
    if not (insult & known).any() or insult.all():
        return model
    x = _kernel_rows(landmarks, [word for word, k in zip(found, known, strict=True) if k], whiten)
    w, b = _support_vectors(x, insult[known])
    model.table, model.offset = (landmarks @ (whiten @ w)).astype(np.float32), float(b)
    hits, n_words = model.hits(*joined([t for t, x in zip(texts, apart, strict=True) if x]))
    model.weights, model.intercept = learning.fit_logistic(model.text_features(hits, n_words), toxic[apart], steps=2000)
    return model


def _kernel_rows(landmarks: np.ndarray, found: list[bytes], whiten: np.ndarray) -> np.ndarray:
    """Each word's place in the space that the landmarks span."""
    out = []
    for at in range(0, len(found), 2000):
        data, bounds = joined(found[at : at + 2000])
        out.append(word_values(landmarks, data, bounds[:-1], bounds[1:]).astype(np.float32) @ whiten)
    return np.concatenate(out)


def _support_vectors(x: np.ndarray, insult: np.ndarray, penalty: float = 1e-5) -> tuple[np.ndarray, float]:
    """Linear machine with squared hinge loss; a class weighs the same at any size."""
    x = np.concatenate([x, np.ones((len(x), 1), np.float32)], axis=1)
    sign = np.where(insult, 1, -1).astype(np.float32)
    share = np.where(insult, 1 / insult.sum(), OTHERS_WEIGHT / (~insult).sum()).astype(np.float32)
    w = np.zeros(x.shape[1])
    for _ in range(20):  # Newton steps; the set of words inside the margins soon stands still
        score = x @ w.astype(np.float32)
        near = sign * score < 1
        pull = x[near].T * share[near]
        new = np.linalg.solve(pull @ x[near] + penalty * np.eye(len(w)), pull @ sign[near])
        if np.abs(new - w).max() < 1e-4:
            break
        w = new
    return w[:-1], float(w[-1])


def score_with(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [name for name in batch.schema.names if name != "text"]
            score = model.score(*words.text_bytes(batch["text"]))
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), pa.array(score)], names=[*kept, "score"])

    return run


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity score from 0 to 1 of every text of ``documents`` (doc_id, text).

    ``labels`` (doc_id, toxic) marks some rows. A third of all ids, by their
    checksum, is held out and never learnt from. Returns doc_id, held_out, score
    and predicted, 1 from a score of 0.7 on. Null and empty texts count as texts
    without words; repeated rows are scored each; other columns are ignored.
    Without labels of both classes every score is low.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    known = labels.filter(~held_out)
    parts = [learning.labelled_sample(documents, known.filter(F.col("toxic") == k), F.col("toxic"), TRAINING_ROWS) for k in (0, 1)]
    texts, toxic = parts[0][0] + parts[1][0], np.concatenate([parts[0][1], parts[1][1]]).astype(np.int64)
    scored = documents.select("doc_id", "text").mapInArrow(score_with(fit(texts, toxic)), "doc_id long, score double")
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document of the table ``documents``."""
    return toxicity(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "labels"))
