"""Mix a corpus to target token shares when documents belong to domains in part.

A classifier learnt from a table of labelled documents gives every document a
probability for each domain. Document rates, at least zero, are then fitted by
projected-gradient least squares so that the expected tokens of every domain
meet their target. A document's rate follows from its probabilities and the few
steps taken so far, so each pass over the corpus only sums one number per domain
and no rate is stored or moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import learning, tables, words
from cohortlens.llm.quality import GRAM_SLOTS, gram_slots, row_sums

# Labelled documents that the classifier is fitted on.
TRAINING_ROWS = 3000
STEPS, TOLERANCE = 50, 1e-4
LANGUAGE_SHARES = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def gram_shares(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, dtype=np.uint8)
    return (np.bincount(gram_slots(data), minlength=GRAM_SLOTS) / max(1, len(data))).astype(np.float32)


class Domains:
    """Classifier of texts into domains by their three-byte sequences."""

    def __init__(self, texts: list[bytes], labels: np.ndarray, names: list[str]) -> None:
        self.names = names
        x = np.stack([gram_shares(text) for text in texts]) if texts else np.zeros((0, GRAM_SLOTS), np.float32)
        fits = [learning.fit_logistic(x, (labels == name).astype(np.int64), penalty=0.01) for name in names]
        self.weights, self.intercepts = [w for w, _ in fits], [b for _, b in fits]

    def read(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words and domain probabilities of every text."""
        data, bounds = words.text_bytes(column)
        n_words, scores = np.zeros(len(column), dtype=np.int64), np.zeros((len(column), len(self.names)))
        for at, to, part, rows in words.segments(data, bounds):
            n_words[at:to] += np.diff(np.searchsorted(words.word_bounds(part, rows)[0], rows))
            slots = gram_slots(part) if len(part) > 2 else np.zeros(0, np.int64)
            for k, weights in enumerate(self.weights):
                values = np.zeros(len(part))
                values[: len(slots)] = weights[slots]
                for back in (1, 2):
                    values[rows[rows >= back] - back] = 0
                scores[at:to, k] += row_sums(values, rows)
        likely = learning.probability(scores / np.maximum(1, np.diff(bounds))[:, None] + self.intercepts) + 1e-9
        return n_words, likely / likely.sum(axis=1, keepdims=True)


def rates(likely: np.ndarray, steps: list[np.ndarray], least: float) -> np.ndarray:
    """Rates after all steps: each moves against the gradient and back to the bound."""
    rate = np.ones(len(likely))
    for step in steps:
        rate = np.maximum(least, rate - likely @ step)
    return rate


def _sums(read: DataFrame, width: int, of_batch) -> np.ndarray:
    """Sum over all documents of the vector that ``of_batch`` makes of a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for batch in batches:
            likely = batch["likely"].flatten().to_numpy().reshape(len(batch), -1)
            total += of_batch(batch["n_words"].to_numpy(), likely)
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(total)], names=["k", "total"])

    found = {row["k"]: row["total"] for row in read.mapInArrow(run, "k int, total double").groupBy("k").agg(F.sum("total").alias("total")).collect()}
    return np.array([found.get(k, 0.0) for k in range(width)])


def fit_steps(read: DataFrame, shares: np.ndarray, least: float) -> list[np.ndarray]:
    """Gradient steps whose rates bring the expected tokens of all domains to target.

    The total is the least at which no domain has to shrink.
    """
    n = len(shares)
    moments = _sums(read, n * n, lambda tokens, likely: ((likely.T * tokens) @ likely).ravel()).reshape(n, n)
    held = moments.sum(axis=1)
    target = shares * (held / shares).max()
    inverse = np.linalg.pinv(moments)
    steps: list[np.ndarray] = []
    last = np.full(n, np.inf)
    while len(steps) < STEPS:
        gap = _sums(read, n, lambda tokens, likely, steps=steps: (tokens * rates(likely, steps, least)) @ likely) - target
        # Where the bound keeps a domain above its target, the gap stops changing.
        if min(np.abs(gap).max(), np.abs(gap - last).max()) <= TOLERANCE * max(1, target.sum()):
            break
        last = gap
        steps = [*steps, inverse @ gap]
    return steps


def copies(rate: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Whole copies of each document; its own hash decides about the fraction."""
    keys = [crc32((text.as_py() or "").encode(), (doc_id.as_py() or 0) & 0xFFFFFFFF) for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)]
    draw = (words.mix(np.array(keys, dtype=np.uint64)) >> np.uint64(11)) / 2**53
    return (np.floor(rate) + (draw < rate % 1)).astype(np.int64)


def fit(documents: DataFrame, labels: DataFrame, shares: dict[str, float], least: float) -> tuple[Domains, list[np.ndarray]]:
    """Classifier and steps for ``documents``; ``labels`` is (doc_id, domain)."""
    names = sorted(shares)
    texts, known = learning.labelled_sample(documents, labels.filter(F.col("domain").isin(names)), F.col("domain"), TRAINING_ROWS)
    domains = Domains(texts, known, names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, likely = domains.read(batch["text"])
            yield pa.RecordBatch.from_arrays([pa.array(n_words), pa.array([*likely], pa.list_(pa.float64()))], names=["n_words", "likely"])

    folder = tables.run_folder(documents.sparkSession, "mixing")
    stored = tables.stored(documents.select("text").mapInArrow(read, "n_words long, likely array<double>"), folder, "domains")
    return domains, fit_steps(stored, np.array([shares[name] for name in names]), least)


def document_rates(documents: DataFrame, labels: DataFrame, shares: dict[str, float], least: float = 0.0) -> DataFrame:
    """Rate of every row of ``documents`` (doc_id, text) that meets the target shares.

    ``labels`` (doc_id, domain) marks some documents; ``shares`` gives each
    domain's share of all words. Returns doc_id, n_words, likely (a probability
    per domain, by name), rate and copies. No rate is under ``least``. Null and
    empty texts have no words and take a rate as any other; repeated rows get
    the same one; other columns are ignored. Without labels every text counts as
    all domains alike, and no rate tells them apart.
    """
    domains, steps = fit(documents, labels, shares, least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, likely = domains.read(batch["text"])
            rate = rates(likely, steps, least)
            pairs = pa.array([[*zip(domains.names, row, strict=True)] for row in likely.tolist()], pa.map_(pa.string(), pa.float64()))
            columns = [batch["doc_id"], pa.array(n_words), pairs, pa.array(rate), pa.array(copies(rate, batch))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "likely", "rate", "copies"])

    schema = "doc_id long, n_words long, likely map<string,double>, rate double, copies long"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def mixed(documents: DataFrame, labels: DataFrame, shares: dict[str, float], least: float = 0.0) -> DataFrame:
    """Rows of ``documents``, all columns, each as often as its rate says."""
    domains, steps = fit(documents, labels, shares, least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = copies(rates(domains.read(batch["text"])[1], steps, least), batch)
            yield batch.take(pa.array(np.repeat(np.arange(len(batch)), n)))

    return documents.mapInArrow(run, documents.schema)


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the documents that the table ``labels`` covers."""
    reviewed = tables.read(spark, data_dir, "labels").select("doc_id").distinct()
    return tables.read(spark, data_dir, "documents").select("doc_id", F.col("lang").alias("domain")).join(reviewed, "doc_id", "left_semi")


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate of every document of ``documents`` for the target language shares; none is dropped."""
    documents = tables.read(spark, data_dir, "documents")
    return document_rates(documents, language_labels(spark, data_dir), LANGUAGE_SHARES, least=1.0)
