"""Small linear models fitted on a bounded sample of labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: Column, rows: int) -> tuple[list[bytes], np.ndarray]:
    """Texts and labels of at most ``rows`` labelled documents, chosen by a hash of doc_id.

    Of rows that repeat a doc_id one text is taken, so the bound holds however
    often an id occurs.
    """
    known = labels.select("doc_id", label.alias("label")).filter("label is not null and doc_id is not null").distinct()
    chosen = known.orderBy(F.xxhash64("doc_id"), "label").limit(rows)
    held = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    found = held.orderBy("doc_id", "label").select("text", "label").toArrow()
    texts = [(text or "").encode() for text in found["text"].to_pylist()]
    return texts, found["label"].to_numpy()


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300, balanced: bool = True) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression by accelerated gradient descent.

    Columns are standardised for the fit; the weights returned apply to ``x`` as
    given. Both classes count equally, or with ``balanced`` off every row, so that
    probabilities follow the share of each class. With one class only, every score is that class;
    without rows, every score is 0.
    """
    if not len(y):
        return np.zeros(x.shape[1]), 0.0
    if y.min(initial=1) == y.max(initial=0):
        return np.zeros(x.shape[1]), 4.0 if y.max(initial=0) else -4.0
    spread = x.std(axis=0)
    scale = np.divide(1, spread, out=np.zeros_like(spread), where=spread > 1e-9)
    mean = x.mean(axis=0)
    z = ((x - mean) * scale).astype(np.float32)
    share = y.mean() if balanced else 0.5
    weight = np.where(y == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32) / len(y)
    probe = np.ones(z.shape[1], np.float32)
    for _ in range(20):
        probe = z.T @ (weight * (z @ probe))
        largest = float(np.linalg.norm(probe))
        probe /= max(largest, 1e-12)
    rate = 1 / (largest / 4 + penalty + 0.25)
    w, b = np.zeros(z.shape[1], np.float32), 0.0
    ahead_w, ahead_b = w, b
    for step in range(steps):
        error = weight * (1 / (1 + np.exp(-np.clip(z @ ahead_w + ahead_b, -30, 30))) - y)
        error = error.astype(np.float32)
        new_w, new_b = ahead_w - np.float32(rate) * (z.T @ error + np.float32(penalty) * ahead_w), ahead_b - rate * float(error.sum())
        pull = np.float32(step / (step + 3))
        ahead_w, ahead_b = new_w + pull * (new_w - w), new_b + pull * (new_b - b)
        w, b = new_w, new_b
    w = w * scale
    return w, b - float(mean @ w)


def probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))
