"""Bounded samples of labelled documents, and logistic regression in numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample(
    documents: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int, usable: Column | None = None
) -> list:
    """At most ``per_class`` documents for each value (0, 1) of ``label``, in an order set by a hash of the id.

    The ids are chosen from the labels alone, so only the texts of the sample
    travel.  Rows without a label or an id and texts above ``max_chars``
    characters are left out, which bounds the sample whatever the corpus holds.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & (F.lit(True) if usable is None else usable))
    one = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    order = F.xxhash64("doc_id")
    chosen = [one.where(F.col("label") == value).orderBy(order, "doc_id").limit(per_class) for value in (0, 1)]
    texts = documents.where(F.length("text") <= max_chars)
    return texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").orderBy(order, "doc_id").limit(4 * per_class).collect()


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function."""
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights, the intercept last; both classes weigh the same.  Zeros if a class is missing."""
    x = np.hstack([features, np.ones((len(features), 1))]).astype(np.float32)
    weights, mean, spread = np.zeros(x.shape[1], np.float32), 0.0, 0.0
    share = labels.mean() if len(labels) else 0
    if not 0 < share < 1:
        return weights
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(labels)
    for step in range(1, steps + 1):  # Adam over the whole sample
        slope = x.T @ (importance * (sigmoid(x @ weights) - labels)).astype(np.float32) + penalty * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights = weights - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights
