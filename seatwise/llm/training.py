"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = 1_000_000


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the key's text leaves ``fold`` when divided by
    ``folds``; false for a null key."""
    crc = F.crc32(key.cast("string").cast("binary"))
    return F.coalesce(crc % folds == fold, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, usable: Callable[[Column], Column],
                    max_rows: int) -> list[tuple[str, object]]:
    """(text, label) of up to ``max_rows`` documents (doc_id, text) for each
    label, chosen by a hash of the id, the same in every run. ``labels`` has
    doc_id and label. Ids that ``usable`` refuses, ids with two labels and null
    labels are left out.

    The chosen ids are few, about ``max_rows`` for each label, and go to the texts,
    so no text is shuffled."""
    known = labels.where(F.col("label").isNotNull() & usable(F.col("doc_id"))).groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("other")).where("label = other")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not counts:
        return []
    place = F.pmod(F.xxhash64("doc_id"), F.lit(SPAN))
    share = {label: min(SPAN, int(SPAN * max_rows / n)) for label, n in counts.items()}
    limit = F.create_map(*(F.lit(x) for pair in share.items() for x in pair))[F.col("label")]
    chosen = known.where(place < limit).select("doc_id", "label")
    texts = documents.where((place < max(share.values())) & F.col("text").isNotNull()).select("doc_id", "text")
    rows = texts.join(F.broadcast(chosen), "doc_id").select("text", "label").distinct().collect()
    return sorted((r["text"], r["label"]) for r in rows)


def logistic(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """(slope, offset) that turn a value into the probability of label 1."""
    mean, spread = values.mean(), values.std() or 1.0
    x = np.column_stack([(values - mean) / spread, np.ones(len(values))])
    # targets a little inside 0 and 1, so that separable values stay finite
    n1, n0 = labels.sum(), (1 - labels).sum()
    y = np.where(labels == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    w = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (y - p))
        w += step
        if abs(step).max() < 1e-9:
            break
    return float(w[0] / spread), float(w[1] - w[0] * mean / spread)


def probability(slope: float, offset: float, value: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(slope * value + offset, -30, 30))))
