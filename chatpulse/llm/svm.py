"""A linear support vector machine for samples that fit in memory, and bounded labelled samples."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def train_svm(rows: np.ndarray, positive: np.ndarray, cost: float = 1.0, rounds: int = 20) -> np.ndarray:
    """Weights (the last one is the bias) of a squared-hinge SVM, by dual coordinate descent.

    Both classes weigh the same in total, however many samples each has.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1))]).astype(np.float32)
    sign = np.where(positive, 1.0, -1.0)
    share = np.where(positive, max(positive.sum(), 1), max((~positive).sum(), 1)) / max(len(rows), 1)
    slack = share / cost  # a larger class gets more slack per sample
    square = np.einsum("ij,ij->i", rows, rows) + slack
    alpha, weights, rng = np.zeros(len(rows)), np.zeros(rows.shape[1], np.float32), np.random.default_rng(0)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            gradient = sign[i] * float(weights @ rows[i]) - 1 + slack[i] * alpha[i]
            step = max(alpha[i] - gradient / square[i], 0.0) - alpha[i]
            if step:
                alpha[i] += step
                weights += np.float32(step * sign[i]) * rows[i]
    return weights


def bounded_sample(rows: DataFrame, label: str, key: Column, limit: int) -> DataFrame:
    """About `limit` rows of each label value, chosen by a hash of `key`; fewer if there are fewer.

    Counts come first, so choosing needs no shuffle of the rows.  Rows without a label are left out.
    """
    counts = {r[0]: r[1] for r in rows.filter(F.col(label).isNotNull()).groupBy(label).count().collect()}
    draw = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000))
    chosen = F.lit(False)
    for value, count in counts.items():
        chosen |= (F.col(label) == value) & (draw < int(min(1.0, limit / count) * 1_000_000))
    return rows.filter(chosen).limit(2 * limit * max(len(counts), 1))


def remainder(doc_id: str, divisor: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo `divisor`."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(divisor))
