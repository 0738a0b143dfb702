"""Labelled texts for training, and scores turned into probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a classifier learns from at most; chosen by a hash of their id.
MAX_LABELLED = 200_000


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str, max_rows: int = MAX_LABELLED
) -> DataFrame:
    """Rows (text, label, draw) of labelled documents; draw is a number from 0 to 999 by hash of the id.

    The labels are at most about max_rows rows of two numbers, so they are broadcast
    and no text moves. Null labels and null ids are left out; a null text is empty.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    share = min(1.0, max_rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64(F.col(id_col), F.lit("chosen")), F.lit(1_000_000)) < share * 1_000_000)
    chosen = chosen.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    draw = F.pmod(F.xxhash64("_id", F.lit("draw")), F.lit(1000)).cast("int")
    return rows.join(F.broadcast(chosen), "_id").select("text", "label", draw.alias("draw"))


def held_out(id_col: str = "doc_id"):
    """The fifth of all ids that is kept from training."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def logistic(values: np.ndarray, labels: np.ndarray, ridge: float = 0.1) -> tuple[float, float]:
    """Slope and intercept of the probability of label 1 by a single value, by Newton's method.

    The slope is held back a little, so that labels that the value separates
    fully give finite scores. Without both labels the slope is 0.
    """
    labels = labels.astype(float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    if len(set(labels)) < 2 or not values.std():
        return 0.0, float(np.log(share / (1 - share)))
    middle, scale = values.mean(), values.std()
    x = np.stack([(values - middle) / scale, np.ones(len(values))])
    weights = np.array([0.0, np.log(share / (1 - share))])
    penalty = np.array([ridge, 1e-6])

    def loss(w: np.ndarray) -> float:
        z = w @ x
        return float((np.logaddexp(0, z) - labels * z).sum() + (penalty * w * w).sum() / 2)

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(weights @ x, -500, 500)))
        gradient = x @ (p - labels) + penalty * weights
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + np.diag(penalty), gradient)
        size = 1.0
        while size > 1e-6 and loss(weights - size * step) > loss(weights):
            size /= 2
        weights = weights - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return float(weights[0] / scale), float(weights[1] - weights[0] * middle / scale)


def probability(values: np.ndarray, fitted: tuple[float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(fitted[0] * values + fitted[1], -500, 500)))
