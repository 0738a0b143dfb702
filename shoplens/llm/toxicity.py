"""Toxicity of texts by class-conditional Kneser-Ney language models.

Two models, of toxic and of ordinary labelled texts, give the likelihood of each
byte of a word after the up to four bytes before it, so they know the stem of an
expression in forms that they have not seen. Both use absolute discounting, and
the mass it frees goes to one shared Kneser-Ney backoff: in how many different
surroundings, in texts of either class, a byte follows its three nearest ones.
A rare expression therefore looks alike to both models.

A text's statistic adds up by how much the toxic log-likelihood of its words
exceeds the ordinary one, beyond a margin that chance reaches in ordinary
words, and divides it by the square root of the number of words, at which rate
chance sums grow. Texts left out of the counts turn it into a probability. An
empty or null text has statistic 0. Without labels of both kinds every text gets
the share of label 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import labelled, wordhash
from shoplens.sources.tables import table_path

ORDER = 5
#: Byte n-grams are counted in so many slots, and the score table has a byte for each.
SLOT_BITS = 23
DISCOUNT = 0.75
#: An n-gram seen less often in a class is left to the backoff.
MIN_COUNT = 5
#: Log-likelihood ratio of a word that counts as chance.
MARGIN = 3.0
#: Score table units in a log-likelihood ratio of 1.
UNITS = 16
#: One labelled text in so many is kept from the counts, for calibration.
CALIBRATE_ONE_IN = 4
SPACE = 32


def _spaced(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a space before each, and white space made one kind."""
    texts = len(offsets) - 1
    shifted = offsets[:-1] + np.arange(texts)
    out = np.full(len(flat) + texts, SPACE, dtype=np.uint8)
    keep = np.ones(len(out), dtype=bool)
    keep[shifted] = False
    out[keep] = flat
    out[wordhash._IS_SPACE[out]] = SPACE
    return out, shifted


def _grams(flat: np.ndarray, order: int) -> np.ndarray:
    """Each byte with the order - 1 before it, packed, but nothing from before its word's leading space."""
    packed = flat.astype(np.uint64)
    open_ = flat != SPACE
    inside = open_.copy()
    for k in range(1, order):
        packed[k:] |= (flat[:-k].astype(np.uint64) * open_[k:]) << np.uint64(8 * k)
        open_[k:] &= inside[:-k]
    return packed


def _slots(grams: np.ndarray) -> np.ndarray:
    return ((grams + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte n-grams of batches (text, label) with their number in each class."""
    grams, counts = np.zeros(0, dtype=np.uint64), np.zeros((2, 0), dtype=np.int64)

    def merged(new: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found, place = np.unique(np.concatenate([grams, new]), return_inverse=True)
        both = np.concatenate([counts, added], axis=1)
        return found, np.stack([np.bincount(place, c, len(found)) for c in both]).astype(np.int64)

    for batch in batches:
        flat, offsets = wordhash.text_bytes(batch.column(0))
        label = batch.column(1).to_numpy(zero_copy_only=False)
        for first, last in wordhash.slices(offsets):
            spaced, starts = _spaced(flat[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            toxic = np.repeat(label[first:last] == 1, np.diff(np.append(starts, len(spaced))))
            inside = spaced != SPACE
            new, place = np.unique(_grams(spaced, ORDER)[inside], return_inverse=True)
            split = [np.bincount(place, toxic[inside] == c, len(new)) for c in (False, True)]
            grams, counts = merged(new, np.stack(split).astype(np.int64))
    yield pa.RecordBatch.from_arrays(
        [pa.array(grams.view(np.int64)), pa.array(counts[0]), pa.array(counts[1])], names=["gram", "ordinary", "toxic"]
    )


def _ratios(grams: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Per n-gram, the log of its toxic over its ordinary probability."""
    context = np.unique(grams >> np.uint64(8), return_inverse=True)[1]
    near = grams & np.uint64(2 ** (8 * (ORDER - 1)) - 1)
    kinds, near_place = np.unique(near, return_inverse=True)
    near_context = np.unique(kinds >> np.uint64(8), return_inverse=True)[1]
    surroundings = np.bincount(near_place)
    shared = (surroundings / np.bincount(near_context, surroundings)[near_context])[near_place]

    def model(count: np.ndarray) -> np.ndarray:
        total = np.bincount(context, count)
        kept = np.where(count >= MIN_COUNT, count - DISCOUNT, 0.0)
        free = total - np.bincount(context, kept)
        seen = np.maximum(total, 1)[context]
        return np.where(total[context] > 0, (kept + free[context] * shared) / seen, shared)

    return np.log(model(toxic)) - np.log(model(ordinary))


def _statistics(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    flat, offsets = wordhash.text_bytes(texts)
    out = np.zeros(len(offsets) - 1)
    for first, last in wordhash.slices(offsets):
        spaced, starts = _spaced(flat[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        inside = spaced != SPACE
        ratio = np.where(inside, table[_slots(_grams(spaced, ORDER))], np.int8(0))
        begins = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        if len(begins):
            excess = np.maximum(np.add.reduceat(ratio, begins, dtype=np.int32) / UNITS - MARGIN, 0)
            text = np.searchsorted(starts, begins, side="right") - 1
            words = np.bincount(text, minlength=last - first)
            out[first:last] = np.bincount(text, excess, last - first) / np.sqrt(np.maximum(words, 1))
    return out


def toxicity_scorer(spark: SparkSession, labelled_rows: DataFrame) -> Callable[[Column], Column]:
    """Learns from rows (text, label, draw) and returns a function from a text column to its toxicity, 0 to 1."""
    counting = F.col("draw") % CALIBRATE_ONE_IN != 0
    counts = (
        labelled_rows.where(counting)
        .select("text", "label")
        .mapInArrow(_count, "gram long, ordinary long, toxic long")
        .groupBy("gram")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
        .toArrow()  # distinct sequences of five bytes inside words of a bounded number of texts
    )
    grams, ordinary, toxic = (c.to_numpy() for c in counts.columns)
    table = np.zeros(1 << SLOT_BITS, dtype=np.int8)
    if ordinary.any() and toxic.any():
        ratios = _ratios(grams.view(np.uint64), ordinary, toxic)
        order = np.argsort(ordinary + toxic, kind="stable")  # of two n-grams in a slot the more frequent one counts
        table[_slots(grams.view(np.uint64)[order])] = np.clip(np.rint(ratios[order] * UNITS), -127, 127)
    shared = spark.sparkContext.broadcast(table)

    @F.arrow_udf("double")
    def statistic(texts: pa.Array) -> pa.Array:
        return pa.array(_statistics(texts, shared.value))

    sample = labelled_rows.where(~counting).select(statistic("text").alias("value"), "label").toArrow()
    slope, base = labelled.logistic(*(c.to_numpy() for c in sample.columns))
    return lambda text: 1 / (1 + F.exp(-(slope * statistic(text) + base)))


def stored_scorer(spark: SparkSession, docs: DataFrame, root: str) -> Callable[[Column], Column]:
    """A scorer that learns from those documents with a stored label outside the held-out fifth."""
    labels = spark.read.parquet(table_path(root, "labels")).where(~labelled.held_out())
    return toxicity_scorer(spark, labelled.labelled_texts(docs, labels, "toxic", "doc_id", "text"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every stored document."""
    docs = spark.read.parquet(table_path(root, "documents"))
    score = stored_scorer(spark, docs, root)(F.col("text"))
    return docs.select("doc_id", labelled.held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
