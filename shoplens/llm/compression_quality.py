"""Text quality by how well two compression dictionaries fit.

One zstandard dictionary is trained on pieces of good labelled texts and one on
pieces of bad ones. A text that compresses smaller with the good dictionary
resembles good text. Texts are compressed in blocks of a few kB, each afresh, so
that every part of a long text is held against the dictionaries and not against
what stands before it. The difference of the two sizes, summed over all blocks
and over the square root of the text's length in bytes, becomes a probability by
logistic calibration on labelled texts that no dictionary has seen.

An empty or null text has difference 0. If either kind of label is missing, or
there is too little text for a dictionary, every text gets the share of label 1.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import labelled
from shoplens.sources.tables import table_path

DICTIONARY_BYTES = 112_640
LEVEL = 3
#: Bytes of text that are compressed together.
BLOCK_BYTES = 4_096
#: Pieces of text for each dictionary at most, and characters in a piece.
PIECES = 4_000
PIECE_CHARS = 2_000
#: Labelled texts for the calibration at most.
CALIBRATION_TEXTS = 20_000


def _pieces(rows: DataFrame, label: int) -> list[bytes]:
    """A piece from anywhere in each of a bounded number of texts with this label."""
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - PIECE_CHARS, F.lit(0)) + 1).cast("int") + 1
    chosen = (
        rows.where((F.col("label") == label) & (F.col("draw") % 2 == 1) & (F.length("text") > 0))
        .select(F.substring(F.col("text"), start, F.lit(PIECE_CHARS)).alias("piece"), F.xxhash64("text").alias("order"))
        .orderBy("order", "piece")
        .limit(PIECES)
    )
    return [piece.encode() for piece in chosen.toArrow().column("piece").to_pylist()]


def _dictionary(pieces: list[bytes]) -> bytes | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too few or too small pieces
        return None


_compressors: dict[int, list[zstandard.ZstdCompressor]] = {}


def _differences(texts: pa.Array, dictionaries: list[bytes]) -> np.ndarray:
    """Compressed size with the bad less that with the good dictionary, over the root of the text's size."""
    key = hash(tuple(dictionaries))
    if key not in _compressors:
        _compressors.clear()
        _compressors[key] = []
        for content in dictionaries:
            trained = zstandard.ZstdCompressionDict(content)
            trained.precompute_compress(level=LEVEL)
            _compressors[key].append(
                zstandard.ZstdCompressor(level=LEVEL, dict_data=trained, write_content_size=False, write_dict_id=False)
            )
    bad, good = _compressors[key]
    out = np.zeros(len(texts))
    for i, text in enumerate(texts):
        if content := memoryview((text.as_py() or "").encode()):
            blocks = [content[k : k + BLOCK_BYTES] for k in range(0, len(content), BLOCK_BYTES)]
            out[i] = sum(len(bad.compress(b)) - len(good.compress(b)) for b in blocks) / len(content) ** 0.5
    return out


def quality_scorer(spark: SparkSession, labelled_rows: DataFrame) -> Callable[[Column], Column]:
    """Learns from rows (text, label, draw) and returns a function from a text column to its quality, 0 to 1."""
    trained = [_dictionary(_pieces(labelled_rows, label)) for label in (0, 1)]
    shared = spark.sparkContext.broadcast(trained)

    @F.arrow_udf("double")
    def difference(texts: pa.Array) -> pa.Array:
        both = shared.value
        return pa.array(_differences(texts, both) if None not in both else np.zeros(len(texts)))

    unseen = labelled_rows.where(F.col("draw") % 2 == 0)
    share = min(1.0, CALIBRATION_TEXTS / max(unseen.count(), 1))
    sample = unseen.where(F.col("draw") < 1000 * share).select(difference("text").alias("value"), "label").toArrow()
    slope, base = labelled.logistic(*(c.to_numpy() for c in sample.columns))
    return lambda text: 1 / (1 + F.exp(-(slope * difference(text) + base)))


def compression_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every stored document, learnt from the stored labels outside the held-out fifth."""
    docs = spark.read.parquet(table_path(root, "documents"))
    labels = spark.read.parquet(table_path(root, "labels")).where(~labelled.held_out())
    score = quality_scorer(spark, labelled.labelled_texts(docs, labels, "quality", "doc_id", "text"))
    return docs.select("doc_id", labelled.held_out().alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )
