"""Exact dedup of texts in which only possible copies are shuffled.

A first pass hashes every text to a slot and counts the texts of each slot; the
slots with two or more make a Bloom filter (see `slots`). In the second pass a
text whose slot is not in the filter has no copy, and its row passes straight
through. Of the others, the SHA-256 of their text is counted, partly before it is
shuffled, and each row then looks up its group. The rows of a very common text
are dealt to several tasks for that.

Two texts are equal when they have the same characters; a null text counts as
empty. Of equal texts the row with the greatest id stays, a null id being the
smallest. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import slots as bloom
from shoplens.llm.keys import looked_up
from shoplens.sources.tables import table_path

#: The labels of all documents, for comparison with other engines.
EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _split(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame, int]:
    """Rows (_row, _id, _sha) that surely have no copy, rows that may have one, and the number of all rows."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    total = docs.count()
    slots = bloom.slots_for(total)
    repeated = docs.select(bloom.slot(text, slots).alias("_slot")).groupBy("_slot").count().where("count > 1")
    packed = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"), text.alias("_text"))
    probed = bloom.probed(packed, F.col("_text"), bloom.bitmaps(repeated.select("_slot")), slots)
    hashed = F.sha2(F.col("_text"), 256).alias("_sha")
    single, maybe = probed.where("NOT _maybe"), probed.where("_maybe")
    return single.select("_row", "_id", hashed), maybe.select("_row", "_id", hashed), total


def label_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with keep_id, group_size, kept and text_sha256.

    keep_id is the id of the row that stays of all rows with this text, and
    group_size their number. Rows that share both text and the greatest id are
    all marked as kept; `drop_copies` leaves one of them. Input columns with
    the names of the four new ones, in any case, are replaced.
    """
    single, maybe, total = _split(docs, id_col, text_col)
    groups = maybe.groupBy("_sha").agg(F.max("_id").alias("_keep"), F.count("*").alias("_size"))
    labelled = looked_up(maybe, groups, ["_sha"], "_size", total, F.col("_id")).select("_row", "_id", "_sha", "_keep", "_size")
    alone = single.select("_row", "_id", "_sha", F.col("_id").alias("_keep"), F.lit(1).cast("long").alias("_size"))
    added = {
        "keep_id": F.col("_keep"),
        "group_size": F.col("_size"),
        "kept": F.col("_id").eqNullSafe(F.col("_keep")),
        "text_sha256": F.col("_sha"),
    }
    before = [F.col(f"_row.`{c}`") for c in docs.columns if c.lower() not in added]
    return alone.unionByName(labelled).select(*before, *(c.alias(name) for name, c in added.items()))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each text, with the input's columns."""
    single, maybe, _ = _split(docs, id_col, text_col)
    order = F.struct(F.col("_id").isNotNull(), F.col("_id"))
    survivors = maybe.groupBy("_sha").agg(F.max_by("_row", order).alias("_row"))
    return single.select("_row.*").unionByName(survivors.select("_row.*"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which of the stored documents are exact copies, and which copy stays."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return label_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
