"""Near-duplicate texts: an n-gram Jaccard join by MinHash bands.

Every text gets a signature of the smallest hashes of its word n-grams, cut into
bands of a few rows. Texts that agree in a band share a bucket and are compared
on their full n-gram sets, held as 64-bit hashes. The number of bands is the
least that finds a pair at the similarity limit with the wanted recall.

Texts with the same n-grams are joined first, so copies are compared once
however many there are. A bucket of many different texts is dealt out as pairs
of blocks, and a task gives back only each text's number of links and a tree of
the linked texts, never the pairs. No bucket is cut short. Only texts that share
a bucket are moved.

A text of fewer words than an n-gram has one n-gram of all its words. A text
without words, or null, has no links. Texts of any length count whole. Links
belong to texts, not to ids: rows that repeat an id each get those of their own
text. Rows with a null id have no class of their own. An empty table gives an
empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import slots as bloom
from shoplens.llm import wordhash
from shoplens.llm.components import components
from shoplens.sources.tables import table_path
from shoplens.storage import fresh_dir

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
#: Hashes of a signature at most.
SIGNATURE = 64
#: Different texts of a bucket that one task compares with as many others.
BLOCK = 256
#: N-grams compared at once.
COLUMNS = 4_096


def bands_for(similarity: float, recall: float, signature: int = SIGNATURE) -> tuple[int, int]:
    """Bands and rows that find a pair of this similarity with this recall.

    Of all choices within the signature's length, the one with the most rows,
    which has the fewest texts in a bucket by chance.
    """
    best = None
    for rows in range(1, signature + 1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)))
        if bands * rows <= signature:
            best = bands, rows
    if best is None:
        raise ValueError("no number of bands within the signature reaches this recall")
    return best


def _sketches(texts: pa.Array, n: int, bands: int, rows: int) -> pa.Array:
    """Per text two sums over its n-grams, which identify them, and a hash of each band."""
    flat, offsets = wordhash.text_bytes(texts)
    count = len(offsets) - 1
    sums, signature = np.zeros((2, count), dtype=np.uint64), np.zeros((count, bands), dtype=np.uint64)
    seeds = np.random.Generator(np.random.PCG64(5)).integers(0, 2**62, (bands * rows, 2), dtype=np.uint64)
    any_words = np.zeros(count, dtype=bool)
    for first, last in wordhash.slices(offsets):
        words = wordhash.words(flat[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        grams, counts = wordhash.ngrams(*words, n)
        has = np.flatnonzero(counts)
        if not len(has):
            continue
        begins = (np.cumsum(counts) - counts)[has]
        any_words[first + has] = True
        sums[0, first + has] = np.add.reduceat(grams, begins)
        sums[1, first + has] = np.add.reduceat(wordhash.mix(grams), begins)
        for i, (flip, factor) in enumerate(seeds):
            least = np.minimum.reduceat((grams ^ flip) * (2 * factor + np.uint64(1)), begins)
            signature[first + has, i // rows] = wordhash.mix(signature[first + has, i // rows] + least)
    missing = pa.array(~any_words)
    keys = [pa.array(total.view(np.int64), mask=missing.to_numpy(zero_copy_only=False)) for total in sums]
    lists = pa.ListArray.from_arrays(
        pa.array(np.arange(count + 1, dtype=np.int32) * bands), pa.array(signature.view(np.int64).ravel())
    )
    return pa.StructArray.from_arrays([*keys, lists], names=["key", "check", "bands"])


def _links(table: pa.Table, n: int, similarity: float) -> pa.Table:
    """Compares the texts of one pair of blocks of a bucket.

    Of two texts that share several buckets only the first bucket counts the link.
    """
    ids, keys, copies = table["id"].combine_chunks(), table["key"].to_numpy(), table["copies"].to_numpy()
    band, low, high = (table[c][0].as_py() for c in ("band", "low", "high"))
    flat, offsets = wordhash.text_bytes(table["text"])
    grams, counts = wordhash.ngrams(*wordhash.words(flat, offsets), n)
    ends = np.cumsum(counts)
    begins = np.minimum(ends - counts, max(len(grams) - 1, 0))
    # an id may have come with another row's text, or with the same text twice
    right = np.flatnonzero(np.add.reduceat(grams, begins).view(np.int64) == keys)
    real = np.zeros(len(ids), dtype=bool)
    real[right[np.unique(keys[right], return_index=True)[1]]] = True
    owner = np.repeat(np.arange(len(ids)), counts)

    distinct = np.unique(np.stack([grams, owner.astype(np.uint64)]), axis=1) if len(ids) > 2 else None
    if distinct is None:
        sets = [np.unique(grams[a:b]) for a, b in zip(ends - counts, ends, strict=True)]
        sizes = np.array([len(s) for s in sets])
        common = np.diag(sizes).astype(np.float64)
        if len(sets) == 2:
            common[0, 1] = common[1, 0] = len(np.intersect1d(*sets, assume_unique=True))
    else:
        owner = distinct[1].astype(np.int64)
        sizes = np.bincount(owner, minlength=len(ids))
        new = np.append(True, distinct[0, 1:] != distinct[0, :-1])
        gram = np.cumsum(new) - 1
        shared = np.bincount(gram)[gram] > 1
        owner, gram = owner[shared], np.unique(gram[shared], return_inverse=True)[1]
        common = np.zeros((len(ids), len(ids)))
        for start in range(0, int(gram.max(initial=-1)) + 1, COLUMNS):
            a, b = np.searchsorted(gram, [start, start + COLUMNS])
            member = np.zeros((len(ids), COLUMNS), dtype=np.float32)
            member[owner[a:b], gram[a:b] - start] = 1
            common += member @ member.T

    linked = common / np.maximum(sizes[:, None] + sizes - common, 1) >= similarity
    np.fill_diagonal(linked, False)
    linked &= real[:, None] & real
    if low != high:
        block = table["block"].to_numpy()
        linked &= block[:, None] != block
    buckets = table["buckets"].combine_chunks()
    own = np.repeat(np.arange(len(ids)), np.diff(buckets.offsets.to_numpy()))
    in_band, hashed = (buckets.flatten().field(i).to_numpy() for i in (0, 1))
    for earlier in range(band):
        here = in_band == earlier
        bucket, has = np.zeros(len(ids), dtype=np.int64), np.zeros(len(ids), dtype=bool)
        bucket[own[here]], has[own[here]] = hashed[here], True
        linked &= ~(has[:, None] & has & (bucket[:, None] == bucket))

    root = np.arange(len(ids))
    while True:
        near = np.minimum(root, np.where(linked, root, len(ids)).min(axis=1))
        if (near == root).all():
            break
        root = near
    some = np.flatnonzero(linked.any(axis=1))
    return pa.table({"key": keys[some], "links": (linked @ copies)[some].astype(np.int64), "root": keys[root[some]]})


def near_copy_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = WORDS,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
) -> DataFrame:
    """Every row's id with class_id and n_links.

    n_links is the number of other texts, copies included, whose n-gram sets
    have at least this Jaccard similarity with the row's. Texts connected by
    links are a class, named by its smallest id.
    """
    spark = docs.sparkSession
    bands, rows = bands_for(similarity, recall)

    @F.arrow_udf("struct<key:long,check:long,bands:array<long>>")
    def sketch(texts: pa.Array) -> pa.Array:
        return _sketches(texts, n, bands, rows)

    def compare(table: pa.Table) -> pa.Table:
        return _links(table, n, similarity)

    stored = fresh_dir(spark, "near-copies")
    docs.select(F.col(id_col).alias("id"), sketch(F.col(text_col)).alias("s")).select("id", "s.*").write.parquet(f"{stored}/sketches")
    sketches = spark.read.parquet(f"{stored}/sketches")

    texts = (
        sketches.where("key IS NOT NULL AND id IS NOT NULL")
        .groupBy("key", "check")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("bands").alias("bands"))
    )
    banded = texts.select("id", "key", "copies", F.posexplode("bands").alias("band", "hash"))
    buckets = banded.groupBy("band", "hash").agg(F.count("*").alias("texts"), F.bit_xor(F.xxhash64("key")).alias("members"))
    # buckets with the same texts need comparing once
    needed = (
        buckets.where("texts > 1").groupBy("texts", "members").agg(F.min(F.struct("band", "hash")).alias("b")).select("b.*", "texts")
    )
    banded.join(needed, ["band", "hash"]).groupBy("id", "key", "copies").agg(
        F.collect_list(F.struct("band", "hash", "texts")).alias("buckets")
    ).write.parquet(f"{stored}/candidates")
    candidates = spark.read.parquet(f"{stored}/candidates")

    slots = bloom.slots_for(candidates.count())
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    probed = bloom.probed(narrow, F.col("id"), bloom.filter_of(candidates.select("id"), slots), slots).where("_maybe")
    blocks = F.ceil(F.col("in.texts") / BLOCK).cast("int")
    units = (
        probed.join(candidates, "id")
        .select("*", F.explode("buckets").alias("in"))
        .withColumn("block", F.pmod(F.xxhash64("id", F.lit("block")), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            "id", "key", "copies", "text", "block", "in.band", "in.hash",
            F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            F.transform("buckets", lambda b: F.struct(b["band"].alias("band"), b["hash"].alias("hash"))).alias("buckets"),
        )
    )
    units.groupBy("band", "hash", "low", "high").applyInArrow(compare, "key long, links long, root long").write.parquet(
        f"{stored}/links"
    )
    links = spark.read.parquet(f"{stored}/links")

    roots = components(links.select("key", "root")).withColumnRenamed("node", "key")
    partners = links.groupBy("key").agg(F.sum("links").alias("links"))
    rooted = texts.drop("bands").join(roots, "key", "left").join(partners, "key", "left").withColumn("root", F.coalesce("root", "key"))
    names = rooted.groupBy("root").agg(F.min("id").alias("class_id"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    classes = rooted.join(names, "root").select("key", "check", "class_id", n_links.alias("n_links"))
    return sketches.join(classes, ["key", "check"], "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows without those that have a smaller id in their class."""
    others = near_copy_classes(docs, id_col, text_col, **options).where(F.col(id_col) != F.col("class_id"))
    return bloom.without_keys(docs, id_col, others.select(id_col))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class and number of links of every stored document."""
    return near_copy_classes(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"))
