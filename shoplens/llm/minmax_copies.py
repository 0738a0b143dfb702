"""Classes of near-duplicate texts by min-max hashing.

The set of a text holds its distinct runs of words. Each permutation of all runs
gives two values of a text's signature, the first and the last of its set in
that order, so a signature needs half as many permutations as one of minima
alone. Two sets agree in either value with a probability equal to their Jaccard
similarity. The signature is cut into bands, and texts that agree in a band
share a bucket; there are enough bands to find a pair at the limit with
`RECALL`. Buckets only propose links. Each link is confirmed on the full sets.

Texts with equal sets are one node, however many rows have them. The buckets of
a few bands are compared first, large ones in blocks that each hold the bucket's
first text too, which usually joins them. Buckets whose texts all belong to one
class by then are done, so most texts move a few times, not once a band. In the
others, every text outside the largest class is compared with all texts of the
bucket, so no link that a bucket proposes is lost. That step costs most where a
large bucket holds many texts that are not alike.

Letters A to Z count as small. A text of fewer words than a run has one run of
all its words. A null text and one without words have an empty set and no links.
Rows that repeat an id are rows of their own; those with a null id link texts
but never name a class, and stand in the result with a null id. Texts of any
length count whole. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import slots as bloom
from shoplens.llm import wordhash
from shoplens.llm.components import components
from shoplens.llm.keys import looked_up, wide_keys
from shoplens.llm.near_copies import bands_for
from shoplens.sources.tables import table_path
from shoplens.storage import fresh_dir

WORDS = 5
#: Smallest similarity of linked texts, in percent.
PERCENT = 85
RECALL = 0.9999
#: Permutations of a signature at most; each gives two values.
PERMUTATIONS = 64
#: Bands compared first.
FIRST_BANDS = 4
#: Texts of a bucket that are compared in one go, about.
BLOCK = 256
#: Runs of words that are compared at once.
COLUMNS = 4_096


def _distinct_runs(flat: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's distinct runs of words, and how many each text has."""
    lowered = np.where((flat >= 65) & (flat <= 90), flat + 32, flat)
    runs, counts = wordhash.ngrams(*wordhash.words(lowered, offsets), n)
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    first = np.append(True, (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1]))[: len(runs)]
    return runs[first], np.bincount(owner[first], minlength=len(counts))


def _signed(texts: pa.Array, n: int, bands: int, rows: int) -> pa.Array:
    """Per text its node, the size and members of its set, and a hash of each band."""
    flat, offsets = wordhash.text_bytes(texts)
    count = len(offsets) - 1
    node, signature = np.zeros((2, count), dtype=np.uint64), np.zeros((count, bands), dtype=np.uint64)
    permutations = np.random.Generator(np.random.PCG64(85)).integers(0, 2**62, (-(-bands * rows // 2), 2), dtype=np.uint64)
    sizes, sets = np.zeros(count, dtype=np.int64), []
    for first, last in wordhash.slices(offsets):
        runs, own = _distinct_runs(flat[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], n)
        sizes[first:last] = own
        sets.append(runs)
        has = first + np.flatnonzero(own)
        if not len(has):
            continue
        begins = (np.cumsum(own) - own)[has - first]
        node[0, has], node[1, has] = np.add.reduceat(runs, begins), np.add.reduceat(wordhash.mix(runs), begins)
        for i, (flip, factor) in enumerate(permutations):
            placed = (runs ^ flip) * (2 * factor + np.uint64(1))
            for value, end in ((2 * i, np.minimum), (2 * i + 1, np.maximum)):
                if value < bands * rows:
                    band = value // rows
                    signature[has, band] = wordhash.mix(signature[has, band] * np.uint64(31) + end.reduceat(placed, begins))
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    members = np.concatenate([*sets, np.zeros(0, dtype=np.uint64)]).view(np.int64)
    return pa.StructArray.from_arrays(
        [
            wide_keys(*node, missing=sizes == 0),
            pa.array(sizes),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(members)),
            pa.ListArray.from_arrays(pa.array(np.arange(count + 1, dtype=np.int32) * bands), pa.array(signature.view(np.int64).ravel())),
        ],
        names=["node", "size", "runs", "bands"],
    )


def _common(runs: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """The number of runs that each two texts share."""
    order = np.argsort(runs, kind="stable")
    number = np.cumsum(np.append(False, runs[order][1:] != runs[order][:-1])[: len(order)])
    shared = np.bincount(number)[number] > 1 if len(number) else np.zeros(0, dtype=bool)
    owner, number = owner[order][shared], np.unique(number[shared], return_inverse=True)[1]
    common = np.zeros((texts, texts))
    for start in range(0, int(number.max(initial=-1)) + 1, COLUMNS):
        a, b = np.searchsorted(number, [start, start + COLUMNS])
        has = np.zeros((texts, COLUMNS), dtype=np.float32)
        has[owner[a:b], number[a:b] - start] = 1
        common += has @ has.T
    return common


def _linked(table: pa.Table, percent: int) -> pa.Table:
    """Compares all texts of a block; gives every linked text and the first text it leads to."""
    nodes, first = np.unique(np.array(table["node"].to_pylist(), dtype=object), return_index=True)
    table = table.take(pa.array(first))  # the bucket's first text may have come twice
    runs = table["runs"].combine_chunks()
    sizes = np.diff(runs.offsets.to_numpy())
    common = _common(runs.flatten().to_numpy(), np.repeat(np.arange(len(nodes)), sizes), len(nodes))
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, False)
    root = np.arange(len(nodes))
    while True:
        near = np.minimum(root, np.where(linked, root, len(nodes)).min(axis=1))
        if (near == root).all():
            break
        root = near
    some = np.flatnonzero(linked.any(axis=1))
    return pa.table([pa.array(nodes[some], pa.binary()), pa.array(nodes[root[some]], pa.binary())], ["node", "root"])


def _blocks(members: DataFrame) -> DataFrame:
    """Rows (band, hash, part, other, node): the buckets in blocks, each with the bucket's first text."""
    parts = F.ceil(F.col("texts") / BLOCK).cast("int")
    buckets = members.groupBy("band", "hash").agg(
        F.count("*").alias("texts"), F.bit_xor(F.xxhash64("node")).alias("same"), F.min("node").alias("first")
    )
    # bands often hold the same texts in a bucket, which then need comparing once
    needed = buckets.groupBy("texts", "same").agg(F.min(F.struct("band", "hash", "first")).alias("b")).select("b.*", "texts")
    own = members.join(needed, ["band", "hash"]).select(
        "band", "hash", F.pmod(F.xxhash64("node"), parts).cast("int").alias("part"), F.lit(0).alias("other"), "node"
    )
    first = needed.where(F.col("texts") > BLOCK).select(
        "band", "hash", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.lit(0).alias("other"), F.col("first").alias("node")
    )
    return own.unionByName(first)


def _rest(apart: DataFrame) -> DataFrame:
    """The same for buckets of several classes: the texts outside the largest one, with every text of the bucket."""
    classes = apart.groupBy("band", "hash", "texts", "root").count().groupBy("band", "hash", "texts")
    main = classes.agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.max("count").alias("in_main"))
    rows = apart.drop("texts").join(main, ["band", "hash"])
    parts = F.ceil(F.col("texts") / BLOCK).cast("int")
    others = F.ceil((F.col("texts") - F.col("in_main")) / BLOCK).cast("int")
    part, other = F.pmod(F.xxhash64("node"), parts).cast("int"), F.pmod(F.xxhash64("node"), others).cast("int")
    every = F.transform(F.sequence(F.lit(0), others - 1), lambda o: F.struct(part.alias("part"), o.alias("other")))
    outside = F.transform(F.sequence(F.lit(0), parts - 1), lambda p: F.struct(p.alias("part"), other.alias("other")))
    places = F.when(F.col("root") == F.col("main"), every).otherwise(F.array_union(every, outside))
    return rows.select("band", "hash", F.explode(places).alias("p"), "node").select("band", "hash", "p.*", "node")


def near_copy_sets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = WORDS,
    percent: int = PERCENT,
    recall: float = RECALL,
) -> DataFrame:
    """Every row's id with n_shingles, the size of its set, and component_id, the smallest id its links lead to."""
    spark = docs.sparkSession
    bands, rows = bands_for(percent / 100, recall, 2 * PERMUTATIONS)
    stored = fresh_dir(spark, "near-copy-sets")

    @F.arrow_udf("struct<node:binary,size:long,runs:array<long>,bands:array<long>>")
    def signed(texts: pa.Array) -> pa.Array:
        return _signed(texts, n, bands, rows)

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{stored}/{name}")
        return spark.read.parquet(f"{stored}/{name}")

    signatures = docs.select(F.col(id_col).alias("id"), signed(F.col(text_col)).alias("s")).select("id", "s.*")
    signatures = kept(signatures, "signatures")
    nodes = kept(
        signatures.where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.count("*").alias("copies"), F.min("id").alias("least"), F.any_value("bands").alias("bands")),
        "nodes",
    )
    total, total_nodes = signatures.count(), nodes.count()
    banded = nodes.select("node", F.posexplode("bands").alias("band", "hash"))
    shared = banded.groupBy("band", "hash").agg(F.count("*").alias("texts")).where("texts > 1")
    members = kept(banded.join(shared, ["band", "hash"]), "members")

    slots = bloom.slots_for(total_nodes)
    candidates = bloom.filter_of(members.select("node"), slots)
    probed = bloom.probed(signatures.where("node IS NOT NULL").select("node", "runs"), F.col("node"), candidates, slots)
    sets = kept(probed.where("_maybe").groupBy("node").agg(F.any_value("runs").alias("runs")), "sets")

    def links(dealt: DataFrame, name: str) -> DataFrame:
        blocks = dealt.join(sets, "node").groupBy("band", "hash", "part", "other")
        return kept(blocks.applyInArrow(lambda table: _linked(table, percent), "node binary, root binary"), name)

    labels = components(links(_blocks(members.where(F.col("band") < FIRST_BANDS).drop("texts")), "first-links"))
    rooted = members.where((F.col("band") >= FIRST_BANDS) | (F.col("texts") > BLOCK)).join(labels, "node", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "node"))
    several = rooted.groupBy("band", "hash").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    apart = kept(rooted.join(several.select("band", "hash"), ["band", "hash"]), "apart")
    labels = components(labels.unionByName(links(_rest(apart), "other-links")))

    rooted = nodes.select("node", "copies", "least").join(labels, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(names, "root").select("node", "copies", "component_id")
    return looked_up(signatures.select("id", "node", "size"), named, ["node"], "copies", total, F.col("id")).select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every stored document; the one that names its class is kept."""
    classes = near_copy_sets(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"))
    return classes.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
