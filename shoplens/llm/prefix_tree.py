"""The tree of all beginnings that conversations share.

Conversations with the same first turns share a node for each of them, so what
is stored, cached or computed for a beginning is needed once. The tree comes
from sorting: every conversation becomes a list of turn hashes, the lists are
put in order, and each keeps the number of turns it shares with the one before
it. The members of a beginning then stand side by side. Its first and last
member are found by two binary searches over a sparse table of least shared
lengths, one to the left and one to the right, for all beginnings at once.

The order is cut into blocks of bounded size, each of which knows the last list
of the block before. A beginning that runs over several blocks, as one that very
many conversations have, adds up from its parts, which are sums.

Turns are put in order by their number, null first, and by a hash where numbers
are equal. A null role or text counts as empty, and repeated rows are turns of
their own. Rows with a null conversation id form one conversation, whose id is
never a node's smallest unless it is the only one. A turn is known by 64 bits of
its role and text, which only have to differ from those of turns that follow the
same beginning. One conversation's hashes have to fit into memory, its texts
don't. An empty table gives an empty tree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm import wordhash
from shoplens.llm.keys import looked_up, wide_keys
from shoplens.storage import fresh_dir

#: Turns of one block of sorted conversations, about.
BLOCK_TURNS = 1 << 20


class RangeMinimum:
    """Least values of any ranges of an array, from a table of ranges whose lengths are powers of two."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            half, last = 1 << (len(self.levels) - 1), self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The least value from each start up to, but not with, its end."""
        level = np.frexp((end - start).astype(np.float64))[1] - 1
        out = np.empty(len(start), dtype=self.levels[0].dtype)
        for k, values in enumerate(self.levels):
            here = level == k
            out[here] = np.minimum(values[start[here]], values[end[here] - (1 << k)])
        return out

    def extents(self, at: np.ndarray, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The widest range [left, right) around each place in which every value after the first is at least its floor."""
        size, left, right = len(self.levels[0]), at.copy(), at + 1
        for k in range(len(self.levels) - 1, -1, -1):
            step, values = 1 << k, self.levels[k]
            before = np.flatnonzero(left >= step)
            left[before[values[left[before] - step + 1] >= floor[before]]] -= step
            after = np.flatnonzero(right + step <= size)
            right[after[values[right[after]] >= floor[after]]] += step
        return left, right


def _shared_turns(turns: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many first turns each list shares with the one before it; 0 for the first."""
    lengths, starts = np.diff(ends), ends[:-1]
    before = np.append(0, lengths[:-1])
    place = np.arange(len(turns)) - np.repeat(starts, lengths)
    other = np.repeat(np.append(0, starts[:-1]), lengths) + place
    within = place < np.repeat(before, lengths)
    same = within & (turns == turns[np.where(within, other, 0)])
    shared, filled = np.zeros(len(lengths), dtype=np.int64), np.flatnonzero(lengths)
    if len(filled):
        until = np.minimum.reduceat(np.where(same, len(turns), place), starts[filled])
        shared[filled] = np.minimum(until, lengths[filled])
    return shared


def _nodes(table: pa.Table) -> pa.Table:
    """The nodes of one block of sorted conversations, with what the block adds to each."""
    table = table.sort_by("place").combine_chunks()
    hashes = table["hashes"].combine_chunks()
    ends = hashes.offsets.to_numpy().astype(np.int64)
    turns = hashes.values.to_numpy()[ends[0] : ends[-1]].view(np.uint64)
    ends = ends - ends[0]
    lengths = np.diff(ends)
    known = table["place"][0].as_py() < 0  # the last conversation of the block before
    new = _shared_turns(turns, ends)
    if not known:
        new[0] = -1

    place = np.arange(len(turns)) - np.repeat(ends[:-1], lengths)
    longest = int(lengths.max(initial=0)) + 1
    sums = np.zeros((3, len(turns) + 1), dtype=np.uint64)
    for row, (seed, base) in zip(sums, [(0x5851F42D4C957F2D, 0xD1342543DE82EF95), (0x14057B7EF767814F, 0x2545F4914F6CDD1D)]):
        np.cumsum(wordhash.mix(turns ^ np.uint64(seed)) * wordhash.powers(base, longest)[place], out=row[1:])
    np.cumsum(table["bytes"].combine_chunks().flatten().to_numpy().view(np.uint64), out=sums[2, 1:])

    def up_to(depth: np.ndarray, conversation: np.ndarray) -> np.ndarray:
        """Two hashes of the first `depth` turns of these conversations, and the bytes of their texts."""
        start = ends[conversation]
        return sums[:, start + depth] - sums[:, start]

    # each beginning is a candidate where it first comes up in the block
    first = int(known)
    inner = new.copy()
    inner[first : first + 1] = -1
    count = np.where(np.arange(len(lengths)) < first, 0, lengths - inner)
    base = np.cumsum(count) - count
    owner = np.repeat(np.arange(len(lengths)), count)
    depth = np.arange(len(owner)) - np.repeat(base, count) + inner[owner] + 1
    if known:
        inner[0] = -1
    search = RangeMinimum(inner)
    _, right = search.extents(owner, depth)
    parent = search.extents(owner, np.maximum(depth - 1, 0))[0]
    parent = np.maximum(parent, first)

    children = np.zeros(len(owner), dtype=np.int64)
    added = (depth > new[owner]) & (depth > 0)
    np.add.at(children, (base[parent] + depth - 2 - inner[parent])[added], 1)

    shared = np.append(0, np.cumsum(up_to(np.maximum(new, 0), np.arange(len(new)))[2].view(np.int64)))
    branched = np.append(0, np.cumsum(new < np.append(0, lengths[:-1])))
    start = owner + (new[owner] < depth)  # the very first member shares nothing with the others yet
    above = up_to(np.maximum(depth - 1, 0), owner)
    saved = shared[right] - shared[start] - (right - start) * above[2].view(np.int64)

    ids = table["conv"].combine_chunks()
    rank = np.empty(len(ids), dtype=np.int64)
    rank[pc.sort_indices(ids, null_placement="at_end").to_numpy()] = np.arange(len(ids))
    by_rank = np.argsort(rank)
    least = by_rank[RangeMinimum(rank).least(owner, right)]
    full = np.arange(first, len(lengths))  # the whole of a conversation is a beginning too
    home = np.maximum(search.extents(full, lengths[full])[0], first)
    ending = np.bincount(base[home] + lengths[full] - inner[home] - 1, minlength=len(owner))
    begins = np.cumsum(ending) - ending
    members = np.repeat(owner - begins, ending) + np.arange(ending.sum())
    here = up_to(depth, owner)
    root = depth == 0
    return pa.table(
        {
            "node": wide_keys(here[0], here[1]),
            "depth": depth,
            "parent": wide_keys(above[0], above[1], missing=root),
            "conv_id": ids.take(pa.array(least)),
            "n_convs": right - owner,
            "n_children": children,
            "leaves": branched[right] - branched[start],
            "saved": saved,
            "ends": pa.ListArray.from_arrays(pa.array(np.append(begins, ending.sum()).astype(np.int32)), ids.take(pa.array(members))),
        }
    )


def prefix_tree(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    conversations: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and where each conversation ends.

    Nodes have node (a key), depth in turns from the root at 0, parent, conv_id
    (the smallest member), parent_conv_id, n_convs, n_children, n_leaves (nodes
    without children in the subtree) and saved (over the subtree, the bytes of a
    node's last text times its members but one). The second table has a row
    (node, conv_id) for every conversation. `conversations`, a table of one
    column of ids, adds those without turns.
    """
    spark = turns.sparkSession
    stored = fresh_dir(spark, "prefix-tree")
    id_type = turns.schema[conv_col].dataType.simpleString()
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    turn = F.struct(F.col(turn_col).alias("turn"), F.xxhash64(role, text).alias("hash"), F.octet_length(text).cast("long").alias("bytes"))
    lists = turns.select(F.col(conv_col).alias("conv"), turn.alias("t")).groupBy("conv").agg(F.sort_array(F.collect_list("t")).alias("t"))
    if conversations is not None:
        missing = conversations.toDF("_id").distinct().join(lists, F.col("_id").eqNullSafe(F.col("conv")), "left_anti")
        lists = lists.unionByName(missing.select(F.col("_id").alias("conv")), allowMissingColumns=True)
    lists = lists.select(
        "conv",
        *(F.coalesce(F.col(f"t.{c}"), F.array().cast("array<long>")).alias(n) for c, n in [("hash", "hashes"), ("bytes", "bytes")]),
    )
    blocks = turns.count() // BLOCK_TURNS + 1
    (
        lists.repartitionByRange(blocks, "hashes", "conv")
        .sortWithinPartitions("hashes", "conv")
        .select("*", F.spark_partition_id().alias("block"), F.monotonically_increasing_id().alias("place"))
        .write.parquet(f"{stored}/sorted")
    )
    ordered = spark.read.parquet(f"{stored}/sorted")
    last = ordered.groupBy("block").agg(F.max_by(F.struct("hashes", "bytes"), "place").alias("last"))  # one row a block
    before = last.select("block", F.lag("last").over(Window.orderBy("block")).alias("last")).where("last IS NOT NULL")
    before = before.select(F.lit(None).cast(id_type).alias("conv"), "last.*", "block", F.lit(-1).cast("long").alias("place"))
    schema = (
        f"node binary, depth long, parent binary, conv_id {id_type}, n_convs long, n_children long, leaves long, saved long,"
        f" ends array<{id_type}>"
    )
    ordered.unionByName(before).groupBy("block").applyInArrow(_nodes, schema).write.parquet(f"{stored}/parts")
    parts = spark.read.parquet(f"{stored}/parts")
    (
        parts.groupBy("node", "depth", "parent")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(c).alias(c) for c in ("n_convs", "n_children")),
            (F.sum("leaves") + 1).alias("n_leaves"),
            F.sum("saved").alias("saved"),
        )
        .write.parquet(f"{stored}/nodes")
    )
    nodes = spark.read.parquet(f"{stored}/nodes")
    parents = nodes.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("_children")
    )
    nodes = looked_up(nodes, parents, ["parent"], "_children", nodes.count(), F.col("node")).drop("_children")
    return nodes, parts.select("node", F.explode("ends").alias("conv_id"))
