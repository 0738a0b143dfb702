"""Removal of passages that already stand earlier in a collection of texts.

A byte goes if it lies in a string of `LENGTH` bytes that also starts earlier:
in a text with a smaller id, or further up in the same text. Texts are compared
as UTF-8 and as they came in, and strings never cross texts.

Each string of that length is represented by its anchor, the `ANCHOR` bytes in
it with the smallest hash, so equal strings have equal anchors, and neighbouring
strings mostly share one. A first pass counts anchors in a Bloom filter; text
around anchors found once is never moved. The rest is cut into pieces, one for
each run of strings with the same anchor, and dealt to shards by anchor. In a
shard equal pieces are one, and different pieces of an anchor are sorted into a
suffix array by doubling, as deep as the wanted length, which puts equal strings
side by side. The earliest of each stays; everything else around repeated
anchors is removed.

A short line can stand in very many texts, each time with other text around it.
An anchor with that many pieces has too many to sort together, so its strings
are dealt out one by one, by a hash of all their bytes: equal ones still meet.

Ids may be of any type; those that aren't whole numbers count in the order of a
hash. Rows with a null id come before all others. Rows that share an id, or have
none, are texts of their own, in the order of a hash of their text; rows equal in
both lose and keep the same bytes. A null text is empty. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm import slots as bloom
from shoplens.llm import wordhash
from shoplens.sources.tables import table_path
from shoplens.storage import fresh_dir

LENGTH = 100
ANCHOR = 32
#: Slots of the anchor filter for each anchor, and at most (a bit each).
SLOTS_PER_ANCHOR = 8
MAX_SLOTS = 1 << 28
#: Bytes of pieces that are sorted together.
SHARD_BYTES = 4 << 20
#: Pieces of one anchor that are sorted together at most; a piece has under 2 * LENGTH - ANCHOR + 1 bytes.
ANCHOR_PIECES = SHARD_BYTES // (2 * LENGTH - ANCHOR)
#: Pieces that are taken apart into strings at a time.
SPLIT_PIECES = 4_096
PLACE_BITS = 31
WHOLE_NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def runs(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with one anchor: anchor hash, text, first start and end of starts within flat."""
    none = np.zeros(0, dtype=np.int64)
    size = len(flat)
    if size < LENGTH:
        return none.view(np.uint64), none, none, none
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(wordhash._BYTE_VALUES[flat] * wordhash.powers(wordhash._BASE, size)[:size], out=sums[1:])
    grams = size - ANCHOR + 1
    inverse = wordhash.powers(pow(wordhash._BASE, -1, 2**64), size)
    hashed = wordhash.mix((sums[ANCHOR:] - sums[:grams]) * inverse[:grams])
    low = np.uint64((1 << PLACE_BITS) - 1)
    least = (hashed & ~low) | np.arange(grams, dtype=np.uint64)  # equal hashes: the leftmost
    width, want = 1, LENGTH - ANCHOR + 1
    while width < want:
        step = min(width, want - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & low).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    valid = np.arange(len(anchor)) + LENGTH <= offsets[1:][text]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~valid[:-1]) & valid
    first = np.flatnonzero(new)
    ends = np.flatnonzero(valid & ~np.append(valid[1:] & ~new[1:], False)) + 1
    return hashed[anchor[first]], text[first], first, ends


def suffix_order(flat: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of all suffixes by their first `depth` bytes; equal ranks mean equal bytes.

    Sorting starts with eight bytes. Each round then doubles the depth by the
    ranks of the suffixes further on, and touches only suffixes that still tie.
    """
    size = len(flat)
    padded = np.concatenate([flat, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    key = np.zeros(size, dtype=np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : k + size]
    rank = np.zeros(size + depth, dtype=np.uint64)
    tied, base, known = np.arange(size), np.zeros(size, dtype=np.uint64), 8
    while True:
        order = np.argsort(key, kind="stable") if known == 8 else np.lexsort((key, base))
        tied, key, base = tied[order], key[order], base[order]
        group = np.append(True, base[1:] != base[:-1])
        new = group | np.append(True, key[1:] != key[:-1])
        place = np.arange(len(tied))
        head = np.maximum.accumulate(np.where(new, place, 0))
        start = np.maximum.accumulate(np.where(group, place, 0))
        rank[tied] = base + (head - start).astype(np.uint64) + np.uint64(known == 8)
        alone = new & np.append(new[1:], True)
        tied = tied[~alone]
        if known >= depth or not len(tied):
            return rank[:size]
        step = min(known, depth - known)
        base, key = rank[tied], rank[tied + step]
        known += step


def _string_places(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The piece of every string in pieces of these lengths, and where in the piece it starts."""
    counts = lengths - LENGTH + 1
    piece = np.repeat(np.arange(len(lengths)), counts)
    return piece, np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)


def _earliest(pieces: list[bytes], ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts (id, first, end) that are the earliest of their string among the pieces."""
    flat = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    lengths = np.array([len(p) for p in pieces])
    begins = np.cumsum(lengths) - lengths
    piece, offset = _string_places(lengths)
    rank = suffix_order(flat, LENGTH)[begins[piece] + offset]
    place = starts[piece] + offset
    order = np.lexsort((place, ids[piece], rank))
    kept = np.zeros(len(piece), dtype=bool)
    kept[order[np.append(True, rank[order][1:] != rank[order][:-1])]] = True
    chosen = np.flatnonzero(kept)
    new = np.append(True, (np.diff(chosen) != 1) | (np.diff(piece[chosen]) != 0))
    first, last = chosen[new], chosen[np.append(new[1:], True)]
    return ids[piece[first]], place[first], place[last] + 1


def _distinct(table: pa.Table) -> pa.Table:
    """One row (anchor, piece, id, start) for each piece of an anchor: where it stands first."""
    ids, starts = table["id"].to_numpy(), table["start"].to_numpy()
    order = np.lexsort((starts, ids))
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    grouped = table.select(["anchor", "piece"]).append_column("place", pa.array(place))
    least = grouped.group_by(["anchor", "piece"], use_threads=False).aggregate([("place", "min")])
    rows = order[least["place_min"].to_numpy()]
    return pa.table({"anchor": least["anchor"], "piece": least["piece"], "id": ids[rows], "start": starts[rows]})


def _single_strings(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Every string of the pieces as a piece of its own, whose anchor is a hash of all its bytes."""
    for at in range(0, len(table), SPLIT_PIECES):
        part = table.slice(at, SPLIT_PIECES)
        flat = np.frombuffer(b"".join(part["piece"].to_pylist()), dtype=np.uint8)
        lengths = pc.binary_length(part["piece"]).to_numpy().astype(np.int64)
        piece, offset = _string_places(lengths)
        begin = (np.cumsum(lengths) - lengths)[piece] + offset
        sums = np.zeros(len(flat) + 1, dtype=np.uint64)
        np.cumsum(wordhash._BYTE_VALUES[flat] * wordhash.powers(wordhash._BASE, len(flat))[: len(flat)], out=sums[1:])
        inverse = wordhash.powers(pow(wordhash._BASE, -1, 2**64), len(flat))
        hashed = wordhash.mix((sums[begin + LENGTH] - sums[begin]) * inverse[begin])
        strings = np.lib.stride_tricks.sliding_window_view(flat, LENGTH)[begin]
        ends = np.arange(len(begin) + 1, dtype=np.int32) * LENGTH
        buffers = [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(strings))]
        columns = {
            "anchor": hashed.view(np.int64),
            "piece": pa.Array.from_buffers(pa.binary(), len(begin), buffers),
            "id": part["id"].to_numpy()[piece],
            "start": part["start"].to_numpy()[piece] + offset,
        }
        yield from _distinct(pa.table(columns)).to_batches()


def _sorted_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes pieces ordered by anchor; gives the starts whose strings stand nowhere earlier."""

    def done(table: pa.Table) -> pa.RecordBatch:
        table = _distinct(table)
        anchor, ids, starts = (table[c].to_numpy() for c in ("anchor", "id", "start"))
        several = np.unique(anchor, return_inverse=True, return_counts=True)
        many = several[2][several[1]] > 1
        lengths = pc.binary_length(table["piece"]).to_numpy().astype(np.int64)
        out = [(ids[~many], starts[~many], (starts + lengths - LENGTH + 1)[~many])]
        if many.any():
            chosen = np.flatnonzero(many)
            out.append(_earliest(table["piece"].take(chosen).to_pylist(), ids[chosen], starts[chosen]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], names=["id", "first", "end"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > SHARD_BYTES:
            table = pa.Table.from_batches(held)
            anchor = table["anchor"].to_numpy()
            cut = int(np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))[-1])  # the last anchor may go on
            if cut:
                yield done(table.slice(0, cut))
            held = (table.slice(cut) if cut else _distinct(table)).to_batches()
            size = sum(b.nbytes for b in held) if cut else 0
    if held:
        yield done(pa.Table.from_batches(held))


def _cleaned(texts: pa.Array, kept: pa.Array, filled: np.ndarray, slots: int) -> pa.Array:
    """Sizes, removed bytes and spans, and the text that is left."""
    flat, offsets = wordhash.text_bytes(texts)
    gone_all, left = np.zeros((2, len(texts)), dtype=np.int64), []
    for first, last in wordhash.slices(offsets):
        part, inner = flat[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        anchor, _, begin, end = runs(part, inner)
        repeated = _in_filter(anchor, filled, slots)
        steps = np.zeros(len(part) + 1, dtype=np.int64)
        np.add.at(steps, begin[repeated], 1)
        np.add.at(steps, end[repeated], -1)
        starts = np.cumsum(steps)[:-1] > 0
        for i in range(first, last):
            for stay in kept[i].as_py() or []:
                starts[inner[i - first] + stay["first"] : inner[i - first] + stay["end"]] = False
        begins = np.flatnonzero(starts)
        cover = np.zeros(len(part) + 1, dtype=np.int64)
        np.add.at(cover, begins, 1)
        np.add.at(cover, begins + LENGTH, -1)
        gone = np.cumsum(cover)[:-1] > 0
        for i in range(first, last):
            own = gone[inner[i - first] : inner[i - first + 1]]
            gone_all[:, i] = own.sum(), (own & ~np.append(False, own[:-1])).sum() if len(own) else 0
            left.append(part[inner[i - first] : inner[i - first + 1]][~own].tobytes())
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(offsets)), *map(pa.array, gone_all), pa.array(left, pa.binary())],
        names=["n_bytes", "n_removed", "n_spans", "left"],
    )


def _in_filter(anchor: np.ndarray, filled: np.ndarray, slots: int) -> np.ndarray:
    slot = (anchor & np.uint64(slots - 1)).astype(np.int64)
    return (filled[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def _order_number(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """A number that puts texts in the order of their ids; those without one come first, spread by a hash."""
    given = F.col(id_col)
    known = given.cast("long") if isinstance(docs.schema[id_col].dataType, WHOLE_NUMBERS) else F.xxhash64(given)
    return F.coalesce(known, F.pmod(F.xxhash64(F.lit("no id"), text_col), F.lit(1 << 32)) + F.lit(-(1 << 63)))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id with n_bytes, n_removed, n_spans and the bytes left."""
    spark = docs.sparkSession
    rows = docs.select(
        _order_number(docs, id_col, text_col).alias("id"),
        F.col(text_col).alias("text"),
        # tells rows with the same id apart
        F.shiftright(F.xxhash64(text_col), 32).alias("copy"),
        F.col(id_col).alias("given_id"),
    )
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    wanted = SLOTS_PER_ANCHOR * total * 2 // (LENGTH - ANCHOR + 2)
    slots = min(MAX_SLOTS, max(bloom.MIN_SLOTS, 1 << wanted.bit_length()))

    def anchor_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, offsets = wordhash.text_bytes(batch.column(0))
            for a, b in wordhash.slices(offsets):
                anchor = runs(flat[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])[0]
                slot, count = np.unique((anchor & np.uint64(slots - 1)).astype(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(count)], names=["slot", "found"])

    counted = rows.select("text").mapInArrow(anchor_slots, "slot long, found long").groupBy("slot").agg(F.sum("found").alias("found"))
    # a slot with too many pieces to sort together is marked a second time, `slots` further on
    marks = F.when(F.col("found") > ANCHOR_PIECES, F.array("slot", F.col("slot") + slots)).otherwise(F.array("slot"))
    marked = counted.where("found > 1").select(F.explode(marks).alias("slot"))
    filled, crowded = np.zeros((2, slots // 8), dtype=np.uint8)
    size = bloom.BITMAP_SLOTS // 8
    for batch in bloom.bitmaps(marked).toArrow().to_batches():  # slots / 4 bytes at most
        for number, bits in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            half, at = divmod(number * size, slots // 8)
            (crowded if half else filled)[at : at + size] = np.frombuffer(bits.as_py(), dtype=np.uint8)
    shared = spark.sparkContext.broadcast(filled)
    shared_crowded = spark.sparkContext.broadcast(crowded)

    def dealt(held: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        table = _distinct(pa.concat_tables(held))
        single = _in_filter(table["anchor"].to_numpy().view(np.uint64), shared_crowded.value, slots)
        yield from table.filter(pa.array(~single)).to_batches()
        yield from _single_strings(table.filter(pa.array(single)))

    def repeated_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            # starts of rows with the same id lie in ranges of their own
            origin = batch.column(2).to_numpy() << PLACE_BITS
            flat, offsets = wordhash.text_bytes(batch.column(1))
            for a, b in wordhash.slices(offsets):
                part, inner = flat[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                anchor, text, begin, end = runs(part, inner)
                chosen = np.flatnonzero(_in_filter(anchor, shared.value, slots))
                raw = part.tobytes()
                pieces = [raw[x : y + LENGTH - 1] for x, y in zip(begin[chosen], end[chosen], strict=True)]
                columns = [anchor[chosen].view(np.int64), ids[a:b][text[chosen]], begin[chosen] - inner[text[chosen]] + origin[a:b][text[chosen]]]
                table = pa.table([*map(pa.array, columns), pa.array(pieces, pa.binary())], ["anchor", "id", "start", "piece"])
                held.append(table)
                size += table.nbytes
                if size > SHARD_BYTES:
                    yield from dealt(held)
                    held, size = [], 0
        if held:
            yield from dealt(held)

    found = rows.mapInArrow(repeated_pieces, "anchor long, piece binary, id long, start long")
    stays = found.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sorted_shard, "id long, first long, end long")
    stored = fresh_dir(spark, "repeated-passages")
    copy = F.shiftright("first", PLACE_BITS)
    span = F.struct(*((F.col(c) - F.shiftleft(copy, PLACE_BITS)).alias(c) for c in ("first", "end")))
    stays.groupBy("id", copy.alias("copy")).agg(F.collect_list(span).alias("kept")).write.parquet(stored)

    @F.arrow_udf("struct<n_bytes:long,n_removed:long,n_spans:long,left:binary>")
    def cleaned(texts: pa.Array, kept: pa.Array) -> pa.Array:
        return _cleaned(texts, kept, shared.value, slots)

    return (
        rows.join(spark.read.parquet(stored), ["id", "copy"], "left")
        .select(F.col("given_id").alias(id_col), cleaned("text", "kept").alias("c"))
        .select(id_col, "c.*")
    )


def passage_digests(spark: SparkSession, root: str) -> DataFrame:
    """What the removal of repeated passages takes from each stored document, and a digest of the rest."""
    left = without_repeats(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("left", 256).alias("kept_sha256"))
