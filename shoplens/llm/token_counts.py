"""Token counts of texts, without encoding them, by dynamic programming on a trie.

A pre-token is a run of spaces with the word after it, a word after a line
break, or a run of line breaks; together they are the whole text, with the space
that encoding puts before it. If a piece of the model spans such a cut, each text
is a single pre-token. The distinct pre-tokens of a batch
of texts form a trie whose nodes are built level by level, all nodes of a level
at once. A node's score is that of the best segmentation into pieces of the
text down to it, and comes from the scores of the nodes above it; words that
begin alike share these nodes, so each shared beginning is scored once. The
number of pieces at the node where a pre-token ends is its count, and a text
has the sum of its pre-tokens' counts.

The count is the number of ids that encoding the text gives, white space
included. A null or empty text has no tokens.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import wordhash
from shoplens.llm.pieces import COUNT_BITS, Pieces, model_path, read_pieces
from shoplens.sources.tables import table_path

#: Bytes of text whose distinct pre-tokens make one trie.
TRIE_BYTES = 16 << 20
SPACE, LINE_BREAK = 32, 10


class PieceTable:
    """Weights of pieces, found by their bytes packed from the last to the first."""

    def __init__(self, pieces: Pieces) -> None:
        spelled = [(text.encode(), pieces.weights[i]) for i, text in enumerate(pieces.texts) if text]
        self.longest = max(len(text) for text, _ in spelled)
        self.byte_weight = pieces.byte_weight
        self.cuts = not any(text and re.search(r"[^ ] |\n", text) for text in pieces.texts)
        self.factors = wordhash.powers(0x2545F4914F6CDD1D, self.longest + 1)
        self.by_length = {}
        for length in {len(text) for text, _ in spelled}:
            group = [(text, w) for text, w in spelled if len(text) == length]
            keys = np.zeros(len(group), dtype=np.uint64)
            for k in range(length):
                last = np.array([text[length - 1 - k] for text, _ in group], dtype=np.uint64)
                keys += (last + np.uint64(1)) * self.factors[k]
            order = np.argsort(keys)
            self.by_length[length] = keys[order], np.array([w for _, w in group], dtype=np.int64)[order]

    def find(self, keys: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Which of the keys are pieces of this length, and their weights."""
        known, weights = self.by_length[length]
        place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        hits = np.flatnonzero(known[place] == keys)
        return hits, weights[place[hits]]


def pre_token_counts(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, table: PieceTable) -> np.ndarray:
    """Pieces of the best segmentation of each pre-token, given by start and length in flat."""
    out = np.zeros(len(starts), dtype=np.int64)
    by_length = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[by_length], lengths[by_length]
    # levels[k]: of the nodes k levels up, the byte and score, and each pre-token's node
    levels = [(np.zeros(1, dtype=np.uint64), np.zeros(1, dtype=np.int64), np.zeros(len(starts), dtype=np.int64))]
    depth = 0
    while len(starts):
        depth += 1  # bytes from the root
        letter = flat[starts + depth - 1].astype(np.int64)
        parents = levels[0][2][: len(starts)]
        found, first, node = np.unique(parents * 256 + letter, return_index=True, return_inverse=True)
        byte = (found % 256).astype(np.uint64)
        best = levels[0][1][found // 256] + table.byte_weight
        keys = np.zeros(len(found), dtype=np.uint64)
        above = byte
        for k in range(min(depth, table.longest)):
            keys += (above + np.uint64(1)) * table.factors[k]
            bytes_up, scores_up, nodes_up = levels[k]
            start = nodes_up[first]  # where a piece of k + 1 bytes that ends here begins
            if k + 1 in table.by_length:
                hits, weights = table.find(keys, k + 1)
                best[hits] = np.maximum(best[hits], scores_up[start[hits]] + weights)
            above = bytes_up[start]
        levels = [(byte, best, node), *levels[: table.longest]]
        ending = lengths == depth
        if ending.any():
            done = np.flatnonzero(ending)
            out[by_length[done]] = -best[node[done]] & ((1 << COUNT_BITS) - 1)
            left = len(starts) - len(done)  # the shortest pre-tokens are last
            starts, lengths = starts[:left], lengths[:left]
    return out


def pre_tokens(flat: np.ndarray, offsets: np.ndarray, cuts: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash, the start and the length of every pre-token, in order, and their number in each text."""
    first = np.zeros(len(flat) + 1, dtype=bool)
    first[offsets] = True
    if cuts:
        space, line_break = flat == SPACE, flat == LINE_BREAK
        first[1:-1] |= (space[1:] & ~space[:-1]) | (line_break[1:] != line_break[:-1])
    bounds = np.flatnonzero(first)
    starts, ends = bounds[:-1], bounds[1:]
    return wordhash.span_hashes(flat, starts, ends), starts, ends - starts, np.diff(np.searchsorted(starts, offsets))


def count_tokens(texts: pa.Array, table: PieceTable) -> np.ndarray:
    flat, offsets = wordhash.text_bytes(texts)
    filled = np.diff(offsets) > 0
    flat = np.insert(flat, offsets[:-1][filled], SPACE)
    offsets = offsets + np.append(0, np.cumsum(filled))
    out = np.zeros(len(offsets) - 1, dtype=np.int64)
    for first, last in wordhash.slices(offsets, TRIE_BYTES):
        part, inner = flat[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        hashes, starts, lengths, text = [], [], [], []
        for a, b in wordhash.slices(inner):
            piece, cuts = part[inner[a] : inner[b]], inner[a : b + 1] - inner[a]
            found, begins, sizes, counts = pre_tokens(piece, cuts, table.cuts)
            hashes.append(found)
            starts.append(begins + inner[a])
            lengths.append(sizes)
            text.append(np.repeat(np.arange(a, b), counts))
        _, distinct, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        counts = pre_token_counts(part, np.concatenate(starts)[distinct], np.concatenate(lengths)[distinct], table)
        out[first:last] = np.bincount(np.concatenate(text), counts[place], last - first).astype(np.int64)
    return out


_tables: dict[int, PieceTable] = {}


def token_counter(spark: SparkSession, pieces: Pieces):
    """A function from a text column to its number of tokens."""
    shared = spark.sparkContext.broadcast(pieces)  # as large as the model's list of pieces

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        key = hash(shared.value)
        if key not in _tables:
            _tables.clear()
            _tables[key] = PieceTable(shared.value)
        return pa.array(count_tokens(texts, _tables[key]))

    def counter(text: Column) -> Column:
        return tokens(text)

    return counter


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of every stored document."""
    tokens = token_counter(spark, read_pieces(model_path()))
    return spark.read.parquet(table_path(root, "documents")).select("doc_id", tokens(F.col("text")).alias("n_tokens"))
