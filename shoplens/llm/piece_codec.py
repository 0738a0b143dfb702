"""Encoding of texts to SentencePiece ids and back, without loss.

An Aho-Corasick automaton over all pieces reads a text once. At each character
it follows its output links through every piece that ends there, and each piece
may improve the best score up to that place; the way back from the end gives
the ids. Where no piece spans the start of a word or a line break, a text is
cut there first, and the ids of words are remembered. New words go through the
automaton side by side, one character of all of them at a time.

As SentencePiece does, encoding puts a space before the text, which decoding
takes away. White space is otherwise kept as it is, and characters without a
piece become bytes, so decoding gives exactly the text that was encoded. A null
or empty text has no ids; decoding no or null ids gives an empty text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.pieces import Pieces, model_path, read_pieces
from shoplens.sources.tables import table_path

#: Words whose ids a task remembers (about 200 bytes each), and as many from before that it falls back on.
REMEMBERED_WORDS = 1 << 17
#: Longer words go through the automaton one by one.
LONGEST_TOGETHER = 48
#: New words that go through the automaton together.
TOGETHER = 1 << 12
#: Characters of text that are cut into words at a time.
SLICE_CHARACTERS = 1 << 19
UNREACHED = -(1 << 62)
CHARACTER_BITS = 21
WORD_CUT = re.compile(r" +[^ \n]*|[^ \n]+|\n+")


class WordAutomaton:
    """The Aho-Corasick automaton over the pieces as arrays, to encode many words at once."""

    def __init__(self, pieces: Pieces) -> None:
        edges: dict[int, int] = {}
        piece, levels = [-1], []
        for i, text in enumerate(pieces.texts):
            state = 0
            for depth, character in enumerate(text or ""):
                edge = state << CHARACTER_BITS | ord(character)
                if edge not in edges:
                    edges[edge] = len(piece)
                    piece.append(-1)
                    levels.extend([[]] if depth == len(levels) else [])
                    levels[depth].append(edge)
                state = edges[edge]
            if text:
                piece[state] = i
        self.edges = np.array([*sorted(edges), 1 << 62], dtype=np.int64)  # the last one is never wanted
        self.targets = np.array([*(edges[e] for e in self.edges[:-1].tolist()), 0], dtype=np.int32)
        self.piece = np.array(piece, dtype=np.int32)
        self.fail = np.zeros(len(piece), dtype=np.int32)
        #: The nearest state, from a state itself along its failure links, at which a piece ends; 0 if none.
        self.output = np.zeros(len(piece), dtype=np.int32)
        for depth, level in enumerate(levels):
            from_state, character = np.divmod(np.array(level, dtype=np.int64), 1 << CHARACTER_BITS)
            state = np.array([edges[e] for e in level], dtype=np.int32)
            if depth:
                self.fail[state] = self.step(self.fail[from_state], character)
            self.output[state] = np.where(self.piece[state] >= 0, state, self.output[self.fail[state]])
        # what an output gives: its piece, the piece's length and weight, and the next shorter output
        self.next_output = self.output[self.fail]
        self.length = np.array([len(text) if text else 0 for text in pieces.texts])[self.piece]
        self.weight = np.array(pieces.weights, dtype=np.int64)[self.piece]
        self.known = np.zeros(1 << CHARACTER_BITS, dtype=bool)
        self.known[[0, *(ord(text) for text in pieces.texts if text and len(text) == 1)]] = True

    def step(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """The states after reading one more character each."""
        after, left = np.zeros(len(states), dtype=np.int32), np.arange(len(states))
        while len(left):
            wanted = states.astype(np.int64) << CHARACTER_BITS | characters
            at = np.searchsorted(self.edges, wanted)
            found = self.edges[at] == wanted
            after[left] = np.where(found, self.targets[at], 0)
            again = np.flatnonzero(~found & (states != 0))
            left, characters, states = left[again], characters[again], self.fail[states[again]]
        return after

    def best(self, words: list[str]) -> list[bytes | None]:
        """The ids of each word's best segmentation, None if it has characters without a piece.

        The words are in order of falling length.
        """
        sizes, count = np.array([len(w) for w in words]), len(words)
        width = int(sizes[0])
        characters = np.array(words, dtype=f"U{width}").view(np.uint32).reshape(count, width).T.astype(np.int64)
        known = self.known[characters].all(axis=0)
        # one row for each place, one column for each word
        score, last = np.zeros((width + 1, count), dtype=np.int64), np.zeros((width + 1, count), dtype=np.int32)
        flat, state = score.ravel(), np.zeros(count, dtype=np.int32)
        for place in range(1, width + 1):
            still = int(np.searchsorted(-sizes, -place, side="right"))
            state = self.step(state[:still], characters[place - 1, :still])
            output, word = self.output[state], np.arange(still)
            best = flat[(place - self.length[output]) * count + word] + self.weight[output]
            found, output = output.copy(), self.next_output[output]
            while True:
                more = np.flatnonzero(output)
                if not len(more):
                    break
                word, output = word[more], output[more]
                total = flat[(place - self.length[output]) * count + word] + self.weight[output]
                better = total > best[word]
                best[word[better]], found[word[better]] = total[better], output[better]
                output = self.next_output[output]
            score[place, :still], last[place, :still] = best, found
        # the way back fills each word's row from its end
        ids, used = np.zeros((count, width), dtype=np.int32), np.zeros(count, dtype=np.int64)
        word = np.flatnonzero(known)
        place, left = sizes[word], width
        while len(word):
            output, left = last[place, word], left - 1
            ids[word, left] = self.piece[output]
            used[word] += 1
            place = place - self.length[output]
            word, place = word[place > 0], place[place > 0]
        raw, row = ids.tobytes(), 4 * width
        return [raw[i * row - 4 * n : i * row] if n else None for i, n in enumerate(used.tolist(), 1)]


class Codec:
    def __init__(self, pieces: Pieces) -> None:
        self.automaton = ahocorasick.Automaton()
        for i, text in enumerate(pieces.texts):
            if text:
                self.automaton.add_word(text, (len(text), pieces.weights[i], i))
        self.automaton.make_automaton()
        self.single = {text for text in pieces.texts if text and len(text) == 1}
        self.lengths = [len(text) if text else 0 for text in pieces.texts]
        self.byte_ids, self.byte_weight = pieces.byte_ids, pieces.byte_weight
        self.spelled = [text.encode() if text else b"" for text in pieces.texts]
        for byte, i in enumerate(pieces.byte_ids):
            self.spelled[i] = bytes([byte])
        self.cut = None if any(text and re.search(r"[^ ] |\n", text) for text in pieces.texts) else WORD_CUT
        self.words = WordAutomaton(pieces)
        self.remembered: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def best(self, text: str) -> bytes:
        """The ids of the best segmentation, as 32-bit integers."""
        if not self.single.issuperset(text):
            return self.best_with_bytes(text)
        score, last = [0] + [UNREACHED] * len(text), [0] * (len(text) + 1)
        for end, (length, weight, i) in self.automaton.iter(text):
            end += 1
            total = score[end - length] + weight
            if total > score[end]:
                score[end] = total
                last[end] = i
        ids, place, lengths = array("i"), len(text), self.lengths
        while place:
            i = last[place]
            ids.append(i)
            place -= lengths[i]
        ids.reverse()
        return ids.tobytes()

    def best_with_bytes(self, text: str) -> bytes:
        """The same for a text in which some characters have no piece and become bytes."""
        score, last = [0] + [UNREACHED] * len(text), [(0, 0)] * (len(text) + 1)
        matches = iter([*self.automaton.iter(text), (len(text), None)])
        end, found = next(matches)
        for place, character in enumerate(text):
            if character not in self.single:
                score[place + 1] = score[place] + self.byte_weight * len(character.encode())
                last[place + 1] = (1, None)
            while end == place:
                length, weight, i = found
                total = score[place + 1 - length] + weight
                if total > score[place + 1]:
                    score[place + 1], last[place + 1] = total, (length, i)
                end, found = next(matches)
        ids, place = array("i"), len(text)
        while place:
            length, i = last[place]
            ids.extend([i] if i is not None else [self.byte_ids[b] for b in reversed(text[place - 1].encode())])
            place -= length
        ids.reverse()
        return ids.tobytes()

    def remember(self, words: set[str]) -> None:
        """Encodes words that aren't remembered yet."""
        if len(self.remembered) + len(words) > REMEMBERED_WORDS:
            self.remembered, self.earlier = {}, self.remembered
        new = words.difference(self.remembered)
        again = new.intersection(self.earlier)
        self.remembered.update(zip(again, map(self.earlier.__getitem__, again), strict=True))
        new = sorted(new - again)  # neighbours then take the same ways through the automaton
        order = np.argsort(-np.fromiter(map(len, new), dtype=np.int64, count=len(new)), kind="stable")
        new = [new[i] for i in order.tolist()]
        short = next((i for i, word in enumerate(new) if len(word) <= LONGEST_TOGETHER), len(new))
        for word in new[:short]:
            self.remembered[word] = self.best(word)
        for at in range(short, len(new), TOGETHER):
            part = new[at : at + TOGETHER]
            for word, ids in zip(part, self.words.best(part), strict=True):
                self.remembered[word] = self.best(word) if ids is None else ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit integers."""
        if self.cut is None:
            return [self.best(" " + text) if text else b"" for text in texts]
        out: list[bytes] = []
        first = size = 0
        for last, text in enumerate(texts, 1):
            size += len(text)
            if size > SLICE_CHARACTERS or last == len(texts):
                cut = [self.cut.findall(" " + t) if t else [] for t in texts[first:last]]
                self.remember(set().union(*cut))
                out.extend(b"".join(map(self.remembered.__getitem__, words)) for words in cut)
                first, size = last, 0
        return out

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.spelled.__getitem__, ids.tolist()))[1:].decode(errors="replace")


_codecs: dict[int, Codec] = {}


def codec_of(pieces: Pieces) -> Codec:
    """The codec of these pieces, built once per process."""
    key = hash(pieces)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(pieces)
    return _codecs[key]


def piece_functions(spark: SparkSession, pieces: Pieces) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Functions from a text column to its ids, and from ids to the text."""
    shared = spark.sparkContext.broadcast(pieces)  # as large as the model's list of pieces

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = codec_of(shared.value)
        parts = codec.encode(texts.fill_null("").to_pylist())
        ends = np.cumsum([0] + [len(part) // 4 for part in parts]).astype(np.int32)
        values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(parts))])
        return pa.ListArray.from_arrays(pa.array(ends), values)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        codec = codec_of(shared.value)
        values, offsets = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        return pa.array([codec.decode(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.string())

    return encode, decode


def with_piece_ids(docs: DataFrame, text_col: str = "text", model: str | None = None) -> DataFrame:
    """The rows with piece_ids and n_pieces, which replace input columns of these names."""
    encode, _ = piece_functions(docs.sparkSession, read_pieces(model or model_path()))
    return docs.withColumn("piece_ids", encode(F.col(text_col))).withColumn("n_pieces", F.size("piece_ids"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The piece ids of every stored document, and whether decoding them gives its text again."""
    encode, decode = piece_functions(spark, read_pieces(model_path()))
    docs = spark.read.parquet(table_path(root, "documents"))
    return (
        docs.select("doc_id", "text", encode(F.col("text")).alias("piece_ids"))
        .withColumn("lossless", decode(F.col("piece_ids")) == F.coalesce("text", F.lit("")))
        .select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "lossless")
    )
