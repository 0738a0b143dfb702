"""Hashes of words and word n-grams for whole Arrow batches of texts.

Words are the maximal runs of characters other than space and the control
characters tab to carriage return. All of these are single bytes in UTF-8, so
words can be found in the encoded text, and every step runs over the bytes of
many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE_BYTES = (9, 10, 11, 12, 13, 32)
CHUNK_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACE_BYTES)] = True
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers, so that every bit depends on every other."""
    out = values ^ (values >> np.uint64(33))
    out *= np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    out ^= out >> np.uint64(33)
    return out


def powers(base: int, length: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64, at least `length` of them."""
    have = _powers.get(base)
    if have is None or len(have) < length:
        kept = length <= 4 * CHUNK_BYTES
        steps = np.full(1 << length.bit_length() if kept else length, base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if kept:
            _powers[base] = have
    return have


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, end to end, and the offset of each text; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about `limit` bytes each; a longer text is a range of its own."""
    first, texts = 0, len(offsets) - 1
    while first < texts:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, last
        first = last


def span_hashes(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span of flat."""
    size = len(flat)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[flat] * powers(_BASE, size)[:size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(pow(_BASE, -1, 2**64), size)[starts])


def words(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, in order, and the number of words of each text."""
    size = len(flat)
    inside = np.zeros(size + 1, dtype=bool)
    np.logical_not(_IS_SPACE[flat], out=inside[:size])
    cut = np.zeros(size + 1, dtype=bool)
    cut[offsets] = True
    before = np.zeros(size + 1, dtype=bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | cut))
    ends = np.flatnonzero(before & (~inside | cut))
    return span_hashes(flat, starts, ends), np.diff(np.searchsorted(starts, offsets))


def ngrams(hashed: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's word n-grams, in order, and how many each text has.

    A text of fewer than n words, but at least one, has a single n-gram of all its words.
    """
    if not len(hashed):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(counts), dtype=np.int64)
    padded = np.concatenate([hashed, np.zeros(n - 1, dtype=np.uint64)])
    text_end = np.repeat(np.cumsum(counts), counts)
    position = np.arange(len(hashed))
    factors = powers(0xD6E8FEB86659FD93, n)
    total = np.zeros(len(hashed), dtype=np.uint64)
    for k in range(n):
        total += np.where(position + k < text_end, padded[k : k + len(hashed)], np.uint64(0)) * factors[k]
    first = np.zeros(len(hashed), dtype=bool)
    first[(np.cumsum(counts) - counts)[counts > 0]] = True
    return mix(total[first | (position + n <= text_end)]), np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
