"""The pieces of a SentencePiece model, weighted for the best-scoring segmentation.

Models of the unigram kind hold a log-probability for each piece. Models of the
merge kind only rank their pieces by frequency; Zipf's law turns a rank into a
log-probability. Characters that no piece covers are spelled as byte pieces,
which score lower than any other piece.

Weights are integers: a log-probability in fixed point, less 1 for the piece
itself in the lower digits. Sums are therefore exact, the greatest sum has the
fewest pieces among equally likely segmentations, and its lower digits give
their number.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

SPACE_MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
COUNT_BITS = 24
FIXED_POINT = 1 << 10
#: How much less likely than the rarest piece a byte piece is, as a log-probability.
BYTE_PENALTY = 10.0


def weight(log_probability: float) -> int:
    return (round(log_probability * FIXED_POINT) << COUNT_BITS) - 1


def pieces_in(total: int) -> int:
    """The number of pieces whose weights add up to this total."""
    return -total & ((1 << COUNT_BITS) - 1)


@dataclass(frozen=True)
class Pieces:
    """Pieces by id: text of ordinary ones (with real spaces), the 256 byte pieces, and weights."""

    texts: tuple[str | None, ...]
    weights: tuple[int, ...]
    byte_ids: tuple[int, ...]
    byte_weight: int


def model_path(folder: str | None = None) -> str:
    """The model in a folder of tokenizer files; by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def read_pieces(path: str) -> Pieces:
    """Reads a model file on the machine that plans the job; tasks get the pieces with their code."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    texts: list[str | None] = [None] * size
    byte_ids = [-1] * 256
    for i in range(size):
        if model.is_byte(i):
            byte_ids[int(model.id_to_piece(i)[1:-1], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            texts[i] = model.id_to_piece(i).replace(SPACE_MARK, " ")
    if -1 in byte_ids:
        raise ValueError(f"{path} has no byte pieces, so not every text can be encoded")
    ordinary = [i for i, text in enumerate(texts) if text]
    scores = {i: model.get_score(i) for i in ordinary}
    if all(score == int(score) for score in scores.values()):  # ranks
        total = sum(1 / rank for rank in range(1, len(ordinary) + 1))
        scores = {i: -math.log((rank + 1) * total) for rank, i in enumerate(ordinary)}
    weights = tuple(weight(scores[i]) if i in scores else 0 for i in range(size))
    return Pieces(tuple(texts), weights, tuple(byte_ids), weight(min(scores.values()) - BYTE_PENALTY))
