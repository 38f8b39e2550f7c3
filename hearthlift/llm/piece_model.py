"""SentencePiece vocabulary and optimal subword segmentation.

An Aho-Corasick automaton scans the word once. At each position, its output links list every piece that ends there,
and each match relaxes the best score for that position, as in the Viterbi algorithm. This is sufficient for a
unigram model. A BPE model also constrains adjacent pieces: a sequence is the BPE encoding if and only if every
adjacent pair, re-encoded in isolation, yields the same two pieces. Enforcing this constraint during relaxation lets
the same pass produce the token ids expected by a model trained with this vocabulary.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import sentencepiece

SPACE_MARK = "▁"
PAIR_CACHE_SIZE = 1 << 18

# Contains extra spaces, a ligature, an uppercase letter and a tab, so any normalizer changes at least one of them.
_NORMALIZATION_PROBE = " ﬁ  A\t"


@dataclass(frozen=True)
class PieceModel:
    """SentencePiece vocabulary. ``pieces`` maps each piece (with literal spaces) to its id and score.

    ``byte_ids`` holds the byte fallback ids for out-of-vocabulary characters. ``merges`` is true if the scores are
    BPE merge priorities, and ``prefix`` is prepended to every text.
    """

    pieces: Mapping[str, tuple[int, float]]
    byte_ids: Sequence[int]
    merges: bool
    prefix: str = " "

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a model file. The model must be lossless: byte fallback enabled and normalization disabled."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        normalized = model.normalize(_NORMALIZATION_PROBE).replace(SPACE_MARK, " ")
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if normalized not in (
            _NORMALIZATION_PROBE,
            f" {_NORMALIZATION_PROBE}",
        ) or not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{path} normalises text or lacks byte fallback, so its ids cannot be decoded exactly"
            )
        special_token_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(token_id).replace(SPACE_MARK, " "): (
                token_id,
                model.get_score(token_id),
            )
            for token_id in range(model.get_piece_size())
            if not any(check(token_id) for check in special_token_checks)
        }
        # BPE scores are negated ranks, whereas unigram scores are log probabilities.
        is_bpe = all(score.is_integer() for _, score in pieces.values())
        return cls(
            pieces, byte_ids, is_bpe, normalized.removesuffix(_NORMALIZATION_PROBE)
        )

    def spellings(self) -> list[bytes]:
        """Return the bytes of each token, indexed by id. Control ids map to empty bytes."""
        bytes_by_id = {
            token_id: piece.encode() for piece, (token_id, _) in self.pieces.items()
        }
        bytes_by_id |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(self.byte_ids)
        }
        return [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]

    def safe_cuts(self) -> np.ndarray:
        """Return a 256x256 mask of byte pairs that are safe to split because no piece or character spans them."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self.pieces for pair in pairwise(piece.encode())
        }:
            can_split[pair] = False
        return can_split


class Segmenter:
    """Segments text into token ids, breaking score ties in favor of the longest final piece."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._scores = {piece: score for piece, (_, score) in model.pieces.items()}
        self._alphabet = {piece for piece in model.pieces if len(piece) == 1}
        self._may_follow = (
            lru_cache(PAIR_CACHE_SIZE)(self._survive_merging)
            if model.merges
            else lambda *_: True
        )
        self._automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            self._automaton.add_word(piece, (piece, len(piece), score))
        self._automaton.make_automaton()

    def ids(self, text: str) -> list[int]:
        if self._alphabet.issuperset(text):
            return self._best_path(text)
        ids = []
        for in_alphabet, characters in groupby(text, self._alphabet.__contains__):
            span = "".join(characters)
            ids += (
                self._best_path(span)
                if in_alphabet
                else [self._model.byte_ids[byte] for byte in span.encode()]
            )
        return ids

    def _best_path(self, span: str) -> list[int]:
        # Index i holds the best path ending at character i. Index -1 is the initial empty path.
        best_scores = [-math.inf] * len(span) + [0.0]
        last_pieces = [""] * (len(span) + 1)
        may_follow = self._may_follow
        for end, (piece, length, score) in self._automaton.iter(span):
            score += best_scores[end - length]
            if score > best_scores[end] and may_follow(
                last_pieces[end - length], piece
            ):
                best_scores[end], last_pieces[end] = score, piece
        ids, end = [], len(span) - 1
        while end >= 0:
            ids.append(self._model.pieces[last_pieces[end]][0])
            end -= len(last_pieces[end])
        return ids[::-1]

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether BPE on ``left + right`` (highest score first, leftmost on ties) yields the same pieces."""
        parts = [*left, *right]
        get_score = self._scores.get
        merge_scores = [
            get_score(first + second, -math.inf) for first, second in pairwise(parts)
        ]
        while merge_scores and (best_score := max(merge_scores)) > -math.inf:
            idx = merge_scores.index(best_score)
            parts[idx] += parts.pop(idx + 1)
            del merge_scores[idx]
            if idx > 0:
                merge_scores[idx - 1] = get_score(
                    parts[idx - 1] + parts[idx], -math.inf
                )
            if idx < len(merge_scores):
                merge_scores[idx] = get_score(parts[idx] + parts[idx + 1], -math.inf)
        return parts == ([left, right] if left else [right])
