"""A SentencePiece vocabulary as a weighted lattice whose best path is the model's own segmentation.

In a unigram model, a piece's weight is its score and any piece may follow any other. A byte-pair encoding (BPE)
model has no such weights, but its segmentation is the only one in which every adjacent pair of pieces, encoded in
isolation, yields the same two pieces (Berglund and van der Merwe, 2023). For BPE, all weights are therefore 0 and
all other transitions are disallowed.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE = "▁"

# Protobuf field numbers and enum values used in the model file.
_PIECES_FIELD = 1
_PIECE_TYPE_FIELD = 3
_TRAINER_FIELD = 2
_MODEL_TYPE_FIELD = 3
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_UNIGRAM, _BYTE_PAIR = 1, 2

_UNKNOWN_PENALTY = 10.0
_MERGE_CACHE_SLOTS = 2**20 - 3


class PieceModel:
    """A unigram or BPE model with byte fallback, whose pieces do not cross word boundaries.

    ``unknown`` marks an out-of-vocabulary character that will be encoded as bytes. It is also the sentinel for the
    start and end of a text.
    """

    def __init__(self, content: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=content)
        self.unknown = processor.unk_id()
        self.size = processor.get_piece_size()
        pieces = processor.id_to_piece(list(range(self.size)))
        self.byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )
        piece_types = [
            _read_proto_field(message, _PIECE_TYPE_FIELD, _NORMAL)
            for message in _fields(content, _PIECES_FIELD)
        ]
        ids = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_types[piece_id] == _NORMAL
        }
        model_type = _read_proto_field(
            _read_proto_field(content, _TRAINER_FIELD, b""), _MODEL_TYPE_FIELD, _UNIGRAM
        )
        if model_type not in (_UNIGRAM, _BYTE_PAIR) or self.unknown in self.byte_ids:
            raise ValueError(
                "Only unigram and byte-pair models with byte fallback are supported"
            )
        if {_USER_DEFINED, _UNUSED} & set(piece_types) or any(
            SPACE in piece.lstrip(SPACE) for piece in ids
        ):
            raise ValueError(
                "User-defined and unused pieces, and pieces that span words, are not supported"
            )

        self.longest = max(map(len, ids))
        self.lengths = np.array([len(piece) if piece in ids else 1 for piece in pieces])
        self.adds_space = processor.normalize("a").startswith(SPACE)
        self.surfaces = pa.array(
            [
                self._surface(piece_id, piece, piece in ids)
                for piece_id, piece in enumerate(pieces)
            ]
        )
        scores = np.array(processor.get_score(list(range(self.size))))
        scores[self.unknown] = scores.min() - _UNKNOWN_PENALTY
        self.weights = scores if model_type == _UNIGRAM else np.zeros(self.size)
        self.merges = MergeRules(ids, scores) if model_type == _BYTE_PAIR else None

        prefixes = dict.fromkeys(
            piece[:length] for piece in ids for length in range(1, len(piece) + 1)
        )
        nodes = {prefix: node for node, prefix in enumerate([*prefixes, ""])}
        self._trie_edges = pd.Index(
            [ord(prefix[-1]) * len(nodes) + nodes[prefix[:-1]] for prefix in prefixes]
        )
        self._trie_pieces = np.array(
            [ids.get(prefix, -1) for prefix in nodes], np.int32
        )

    def pieces_at(
        self, code_points: np.ndarray, remaining_chars: np.ndarray
    ) -> np.ndarray:
        """Return the piece id for each start position and length, or -1 if none matches within ``remaining_chars``."""
        piece_ids = np.full((len(code_points), self.longest), -1, np.int32)
        char_keys = code_points.astype(np.int64) * len(self._trie_pieces)
        starts = np.arange(len(code_points))
        nodes = len(self._trie_pieces) - 1
        for depth in range(self.longest):
            nodes = self._trie_edges.get_indexer(
                char_keys.take(starts + depth, mode="clip") + nodes
            )
            active = np.flatnonzero((nodes >= 0) & (remaining_chars[starts] > depth))
            starts, nodes = starts[active], nodes[active]
            piece_ids[starts, depth] = self._trie_pieces[nodes]
        piece_ids[piece_ids[:, 0] < 0, 0] = self.unknown
        return piece_ids

    def may_follow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces can be adjacent in a segmentation."""
        return (
            self.merges.stay_apart(left_ids, right_ids)
            if self.merges
            else np.ones(len(left_ids), np.bool_)
        )

    def _surface(self, piece_id: int, piece: str, is_normal: bool) -> bytes:
        if self.processor.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        return (
            piece.replace(SPACE, " ")
            if is_normal
            else self.processor.decode([piece_id])
        ).encode()


class MergeRules:
    """Checks whether BPE keeps two adjacent pieces separate, based on each piece's merge order.

    For every piece and merge step, ``firsts`` and ``lasts`` hold its first and last symbols, and ``next_scores``
    holds the score of its next merge, or negative infinity once it is fully merged.
    """

    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        self.size = len(scores)
        shape = (self.size, max(map(len, ids)))
        self.firsts, self.lasts = (np.indices(shape, np.int32)[0] for _ in range(2))
        self.next_scores = np.full(shape, -np.inf, np.float32)
        self.buildable = np.ones(self.size, np.bool_)
        score_by_piece = {
            piece: float(scores[piece_id]) for piece, piece_id in ids.items()
        }
        score_by_pair = {}
        for piece, piece_id in ids.items():
            self._record_merges(piece, ids, score_by_piece)
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    score_by_pair[
                        ids[piece[:split]] * self.size + ids[piece[split:]]
                    ] = scores[piece_id]
        self.joints = pd.Index(list(score_by_pair))
        self.joint_scores = np.array([*score_by_pair.values(), -np.inf], np.float32)
        self._verdicts = None

    def stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each pair stays unmerged. A fixed-size cache holds recent pairs, with the result in bit 0."""
        if self._verdicts is None:
            self._verdicts = np.full(_MERGE_CACHE_SLOTS, -1)
        pair_keys = left_ids.astype(np.int64) * self.size + right_ids
        slots = pair_keys % _MERGE_CACHE_SLOTS
        cached = self._verdicts[slots]
        misses = np.flatnonzero(cached >> 1 != pair_keys)
        if len(misses):
            self._verdicts[slots[misses]] = cached[misses] = pair_keys[
                misses
            ] << 1 | self._replay(left_ids[misses], right_ids[misses])
        return (cached & 1).astype(np.bool_)

    def _record_merges(
        self, piece: str, ids: dict[str, int], score_by_piece: dict[str, float]
    ) -> None:
        piece_id, symbols = ids[piece], list(piece)
        if not all(symbol in ids for symbol in symbols):
            raise ValueError(
                f"The piece {piece!r} has a character that is no piece itself"
            )
        for step in range(len(piece)):
            self.firsts[piece_id, step], self.lasts[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            merge_scores = [
                score_by_piece.get(left + right, -np.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(merge_scores, default=-np.inf)
            if best_score == -np.inf:
                break
            self.next_scores[piece_id, step], pos = best_score, merge_scores.index(
                best_score
            )
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        self.buildable[piece_id] = len(symbols) == 1

    def _replay(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges, best score first and leftmost on ties, and check that none spans the boundary."""
        is_separate = self.buildable[left_ids] & self.buildable[right_ids]
        active = np.flatnonzero(is_separate)
        left, right = (
            piece_ids[active].astype(np.int64) * self.firsts.shape[1]
            for piece_ids in (left_ids, right_ids)
        )
        while len(active):
            boundary_key = self.lasts.take(left).astype(
                np.int64
            ) * self.size + self.firsts.take(right)
            boundary_score = self.joint_scores[self.joints.get_indexer(boundary_key)]
            left_score = self.next_scores.take(left)
            right_score = self.next_scores.take(right)
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_separate[active[is_merged]] = False
            unresolved = ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            active, left, right = (
                active[unresolved],
                left[unresolved],
                right[unresolved],
            )
        return is_separate


def _read_proto_field(
    message: bytes, field_number: int, default: int | bytes
) -> int | bytes:
    return next(_fields(message, field_number), default)


def _fields(message: bytes, field_number: int) -> Iterator[int | bytes]:
    """Yield the values of a protobuf field. Needed because the SentencePiece API does not expose the model type."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        if tag >> 3 == field_number:
            yield value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    if message[pos] < 0x80:
        return message[pos], pos + 1
    high_bits, end = _read_varint(message, pos + 1)
    return high_bits << 7 | message[pos] & 0x7F, end
