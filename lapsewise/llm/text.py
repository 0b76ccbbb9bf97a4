"""Vectorised tokenisation, code point decoding and hashing for blocks of texts."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapsewise.llm import arrays

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_SPACE_BYTES = byte_class(rb"[^\x20\x09-\x0D]")


class Words(NamedTuple):
    """The words of several texts, flattened in order; ``offsets`` marks the boundaries between texts."""

    values: pa.StringArray
    offsets: np.ndarray


def split_words(texts: pa.Array, word_bytes: bytes = NON_SPACE_BYTES) -> Words:
    """Tokenise each text into maximal runs of ``word_bytes``, lowercasing ASCII letters."""
    data, offsets = arrays.arrow_to_ragged(texts)
    lowercased = data.tobytes().lower()
    is_word_byte = np.frombuffer(lowercased.translate(word_bytes), np.bool_)
    follows_boundary = np.ones(len(data) + 1, np.bool_)
    np.logical_not(is_word_byte, out=follows_boundary[1:])
    follows_boundary[offsets] = True
    word_byte_indices = np.flatnonzero(is_word_byte)
    word_starts = np.flatnonzero(follows_boundary.take(word_byte_indices))
    values = arrays.ragged_to_arrow(
        np.frombuffer(lowercased, np.uint8).take(word_byte_indices),
        np.append(word_starts, len(word_byte_indices)),
        pa.string(),
    )
    return Words(
        values,
        np.searchsorted(word_starts, np.searchsorted(word_byte_indices, offsets)),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each full string, processing it in 8-byte chunks."""
    data, offsets = arrays.arrow_to_ragged(strings)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return arrays.mix64(
            chunks + remaining_bytes.astype(np.uint64) * arrays.GOLDEN_RATIO_64
        )

    lengths = np.diff(offsets)
    hashes = hash_chunks(offsets[:-1], lengths)
    multi_chunk_indices = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[multi_chunk_indices] - 1) // 8
    string_indices = np.repeat(multi_chunk_indices, extra_chunk_counts)
    chunk_offsets = 8 * arrays.concat_ranges(1, extra_chunk_counts)
    extra_chunk_hashes = hash_chunks(
        offsets[string_indices] + chunk_offsets, lengths[string_indices] - chunk_offsets
    )
    hashes[multi_chunk_indices] += arrays.sums(
        extra_chunk_hashes, arrays.lengths_to_offsets(extra_chunk_counts)
    )
    return hashes


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each shingle of ``shingle_size`` consecutive words, returning the hashes and per-text offsets.

    Shorter texts, including empty ones, are zero-padded to produce a single shingle.
    """
    lengths = np.diff(offsets)
    padded_offsets = arrays.lengths_to_offsets(np.maximum(lengths, shingle_size))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], lengths)] = word_hashes
    rolling_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for position in range(shingle_size):
        rolling_hashes *= arrays.GOLDEN_RATIO_64
        rolling_hashes += padded[position : position + len(rolling_hashes)]
    shingle_counts = np.diff(padded_offsets) - shingle_size + 1
    return arrays.mix64(
        rolling_hashes[arrays.concat_ranges(padded_offsets[:-1], shingle_counts)]
    ), arrays.lengths_to_offsets(shingle_counts)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of the texts and per-text offsets."""
    data, _ = arrays.arrow_to_ragged(texts)
    points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    return points, arrays.lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each value in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(values, vocabulary).fill_null(-1).to_numpy()
