"""Ragged arrays: sequences stored in one flat array, with ``offsets`` holding each start and the final end."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser, and 2^64 divided by the golden ratio.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each sequence along the first axis. Empty sequences sum to 0."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(
        values, offsets[non_empty], axis=0, dtype=totals.dtype
    )
    return totals


def iter_batch_slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices that batch the sequences by up to ``max_elements`` elements. Longer sequences get their own batch."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def count_active_sequences(lengths: np.ndarray) -> np.ndarray:
    """Count the sequences longer than ``i``, for each ``i`` below the maximum length."""
    return len(lengths) - np.cumsum(np.bincount(lengths))[:-1]


def unique_per_sequence(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort each sequence after truncating values to their low 40 bits. Return values and offsets."""
    value_mask = (1 << 40) - 1
    keys = np.sort(
        offsets_to_parent_indices(offsets) << 40 | values.astype(np.int64) & value_mask
    )
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys & value_mask, np.searchsorted(keys, np.arange(len(offsets)) << 40)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values = (values ^ (values >> np.uint64(27))) * _MIX_SECOND
    return values ^ (values >> np.uint64(31))


def arrow_to_ragged(
    array: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values in a null-free Arrow string or binary array, along with their offsets."""
    array = array.cast(pa.large_binary())
    _, offset_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def ragged_to_arrow(
    values: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Convert a ragged numeric array to an Arrow binary array, or ragged UTF-8 bytes to a string array."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a float64 matrix."""
    return (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )
