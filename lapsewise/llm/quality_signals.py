"""Text statistics that distinguish prose from low-quality content in any whitespace-delimited language."""

import numpy as np
import pyarrow as pa

from lapsewise.llm import arrays
from lapsewise.llm.text import byte_class, hash_shingles, hash_strings, split_words

_BYTE_CLASSES = {
    "capitals": byte_class(rb"[A-Z]"),
    "digits": byte_class(rb"[0-9]"),
    "spaces": byte_class(rb"\s"),
    "punctuation": byte_class(rb"[.,;:]"),
    "exclamations": byte_class(rb"[!?]"),
    "symbols": byte_class(rb"""[^A-Za-z0-9\s.,;:!?'"()\x80-\xFF-]"""),
}
_BYTE_CLASS_MATRIX = np.array(
    [list(table) for table in _BYTE_CLASSES.values()], np.float64
).T
_NON_NEWLINE_BYTES = byte_class(rb"[^\r\n]")
_IS_LETTER = np.frombuffer(byte_class(rb"[a-z\x80-\xFF]"), np.bool_)
_ENDS_SENTENCE = np.frombuffer(byte_class(rb"""[.!?"')]"""), np.bool_)


def compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute every signal for each full text. Fractions are square-root transformed to stabilise their variance."""
    data, byte_offsets = arrays.arrow_to_ragged(texts)
    byte_counts = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(data, byte_offsets[1:-1])
        ]
    )
    byte_fractions = (
        byte_counts @ _BYTE_CLASS_MATRIX / np.maximum(np.diff(byte_offsets), 1)[:, None]
    )

    words = split_words(texts)
    lines = split_words(texts, _NON_NEWLINE_BYTES)
    word_bytes, word_byte_offsets = arrays.arrow_to_ragged(words.values)
    line_bytes, line_byte_offsets = arrays.arrow_to_ragged(lines.values)
    word_lengths = np.diff(word_byte_offsets)
    word_hashes = hash_strings(words.values)
    word_counts = np.diff(words.offsets)
    repeats_previous_word = (word_hashes == np.roll(word_hashes, 1)) & (
        arrays.concat_ranges(0, word_counts) > 0
    )

    fractions = dict(zip(_BYTE_CLASSES, byte_fractions.T)) | {
        "short_words": _mean_per_sequence(word_lengths <= 3, words.offsets),
        "long_words": _mean_per_sequence(word_lengths >= 24, words.offsets),
        "non_words": _mean_per_sequence(
            ~_IS_LETTER[word_bytes[word_byte_offsets[:-1]]], words.offsets
        ),
        "echoed_words": _mean_per_sequence(repeats_previous_word, words.offsets),
        "repeated_words": _duplicate_fraction(word_hashes, words.offsets),
        "repeated_phrases": _duplicate_fraction(
            *hash_shingles(word_hashes, words.offsets, 3)
        ),
        "repeated_lines": _duplicate_fraction(
            hash_strings(lines.values), lines.offsets
        ),
        "unfinished_lines": _mean_per_sequence(
            ~_ENDS_SENTENCE[line_bytes[line_byte_offsets[1:] - 1]], lines.offsets
        ),
    }
    sizes = {
        "words": word_counts,
        "word_length": _mean_per_sequence(word_lengths, words.offsets),
    }
    return {name: np.sqrt(fraction) for name, fraction in fractions.items()} | {
        name: np.log1p(size) for name, size in sizes.items()
    }


def _mean_per_sequence(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return arrays.sums(values, offsets, np.int64) / np.maximum(np.diff(offsets), 1)


def _duplicate_fraction(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    _, distinct_offsets = arrays.unique_per_sequence(hashes, offsets)
    return np.diff(offsets - distinct_offsets) / np.maximum(np.diff(offsets), 1)


SIGNAL_NAMES = tuple(compute_signals(pa.array([""])))
