"""MinHash signatures over word shingles, with Bayesian pruning and exact verification of candidate pairs."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lapsewise.llm import arrays
from lapsewise.llm.text import hash_shingles, hash_strings, split_words

VALUE_TYPE = np.dtype(np.uint16)

_PAIR_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Texts are similar if their shingle sets have a Jaccard index of at least ``threshold``.

    Text is split on whitespace and ASCII-lowercased. Shingles of ``shingle_words`` words are compared by 64-bit
    hash. Candidate generation has a false negative rate of at most ``miss_rate`` for pairs at the threshold, and
    much lower for more similar pairs. Signatures have ``hashes`` MinHash values, compared ``step`` at a time; a
    candidate is pruned once its posterior probability of meeting the threshold falls below ``tolerance``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 160
    step: int = 32
    tolerance: float = 1e-6
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.hashes % self.step
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], shingles need a word, and the step must divide hashes"
            )
        if (1 - self.threshold) ** self.hashes > self.miss_rate:
            raise ValueError("Too few hashes to keep the miss rate at this threshold")

    @cached_property
    def band_width(self) -> int:
        """The largest number of hash values per LSH band that keeps the false negative rate within ``miss_rate``."""
        widths = range(1, self.hashes + 1)
        return max(
            width
            for width in widths
            if (1 - self.threshold**width) ** (self.hashes // width) <= self.miss_rate
        )

    @cached_property
    def least_agreements(self) -> list[int]:
        """The minimum cumulative number of matching hash values a pair needs after each step to avoid pruning."""
        return [
            next(
                num_matches
                for num_matches in range(num_compared + 1)
                if self._may_reach_threshold(num_matches, num_compared)
            )
            for num_compared in range(self.step, self.hashes + 1, self.step)
        ]

    def posterior(self, num_matches: int, num_compared: int) -> float:
        """Return P(similarity >= threshold) under a uniform prior, computing the Beta tail as a binomial sum."""
        trials, p = num_compared + 1, self.threshold
        return sum(
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(num_matches + 1)
        )

    def _may_reach_threshold(self, num_matches: int, num_compared: int) -> bool:
        return (
            num_matches == num_compared
            or self.posterior(num_matches, num_compared) >= self.tolerance
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes in text order, along with per-text offsets."""
        words = split_words(texts)
        return hash_shingles(
            hash_strings(words.values), words.offsets, self.shingle_words
        )

    def sketch(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array]:
        """Return the 128-bit shingle digest, shingle count and MinHash signature of each text."""
        hashes, offsets = self.shingles(texts)
        digests = np.column_stack(
            [arrays.sums(terms, offsets) for terms in (hashes, arrays.mix64(hashes))]
        )
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.hashes, dtype=np.uint32
            )
            | 1
        )
        hashes32 = (hashes >> np.uint64(32)).astype(np.uint32)
        min_hashes = np.column_stack(
            [
                np.minimum.reduceat(hashes32 * factor, offsets[:-1])
                for factor in multipliers
            ]
        )
        signatures = (min_hashes * arrays.GOLDEN_RATIO_32 >> 16).astype(VALUE_TYPE)
        row_offsets = np.arange(len(texts) + 1)
        return (
            arrays.ragged_to_arrow(digests, 2 * row_offsets),
            np.diff(offsets),
            arrays.ragged_to_arrow(signatures, self.hashes * row_offsets),
        )

    def surviving_pairs(
        self,
        signatures: pa.Array,
        candidate_starts: np.ndarray,
        candidate_counts: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Compare each row with its range of candidate rows, and yield batches of the pairs that pass pruning."""
        signature_chunks = arrays.arrow_to_ragged(signatures, VALUE_TYPE)[0].reshape(
            len(signatures), -1, self.step
        )
        signature_chunks = np.ascontiguousarray(signature_chunks.swapaxes(0, 1))
        for row_slice in arrays.iter_batch_slices(
            arrays.lengths_to_offsets(candidate_counts), _PAIR_BATCH_SIZE
        ):
            left = np.repeat(
                np.arange(row_slice.start, row_slice.stop), candidate_counts[row_slice]
            )
            right = arrays.concat_ranges(
                candidate_starts[row_slice], candidate_counts[row_slice]
            )
            match_counts = np.zeros(len(left), np.int16)
            for chunk, min_matches in zip(signature_chunks, self.least_agreements):
                match_counts += (
                    chunk.take(left, axis=0) == chunk.take(right, axis=0)
                ).sum(axis=1, dtype=np.int16)
                keep_mask = match_counts >= min_matches
                left = left[keep_mask]
                right = right[keep_mask]
                match_counts = match_counts[keep_mask]
            yield left, right


class ShingleSets:
    """Shingle sets for a batch of texts, used to compute exact Jaccard similarity."""

    def __init__(self, texts: pa.Array, config: SimilarityConfig):
        hashes, offsets = config.shingles(texts)
        encoded = pa.array(hashes).dictionary_encode()
        shingle_ids, offsets = arrays.unique_per_sequence(
            encoded.indices.to_numpy(), offsets
        )
        self.sets = np.split(shingle_ids, offsets[1:-1])
        self.sizes = np.diff(offsets)
        self.marks = np.zeros(len(encoded.dictionary), np.bool_)

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the Jaccard index of each pair of rows. For efficiency, pairs should be grouped by left row."""
        intersection_sizes = np.zeros(len(left), np.int64)
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(left, prepend=-1)).tolist(), len(left)]
        ):
            left_shingles, right_rows = self.sets[left[start]], right[start:stop]
            self.marks[left_shingles] = True
            hits = self.marks.take(
                np.concatenate([self.sets[row] for row in right_rows.tolist()])
            )
            intersection_sizes[start:stop] = np.add.reduceat(
                hits,
                arrays.lengths_to_offsets(self.sizes[right_rows])[:-1],
                dtype=np.int32,
            )
            self.marks[left_shingles] = False
        return intersection_sizes / (
            self.sizes[left] + self.sizes[right] - intersection_sizes
        )
