"""License detection using an exact set-similarity join between text blocks and license templates.

Tokens are word bigrams. A block matches a template if the fraction of the template's distinct tokens it contains
meets the threshold. The join is PPJoin (Xiao et al., WWW 2008) adapted for containment: tokens are sorted by
ascending corpus frequency, and prefix, length and positional filters prune most pairs without introducing false
negatives.

The text is scanned once. Only tokens that appear in a template can contribute to an overlap, so only their
positions are stored, counted and joined. Templates are shipped in the task closure, so no text is shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm import arrays
from lapsewise.llm.license_templates import (
    LICENSE_NAME_TEMPLATES,
    LICENSE_NOTICE_TEMPLATES,
    Template,
)
from lapsewise.llm.tasks import map_column, sanitize_text
from lapsewise.llm.text import byte_class, lookup_indices, split_words
from lapsewise.sources.storage import materialize

# Word characters after lowercasing: digits, a-z and all non-ASCII bytes.
WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

_OCCURRENCES_SCHEMA = "n_words long, occurrences array<struct<word: int, token: int>>"
_MATCHES_SCHEMA = """matches array<struct<
    template: int, label: string, block_start: long, containment: double, verbatim_starts: array<long>>>"""


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = (
        *LICENSE_NAME_TEMPLATES,
        *LICENSE_NOTICE_TEMPLATES,
    ),
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and license ``matches`` for each row of ``documents`` (``doc_id``, ``text``).

    Blocks are twice the length of the longest template and overlap by 50%, so any template-length passage fits
    entirely within one block, regardless of line breaks. Each (block, template) pair that meets ``threshold``
    produces a match with the ``template`` index, its ``label``, the ``block_start`` (zero-based word offset), the
    ``containment`` score and ``verbatim_starts`` (word offsets of exact template occurrences in the block).

    Texts are never truncated. Null and empty texts have no words and no matches. Duplicate rows and null IDs
    each produce an output row, empty input returns no rows, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    template_tokens = TemplateTokens(templates)
    occurrences_df = materialize(
        map_column(
            documents.select("doc_id", sanitize_text()),
            "text",
            template_tokens.locate,
            _OCCURRENCES_SCHEMA,
        )
    )
    token_counts = (
        occurrences_df.select(F.explode("occurrences.token").alias("token"))
        .groupBy("token")
        .count()
    )
    index = PrefixIndex(
        template_tokens.sequences, dict(token_counts.collect()), threshold
    )
    stride = max(map(len, template_tokens.sequences)) + 1

    def find_matches(positions: list[int], token_ids: list[int]) -> Iterator[tuple]:
        for start, block in _split_into_blocks(positions, token_ids, stride):
            for template_id, containment in index.probe(set(block.values())):
                verbatim_starts = _find_verbatim_starts(
                    block, template_tokens.sequences[template_id]
                )
                yield template_id, templates[
                    template_id
                ].label, start, containment, verbatim_starts

    def match_batch(occurrences: pa.ListArray) -> list:
        positions, token_ids = (
            field.to_pylist() for field in occurrences.flatten().flatten()
        )
        offsets = arrays.lengths_to_offsets(
            occurrences.value_lengths().to_numpy()
        ).tolist()
        return [
            [
                list(find_matches(positions[start:stop], token_ids[start:stop]))
                for start, stop in pairwise(offsets)
            ]
        ]

    return map_column(occurrences_df, "occurrences", match_batch, _MATCHES_SCHEMA)


class TemplateTokens:
    """Assigns token IDs to template bigrams. ``sequences`` holds each template encoded as a list of token IDs."""

    def __init__(self, templates: Sequence[Template]):
        texts = pa.array([template.text for template in templates], pa.string())
        words = split_words(texts, WORD_BYTES)
        if not templates or np.diff(words.offsets).min() < 2:
            raise ValueError(
                "There must be templates, and each needs at least two words"
            )
        self.vocabulary = words.values.unique()
        self.pairs = np.unique(self._pairs(*words)[1])
        self.sequences = [
            row.values.field("token").to_pylist() for row in self.locate(texts)[1]
        ]

    def locate(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's word count and its template token occurrences as (word position, token ID) structs."""
        words = split_words(texts, WORD_BYTES)
        starts, bigrams = self._pairs(*words)
        in_templates = np.isin(bigrams, self.pairs)
        starts = starts[in_templates]
        token_ids = np.searchsorted(self.pairs, bigrams[in_templates])
        offsets = np.searchsorted(starts, words.offsets)
        positions = starts - words.offsets[arrays.offsets_to_parent_indices(offsets)]
        occurrences = pa.StructArray.from_arrays(
            [positions.astype(np.int32), token_ids.astype(np.int32)], ["word", "token"]
        )
        return np.diff(words.offsets), arrays.to_list_array(occurrences, offsets)

    def _pairs(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        word_ids = lookup_indices(words, self.vocabulary)
        starts = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
        starts = starts[~np.isin(starts + 1, offsets)]
        return (
            starts,
            word_ids[starts].astype(np.int64) * len(self.vocabulary)
            + word_ids[starts + 1],
        )


class PrefixIndex:
    """Inverted index on each template's prefix: its rarest tokens, at least one of which any match must contain."""

    def __init__(
        self,
        templates: Sequence[Sequence[int]],
        frequencies: Mapping[int, int],
        threshold: float,
    ):
        tokens_by_frequency = sorted(
            set().union(*templates),
            key=lambda token: (frequencies.get(token, 0), token),
        )
        self.ranks = {token: rank for rank, token in enumerate(tokens_by_frequency)}
        self.sets = [frozenset(map(self.ranks.get, template)) for template in templates]
        self.needed = [
            max(1, math.ceil(round(threshold * len(ranks), 9))) for ranks in self.sets
        ]
        self.postings = defaultdict(list)
        for template_id, (ranks, min_overlap) in enumerate(zip(self.sets, self.needed)):
            for position, rank in enumerate(
                sorted(ranks)[: len(ranks) - min_overlap + 1]
            ):
                self.postings[rank].append((template_id, len(ranks) - position))

    def probe(self, token_ids: set[int]) -> Iterator[tuple[int, float]]:
        """Yield (template index, containment) for each template matched by a block containing ``token_ids``."""
        block_ranks = sorted(map(self.ranks.get, token_ids))
        overlaps, pruned = defaultdict(int), set()
        for position, rank in enumerate(block_ranks):
            for template_id, template_remaining in self.postings.get(rank, ()):
                too_short = len(block_ranks) < self.needed[template_id]
                if (
                    too_short
                    or overlaps[template_id]
                    + min(template_remaining, len(block_ranks) - position)
                    < self.needed[template_id]
                ):
                    pruned.add(template_id)
                else:
                    overlaps[template_id] += 1
        for template_id in sorted(overlaps.keys() - pruned):
            overlap = len(self.sets[template_id].intersection(block_ranks))
            if overlap >= self.needed[template_id]:
                yield template_id, overlap / len(self.sets[template_id])


def _split_into_blocks(
    positions: list[int], token_ids: list[int], stride: int
) -> list[tuple[int, dict[int, int]]]:
    """Group tokens into overlapping blocks, returning (start, {word position: token ID}) for each non-empty block."""
    blocks = defaultdict(dict)
    for position, token_id in zip(positions, token_ids):
        start = position - position % stride
        blocks[start][position] = blocks[max(0, start - stride)][position] = token_id
    return sorted(blocks.items())


def _find_verbatim_starts(
    block: Mapping[int, int], sequence: Sequence[int]
) -> list[int]:
    return [
        start
        for start in block
        if all(
            block.get(start + offset) == token_id
            for offset, token_id in enumerate(sequence)
        )
    ]
