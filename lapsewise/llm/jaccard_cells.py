"""Executor-side functions of the Jaccard join, each applied to a batch of cells.

A cell holds the rows of two slices, ``low`` and ``high``, sorted by ``side``. Its candidate pairs are the cross
product of the slices, or all pairs within the slice if ``low`` equals ``high``. Only :func:`list_links` emits
pairs from the task.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from lapsewise.llm import arrays
from lapsewise.llm.components import union_components
from lapsewise.llm.minhash import ShingleSets, SimilarityConfig


def partner_homes(
    similarity: SimilarityConfig, cells: pa.RecordBatch, offsets: np.ndarray
) -> Sequence:
    """Return each node that has candidate matches after pruning, with the home slices of those matches."""
    nodes, node_indices = np.unique(cells["node"].to_numpy(), return_inverse=True)
    homes, home_indices = np.unique(cells["home"].to_numpy(), return_inverse=True)
    has_candidate = np.zeros((len(nodes), len(homes)), np.bool_)
    for left, right in _generate_candidate_pairs(similarity, cells, offsets):
        has_candidate[node_indices[left], home_indices[right]] = has_candidate[
            node_indices[right], home_indices[left]
        ] = True
    counts = has_candidate.sum(axis=1)
    return nodes[counts > 0], arrays.to_list_array(
        homes[has_candidate.nonzero()[1]], arrays.lengths_to_offsets(counts[counts > 0])
    )


def list_links(
    similarity: SimilarityConfig, cells: pa.RecordBatch, offsets: np.ndarray
) -> Sequence:
    """Return both document ids and the Jaccard index of each similar pair."""
    left, right, jaccard = map(
        np.concatenate, zip(*_find_similar_pairs(similarity, cells, offsets))
    )
    return cells["doc_id"].take(left), cells["doc_id"].take(right), jaccard


def summarise_links(
    similarity: SimilarityConfig, cells: pa.RecordBatch, offsets: np.ndarray
) -> Sequence:
    """Return each matched node, the smallest node in its batch-local component, and its similar document count."""
    nodes, node_indices = np.unique(cells["node"].to_numpy(), return_inverse=True)
    copy_counts = cells["copies"].to_numpy()
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for left, right, _ in _find_similar_pairs(similarity, cells, offsets):
        np.add.at(link_counts, node_indices[left], copy_counts[right])
        np.add.at(link_counts, node_indices[right], copy_counts[left])
        union_components(roots, node_indices[left], node_indices[right])
    return (
        nodes[link_counts > 0],
        nodes[roots[link_counts > 0]],
        link_counts[link_counts > 0],
    )


def _generate_candidate_pairs(
    similarity: SimilarityConfig, cells: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs in each cell that survive pruning. Pairs within one core are known matches and are skipped."""
    side, low, high, core = (
        cells[name].to_numpy() for name in ("side", "low", "high", "core")
    )
    cell_indices = arrays.offsets_to_parent_indices(offsets)
    high_side_starts = offsets[:-1] + arrays.sums(side != high, offsets, np.int64)
    candidate_starts = np.maximum(
        high_side_starts[cell_indices], np.arange(len(cells)) + 1
    )
    candidate_counts = np.where(
        side == low, offsets[cell_indices + 1] - candidate_starts, 0
    )
    for left, right in similarity.surviving_pairs(
        cells["signature"], candidate_starts, candidate_counts
    ):
        is_cross_core = core[left] != core[right]
        yield left[is_cross_core], right[is_cross_core]


def _find_similar_pairs(
    similarity: SimilarityConfig, cells: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    shingle_sets = ShingleSets(cells["text"], similarity)
    for left, right in _generate_candidate_pairs(similarity, cells, offsets):
        jaccard = shingle_sets.jaccard(left, right)
        is_similar = jaccard >= similarity.threshold
        yield left[is_similar], right[is_similar], jaccard[is_similar]
