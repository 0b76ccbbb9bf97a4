"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lapsewise.llm import jaccard_join, queries
from lapsewise.llm.components import connected_components
from lapsewise.llm.jaccard_join import JaccardJoin
from lapsewise.llm.minhash import SimilarityConfig
from lapsewise.operators import skew
from lapsewise.sources.storage import create_small_df
from tests.llm import corpus


def brute_force_similar_pairs(texts: list) -> dict[tuple[int, int], float]:
    tokenized_texts = map(corpus.words_of, texts)
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        for words in tokenized_texts
    ]
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(range(len(shingle_sets)), 2)
    }
    similarities = {
        (a, b): overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def reference_clusters(ids: list, texts: list) -> list[tuple]:
    edges = brute_force_similar_pairs(texts)
    clusters = [{node} for node in range(len(texts))]
    for a, b in edges:
        for node in (merged := clusters[a] | clusters[b]):
            clusters[node] = merged
    degrees = Counter(node for pair in edges for node in pair)
    min_ids = [
        min({ids[member] for member in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return corpus.sort_rows(
        (ids[node], min_ids[node], len(cluster), degrees[node])
        for node, cluster in enumerate(clusters)
    )


def replace_words(text: str, positions: list[int], replacement: str) -> str:
    return " ".join(
        replacement if position in positions else word
        for position, word in enumerate(text.split())
    )


def test_job_matches_brute_force(spark, small_dir):
    ids, texts = (
        corpus.read_arrow_table(small_dir)
        .select(["doc_id", "text"])
        .to_pydict()
        .values()
    )

    assert corpus.sort_rows(
        queries.near_duplicate_classes(spark, small_dir).collect()
    ) == reference_clusters(ids, texts)


def test_sliced_buckets_chains_borderline_pairs_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    large_cluster = [
        replace_words(
            corpus.generate_text(20),
            rng.sample(range(120), rng.randint(0, 3)),
            f"w{n % 7}",
        )
        for n in range(90)
    ]
    words = corpus.generate_text(21, 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    at_threshold = [" ".join(map(str, range(length))) for length in (43, 44, 54)]
    boilerplate = [
        corpus.generate_text(22, 40) + " " + corpus.generate_text(30 + n, 15)
        for n in range(30)
    ]
    long_near_duplicate = [
        replace_words(corpus.generate_text(5, 30_000), [29_000], "changed")
    ]
    rows = [
        *enumerate(
            large_cluster + chain + at_threshold + boilerplate + long_near_duplicate,
            start=100,
        ),
        *corpus.make_edge_case_rows(),
    ]
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    documents_df = corpus.with_conflicting_columns(corpus.table(spark, rows))
    expected = reference_clusters(ids, texts)

    join = JaccardJoin(documents_df, slice_texts=8)

    assert corpus.sort_rows(join.classes().collect()) == expected
    deduplicated_df = join.deduplicated()
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        {row[1] for row in expected}
    )
    representative_ids = {row.representative_id for row in join.copies().collect()}
    expected_pairs = {
        frozenset((ids[a], ids[b])): similarity
        for (a, b), similarity in brute_force_similar_pairs(texts).items()
    }
    assert Counter(
        (frozenset(row[:2]), row.jaccard) for row in join.pairs().collect()
    ) == Counter(
        (pair, similarity)
        for pair, similarity in expected_pairs.items()
        if len(pair & representative_ids) == 2
    )


def test_matches_brute_force_when_buckets_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 10)
    rng = random.Random(2)
    large_cluster = [
        replace_words(
            corpus.generate_text(20),
            rng.sample(range(120), rng.randint(0, 3)),
            f"w{n % 7}",
        )
        for n in range(60)
    ]
    paired_texts = [
        corpus.generate_text(30 + n) + suffix
        for n in range(5)
        for suffix in ("", " bel")
    ]
    rows = [
        *enumerate(large_cluster + paired_texts, start=100),
        *corpus.make_edge_case_rows(),
    ]

    clusters_df = JaccardJoin(corpus.table(spark, rows), slice_texts=8).classes()

    assert corpus.sort_rows(clusters_df.collect()) == reference_clusters(
        [row[0] for row in rows], [row[1] for row in rows]
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    large_cluster = [f"{corpus.generate_text(1, 60)} visitor-{n}" for n in range(3000)]
    non_core_text = (
        corpus.generate_text(1, 60)
        + " with ten more words that keep it outside of the core"
    )
    input_row_counts = []
    original_map_groups = jaccard_join.map_groups

    def count_and_map(df, *args):
        input_row_counts.append(df.count())
        return original_map_groups(df, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", count_and_map)

    clusters_df = JaccardJoin(
        corpus.create_documents_df(spark, [*large_cluster, non_core_text]),
        slice_texts=16,
    ).classes()

    assert Counter(row[1:] for row in clusters_df.collect()) == {(0, 3001, 3000): 3001}
    assert input_row_counts[0] < 40 * len(large_cluster) and input_row_counts[
        1
    ] < 2 * len(large_cluster)


@pytest.mark.parametrize("threshold, bands", [(0.8, 32), (0.7, 53)])
def test_lsh_bands_are_complete_and_spread_across_partitions(spark, threshold, bands):
    join = JaccardJoin(
        corpus.create_documents_df(spark, [corpus.generate_text(n) for n in range(3)]),
        SimilarityConfig(threshold),
    )

    band_rows = join._bands.selectExpr(
        "node", "bucket", "spark_partition_id() AS task"
    ).collect()

    assert list(Counter(row.node for row in band_rows).values()) == [bands] * 3
    assert len({row.bucket for row in band_rows}) == 3 * bands
    assert max(Counter((row.node, row.task) for row in band_rows).values()) <= 8


def test_only_cluster_centers_are_replicated_in_salted_join(spark, monkeypatch):
    large_cluster = [f"{corpus.generate_text(1)} visitor-{n}" for n in range(40)]
    paired_texts = [
        corpus.generate_text(30 + n) + suffix
        for n in range(5)
        for suffix in ("", " bel")
    ]
    lookup_row_counts = []

    def count_and_join(df, lookup_df, *args):
        lookup_row_counts.append(lookup_df.count())
        return skew.salted_join(df, lookup_df, *args)

    monkeypatch.setattr(jaccard_join, "salted_join", count_and_join)

    cores_df = JaccardJoin(
        corpus.create_documents_df(spark, large_cluster + paired_texts), slice_texts=8
    )._cores()

    assert list(Counter(row.core for row in cores_df.collect()).values()) == [
        len(large_cluster)
    ]
    assert lookup_row_counts == [1]


@pytest.mark.parametrize(
    "texts",
    [[], [corpus.generate_text(1), corpus.generate_text(2)]],
    ids=["empty", "unrelated"],
)
def test_no_candidate_pairs_yields_singleton_clusters(spark, texts):
    clusters_df = JaccardJoin(corpus.create_documents_df(spark, texts)).classes()

    assert corpus.sort_rows(clusters_df.collect()) == [
        (doc_id, doc_id, 1, 0) for doc_id in range(len(texts))
    ]


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**22 * (1 - grid) ** 10

    assert SimilarityConfig().posterior(22, 32) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum(), rel=1e-6
    )


def test_pruning_drops_low_similarity_pairs_and_keeps_pairs_at_threshold():
    def count_surviving_pairs(intersection_size: int, union_size: int) -> int:
        texts = [
            " ".join(f"{pair_id}-{position}" for position in range(size + 4))
            for pair_id in range(500)
            for size in (intersection_size, union_size)
        ]
        _, _, signatures = SimilarityConfig().sketch(pa.array(texts))
        row_indices = np.arange(len(texts))
        return sum(
            len(left)
            for left, _ in SimilarityConfig().surviving_pairs(
                signatures, row_indices + 1, 1 - row_indices % 2
            )
        )

    assert (count_surviving_pairs(80, 100), count_surviving_pairs(45, 100)) == (500, 0)


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = [(node, node + 1) for node in range(12)] + [
        (500, leaf) for leaf in range(400, 600)
    ]

    labels = dict(
        connected_components(
            create_small_df(spark, edges, "node long, other long")
        ).collect()
    )

    assert sorted(Counter(labels.values()).values()) == [13, 200]
    assert all(labels[a] == labels[b] for a, b in edges)
