"""Tests for collision-counting LSH nearest-neighbour search, compared with brute force."""

import numpy as np
import pyarrow as pa
import pytest

from lapsewise.llm import queries
from lapsewise.llm.neighbours import (
    LSHConfig,
    ProjectionIndex,
    Vectors,
    nearest_neighbours,
)
from lapsewise.sources.storage import create_small_df
from tests.llm import corpus

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(rows: list, data_dir: str, every: int) -> float:
    embeddings = corpus.read_arrow_table(data_dir, "embeddings")
    unit_vectors = {
        i: np.array(v) / np.linalg.norm(v)
        for i, v in zip(*embeddings.select([0, 1]).to_pydict().values())
    }
    expected_pairs = {
        (query_id, vec_id)
        for query_id in unit_vectors
        if query_id % every == 0
        for vec_id in sorted(
            unit_vectors.keys() - {query_id},
            key=lambda i: -unit_vectors[query_id] @ unit_vectors[i],
        )[:5]
    }
    assert len(rows) == len(expected_pairs)
    assert [row.score for row in rows] == pytest.approx(
        [unit_vectors[row.query_id] @ unit_vectors[row.vec_id] for row in rows]
    )
    return len(expected_pairs & {(row.query_id, row.vec_id) for row in rows}) / len(
        expected_pairs
    )


def test_embedding_neighbours_job_has_high_recall(spark, large_dir):
    result_df = queries.embedding_neighbours(spark, large_dir)

    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert compute_recall(result_df.collect(), large_dir, every=50) >= 0.95


def test_recall_stays_high_with_many_shards_and_query_blocks(spark, small_dir):
    vectors_df = queries.read(spark, small_dir, "embeddings")

    neighbours = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), block_rows=40
    ).collect()

    assert compute_recall(neighbours, small_dir, every=5) >= 0.95


def test_collision_threshold_matches_brute_force_and_prunes_most_vectors():
    values = np.random.default_rng(5).standard_normal((2000, 64))
    vectors = Vectors.of(
        pa.table(
            {"vec_id": range(2000), "embedding": list(values), "content": range(2000)}
        )
    )
    index = ProjectionIndex(vectors, LSHConfig())
    projected = vectors.projected(index.directions)

    [candidates] = index.frequent_colliders(projected[:, :1], np.array([1.1]))

    collision_counts = (
        np.abs(projected - projected[:, :1]) <= 1.1 * index.hashing.reach
    ).sum(axis=0)
    assert (
        candidates.tolist()
        == np.flatnonzero(collision_counts >= index.threshold).tolist()
    )
    assert 1 < len(candidates) < 600


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0]),
        (3, [2.0, 0]),
        (3, [2.0, 0]),
        (2, [1e300, 0]),
        (4, [0.0, 1]),
        (5, [-1e-300, 0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, 0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1],
        [1.0, 0, 0],
    ]
    rows = [*valid_rows, *enumerate(invalid_embeddings, start=10), (None, [1.0, 0])]
    vectors_df = corpus.with_conflicting_columns(create_small_df(spark, rows, SCHEMA))

    neighbours = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    ).collect()

    assert sorted(map(tuple, neighbours)) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 4, 0.0),
        (0, 4, 5, -1.0),
    ]
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()
    assert nearest_neighbours(vectors_df.limit(0), vectors_df.limit(0)).isEmpty()


def test_duplicate_vectors_tie_exactly_across_shards(spark):
    values = np.random.default_rng(2).standard_normal((90, 33))
    vectors_df = create_small_df(
        spark, [(i, values[i if i % 3 else 0].tolist()) for i in range(90)], SCHEMA
    )

    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 6"), block_rows=16
    ).orderBy("rank")

    assert [row.vec_id for row in neighbours_df.collect()] == [0, 3, 9, 12, 15]
