"""Approximate nearest neighbour search by cosine similarity, using collision counting and virtual rehashing.

Implements query-aware locality-sensitive hashing (Huang et al., PVLDB 2015). Each hash function is a random
projection stored as a sorted array. A vector collides with a query if it falls in a window centred on the query's
projection, and is scored exactly if it collides in enough projections. Widening the windows increases the search
radius without rebuilding the index.

All vectors are indexed. They are hash-partitioned into shards by ID, so duplicate embeddings do not cause skew,
and each task searches one shard for one block of queries.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm import arrays
from lapsewise.llm.tasks import prepare_session
from lapsewise.session import get_shuffle_partitions

# Update collision counters in batches of this size so that they fit in the CPU cache.
_MAX_COUNTERS_PER_BATCH = 1 << 17

_CANDIDATE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class LSHConfig:
    """LSH search parameters. Distances are Euclidean distances between L2-normalized vectors.

    A window's half-width is ``reach`` times the search radius. The radius starts at ``first_radius`` and grows by
    a factor of at most ``growth`` per round. A true neighbour is missed with probability at most ``miss_rate``.
    """

    projections: int = 160
    reach: float = 1.4
    miss_rate: float = 0.02
    first_radius: float = 0.25
    growth: float = 2.0
    seed: int = 0

    def collision_threshold(self) -> int:
        """Return the highest collision threshold that satisfies ``miss_rate`` for a vector at the search radius."""
        p_collision = math.erf(self.reach / math.sqrt(2))
        trials = self.projections
        binomial_pmf = [
            math.comb(trials, hits)
            * p_collision**hits
            * (1 - p_collision) ** (trials - hits)
            for hits in range(trials)
        ]
        return int(np.searchsorted(np.cumsum(binomial_pmf), self.miss_rate, "right"))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    config: LSHConfig = LSHConfig(),
    block_rows: int = 8192,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query. Both inputs need ``vec_id`` and ``embedding``.

    Returns ``query_id``, ``rank`` (1-based, with ties broken by ascending ID), ``vec_id`` and ``score`` (the exact
    cosine similarity in double precision). Vectors with the query's own ID or a different dimension are excluded.
    A query with fewer than ``k`` candidates returns all of them, so empty input returns no rows.

    Rows are dropped if the ID is null or the vector is null, empty, all zeros or has a null or non-finite
    component. Rows sharing an ID are deduplicated, using the vector's hash as the tiebreaker. Other columns are
    ignored. ``block_rows`` sets the size of each shard and query block, which bounds memory use per task.
    """
    if k < 1 or config.growth <= 1 or min(config.first_radius, config.reach) <= 0:
        raise ValueError(
            "k, the first radius and the reach must be positive, and the radius must grow"
        )
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    num_shards, num_query_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (vectors, queries)
    )
    group_keys = ["dimensions", "shard", "query_block"]

    def partition_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        replicated_df = df.selectExpr(
            "*",
            f"pmod(hash(vec_id), {num_buckets}) AS {bucket_col}",
            f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
        )
        return replicated_df.repartition(
            get_shuffle_partitions(df.sparkSession), *group_keys
        ).groupBy(*group_keys)

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(shard) or not len(query_block):
            return _CANDIDATE_SCHEMA.empty_table()
        return ProjectionIndex(Vectors.of(shard), config).search(
            Vectors.of(query_block), k
        )

    prepare_session(vectors.sparkSession)
    grouped_vectors = partition_and_replicate(
        vectors, "shard", num_shards, "query_block", num_query_blocks
    )
    grouped_queries = partition_and_replicate(
        queries, "query_block", num_query_blocks, "shard", num_shards
    )
    candidates = grouped_vectors.cogroup(grouped_queries).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    is_finite_sql = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = typed_df.filter(
        f"vec_id IS NOT NULL AND {is_finite_sql} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.selectExpr(
        "*", "size(embedding) AS dimensions", "xxhash64(embedding) AS content"
    )


@dataclass(frozen=True)
class Vectors:
    """A batch of vectors with the same dimension, sorted by ID."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Vectors":
        """Deduplicate by ID and scale each vector by a power of two, which prevents overflow and preserves cosines."""
        table = table.sort_by("content")
        ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
        values = arrays.to_matrix(table["embedding"].combine_chunks())[first_indices]
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(ids, values, np.sqrt(np.square(values).sum(axis=1)))

    def projected(self, directions: np.ndarray) -> np.ndarray:
        """Project the normalized vectors onto ``directions``, returning one row per direction."""
        return directions @ self.values.T / self.norms


class ProjectionIndex:
    """LSH index for one shard, storing the sorted projections and each vector's rank for every random direction."""

    def __init__(self, vectors: Vectors, config: LSHConfig):
        self.vectors = vectors
        self.hashing = config
        self.threshold = config.collision_threshold()
        shape = (config.projections, vectors.values.shape[1])
        self.directions = np.random.default_rng(config.seed).standard_normal(shape)
        projections = vectors.projected(self.directions)
        order = np.argsort(projections, axis=1)
        self.sorted = np.take_along_axis(projections, order, axis=1)
        self.places = np.empty(order.shape, np.min_scalar_type(len(vectors.ids)))
        np.put_along_axis(self.places, order, np.arange(len(vectors.ids)), axis=1)

    def search(self, queries: Vectors, k: int) -> pa.Table:
        """Expand each query's radius until it contains ``k`` verified vectors or all vectors have been verified."""
        centres = queries.projected(self.directions)
        radii = np.full(len(queries.ids), self.hashing.first_radius)
        is_active = np.ones(len(queries.ids), np.bool_)
        results = []
        while is_active.any():
            active_indices = np.flatnonzero(is_active)
            for query_idx, candidates in zip(
                active_indices,
                self.frequent_colliders(
                    centres[:, active_indices], radii[active_indices]
                ),
            ):
                ids, scores = self._verify(queries, query_idx, candidates, k)
                kth_distance = (
                    math.sqrt(max(0.0, 2 - 2 * scores[-1]))
                    if len(ids) == k
                    else math.inf
                )
                if kth_distance <= radii[query_idx] or len(candidates) == len(
                    self.vectors.ids
                ):
                    results.append(
                        (np.full(len(ids), queries.ids[query_idx]), ids, scores)
                    )
                    is_active[query_idx] = False
                radii[query_idx] = min(
                    kth_distance, radii[query_idx] * self.hashing.growth
                )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            schema=_CANDIDATE_SCHEMA,
        )

    def frequent_colliders(self, centres: np.ndarray, radii: np.ndarray):
        """For each query, yield the indices of the vectors whose collision count meets the threshold."""
        half_widths = self.hashing.reach * radii
        rank_dtype = self.places.dtype
        starts = np.array(
            [
                np.searchsorted(row, centre - half_widths)
                for row, centre in zip(self.sorted, centres)
            ],
            rank_dtype,
        )
        stops = np.array(
            [
                np.searchsorted(row, centre + half_widths, "right")
                for row, centre in zip(self.sorted, centres)
            ],
            rank_dtype,
        )
        widths = stops - starts
        batch_size = max(1, _MAX_COUNTERS_PER_BATCH // len(self.vectors.ids))
        for batch_start in range(0, len(radii), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            collision_counts = np.zeros(
                (len(radii[batch]), len(self.vectors.ids)),
                np.min_scalar_type(len(self.sorted)),
            )
            for ranks, start, width in zip(
                self.places, starts[:, batch, None], widths[:, batch, None]
            ):
                # Ranks are unsigned, so any rank below the window start wraps around and fails the width check.
                collision_counts += (ranks - start < width).view(np.uint8)
            yield from map(np.flatnonzero, collision_counts >= self.threshold)

    def _verify(
        self, queries: Vectors, query_idx: int, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates = candidates[self.vectors.ids[candidates] != queries.ids[query_idx]]
        # Unlike matrix multiplication, this sums every row in the same order, so identical vectors tie exactly.
        dot_products = (
            self.vectors.values[candidates] * queries.values[query_idx]
        ).sum(axis=1)
        scores = dot_products / (
            self.vectors.norms[candidates] * queries.norms[query_idx]
        )
        top_k = np.argsort(-scores, kind="stable")[:k]
        return self.vectors.ids[candidates[top_k]], scores[top_k]
