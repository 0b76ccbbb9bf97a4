"""A similarity self-join on the Jaccard index of word shingles, with Bayesian candidate pruning.

The method is BayesLSH-Lite (Satuluri and Parthasarathy, PVLDB 2012):

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes whose MinHash signatures match in a band share an LSH bucket and become candidates.
3. Candidate signatures are compared incrementally, which prunes most pairs.
4. The texts of the remaining pairs are co-located and compared exactly.

Candidate pairs are generated inside tasks and never shuffled. Each node is assigned a ``home``, a slice of its
largest bucket, which near-duplicates usually share. Step 3 emits only the homes of each node's candidate matches,
and step 4 replicates its text once to each pair of homes that needs it. Large buckets are split into slices, and
each pair of slices (a cell) is processed separately, so no bucket is truncated or held in memory in full.

A large cluster of near-duplicates would still need a quadratic number of comparisons. However, Jaccard distance
is a metric, so by the triangle inequality all texts within half the distance threshold of a central text match
each other. Finding such a ``core`` takes one comparison per member, and only pairs with a node outside the core
are then compared.
"""

from collections.abc import Callable, Sequence
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.columns import alias_columns
from lapsewise.llm.components import connected_components
from lapsewise.llm.jaccard_cells import list_links, partner_homes, summarise_links
from lapsewise.llm.minhash import VALUE_TYPE, ShingleSets, SimilarityConfig
from lapsewise.llm.tasks import map_column, map_groups, sanitize_text
from lapsewise.operators.skew import (
    broadcast_if_small,
    find_heavy_keys,
    lookup_join,
    salted_join,
)
from lapsewise.sources.storage import materialize

# When slicing buckets, a text gains one unit of weight per this many shingles, which bounds slice size in bytes.
SHINGLES_PER_WEIGHT = 2048

# Limits aggregation memory: nearly all buckets are distinct, so a task counting them holds one entry per band per node.
BANDS_PER_SCAN = 8


class JaccardJoin:
    """Finds near-duplicate rows in ``documents`` (``doc_id``, ``text``) by full-text Jaccard similarity.

    A text shorter than one shingle matches only texts with the same words, so null, empty and blank texts are
    duplicates of each other. Identical rows are treated like any other duplicates. Null ids sort last.
    Empty input gives empty results, and other columns do not affect matching.

    ``documents`` is read more than once and must not change between reads. ``slice_texts`` controls task size.
    """

    def __init__(
        self,
        documents: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        slice_texts: int = 256,
    ):
        self.similarity = similarity
        self.slice_texts = slice_texts
        row_key = F.struct(
            F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("text")
        ).alias("locator")
        self._rows = documents.select(row_key, F.struct("*").alias("row"))
        self._texts = documents.select(row_key, "doc_id", sanitize_text())

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each row.

        A class is a connected component of the similarity graph, identified by its smallest document id.
        ``n_links`` counts the other documents that are similar to this one, including exact duplicates.
        """
        heavy_keys = find_heavy_keys(self._nodes, ["digest"], "copies")
        salt_exprs = ["locator", "spark_partition_id()"]
        return salted_join(
            self._sketches,
            self._linked_nodes,
            ["digest"],
            heavy_keys,
            salt_exprs,
            "left",
        ).selectExpr(
            "doc_id",
            "coalesce(first.doc_id, doc_id) AS class_id",
            "coalesce(class_size, 1) AS class_size",
            "coalesce(n_links, 0) AS n_links",
        )

    def deduplicated(self) -> DataFrame:
        """Return the row with the smallest id in each class, with all columns."""
        duplicate_digests = self._linked_nodes.filter(
            "locator != first.locator"
        ).select("digest")
        representatives = self._nodes.join(
            duplicate_digests, "digest", "left_anti"
        ).select("locator", "copies")
        retained_rows = self._rows.join(
            broadcast_if_small(materialize(representatives)), "locator"
        )
        deduplicated_rows = retained_rows.filter("copies > 1").dropDuplicates(
            ["locator"]
        )
        return (
            retained_rows.filter("copies = 1")
            .unionByName(deduplicated_rows)
            .select("row.*")
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``jaccard`` for each similar pair of :meth:`copies` representatives."""
        id_type = self._texts.schema["doc_id"].dataType.simpleString()
        return self._verify(
            self._no_cores(),
            list_links,
            f"left_id {id_type}, right_id {id_type}, jaccard double",
        )

    def copies(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``representative_id``, the smallest id with an identical shingle set."""
        representatives = self._nodes.selectExpr(
            "digest", "doc_id AS representative_id"
        )
        heavy_keys = find_heavy_keys(self._nodes, ["digest"], "copies")
        joined = salted_join(
            self._sketches,
            representatives,
            ["digest"],
            heavy_keys,
            ["locator", "spark_partition_id()"],
        )
        return joined.select("doc_id", "representative_id")

    @cached_property
    def _sketches(self) -> DataFrame:
        schema = "digest binary, shingles long, signature binary"
        return materialize(
            map_column(self._texts, "text", self.similarity.sketch, schema)
        )

    @cached_property
    def _nodes(self) -> DataFrame:
        """One row per distinct shingle set, with its smallest-id document and the number of ``copies``."""
        weight_expr = f"1 + shingles div {SHINGLES_PER_WEIGHT} AS weight"
        first_doc = F.expr(
            f"min(struct(doc_id IS NULL AS nameless, doc_id, locator, {weight_expr}, signature))"
        )
        nodes = self._sketches.groupBy("digest").agg(
            first_doc.alias("first"), F.count("*").alias("copies")
        )
        return materialize(
            nodes.select(
                F.monotonically_increasing_id().alias("node"),
                "digest",
                "copies",
                "first.*",
            )
        )

    @cached_property
    def _bands(self) -> DataFrame:
        """The LSH ``bucket`` for each band of each node. Each task handles at most ``BANDS_PER_SCAN`` bands."""
        band_bytes = self.similarity.band_width * VALUE_TYPE.itemsize
        starts = range(
            1, self.similarity.hashes * VALUE_TYPE.itemsize - band_bytes + 2, band_bytes
        )
        bucket_exprs = [
            f"xxhash64({start}, substring(signature, {start}, {band_bytes}))"
            for start in starts
        ]
        groups = [
            ", ".join(bucket_exprs[i : i + BANDS_PER_SCAN])
            for i in range(0, len(bucket_exprs), BANDS_PER_SCAN)
        ]
        scans = [
            self._nodes.selectExpr(
                "node", "weight", f"explode(array({group})) AS bucket"
            )
            for group in groups
        ]
        return reduce(lambda acc, scan: acc.union(scan), scans)

    @cached_property
    def _shared_buckets(self) -> DataFrame:
        size_aggs = alias_columns(
            members="count(*)", slices=f"ceil(sum(weight) / {self.slice_texts})"
        )
        return materialize(
            self._bands.groupBy("bucket").agg(*size_aggs).filter("members > 1")
        )

    @cached_property
    def _candidates(self) -> DataFrame:
        """Nodes that share ``buckets`` with other nodes, each with its ``home`` slice."""
        memberships = self._join_by_bucket(self._bands, self._shared_buckets)
        node_buckets = memberships.groupBy("node").agg(
            *alias_columns(buckets="collect_list(struct(members, bucket, slices))")
        )
        home_expr = "xxhash64(array_max(buckets).bucket, pmod(xxhash64(node), array_max(buckets).slices)) AS home"
        return materialize(
            node_buckets.join(self._nodes, "node").selectExpr("*", home_expr)
        )

    @cached_property
    def _candidate_texts(self) -> DataFrame:
        candidate_keys = broadcast_if_small(self._candidates.select("locator", "node"))
        return materialize(
            self._texts.join(candidate_keys, "locator")
            .select("node", "text")
            .dropDuplicates(["node"])
        )

    def _cores(self) -> DataFrame:
        """Assign nodes in multi-slice buckets to the ``core`` of their buckets' most central node, if close enough."""
        centrality_expr = "aggregate(buckets.members, 0L, (total, members) -> total + members) AS centrality"
        large_buckets = _explode_buckets(
            self._candidates, "node", "copies", centrality_expr, crowded=True
        )
        if large_buckets.isEmpty():
            return self._no_cores()
        centres = materialize(
            large_buckets.groupBy("bucket").agg(
                *alias_columns(centre="max(struct(centrality, node))")
            )
        )
        centres_by_node = self._join_by_bucket(large_buckets, centres).groupBy(
            "node", "copies"
        )
        core_candidates = materialize(
            centres_by_node.agg(*alias_columns(core="max(centre).node"))
        )

        texts = core_candidates.join(self._candidate_texts, "node")
        core_ids = broadcast_if_small(core_candidates.select("core").distinct())
        centre_texts = self._candidate_texts.selectExpr(
            "node AS core", "text AS centre"
        ).join(core_ids, "core", "left_semi")
        joined = salted_join(
            texts,
            centre_texts,
            ["core"],
            find_heavy_keys(core_candidates, ["core"]),
            ["node"],
        )
        pairs = joined.selectExpr(
            "node", "core", "copies", "struct(text, centre) AS pair"
        )
        scored = map_column(
            pairs,
            "pair",
            partial(_compute_pair_jaccard, self.similarity),
            "jaccard double",
        )
        return materialize(
            scored.filter(F.col("jaccard") > (1 + self.similarity.threshold) / 2)
        )

    def _no_cores(self) -> DataFrame:
        return self._nodes.selectExpr("node", "node AS core", "copies").limit(0)

    def _bucket_cells(self, candidates: DataFrame) -> DataFrame:
        """Partition the candidates of each bucket into slices and replicate them to cells.

        Slices numbered ``outer_slices`` and above hold the bucket's largest core, so they need not be compared
        with each other.
        """
        columns = ("node", "core", "home", "signature", "weight")
        large_buckets, small_buckets = (
            _explode_buckets(candidates, *columns, crowded=is_large)
            for is_large in (True, False)
        )
        by_core = large_buckets.groupBy(
            "bucket", *alias_columns(core="greatest(core, -1)")
        )
        max_core_weight = "max(if(core >= 0, load, 0))"
        layout_aggs = alias_columns(
            inner_core="max_by(core, load) FILTER (WHERE core >= 0)",
            inner_slices=f"ceil({max_core_weight} / {self.slice_texts})",
            outer_slices=f"ceil((sum(load) - {max_core_weight}) / {self.slice_texts})",
        )
        layouts = materialize(
            by_core.agg(*alias_columns(load="sum(weight)"))
            .groupBy("bucket")
            .agg(*layout_aggs)
        )
        with_layout = self._join_by_bucket(
            large_buckets, layouts.filter("outer_slices > 0")
        )
        salt = "xxhash64(node, bucket)"
        side_expr = f"if(core = inner_core, outer_slices + pmod({salt}, inner_slices), pmod({salt}, outer_slices)) AS side"
        other_sides_expr = (
            "sequence(0, outer_slices + if(side < outer_slices, inner_slices, 0) - 1)"
        )
        sliced = _replicate_to_cells(
            with_layout.selectExpr("*", side_expr), other_sides_expr, "bucket", "home"
        )
        unsliced = small_buckets.selectExpr(
            "*", "0L AS low", "0L AS high", "0L AS side"
        )
        return sliced.union(unsliced.select(*sliced.columns))

    def _survivors(self, cores: DataFrame) -> DataFrame:
        """Return the candidates with at least one pair left after pruning, with ``core`` and ``partner_homes``."""
        with_cores = self._candidates.join(
            broadcast_if_small(cores.select("node", "core")), "node", "left"
        )
        # Nodes without a core get a unique negative core id.
        candidates = with_cores.withColumn("core", F.expr("coalesce(core, ~node)"))
        cells = self._bucket_cells(candidates)
        prune = partial(partner_homes, self.similarity)
        schema = "node long, homes array<long>"
        partial_homes = map_groups(
            cells, ["bucket", "low", "high"], "side", prune, schema, "signature"
        )
        homes = partial_homes.groupBy("node").agg(
            *alias_columns(partner_homes="array_distinct(flatten(collect_set(homes)))")
        )
        return materialize(candidates.drop("buckets").join(homes, "node"))

    def _verify(
        self, cores: DataFrame, verify_fn: Callable[..., Sequence], schema: str
    ) -> DataFrame:
        """Verify the surviving pairs with ``verify_fn`` and return its output, skipping pairs within one core."""
        survivors = (
            self._survivors(cores)
            .join(self._candidate_texts, "node")
            .withColumnRenamed("home", "side")
        )
        cells = _replicate_to_cells(
            survivors, "partner_homes", "doc_id", "copies", "text"
        )
        return map_groups(
            cells,
            ["low", "high"],
            "side",
            partial(verify_fn, self.similarity),
            schema,
            "text",
        )

    @cached_property
    def _linked_nodes(self) -> DataFrame:
        """Nodes whose documents have matches, with ``n_links``, ``class_size`` and the class's ``first`` document."""
        cores = self._cores()
        core_sizes = cores.groupBy("core").agg(*alias_columns(documents="sum(copies)"))
        cores_with_size = salted_join(
            cores, core_sizes, ["core"], find_heavy_keys(cores, ["core"]), ["node"]
        )
        verified = self._verify(
            cores, summarise_links, "node long, other long, links long"
        )
        edges = materialize(
            verified.union(
                cores_with_size.selectExpr("node", "core", "documents - copies")
            )
        )

        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = self._nodes.join(
            link_counts.join(connected_components(edges), "node"), "node", "left"
        ).selectExpr(
            "digest",
            "struct(nameless, doc_id, locator) AS document",
            "copies",
            "coalesce(component, node) AS component",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
        linked = materialize(nodes.filter("n_links > 0"))
        classes = linked.groupBy("component").agg(
            F.min("document").alias("first"), F.sum("copies").alias("class_size")
        )
        joined = salted_join(
            linked,
            classes,
            ["component"],
            find_heavy_keys(linked, ["component"]),
            ["digest"],
        )
        return joined.select(
            "digest", "document.locator", "n_links", "class_size", "first"
        )

    def _join_by_bucket(self, memberships: DataFrame, buckets: DataFrame) -> DataFrame:
        heavy_keys = find_heavy_keys(self._shared_buckets, ["bucket"], "members")
        return lookup_join(memberships, buckets, "bucket", ["node"], heavy_keys)


def _explode_buckets(candidates: DataFrame, *columns: str, crowded: bool) -> DataFrame:
    """Explode to one row per candidate and ``bucket``: multi-slice buckets if ``crowded``, else single-slice ones."""
    buckets_expr = f"filter(buckets, entry -> (entry.slices > 1) = {crowded}).bucket"
    return candidates.selectExpr(*columns, f"explode({buckets_expr}) AS bucket")


def _replicate_to_cells(
    df: DataFrame, other_sides_expr: str, *extra_columns: str
) -> DataFrame:
    """Replicate each row to every cell that pairs its ``side`` with an element of ``other_sides_expr``."""
    exploded = df.selectExpr("*", f"explode({other_sides_expr}) AS other_side")
    cell_key_exprs = (
        "least(side, other_side) AS low",
        "greatest(side, other_side) AS high",
    )
    return exploded.selectExpr(
        *cell_key_exprs, "side", "node", "core", "signature", *extra_columns
    )


def _compute_pair_jaccard(similarity: SimilarityConfig, pairs: pa.StructArray) -> list:
    indices = np.arange(len(pairs))
    return [
        ShingleSets(pa.concat_arrays(pairs.flatten()), similarity).jaccard(
            indices, indices + len(pairs)
        )
    ]
