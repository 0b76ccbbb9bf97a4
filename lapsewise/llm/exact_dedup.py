"""Skew-resistant exact deduplication that keeps the most duplicated texts out of the shuffle.

Texts are compared by SHA-256. Misra-Gries summaries find candidate heavy hitters, and an exact recount verifies
them and selects the id to keep for each. This small result is broadcast, so their duplicates are resolved
map-side. The remaining rows have no hot keys and go through a regular shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm.tasks import Batches, map_partitions
from lapsewise.sources.storage import materialize

DEFAULT_NUM_COUNTERS = 4096


def mark_exact_duplicates(
    documents: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Mark exact duplicates in ``documents`` (``doc_id``, ``text``), keeping the largest id for each text.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row; empty input gives
    empty output. Texts are compared in full, without normalization, and null is treated as empty. Null ids rank
    below all others. Identical rows each count towards ``group_size`` and get the same result.
    Other columns are ignored. ``counters`` limits the broadcast size and never affects the result.
    """
    digests = _materialize_digests(documents)
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, counters))
    remaining = digests.join(heavy_hitters, "digest", "left_anti")
    marked = digests.join(heavy_hitters, "digest").unionByName(
        remaining.join(_aggregate_duplicate_groups(remaining), "digest")
    )
    return marked.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, with all columns. Identical rows appear once."""
    heavy_hitters = F.broadcast(
        find_heavy_hitters(_materialize_digests(documents), counters)
    )
    rows = documents.select("doc_id", _text_digest(), F.struct("*").alias("row"))
    candidates = rows.join(heavy_hitters, "digest", "left").filter(
        "group_size IS NULL OR doc_id <=> keep_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.desc("doc_id"))
    )
    return (
        candidates.withColumn("place", row_number).filter("place = 1").select("row.*")
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return ``digest``, ``keep_id`` and ``group_size`` for texts in over ``1 / (counters + 1)`` of the rows.

    Misra-Gries summaries are mergeable, so the top ``counters`` entries of their sum include all such texts.
    """
    summarise = partial(misra_gries, counters=counters)
    summaries = map_partitions(
        digests.select("digest"), summarise, "digest binary, weight long"
    )
    merged = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
    candidates = merged.orderBy(F.desc("weight"), "digest").limit(counters)
    exact_counts = _aggregate_duplicate_groups(
        digests.join(F.broadcast(candidates), "digest", "left_semi")
    )
    return materialize(
        exact_counts.filter(
            F.col("group_size") > max(1, digests.count() // (counters + 1))
        )
    )


def misra_gries(batches: Batches, counters: int) -> Batches:
    """Yield a summary of up to ``counters`` digests, whose weights undercount by at most ``rows / (counters + 1)``."""
    digests = pa.array([], pa.binary())
    weights = np.zeros(0, np.int64)
    for batch in batches:
        encoded = pa.concat_arrays(
            [digests, batch["digest"].cast(pa.binary())]
        ).dictionary_encode()
        weights = np.bincount(
            encoded.indices.to_numpy(), np.append(weights, np.ones(len(batch)))
        ).astype(np.int64)
        if len(weights) > counters:
            weights -= np.partition(weights, -counters - 1)[-counters - 1]
        digests = encoded.dictionary.filter(weights > 0)
        weights = weights[weights > 0]
    yield pa.record_batch({"digest": digests, "weight": weights})


def _text_digest() -> Column:
    return F.unhex(
        F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)
    ).alias("digest")


def _materialize_digests(documents: DataFrame) -> DataFrame:
    return materialize(documents.select("doc_id", _text_digest()))


def _aggregate_duplicate_groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
