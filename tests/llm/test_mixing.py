"""Tests for source mixing by Poisson resampling: target counts, determinism and shuffling."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lapsewise.llm.mixing import mix_sources, repetition_rates
from lapsewise.llm.tasks import uniform_hash
from tests.llm import corpus


@pytest.fixture
def documents(spark):
    source = "CASE WHEN id < 4000 THEN 'web' WHEN id < 4998 THEN 'books' END AS source"
    return spark.range(5000).selectExpr(
        "id AS doc_id", "repeat('w ', int(id % 7)) AS text", source
    )


def poisson_quantile(rate: float, probability: float) -> int:
    count, cdf = 0, math.exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_copy_counts_match_poisson_quantiles_at_low_and_high_rates(documents):
    rates = {"web": 1000 / 4000, "books": 2000 / 998, None: 2000 / 2}
    draws_df = documents.select(
        "doc_id",
        "source",
        uniform_hash(F.xxhash64(F.lit(0), "doc_id", "source", "text")),
    )

    mixed = mix_sources(
        documents, {"web": 1, "books": 2, None: 2, "absent": 9}, copy_column="copy"
    ).collect()

    counts = {
        doc_id: poisson_quantile(rates[source], draw)
        for doc_id, source, draw in draws_df.collect()
    }
    assert sorted((row.doc_id, row.copy) for row in mixed) == [
        (i, copy) for i in counts for copy in range(counts[i])
    ]
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"web": 1000, "books": 2000, None: 2000}, rel=0.1
    )


def test_output_order_is_random_and_independent_of_partitioning(documents, settings):
    baseline_ids = [row.doc_id for row in mix_sources(documents).collect()]
    settings({"spark.sql.shuffle.partitions": "3"})

    assert [
        row.doc_id for row in mix_sources(documents.repartition(5)).collect()
    ] == baseline_ids
    assert [
        row.doc_id for row in mix_sources(documents, seed=1).collect()
    ] != baseline_ids
    assert sum(a < b for a, b in zip(baseline_ids, baseline_ids[1:])) / len(
        baseline_ids
    ) == pytest.approx(0.5, abs=0.03)


def test_repetition_rates_depend_on_size_temperature_and_epochs(spark):
    documents = corpus.table(
        spark, [(1, "x" * 9, None, "a"), (2, "x", None, "b"), (3, None, None, "c")]
    )

    rates_df = repetition_rates(
        documents, temperature=2, epochs=2, size=F.length("text")
    )

    assert {row.source: row.rate for row in rates_df.collect()} == pytest.approx(
        {"a": 15 / 9, "b": 5, "c": 0}
    )


def test_preserves_edge_case_rows_and_schema(spark):
    documents = corpus.with_conflicting_columns(
        corpus.table(spark, corpus.make_edge_case_rows())
    )

    mixed_df = mix_sources(documents, epochs=15)

    assert mixed_df.dtypes == documents.dtypes
    assert set(mixed_df.collect()) == set(documents.collect())
    assert mix_sources(documents, copy_column="copy").columns == documents.columns


def test_handles_empty_input_and_unmatched_or_negative_weights(documents):
    assert mix_sources(documents.limit(0)).isEmpty()
    assert mix_sources(documents, {"absent": 1}).isEmpty()
    with pytest.raises(ValueError):
        mix_sources(documents, {"web": -1})
