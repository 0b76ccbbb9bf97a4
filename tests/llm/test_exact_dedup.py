"""Test exact deduplication against its reference SQL, and the guarantees of its heavy-hitter handling."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from lapsewise.llm import exact_dedup, queries
from tests.comparing import assert_same_rows, run_sql
from tests.llm import corpus


@pytest.mark.parametrize(
    "rows", [None, corpus.make_edge_case_rows(), []], ids=["given", "odd", "empty"]
)
def test_job_matches_reference_sql(spark, small_dir, tmp_path, rows):
    data_dir = small_dir
    if rows is not None:
        data_dir = corpus.write_data_dir(
            tmp_path,
            documents=corpus.with_conflicting_columns(corpus.table(spark, rows)),
        )
    expected_dtypes, expected_rows = run_sql(queries.EXACT_DUPLICATES_SQL, data_dir)

    result_df = queries.exact_duplicates(spark, data_dir)

    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df.collect(), expected_rows)


def test_misra_gries_respects_size_and_error_bounds():
    rng = random.Random(1)
    stream = [b"%d" % rng.paretovariate(0.7) for _ in range(5000)]
    batches = [
        pa.record_batch({"digest": stream[start : start + 100]})
        for start in range(0, len(stream), 100)
    ]

    [summary] = exact_dedup.misra_gries(batches, counters=9)

    estimated_counts = dict(zip(*summary.to_pydict().values()))
    assert len(estimated_counts) <= 9
    assert all(
        0 <= count - estimated_counts.get(item, 0) <= 500
        for item, count in Counter(stream).items()
    )


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digest_expr = "binary(string(if(id % 3 = 0, 0, id))) AS digest"
    digests_df = spark.range(900, numPartitions=6).selectExpr(
        "id AS doc_id", digest_expr
    )

    assert list(
        map(tuple, exact_dedup.find_heavy_hitters(digests_df, counters=4).collect())
    ) == [(b"0", 897, 300)]


def test_heavy_hitters_and_rare_duplicates_are_marked_consistently(spark):
    texts = [
        "hot" if doc_id % 3 == 0 else f"text {doc_id // 4}" for doc_id in range(120)
    ]
    max_id_by_text = {text: doc_id for doc_id, text in enumerate(texts)}
    group_sizes = Counter(texts)

    marked_df = exact_dedup.mark_exact_duplicates(
        corpus.create_documents_df(spark, texts), counters=3
    )

    assert sorted(map(tuple, marked_df.collect())) == [
        (
            doc_id,
            max_id_by_text[text],
            group_sizes[text],
            doc_id == max_id_by_text[text],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in enumerate(texts)
    ]


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    rows = [
        *corpus.make_edge_case_rows(),
        (20, "twice"),
        (20, "twice"),
        (None, "twice"),
        (21, "Twice"),
    ]
    documents_df = corpus.with_conflicting_columns(corpus.table(spark, rows))

    deduplicated_df = exact_dedup.drop_exact_duplicates(documents_df)

    assert deduplicated_df.dtypes == documents_df.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [2, 3, 4, 5, 6, 8, None, 10, 20, 21]
    )
