"""Test the vectorised block helpers against per-text reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewise.llm import arrays, tasks, text
from tests.llm.corpus import words_of

TEXTS = st.lists(st.text("aB é漢\t\n .", max_size=30), min_size=1, max_size=8)


@given(TEXTS)
@settings(deadline=None)
def test_split_words_respects_text_boundaries(texts):
    words = text.split_words(pa.array(["skipped", *texts])[1:])

    assert arrays.to_list_array(*words).to_pylist() == [
        words_of(doc_text) for doc_text in texts
    ]


@given(st.lists(st.text("ab\0", max_size=20), min_size=1))
@settings(deadline=None)
def test_hashes_are_equal_iff_strings_are_equal(strings):
    hashes = text.hash_strings(pa.array(strings)).tolist()

    assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


@given(st.lists(st.lists(st.integers(0, 9), max_size=6), max_size=8))
@settings(deadline=None)
def test_ragged_sums_and_distinct_values(sequences):
    values = np.array(sum(sequences, []), np.int64)
    offsets = arrays.lengths_to_offsets(np.array(list(map(len, sequences)), np.int64))

    assert arrays.sums(values, offsets).tolist() == list(map(sum, sequences))
    assert arrays.to_list_array(
        *arrays.unique_per_sequence(values, offsets)
    ).to_pylist() == [sorted(set(s)) for s in sequences]


def test_split_batches_puts_oversized_row_in_separate_block():
    batch = pa.record_batch({"text": ["ab", "c", "long text", "", "d"]})

    blocks = [
        block["text"].to_pylist() for block in tasks.split_batches([batch], "text", 3)
    ]

    assert blocks == [["ab", "c"], ["long text"], ["", "d"]]


def test_map_groups_keeps_groups_intact_across_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    df = spark.range(100).selectExpr("id div 10 AS key", "id", "string(id) AS payload")

    def summarize_groups(block, offsets):
        return block["id"].take(offsets[:-1]), np.diff(offsets)

    groups_df = tasks.map_groups(
        df, ["key"], "id", summarize_groups, "first long, size long", "payload"
    )

    assert sorted(map(tuple, groups_df.collect())) == [
        (first_id, 10) for first_id in range(0, 100, 10)
    ]
