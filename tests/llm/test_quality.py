"""Tests for quality scoring with positive-unlabelled (PU) learning, evaluated on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from lapsewise.llm import quality, queries
from lapsewise.llm.quality_signals import compute_signals
from lapsewise.sources.storage import materialize, create_small_df
from tests.llm import corpus


def test_quality_scores_job_predicts_held_out_labels(spark, medium_dir):
    labels = dict(
        zip(
            *corpus.read_arrow_table(medium_dir, "labels")
            .select(["doc_id", "quality"])
            .to_pydict()
            .values()
        )
    )

    rows = queries.quality_scores(spark, medium_dir).collect()

    assert len(rows) == corpus.read_arrow_table(medium_dir).num_rows
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_learns_class_prior_and_negative_class_without_negative_labels(spark):
    # Three out of every five texts are deliberately corrupted.
    texts = [
        corpus.generate_text(n).replace(" ", " " if n % 5 < 2 else " $$ ")
        for n in range(800)
    ]
    signals_df = materialize(
        quality.compute_text_signals(corpus.create_documents_df(spark, texts))
    )
    positive_df = signals_df.filter("doc_id < 400 AND doc_id % 5 < 2")
    unlabelled_df = signals_df.filter("doc_id >= 400")

    model = quality.fit_quality_model(positive_df, unlabelled_df)

    assert model.converged and model.prior == pytest.approx(0.4, abs=0.05)
    scored_rows = quality.score_quality(unlabelled_df, model).collect()
    assert (
        np.mean([row.predicted == (row.doc_id % 5 < 2) for row in scored_rows]) > 0.98
    )


def test_negative_class_risk_is_clamped_at_zero():
    assert quality.non_negative_risk(0.9, 0.6, prior=0.5)[0] == pytest.approx(
        0.05 + 0.15
    )
    assert quality.non_negative_risk(0.9, 0.2, prior=0.5)[0] == pytest.approx(0.05)


def test_signals_match_hand_computed_values():
    signals = {
        name: values[1]
        for name, values in compute_signals(
            pa.array(["go", "Go go #1\nnow.", ""])
        ).items()
    }

    assert signals["words"] == pytest.approx(np.log(5))
    expected_ratios = {
        "capitals": 1 / 13,
        "symbols": 1 / 13,
        "echoed_words": 1 / 4,
        "non_words": 1 / 4,
        "unfinished_lines": 0.5,
    }
    assert {name: signals[name] ** 2 for name in expected_ratios} == pytest.approx(
        expected_ratios
    )


@pytest.mark.parametrize(
    "labels", [[(7, 1), (7, 1), (5, None), (None, 1), (99, 1)], []], ids=["odd", "none"]
)
def test_scores_every_edge_case_row(spark, tmp_path, labels):
    documents = corpus.with_conflicting_columns(
        corpus.table(spark, corpus.make_edge_case_rows())
    )
    labels_df = create_small_df(spark, labels, "doc_id long, quality int")
    data_dir = corpus.write_data_dir(tmp_path, documents=documents, labels=labels_df)

    rows = queries.quality_scores(spark, data_dir).collect()

    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(corpus.make_edge_case_rows()) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (scores[1], scores[7]) == pytest.approx((scores[2], scores[8]))
    assert labels or set(scores.values()) == {0.5}


def test_empty_input_returns_no_scores(spark):
    signals_df = quality.compute_text_signals(corpus.table(spark, []))

    assert quality.score_quality(
        signals_df, quality.fit_quality_model(signals_df, signals_df)
    ).isEmpty()
