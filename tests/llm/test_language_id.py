"""Test language identification accuracy on held-out documents and rejection of unidentifiable text."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lapsewise.llm import language_id, queries
from tests.llm import corpus


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (100 + seed, corpus.generate_text(seed, 40, lang), lang)
        for seed, lang in enumerate(["aa", "bb"] * 40)
    ]
    training_df = corpus.with_conflicting_columns(
        corpus.table(spark, [*rows, *corpus.make_edge_case_rows()])
    )
    return language_id.train_language_identifier(training_df)


def test_job_predicts_held_out_documents_with_calibrated_scores(spark, medium_dir):
    lang_by_doc_id = dict(
        zip(
            *corpus.read_arrow_table(medium_dir)
            .select(["doc_id", "lang"])
            .to_pydict()
            .values()
        )
    )

    rows = queries.document_languages(spark, medium_dir).collect()

    held_out_rows = [row for row in rows if row.held_out]
    accuracy = np.mean(
        [row.lang_pred == lang_by_doc_id[row.doc_id] for row in held_out_rows]
    )
    assert {row.doc_id for row in held_out_rows} == {
        doc_id for doc_id in lang_by_doc_id if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert len(rows) == len(lang_by_doc_id) and accuracy > 0.98
    assert np.mean([row.score for row in held_out_rows]) == pytest.approx(
        accuracy, abs=0.02
    )
    assert np.mean([row.rejected for row in rows]) < 0.01


def test_rejects_unknown_scripts_and_accepts_known_languages(spark, model):
    texts = [
        corpus.generate_text(1, 5),
        corpus.generate_text(2, 5, "bb").upper(),
        "привет как твои дела сегодня",
        "漢字と仮名の文章",
    ]

    rows = (
        language_id.identify_languages(corpus.create_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )

    assert [row.rejected for row in rows] == [False, False, True, True]
    assert [row.lang_pred for row in rows[:2]] == ["aa", "bb"]


def test_prediction_uses_full_text(model):
    text = corpus.generate_text(1, 8000, "aa") + corpus.generate_text(2, 30_000, "bb")

    assert model.predict(pa.array([text]))[0].tolist() == ["bb"]


def test_subwords_respect_word_boundaries_and_are_preserved_across_windows():
    def count_subwords(text):
        windows = language_id.iter_subword_buckets(pa.array([text]))
        return Counter(
            bucket
            for buckets, _ in windows
            for bucket in buckets[buckets != 0].tolist()
        )

    assert count_subwords("abc").total() == 3 + 4 + 3 + 2
    assert count_subwords("Abc, 7 dé " * 9000) == {
        bucket: 9000 * count
        for bucket, count in (count_subwords("abc") + count_subwords("dé")).items()
    }


def test_handles_edge_case_rows(spark, model):
    documents_df = corpus.with_conflicting_columns(
        corpus.table(spark, corpus.make_edge_case_rows())
    )

    rows = language_id.identify_languages(documents_df, model).collect()
    identified_df = language_id.drop_unidentified(documents_df, model)

    assert len(rows) == len(corpus.make_edge_case_rows())
    assert {row.doc_id for row in rows if tuple(row[1:]) == ("und", 0.0, True)} == {
        1,
        2,
        3,
        4,
    }
    assert identified_df.dtypes == documents_df.dtypes
    assert Counter(row.doc_id for row in identified_df.collect()) == Counter(
        row.doc_id for row in rows if not row.rejected
    )
    assert language_id.identify_languages(documents_df.limit(0), model).isEmpty()


def test_model_trained_without_labels_predicts_undetermined(spark):
    documents_df = corpus.create_documents_df(spark, [corpus.generate_text(1)])

    rows = language_id.identify_languages(
        documents_df, language_id.train_language_identifier(documents_df)
    ).collect()

    assert list(map(tuple, rows)) == [(0, "und", 0.0, True)]
