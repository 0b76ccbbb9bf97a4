"""Tests that each corpus pipeline stage applies its filtering and retains clean documents."""

from collections import Counter

import corpus_pipeline
from lapsewise.operators import skew
from lapsewise.sources.storage import materialize
from tests.llm import corpus


def test_each_stage_removes_only_expected_documents(spark):
    clean_rows = [
        (
            100 + n,
            corpus.generate_text(100 + n, lang=lang),
            lang,
            "web" if n % 5 else "books",
        )
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    duplicates = [
        (200, *clean_rows[0][1:]),
        (201, clean_rows[1][1] + " bel", *clean_rows[1][2:]),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, [*clean_rows, *duplicates, *corpus.make_edge_case_rows()])
    )
    id_counts_by_stage = [Counter(row.doc_id for row in docs.collect())]
    input_dtypes = docs.dtypes

    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    raw, identified, exact_deduped, near_deduped, mixed, encoded = id_counts_by_stage
    assert {1, 2, 3, 4} <= set(raw - identified) <= {1, 2, 3, 4, 6, 10}
    assert identified - exact_deduped == {100: 1, 7: 2}
    assert exact_deduped - near_deduped == {201: 1}
    assert set(mixed) < set(near_deduped) and max(mixed.values()) > 1
    assert encoded == mixed and docs.filter("NOT round_trip").isEmpty()


def test_removes_near_duplicates_when_lookup_tables_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    originals = [(n, corpus.generate_text(n), "aa", "web") for n in range(10)]
    near_duplicates = [
        (100 + n, corpus.generate_text(n) + " bel", "aa", "books") for n in range(5)
    ]
    docs = corpus.table(
        spark, [*originals, *near_duplicates, originals[0], originals[9]]
    )

    deduped_df = corpus_pipeline.remove_near_duplicates(spark, docs, "")

    assert corpus.sort_rows(deduped_df.collect()) == originals


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, corpus.write_data_dir(tmp_path, documents=corpus.table(spark, []))
    )

    assert (
        result_df.columns == ["doc_id", "n_tokens", "token_ids", "round_trip"]
        and result_df.isEmpty()
    )
