"""Tests that subword encoding matches the SentencePiece library and round-trips through decoding."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewise.llm import pieces, queries
from lapsewise.llm.piece_lattice import best_exit_states, segment
from lapsewise.llm.piece_model import PieceModel
from lapsewise.sources.storage import create_small_df
from tests.llm import corpus

FRAGMENTS = [
    " ",
    "  ",
    "a",
    "aa",
    "in",
    "tion",
    "the",
    "=",
    "--",
    "\n",
    "é",
    "漢",
    "𝔘",
    "1",
    "<s>",
    "▁",
    "internation",
]


@pytest.fixture(scope="module")
def model(spark):
    return pieces.load_piece_model(spark)


@pytest.fixture(scope="module")
def unigram_model():
    """Return the default model with its type patched to unigram, keeping the vocabulary and scores.

    The byte pattern covers the model type and the vocabulary size, which follows it in the file.
    """
    model_bytes = (
        Path(os.environ["TOKENIZER_DIR"]) / pieces.DEFAULT_MODEL_FILE
    ).read_bytes()
    return PieceModel(
        model_bytes.replace(b"\x18\x02\x20\x80\xfa\x01", b"\x18\x01\x20\x80\xfa\x01")
    )


def make_edge_case_texts() -> list[str]:
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(20, 200))) for _ in range(60)
    ]
    return [
        *random_texts,
        corpus.generate_text(1, 300).replace(" ", ""),
        "a" * 333,
        " " * 200,
        "=" * 127,
        "漢字" * 100,
        "x" * 63,
    ]


def best_segmentation_score(processor, text: str) -> float:
    best_scores = [0.0]
    for end in range(1, len(text) + 1):
        piece_ids = {
            start: processor.piece_to_id(text[start:end])
            for start in range(max(0, end - 16), end)
        }
        best_scores.append(
            max(
                best_scores[start] + processor.get_score(piece_id)
                for start, piece_id in piece_ids.items()
                if piece_id
            )
        )
    return best_scores[-1]


@given(
    st.lists(
        st.text(max_size=20) | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None)
def test_best_lattice_path_matches_byte_pair_encoding(model, texts):
    token_ids = segment(
        model, pa.array(map(model.processor.normalize, texts), pa.string())
    )

    assert token_ids.to_pylist() == model.processor.encode(texts, num_threads=1)


@pytest.mark.parametrize("count", range(1, 8))
def test_best_exit_states_match_brute_force(count):
    rng = np.random.default_rng(count)
    sizes = [1, *rng.integers(2, 4, count - 1), 1]
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]

    best_path = max(
        np.ndindex(*sizes),
        key=lambda path: sum(m[a, b] for m, a, b in zip(matrices, path, path[1:])),
    )

    assert best_exit_states(matrices) == list(best_path[1:])


def test_chunks_split_mid_word_match_sentencepiece(spark, model):
    texts = make_edge_case_texts()

    encoded_df = pieces.encode(
        corpus.create_documents_df(spark, texts), model, giant_bytes=0, chunk_chars=32
    )

    assert [
        row.token_ids for row in sorted(encoded_df.collect())
    ] == model.processor.encode(texts, num_threads=1)


def test_chunked_unigram_encoding_has_optimal_score(spark, unigram_model):
    texts = [
        "the" + corpus.generate_text(seed, 90).replace(" ", "").replace("\n", " the")
        for seed in range(20)
    ]
    processor = unigram_model.processor

    rows = sorted(
        pieces.encode(
            corpus.create_documents_df(spark, texts),
            unigram_model,
            giant_bytes=0,
            chunk_chars=37,
        ).collect()
    )

    assert unigram_model.merges is None
    for text, row in zip(texts, rows, strict=True):
        assert processor.decode(row.token_ids) == text
        # SentencePiece sums in float32, which loses precision on these scores, so its result can be suboptimal.
        actual_score, library_score = (
            sum(processor.get_score(ids))
            for ids in (row.token_ids, processor.encode(text))
        )
        assert (
            actual_score
            == best_segmentation_score(processor, processor.normalize(text))
            >= library_score
        )


def test_edge_case_rows_round_trip(spark, model):
    rows = [*corpus.make_edge_case_rows(), corpus.make_edge_case_rows()[4]]
    documents = corpus.with_conflicting_columns(corpus.table(spark, rows))

    decoded_df = pieces.decode(
        pieces.encode(documents, model, carry=["doc_id", "token_ids"]), model
    )
    single_pass_df = pieces.encode(documents, model, and_decode=True)

    expected = [
        (doc_id, model.processor.encode(text or ""), text or "")
        for doc_id, text, *_ in rows
    ]
    assert (
        corpus.sort_rows(decoded_df.collect())
        == corpus.sort_rows(single_pass_df.collect())
        == corpus.sort_rows(expected)
    )
    assert queries.tokenize_with_round_trip_check(documents.limit(0)).isEmpty()


def test_decode_tolerates_invalid_token_ids(spark, model):
    utf8_lead_byte_id = int(model.byte_ids[0xC3])
    unknown_text = model.processor.decode([model.unknown])
    invalid_ids = [None, [utf8_lead_byte_id], [None, -5, 10**6]]
    encoded_df = create_small_df(
        spark, enumerate(invalid_ids), "n int, token_ids array<int>"
    )

    assert [row.text for row in sorted(pieces.decode(encoded_df, model).collect())] == [
        "",
        "�",
        (unknown_text * 3)[1:],
    ]


def test_piece_tokens_job_matches_sentencepiece_for_every_document(
    spark, small_dir, model
):
    texts = dict(
        zip(
            *corpus.read_arrow_table(small_dir)
            .select(["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )

    rows = queries.piece_tokens(spark, small_dir).collect()

    assert {row.doc_id: row.token_ids for row in rows} == {
        i: model.processor.encode(text) for i, text in texts.items()
    }
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)
