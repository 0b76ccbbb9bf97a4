"""Test the HMM recursions against brute-force path enumeration, and corpus scores against a unigram reference."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from lapsewise.llm import arrays, queries
from lapsewise.llm.hmm import HiddenMarkovModel, PackedSequences
from lapsewise.llm.language_model import score_texts, train_language_model
from tests.comparing import assert_same_rows
from tests.llm import corpus


def test_likelihoods_and_expected_counts_match_path_enumeration():
    rng = np.random.default_rng(1)
    hmm = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    observations = [[0, 1], [3], [2, 2, 0, 1, 3], [1, 0], [3, 1, 2]]
    likelihoods, counts = [], np.zeros((1 + 3 + 4, 3))
    for symbols in observations:
        path_probabilities = {
            path: hmm.start[path[0]]
            * math.prod(hmm.transition[state_pair] for state_pair in pairwise(path))
            * hmm.emission[symbols, path].prod()
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probabilities.values()))
        for path, probability in path_probabilities.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(
                counts, (row_indices, [*path, *path]), probability / likelihoods[-1]
            )

    sequences = PackedSequences(
        np.concatenate(observations),
        arrays.lengths_to_offsets(list(map(len, observations))),
    )

    assert hmm.log10_likelihoods(sequences) == pytest.approx(
        np.log10(likelihoods), rel=1e-12
    )
    assert hmm.expected_counts(sequences) == pytest.approx(counts, rel=1e-4)


@pytest.mark.parametrize(
    "rows", [None, corpus.make_edge_case_rows(), []], ids=["given", "odd", "empty"]
)
def test_job_matches_unigram_reference(spark, medium_dir, tmp_path, rows):
    data_dir = medium_dir
    if rows is not None:
        data_dir = corpus.write_data_dir(
            tmp_path,
            documents=corpus.with_conflicting_columns(corpus.table(spark, rows)),
        )
    documents = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(b"%d" % doc_id) % 5 == 1,
            [*corpus.words_of(text), None],
        )
        for doc_id, text in zip(
            *corpus.read_arrow_table(data_dir)
            .select(["doc_id", "text"])
            .to_pydict()
            .values()
        )
    ]
    token_counts = Counter(
        token for _, held_out, tokens in documents if not held_out for token in tokens
    )
    total_tokens = token_counts.total()

    def compute_expected_row(doc_id, held_out, tokens):
        base_score = sum(
            math.log10(
                (token_counts[token] + 0.5)
                / (total_tokens + 0.5 * (len(token_counts) + 1))
            )
            for token in tokens
        )
        return (
            doc_id,
            held_out,
            len(tokens),
            sum(token in token_counts for token in tokens),
            total_tokens,
            base_score,
        )

    actual = queries.text_likelihoods(spark, data_dir).collect()

    assert_same_rows(
        [row[:6] for row in actual],
        [compute_expected_row(*document) for document in documents],
    )
    assert all(-math.inf < row.score < 0 for row in actual)
    if rows is None:
        assert (
            np.mean(
                [
                    (row.score - row.base_score) / row.n_tokens
                    for row in actual
                    if row.held_out
                ]
            )
            > 0.2
        )


def test_scores_are_independent_of_partitioning_and_lexicon_size_limit(spark):
    texts = [
        corpus.generate_text(seed, 200, lang)
        for seed, lang in enumerate(["aa", "bb"] * 20)
    ]
    concatenated = (
        corpus.generate_text(100, 50, "aa").split()
        + corpus.generate_text(101, 50, "bb").split()
    )
    interleaved = [
        word for pair in zip(concatenated[:50], concatenated[50:]) for word in pair
    ]
    training_df = corpus.create_documents_df(spark, texts)
    eval_df = corpus.create_documents_df(
        spark, map(" ".join, (concatenated, interleaved))
    )

    baseline_model = train_language_model(training_df.coalesce(1), own_emissions=12)
    partitioned_model = train_language_model(
        training_df.repartition(5), own_emissions=12, lexicon_words=40
    )

    expected, actual = (
        sorted(score_texts(eval_df, model).collect())
        for model in (baseline_model, partitioned_model)
    )
    assert (
        len(partitioned_model.lexicon.words) <= 40 < len(baseline_model.lexicon.words)
    )
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-5)
    assert (
        actual[0].base_score == pytest.approx(actual[1].base_score)
        and actual[0].score > actual[1].score + 10
    )
