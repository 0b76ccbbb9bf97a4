"""Text scoring with a hidden Markov language model trained using Baum-Welch.

Text is tokenized on whitespace, ASCII-lowercased and terminated with an end token. The most frequent words have
dedicated emission probabilities. All other words use class-based emissions: the state emits a suffix class, and
the class emits the word according to its corpus count. This keeps the number of HMM parameters fixed, while the
full vocabulary is retained as a distributed table.
"""

import math
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm import arrays
from lapsewise.llm.hmm import HiddenMarkovModel, PackedSequences
from lapsewise.llm.tasks import (
    Batches,
    split_batches,
    map_column,
    map_partitions,
    sum_over_partitions,
    sanitize_text,
)
from lapsewise.llm.text import Words, lookup_indices, split_words
from lapsewise.operators.skew import find_heavy_keys, salted_join
from lapsewise.sources.storage import intermediates_scope, materialize

# Additive smoothing constant, also used as the pseudo-count for out-of-vocabulary words.
SMOOTHING = 0.5

# Symbol ID layout: suffix classes, then the end token, then words with dedicated emissions.
CLASS_BITS = 9
END_SYMBOL = 1 << CLASS_BITS

# Longer words are resolved by the vocabulary join, which bounds the lexicon's size in bytes as well as in words.
MAX_LEXICON_WORD_LENGTH = 48

# Large batches amortize the cost of the lexicon hash table, each HMM recursion step and each partial count.
_TEXT_BLOCK_BYTES = 4 << 20
_SYMBOL_BLOCK_BYTES = 3 << 20
_BLOCKS_PER_COUNT_BATCH = 64

_PARTIAL_SCORES_SCHEMA = "n_tokens long, n_known long, counts_log double, model_log double, rare_words array<string>"


@dataclass(frozen=True)
class Lexicon:
    """In-memory lookup table of the most frequent ``words`` and their ``counts``, used by tasks to avoid a join."""

    words: pa.Array
    counts: np.ndarray
    own_emissions: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol ID and corpus count (0 if the word is not in the lexicon)."""
        ranks = lookup_indices(words, self.words)
        data, offsets = arrays.arrow_to_ragged(words)
        suffixes = (
            data[np.maximum(offsets[1:] - 2, offsets[:-1])].astype(np.uint32) << 8
            | data[offsets[1:] - 1]
        )
        suffix_classes = suffixes * arrays.GOLDEN_RATIO_32 >> (32 - CLASS_BITS)
        symbols = np.where(
            (ranks >= 0) & (ranks < self.own_emissions),
            END_SYMBOL + 1 + ranks,
            suffix_classes,
        )
        return symbols.astype(np.uint16), np.append(self.counts, 0)[ranks]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``tokens`` and ``types`` hold the total and distinct training token counts per symbol."""

    vocabulary: DataFrame
    lexicon: Lexicon
    tokens: np.ndarray
    types: np.ndarray
    chain: HiddenMarkovModel


def train_language_model(
    documents: DataFrame,
    num_states: int = 8,
    num_iterations: int = 3,
    own_emissions: int = 4096,
    lexicon_words: int = 1 << 18,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on all tokens in the ``text`` column. Nulls are treated as empty, and duplicate rows all count.

    Each Baum-Welch iteration aggregates expected counts over the full text of every document in all partitions.
    ``lexicon_words`` caps the lookup table sent to tasks; words outside it are still counted and scored.
    """
    if not 0 <= own_emissions < (1 << 16) - END_SYMBOL or num_states < 1:
        raise ValueError("There must be a state, and all symbols must fit in 16 bits")
    texts = documents.select(sanitize_text())
    partial_counts = map_partitions(texts, _count_words, "word string, count long")
    vocabulary = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    lexicon = _build_lexicon(vocabulary, lexicon_words, own_emissions)
    token_counts, type_counts = _totals_by_symbol(vocabulary, lexicon)

    def encode(batch: pa.Array) -> list:
        words = split_words(batch)
        return [
            arrays.ragged_to_arrow(
                *_append_end_markers(
                    lexicon.look_up(words.values)[0], words, END_SYMBOL
                )
            )
        ]

    with intermediates_scope():
        encoded_df = materialize(
            map_column(texts, "text", encode, "symbols binary", _TEXT_BLOCK_BYTES)
        )
        token_counts[END_SYMBOL] = encoded_df.count()
        type_counts[END_SYMBOL] = token_counts[END_SYMBOL] > 0
        frequencies = _smoothed_counts(token_counts, type_counts)
        hmm = HiddenMarkovModel.initial(frequencies, num_states, seed)
        for _ in range(num_iterations):
            hmm = HiddenMarkovModel.from_counts(
                _expected_counts(encoded_df, hmm), frequencies
            )
    return LanguageModel(vocabulary, lexicon, token_counts, type_counts, hmm)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the base-10 log probability of each full text in ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (smoothed unigram model) and ``score`` (hidden Markov model). The forward pass is rescaled at each token to
    prevent underflow on long texts. A null or empty text is scored as a single end token. Duplicate rows and null
    IDs each produce an output row, empty input returns no rows, and other columns are ignored.
    """
    lexicon = model.lexicon
    hmm = model.chain
    end_token_count = int(model.tokens[END_SYMBOL])
    log_symbol_counts = np.log10(_smoothed_counts(model.tokens, model.types))

    def score_with_lexicon(batch: pa.Array) -> list:
        """Compute partial scores treating words outside the lexicon as unknown, and return those words too."""
        words = split_words(batch)
        word_symbols, word_counts = lexicon.look_up(words.values)
        symbols, offsets = _append_end_markers(word_symbols, words, END_SYMBOL)
        counts, _ = _append_end_markers(word_counts, words, end_token_count)
        rare_indices = np.flatnonzero(word_counts == 0)
        return [
            np.diff(offsets),
            arrays.sums(counts > 0, offsets, np.int64),
            arrays.sums(np.log10(counts + SMOOTHING), offsets),
            hmm.log10_likelihoods(PackedSequences(symbols, offsets))
            - arrays.sums(log_symbol_counts[symbols], offsets),
            arrays.to_list_array(
                words.values.take(rare_indices),
                np.searchsorted(rare_indices, words.offsets),
            ),
        ]

    texts = documents.select("doc_id", sanitize_text())
    partial_scores = map_column(
        texts, "text", score_with_lexicon, _PARTIAL_SCORES_SCHEMA, _TEXT_BLOCK_BYTES
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )

    # Salt the join: a word outside the lexicon can still be a hot key if it is very long or was rare in training.
    rare_tokens = partial_scores.select(
        "row", F.posexplode("rare_words").alias("place", "word")
    )
    matched_df = salted_join(
        rare_tokens,
        model.vocabulary,
        ["word"],
        find_heavy_keys(rare_tokens, ["word"]),
        ["row", "place"],
    )
    corrections = matched_df.groupBy("row").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("rare_log"),
    )
    log_count_sum = F.col("counts_log") + F.coalesce("rare_log", F.lit(0.0))
    train_tokens = int(model.tokens.sum())
    unigram_normalizer = train_tokens + SMOOTHING * (model.types.sum() + 1)
    return partial_scores.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (log_count_sum - F.col("n_tokens") * math.log10(unigram_normalizer)).alias(
            "base_score"
        ),
        (log_count_sum + F.col("model_log")).alias("score"),
    )


def _count_words(batches: Batches) -> Batches:
    tokenized = (
        split_words(batch["text"]).values for batch in split_batches(batches, "text")
    )
    while word_chunks := list(islice(tokenized, _BLOCKS_PER_COUNT_BATCH)):
        yield pa.record_batch(
            pc.value_counts(pa.chunked_array(word_chunks)).flatten(), ["word", "count"]
        )


def _build_lexicon(
    vocabulary: DataFrame, max_words: int, own_emissions: int
) -> Lexicon:
    """Select up to ``max_words`` frequent words, using a histogram-based count cutoff to avoid a vocabulary sort."""
    short_words = vocabulary.filter(F.octet_length("word") <= MAX_LEXICON_WORD_LENGTH)
    histogram = (
        short_words.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
        .limit(max_words)
        .toArrow()
    )
    top_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) <= max_words
    ]
    top_words = short_words.filter(
        F.col("count") >= int(top_counts[-1]) if len(top_counts) else F.lit(False)
    ).toArrow()
    ranked = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    return Lexicon(
        ranked["word"].combine_chunks(),
        ranked["count"].to_numpy(),
        min(own_emissions, len(ranked)),
    )


def _totals_by_symbol(vocabulary: DataFrame, lexicon: Lexicon) -> np.ndarray:
    num_symbols = END_SYMBOL + 1 + lexicon.own_emissions

    def count_symbols(batches: Batches):
        for batch in batches:
            symbols, _ = emission_lexicon.look_up(batch["word"])
            yield np.array(
                [
                    np.bincount(symbols, batch["count"].to_numpy(), num_symbols),
                    np.bincount(symbols, None, num_symbols),
                ]
            )

    top_indices = np.arange(lexicon.own_emissions)
    emission_lexicon = Lexicon(
        lexicon.words.take(top_indices), lexicon.counts[top_indices], len(top_indices)
    )
    return sum_over_partitions(vocabulary, count_symbols, (2, num_symbols))


def _smoothed_counts(token_counts: np.ndarray, type_counts: np.ndarray) -> np.ndarray:
    """Return smoothed counts per symbol, reserving mass for one unknown word per class and an unseen end token."""
    return token_counts + SMOOTHING * np.where(
        np.arange(len(token_counts)) < END_SYMBOL, type_counts + 1, 1
    )


def _append_end_markers(
    values: np.ndarray, words: Words, end_marker: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert ``end_marker`` after each text's per-word values, and return the new values and offsets."""
    return np.insert(values, words.offsets[1:], end_marker), words.offsets + np.arange(
        len(words.offsets)
    )


def _expected_counts(encoded_df: DataFrame, hmm: HiddenMarkovModel) -> np.ndarray:
    def compute_partial_counts(batches: Batches):
        for batch in split_batches(batches, "symbols", _SYMBOL_BLOCK_BYTES):
            yield hmm.expected_counts(
                PackedSequences(*arrays.arrow_to_ragged(batch["symbols"], np.uint16))
            )

    num_symbols, num_states = hmm.emission.shape
    return sum_over_partitions(
        encoded_df, compute_partial_counts, (1 + num_states + num_symbols, num_states)
    )
