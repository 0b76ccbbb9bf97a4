"""Language identification with averaged hashed subword embeddings and a linear softmax.

The model follows fastText (Joulin et al., EACL 2017): the character n-grams of each word are hashed to embeddings,
whose mean is classified. It is trained by stochastic gradient descent on a bounded sample, and its probabilities
are calibrated on held-out texts so that low-confidence predictions can be rejected. Prediction takes a single
pass with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm import arrays
from lapsewise.llm.tasks import (
    split_batches,
    map_column,
    prepare_session,
    uniform_hash,
    sanitize_text,
)
from lapsewise.llm.text import code_points
from lapsewise.sources.storage import create_small_df

UNDETERMINED = "und"

# A text is rejected if its top probability is below chance + margin * (1 - chance), where chance is 1 / num_languages.
REJECTION_MARGIN = 1 / 3

MAX_SUBWORD_LENGTH = 4
BUCKET_BITS = 17
# Bucket 0 is the padding index for positions with no subword, and its embedding stays zero.
NUM_BUCKETS = (1 << BUCKET_BITS) + 1

_WINDOW_CHARS = 1 << 15
_TEXTS_PER_STEP = 64
_SUBWORDS_PER_TEXT = 16
_CALIBRATION_STRIDE = 5
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model. The output layer is linear, so ``logits`` stores its precomputed product with the embeddings.

    Calibration multiplies a text's mean logits by ``sharpness * n / (n + doubt)``, where ``n`` is its subword count.
    """

    languages: Sequence[str]
    logits: np.ndarray
    sharpness: float = 1.0
    doubt: float = 1.0

    def probabilities(
        self, logit_sums: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        """Return calibrated language probabilities from each text's summed logits and subword count."""
        return _softmax(
            logit_sums * (self.sharpness / (subword_counts + self.doubt))[:, None]
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        logit_sums = np.zeros((len(texts), len(self.languages)))
        subword_counts = np.zeros(len(texts))
        for buckets, offsets in iter_subword_buckets(texts):
            logit_sums += arrays.sums(
                self.logits.take(buckets, axis=0).sum(axis=0), offsets, np.float64
            )
            subword_counts += arrays.sums(
                (buckets != 0).sum(axis=0, dtype=np.int32), offsets
            )
        probabilities = self.probabilities(logit_sums, subword_counts)
        predicted = np.array(self.languages, object)[probabilities.argmax(axis=1)]
        return np.where(subword_counts > 0, predicted, UNDETERMINED), np.where(
            subword_counts > 0, probabilities.max(axis=1), 0.0
        )


def identify_languages(
    documents: DataFrame, model: LanguageIdentifier, margin: float = REJECTION_MARGIN
) -> DataFrame:
    """Predict the language of each document.

    Returns ``doc_id``, ``lang_pred``, its calibrated probability ``score``, and ``rejected`` (see
    :data:`REJECTION_MARGIN`). Predictions use only the text, which is never truncated. Texts that are null, empty
    or have no letters get ``und`` with score 0, as do all texts if the model has no languages. Ties are broken
    alphabetically. Duplicate rows and null ids each produce a row, empty input gives empty output, and other
    columns are ignored.
    """
    predictions = documents.select(
        "doc_id", _predict_language(documents, model, margin).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def drop_unidentified(
    documents: DataFrame, model: LanguageIdentifier, margin: float = REJECTION_MARGIN
) -> DataFrame:
    """Return the rows that :func:`identify_languages` does not reject, with all columns."""
    return documents.filter(~_predict_language(documents, model, margin)["rejected"])


def train_language_identifier(
    labelled_df: DataFrame,
    max_examples: int = 2000,
    embedding_dim: int = 16,
    steps_per_language: int = 400,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on the rows of ``labelled_df`` (``doc_id``, ``text``, ``lang``) with a label and at least one letter.

    Up to ``max_examples`` full texts are sampled by id hash, roughly balanced across languages. A fifth of each
    language's texts is held out for calibration. If no rows are usable, the model has no languages.
    """
    examples = _sample_training_examples(labelled_df, max_examples, seed)
    if not examples:
        return LanguageIdentifier((), np.zeros((0, 0), np.float32))
    languages = sorted({example.lang for example in examples})
    labels = np.array([languages.index(example.lang) for example in examples])
    bags = [np.frombuffer(example.bag, np.int32).reshape(2, -1) for example in examples]

    holdout = np.zeros(len(bags), np.bool_)
    for label in range(len(languages)):
        holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    train, holdout = np.flatnonzero(~holdout), np.flatnonzero(holdout)

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((NUM_BUCKETS, embedding_dim), np.float32)
    output_weights = rng.normal(
        0, embedding_dim**-0.5, (embedding_dim, len(languages))
    ).astype(np.float32)
    lr_schedule = np.linspace(
        learning_rate,
        0,
        steps_per_language * len(languages),
        endpoint=False,
        dtype=np.float32,
    )
    _run_sgd(
        embeddings,
        output_weights,
        [bags[i] for i in train],
        labels[train],
        lr_schedule,
        rng,
    )
    model = LanguageIdentifier(languages, embeddings @ output_weights)
    return _calibrate(model, [bags[i] for i in holdout], labels[holdout])


def iter_subword_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the subword hash buckets of each window, indexed by n-gram length and position, with per-text offsets.

    A subword is a lowercase character n-gram within a word, which may include the boundary before and after it.
    """
    chars, offsets = code_points(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
        )
    )
    chars = np.append(chars, np.zeros(MAX_SUBWORD_LENGTH, np.uint32))
    for start in range(0, offsets[-1], _WINDOW_CHARS):
        size = min(_WINDOW_CHARS, offsets[-1] - start)
        window = chars[start : start + size + MAX_SUBWORD_LENGTH]
        is_letter = np.char.isalpha(window.view("U1"))
        window = window * is_letter + np.uint32(1)
        buckets = np.empty((MAX_SUBWORD_LENGTH, size), np.uint32)
        hashes = np.zeros(size, np.uint32)
        inside_word = np.ones(size, np.bool_)
        for shift in range(MAX_SUBWORD_LENGTH):
            hashes = (hashes + window[shift : shift + size]) * arrays.GOLDEN_RATIO_32
            if shift < 2:
                is_valid = is_letter[:size] | is_letter[shift : shift + size]
            else:
                is_valid = inside_word = (
                    inside_word & is_letter[shift - 1 : shift - 1 + size]
                )
            buckets[shift] = ((hashes >> (32 - BUCKET_BITS)) + 1) * is_valid
        yield buckets, np.clip(offsets - start, 0, size)


def _predict_language(
    documents: DataFrame, model: LanguageIdentifier, margin: float
) -> Column:
    min_score = 1 - (1 - margin) * (1 - 1 / max(len(model.languages), 1))

    def predict(texts: pa.Array) -> pa.Array:
        results = [
            model.predict(batch["text"])
            for batch in split_batches([pa.record_batch({"text": texts})], "text")
        ]
        languages, scores = map(np.concatenate, zip(*results))
        columns = [
            pa.array(languages, pa.string()),
            scores,
            (scores < min_score) | (scores == 0),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])

    prepare_session(documents.sparkSession)
    return F.arrow_udf(predict, _PREDICTION_SCHEMA)(sanitize_text())


def _sample_training_examples(
    labelled_df: DataFrame, max_examples: int, seed: int
) -> list:
    """Collect a stratified sample of ``lang`` and ``bag`` (a text's subword buckets, followed by their counts)."""
    rows = labelled_df.select(
        F.col("lang").cast("string"),
        uniform_hash(F.lit(seed), "doc_id").alias("draw"),
        sanitize_text(),
    )
    rows = rows.filter("lang IS NOT NULL")
    lang_counts = (
        rows.groupBy("lang").count().orderBy("lang").limit(max_examples + 1).collect()
    )
    if len(lang_counts) > max_examples:
        raise ValueError(
            f"There are more languages than the {max_examples} examples allowed"
        )

    def encode_bags(texts: pa.Array) -> list:
        return [[_encode_subword_bag(texts[i : i + 1]) for i in range(len(texts))]]

    # Approximate each row's rank in a random ordering of its language, which avoids a sort.
    with_counts = rows.join(
        F.broadcast(
            create_small_df(
                labelled_df.sparkSession, lang_counts, "lang string, size long"
            )
        ),
        "lang",
    )
    sampled = with_counts.selectExpr("lang", "draw * size AS place", "text")
    sampled = sampled.filter(F.col("place") * len(lang_counts) < max_examples)
    encoded = map_column(sampled, "text", encode_bags, "bag binary").filter(
        "length(bag) > 0"
    )
    return encoded.orderBy("place", "lang", "bag").limit(max_examples).collect()


def _encode_subword_bag(text: pa.Array) -> bytes:
    buckets = np.zeros(0, np.uint32)
    counts = np.zeros(0)
    for window, _ in iter_subword_buckets(text):
        new_buckets = window[window != 0]
        buckets, inverse = np.unique(
            np.append(buckets, new_buckets), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, np.ones(len(new_buckets))))
    return np.array([buckets, counts], np.int32).tobytes()


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _run_sgd(
    embeddings: np.ndarray,
    output_weights: np.ndarray,
    bags: Sequence[np.ndarray],
    labels: np.ndarray,
    lr_schedule: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimize cross-entropy in place, with one mini-batch per learning rate in ``lr_schedule``.

    Each step samples only a few subwords from anywhere in each text. This acts as dropout and makes the model rely
    on many subwords, which short texts require. Embeddings of unseen subwords stay zero and favor no language.
    """
    buckets, counts = np.concatenate(bags, axis=1)
    cumulative_counts = np.cumsum(counts)
    offsets = arrays.lengths_to_offsets(np.array([bag[1].sum() for bag in bags]))
    for lr in lr_schedule:
        text_indices = rng.integers(len(bags), size=_TEXTS_PER_STEP)
        positions = rng.integers(
            offsets[text_indices],
            offsets[text_indices + 1],
            (_SUBWORDS_PER_TEXT, _TEXTS_PER_STEP),
        )
        sampled_buckets = buckets[
            np.searchsorted(cumulative_counts, positions, "right")
        ]
        hidden = embeddings[sampled_buckets].mean(axis=0)
        grad_logits = _softmax(hidden @ output_weights)
        grad_logits[np.arange(_TEXTS_PER_STEP), labels[text_indices]] -= 1
        np.subtract.at(
            embeddings,
            sampled_buckets,
            lr / _SUBWORDS_PER_TEXT * grad_logits @ output_weights.T,
        )
        output_weights -= lr / _TEXTS_PER_STEP * hidden.T @ grad_logits


def _calibrate(
    model: LanguageIdentifier, bags: Sequence[np.ndarray], labels: np.ndarray
) -> LanguageIdentifier:
    """Grid-search the calibration parameters and return the model with the lowest cross-entropy on these texts.

    Label smoothing allows for one unseen error, as in Platt scaling, so an error-free sample does not produce
    probabilities of 1.
    """
    if not bags:
        return model
    logit_sums = np.array([counts @ model.logits[buckets] for buckets, counts in bags])
    subword_counts = np.array([counts.sum() for _, counts in bags])
    smoothing = 1 / (len(bags) + 2)
    targets = np.eye(len(model.languages))[labels] * (1 - smoothing) + smoothing / len(
        model.languages
    )

    def cross_entropy(candidate: LanguageIdentifier) -> float:
        return -(
            targets
            * np.log(candidate.probabilities(logit_sums, subword_counts) + 1e-300)
        ).sum()

    grid = product(np.geomspace(1 / 16, 16, 33), np.geomspace(1, 256, 9))
    return min(
        (
            replace(model, sharpness=scale, doubt=pseudocount)
            for scale, pseudocount in grid
        ),
        key=cross_entropy,
    )
