"""A text quality classifier trained by positive-unlabelled (PU) learning on trusted texts and unlabelled web text.

Unlabelled text is a mixture of positives (high quality) and negatives. Given the class prior, the fraction of
positives, the loss on negatives has an unbiased estimate: the loss on the mixture minus the prior times the loss on
positives. Training minimises the resulting risk with that estimate clamped at zero (Kiryo et al., NeurIPS 2017).
The prior comes from the best-bin estimator (Garg et al., NeurIPS 2021).

A few signals are extracted once per text. Every training pass then aggregates over all rows, without sampling.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm import arrays
from lapsewise.llm.quality_signals import SIGNAL_NAMES, compute_signals
from lapsewise.llm.tasks import Batches, map_column, sum_over_partitions, sanitize_text
from lapsewise.sources.storage import intermediates_scope, materialize

log = logging.getLogger(__name__)

# Precision of the Gaussian prior on the weights. It is divided by the number of examples and added to the ridge
# penalty, so regularisation is strong on small datasets and weak on large ones.
WEIGHT_PRECISION = 0.5

_NUM_TERMS = 1 + 2 * len(SIGNAL_NAMES)
_SCORE_BINS = 2048


@dataclass(frozen=True)
class QualityModel:
    """A linear model over each signal's deviations above and below its mean in the positive examples."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float = 0.5
    converged: bool = True

    def terms(self, signals: np.ndarray) -> np.ndarray:
        """Build the design matrix. The first column is the intercept."""
        z_scores = (signals - self.centre) / self.spread
        above, below = (
            np.log1p(np.maximum(deviation, 0)) for deviation in (z_scores, -z_scores)
        )
        return np.column_stack([np.ones(len(signals)), above, below])

    def score(self, signals: np.ndarray) -> np.ndarray:
        """Return quality scores from 0 to 1. High-quality text scores above 0.5."""
        return _sigmoid(self.terms(signals) @ self.weights)


def compute_text_signals(documents_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``signals`` for each row of ``documents_df`` (``doc_id``, ``text``).

    Texts are never truncated. Null text is treated as empty, and its signals are all 0. Duplicate rows and rows
    with null ids are preserved, empty input gives empty output, and other columns are ignored.
    """

    def compute_block_signals(texts: pa.Array) -> list:
        signals = np.column_stack(list(compute_signals(texts).values())).astype(
            np.float32
        )
        return [
            arrays.to_list_array(
                signals.ravel(), len(SIGNAL_NAMES) * np.arange(len(texts) + 1)
            )
        ]

    return map_column(
        documents_df.select("doc_id", sanitize_text()),
        "text",
        compute_block_signals,
        "signals array<float>",
    )


def score_quality(signals_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= 0.5) per row of :func:`compute_text_signals`."""

    def score_block(block: pa.ListArray) -> list:
        return [model.score(arrays.to_matrix(block))]

    scored_df = map_column(
        signals_df.select("doc_id", "signals"), "signals", score_block, "score double"
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_quality_model(
    positive_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float | None = None,
    ridge: float = 1e-3,
    tolerance: float = 2e-4,
    max_passes: int = 100,
) -> QualityModel:
    """Fit a model to the :func:`compute_text_signals` output for positive and unlabelled texts, which may overlap.

    The positives should be representative of the high-quality unlabelled texts. ``prior`` is estimated if not
    given. Training stops when a pass changes the risk by less than ``tolerance``. If ``max_passes`` is reached
    first, a warning is logged and ``converged`` is false. Duplicate rows count as separate examples. If either
    input is empty, the model is left untrained and scores every text 0.5.
    """
    tagged_dfs = [
        df.select("signals", F.lit(group_id).alias("side"))
        for group_id, df in enumerate((positive_df, unlabelled_df))
    ]
    with intermediates_scope():
        examples_df = materialize(tagged_dfs[0].union(tagged_dfs[1]))
        counts, moments = _means_by_group(
            examples_df,
            lambda rows: np.stack([rows, rows**2]).sum(axis=1),
            (2, len(SIGNAL_NAMES)),
        )
        (positive_mean, _), (unlabelled_mean, unlabelled_mean_square) = moments
        std = np.sqrt(np.maximum(unlabelled_mean_square - unlabelled_mean**2, 1e-4))
        model = QualityModel(positive_mean, std, np.zeros(_NUM_TERMS))
        if not counts.all():
            return model
        model = _fit_fisher_discriminant(
            examples_df, model, shrinkage=ridge + _NUM_TERMS / counts.min()
        )
        model = _estimate_prior(examples_df, model, prior)
        return _minimise_risk(
            examples_df,
            model,
            ridge + WEIGHT_PRECISION / counts.min(),
            tolerance,
            max_passes,
        )


def select_threshold_bin(
    histograms: np.ndarray, counts: np.ndarray
) -> tuple[int, float]:
    """Return the score bin above which unlabelled text is most likely all positive, and the implied class prior.

    Above such a bin, the fraction of unlabelled rows equals the prior times the fraction of positive rows. Above any
    other bin it is larger. The bin with the lowest ratio is therefore chosen, using an upper confidence bound to
    account for sampling error in sparse tails.
    """
    positive_tail, unlabelled_tail = np.cumsum(histograms[:, ::-1], axis=1)[:, ::-1]
    sampling_error = np.sqrt(np.log(40) / (2 * counts)).sum()
    upper_bounds = (unlabelled_tail + sampling_error) / np.maximum(positive_tail, 1e-12)
    best_bin = int(np.argmin(upper_bounds.round(9)))
    return best_bin, min(1.0, unlabelled_tail[best_bin] / positive_tail[best_bin])


def non_negative_risk(
    positive_score: float, unlabelled_score: float, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under the sigmoid loss, and its gradient in the two groups' mean scores."""
    positive_risk = prior * (1 - positive_score)
    negative_risk = unlabelled_score - prior * positive_score
    if negative_risk < 0:
        return positive_risk, np.array([-prior, 0.0])
    return positive_risk + negative_risk, np.array([-2 * prior, 1.0])


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _means_by_group(
    examples_df: DataFrame,
    sum_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> tuple[np.ndarray, np.ndarray]:
    """For the positive and unlabelled groups, return the row count and ``sum_fn(signals)`` divided by that count."""

    def iter_partial_sums(batches: Batches):
        for batch in filter(len, batches):
            signals, group_ids = (
                arrays.to_matrix(batch["signals"]),
                batch["side"].to_numpy(),
            )
            yield np.array(
                [
                    np.append(len(rows), sum_fn(rows))
                    for rows in (signals[group_ids == 0], signals[group_ids == 1])
                ]
            )

    sums = sum_over_partitions(examples_df, iter_partial_sums, (2, 1 + np.prod(shape)))
    return sums[:, 0], (sums[:, 1:] / np.maximum(sums[:, :1], 1)).reshape(2, *shape)


def _fit_fisher_discriminant(
    examples_df: DataFrame, model: QualityModel, shrinkage: float
) -> QualityModel:
    """Initialise the weights in one pass with Fisher's linear discriminant, oriented so that positives rank higher."""
    _, (positive_moments, unlabelled_moments) = _means_by_group(
        examples_df,
        lambda rows: (terms := model.terms(rows)).T @ terms,
        (_NUM_TERMS, _NUM_TERMS),
    )
    covariance = (
        unlabelled_moments
        - np.outer(unlabelled_moments[0], unlabelled_moments[0])
        + shrinkage * np.eye(_NUM_TERMS)
    )
    weights = np.linalg.solve(covariance, positive_moments[0] - unlabelled_moments[0])
    weights /= max(np.sqrt(weights @ covariance @ weights), 1e-6)
    weights[0] = -weights @ positive_moments[0]
    return replace(model, weights=weights)


def _estimate_prior(
    examples_df: DataFrame, model: QualityModel, prior_override: float | None
) -> QualityModel:
    """Estimate the class prior from the score histograms and shift the decision boundary to the selected bin."""

    def compute_histogram(rows: np.ndarray) -> np.ndarray:
        return np.histogram(model.score(rows), _SCORE_BINS, (0, 1))[0]

    counts, histograms = _means_by_group(examples_df, compute_histogram, (_SCORE_BINS,))
    best_bin, estimated_prior = select_threshold_bin(histograms, counts)
    weights = model.weights.copy()
    weights[0] -= np.log((best_bin + 0.5) / (_SCORE_BINS - best_bin - 0.5))
    return replace(
        model,
        weights=weights,
        prior=estimated_prior if prior_override is None else prior_override,
    )


def _minimise_risk(
    examples_df: DataFrame,
    model: QualityModel,
    ridge: float,
    tolerance: float,
    max_passes: int,
) -> QualityModel:
    """Run preconditioned gradient descent with one data pass per step, halving the step size unless the risk drops."""
    risk, step = _risk_and_step(examples_df, model, ridge)
    step_size = 1.0
    for _ in range(max_passes):
        candidate = replace(model, weights=model.weights + step_size * step)
        candidate_risk, candidate_step = _risk_and_step(examples_df, candidate, ridge)
        improvement = risk - candidate_risk
        if improvement > 0:
            model = candidate
            risk = candidate_risk
            step = candidate_step
        else:
            step_size /= 2
        if abs(improvement) < tolerance:
            return model
    log.warning("The quality model has not converged after %d passes", max_passes)
    return replace(model, converged=False)


def _risk_and_step(
    examples_df: DataFrame, model: QualityModel, ridge: float
) -> tuple[float, np.ndarray]:
    """Return the regularised risk and a Newton step that uses the sigmoid's first derivative to bound its second."""

    def sum_statistics(rows: np.ndarray) -> np.ndarray:
        terms = model.terms(rows)
        score = model.score(rows)
        return np.vstack([terms.T * (score * (1 - score)) @ terms, score @ terms])

    _, means = _means_by_group(
        examples_df, sum_statistics, (_NUM_TERMS + 1, _NUM_TERMS)
    )
    risk, score_gradient = non_negative_risk(*means[:, -1, 0], model.prior)
    gradient = score_gradient @ means[:, 0] + ridge * model.weights
    hessian = np.tensordot(
        np.abs(score_gradient), means[:, :-1], 1
    ) / 2 + ridge * np.eye(_NUM_TERMS)
    return risk + ridge / 2 * model.weights @ model.weights, -np.linalg.solve(
        hessian, gradient
    )
