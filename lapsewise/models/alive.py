"""Estimate the probability that a customer is still active with the BG/NBD purchase model.

See Fader, Hardie and Lee, "Counting Your Customers the Easy Way" (2005). Each customer buys at a constant rate
drawn from Gamma(r, alpha), and drops out after each repeat purchase with a probability drawn from Beta(a, b).
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.columns import array_literal, alias_columns
from lapsewise.models.newton import minimize, with_finite_differences
from lapsewise.operators.customers import latest_date_subquery
from lapsewise.sources.storage import intermediates_scope, materialize

# Log odds that a customer dropped out after their last purchase; null if they have no repeat purchases.
_INACTIVE_LOG_ODDS_SQL = (
    "CASE WHEN repeat_purchases > 0 THEN ln(a / (b + (repeat_purchases - 1)))"
    " + (r + repeat_purchases) * log1p((age_days - customer_lifespan_days) / (alpha + customer_lifespan_days)) END"
)

# Bound on the absolute log parameters, which stops the optimiser when the likelihood has no finite maximum.
_LOG_PARAMETER_LIMIT = 20.0


class PurchaseModel(NamedTuple):
    """The four BG/NBD parameters (time in days) and whether the maximum-likelihood fit converged."""

    r: float
    alpha: float
    a: float
    b: float
    converged: bool = True


def purchase_histories(lines: DataFrame) -> DataFrame:
    """Compute each customer's sufficient statistics for the model: repeat order days, lifespan and age."""
    order_dates = lines.select("customer_id", "order_date").distinct()
    customer_stats = order_dates.groupBy("customer_id").agg(
        *alias_columns(days="count(*)", first="min(order_date)", last="max(order_date)")
    )
    return customer_stats.select(
        "customer_id",
        *alias_columns(
            repeat_purchases="days - 1",
            customer_lifespan_days="datediff(last, first)",
            age_days=F.datediff(latest_date_subquery(lines), "first"),
        ),
    )


@intermediates_scope()
def fit_purchase_model(histories: DataFrame) -> PurchaseModel:
    """Fit the BG/NBD parameters to all customers by maximum likelihood. ``histories`` should be materialised.

    Identical histories are grouped and weighted by their count. Each Newton step runs one Spark aggregation,
    which evaluates the likelihood at every point needed for the finite differences.
    """
    history_counts = materialize(
        histories.groupBy(
            "repeat_purchases", "customer_lifespan_days", "age_days"
        ).count()
    )
    # Safe to collect: the number of distinct purchase counts is bounded by the number of calendar days.
    frequency_rows = (
        history_counts.groupBy("repeat_purchases")
        .agg(F.sum("count"), F.expr("sum(age_days * count)"))
        .collect()
    )
    repeat_counts, customer_counts, total_age_days = (
        np.array(frequency_rows, dtype=np.int64).reshape(-1, 3).T
    )
    if not repeat_counts.any():
        return PurchaseModel(
            r=1.0,
            alpha=float(np.exp(_LOG_PARAMETER_LIMIT)),
            a=1.0,
            b=1.0,
            converged=False,
        )

    # For integer purchase counts, the gamma functions reduce to one term per purchase index.
    purchase_index = np.arange(repeat_counts.max())
    survival_counts = (
        customer_counts.sum()
        - np.cumsum(np.bincount(repeat_counts, weights=customer_counts))[:-1]
    )

    def mean_negative_log_likelihood(log_points: np.ndarray) -> np.ndarray:
        points = _parameters_from_log(log_points)
        r, alpha, a, b = points.T[:, :, np.newaxis]
        count_terms = (
            np.log(
                (r + purchase_index)
                / alpha
                * (b + purchase_index)
                / (a + b + purchase_index)
            )
            @ survival_counts
        )
        return (
            -(count_terms + _timing_log_likelihood(history_counts, points))
            / customer_counts.sum()
        )

    mean_gap_days = total_age_days.sum() / (repeat_counts @ customer_counts)
    initial_point = np.log([1.0, mean_gap_days, 1.0, 3.0])
    result = minimize(
        with_finite_differences(mean_negative_log_likelihood),
        initial_point,
        tolerance=1e-9,
        limit=_LOG_PARAMETER_LIMIT,
    )
    return PurchaseModel(*_parameters_from_log(result.point).tolist(), result.converged)


def _parameters_from_log(log_points: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(log_points, -_LOG_PARAMETER_LIMIT, _LOG_PARAMETER_LIMIT))


def _timing_log_likelihood(history_counts: DataFrame, points: np.ndarray) -> np.ndarray:
    """Sum the time-dependent log-likelihood terms over all customers, for each parameter vector in ``points``."""
    parameter_columns = {
        name: F.get(array_literal(values.tolist(), "double"), "point")
        for name, values in zip(PurchaseModel._fields, points.T)
    }
    exploded_df = history_counts.selectExpr(
        "*", f"explode(sequence(0, {len(points) - 1})) AS point"
    ).withColumns(parameter_columns)
    dropout_term_sql = (
        "if(repeat_purchases = 0, 0, greatest(gone, 0) + log1p(exp(-abs(gone))))"
    )
    log_likelihood_sql = (
        f"{dropout_term_sql} - (r + repeat_purchases) * log1p(age_days / alpha)"
    )
    totals_df = (
        exploded_df.selectExpr("*", f"{_INACTIVE_LOG_ODDS_SQL} AS gone")
        .groupBy("point")
        .agg(F.expr(f"sum(count * ({log_likelihood_sql}))"))
    )
    return np.array([total for _, total in sorted(totals_df.collect())])


def with_alive_probability(histories: DataFrame, model: PurchaseModel) -> DataFrame:
    """Add ``alive_probability``. It is 1 for customers with no repeat purchase, who cannot drop out under BG/NBD."""
    with_parameters = histories.withColumns(
        {name: F.lit(value) for name, value in model._asdict().items()}
    )
    return with_parameters.selectExpr(
        *histories.columns,
        f"coalesce(1 / (1 + exp({_INACTIVE_LOG_ODDS_SQL})), 1) AS alive_probability",
    )
