"""Model training, evaluation and batch scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewise import policy
from lapsewise.models import (
    alive,
    clusters,
    forecasts,
    regression,
    score_weights,
    uplift,
)
from lapsewise.models.features import get_cutoff_date
from lapsewise.operators import drift
from lapsewise.operators.campaigns import campaign_responses
from lapsewise.operators.history import days_before_latest_date
from lapsewise.operators.risk import risk_indicators, score_customers
from lapsewise.publishing import log_table
from lapsewise.sources.storage import (
    join_path,
    intermediates_scope,
    materialize,
    resolve_output_dir,
    create_small_df,
    write_table,
)
from lapsewise.sources.tables import read_campaign_tables, read_lines


def score_weight_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit and save the six risk component weights, and return the lapse probability per component pattern."""
    fit_result = score_weights.fit_score_weights(read_lines(spark, data_dir))
    write_table(
        fit_result.weights,
        join_path(
            resolve_output_dir(spark, out_dir, "score_weight_fit"), "score_weights"
        ),
    )
    return fit_result.patterns


def churn_model_holdout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a churn model and compare it with the rule-based score on a holdout of the last 180 days."""
    predictions = forecasts.churn_holdout(read_lines(spark, data_dir)).predictions
    path = join_path(
        resolve_output_dir(spark, out_dir, "churn_model_holdout"), "churn_model_quality"
    )
    with intermediates_scope():
        metrics = regression.evaluate_auc(
            predictions, "lapsed", ["churn_probability", "churn_risk_score"]
        )
        log_table(
            "Churn model against the rule-based score", write_table(metrics, path)
        )
    return predictions


@intermediates_scope()
def churn_model_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a churn model on the full history, then reload it and write every customer's score."""
    lines = read_lines(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir, "churn_model_scores")
    model, customers = forecasts.train_churn_model(lines, get_cutoff_date(lines))
    regression.save(model, join_path(output_dir, "churn_model"))
    scores = forecasts.predict_churn(
        regression.load(join_path(output_dir, "churn_model")), customers
    )
    return write_table(scores, join_path(output_dir, "churn_scores"))


def lifetime_value_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a model that forecasts next year's sales, and evaluate it on the latest year."""
    model, predictions = forecasts.sales_holdout(read_lines(spark, data_dir))
    output_dir = resolve_output_dir(spark, out_dir, "lifetime_value_model")
    regression.save(model, join_path(output_dir, "sales_model"))
    metrics = regression.evaluate_forecasts(
        predictions, "actual_sales", ["predicted_sales", "sales_last_12_months"]
    )
    log_table(
        "Sales model against last year's sales",
        write_table(metrics, join_path(output_dir, "sales_model_quality")),
    )
    return predictions


def reorder_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a days-to-reorder model and return its predictions with the rule-based baseline and actuals."""
    return forecasts.reorder_time_holdout(read_lines(spark, data_dir)).predictions


def alive_probability(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the purchase model, and return P(alive), the probability that each customer is still active."""
    histories = materialize(alive.purchase_histories(read_lines(spark, data_dir)))
    model = alive.fit_purchase_model(histories)
    params_df = create_small_df(
        spark, [model], "r double, alpha double, a double, b double, converged boolean"
    )
    write_table(
        params_df,
        join_path(
            resolve_output_dir(spark, out_dir, "alive_probability"), "purchase_model"
        ),
    )
    return alive.with_alive_probability(histories, model)


def behavior_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM), saving the centroids and scaling parameters."""
    clustering = clusters.behavior_clusters(
        score_customers(read_lines(spark, data_dir), counts_needed=True), k, seed
    )
    write_table(
        clustering.centres,
        join_path(
            resolve_output_dir(spark, out_dir, "behavior_clusters"), "cluster_centres"
        ),
    )
    return clustering.customers


def campaign_uplift_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save an uplift model for campaign contacts, and apply it to the latest year's campaigns."""
    tables = read_campaign_tables(spark, data_dir)
    model, predictions = uplift.uplift_holdout(
        campaign_responses(*tables), tables.campaigns, tables.lines
    )
    regression.save(
        model,
        join_path(
            resolve_output_dir(spark, out_dir, "campaign_uplift_model"), "uplift_model"
        ),
    )
    return predictions


def feature_drift(
    spark: SparkSession, data_dir: str, baseline_date: date | None = None
) -> DataFrame:
    """Measure customer feature drift since ``baseline_date``, which defaults to the latest backtest cutoff."""
    lines = read_lines(spark, data_dir)
    baseline = risk_indicators(
        lines, baseline_date or days_before_latest_date(lines, policy.LAPSE_DAYS)
    )
    return drift.compute_feature_drift(baseline, risk_indicators(lines))
