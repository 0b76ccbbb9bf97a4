"""Tests for the ML models: holdout accuracy, data leakage, and robustness to sparse or edge-case data."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from lapsewise.models import alive, clusters, forecasts, newton, regression
from lapsewise.models.features import get_cutoff_date, split_by_time
from lapsewise.operators.matching import matched_campaign_effect
from lapsewise.operators.risk import POINT_COLUMNS
from lapsewise.plans import models
from lapsewise.sources.storage import create_small_df
from lapsewise.sources.tables import read_campaign_tables, read_lines
from tests import awkward_data
from tests.building import make_order_line, create_order_lines_df
from tests.comparing import run_sql_as_pandas

# Job name -> (prediction column, inclusive lower bound, inclusive upper bound).
PREDICTION_BOUNDS = {
    "churn_model_holdout": ("churn_probability", 0, 1),
    "churn_model_scores": ("churn_probability", 0, 1),
    "lifetime_value_model": ("predicted_sales", 0, 1e20),
    "reorder_time_model": ("predicted_days", 1, 181),
    "alive_probability": ("alive_probability", 0, 1),
    "behavior_clusters": ("cluster_id", 1, 5),
    "campaign_uplift_model": ("predicted_uplift", -1, 1),
    "score_weight_fit": ("fitted_probability", 0, 1),
}


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (1 - labels).sum()
    )


def test_churn_model_outperforms_rule_based_score_on_holdout(
    spark, medium_dir, tmp_path
):
    predictions = models.churn_model_holdout(
        spark, medium_dir, str(tmp_path)
    ).toPandas()

    expected = run_sql_as_pandas("scores_with_outcome", medium_dir)
    assert (
        len(predictions)
        == len(expected)
        == len(predictions.merge(expected.astype({"lapsed": int})))
    )
    auc = {
        name: area_under_roc(predictions[name], predictions.lapsed)
        for name in ("churn_probability", "churn_risk_score")
    }
    assert auc["churn_probability"] > auc["churn_risk_score"] + 0.05
    assert (
        (predictions.churn_probability - predictions.lapsed) ** 2
    ).mean() < 0.7 * predictions.lapsed.var()
    reported_auc = (
        pd.read_parquet(tmp_path / "churn_model_quality")
        .set_index("predictor")
        .area_under_roc
    )
    assert reported_auc.to_dict() == pytest.approx(auc, abs=1e-12)


def test_saved_churn_model_scores_match_trained_model(spark, medium_dir):
    lines = read_lines(spark, medium_dir)
    expected = forecasts.predict_churn(
        *forecasts.train_churn_model(lines, get_cutoff_date(lines))
    ).toPandas()

    actual = models.churn_model_scores(spark, medium_dir).toPandas()

    joined = actual.merge(expected, on="customer_id")
    assert np.allclose(
        joined.churn_probability_x, joined.churn_probability_y, rtol=0, atol=1e-9
    )
    assert len(actual.merge(run_sql_as_pandas("current_scores", medium_dir))) == len(
        expected
    )
    mean_by_status = actual.groupby("inactivity_status").churn_probability.mean()
    assert mean_by_status[
        ["Active", "Watch", "At Risk", "Inactive", "Churned"]
    ].is_monotonic_increasing
    assert mean_by_status["Churned"] > mean_by_status["Active"] + 0.4
    lapse_rate = run_sql_as_pandas("scores_with_outcome", medium_dir).lapsed.mean()
    assert actual.churn_probability.mean() == pytest.approx(lapse_rate, abs=0.15)


def test_sales_forecast_ranks_better_than_prior_year_baseline_and_is_calibrated(
    spark, medium_dir, tmp_path
):
    predictions = (
        models.lifetime_value_model(spark, medium_dir, str(tmp_path))
        .toPandas()
        .set_index("customer_id")
    )

    lines = pd.read_parquet(f"{medium_dir}/order_lines.parquet")
    is_holdout = lines.order_date > lines.order_date.max() - timedelta(365)
    assert set(predictions.index) == set(lines.customer_id[~is_holdout])
    holdout_sales = lines[is_holdout].groupby("customer_id").sales.sum()
    assert (
        predictions.actual_sales
        == holdout_sales.reindex(predictions.index, fill_value=0)
    ).all()
    numeric_df = predictions.astype(float).fillna(0)
    rank_correlation = numeric_df.rank().corr().actual_sales
    assert rank_correlation.predicted_sales > rank_correlation.sales_last_12_months
    assert numeric_df.predicted_sales.sum() == pytest.approx(
        numeric_df.actual_sales.sum(), rel=0.2
    )
    assert (
        regression.load(str(tmp_path / "sales_model")).stages[-1].getFamily()
        == "poisson"
    )


def test_reorder_time_model_outperforms_rule_and_mean_baselines(spark, medium_dir):
    predictions = models.reorder_time_model(spark, medium_dir).toPandas()

    joined = predictions.merge(
        run_sql_as_pandas("scores_with_outcome", medium_dir), how="outer"
    )
    assert ((joined.actual_days == 181) == joined.lapsed).all()
    assert (
        joined.rule_days
        == (joined.expected_reorder_days - joined.days_since_last_order).clip(1, 181)
    ).all()
    mse = (
        predictions[["predicted_days", "rule_days"]]
        .sub(predictions.actual_days, axis=0)
        .pow(2)
        .mean()
    )
    assert mse.predicted_days < 0.75 * min(mse.rule_days, predictions.actual_days.var())


def test_uplift_model_identifies_persuadable_customers(spark, large_dir):
    predictions = models.campaign_uplift_model(spark, large_dir).toPandas()

    def compute_lift(df: pd.DataFrame) -> float:
        response_rates = df.groupby("arm").responded.mean()
        return response_rates["treated"] - response_rates["control"]

    is_high_uplift = (
        predictions.predicted_uplift > predictions.predicted_uplift.median()
    )
    assert (
        compute_lift(predictions[is_high_uplift])
        > compute_lift(predictions[~is_high_uplift]) + 0.05
    )
    assert predictions.predicted_uplift.mean() == pytest.approx(
        compute_lift(predictions), abs=0.04
    )


def test_matching_recovers_lift_of_randomized_campaigns(spark, large_dir):
    matched = matched_campaign_effect(
        *read_campaign_tables(spark, large_dir), uncontrolled_only=False
    ).toPandas()

    randomized = (
        run_sql_as_pandas("campaign_effect", large_dir)
        .dropna(subset="lift_pct")
        .astype({"lift_pct": float})
    )
    joined = matched.merge(randomized, on="campaign_id", suffixes=("", "_randomised"))
    assert joined.lift_pct.corr(joined.lift_pct_randomised) > 0.9
    assert abs((joined.lift_pct - joined.lift_pct_randomised).mean()) < 2


def test_score_weights_minimize_regularized_log_loss(spark, awkward_dir, tmp_path):
    patterns = models.score_weight_fit(spark, awkward_dir, str(tmp_path)).toPandas()

    customers = run_sql_as_pandas("scores_with_outcome", awkward_dir).merge(
        patterns, how="left"
    )
    weights = pd.read_parquet(tmp_path / "score_weights").set_index("term").weight
    features = customers[list(POINT_COLUMNS)] / 10
    coefficients = weights[list(POINT_COLUMNS)]
    assert np.allclose(
        customers.fitted_probability,
        1 / (1 + np.exp(-weights.intercept - features @ coefficients)),
    )
    residuals = customers.fitted_probability - customers.lapsed
    assert np.allclose(
        [
            residuals.mean(),
            *(features.T @ residuals / len(residuals) + 0.001 * coefficients),
        ],
        0,
        atol=1e-10,
    )
    assert (patterns.customer_count.sum(), patterns.lapsed_customers.sum()) == (
        len(customers),
        customers.lapsed.sum(),
    )


def purchase_log_likelihood(histories, r, alpha, a, b) -> float:
    """Compute the BG/NBD log-likelihood using the formula from the paper."""
    total = 0.0
    for x, recency, age in histories:
        total += math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha)
        total += (
            math.lgamma(a + b)
            + math.lgamma(b + x)
            - math.lgamma(b)
            - math.lgamma(a + b + x)
        )
        log_dropout_term = (
            math.log(a / (b + x - 1)) - (r + x) * math.log(alpha + recency)
            if x
            else -math.inf
        )
        total += np.logaddexp(-(r + x) * math.log(alpha + age), log_dropout_term)
    return total


def test_purchase_model_maximizes_likelihood(spark, medium_dir, tmp_path):
    predictions = models.alive_probability(spark, medium_dir, str(tmp_path)).toPandas()

    saved_model = pd.read_parquet(tmp_path / "purchase_model")
    assert saved_model.pop("converged").all()
    params = saved_model.to_numpy()[0]
    histories = predictions[
        ["repeat_purchases", "customer_lifespan_days", "age_days"]
    ].to_numpy()
    max_log_likelihood = purchase_log_likelihood(histories, *params)
    for direction in (*np.eye(4), (1, 1, 0, 0), (0, 0, 1, 1)):
        for step in (-0.005, 0.005):
            assert (
                purchase_log_likelihood(
                    histories, *(params * (1 + step * np.array(direction)))
                )
                < max_log_likelihood
            )
    (r, alpha, a, b), (x, recency, age) = params, histories.T
    dropout_odds = np.where(
        x > 0, a / (b + x - 1) * ((alpha + age) / (alpha + recency)) ** (r + x), 0
    )
    assert np.allclose(predictions.alive_probability, 1 / (1 + dropout_odds))


def test_alive_probability_does_not_overflow_for_daily_buyers(spark):
    schema = "repeat_purchases bigint, customer_lifespan_days int, age_days int"
    histories = create_small_df(
        spark, [(5_000, 5_000, 5_000), (5_000, 5_000, 9_000), (0, 0, 9_000)], schema
    )

    predictions = alive.with_alive_probability(
        histories, alive.PurchaseModel(1.0, 80.0, 0.5, 1.0)
    ).collect()

    assert [row.alive_probability for row in predictions] == pytest.approx(
        [1, 0, 1], abs=1e-3
    )


def test_clusters_converge_and_have_lower_inertia_than_risk_bands(spark, medium_dir):
    clustered = models.behavior_clusters(spark, medium_dir).toPandas()

    features = clustered[
        ["days_since_last_order", "total_orders", "lifetime_sales"]
    ].astype(float)
    points = np.log1p(features.fillna(0).clip(0))
    points = (points - points.mean()) / points.std()
    centroids = points.groupby(clustered.cluster_id).mean()
    nearest_cluster = (
        np.square(points.to_numpy()[:, None] - centroids.to_numpy())
        .sum(axis=2)
        .argmin(axis=1)
        + 1
    )

    def compute_inertia(labels: pd.Series) -> float:
        return (
            np.square(points - points.groupby(labels).transform("mean"))
            .to_numpy()
            .sum()
        )

    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (
        clustered.groupby("cluster_id")
        .days_since_last_order.mean()
        .is_monotonic_increasing
    )
    assert (nearest_cluster == clustered.cluster_id).mean() > 0.98
    assert compute_inertia(clustered.cluster_id) < 0.6 * compute_inertia(
        clustered.churn_risk_band
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 5, 6])
def test_cluster_count_is_reduced_only_with_too_few_distinct_points(
    spark, distinct_points
):
    inactive_days = [5_000] * 200 + [0, 1, 5_001, 5_002, 5_003][: distinct_points - 1]
    rows = [(n, days, 1, None, "Healthy") for n, days in enumerate(inactive_days)]
    schema = "customer_id int, days_since_last_order int, total_orders int, lifetime_sales double, churn_risk_band string"

    clustered = clusters.behavior_clusters(
        create_small_df(spark, rows, schema)
    ).customers.toPandas()

    assert set(clustered.cluster_id) == set(range(1, min(distinct_points, 5) + 1))
    assert clustered.groupby("days_since_last_order").cluster_id.nunique().max() == 1


@pytest.mark.parametrize(
    ("name", "hidden_days"),
    [
        ("churn_model_holdout", 180),
        ("reorder_time_model", 180),
        ("lifetime_value_model", 365),
    ],
)
def test_holdout_lines_do_not_leak_into_predictions(
    request, side_by_side, spark, awkward_dir, tmp_path_factory, name, hidden_days
):
    def check(name, hidden_days):
        cutoff = awkward_data.AS_OF_DATE - timedelta(hidden_days)
        training_lines = [
            row
            for row in awkward_data.generate_tables(seed=1)["order_lines"]
            if row[3] <= cutoff
        ]
        modified_holdout = [
            make_order_line(customer, 9_000 + customer, customer, 777)
            for customer in range(50)
        ]
        modified_dir = awkward_data.write_data_dir(
            tmp_path_factory.mktemp(name),
            {"order_lines": training_lines + modified_holdout},
        )
        column, lower_bound, upper_bound = PREDICTION_BOUNDS[name]

        baseline, modified = (
            dict(
                getattr(models, name)(spark, data_dir)
                .select("customer_id", column)
                .collect()
            )
            for data_dir in (awkward_dir, modified_dir)
        )

        assert baseline == pytest.approx(modified, rel=1e-9)
        assert all(lower_bound <= value <= upper_bound for value in baseline.values())

    side_by_side(request.node, check)


@pytest.mark.parametrize("name", PREDICTION_BOUNDS)
@pytest.mark.parametrize("data", ["no lines", "few lines"])
def test_predictions_stay_in_bounds_with_empty_or_sparse_input(
    request, side_by_side, spark, tmp_path_factory, data, name
):
    def check(data, name):
        sparse_lines = [
            make_order_line(1, 1, 400, sales=None),
            make_order_line(2, 2, 400, sales=-5),
            make_order_line(2, 3, 380),
            make_order_line(3, 4, 0),
        ]
        tables = awkward_data.generate_tables(seed=2) | {
            "order_lines": sparse_lines if data == "few lines" else []
        }
        column, lower_bound, upper_bound = PREDICTION_BOUNDS[name]

        rows = getattr(models, name)(
            spark, awkward_data.write_data_dir(tmp_path_factory.mktemp(name), tables)
        ).collect()

        assert bool(rows) == (data == "few lines")
        assert all(lower_bound <= row[column] <= upper_bound for row in rows)

    side_by_side(request.node, check)


def test_training_snapshots_start_near_earliest_order(spark):
    lines = create_order_lines_df(
        spark, [make_order_line(1, 1, date(2015, 1, 1)), make_order_line(2, 2, 0)]
    )

    train_df, _ = split_by_time(lines, awkward_data.AS_OF_DATE, 180, ())

    snapshot_dates = sorted(row.analysis_date for row in train_df.collect())
    assert snapshot_dates[0] < date(2015, 4, 2) and snapshot_dates[
        -1
    ] == awkward_data.AS_OF_DATE - timedelta(180)
    assert set(np.diff(snapshot_dates)) == {timedelta(91)}


def test_rarest_category_gets_its_own_coefficient(spark):
    rows = [
        (f"goal {goal}", goal == 20) for goal in range(21) for _ in range(60 - goal)
    ] + [(None, True)] * 40
    examples = create_small_df(spark, rows, "goal string, bought boolean")

    model = regression.fit(examples, {}, "bought", categories={"each_goal": "goal"})

    probabilities = dict(
        model.transform(examples).select("goal", "prediction").collect()
    )
    assert (
        min(probabilities.pop("goal 20"), probabilities.pop(None)) > 0.9
        and max(probabilities.values()) < 0.1
    )


def test_fit_bounds_partition_size_without_dropping_examples_or_changing_model(
    spark, monkeypatch
):
    examples = spark.range(0, 6_000, 1, 1).selectExpr(
        "id % 100 AS silence", "id % 100 > id % 73 AS lapsed"
    )
    baseline = regression.fit(examples, {"months": "silence / 30"}, "lapsed").stages[-1]
    partition_sizes = []
    original_fit = GeneralizedLinearRegression.fit

    def record_sizes_and_fit(estimator, features_df):
        partition_sizes.extend(
            row["count"]
            for row in features_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fit(estimator, features_df)

    monkeypatch.setattr(GeneralizedLinearRegression, "fit", record_sizes_and_fit)
    monkeypatch.setattr(regression, "EXAMPLES_PER_TASK", 300, raising=False)

    repartitioned = regression.fit(
        examples, {"months": "silence / 30"}, "lapsed"
    ).stages[-1]

    assert sum(partition_sizes) == 6_002 and max(partition_sizes) <= 300
    assert repartitioned.getRegParam() == regression.PRIOR_PRECISION / 6_002
    assert [repartitioned.intercept, *repartitioned.coefficients] == pytest.approx(
        [baseline.intercept, *baseline.coefficients], rel=1e-9
    )


def test_minimize_reports_non_convergence_without_finite_optimum(caplog):
    def quadratic(point):
        return point @ point, 2 * point, 2 * np.eye(1)

    def exponential_decay(point):
        return np.exp(-point[0]), -np.exp(-point), np.diag(np.exp(-point))

    assert (
        newton.minimize(quadratic, np.array([900.0]), 1e-12).converged
        and not caplog.text
    )
    assert not newton.minimize(exponential_decay, np.zeros(1), 1e-12).converged
    assert not newton.minimize(exponential_decay, np.zeros(1), 1e-12, limit=5).converged
    assert "not converged" in caplog.text


def test_uplift_scores_holdout_contacts_without_leaking_arm_or_future_lines(
    spark, awkward_dir, tmp_path
):
    tables = awkward_data.generate_tables(seed=1)
    cutoff = awkward_data.AS_OF_DATE - timedelta(150)
    closed_contacts = run_sql_as_pandas("campaign_responses", awkward_dir).query(
        "window_closed"
    )
    controlled_contacts = closed_contacts[
        closed_contacts.groupby("campaign_id").arm.transform("nunique") == 2
    ]
    holdout = controlled_contacts[
        controlled_contacts.contact_date > awkward_data.AS_OF_DATE - timedelta(365)
    ]
    contact_dates = dict(
        zip(zip(holdout.campaign_id, holdout.customer_id), holdout.contact_date)
    )
    opposite_arm = {"treated": "control", "control": "treated"}
    tables["campaign_contacts"] = [
        (
            (*row[:4], opposite_arm.get(row[4]), row[5])
            if row[1:3] in contact_dates
            else row
        )
        for row in tables["campaign_contacts"]
    ]
    tables["order_lines"] = [
        row for row in tables["order_lines"] if row[3] <= cutoff
    ] + [make_order_line(1, 9_000, 0)]

    baseline, modified = (
        {
            row[:2]: row.predicted_uplift
            for row in models.campaign_uplift_model(spark, data_dir).collect()
        }
        for data_dir in (awkward_dir, awkward_data.write_data_dir(tmp_path, tables))
    )

    assert baseline.keys() == contact_dates.keys()
    pre_cutoff_keys = [
        key for key, contact_date in contact_dates.items() if contact_date <= cutoff
    ]
    assert len(pre_cutoff_keys) > 50 and [
        baseline[key] for key in pre_cutoff_keys
    ] == pytest.approx([modified[key] for key in pre_cutoff_keys], abs=1e-9)
