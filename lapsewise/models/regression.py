"""Fit, save and evaluate generalised linear models."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from lapsewise.functions.columns import alias_columns
from lapsewise.operators.skew import with_preceding_aggregates, with_range_blocks
from lapsewise.sources.storage import create_small_df

# The ridge penalty corresponds to a standard normal prior on each coefficient, so it weakens as the data grows.
PRIOR_PRECISION = 1.0

# About 30 MB per task with ten features per vector.
EXAMPLES_PER_TASK = 250_000


def fit(
    examples: DataFrame,
    features: Mapping[str, str],
    label: str,
    family: str = "binomial",
    weight: str = "1",
    categories: Mapping[str, str] | None = None,
) -> PipelineModel:
    """Fit a GLM of ``label`` on ``features`` and ``categories``, all SQL expressions over ``examples``.

    The returned model adds a ``prediction`` column. Categories are one-hot encoded with null as its own level;
    unseen values contribute nothing. Spark's solver supports at most 4,096 coefficients.

    Iteratively reweighted least squares needs fewer than ten passes, each a small tree aggregation. The feature
    expressions are stored in the pipeline, so a saved model cannot get out of sync with them. Two dummy rows
    labelled 0 and 1 keep the fit well defined when the input is empty or has only one class.
    """
    categories = categories or {}
    feature_exprs = [
        f"coalesce(double({expr}), 0D) AS {name}" for name, expr in features.items()
    ]
    feature_exprs += [
        f"coalesce(concat('=', {expr}), 'null') AS {name}"
        for name, expr in categories.items()
    ]
    feature_transformer = SQLTransformer(
        statement=f"SELECT *, {', '.join(feature_exprs)} FROM __THIS__"
    )

    label_and_weight = (f"double({label}) AS label", f"double({weight}) AS weight")
    row_count = examples.count()
    train_df = feature_transformer.transform(
        _repartition_by_row_count(examples, row_count)
    ).selectExpr(*label_and_weight, *features, *categories)
    dummy_rows = [
        (dummy_label, 1.0, *[0.0] * len(features), *["blank"] * len(categories))
        for dummy_label in (0.0, 1.0)
    ]
    train_df = train_df.union(
        create_small_df(examples.sparkSession, dummy_rows, train_df.schema)
    )
    feature_model = _build_feature_pipeline(list(features), list(categories)).fit(
        train_df
    )
    vectors = (
        feature_model.transform(train_df)
        .select("label", "weight", "features")
        .persist()
    )
    try:
        penalty = PRIOR_PRECISION / (row_count + len(dummy_rows))
        estimator = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=penalty, tol=1e-3
        )
        glm_model = estimator.fit(vectors)
    finally:
        vectors.unpersist()
    return PipelineModel([feature_transformer, *feature_model.stages, glm_model])


def _repartition_by_row_count(examples: DataFrame, row_count: int) -> DataFrame:
    """Repartition by row count, because Spark splits by stored size, which is far below the feature vectors' size."""
    if row_count <= EXAMPLES_PER_TASK:
        return examples
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    return examples.repartition(
        max(math.ceil(row_count / EXAMPLES_PER_TASK), parallelism)
    )


def _build_feature_pipeline(
    numeric_columns: list[str], categories: list[str]
) -> Pipeline:
    index_columns, one_hot_columns = (
        [f"{name}_{suffix}" for name in categories]
        for suffix in ("number", "indicators")
    )
    indexer = StringIndexer(
        inputCols=categories, outputCols=index_columns, handleInvalid="keep"
    )
    encoder = OneHotEncoder(inputCols=index_columns, outputCols=one_hot_columns)
    assembler = VectorAssembler(
        inputCols=numeric_columns + one_hot_columns, outputCol="features"
    )
    return Pipeline(stages=[indexer, encoder, assembler] if categories else [assembler])


def save(model: PipelineModel, path: str) -> None:
    """Save the model to ``path``, overwriting any existing model."""
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    """Load a model written by :func:`save`."""
    return PipelineModel.load(path)


def _unpivot_predictions(
    predictions: DataFrame, label_column: str, predictors: Sequence[str]
) -> DataFrame:
    prediction_exprs = (f"double(coalesce({name}, 0)) AS {name}" for name in predictors)
    numeric_df = predictions.selectExpr(
        f"double({label_column}) AS actual", *prediction_exprs
    )
    return numeric_df.unpivot("actual", list(predictors), "predictor", "predicted")


def evaluate_auc(
    predictions: DataFrame, label_column: str, predictors: Sequence[str]
) -> DataFrame:
    """Compute each predictor's exact ROC AUC for a 0/1 label, counting ties as half."""
    grouped_by_score = _unpivot_predictions(
        predictions, label_column, predictors
    ).groupBy("predictor", "predicted")
    class_counts = grouped_by_score.agg(
        *alias_columns(positives="sum(actual)", negatives="sum(1 - actual)")
    )
    range_blocks = with_range_blocks(class_counts, ["predictor", "predicted"])
    cumulative_counts = with_preceding_aggregates(
        range_blocks, ["predictor"], ["predicted"], below=("sum", "negatives")
    )
    ranked_scores = cumulative_counts.selectExpr(
        "*", "below + negatives / 2 AS outranked"
    )
    return ranked_scores.groupBy("predictor").agg(
        *alias_columns(
            customers="bigint(sum(positives + negatives))",
            area_under_roc="try_divide(sum(positives * outranked), sum(positives) * sum(negatives))",
        )
    )


def evaluate_forecasts(
    predictions: DataFrame, label_column: str, predictors: Sequence[str]
) -> DataFrame:
    """Compute each predictor's MAE, RMSE and ratio of predicted total to actual total."""
    return (
        _unpivot_predictions(predictions, label_column, predictors)
        .groupBy("predictor")
        .agg(
            *alias_columns(
                customers="count(*)",
                mean_absolute_error="avg(abs(predicted - actual))",
                root_mean_squared_error="sqrt(avg(pow(predicted - actual, 2)))",
                total_ratio="try_divide(sum(predicted), sum(actual))",
            )
        )
    )
