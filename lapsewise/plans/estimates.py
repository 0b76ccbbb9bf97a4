"""Approximate metrics computed from sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import estimates
from lapsewise.operators.risk import score_customers
from lapsewise.sources.storage import join_path, resolve_output_dir, write_table
from lapsewise.sources.tables import read_lines


def approx_active_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a sketch per month and region, then estimate monthly, quarterly and yearly active customers."""
    path = join_path(
        resolve_output_dir(spark, out_dir, "approx_active_customers"),
        "activity_sketches",
    )
    sketches = write_table(
        estimates.build_activity_sketches(read_lines(spark, data_dir)), path
    )
    return estimates.estimate_active_customers(sketches)


def approx_priority_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate outreach priority from approximate value percentiles, for very large customer bases."""
    return estimates.estimate_priority_score(
        score_customers(read_lines(spark, data_dir))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles by current risk band and year."""
    return estimates.estimate_order_value_quantiles(read_lines(spark, data_dir))


def sampled_kpi_preview(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate churn rate, mean risk and mean inactivity from a random customer sample, with error estimates."""
    return estimates.estimate_kpis_from_sample(
        read_lines(spark, data_dir), fraction, seed
    )
