"""Monthly customer lifecycle metrics and acquisition cohort analysis."""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import cohorts
from lapsewise.sources.storage import (
    join_path,
    materialize,
    resolve_output_dir,
    write_table,
)
from lapsewise.sources.tables import read_lines


def customer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, sales and profit by customer and active month."""
    return cohorts.aggregate_customer_months(read_lines(spark, data_dir))


def customer_month_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's active months with their cohort month and previous active month."""
    return cohorts.with_customer_month_history(customer_months(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a cohort by first purchase month."""
    return cohorts.assign_customer_cohorts(read_lines(spark, data_dir))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers acquired in each month."""
    return cohorts.compute_cohort_sizes(customer_cohorts(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly active, new, repeat and reactivated customer counts, plus orders, sales and profit."""
    return cohorts.monthly_kpis(read_lines(spark, data_dir))


def monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each acquisition cohort that orders in each subsequent month."""
    return cohorts.monthly_retention(read_lines(spark, data_dir))


def retention_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write cohort retention as a pivoted heatmap table and return it unpivoted, one row per cell."""
    matrix = cohorts.retention_matrix(materialize(monthly_retention(spark, data_dir)))
    output_dir = resolve_output_dir(spark, out_dir, "retention_matrix")
    return cohorts.unpivot_retention_matrix(
        write_table(matrix, join_path(output_dir, "retention_matrix"))
    )


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pooled retention curve, counting each cohort only for its observed months."""
    return cohorts.compute_retention_curve(read_lines(spark, data_dir))


def cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative sales and profit per acquired customer by cohort age."""
    return cohorts.compute_cohort_value(read_lines(spark, data_dir))


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down month-over-month sales changes by new, returning, expanding, contracting and lost customers."""
    return cohorts.monthly_revenue_bridge(read_lines(spark, data_dir))


def lifetime_value_forecast(
    spark: SparkSession, data_dir: str, months_ahead: int = 12
) -> DataFrame:
    """Forecast each customer's sales and profit from their historical spend and the retention curve."""
    return cohorts.forecast_lifetime_value(read_lines(spark, data_dir), months_ahead)
