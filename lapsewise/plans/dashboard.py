"""Dashboard tables: KPIs, summaries, rankings and top-k lists."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import cadence, ranking, summaries
from lapsewise.operators.customers import (
    aggregate_daily_totals,
    compute_score_inputs_from_days,
)
from lapsewise.operators.risk import (
    INDICATOR_COLUMNS,
    customer_detail,
    score_customers,
    with_risk,
)
from lapsewise.sources.orders import scan_warehouse
from lapsewise.sources.storage import (
    join_path,
    intermediates_scope,
    materialize,
    resolve_output_dir,
    write_partitioned_table,
)
from lapsewise.sources.tables import read_lines


def _load_scored_customers(
    spark: SparkSession, data_dir: str, counts_needed: bool = False
) -> DataFrame:
    return score_customers(read_lines(spark, data_dir), counts_needed=counts_needed)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row executive summary: customer counts by status, churn rate and revenue at risk."""
    return summaries.kpi_summary(_load_scored_customers(spark, data_dir))


def star_schema_kpis(
    spark: SparkSession, data_dir: str, source_format: str = "parquet"
) -> DataFrame:
    """Compute executive KPIs directly from normalised warehouse tables, joining them only once."""
    daily_totals = materialize(
        aggregate_daily_totals(scan_warehouse(spark, data_dir, source_format))
    )
    return summaries.kpi_summary(
        with_risk(compute_score_inputs_from_days(daily_totals))
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer counts, value and inactivity by frequency segment, risk band, status and action."""
    return summaries.segment_summary(
        _load_scored_customers(spark, data_dir, counts_needed=True)
    )


def action_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer counts and value by recommended action."""
    return summaries.action_summary(_load_scored_customers(spark, data_dir))


def risk_band_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of customers and revenue across risk bands."""
    return summaries.risk_band_exposure(_load_scored_customers(spark, data_dir))


def risk_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up churn rate and revenue at risk by region, state and city, with a grand total."""
    return summaries.summarize_risk_by_geography(
        _load_scored_customers(spark, data_dir)
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of revenue and high-risk customers across customer value deciles."""
    return summaries.compute_revenue_concentration(
        _load_scored_customers(spark, data_dir)
    )


def inactivity_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer inactivity for every combination of the dashboard's three filters."""
    return summaries.summarize_inactivity_by_segment(
        _load_scored_customers(spark, data_dir, counts_needed=True)
    )


def top_risk_customers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` customers by risk score, breaking ties by highest customer value."""
    top_risk_df = ranking.select_top_k(
        _load_scored_customers(spark, data_dir),
        partial(summaries.top_risk_customers, k=k),
    )
    return top_risk_df.selectExpr(*INDICATOR_COLUMNS)


def top_revenue_at_risk(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` customers by revenue in the high and critical risk bands."""
    return ranking.select_top_k(
        _load_scored_customers(spark, data_dir),
        partial(summaries.top_revenue_at_risk, k=k),
    )


def critical_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order history of every critical-risk customer."""
    return cadence.critical_customer_orders(read_lines(spark, data_dir))


def percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentile ranks of lifetime sales and profit across all customers."""
    lifetime_values = _load_scored_customers(spark, data_dir).select(
        "customer_id", "lifetime_sales", "lifetime_profit"
    )
    return ranking.with_percentiles(materialize(lifetime_values))


def priority_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers for outreach by risk, sales and profit, and assign priority groups."""
    return ranking.priority_rank(customer_detail(read_lines(spark, data_dir)))


def top_priorities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by outreach priority."""
    return ranking.top_priorities(_load_scored_customers(spark, data_dir), k)


@intermediates_scope()
def regional_priority_rank(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write outreach rankings partitioned by region, with value percentiles computed within each region."""
    customers = _load_scored_customers(spark, data_dir).select(
        "customer_id", "region", "churn_risk_score", "lifetime_sales", "lifetime_profit"
    )
    ranked_df = ranking.with_priority_rank(
        materialize(customers), within=["region"]
    ).drop("lifetime_profit")
    path = join_path(
        resolve_output_dir(spark, out_dir, "regional_priority_rank"),
        "regional_priorities",
    )
    return write_partitioned_table(
        ranked_df, path, "region", ranking.priority_sort_keys()
    )
