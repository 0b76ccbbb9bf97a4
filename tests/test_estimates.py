"""Tests that sketch- and sample-based estimates stay within their stated error bounds."""

import math

import pandas as pd
import pytest

from lapsewise.operators import estimates as operators
from lapsewise.plans import estimates
from lapsewise.sources.tables import read_lines
from tests.comparing import run_sql_as_pandas


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_customer_counts_are_within_tolerance_for_every_window_and_region(
    spark, data_dir
):
    lines = pd.read_parquet(
        f"{data_dir}/order_lines.parquet",
        columns=["customer_id", "order_date", "region"],
    )
    lines["month"] = [day.year * 12 + day.month for day in lines.order_date]
    lines_by_region = dict(list(lines.groupby(lines.region.map(repr))))

    rows = estimates.approx_active_customers(spark, data_dir).collect()

    num_months = lines.month.max() - lines.month.min() + 1
    assert (
        len(rows)
        == len({row[:3] for row in rows})
        == (len(lines_by_region) + 1) * num_months
    )
    for row in rows:
        group_lines = lines if row.all_regions else lines_by_region[repr(row.region)]
        month = row.order_month.year * 12 + row.order_month.month
        for window_months in (1, 3, 12):
            exact_count = group_lines.customer_id[
                group_lines.month.between(month - window_months + 1, month)
            ].nunique()
            assert (
                abs(row[f"customers_{window_months}m"] - exact_count)
                <= 0.04 * exact_count
            )


def test_approx_percentiles_are_within_tolerance_and_preserve_order_and_ties(
    spark, data_dir
):
    exact = run_sql_as_pandas("percentile_rank", data_dir).set_index("customer_id")

    estimated = (
        estimates.approx_priority_score(spark, data_dir)
        .toPandas()
        .set_index("customer_id")
        .loc[exact.index]
    )

    for measure in ("sales", "profit"):
        values = exact[f"lifetime_{measure}"]
        percentiles = estimated[f"{measure}_percentile"]
        assert (percentiles.isna() == values.isna()).all()
        assert (
            percentiles - exact[f"{measure}_percentile"]
        ).abs().max() <= 0.002 + 1 / values.count()
        range_by_value = percentiles.groupby(values).agg(["min", "max"])
        assert (
            range_by_value["min"] == range_by_value["max"]
        ).all() and range_by_value["min"].is_monotonic_increasing
    terms = estimated[
        ["churn_risk_score", "sales_percentile", "profit_percentile"]
    ].fillna(0)
    expected_score = (
        terms.churn_risk_score * 0.55
        + terms.sales_percentile * 30
        + terms.profit_percentile * 15
    )
    assert (estimated.retention_priority_score == expected_score.round(2)).all()


def test_order_value_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    orders = run_sql_as_pandas("customer_orders", data_dir).dropna(subset="order_sales")
    orders = orders.merge(run_sql_as_pandas("risk_band", data_dir))
    groups = orders.groupby(
        ["churn_risk_band", orders.order_date.map(lambda day: day.year)]
    ).order_sales

    rows = estimates.approx_order_value_quantiles(spark, data_dir).collect()

    assert len(rows) == len(groups)
    for band, year, count, *quantiles in rows:
        values = groups.get_group((band, year))
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.25, 0.5, 0.9, 0.99), quantiles):
            num_below = (values < value).sum()
            num_at_or_below = (values <= value).sum()
            assert num_below < num_at_or_below
            assert (
                num_below <= (probability + 0.005) * count + 1
                and num_at_or_below >= (probability - 0.005) * count - 1
            )


def test_sampled_kpis_are_within_sampling_error_and_independent_of_row_order(
    spark, medium_dir
):
    population = run_sql_as_pandas("churn_flag", medium_dir)
    population_metrics = [
        100 * population.churn_flag,
        population.churn_risk_score,
        population.days_since_last_order,
    ]

    sampled_rows = estimates.sampled_kpi_preview(spark, medium_dir).collect()
    repartitioned_rows = operators.estimate_kpis_from_sample(
        read_lines(spark, medium_dir).repartition(7)
    ).collect()
    full_rows = estimates.sampled_kpi_preview(spark, medium_dir, fraction=1.0).collect()

    for row, repartitioned_row, full_row, values in zip(
        sampled_rows, repartitioned_rows, full_rows, population_metrics, strict=True
    ):
        assert abs(row.sample_customers - len(values) / 10) <= 1.5 * math.sqrt(
            len(values)
        )
        assert abs(row.estimate - values.mean()) <= 4 * row.standard_error
        assert row[:3] == repartitioned_row[:3]
        assert full_row[1:] == pytest.approx((len(values), values.mean(), values.sem()))


def test_estimates_handle_empty_input(spark, empty_dir):
    assert estimates.approx_active_customers(spark, empty_dir).collect() == []
    assert estimates.approx_priority_score(spark, empty_dir).collect() == []
    assert estimates.approx_order_value_quantiles(spark, empty_dir).collect() == []
    assert [
        row[1:] for row in estimates.sampled_kpi_preview(spark, empty_dir).collect()
    ] == [(0, None, None)] * 3
