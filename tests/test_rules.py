"""Boundary tests for the business rules, with hand-calculated results for customers exactly at the policy thresholds."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

import lapsewise
from lapsewise.functions import rules
from lapsewise.functions.columns import lookup_threshold_label, label_by_threshold
from lapsewise.functions.dates import month_ends
from lapsewise.plans.dashboard import star_schema_kpis
from lapsewise.sources.storage import create_small_df
from tests.building import make_order_line, create_order_lines_df

# (customer ID, order age in days, line count, sales per line, profit per line)
BOUNDARY_ORDERS = [
    (1, 400, 1, 10, 1),
    (1, 366, 1, 10, 1),
    (1, 365, 1, 10, 1),
    (1, 100, 1, 100, 10),
    (1, 40, 1, 60, 6),
    (1, 0, 1, 60, 6),
    (2, 180, 2, 25, 2.5),
    (3, 181, 1, 40, 4),
    (4, 190, 3, 10, 1),
    (4, 90, 2, 15, 2),
    (5, 91, 2, 50, 5),
    (5, 60, 1, 50, -5),
    (6, 120, 1, 100, -10),
    (6, 31, 1, 80, 10),
    (7, 150, 1, 100, 10),
    (7, 30, 1, 100, 10),
    (8, 700, 1, 100, 10),
    (8, 200, 1, 100, 10),
    (9, 61, 1, 0, 0),
]


@pytest.fixture(scope="module")
def boundary_lines(spark):
    rows = [
        make_order_line(
            customer_id,
            order_id,
            date(2020, 12, 31) - timedelta(age_days),
            sales,
            profit,
        )
        for order_id, (customer_id, age_days, line_count, sales, profit) in enumerate(
            BOUNDARY_ORDERS
        )
        for _ in range(line_count)
    ]
    return create_order_lines_df(spark, rows)


def format_rows(rows) -> list[str]:
    return [", ".join(map(str, row)) for row in rows]


def test_scores_and_priorities_at_thresholds(boundary_lines):
    ranked = lapsewise.priority_rank(lapsewise.customer_detail(boundary_lines)).select(
        "customer_id",
        "expected_reorder_days",
        "inactivity_ratio",
        "behavior_trend",
        "churn_risk_score",
        "churn_risk_band",
        "inactivity_status",
        "churn_flag",
        "retention_priority_score",
        "retention_priority_rank",
    )

    assert format_rows(ranked.collect()) == [
        "2, 90, 2.00, Recently Inactive, 90, Critical Risk, Inactive, 1, 67.0, 1",
        "8, 750, 0.27, Stable, 50, Medium Risk, Churned, 1, 65.0, 2",
        "3, 90, 2.01, Stable, 85, Critical Risk, Churned, 1, 58.42, 3",
        "5, 30, 2.00, Sharp Decline, 60, High Risk, Watch, 1, 57.17, 4",
        "4, 38, 2.37, New or Reactivated, 45, Medium Risk, At Risk, 0, 48.08, 5",
        "1, 120, 0.00, Growing, 0, Healthy, Active, 0, 45.0, 6",
        "7, 180, 0.17, Stable, 0, Healthy, Active, 0, 37.5, 7",
        "6, 134, 0.23, Declining, 25, Low Risk, Watch, 0, 36.25, 8",
        "9, 90, 0.68, Stable, 30, Low Risk, At Risk, 0, 22.33, 9",
    ]


def test_kpis_count_churn_by_flag_not_inactivity_status(boundary_lines):
    kpis = lapsewise.kpi_summary(lapsewise.risk_indicators(boundary_lines))

    assert format_rows(kpis.collect()) == [
        "9, 2, 4, 3, 3, 4, 44.44, 1130.00, 240.00, 21.24, 92.56, 42.78"
    ]


def test_retention_matrix_has_columns_only_for_observed_periods(boundary_lines):
    matrix = lapsewise.retention_matrix(lapsewise.monthly_retention(boundary_lines))

    assert matrix.columns == [
        "cohort_month",
        *(f"month_{n}" for n in (0, 1, 2, 4, 10, 12, 13, 17)),
    ]
    rows = matrix.collect()
    assert [row.cohort_month for row in rows] == sorted(
        row.cohort_month for row in rows
    )
    assert (len(rows), rows[-1].month_1, rows[-1].month_2) == (7, 50, None)


def test_trend_thresholds_are_not_rounded_to_cents(spark):
    rows = [
        make_order_line(1, 1, 100, "100.01"),
        make_order_line(1, 2, 0, "50.01"),
        make_order_line(2, 3, 100, "100.01"),
        make_order_line(2, 4, 0, "120.01"),
    ]

    trends = lapsewise.behavior_trend(create_order_lines_df(spark, rows)).select(
        "customer_id", "behavior_trend"
    )

    assert dict(trends.collect()) == {1: "Declining", 2: "Stable"}


def test_reactivation_gap_is_measured_in_days_not_months(spark):
    month_pairs = [
        ((2015, 1), (2015, 4)),
        ((2016, 2), (2016, 5)),
        ((2016, 1), (2016, 4)),
        ((2015, 3), (2015, 6)),
    ]
    rows = [
        make_order_line(customer, customer, date(*month, 15))
        for customer, months in enumerate(month_pairs)
        for month in months
    ]

    reactivation_months = lapsewise.monthly_kpis(
        create_order_lines_df(spark, rows)
    ).filter("reactivated_customers = 1")

    assert sorted(row.order_month for row in reactivation_months.collect()) == [
        date(2015, 6, 1),
        date(2016, 4, 1),
    ]


def test_point_in_time_scores_ignore_future_lines(spark, boundary_lines):
    as_of_date = date(2020, 11, 15)
    modified_lines = boundary_lines.filter(F.col("order_date") <= as_of_date).union(
        create_order_lines_df(
            spark,
            [make_order_line(4, 99, as_of_date + timedelta(1), 500, name="Renamed")],
        )
    )

    before, after = (
        sorted(lapsewise.risk_indicators(lines, as_of_date).collect())
        for lines in (boundary_lines, modified_lines)
    )

    assert before == after
    assert {row.analysis_date for row in after} == {as_of_date}


def test_star_schema_kpis_match_independently_calculated_values(spark, medium_dir):
    assert format_rows(star_schema_kpis(spark, medium_dir).collect()) == [
        "1500, 182, 289, 1029, 998, 1003, 66.87, 3024008727.94, 1957274068.66, 64.72, 243.32, 54.13"
    ]


def test_priority_groups_change_after_ranks_25_and_75(spark):
    ranks = create_small_df(spark, [(25,), (26,), (75,), (76,)], "rank int")

    groups = ranks.select(rules.priority_group(F.col("rank")))

    assert format_rows(groups.collect()) == [
        "Top 25",
        "Next 50",
        "Next 50",
        "Long Tail",
    ]


@pytest.mark.parametrize("thresholds", [(0, 20, 40), (0, 100, 150, 200), (5, 15, 17)])
def test_threshold_lookup_matches_chained_comparisons(spark, thresholds):
    threshold_labels = [(threshold, f"from {threshold}") for threshold in thresholds]
    values = create_small_df(
        spark, [(None,), *((n,) for n in range(-30, 260))], "n int"
    )

    labels = values.select(
        lookup_threshold_label(F.col("n"), threshold_labels),
        label_by_threshold(F.col("n"), threshold_labels),
    )

    assert all(actual == expected for actual, expected in labels.collect())


def test_month_ends_includes_end_date_exactly_once():
    assert month_ends(date(2023, 12, 31), date(2024, 3, 5)) == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2024, 3, 5),
    ]
    assert month_ends(date(2024, 2, 1), date(2024, 2, 29)) == [date(2024, 2, 29)]
