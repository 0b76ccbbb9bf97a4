"""Boundary-case tests for metric definitions, using small inputs and hand-calculated expected results."""

import math
from datetime import date, timedelta

import pytest

from lapsewise.operators.drift import compute_feature_drift
from lapsewise.plans.catalog import JOBS
from lapsewise.sources.storage import create_small_df
from tests.awkward_data import AS_OF_DATE, AS_OF_TIMESTAMP, write_data_dir
from tests.building import make_order_line, to_decimal
from tests.comparing import assert_same_rows


def days_ago(days: int) -> date:
    return AS_OF_DATE - timedelta(days)


def make_contact(
    contact_id: int,
    campaign_id: int,
    customer_id: int,
    age_days: int,
    arm: str = "treated",
    cost=None,
) -> tuple:
    return (
        contact_id,
        campaign_id,
        customer_id,
        AS_OF_TIMESTAMP - timedelta(age_days),
        arm,
        to_decimal(cost),
    )


# Customers 1-5 enter a campaign with a 10-day response window 20 days before the as-of date. That is 5, 6, 7, 5 and
# 9 days after their only prior order, so all have a risk score of 10. Customer 1 orders on the last day of the
# window, customer 2 one day after it closes and customer 3 on its first day. Customer 6 has no order history and
# a window that is still open. A second campaign contacts customer 2 the day before their order.
CAMPAIGN_TABLES = {
    "campaigns": [
        (1, "Spring", "offer", None, None, 10),
        (2, "Nudge", "nudge", None, None, None),
    ],
    "campaign_contacts": [
        *[make_contact(1, 1, 1, 20, cost=1)] * 2,
        make_contact(2, 1, 2, 20, cost=1),
        make_contact(3, 1, 3, 20, cost=1),
        make_contact(4, 1, 4, 20, "control"),
        make_contact(5, 1, 5, 20, "control"),
        make_contact(6, 1, 6, 9),
        make_contact(7, 1, 1, 15, cost=3),
        make_contact(8, 2, 2, 10),
    ],
    "order_lines": [
        *(
            make_order_line(customer_id, customer_id, age_days)
            for customer_id, age_days in enumerate((25, 26, 27, 25, 29), start=1)
        ),
        make_order_line(1, 11, 10, sales=100, profit=29),
        make_order_line(2, 12, 9, profit=5),
        make_order_line(3, 13, 19, sales=40, profit=17),
        make_order_line(9, 19, 0, profit=0),
    ],
}

# Customers 1-4 have identical histories when customer 1 is contacted. Customer 3 is treated by another campaign
# 70 days into the 90-day window, so is not an eligible control. Of the matched controls (2 and 4), one converts.
NO_CONTROL_GROUP_TABLES = {
    "campaigns": [(1, "Long", "offer", None, None, 90)],
    "campaign_contacts": [make_contact(1, 1, 1, 100), make_contact(2, 99, 3, 30)],
    "order_lines": [
        *(make_order_line(n, n, 105) for n in (1, 2, 3, 4)),
        *(make_order_line(n, 10 + n, 20) for n in (1, 2, 3)),
        make_order_line(9, 9, 0),
    ],
}

# Customer 1 has gaps of 180, 181 and 89 days between orders, then is inactive for 150 days. Customer 2 reorders
# after 400 days, then is inactive for another 181. Customer 3's order sets the analysis date.
LAPSE_TABLES = {
    "order_lines": [
        *(
            make_order_line(1, order_id, age_days)
            for order_id, age_days in enumerate((600, 420, 239, 150))
        ),
        make_order_line(2, 5, 581),
        make_order_line(2, 6, 181, sales=None),
        make_order_line(3, 7, 0),
    ]
}

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
MONTHLY_SALES_TABLES = {
    "order_lines": [
        *(
            make_order_line(1, order_id, order_date, sales)
            for order_id, (order_date, sales) in enumerate(
                [(JANUARY, 10), (FEBRUARY, 25), (MARCH, 5)]
            )
        ),
        make_order_line(2, 4, JANUARY, 7),
        make_order_line(2, 5, MARCH, 3),
    ]
}

# Both customers score 10 on 31 January. On 29 February, customer 1 has been inactive for 59 days and scores 20,
# while customer 2 reorders. So half of the Healthy band stays Healthy each month, and no transitions out of
# Low Risk have been observed.
BAND_TRANSITION_TABLES = {
    "order_lines": [
        make_order_line(1, 1, date(2024, 1, 1)),
        make_order_line(2, 2, date(2024, 1, 31)),
        make_order_line(2, 3, date(2024, 2, 29)),
    ]
}
PROJECTIONS_BY_BAND = {
    "Healthy": lambda healthy_share: (healthy_share, 20 * healthy_share),
    "Low Risk": lambda healthy_share: (2 - healthy_share, 30 - 20 * healthy_share),
}

EXAMPLES = {
    "campaign_responses": (
        CAMPAIGN_TABLES,
        [
            (1, 1, "treated", days_ago(20), True, 4, 1, 100, 29),
            (1, 2, "treated", days_ago(20), True, 1, 0, 0, 0),
            (1, 3, "treated", days_ago(20), True, 1, 1, 40, 17),
            (1, 4, "control", days_ago(20), True, 0, 0, 0, 0),
            (1, 5, "control", days_ago(20), True, 0, 0, 0, 0),
            (1, 6, "treated", days_ago(9), False, 0, 0, 0, 0),
            (2, 2, "treated", days_ago(10), False, 0, 1, 10, 5),
        ],
    ),
    "campaign_effect": (
        CAMPAIGN_TABLES,
        [
            (
                1,
                "Spring",
                3,
                2,
                2,
                0,
                to_decimal("66.67"),
                100 * math.sqrt(2 / 27),
                29 + 17 - 6,
            ),
            (2, "Nudge", 0, 0, 0, 0, None, None, None),
        ],
    ),
    "campaign_lift_by_band": (
        CAMPAIGN_TABLES,
        [("offer", "Healthy", 3, 2, 2, 0, to_decimal("66.67"))],
    ),
    "campaign_attribution": (
        CAMPAIGN_TABLES,
        [
            (1, 11, days_ago(10), 100, 7, 1, 5),
            (2, 12, days_ago(9), 10, 8, 2, 1),
            (3, 13, days_ago(19), 40, 3, 1, 1),
        ],
    ),
    "campaign_balance": (
        CAMPAIGN_TABLES,
        [
            (1, "churn_risk_score", 3, 2, 10.0, 10.0, None),
            (1, "days_since_last_order", 3, 2, 6.0, 7.0, -1 / math.sqrt(1 / 3 + 8 / 2)),
        ],
    ),
    # Each contact costs 2. Customers with mean profits of 15 and 9 are profitable to contact; a mean profit of 3
    # nets only 0.0001. With six customers, the budget is 1.50.
    "outreach_budget_plan": (
        CAMPAIGN_TABLES,
        [
            (
                1,
                "Healthy",
                "offer",
                2,
                to_decimal("8.0005"),
                to_decimal("4.0003"),
                2,
                False,
            ),
            (
                2,
                "Healthy",
                "offer",
                2,
                to_decimal("0.0001"),
                to_decimal("0.0001"),
                6,
                False,
            ),
            (
                3,
                "Healthy",
                "offer",
                2,
                to_decimal("4.0003"),
                to_decimal("2.0002"),
                4,
                False,
            ),
        ],
    ),
    "matched_campaign_effect": (
        NO_CONTROL_GROUP_TABLES,
        [
            (
                1,
                "Long",
                days_ago(100),
                1,
                1,
                2,
                100.0,
                50.0,
                50.0,
                100 * math.sqrt(1 / 8),
            )
        ],
    ),
    "lapse_spells": (
        LAPSE_TABLES,
        [
            (1, 1, days_ago(420), days_ago(239), days_ago(239), 181, 20),
            (2, 1, days_ago(581), days_ago(400), days_ago(181), 400, 0),
            (2, 2, days_ago(181), days_ago(0), None, 181, None),
        ],
    ),
    "winback_durability": (LAPSE_TABLES, [(181, 1, 1, 100), (361, 1, 0, 0)]),
    "reorder_survival": (
        LAPSE_TABLES,
        [
            ("Home", 89, 6, 1, 5 / 6),
            ("Home", 180, 4, 1, 5 / 8),
            ("Home", 181, 3, 1, 5 / 12),
            ("Home", 400, 1, 1, 0.0),
        ],
    ),
    # A one-time customer scores 40 on day 90, and 30 + 10 + 15 + 10 + 10 on day 91.
    "churn_countdown": (
        {
            "order_lines": [
                make_order_line(1, 1, 0),
                make_order_line(2, 2, 90),
                make_order_line(3, 3, 91),
            ]
        },
        [(1, 10, 0, 91, days_ago(-91), 75), (2, 40, 90, 1, days_ago(-1), 75)],
    ),
    "monthly_revenue_bridge": (
        MONTHLY_SALES_TABLES,
        [
            (JANUARY, 0, 17, 0, 0, 0, 0, 17, 0),
            (FEBRUARY, 17, 0, 0, 15, 0, -7, 25, 1),
            (MARCH, 25, 0, 3, 0, -20, 0, 8, 0),
        ],
    ),
    "band_forecast": (
        BAND_TRANSITION_TABLES,
        [
            (
                month,
                band,
                *PROJECTIONS_BY_BAND.get(band, lambda _: (0.0, 0.0))(0.5**month),
            )
            for month in range(13)
            for band in (
                "Healthy",
                "Low Risk",
                "Medium Risk",
                "High Risk",
                "Critical Risk",
            )
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_hand_calculated_result(
    request, side_by_side, spark, tmp_path_factory, name
):
    def check_job(name):
        tables, expected_rows = EXAMPLES[name]
        assert_same_rows(
            JOBS[name](
                spark, write_data_dir(tmp_path_factory.mktemp(name), tables)
            ).collect(),
            expected_rows,
        )

    side_by_side(request.node, check_job)


def test_outreach_budget_limit_is_inclusive(spark, tmp_path):
    plan_df = JOBS["outreach_budget_plan"](
        spark, write_data_dir(tmp_path, CAMPAIGN_TABLES), budget=to_decimal(4)
    )

    assert dict(plan_df.select("customer_id", "funded").collect()) == {
        1: True,
        3: True,
        2: False,
    }


def test_drift_counts_duplicate_bin_edges_and_empty_bins(spark):
    baseline_df, current_df = (
        create_small_df(
            spark, [(value, None) for value in values], "known int, unknown int"
        )
        for values in ([1, 1, 1, 1, 2], [2, 3, 3, None])
    )

    drift_df = compute_feature_drift(baseline_df, current_df, ["known", "unknown"])

    # The bin edges are 1 (eight times) and 2 (once), so the values 1, 2 and 3 fall into bins 0, 8 and 9.
    bin_shares = [
        ((baseline_count + 0.5) / 10, (current_count + 0.5) / 8)
        for baseline_count, current_count in [(4, 0), (1, 1), (0, 2), *[(0, 0)] * 7]
    ]
    expected_psi = sum(
        (current_share - baseline_share) * math.log(current_share / baseline_share)
        for baseline_share, current_share in bin_shares
    )
    assert_same_rows(
        drift_df.collect(),
        [("known", 5, 3, 0.8, expected_psi), ("unknown", 0, 0, None, None)],
    )
