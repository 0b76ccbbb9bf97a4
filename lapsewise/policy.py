"""Retention policy: all thresholds, weights and labels used by the churn rules."""

from decimal import Decimal
from typing import NamedTuple


class Period(NamedTuple):
    """A lookback window with inclusive bounds, in days before the analysis date."""

    name: str
    youngest: int
    oldest: int


class Status(NamedTuple):
    """An inactivity status that starts at ``min_days`` since the last order and adds ``points`` to the risk score."""

    name: str
    min_days: int
    points: int


class Band(NamedTuple):
    """A risk band that starts at ``min_score``, with its recommended retention action."""

    name: str
    min_score: int
    action: str


# Lookback windows for comparing recent purchase activity.
LAST_PERIOD = Period("last_90_days", 0, 90)
PREVIOUS_PERIOD = Period("previous_90_days", 91, 180)
LAST_YEAR = Period("last_12_months", 0, 365)
PERIODS = (LAST_PERIOD, PREVIOUS_PERIOD, LAST_YEAR)

# Expected reorder interval: a multiple of the customer's mean order gap, with a floor and a default for new customers.
DEFAULT_GAP_DAYS = 90
REORDER_GAP_FACTOR = Decimal("1.5")
MIN_REORDER_DAYS = 30

# Frequency segments as (minimum order count, label) pairs.
FREQUENCY_SEGMENTS = (
    (0, "Unknown"),
    (1, "One-Time Customer"),
    (2, "Repeat Customer"),
    (6, "Loyal Customer"),
)

# Trend labels and their thresholds on last-period sales as a percentage of previous-period sales.
RECENTLY_INACTIVE = "Recently Inactive"
SHARP_DECLINE = "Sharp Decline"
DECLINING = "Declining"
GROWING = "Growing"
NEW_OR_REACTIVATED = "New or Reactivated"
STABLE = "Stable"
DECLINING_TRENDS = (SHARP_DECLINE, DECLINING, RECENTLY_INACTIVE)
SHARP_DECLINE_MAX_PCT = 50
DECLINING_MAX_PCT = 80
GROWING_MIN_PCT = 120

# Inactivity statuses, in ascending order of days since the last order.
ACTIVE = Status("Active", 0, 0)
WATCH = Status("Watch", 31, 10)
AT_RISK = Status("At Risk", 61, 20)
INACTIVE = Status("Inactive", 91, 30)
CHURNED = Status("Churned", 181, 40)
STATUSES = (ACTIVE, WATCH, AT_RISK, INACTIVE, CHURNED)

# Points for the other five risk score components.
RATIO_POINTS = (
    (Decimal("0.00"), 0),
    (Decimal("1.00"), 10),
    (Decimal("1.50"), 15),
    (Decimal("2.00"), 25),
)
TREND_POINTS = {SHARP_DECLINE: 20, DECLINING: 15, RECENTLY_INACTIVE: 15}
NO_RECENT_ORDERS_POINTS = 10
ONE_TIME_POINTS = 10
LOSS_POINTS = 5

# Risk bands, from lowest to highest risk.
HEALTHY = Band("Healthy", 0, "Maintain relationship")
LOW_RISK = Band("Low Risk", 20, "Light-touch nurture")
MEDIUM_RISK = Band("Medium Risk", 40, "Monitor and re-engage")
HIGH_RISK = Band("High Risk", 60, "Targeted retention offer")
CRITICAL_RISK = Band("Critical Risk", 80, "Immediate win-back outreach")
BANDS = (HEALTHY, LOW_RISK, MEDIUM_RISK, HIGH_RISK, CRITICAL_RISK)
HIGH_RISK_BANDS = (HIGH_RISK.name, CRITICAL_RISK.name)

# A customer is reactivated when two successive active months start more than this many days apart.
REACTIVATION_DAYS = 90

# Outreach priority: weights for the risk score and the sales and profit percentiles, and each group's starting rank.
PRIORITY_RISK_WEIGHT = 0.55
PRIORITY_SALES_WEIGHT = 30.0
PRIORITY_PROFIT_WEIGHT = 15.0
PRIORITY_GROUPS = ((1, "Top 25"), (26, "Next 50"), (76, "Long Tail"))

# A customer with no orders in this many days after a cutoff date counts as lapsed.
LAPSE_DAYS = CHURNED.min_days - 1

# Campaign experiment arms and the default response window.
TREATED = "treated"
CONTROL = "control"
DEFAULT_RESPONSE_DAYS = 30

# Outreach budget per customer in the customer base, used when no budget is specified.
BUDGET_PER_CUSTOMER = Decimal("0.25")
