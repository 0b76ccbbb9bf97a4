"""Point-in-time customer features for the models."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from lapsewise import policy
from lapsewise.operators.customers import get_date_range
from lapsewise.operators.timeline import (
    CUMULATIVE_WINDOW,
    period_total,
    score_probes,
    build_timeline_for_dates,
)
from lapsewise.sources.storage import materialize

# Timeline window aggregates that the behaviour features need in addition to those of the risk score.
HISTORY_WINDOWS = {
    "order_days": f"count(order_date) {CUMULATIVE_WINDOW}",
    "order_days_in_quarter": period_total(policy.LAST_PERIOD, "nvl2(order_date, 1, 0)"),
    "order_days_in_year": period_total(policy.LAST_YEAR, "nvl2(order_date, 1, 0)"),
}
HISTORY_COLUMNS = ("days_since_last_order", "customer_lifespan_days", *HISTORY_WINDOWS)

# Model features. Recency is encoded as piecewise linear, and counts are capped so that a point-of-sale
# account with daily orders stays within the range of ordinary customers.
BEHAVIOR_FEATURES = {
    "silence_to_90": "least(days_since_last_order, 90) / 90",
    "silence_to_180": "least(greatest(days_since_last_order - 90, 0), 90) / 90",
    "silence_to_360": "least(greatest(days_since_last_order - 180, 0), 180) / 180",
    "silence_to_720": "least(greatest(days_since_last_order - 360, 0), 360) / 360",
    "missed_orders": "ln(1 + least(days_since_last_order * order_days / (customer_lifespan_days + 90), 30))",
    "bought_once": "if(order_days = 1, 1, 0)",
    "log_order_days": "ln(least(order_days, 150))",
    "log_days_in_quarter": "ln(1 + least(order_days_in_quarter, 15))",
    "log_days_in_year": "ln(1 + least(order_days_in_year, 60))",
    "log_tenure": "ln(1 + least(customer_lifespan_days + days_since_last_order, 1080) / 90)",
}

# Quarterly training dates sample all seasons evenly.
DAYS_BETWEEN_TRAINING_DATES = 91


def get_cutoff_date(lines: DataFrame, days_before: int = 0) -> date:
    """Return the latest order date minus ``days_before`` days, or an arbitrary date if ``lines`` is empty."""
    date_range = get_date_range(lines)
    return (date_range[1] if date_range else date(2000, 1, 1)) - timedelta(days_before)


def training_dates(start_date: date, cutoff: date, horizon_days: int) -> list[date]:
    """Return training dates back to ``start_date`` whose ``horizon_days`` label window ends by ``cutoff``."""
    day_offsets = range(
        horizon_days, (cutoff - start_date).days + 1, DAYS_BETWEEN_TRAINING_DATES
    )
    return [cutoff - timedelta(offset) for offset in day_offsets]


def split_by_time(
    lines: DataFrame,
    cutoff: date,
    horizon_days: int,
    risk_columns: Sequence[str],
    **window_exprs: str,
) -> tuple[DataFrame, DataFrame]:
    """Return training examples whose label windows end by ``cutoff``, and a snapshot of all customers as of that date.

    Examples span the full history. Both outputs come from one pass over ``lines`` and contain ``HISTORY_COLUMNS``,
    ``risk_columns`` and the additional ``window_exprs``. Label windows must not look ahead more than ``horizon_days``.
    """
    start_date, _ = get_date_range(lines) or (cutoff, cutoff)
    timeline = build_timeline_for_dates(
        lines, [*training_dates(start_date, cutoff, horizon_days), cutoff]
    )
    scored = score_probes(timeline, **HISTORY_WINDOWS, **window_exprs)
    examples = materialize(
        scored.selectExpr(
            "customer_id",
            "analysis_date",
            *HISTORY_COLUMNS,
            *risk_columns,
            *window_exprs,
        )
    )
    return examples.filter(f"analysis_date < DATE '{cutoff}'"), examples.filter(
        f"analysis_date = DATE '{cutoff}'"
    )
