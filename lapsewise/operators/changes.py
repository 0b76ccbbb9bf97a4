"""Order change data capture (CDC): validate events, keep the latest per order and apply them to order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.columns import case_when, alias_columns
from lapsewise.functions.rounding import EXACT_MONEY_TYPE
from lapsewise.schemas import LINE_COLUMNS

VALID = "valid"
LATE_AFTER_HOURS = 24

# The first matching condition sets the status. Cancellations carry no order fields, so they skip those checks.
_STATUS_CONDITIONS = (
    ("order_id IS NULL", "missing_order_id"),
    ("event_time IS NULL", "missing_event_time"),
    (
        "change_type IS NULL OR change_type NOT IN ('placed', 'amended', 'cancelled')",
        "unknown_change_type",
    ),
    ("change_type = 'cancelled'", VALID),
    ("customer_id IS NULL", "missing_customer_id"),
    ("order_date IS NULL", "missing_order_date"),
    ("coalesce(array_size(line_amounts), 0) = 0", "no_lines"),
)


def event_validation_status() -> Column:
    """Return a column with the event's first validation error, or 'valid' if there is none."""
    return case_when(
        [(F.expr(condition), status) for condition, status in _STATUS_CONDITIONS], VALID
    )


def sum_event_amount(amount_field: str) -> Column:
    """Compute the exact sum of ``sales`` or ``profit`` over an event's lines, treating nulls as 0."""
    zero_sql = f"CAST(0 AS {EXACT_MONEY_TYPE})"
    sum_sql = f"aggregate(line_amounts, {zero_sql}, (total, line) -> total + coalesce(line.{amount_field}, 0))"
    return F.expr(f"coalesce({sum_sql}, {zero_sql})")


def with_event_checks(events: DataFrame) -> DataFrame:
    """Add each event's validation status, line count, sales, and whether it was sent late."""
    delay_micros = "unix_micros(sent_at) - unix_micros(event_time)"
    return events.select(
        "*",
        *alias_columns(
            status=event_validation_status(),
            line_count="bigint(coalesce(array_size(line_amounts), 0))",
            order_sales=sum_event_amount("sales"),
            is_late=f"{delay_micros} > {LATE_AFTER_HOURS * 3600 * 1_000_000}",
        ),
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the events that pass validation."""
    return events.filter(event_validation_status() == VALID)


def filter_invalid_events(events: DataFrame) -> DataFrame:
    """Return the deduplicated events that fail validation, with their status."""
    return (
        events.withColumn("status", event_validation_status())
        .filter(f"status != '{VALID}'")
        .distinct()
    )


def filter_placed_events(events: DataFrame) -> DataFrame:
    """Return the valid 'placed' events, including duplicates."""
    return filter_valid_events(events).filter("change_type = 'placed'")


def get_latest_changes(events: DataFrame) -> DataFrame:
    """Return the latest valid event for each order, breaking ties by highest event id."""
    latest_event = F.max_by(
        F.struct(*events.columns), F.struct("event_time", "event_id")
    )
    return (
        filter_valid_events(events)
        .groupBy("order_id")
        .agg(latest_event.alias("winner"))
        .select("winner.*")
    )


def filter_newer_changes(changes: DataFrame, applied_changes: DataFrame) -> DataFrame:
    """Keep changes that are newer than their order's entry in ``applied_changes``, or have no entry."""
    applied_versions = applied_changes.selectExpr(
        "order_id", "struct(event_time, event_id) AS applied_event"
    )
    joined = changes.join(applied_versions, "order_id", "left")
    return joined.filter(
        "applied_event IS NULL OR struct(event_time, event_id) > applied_event"
    ).select(*changes.columns)


def extract_upsert_lines(changes: DataFrame) -> DataFrame:
    """Explode the latest changes into order lines to upsert, excluding cancellations."""
    exploded = changes.filter("change_type != 'cancelled'").selectExpr(
        "*", "explode(line_amounts) AS line"
    )
    return exploded.selectExpr("*", "line.sales", "line.profit").selectExpr(
        *LINE_COLUMNS
    )


def apply_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert or delete whole orders in ``lines``. ``changes`` is read twice and should be materialized."""
    unchanged_lines = lines.join(changes.select("order_id"), "order_id", "anti")
    return unchanged_lines.selectExpr(*LINE_COLUMNS).union(
        extract_upsert_lines(changes)
    )
