"""Parse and validate raw text into typed order lines, and report on data quality."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.columns import (
    ColumnSteps,
    case_when,
    alias_columns,
    apply_column_steps,
)
from lapsewise.functions.parsing import PARSERS, trim_whitespace, trim_to_null
from lapsewise.operators.customers import get_latest_profiles
from lapsewise.operators.skew import (
    LINE_SALT_EXPRS,
    ROWS_PER_SLICE,
    find_heavy_keys,
    lookup_join,
    salted_join,
)
from lapsewise.schemas import LINE_COLUMNS, REQUIRED_COLUMNS
from lapsewise.sources.storage import materialize


class CleanedOrders(NamedTuple):
    """Clean and rejected rows, which together account for every input row."""

    clean: DataFrame
    rejected: DataFrame


def _validation_steps(parsers: Mapping[str, Callable[[Column], Column]]) -> ColumnSteps:
    trimmed = {name: F.col(f"trimmed_{name}") for name in LINE_COLUMNS}
    parsed = {name: F.col(f"parsed_{name}") for name in parsers}
    reject_rules = []
    for name in parsers:
        if name in REQUIRED_COLUMNS:
            reject_rules.append((trimmed[name].isNull(), f"missing_{name}"))
        reject_rules.append(
            (trimmed[name].isNotNull() & parsed[name].isNull(), f"invalid_{name}")
        )
    typed_line = F.struct(
        *(parsed.get(name, trimmed[name]).alias(name) for name in LINE_COLUMNS)
    )
    return [
        {f"trimmed_{name}": trim_to_null(name) for name in LINE_COLUMNS},
        {f"parsed_{name}": parse(trimmed[name]) for name, parse in parsers.items()},
        {"reject_reason": case_when(reject_rules)},
        {
            "accepted": F.when(F.isnull("reject_reason"), typed_line),
            "received": F.when(F.isnotnull("reject_reason"), F.struct(*LINE_COLUMNS)),
        },
    ]


def validate_orders(
    raw: DataFrame, parsers: Mapping[str, Callable[[Column], Column]] = PARSERS
) -> DataFrame:
    """Validate raw rows in a single pass. Columns other than the ten order fields pass through.

    Valid rows have their typed line in ``accepted``. Invalid rows have a ``reject_reason`` naming the first
    column that failed validation, and their original text in ``received``.
    """
    passthrough_columns = [name for name in raw.columns if name not in LINE_COLUMNS]
    return apply_column_steps(raw, _validation_steps(parsers)).select(
        *passthrough_columns, "accepted", "received", "reject_reason"
    )


def accepted_lines(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid, typed lines from the output of :func:`validate_orders`."""
    return validated.filter("reject_reason IS NULL").select(
        *extra_columns, "accepted.*"
    )


def rejected_lines(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rows rejected by :func:`validate_orders`, with their original text and reject reason."""
    return validated.filter("reject_reason IS NOT NULL").select(
        *extra_columns, "received.*", "reject_reason"
    )


def with_latest_names(lines: DataFrame) -> DataFrame:
    """Set each line's customer name to the customer's latest name. ``lines`` should be materialized."""
    latest_names = get_latest_profiles(lines).select("customer_id", "customer_name")
    heavy_keys = find_heavy_keys(lines, ["customer_id"])
    updated_lines = salted_join(
        lines.drop("customer_name"),
        latest_names,
        ["customer_id"],
        heavy_keys,
        LINE_SALT_EXPRS,
    )
    return updated_lines.select(*lines.columns)


def clean_orders(raw: DataFrame) -> CleanedOrders:
    """Split raw rows into clean and rejected lines. Duplicate rows are real purchases and are kept."""
    validated = materialize(validate_orders(raw))
    return CleanedOrders(
        with_latest_names(accepted_lines(validated)), rejected_lines(validated)
    )


def profile_raw_columns(raw: DataFrame) -> DataFrame:
    """Count the null, blank, padded, unparseable and distinct values in each raw column.

    Values are grouped first, so each distinct value is validated only once.
    """
    unpivoted = raw.unpivot([], list(LINE_COLUMNS), "column_name", "value").withColumn(
        "text", trim_whitespace("value")
    )
    value_counts = unpivoted.groupBy("column_name", "text").agg(
        *alias_columns(
            cells="count(*)",
            padded="count_if(text != value)",
            longest="max(length(value))",
        )
    )
    is_unparseable = case_when(
        [
            (F.col("column_name") == name, parse(F.col("text")).isNull())
            for name, parse in PARSERS.items()
        ]
    )
    count_exprs = {
        "row_count": "sum(cells)",
        "null_count": "sum(cells) FILTER (WHERE text IS NULL)",
        "blank_count": "sum(cells) FILTER (WHERE text = '')",
        "padded_count": "sum(padded) FILTER (WHERE text != '')",
        "invalid_count": "sum(cells) FILTER (WHERE text != '' AND unreadable)",
        "distinct_count": "count_if(text != '')",
    }
    profile = (
        value_counts.withColumn("unreadable", is_unparseable)
        .groupBy("column_name")
        .agg(*alias_columns(**count_exprs, max_length="max(longest)"))
    )
    all_columns = raw.sparkSession.tvf.explode(F.lit(list(LINE_COLUMNS))).toDF(
        "column_name"
    )
    return all_columns.join(profile, "column_name", "left").fillna(0, list(count_exprs))


def order_line_conflicts(lines: DataFrame) -> DataFrame:
    """Find customers with multiple names, and orders with multiple customers or dates.

    Comparing min and max detects order conflicts without a distinct count, so exact counts are
    computed only for the few conflicting orders.
    """
    summary_aggregates = alias_columns(
        line_count="count(*)",
        first_order_date="min(order_date)",
        last_order_date="max(order_date)",
    )
    summary_columns = ("line_count", "first_order_date", "last_order_date")

    name_counts = lines.groupBy("customer_id").agg(
        *alias_columns(variants="count(DISTINCT customer_name)"), *summary_aggregates
    )
    name_conflicts = name_counts.selectExpr(
        "'customer_names' AS conflict",
        "customer_id AS subject_id",
        "variants",
        *summary_columns,
    )

    has_conflict_sql = (
        "min(customer_id) != max(customer_id) OR min(order_date) != max(order_date)"
    )
    order_summaries = lines.groupBy("order_id").agg(
        *alias_columns(differs=has_conflict_sql), *summary_aggregates
    )
    conflicting_or_large_orders = materialize(
        order_summaries.filter(f"differs OR line_count > {ROWS_PER_SLICE}")
    )
    heavy_keys = find_heavy_keys(
        conflicting_or_large_orders, ["order_id"], weight="line_count"
    )
    order_distinct_counts = (
        lookup_join(
            lines,
            conflicting_or_large_orders.filter("differs"),
            "order_id",
            LINE_SALT_EXPRS,
            heavy_keys,
        )
        .groupBy("order_id", *summary_columns)
        .agg(
            *alias_columns(
                order_customers="count(DISTINCT customer_id)",
                order_dates="count(DISTINCT order_date)",
            )
        )
        .withColumnRenamed("order_id", "subject_id")
    )
    order_conflicts = order_distinct_counts.unpivot(
        ["subject_id", *summary_columns], None, "conflict", "variants"
    )
    return name_conflicts.unionByName(order_conflicts).filter("variants > 1")
