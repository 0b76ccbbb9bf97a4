"""Small helpers for writing column expressions."""

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, wraps
from itertools import zip_longest
from typing import Any, TypeVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

T = TypeVar("T")
ColumnSteps = list[dict[str, Column]]


def alias_columns(**expressions: Column | str) -> list[Column]:
    """Alias each expression with its keyword, for use in ``select`` or ``agg``. Strings are parsed as SQL."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def apply_column_steps(df: DataFrame, *step_lists: ColumnSteps) -> DataFrame:
    """Add or replace columns in order, merging the nth step of every list into one ``withColumns`` call."""
    for steps in zip_longest(*step_lists, fillvalue={}):
        df = df.withColumns(
            {name: column for step in steps for name, column in step.items()}
        )
    return df


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first case whose condition is true. A null condition never matches."""
    (condition, value), *remaining_cases = cases
    case_expr = F.when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def label_by_threshold(value: Column, buckets: Sequence[tuple[Any, Any]]) -> Column:
    """Return the label of the highest threshold that ``value`` meets, given ascending ``(threshold, label)`` buckets.

    Nulls and all values below the second threshold fall into the first bucket.
    """
    (_, default_label), *upper_buckets = buckets
    return case_when(
        [(value >= threshold, label) for threshold, label in reversed(upper_buckets)],
        default_label,
    )


def lookup_threshold_label(value: Column, buckets: Sequence[tuple[int, Any]]) -> Column:
    """Lookup-table variant of :func:`label_by_threshold` for integer thresholds with a large common divisor.

    References ``value`` only once. When a query filters on the label, Spark inlines the definition of ``value`` at
    every reference, so a CASE chain over an expression as large as the risk score would bloat the generated code.
    """
    thresholds, labels = zip(*buckets)
    bin_width = math.gcd(*thresholds)
    lookup = [
        labels[max(bisect_right(thresholds, start) - 1, 0)]
        for start in range(0, thresholds[-1] + 1, bin_width)
    ]
    index = F.least(
        F.greatest(F.call_function("div", value, F.lit(bin_width)), F.lit(0)),
        F.lit(len(lookup) - 1),
    )
    return F.get(F.lit(lookup), index.cast("int"))


def array_literal(values: Iterable[Any], element_type: str) -> Column:
    """Build an array literal in a single JVM call. Values must be numbers, dates or strings that need no escaping."""
    elements = ", ".join(f"'{value}'" for value in values)
    return F.expr(f"CAST(array({elements}) AS array<{element_type}>)")


def descending_sort_key(value: Column, data_type: DataType) -> Column:
    """Return a key that sorts numbers or strings in descending order, for use inside a struct."""
    if isinstance(data_type, IntegralType):
        return F.bitwise_not(value)
    if isinstance(data_type, NumericType):
        return -value
    # The "~" terminator sorts after every hex digit, so a prefix sorts after the longer strings that start with it.
    return F.concat(
        F.translate(F.hex(value), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("~")
    )


def customer_uniform_hash(salt: str, seed: int) -> Column:
    """Hash the customer id, salt and seed to a deterministic, uniformly distributed value in [0, 1)."""
    hash_value = F.xxhash64(F.lit(f"{salt} {seed}"), "customer_id")
    return F.shiftrightunsigned(hash_value, 11) / 2**53


def built_once(build: Callable[[], T]) -> Callable[[], T]:
    """Cache the columns returned by ``build`` for the lifetime of the Spark context.

    Every column operator is a call into the JVM, and the scoring rules make several hundred of them.
    """
    cached_build = lru_cache(maxsize=1)(lambda _context: build())
    return wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))
