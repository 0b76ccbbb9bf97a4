"""Exact sums of line amounts using integer arithmetic.

Spark sums high-precision decimals as BigDecimal, which takes about half the runtime of a customer aggregation. To
avoid that, each amount is split into whole thousands and a remainder in ten-thousandths, both summed as longs.
Overflow would require 900 billion lines in one group, or 90 million lines of the maximum amount.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

AMOUNT_COLUMNS = ("sales", "profit")
AMOUNT_PART_COLUMNS = tuple(
    f"{amount}_{part}" for amount in AMOUNT_COLUMNS for part in ("thousands", "rest")
)


def with_amount_parts(lines_df: DataFrame) -> DataFrame:
    """Add the ``AMOUNT_PART_COLUMNS`` for sales and profit."""
    part_exprs = []
    for amount in AMOUNT_COLUMNS:
        scaled_amount = f"bigint(CAST({amount} AS decimal(18,4)) * 10000)"
        part_exprs += [
            f"{scaled_amount} div 10000000 AS {amount}_thousands",
            f"{scaled_amount} % 10000000 AS {amount}_rest",
        ]
    return lines_df.selectExpr("*", *part_exprs)


def amount_from_parts_sql(amount: str, sum_sql: Callable[[str], str]) -> str:
    """Build SQL for the decimal sum of an amount. ``sum_sql`` maps a part column to the SQL that sums it."""
    return f"(({sum_sql(f'{amount}_thousands')}) * 1000BD + ({sum_sql(f'{amount}_rest')}) * 0.0001BD)"


def amount_sum_sql(amount: str, clause: str = "") -> str:
    """Build SQL equivalent to ``sum(amount) clause`` from the part columns. ``clause`` is a FILTER or OVER clause."""
    return amount_from_parts_sql(amount, lambda part: f"sum({part}) {clause}")
