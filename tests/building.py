"""Factory helpers for test input rows and DataFrames."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lapsewise.schemas import ORDER_FEED, ORDER_LINES
from lapsewise.sources.storage import create_small_df
from tests.awkward_data import AS_OF_DATE, AS_OF_TIMESTAMP


def to_decimal(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def make_order_line(
    customer: int,
    order: int,
    date_or_age: date | int,
    sales=10,
    profit=1,
    name="Ada",
    city="Town",
) -> tuple:
    """Build an order line row. An integer ``date_or_age`` is the number of days before ``AS_OF_DATE``."""
    order_date = (
        date_or_age
        if isinstance(date_or_age, date)
        else AS_OF_DATE - timedelta(date_or_age)
    )
    return (
        customer,
        name,
        order,
        order_date,
        to_decimal(sales),
        to_decimal(profit),
        "Home",
        "North",
        "East",
        city,
    )


def make_feed_event(
    event_id: int,
    event_type: str,
    hour: int,
    order: int,
    customer=None,
    age=0,
    sales=10,
) -> tuple:
    """Build a feed event for a single-line order, timestamped ``hour`` hours after ``AS_OF_TIMESTAMP``."""
    event_time = AS_OF_TIMESTAMP + timedelta(hours=hour)
    amounts = [{"sales": to_decimal(sales), "profit": to_decimal(1)}]
    payload = (
        customer,
        "Ada",
        AS_OF_DATE - timedelta(age),
        "Home",
        "North",
        "East",
        "Town",
        amounts,
    )
    return (
        event_id,
        event_type,
        event_time,
        event_time,
        order,
        *((None,) * len(payload) if event_type == "cancelled" else payload),
    )


def create_order_lines_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_small_df(spark, rows, ORDER_LINES)


def create_order_feed_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_small_df(spark, rows, ORDER_FEED)
