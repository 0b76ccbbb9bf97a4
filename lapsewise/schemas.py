"""Schema definitions for the input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT_TYPE = DecimalType(18, 4)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


ORDER_LINES = _struct(
    customer_id=LongType(),
    customer_name=StringType(),
    order_id=LongType(),
    order_date=DateType(),
    sales=AMOUNT_TYPE,
    profit=AMOUNT_TYPE,
    segment=StringType(),
    region=StringType(),
    state=StringType(),
    city=StringType(),
)
LINE_COLUMNS = tuple(ORDER_LINES.names)
REQUIRED_COLUMNS = ("customer_id", "order_id", "order_date")

ORDERS_RAW = _struct(**dict.fromkeys(LINE_COLUMNS, StringType()))

ORDER_FILES = _struct(
    delivery_id=LongType(),
    file_name=StringType(),
    delivered_at=TimestampType(),
    content=StringType(),
)

PARTNER_EXPORTS = _struct(
    export_id=LongType(), file_name=StringType(), content=StringType()
)

# Header name for each order-line column in the partner shop's exports, and the date format they use.
PARTNER_HEADERS = {
    "customer_id": "Client Ref",
    "customer_name": "Client",
    "order_id": "Order Ref",
    "order_date": "Ordered",
    "sales": "Net (EUR)",
    "profit": "Margin",
    "segment": "Cust. Group",
    "region": "Area",
    "state": "Province",
    "city": "Town",
}
PARTNER_DATE_FORMAT = "d.M.yyyy"

ORDER_FEED = _struct(
    event_id=LongType(),
    change_type=StringType(),
    event_time=TimestampType(),
    sent_at=TimestampType(),
    order_id=LongType(),
    customer_id=LongType(),
    customer_name=StringType(),
    order_date=DateType(),
    segment=StringType(),
    region=StringType(),
    state=StringType(),
    city=StringType(),
    line_amounts=ArrayType(_struct(sales=AMOUNT_TYPE, profit=AMOUNT_TYPE)),
)

CAMPAIGN_CONTACTS = _struct(
    contact_id=LongType(),
    campaign_id=LongType(),
    customer_id=LongType(),
    contacted_at=TimestampType(),
    arm=StringType(),
    contact_cost=AMOUNT_TYPE,
)

CAMPAIGNS = _struct(
    campaign_id=LongType(),
    campaign_name=StringType(),
    goal=StringType(),
    channel=StringType(),
    start_date=DateType(),
    response_days=IntegerType(),
)

TABLES = {
    "order_lines": ORDER_LINES,
    "orders_raw": ORDERS_RAW,
    "order_files": ORDER_FILES,
    "partner_exports": PARTNER_EXPORTS,
    "order_feed": ORDER_FEED,
    "campaign_contacts": CAMPAIGN_CONTACTS,
    "campaigns": CAMPAIGNS,
}


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise a ``ValueError`` listing any ``columns`` that are missing from ``df``."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in columns if name.lower() not in existing_columns]
    if missing_columns:
        raise ValueError(
            f"{source_name} lacks the column(s) {', '.join(missing_columns)}"
        )


def cast_line_columns(df: DataFrame, id_type: str | None = None) -> DataFrame:
    """Select the ten order-line columns, cast to their schema types. IDs are cast only if ``id_type`` is given."""
    types = {field.name: field.dataType.simpleString() for field in ORDER_LINES}
    types.update(customer_id=id_type, order_id=id_type)
    return df.selectExpr(
        *(
            f"CAST({name} AS {dtype})" if dtype else name
            for name, dtype in types.items()
        )
    )
