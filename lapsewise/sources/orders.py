"""Load order lines from tables, files or a warehouse and conform them to the ten-column schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.operators.skew import find_heavy_keys, salted_join
from lapsewise.schemas import (
    LINE_COLUMNS,
    REQUIRED_COLUMNS,
    require_columns,
    cast_line_columns,
)
from lapsewise.sources.csv_files import read_csv
from lapsewise.sources.relations import Database, read_relation
from lapsewise.sources.storage import join_path

FORMATS = ("parquet", "csv", "table")

# Columns required from each warehouse table to build order lines.
WAREHOUSE_COLUMNS = {
    "lineitem": (
        "l_orderkey",
        "l_partkey",
        "l_quantity",
        "l_extendedprice",
        "l_discount",
    ),
    "orders": ("o_orderkey", "o_custkey", "o_orderdate"),
    "part": ("p_partkey", "p_retailprice"),
    "customer": ("c_custkey", "c_name", "c_nationkey", "c_mktsegment"),
    "nation": ("n_nationkey", "n_name", "n_regionkey"),
    "region": ("r_regionkey", "r_name"),
}


def read_source(
    spark: SparkSession,
    source: str,
    source_format: str = "parquet",
    database: Database | None = None,
) -> DataFrame:
    """Read a Parquet path, a CSV path with a header, or a table from the catalog or ``database``."""
    if source_format == "parquet":
        return spark.read.parquet(str(source))
    if source_format == "csv":
        return read_csv(spark, source)
    if source_format == "table":
        return read_relation(spark, source, database)
    raise ValueError(
        f"Unknown source format {source_format!r}; use one of {', '.join(FORMATS)}"
    )


def select_line_columns(
    df: DataFrame, column_map: Mapping[str, str | Column] | None = None
) -> DataFrame:
    """Select the ten order-line columns without casting them.

    ``column_map`` maps an order-line column to a source column or an expression. Unmapped columns are selected
    by name.
    """
    unknown_columns = sorted(set(column_map or ()) - set(LINE_COLUMNS))
    if unknown_columns:
        raise ValueError(f"Order lines have no column(s) {', '.join(unknown_columns)}")
    resolved_map = {name: (column_map or {}).get(name, name) for name in LINE_COLUMNS}
    require_columns(
        df,
        (source for source in resolved_map.values() if isinstance(source, str)),
        "The order source",
    )
    return df.select(
        *(
            (F.col(f"`{source}`") if isinstance(source, str) else source).alias(name)
            for name, source in resolved_map.items()
        )
    )


def to_order_lines(
    df: DataFrame,
    column_map: Mapping[str, str | Column] | None = None,
    id_type: str = "bigint",
    date_format: str | None = None,
) -> DataFrame:
    """Map and cast ``df`` to the order-line schema. Alphanumeric IDs require ``id_type="string"``.

    A null customer ID, order ID or order date raises an error. For input that may contain invalid rows, use
    :mod:`lapsewise.sources.importing`, which counts and quarantines them.
    """
    selected_df = select_line_columns(df, column_map)
    if date_format:
        selected_df = selected_df.withColumn(
            "order_date", F.to_date("order_date", date_format)
        )
    error_template = "An order line has no {}; import_orders sets such rows aside"
    null_checks = {
        name: F.coalesce(name, F.raise_error(error_template.format(name)))
        for name in REQUIRED_COLUMNS
    }
    return cast_line_columns(selected_df, id_type).withColumns(null_checks)


def scan_orders(
    spark: SparkSession,
    source: str,
    source_format: str = "parquet",
    column_map: Mapping[str, str | Column] | None = None,
    id_type: str = "bigint",
    date_format: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Read a source with :func:`read_source` and convert it with :func:`to_order_lines`."""
    return to_order_lines(
        read_source(spark, source, source_format, database),
        column_map,
        id_type,
        date_format,
    )


def scan_warehouse(
    spark: SparkSession, location: str, source_format: str = "parquet"
) -> DataFrame:
    """Build order lines from the six tables of a TPC-H style warehouse in a directory or a catalog schema.

    These tables have no cost or city columns. Retail price is used as a proxy for cost, and city is derived from the
    nation name and the order key modulo 7. Orders with a null date are treated as not yet placed and are excluded.
    Customers are joined to orders rather than to line items, with skewed customer keys salted.
    AQE handles skew on order and part keys.
    """

    def read_table(name: str) -> DataFrame:
        is_catalog_table = source_format == "table"
        source = (
            f"{location}.{name}"
            if is_catalog_table
            else join_path(location, f"{name}.{source_format}")
        )
        df = read_source(spark, source, source_format)
        require_columns(df, WAREHOUSE_COLUMNS[name], f"Table {name}")
        return df.selectExpr(
            *(
                f"CAST({column} AS bigint)" if column.endswith("key") else column
                for column in WAREHOUSE_COLUMNS[name]
            )
        )

    sales_expr = "try_cast(l_extendedprice AS decimal(12,2)) * (1 - try_cast(l_discount AS decimal(3,2)))"
    cost_expr = "try_cast(l_quantity AS decimal(6,2)) * unit_cost"
    parts_df = read_table("part").selectExpr(
        "p_partkey", "try_cast(p_retailprice AS decimal(10,2)) AS unit_cost"
    )
    line_items_df = (
        read_table("lineitem")
        .join(parts_df, F.expr("l_partkey = p_partkey"))
        .selectExpr("l_orderkey", f"{sales_expr} AS sales", f"{cost_expr} AS cost")
    )
    geography_df = read_table("nation").join(
        read_table("region"), F.expr("n_regionkey = r_regionkey")
    )
    # Safe to broadcast: the lookup has at most one row per country.
    customers_df = read_table("customer").join(
        F.broadcast(geography_df), F.expr("c_nationkey = n_nationkey")
    )
    orders_df = read_table("orders")
    customer_dim_df = customers_df.withColumnRenamed("c_custkey", "o_custkey")
    customer_orders_df = salted_join(
        orders_df,
        customer_dim_df,
        ["o_custkey"],
        find_heavy_keys(orders_df, ["o_custkey"]),
        ["o_orderkey"],
    )
    joined_df = line_items_df.join(
        customer_orders_df, F.expr("l_orderkey = o_orderkey")
    )
    selected_df = select_line_columns(
        joined_df,
        {
            "customer_id": "o_custkey",
            "customer_name": "c_name",
            "order_id": "o_orderkey",
            "order_date": "o_orderdate",
            "profit": F.expr("sales - cost"),
            "segment": "c_mktsegment",
            "region": "r_name",
            "state": "n_name",
            "city": F.expr("concat(n_name, '-', o_orderkey % 7)"),
        },
    )
    return cast_line_columns(selected_df, "bigint").filter("order_date IS NOT NULL")
