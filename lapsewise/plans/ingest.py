"""Order ingestion from delivered files, raw text and warehouse tables, with data quality checks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import cleaning
from lapsewise.publishing import log_table
from lapsewise.schemas import LINE_COLUMNS, PARTNER_DATE_FORMAT, PARTNER_HEADERS
from lapsewise.sources import deliveries, importing
from lapsewise.sources.orders import read_source, scan_warehouse
from lapsewise.sources.relations import Database
from lapsewise.sources.storage import (
    join_path,
    intermediates_scope,
    materialize,
    resolve_output_dir,
    write_table,
)
from lapsewise.sources.tables import read_lines, read_table, table_path

REJECTED_TABLE = "rejected_orders"


@intermediates_scope()
def import_orders(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    source_format: str = "exports",
    columns: Mapping[str, str] | None = None,
    date_format: str | None = None,
    id_type: str = "string",
    split_column: str | None = None,
) -> DataFrame:
    """Import orders from an external system into the order-line table, accounting for every record.

    By default ``source`` is a data directory whose ``partner_exports`` table holds CSV files in the partner's layout.
    It may also be a ``csv`` or ``parquet`` path, a catalog ``table``, or a ``postgres`` table accessed via the ``PG*``
    environment variables and partitioned on ``split_column``. ``columns`` maps target to source column names.

    Overwrites the order lines in ``out_dir``, and also writes the import counts and a quarantine table of rejected
    files and records with their rejection reasons. ``out_dir`` can then be used as the ``data_dir`` of any report.
    """
    if source_format == "exports":
        files = read_table(spark, source, "partner_exports")
        column_mapping = columns or PARTNER_HEADERS
        lineage_columns = ("export_id", "file_name")
        import_result = importing.import_files(
            files,
            lineage_columns,
            column_mapping,
            date_format or PARTNER_DATE_FORMAT,
            id_type,
        )
    else:
        database = (
            Database.from_environment(split_column=split_column)
            if source_format == "postgres"
            else None
        )
        source_df = read_source(
            spark, source, "table" if database else source_format, database
        )
        import_result = importing.import_rows(
            source_df, columns or {}, date_format or "yyyy-M-d", id_type
        )
    output_dir = resolve_output_dir(spark, out_dir, "import_orders")
    write_table(import_result.quarantine, join_path(output_dir, "import_quarantine"))
    log_table(
        "Import",
        write_table(import_result.counts, join_path(output_dir, "import_counts")),
    )
    return write_table(
        import_result.lines.drop("file_name"), table_path(output_dir, "order_lines")
    )


@intermediates_scope()
def load_order_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the latest delivery of each CSV file into the raw order table and quarantine malformed records.

    Both tables are overwritten, so reruns and redeliveries do not create duplicates. ``out_dir`` can then be
    used as the ``data_dir`` of :func:`clean_orders`.
    """
    files = read_table(spark, data_dir, "order_files")
    latest_files = files.join(
        deliveries.get_latest_deliveries(files).select("delivery_id"),
        "delivery_id",
        "semi",
    )
    parsed_df = materialize(deliveries.parse_deliveries(latest_files))
    output_dir = resolve_output_dir(spark, out_dir, "load_order_files")
    write_table(
        deliveries.unreadable_records(parsed_df),
        join_path(output_dir, "unreadable_records"),
    )
    raw_df = deliveries.filter_well_formed_records(parsed_df).select(
        "file_name", *LINE_COLUMNS
    )
    return write_table(raw_df, table_path(output_dir, "orders_raw"))


@intermediates_scope()
def clean_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the typed, validated order table from raw text and quarantine rejected rows.

    ``out_dir`` can then be used as the ``data_dir`` of any report.
    """
    clean_df, rejected_df = cleaning.clean_orders(
        read_table(spark, data_dir, "orders_raw")
    )
    output_dir = resolve_output_dir(spark, out_dir, "clean_orders")
    write_table(rejected_df, join_path(output_dir, REJECTED_TABLE))
    return write_table(clean_df, table_path(output_dir, "order_lines"))


def rejected_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write raw rows that fail validation, with rejection reasons, so they can be fixed upstream."""
    rejected_df = cleaning.rejected_lines(
        cleaning.validate_orders(read_table(spark, data_dir, "orders_raw"))
    )
    return write_table(
        rejected_df,
        join_path(
            resolve_output_dir(spark, out_dir, "rejected_orders"), REJECTED_TABLE
        ),
    )


def scan_orders(
    spark: SparkSession, data_dir: str, source_format: str = "parquet"
) -> DataFrame:
    """Join normalised warehouse tables into the ten-column order-line schema."""
    return scan_warehouse(spark, data_dir, source_format)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw extract for missing, padded and unparseable values."""
    return cleaning.profile_raw_columns(read_table(spark, data_dir, "orders_raw"))


def order_line_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicts that distort counts: customers with multiple names, orders with multiple customers or dates."""
    return cleaning.order_line_conflicts(read_lines(spark, data_dir))
