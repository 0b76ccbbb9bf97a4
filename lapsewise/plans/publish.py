"""Jobs that publish SQL views, catalog tables and the dashboard's CSV reports."""

import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from lapsewise import catalog_views, publishing
from lapsewise.operators import cleaning
from lapsewise.operators.customers import compute_customer_lifetime
from lapsewise.operators.risk import customer_detail, score_customers
from lapsewise.plans.ingest import REJECTED_TABLE
from lapsewise.schemas import LINE_COLUMNS, require_columns, cast_line_columns
from lapsewise.sources import csv_files, relations
from lapsewise.sources.storage import (
    join_path,
    exists,
    intermediates_scope,
    materialize,
    resolve_output_dir,
    create_small_df,
    touch,
    write_table,
)
from lapsewise.sources.tables import read_lines, read_table, table_path

log = logging.getLogger(__name__)


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the nine reporting views in the current session and return the size of each."""
    lines = read_lines(spark, data_dir)
    view_names = publishing.register_views(lines)
    # Seven views share this plan. Cache it only for the checks, so later queries do not read stale data.
    scored_df = score_customers(lines, counts_needed=True).persist()
    try:
        sizes_df = publishing.get_view_sizes(spark, view_names)
        collected_sizes_df = create_small_df(spark, sizes_df.collect(), sizes_df.schema)
        publishing.log_view_previews(spark)
    finally:
        scored_df.unpersist()
    return collected_sizes_df


def install_catalog_views(
    spark: SparkSession, table: str, database: str = "default"
) -> DataFrame:
    """Create the nine reporting views over a catalog table in ``database`` and return their control totals.

    The views are persistent, so any session sharing the catalog can query them. They reflect the table's current rows.
    """
    catalog_views.install_views(spark, table, database)
    return catalog_views.compute_control_totals(spark, database)


def read_relation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Publish the dashboard's customer table to the catalog and read it back by name.

    If ``table_name`` is omitted, a unique name is generated to avoid overwriting an existing table.
    """
    name = table_name or f"customer_detail_{uuid.uuid4().hex}"
    path = join_path(
        resolve_output_dir(spark, out_dir, "read_relation"), "customer_detail"
    )
    relations.publish_table(customer_detail(read_lines(spark, data_dir)), name, path)
    return relations.read_relation(spark, name)


def export_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each customer's lifetime totals to CSV and read the export back."""
    lifetime_df = compute_customer_lifetime(read_lines(spark, data_dir))
    path = join_path(
        resolve_output_dir(spark, out_dir, "export_csv"), "customer_lifetime"
    )
    csv_files.export_csv(lifetime_df, path)
    return csv_files.read_export(spark, path, lifetime_df.schema)


def export_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the main job: export all seven dashboard reports to CSV and return their row and column counts."""
    exports = publishing.export_reports(
        read_lines(spark, data_dir), resolve_output_dir(spark, out_dir, "reports")
    )
    sizes = [
        (name, export.row_count, len(export.schema)) for name, export in exports.items()
    ]
    return create_small_df(
        spark, sizes, "report string, row_count bigint, column_count int"
    )


@intermediates_scope()
def export_from_table(
    spark: SparkSession,
    table: str,
    out_dir: str | None = None,
    postgres: bool = False,
    split_column: str | None = None,
) -> DataFrame:
    """Export the seven reports directly from a named table or view and return the exported customer report.

    IDs may be strings or numeric, and extra columns are ignored. If ``postgres`` is set, the table is read from the
    database configured by the ``PG*`` environment variables, partitioned on ``split_column`` for parallel reads.
    """
    database = (
        relations.Database.from_environment(split_column=split_column)
        if postgres
        else None
    )
    orders = relations.read_relation(spark, table, database)
    require_columns(orders, LINE_COLUMNS, f"Table {table}")
    lines = cast_line_columns(orders)
    if database or not relations.has_static_file_listing(spark, table):
        lines = materialize(lines)
    exports = publishing.export_reports(
        lines, resolve_output_dir(spark, out_dir, "reports")
    )
    return exports[publishing.DETAIL_REPORT].read(spark)


def report_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the reports, read them back and reconcile them against each other."""
    output_dir = resolve_output_dir(spark, out_dir, "reports")
    exports = publishing.export_reports(read_lines(spark, data_dir), output_dir)
    checks = publishing.reconcile_reports(
        {name: export.read(spark) for name, export in exports.items()}
    )
    checks = write_table(checks, join_path(output_dir, "reconciliation"))
    for check in checks.filter(f"NOT {publishing.PASSED}").collect():
        log.error(
            "Check %s failed: found %s, expected %s",
            check.check_name,
            check.actual,
            check.expected,
        )
    return checks


@intermediates_scope()
def raw_to_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline from raw text to views and reports, and return the exported segment summary.

    Every stage overwrites its output, so an interrupted run is safe to retry. A retry with the same
    ``run_id``, such as the scheduler's run date, skips the cleaning stage if it already completed.
    """
    output_dir = resolve_output_dir(spark, out_dir, "raw_to_reports")
    clean_path = table_path(output_dir, "order_lines")
    rejected_path = join_path(output_dir, REJECTED_TABLE)
    # Marker files are stored in the table directories, so overwriting a table also removes its marker.
    marker_name = "_run_" + re.sub(r"\W", "_", run_id or uuid.uuid4().hex)
    if not all(
        exists(spark, join_path(path, marker_name))
        for path in (clean_path, rejected_path)
    ):
        clean_df, rejected_df = cleaning.clean_orders(
            read_table(spark, data_dir, "orders_raw")
        )
        for df, path in ((rejected_df, rejected_path), (clean_df, clean_path)):
            write_table(df, path)
            touch(spark, join_path(path, marker_name))

    lines = read_lines(spark, output_dir)
    publishing.register_views(lines)
    return publishing.export_reports(lines, join_path(output_dir, "reports"))[
        publishing.SEGMENT_REPORT
    ].read(spark)
