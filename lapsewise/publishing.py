"""Publish results for analysts and dashboards: SQL views, CSV reports and report reconciliation checks."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from datetime import datetime, timezone
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewise import policy
from lapsewise.functions.rounding import MONEY_TYPE
from lapsewise.operators import cohorts, customers, ranking, risk, summaries
from lapsewise.schemas import LINE_COLUMNS, require_columns
from lapsewise.session import run_in_parallel
from lapsewise.sources.csv_files import export_csv, read_export
from lapsewise.sources.storage import (
    join_path,
    create_dir_with_cleanup,
    exists,
    intermediates_scope,
    list_dir,
    materialize,
    move,
    write_table,
)

log = logging.getLogger(__name__)

# SQL view names that dashboards depend on.
BASE_VIEW = "vw_churn_customer_base"
ACTIVITY_VIEW = "vw_churn_customer_period_activity"
TREND_VIEW = "vw_churn_customer_behavior_trend"
RISK_VIEW = "vw_churn_risk_indicators"
KPI_VIEW = "vw_churn_kpi_summary"
RETENTION_VIEW = "vw_churn_monthly_retention"
DETAIL_VIEW = "vw_churn_powerbi_customer_detail"
SEGMENT_VIEW = "vw_churn_powerbi_segment_summary"
MONTHLY_VIEW = "vw_churn_powerbi_monthly_kpis"

# CSV report names that dashboards depend on. The detail report is a directory; the others are single files.
DETAIL_REPORT = "churn_customer_detail"
SEGMENT_REPORT = "churn_segment_summary"
MONTHLY_REPORT = "churn_monthly_kpis"
RETENTION_REPORT = "churn_monthly_retention"
MATRIX_REPORT = "churn_retention_matrix"
ACTION_REPORT = "churn_action_summary"
KPI_REPORT = "churn_kpi_summary"

# Subdirectory of the output directory where reports from previous runs are archived.
ARCHIVE_DIR = "_earlier"

PASSED = "passed"


class Export(NamedTuple):
    """Metadata for an exported CSV report."""

    path: str
    row_count: int
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full report."""
        return read_export(spark, self.path, self.schema)

    def read_first_files(self, spark: SparkSession) -> DataFrame:
        """Read the first ten part files of a report directory, which hold the leading rows of a sorted report."""
        return read_export(spark, join_path(self.path, "part-0000?-*"), self.schema)


def register_views(lines: DataFrame) -> list[str]:
    """Create or replace the nine temporary views and return their names. No data is read yet."""
    require_columns(lines, LINE_COLUMNS, "The order table")
    scored_df = risk.score_customers(lines, counts_needed=True)
    views = {
        BASE_VIEW: scored_df.selectExpr(*customers.BASE_COLUMNS),
        ACTIVITY_VIEW: scored_df.selectExpr(*customers.ACTIVITY_COLUMNS),
        TREND_VIEW: scored_df.selectExpr(*customers.TREND_COLUMNS),
        RISK_VIEW: scored_df.selectExpr(*risk.INDICATOR_COLUMNS),
        KPI_VIEW: summaries.kpi_summary(scored_df),
        RETENTION_VIEW: cohorts.monthly_retention(lines),
        DETAIL_VIEW: scored_df.selectExpr(*risk.DETAIL_COLUMNS),
        SEGMENT_VIEW: summaries.segment_summary(scored_df),
        MONTHLY_VIEW: cohorts.monthly_kpis(lines),
    }
    for name, view_df in views.items():
        view_df.createOrReplaceTempView(name)
    return list(views)


def get_view_sizes(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Query each view by name and return its row and column counts."""
    size_queries = (
        f"SELECT '{name}' AS view_name, count(*) AS row_count, {len(spark.table(name).columns)} AS column_count "
        f"FROM {name}"
        for name in names
    )
    return spark.sql(" UNION ALL ".join(size_queries))


def log_view_previews(spark: SparkSession) -> None:
    """Log previews of the published views: KPIs, highest-risk customers and segments."""
    run_in_parallel(
        spark,
        partial(log_table, "Key figures", spark.table(KPI_VIEW)),
        partial(
            log_table,
            "Riskiest customers",
            summaries.top_risk_customers(spark.table(RISK_VIEW)),
        ),
        partial(
            log_table,
            "Segments",
            spark.table(SEGMENT_VIEW).orderBy(F.desc("avg_churn_risk_score")),
        ),
    )


def log_table(title: str, table: DataFrame, max_rows: int = 100) -> None:
    """Log the first ``max_rows`` rows of a table. No Spark job runs if INFO logging is disabled."""
    if not log.isEnabledFor(logging.INFO):
        return
    rows = [
        table.columns,
        *([str(value) for value in row] for row in table.take(max_rows)),
    ]
    widths = [max(map(len, column)) for column in zip(*rows)]
    text = "\n".join("  ".join(map(str.ljust, row, widths)).rstrip() for row in rows)
    log.info("%s:\n%s", title, text)


def export_reports(lines: DataFrame, out_dir: str) -> dict[str, Export]:
    """Publish the seven dashboard reports to ``out_dir``, replacing those from a previous run.

    The customer detail report is a directory of part files; every other report is a single ``<name>.csv`` file.
    All are written to a staging directory first, so a failure leaves the previous reports intact. On success, the
    previous reports are moved to :data:`ARCHIVE_DIR`.

    Customer and monthly aggregates are each computed once and reused across reports. All reports read the same
    snapshot of ``lines``: a file-based source keeps its initial file listing, and any other source is materialized.
    """
    require_columns(lines, LINE_COLUMNS, "The order table")
    spark = lines.sparkSession
    with intermediates_scope(), _staging_area(spark, out_dir) as (staging_dir, archive):
        if not lines.inputFiles():
            lines = materialize(lines.select(*LINE_COLUMNS))
        customer_exports, monthly_exports = run_in_parallel(
            spark,
            lambda: _export_customer_reports(lines, staging_dir),
            lambda: _export_month_reports(lines, staging_dir),
        )
        exports = _publish(spark, customer_exports | monthly_exports, out_dir, archive)
    for export in exports.values():
        log.info("Wrote %d rows to %s", export.row_count, export.path)
    log_table("Key figures", exports[KPI_REPORT].read(spark))
    log_table(
        "First to contact",
        ranking.get_top_priorities(exports[DETAIL_REPORT].read_first_files(spark)),
    )
    return exports


class TablePublisher:
    """Repeatedly publishes a set of Parquet tables to ``out_dir``, swapping them in only after all are written.

    Tables from a previous run are moved to :data:`ARCHIVE_DIR`. Tables written by this instance are deleted when
    they are replaced, so a long-running stream does not accumulate old versions.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out_dir = spark, out_dir
        self._own_tables: set[str] = set()

    def publish(self, **tables: DataFrame) -> None:
        """Publish each table to ``<out_dir>/<name>``."""
        with _staging_area(self.spark, self.out_dir) as (staging_dir, archive):
            staged = {name: join_path(staging_dir, name) for name in tables}
            run_in_parallel(
                self.spark,
                *(
                    partial(write_table, table, staged[name])
                    for name, table in tables.items()
                ),
            )
            if self._own_tables.issuperset(tables):
                archive = join_path(staging_dir, ARCHIVE_DIR)
            _promote_staged_paths(self.spark, staged, self.out_dir, archive)
        self._own_tables.update(tables)


@contextmanager
def _staging_area(spark: SparkSession, out_dir: str) -> Iterator[tuple[str, str]]:
    """Yield a new staging directory, deleted on exit, and the archive path for the output it replaces."""
    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_dir = join_path(out_dir, f"_staging-{run_id}")
    with ExitStack() as cleanup:
        cleanup.callback(create_dir_with_cleanup(spark, staging_dir))
        yield staging_dir, join_path(out_dir, ARCHIVE_DIR, run_id)


def _promote_staged_paths(
    spark: SparkSession, staged: Mapping[str, str], out_dir: str, archive: str
) -> None:
    """Move staged paths into ``out_dir`` using only renames. If one rename fails, the others are rolled back."""
    with ExitStack() as rollback:
        for name, source in staged.items():
            target = join_path(out_dir, name)
            archive_moves = (
                [(target, join_path(archive, name))] if exists(spark, target) else []
            )
            for old_path, new_path in (*archive_moves, (source, target)):
                move(spark, old_path, new_path)
                rollback.callback(move, spark, new_path, old_path)
        rollback.pop_all()


def _publish(
    spark: SparkSession, staged: Mapping[str, Export], out_dir: str, archive: str
) -> dict[str, Export]:
    source_paths, published = {}, {}
    for name, export in staged.items():
        source, final_name = export.path, name
        if name != DETAIL_REPORT:
            [part_file] = (
                file_name
                for file_name in list_dir(spark, source)
                if file_name.endswith(".csv")
            )
            source, final_name = join_path(source, part_file), f"{name}.csv"
        source_paths[final_name] = source
        published[name] = export._replace(path=join_path(out_dir, final_name))
    _promote_staged_paths(spark, source_paths, out_dir, archive)
    return published


def _export_customer_reports(lines: DataFrame, out_dir: str) -> dict[str, Export]:
    detail_df = materialize(risk.customer_detail(lines))
    reports = {
        DETAIL_REPORT: ranking.rank_customer_detail(detail_df).orderBy(
            *ranking.priority_sort_keys()
        ),
        SEGMENT_REPORT: summaries.segment_summary(detail_df),
        ACTION_REPORT: summaries.action_summary(detail_df),
        KPI_REPORT: summaries.kpi_summary(detail_df),
    }
    return _export_all(lines.sparkSession, reports, out_dir)


def _export_month_reports(lines: DataFrame, out_dir: str) -> dict[str, Export]:
    cells_df = materialize(
        cohorts.aggregate_cohort_cells(
            cohorts.aggregate_customer_months(lines), **cohorts.MONTHLY_KPIS
        )
    )
    retention_df = cohorts.compute_retention_rates(cells_df)
    reports = {
        MONTHLY_REPORT: cohorts.sort_by_date_columns(
            cohorts.compute_monthly_kpis_from_cells(cells_df)
        ),
        RETENTION_REPORT: cohorts.sort_by_date_columns(retention_df),
        MATRIX_REPORT: cohorts.retention_matrix(retention_df),
    }
    return _export_all(lines.sparkSession, reports, out_dir)


def _export_all(
    spark: SparkSession, reports: Mapping[str, DataFrame], out_dir: str
) -> dict[str, Export]:
    def export_report(name: str) -> Export:
        path = join_path(out_dir, name)
        return Export(path, export_csv(reports[name], path), reports[name].schema)

    return dict(
        zip(
            reports,
            run_in_parallel(spark, *(partial(export_report, name) for name in reports)),
        )
    )


def reconcile_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile totals across reports and return one row per check.

    Monthly sales are rounded per customer and month, and lifetime sales per customer, so the monthly sales check
    has a tolerance of half a cent per rounded value.
    """
    high_risk_actions = ", ".join(
        f"'{band.action}'"
        for band in policy.BANDS
        if band.name in policy.HIGH_RISK_BANDS
    )
    high_risk_count_expr = (
        f"if(recommended_retention_action IN ({high_risk_actions}), customer_count, 0)"
    )
    total_customers = (KPI_REPORT, "total_customers")
    total_sales = (KPI_REPORT, "total_lifetime_sales")
    active_customers = (MONTHLY_REPORT, "active_customers")
    # Each check lists (report, column) pairs: actual total, expected total, then any rounding counts for the tolerance.
    checks = {
        "segment_customers": ((SEGMENT_REPORT, "customer_count"), total_customers),
        "action_customers": ((ACTION_REPORT, "customer_count"), total_customers),
        "new_customers": ((MONTHLY_REPORT, "new_customers"), total_customers),
        "segment_sales": ((SEGMENT_REPORT, "lifetime_sales"), total_sales),
        "action_sales": ((ACTION_REPORT, "lifetime_sales"), total_sales),
        "monthly_sales": (
            (MONTHLY_REPORT, "total_sales"),
            total_sales,
            total_customers,
            active_customers,
        ),
        "high_risk_customers": (
            (ACTION_REPORT, high_risk_count_expr),
            (KPI_REPORT, "high_risk_customers"),
        ),
        "cohort_activity": ((RETENTION_REPORT, "retained_customers"), active_customers),
    }
    stack_rows_by_report: dict[str, list[str]] = {}
    for check_name, operands in checks.items():
        for role, (report, column) in zip(
            ("actual", "expected", "roundings", "roundings"), operands
        ):
            stack_rows_by_report.setdefault(report, []).append(
                f"'{check_name}', '{role}', CAST({column} AS {MONEY_TYPE})"
            )
    amounts_df = reduce(
        lambda a, b: a.union(b),
        (
            reports[report].selectExpr(
                f"stack({len(rows)}, {', '.join(rows)}) AS (check_name, role, amount)"
            )
            for report, rows in stack_rows_by_report.items()
        ),
    )
    totals_df = (
        amounts_df.groupBy("check_name")
        .pivot("role", ["actual", "expected", "roundings"])
        .sum("amount")
    )
    check_names_df = amounts_df.sparkSession.tvf.explode(F.lit(list(checks))).toDF(
        "check_name"
    )
    return (
        check_names_df.join(totals_df, "check_name", "left")
        .fillna(0)
        .selectExpr(
            "check_name",
            "actual",
            "expected",
            f"abs(actual - expected) * 200 <= roundings AS {PASSED}",
        )
    )
