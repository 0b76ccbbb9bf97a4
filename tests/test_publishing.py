"""Tests for views, CSV reports, report reconciliation, and the end-to-end raw-to-reports pipeline."""

import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lapsewise import catalog_views, publishing
from lapsewise.operators import cleaning
from lapsewise.operators.cohorts import unpivot_retention_matrix
from lapsewise.plans import publish
from lapsewise.plans.sql import render_sql
from lapsewise.sources.storage import get_checkpoint_dir
from lapsewise.sources.tables import read_lines
from tests.building import make_order_line, create_order_lines_df, to_decimal
from tests.comparing import assert_matches_sql, run_sql
from tests.test_csv import read_csv_records

VIEWS = {
    "vw_churn_customer_base": "customer_base",
    "vw_churn_customer_period_activity": "period_activity",
    "vw_churn_customer_behavior_trend": "behavior_trend",
    "vw_churn_risk_indicators": "risk_indicators",
    "vw_churn_kpi_summary": "kpi_summary",
    "vw_churn_monthly_retention": "monthly_retention",
    "vw_churn_powerbi_customer_detail": "customer_detail",
    "vw_churn_powerbi_segment_summary": "segment_summary",
    "vw_churn_powerbi_monthly_kpis": "monthly_kpis",
}
REPORTS = {
    "churn_customer_detail": "priority_rank",
    "churn_segment_summary": "segment_summary",
    "churn_monthly_kpis": "monthly_kpis",
    "churn_monthly_retention": "monthly_retention",
    "churn_action_summary": "action_summary",
    "churn_kpi_summary": "kpi_summary",
}


@pytest.fixture(scope="module")
def reports_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("published") / "reports"


@pytest.fixture(scope="module")
def exports(spark, small_dir, awkward_dir, reports_dir):
    publishing.export_reports(read_lines(spark, small_dir), str(reports_dir))
    return publishing.export_reports(read_lines(spark, awkward_dir), str(reports_dir))


@pytest.mark.parametrize("report", REPORTS)
def test_report_contains_only_rows_from_latest_run(
    exports, reports_dir, awkward_dir, report
):
    columns, rows = run_sql(render_sql(REPORTS[report]), awkward_dir)
    expected = [["" if value is None else str(value) for value in row] for row in rows]

    actual = read_csv_records(
        reports_dir / (report if report == "churn_customer_detail" else f"{report}.csv")
    )

    assert sorted(actual) == sorted(expected)
    assert (exports[report].row_count, exports[report].schema.names) == (
        len(rows),
        [name for name, _ in columns],
    )
    if report in ("churn_customer_detail", "churn_action_summary"):
        assert actual == expected
    if report == "churn_segment_summary":
        assert [record[8] for record in actual] == [record[8] for record in expected]


def test_retention_matrix_is_exported_in_wide_format(spark, exports, awkward_dir):
    matrix = exports["churn_retention_matrix"].read(spark)

    assert_matches_sql(
        unpivot_retention_matrix(matrix), "retention_matrix", awkward_dir
    )


def test_reconciliation_passes_valid_reports_and_flags_corrupted_ones(spark, exports):
    reports = {name: export.read(spark) for name, export in exports.items()}

    def get_failed_checks(**overrides) -> set[str]:
        checks = publishing.reconcile_reports(reports | overrides).collect()
        assert len(checks) == 8
        return {check.check_name for check in checks if not check.passed}

    assert get_failed_checks() == set()
    incomplete_actions = reports["churn_action_summary"].filter(
        "avg_churn_risk_score < 80"
    )
    assert get_failed_checks(churn_action_summary=incomplete_actions) == {
        "action_customers",
        "action_sales",
        "high_risk_customers",
    }
    inflated_kpis = reports["churn_monthly_kpis"].withColumn(
        "total_sales", F.col("total_sales") + 1
    )
    assert get_failed_checks(churn_monthly_kpis=inflated_kpis) == {"monthly_sales"}


def test_empty_input_publishes_only_kpi_row(spark, empty_dir):
    reports = publish.export_reports(spark, empty_dir).collect()
    views = publish.register_views(spark, empty_dir).collect()
    checks = publish.report_reconciliation(spark, empty_dir).collect()

    assert (len(reports), [row.report for row in reports if row.row_count]) == (
        7,
        ["churn_kpi_summary"],
    )
    assert [(row.view_name, row.row_count) for row in views if row.row_count] == [
        ("vw_churn_kpi_summary", 1)
    ]
    assert [check[1:] for check in checks] == [(0, 0, True)] * 8


def test_failed_run_resumes_without_rerunning_cleaning(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def raise_error(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(publishing, "export_reports", raise_error)
        publish.raw_to_reports(spark, awkward_dir, str(tmp_path), run_id="monday")

    monkeypatch.setattr(cleaning, "clean_orders", raise_error)
    summary = publish.raw_to_reports(spark, awkward_dir, str(tmp_path), run_id="monday")

    assert_matches_sql(summary, "raw_to_reports", awkward_dir)
    assert_matches_sql(read_lines(spark, str(tmp_path)), "clean_orders", awkward_dir)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "rejected_orders")),
        "rejected_orders",
        awkward_dir,
    )
    with pytest.raises(RuntimeError, match="stopped"):
        publish.raw_to_reports(spark, awkward_dir, str(tmp_path), run_id="tuesday")


def test_control_totals_aggregate_customers_once_and_release_cache(spark, monkeypatch):
    create_order_lines_df(
        spark, [make_order_line(1, 1, 0), make_order_line(2, 2, 100)]
    ).write.saveAsTable("counted_orders", format="parquet")
    catalog_views.install_views(spark, "counted_orders", "counted")
    reader_session = spark.newSession()
    reader_session.catalog.setCurrentDatabase("counted")
    dataframe_cls = type(reader_session.range(0))
    leaf_names = []
    original_collect = dataframe_cls.collect

    def get_plan_leaf_names(df) -> list[str]:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        return [leaves.apply(i).nodeName() for i in range(leaves.size())]

    def record_and_collect(df):
        leaf_names.extend(get_plan_leaf_names(df))
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", record_and_collect)
    catalog_views.compute_control_totals(reader_session, "counted").collect()

    assert (
        leaf_names.count("InMemoryRelation"),
        leaf_names.count("LogicalRelation"),
    ) == (7, 2)
    assert "InMemoryRelation" not in get_plan_leaf_names(
        reader_session.table(publishing.RISK_VIEW)
    )
    assert {table.name for table in reader_session.catalog.listTables()} == set(VIEWS)


def test_control_totals_include_duplicate_and_incomplete_lines_with_or_without_caching(
    spark,
):
    max_amount = "99999999999999.9999"
    null_date_line = (2, None, 3, None, to_decimal(5), *(None,) * 5)
    rows = [
        *[make_order_line(1, 1, 0, sales=max_amount)] * 2,
        make_order_line(2, None, 100, sales="-1000.005"),
        null_date_line,
        make_order_line(None, 4, 10),
        make_order_line(None, 4, 20),
        make_order_line(3, 5, 0, sales=None, profit=None),
    ]
    create_order_lines_df(spark, rows).write.saveAsTable(
        "untidy_orders", format="parquet"
    )

    totals_with_cache = publish.install_catalog_views(
        spark, "untidy_orders", "untidy"
    ).collect()
    spark.sql(
        f"ALTER VIEW untidy.{publishing.BASE_VIEW} UNSET TBLPROPERTIES IF EXISTS ('lapsewise.order_table')"
    )

    assert sorted(totals_with_cache) == sorted(
        catalog_views.compute_control_totals(spark, "untidy").collect()
    )
    metric_columns = (
        "total_orders",
        "active_order_days",
        "lifetime_sales",
        "sales_last_90_days",
    )
    customers = spark.table(f"untidy.{publishing.RISK_VIEW}").select(
        "customer_id", *metric_columns
    )
    assert {row[0]: row[1:] for row in customers.collect()} == {
        1: (1, 1, 2 * 10**14, 2 * 10**14),
        2: (1, 1, to_decimal("-995.01"), 0),
        3: (1, 1, None, None),
        None: (1, 2, 20, 20),
    }


def test_exports_and_catalog_views_support_source_view_with_string_ids(spark, tmp_path):
    rows = [
        make_order_line(1, 0, 0, city=city) for city in ("A-10", "A-9", "a-1", "A-")
    ]
    string_id_lines = create_order_lines_df(spark, rows).withColumns(
        {"order_id": F.col("city"), "customer_id": F.expr("left(city, 1)")}
    )
    string_id_lines.withColumn("note", F.lit("extra")).write.saveAsTable(
        "lettered_orders", format="parquet"
    )
    spark.sql("CREATE VIEW lettered_view AS SELECT * FROM lettered_orders")

    detail = publish.export_from_table(spark, "lettered_view", str(tmp_path))
    catalog_views.install_views(spark, "lettered_view", "lettered")

    for customers in (detail, spark.table("lettered.vw_churn_powerbi_customer_detail")):
        assert sorted(customers.select("customer_id", "city").collect()) == [
            ("A", "A-9"),
            ("a", "a-1"),
        ]
    assert len([file for file in tmp_path.glob("churn_*.csv") if file.is_file()]) == 6
    with pytest.raises(LookupError, match="no_such_orders"):
        publish.export_from_table(spark, "no_such_orders", str(tmp_path))


@pytest.mark.parametrize("step", ["export_csv", "move"])
def test_failed_export_preserves_previous_reports_and_removes_temp_files(
    spark, exports, reports_dir, empty_dir, monkeypatch, step
):
    def snapshot_files() -> tuple[dict, set]:
        files = {
            file: file.read_bytes() for file in reports_dir.rglob("*") if file.is_file()
        }
        return files, set(
            Path(get_checkpoint_dir(spark).removeprefix("file:")).glob(
                "*/intermediate-*"
            )
        )

    def fail_on_staged_matrix(*args):
        if "_staging" in str(args[1]) and "matrix" in str(args[1]):
            raise OSError("disk full")
        return original_step(*args)

    original_step = getattr(publishing, step)
    before = snapshot_files()
    monkeypatch.setattr(publishing, step, fail_on_staged_matrix)

    with pytest.raises(OSError, match="disk full"):
        publish.export_reports(spark, empty_dir, str(reports_dir))

    assert snapshot_files() == before


def test_publisher_replaces_all_tables_or_none_and_archives_only_previous_run(
    spark, tmp_path
):
    def get_row_counts(directory) -> list[int]:
        return [
            spark.read.parquet(str(directory / name)).count()
            for name in ("cards", "segments")
        ]

    publishing.TablePublisher(spark, str(tmp_path)).publish(
        cards=spark.range(1), segments=spark.range(1)
    )
    publisher = publishing.TablePublisher(spark, str(tmp_path))
    for row_count in (2, 3):
        publisher.publish(cards=spark.range(row_count), segments=spark.range(row_count))
    with pytest.raises(Exception, match="disk full"):
        publisher.publish(
            cards=spark.range(4),
            segments=spark.range(4).selectExpr("int(raise_error('disk full')) AS n"),
        )

    [archive] = (tmp_path / publishing.ARCHIVE_DIR).iterdir()
    assert (get_row_counts(tmp_path), get_row_counts(archive)) == ([3, 3], [1, 1])
