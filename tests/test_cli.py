"""End-to-end CLI tests, from importing an external CSV file to exporting the dashboard reports."""

from datetime import date

from lapsewise.cli import build_parser, main
from lapsewise.plans.catalog import JOBS
from tests.test_csv import read_csv_records

# A synthetic shop export with string IDs and custom column names.
SHOP_EXPORT = """Client,Client Name,Ticket,Day,Sales,Profit,Segment,Region,State,City
AB-1,"Bell, Ada",T-2023-9,11/8/2023,261.96,41.9136,Home,South,East,Town
AB-1,"Bell, Ada",T-2024-1,3/7/2024,14.62,6.8714,Home,South,East,Town
CD-2,Cy Dunn,T-2023-2,1/2/2023,957.5775,-383.031,Trade,North,West,Port
"""


def test_builds_dashboard_reports_from_csv_export(spark, tmp_path, capsys):
    (tmp_path / "shop.csv").write_text(SHOP_EXPORT)
    column_mapping = {
        "customer_id": "Client",
        "customer_name": "Client Name",
        "order_id": "Ticket",
        "order_date": "Day",
    }
    column_args = [
        arg for pair in column_mapping.items() for arg in ("--columns", *pair)
    ]
    import_args = ["--source-format", "csv", "--date-format", "M/d/yyyy", *column_args]
    data_dir = str(tmp_path / "data")

    assert (
        main(
            [
                "import_orders",
                str(tmp_path / "shop.csv"),
                "--out-dir",
                data_dir,
                *import_args,
            ],
            spark,
        )
        == 0
    )
    assert (
        main(
            ["report_reconciliation", data_dir, "--out-dir", str(tmp_path / "reports")],
            spark,
        )
        == 0
    )
    assert (
        main(
            [
                "top_risk_customers",
                data_dir,
                "--k",
                "1",
                "--to-csv",
                str(tmp_path / "top"),
            ],
            spark,
        )
        == 0
    )

    assert "cohort_activity" in capsys.readouterr().out
    assert [
        record[:2]
        for record in read_csv_records(tmp_path / "reports" / "churn_customer_detail")
    ] == [
        ["CD-2", "Cy Dunn"],
        ["AB-1", "Bell, Ada"],
    ]
    assert [record[0] for record in read_csv_records(tmp_path / "top")] == ["CD-2"]


def test_every_job_has_a_subcommand_with_typed_options():
    parser = build_parser()

    assert all(parser.parse_args([name, "data"]).command == name for name in JOBS)
    assert parser.parse_args(
        ["risk_as_of", "data", "--as-of", "2024-02-29"]
    ).as_of == date(2024, 2, 29)
    assert "kpi_summary" in parser.format_help()
