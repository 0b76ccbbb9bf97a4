"""Tests for failure recovery and idempotent reruns of the risk snapshot and alert tables."""

from datetime import date
from pathlib import Path

import pytest

from lapsewise.operators.history import SNAPSHOT_COLUMNS
from lapsewise.plans import history
from lapsewise.sources import dated
from tests import awkward_data
from tests.building import make_order_line
from tests.comparing import assert_matches_sql


def list_files_by_partition(table_dir: Path) -> dict[str, set[str]]:
    return {
        partition.name: {part_file.name for part_file in partition.glob("*.parquet")}
        for partition in table_dir.glob("*=*")
    }


def test_backfill_resumes_after_failure_and_reprocesses_single_date(
    spark, awkward_dir, tmp_path, monkeypatch
):
    table_dir = tmp_path / "risk_snapshots"
    original_touch = dated.touch
    marker_paths = []

    def fail_on_second_pass(session, path):
        if len(marker_paths) == 5:
            raise RuntimeError("stopped")
        marker_paths.append(path)
        original_touch(session, path)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(dated, "touch", fail_on_second_pass)
        history.backfill_risk_snapshots(
            spark, awkward_dir, str(tmp_path), dates_per_pass=5
        )
    after_failure = list_files_by_partition(table_dir)

    history.backfill_risk_snapshots(spark, awkward_dir, str(tmp_path))
    after_resume = list_files_by_partition(table_dir)
    snapshots_df = history.backfill_risk_snapshots(
        spark, awkward_dir, str(tmp_path), redo_date=date(2023, 6, 30)
    )
    after_redo = list_files_by_partition(table_dir)

    assert [
        after_resume[partition] == after_failure[partition]
        for partition in sorted(after_failure)
    ] == [True] * 5 + [False] * 5
    assert [
        partition
        for partition in after_redo
        if after_redo[partition] != after_resume[partition]
    ] == ["snapshot_date=2023-06-30"]
    assert_matches_sql(snapshots_df, "backfill_risk_snapshots", awkward_dir)


def test_incremental_backfill_with_late_and_new_orders_matches_full_rebuild(
    spark, tmp_path
):
    table_dir = tmp_path / "risk_snapshots"
    initial_lines = [
        make_order_line(1, 1, date(2023, 11, 5)),
        make_order_line(2, 2, date(2024, 3, 20)),
    ]
    history.backfill_risk_snapshots(
        spark,
        awkward_data.write_data_dir(tmp_path / "a", {"order_lines": initial_lines}),
        tmp_path,
    )
    initial_files = list_files_by_partition(table_dir)
    updated_lines = [
        *initial_lines,
        make_order_line(3, 3, date(2024, 1, 9)),
        make_order_line(1, 4, date(2024, 3, 30)),
    ]
    data_dir = awkward_data.write_data_dir(
        tmp_path / "b", {"order_lines": updated_lines}
    )

    history.backfill_risk_snapshots(spark, data_dir, tmp_path)

    snapshots_df = spark.read.parquet(str(table_dir)).select(*SNAPSHOT_COLUMNS)
    assert_matches_sql(snapshots_df, "backfill_risk_snapshots", data_dir)
    unchanged_partitions = [
        partition
        for partition, files in sorted(list_files_by_partition(table_dir).items())
        if initial_files.get(partition) == files
    ]
    assert unchanged_partitions == [
        "snapshot_date=2023-11-30",
        "snapshot_date=2023-12-31",
    ]


def test_alerts_accumulate_across_dates_without_duplicates_on_rerun(spark, tmp_path):
    initial_lines = [
        make_order_line(1, 1, 100),
        make_order_line(2, 2, 30),
        make_order_line(3, 4, 125),
    ]
    for run_name, rows in (
        ("first", initial_lines),
        ("again", initial_lines),
        ("later", [*initial_lines, make_order_line(2, 3, 0)]),
    ):
        data_dir = awkward_data.write_data_dir(
            tmp_path / run_name, {"order_lines": rows}
        )
        history.risk_alerts(spark, data_dir, str(tmp_path))

    alerts_df = spark.read.parquet(str(tmp_path / "risk_alerts")).select(
        "alert_date", "customer_id", "churn_risk_band"
    )
    assert sorted(alerts_df.collect()) == [
        (date(2024, 2, 29), 3, "High Risk"),
        (date(2024, 3, 30), 1, "High Risk"),
    ]
