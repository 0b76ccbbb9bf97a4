"""Tests that streaming and incremental jobs match a full rebuild despite retries and late or duplicate events."""

import re
from pathlib import Path

import pytest

import lapsewise
from lapsewise.plans.catalog import JOBS
from lapsewise.plans.sql import render_sql
from lapsewise.sources.tables import read_lines
from lapsewise.streaming import risk, runner
from lapsewise.streaming.alerts import InactivityAlerts, WinbackAlerts
from lapsewise.streaming.conversions import MICROS_PER_HOUR, filter_candidate_orders
from lapsewise.streaming.months import MonthlyKpiTable, RetentionTable
from lapsewise.streaming.orders import OrderBook, OrderTable
from lapsewise.streaming.risk import RiskDashboard, RiskTable
from tests import awkward_data
from tests.building import (
    make_feed_event,
    create_order_feed_df,
    make_order_line,
    create_order_lines_df,
    to_decimal,
)
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql

STREAMED_TABLES = ("order_feed", "order_files", "campaign_contacts")


class FailOnceJob:
    """Job wrapper that fails once after writing batch 2, so the stream replays that batch on restart."""

    def __init__(self, job):
        self.job, self.folder = job, job.folder

    def process(self, batch_df, batch_id):
        self.job.process(batch_df, batch_id)
        failure_marker = Path(self.folder, "failed")
        if batch_id == 2 and not failure_marker.exists():
            failure_marker.touch()
            raise RuntimeError("power cut")


@pytest.fixture(scope="module")
def failing_streams():
    original_start = runner.start
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            runner,
            "start",
            lambda stream, job, interval: original_start(
                stream, FailOnceJob(job), interval
            ),
        )
        yield


def write_stream_chunks(data_dir: Path, *chunk_indices: int) -> str:
    """Write the given chunks (0-2) of each streamed table to the data directory. Rows are not in event-time order."""
    tables = awkward_data.generate_tables(seed=1)
    if not data_dir.exists():
        awkward_data.write_data_dir(data_dir, {"order_lines": tables["order_lines"]})
    for name in STREAMED_TABLES:
        for chunk_index in chunk_indices:
            awkward_data.write_parquet_file(
                data_dir / f"{name}.parquet" / f"{chunk_index}.parquet",
                name,
                tables[name][chunk_index::3],
            )
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["merge_order_changes", "incremental_risk_refresh", "restate_monthly_kpis"]
)
def test_incremental_runs_match_full_rebuild(
    request, side_by_side, spark, tmp_path_factory, name
):
    def check_job(name):
        table_cls, rebuild = {
            "merge_order_changes": (OrderTable, lambda lines_df: lines_df),
            "incremental_risk_refresh": (RiskTable, lapsewise.risk_indicators),
            "restate_monthly_kpis": (MonthlyKpiTable, lapsewise.monthly_kpis),
        }[name]
        work_dir = tmp_path_factory.mktemp(name)
        for chunk_indices in ([0], [1, 2], []):
            JOBS[name](
                spark,
                write_stream_chunks(work_dir / "in", *chunk_indices),
                str(work_dir / "out"),
            )

        merged_df = create_order_lines_df(
            spark, run_sql(render_sql("merge_order_changes"), str(work_dir / "in"))[1]
        )
        stored_table = table_cls(merged_df, str(work_dir / "out")).table
        expected_df = rebuild(merged_df)
        for batch_id in (2, 3):
            assert_same_rows(
                stored_table.read(batch_id).select(expected_df.columns).collect(),
                expected_df.collect(),
            )

    side_by_side(request.node, check_job)


def test_cancellation_rolls_back_analysis_date_and_supersedes_older_event(
    spark, tmp_path
):
    remaining_lines = [make_order_line(1, 1, 200), make_order_line(2, 2, 100)]
    job = RiskDashboard(
        create_order_lines_df(spark, [*remaining_lines, make_order_line(3, 3, 0)]),
        str(tmp_path),
    )

    job.process(
        create_order_feed_df(spark, [make_feed_event(2, "cancelled", hour=5, order=3)]),
        1,
    )
    job.process(
        create_order_feed_df(
            spark, [make_feed_event(1, "amended", hour=4, order=3, customer=3)]
        ),
        2,
    )

    detail_df = lapsewise.customer_detail(create_order_lines_df(spark, remaining_lines))
    assert_same_rows(job.result().collect(), detail_df.collect())
    for summary_fn in (lapsewise.kpi_summary, lapsewise.segment_summary):
        assert_same_rows(
            spark.read.parquet(str(tmp_path / summary_fn.__name__)).collect(),
            summary_fn(detail_df).collect(),
        )


def test_rewrites_only_affected_customers_when_analysis_date_is_unchanged(
    spark, tmp_path
):
    job = RiskTable(
        create_order_lines_df(
            spark,
            [
                make_order_line(1, 1, 0),
                make_order_line(2, 2, 100),
                make_order_line(3, 3, 50),
            ],
        ),
        str(tmp_path),
    )

    job.process(
        create_order_feed_df(
            spark,
            [
                make_feed_event(1, "cancelled", 1, order=3),
                make_feed_event(2, "placed", 1, 4, customer=2, age=9),
            ],
        ),
        1,
    )

    expected_df = lapsewise.risk_indicators(
        create_order_lines_df(
            spark,
            [
                make_order_line(1, 1, 0),
                make_order_line(2, 2, 100),
                make_order_line(2, 4, 9),
            ],
        )
    )
    assert_same_rows(job.result().collect(), expected_df.collect())
    written_df = spark.read.parquet(str(tmp_path / "customer_risk" / "batch=1"))
    assert {row.customer_id for row in written_df.collect()} == {2, 3}


def test_small_batch_does_not_shuffle_history(spark, small_dir, tmp_path, capsys):
    state_store = OrderBook(read_lines(spark, small_dir), str(tmp_path))
    for batch_id in (1, 2):
        changes = state_store.record(
            create_order_feed_df(
                spark, [make_feed_event(batch_id, "cancelled", 1, order=batch_id)]
            ),
            batch_id,
        )

    state_store.replaced_lines(changes, 2).explain()
    state_store.lines(2).explain()

    plans = capsys.readouterr().out
    assert "BroadcastHashJoin" in plans and "SortMergeJoin" not in plans


def test_backdated_first_order_empties_previous_cohort(spark, tmp_path):
    job = RetentionTable(
        create_order_lines_df(
            spark, [make_order_line(1, 1, 40), make_order_line(1, 2, 0)]
        ),
        str(tmp_path),
    )

    job.process(
        create_order_feed_df(
            spark, [make_feed_event(1, "amended", 1, order=1, customer=1, age=100)]
        ),
        1,
    )

    expected_df = lapsewise.monthly_retention(
        create_order_lines_df(
            spark, [make_order_line(1, 1, 100), make_order_line(1, 2, 0)]
        )
    )
    assert_same_rows(job.result().collect(), expected_df.collect())


def test_monthly_kpis_handle_months_left_empty_or_with_only_null_sales(spark, tmp_path):
    null_sales_line = make_order_line(1, 1, 0, sales=None)
    job = MonthlyKpiTable(
        create_order_lines_df(
            spark,
            [null_sales_line, make_order_line(1, 2, 0), make_order_line(2, 3, 40)],
        ),
        str(tmp_path),
    )

    job.process(
        create_order_feed_df(
            spark,
            [
                make_feed_event(1, "cancelled", 1, order=2),
                make_feed_event(2, "cancelled", 1, order=3),
            ],
        ),
        1,
    )

    assert_same_rows(
        job.result().collect(),
        lapsewise.monthly_kpis(
            create_order_lines_df(spark, [null_sales_line])
        ).collect(),
    )


def test_inactivity_alert_is_raised_as_date_advances_and_cleared_by_late_order(
    spark, tmp_path
):
    job = InactivityAlerts(
        create_order_lines_df(
            spark, [make_order_line(1, 1, 20), make_order_line(2, 2, 0)]
        ),
        str(tmp_path),
    )

    def place_order_and_get_alerts(
        batch_id: int, customer_id: int, age_days: int
    ) -> list:
        job.process(
            create_order_feed_df(
                spark,
                [
                    make_feed_event(
                        batch_id,
                        "placed",
                        batch_id,
                        10 + batch_id,
                        customer_id,
                        age_days,
                    )
                ],
            ),
            batch_id,
        )
        return job.result().select("customer_id", "inactivity_status").collect()

    assert place_order_and_get_alerts(1, customer_id=2, age_days=-10) == []
    assert place_order_and_get_alerts(2, customer_id=2, age_days=-11) == [(1, "Watch")]
    assert place_order_and_get_alerts(3, customer_id=1, age_days=-11) == []


def test_invalid_events_are_quarantined_once(spark, tmp_path):
    job = OrderTable(
        create_order_lines_df(spark, [make_order_line(1, 1, 0)]), str(tmp_path)
    )
    feed_df = create_order_feed_df(
        spark,
        [
            make_feed_event(1, "PLACED", 1, order=1, customer=1),
            make_feed_event(2, "amended", 1, order=1),
        ]
        * 2,
    )

    for batch_id in (1, 2):
        job.process(feed_df, batch_id)

    assert job.result().collect() == [make_order_line(1, 1, 0)]
    assert sorted(job.quarantine.read().select("event_id", "status").collect()) == [
        (1, "unknown_change_type"),
        (2, "missing_customer_id"),
    ]


def test_retried_restatement_reports_same_changed_months(spark, awkward_dir, tmp_path):
    for _ in range(2):
        changes_df = JOBS["restate_monthly_kpis"](spark, awkward_dir, str(tmp_path))

    assert_matches_sql(changes_df, "restate_monthly_kpis", awkward_dir)


def test_initial_risk_load_avoids_extra_history_scan_for_max_date(
    spark, small_dir, tmp_path, written_plans
):
    RiskTable(read_lines(spark, small_dir), str(tmp_path))

    scans = [
        plan_line
        for plan in written_plans
        for plan_line in plan.splitlines()
        if "order_lines.parquet" in plan_line
    ]
    assert len(scans) == 3 and all("customer_id" in scan for scan in scans)


@pytest.mark.parametrize(
    "undated",
    [[], [(1, None, 5, None, to_decimal(7), *(None,) * 5), (4, None, 6, *(None,) * 7)]],
)
def test_initial_risk_load_keeps_duplicate_and_incomplete_lines(
    spark, tmp_path, undated
):
    rows = [
        *[make_order_line(1, 1, 40)] * 2,
        make_order_line(2, None, 100, sales=None, name=None),
        make_order_line(None, 3, 0),
        *undated,
    ]
    history_df = create_order_lines_df(spark, rows)

    job = RiskTable(history_df, str(tmp_path))

    assert_same_rows(
        job.result().collect(), lapsewise.risk_indicators(history_df).collect()
    )


def test_risk_batch_pushes_filters_down_to_every_history_scan(
    spark, small_dir, tmp_path, written_plans
):
    job = RiskTable(read_lines(spark, small_dir), str(tmp_path))
    written_plans.clear()

    job.process(
        create_order_feed_df(
            spark, [make_feed_event(1, "placed", 1, order=5, customer=5)]
        ),
        1,
    )

    scans = [
        plan_line
        for plan in written_plans
        for plan_line in plan.splitlines()
        if "order_lines.parquet" in plan_line
    ]
    filter_pattern = r"order_(id|date)#\w+ (>=|=|IN)"
    assert scans and all(re.search(filter_pattern, scan) for scan in scans)


def test_orders_on_new_date_skip_profile_and_max_date_scans(
    spark, small_dir, tmp_path, written_plans, monkeypatch
):
    job = RiskTable(read_lines(spark, small_dir), str(tmp_path))
    monkeypatch.setattr(
        risk,
        "_last_day",
        lambda customers_df: pytest.fail("searched all customers for the date"),
    )

    job.process(
        create_order_feed_df(
            spark, [make_feed_event(1, "placed", 1, order=5, customer=5, age=-2000)]
        ),
        1,
    )

    [recent_scan] = [
        plan_line
        for plan_line in written_plans[-1].splitlines()
        if "order_lines.parquet" in plan_line
    ]
    assert "customer_name" not in recent_scan


def test_profiles_handle_cancelled_backdated_duplicate_and_null_name_lines(
    spark, tmp_path
):
    unchanged_lines = [
        *[make_order_line(1, 1, 300, name=None, city=None)] * 2,
        make_order_line(1, 1, 300, name=None, city="Port"),
        make_order_line(2, 30, 50, city="Hill"),
        make_order_line(3, 4, 50, city="Dale"),
        make_order_line(4, 6, 70, name="Bo"),
        make_order_line(None, 8, 20),
    ]
    job = RiskDashboard(
        create_order_lines_df(
            spark,
            [*unchanged_lines, make_order_line(1, 2, 0), make_order_line(4, 7, 10)],
        ),
        str(tmp_path),
    )
    events = [
        make_feed_event(1, "cancelled", 1, order=2),
        make_feed_event(2, "placed", 1, 20, customer=2, age=50),
        make_feed_event(3, "placed", 1, 21, customer=3, age=50),
        make_feed_event(4, "amended", 1, 7, customer=4, age=300),
    ]

    job.process(create_order_feed_df(spark, events * 2), 1)

    expected_df = lapsewise.customer_detail(
        create_order_lines_df(
            spark,
            [
                *unchanged_lines,
                make_order_line(2, 20, 50),
                make_order_line(3, 21, 50),
                make_order_line(4, 7, 300),
            ],
        )
    )
    compared_columns = (
        "customer_id",
        "customer_name",
        "city",
        "analysis_date",
        "last_order_date",
        "lifetime_sales",
    )
    assert_same_rows(
        job.result().select(*compared_columns).collect(),
        expected_df.select(*compared_columns).collect(),
    )
    city_by_customer = dict(job.result().select("customer_id", "city").collect())
    assert city_by_customer == {1: "Port", 2: "Hill", 3: "Town", 4: "Town", None: None}


def test_lifetime_metrics_handle_multi_day_orders_and_removal_of_last_non_null_amount(
    spark, tmp_path
):
    unchanged_lines = [
        make_order_line(1, 1, 50, sales=None, profit=None),
        make_order_line(2, 3, 95),
        make_order_line(2, 3, 85),
        make_order_line(3, 5, 0),
    ]
    cancelled_lines = [
        make_order_line(1, 2, 300),
        make_order_line(1, 2, 50),
        make_order_line(1, 2, 10, city="Port"),
        make_order_line(2, 2, 85),
    ]
    job = RiskTable(
        create_order_lines_df(
            spark, [*unchanged_lines, *cancelled_lines, make_order_line(2, 4, 400)]
        ),
        str(tmp_path),
    )

    job.process(
        create_order_feed_df(
            spark,
            [
                make_feed_event(1, "cancelled", 1, order=2),
                make_feed_event(2, "amended", 1, 4, customer=3, age=7),
            ],
        ),
        1,
    )

    expected_df = lapsewise.risk_indicators(
        create_order_lines_df(spark, [*unchanged_lines, make_order_line(3, 4, 7)])
    )
    assert_same_rows(job.result().collect(), expected_df.collect())
    lifetime_metrics_df = job.result().select(
        "customer_id", "total_orders", "active_order_days", "lifetime_sales"
    )
    assert sorted(lifetime_metrics_df.collect()) == [
        (1, 1, 1, None),
        (2, 1, 2, 20),
        (3, 2, 2, 20),
    ]


def test_late_contact_matches_only_orders_from_same_customer(spark):
    orders_df = spark.range(20_000).selectExpr(
        "id % 500 AS customer_id", f"id * {MICROS_PER_HOUR} AS micros", "id AS event_id"
    )
    contact_df = spark.range(1).selectExpr(
        "7L AS customer_id", f"{7 * MICROS_PER_HOUR} AS micros"
    )

    assert [
        row.event_id for row in filter_candidate_orders(contact_df, orders_df).collect()
    ] == [507]


def test_winback_state_holds_only_flagged_customers(spark, tmp_path):
    job = WinbackAlerts(
        create_order_lines_df(
            spark, [make_order_line(1, 1, 300), make_order_line(2, 2, 0)]
        ),
        str(tmp_path),
    )

    for batch_id, hour in enumerate((5, 3, 4), start=1):
        events = [
            make_feed_event(
                10 * batch_id + customer_id,
                "placed",
                hour,
                10 * batch_id + customer_id,
                customer_id,
                age=-1,
            )
            for customer_id in (1, 2, 3)
        ]
        job.process(create_order_feed_df(spark, events), batch_id)

    state_df = spark.read.parquet(str(tmp_path / "winback_alerts")).select(
        "batch", "customer_id"
    )
    assert sorted(state_df.collect()) == [(1, 1), (2, 1)]
    assert job.result().select("event_id", "silent_days").collect() == [(21, 301)]
