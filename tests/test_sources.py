"""Tests for reading order lines from alternative source layouts, catalog tables and JDBC databases."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

import lapsewise
from lapsewise.plans import publish
from lapsewise.session import run_in_parallel
from lapsewise.sources.csv_files import export_csv
from lapsewise.sources.orders import WAREHOUSE_COLUMNS, scan_warehouse, to_order_lines
from lapsewise.sources.relations import (
    Database,
    UnreadableRelation,
    publish_table,
    read_relation,
)
from lapsewise.sources.storage import (
    intermediates_scope,
    materialize,
    get_checkpoint_dir,
)
from lapsewise.sources.tables import read_lines
from tests.building import make_order_line, create_order_lines_df
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize("source_format", ["csv", "table"])
def test_scan_warehouse_reads_csv_files_and_catalog_tables(
    spark, small_dir, tmp_path, source_format
):
    spark.sql("CREATE DATABASE IF NOT EXISTS shop")
    for name in WAREHOUSE_COLUMNS:
        table_df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if source_format == "csv":
            export_csv(table_df, tmp_path / f"{name}.csv")
        else:
            publish_table(table_df, f"shop.{name}", str(tmp_path / name))

    lines_df = scan_warehouse(
        spark, str(tmp_path) if source_format == "csv" else "shop", source_format
    )

    assert_matches_sql(lines_df, "scan_orders", small_dir)


def test_columns_are_mapped_by_name_or_expression(spark):
    source_df = create_order_lines_df(
        spark, [make_order_line(1, 2, 0)]
    ).withColumnsRenamed({"customer_id": "Customer No.", "sales": "net"})
    column_mapping = {
        "customer_id": "Customer No.",
        "sales": F.col("net") * 2,
        "order_date": F.lit("7.3.2024"),
    }

    mapped_row = to_order_lines(
        source_df, column_mapping, date_format="d.M.yyyy"
    ).first()

    assert (mapped_row.customer_id, mapped_row.sales, mapped_row.order_date) == (
        1,
        Decimal(20),
        date(2024, 3, 7),
    )


def test_null_customer_id_raises_instead_of_dropping_row(spark):
    with pytest.raises(Exception, match="no customer_id"):
        to_order_lines(
            create_order_lines_df(
                spark, [make_order_line(1, 2, 0), make_order_line(None, 3, 0)]
            )
        ).collect()


def test_missing_column_error_includes_column_name(spark, tmp_path):
    incomplete_df = create_order_lines_df(spark, [make_order_line(1, 2, 0)]).drop(
        "profit"
    )
    incomplete_df.write.parquet(str(tmp_path / "order_lines.parquet"))

    with pytest.raises(ValueError, match="margin"):
        to_order_lines(incomplete_df, {"profit": "margin"})
    with pytest.raises(ValueError, match="profit"):
        read_lines(spark, str(tmp_path))
    with pytest.raises(ValueError, match="profit"):
        lapsewise.register_views(incomplete_df)


def test_string_ids_match_numeric_id_results_and_ordering(spark, small_dir):
    string_ids_df = read_lines(spark, small_dir).withColumns(
        {name: F.concat(F.lit("ID-"), name) for name in ("customer_id", "order_id")}
    )

    ranked_df = lapsewise.priority_rank(lapsewise.customer_detail(string_ids_df))

    numeric_ids_df = ranked_df.withColumn(
        "customer_id", F.expr("bigint(substr(customer_id, 4))")
    )
    assert_matches_sql(numeric_ids_df, "priority_rank", small_dir, ordered=True)


def test_customer_profile_comes_from_max_string_order_id(spark):
    rows = [
        make_order_line(1, 0, 0, city=city) for city in ("A-10", "A-9", "A-90", "A-")
    ]
    lines_df = create_order_lines_df(spark, rows).withColumn("order_id", F.col("city"))

    assert lapsewise.customer_detail(lines_df).first().city == "A-90"


def test_published_table_round_trips_and_can_be_overwritten(
    spark, awkward_dir, small_dir, tmp_path
):
    for data_dir in (small_dir, awkward_dir):
        publish.read_relation(
            spark, data_dir, str(tmp_path), table_name="dashboard_customers"
        )

    assert_matches_sql(
        read_relation(spark, "dashboard_customers"), "customer_detail", awkward_dir
    )
    with pytest.raises(UnreadableRelation, match="no_such_view"):
        read_relation(spark, "no_such_view")


def test_jdbc_read_is_partitioned_across_connections(spark):
    # Use an embedded Derby database in the test JVM instead of a database server.
    url = "jdbc:derby:memory:shop;create=true"
    source_df = create_order_lines_df(
        spark, [make_order_line(n % 7, n, n) for n in range(50)]
    )
    source_df.toDF(*map(str.upper, source_df.columns)).coalesce(1).write.jdbc(
        url, "sold"
    )
    database = Database(url, split_column="order_date", connections=4)

    lines_df = lapsewise.scan_orders(spark, "sold", "table", database=database)

    assert lines_df.select(F.spark_partition_id()).distinct().count() == 4
    assert_same_rows(lines_df.collect(), source_df.collect())
    with pytest.raises(UnreadableRelation, match="unsold"):
        read_relation(spark, "unsold", database)
    with pytest.raises(ValueError, match="plain SQL name"):
        read_relation(spark, "sold; DROP TABLE sold", database)


def test_database_config_loads_from_environment_and_hides_password():
    # Dummy credentials.
    env_vars = {
        "PGHOST": "db",
        "PGDATABASE": "shop",
        "PGUSER": "ada",
        "PGPASSWORD": "made-up",
    }

    database = Database.from_environment(env_vars)

    assert database.url == "jdbc:postgresql://db:5432/shop"
    assert database.options == {"user": "ada", "password": "made-up"}
    assert "made-up" not in repr(database)
    with pytest.raises(ValueError, match="PGDATABASE"):
        Database.from_environment({})


def test_intermediates_scope_deletes_only_its_own_tables(spark):
    def get_input_paths(df) -> list[Path]:
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    unscoped_paths = get_input_paths(materialize(spark.range(3)))
    with intermediates_scope():
        scoped_paths = get_input_paths(materialize(spark.range(3)))
        scoped_paths += get_input_paths(
            *run_in_parallel(spark, lambda: materialize(spark.range(3)))
        )
        assert scoped_paths and all(path.exists() for path in scoped_paths)

    assert not any(path.exists() for path in scoped_paths)
    assert all(path.exists() for path in unscoped_paths)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=spark_context
    )

    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
