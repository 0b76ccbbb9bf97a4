"""Tests for keyed and append-only tables that are updated incrementally in batches."""

import random

from pyspark.sql.types import StructType

from lapsewise.sources.batches import AppendTable, KeyedTable
from lapsewise.sources.storage import create_small_df

SCHEMA = "key int, value int"


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(SCHEMA),
        ["key"],
        max_pending=2,
        expiring=False,
    )
    rng, expected, expected_versions = random.Random(0), {}, []

    for batch_id in range(1, 8):
        deleted_keys = rng.sample(range(8), 2)
        upserts = {
            key: [batch_id] * rng.randint(1, 2) for key in rng.sample(range(8), 3)
        }
        expected = {
            key: values for key, values in expected.items() if key not in deleted_keys
        } | upserts
        expected_versions.append(
            sorted((key, value) for key, values in expected.items() for value in values)
        )
        upserts_df = create_small_df(
            spark,
            [(key, value) for key, values in upserts.items() for value in values],
            SCHEMA,
        )
        table.replace(
            upserts_df,
            batch_id,
            cleared=create_small_df(spark, [(key,) for key in deleted_keys], "key int"),
        )

    assert [
        sorted(table.read(batch_id).collect()) for batch_id in range(1, 8)
    ] == expected_versions
    assert sorted(path.name for path in tmp_path.glob("snapshot=*")) == [
        "snapshot=3",
        "snapshot=6",
    ]


def test_keyed_table_deletes_only_its_own_superseded_directories(spark, tmp_path):
    previous_run_table, table = (
        KeyedTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"])
        for _ in range(2)
    )
    previous_run_table.overwrite(create_small_df(spark, [(1, 0)], SCHEMA), 0)

    for batch_id, write in enumerate(
        [
            table.overwrite,
            table.replace,
            table.overwrite,
            table.replace,
            table.overwrite,
        ],
        1,
    ):
        write(create_small_df(spark, [(1, batch_id)], SCHEMA), batch_id)

    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "batch=4",
        "snapshot=0",
        "snapshot=3",
        "snapshot=5",
    ]
    assert (table.read(4).collect(), table.read().collect()) == ([(1, 4)], [(1, 5)])


def test_uncommitted_batch_is_ignored_until_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"])
    assert (table.last_batch(), table.read().collect()) == (None, [])
    table.overwrite(create_small_df(spark, [(1, 0)], SCHEMA), 0)
    writer = create_small_df(
        spark, [(1, 99, False)], f"{SCHEMA}, cleared boolean"
    ).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        str(tmp_path / "batch=1")
    )

    assert (table.last_batch(), table.read().collect()) == (0, [(1, 0)])
    table.replace(create_small_df(spark, [(1, 1)], SCHEMA), 1)
    assert (table.last_batch(), table.read().collect()) == (1, [(1, 1)])


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "log"), StructType.fromDDL(SCHEMA))
    assert table.read().collect() == []

    for batch_id in (1, 2, 2):
        table.append(create_small_df(spark, [(batch_id, 0)], SCHEMA), batch_id)

    assert sorted(table.read().collect()) == [(1, 0), (2, 0)]
    assert table.read(up_to=1).collect() == [(1, 0)]
