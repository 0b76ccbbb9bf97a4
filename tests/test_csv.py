"""Tests for CSV export and ingestion, using Python's csv module as the reference."""

import csv
import io
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st

from lapsewise.plans import ingest, live
from lapsewise.schemas import LINE_COLUMNS, ORDER_FILES, PARTNER_HEADERS
from lapsewise.sources import deliveries
from lapsewise.sources.csv_files import export_csv, read_export
from lapsewise.sources.storage import create_small_df
from tests import awkward_data
from tests.awkward_data import NAMES, AS_OF_TIMESTAMP
from tests.building import make_order_line, create_order_lines_df

HEADER = ",".join(LINE_COLUMNS)
RARE_CHARACTERS = "".join(map(chr, (0, 0x85, 0xE9, 0xFEFF, 0xFFFE, 0xFFFF, 0x1F600)))
FIELD_VALUES = st.text(
    st.sampled_from("a01 ,\"\\\r\n\t#'" + RARE_CHARACTERS), max_size=6
)
FAST_HYPOTHESIS_SETTINGS = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)


def read_csv_records(path: Path) -> list[list[str]]:
    """Return the records of an exported CSV file or directory in file order, excluding headers."""
    records = []
    for part_file in [path] if path.is_file() else sorted(path.glob("part-*.csv")):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            records += list(csv.reader(csv_file))[1:]
    return records


@FAST_HYPOTHESIS_SETTINGS
@given(st.lists(st.one_of(st.none(), FIELD_VALUES), min_size=150, max_size=200))
@example([*NAMES, "\r", "end\r", '"', '""', '\\"', " \n"])
def test_export_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    export_dir = tmp_path_factory.mktemp("export") / "new" / "texts"
    df = create_small_df(
        spark,
        [(text, n, text) for n, text in enumerate(texts)],
        "a string, n int, z string",
    )

    assert export_csv(df, export_dir) == len(texts)

    assert read_csv_records(export_dir) == [
        [text or "", str(n), text or ""] for n, text in enumerate(texts)
    ]
    loaded_rows = sorted(
        read_export(spark, export_dir, df.schema).collect(), key=lambda row: row.n
    )
    assert loaded_rows == [
        (text or None, n, text or None) for n, text in enumerate(texts)
    ]


def test_export_avoids_scientific_notation_and_overwrites_previous_export(
    spark, tmp_path
):
    rows = [
        (1.25e15, Decimal("1E+20"), date(2024, 2, 9)),
        (-3e-9, Decimal(0), None),
        (88.6, None, None),
    ]
    df = create_small_df(spark, rows, "x double, amount decimal(38,2), day date")

    export_csv(df.union(df), tmp_path / "numbers")
    export_csv(df, tmp_path / "numbers")

    assert read_csv_records(tmp_path / "numbers") == [
        ["1250000000000000.0", "100000000000000000000.00", "2024-02-09"],
        ["-0.000000003", "0.00", ""],
        ["88.6", "", ""],
    ]
    assert sorted(
        read_export(spark, tmp_path / "numbers", df.schema).collect()
    ) == sorted(rows)


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")

    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            export_csv(spark.range(1), target)

    assert (tmp_path / "notes.txt").read_text() == "keep me"


@FAST_HYPOTHESIS_SETTINGS
@given(
    st.lists(st.lists(FIELD_VALUES, min_size=9, max_size=11), min_size=25, max_size=30),
    st.booleans(),
)
def test_parse_deliveries_round_trips_well_formed_records(spark, records, quote_all):
    content = io.StringIO()
    csv.writer(
        content, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows([LINE_COLUMNS, *records])
    files_df = create_small_df(
        spark, [(1, "orders.csv", AS_OF_TIMESTAMP, content.getvalue())], ORDER_FILES
    )

    parsed_df = deliveries.filter_well_formed_records(
        deliveries.parse_deliveries(files_df)
    ).select("record_number", *LINE_COLUMNS)

    assert sorted(parsed_df.collect()) == [
        (record_number, *(field or None for field in record))
        for record_number, record in enumerate(records, start=1)
        if len(record) == 10
    ]


def test_malformed_files_and_records_are_quarantined_once(spark, tmp_path):
    # Synthetic files, each covering a different malformed input or edge case.
    valid_record = "1,Ada,2,3/7/2024,5,1,Home,North,East,Town"
    long_quoted_record = (
        '1,"' + 'a""\n' * 50_000 + '",2,3/7/2024,5,1,Home,North,East,Town'
    )
    contents = {
        "empty.csv": "",
        "header.csv": f"id,name\n{valid_record}",
        "footer.csv": f"{HEADER}\n{valid_record}\nTotal: 1\n",
        "long.csv": f"{HEADER}\n{long_quoted_record}\n{valid_record}",
        "open_quote.csv": f'{HEADER}\n{valid_record}\n1,"Ada,2\n{valid_record}',
    }
    rows = [
        (n, name, AS_OF_TIMESTAMP, content)
        for n, (name, content) in enumerate(contents.items())
    ]
    data_dir = awkward_data.write_data_dir(tmp_path / "in", {"order_files": rows})

    for _ in range(2):
        raw_df = ingest.load_order_files(spark, data_dir, str(tmp_path / "out"))

    assert dict(raw_df.groupBy("file_name").count().collect()) == {
        "footer.csv": 1,
        "long.csv": 2,
        "open_quote.csv": 1,
    }
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "unreadable_records"))
    assert sorted(quarantine_df.select("file_name", "reason").collect()) == [
        ("empty.csv", "empty_file"),
        ("footer.csv", "wrong_field_count"),
        ("header.csv", "wrong_header"),
        ("open_quote.csv", "wrong_field_count"),
    ]


def test_batch_and_streaming_jobs_tolerate_very_wide_records_and_headers(
    spark, tmp_path
):
    # Synthetic files, two of them deliberately corrupted.
    valid_record = "1,Ada,2,3/7/2024,5,1,Home,North,East,Town"
    wide_record = "," * 30_000
    contents = {
        "good.csv": f"{HEADER}\n{valid_record}",
        "record.csv": f"{HEADER}\n{wide_record}\n{valid_record}",
        "top.csv": wide_record,
    }
    rows = [
        (n, name, AS_OF_TIMESTAMP, content)
        for n, (name, content) in enumerate(contents.items())
    ]
    data_dir = awkward_data.write_data_dir(tmp_path / "in", {"order_files": rows})

    raw_df = ingest.load_order_files(spark, data_dir, str(tmp_path / "job"))
    ingestion_log_df = live.stream_order_files(
        spark, data_dir, str(tmp_path / "stream")
    )

    assert sorted(row.file_name for row in raw_df.collect()) == [
        "good.csv",
        "record.csv",
    ]
    quarantine_df = spark.read.parquet(
        str(tmp_path / "job" / "unreadable_records")
    ).select("file_name", "reason")
    assert sorted(quarantine_df.collect()) == [
        ("record.csv", "wrong_field_count"),
        ("top.csv", "wrong_header"),
    ]
    assert sorted(
        ingestion_log_df.select(
            "file_name", "status", "accepted_lines", "malformed_records"
        ).collect()
    ) == [
        ("good.csv", "loaded", 1, 0),
        ("record.csv", "loaded", 1, 1),
        ("top.csv", "refused", 0, 0),
    ]


def test_import_accepts_or_quarantines_every_file_and_record(spark, tmp_path):
    # Synthetic exports with deliberately corrupted records.
    header = ",".join(["Note", *PARTNER_HEADERS.values()])
    valid_record = "-, 007 ,Ada,W-2,7.3.2024,5.00005,,Home,N,E,Town"
    records = [
        valid_record,
        valid_record,
        valid_record.replace(" 007 ", ""),
        valid_record.replace("7.3.", "3/7/"),
        valid_record + "," * 30_000,
    ]
    rows = [
        (1, "a.csv", "\n".join([header, *records])),
        (2, "b.csv", f"{header},Town\n{valid_record},x"),
        (3, "c.csv", None),
    ]
    data_dir = awkward_data.write_data_dir(tmp_path / "in", {"partner_exports": rows})

    for _ in range(2):
        lines_df = ingest.import_orders(spark, data_dir, str(tmp_path))

    expected_row = (
        1,
        "007",
        "Ada",
        "W-2",
        date(2024, 3, 7),
        Decimal("5.0001"),
        None,
        "Home",
        "N",
        "E",
        "Town",
    )
    assert lines_df.collect() == [expected_row] * 2
    assert spark.read.parquet(str(tmp_path / "import_counts")).collect() == [
        (2, 5, 2, 3)
    ]
    assert sorted(
        spark.read.parquet(str(tmp_path / "import_quarantine"))
        .select("file_name", "reason")
        .collect()
    ) == [
        ("a.csv", "invalid_order_date"),
        ("a.csv", "missing_customer_id"),
        ("a.csv", "wrong_field_count"),
        ("b.csv", "wrong_header"),
        ("c.csv", "empty_file"),
    ]


def test_parquet_import_quarantines_incomplete_rows(spark, tmp_path):
    rows = [make_order_line(1, 2, 0, sales=12_500_000), make_order_line(None, 3, 0)]
    source_df = create_order_lines_df(spark, rows)
    source_df.withColumn("sales", source_df.sales.cast("double")).write.parquet(
        str(tmp_path / "source")
    )

    lines_df = ingest.import_orders(
        spark, str(tmp_path / "source"), str(tmp_path), "parquet", id_type="bigint"
    )

    assert lines_df.collect() == rows[:1]
    assert spark.read.parquet(str(tmp_path / "import_counts")).collect() == [
        (0, 2, 1, 1)
    ]
