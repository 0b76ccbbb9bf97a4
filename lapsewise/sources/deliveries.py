"""Parse CSV order exports stored as one row per file, with the full file text in ``content``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.columns import case_when, alias_columns
from lapsewise.schemas import LINE_COLUMNS

DELIVERY_COLUMNS = ("file_name", "delivery_id", "delivered_at")
EMPTY_FILE = "empty_file"
WRONG_HEADER = "wrong_header"
WRONG_FIELD_COUNT = "wrong_field_count"

# A record ends at the next unquoted line break, and a field at the next unquoted comma. Possessive quantifiers keep
# matching linear and avoid stack overflows. An unclosed quote consumes the rest of the file.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?+|\r(?!\n))++'
_FIELD_PATTERN = r',((?:[^",]++|"[^"]*+"?+)*+)'
_BOM_PATTERN = r"\A\x{FEFF}"


def get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the file name, ID and timestamp of each file's latest delivery, without reading file contents."""
    latest_df = deliveries_df.groupBy("file_name").agg(
        *alias_columns(latest="max(struct(delivered_at, delivery_id))")
    )
    return latest_df.select("file_name", "latest.delivery_id", "latest.delivered_at")


def parse_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Parse internal deliveries with :func:`parse_files`. The header must exactly match the ten raw columns."""
    return parse_files(deliveries_df, DELIVERY_COLUMNS)


def parse_files(
    files_df: DataFrame,
    file_keys: Sequence[str],
    header_map: Mapping[str, str] | None = None,
) -> DataFrame:
    """Split files into records and parse each into the ten raw fields. The ``file_keys`` columns identify a file.

    ``header_map`` maps each raw field to its header name, which must appear exactly once, in any position.

    Every file produces a header row with ``record_number`` 0, whose ``fault`` is set if the file was rejected.
    Accepted files also produce one row per record. A record with more or fewer fields than the header gets a ``fault``
    and keeps its raw text in ``record``. Records are repartitioned before parsing to spread large files across tasks.
    """
    text = F.regexp_replace("content", _BOM_PATTERN, "")
    split_df = files_df.select(
        *file_keys,
        F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0).alias("records"),
    )
    with_header_df = split_df.withColumn(
        "header", F.transform(_fields(F.get("records", 0)), _unquote)
    )

    header = F.col("header")
    expected_header = F.lit(
        [(header_map or {}).get(name, name) for name in LINE_COLUMNS]
    )
    if header_map is None:
        is_valid_header = header == expected_header
    else:
        is_valid_header = F.forall(
            expected_header,
            lambda name: F.size(F.array_remove(header, name)) == F.size(header) - 1,
        )
    header_metadata = {
        "file_fault": case_when(
            [(header.isNull(), EMPTY_FILE), (~is_valid_header, WRONG_HEADER)]
        ),
        "width": F.size(header),
        "places": F.transform(
            expected_header,
            lambda name: (F.array_position(header, name) - 1).cast("int"),
        ),
    }
    records_df = with_header_df.withColumns(header_metadata).selectExpr(
        *file_keys,
        *header_metadata,
        "posexplode(if(file_fault IS NULL, records, array(get(records, 0)))) AS (record_number, record)",
    )

    parsed_df = records_df.repartition(*file_keys, "record_number").withColumn(
        "fields", _fields(F.col("record"))
    )
    fault_expr = f"coalesce(file_fault, if(size(fields) = width, NULL, '{WRONG_FIELD_COUNT}')) AS fault"
    validated_df = parsed_df.selectExpr("*", fault_expr)
    values = {
        name: _unquote(F.expr(f"get(fields, places[{index}])"))
        for index, name in enumerate(LINE_COLUMNS)
    }
    return validated_df.select(
        *file_keys,
        "record_number",
        "fault",
        *alias_columns(record="if(fault IS NULL, NULL, record)", **values),
    )


def filter_well_formed_records(parsed_df: DataFrame) -> DataFrame:
    """Return the well-formed data records from the output of :func:`parse_files`."""
    return parsed_df.filter("record_number > 0 AND fault IS NULL").drop(
        "fault", "record"
    )


def unreadable_records(
    parsed_df: DataFrame, file_keys: Sequence[str] = ("file_name", "delivery_id")
) -> DataFrame:
    """Return rejected files and malformed records, with the rejection reason and raw text."""
    return parsed_df.filter("fault IS NOT NULL").selectExpr(
        *file_keys, "record_number", "fault AS reason", "record"
    )


def _fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape embedded ones. Empty fields, quoted or not, become null."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return case_when(
        [
            (field.isin("", '""'), None),
            (field.startswith('"') & field.endswith('"'), unescaped),
        ],
        field,
    )
