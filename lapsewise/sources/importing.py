"""Import order lines from external systems. Every record is either accepted or quarantined."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.columns import alias_columns
from lapsewise.functions.parsing import PARSERS, parse_date, parse_id
from lapsewise.operators.cleaning import accepted_lines, rejected_lines, validate_orders
from lapsewise.schemas import AMOUNT_TYPE
from lapsewise.sources import deliveries
from lapsewise.sources.orders import select_line_columns
from lapsewise.sources.storage import materialize

_ID_PARSERS = {"string": lambda text: text, "bigint": parse_id}


class Import(NamedTuple):
    """Import result: accepted ``lines``, ``quarantine`` rows with rejection reasons, and a single row of ``counts``."""

    lines: DataFrame
    quarantine: DataFrame
    counts: DataFrame


def import_files(
    files_df: DataFrame,
    file_keys: Sequence[str],
    header_map: Mapping[str, str],
    date_format: str,
    id_type: str = "string",
) -> Import:
    """Import CSV files stored as one row per file. Each order line keeps the ``file_keys`` columns of its file.

    A whole file is rejected if a header name from ``header_map`` is missing or duplicated. A record is rejected if its
    field count differs from the header's or it fails validation. String IDs keep their case and leading zeros.
    """
    validated_df = materialize(
        _validate_import(
            deliveries.parse_files(files_df, file_keys, header_map),
            date_format,
            id_type,
        )
    )
    records_df = deliveries.filter_well_formed_records(validated_df)
    rejected_df = rejected_lines(
        records_df, *file_keys, "record_number"
    ).withColumnRenamed("reject_reason", "reason")
    return Import(
        accepted_lines(records_df, *file_keys),
        deliveries.unreadable_records(validated_df, file_keys).unionByName(
            rejected_df, allowMissingColumns=True
        ),
        _count_import_records(
            validated_df, is_record="record_number > 0", fault="fault"
        ),
    )


def import_rows(
    df: DataFrame,
    column_map: Mapping[str, str],
    date_format: str,
    id_type: str = "string",
) -> Import:
    """Import a table with one row per order line.

    ``column_map`` maps order-line columns to source columns wherever their names differ.
    """
    selected_df = select_line_columns(df, column_map)
    formatted_columns = {
        name: F.col(name).try_cast(AMOUNT_TYPE).cast("string")
        for name in ("sales", "profit")
    }
    formatted_columns["order_date"] = F.date_format(
        F.col("order_date").cast("string").try_cast("date"), date_format
    )
    # Convert typed columns to the accepted string formats so the same validation rules apply to every source.
    string_columns = {
        name: F.coalesce(
            formatted_columns.get(name, F.lit(None)), F.col(name).cast("string")
        )
        for name, data_type in selected_df.dtypes
        if data_type != "string"
    }
    validated_df = materialize(
        _validate_import(selected_df.withColumns(string_columns), date_format, id_type)
    )
    rejected_df = rejected_lines(validated_df).withColumnRenamed(
        "reject_reason", "reason"
    )
    return Import(
        accepted_lines(validated_df),
        rejected_df,
        _count_import_records(validated_df, is_record="true", fault="NULL"),
    )


def _validate_import(raw_df: DataFrame, date_format: str, id_type: str) -> DataFrame:
    if id_type not in _ID_PARSERS:
        raise ValueError(
            f"Unknown id type {id_type!r}; use one of {', '.join(_ID_PARSERS)}"
        )
    id_parsers = dict.fromkeys(("customer_id", "order_id"), _ID_PARSERS[id_type])
    return validate_orders(
        raw_df,
        PARSERS
        | id_parsers
        | {"order_date": partial(parse_date, date_format=date_format)},
    )


def _count_import_records(
    validated_df: DataFrame, is_record: str, fault: str
) -> DataFrame:
    count_exprs = alias_columns(
        refused_files=f"count_if(NOT ({is_record}) AND {fault} IS NOT NULL)",
        records_read=f"count_if({is_record})",
        records_accepted=f"count_if({is_record} AND coalesce({fault}, reject_reason) IS NULL)",
    )
    return validated_df.agg(*count_exprs).selectExpr(
        "*", "records_read - records_accepted AS records_rejected"
    )
