"""Readers for the data directory, which has one Parquet file or directory per table, named ``<table>.parquet``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lapsewise import schemas
from lapsewise.sources.storage import join_path, is_file


class CampaignTables(NamedTuple):
    """Input tables for campaign measurement, in the argument order of the campaign operators."""

    contacts: DataFrame
    campaigns: DataFrame
    lines: DataFrame


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in the data directory."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from :data:`lapsewise.schemas.TABLES`."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order lines used by the reports, checking and casting their columns. IDs may be numeric or strings."""
    path = table_path(data_dir, "order_lines")
    lines = spark.read.parquet(path)
    schemas.require_columns(lines, schemas.LINE_COLUMNS, path)
    return schemas.cast_line_columns(lines)


def read_campaign_tables(spark: SparkSession, data_dir: str) -> CampaignTables:
    """Read the campaign contacts, campaigns and order lines tables."""
    contacts, campaigns = (
        read_table(spark, data_dir, name) for name in ("campaign_contacts", "campaigns")
    )
    return CampaignTables(contacts, campaigns, read_lines(spark, data_dir))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a file stream that processes each new file once."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        join_path(data_dir, f"{{{name}}}.parquet") if is_file(spark, path) else path
    )
