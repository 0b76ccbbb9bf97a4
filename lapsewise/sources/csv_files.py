"""Read and write CSV in a format that reporting tools can load without data loss."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from lapsewise.sources.storage import require_replaceable

# RFC 4180: embedded quotes are doubled, backslashes are literal, and whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Enough optional decimal places for every digit of the smallest double.
_PLAIN_NUMBER_FORMAT = "0.0" + "#" * 339


def export_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as CSV to the directory ``path``, overwriting any previous export, and return the row count.

    Each task writes its own UTF-8 part file with a header; reading the files in name order preserves row order.
    Nulls and empty strings are both written as empty fields, and numbers never use scientific notation.
    """
    require_replaceable(df.sparkSession, str(path))
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    formatted_df = df.withColumns(
        {name: _format_without_exponent(F.col(f"`{name}`")) for name in float_columns}
    )
    observation = Observation()
    writer = formatted_df.observe(
        observation, F.count("*").alias("records")
    ).write.options(**CSV_OPTIONS)
    writer.csv(str(path), mode="overwrite", header=True, emptyValue="", lineSep="\n")
    return observation.get["records"]


def _format_without_exponent(number: Column) -> Column:
    text = number.cast("string")
    decimal_text = F.call_function(
        "format_number", text.cast("double"), F.lit(_PLAIN_NUMBER_FORMAT)
    )
    return F.when(text.contains("E"), decimal_text).otherwise(text)


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`export_csv`, failing on a header mismatch or a malformed record."""
    reader = spark.read.options(**CSV_OPTIONS).schema(schema)
    return reader.csv(
        str(path),
        header=True,
        multiLine=True,
        lineSep="\n",
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read external CSV files as string columns named by the header row. Multiline fields are supported."""
    reader = spark.read.options(**CSV_OPTIONS)
    return reader.csv(
        str(path), header=True, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
