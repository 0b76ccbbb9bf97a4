"""Strict parsers for string fields. Each returns null for malformed input."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats: ids are digits only; dates have a one- or two-digit day and month and a year of 1900 or later;
# amounts have an optional sign and no thousands separators or exponent.
TRIM_CHARS = " \t\r\n"
ID_PATTERN = r"\A[0-9]{1,18}\z"
DATE_PART_PATTERNS = {
    "d": "(?<day>[0-9]{1,2})",
    "M": "(?<month>[0-9]{1,2})",
    "y": "(?<year>19[0-9]{2}|[2-9][0-9]{3})",
}
AMOUNT_PATTERN = r"\A[+-]?[0-9]{1,13}(\.[0-9]+)?\z"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks. Other whitespace characters are preserved."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def trim_to_null(text: Column | str) -> Column:
    """Trim a string and return null if the result is empty."""
    return F.nullif(trim_whitespace(text), F.lit(""))


def parse_id(text: Column) -> Column:
    """Parse a customer or order id, ignoring leading zeros."""
    return F.when(text.rlike(ID_PATTERN), text).try_cast("bigint")


def parse_date(text: Column, date_format: str = "M/d/yyyy") -> Column:
    """Parse a valid calendar date. Formats other than a delimited day, month and year fall back to Spark's parser."""
    match = re.fullmatch(
        r"(dd?|MM?|yyyy)([-./ ])(dd?|MM?|yyyy)\2(dd?|MM?|yyyy)", date_format
    )
    if not match:
        return F.try_to_date(text, date_format)
    pattern = (
        r"\A"
        + re.escape(match[2]).join(
            DATE_PART_PATTERNS[part[0]] for part in match.group(1, 3, 4)
        )
        + r"\z"
    )
    return F.when(
        text.rlike(pattern), F.regexp_replace(text, pattern, "${year}-${month}-${day}")
    ).try_cast("date")


def parse_amount(text: Column) -> Column:
    """Parse an amount, rounding half away from zero to four decimal places."""
    return F.when(text.rlike(AMOUNT_PATTERN), text).try_cast("decimal(18,4)")


# Parsers for the typed columns of an order line, in the order that validation errors are reported.
PARSERS = {
    "customer_id": parse_id,
    "order_id": parse_id,
    "order_date": parse_date,
    "sales": parse_amount,
    "profit": parse_amount,
}
