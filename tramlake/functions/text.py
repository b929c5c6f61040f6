"""Strict parsing of raw strings. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, replace, trim, when

from tramlake.functions import ColumnOrName, as_column

PADDED_INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,18} *\z"
PADDED_ISO_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(text), lit(""))


def strip_carriage_returns(text: ColumnOrName) -> Column:
    """Remove carriage returns left by CRLF line endings, returning null if the result is empty."""
    return empty_to_null(replace(as_column(text), lit("\r")))


def parse_id(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer of 1 to 18 digits, allowing surrounding spaces."""
    return when(
        as_column(text).rlike(PADDED_INTEGER_PATTERN), trim(text).try_cast("bigint")
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format, allowing surrounding spaces."""
    return when(
        as_column(text).rlike(PADDED_ISO_DATE_PATTERN), trim(text).try_cast("date")
    )
