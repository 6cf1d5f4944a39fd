"""Strict string parsers that return null for invalid input.

A plain cast would also accept `1e3`, `2024-3` or `y`, so the format is validated before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, try_to_date, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    TimestampNTZType,
)

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = _INTEGER + r"(?:\.[0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

_PATTERNS_BY_TYPE = {
    IntegerType: _INTEGER,
    LongType: _INTEGER,
    DecimalType: _DECIMAL,
    TimestampNTZType: f"{_DATE} {_TIME}",
    BooleanType: "(?i:true|false)",
}


def get_type_pattern(data_type: DataType) -> str:
    """Return the regex that matches values of `data_type` in a CSV export."""
    return _PATTERNS_BY_TYPE[type(data_type)]


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse digits with an optional sign and fraction, rounding half away from zero to the scale of `data_type`."""
    return when(_full_match(text, _DECIMAL), text.try_cast(data_type))


def parse_integer(text: Column) -> Column:
    """Parse an integer formatted like `34`, `034` or `34.0`."""
    return when(
        _full_match(text, _INTEGER + r"(?:\.0++)?"),
        substring_index(text, ".", 1).try_cast("int"),
    )


def parse_date(text: Column, date_format: str | None = None) -> Column:
    """Parse a date, using the Spark pattern `date_format` if provided.

    The default format is `yyyy-MM-dd` with an optional time component, which is validated and then discarded.
    """
    if date_format:
        return try_to_date(text, date_format)
    return when(_full_match(text, f"{_DATE}(?:[ T]{_TIME})?"), text.try_cast("date"))


def parse_flag(text: Column) -> Column:
    """Parse yes/true/1 as 1 and no/false/0 as 0, ignoring case."""
    return when(_full_match(text, "(?i:yes|true|1)"), 1).when(
        _full_match(text, "(?i:no|false|0)"), 0
    )
