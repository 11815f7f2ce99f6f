"""Parse timestamps, numbers and booleans from strings.

Spark's casts accept more than the data formats allow (``1e3``, ``NaN``, ``2025``, time zones), so
each parser validates the format first. Leading and trailing spaces are ignored.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    raise_error,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)
from pyspark.sql.types import DataType

TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?\z"
DECIMAL_PATTERN = r"\A[+-]?\d+(?:\.\d+)?\z"
INTEGER_PATTERN = r"\A *([+-]?\d+)(?:\.0+)? *\z"


def _to_trimmed_string(value: Column) -> Column:
    return trim(value.cast("string"))


def lenient_time(value: Column) -> Column:
    """Parse a date or datetime as ``timestamp_ntz``, returning null for invalid input."""
    text = _to_trimmed_string(value)
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def is_invalid_timestamp(value: Column) -> Column:
    """Return true for unparseable timestamps, excluding missing ones (null, empty, only spaces)."""
    return (
        value.isNotNull()
        & (_to_trimmed_string(value) != "")
        & lenient_time(value).isNull()
    )


def strict_time(value: Column) -> Column:
    """Parse like :func:`lenient_time`, but raise on invalid input. Missing values become null."""
    error_message = concat(lit("Unreadable event time: "), value.cast("string"))
    parse_error = raise_error(error_message)
    return when(is_invalid_timestamp(value), parse_error).otherwise(lenient_time(value))


def decimal_number(value: Column) -> Column:
    """Parse a plain decimal such as ``3``, ``3.0`` or ``-2.5`` as a double. Null if invalid."""
    text = _to_trimmed_string(value)
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def decimal_text(value: Column) -> Column:
    """Normalise a plain decimal to its shortest form (``+02.50`` to ``2.5``). Null if invalid."""
    text = _to_trimmed_string(value)
    unpadded = regexp_replace(text, r"\A\+?(-?)0*(?=\d)", "$1")
    normalised = regexp_replace(unpadded, r"\.0+\z|(\.\d*[1-9])0+\z", "$1")
    return when(text.rlike(DECIMAL_PATTERN), regexp_replace(normalised, r"\A-0\z", "0"))


def parse_integer(text: Column, data_type: DataType | str) -> Column:
    """Parse ``30`` or ``30.0`` as an integer losslessly. Null on invalid input or overflow."""
    return regexp_extract(text, INTEGER_PATTERN, 1).try_cast(data_type)


def parse_boolean(text: Column) -> Column:
    """Parse ``true``/``1`` or ``false``/``0`` as a boolean, ignoring case. Null if invalid."""
    normalised = lower(trim(text))
    return when(normalised.isin("true", "1"), True).when(
        normalised.isin("false", "0"), False
    )


def normalize_text(text: Column) -> Column:
    """Lowercase text and trim Unicode whitespace, including tabs and non-breaking spaces."""
    return regexp_replace(lower(text), r"(?U)\A\s+|(?<!\s)\s+\z", "")
