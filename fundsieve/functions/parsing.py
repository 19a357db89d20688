"""Strict parsers for string fields in the source feeds. Invalid values become null."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from fundsieve.functions.names import as_column, quoted_col

# Spark's casts alone are too lenient: they accept "7.00D", "NaN", "0x1p3" and "2025-1".
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_UNSIGNED_INT_PATTERN = r"\A[0-9]{1,18}\z"


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal as a double, allowing a sign, point, exponent and space padding."""
    text = as_column(text)
    number = text.try_cast("double")
    validated = F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)
    # Fast path that skips the regex for nearly all values: a short string with no leading
    # whitespace only parses with an exponent appended if it is a plain decimal.
    can_use_fast_path = (F.octet_length(text) < 100) & (text >= "+")
    fast_path = F.when(
        can_use_fast_path, F.concat(text, F.lit("e0")).try_cast("double")
    )
    return F.coalesce(fast_path, validated)


def parse_day(text: Column | str) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    text = as_column(text)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_serial_number(text: Column | str) -> Column:
    """Parse a string of 1 to 18 digits as a bigint."""
    text = as_column(text)
    return F.when(text.rlike(_UNSIGNED_INT_PATTERN), text.try_cast("long"))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null; Spark would otherwise sort it above every number."""
    return F.nanvl(value, F.lit(None))


def parse_numeric_column(df: DataFrame, name: str) -> Column:
    """Convert a string or typed column of ``df`` to a double, replacing NaN with null."""
    data_type = df.schema[name].dataType
    value = quoted_col(name)
    if isinstance(data_type, StringType):
        return parse_number(value)
    return nan_to_null(
        value if isinstance(data_type, DoubleType) else value.cast("double")
    )


def listed_flag(value: Column, listed: Iterable) -> Column:
    """Return 1 if ``value`` exactly matches an item in ``listed``, else 0 (including for null)."""
    return F.when(value.isin(list(listed)), 1).otherwise(0).cast("long")
