"""Date, timestamp and ``yyyyMM`` month arithmetic, independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundsieve.functions.parsing import parse_day

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_year_month(day: Column | str) -> Column:
    """Format a date as ``yyyyMM``."""
    return F.lpad((F.year(day) * 100 + F.month(day)).cast("string"), 6, "0")


def shift_month(year_month: Column, n_months: int) -> Column:
    """Add ``n_months`` to a ``yyyyMM`` month, returning null if ``year_month`` is invalid."""
    first_day = parse_day(
        F.concat(F.overlay(year_month, F.lit("-"), 5, 0), F.lit("-01"))
    )
    return to_year_month(F.add_months(first_day, n_months))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def floor_to_units(micros: Column, unit: int) -> Column:
    """Floor-divide microseconds by ``unit`` using only integer arithmetic."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def utc_day(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return F.date_from_unix_date(floor_to_units(micros, MICROS_PER_DAY).cast("int"))


def date_to_epoch_micros(day: datetime.date) -> int:
    """Return midnight UTC of a date in epoch microseconds."""
    return (day - datetime.date(1970, 1, 1)).days * MICROS_PER_DAY
