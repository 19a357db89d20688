"""Arithmetic with well-defined results for nulls, zero totals and zero-variance groups."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundsieve.functions.names import as_column
from fundsieve.functions.parsing import nan_to_null

# Added to the standard deviation to avoid division by zero in zero-variance groups.
MIN_STDDEV = 1e-6

# Scores equal to this many decimals are tied, since further digits depend on summation order.
TIE_DECIMALS = 9

_MICROS_PER_UNIT = 1e6


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without raising: 0/0 is null and x/0 is infinity with the sign of x."""
    div_by_zero = nan_to_null(numerator * math.inf)
    return F.when(denominator == 0, div_by_zero).otherwise(
        F.try_divide(numerator, denominator)
    )


def clip(
    value: Column, low: Column | float = 0.0, high: Column | float = 1.0
) -> Column:
    """Clip to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def split_amount(amount: Column | str) -> tuple[Column, Column]:
    """Split an amount into whole units and a remainder in micros (millionths).

    With up to six decimals both parts are integers, which doubles sum exactly up to 9e15. Whether
    a hedged portfolio nets to zero therefore does not depend on row order. Any further decimals
    are preserved as fractional micros.
    """
    amount = as_column(amount)
    units = F.rint(amount)
    cents = F.rint(amount * 100)
    fraction = amount - units
    micros = (
        F.when(cents / 100 == amount, F.rint(fraction * 100) * (_MICROS_PER_UNIT / 100))
        .when(
            F.rint(amount * _MICROS_PER_UNIT) / _MICROS_PER_UNIT == amount,
            F.rint(fraction * _MICROS_PER_UNIT),
        )
        .otherwise(fraction * _MICROS_PER_UNIT)
    )
    return units, F.nanvl(micros, F.lit(0.0))


def combine_amount_parts(units: Column, micros: Column) -> Column:
    """Combine summed ``split_amount`` parts into one amount, returning 0 for an empty sum."""
    carry = F.rint(micros / _MICROS_PER_UNIT)
    return or_zero(
        units + carry + (micros - carry * _MICROS_PER_UNIT) / _MICROS_PER_UNIT
    )


def exact_sum(amount: Column | str, multiplicity: Column | int = 1) -> Column:
    """Aggregate: sum signed amounts via ``split_amount``, counting each ``multiplicity`` times."""
    return combine_amount_parts(
        *(F.sum(part * multiplicity) for part in split_amount(amount))
    )


def exact_mean(value: Column | str) -> Column:
    """Aggregate: compute the mean, with no rounding error when all values are equal."""
    return clip(F.avg(value), F.min(value), F.max(value))


def correlation(x: Column | str, y: Column | str) -> Column:
    """Aggregate: compute Pearson correlation of non-null columns; null if either is constant."""
    return clip(
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)), -1.0, 1.0
    )


def zscore(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score of ``value``, or null if any argument is missing."""
    return nan_to_null((value - mean) / (stddev + MIN_STDDEV))


def weighted_sum(terms: Iterable[tuple[Column, Column | float]]) -> Column:
    """Sum ``value * weight`` over the terms; 0 if there are none, null if any value is null."""
    return sum((value * weight for value, weight in terms), F.lit(0.0))


def count_at_most(value: Column, sorted_array: Column, length: int) -> Column:
    """Count elements <= ``value`` in an ascending array of size ``length`` by binary search."""
    steps = F.lit([1 << bit for bit in reversed(range(max(length, 1).bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            can_advance = F.get(sorted_array, count + step - 1) <= target
            return F.when(can_advance, count + step).otherwise(count)

        return F.aggregate(steps, F.lit(0), advance)

    # Bind the value to a lambda argument so it is evaluated once rather than at every step.
    return F.transform(F.array(value), binary_search)[0]


def round_for_comparison(
    score: Column | str, decimals: int | None = TIE_DECIMALS
) -> Column:
    """Round a score for comparison, or leave it unrounded if ``decimals`` is ``None``."""
    score = as_column(score)
    # Avoid Spark's ``round``, which converts every value to a BigDecimal.
    return (
        score if decimals is None else F.rint(score * 10.0**decimals) / 10.0**decimals
    )
