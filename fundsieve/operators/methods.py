"""Feature method and adjustment types, and their built-in implementations.

To add your own, pass ``{**BUILT_IN_METHODS, "name": Kind(function)}`` wherever ``methods`` is accepted.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsieve.columns import ASSET_CLASS, ISSUER, MARKET_VALUE, RELATED_PARTY
from fundsieve.functions.arithmetic import (
    split_amount,
    clip,
    combine_amount_parts,
    or_zero,
    safe_divide,
)
from fundsieve.functions.names import quoted_col
from fundsieve.functions.parsing import listed_flag, parse_numeric_column
from fundsieve.manifest import ManifestError
from fundsieve.operators.rollup import Measure, PartialAggregate

# Value that marks an issuer as a related party of the fund in the filings.
RELATED_PARTY_FLAG = "S"


@dataclass(frozen=True)
class Method:
    """A function that a manifest can reference by name. Each subclass documents its signature."""

    function: Callable


class RollupMethod(Method):
    """``(rows, *args) -> Measure``. All such features share one scan and support streaming."""


class RowMethod(Method):
    """``(column, *args) -> Column``, summed per group. It may call a scalar pandas UDF."""


class AggregateMethod(Method):
    """``(column, *args) -> aggregate Column``, or a grouped-aggregate pandas UDF.

    A pandas UDF loads each group into one task; prefer ``SortedMethod`` for very large groups.
    """


class SortedMethod(Method):
    """``(value, position, group_size, *args) -> aggregate Column``, for order statistics.

    It receives the column's numeric values with their zero-based ascending position in the group.
    The sort is distributed, so groups may be of any size. A group without numeric values gets null.
    """


class TableMethod(Method):
    """``(rows, keys, *args) -> DataFrame`` with the keys and one value column, one row per group."""


class Adjustment(Method):
    """``(value) -> Column``, applied to each aggregated value."""


class ColumnAdjustment(Method):
    """``(table, value) -> Column``, for adjustments that need all values of the feature."""


FEATURE_KINDS = (RollupMethod, RowMethod, AggregateMethod, SortedMethod, TableMethod)
ADJUSTMENT_KINDS = (Adjustment, ColumnAdjustment)

Methods = Mapping[str, Method]


def find_column(rows: DataFrame, name: str) -> str | None:
    """Resolve a column name case-insensitively, as Spark does; return None if it is missing."""
    return next(
        (column for column in rows.columns if column.lower() == str(name).lower()), None
    )


def require_column(rows: DataFrame, name: str) -> str:
    """Resolve a column name with ``find_column``, raising ``ManifestError`` if it is missing."""
    resolved = find_column(rows, name)
    if resolved is None:
        raise ManifestError(f"Unknown column {name!r}; the dataset has {rows.columns}.")
    return resolved


def max_part(rows: DataFrame, name: str) -> PartialAggregate:
    """Return the partial aggregate for a column's numeric maximum."""
    name = require_column(rows, name)
    return PartialAggregate(("peak", name), F.max, parse_numeric_column(rows, name))


def sum_parts(rows: DataFrame, name: str) -> tuple[PartialAggregate, ...]:
    """Return the partial sums of a column's units and millionths, for ``combine_amount_parts``."""
    name = require_column(rows, name)
    inputs = {f"_amount_{name}": parse_numeric_column(rows, name)}
    parts = zip(("units", "millionths"), split_amount(*inputs))
    return tuple(
        PartialAggregate((kind, name), F.sum, value, inputs) for kind, value in parts
    )


def sum_subtotals(*partials: Column) -> Column:
    """Aggregate the partial sums from ``sum_parts`` into a total amount."""
    return combine_amount_parts(*map(F.sum, partials))


def maximum(rows: DataFrame, name: str) -> Measure:
    """Return a measure for the maximum numeric value, or null if there is none."""
    return Measure(lambda _, partial_max: F.max(partial_max), (max_part(rows, name),))


def total(rows: DataFrame, name: str) -> Measure:
    """Return a measure for the sum of the numeric values, or 0 if there are none."""
    return Measure(lambda _, *partials: sum_subtotals(*partials), sum_parts(rows, name))


def distinct_count(rows: DataFrame, name: str) -> Measure:
    """Return a measure for the exact count of distinct non-null values."""
    return Measure(F.count, by=require_column(rows, name))


def weighted_share(
    rows: DataFrame, label: str, listed: Sequence, value: str = MARKET_VALUE
) -> Measure:
    """Return a measure for the share of total ``value`` in rows whose ``label`` is in ``listed``."""
    label = require_column(rows, label)
    return _share_measure(rows, quoted_col(label).isin(list(listed)), value)


def class_share(rows: DataFrame, classes: Sequence[str]) -> Measure:
    """The share held in the given asset classes; a dataset without classes holds none of them."""
    if find_column(rows, ASSET_CLASS) is None:
        return _share_measure(rows, F.lit(False), MARKET_VALUE)
    return weighted_share(rows, ASSET_CLASS, classes)


def related_share(rows: DataFrame) -> Measure:
    """Return a measure for the share held in related-party issuers."""
    return weighted_share(rows, RELATED_PARTY, [RELATED_PARTY_FLAG])


def _share_measure(rows: DataFrame, condition: Column, value: str) -> Measure:
    def finalize(_: Column, *partials: Column) -> Column:
        return safe_divide(sum_subtotals(*partials[2:]), sum_subtotals(*partials[:2]))

    total_parts = sum_parts(rows, value)
    matched_parts = (
        PartialAggregate(object(), F.sum, F.when(condition, part.value))
        for part in total_parts
    )
    return Measure(finalize, (*total_parts, *matched_parts))


def concentration(
    rows: DataFrame, by: str = ISSUER, value: str = MARKET_VALUE
) -> Measure:
    """Return a measure for the Herfindahl-Hirschman index: the sum of squared shares per ``by`` value.

    Rows with a null ``by`` are excluded. The index is 0 if the total for every ``by`` value is 0,
    and infinite if the totals cancel out.
    """

    def finalize(member: Column, *partials: Column) -> Column:
        member_total = F.when(member.isNotNull(), combine_amount_parts(*partials))
        group_total = sum_subtotals(
            *(F.when(member.isNotNull(), part) for part in partials)
        )
        return or_zero(
            safe_divide(F.sum(F.pow(member_total, 2)), F.pow(group_total, 2))
        )

    return Measure(
        finalize, sum_parts(rows, value), require_column(rows, by), needs_member=True
    )


BUILT_IN_METHODS: Methods = MappingProxyType(
    {
        "max": RollupMethod(maximum),
        "sum": RollupMethod(total),
        "nunique": RollupMethod(distinct_count),
        "isin": RowMethod(listed_flag),
        "weighted_share": RollupMethod(weighted_share),
        "class_share": RollupMethod(class_share),
        "related_share": RollupMethod(related_share),
        "hhi": RollupMethod(concentration),
        # Aliases of the previous three methods, used by existing manifests.
        "credito_share_feature_fn": RollupMethod(class_share),
        "related_party_share_feature_fn": RollupMethod(related_share),
        "hhi_feature_fn": RollupMethod(concentration),
        "clip": Adjustment(clip),
        "log": Adjustment(F.log1p),
        "coalesce": Adjustment(or_zero),
    }
)
