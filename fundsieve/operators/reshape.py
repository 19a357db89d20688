"""Row filtering, column selection, and reshaping between wide and long formats."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.names import as_column, quoted


def filter_non_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``.

    Unlike ``dropna``, this predicate is pushed down to the file scan.
    """
    return df.where(" AND ".join(f"{name} IS NOT NULL" for name in quoted(columns)))


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    measures: Mapping[str, Column],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot to one row per input row and measure, with ``id_cols``, the measure's name and value.

    Unlike with ``unpivot``, the names are string literals and need not be valid, distinct columns.
    """
    stack_args = [
        arg for name, measure in measures.items() for arg in (F.lit(name), measure)
    ]
    return df.select(
        *quoted(id_cols),
        F.stack(F.lit(len(measures)), *stack_args).alias(label_col, value_col),
    )


def spread(label_col: str, value: Column | str, names: Iterable[str]) -> list[Column]:
    """Return pivot aggregates that reverse ``melt``: the maximum value per label in ``names``."""
    label, value = F.col(label_col), as_column(value)
    return [F.max(F.when(label == name, value)).alias(name) for name in names]


def select_matching_columns(
    df: DataFrame, keys: Sequence[str], *substrings: str
) -> DataFrame:
    """Select ``keys`` and every other column whose name contains one of ``substrings``."""
    matching = [
        name
        for name in df.columns
        if name not in keys and any(part in name for part in substrings)
    ]
    return df.select(*quoted([*keys, *matching]))
