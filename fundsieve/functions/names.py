"""Helpers for referencing columns whose names come from user input or file headers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(names: Iterable[str]) -> list[str]:
    """Backtick-quote names so Spark reads them literally, even with dots or backticks in them."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def quoted_col(name: str) -> Column:
    """Return a column reference that treats ``name`` as a literal identifier."""
    return F.expr(*quoted([name]))


def as_column(value: Column | str) -> Column:
    """Convert a column name with ``quoted_col``, or return a ``Column`` unchanged."""
    return quoted_col(value) if isinstance(value, str) else value
