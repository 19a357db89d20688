"""Two-stage aggregation that computes many measures per group in one scan and two shuffles.

Sums, maxima, distinct counts and concentration indexes can all be derived from partial aggregates
(subtotals) per group and *member*, where a member is one value of a column such as the issuer. The
first shuffle is keyed by group and member, which spreads a large portfolio over many tasks, and the
second moves one row per group and task. Subtotals can be merged across batches, so streaming jobs
can reuse the same logic.
"""

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.names import quoted_col, quoted

MEMBER = "_member"

_GRAIN = "_grain"


@dataclass(frozen=True)
class PartialAggregate:
    """A row-level expression and the function (``sum``, ``max`` or ``min``) that aggregates it.

    Partial aggregates with the same ``identity`` are computed once and shared between measures.
    ``value`` may reference ``inputs``, expensive columns that are added to the rows first.
    """

    identity: Hashable
    combine: Callable[[Column], Column] = field(compare=False)
    value: Column = field(compare=False)
    inputs: Mapping[str, Column] = field(compare=False, default_factory=dict)


@dataclass(frozen=True)
class Measure:
    """A final aggregate computed from partial aggregates.

    ``finish`` receives the member and one subtotal column per entry in ``parts``. ``by`` names the
    member column; without it the grain of the subtotals is unspecified. If ``needs_member`` is set,
    the measure does not exist for a group in which that column is always null.
    """

    finish: Callable[..., Column]
    parts: tuple[PartialAggregate, ...] = ()
    by: str | None = None
    needs_member: bool = False


def exists_flag_name(measure_name: str) -> str:
    """Return the name of the column that flags whether a ``needs_member`` measure exists."""
    return f"_exists_{measure_name}"


class Rollup:
    """Computes named measures grouped by ``keys``."""

    def __init__(self, keys: Sequence[str], measures: Mapping[str, Measure]):
        self._keys = list(keys)
        self._measures = dict(measures)
        # Each member column defines a grain. Measures without one default to the first grain, so
        # sort the grains that already have partial aggregates first.
        member_measures = sorted(
            (m for m in measures.values() if m.by), key=lambda m: not m.parts
        )
        grains = dict.fromkeys(m.by for m in member_measures) or [None]
        self._grains = {by: f"_by_{i}" for i, by in enumerate(grains)}
        parts = dict.fromkeys(part for m in measures.values() for part in m.parts)
        self._part_names = {part: f"_part_{i}" for i, part in enumerate(parts)}

    def compute(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` to one row per group with all measures."""
        return self.finished(self.merged(self.subtotals(df)))

    def subtotals(self, df: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
        """Expand each row into one single-row subtotal per grain, keeping ``extra_keys``."""
        keys = [*self._keys, *extra_keys]
        id_cols = quoted([*keys, *self._part_names.values()])
        grains = list(self._grains.values())
        by_grain = self._reduced(df, keys).unpivot(id_cols, grains, _GRAIN, MEMBER)
        parts = []
        for part, name in self._part_names.items():
            part_grains = sorted(
                {self._grain(m) for m in self._measures.values() if part in m.parts}
            )
            parts.append(
                F.when(F.col(_GRAIN).isin(part_grains), F.col(name)).alias(name)
            )
        return by_grain.select(*quoted(keys), _GRAIN, MEMBER, *parts)

    def merged(self, subtotals: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
        """Merge ``subtotals`` from any number of batches by group, ``extra_keys`` and member."""
        totals = [
            part.combine(F.col(name)).alias(name)
            for part, name in self._part_names.items()
        ]
        return _aggregate(subtotals, [*self._keys, *extra_keys, _GRAIN, MEMBER], totals)

    def finished(
        self, merged_df: DataFrame, extra_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Compute all measures per group and ``extra_keys`` from subtotals merged on those keys."""
        aggregates = []
        for name, measure in self._measures.items():
            in_grain = F.col(_GRAIN) == self._grain(measure)
            member = F.when(in_grain, F.col(MEMBER))
            parts = [
                F.when(in_grain, F.col(self._part_names[part]))
                for part in measure.parts
            ]
            aggregates.append(measure.finish(member, *parts).alias(name))
            if measure.needs_member:
                aggregates.append((F.count(member) > 0).alias(exists_flag_name(name)))
        return _aggregate(merged_df, [*self._keys, *extra_keys], aggregates)

    def _reduced(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Project each row to its keys, one member per grain and the values to aggregate."""
        members = [
            (quoted_col(by) if by else F.lit(None)).cast("string").alias(grain)
            for by, grain in self._grains.items()
        ]
        values = [part.value.alias(name) for part, name in self._part_names.items()]
        inputs = {
            name: value
            for part in self._part_names
            for name, value in part.inputs.items()
        }
        return df.withColumns(inputs).select(*quoted(keys), *members, *values)

    def _grain(self, measure: Measure) -> str:
        return self._grains[measure.by or next(iter(self._grains))]


def _aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    if not aggregates:
        return df.select(*quoted(keys)).distinct()
    return df.groupBy(*quoted(keys)).agg(*aggregates)
