"""Feature tables: one row per entity and date, with the measures that a manifest declares."""

import inspect
from collections import Counter, defaultdict
from collections.abc import Hashable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from fundsieve.functions.names import quoted_col, quoted
from fundsieve.functions.parsing import nan_to_null, parse_numeric_column
from fundsieve.manifest import FeatureSpec, ManifestError
from fundsieve.operators.methods import (
    ADJUSTMENT_KINDS,
    BUILT_IN_METHODS,
    FEATURE_KINDS,
    AggregateMethod,
    ColumnAdjustment,
    Methods,
    RollupMethod,
    RowMethod,
    SortedMethod,
    require_column,
)
from fundsieve.operators.ordering import GROUP_SIZE, POSITION, with_position
from fundsieve.operators.reshape import filter_non_null
from fundsieve.operators.rollup import (
    Measure,
    PartialAggregate,
    Rollup,
    exists_flag_name,
)
from fundsieve.scratch import materialize

FeatureSpecs = Sequence[FeatureSpec]


def compute_features(
    df: DataFrame,
    keys: Sequence[str],
    specs: FeatureSpecs,
    methods: Methods = BUILT_IN_METHODS,
) -> DataFrame:
    """Return one row per group of ``keys`` with a column per feature, dropping rows with a null key.

    A feature that is undefined for a group, such as concentration without any issuer, stays null
    regardless of its adjustments. The order of the specs affects only the column order.
    """
    validate_specs(keys, specs, methods)
    valid_df = drop_null_keys(df, keys)
    rollup_specs, spec_batches = [], defaultdict(list)
    for spec in specs:
        if isinstance(methods[spec.method], (RollupMethod, RowMethod)):
            rollup_specs.append(spec)
        else:
            spec_batches[_get_batch_key(valid_df, spec, methods)].append(spec)

    table = _apply_adjustments(
        build_rollup(valid_df, keys, rollup_specs, methods).compute(valid_df),
        rollup_specs,
        methods,
    )
    for spec_batch in spec_batches.values():
        batch_features = _compute_non_rollup_features(
            valid_df, keys, spec_batch, methods
        )
        table = table.join(
            _apply_adjustments(batch_features, spec_batch, methods), list(keys), "left"
        )
    return table.select(*quoted([*keys, *(spec.name for spec in specs)]))


def compute_feature_table(
    datasets: Mapping[str, DataFrame],
    keys: Sequence[str],
    features: Mapping[str, FeatureSpecs],
    methods: Methods = BUILT_IN_METHODS,
) -> DataFrame:
    """Compute the features of each dataset and combine them with a full outer join on ``keys``.

    Features are null where their dataset lacks the group. A dataset without features is not read
    and may be omitted.
    """
    validate_specs(
        keys, [spec for specs in features.values() for spec in specs], methods
    )
    specs_by_dataset = {name: specs for name, specs in features.items() if specs}
    if unknown := sorted(specs_by_dataset.keys() - datasets.keys()):
        raise ManifestError(f"Features are declared for unknown datasets: {unknown}.")
    tables = [
        compute_features(datasets[name], keys, specs_by_dataset[name], methods)
        for name in specs_by_dataset
    ]
    return reduce(lambda left, right: left.join(right, list(keys), "full"), tables)


class IncrementalFeatures:
    """Maintain features incrementally from per-batch partial aggregates, without rereading input.

    ``like`` is a DataFrame with the schema of the batches. Only rollup and row methods are supported.
    """

    def __init__(
        self,
        like: DataFrame,
        keys: Sequence[str],
        specs: FeatureSpecs,
        methods: Methods = BUILT_IN_METHODS,
    ):
        validate_specs(keys, specs, methods)
        for spec in specs:
            is_mergeable = isinstance(methods[spec.method], (RollupMethod, RowMethod))
            if not is_mergeable or _has_column_adjustment([spec], methods):
                raise ManifestError(
                    f"Feature {spec.name!r} cannot be computed batch by batch."
                )
        self._keys = keys
        self._specs = specs
        self._methods = methods
        self._rollup = build_rollup(drop_null_keys(like, keys), keys, specs, methods)

    def subtotals(self, batch: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
        """Compute the partial aggregates of ``batch``, additionally grouped by ``extra_keys``."""
        return self._rollup.subtotals(drop_null_keys(batch, self._keys), extra_keys)

    def merged(self, partials: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
        """Merge the partial aggregates of any number of batches."""
        return self._rollup.merged(partials, extra_keys)

    def finished(
        self, merged_partials: DataFrame, extra_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Compute the features per group and ``extra_keys`` from partials merged by the same keys."""
        return _apply_adjustments(
            self._rollup.finished(merged_partials, extra_keys),
            self._specs,
            self._methods,
        )

    def features(self, partials: DataFrame) -> DataFrame:
        """Merge the partial aggregates and compute the final features."""
        return self.finished(self.merged(partials))


def validate_specs(
    keys: Sequence[str], specs: FeatureSpecs, methods: Methods = BUILT_IN_METHODS
) -> None:
    """Raise ``ManifestError`` if the keys or specs are invalid, without reading any data."""
    if not specs:
        raise ManifestError("No features are declared.")
    if not keys:
        raise ManifestError("Features need at least one group key.")
    name_counts = Counter(
        name.lower() for name in (*keys, *(spec.name for spec in specs))
    )
    if duplicates := sorted(name for name, count in name_counts.items() if count > 1):
        raise ManifestError(f"Keys and features need distinct names: {duplicates}.")
    for spec in specs:
        if not isinstance(methods.get(spec.method), FEATURE_KINDS):
            raise ManifestError(
                f"Feature {spec.name!r} has unknown method {spec.method!r}."
            )
        for adjustment in spec.adjustments:
            if not isinstance(methods.get(adjustment), ADJUSTMENT_KINDS):
                raise ManifestError(
                    f"Feature {spec.name!r} has unknown adjustment {adjustment!r}."
                )


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert NaN to null, match key column casing to ``keys`` and drop rows with a null key."""
    float_cols = [
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    key_renames = {require_column(df, key): key for key in keys}
    cleaned = df.withColumns(
        {name: nan_to_null(quoted_col(name)) for name in float_cols}
    )
    return filter_non_null(cleaned.withColumnsRenamed(key_renames), *keys)


def build_rollup(
    df: DataFrame, keys: Sequence[str], specs: FeatureSpecs, methods: Methods
) -> Rollup:
    """Build a single-pass rollup for ``specs``, which must all use rollup or row methods."""
    measures = {}
    for spec in specs:
        method = methods[spec.method]
        if isinstance(method, RollupMethod):
            measures[spec.name] = _call_method(spec, methods, df, *spec.args)
        else:
            value = _call_method(
                spec,
                methods,
                quoted_col(_resolve_source_column(df, spec)),
                *spec.args[1:],
            )
            measures[spec.name] = Measure(
                lambda _, partial_sum: F.zeroifnull(F.sum(partial_sum)),
                (PartialAggregate(spec.name, F.sum, value),),
            )
    return Rollup(keys, measures)


def _resolve_source_column(df: DataFrame, spec: FeatureSpec) -> str:
    if not spec.args:
        raise ManifestError(
            f"Feature {spec.name!r} needs a column as its first argument."
        )
    return require_column(df, spec.args[0])


def _call_method(spec: FeatureSpec, methods: Methods, *args):
    function = methods[spec.method].function
    try:
        inspect.signature(function).bind(*args)
    except TypeError as error:
        raise ManifestError(
            f"Feature {spec.name!r} has wrong arguments: {error}."
        ) from error
    return function(*args)


def _get_batch_key(df: DataFrame, spec: FeatureSpec, methods: Methods) -> Hashable:
    """Return a key shared by the features that can be computed in the same pass."""
    method = methods[spec.method]
    if isinstance(method, SortedMethod):
        return "sorted", _resolve_source_column(df, spec)
    if isinstance(method, AggregateMethod):
        # Spark cannot mix pandas UDFs with other aggregates, and a method may be either.
        return "aggregate", spec.method
    return "table", spec.name


def _compute_non_rollup_features(
    df: DataFrame, keys: Sequence[str], specs: FeatureSpecs, methods: Methods
) -> DataFrame:
    first_spec = specs[0]
    if isinstance(methods[first_spec.method], SortedMethod):
        value = F.col("_value")
        numeric_df = df.select(
            *quoted(keys),
            parse_numeric_column(df, _resolve_source_column(df, first_spec)).alias(
                "_value"
            ),
        )
        df = with_position(numeric_df.where(value.isNotNull()), keys, [value])
        inputs = {
            spec.name: (value, F.col(POSITION), F.col(GROUP_SIZE)) for spec in specs
        }
    elif isinstance(methods[first_spec.method], AggregateMethod):
        inputs = {
            spec.name: (quoted_col(_resolve_source_column(df, spec)),) for spec in specs
        }
    else:
        return _compute_table_feature(df, keys, first_spec, methods)
    agg_exprs = [
        _call_method(s, methods, *inputs[s.name], *s.args[1:]).alias(s.name)
        for s in specs
    ]
    return df.groupBy(*quoted(keys)).agg(*agg_exprs)


def _compute_table_feature(
    df: DataFrame, keys: Sequence[str], spec: FeatureSpec, methods: Methods
) -> DataFrame:
    table = _call_method(spec, methods, df, list(keys), *spec.args)
    value_cols = [name for name in table.columns if name not in keys]
    if spec.name in value_cols:
        value_cols = [spec.name]
    if len(value_cols) != 1:
        raise ManifestError(
            f"Method {spec.method!r} must add one column to the keys: {value_cols}."
        )
    return table.select(*quoted(keys), quoted_col(value_cols[0]).alias(spec.name))


def _has_column_adjustment(specs: FeatureSpecs, methods: Methods) -> bool:
    names = {name for spec in specs for name in spec.adjustments}
    return any(isinstance(methods[name], ColumnAdjustment) for name in names)


def _apply_adjustments(
    table: DataFrame, specs: FeatureSpecs, methods: Methods
) -> DataFrame:
    if _has_column_adjustment(specs, methods):
        table = materialize(table)
    # Cache steps by method, arguments and adjustment prefix, so a shared column adjustment runs once.
    step_cache: dict[tuple, Column] = {}
    adjusted_cols = {}
    for spec in specs:
        flag_col = exists_flag_name(spec.name)
        exists = quoted_col(flag_col) if flag_col in table.columns else F.lit(True)
        cache_key = (spec.method, repr(spec.args))
        value = F.when(exists, quoted_col(spec.name))
        for name in spec.adjustments:
            cache_key = (*cache_key, name)
            adjustment = methods[name]
            if cache_key not in step_cache:
                table_args = (
                    (table,) if isinstance(adjustment, ColumnAdjustment) else ()
                )
                step_cache[cache_key] = F.when(
                    exists, adjustment.function(*table_args, value)
                )
            value = step_cache[cache_key]
        adjusted_cols[spec.name] = value
    return table.withColumns(adjusted_cols).drop(
        *(exists_flag_name(spec.name) for spec in specs)
    )
