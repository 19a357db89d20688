"""Features, scores and profiles that users declare in tables instead of a manifest file.

A spec table is configuration and is collected to the driver. It may have any number of rows: they
are processed in chunks to bound the size of each step of the query plan. Spec names are arbitrary
strings, so computations use numbered column aliases and results are returned in long format.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fundsieve.columns import FUND_MONTH, PERIOD
from fundsieve.functions.arithmetic import round_for_comparison
from fundsieve.functions.parsing import nan_to_null, parse_numeric_column
from fundsieve.manifest import FeatureSpec, ManifestError, ProfileSpec, ScoreSpec
from fundsieve.operators.features import compute_feature_table
from fundsieve.operators.methods import BUILT_IN_METHODS, Methods
from fundsieve.operators.ordering import with_dense_rank
from fundsieve.operators.profiles import normalize_profiles, weight_sum
from fundsieve.operators.reshape import melt
from fundsieve.operators.scores import add_scores
from fundsieve.plans.monthly import compute_monthly_features, add_criteria_scores
from fundsieve.scratch import new_scratch_path
from fundsieve.sources.catalog import load
from fundsieve.sources.datasets import union_by_name
from fundsieve.sources.tables import create_literal_df, write_and_reload
from fundsieve.standard import CRITERIA, DATASET_TABLES, FEATURES

# The numeric columns of a factsheet.
FACTSHEET_MEASURES = ("taxa_adm", "taxa_saida", "prazo_resgate", "duracao", "carrego")

# Each feature or score adds an expression, while a profile only adds an element to a literal array.
SPECS_PER_CHUNK = 100
PROFILES_PER_CHUNK = 5000


def declared_features(
    specs: DataFrame,
    datasets: Mapping[str, Callable[[], DataFrame]],
    keys: Sequence[str],
    methods: Methods = BUILT_IN_METHODS,
) -> DataFrame:
    """Return one row per group and spec, with ``dataset``, ``feature`` and ``feature_value``.

    ``datasets`` maps each dataset name to a loader, which is called only if a spec needs it.
    """
    indexed_specs = list(enumerate(_read_specs(specs, "dataset", "feature")))
    # Every chunk computes a feature of every dataset, so that all chunks have the same groups.
    spec_by_dataset = {row.dataset: (index, row) for index, row in indexed_specs}
    loaded_datasets = {
        name: datasets[name]() for name in spec_by_dataset if name in datasets
    }

    def compute_chunk(chunk: Sequence[tuple[int, Row]]) -> DataFrame:
        features, stack_args = defaultdict(list), []
        for index, row in dict([*spec_by_dataset.values(), *chunk]).items():
            spec_args = _get_method_args(row), _to_tuple(row.adjustments)
            features[row.dataset].append(
                FeatureSpec(f"_{index}", row.method_name, *spec_args)
            )
        for index, row in chunk:
            stack_args += [
                F.lit(row.dataset),
                F.lit(row.feature),
                F.col(f"_{index}").cast("double"),
            ]
        values = F.stack(F.lit(len(chunk)), *stack_args).alias(
            "dataset", "feature", "feature_value"
        )
        return compute_feature_table(loaded_datasets, keys, features, methods).select(
            *keys, values
        )

    return union_by_name(
        [compute_chunk(chunk) for chunk in batched(indexed_specs, SPECS_PER_CHUNK)]
    )


def declared_scores(
    specs: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    cross_section: Sequence[str],
) -> DataFrame:
    """Return one row per input row and spec, with ``score_name`` and ``score_value``.

    A spec may reference one of ``measures`` or a score with a lower ``spec_no``.
    """
    rows = _read_specs(specs, "spec_no", "score_name")
    aliases = {row.score_name: f"_{index}" for index, row in enumerate(rows)}
    scores = {}
    available_cols = dict(zip(measures, measures))
    for spec_group in _group_by_spec_no(rows):
        for row in spec_group:
            spec_args = (
                available_cols.get(row.feature),
                _to_tuple(row.adjustments),
                row.score_type,
            )
            scores[aliases[row.score_name]] = ScoreSpec(
                aliases[row.score_name], *spec_args
            )
        available_cols |= {
            row.score_name: aliases[row.score_name] for row in spec_group
        }

    def compute_chunk(chunk: Sequence[str]) -> DataFrame:
        required = set()
        for name in map(aliases.get, chunk):
            while name in scores and name not in required:
                required.add(name)
                name = scores[name].feature
        scored_df = add_scores(
            table, [s for s in scores.values() if s.name in required], cross_section
        )
        values = {name: F.col(aliases[name]) for name in chunk}
        return melt(scored_df, keys, values, "score_name", "score_value")

    return union_by_name(
        [compute_chunk(chunk) for chunk in batched(aliases, SPECS_PER_CHUNK)]
    )


def declared_profiles(
    specs: DataFrame, table: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Return one row per input row and profile, with its score and dense rank over the whole table.

    A weight may reference one of ``metrics``, or ``score_<profile>`` with a lower ``spec_no``.
    """
    profiles = {}
    resolved_weights = {metric: {metric: 1.0} for metric in metrics}
    for spec_group in _group_by_spec_no(_read_specs(specs, "spec_no", "profile")):
        for row in spec_group:
            # Expand earlier profiles into their metric weights, so no score depends on another.
            profiles[row.profile] = weights = defaultdict(float)
            for name, weight in _weights(row):
                for metric, metric_weight in resolved_weights.get(name, {}).items():
                    weights[metric] += weight * metric_weight
        resolved_weights |= {
            f"score_{row.profile}": profiles[row.profile] for row in spec_group
        }
    scored_df = _compute_weighted_sums(table, keys, metrics, profiles).toDF(
        *keys, "profile", "profile_score"
    )
    return with_dense_rank(
        scored_df, "profile_rank", round_for_comparison("profile_score"), ["profile"]
    )


def compute_normalized_utilities(
    specs: DataFrame, table: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute ``utility`` per input row and profile, with weights normalised to sum to 1.

    Profiles whose weights on ``metrics`` sum to 0 are reported and skipped.
    """
    rows = _read_specs(specs, "spec_no", "profile")
    profile_specs = {
        row.profile: ProfileSpec(row.profile, _weights(row)) for row in rows
    }
    normalized, _ = normalize_profiles(list(profile_specs.values()), metrics)
    totals = [
        (profile.name, weight_sum(profile_specs[profile.name], metrics))
        for profile in normalized
    ]
    profiles = {profile.name: defaultdict(float) for profile in normalized}
    for profile in normalized:
        for metric, weight in profile.weights:
            profiles[profile.name][metric] += weight
    totals_df = create_literal_df(
        table.sparkSession, totals, "profile string, weight_sum double"
    )
    utilities_df = _compute_weighted_sums(table, keys, metrics, profiles).join(
        totals_df, "profile"
    )
    return utilities_df.select(*keys, "profile", "weight_sum", "utility")


def _compute_weighted_sums(
    table: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    profiles: Mapping[str, Mapping[str, float]],
) -> DataFrame:
    """Compute ``utility`` per input row and ``profile``; null if any weighted metric is null."""
    values_df = table.select(
        *keys,
        F.array(*(parse_numeric_column(table, m) for m in metrics)).alias("_values"),
    )
    terms = "zip_with(_values, _weights, (value, weight) -> if(weight IS NULL, 0D, value * weight))"
    utility = nan_to_null(
        F.expr(f"aggregate({terms}, 0D, (total, term) -> total + term)")
    )
    profile_records = [
        {"profile": name, "_weights": list(map(weights.get, metrics))}
        for name, weights in profiles.items()
    ]

    def compute_chunk(chunk: Sequence[dict]) -> DataFrame:
        schema = "array<struct<profile string, _weights array<double>>>"
        exploded_df = values_df.select(
            "*", F.inline(F.from_json(F.lit(json.dumps(chunk)), schema))
        )
        return exploded_df.select(*keys, "profile", utility.alias("utility"))

    chunks = list(batched(profile_records, PROFILES_PER_CHUNK)) or [()]
    return union_by_name([compute_chunk(chunk) for chunk in chunks])


def _read_specs(specs: DataFrame, *sort_cols: str) -> list[Row]:
    rows = specs.collect()
    if not rows:
        raise ManifestError("A spec table must have at least one row.")
    return sorted(rows, key=itemgetter(*sort_cols))


def _group_by_spec_no(rows: Sequence[Row]) -> list[list[Row]]:
    return [list(spec_group) for _, spec_group in groupby(rows, itemgetter("spec_no"))]


def _to_tuple(values: list | None) -> tuple:
    return tuple(values or ())


def _get_method_args(row: Row) -> tuple:
    """Return the arguments a spec's method accepts, from ``source_column`` and ``match_values``."""
    source = row.source_column
    values = _to_tuple(row.match_values)
    args_by_method = {
        "isin": (source, values),
        "class_share": (values,),
        "related_share": (),
        "hhi": (),
    }
    return args_by_method.get(row.method_name, (source,))


def _weights(row: Row) -> tuple[tuple[str, float], ...]:
    entries = (tuple(entry) for entry in _to_tuple(row.weights) if entry is not None)
    return tuple(entry for entry in entries if None not in entry)


def _load_monthly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_criteria_scores(
        compute_monthly_features(load(spark, data_dir, "fund_holdings"))
    )


def features_from_specs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and write the features defined in ``feature_specs`` per fund and month."""
    datasets = {
        name: lambda table=table: load(spark, data_dir, table)
        for name, table in DATASET_TABLES.items()
    }
    features = declared_features(
        load(spark, data_dir, "feature_specs"), datasets, FUND_MONTH
    )
    return write_and_reload(
        features, output or new_scratch_path(spark, "declared_features")
    )


def scores_from_specs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Standardise factsheet measures within each month per ``score_specs`` and write the scores."""
    specs = load(spark, data_dir, "score_specs")
    factsheets = load(spark, data_dir, "fund_factsheets")
    scores = declared_scores(
        specs, factsheets, ["sheet_id"], FACTSHEET_MEASURES, [PERIOD]
    )
    return write_and_reload(
        scores, output or new_scratch_path(spark, "declared_scores")
    )


def profiles_from_specs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score, rank and write all fund-months for each profile in ``profile_specs``."""
    specs = load(spark, data_dir, "profile_specs")
    scored_df = _load_monthly_scores(spark, data_dir)
    ranked_df = declared_profiles(specs, scored_df, FUND_MONTH, [*FEATURES, *CRITERIA])
    return write_and_reload(
        ranked_df, output or new_scratch_path(spark, "declared_profiles")
    )


def normalized_profile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all fund-months with weights normalised to sum to 1, so profiles are comparable."""
    specs = load(spark, data_dir, "profile_specs")
    scored_df = _load_monthly_scores(spark, data_dir)
    return compute_normalized_utilities(specs, scored_df, FUND_MONTH, CRITERIA)
