"""The model's three stages, each of which reads stored input and writes a table.

Each ``write_`` function first validates its manifest section and input, then overwrites any
existing output and returns the row count. Paths ending in ``.csv`` are CSV; all others are Parquet.
"""

from pyspark.sql import DataFrame, SparkSession

from fundsieve.manifest import Manifest, ManifestError
from fundsieve.operators.features import compute_feature_table
from fundsieve.operators.methods import BUILT_IN_METHODS, Methods
from fundsieve.operators.profiles import add_profile_ranks, normalize_profiles
from fundsieve.operators.scores import add_scores
from fundsieve.scratch import scratch_scope
from fundsieve.sources.datasets import dataset_path, read_dataset
from fundsieve.sources.files import Location
from fundsieve.sources.tables import read_table, write_table

# Names of the stage tables in a run's output folder.
FEATURE_TABLE = "features"
SCORE_TABLE = "features_scored"
RANK_TABLE = "features_profile_scored"


def stage_path(folder: str, table: str, storage: str = "parquet") -> str:
    """Return the path of a stage's table in an output folder."""
    return f"{folder}/{table}.{storage}"


def compute_features_from_folder(
    spark: SparkSession,
    folder: str,
    manifest: Manifest,
    methods: Methods = BUILT_IN_METHODS,
) -> DataFrame:
    """Compute the manifest's features from a folder, reading only datasets that have features."""
    paths = get_feature_input_paths(folder, manifest)
    datasets = {name: read_dataset(spark, path) for name, path in paths.items()}
    return compute_feature_table(
        datasets, manifest.group_keys, manifest.features, methods
    )


def get_feature_input_paths(folder: str, manifest: Manifest) -> dict[str, str]:
    """Return the path of each dataset that has features."""
    return {
        name: dataset_path(folder, name)
        for name, specs in manifest.features.items()
        if specs
    }


def rank_by_manifest(scored_df: DataFrame, manifest: Manifest) -> DataFrame:
    """Apply ``add_profile_ranks`` with the manifest's profiles and ranking options."""
    profiles = manifest.profiles
    if not profiles:
        raise ManifestError("The manifest has no profiles.")
    if manifest.normalize_weights:
        profiles, rejected_profiles = normalize_profiles(profiles, scored_df.columns)
        if rejected_profiles:
            raise ManifestError(
                f"The weights of profile {rejected_profiles[0].name!r} add up to 0."
            )
    if manifest.fill_missing:
        scored_df = scored_df.fillna(0)
    return add_profile_ranks(scored_df, profiles, manifest.rank_within)


def write_features(
    spark: SparkSession,
    input_folder: str,
    manifest: Manifest,
    output_path: str,
    methods: Methods = BUILT_IN_METHODS,
) -> int:
    """Build the feature table from a folder of datasets."""
    for path in get_feature_input_paths(input_folder, manifest).values():
        _check_paths_disjoint(spark, path, output_path)
    with scratch_scope(spark):
        return write_table(
            compute_features_from_folder(spark, input_folder, manifest, methods),
            output_path,
        )


def write_scores(
    spark: SparkSession, input_path: str, manifest: Manifest, output_path: str
) -> int:
    """Read a feature table, add the manifest's score columns and write the result."""
    _check_paths_disjoint(spark, input_path, output_path)
    features = read_stage(spark, input_path, manifest)
    with scratch_scope(spark):
        scored_df = add_scores(features, manifest.scores, manifest.cross_section)
        return write_table(scored_df, output_path)


def write_ranks(
    spark: SparkSession, input_path: str, manifest: Manifest, output_path: str
) -> int:
    """Read a scored table, add a score and a rank per manifest profile and write the result."""
    _check_paths_disjoint(spark, input_path, output_path)
    scored_df = read_stage(spark, input_path, manifest)
    with scratch_scope(spark):
        return write_table(rank_by_manifest(scored_df, manifest), output_path)


def read_stage(spark: SparkSession, path: str, manifest: Manifest) -> DataFrame:
    """Read a stage's table. For plain CSV, only the manifest's measures are parsed as numbers."""
    measures = {spec.name for specs in manifest.features.values() for spec in specs}
    measures.update(spec.feature for spec in manifest.scores)
    measures.update(spec.name for spec in manifest.scores)
    measures.update(
        metric for profile in manifest.profiles for metric, _ in profile.weights
    )
    return read_table(
        spark, path, [*manifest.group_keys, *manifest.cross_section], measures
    )


def _check_paths_disjoint(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise if the paths overlap, since overwriting the output could delete the input."""
    source, target = (
        Location(spark, path).qualified() for path in (input_path, output_path)
    )
    if f"{source}/".startswith(f"{target}/") or target.startswith(f"{source}/"):
        raise ValueError(f"The output {output_path} overlaps the input {input_path}.")
