"""Cross-sectional z-scores: features standardized across the entities of each cross-section."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.arithmetic import exact_mean, or_zero, zscore
from fundsieve.functions.names import quoted
from fundsieve.functions.parsing import parse_numeric_column
from fundsieve.manifest import ManifestError, ScoreSpec
from fundsieve.operators.methods import require_column
from fundsieve.scratch import materialize


def add_scores(
    df: DataFrame, specs: Sequence[ScoreSpec], cross_section: Sequence[str]
) -> DataFrame:
    """Append a z-score per spec, computed within each ``cross_section`` group.

    A score is null if its feature or a cross-section key is null, or if the group has fewer than
    two values. ``invert`` negates it and ``coalesce`` then replaces null with 0. A score whose
    feature is neither a column nor an earlier score is always null.

    The statistics are aggregated and joined back, because a window would process a whole
    cross-section in one task. This scans ``df`` twice, so it should be materialized.
    """
    if specs and not cross_section:
        raise ManifestError("Scores need at least one cross-section column.")
    for i, layer in enumerate(_split_specs_by_dependency(specs)):
        df = _add_score_layer(materialize(df) if i else df, layer, cross_section)
    return df


def _split_specs_by_dependency(specs: Sequence[ScoreSpec]) -> Iterator[list[ScoreSpec]]:
    """Split specs into layers, starting a new one when a spec uses a current-layer score."""
    layer: list[ScoreSpec] = []
    for spec in specs:
        if any(spec.feature == earlier.name for earlier in layer):
            yield layer
            layer = []
        layer.append(spec)
    if layer:
        yield layer


def _add_score_layer(
    df: DataFrame, specs: list[ScoreSpec], cross_section: Sequence[str]
) -> DataFrame:
    group_cols = [require_column(df, name) for name in cross_section]
    features = dict.fromkeys(
        spec.feature for spec in specs if spec.feature in df.columns
    )
    aggregates, zscores = [], {}
    for i, feature in enumerate(features):
        value = parse_numeric_column(df, feature)
        mean_col = f"_mean_{i}"
        stddev_col = f"_deviation_{i}"
        aggregates += [
            exact_mean(value).alias(mean_col),
            F.stddev_samp(value).alias(stddev_col),
        ]
        zscores[feature] = zscore(value, F.col(mean_col), F.col(stddev_col))

    scores = {}
    for spec in specs:
        score = zscores.get(spec.feature)
        if score is None:
            scores[spec.name] = F.lit(None).cast("double")
            continue
        if "invert" in spec.adjustments:
            score = 0.0 - score
        scores[spec.name] = or_zero(score) if "coalesce" in spec.adjustments else score

    joined = df
    if aggregates:
        # Materialize so Spark knows the size and can broadcast if it fits, avoiding a shuffle of df.
        stats_df = materialize(df.groupBy(*quoted(group_cols)).agg(*aggregates))
        joined = df.join(stats_df, group_cols, "left")
    return joined.withColumns(scores).select(
        *quoted(dict.fromkeys([*df.columns, *scores]))
    )
