"""Conversion models trained on which fund impressions led to an investment."""

import datetime
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.columns import FUND, FUND_MONTH, INVESTOR, PERIOD
from fundsieve.functions.arithmetic import or_zero, weighted_sum
from fundsieve.functions.dates import (
    date_to_epoch_micros,
    to_year_month,
    shift_month,
    utc_day,
)
from fundsieve.learning.models import (
    build_input_array,
    report_area_under_roc,
    train_and_predict_probability,
    with_feature_vector,
)
from fundsieve.manifest import save_manifest
from fundsieve.operators.joins import lookup_join
from fundsieve.operators.ordering import (
    descending_sort_key,
    running_min,
    running_sum,
    with_running_aggregates,
)
from fundsieve.plans.monthly import get_rankable_funds
from fundsieve.recommend.feedback import (
    CONVERSION_WINDOW_MICROS,
    INVESTED,
    SHOWN,
    is_event_kind,
    traceable_events,
)
from fundsieve.scratch import materialize, new_scratch_path
from fundsieve.sources.catalog import load
from fundsieve.sources.tables import create_literal_df
from fundsieve.standard import CRITERIA, PROFILES

# Events on or after this UTC date are held out for model evaluation.
HOLDOUT_START_DATE = datetime.date(2025, 10, 1)

_WEIGHT_SCHEMA = (
    "profile string, term string, weight double, n_examples bigint, n_positive bigint"
)


def build_labelled_events(feedback: DataFrame, scores: DataFrame) -> DataFrame:
    """Return impressions and investments left-joined to the previous month's fund scores.

    An impression's ``label`` is 1 if the investor invested in the fund within the conversion
    window.
    """
    events = with_running_aggregates(
        traceable_events(feedback, SHOWN, INVESTED),
        [INVESTOR, FUND],
        [descending_sort_key("micros"), is_event_kind(SHOWN)],
        next_investment=running_min(F.when(is_event_kind(INVESTED), F.col("micros"))),
    )
    converted = F.col("next_investment") - F.col("micros") <= CONVERSION_WINDOW_MICROS
    previous_month = shift_month(to_year_month(utc_day(F.col("micros"))), -1)
    labelled = events.withColumns(
        {"label": or_zero(converted.cast("int")), PERIOD: previous_month}
    )
    return lookup_join(labelled.drop("next_investment"), scores, FUND_MONTH, "left")


def predict_investment_probabilities(
    events: DataFrame, hold_out_from: datetime.date, model_path: str
) -> DataFrame:
    """Train a conversion model on ``build_labelled_events`` output and score holdout impressions.

    Training data ends one conversion window before the holdout period to prevent label leakage.
    """
    history = _with_investor_history(events)
    features = _build_reranker_features()
    examples = history.where(is_event_kind(SHOWN)).select(
        "event_id", INVESTOR, FUND, "label", "micros", build_input_array(features)
    )
    cutoff = date_to_epoch_micros(hold_out_from)
    train_df = materialize(
        examples.where(F.col("micros") < cutoff - CONVERSION_WINDOW_MICROS)
    )
    holdout_df = examples.where(F.col("micros") >= cutoff).drop("micros")
    predictions = train_and_predict_probability(
        train_df, holdout_df, len(features), model_path
    )
    report_area_under_roc(predictions, model_path)
    return predictions


def _asinh_scale(criterion: str) -> Column:
    return F.asinh(or_zero(criterion))


def _with_investor_history(events: DataFrame) -> DataFrame:
    """Add per-investor running totals of impressions, investments and invested funds' scores."""
    invested = is_event_kind(INVESTED).cast("int")
    return with_running_aggregates(
        events,
        [INVESTOR],
        ["micros", is_event_kind(INVESTED), "event_id"],
        n_shown=running_sum(1 - invested),
        n_invested=running_sum(invested),
        **{
            f"liking_{name}": running_sum(_asinh_scale(name) * invested)
            for name in CRITERIA
        },
    )


def _build_reranker_features() -> list[Column]:
    scores = [_asinh_scale(name) for name in CRITERIA]
    profile_flags = [F.col("profile").eqNullSafe(name).cast("int") for name in PROFILES]
    affinity = weighted_sum(zip(scores, (F.col(f"liking_{name}") for name in CRITERIA)))
    return [
        F.asinh("slot"),
        F.isnull(CRITERIA[0]).cast("int"),
        F.log((F.col("n_invested") + 1) / (F.col("n_shown") + 10)),
        affinity / (F.col("n_invested") + 2),
        *profile_flags,
        *scores,
        *(flag * score for flag in profile_flags for score in scores),
    ]


def fit_profiles(
    events: DataFrame,
    profiles: Sequence[str],
    manifest_path: str,
    l2_penalty: float = 0.005,
) -> DataFrame:
    """Fit per-profile weights on ``build_labelled_events`` output and save them as a manifest.

    The logistic regression minimises mean log loss plus ``l2_penalty`` times the sum of squared
    weights. Profiles that lack either positive or negative examples are skipped.
    """
    spark, label = events.sparkSession, F.col("label")
    impressions = events.where(is_event_kind(SHOWN) & F.col("profile").isin(*profiles))
    examples = materialize(
        impressions.dropna(subset=list(CRITERIA)).select(
            "profile", label, build_input_array(CRITERIA)
        )
    )
    label_counts = examples.groupBy("profile").agg(F.count(label), F.sum(label))
    estimator = LogisticRegression(
        regParam=2 * l2_penalty, standardization=False, tol=1e-9
    )
    weights, rows = {}, []
    for profile, n_examples, n_positive in sorted(label_counts.collect()):
        if 0 < n_positive < n_examples:
            model = estimator.fit(
                with_feature_vector(examples.where(F.col("profile") == profile))
            )
            weights[profile] = dict(
                zip(CRITERIA, model.coefficients.toArray().tolist())
            )
            coefficients = {**weights[profile], "intercept": model.intercept}
            rows += [
                (profile, *term, n_examples, n_positive)
                for term in coefficients.items()
            ]
    save_manifest(spark, {"profile": weights}, manifest_path)
    return create_literal_df(spark, rows, _WEIGHT_SCHEMA)


def _load_labelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = get_rankable_funds(load(spark, data_dir, "fund_holdings"))
    return build_labelled_events(load(spark, data_dir, "fund_feedback"), scores)


def learned_reranker(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hold_out_from: datetime.date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train a reranker and predict the conversion probability of each holdout impression."""
    model_path = output or new_scratch_path(spark, "reranker_model")
    return predict_investment_probabilities(
        _load_labelled_events(spark, data_dir), hold_out_from, model_path
    )


def learn_profile_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Learn weights for the standard profiles from their investors' conversions."""
    output_dir = output or new_scratch_path(spark, "learned_profiles")
    return fit_profiles(
        _load_labelled_events(spark, data_dir),
        list(PROFILES),
        f"{output_dir}/profiles.json",
    )
