"""Questionnaire-based weights and recommendations for cold-start investors with no history."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.columns import FUND, INVESTOR
from fundsieve.operators.best_matches import top_k_per_weighting
from fundsieve.operators.reshape import melt, spread
from fundsieve.plans.monthly import get_latest_rankable_funds
from fundsieve.scratch import materialize, new_scratch_path
from fundsieve.sources.catalog import load
from fundsieve.sources.tables import write_and_reload
from fundsieve.standard import CRITERIA

# Likert scale bounds and midpoint; skipped questions default to NEUTRAL.
LEAST, NEUTRAL, MOST = 1, 3, 5


def get_latest_answers(answers: DataFrame) -> DataFrame:
    """Pivot each investor's latest valid answers to one column per criterion, null if unanswered.

    Investors with no valid answer are dropped.
    """
    valid_answers = answers.where(
        F.col("likert").between(LEAST, MOST) & F.col("metric").isin(*CRITERIA)
    )
    timestamped_answer = F.struct("answered_at", "answer_id", "likert")
    latest = valid_answers.groupBy(INVESTOR).agg(
        *spread("metric", timestamped_answer, CRITERIA)
    )
    return latest.select(
        INVESTOR, *(F.col(name)["likert"].alias(name) for name in CRITERIA)
    )


def fill_missing_answers() -> dict[str, Column]:
    """Return the criterion columns of ``get_latest_answers`` with nulls filled as ``NEUTRAL``."""
    return {name: F.coalesce(name, F.lit(NEUTRAL)) for name in CRITERIA}


def normalize_to_shares(amounts: Mapping[str, Column]) -> dict[str, Column]:
    """Normalize positive amounts so that they sum to 1."""
    total = sum(amounts.values())
    return {name: amount / total for name, amount in amounts.items()}


def compute_investor_weights(answers: DataFrame) -> DataFrame:
    """Compute each investor's criterion weights and ``pattern``, their six answers as digits.

    There are at most 5^6 distinct patterns, regardless of the number of investors.
    """
    filled_answers = fill_missing_answers()
    pattern = F.concat(*filled_answers.values()).cast("int")
    return get_latest_answers(answers).withColumns(
        {"pattern": pattern, **normalize_to_shares(filled_answers)}
    )


def compute_investor_weights_long(answers: DataFrame) -> DataFrame:
    """Return the answer used, an ``answered`` flag and the weight per investor and criterion."""
    filled_answers = fill_missing_answers()
    details = {
        name: F.struct(
            filled_answers[name].alias("likert"),
            F.col(name).isNotNull().alias("answered"),
            weight.alias("weight"),
        )
        for name, weight in normalize_to_shares(filled_answers).items()
    }
    melted = melt(get_latest_answers(answers), [INVESTOR], details, "metric", "detail")
    return melted.select(INVESTOR, "metric", "detail.*")


def recommend_top_funds(answers: DataFrame, funds: DataFrame, k: int = 5) -> DataFrame:
    """Return each investor's top ``k`` funds by utility, computed once per answer pattern."""
    investor_weights = materialize(compute_investor_weights(answers))
    patterns = investor_weights.drop(INVESTOR).distinct()
    top_funds_by_pattern = materialize(
        top_k_per_weighting(funds, FUND, patterns, "pattern", CRITERIA, k)
    )
    return investor_weights.join(top_funds_by_pattern, "pattern").select(
        INVESTOR, "place", FUND, "utility"
    )


def questionnaire_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each investor's weights for the six criteria."""
    weights = compute_investor_weights_long(load(spark, data_dir, "investor_answers"))
    return write_and_reload(
        weights, output or new_scratch_path(spark, "questionnaire_weights")
    )


def personal_top_funds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each investor's top five current funds, ranked by their own weights."""
    funds = get_latest_rankable_funds(load(spark, data_dir, "fund_holdings"))
    recommendations = recommend_top_funds(
        load(spark, data_dir, "investor_answers"), funds
    )
    return write_and_reload(
        recommendations, output or new_scratch_path(spark, "personal_top_funds")
    )
