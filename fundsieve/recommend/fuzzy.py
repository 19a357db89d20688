"""Questionnaire weights inferred with fuzzy rules, which capture interactions between answers.

Uses zero-order Sugeno inference. Each answer has a membership degree in low, medium and high.
A rule's firing strength is the minimum degree of its conditions, scaled by its confidence.
A criterion's importance is the mean of its rules' consequents, weighted by firing strength.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.columns import INVESTOR
from fundsieve.functions.arithmetic import clip, weighted_sum
from fundsieve.operators.reshape import melt
from fundsieve.recommend.questionnaire import (
    MOST,
    NEUTRAL,
    normalize_to_shares,
    fill_missing_answers,
    get_latest_answers,
)
from fundsieve.scratch import new_scratch_path
from fundsieve.sources.catalog import load
from fundsieve.sources.tables import write_and_reload
from fundsieve.standard import CRITERIA

# Numeric importance of each level when it is a rule's consequent.
IMPORTANCE_LEVELS = {"low": 0.1, "medium": 0.5, "high": 1.0}


class FuzzyRule(NamedTuple):
    """A rule that assigns importance ``level`` to ``criterion`` when answers match ``conditions``."""

    conditions: Mapping[str, str]
    criterion: str
    level: str
    confidence: float = 0.5


# Each answer maps directly to its own criterion, so at least one rule always fires.
_DIRECT_RULES = tuple(
    FuzzyRule({name: level}, name, level, confidence=1.0)
    for name in CRITERIA
    for level in IMPORTANCE_LEVELS
)

CROSS_RULES = (
    # Investors averse to defaults and conflicts of interest should also avoid concentration.
    FuzzyRule(
        {"credit_risk_score": "high", "governance_risk_score": "high"},
        "concentration_risk_score",
        "high",
    ),
    # Asset diversification only protects against defaults if the issuers are diversified too.
    FuzzyRule(
        {"diversification_score": "high", "credit_risk_score": "high"},
        "issuer_diversification_score",
        "high",
    ),
    # Investors who accept small funds but not credit risk depend more on manager governance.
    FuzzyRule(
        {"size_score": "low", "credit_risk_score": "high"},
        "governance_risk_score",
        "high",
    ),
    # Investors who tolerate few issuers and large positions gain little from a high asset count.
    FuzzyRule(
        {"issuer_diversification_score": "low", "concentration_risk_score": "low"},
        "diversification_score",
        "low",
    ),
)


def compute_membership_degrees(answer: Column) -> dict[str, Column]:
    """Return the answer's membership degrees in low, medium and high, which sum to 1."""
    scaled_answer = (answer - NEUTRAL) / (MOST - NEUTRAL)
    return {
        "low": clip(-scaled_answer),
        "medium": 1 - F.abs(scaled_answer),
        "high": clip(scaled_answer),
    }


def fuzzy_weights(
    answers: DataFrame, cross_rules: Sequence[FuzzyRule] = CROSS_RULES
) -> DataFrame:
    """Return the answer used, inferred ``importance`` and weight per investor and criterion."""
    filled_answers = fill_missing_answers()
    memberships = {
        name: compute_membership_degrees(answer)
        for name, answer in filled_answers.items()
    }

    def compute_firing_strength(rule: FuzzyRule) -> Column:
        degrees = [memberships[name][level] for name, level in rule.conditions.items()]
        return F.least(F.lit(1.0), *degrees) * rule.confidence

    def infer_importance(criterion: str) -> Column:
        rules = [
            rule
            for rule in (*_DIRECT_RULES, *cross_rules)
            if rule.criterion == criterion
        ]
        rule_outputs = [
            (compute_firing_strength(rule), IMPORTANCE_LEVELS[rule.level])
            for rule in rules
        ]
        return weighted_sum(rule_outputs) / sum(
            strength for strength, _ in rule_outputs
        )

    inferred = get_latest_answers(answers).withColumns(
        {f"importance_{name}": infer_importance(name) for name in CRITERIA}
    )
    importances = {name: F.col(f"importance_{name}") for name in CRITERIA}
    details = {
        name: F.struct(
            filled_answers[name].alias("likert"),
            importances[name].alias("importance"),
            weight.alias("weight"),
        )
        for name, weight in normalize_to_shares(importances).items()
    }
    melted = melt(inferred, [INVESTOR], details, "metric", "detail")
    return melted.select(INVESTOR, "metric", "detail.*")


def fuzzy_questionnaire_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each investor's weights as inferred by the fuzzy rules."""
    weights = fuzzy_weights(load(spark, data_dir, "investor_answers"))
    return write_and_reload(weights, output or new_scratch_path(spark, "fuzzy_weights"))
