"""Tests for questionnaire weights derived from fuzzy rules."""

from collections import defaultdict

import pytest

from fundsieve.recommend.fuzzy import fuzzy_questionnaire_weights, fuzzy_weights
from fundsieve.recommend.questionnaire import questionnaire_weights
from tests.builders import make_answers
from tests.compare import assert_rows_equal


def get_importances(spark, likerts, metric):
    rows = fuzzy_weights(make_answers(spark, likerts)).collect()
    return [row.importance for row in sorted(rows) if row.metric == metric]


def test_importance_increases_smoothly_with_likert_score(spark):
    likerts = [[answer, 3, 3, 3, 3, 3] for answer in range(1, 6)]
    assert get_importances(spark, likerts, "size_score") == pytest.approx(
        [0.1, 0.3, 0.5, 0.75, 1.0]
    )


def test_credit_and_governance_risk_aversion_increases_concentration_importance(spark):
    likerts = [[3, 3, 3, 5, 3, 1], [3, 3, 3, 5, 4, 1], [3, 3, 3, 5, 5, 1]]
    expected = [0.1, (0.1 + 0.25) / 1.25, (0.1 + 0.5) / 1.5]
    assert get_importances(spark, likerts, "concentration_risk_score") == pytest.approx(
        expected
    )


def test_each_investor_has_six_positive_weights_summing_to_one(spark, awkward_dir):
    rows = fuzzy_questionnaire_weights(spark, awkward_dir).collect()
    baseline_df = questionnaire_weights(spark, awkward_dir).select(
        "investor_id", "metric", "likert"
    )
    assert_rows_equal([row[:3] for row in rows], baseline_df)
    totals = defaultdict(float)
    for row in rows:
        assert row.weight > 0
        totals[row.investor_id] += row.weight
    assert list(totals.values()) == pytest.approx([1.0] * len(totals))
