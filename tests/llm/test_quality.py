"""Test the quality rules and their evaluation order. All low-quality samples are synthetic."""

import pytest

from fundsieve.llm.quality import (
    RULES,
    Cascade,
    QualityRule,
    TextStats,
    order_rules_by_efficiency,
    drop_low_quality,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, generate_text

CLEAN_TEXT = generate_text(60, seed=1)
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(9, seed=1),
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "repeated_lines": "".join(
        f"{generate_text(4, seed)}\nContinue reading here\n" for seed in range(9)
    ),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "one_word_dominates": CLEAN_TEXT.replace(" ", " buy "),
    "odd_word_length": " ".join(word * 5 for word in CLEAN_TEXT.split()),
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "few_letters": " ".join(f"{word} {n}" for n, word in enumerate(CLEAN_TEXT.split())),
    "shouting": CLEAN_TEXT.upper(),
    "teasers": "".join(f"{generate_text(6, seed)}...\n" for seed in range(5)),
    "broken_encoding": CLEAN_TEXT.replace("e", "\ufffd"),
}


@pytest.mark.parametrize("name", [None, *LOW_QUALITY_TEXTS])
def test_each_low_quality_text_fails_only_its_own_rule(name):
    stats = TextStats(LOW_QUALITY_TEXTS.get(name, CLEAN_TEXT))
    assert [rule.name for rule in RULES if rule.rejects(stats)] == (
        [name] if name else []
    )


def test_orders_rules_by_marginal_rejections_per_cost():
    failure_counts = {
        frozenset({0, 1}): 60,
        frozenset({2}): 30,
        frozenset({3}): 40,
        frozenset(): 500,
    }
    assert order_rules_by_efficiency([2, 1, 3, 100], failure_counts) == [1, 2, 3, 0]


def test_tuning_puts_cheap_selective_rule_first(spark):
    slow_rule = QualityRule(
        "slow", lambda stats: sum(range(300_000)) > 0 and stats.text == "rare"
    )
    rules = [
        QualityRule("idle", lambda stats: False),
        slow_rule,
        QualityRule("quick", lambda stats: not stats.text),
    ]
    tuned = Cascade(rules).tuned(documents(spark, ["", None, "rare", "fine"]))
    assert [rule.name for rule in tuned.rules] == ["quick", "slow", "idle"]


def test_cascade_short_circuits_on_first_failure(spark):
    rules = [
        QualityRule("first", lambda stats: True),
        QualityRule("second", lambda stats: 1 / 0),
    ]
    rejected_by = Cascade(rules).judge("text")["rejected_by"]
    assert_rows_equal(documents(spark, ["a"]).select(rejected_by), [("first",)])


def test_drop_low_quality_keeps_clean_rows_unchanged(spark):
    docs = documents(spark, [CLEAN_TEXT, CLEAN_TEXT, None, *LOW_QUALITY_TEXTS.values()])
    assert_rows_equal(drop_low_quality(docs), [(0, CLEAN_TEXT), (1, CLEAN_TEXT)])
