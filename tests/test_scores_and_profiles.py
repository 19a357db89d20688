"""Tests for z-scores, weighted profile scores and profile ranks."""

import math

import pytest

from fundsieve.manifest import Manifest, ProfileSpec, ScoreSpec, parse_profiles
from fundsieve.operators.profiles import (
    add_profile_ranks,
    top_k_by_rank,
    normalize_profiles,
)
from fundsieve.operators.scores import add_scores
from fundsieve.plans.stages import rank_by_manifest
from fundsieve.sources.tables import create_literal_df
from tests.compare import assert_rows_equal

EXPECTED_Z_SCORE = 1 / (math.sqrt(2) + 1e-6)


@pytest.fixture
def features(spark):
    rows = [
        ("a", "m1", 10.0),
        ("b", "m1", 8.0),
        ("c", "m1", math.nan),
        ("d", "m2", 12.0),
    ]
    rows += [("e", None, 1.0), ("f", None, 2.0)]
    return create_literal_df(spark, rows, "fund string, month string, x double")


@pytest.fixture
def scores(spark):
    rows = [("a", "m1", 1.0, 0.5), ("b", "m1", 2.0, 0.2), ("c", "m2", 1.5, 0.8)]
    rows += [("d", "m2", None, 9.0), ("e", "m1", 2.0 + 1e-12, 0.2)]
    return create_literal_df(
        spark, rows, "fund string, month string, size double, spread double"
    )


def collect_column_by_fund(df, column):
    return [row[column] for row in df.orderBy("fund").collect()]


def test_z_score_is_null_for_nan_value_null_group_key_or_single_row_group(features):
    specs = [
        ScoreSpec("z", "x"),
        ScoreSpec("risk", "x", ("coalesce", "invert", "invert", "clip")),
    ]
    scored_df = add_scores(features, specs, ["month"])
    assert scored_df.columns == ["fund", "month", "x", "z", "risk"]
    assert collect_column_by_fund(scored_df, "z") == pytest.approx(
        [EXPECTED_Z_SCORE, -EXPECTED_Z_SCORE, None, None, None, None]
    )
    assert collect_column_by_fund(scored_df, "risk") == pytest.approx(
        [-EXPECTED_Z_SCORE, EXPECTED_Z_SCORE, 0, 0, 0, 0]
    )


def test_score_can_reference_earlier_scores_but_not_later_ones(features):
    specs = [
        ScoreSpec("early", "z", ("coalesce",)),
        ScoreSpec("z", "x"),
        ScoreSpec("again", "z"),
    ]
    scored_df = add_scores(features, specs, ["month"])
    assert set(collect_column_by_fund(scored_df, "early")) == {None}
    assert collect_column_by_fund(scored_df, "again")[0] == pytest.approx(
        EXPECTED_Z_SCORE / (EXPECTED_Z_SCORE * math.sqrt(2) + 1e-6)
    )


def test_constant_column_has_z_score_of_exactly_zero(spark):
    constant_df = spark.range(10_000).selectExpr("'m' AS month", "123456.789D AS x")
    scored_df = add_scores(constant_df, [ScoreSpec("z", "x")], ["month"])
    assert scored_df.select("z").distinct().collect() == [(0.0,)]


def test_add_scores_without_specs_returns_input_unchanged(features):
    assert add_scores(features, [], ["no_such_column"]) is features


@pytest.mark.parametrize(
    ("options", "ranks"),
    [
        ({}, [3, 2, 1, 0, 2]),
        ({"rank_within": ["month"]}, [2, 1, 1, 0, 1]),
        ({"decimals": None}, [4, 3, 1, 0, 2]),
    ],
)
def test_ranks_are_dense_and_zero_for_null_scores(scores, options, ranks):
    profiles = parse_profiles({"calm": {"size": 0.25, "spread": 0.75, "unknown": 5}})
    ranked_df = add_profile_ranks(scores, profiles, **options)
    assert collect_column_by_fund(ranked_df, "score_calm") == pytest.approx(
        [0.625, 0.65, 0.975, None, 0.65]
    )
    assert collect_column_by_fund(ranked_df, "rank_calm") == ranks


def test_profiles_handle_unknown_metrics_zero_weights_and_references_to_earlier_profiles(
    scores,
):
    profiles = parse_profiles(
        {
            "none": {"Size": 1},
            "zero": {"spread": 1, "size": 0},
            "built": {"score_zero": 10, "rank_zero": 1},
        }
    )
    assert_rows_equal(
        add_profile_ranks(scores, profiles).drop("month", "size", "spread"),
        [
            ("a", 0.0, 1, 0.5, 2, 7.0, 2),
            ("b", 0.0, 1, 0.2, 3, 5.0, 3),
            ("c", 0.0, 1, 0.8, 1, 9.0, 1),
            ("d", 0.0, 1, None, 0, None, 0),
            ("e", 0.0, 1, 0.2, 3, 5.0, 3),
        ],
    )


def test_top_k_by_rank_skips_rank_zero_and_breaks_ties_by_key(scores):
    ranked_df = add_profile_ranks(scores, parse_profiles({"big": {"size": 1}}))
    top_k_df = top_k_by_rank(ranked_df, "rank_big", ["fund"], 3)
    assert_rows_equal(top_k_df.select("fund", "place"), [("b", 1), ("e", 2), ("c", 3)])


def test_normalize_profiles_rejects_weights_that_sum_to_zero(caplog):
    profiles = parse_profiles(
        {"big": {"a": 3, "b": 1, "other": 9}, "hedge": {"a": 1, "b": -1}}
    )
    normalized, rejected = normalize_profiles(profiles, ["a", "b"])
    assert normalized == [ProfileSpec("big", (("a", 0.75), ("b", 0.25)))]
    assert rejected == [profiles[1]] and "hedge" in caplog.text


def test_manifest_options_fill_missing_values_and_normalize_weights(scores):
    options = {"fill_missing": True, "normalize_weights": True}
    manifest = Manifest.from_document(
        {"profile": {"calm": {"size": 1, "spread": 3}}, **options}
    )
    ranked_df = rank_by_manifest(scores, manifest)
    assert collect_column_by_fund(ranked_df, "score_calm") == pytest.approx(
        [0.625, 0.65, 0.975, 6.75, 0.65]
    )
    assert collect_column_by_fund(ranked_df, "rank_calm") == [4, 3, 2, 1, 3]
