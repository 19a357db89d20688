"""Tests for ML models: exact examples and labels on edge-case data, accuracy on holdout months."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from fundsieve.definitions import build_definition_query
from fundsieve.learning.choices import (
    fit_profiles,
    learn_profile_weights,
    learned_reranker,
)
from fundsieve.learning.circles import recommend_from_choices
from fundsieve.learning.fund_category import (
    compute_asset_class_shares,
    classify_fixed_income,
    predict_fixed_income_probabilities,
)
from fundsieve.learning.models import read_report
from fundsieve.learning.segments import investor_segments, segment_investors
from fundsieve.learning.sharpe_forecast import (
    PORTFOLIO_FEATURES,
    forecast_sharpe,
    forecast_sharpe_ratios,
)
from fundsieve.manifest import load_manifest
from fundsieve.plans.stages import rank_by_manifest
from fundsieve.recommend.questionnaire import compute_investor_weights
from fundsieve.sources.tables import create_literal_df
from fundsieve.standard import CRITERIA
from tests.builders import make_answers, make_input_table, line
from tests.compare import (
    assert_rows_equal,
    parametrize_jobs,
    parametrize_data_dirs,
    fetch_sql_rows,
)

LABELLED_IMPRESSIONS_SQL = f"""
    SELECT *,
        (event_id IN (SELECT shown_id FROM ({build_definition_query("stream_conversions")})))::INT AS label
    FROM ({build_definition_query("traceable_events")}) WHERE event_kind = 'shown'
"""
HOLDOUT_PREDICATE = "make_timestamp(micros) >= '2025-10-01'"

with_both_data_dirs = parametrize_data_dirs("medium_dir", "awkward_dir")


@pytest.fixture
def has_signal(data_dir, medium_dir):
    """Return whether the dataset has a learnable signal; the edge-case dataset is random."""
    return data_dir == medium_dir


def area_under_roc(rows) -> float:
    pdf = pd.DataFrame(
        [row[-2:] for row in rows], columns=["label", "probability"]
    ).dropna()
    positive_ranks = pdf.probability.rank()[pdf.label == 1]
    n_positive = pdf.label.sum()
    return (positive_ranks.mean() - (n_positive + 1) / 2) / (len(pdf) - n_positive)


@parametrize_jobs(forecast_sharpe)
@with_both_data_dirs
def test_sharpe_forecast(result, data_dir, has_signal):
    examples_sql = f"""
        WITH months AS ({build_definition_query("monthly_sharpe")})
        SELECT now.cnpj_fundo_classe, now.quote_month, next.sharpe
        FROM months now LEFT JOIN months next ON next.cnpj_fundo_classe = now.cnpj_fundo_classe
            AND strptime(next.quote_month, '%Y%m')
                = strptime(now.quote_month, '%Y%m') + INTERVAL 1 MONTH
        WHERE now.sharpe IS NOT NULL AND now.quote_month >= '202509'
    """
    rows = result.collect()
    assert_rows_equal([row[:3] for row in rows], fetch_sql_rows(data_dir, examples_sql))
    pdf = pd.DataFrame([row.asDict() for row in rows])
    predictions_by_month = pdf.groupby("quote_month").predicted_sharpe
    z_scores = predictions_by_month.transform(
        lambda x: (x - x.mean()) / (x.std() + 1e-6)
    )
    assert np.isfinite(pdf.predicted_sharpe).all()
    assert np.allclose(pdf.sharpe_score, z_scores, equal_nan=True)
    assert not has_signal or pdf.predicted_sharpe.corr(pdf.next_sharpe) > 0.4


def test_forecast_is_unclipped_and_robust_to_outliers(spark, tmp_path):
    months = [f"2025{month:02}" for month in range(1, 6)]
    sharpe_rows = [
        (f"F{n}", month, 5.0 * n, 0.1) for n in range(40) for month in months
    ]
    sharpe_rows += [("flat", "202501", 1.0, 0.1), ("flat", "202502", 1e15, 0.1)]
    fund_field = "cnpj_fundo_classe string"
    schema = f"{fund_field}, quote_month string, sharpe double, volatility double"
    feature_fields = ", ".join(f"{name} double" for name in PORTFOLIO_FEATURES)
    portfolios_df = create_literal_df(
        spark, [], f"{fund_field}, period string, {feature_fields}"
    )
    path = f"{tmp_path}/model"
    forecasts_df = forecast_sharpe_ratios(
        create_literal_df(spark, sharpe_rows, schema), portfolios_df, "202503", path
    )
    errors = [
        row.predicted_sharpe - row.next_sharpe
        for row in forecasts_df.dropna().collect()
    ]
    assert len(errors) == 40 and max(map(abs, errors)) < 30
    report = read_report(spark, path)
    assert report["rmse"] == pytest.approx(np.sqrt(np.square(errors).mean()))
    assert report["rmse"] < report["rmse_of_training_mean"]


@parametrize_jobs(classify_fixed_income)
@with_both_data_dirs
def test_fixed_income_classifier(result, data_dir, has_signal):
    examples_sql = f"""
        SELECT DISTINCT cnpj_fundo_classe, period, (lower(trim(classe)) = 'renda fixa')::INT
        FROM fund_holdings
        LEFT JOIN ({build_definition_query("latest_sheets")}) USING (cnpj_fundo_classe, period)
        WHERE cnpj_fundo_classe IS NOT NULL AND period > '202509'
    """
    rows = result.collect()
    assert_rows_equal([row[:3] for row in rows], fetch_sql_rows(data_dir, examples_sql))
    assert all(0 <= row.probability <= 1 for row in rows)
    assert not has_signal or area_under_roc(rows) > 0.85


@pytest.mark.parametrize(
    ("classe", "chance"), [("Renda Fixa", 1), ("Ações", 0), (None, 0.5)]
)
def test_classifier_handles_single_class_or_unlabelled_data(
    spark, tmp_path, classe, chance
):
    holding_rows = [
        line("F", 1, asset_class="CRI", period=period)
        for period in ("202501", "202502")
    ]
    factsheet = {
        "sheet_id": 1,
        "cnpj_fundo_classe": "F",
        "period": "202501",
        "classe": classe,
    }
    holdings_df = make_input_table(spark, "fund_holdings", holding_rows)
    factsheets_df = make_input_table(spark, "fund_factsheets", [factsheet])
    [row] = predict_fixed_income_probabilities(
        holdings_df, factsheets_df, "202501", f"{tmp_path}/model"
    ).collect()
    assert row.probability == pytest.approx(chance, abs=0.01)


def test_asset_class_shares_include_rare_classes(spark):
    holding_rows = [line(f"F{i}", 5, asset_class=f"class {i}") for i in range(60)]
    holdings_df = make_input_table(spark, "fund_holdings", holding_rows)
    vectors = [row.shares for row in compute_asset_class_shares(holdings_df).collect()]
    assert (
        all(sum(vector) == 3 for vector in vectors)
        and len(set(map(tuple, vectors))) > 55
    )


def test_retraining_overwrites_model_and_reports_metrics(spark, small_dir, tmp_path):
    for _ in range(2):
        rows = classify_fixed_income(spark, small_dir, f"{tmp_path}/model").collect()
    reported_auc = read_report(spark, f"{tmp_path}/model")["area_under_roc"]
    assert reported_auc == pytest.approx(area_under_roc(rows), abs=1e-3)
    with pytest.raises(FileExistsError):
        classify_fixed_income(spark, small_dir, str(tmp_path))


@pytest.mark.parametrize(
    ("learn", "figure"),
    [(learned_reranker, "area_under_roc"), (recommend_from_choices, "recall")],
)
def test_rerun_overwrites_output_and_report(
    spark, awkward_dir, tmp_path, learn, figure
):
    for _ in range(2):
        learn(spark, awkward_dir, str(tmp_path))
        assert 0 < read_report(spark, str(tmp_path))[figure] <= 1


@parametrize_jobs(learned_reranker)
@with_both_data_dirs
def test_reranker(result, data_dir, has_signal):
    examples_sql = f"""
        SELECT event_id, investor_id, cnpj_fundo_classe, label
        FROM ({LABELLED_IMPRESSIONS_SQL}) WHERE {HOLDOUT_PREDICATE}
    """
    rows = result.collect()
    assert_rows_equal([row[:4] for row in rows], fetch_sql_rows(data_dir, examples_sql))
    assert all(0 <= row.probability <= 1 for row in rows)
    assert not has_signal or area_under_roc(rows) > 0.66


def fit_regularised_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Fit with Newton's method and return the six weights followed by the intercept."""
    features = np.column_stack([features, np.ones(len(labels))])
    weights = np.zeros(7)
    penalty = np.diag([0.01] * 6 + [0])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (probs - labels) / len(labels) + penalty @ weights
        hessian = features.T * (probs * (1 - probs)) @ features / len(labels) + penalty
        weights -= np.linalg.solve(hessian, gradient)
    return weights


@parametrize_jobs(learn_profile_weights)
@with_both_data_dirs
def test_learned_profile_weights_match_reference_solver(result, data_dir):
    examples_sql = f"""
        SELECT profile, list([{", ".join(CRITERIA)}] ORDER BY event_id),
            list(label ORDER BY event_id)
        FROM ({LABELLED_IMPRESSIONS_SQL}) JOIN ({build_definition_query("rankings_monthly")}) USING (cnpj_fundo_classe)
        WHERE period = strftime(make_timestamp(micros) - INTERVAL 1 MONTH, '%Y%m')
            AND rank_balanced > 0 AND profile IN ('conservative', 'balanced', 'institutional')
        GROUP BY profile
    """
    actual = {row[:2]: row[2:] for row in result.collect()}
    assert len(actual) == 21
    for profile, features, labels in fetch_sql_rows(data_dir, examples_sql):
        reference_weights = fit_regularised_logistic_regression(
            np.array(features), np.array(labels)
        )
        for term, weight in zip([*CRITERIA, "intercept"], reference_weights):
            expected = weight, len(labels), sum(labels)
            assert actual[profile, term] == pytest.approx(expected, abs=2e-4)


def test_ranking_stage_uses_learned_weights(spark, tmp_path):
    score_fields = ", ".join(f"{name} double" for name in CRITERIA)
    schema = f"profile string, event_kind string, label int, {score_fields}"
    impressions = [
        ("likes size", 1, 1.0),
        ("likes size", 0, -1.0),
        ("never invests", 0, 0.0),
    ]
    rows = [
        (profile, "shown", label, size, *[0.0] * 5)
        for profile, label, size in impressions
    ]
    events_df = create_literal_df(spark, rows, schema)
    path = f"{tmp_path}/profiles.json"
    fit_profiles(events_df, ["likes size", "never invests"], path)
    ranked_df = rank_by_manifest(
        events_df.select("size_score"), load_manifest(spark, path)
    )
    assert_rows_equal(
        ranked_df.drop("score_likes size"), [(1.0, 1), (0.0, 2), (-1.0, 3)]
    )


@parametrize_jobs(recommend_from_choices)
@with_both_data_dirs
def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    result, data_dir, has_signal
):
    query_prefix = f"SELECT investor_id, cnpj_fundo_classe FROM ({build_definition_query('traceable_events')}) WHERE"
    train_sql = f"{query_prefix} event_kind IN ('opened', 'invested') AND NOT {HOLDOUT_PREDICATE}"
    train_pairs = set(fetch_sql_rows(data_dir, train_sql))
    holdout_pairs = set(
        fetch_sql_rows(
            data_dir, f"{query_prefix} event_kind = 'invested' AND {HOLDOUT_PREDICATE}"
        )
    )
    popularity = Counter(fund for _, fund in train_pairs)
    funds_by_popularity = sorted(popularity, key=lambda fund: (-popularity[fund], fund))

    recommendations = defaultdict(list)
    for investor, *entry in sorted(result.collect()):
        recommendations[investor].append(entry)
    assert recommendations.keys() == {investor for investor, _ in train_pairs}
    hits = baseline_hits = 0
    for investor, entries in recommendations.items():
        ranks, funds, affinities = zip(*entries)
        eligible = [
            fund for fund in funds_by_popularity if (investor, fund) not in train_pairs
        ]
        assert ranks == tuple(range(1, len(eligible[:10]) + 1))
        assert len(set(funds) & set(eligible)) == len(funds)
        assert list(affinities) == sorted(affinities, reverse=True)
        hits += sum((investor, fund) in holdout_pairs for fund in funds)
        baseline_hits += sum(
            (investor, fund) in holdout_pairs for fund in eligible[:10]
        )
    assert not has_signal or hits > 2 * baseline_hits


@parametrize_jobs(investor_segments)
@with_both_data_dirs
def test_segments_are_compact_and_numbered_by_lowest_investor_id(
    result, data_dir, has_signal
):
    weights_sql = f"""
        SELECT investor_id, list(weight ORDER BY metric)
        FROM ({build_definition_query("questionnaire_weights")}) GROUP BY 1 ORDER BY 1
    """
    expected_ids, points = zip(*fetch_sql_rows(data_dir, weights_sql))
    actual_ids, segments, distances = zip(*sorted(result.collect()))
    assert actual_ids == expected_ids and list(dict.fromkeys(segments)) == [1, 2, 3]

    points, assignments = np.array(points), np.array(segments) - 1
    centroids = np.array(
        [points[assignments == cluster].mean(axis=0) for cluster in range(3)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(
        distances, centroid_distances[np.arange(len(expected_ids)), assignments]
    )
    assert np.allclose(distances, centroid_distances.min(axis=1))
    assert not has_signal or np.square(distances).sum() < 0.5 * points.var(
        axis=0
    ).sum() * len(expected_ids)


@pytest.mark.parametrize("likerts", [[], [[1] * 6, [5, 1, 1, 1, 1, 1], [4] * 6]])
def test_fewer_distinct_weight_vectors_than_segments_yields_one_profile_each(
    spark, tmp_path, likerts
):
    path = f"{tmp_path}/profiles.json"
    segments_df = segment_investors(
        compute_investor_weights(make_answers(spark, likerts)), path
    )
    assert_rows_equal(
        segments_df, [(0, 1, 0.0), (1, 2, 0.0), (2, 1, 0.0)][: len(likerts)]
    )
    profiles = load_manifest(spark, path).profiles
    assert [
        dict(profile.weights)["size_score"] for profile in profiles
    ] == pytest.approx([1 / 6, 0.5][: len(likerts)])
