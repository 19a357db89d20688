"""Test that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from fundsieve.definitions import build_definition_query
from fundsieve.portfolios import estimates
from fundsieve.rankings.standings import approx_score_percentiles, estimate_percentile
from tests.compare import (
    assert_rows_equal,
    parametrize_jobs,
    parametrize_data_dirs,
    fetch_sql_rows,
)

with_both_data_dirs = parametrize_data_dirs("medium_dir", "awkward_dir")


def assert_counts_close(estimated_df, exact_rows, rel_tol: float) -> None:
    """Assert that counts match within ``rel_tol``. Rows hold two key columns, then the counts."""
    estimates_by_key = {
        tuple(row[:2]): tuple(row[2:]) for row in estimated_df.collect()
    }
    assert len(estimates_by_key) == len(exact_rows)
    for row in exact_rows:
        assert estimates_by_key[row[:2]] == pytest.approx(row[2:], rel=rel_tol)


@parametrize_jobs(estimates.approx_diversification)
@with_both_data_dirs
def test_diversification(result, data_dir):
    exact_sql = """
        SELECT cnpj_fundo_classe, period, count(*), count(DISTINCT cd_ativo),
            count(DISTINCT cpf_cnpj_emissor)
        FROM fund_holdings WHERE cnpj_fundo_classe IS NOT NULL GROUP BY ALL
    """
    estimated_df = result
    assert_counts_close(estimated_df, fetch_sql_rows(data_dir, exact_sql), 0.05)


@parametrize_jobs(estimates.approx_issuer_reach)
@with_both_data_dirs
def test_issuer_reach(result, data_dir):
    exact_sql = """
        SELECT DISTINCT cpf_cnpj_emissor, period,
            count(DISTINCT cnpj_fundo_classe) OVER (PARTITION BY cpf_cnpj_emissor, period),
            count(DISTINCT cnpj_fundo_classe) OVER (PARTITION BY cpf_cnpj_emissor ORDER BY period)
        FROM fund_holdings WHERE cnpj_fundo_classe IS NOT NULL AND cpf_cnpj_emissor IS NOT NULL
    """
    estimated_df = result
    assert_counts_close(estimated_df, fetch_sql_rows(data_dir, exact_sql), 0.05)


@parametrize_jobs(estimates.approx_position_quantiles)
@with_both_data_dirs
def test_position_quantiles(result, data_dir):
    exact_sql = f"""
        SELECT period, tp_aplic, list(vl_merc_pos_final::DOUBLE ORDER BY value)
        FROM ({build_definition_query("parsed_holdings")})
        WHERE value IS NOT NULL AND tp_aplic IS NOT NULL GROUP BY ALL
    """
    groups = {row[:2]: row[2] for row in fetch_sql_rows(data_dir, exact_sql)}
    rows = result.collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for period, asset_class, n, *quantiles in rows:
        values = groups[period, asset_class]
        for q, estimate in zip([0.5, 0.9, 0.99], quantiles):
            assert bisect_left(values, estimate) <= (q + 0.001) * n + 1
            assert bisect_right(values, estimate) >= (q - 0.001) * n - 1


@parametrize_jobs(approx_score_percentiles)
@with_both_data_dirs
def test_score_percentiles(result, data_dir):
    rows = result.collect()
    rankings_sql = build_definition_query("rankings_monthly")
    exact_sql = (
        f"SELECT cnpj_fundo_classe, period, score_balanced FROM ({rankings_sql})"
    )
    assert_rows_equal([row[:3] for row in rows], fetch_sql_rows(data_dir, exact_sql))
    assert all((row.score_balanced is None) == (row.percentile is None) for row in rows)
    scores, percentiles = zip(
        *sorted((round(s, 9), p) for *_, s, p in rows if s is not None)
    )
    assert list(percentiles) == sorted(percentiles)
    for score, percentile in zip(scores, percentiles):
        assert percentile == pytest.approx(
            bisect_right(scores, score) / len(scores), abs=0.003
        )


def test_percentile_is_null_for_all_null_column(spark):
    df = spark.range(2).select(F.lit(None).cast("double").alias("x"))
    assert_rows_equal(
        df.select(estimate_percentile(df, F.col("x"))), [(None,), (None,)]
    )
