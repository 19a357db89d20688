"""Alternative fund comparisons: single-metric ranks, percentiles and outlier-resistant scores."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.columns import FUND_MONTH, PERIOD
from fundsieve.functions.arithmetic import round_for_comparison, zscore
from fundsieve.functions.parsing import parse_numeric_column
from fundsieve.operators.ordering import with_dense_ranks
from fundsieve.operators.profiles import add_profile_scores
from fundsieve.plans.monthly import compute_monthly_features, add_criteria_scores
from fundsieve.scratch import materialize
from fundsieve.sources.catalog import load
from fundsieve.standard import get_standard_profile

# Percentiles have a resolution of 1/511; the quantile grid has a relative rank error of 1/10000.
_GRID_BITS = 9
_GRID_ACCURACY = 10_000


def estimate_percentile(df: DataFrame, value: Column) -> Column:
    """Estimate, to within 0.003, the fraction of non-null values in ``df`` at or below ``value``.

    Each row does a binary search over a grid of approximate quantiles, avoiding a global sort.
    """
    n_steps = 2**_GRID_BITS - 1
    probabilities = [step / n_steps for step in range(1, n_steps + 1)]
    [quantiles] = df.select(value.alias("value")).approxQuantile(
        ["value"], probabilities, 1 / _GRID_ACCURACY
    )
    quantile_array = F.lit(np.array(quantiles, dtype=float))

    def advance_index(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return F.when(
            F.try_element_at(quantile_array, next_index) <= value, next_index
        ).otherwise(index)

    strides = F.lit([2**bit for bit in reversed(range(_GRID_BITS))])
    return F.when(
        value.isNotNull(), F.aggregate(strides, F.lit(0), advance_index) / n_steps
    )


def with_robust_score(
    df: DataFrame, count_col: str, max_deviations: int = 3
) -> DataFrame:
    """Add the per-period z-score of a distinct count, using iterative sigma clipping.

    Clipping runs on a histogram. It takes k(k-1)/2 holdings rows to produce k different
    counts, so even a trillion rows in a period yield fewer than 1.5 million bins.
    """

    def compute_trimmed_stats(key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [(*key, *_trim_outliers(bins[count_col], bins["n_funds"], max_deviations))]
        )

    df = materialize(df)
    histogram = df.groupBy(PERIOD, count_col).agg(F.count("*").alias("n_funds"))
    trimmed_stats = histogram.groupBy(PERIOD).applyInPandas(
        compute_trimmed_stats,
        "period string, n_rounds int, low bigint, high bigint, mean double, deviation double",
    )
    return df.join(materialize(trimmed_stats), PERIOD).select(
        *df.columns,
        (~F.col(count_col).between(F.col("low"), F.col("high"))).alias("is_outlier"),
        "n_rounds",
        zscore(F.col(count_col), F.col("mean"), F.col("deviation")).alias(
            "robust_score"
        ),
    )


def _trim_outliers(
    values: pd.Series, frequencies: pd.Series, max_deviations: int
) -> tuple:
    """Return the number of clipping rounds and the inliers' min, max, mean and standard deviation.

    Uses arbitrary-precision integers, so a value exactly on the threshold is always kept.
    """
    values = values.to_numpy(object)
    frequencies = frequencies.to_numpy(object)
    n_rounds = 0
    while True:
        n, total = frequencies.sum(), frequencies @ values
        scaled_variance = n * (frequencies @ values**2) - total**2
        is_inlier = (n * values - total) ** 2 * (
            n - 1
        ) <= max_deviations**2 * n * scaled_variance
        if is_inlier.all():
            stddev = math.sqrt(scaled_variance / (n * (n - 1))) if n > 1 else None
            return n_rounds, values.min(), values.max(), total / n, stddev
        values = values[is_inlier]
        frequencies = frequencies[is_inlier]
        n_rounds = n_rounds + 1


def dense_rank_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact dense ranks of factsheets by highest yield, lowest fee and shortest redemption."""
    factsheets = load(spark, data_dir, "fund_factsheets")
    signs = {"carrego": 1, "taxa_adm": -1, "prazo_resgate": -1}
    signed_metrics = {
        f"rank_{name}": parse_numeric_column(factsheets, name) * sign
        for name, sign in signs.items()
    }
    return with_dense_ranks(factsheets.select("sheet_id", *signs), signed_metrics).drop(
        *signs
    )


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each balanced score's percentile across all fund-months without a global sort."""
    scores = add_criteria_scores(
        compute_monthly_features(load(spark, data_dir, "fund_holdings"))
    )
    balanced = get_standard_profile("balanced")
    balanced_scores = add_profile_scores(scores, [balanced]).select(
        *FUND_MONTH, balanced.score_column
    )
    percentile = estimate_percentile(
        balanced_scores, round_for_comparison(balanced.score_column)
    )
    return balanced_scores.withColumn("percentile", percentile)


def outlier_resistant_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a diversification score that is robust to a few very large portfolios."""
    asset_counts = compute_monthly_features(
        load(spark, data_dir, "fund_holdings"), ["n_ativos"]
    )
    return with_robust_score(asset_counts, "n_ativos")
