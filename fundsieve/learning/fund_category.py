"""Classify fixed-income funds from their holdings, so funds without a factsheet can be ranked."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.columns import ASSET_CLASS, FUND_MONTH, MARKET_VALUE, PERIOD
from fundsieve.functions.arithmetic import clip, exact_sum, or_zero, safe_divide
from fundsieve.functions.parsing import parse_number
from fundsieve.learning.models import (
    report_area_under_roc,
    train_and_predict_probability,
)
from fundsieve.operators.reshape import filter_non_null
from fundsieve.portfolios.identity import (
    FIXED_INCOME,
    normalized_category,
    latest_sheets,
)
from fundsieve.scratch import materialize, new_scratch_path
from fundsieve.sources.catalog import load

# Feature hashing: each asset class maps to one bucket per hash row, so classes that collide in one
# row can still be distinguished by the others.
_N_ROWS, _CELLS_PER_ROW = 3, 16
_N_HASH_BUCKETS = _N_ROWS * _CELLS_PER_ROW


def compute_asset_class_shares(holdings: DataFrame) -> DataFrame:
    """Compute each fund-month's value ``shares`` over a fixed set of asset-class hash buckets."""
    buckets = [
        F.pmod(F.xxhash64(F.lit(row), ASSET_CLASS), F.lit(_CELLS_PER_ROW))
        + row * _CELLS_PER_ROW
        for row in range(_N_ROWS)
    ]

    def bucket_share(bucket: Column) -> Column:
        in_bucket = F.filter(
            "held", lambda entry: F.array_contains(entry["cells"], bucket)
        )
        value = F.aggregate(
            in_bucket, F.lit(0.0), lambda acc, entry: acc + entry["value"]
        )
        return or_zero(clip(safe_divide(value, F.col("total"))))

    # The collected list is bounded: it has at most one entry per combination of buckets.
    entries = F.collect_list(F.struct("cells", "value"))
    return (
        filter_non_null(holdings, *FUND_MONTH)
        .withColumn("value", parse_number(MARKET_VALUE))
        .groupBy(*FUND_MONTH, F.array(*buckets).alias("cells"))
        .agg(exact_sum("value").alias("value"))
        .groupBy(*FUND_MONTH)
        .agg(entries.alias("held"), exact_sum("value").alias("total"))
        .select(
            *FUND_MONTH,
            F.transform(F.lit([*range(_N_HASH_BUCKETS)]), bucket_share).alias("shares")
        )
    )


def predict_fixed_income_probabilities(
    holdings: DataFrame,
    factsheets: DataFrame,
    last_training_period: str,
    model_path: str,
) -> DataFrame:
    """Train on labelled fund-months through ``last_training_period`` and score all later ones.

    Features are derived only from the asset-class shares of that month's portfolio.
    """
    is_training = F.col(PERIOD) <= last_training_period
    # Square-root features help the model distinguish a small holding from no holding.
    features = F.concat(
        "shares", F.transform("shares", lambda share: F.sqrt(share))
    ).alias("inputs")
    label = (normalized_category() == FIXED_INCOME).cast("int").alias("label")
    examples = materialize(
        compute_asset_class_shares(holdings)
        .join(latest_sheets(factsheets, "classe"), FUND_MONTH, "left")
        .select(*FUND_MONTH, label, features)
    )
    train_df = examples.where(is_training).dropna()
    holdout_df = examples.where(~is_training)
    predictions = train_and_predict_probability(
        train_df, holdout_df, 2 * _N_HASH_BUCKETS, model_path
    )
    report_area_under_roc(predictions, model_path)
    return predictions


def classify_fixed_income(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    last_training_period: str = "202509",
) -> DataFrame:
    """Return each holdout fund-month's fixed-income probability alongside its factsheet label."""
    holdings, factsheets = (
        load(spark, data_dir, t) for t in ("fund_holdings", "fund_factsheets")
    )
    model_path = output or new_scratch_path(spark, "category_model")
    return predict_fixed_income_probabilities(
        holdings, factsheets, last_training_period, model_path
    )
