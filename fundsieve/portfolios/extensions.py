"""Custom feature methods of each type, registered from outside the engine as user code would."""

import unicodedata
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from fundsieve.columns import ASSET_CLASS, FUND_MONTH, ISSUER, MARKET_VALUE, NET_ASSETS
from fundsieve.functions.arithmetic import clip, exact_sum
from fundsieve.functions.parsing import parse_numeric_column
from fundsieve.manifest import Manifest
from fundsieve.operators.features import compute_feature_table
from fundsieve.operators.methods import (
    BUILT_IN_METHODS,
    Adjustment,
    ColumnAdjustment,
    Methods,
    RowMethod,
    SortedMethod,
    TableMethod,
)
from fundsieve.operators.ordering import (
    GROUP_SIZE,
    POSITION,
    descending_sort_key,
    quantile,
    top_per_group,
    with_position,
)
from fundsieve.operators.reshape import filter_non_null
from fundsieve.sources.catalog import load
from fundsieve.standard import CREDIT_CLASSES, HOLDINGS


def normalize_text(text: str) -> str:
    """Remove accents, trim leading and trailing spaces, and convert to lowercase."""
    decomposed = unicodedata.normalize("NFD", text)
    base_chars = (
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )
    return "".join(base_chars).strip(" ").lower()


def loosely_listed(text: Column, listed: Sequence[str]) -> Column:
    """Return 1 if ``text`` is in ``listed`` after normalising both sides, else 0.

    Spark has no Unicode normalisation, so a pandas UDF normalises each distinct value per batch.
    """
    normalized_values = {normalize_text(value) for value in listed}

    @F.pandas_udf(LongType())
    def matches(texts: pd.Series) -> pd.Series:
        matched_values = [
            value
            for value in texts.dropna().unique()
            if normalize_text(value) in normalized_values
        ]
        return texts.isin(matched_values).astype("int64")

    return matches(text)


def median(value: Column, position: Column, group_size: Column) -> Column:
    """Compute the exact median."""
    return quantile(value, position, group_size, 0.5)


def gini(value: Column, position: Column, group_size: Column) -> Column:
    """Compute the Gini coefficient of positive values from ranks, avoiding pairwise comparisons."""
    positive = F.when(value > 0, value)
    n_above = group_size - position - 1
    return clip(
        1 - F.sum(positive * (2 * n_above + 1)) / (F.count(positive) * F.sum(positive))
    )


def top_issuer_share(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Compute the share of the ``k`` largest issuers among those with a positive total."""
    issuer_totals = (
        filter_non_null(rows, ISSUER)
        .groupBy(*keys, ISSUER)
        .agg(exact_sum(parse_numeric_column(rows, MARKET_VALUE)).alias("held"))
        .where("held > 0")
    )
    top_issuers = top_per_group(issuer_totals, keys, [descending_sort_key("held")], k)
    return (
        top_issuers.groupBy(*keys)
        .agg(F.sum("held").alias("top"))
        .join(issuer_totals.groupBy(*keys).agg(F.sum("held").alias("whole")), keys)
        .select(*keys, clip(F.col("top") / F.col("whole")).alias("share"))
    )


def signed_log(value: Column) -> Column:
    """Apply a sign-preserving log transform that is defined for all real values."""
    return F.signum(value) * F.log1p(F.abs(value))


def winsorise(
    table: DataFrame, value: Column, low: float = 0.01, high: float = 0.99
) -> Column:
    """Clip a feature to its exact ``low`` and ``high`` quantiles over the whole table."""
    ordered_df = with_position(
        table.select(value.alias("value")).dropna(), [], ["value"]
    )
    quantile_args = F.col("value"), F.col(POSITION), F.col(GROUP_SIZE)
    bounds = ordered_df.agg(
        quantile(*quantile_args, low), quantile(*quantile_args, high)
    ).first()
    return clip(value, *bounds)


def _compute_monthly_feature_table(
    spark: SparkSession,
    data_dir: str,
    features: Mapping[str, dict],
    custom_methods: Methods,
) -> DataFrame:
    feature_config = {
        "group_keys": FUND_MONTH,
        "feature_registry": {HOLDINGS: features},
    }
    manifest = Manifest.from_document({"feature": feature_config})
    datasets = {HOLDINGS: load(spark, data_dir, "fund_holdings")}
    methods = {**BUILT_IN_METHODS, **custom_methods}
    return compute_feature_table(
        datasets, manifest.group_keys, manifest.features, methods
    )


def count_listed_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fund's credit holdings by exact and normalised match, to reveal misspellings."""
    features = {
        "n_lines": {"method": "every_row", "args": [ASSET_CLASS]},
        "n_credit_exact": {"method": "isin", "args": [ASSET_CLASS, CREDIT_CLASSES]},
        "n_credit_loose": {
            "method": "loosely_listed",
            "args": [ASSET_CLASS, CREDIT_CLASSES],
        },
    }
    custom_methods = {
        "every_row": RowMethod(lambda _: F.lit(1)),
        "loosely_listed": RowMethod(loosely_listed),
    }
    return _compute_monthly_feature_table(spark, data_dir, features, custom_methods)


def custom_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total, median and Gini coefficient of each portfolio's position sizes."""
    features = {
        "total_posicao": {"method": "sum", "args": [MARKET_VALUE]},
        "median_position": {"method": "median", "args": [MARKET_VALUE]},
        "position_gini": {"method": "gini", "args": [MARKET_VALUE]},
    }
    custom_methods = {"median": SortedMethod(median), "gini": SortedMethod(gini)}
    return _compute_monthly_feature_table(spark, data_dir, features, custom_methods)


def custom_table_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's distinct issuer count and the share of its five largest issuers."""
    features = {
        "n_emissores": {"method": "nunique", "args": [ISSUER]},
        "top_issuer_share": {"method": "top_issuers", "args": [5]},
    }
    return _compute_monthly_feature_table(
        spark, data_dir, features, {"top_issuers": TableMethod(top_issuer_share)}
    )


def custom_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply signed log, winsorisation and both to net assets, for outlier-robust size measures."""
    adjustments_by_feature = {
        "patrimonio_liq": [],
        "signed_log": ["signed_log"],
        "winsorised": ["winsorise"],
        "winsorised_log": ["winsorise", "signed_log", "coalesce"],
    }
    features = {
        name: {"method": "max", "args": [NET_ASSETS], "adjustment": adjustments}
        for name, adjustments in adjustments_by_feature.items()
    }
    custom_methods = {
        "signed_log": Adjustment(signed_log),
        "winsorise": ColumnAdjustment(winsorise),
    }
    return _compute_monthly_feature_table(spark, data_dir, features, custom_methods)
