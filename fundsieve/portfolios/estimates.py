"""Approximate aggregates from bounded-size sketches, each needing one shuffle of the holdings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundsieve.columns import (
    ASSET,
    ASSET_CLASS,
    FUND,
    FUND_MONTH,
    ISSUER,
    MARKET_VALUE,
    PERIOD,
)
from fundsieve.functions.parsing import parse_number
from fundsieve.operators.ordering import cumulative_frame
from fundsieve.operators.reshape import filter_non_null
from fundsieve.scratch import new_scratch_path
from fundsieve.sources.catalog import load
from fundsieve.sources.tables import write_and_reload

# 2^13 registers: at most about 8 kB per sketch, for a standard error of about 1%.
_SKETCH_BITS = 13

# The relative rank error of quantile estimates is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def distinct_sketch(col_name: str) -> Column:
    """Aggregate a column's non-null values into a mergeable HyperLogLog sketch."""
    # Hash the values first, because the sketch would skip empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), _SKETCH_BITS
    )


def estimate_diversification(holdings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct assets and issuers per fund and period."""
    return (
        filter_non_null(holdings, FUND)
        .groupBy(*FUND_MONTH)
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_estimate(distinct_sketch(ASSET)).alias("n_ativos"),
            F.hll_sketch_estimate(distinct_sketch(ISSUER)).alias("n_emissores"),
        )
    )


def holder_sketches(holdings: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the funds holding each issuer, per period."""
    valid_df = filter_non_null(holdings, ISSUER, FUND)
    return valid_df.groupBy(ISSUER, PERIOD).agg(distinct_sketch(FUND).alias("holders"))


def estimate_issuer_holder_counts(sketches: DataFrame) -> DataFrame:
    """Estimate per-period and cumulative distinct funds per issuer from ``holder_sketches``."""
    cumulative_window = cumulative_frame(Window.partitionBy(ISSUER).orderBy(PERIOD))
    return sketches.select(
        ISSUER,
        PERIOD,
        F.hll_sketch_estimate("holders").alias("funds_in_period"),
        F.hll_sketch_estimate(F.hll_union_agg("holders").over(cumulative_window)).alias(
            "funds_to_date"
        ),
    )


def estimate_position_quantiles(holdings: DataFrame) -> DataFrame:
    """Count market values and estimate their p50, p90 and p99 per period and asset class."""
    parsed_df = filter_non_null(holdings, ASSET_CLASS).withColumn(
        "value", parse_number(MARKET_VALUE)
    )
    estimates = F.percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles = [estimates[index].alias(name) for index, name in enumerate(_QUANTILES)]
    stats_df = parsed_df.groupBy(PERIOD, ASSET_CLASS).agg(
        F.count("value").alias("n_values"), *quantiles
    )
    return stats_df.where("n_values > 0")


def approx_diversification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct asset and issuer counts, for exploring very large holdings datasets."""
    return estimate_diversification(load(spark, data_dir, "fund_holdings"))


def approx_issuer_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate how many funds have held each issuer."""
    sketches = holder_sketches(load(spark, data_dir, "fund_holdings"))
    return estimate_issuer_holder_counts(
        write_and_reload(sketches, output or new_scratch_path(spark, "holder_sketches"))
    )


def approx_position_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate position size quantiles, for setting limits and detecting invalid amounts."""
    return estimate_position_quantiles(load(spark, data_dir, "fund_holdings"))
