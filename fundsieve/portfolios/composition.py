"""Portfolio composition and turnover between filings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundsieve.columns import ASSET, FUND, FUND_MONTH, ISSUER, MARKET_VALUE, PERIOD
from fundsieve.functions.arithmetic import (
    split_amount,
    clip,
    combine_amount_parts,
    or_zero,
    safe_divide,
)
from fundsieve.functions.parsing import parse_number
from fundsieve.operators.joins import lookup_join
from fundsieve.operators.reshape import filter_non_null
from fundsieve.scratch import materialize
from fundsieve.sources.catalog import load


def aggregate_long_positions(holdings: DataFrame, *group_cols: str) -> DataFrame:
    """Sum the positive market values into ``value`` per fund, period and ``group_cols``."""
    parsed_df = filter_non_null(holdings, FUND).withColumn(
        "value", parse_number(MARKET_VALUE)
    )
    # Filter after aggregating so each amount is parsed once; a row filter would parse it again.
    long_value = F.sum(F.greatest("value", F.lit(0.0))).alias("value")
    return (
        parsed_df.groupBy(*FUND_MONTH, *group_cols).agg(long_value).where("value > 0")
    )


def compute_issuer_weights(holdings: DataFrame) -> DataFrame:
    """Compute each issuer's net position per fund-month and its unclipped share of the total."""
    units, millionths = split_amount("value")
    positions = (
        filter_non_null(holdings, FUND, ISSUER)
        .withColumn("value", parse_number(MARKET_VALUE))
        .groupBy(*FUND_MONTH, ISSUER)
        .agg(F.sum(units).alias("units"), F.sum(millionths).alias("millionths"))
        .withColumn(
            "position_value", combine_amount_parts(F.col("units"), F.col("millionths"))
        )
    )
    total = combine_amount_parts(F.sum("units"), F.sum("millionths"))
    totals = positions.groupBy(*FUND_MONTH).agg(total.alias("total"))
    weight = safe_divide(F.col("position_value"), F.col("total"))
    return lookup_join(positions, totals, FUND_MONTH).select(
        *FUND_MONTH, ISSUER, "position_value", weight.alias("weight")
    )


def turnover(holdings: DataFrame) -> DataFrame:
    """Compute the turnover of each fund's long positions since the last period in which it had any.

    Weights sum to 1 in both periods, so half the sum of absolute weight changes equals 1 minus the
    overlapping weight. Only assets held in both periods need to be matched.
    """
    positions = materialize(
        aggregate_long_positions(filter_non_null(holdings, ASSET), ASSET)
    )

    def with_previous(
        df: DataFrame, partition_cols: list[str], *value_cols: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(PERIOD)
        lag_cols = {
            f"previous_{name}": F.lag(name).over(window)
            for name in (PERIOD, *value_cols)
        }
        return df.withColumns(lag_cols).dropna(subset="previous_period")

    totals = positions.groupBy(*FUND_MONTH).agg(
        F.sum("value").alias("total"), F.count("*").alias("n_assets")
    )
    lagged_totals = with_previous(totals, [FUND], "total", "n_assets")
    lagged_positions = with_previous(positions, [FUND, ASSET], "value")
    join_keys = [*FUND_MONTH, "previous_period"]
    overlap_weight = F.expr("least(value / total, previous_value / previous_total)")
    overlaps = (
        lookup_join(lagged_positions, lagged_totals, join_keys)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_kept"), F.sum(overlap_weight).alias("shared"))
    )
    return lagged_totals.join(overlaps, join_keys, "left").select(
        *join_keys,
        (F.col("n_assets") - or_zero("n_kept")).alias("n_entered"),
        (F.col("previous_n_assets") - or_zero("n_kept")).alias("n_exited"),
        clip(1.0 - or_zero("shared")).alias("turnover"),
    )


def issuer_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issuer's weight in each monthly portfolio, as used by the concentration index."""
    return compute_issuer_weights(load(spark, data_dir, "fund_holdings"))


def portfolio_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's turnover since the fund's previous report."""
    return turnover(load(spark, data_dir, "fund_holdings"))
