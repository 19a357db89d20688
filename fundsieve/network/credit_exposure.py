"""Indirect credit exposure through holdings in other funds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.columns import ASSET_CLASS, FUND, FUND_MONTH, ISSUER, PERIOD
from fundsieve.functions.arithmetic import clip
from fundsieve.functions.parsing import listed_flag
from fundsieve.operators.absorption import compute_absorbed_share
from fundsieve.portfolios.composition import aggregate_long_positions
from fundsieve.scratch import materialize
from fundsieve.sources.catalog import load
from fundsieve.standard import CREDIT_CLASSES, FUND_SHARES_CLASS


def compute_lookthrough_credit_share(
    holdings: DataFrame, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the direct and look-through credit share of long positions per fund and period."""
    classified = holdings.withColumns(
        {
            "target": F.when(F.col(ASSET_CLASS) == FUND_SHARES_CLASS, F.col(ISSUER)),
            "is_credit": listed_flag(F.col(ASSET_CLASS), CREDIT_CLASSES),
        }
    )
    edges = materialize(
        aggregate_long_positions(classified, "target", "is_credit").selectExpr(
            PERIOD,
            f"{FUND} AS node",
            "target",
            "value AS weight",
            "value * is_credit AS gain",
        )
    )
    direct_share = clip(F.sum("gain") / F.sum("weight")).alias("direct_share")
    return (
        edges.groupBy(PERIOD, "node")
        .agg(direct_share)
        .join(
            compute_absorbed_share(edges, PERIOD, tolerance), [PERIOD, "node"], "left"
        )
        .withColumnRenamed("node", FUND)
        .withColumn("full_share", F.greatest("direct_share", "share"))
        .select(*FUND_MONTH, "direct_share", "full_share")
    )


def indirect_credit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's total credit share, following chains and cycles of cross-holdings."""
    return compute_lookthrough_credit_share(load(spark, data_dir, "fund_holdings"))
