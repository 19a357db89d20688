"""Features per issuer and manager, and fund features that span multiple datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.columns import FUND, FUND_MONTH, ISSUER, NET_ASSETS, PERIOD, REPORTED_DAY
from fundsieve.manifest import FeatureSpec
from fundsieve.operators.features import compute_feature_table, compute_features
from fundsieve.operators.joins import lookup_join
from fundsieve.operators.methods import (
    BUILT_IN_METHODS,
    RollupMethod,
    max_part,
    require_column,
)
from fundsieve.operators.reshape import filter_non_null
from fundsieve.operators.rollup import Measure
from fundsieve.portfolios.identity import latest_sheets
from fundsieve.scratch import materialize
from fundsieve.sources.catalog import load
from fundsieve.standard import (
    DATASET_TABLES,
    FEATURES,
    HOLDINGS,
    QUOTES,
    get_standard_features,
)

MANAGER = "gestor"

ISSUER_FEATURES = (
    *get_standard_features("total_posicao"),
    FeatureSpec("n_funds", "nunique", (FUND,)),
    *get_standard_features("n_ativos", "credito_share", "related_party_share"),
    FeatureSpec("holder_hhi", "hhi", (FUND,), ("clip",)),
)

MANAGER_FEATURES = (
    FeatureSpec("n_funds", "nunique", (FUND,)),
    FeatureSpec("patrimonio_liq", "sum_of_max", (NET_ASSETS, FUND)),
    FeatureSpec("log_aum", "sum_of_max", (NET_ASSETS, FUND), ("log",)),
    *get_standard_features(
        *(name for name in FEATURES if name not in ("patrimonio_liq", "log_aum"))
    ),
)

ACTIVITY_FEATURES = {
    HOLDINGS: get_standard_features("total_posicao", "n_ativos"),
    QUOTES: (
        FeatureSpec("peak_net_assets", "max", (NET_ASSETS,)),
        FeatureSpec("inflow", "sum", ("captc_dia",)),
        FeatureSpec("outflow", "sum", ("resg_dia",)),
        FeatureSpec("n_days", "nunique", (REPORTED_DAY,)),
    ),
}


def sum_of_maxima(rows: DataFrame, name: str, by: str) -> Measure:
    """Sum each ``by`` group's maximum, for values repeated on every row, like fund net assets."""
    return Measure(
        lambda _, max_value: F.sum(max_value),
        (max_part(rows, name),),
        require_column(rows, by),
    )


def compute_manager_features(holdings: DataFrame, factsheets: DataFrame) -> DataFrame:
    """Compute the standard features over each manager's combined holdings, per period."""
    managers = materialize(filter_non_null(latest_sheets(factsheets, MANAGER), MANAGER))
    manager_holdings = lookup_join(holdings, managers, FUND_MONTH)
    methods = {**BUILT_IN_METHODS, "sum_of_max": RollupMethod(sum_of_maxima)}
    return compute_features(
        manager_holdings, [MANAGER, PERIOD], MANAGER_FEATURES, methods
    )


def issuer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exposure, holder count and holder concentration features per issuer and month."""
    holdings = load(spark, data_dir, "fund_holdings")
    return compute_features(holdings, [ISSUER, PERIOD], ISSUER_FEATURES)


def features_across_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine holdings and quote features, including funds that appear in only one dataset."""
    datasets = {
        name: load(spark, data_dir, table) for name, table in DATASET_TABLES.items()
    }
    return compute_feature_table(datasets, FUND_MONTH, ACTIVITY_FEATURES)
