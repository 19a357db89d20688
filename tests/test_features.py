"""Test the feature engine: built-in method edge cases, custom methods and manifest validation."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fundsieve.columns import FUND, FUND_MONTH, MARKET_VALUE
from fundsieve.manifest import FeatureSpec, ManifestError
from fundsieve.operators.features import (
    IncrementalFeatures,
    compute_feature_table,
    compute_features,
)
from fundsieve.operators.methods import BUILT_IN_METHODS, AggregateMethod, TableMethod
from fundsieve.plans.monthly import compute_monthly_features
from fundsieve.sources.catalog import load
from fundsieve.sources.tables import create_literal_df
from fundsieve.standard import FEATURES, get_standard_features
from tests.builders import make_input_table, line
from tests.compare import assert_rows_equal

SHARE_FEATURES = get_standard_features(
    "total_posicao", "credito_share", "related_party_share", "issuer_hhi"
)
TOTAL = FeatureSpec("total", "sum", (MARKET_VALUE,))


@pytest.fixture
def holdings(spark):
    rows = [
        *(line("plain", 60, "A", "CRI", "S"), line("plain", 40, "B", "T", "N")),
        line("no issuer", 100, None, "CRI", "N"),
        *(line("some issuer", 30, "A", "CRI", "N"), line("some issuer", 70, None, "T")),
        line("zero", 0, "A", "CRI", "N"),
        *(line("offset", 50, "A", "CRI", "N"), line("offset", -50, "B", "T", "S")),
        *(line("short", 150, "A", "CRI", "N"), line("short", -50, "B", "T", "S")),
        line("unparsable", "1,5", "A", "CRI", "N"),
        line(None, 10, "A", "CRI", "N"),
    ]
    return make_input_table(spark, "fund_holdings", rows)


@pytest.mark.parametrize(
    "specs", [SHARE_FEATURES, SHARE_FEATURES[::-1]], ids=["listed", "reversed"]
)
def test_shares_and_concentration_on_edge_cases(holdings, specs):
    features_df = compute_features(holdings, [FUND], specs)
    assert_rows_equal(
        features_df.select(FUND, *(spec.name for spec in SHARE_FEATURES)),
        [
            ("plain", 100.0, 0.6, 0.6, 0.52),
            ("no issuer", 100.0, 1.0, 0.0, None),
            ("some issuer", 100.0, 0.3, 0.0, 1.0),
            ("zero", 0.0, None, None, 0.0),
            ("offset", 0.0, 1.0, 0.0, 1.0),
            ("short", 100.0, 1.0, 0.0, 1.0),
            ("unparsable", 0.0, None, None, 0.0),
        ],
    )


def test_max_compares_numerically_and_log_is_null_at_or_below_minus_one(spark):
    net_assets = [("a", "9"), ("a", "10"), ("b", "-1"), ("c", "-7"), ("d", "N/D")]
    df = make_input_table(
        spark,
        "fund_holdings",
        [line(fund, 1, vl_patrim_liq=aum) for fund, aum in net_assets],
    )
    assert_rows_equal(
        compute_features(
            df, [FUND], get_standard_features("patrimonio_liq", "log_aum")
        ),
        [
            ("a", 10.0, math.log(11)),
            ("b", -1.0, None),
            ("c", -7.0, None),
            ("d", None, None),
        ],
    )


def test_supports_typed_columns_uppercase_names_and_method_aliases(spark):
    df = create_literal_df(
        spark,
        [
            ("F1", 1000.0, "E1", "N"),
            ("F1", 0.0, "E2", "S"),
            ("F1", math.nan, "E2", "S"),
        ],
        "fund string, VL_MERC_POS_FINAL double, CPF_CNPJ_EMISSOR string, EMISSOR_LIGADO string",
    )
    specs = [
        FeatureSpec("without classes", "credito_share_feature_fn", (["CRI"],)),
        FeatureSpec("related", "related_party_share_feature_fn"),
        FeatureSpec("hhi", "hhi_feature_fn"),
        FeatureSpec("n.values", "nunique", (MARKET_VALUE,)),
    ]
    features_df = compute_features(df, ["FUND"], specs)
    assert features_df.columns == ["FUND", *(spec.name for spec in specs)]
    assert_rows_equal(features_df, [("F1", 0.0, 0.0, 1.0, 2)])


def test_custom_aggregates_support_column_expressions_and_pandas_udfs(holdings):
    @F.pandas_udf("long")
    def max_length(texts: pd.Series) -> int:
        return texts.str.len().max()

    methods = {
        **BUILT_IN_METHODS,
        "longest": AggregateMethod(max_length),
        "least": AggregateMethod(F.min),
    }
    specs = [FeatureSpec(name, name, (MARKET_VALUE,)) for name in ("longest", "least")]
    df = holdings.where(F.col(FUND) == "short")
    assert_rows_equal(
        compute_features(df, [FUND], specs, methods), [("short", 3, "-50")]
    )


def test_table_method_keeps_all_groups_and_adds_no_extra_columns(holdings):
    def count_fund_rows(df, keys, fund):
        return df.where(F.col(FUND) == fund).groupBy(*keys).count()

    specs = [FeatureSpec("n", "lines_of", ("plain",), ("coalesce",)), TOTAL]
    methods = {**BUILT_IN_METHODS, "lines_of": TableMethod(count_fund_rows)}
    df = holdings.where(F.col(FUND).isin("plain", "zero"))
    assert_rows_equal(
        compute_features(df, [FUND], specs, methods),
        [("plain", 2, 100.0), ("zero", None, 0.0)],
    )


@pytest.mark.parametrize(
    "features",
    [
        {"cda": []},
        {"elsewhere": [TOTAL]},
        {"cda": [TOTAL, FeatureSpec("TOTAL", "hhi")]},
        {"cda": [FeatureSpec("x", "mode", (MARKET_VALUE,))]},
        {"cda": [FeatureSpec("x", "clip", (MARKET_VALUE,))]},
        {"cda": [FeatureSpec("x", "sum", (MARKET_VALUE,), ("max",))]},
        {"cda": [FeatureSpec("x", "sum", ("no_such_column",))]},
        {"cda": [FeatureSpec("x", "sum")]},
        {"cda": [FeatureSpec("x", "isin", (MARKET_VALUE,))]},
    ],
)
def test_invalid_feature_specs_raise_before_execution(holdings, features):
    with pytest.raises(ManifestError):
        compute_feature_table({"cda": holdings}, [FUND], features)


def test_incremental_features_match_full_recompute(spark, awkward_dir):
    df = load(spark, awkward_dir, "fund_holdings")
    aggregator = IncrementalFeatures(df, FUND_MONTH, get_standard_features(*FEATURES))
    first_df, second_df = (
        aggregator.subtotals(batch) for batch in df.randomSplit([0.5, 0.5], seed=1)
    )
    assert_rows_equal(
        aggregator.features(first_df.union(second_df)), compute_monthly_features(df)
    )
