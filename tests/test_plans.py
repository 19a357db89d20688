"""Tests for physical plan properties that affect scalability: pruning, shuffles and skew."""

import re

import pytest
from pyspark.sql import functions as F

from fundsieve.definitions import build_definition_query
from fundsieve.operators.joins import lookup_join
from fundsieve.operators.ordering import with_dense_rank
from fundsieve.plans.monthly import (
    compute_monthly_features,
    get_rankable_funds,
    rankings_monthly,
)
from fundsieve.rankings.shortlists import get_top_funds
from fundsieve.sources.catalog import load
from fundsieve.sources.datasets import read_dataset
from fundsieve.sources.feeds import plan_archives, recorded_archives
from fundsieve.sources.tables import overwrite_partitions
from fundsieve.standard import MONTHLY_MODEL
from tests.compare import assert_matches_sql
from tests.plans import get_plan_operators, get_query_plan


def test_standard_features_use_one_pruned_scan_two_shuffles_and_no_python_udfs(
    spark, small_dir
):
    features_df = compute_monthly_features(load(spark, small_dir, "fund_holdings"))
    operators = get_plan_operators(features_df)
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 2)
    assert not re.search("Python|Join|Sort|Window", " ".join(operators))
    assert "ds_ativo" not in get_query_plan(features_df)


def test_scores_use_no_window_and_top_k_limit_is_applied_before_shuffle(
    spark, small_dir
):
    scores_df = get_rankable_funds(load(spark, small_dir, "fund_holdings"))
    assert "Window" not in get_plan_operators(scores_df)
    assert "5, Partial" in get_query_plan(
        get_top_funds(scores_df, MONTHLY_MODEL.profiles, 5)
    )


def test_period_filter_prunes_partitions(spark, small_dir, tmp_path):
    overwrite_partitions(
        load(spark, small_dir, "fund_quotes"), str(tmp_path), ["period"]
    )
    filtered_df = read_dataset(spark, str(tmp_path)).where("period = '202503'")
    assert re.search(r"PartitionFilters: \[.*= 202503", get_query_plan(filtered_df))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, configure):
    config_keys = [
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ]
    configure({f"adaptive.{key}": "1k" for key in config_keys})
    skewed_df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        "id", "if(id % 50 > 0, 0, id) AS key"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    result_df = joined_df.groupBy("key").sum("id", "count")
    assert len(result_df.collect()) == 600
    assert "skew=true" in get_query_plan(result_df)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_dense_rank_shuffles_once_and_distributes_skewed_value(spark, intermediates):
    skewed_df = spark.range(0, 9000, numPartitions=3).selectExpr(
        "if(id % 2 = 0, 0, id) AS x"
    )
    ranked_df = with_dense_rank(skewed_df, "rank", F.col("x"))
    assert (
        sum(get_plan_operators(df).count("Exchange") for df in intermediates.values())
        == 1
    )
    assert "BroadcastHashJoin" in get_plan_operators(
        ranked_df
    ) and "from_json" not in get_query_plan(ranked_df)
    slice_counts = (
        spark.read.parquet(list(intermediates)[-1]).groupBy("_slice").count().collect()
    )
    assert max(n_rows for _, n_rows in slice_counts) < 9000 / 4


@pytest.mark.usefixtures("as_on_a_cluster")
def test_monthly_rankings_match_reference_with_many_slices(spark, small_dir):
    ranked_df = rankings_monthly(spark, small_dir)
    assert_matches_sql(ranked_df, small_dir, build_definition_query("rankings_monthly"))


def test_response_selection_does_not_shuffle_body_column(
    spark, small_dir, intermediates
):
    plan_df = plan_archives(load(spark, small_dir, "fetch_sources"))
    archives_df = recorded_archives(
        plan_df, load(spark, small_dir, "archive_responses")
    )
    [selected_df] = intermediates.values()
    assert "max_by" in get_query_plan(selected_df) and "body" not in get_query_plan(
        selected_df
    )
    assert not re.search(
        r"\bExchange|Aggregate", " ".join(get_plan_operators(archives_df))
    )
