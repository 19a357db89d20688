"""Tests that sliced windows match native windows, even when groups and ties span slices."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fundsieve.operators import joins
from fundsieve.operators.ordering import (
    GROUP_SIZE,
    POSITION,
    descending_sort_key,
    quantile,
    running_max,
    running_min,
    running_sum,
    top_per_group,
    with_dense_rank,
    with_dense_ranks,
    with_position,
    with_running_aggregates,
)
from tests.compare import assert_rows_equal

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

with_groupings = pytest.mark.parametrize(
    "groups", [[], ["hot"], ["hot", "many"]], ids=str
)


@pytest.fixture
def rows(spark):
    """Return skewed rows: half share a group key, a third share a value; both columns have nulls."""
    return spark.range(0, 3000, numPartitions=6).selectExpr(
        "id",
        "if(id % 2 = 0, 'big', nullif(string(id % 5), '3')) AS hot",
        "hash(id) % 40 AS many",
        "CASE WHEN id % 3 = 0 THEN if(id % 6 = 0, 0D, -0D)"
        " WHEN id % 4 > 0 THEN hash(id, 1) % 200 / 7 END AS x",
    )


def reference_rank(value_col, partition_cols):
    rank = F.dense_rank().over(
        Window.partitionBy(*partition_cols).orderBy(value_col.desc())
    )
    return F.when(value_col.isNull(), 0).otherwise(rank)


@with_groupings
def test_dense_rank(rows, groups):
    x = F.col("x")
    assert_rows_equal(
        with_dense_rank(rows, "r", x, groups),
        rows.withColumn("r", reference_rank(x, groups)),
    )


def test_multiple_dense_ranks_preserve_duplicate_rows(rows):
    duplicated_df = rows.union(rows)
    rank_exprs = {"up": F.col("x"), "down": -F.col("x")}
    expected_df = duplicated_df.withColumns(
        {name: reference_rank(x, ["hot"]) for name, x in rank_exprs.items()}
    )
    assert_rows_equal(with_dense_ranks(duplicated_df, rank_exprs, ["hot"]), expected_df)


@with_groupings
def test_positions(rows, groups):
    window = Window.partitionBy(*groups)
    position = F.row_number().over(window.orderBy(F.desc("x"), "id")) - 1
    group_size = F.count("*")
    expected_df = rows.select("*", position, group_size.over(window))
    assert_rows_equal(
        with_position(rows, groups, [descending_sort_key("x"), "id"]), expected_df
    )


@with_groupings
def test_running_aggregates(rows, groups):
    x = F.col("x")
    window = Window.partitionBy(*groups).orderBy("id")
    expected_df = rows.select(
        "*",
        F.zeroifnull(F.sum(x).over(window)),
        F.max(x).over(window),
        F.min(x).over(window),
    )
    aggregates = {
        "total": running_sum(x),
        "high": running_max(x),
        "low": running_min(x),
    }
    assert_rows_equal(
        with_running_aggregates(rows, groups, ["id"], **aggregates), expected_df
    )


def test_quantiles(rows):
    probabilities = [0, 0.01, 0.5, 0.99, 1]
    ordered_df = with_position(rows.dropna(), ["hot"], ["x"])
    actual_aggs = [
        quantile(F.col("x"), F.col(POSITION), F.col(GROUP_SIZE), q)
        for q in probabilities
    ]
    expected_aggs = [F.percentile("x", q) for q in probabilities]
    assert_rows_equal(
        ordered_df.groupBy("hot").agg(*actual_aggs),
        rows.dropna().groupBy("hot").agg(*expected_aggs),
    )


@pytest.mark.parametrize("k", [3, 1200])
def test_top_per_group(rows, k):
    row_number = F.row_number().over(Window.partitionBy("hot").orderBy("x", "id"))
    expected_df = rows.withColumn("place", row_number).where(F.col("place") <= k)
    assert_rows_equal(top_per_group(rows, ["hot"], ["x", "id"], k), expected_df)


def test_dense_ranks_handle_empty_input(rows):
    for empty_df in (rows.limit(0), rows.where("x > 1000")):
        assert (
            with_dense_ranks(empty_df, {"a": F.col("x"), "b": -F.col("x")}).count() == 0
        )


def test_salted_join_matches_unsalted_join(rows, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 7)
    subset_df = rows.where("id < 60").withColumn(
        "n", F.count("*").over(Window.partitionBy("hot"))
    )
    left_df, right_df = (
        subset_df.select("hot", "n", F.col("id").alias(side)) for side in "ab"
    )
    salted_df = joins.salted_join(left_df, right_df, ["hot"], "n", F.col("a"))
    assert_rows_equal(salted_df, left_df.join(right_df, ["hot", "n"]))
