"""Tests for the exact-deduplication merge tree and Golay blocking keys for near duplicates."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundsieve.llm import exact_dedup, simhash
from fundsieve.llm.exact_dedup import mark_duplicates, merge_runs
from fundsieve.llm.golay import GolayCode, generate_blocking_keys
from fundsieve.llm.simhash import find_near_duplicate_pairs
from fundsieve.sources.tables import create_literal_df
from tests.compare import assert_rows_equal
from tests.llm.brute_force import close_pairs
from tests.llm.corpus import documents
from tests.plans import get_plan_operators


@pytest.mark.parametrize(("fan_in", "n_levels"), [(2, 4), (3, 3), (11, 1)])
def test_merge_tree_sorts_and_shuffles_once_per_level(spark, fan_in, n_levels):
    entries_df = spark.range(0, 600, numPartitions=3).selectExpr(
        "id % 11 AS run",
        "if(id % 3 = 0, 0, id % 50) AS digest",
        "0 AS witness",
        "struct(id) AS entry",
    )
    merged_df = merge_runs(entries_df, 11, fan_in)
    operators = get_plan_operators(merged_df)
    assert (operators.count("Exchange"), operators.count("SortAggregate")) == (
        n_levels,
        2 * n_levels,
    )
    assert_rows_equal(
        merged_df,
        entries_df.groupBy("digest", "witness").agg(F.min("entry"), F.count("*")),
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", F.length)
    monkeypatch.setattr(exact_dedup, "_short_witness", F.length)
    marked_df = mark_duplicates(documents(spark, ["ab", "cd", "a b", "cd"]))
    assert_rows_equal(
        marked_df.select("doc_id", "keep_id"), [(0, 2), (1, 1), (2, 2), (3, 1)]
    )
    assert not any(
        "Python" in name or "Arrow" in name for name in get_plan_operators(marked_df)
    )


def test_golay_decodes_words_to_codewords_within_three_bits():
    code = GolayCode()
    words = np.arange(0, 1 << 23, 37)
    codewords = np.zeros(1, np.int64)
    for shift in range(12):
        codewords = np.concatenate([codewords, codewords ^ 0b110001110101 << shift])
    assert np.bitwise_count(codewords[1:]).min() == 7
    assert np.bitwise_count(np.sort(codewords)[code.decode(words)] ^ words).max() == 3


def test_unrelated_fingerprints_have_few_blocking_keys_and_no_collisions():
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    keys = np.concatenate(
        [keys for *_, keys in generate_blocking_keys(GolayCode(), fingerprints, 2)]
    )
    assert len(np.unique(keys)) == len(keys) < 50 * len(fingerprints)


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"),
    [(0, None), (1, 10**6), (2, 10**6), (3, None), (1, 2), (3, 20)],
)
def test_near_duplicate_pairs_match_brute_force(spark, max_distance, max_bucket):
    rng = random.Random(max_distance)
    centers = [rng.getrandbits(64) for _ in range(40)]
    bits = [1 << n for n in range(64)]
    flip_masks = [
        sum(subset) for n in range(5) for subset in combinations(rng.sample(bits, 6), n)
    ]
    values = {0, *(center ^ mask for center in centers for mask in flip_masks[::2])}
    if max_distance == 2:
        values |= {centers[0] ^ (a | b) for a in bits for b in bits}
    signed_values = {value - (value >> 63 << 64) for value in values}
    df = create_literal_df(
        spark,
        [(value,) for value in [*signed_values, *signed_values]],
        "fingerprint bigint",
    )
    actual = (
        find_near_duplicate_pairs(df, max_distance, max_bucket)
        .distinct()
        .toArrow()
        .to_pydict()
    )
    assert set(zip(*actual.values())) == close_pairs(signed_values, max_distance)


def test_dense_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_compare = simhash._pairs_in_buckets
    bucket_sizes = []

    def record_and_compare(keyed_df, max_distance):
        bucket_sizes.append(
            keyed_df.groupBy("key").count().agg(F.max("count")).first()[0]
        )
        return original_compare(keyed_df, max_distance)

    monkeypatch.setattr(simhash, "_pairs_in_buckets", record_and_compare)
    rng = random.Random(0)
    varying_bits = [-(2**63), *(1 << n for n in range(0, 63, 3))]
    values = {sum(rng.sample(varying_bits, rng.randint(0, 5))) for _ in range(5000)}
    df = create_literal_df(spark, [(value,) for value in values], "fingerprint bigint")
    actual = find_near_duplicate_pairs(df).distinct().toArrow().to_pydict()
    assert set(zip(*actual.values())) == close_pairs(values, 2)
    assert max(bucket_sizes) <= 256
    keys = np.concatenate(
        [
            keys
            for *_, keys in generate_blocking_keys(GolayCode(), np.array([*values]), 2)
        ]
    )
    assert np.unique(keys, return_counts=True)[1].max() > 256
