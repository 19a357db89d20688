"""Test that label propagation respects move quotas and reduces the edge cut."""

import random
from collections import Counter

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from fundsieve.llm.sharding import (
    compute_move_quotas,
    propagate_labels,
    shard_documents,
    write_shards,
)
from fundsieve.sources.tables import create_literal_df
from tests.llm.brute_force import validate_and_count_shard_rows

ROUTES_STRATEGY = st.permutations(range(4)).map(lambda shards: tuple(shards[:2]))


@given(
    st.dictionaries(ROUTES_STRATEGY, st.integers(1, 9)),
    st.tuples(*[st.integers(0, 5)] * 4),
)
def test_quotas_respect_shard_capacity_and_allow_all_swaps(requested_moves, free_slots):
    net_inflow = Counter()
    for (source, target), quota in compute_move_quotas(
        requested_moves, free_slots
    ).items():
        n_requested = requested_moves[source, target]
        assert (
            min(n_requested, requested_moves.get((target, source), 0))
            <= quota
            <= n_requested
        )
        net_inflow.update({source: -quota, target: quota})
    assert all(net_inflow[shard] <= n_free for shard, n_free in enumerate(free_slots))


def test_label_propagation_reduces_edge_cut_when_all_shards_are_full(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(240), 240)
    edges = [
        (nodes[n], nodes[n - n % 6 + (n + step) % 6])
        for n in range(240)
        for step in (1, 2)
    ]
    edges_df = create_literal_df(spark, edges, "node bigint, neighbour bigint")
    shard_by_node = dict(propagate_labels(edges_df, [60] * 4, max_passes=4).collect())
    assert list(Counter(shard_by_node.values()).values()) == [60] * 4
    initial_cut = sum(a % 4 != b % 4 for a, b in edges)
    assert sum(shard_by_node[a] != shard_by_node[b] for a, b in edges) < initial_cut / 2


def test_oversized_group_fills_one_shard_and_files_are_sorted_by_slot(spark, tmp_path):
    topic_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id < 60 THEN id div 3 END AS topic"
    docs = spark.range(301).selectExpr(
        "id", topic_expr, "map('a.b', id) AS `c.d`", "'old' AS Shard"
    )
    sharded_df = shard_documents(docs, 5, ["topic"])
    rows = sharded_df.collect()
    assert sharded_df.columns == ["id", "topic", "c.d", "shard", "slot"]
    assert validate_and_count_shard_rows(rows, 5) == [61, 60, 60, 60, 60]
    assert max(Counter(row.shard for row in rows if row.topic == -1).values()) > 50
    assert (
        len({(row.topic, row.shard) for row in rows if row.topic not in (None, -1)})
        == 20
    )

    write_shards(sharded_df, f"{tmp_path}/shards")
    files = sorted((tmp_path / "shards/shard=3").glob("part-*"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(60))
