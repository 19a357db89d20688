"""Build equal-sized shards that co-locate linked documents, using balanced label propagation.

See Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013). Each
pass joins linked documents to their neighbours' shards and proposes a move to the shard with the
most neighbours. The highest-gain moves are applied, subject to a quota per shard pair: the number
of moves in the opposite direction plus the target's free capacity. Unlinked documents fill the
remaining capacity.

The passes shuffle only numeric data. Neighbours of high-degree nodes are counted with partial
aggregation and moves are ranked with a distributed sort, so neither a large group nor an entire
shard ends up in a single task.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.arithmetic import count_at_most
from fundsieve.functions.names import as_column, quoted
from fundsieve.llm.rows import ROW, ROW_KEY, with_row_key, row_key
from fundsieve.operators.joins import lookup_join
from fundsieve.operators.ordering import GROUP_SIZE, POSITION, with_position
from fundsieve.scratch import materialize, materialize_with_metrics
from fundsieve.sources.tables import create_literal_df

MAX_PASSES = 10

ShardPair = tuple[int, int]


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    link_by: Sequence[Column | str],
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard row counts differ by at most one. Rows that match on any ``link_by`` value are linked and
    co-located as far as capacity allows; nulls never match. Duplicate rows each get their own slot.
    The result is independent of input order and partitioning. Existing ``shard`` and ``slot``
    columns are replaced, other columns are preserved, and empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    link_cols = enumerate(map(as_column, link_by))
    hashes = [
        F.when(col.isNotNull(), F.xxhash64(F.lit(i), col)) for i, col in link_cols
    ]
    groups = F.array_compact(F.array(*hashes).cast("array<bigint>"))
    keys_df = docs.select(row_key(docs).alias(ROW_KEY), groups.alias("groups"))
    numbered = with_position(keys_df, [], [ROW_KEY]).withColumnRenamed(POSITION, "node")
    nodes, metrics = materialize_with_metrics(
        numbered.drop(GROUP_SIZE), n_rows=F.count("*")
    )

    capacities = [
        len(range(shard, metrics["n_rows"], n_shards)) for shard in range(n_shards)
    ]
    labels = propagate_labels(_build_star_edges(nodes), capacities, max_passes)
    assignments = _fill_shards(nodes.drop("groups"), labels, capacities)

    rows = with_row_key(docs)
    if not nodes.groupBy(ROW_KEY).count().where(F.col("count") > 1).isEmpty():
        # Deduplicate first: the join already emits a duplicate row once per assigned slot.
        rows = rows.dropDuplicates([ROW_KEY])
    passthrough_cols = quoted(
        name for name in docs.columns if name.lower() not in ("shard", "slot")
    )
    sharded_df = lookup_join(assignments, rows, [ROW_KEY])
    return sharded_df.select(
        *(f"{ROW}.{name}" for name in passthrough_cols), "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``shard_documents`` output to a new path, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def propagate_labels(
    edges: DataFrame, capacities: Sequence[int], max_passes: int = MAX_PASSES
) -> DataFrame:
    """Assign a ``shard`` to each ``node`` of an undirected (``node``, ``neighbour``) edge list.

    The initial assignment is node id modulo shard count, which must fit within ``capacities``.
    Iteration stops early when no node can move. The pass with the fewest cut edges is returned.
    """
    symmetric_edges = edges.select("node", "neighbour").union(
        edges.select("neighbour", "node")
    )
    adjacency = materialize(symmetric_edges)
    initial_shard = F.pmod("node", F.lit(len(capacities))).cast("int")
    labels = adjacency.select("node").distinct().withColumn("shard", initial_shard)
    history = []
    for iteration in range(max_passes + 1):
        proposals = _propose_moves(adjacency, labels, low_nodes_lead=iteration % 2 == 0)
        proposals, metrics = materialize_with_metrics(proposals, n_cut=F.sum("n_cut"))
        history.append((metrics["n_cut"] or 0, proposals))
        if not metrics["n_cut"] or iteration == max_passes:
            break
        labels = _apply_allowed_moves(proposals, capacities)
        if labels is None:
            break
    return min(history, key=lambda entry: entry[0])[1].select("node", "shard")


def compute_move_quotas(
    move_counts: dict[ShardPair, int], free_slots: Sequence[int]
) -> dict[ShardPair, int]:
    """Return how many proposed moves each shard pair is allowed without exceeding ``free_slots``."""
    free_slots, quotas = list(free_slots), {}
    for (source, target), n_proposed in sorted(move_counts.items()):
        n_swaps = min(n_proposed, move_counts.get((target, source), 0))
        n_one_way = min(n_proposed - n_swaps, free_slots[target])
        free_slots[target] -= n_one_way
        free_slots[source] += n_one_way
        quotas[source, target] = n_swaps + n_one_way
    return quotas


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Connect each group member to the group's smallest node, avoiding all-pairs edges."""
    members = nodes.select("node", F.explode("groups").alias("group"))
    hubs = members.groupBy("group").agg(
        F.min("node").alias("neighbour"), F.count("*").alias("n")
    )
    edges = lookup_join(members, hubs.where(F.col("n") > 1), ["group"])
    return edges.where(F.col("node") != F.col("neighbour"))


def _propose_moves(
    edges: DataFrame, labels: DataFrame, low_nodes_lead: bool
) -> DataFrame:
    """Return each node's ``shard``, cut edge count ``n_cut``, and best ``target`` and its ``gain``.

    A node can only move to the shard of a lower-numbered neighbour (higher-numbered if
    ``low_nodes_lead`` is false). Otherwise two neighbours could swap shards indefinitely.
    """
    labelled_edges = lookup_join(
        edges, labels.withColumnRenamed("node", "neighbour"), ["neighbour"]
    )
    is_leader = (F.col("neighbour") < F.col("node")) == F.lit(low_nodes_lead)
    votes = labelled_edges.select("node", "shard", is_leader.alias("leads"))
    current_labels = labels.select("node", "shard", F.lit(None).alias("leads"))
    vote_counts = (
        votes.union(current_labels)
        .groupBy("node", "shard")
        .agg(
            F.count("leads").alias("votes"),
            F.bool_or("leads").alias("has_leader"),
            F.bool_or(F.isnull("leads")).alias("is_own"),
        )
    )
    rank_key = F.struct("votes", F.xxhash64("node", "shard").alias("lot"), "shard")
    candidates = vote_counts.groupBy("node").agg(
        F.max(F.when(F.col("is_own"), rank_key)).alias("own"),
        F.max(F.when(F.col("has_leader"), rank_key)).alias("best"),
        F.sum("votes").alias("degree"),
    )
    gain = F.col("best.votes") - F.col("own.votes")
    return candidates.select(
        "node",
        F.col("own.shard").alias("shard"),
        (F.col("degree") - F.col("own.votes")).alias("n_cut"),
        F.when(gain > 0, F.col("best.shard")).alias("target"),
        gain.alias("gain"),
    )


def _apply_allowed_moves(
    proposals: DataFrame, capacities: Sequence[int]
) -> DataFrame | None:
    """Apply the moves that fit the quotas and return the new labels, or ``None`` if none fit."""
    pair_cols = ["shard", "target"]
    free_slots, move_counts = list(capacities), {}
    # Safe to collect: at most one row per shard pair.
    for shard, target, n_nodes in proposals.groupBy(*pair_cols).count().collect():
        free_slots[shard] -= n_nodes
        if target is not None:
            move_counts[shard, target] = n_nodes
    quotas = [
        (*pair, n, n < move_counts[pair])
        for pair, n in compute_move_quotas(move_counts, free_slots).items()
        if n
    ]
    if not quotas:
        return None

    schema = "shard int, target int, quota bigint, is_scarce boolean"
    with_quotas = proposals.join(
        create_literal_df(proposals.sparkSession, quotas, schema), pair_cols, "left"
    )
    is_oversubscribed = F.col("is_scarce").eqNullSafe(True)
    positioned = with_quotas.where(~is_oversubscribed).withColumn(POSITION, F.lit(0))
    if any(oversubscribed for *_, oversubscribed in quotas):
        ranked = with_position(
            with_quotas.where(is_oversubscribed), pair_cols, [-F.col("gain"), "node"]
        )
        positioned = positioned.unionByName(ranked.select(*positioned.columns))
    label = F.when(F.col(POSITION) < F.col("quota"), F.col("target")).otherwise(
        F.col("shard")
    )
    return positioned.select("node", label.alias("shard"))


def _fill_shards(
    nodes: DataFrame, labels: DataFrame, capacities: Sequence[int]
) -> DataFrame:
    """Assign linked nodes the first slots of their shards and fill the rest with unlinked nodes."""
    linked_counts = Counter(dict(labels.groupBy("shard").count().collect()))
    free_slots = [
        capacity - linked_counts[shard] for shard, capacity in enumerate(capacities)
    ]
    cumulative_free, sizes = (
        F.lit(n).cast("array<bigint>") for n in ([*accumulate(free_slots)], capacities)
    )
    positioned = with_position(nodes.join(labels, "node", "left"), ["shard"], ["node"])
    position = F.col(POSITION)
    is_linked = F.col("shard").isNotNull()
    positioned = positioned.withColumn(
        "open_shard", count_at_most(position, cumulative_free, len(free_slots))
    )
    open_slot = F.get(sizes, "open_shard") - (
        F.get(cumulative_free, "open_shard") - position
    )
    return positioned.select(
        ROW_KEY,
        F.coalesce("shard", "open_shard").alias("shard"),
        F.when(is_linked, position).otherwise(open_slot).alias("slot"),
    )
