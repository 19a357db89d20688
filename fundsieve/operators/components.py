"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps is
polylogarithmic in the size of a component, the edge count never grows, and the neighbours of a
high-degree node are only aggregated and joined, never collected into a list.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.operators.joins import lookup_join
from fundsieve.scratch import drop_materialized, materialize


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    Edges are undirected, and each group of ``group_cols`` is a separate graph. Roots and isolated
    nodes are omitted from the result.
    """
    endpoints = (src_col, dst_col)
    edges = edges.select(
        *group_cols,
        F.greatest(*endpoints).alias("node"),
        F.least(*endpoints).alias("root")
    )
    edges = materialize(
        _contract_local_components(
            edges.where(F.col("node") != F.col("root")), group_cols
        )
    )
    while not _is_star_forest(edges, group_cols):
        previous = edges
        edges = materialize(_small_star(_large_star(edges, group_cols), group_cols))
        drop_materialized(previous)
    return edges


def _large_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's smallest neighbour."""
    min_neighbours = edges.groupBy(*group_cols, "node").agg(
        F.min("root").alias("least")
    )
    joined = lookup_join(
        edges,
        min_neighbours.withColumnRenamed("node", "root"),
        [*group_cols, "root"],
        "left",
    )
    return joined.select(*group_cols, "node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node, and its other smaller neighbours, to its smallest neighbour.

    The previous contraction left at most one such edge per node and batch, so no node is a hot key.
    """
    return _contract_local_components(
        edges.repartition(*group_cols, "node"), group_cols
    )


def _is_star_forest(edges: DataFrame, group_cols: Sequence[str]) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.unpivot(list(group_cols), ["node", "root"], "role", "id")
    is_unconverged = F.bool_or(F.col("role") == "node") & (F.count("*") > 1)
    nodes = endpoints.groupBy(*group_cols, "id").agg(is_unconverged.alias("unsettled"))
    return nodes.where("unsettled").isEmpty()


def _contract_local_components(
    edges: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Replace the components within each batch of edges with stars, to reduce the number of steps."""
    keys = list(group_cols)

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The last node's edges may continue in the next batch, so carry its star edge over.
        carryover = []
        for batch in batches:
            batch = pd.concat([*carryover, batch])
            endpoints = batch.melt(keys, ["node", "root"], value_name="id")[
                [*keys, "id"]
            ]
            node_indices = (
                endpoints.groupby([*keys, "id"], sort=True).ngroup().to_numpy()
            )
            nodes = endpoints.iloc[np.unique(node_indices, return_index=True)[1]]
            roots = nodes["id"].to_numpy()[
                _find_local_roots(*np.split(node_indices, 2), len(nodes))
            ]
            star_edges = nodes.rename(columns={"id": "node"}).assign(root=roots)
            star_edges = star_edges[star_edges["node"] != star_edges["root"]]
            carryover = [star_edges.iloc[-1:]]
            yield star_edges.iloc[:-1]
        yield from carryover

    return edges.sortWithinPartitions(*keys, "node").mapInPandas(
        contract_partition, edges.schema
    )


def _find_local_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's component, for nodes indexed from 0."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        endpoint_roots = root[src], root[dst]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root != root[root]).any():
            root = root[root]
    return root
