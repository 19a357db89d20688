"""Absorption shares in a weighted directed graph of any depth, including graphs with cycles.

The shares x solve x = d + Ax, for direct gains d and edge weights A. Each connected component
(``family``) is partitioned into blocks of bounded size along its heaviest edges. A block Jacobi
sweep joins the cross-block edges to the current values and then solves every block exactly, so a
cycle within a block needs no extra iterations, however little weight leaves it. Convergence across
blocks is accelerated by reduced rank extrapolation, a Krylov method like GMRES (Sidi, "Vector
Extrapolation Methods", 2017).

Paths are never expanded, so a sweep is linear in the number of edges, regardless of node degree.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.arithmetic import clip, or_zero
from fundsieve.operators.components import find_connected_components
from fundsieve.operators.joins import lookup_join
from fundsieve.operators.ordering import POSITION, with_position
from fundsieve.scratch import (
    drop_materialized,
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
)

# Maximum number of nodes that a task solves as one block. Affects performance, not results.
BLOCK_SIZE = 512

# Residual at which a component has converged, as a fraction of the tolerance. The error is at most
# the residual times the mean number of times that weight crosses a block boundary.
_RESIDUAL_SAFETY_FACTOR = 1e-4
_ROUNDOFF_TOLERANCE = 1e-13
_CONVERGENCE_CHECK_INTERVAL = 12
_RESTART_INTERVAL = 60
_ROWS_PER_BATCH = 10_000

_NODE_KEYS = ["group", "node"]
_VARIABLE_KEYS = ["family", POSITION]
_VALUES_SCHEMA = "family bigint, position bigint, value double"


def compute_absorbed_share(
    allocations: DataFrame,
    group_col: str,
    tolerance: float,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute the ``share`` of weight absorbed as gain, per ``group_col`` and ``node``.

    ``allocations`` has the columns ``node``, ``target`` (null for terminal weight), a positive
    ``weight`` and ``gain``, the portion of a terminal weight that counts as gain. Weight that
    reaches an unknown node or a closed cycle yields no gain. Nodes without a row have no share.
    """
    nodes, edges = _collapse_terminal_nodes(
        allocations.withColumnRenamed(group_col, "group")
    )
    roots = find_connected_components(edges, "node", "target", ["group"])
    members = roots.union(
        roots.select("group", F.col("root").alias("node"), "root").distinct()
    )
    components = members.select(
        *_NODE_KEYS, F.xxhash64("group", "root").alias("family")
    )
    keyed_nodes = _with_locality_key(components, edges, block_size)
    variables = with_position(keyed_nodes, ["family"], ["trail", *_NODE_KEYS]).select(
        *_NODE_KEYS, *_VARIABLE_KEYS
    )

    system = _LinearSystem(variables, nodes, edges, block_size)
    solution = system.solve(
        max(tolerance * _RESIDUAL_SAFETY_FACTOR, _ROUNDOFF_TOLERANCE)
    )
    share = F.coalesce("value", F.try_divide("gain", "rest"))
    return nodes.join(
        variables.join(solution, _VARIABLE_KEYS), _NODE_KEYS, "left"
    ).select(F.col("group").alias(group_col), "node", clip(share).alias("share"))


def _collapse_terminal_nodes(allocations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each node's ``gain`` and terminal weight (``rest``), and the edges to non-terminal nodes.

    A terminal node has no outgoing edges, so its share is already known. Collapsing it keeps the
    holders of a common master fund in separate components.
    """
    weight = F.col("weight")
    allocations = allocations.where(
        ~F.col("target").eqNullSafe(F.col("node")) & (weight > 0)
    )
    targets = allocations.groupBy(*_NODE_KEYS).agg(
        F.sum("gain") / F.sum(weight), F.count("target") > 0
    )
    targets = targets.toDF("group", "target", "target_share", "is_link")
    allocations = materialize(
        lookup_join(allocations, targets, ["group", "target"], "left")
    )
    is_terminal = ~F.col("is_link").eqNullSafe(True)
    gain = F.col("gain") + weight * or_zero("target_share")
    nodes = allocations.groupBy(*_NODE_KEYS).agg(
        or_zero(F.sum(F.when(is_terminal, gain))).alias("gain"),
        or_zero(F.sum(F.when(is_terminal, weight))).alias("rest"),
    )
    edges = (
        allocations.where("is_link")
        .groupBy(*_NODE_KEYS, "target")
        .agg(F.sum(weight).alias("weight"))
    )
    return nodes, edges


def _with_locality_key(
    components: DataFrame, edges: DataFrame, block_size: int
) -> DataFrame:
    """Add ``trail``, a sort key that keeps the nodes of a chain or cycle adjacent.

    The key is the smallest node reachable along the heaviest edges, and the distance to it. It is
    computed by pointer jumping, which is skipped if every component fits in one block.
    """
    initial_key = F.struct("node", F.lit(0).cast("long").alias("distance"))
    keyed_nodes = components.withColumn("trail", initial_key)
    max_component_size = (
        components.groupBy("family").count().agg(F.max("count")).first()[0] or 0
    )
    if max_component_size <= block_size:
        return keyed_nodes

    # Break ties by hash: breaking them by id would make every path bypass the smallest nodes.
    heaviest_target = F.max(F.struct("weight", F.xxhash64("target"), "target"))[
        "target"
    ].alias("next")
    keyed_nodes = keyed_nodes.join(
        edges.groupBy(*_NODE_KEYS).agg(heaviest_target), _NODE_KEYS, "left"
    )
    for step in range(max_component_size.bit_length()):
        successors = keyed_nodes.select(*_NODE_KEYS, "trail", "next").toDF(
            "group", "next", "ahead", "beyond"
        )
        successor_key = F.col("ahead").withField(
            "distance", F.col("ahead.distance") + (1 << step)
        )
        updated = lookup_join(
            keyed_nodes, successors, ["group", "next"], "left"
        ).select(*_NODE_KEYS, "family", F.least("trail", successor_key), "beyond")
        previous = keyed_nodes
        keyed_nodes = materialize(updated.toDF(*keyed_nodes.columns))
        drop_materialized(previous)
    return keyed_nodes


class _LinearSystem:
    """Block-partitioned linear system. Vectors are DataFrames of ``family``, ``position`` and ``value``."""

    def __init__(
        self, variables: DataFrame, nodes: DataFrame, edges: DataFrame, block_size: int
    ):
        def block_index(position_col: str) -> Column:
            return F.expr(f"{position_col} div {block_size}")

        targets = variables.select(*_NODE_KEYS, POSITION).toDF(
            "group", "target", "source"
        )
        indexed_edges = lookup_join(
            lookup_join(edges, variables, _NODE_KEYS), targets, ["group", "target"]
        )
        is_intra_block = block_index(POSITION) == block_index("source")
        indexed_edges, observed = materialize_with_metrics(
            indexed_edges, n_outer=F.count_if(~is_intra_block)
        )
        block_entry = F.struct((F.col("source") % block_size).alias("place"), "weight")
        coefficients = indexed_edges.groupBy(*_NODE_KEYS).agg(
            F.collect_list(F.when(is_intra_block, block_entry)).alias("inner"),
            F.sum(F.when(~is_intra_block, F.col("weight"))).alias("outer"),
        )
        self._rows = materialize(
            variables.join(nodes, _NODE_KEYS)
            .join(coefficients, _NODE_KEYS, "left")
            .withColumns(
                {
                    "block": block_index(POSITION),
                    "leak": F.col("rest") + or_zero("outer"),
                }
            )
            .select(*_VARIABLE_KEYS, "block", "inner", "leak", "gain")
        )
        self._outer = indexed_edges.where(~is_intra_block).select(
            *_VARIABLE_KEYS, "source", "weight"
        )
        self._has_outer = observed["n_outer"] > 0

    def solve(self, relative_tolerance: float) -> DataFrame:
        """Sweep and extrapolate each component until its relative residual is within tolerance."""
        values = materialize(_solve_blocks(self._rows))
        converged = []
        start, residuals = values, []
        while self._has_outer:
            residual, unconverged, threshold = self._check(values, relative_tolerance)
            if threshold is None:
                break
            converged.append(values.join(unconverged, "family", "anti"))
            if not residuals or len(residuals) > _RESTART_INTERVAL:
                for residual_df in residuals:
                    drop_materialized(residual_df)
                start, residuals = values, [residual]
            start, latest = (
                df.join(unconverged, "family", "semi") for df in (start, residuals[-1])
            )
            for _ in range(min(len(residuals) + 2, _CONVERGENCE_CHECK_INTERVAL)):
                next_residual = self._sweep(latest, own_gain=F.lit(0.0))
                latest, observed = materialize_with_metrics(
                    next_residual, size=F.max(F.abs("value"))
                )
                residuals.append(latest)
                if observed["size"] <= threshold:
                    break
            extrapolate = partial(_extrapolate_min_residual, start, residuals)
            values = materialize_with_cleanup(start.sparkSession, extrapolate)
        for residual_df in residuals:
            drop_materialized(residual_df)
        return reduce(lambda a, b: a.unionByName(b), converged, values)

    def _check(
        self, values: DataFrame, relative_tolerance: float
    ) -> tuple[DataFrame, DataFrame, float | None]:
        """Return the residuals, the unconverged components and their smallest threshold, if any."""
        next_values = self._sweep(values, own_gain=F.col("gain")).withColumnRenamed(
            "value", "swept"
        )
        joined = materialize(values.join(next_values, _VARIABLE_KEYS))
        delta = F.col("swept") - F.col("value")
        components = joined.groupBy("family").agg(
            F.max(F.abs(delta)).alias("residual"),
            (F.max(F.abs("value")) * relative_tolerance).alias("limit"),
        )
        unconverged = components.where(F.col("residual") > F.col("limit"))
        unconverged, observed = materialize_with_metrics(
            unconverged, limit=F.min("limit")
        )
        return (
            joined.select(*_VARIABLE_KEYS, delta.alias("value")),
            unconverged,
            observed["limit"],
        )

    def _sweep(self, values: DataFrame, own_gain: Column) -> DataFrame:
        """Run one block Jacobi sweep over the components in ``values``, using it for cross-block terms."""
        sources = values.withColumnRenamed(POSITION, "source")
        inflows = (
            lookup_join(self._outer, sources, ["family", "source"])
            .select(*_VARIABLE_KEYS, (F.col("weight") * F.col("value")).alias("inflow"))
            .union(values.select(*_VARIABLE_KEYS, F.lit(0.0)))
            .groupBy(*_VARIABLE_KEYS)
            .agg(F.sum("inflow").alias("inflow"))
        )
        rows = self._rows.join(inflows, _VARIABLE_KEYS)
        return _solve_blocks(rows.withColumn("gain", own_gain + F.col("inflow")))


def _solve_blocks(rows: DataFrame) -> DataFrame:
    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = []
        equations = chain.from_iterable(batch.to_pylist() for batch in batches)
        for _, block_rows in groupby(equations, itemgetter("family", "block")):
            block = list(block_rows)
            for row, value in zip(block, _solve_block_gth(block).tolist()):
                results.append(
                    {"family": row["family"], POSITION: row[POSITION], "value": value}
                )
            if len(results) >= _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(results)
                results = []
        if results:
            yield pa.RecordBatch.from_pylist(results)

    partitioned = rows.repartition("family", "block").sortWithinPartitions(
        *_VARIABLE_KEYS
    )
    return partitioned.mapInArrow(solve_partition, _VALUES_SCHEMA)


def _solve_block_gth(block: Sequence[dict]) -> np.ndarray:
    """Solve one block by subtraction-free elimination (Grassmann, Taksar and Heyman, 1985)."""
    leak_idx, gain_idx = len(block), len(block) + 1
    matrix = np.zeros((len(block), len(block) + 2))
    for weights, row in zip(matrix, block):
        weights[leak_idx], weights[gain_idx] = row["leak"], row["gain"]
        for edge in row["inner"] or ():
            weights[edge["place"]] = edge["weight"]
    for pivot, weights in enumerate(matrix):
        weights[pivot] = 0
        if outflow := weights[:gain_idx].sum():
            weights /= outflow
        else:
            weights[leak_idx] = 1
        predecessors = np.flatnonzero(matrix[:, pivot])
        matrix[predecessors] += np.outer(matrix[predecessors, pivot], weights)
        matrix[predecessors, pivot] = 0
    return matrix[:, gain_idx]


def _extrapolate_min_residual(
    start: DataFrame, residuals: Sequence[DataFrame]
) -> DataFrame:
    """Add to ``start`` the linear combination of ``residuals`` that minimizes each component's residual.

    The least-squares problems are solved by tall-skinny QR: each task factorizes its own rows, and
    the stacked R factors are then solved per component.
    """

    def compute_r_factors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunks = chain.from_iterable(
            batch.groupby("family").history for batch in batches
        )
        for component_id, histories in groupby(chunks, itemgetter(0)):
            r_factor = []
            for _, history in histories:
                r_factor = list(
                    np.linalg.qr(np.vstack([*r_factor, *history]), mode="r")
                )
            yield pd.DataFrame({"family": component_id, "history": r_factor})

    def fit_coefficients(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        history = np.vstack(rows.history.tolist())
        differences = history[:, :-1] - history[:, 1:]
        scale = np.maximum(np.linalg.norm(differences, axis=0), 1e-100)
        correction = (
            np.linalg.lstsq(differences / scale, history[:, -1], rcond=1e-12)[0] / scale
        )
        return pd.DataFrame({"family": key[0], "blend": [np.append(1 + correction, 0)]})

    steps = (
        residual.withColumn("step", F.lit(n)) for n, residual in enumerate(residuals)
    )
    history = F.sort_array(F.collect_list(F.struct("step", "value")))["value"].alias(
        "history"
    )
    all_steps = reduce(lambda a, b: a.unionByName(b), steps)
    rows = materialize(
        all_steps.groupBy(*_VARIABLE_KEYS).agg(history).join(start, _VARIABLE_KEYS)
    )
    coefficients = (
        rows.select("family", "history")
        .sortWithinPartitions("family")
        .mapInPandas(compute_r_factors, "family bigint, history array<double>")
        .groupBy("family")
        .applyInPandas(fit_coefficients, "family bigint, blend array<double>")
    )
    value = F.expr(
        "aggregate(zip_with(blend, history, (b, h) -> b * h), value, (a, b) -> a + b)"
    )
    return rows.join(materialize(coefficients), "family").select(
        *_VARIABLE_KEYS, value.alias("value")
    )
