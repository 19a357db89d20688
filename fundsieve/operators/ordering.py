"""Exact ranks, positions and running aggregates over groups of any size.

A plain window sorts each group in one task, and here a group is often a whole month or the whole
table. These operators range-partition the rows into slices at sampled boundaries in one shuffle,
evaluate the window within each slice, and then correct the groups that span a boundary. There are
at most two correction rows per shuffle partition, so they are small enough to broadcast.

An ordering is a list of sort keys, ascending with nulls first; see ``descending_sort_key`` for the
reverse.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fundsieve.functions.arithmetic import count_at_most, or_zero
from fundsieve.functions.names import as_column, quoted_col, quoted
from fundsieve.operators.reshape import melt, spread
from fundsieve.scratch import materialize, materialize_with_metrics

POSITION = "position"
GROUP_SIZE = "group_size"

_ROW_ID = "_row"
_SLICE = "_slice"
_GROUP = "_group"
_MIN_ROWS_PER_SLICE = 100_000
_SAMPLES_PER_SLICE = 40

Ordering = Sequence[Column | str]


def descending_sort_key(value: Column | str) -> Column:
    """Return an ascending sort key that orders the numeric ``value`` descending, nulls last."""
    return _to_struct(_descending_key_parts(as_column(value)))


def _descending_key_parts(value: Column) -> list[Column]:
    return [value.isNull(), ~F.isnan(value), -value]


def _to_struct(values: Ordering) -> Column:
    return F.struct(
        *(as_column(value).alias(f"_{i}") for i, value in enumerate(values))
    )


def _materialize_with_row_ids(df: DataFrame) -> tuple[DataFrame, int]:
    """Add a unique row ID and return the DataFrame with its row count.

    The result is materialized because the IDs could change if a task were rerun.
    """
    with_ids = df.withColumn(_ROW_ID, F.monotonically_increasing_id())
    materialized_df, metrics = materialize_with_metrics(with_ids, n_rows=F.count("*"))
    return materialized_df, metrics["n_rows"]


def _get_slice_count(spark: SparkSession, n_rows: int) -> int:
    """Return one slice per shuffle partition, or fewer for small inputs if AQE coalescing is on."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    coalesce_enabled = (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
    )
    max_slices = ceil(n_rows / _MIN_ROWS_PER_SLICE) if coalesce_enabled else n_rows
    return min(
        int(shuffle_partitions or spark.sparkContext.defaultParallelism), max_slices
    )


def _boundaries(df: DataFrame, n_rows: int, key: Column, n_slices: int) -> Column:
    """Return a constant array of range boundaries that split a sample of the keys evenly."""
    keys = df.select(key.alias("key"))
    sample = keys.sample(min(1.0, _SAMPLES_PER_SLICE * n_slices / n_rows), seed=0)
    sorted_sample = sample.agg(F.sort_array(F.collect_list("key")).alias("keys"))
    bounds = F.transform(
        F.sequence(F.lit(1), F.lit(n_slices - 1)),
        lambda i: F.get("keys", (i / n_slices * F.size("keys")).cast("int")),
    )
    bounds_json = sorted_sample.select(F.to_json(F.array_compact(bounds))).first()[0]
    return F.sort_array(
        F.from_json(F.lit(bounds_json), ArrayType(keys.schema["key"].dataType))
    )


class _SlicedRows:
    """Rows range-partitioned into slices, with window functions evaluated within each slice.

    The input must have the row IDs added by ``_materialize_with_row_ids``.
    """

    def __init__(
        self,
        df: DataFrame,
        n_rows: int,
        partition_by: Sequence[str],
        order_by: Ordering,
        build_window_cols: Callable[[WindowSpec], Mapping[str, Column]],
    ):
        n_slices = _get_slice_count(df.sparkSession, n_rows)
        self.is_single = n_slices <= 1
        self._group = _to_struct([F.lit(0), *partition_by])
        if self.is_single:
            sliced = df.coalesce(1).withColumn(_SLICE, F.spark_partition_id())
        else:
            # Use the row ID as a tiebreaker so that a hot key can span several slices.
            key = _to_struct([self._group, *order_by, _ROW_ID])
            self._boundaries = _boundaries(df, n_rows, key, n_slices)
            sliced = df.withColumn(
                _SLICE, count_at_most(key, self._boundaries, n_slices - 1)
            )
            sliced = sliced.repartitionById(n_slices, _SLICE)
        window = Window.partitionBy(_SLICE, *quoted(partition_by))
        window_cols = build_window_cols(window.orderBy(*map(as_column, order_by)))
        self.table = materialize(sliced.withColumns(dict(window_cols)))

    def edges(self, *aggregates: Column) -> DataFrame:
        """Compute ``aggregates`` per slice and group, for the groups at the slice's boundaries.

        The result is small enough for one partition, so windows over it need no further shuffle.
        """
        boundary_groups = self._boundaries["_0"]
        slice_id = F.col(_SLICE)
        return (
            self.table.withColumn(_GROUP, self._group)
            .where(
                F.col(_GROUP).isin(
                    F.get(boundary_groups, slice_id - 1),
                    F.get(boundary_groups, slice_id),
                )
            )
            .groupBy(_SLICE, _GROUP)
            .agg(*aggregates)
            .coalesce(1)
        )

    def corrected(
        self, corrections: DataFrame, output_cols: Mapping[str, Column]
    ) -> DataFrame:
        """Broadcast-join ``corrections`` to the table and compute ``output_cols``.

        The correction columns are null for rows that need no correction.
        """
        return (
            self.table.withColumn(_GROUP, self._group)
            .join(F.broadcast(corrections), [_SLICE, _GROUP], "left")
            .withColumns(dict(output_cols))
            .drop(*corrections.columns)
        )


def _slice_order_window() -> WindowSpec:
    return Window.partitionBy(_GROUP).orderBy(_SLICE)


def _preceding_slices_window() -> WindowSpec:
    return _slice_order_window().rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_dense_rank(
    df: DataFrame, name: str, value: Column, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add the dense rank of the numeric ``value`` in its group: 1 for the highest, 0 for null."""
    return _compute_dense_rank(
        *_materialize_with_row_ids(df), name, value, partition_by
    ).drop(_ROW_ID)


def _compute_dense_rank(
    df: DataFrame, n_rows: int, name: str, value: Column, partition_by: Sequence[str]
) -> DataFrame:
    ranked_value = F.col("_ranked_value")
    has_value = ranked_value.isNotNull()
    slices = _SlicedRows(
        df.withColumn("_ranked_value", value),
        n_rows,
        partition_by,
        _descending_key_parts(ranked_value),
        lambda window: {
            name: or_zero(F.when(has_value, F.dense_rank().over(window))).cast("long")
        },
    )
    if slices.is_single:
        return slices.table.drop(_SLICE, "_ranked_value")

    boundary_stats = slices.edges(
        F.max(quoted_col(name)).alias("n_values"),
        F.max(ranked_value).alias("highest"),
        F.min(ranked_value).alias("lowest"),
    )
    # Avoid double counting: a value that continues into the next slice is counted only there.
    spans_next = F.when(
        F.col("lowest") == F.lead("highest").over(_slice_order_window()), 1
    ).otherwise(0)
    offsets = boundary_stats.withColumn(
        "n_values", F.col("n_values") - spans_next
    ).select(
        _SLICE,
        _GROUP,
        F.sum("n_values").over(_preceding_slices_window()).alias("_offset"),
    )
    rank = quoted_col(name) + or_zero(F.when(has_value, F.col("_offset")))
    return slices.corrected(offsets, {name: rank}).drop("_ranked_value")


def with_dense_ranks(
    df: DataFrame, values: Mapping[str, Column], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Apply ``with_dense_rank`` to several values, with a single sort of narrow unpivoted rows."""
    if len(values) == 1:
        [(name, value)] = values.items()
        return with_dense_rank(df, name, value, partition_by)
    with_ids, n_rows = _materialize_with_row_ids(df)
    long_df = melt(with_ids, [_ROW_ID, *partition_by], values, "_measure", "_value")
    group_cols = [*partition_by, "_measure"]
    ranks = (
        _compute_dense_rank(
            long_df, n_rows * len(values), "_rank", F.col("_value"), group_cols
        )
        .groupBy(_ROW_ID)
        .agg(*spread("_measure", "_rank", values))
    )
    return with_ids.drop(*values).join(ranks, _ROW_ID).drop(_ROW_ID)


def with_position(
    df: DataFrame, partition_by: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, and the ``group_size``.

    Tied rows get consecutive positions in nondeterministic order.
    """
    slices = _SlicedRows(
        *_materialize_with_row_ids(df),
        partition_by,
        order_by,
        lambda window: {
            POSITION: F.row_number().over(window).cast("long") - 1,
            GROUP_SIZE: F.count("*").over(_unbounded_frame(window)),
        },
    )
    if slices.is_single:
        return slices.table.drop(_SLICE, _ROW_ID)

    offsets = slices.edges(F.count("*").alias("n_rows")).select(
        _SLICE,
        _GROUP,
        F.sum("n_rows").over(_preceding_slices_window()).alias("_offset"),
        F.sum("n_rows").over(_unbounded_frame(_slice_order_window())).alias("_size"),
    )
    return slices.corrected(
        offsets,
        {
            POSITION: F.col(POSITION) + or_zero("_offset"),
            GROUP_SIZE: F.coalesce("_size", GROUP_SIZE),
        },
    ).drop(_ROW_ID)


def quantile(value: Column, position: Column, group_size: Column, q: float) -> Column:
    """Return an aggregate expression for the exact, linearly interpolated quantile ``q``.

    ``position`` must be the row's zero-based position when its group is sorted by ``value``.
    """
    index = (group_size - 1) * float(q)
    lower = F.max(F.when(position == F.floor(index), value))
    upper = F.max(F.when(position == F.ceil(index), value))
    interpolated = lower + (upper - lower) * F.max(index - F.floor(index))
    return F.when(lower == upper, lower).otherwise(interpolated)


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate and the function that merges two of its partial results."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    value: Column


def running_sum(value: Column) -> RunningAggregate:
    """Return a running sum that treats null as 0."""
    return RunningAggregate(
        F.sum, lambda local, preceding: local + or_zero(preceding), or_zero(value)
    )


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum that ignores nulls."""
    return RunningAggregate(F.max, F.greatest, value)


def running_min(value: Column) -> RunningAggregate:
    """Return a running minimum that ignores nulls."""
    return RunningAggregate(F.min, F.least, value)


def running_xor(value: Column) -> RunningAggregate:
    """Return a running bitwise XOR. Applied to hashes, it fingerprints the set seen so far."""
    return RunningAggregate(
        F.bit_xor, lambda local, preceding: local.bitwiseXOR(or_zero(preceding)), value
    )


def with_running_aggregates(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Ordering,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each group, as new columns named by the keyword arguments."""
    slices = _SlicedRows(
        *_materialize_with_row_ids(df),
        partition_by,
        order_by,
        lambda window: {
            name: agg.aggregate(agg.value).over(cumulative_frame(window))
            for name, agg in aggregates.items()
        },
    )
    if slices.is_single:
        return slices.table.drop(_SLICE, _ROW_ID)

    totals = slices.edges(
        *(agg.aggregate(agg.value).alias(n) for n, agg in aggregates.items())
    )
    preceding_totals = [
        agg.aggregate(name).over(_preceding_slices_window()).alias(f"_carried_{name}")
        for name, agg in aggregates.items()
    ]
    return slices.corrected(
        totals.select(_SLICE, _GROUP, *preceding_totals),
        {
            n: agg.merge(F.col(n), F.col(f"_carried_{n}"))
            for n, agg in aggregates.items()
        },
    ).drop(_ROW_ID)


def top_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Ordering,
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Up to its window group limit threshold, Spark keeps only ``k`` rows per group and input
    partition before the shuffle, so a plain window is safe for skewed groups.
    """
    limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k <= limit_threshold:
        window = Window.partitionBy(*quoted(partition_by)).orderBy(
            *map(as_column, order_by)
        )
        ranked_df = df.withColumn(rank_col, F.row_number().over(window))
        return ranked_df.where(F.col(rank_col) <= k)
    top_df = with_position(df, partition_by, order_by).where(F.col(POSITION) < k)
    return top_df.withColumn(rank_col, F.col(POSITION).cast("int") + 1).drop(
        POSITION, GROUP_SIZE
    )


def top_rows(
    df: DataFrame, order_by: Ordering, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows of the whole table, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn(rank_col, row_number)
