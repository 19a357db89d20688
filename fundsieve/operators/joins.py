"""As-of join and skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundsieve.functions.names import quoted
from fundsieve.operators.ordering import cumulative_frame

# Target number of left rows per join key and salt bucket in ``salted_join``.
ROWS_PER_LANE = 500


def as_of_join(
    left: DataFrame, right: DataFrame, by: Sequence[str], on: str
) -> DataFrame:
    """Join each left row to the latest right row with the same ``by`` keys at or before its ``on``.

    The right columns are null where there is no match. Both sides must be unique on ``by`` and
    ``on``, so that each window is bounded by the number of dates rather than the data volume.
    """
    value_cols = [name for name in right.columns if name not in (*by, on)]
    packed_right = right.select(*by, on, F.struct(*value_cols).alias("_match"))
    is_left = F.col("_is_left")
    window = Window.partitionBy(*by).orderBy(on, is_left.asc_nulls_first())
    return (
        left.withColumn("_is_left", F.lit(True))
        .unionByName(packed_right, allowMissingColumns=True)
        .withColumn(
            "_match", F.last("_match", ignorenulls=True).over(cumulative_frame(window))
        )
        .where(is_left)
        .select(*left.columns, "_match.*")
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table of any size.

    Spark's skew join optimization applies only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. An aggregation on the same key, on either
    side or after the join, disables it. Adding the key's hash as an extra join key prevents both
    cases. Only an inner join can also split a key that is skewed in ``lookup``.
    """
    key_hash = F.xxhash64(*quoted(on))
    left, right = (side.withColumn("_key_hash", key_hash) for side in (rows, lookup))
    return left.join(right, ["_key_hash", *on], how).drop("_key_hash")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    key_count_col: str,
    salt: Column,
) -> DataFrame:
    """Inner join with salting, for keys skewed on both sides whose output is larger than the input.

    Spark's own skew handling is based on input bytes and misses such keys. Both sides must hold
    their key's row count in ``key_count_col``. Left rows are hashed into buckets by ``salt`` and
    right rows are replicated to every bucket, so a small key with one bucket costs nothing extra.
    """
    n_buckets = F.ceil(F.col(key_count_col) / ROWS_PER_LANE)
    salted_left = left.withColumn("_lane", F.pmod(F.xxhash64(salt), n_buckets) + 1)
    replicated_right = right.withColumn(
        "_lane", F.explode(F.sequence(F.lit(1), n_buckets))
    )
    return salted_left.join(replicated_right, [*on, key_count_col, "_lane"]).drop(
        "_lane"
    )
