"""Near-duplicate detection using SimHash, Golay blocking keys and Hamming distance verification.

Texts are read once and never shuffled. Keys are generated only for distinct fingerprints, so any
number of exact duplicates enters the join as a single row. A large cluster of similar texts causes
skew: it falls into a few hot keys even though most of its pairs exceed the distance threshold. Keys
are therefore counted first, and fingerprints with hot keys are joined on Hamming midpoints instead,
which finds the same pairs in linear time.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat
from math import ceil, comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsieve.functions.names import quoted_col
from fundsieve.llm.golay import SEGMENTS, GolayCode, generate_blocking_keys
from fundsieve.llm.rows import ROW_KEY, id_sort_fields, keep_representatives, row_key
from fundsieve.llm.texts import map_text
from fundsieve.operators.components import find_connected_components
from fundsieve.operators.joins import lookup_join
from fundsieve.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_FINGERPRINTS_PER_TASK = 100_000


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null and blank texts have fingerprint 0.
    """
    return map_text(
        text, partial(_compute_fingerprint, shingle_words=shingle_words), "bigint"
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int | None = None,
) -> DataFrame:
    """Return all ``fingerprint`` pairs ``low`` < ``high`` within Hamming distance ``max_distance``.

    No pair is missed, but the output may contain duplicates. Each fingerprint has a bounded number
    of neighbours (2,080 at distance 2), so output size is at most linear in the input. So is the
    work: buckets of up to ``max_bucket_size`` fingerprints are compared pairwise, and larger ones
    use a midpoint join. Both find the same pairs; the default is roughly the break-even point.
    """
    max_bucket_size = max_bucket_size or 4 * comb(_BITS, ceil(max_distance / 2))
    distinct = fingerprints.select("fingerprint").distinct()
    distinct, metrics = materialize_with_metrics(distinct, n_prints=F.count("*"))
    # Spark sizes tasks by their input, but key generation expands the data about 100x.
    n_cores = distinct.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, ceil(metrics["n_prints"] / _FINGERPRINTS_PER_TASK))
    keyed = _with_blocking_keys(distinct.repartition(n_partitions), max_distance)

    hot_keys = (
        keyed.groupBy("key")
        .count()
        .where(F.col("count") > max_bucket_size)
        .select("key")
    )
    hot_keys, metrics = materialize_with_metrics(hot_keys, n_keys=F.count("*"))
    if not metrics["n_keys"]:
        return _pairs_in_buckets(keyed, max_distance)
    flagged = lookup_join(
        keyed, hot_keys.withColumn("is_crowded", F.lit(True)), ["key"], "left"
    )
    skewed = materialize(flagged.where("is_crowded").select("fingerprint").distinct())
    non_skewed = flagged.where(F.isnull("is_crowded")).drop("is_crowded")
    return _pairs_in_buckets(non_skewed, max_distance).union(
        _find_pairs_by_midpoint(skewed.repartition(n_partitions), max_distance)
    )


def mark_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each input row's id, ``fingerprint``, ``component_id`` and ``component_size``.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. Ids do not affect matching, so rows that share an id are grouped only if their texts
    are similar. Null and empty texts share fingerprint 0, long texts are not truncated, and
    duplicate rows are preserved. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = docs.select(
        F.struct(*id_sort_fields(quoted_col(id_column))).alias("entry"),
        simhash(text_column, shingle_words).alias("fingerprint"),
    )
    return _with_components(fingerprints, max_distance).select(
        F.col("entry.id").alias(id_column),
        "fingerprint",
        F.col("first.id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per ``mark_near_duplicates`` component, choosing the smallest id."""
    fingerprints = docs.select(
        F.struct(
            *id_sort_fields(quoted_col(id_column)), row_key(docs).alias("key")
        ).alias("entry"),
        simhash(text_column, shingle_words).alias("fingerprint"),
    )
    duplicates = _with_components(fingerprints, max_distance).where(
        F.col("component_size") > 1
    )
    key = F.col("entry.key")
    candidates = duplicates.select(
        key.alias(ROW_KEY), (key == F.col("first.key")).alias("won")
    )
    return keep_representatives(docs, candidates)


def _with_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add the smallest entry (``first``) and ``component_size`` of each fingerprint's component."""
    fingerprints = materialize(fingerprints)
    roots = find_connected_components(
        find_near_duplicate_pairs(fingerprints, max_distance), "low", "high"
    )
    roots = roots.withColumnRenamed("node", "fingerprint")
    members = lookup_join(fingerprints, roots, ["fingerprint"], "left")
    members = materialize(members.withColumn("root", F.coalesce("root", "fingerprint")))
    components = members.groupBy("root").agg(
        F.min("entry").alias("first"), F.count("*").alias("component_size")
    )
    return lookup_join(members, components, ["root"])


def _with_blocking_keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint into one row per Golay ``key``, with the key's segment ``mask``."""
    code = GolayCode()

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mask, key_fingerprints, keys in generate_blocking_keys(
                code, batch[0].to_numpy(), max_distance
            ):
                masks = np.full(len(keys), mask, np.int8)
                yield pa.record_batch(
                    {"key": keys, "fingerprint": key_fingerprints, "mask": masks}
                )

    return fingerprints.mapInArrow(
        add_keys, "key bigint, fingerprint bigint, mask tinyint"
    )


def _pairs_in_buckets(keyed: DataFrame, max_distance: int) -> DataFrame:
    """Self-join on the blocking key and return the pairs within ``max_distance`` bits."""
    low, high = F.col("low"), F.col("high")
    diff_bits = low.bitwiseXOR(high)
    differing_segments = sum(
        F.when(
            F.shiftright(diff_bits, shift).bitwiseAND((1 << width) - 1) != 0, 1 << i
        ).otherwise(0)
        for i, (shift, width) in enumerate(SEGMENTS)
    )
    # Force a sort-merge join: Spark estimates one row per fingerprint and might broadcast the keys.
    high_df = keyed.withColumnRenamed("fingerprint", "high").hint("merge")
    # These filters are pushed into the join, so it emits only verified pairs, each under the mask
    # that matches its differing segments.
    return (
        keyed.withColumnRenamed("fingerprint", "low")
        .join(high_df, ["key", "mask"])
        .where((low < high) & (F.bit_count(diff_bits) <= max_distance))
        .where(differing_segments == F.col("mask"))
        .select(low, high)
    )


def _find_pairs_by_midpoint(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find pairs by joining on a Hamming midpoint. Pairs beyond ``max_distance`` never match."""

    def explode_midpoints(name: str, n_flips: int) -> DataFrame:
        rows = fingerprints.selectExpr(
            f"fingerprint AS {name}", "fingerprint AS midpoint", "-1 AS bit"
        )
        # Flip bits in ascending order; index _BITS is a sentinel meaning no flip.
        remaining_bits = F.sequence(
            F.least(F.col("bit") + 1, F.lit(_BITS)), F.lit(_BITS)
        )
        flip_mask = F.when(
            F.col("bit") < _BITS, F.expr("shiftleft(1L, bit)")
        ).otherwise(0)
        for _ in range(n_flips):
            rows = rows.withColumn("bit", F.explode(remaining_bits))
            rows = rows.withColumn("midpoint", F.col("midpoint").bitwiseXOR(flip_mask))
        return rows.drop("bit")

    low_df = explode_midpoints("low", ceil(max_distance / 2))
    high_df = explode_midpoints("high", max_distance // 2)
    joined = low_df.join(high_df.hint("merge"), "midpoint")
    return joined.where(F.col("low") < F.col("high")).select("low", "high")


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while batch := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.int32)
        )
    majority_bits = 2 * bit_counts > len(words) - width + 1
    return int.from_bytes(np.packbits(majority_bits).tobytes(), signed=True)
