"""An exact Jaccard set-similarity self-join that avoids enumerating all pairs.

Identical sets are deduplicated first. Candidate pairs are then generated by joining on each set's
rarest items, with the prefix and position filters of Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection" (2008), and the longer prefixes of Wang et al., "Can We Beat the Prefix
Filtering?" (2012). Frequent items sort last, so they generate no candidates. Sets are stored as one
row per item throughout and may be of any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.operators.joins import lookup_join, salted_join
from fundsieve.operators.ordering import GROUP_SIZE, POSITION, with_position
from fundsieve.scratch import materialize

# Tolerance that stops floating-point rounding from filtering out valid pairs.
_EPSILON = 1e-6


def find_similar_sets(
    memberships: DataFrame,
    group_col: str,
    owner_col: str,
    item_col: str,
    threshold: float,
    min_size: int = 1,
) -> DataFrame:
    """Find owner pairs in each group whose item sets have Jaccard similarity >= ``threshold``.

    Returns the group, ``owner_a`` < ``owner_b``, ``n_shared`` and ``similarity``. Rows with a null
    group, owner or item, and owners with fewer than ``min_size`` items, are excluded.
    """
    renamed_df = memberships.select(group_col, owner_col, item_col).toDF(
        "scope", "owner", "item"
    )
    items = materialize(renamed_df.dropna().distinct())
    owners = materialize(_assign_set_ids(items, min_size))
    distinct_sets = owners.where(F.col("owner") == F.col("set_id"))
    set_items = items.withColumnRenamed("owner", "set_id").join(
        distinct_sets, ["scope", "set_id"], "semi"
    )
    ordered_items = _order_items_by_frequency(set_items)

    self_pairs = distinct_sets.where("n_owners > 1").selectExpr(
        "scope",
        "set_id AS set_a",
        "set_id AS set_b",
        "size AS n_shared",
        "1D AS similarity",
    )
    set_pairs = _verify_candidate_pairs(
        _generate_candidate_pairs(ordered_items, threshold), ordered_items, threshold
    ).unionByName(self_pairs)
    return _expand_to_owner_pairs(set_pairs, owners).withColumnRenamed(
        "scope", group_col
    )


def _assign_set_ids(items: DataFrame, min_size: int) -> DataFrame:
    """Return each owner with its set's ``size``, ``n_owners`` and ``set_id`` (the minimum owner).

    Sets are identified by their size and a 128-bit fingerprint.
    """
    hash_cols = [
        F.bit_xor(F.xxhash64(F.lit(name), "item")).alias(name)
        for name in ("high", "low")
    ]
    fingerprints = items.groupBy("scope", "owner").agg(
        F.count("*").alias("size"), *hash_cols
    )
    fingerprints = fingerprints.where(F.col("size") >= min_size)
    set_key = ["scope", "size", "high", "low"]
    distinct_sets = fingerprints.groupBy(*set_key).agg(
        F.min("owner").alias("set_id"), F.count("*").alias("n_owners")
    )
    return lookup_join(fingerprints, distinct_sets, set_key).drop("high", "low")


def _order_items_by_frequency(set_items: DataFrame) -> DataFrame:
    """Position each set's items by ascending frequency.

    Adds the set's ``size`` and ``left``, the number of remaining items including the current one.
    """
    frequencies = set_items.groupBy("scope", "item").agg(F.count("*").alias("n_sets"))
    with_frequency = lookup_join(set_items, frequencies, ["scope", "item"])
    return with_position(
        with_frequency, ["scope", "set_id"], ["n_sets", "item"]
    ).withColumns(
        {"size": F.col(GROUP_SIZE), "left": F.col(GROUP_SIZE) - F.col(POSITION)}
    )


def _generate_candidate_pairs(ordered_items: DataFrame, threshold: float) -> DataFrame:
    """Return set pairs that pass the prefix and position filters, the smaller set as ``set_a``.

    Two sets need ``min_overlap`` shared items. Their first ``1 + extension`` shared items must then
    each have at least ``min_overlap - extension`` items remaining in both sets. The prefix
    ``extension`` grows with the smaller set, since large sets nearly always share some rare item.
    """
    overlap_ratio = threshold / (1 + threshold)
    extension_ratio = overlap_ratio / 3

    def select_prefixes(side: str, min_remaining_ratio: float) -> DataFrame:
        renames = {
            "set_id": f"set_{side}",
            "size": f"size_{side}",
            "left": f"left_{side}",
        }
        prefix_items = ordered_items.where(
            F.col("left") >= F.col("size") * min_remaining_ratio - _EPSILON
        )
        return prefix_items.select(
            "scope", "item", "n_sets", *renames
        ).withColumnsRenamed(renames)

    prefixes_a = select_prefixes("a", 2 * overlap_ratio - extension_ratio)
    prefixes_b = select_prefixes(
        "b", overlap_ratio + (overlap_ratio - extension_ratio) * threshold
    )
    min_overlap = (F.col("size_a") + F.col("size_b")) * overlap_ratio - _EPSILON
    extension = F.floor(F.col("size_a") * extension_ratio)
    return (
        salted_join(prefixes_b, prefixes_a, ["scope", "item"], "n_sets", F.col("set_b"))
        .where("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .where(
            (F.col("size_a") >= min_overlap)
            & (F.least("left_a", "left_b") >= min_overlap - extension)
        )
        .groupBy("scope", "set_a", "set_b", "size_a", "size_b")
        .count()
        .where(F.col("count") > extension)
        .drop("count")
    )


def _verify_candidate_pairs(
    candidates: DataFrame, ordered_items: DataFrame, threshold: float
) -> DataFrame:
    def select_items(set_col: str) -> DataFrame:
        return ordered_items.select("scope", F.col("set_id").alias(set_col), "item")

    n_shared = F.col("n_shared")
    return (
        lookup_join(select_items("set_a"), candidates, ["scope", "set_a"])
        .join(select_items("set_b"), ["scope", "set_b", "item"], "semi")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("n_shared"))
        .withColumn(
            "similarity", n_shared / (F.col("size_a") + F.col("size_b") - n_shared)
        )
        .where(F.col("similarity") >= threshold)
        .drop("size_a", "size_b")
    )


def _expand_to_owner_pairs(set_pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand pairs of deduplicated sets into one output row per pair of their owners."""
    owners_a = owners.selectExpr("scope", "set_id AS set_a", "owner AS one")
    owners_b = owners.selectExpr(
        "scope", "set_id AS set_b", "owner AS other", "n_owners"
    )
    owner_counts = owners_b.where("other = set_b").drop("other")
    with_owners_a = set_pairs.join(owner_counts, ["scope", "set_b"]).join(
        owners_a, ["scope", "set_a"]
    )
    return (
        salted_join(
            with_owners_a, owners_b, ["scope", "set_b"], "n_owners", F.col("one")
        )
        .where("set_a != set_b OR one < other")
        .select(
            "scope",
            F.least("one", "other").alias("owner_a"),
            F.greatest("one", "other").alias("owner_b"),
            "n_shared",
            "similarity",
        )
    )
