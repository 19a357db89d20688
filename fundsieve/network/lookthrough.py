"""Look-through issuer concentration for funds that hold other funds.

A fund that holds no other fund gets its result from its own aggregates, and its positions are not
processed further unless another fund holds it.

Only the weight that moves between funds is propagated. The result is a set of *stakes* in *blocks*:
issuer weight vectors shared by many funds, each keyed by a ``held`` fund and a ``layer``. A block
stores each issuer's ``value``, and a stake carries the ``total`` that normalizes those to weights.

* Layer 0 is a fund's direct issuers, excluding the funds that it holds.
* Layer n exists only for a hub, a fund that holds many funds. It is the final distribution of the
  weight that the hub propagates in iteration n, computed once instead of once per holder.

Large blocks that many funds hold together form a *bundle*, which is never expanded per holder: the
pairwise dot products of its blocks and its issuer count are computed once, and a holder's other
issuers are only looked up in it. This avoids replicating hubs and master funds to every holder.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.columns import FUND, FUND_MONTH, ISSUER, PERIOD
from fundsieve.functions.arithmetic import or_zero
from fundsieve.operators.joins import lookup_join
from fundsieve.operators.ordering import (
    descending_sort_key,
    running_sum,
    running_xor,
    with_running_aggregates,
)
from fundsieve.operators.reshape import filter_non_null
from fundsieve.portfolios.composition import aggregate_long_positions
from fundsieve.scratch import materialize, materialize_with_metrics
from fundsieve.sources.catalog import load

# A fund that holds more funds than this is a hub. Affects performance only, not results.
HUB_LINK_THRESHOLD = 32

# Replicate a block to its holders if that adds at most this many rows. Does not affect results.
MAX_REPLICATED_ROWS = 512

_BLOCK_KEYS = ["held", PERIOD, "layer"]

# Sentinel layers for weight on a fund or a hub that has not been propagated yet.
_ON_FUND, _ON_HUB = -1, -2


def compute_lookthrough_concentration(
    holdings: DataFrame,
    depth: int = 5,
    hub_links: int = HUB_LINK_THRESHOLD,
    copied_rows: int = MAX_REPLICATED_ROWS,
) -> DataFrame:
    """Compute HHI per fund and period, before and after propagating weight ``depth`` times.

    An issuer is *open* if it is itself a fund with positions in that period. ``open_weight`` is
    the weight remaining on open issuers at the end, and ``n_issuers`` counts the other issuers.
    """
    positions = materialize(
        aggregate_long_positions(filter_non_null(holdings, ISSUER), ISSUER)
    )
    fund_stats = materialize(_compute_fund_stats(positions))
    links, leaf_positions = _split_by_issuer_type(positions, fund_stats)
    funds, metrics = materialize_with_metrics(
        _find_linked_funds(links, fund_stats), most_links=F.max("n_links")
    )
    has_hubs = (metrics["most_links"] or 0) > hub_links
    hubs = funds.where(F.lit(has_hubs) & (F.col("n_links") > hub_links)).drop("total")
    stakes = materialize(
        _with_block_totals(_propagate_stakes(links, funds, hubs, depth), funds)
    )

    portfolios = materialize(
        _semi_join_on_id(leaf_positions, funds, FUND)
    ).withColumnRenamed(FUND, "held")
    blocks = portfolios.withColumns({"layer": F.lit(0), "is_open": F.lit(False)})
    if has_hubs:
        hub_stakes = stakes.where("entry > 0")
        hub_weights = _expand_to_issuer_weights(
            hub_stakes, _semi_join_on_id(blocks, hub_stakes, "held"), "entry"
        )
        block_renames = {FUND: "held", "entry": "layer", "weight": "value"}
        blocks = blocks.unionByName(
            materialize(hub_weights.withColumnsRenamed(block_renames))
        )
    lookthrough_stats = _combine_concentration_stats(
        stakes.where("entry = 0").drop("entry"), blocks, copied_rows
    )
    return fund_stats.join(lookthrough_stats, FUND_MONTH, "left").selectExpr(
        *FUND_MONTH,
        "direct_hhi",
        "coalesce(lookthrough_hhi, direct_hhi) AS lookthrough_hhi",
        "coalesce(n_issuers, n_positions) AS n_issuers",
        "zeroifnull(open_weight) AS open_weight",
    )


def _compute_fund_stats(positions: DataFrame) -> DataFrame:
    value, total = F.col("value"), F.sum("value")

    def hhi(scale: float) -> Column:
        return F.try_divide(F.sum(F.pow(value / scale, 2)), F.pow(total / scale, 2))

    # Rescale extreme values so that their squares do not overflow or underflow a double.
    rescaled_hhi = F.when(total > 1e100, hhi(2.0**600)).when(
        total < 1e-100, hhi(2.0**-600)
    )
    return positions.groupBy(*FUND_MONTH).agg(
        total.alias("total"),
        rescaled_hhi.otherwise(hhi(1.0)).alias("direct_hhi"),
        F.count("*").alias("n_positions"),
    )


def _semi_join_on_id(positions: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """Keep the positions whose ``id_column`` value appears in ``ids``, regardless of period.

    Ignoring the period keeps the set of ids small. Materializing it gives Spark its size, so the
    positions are usually filtered before any shuffle.
    """
    return positions.join(
        materialize(ids.select(id_column).distinct()), id_column, "semi"
    )


def _split_by_issuer_type(
    positions: DataFrame, fund_stats: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split positions into open issuers and the rest. Only fund ids are joined by period."""
    fund_issuers = fund_stats.select(
        F.col(FUND).alias(ISSUER), PERIOD, F.lit(True).alias("is_open")
    )
    issuer_ids, fund_ids = (
        df.select(ISSUER).distinct() for df in (positions, fund_issuers)
    )
    held_ids = materialize(issuer_ids.join(fund_ids, ISSUER))
    fund_positions = materialize(
        positions.join(held_ids, ISSUER, "semi").join(
            fund_issuers, [ISSUER, PERIOD], "left"
        )
    )
    unmatched = fund_positions.where("is_open IS NULL").drop("is_open")
    return fund_positions.where("is_open"), positions.join(
        held_ids, ISSUER, "anti"
    ).unionByName(unmatched)


def _find_linked_funds(links: DataFrame, fund_stats: DataFrame) -> DataFrame:
    """Return the funds that hold or are held by a fund, with their ``total`` and out-degree."""
    endpoints = links.select(*FUND_MONTH, F.lit(True).alias("holds")).union(
        links.select(ISSUER, PERIOD, F.lit(False))
    )
    link_counts = endpoints.groupBy(*FUND_MONTH).agg(
        F.count_if("holds").alias("n_links")
    )
    return link_counts.join(fund_stats.select(*FUND_MONTH, "total"), FUND_MONTH)


def _propagate_stakes(
    links: DataFrame, funds: DataFrame, hubs: DataFrame, depth: int
) -> DataFrame:
    """Propagate weight for ``depth`` iterations and return the final stakes.

    Rows with ``entry`` 0 are each holder's stakes. Rows with ``entry`` n are the stakes of a unit
    weight that enters a hub in iteration n.
    """

    def select_stakes(
        df: DataFrame, held_column: str, layer: Column | int, weight: Column | float
    ) -> DataFrame:
        selected = df.select(*FUND_MONTH, held_column, F.lit(layer), F.lit(weight))
        return selected.toDF(*FUND_MONTH, "held", "layer", "stake")

    links_with_totals = lookup_join(links, funds.drop("n_links"), FUND_MONTH)
    flagged_links = links_with_totals.join(
        hubs.withColumnRenamed(FUND, ISSUER), [ISSUER, PERIOD], "left"
    )
    pending_layer = F.when(F.isnull("n_links"), _ON_FUND).otherwise(_ON_HUB)
    link_stakes = materialize(
        select_stakes(
            flagged_links, ISSUER, pending_layer, F.col("value") / F.col("total")
        )
    )
    transitions = link_stakes.union(select_stakes(funds, FUND, 0, 1.0))
    transitions = transitions.toDF("held", PERIOD, "next_held", "layer", "share")

    direct_stakes = link_stakes.union(
        select_stakes(funds.where("n_links > 0"), FUND, 0, 1.0)
    )
    stakes = direct_stakes.withColumn("entry", F.lit(0))
    resolved = []
    layer = F.col("layer")
    for iteration in range(1, depth + 1):
        hub_layer = F.when(F.col("entry") == 0, iteration).otherwise(_ON_FUND)
        stakes = stakes.withColumn(
            "layer", F.when(layer == _ON_HUB, hub_layer).otherwise(layer)
        )
        resolved.append(stakes.where(layer >= 0))
        hub_seeds = select_stakes(hubs, FUND, _ON_FUND, 1.0).withColumn(
            "entry", F.lit(iteration)
        )
        frontier = stakes.where(layer < 0).unionByName(hub_seeds).drop("layer")
        stakes = materialize(
            lookup_join(frontier, transitions, ["held", PERIOD])
            .groupBy(*FUND_MONTH, "entry", F.col("next_held").alias("held"), "layer")
            .agg(F.sum(F.col("stake") * F.col("share")).alias("stake"))
        )
    all_stakes = reduce(lambda a, b: a.unionByName(b), resolved, stakes)
    return all_stakes.groupBy(FUND, "entry", *_BLOCK_KEYS).agg(
        F.sum("stake").alias("stake")
    )


def _with_block_totals(stakes: DataFrame, funds: DataFrame) -> DataFrame:
    """Add the ``total`` of each stake's block; hub layers are already normalized, so use 1."""
    totals = funds.select(F.col(FUND).alias("held"), PERIOD, "total")
    total = F.when(F.col("layer") == 0, F.col("total")).otherwise(1.0)
    return lookup_join(stakes, totals, ["held", PERIOD]).withColumn("total", total)


def _join_block_issuers(df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each row to the issuers of its block, adding each issuer's ``weight`` in the block."""
    joined = lookup_join(df, blocks, _BLOCK_KEYS)
    return joined.withColumn("weight", F.col("value") / F.col("total")).drop("value")


def _expand_to_issuer_weights(
    stakes: DataFrame, blocks: DataFrame, *extra_keys: str
) -> DataFrame:
    """Compute each fund's ``weight`` per issuer, treating unresolved stakes as open issuers."""
    open_issuer_cols = {
        ISSUER: F.col("held"),
        "is_open": F.lit(True),
        "weight": F.lit(1.0),
    }
    return (
        _join_block_issuers(stakes, blocks)
        .unionByName(stakes.where("layer < 0").withColumns(open_issuer_cols))
        .groupBy(*FUND_MONTH, *extra_keys, ISSUER, "is_open")
        .agg(F.sum(F.col("stake") * F.col("weight")).alias("weight"))
    )


def _assign_bundles(
    stakes: DataFrame, blocks: DataFrame, copied_rows: int
) -> DataFrame:
    """Return the stakes to leave unexpanded, each with its ``bundle`` and index (``place``) in it.

    Each fund's blocks are sorted by the rows that replicating them to all holders would produce,
    largest first. The bundle is the prefix with the greatest savings: its row count minus the
    fund's share of the cost of the bundle's dot products.
    """
    sizes = blocks.groupBy(*_BLOCK_KEYS).agg(F.count("*").alias("size"))
    holder_counts = (
        stakes.groupBy(*_BLOCK_KEYS)
        .agg(F.count("*").alias("n_holders"))
        .where("n_holders > 1")
    )
    costly_blocks = holder_counts.join(sizes, _BLOCK_KEYS).where(
        F.expr("size * (n_holders - 1)") > copied_rows
    )
    set_hashes = {
        half: running_xor(F.xxhash64(F.lit(half), *_BLOCK_KEYS))
        for half in ("high", "low")
    }
    prefixes = with_running_aggregates(
        lookup_join(stakes, costly_blocks, _BLOCK_KEYS),
        FUND_MONTH,
        [descending_sort_key(F.col("size") * F.col("n_holders")), "held", "layer"],
        n_blocks=running_sum(F.lit(1)),
        n_rows=running_sum(F.col("size")),
        **set_hashes,
    ).withColumn("bundle", F.struct(*set_hashes))

    bundle_counts = prefixes.groupBy("bundle").agg(F.count("*").alias("n_sharing"))
    n_blocks = F.col("n_blocks")
    savings = (
        F.col("n_rows") * (1 - n_blocks / F.col("n_sharing")) - n_blocks * n_blocks
    )
    best_prefixes = (
        lookup_join(prefixes, bundle_counts, ["bundle"])
        .where(savings > 0)
        .groupBy(*FUND_MONTH)
        .agg(F.max(F.struct(savings.alias("saving"), n_blocks, "bundle")).alias("best"))
    )
    return (
        lookup_join(prefixes, best_prefixes, FUND_MONTH)
        .where("n_blocks <= best.n_blocks")
        .selectExpr(
            FUND,
            *_BLOCK_KEYS,
            "stake",
            "total",
            "best.bundle",
            "int(n_blocks - 1) AS place",
        )
    )


def _compute_bundle_stats(bundle_weights: DataFrame) -> DataFrame:
    """Compute each block's totals and its dot product with each bundle block (``weights``)."""
    is_same_block = F.col("place") == F.col("other.place")
    is_first = is_same_block & (F.col("place") == F.array_min("weights.place"))
    return (
        bundle_weights.select("*", F.inline("weights"))
        .withColumn("other", F.explode("weights"))
        .groupBy(
            "bundle",
            F.col("place").alias("own_place"),
            F.col("other.place").alias("other"),
        )
        .agg(
            F.sum(F.col("weight") * F.col("other.weight")).alias("weight"),
            F.count_if(is_first & ~F.col("is_open")).alias("n_issuers"),
            F.sum(F.when(is_same_block & F.col("is_open"), F.col("weight"))).alias(
                "open_weight"
            ),
        )
        .groupBy("bundle", "own_place")
        .agg(
            F.collect_list(F.struct(F.col("other").alias("place"), "weight")).alias(
                "weights"
            ),
            *(F.sum(name).alias(name) for name in ("n_issuers", "open_weight")),
        )
    )


def _combine_concentration_stats(
    stakes: DataFrame, blocks: DataFrame, copied_rows: int
) -> DataFrame:
    """Compute each fund's final stats by summing its bundled and unbundled contributions.

    An issuer with weight b from the bundle and a from unbundled stakes adds a * (a + 2b) to the sum
    of squares. A bundle only has positive savings if it has fewer blocks than the square root of
    its row count, which bounds the size of the arrays collected here.
    """
    bundled = materialize(_assign_bundles(stakes, blocks, copied_rows))
    bundle_blocks = bundled.select("bundle", "place", "total", *_BLOCK_KEYS).distinct()
    bundle_weights = materialize(
        _join_block_issuers(bundle_blocks, _semi_join_on_id(blocks, bundled, "held"))
        .groupBy("bundle", ISSUER, "is_open")
        .agg(F.collect_list(F.struct("place", "weight")).alias("weights"))
    )
    ordered_stakes = F.sort_array(F.collect_list(F.struct("place", "stake")))["stake"]
    holders = bundled.groupBy(*FUND_MONTH, "bundle").agg(ordered_stakes.alias("stakes"))
    weighted_sum_sql = "zeroifnull(aggregate(weights, 0D, (total, w) -> total + stakes[w.place] * w.weight))"

    bundled_stats = lookup_join(
        holders, _compute_bundle_stats(bundle_weights), ["bundle"]
    ).selectExpr(
        *FUND_MONTH,
        f"stakes[own_place] * {weighted_sum_sql} AS lookthrough_hhi",
        "n_issuers",
        "stakes[own_place] * open_weight AS open_weight",
    )
    unbundled = stakes.join(bundled, FUND_MONTH, "semi").join(
        bundled, [FUND, *_BLOCK_KEYS], "anti"
    )
    residual_weights = (
        _expand_to_issuer_weights(unbundled, blocks)
        .transform(lookup_join, holders, FUND_MONTH)
        .join(bundle_weights, ["bundle", ISSUER, "is_open"], "left")
    )
    no_bundle_weights = _expand_to_issuer_weights(
        stakes.join(bundled, FUND_MONTH, "anti"), blocks
    )
    unbundled_stats = residual_weights.unionByName(
        no_bundle_weights, allowMissingColumns=True
    ).selectExpr(
        *FUND_MONTH,
        f"weight * (weight + 2 * {weighted_sum_sql}) AS lookthrough_hhi",
        "if(NOT is_open AND weights IS NULL, 1, 0) AS n_issuers",
        "if(is_open, weight, 0) AS open_weight",
    )
    sums = [
        or_zero(F.sum(n)).alias(n)
        for n in ("lookthrough_hhi", "n_issuers", "open_weight")
    ]
    return bundled_stats.unionByName(unbundled_stats).groupBy(*FUND_MONTH).agg(*sums)


def lookthrough_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issuer concentration with feeder funds resolved to their underlying holdings."""
    return compute_lookthrough_concentration(load(spark, data_dir, "fund_holdings"))
