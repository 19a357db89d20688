"""Collaborative filtering using communities of investors who interact with the same funds.

Label propagation on the bipartite investor-fund graph groups similar investors into a community
(the ``circle`` column). Each investor is then recommended their community's top funds. Every step
joins and aggregates only observed pairs, avoiding investor-investor and investor-fund cross joins.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.columns import FUND, INVESTOR
from fundsieve.functions.arithmetic import round_for_comparison
from fundsieve.functions.dates import date_to_epoch_micros
from fundsieve.learning.choices import HOLDOUT_START_DATE
from fundsieve.learning.models import save_report
from fundsieve.operators.joins import lookup_join
from fundsieve.operators.ordering import (
    POSITION,
    descending_sort_key,
    top_per_group,
    with_position,
)
from fundsieve.recommend.feedback import (
    INVESTED,
    OPENED,
    SHOWN,
    is_event_kind,
    traceable_events,
)
from fundsieve.scratch import materialize, new_scratch_path
from fundsieve.sources.catalog import load
from fundsieve.sources.tables import write_and_reload

_INTERACTION_KEYS = [INVESTOR, FUND]

# Prevents a fund with only one or two investors from dominating their community assignment.
_POPULARITY_SMOOTHING = 10

# Strength of the global popularity prior: the number of positive interactions a community needs
# for its own data to carry equal weight.
_MARKET_WEIGHT = 50.0

_POSITIONS_PER_ROW = 1000


def aggregate_interactions(events: DataFrame) -> DataFrame:
    """Aggregate events into one interaction per investor and fund.

    ``interest`` is the log-scaled event count. ``chosen`` marks a positive interaction, meaning
    the investor opened or invested in the fund.
    """
    return events.groupBy(*_INTERACTION_KEYS).agg(
        F.log1p(F.count("*")).alias("interest"),
        F.bool_or(is_event_kind(OPENED, INVESTED)).alias("chosen"),
    )


def detect_communities(interactions: DataFrame, n_iterations: int = 3) -> DataFrame:
    """Assign each investor a ``circle`` identified by a fund id, down-weighting popular funds."""
    fund_weights = interactions.groupBy(FUND).agg(
        F.pow(F.count("*") + _POPULARITY_SMOOTHING, -0.5).alias("rarity")
    )
    labels = fund_weights.select(
        FUND, F.col(FUND).alias("circle"), F.col("rarity").alias("evidence")
    )
    members = _assign_strongest_community(interactions, labels)
    for _ in range(n_iterations - 1):
        interest = _sum_community_interest(interactions, members)
        sizes = interest.groupBy("circle").agg(F.sqrt(F.sum("interest")).alias("size"))
        candidate = F.struct(
            round_for_comparison(F.col("interest") / F.col("size")),
            "circle",
            "interest",
        )
        by_fund = lookup_join(interest, sizes, ["circle"]).groupBy(FUND)
        labels = (
            by_fund.agg(
                F.max(candidate).alias("home"), F.sum("interest").alias("whole")
            )
            .join(fund_weights, FUND)
            .selectExpr(
                FUND, "home.circle", "rarity * home.interest / whole AS evidence"
            )
        )
        members = _assign_strongest_community(interactions, labels)
    return members


def _assign_strongest_community(
    interactions: DataFrame, labels: DataFrame
) -> DataFrame:
    score = round_for_comparison(F.sum(F.col("interest") * F.col("evidence"))).alias(
        "pull"
    )
    scores = (
        lookup_join(interactions, labels, [FUND]).groupBy(INVESTOR, "circle").agg(score)
    )
    top_community = F.max(F.struct("pull", "circle"))["circle"].alias("circle")
    return materialize(scores.groupBy(INVESTOR).agg(top_community))


def _sum_community_interest(interactions: DataFrame, members: DataFrame) -> DataFrame:
    by_community = lookup_join(interactions, members, [INVESTOR]).groupBy(
        "circle", FUND
    )
    return by_community.agg(F.sum("interest").alias("interest"))


def recommend_by_community(interactions: DataFrame, k: int = 10) -> DataFrame:
    """Recommend the top ``k`` new funds to each investor with a positive interaction.

    Candidates are funds chosen by other investors but not by this one. ``affinity`` is the
    community's interest in a fund plus a small prior for its share of all positive interactions.
    For an investor who chose m funds, the top k are within the first m + k of the community and
    global rankings, so truncating both there still gives exact results.
    """
    members = detect_communities(interactions)
    positives = interactions.where("chosen")
    prior = F.count("*") * (_MARKET_WEIGHT / max(positives.count(), 1))
    global_scores = positives.groupBy(FUND).agg(prior.alias("affinity"))
    community_scores = lookup_join(
        _sum_community_interest(interactions, members), global_scores, [FUND]
    ).selectExpr("circle", FUND, "affinity + interest AS affinity")
    all_scores = materialize(
        community_scores.unionByName(global_scores, allowMissingColumns=True)
    )
    rankings = with_position(
        all_scores, ["circle"], [descending_sort_key("affinity"), FUND]
    )

    positions = _generate_candidate_positions(positives, k)
    global_ranking = rankings.where(F.isnull("circle"))
    candidates = (
        lookup_join(positions, members, [INVESTOR])
        .join(rankings, ["circle", POSITION])
        .unionByName(positions.join(global_ranking, POSITION))
        .groupBy(*_INTERACTION_KEYS)
        .agg(F.max("affinity").alias("affinity"))
        .join(positives, _INTERACTION_KEYS, "anti")
    )
    top_k = top_per_group(
        candidates, [INVESTOR], [descending_sort_key("affinity"), FUND], k
    )
    return top_k.select(INVESTOR, "place", FUND, "affinity")


def _generate_candidate_positions(positives: DataFrame, k: int) -> DataFrame:
    """Generate positions 0 to m + k - 1 per investor, exploding in chunks to bound array size."""
    first, last = F.col("first"), F.col("last")
    return (
        positives.groupBy(INVESTOR)
        .agg((F.count("*") + k - 1).alias("last"))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), last, F.lit(_POSITIONS_PER_ROW)))
        )
        .withColumn("last", F.least(last, first + _POSITIONS_PER_ROW - 1))
        .select(INVESTOR, F.explode(F.sequence(first, last)).alias(POSITION))
    )


def compute_holdout_recall(
    recommendations: DataFrame, interactions: DataFrame, holdout_events: DataFrame
) -> dict:
    """Return the number of recommendable holdout investments and the recall over them."""
    positives = interactions.where("chosen")
    eligible = (
        holdout_events.where(is_event_kind(INVESTED))
        .select(*_INTERACTION_KEYS)
        .distinct()
        .transform(
            lookup_join, positives.select(INVESTOR).distinct(), [INVESTOR], "semi"
        )
        .transform(lookup_join, positives.select(FUND).distinct(), [FUND], "semi")
        .join(positives, _INTERACTION_KEYS, "anti")
    )
    joined = eligible.join(recommendations, _INTERACTION_KEYS, "left")
    n_eligible, recall = joined.agg(
        F.count("*"), F.avg(F.isnotnull("place").cast("int"))
    ).first()
    return {"n_later_investments": n_eligible, "recall": recall}


def recommend_from_choices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hold_out_from: datetime.date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Recommend ten new funds per investor by collaborative filtering and save the table."""
    events = traceable_events(
        load(spark, data_dir, "fund_feedback"), SHOWN, OPENED, INVESTED
    )
    is_training = F.col("micros") < date_to_epoch_micros(hold_out_from)
    interactions = materialize(aggregate_interactions(events.where(is_training)))
    output = output or new_scratch_path(spark, "recommendations")
    recommendations = write_and_reload(recommend_by_community(interactions), output)
    save_report(
        spark,
        output,
        **compute_holdout_recall(
            recommendations, interactions, events.where(~is_training)
        )
    )
    return recommendations
