"""Expand feeds into a fetch plan and resolve it against recorded HTTP responses.

An *archives* DataFrame has one row per archive, with a ``failure`` column (null on success) and
either the ``body`` or the ``path`` of a downloaded file. All other columns identify the archive.
"""

from collections.abc import Callable
from dataclasses import astuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.columns import PERIOD
from fundsieve.manifest import IngestSpec, ManifestError
from fundsieve.scratch import materialize_with_metrics
from fundsieve.sources.catalog import SCHEMAS, load
from fundsieve.sources.datasets import union_by_name
from fundsieve.sources.tables import create_literal_df

# Key columns that identify an archive, and the rows loaded from it, within a dataset.
ARCHIVE_KEY = ["source_id", PERIOD]


def load_feeds(spark: SparkSession, spec: IngestSpec) -> DataFrame:
    """Return the union of the manifest's inline feeds and its feeds table."""
    schema, dfs = SCHEMAS["fetch_sources"], []
    if spec.feeds:
        dfs.append(
            create_literal_df(spark, [astuple(feed) for feed in spec.feeds], schema)
        )
    if spec.feeds_table:
        dfs.append(spark.read.schema(schema).parquet(spec.feeds_table))
    if not dfs:
        raise ManifestError("The manifest names nothing to fetch.")
    return union_by_name(dfs)


def expand_feeds(feeds: DataFrame) -> DataFrame:
    """Explode feeds into one row per feed and listed period, with the archive ``url``."""
    filename = F.replace("filename_template", F.lit("{period}"), PERIOD)
    return (
        feeds.withColumn(PERIOD, F.explode("periods"))
        .dropna(subset=PERIOD)
        .select(
            "source_id", "dataset", PERIOD, F.concat("base_url", filename).alias("url")
        )
    )


def plan_archives(feeds: DataFrame) -> DataFrame:
    """Expand feeds and deduplicate the archives, counting occurrences in ``n_listings``."""
    expanded = expand_feeds(feeds)
    return expanded.groupBy(*expanded.columns).agg(
        F.count("*").cast("int").alias("n_listings")
    )


def responses_to_archives(joined_df: DataFrame) -> DataFrame:
    """Convert a fetch plan left-joined to its responses into an archives DataFrame."""
    failure = (
        F.when(F.col("response_id").isNull(), "no_response")
        .when(~F.col("http_status").eqNullSafe(200), "http_error")
        .when(F.col("body").isNull(), "bad_zip")
    )
    body = F.when(failure.isNull(), F.col("body"))
    return joined_df.withColumns({"failure": failure, "body": body}).drop(
        "http_status", "served_at"
    )


def recorded_archives(
    plan: DataFrame,
    responses: DataFrame,
    choose: Callable[[Column, str], Column] = F.max_by,
) -> DataFrame:
    """Build archives from each URL's latest recorded response, or its earliest with ``F.min_by``.

    The selection uses only IDs and is materialized, so only the selected bodies are shuffled.
    """
    response_key = ["url", "response_id"]
    response_counts = responses.groupBy(*response_key).agg(
        F.count("*").alias("n_copies")
    )
    selection_expr = choose(F.struct("response_id", "n_copies"), "response_id").alias(
        "answer"
    )
    selected_ids = (
        response_counts.groupBy("url").agg(selection_expr).select("url", "answer.*")
    )
    resolved_plan, metrics = materialize_with_metrics(
        plan.join(selected_ids, "url", "left"), most=F.max("n_copies")
    )
    matched_df = responses.select(*response_key, "http_status", "body").join(
        resolved_plan, response_key
    )
    if (metrics["most"] or 0) > 1:
        matched_df = matched_df.dropDuplicates(plan.columns)
    unmatched_df = resolved_plan.where(F.isnull("response_id"))
    return responses_to_archives(
        unmatched_df.unionByName(matched_df, allowMissingColumns=True)
    ).drop("n_copies")


def fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive URLs for all feeds, without deduplicating repeated periods."""
    return expand_feeds(load(spark, data_dir, "fetch_sources"))
