"""Derive investor profiles by clustering questionnaire weights instead of defining them by hand."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundsieve.columns import INVESTOR
from fundsieve.learning.models import build_input_array, with_feature_vector
from fundsieve.manifest import save_manifest
from fundsieve.recommend.questionnaire import compute_investor_weights
from fundsieve.scratch import materialize, materialize_with_metrics, new_scratch_path
from fundsieve.sources.catalog import load
from fundsieve.standard import CRITERIA

# K-means can converge to a poor local optimum, so try several seeds and keep the best model.
_N_KMEANS_RUNS = 3


def segment_investors(weights: DataFrame, manifest_path: str, k: int = 3) -> DataFrame:
    """Return each investor's ``segment`` and centroid ``distance``; save centroids as profiles.

    K-means runs on the distinct weight vectors, weighted by investor count, so its cost does not
    grow with the number of investors. Segments are numbered in order of their smallest investor id.
    """
    investors = materialize(weights)
    feature_cols = list(CRITERIA)
    points, metrics = materialize_with_metrics(
        investors.groupBy(*feature_cols).agg(
            F.count("*").alias("n"), F.min(INVESTOR).alias("first")
        ),
        n_points=F.count("*"),
    )
    if metrics["n_points"] > k:
        clustered = _run_kmeans(points, k)
    else:
        clustered = points.withColumn("cluster", F.col("first"))

    means = [F.sum(F.col(name) * F.col("n")) / F.sum("n") for name in CRITERIA]
    centroids = materialize(
        clustered.groupBy("cluster")
        .agg(F.array(*means).alias("centre"), F.min("first").alias("first"))
        .select(
            "cluster",
            "centre",
            F.row_number().over(Window.orderBy("first")).alias("segment"),
        )
    )
    profiles = {
        f"segment_{row.segment}": dict(zip(CRITERIA, row.centre))
        for row in centroids.orderBy("segment").take(k)
    }
    save_manifest(weights.sparkSession, {"profile": profiles}, manifest_path)

    squared_diffs = [
        F.pow(F.col(name) - F.col("centre")[i], 2) for i, name in enumerate(CRITERIA)
    ]
    assignments = clustered.join(centroids, "cluster").withColumn(
        "distance", F.sqrt(sum(squared_diffs))
    )
    return investors.join(materialize(assignments), feature_cols).select(
        INVESTOR, "segment", "distance"
    )


def _run_kmeans(points: DataFrame, k: int) -> DataFrame:
    vectors = with_feature_vector(points.select("*", build_input_array(CRITERIA)))
    estimator = KMeans(
        k=k, weightCol="n", predictionCol="cluster", maxIter=100, tol=1e-9
    )
    models = [estimator.setSeed(seed).fit(vectors) for seed in range(_N_KMEANS_RUNS)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")


def investor_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster investors into three segments by their questionnaire weights."""
    weights = compute_investor_weights(load(spark, data_dir, "investor_answers"))
    output_dir = output or new_scratch_path(spark, "segment_profiles")
    return segment_investors(weights, f"{output_dir}/profiles.json")
