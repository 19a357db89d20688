"""Shared helpers for supervised jobs: feature vectors, training, persistence and evaluation."""

import json
import logging
from collections.abc import Iterable

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.functions.arithmetic import or_zero
from fundsieve.sources.files import Location
from fundsieve.sources.tables import create_literal_df

log = logging.getLogger(__name__)

_PRIOR_WEIGHT = 1e-3
_REPORT_FILE = "_report.json"
_MODEL_ENTRIES = {"data", "metadata", _REPORT_FILE}


def build_input_array(features: Iterable[Column | str]) -> Column:
    """Assemble features into an ``inputs`` array column, replacing nulls with 0."""
    return F.array(*(or_zero(value).cast("double") for value in features)).alias(
        "inputs"
    )


def with_feature_vector(examples: DataFrame) -> DataFrame:
    """Replace the ``inputs`` array with the ``features`` vector that Spark ML expects."""
    return examples.withColumn("features", array_to_vector("inputs")).drop("inputs")


def train_and_reload(
    estimator: Estimator,
    examples: DataFrame,
    n_features: int,
    path: str,
    weight: Column | float = 1.0,
) -> Model:
    """Fit on ``label`` and ``inputs``, overwrite any model at ``path`` and reload the saved model.

    A weak prior of one all-zero example for each label (0 and 1) keeps the fit well-defined when
    the training set is empty or contains a single class.
    """
    spark = examples.sparkSession
    if not _MODEL_ENTRIES.issuperset(Location(spark, path).names()):
        raise FileExistsError(
            f"{path} holds something other than a model; not replacing it."
        )
    prior_rows = [(label, [0.0] * n_features, _PRIOR_WEIGHT) for label in (0.0, 1.0)]
    prior = create_literal_df(
        spark, prior_rows, "label double, inputs array<double>, weight double"
    )
    weighted = examples.select("label", "inputs", F.lit(weight).alias("weight"))
    model = estimator.setWeightCol("weight").fit(
        with_feature_vector(weighted.union(prior.coalesce(1)))
    )
    model.write().overwrite().save(path)
    return type(model).load(path)


def train_and_predict_probability(
    train_df: DataFrame, holdout_df: DataFrame, n_features: int, path: str
) -> DataFrame:
    """Train a logistic regression and predict each holdout row's positive-class ``probability``."""
    estimator = LogisticRegression(
        regParam=0.01, maxIter=25, tol=1e-4, probabilityCol="chances"
    )
    predictions = train_and_reload(estimator, train_df, n_features, path).transform(
        with_feature_vector(holdout_df)
    )
    passthrough_cols = [name for name in holdout_df.columns if name != "inputs"]
    return predictions.select(
        *passthrough_cols, vector_to_array("chances")[1].alias("probability")
    )


def report_area_under_roc(predictions: DataFrame, model_path: str) -> None:
    """Compute the ROC AUC of ``probability`` over the labelled rows and save it with the model."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(predictions.dropna(subset="label"))
    save_report(predictions.sparkSession, model_path, area_under_roc=auc)


def save_report(spark: SparkSession, output_dir: str, **metrics: float | None) -> None:
    """Save holdout metrics as JSON in the directory of the model or table they describe."""
    Location(spark, f"{output_dir}/{_REPORT_FILE}").write_text(json.dumps(metrics))
    log.info("On held-out data, %s has %s.", output_dir, metrics)


def read_report(spark: SparkSession, output_dir: str) -> dict[str, float | None]:
    """Read the metrics written by ``save_report``."""
    return json.loads(Location(spark, f"{output_dir}/{_REPORT_FILE}").read_text())
