"""Forecast and score each fund's Sharpe ratio for the next month."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fundsieve.columns import FUND, PERIOD
from fundsieve.functions.dates import shift_month
from fundsieve.learning.models import (
    build_input_array,
    save_report,
    train_and_reload,
    with_feature_vector,
)
from fundsieve.manifest import ScoreSpec
from fundsieve.operators.joins import as_of_join
from fundsieve.operators.ordering import cumulative_frame
from fundsieve.operators.scores import add_scores
from fundsieve.plans.monthly import compute_monthly_features
from fundsieve.plans.quotes import QUOTE_MONTH
from fundsieve.portfolios.returns import monthly_sharpe
from fundsieve.scratch import materialize_with_metrics, new_scratch_path
from fundsieve.sources.catalog import load

PORTFOLIO_FEATURES = ("log_aum", "credito_share", "related_party_share")

# Sharpe ratios of about this magnitude are likely to be artefacts of a nearly flat price.
OUTLIER_SCALE = 100.0


def _fund_history_window() -> WindowSpec:
    return Window.partitionBy(FUND).orderBy(QUOTE_MONTH)


def _build_forecast_features(outlier_scale: float) -> list[Column | str]:
    """Build features from the fund's history through the current month and its latest portfolio."""
    sharpe = outlier_scale * F.asinh(F.col("sharpe") / outlier_scale)
    history_window = cumulative_frame(_fund_history_window())
    return [
        sharpe,
        F.avg(sharpe).over(_fund_history_window().rowsBetween(-2, 0)),
        F.sum(sharpe).over(history_window) / (F.count("*").over(history_window) + 1),
        F.avg(F.log("volatility")).over(history_window),
        F.isnull("log_aum").cast("int"),
        *PORTFOLIO_FEATURES,
    ]


def forecast_sharpe_ratios(
    performance_df: DataFrame,
    portfolios_df: DataFrame,
    last_training_month: str,
    model_path: str,
    outlier_scale: float = OUTLIER_SCALE,
) -> DataFrame:
    """Fit a ridge regression through ``last_training_month``, then predict and score later months.

    Outliers are not clipped. Beyond ``outlier_scale``, Sharpe features grow only logarithmically
    and extreme labels are down-weighted, so they cannot dominate the fit. The model report gives
    its RMSE alongside that of a baseline that always predicts the training mean.
    """
    month = F.col(QUOTE_MONTH)
    features = _build_forecast_features(outlier_scale)
    has_next_month = F.lead(month).over(_fund_history_window()) == shift_month(month, 1)
    target = F.when(
        has_next_month, F.lead("sharpe").over(_fund_history_window())
    ).alias("next_sharpe")
    monthly_portfolios_df = portfolios_df.withColumnRenamed(PERIOD, QUOTE_MONTH)
    joined_df = as_of_join(
        performance_df.dropna(subset="sharpe"),
        monthly_portfolios_df,
        [FUND],
        QUOTE_MONTH,
    )
    examples_df, label_metrics = materialize_with_metrics(
        joined_df.select(FUND, month, target, build_input_array(features)),
        mean=F.avg(F.when(month <= last_training_month, F.col("next_sharpe"))),
    )

    labelled_df = examples_df.dropna(subset="next_sharpe").withColumn(
        "label", F.col("next_sharpe")
    )
    training_df = labelled_df.where(month <= last_training_month)
    ridge = LinearRegression(
        regParam=0.05, solver="normal", predictionCol="predicted_sharpe"
    )
    sample_weight = 1 / (1 + F.pow(F.col("label") / outlier_scale, 2))
    model = train_and_reload(
        ridge, training_df, len(features), model_path, sample_weight
    )

    def compute_rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("next_sharpe") - prediction, 2)))

    forecasts_df, error_metrics = materialize_with_metrics(
        model.transform(
            with_feature_vector(examples_df.where(month > last_training_month))
        ).drop("features"),
        rmse=compute_rmse(F.col("predicted_sharpe")),
        rmse_of_training_mean=compute_rmse(F.lit(label_metrics["mean"])),
    )
    save_report(performance_df.sparkSession, model_path, **error_metrics)
    return add_scores(
        forecasts_df, [ScoreSpec("sharpe_score", "predicted_sharpe")], [QUOTE_MONTH]
    )


def forecast_sharpe(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    last_training_month: str = "202508",
) -> DataFrame:
    """Predict each fund's Sharpe ratio for the next month and convert it to a score."""
    portfolios_df = compute_monthly_features(
        load(spark, data_dir, "fund_holdings"), PORTFOLIO_FEATURES
    )
    performance_df = monthly_sharpe(spark, data_dir)
    model_path = output or new_scratch_path(spark, "sharpe_model")
    return forecast_sharpe_ratios(
        performance_df, portfolios_df, last_training_month, model_path
    )
