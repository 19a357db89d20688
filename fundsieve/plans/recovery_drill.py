"""A fault-injection drill showing that a failed run can resume from its persisted outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.manifest import save_manifest
from fundsieve.plans.full_run import RunFailedError, Stage, run_pipeline
from fundsieve.plans.recorded_feeds import (
    RECORDING_DATE,
    build_recorded_manifest_document,
)
from fundsieve.plans.stages import FEATURE_TABLE, RANK_TABLE, stage_path
from fundsieve.scratch import new_scratch_path
from fundsieve.sources.tables import create_literal_df, read_table, write_table

_LOG_SCHEMA = "attempt int, stage string, status string, n_rows bigint, n_ranked bigint"


def resume_stopped_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fail the pipeline while it writes scores, resume it, and return a log of both attempts."""
    folder = output or new_scratch_path(spark, "recovery_drill")
    manifest_path, output = f"{folder}/manifest.json", f"{folder}/output"
    save_manifest(spark, build_recorded_manifest_document(data_dir), manifest_path)

    def fail_during_write(stage: Stage) -> int:
        features = read_table(spark, stage_path(output, FEATURE_TABLE))
        error_expr = F.raise_error(
            "The recovery drill stops this stage on purpose."
        ).cast("double")
        return write_table(features.withColumn("size_score", error_expr), stage.output)

    try:
        initial_outcomes = run_pipeline(
            spark,
            manifest_path,
            output,
            RECORDING_DATE,
            replacements={"scores": fail_during_write},
        )
    except RunFailedError as error:
        initial_outcomes = error.outcomes
    resumed_outcomes = run_pipeline(spark, manifest_path, output, resume=True)

    ranked_df = read_table(spark, stage_path(output, RANK_TABLE))
    ranked_counts = {
        ("ranking", "done"): ranked_df.where(F.col("rank_conservative") > 0).count()
    }
    log_rows = [
        (attempt, *outcome, ranked_counts.get((outcome.stage, outcome.status)))
        for attempt, outcomes in enumerate(
            [initial_outcomes, resumed_outcomes], start=1
        )
        for outcome in outcomes
    ]
    return create_literal_df(spark, log_rows, _LOG_SCHEMA)
