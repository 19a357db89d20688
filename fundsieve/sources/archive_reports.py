"""Archive ingestion reports: load status, rejected records and header drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundsieve.columns import PERIOD
from fundsieve.scratch import new_scratch_path
from fundsieve.sources.archives import ArchiveAudit, audit_archives
from fundsieve.sources.catalog import load
from fundsieve.sources.feeds import ARCHIVE_KEY, plan_archives, recorded_archives
from fundsieve.sources.tables import write_and_reload
from fundsieve.sources.zipped_csv import RejectedRecord


def detect_header_changes(loaded_archives: DataFrame) -> DataFrame:
    """Return the columns added, removed or moved since each feed's previous loaded archive."""
    feed_window = Window.partitionBy("dataset", "source_id").orderBy(PERIOD)
    changed_archives = loaded_archives.withColumns(
        {
            "previous_period": F.lag(PERIOD).over(feed_window),
            "previous_header": F.lag("header").over(feed_window),
        }
    ).where(F.col("header") != F.col("previous_header"))

    old_position, new_position = (
        F.nullifzero(F.array_position(header_col, F.col("column_name"))).cast("int")
        for header_col in ("previous_header", "header")
    )
    change_type = F.when(old_position.isNull(), "added").when(
        new_position.isNull(), "removed"
    )
    return (
        changed_archives.withColumn(
            "column_name", F.explode(F.array_union("header", "previous_header"))
        )
        .where(~old_position.eqNullSafe(new_position))
        .select(
            *ARCHIVE_KEY,
            "column_name",
            "previous_period",
            change_type.otherwise("moved").alias("change"),
            old_position.alias("old_place"),
            new_position.alias("new_place"),
        )
    )


def _audit_recorded_archives(spark: SparkSession, data_dir: str) -> ArchiveAudit:
    plan = plan_archives(load(spark, data_dir, "fetch_sources"))
    return audit_archives(
        recorded_archives(plan, load(spark, data_dir, "archive_responses"))
    )


def archive_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each planned archive's load status, with row counts or the failure reason."""
    detail_cols = [
        "dataset",
        "status",
        "response_id",
        "member_name",
        "n_rows",
        "n_rejected",
    ]
    status = _audit_recorded_archives(spark, data_dir).members.select(
        *ARCHIVE_KEY, *detail_cols
    )
    return write_and_reload(status, output or new_scratch_path(spark, "archive_status"))


def rejected_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the malformed records dropped during ingestion, with their line and reason."""
    rejected = _audit_recorded_archives(spark, data_dir).rejected.select(
        *ARCHIVE_KEY, *RejectedRecord._fields
    )
    return write_and_reload(
        rejected, output or new_scratch_path(spark, "rejected_records")
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's header changes between months, which can silently drop features."""
    return detect_header_changes(_audit_recorded_archives(spark, data_dir).loaded)
