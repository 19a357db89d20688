"""Predefined ingest jobs that use the feeds and recorded responses in a data folder."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundsieve.columns import FUND, MARKET_VALUE, PERIOD, REFERENCE_DATE
from fundsieve.functions.arithmetic import exact_sum, or_zero
from fundsieve.functions.names import quoted_col
from fundsieve.functions.parsing import parse_number
from fundsieve.manifest import Manifest
from fundsieve.operators.reshape import melt
from fundsieve.plans.ingest import StoredDataset, ingest, ingest_manifest
from fundsieve.scratch import new_scratch_path
from fundsieve.sources.archives import MEMBER_KEY
from fundsieve.sources.catalog import load, table_path
from fundsieve.sources.datasets import dataset_path, union_by_name
from fundsieve.sources.feeds import ARCHIVE_KEY, plan_archives, recorded_archives
from fundsieve.sources.partitioned import PartitionedTable
from fundsieve.sources.tables import create_literal_df
from fundsieve.standard import HOLDINGS, HOLDINGS_HEADER, STANDARD_DOCUMENT

# Fetch date of the latest recorded responses.
RECORDING_DATE = "2026-01-12"

_EXPECTED_COLUMNS = {HOLDINGS: HOLDINGS_HEADER}
_COMPLETENESS_SCHEMA = (
    "dataset string, period string, column_name string,"
    " n_rows bigint, n_filled bigint, n_chars bigint"
)


def build_recorded_manifest_document(data_dir: str) -> dict:
    """Build a standard-model manifest document that reads the data folder's recorded responses."""
    ingest_config = {
        "feeds_table": table_path(data_dir, "fetch_sources"),
        "responses_table": table_path(data_dir, "archive_responses"),
        "columns": _EXPECTED_COLUMNS,
    }
    return {"ingest": ingest_config, **STANDARD_DOCUMENT}


def plan_holdings_archives(feeds: DataFrame) -> DataFrame:
    """Return the archives to fetch for the holdings dataset."""
    return plan_archives(feeds.where(F.col("dataset") == HOLDINGS))


def compute_column_completeness(dataset: StoredDataset) -> DataFrame:
    """Count a stored dataset's rows, non-null values and characters per period and header column."""
    aliases = {
        header: f"_fill_{index}" for index, header in enumerate(dataset.header_columns)
    }
    agg_exprs = [
        F.struct(
            F.count(quoted_col(column)).alias("n_filled"),
            or_zero(F.sum(F.length(quoted_col(column)))).alias("n_chars"),
        ).alias(aliases[header])
        for header, column in dataset.header_columns.items()
    ]
    period_stats = (
        dataset.table.read()
        .groupBy(PERIOD)
        .agg(F.count("*").alias("n_rows"), *agg_exprs)
    )
    measures = {header: F.col(alias) for header, alias in aliases.items()}
    melted_df = melt(period_stats, [PERIOD, "n_rows"], measures, "column_name", "fill")
    return melted_df.select(PERIOD, "column_name", "n_rows", "fill.*")


def _read_stored_holdings(
    spark: SparkSession, output: str, *extra_fields: str
) -> DataFrame:
    """Read the standard holdings columns with lowercase names; empty if nothing is stored."""
    string_fields = [
        f"{name.lower()} string" for name in (PERIOD, REFERENCE_DATE, *HOLDINGS_HEADER)
    ]
    schema = StructType.fromDDL(
        ", ".join(["source_id bigint", *string_fields, *extra_fields])
    )
    return PartitionedTable(spark, dataset_path(output, HOLDINGS), schema=schema).read()


def ingest_holdings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    reference_date: str | None = RECORDING_DATE,
) -> DataFrame:
    """Ingest the monthly holdings archives and return the stored rows."""
    output = output or new_scratch_path(spark, "raw")
    manifest = Manifest.from_document(build_recorded_manifest_document(data_dir))
    ingest_manifest(spark, manifest, output, reference_date, datasets=[HOLDINGS])
    return _read_stored_holdings(spark, output)


def ingest_all_datasets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    reference_date: str | None = RECORDING_DATE,
) -> DataFrame:
    """Ingest every dataset with the columns from its headers, and report column completeness."""
    manifest = Manifest.from_document(build_recorded_manifest_document(data_dir))
    schemaless_manifest = replace(manifest, ingest=replace(manifest.ingest, columns={}))
    output = output or new_scratch_path(spark, "raw")
    result = ingest_manifest(spark, schemaless_manifest, output, reference_date)
    completeness_dfs = [
        compute_column_completeness(dataset).withColumn("dataset", F.lit(name))
        for name, dataset in result.datasets.items()
    ]
    return union_by_name(
        [create_literal_df(spark, [], _COMPLETENESS_SCHEMA), *completeness_dfs]
    )


def ingest_every_member(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pattern: str = "*.csv",
) -> DataFrame:
    """Ingest all matching members of each holdings archive and return per-member statistics.

    The default ingest skips the members where ``is_first`` is false.
    """
    output = output or new_scratch_path(spark, "raw")
    plan = plan_holdings_archives(load(spark, data_dir, "fetch_sources"))
    single_listing_plan = plan.withColumn("n_listings", F.lit(1))
    fetch = partial(
        recorded_archives, responses=load(spark, data_dir, "archive_responses")
    )
    result = ingest(
        single_listing_plan,
        output,
        RECORDING_DATE,
        fetch=fetch,
        expected=_EXPECTED_COLUMNS,
        members=pattern,
    )
    join_keys = [*ARCHIVE_KEY, "member_no"]
    member_stats = (
        _read_stored_holdings(spark, output, "member_no int")
        .groupBy(*join_keys)
        .agg(
            F.count_distinct(FUND).alias("n_funds"),
            exact_sum(parse_number(MARKET_VALUE)).alias("total_posicao"),
        )
    )
    return result.audit.loaded.join(member_stats, join_keys, "left").select(
        *ARCHIVE_KEY,
        *MEMBER_KEY,
        "is_first",
        "n_rows",
        or_zero("n_funds").alias("n_funds"),
        or_zero("total_posicao").alias("total_posicao"),
    )


def backfill_periods(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: str = "202504",
    first_fetched_on: str = "2026-01-09",
) -> DataFrame:
    """Ingest each archive as first published, then backfill the periods from ``since`` onward.

    Returns row counts and totals per feed and period, with the reference date of the run that
    wrote them.
    """
    output = output or new_scratch_path(spark, "raw")
    plan = plan_holdings_archives(load(spark, data_dir, "fetch_sources"))
    fetch_latest = partial(
        recorded_archives, responses=load(spark, data_dir, "archive_responses")
    )
    run_ingest = partial(ingest, output=output, expected=_EXPECTED_COLUMNS)
    run_ingest(
        plan,
        reference_date=first_fetched_on,
        fetch=partial(fetch_latest, choose=F.min_by),
    )
    run_ingest(
        plan.where(F.col(PERIOD) >= since),
        reference_date=RECORDING_DATE,
        fetch=fetch_latest,
    )
    return (
        _read_stored_holdings(spark, output)
        .groupBy(*ARCHIVE_KEY, REFERENCE_DATE)
        .agg(
            F.count("*").alias("n_rows"),
            exact_sum(parse_number(MARKET_VALUE)).alias("total_posicao"),
        )
    )
