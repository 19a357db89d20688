"""Ingestion: fetch and decode each feed's archives, and write the rows partitioned by period."""

import datetime
import json
import logging
import zlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.columns import REFERENCE_DATE
from fundsieve.manifest import Manifest
from fundsieve.operators.reshape import filter_non_null
from fundsieve.scratch import scratch_scope
from fundsieve.sources.archives import (
    MEMBER_KEY,
    ArchiveAudit,
    decode_archives,
    unpack_records,
)
from fundsieve.sources.datasets import dataset_path, union_by_name
from fundsieve.sources.download import download
from fundsieve.sources.feeds import (
    ARCHIVE_KEY,
    load_feeds,
    plan_archives,
    recorded_archives,
)
from fundsieve.sources.files import Location
from fundsieve.sources.partitioned import PartitionedTable, get_partition_values
from fundsieve.sources.tables import write_and_reload
from fundsieve.sources.zipped_csv import LOADED

log = logging.getLogger(__name__)

# Takes a DataFrame of planned archives and returns a DataFrame of fetched archives.
Fetcher = Callable[[DataFrame], DataFrame]

_METADATA_COLUMNS = (*ARCHIVE_KEY, *MEMBER_KEY, REFERENCE_DATE, "n_listings")


@dataclass(frozen=True)
class StoredDataset:
    """A dataset's table and the stored column name for each header name seen in this run."""

    table: PartitionedTable
    header_columns: Mapping[str, str]


@dataclass(frozen=True)
class IngestResult:
    """The datasets that an ingest run wrote rows to, and its persisted audit reports."""

    datasets: Mapping[str, StoredDataset]
    audit: ArchiveAudit


def resolve_reference_date(reference_date: str | None) -> str:
    """Validate and return the given ISO date, defaulting to today."""
    day = (
        datetime.date.fromisoformat(reference_date)
        if reference_date
        else datetime.date.today()
    )
    return day.isoformat()


def ingest_manifest(
    spark: SparkSession,
    manifest: Manifest,
    output: str,
    reference_date: str | None = None,
    *,
    datasets: Sequence[str] | None = None,
    members: str | None = None,
    storage: str = "parquet",
) -> IngestResult:
    """Run ``ingest`` on a manifest's feeds, optionally limited to the given ``datasets``."""
    spec, fetch = manifest.ingest, None
    if spec.responses_table:
        fetch = partial(
            recorded_archives, responses=spark.read.parquet(spec.responses_table)
        )
    plan = plan_archives(load_feeds(spark, spec))
    if datasets is not None:
        plan = plan.where(F.col("dataset").isin(list(datasets)))
    options = {"expected": spec.columns, "members": members, "storage": storage}
    return ingest(plan, output, reference_date, fetch=fetch, **options)


def ingest(
    plan: DataFrame,
    output: str,
    reference_date: str | None = None,
    *,
    fetch: Fetcher | None = None,
    expected: Mapping[str, Sequence[str]] | None = None,
    members: str | None = None,
    storage: str = "parquet",
) -> IngestResult:
    """Write the planned archives' records as strings, in one folder per dataset under ``output``.

    The schema is the union of the header columns and the ``expected`` columns. New records replace
    all existing rows for their feed and period, so reruns are idempotent. A failed or empty archive
    is skipped and its existing rows are kept. Skipped archives and rejected records are reported
    under ``_reports``. ``members`` is a glob selecting the archive members to read; by default only
    the first CSV is read. Without ``fetch``, archives are downloaded into ``_landing``. If a
    downloaded file cannot be read, the run fails before modifying any dataset.
    """
    spark = plan.sparkSession
    resolved_date = resolve_reference_date(reference_date)
    with scratch_scope(spark):
        archives = fetch(plan) if fetch else download(plan, f"{output}/_landing")
        audit, record_batches = decode_archives(archives, members)
        audit = _write_audit_reports(audit, f"{output}/_reports/{resolved_date}")
        stored_datasets = {}
        for dataset, header in _summarise_audit(audit).items():
            path = dataset_path(output, dataset)
            table = PartitionedTable(spark, path, storage=storage, rebalance=False)
            column_mapping = _register_columns(
                table, [*(expected or {}).get(dataset, ()), *header]
            )
            dataset_filter = F.col("dataset") == dataset
            records = _extract_listed_records(
                record_batches.where(dataset_filter), column_mapping, members
            )
            refreshed_archives = audit.loaded.where(
                dataset_filter & (F.col("n_rows") > 0)
            )
            _replace_archive_records(
                table,
                records.withColumn(REFERENCE_DATE, F.lit(resolved_date)),
                refreshed_archives,
            )
            stored_datasets[dataset] = StoredDataset(table, column_mapping)
    return IngestResult(stored_datasets, audit)


def _register_columns(table: PartitionedTable, header: Sequence[str]) -> dict[str, str]:
    """Resolve column names and record them in a sidecar file to avoid reading the data files."""
    columns_file = Location(table.spark, f"{table.path}/_columns.json")
    if columns_file.exists() and (columns_json := columns_file.read_text()):
        existing_columns = json.loads(columns_json)
    else:
        existing_columns = table.read().columns if table.exists() else []
    column_mapping = _resolve_column_names(header, existing_columns)
    columns_file.write_text(
        json.dumps(list(dict.fromkeys([*existing_columns, *column_mapping.values()])))
    )
    return column_mapping


def _extract_listed_records(
    record_batches: DataFrame, column_mapping: Mapping[str, str], members: str | None
) -> DataFrame:
    """Unpack the archives' records, emitting each once per listing of its period."""
    fields = {column: header for header, column in column_mapping.items()}
    records = unpack_records(record_batches, [*ARCHIVE_KEY, "n_listings"], fields)
    listing_index = F.explode(F.sequence(F.lit(1), "n_listings"))
    columns_to_drop = ["n_listings", *(() if members else MEMBER_KEY)]
    return records.withColumn("n_listings", listing_index).drop(*columns_to_drop)


def _replace_archive_records(
    table: PartitionedTable, records: DataFrame, refreshed_archives: DataFrame
) -> None:
    """Replace the existing rows of ``refreshed_archives`` with ``records``.

    Rows written by other tools have no feed ID, so any new archive for their period replaces them.
    """

    def merge_records(existing_df: DataFrame) -> DataFrame:
        aligned_df = filter_non_null(
            union_by_name([records.limit(0), existing_df]), *ARCHIVE_KEY
        )
        typed_df = aligned_df.withColumn("source_id", F.col("source_id").cast("long"))
        return union_by_name(
            [records, typed_df.join(refreshed_archives, ARCHIVE_KEY, "anti")]
        )

    table.recover()
    if table.exists():
        table.rewrite(get_partition_values(refreshed_archives), merge_records)
    else:
        table.replace_partitions(records)


def _write_audit_reports(audit: ArchiveAudit, folder: str) -> ArchiveAudit:
    return ArchiveAudit(
        write_and_reload(audit.members, f"{folder}/archive_status"),
        write_and_reload(audit.rejected, f"{folder}/rejected_records"),
    )


def _summarise_audit(audit: ArchiveAudit) -> dict[str, list[str]]:
    """Log skipped archives and rejected records, and return each non-empty dataset's header."""
    status_summary = audit.members.groupBy("dataset", "status").agg(
        F.count("*").alias("n_archives"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_rejected").alias("n_rejected"),
        F.array_distinct(F.flatten(F.sort_array(F.collect_set("header")))).alias(
            "header"
        ),
    )
    headers, planned_datasets = {}, set()
    for row in status_summary.collect():
        planned_datasets.add(row.dataset)
        if row.status != LOADED:
            log.warning(
                "%s: skipped %d as %s.", row.dataset, row.n_archives, row.status
            )
        if row.n_rejected:
            log.warning(
                "%s: dropped %d malformed records.", row.dataset, row.n_rejected
            )
        if row.n_rows:
            headers[row.dataset] = row.header
    for dataset in sorted(planned_datasets - headers.keys()):
        log.warning("%s: no archive gave any rows, so nothing is stored.", dataset)
    return dict(sorted(headers.items()))


def _resolve_column_names(
    header: Iterable[str], existing_columns: Sequence[str]
) -> dict[str, str]:
    """Map each header name to a column name, appending a hash suffix on a name collision.

    Spark cannot write column names that are empty or differ only in case.
    """
    canonical_names = {name.lower(): name for name in existing_columns} | dict.fromkeys(
        ["", *_METADATA_COLUMNS]
    )
    return {
        name: (
            name
            if canonical_names.setdefault(name.lower(), name) == name
            else f"{name}_{zlib.crc32(name.encode()):08x}"
        )
        for name in header
    }
