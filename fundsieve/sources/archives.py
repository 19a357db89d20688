"""Decode a DataFrame of archives on the executors.

Each member is parsed once. A single pass materializes its status, header, rejected records and
valid records, so the audit always matches the loaded data. Valid records are stored as positional
arrays and mapped to column names later, once all headers are known.
"""

import io
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundsieve.scratch import materialize
from fundsieve.sources.files import task_filesystem
from fundsieve.sources.zipped_csv import (
    LOADED,
    ArchiveMember,
    RejectedRecord,
    read_members,
)

# Field values that the feeds use to represent null.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

MEMBER_KEY = ("member_no", "member_name")

# Store records in small bundles to avoid repeating the source columns and header for each record.
_RECORDS_PER_BUNDLE = 32
_FINDINGS_PER_BATCH = 256
_CONTENT_COLUMNS = ("failure", "body", "path")
_FINDING_SCHEMA = (
    "member_no int, member_name string,"
    " summary struct<status string, is_first boolean, header array<string>,"
    " n_rows bigint, n_rejected bigint>,"
    " rejection struct<line_no bigint, reason string, n_lines bigint, first_line string>,"
    " bundle struct<header array<string>, records array<array<string>>>"
)


@dataclass(frozen=True)
class ArchiveAudit:
    """Audit results for a set of archives. Both DataFrames retain the archive metadata columns.

    ``members`` has one row per selected member, or per archive if none was selected. Each row has
    a ``status`` and, for loaded members, the position, name, ``header``, ``n_rows`` and
    ``n_rejected``. ``rejected`` has one row per malformed record.
    """

    members: DataFrame
    rejected: DataFrame

    @property
    def loaded(self) -> DataFrame:
        """The members that have a header, including those with no records."""
        return self.members.where(F.col("status") == LOADED)


def audit_archives(archives: DataFrame, pattern: str | None = None) -> ArchiveAudit:
    """Audit the members matching the glob ``pattern``, or only the first CSV by default."""
    return decode_archives(archives, pattern, keep_records=False)[0]


def decode_archives(
    archives: DataFrame, pattern: str | None = None, keep_records: bool = True
) -> tuple[ArchiveAudit, DataFrame]:
    """Return the audit and the record bundles for ``unpack_records``, computed in one pass."""
    passthrough_cols = [
        name for name in archives.columns if name not in _CONTENT_COLUMNS
    ]
    findings = materialize(
        _scan_archives(archives, passthrough_cols, pattern, keep_records)
    )
    members, rejected, bundles = (
        findings.where(F.isnotnull(struct_col)).select(
            *passthrough_cols, *MEMBER_KEY, f"{struct_col}.*"
        )
        for struct_col in ("summary", "rejection", "bundle")
    )
    return ArchiveAudit(members, rejected), bundles


def unpack_records(
    bundles: DataFrame, passthrough_cols: Sequence[str], fields: Mapping[str, str]
) -> DataFrame:
    """Explode bundles into one row per record with ``passthrough_cols``, member key and ``fields``.

    ``fields`` maps each output column to its exact header name. Values are untrimmed strings. A
    value is null if the header lacks the name, the record is too short or it is a null marker.
    """
    field_indices = F.array(
        *(F.array_position("header", name) - 1 for name in fields.values())
    )
    source_cols = [*passthrough_cols, *MEMBER_KEY]
    null_markers_sql = ", ".join(map(repr, NULL_MARKERS))

    def extract_field(index: int) -> Column:
        value_sql = f"get(_record, _places[{index}])"
        return F.expr(f"if({value_sql} IN ({null_markers_sql}), NULL, {value_sql})")

    return (
        bundles.withColumn("_places", field_indices.cast("array<int>"))
        .withColumn("_record", F.explode("records"))
        .select(
            *source_cols,
            *(extract_field(index).alias(name) for index, name in enumerate(fields)),
        )
    )


def _iter_member_findings(member: ArchiveMember, keep_records: bool) -> Iterator[tuple]:
    """Yield ``(summary, rejection, bundle)`` tuples, each with exactly one element set."""
    n_rows = n_rejected = 0
    for chunk in batched(member.records, _RECORDS_PER_BUNDLE):
        valid_records = [
            record for record in chunk if not isinstance(record, RejectedRecord)
        ]
        if len(valid_records) < len(chunk):
            yield from (
                (None, record, None)
                for record in chunk
                if isinstance(record, RejectedRecord)
            )
        if valid_records and keep_records:
            yield None, None, (member.header, valid_records)
        n_rows = n_rows + len(valid_records)
        n_rejected = n_rejected + len(chunk) - len(valid_records)
    counts = (n_rows, n_rejected) if member.status == LOADED else (None, None)
    yield (member.status, member.is_first, member.header, *counts), None, None


def _scan_archives(
    archives: DataFrame,
    passthrough_cols: Sequence[str],
    pattern: str | None,
    keep_records: bool,
) -> DataFrame:
    """Return each selected member's findings, preceded by the passthrough and member columns."""
    passthrough_fields = [archives.schema[name] for name in passthrough_cols]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(_FINDING_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_rows() -> Iterator[tuple]:
            for batch in batches:
                for index in range(batch.num_rows):
                    [archive] = batch.slice(index, 1).to_pylist()
                    for member in _iter_archive_members(archive, pattern):
                        source_values = (
                            *map(archive.get, passthrough_cols),
                            member.member_no,
                            member.member_name,
                        )
                        yield from (
                            source_values + row
                            for row in _iter_member_findings(member, keep_records)
                        )

        for chunk in batched(iter_rows(), _FINDINGS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return _repartition_archives(archives, passthrough_cols).mapInArrow(
        decode_partition, schema
    )


def _repartition_archives(archives: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition archives by count, since Spark would size tasks from tiny or compressed rows."""
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    return archives.repartition(max(parallelism, len(archives.inputFiles())), *keys)


def _iter_archive_members(
    archive: Mapping, pattern: str | None
) -> Iterator[ArchiveMember]:
    if archive["failure"]:
        yield ArchiveMember(archive["failure"])
    elif "body" in archive:
        yield from read_members(io.BytesIO(archive["body"]), pattern)
    else:
        filesystem, path = task_filesystem(archive["path"])
        with filesystem.open_input_file(path) as file:
            yield from read_members(file, pattern)
