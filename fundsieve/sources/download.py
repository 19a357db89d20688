"""Download archives to a landing directory in parallel on the executors."""

import hashlib
import http.client
import logging
import posixpath
import time
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import urlsplit
from urllib.request import urlopen
from uuid import uuid4

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsieve.columns import PERIOD
from fundsieve.scratch import materialize_with_metrics
from fundsieve.sources.files import Location, task_filesystem

log = logging.getLogger(__name__)

TIMEOUT_SECONDS = 60

_ALLOWED_SCHEMES = ("file", "http", "https")
_CHUNK_BYTES = 1 << 20


class DownloadResult(NamedTuple):
    """The result of a download: file metadata on success, or an error message on failure."""

    path: str | None = None
    n_bytes: int | None = None
    sha256: str | None = None
    error: str | None = None


class _DownloadError(Exception):
    """A source-side failure. Landing directory errors fail the task instead, so Spark retries."""


def download(
    plan: DataFrame, landing_dir: str, timeout: float = TIMEOUT_SECONDS
) -> DataFrame:
    """Download each ``url`` in the plan once, without retries, and return the archives DataFrame.

    Successful downloads have a ``path``, ``n_bytes`` and ``sha256``. A failed download has an
    ``error``, leaves no file and does not affect the others. Files are moved to their final path
    only when complete, so tasks are safe to rerun.
    """
    spark = plan.sparkSession
    name_parts = [F.url_encode("dataset"), F.col("source_id"), F.url_encode(PERIOD)]
    filename = F.format_string("archive-%s-%d-%s.zip", *name_parts)
    target = F.concat(F.lit(Location(spark, landing_dir).qualified() + "/"), filename)

    @F.pandas_udf("path string, n_bytes bigint, sha256 string, error string")
    def download_udf(urls: pd.Series, targets: pd.Series) -> pd.DataFrame:
        results = [
            download_file(url, path, timeout) for url, path in zip(urls, targets)
        ]
        return pd.DataFrame(results, columns=DownloadResult._fields, dtype=object)

    downloads = plan.repartition(
        spark.sparkContext.defaultParallelism, "url"
    ).withColumn("outcome", download_udf.asNondeterministic()("url", target))
    failure = F.when(F.col("outcome.error").isNotNull(), "http_error")
    archives, metrics = materialize_with_metrics(
        downloads.select(*plan.columns, "outcome.*", failure.alias("failure")),
        n_failed=F.count("error"),
        example=F.min("error"),
    )
    if metrics["n_failed"]:
        log.warning(
            "%(n_failed)d downloads failed, one of them with: %(example)s", metrics
        )
    return archives


def download_file(url: str, target: str, timeout: float) -> DownloadResult:
    """Stream a URL to a fully qualified path, timing out after ``timeout`` seconds."""
    filesystem, path = task_filesystem(target)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/_download-{uuid4().hex}"
    digest, n_bytes = hashlib.sha256(), 0
    filesystem.create_dir(parent_dir)
    try:
        with filesystem.open_output_stream(temp_path) as file:
            for chunk in _iter_chunks(url, timeout):
                file.write(chunk)
                digest.update(chunk)
                n_bytes += len(chunk)
    except _DownloadError as error:
        filesystem.delete_file(temp_path)
        return DownloadResult(error=str(error))
    filesystem.move(temp_path, path)
    return DownloadResult(target, n_bytes, digest.hexdigest())


def _iter_chunks(url: str, timeout: float) -> Iterator[bytes]:
    deadline = time.monotonic() + timeout
    try:
        if urlsplit(url).scheme not in _ALLOWED_SCHEMES:
            raise _DownloadError(
                f"Only {', '.join(_ALLOWED_SCHEMES)} URLs are supported."
            )
        with urlopen(url, timeout=timeout) as response:
            remaining_bytes = int(response.headers.get("Content-Length") or 0)
            while chunk := response.read1(_CHUNK_BYTES):
                if time.monotonic() > deadline:
                    raise _DownloadError(f"Not finished after {timeout} seconds.")
                remaining_bytes -= len(chunk)
                yield chunk
    except (OSError, ValueError, http.client.HTTPException) as error:
        raise _DownloadError(f"{type(error).__name__}: {error}") from error
    if remaining_bytes > 0:
        raise _DownloadError(f"The answer ended {remaining_bytes} bytes early.")
