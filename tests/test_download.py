"""Test downloads using local files and mocked HTTP responses."""

import hashlib
import io
import urllib.error

import pytest

from fundsieve.sources import download as downloads
from fundsieve.sources.tables import create_literal_df


class FakeResponse(io.BytesIO):
    """Fake HTTP response that declares a Content-Length of 10 bytes."""

    headers = {"Content-Length": "10"}


def test_failed_downloads_leave_no_file_and_do_not_abort_batch(spark, tmp_path):
    (tmp_path / "there.zip").write_bytes(b"any bytes")
    urls = [
        (tmp_path / "there.zip").as_uri(),
        (tmp_path / "gone.zip").as_uri(),
        "ftp://a.example/",
    ]
    rows = [(source_id, "../cda", "2025/01", url) for source_id, url in enumerate(urls)]
    plan_df = create_literal_df(
        spark, rows, "source_id bigint, dataset string, period string, url string"
    )
    succeeded, *failed = (
        downloads.download(plan_df, f"{tmp_path}/landing")
        .orderBy("source_id")
        .collect()
    )

    [file] = (tmp_path / "landing").iterdir()
    assert file.read_bytes() == b"any bytes" and succeeded.path.endswith(file.name)
    assert (succeeded.n_bytes, succeeded.sha256) == (
        9,
        hashlib.sha256(b"any bytes").hexdigest(),
    )
    assert [(row.failure, row.path) for row in failed] == [("http_error", None)] * 2


def not_found(url, timeout):
    raise urllib.error.HTTPError(url, 404, "Not Found", None, None)


@pytest.mark.parametrize(
    ("host", "timeout", "error"),
    [
        (not_found, 60, "404"),
        (lambda url, timeout: FakeResponse(b"short"), 60, "5 bytes early"),
        (lambda url, timeout: FakeResponse(b"0123456789"), -1, "Not finished"),
    ],
)
def test_download_fails_on_http_error_truncated_response_or_timeout(
    tmp_path, monkeypatch, host, timeout, error
):
    monkeypatch.setattr(downloads, "urlopen", host)
    result = downloads.download_file(
        "https://host.example/a.zip", f"file:{tmp_path}/a.zip", timeout
    )
    assert error in result.error and not list(tmp_path.iterdir())
