"""Tests for storage failures when ingesting landed files, using synthetic feeds."""

import io
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fundsieve.plans.ingest import ingest
from fundsieve.sources import archives, zipped_csv
from fundsieve.sources.files import task_filesystem
from fundsieve.sources.tables import create_literal_df
from tests.builders import make_zip
from tests.compare import assert_rows_equal


def test_read_error_fails_run_and_preserves_stored_rows(spark, tmp_path, monkeypatch):
    plan_rows = []
    zip_bytes = make_zip({"a.csv": "ID\n1\n2\n"})
    for source_id in (1, 2):
        (tmp_path / f"{source_id}.zip").write_bytes(zip_bytes)
        plan_rows.append(
            (source_id, "cda", "202501", (tmp_path / f"{source_id}.zip").as_uri(), 1)
        )
    schema = (
        "source_id bigint, dataset string, period string, url string, n_listings int"
    )
    plan_df = create_literal_df(spark, plan_rows, schema)
    first_run = ingest(plan_df, f"{tmp_path}/out", "2026-01-01")

    def make_failing_filesystem(path: str):
        class UnreadableStream(io.BytesIO):
            def read(self, size=None):
                raise OSError("The store timed out.")

        failing_fs = SimpleNamespace(
            open_input_file=lambda _: UnreadableStream(zip_bytes)
        )
        return failing_fs, task_filesystem(path)[1]

    monkeypatch.setattr(archives, "task_filesystem", make_failing_filesystem)
    with pytest.raises((PySparkException, Py4JJavaError), match="The store timed out"):
        ingest(plan_df, f"{tmp_path}/out", "2026-01-02")
    stored_counts_df = (
        first_run.datasets["cda"].table.read().groupBy("source_id").count()
    )
    assert_rows_equal(stored_counts_df, [(1, 2), (2, 2)])
    assert_rows_equal(
        stored_counts_df, first_run.audit.loaded.select("source_id", "n_rows")
    )


@pytest.mark.parametrize("held_bytes", [0, 100])
def test_corrupt_zip_member_yields_no_rows_whether_buffered_or_streamed(
    monkeypatch, held_bytes
):
    monkeypatch.setattr(zipped_csv, "_HELD_BYTES", held_bytes)
    valid_zip = make_zip({"a.csv": "ID\nfirst\nlast\n"})
    outcomes = [
        (member.status, list(member.records))
        for zip_bytes in (valid_zip, valid_zip.replace(b"last", b"lost"))
        for member in zipped_csv.read_members(io.BytesIO(zip_bytes), None)
    ]
    assert outcomes == [("loaded", [["first"], ["last"]]), ("bad_zip", [])]
