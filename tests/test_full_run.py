"""End-to-end pipeline and CLI tests, using archives downloaded from local file URLs."""

import datetime
import json

import pytest

from fundsieve.cli import main
from fundsieve.manifest import ManifestError, load_manifest
from fundsieve.plans.full_run import RunFailedError, run_pipeline
from fundsieve.plans.ingest import ingest_manifest
from fundsieve.plans.stages import RANK_TABLE, stage_path
from fundsieve.sources.catalog import load
from fundsieve.sources.tables import read_table
from fundsieve.standard import HOLDINGS_HEADER, STANDARD_DOCUMENT
from tests.builders import get_data_file_mtimes, make_zip
from tests.compare import assert_rows_equal

EXPECTED_RANKS = [("001", 3), ("002", 2), ("003", 1)]


def write_source_archive(directory, period: str, sizes=(1, 2, 3)) -> None:
    records = [f"00{n};Fundo É;2025-01-31;{n}000;CRI;N;10;A;text;E" for n in sizes]
    csv_text = "\n".join([";".join(HOLDINGS_HEADER), *records, "too;many" + ";" * 10])
    (directory / f"cda_{period}.zip").write_bytes(make_zip({"data.csv": csv_text}))


def read_ranks(spark, path: str):
    return read_table(spark, path).select("cnpj_fundo_classe", "rank_balanced")


@pytest.fixture
def manifest(tmp_path):
    """Write a manifest listing three months; ``cda`` has archives for two, ``cotas`` for none."""
    for period in ("202501", "202502"):
        write_source_archive(tmp_path, period)
    feed = {
        "base_url": f"{tmp_path.as_uri()}/",
        "periods": ["202501", "202502", "202503"],
    }
    fetch_config = {
        n: {**feed, "filename_template": f"{n}_{{period}}.zip"}
        for n in ("cda", "cotas")
    }
    path = tmp_path / "manifest.json"
    path.write_text(json.dumps({"fetch": fetch_config, **STANDARD_DOCUMENT}))
    return path


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def test_ingest_logs_skipped_input_and_preserves_periods_that_fail_to_refetch(
    spark, tmp_path, manifest, output, caplog
):
    parsed_manifest = load_manifest(spark, str(manifest))
    ingest_manifest(spark, parsed_manifest, str(output), "2026-01-09")
    assert (
        "skipped 1 as http_error" in caplog.text
        and "dropped 2 malformed" in caplog.text
    )
    assert "cotas: no archive" in caplog.text and not (output / "cotas").exists()

    write_source_archive(tmp_path, "202501", sizes=[7])
    (tmp_path / "cda_202502.zip").write_text("<html>")
    second_run = ingest_manifest(spark, parsed_manifest, str(output))
    assert_rows_equal(
        second_run.datasets["cda"]
        .table.read()
        .groupBy("period", "reference_date")
        .count(),
        [("202501", datetime.date.today().isoformat(), 1), ("202502", "2026-01-09", 3)],
    )


def test_large_archive_overwrites_externally_written_partition(
    spark, tmp_path, manifest, output
):
    for period in ("202412", "202501"):
        (output / f"cda/period={period}").mkdir(parents=True)
        (output / f"cda/period={period}/data.csv").write_text(
            f"CD_ATIVO,period\nold,{period}\n"
        )
    write_source_archive(tmp_path, "202501", sizes=range(10_000))
    ingested = ingest_manifest(spark, load_manifest(spark, str(manifest)), str(output))
    assert_rows_equal(
        ingested.datasets["cda"].table.read().groupBy("period", "CD_ATIVO").count(),
        [("202412", "old", 1), ("202501", "A", 10_000), ("202502", "A", 3)],
    )


@pytest.mark.parametrize("storage", ["parquet", "csv"])
def test_pipeline_is_idempotent(spark, manifest, output, storage):
    for _ in range(2):
        outcomes = run_pipeline(
            spark, str(manifest), str(output), "2026-01-12", storage=storage
        )
        assert [outcome.n_rows for outcome in outcomes if outcome.status == "done"] == [
            6,
            3,
            3,
            3,
        ]
        assert_rows_equal(
            read_ranks(spark, stage_path(str(output), RANK_TABLE, storage)),
            EXPECTED_RANKS,
        )


def test_resume_reruns_only_incomplete_or_changed_stages(
    spark, tmp_path, manifest, output
):
    def run_and_get_statuses(**options):
        return [
            outcome.status
            for outcome in run_pipeline(spark, str(manifest), str(output), **options)
        ]

    with pytest.raises(RunFailedError) as exc_info:
        run_and_get_statuses(
            reference_date="2026-01-12", replacements={"scores": lambda stage: 1 / 0}
        )
    assert [outcome.status for outcome in exc_info.value.outcomes] == [
        "done",
        "done",
        "failed",
        "not_run",
    ]

    write_source_archive(tmp_path, "202501", sizes=[7])
    mtimes_before = get_data_file_mtimes(output)
    assert run_and_get_statuses(resume=True) == ["reused", "reused", "done", "done"]
    assert mtimes_before.items() <= get_data_file_mtimes(output).items()
    assert_rows_equal(
        read_ranks(spark, stage_path(str(output), RANK_TABLE)), EXPECTED_RANKS
    )

    manifest.write_text(
        json.dumps(json.loads(manifest.read_text()) | {"profile": {"new": {}}})
    )
    assert run_and_get_statuses(resume=True) == ["reused", "reused", "reused", "done"]


def test_invalid_manifest_fails_before_any_write(spark, manifest, output):
    manifest.write_text(json.dumps(json.loads(manifest.read_text()) | {"profile": {}}))
    for path in (manifest, manifest.with_name("absent.json")):
        with pytest.raises(ManifestError):
            run_pipeline(spark, str(path), str(output))
    assert not output.exists()


def test_cli_runs_individual_stages(spark, manifest, output):
    def run_command(name, target, source=None):
        args = [name, "--manifest", str(manifest), "--output", f"{output}/{target}"]
        return main([*args, *(["--input", f"{output}/{source}"] if source else [])])

    assert run_command("features", "features.csv", "data") == 1
    assert run_command("ingest", "data") == 0
    assert run_command("features", "data/cda", "data") == 1
    assert run_command("features", "features.csv", "data") == 0
    assert run_command("scores", "scores", "features.csv") == 0
    assert run_command("ranks", "ranks", "scores") == 0
    assert_rows_equal(read_ranks(spark, f"{output}/ranks"), EXPECTED_RANKS)


def test_cli_lists_and_runs_jobs(spark, small_dir, output, capsys):
    assert main(["jobs"]) == 0
    assert "period_inventory: The periods" in capsys.readouterr().out
    path_args = [
        "--data",
        small_dir,
        "--output",
        f"{output}/result",
        "--keep",
        f"{output}/kept",
    ]
    assert main(["job", "typed_holdings", *path_args]) == 0
    n_result, n_typed, n_quarantined = (
        read_table(spark, f"{output}/{table}").count()
        for table in ("result", "kept/typed", "kept/quarantine")
    )
    assert (
        n_result
        == n_typed
        == load(spark, small_dir, "fund_holdings").count() - n_quarantined
    )
