"""Command-line interface for individual stages, the full pipeline and the built-in jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from fundsieve.jobs import ready_made_jobs
from fundsieve.manifest import load_manifest
from fundsieve.plans.full_run import RunFailedError, run_pipeline
from fundsieve.plans.ingest import ingest_manifest
from fundsieve.plans.stages import write_features, write_ranks, write_scores
from fundsieve.session import build_session
from fundsieve.sources.tables import STORAGE_FORMATS, write_table

log = logging.getLogger("fundsieve")

_STAGES = {
    "features": (write_features, "Build the feature table from a folder of datasets."),
    "scores": (write_scores, "Append standardised scores to a feature table."),
    "ranks": (write_ranks, "Append a score and a rank per profile to a scored table."),
}
_TABLE_HELP = "table to write: CSV if it ends in .csv, else Parquet"


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="fundsieve", description="Rank investment funds."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, description: str, output_help: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "--manifest", required=True, help="YAML or JSON manifest"
        )
        subparser.add_argument("--output", required=True, help=output_help)
        return subparser

    ingest = add_command(
        "ingest", "Fetch the archives and store their rows.", "folder of datasets"
    )
    for name, (_, description) in _STAGES.items():
        stage = add_command(name, description, _TABLE_HELP)
        stage.add_argument("--input", required=True, help="output of the stage before")
    run = add_command(
        "run", "Run all four stages.", "folder for the datasets and the three tables"
    )
    run.add_argument(
        "--resume", action="store_true", help="reuse the stages that are complete"
    )
    for subparser in (ingest, run):
        subparser.add_argument(
            "--reference-date", help="yyyy-MM-dd for all rows; default today"
        )
        subparser.add_argument("--storage", choices=STORAGE_FORMATS, default="parquet")

    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    job = subparsers.add_parser("job", help="Run a ready-made job on a data folder.")
    job.add_argument("name", choices=ready_made_jobs(), metavar="NAME")
    job.add_argument("--data", required=True, help="folder with the input tables")
    job.add_argument("--output", required=True, help=_TABLE_HELP)
    job.add_argument(
        "--keep", help="where a job that keeps tables or a model should put them"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in ready_made_jobs().items():
            print(f"{name}: {job.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        _run_command(build_session(), args)
    except (RunFailedError, ValueError, OSError, PySparkException) as error:
        log.error(
            "%s %s", error, error.__cause__ if isinstance(error, RunFailedError) else ""
        )
        return 1
    return 0


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.command == "job":
        job = ready_made_jobs()[args.name]
        options = (
            {"output": args.keep}
            if "output" in inspect.signature(job).parameters
            else {}
        )
        write_table(job(spark, args.data, **options), args.output)
    elif args.command == "run":
        options = {"storage": args.storage, "resume": args.resume}
        run_pipeline(spark, args.manifest, args.output, args.reference_date, **options)
    elif args.command == "ingest":
        manifest = load_manifest(spark, args.manifest)
        ingest_manifest(
            spark, manifest, args.output, args.reference_date, storage=args.storage
        )
    else:
        write_stage, _ = _STAGES[args.command]
        write_stage(spark, args.input, load_manifest(spark, args.manifest), args.output)
