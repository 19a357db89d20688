"""CLI for the corpus jobs: ``python -m fundsieve.llm JOB --data DIR --output TABLE``."""

import argparse
from collections.abc import Sequence

from fundsieve.llm import reports
from fundsieve.llm.tables import read_corpus_table
from fundsieve.scratch import scratch_scope
from fundsieve.session import build_session
from fundsieve.sources.tables import write_table

_JOBS = (
    reports.page_texts,
    reports.url_verdicts,
    reports.document_languages,
    reports.document_quality,
    reports.exact_duplicates,
    reports.near_duplicates,
    reports.document_secrets,
    reports.token_round_trip,
    reports.packed_pieces,
    reports.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its output table."""
    parser = argparse.ArgumentParser(
        prog="fundsieve.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True)
    for job in _JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        job_parser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        job_parser.add_argument("--output", required=True, help="table to write")
        job_parser.set_defaults(job=job)
        if job is reports.url_verdicts:
            job_parser.add_argument(
                "--blocklist", required=True, help="files with a URL per line"
            )
    args = parser.parse_args(argv)

    spark = build_session()
    with scratch_scope(spark):
        if args.job is reports.url_verdicts:
            blocklist_df = spark.read.text(args.blocklist).toDF("url")
            result_df = args.job(
                read_corpus_table(spark, args.data, "pages"), blocklist_df
            )
        else:
            result_df = args.job(spark, args.data)
        write_table(result_df, args.output)


if __name__ == "__main__":
    main()
