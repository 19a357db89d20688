"""Test the archive jobs against reference results read directly from the recorded archives."""

from collections import defaultdict
from itertools import pairwise

import pytest

from fundsieve.plans import recorded_feeds
from fundsieve.plans.full_run import archives_to_rankings
from fundsieve.plans.recovery_drill import resume_stopped_run
from fundsieve.plans.standard_run import run_on_holdings
from fundsieve.sources.archive_reports import (
    archive_status,
    header_drift,
    rejected_records,
)
from fundsieve.standard import HOLDINGS_HEADER
from fundsieve.streaming.archives import stream_archive_ingest
from tests.archive_model import build_reference_archives
from tests.builders import make_input_table
from tests.compare import assert_rows_equal, parametrize_jobs, parametrize_data_dirs

pytestmark = parametrize_data_dirs("small_dir", "awkward_dir")


@pytest.fixture(scope="module")
def archives(data_dir):
    return build_reference_archives(data_dir)


@pytest.fixture(scope="module")
def portfolios(archives):
    return [archive for archive in archives if archive.dataset == "cda"]


@pytest.fixture(scope="module")
def holdings(portfolios):
    return [
        {
            "source_id": archive.source_id,
            "period": archive.period,
            "reference_date": "2026-01-12",
        }
        | {name.lower(): record.get(name) for name in HOLDINGS_HEADER}
        for archive in portfolios
        for record in archive.first.records * archive.n_listings
    ]


@pytest.fixture(scope="module")
def rankings(spark, holdings, tmp_path_factory):
    holdings_df = make_input_table(spark, "fund_holdings", holdings)
    return run_on_holdings(
        holdings_df, str(tmp_path_factory.mktemp("expected"))
    ).collect()


@parametrize_jobs(recorded_feeds.ingest_holdings)
def test_ingest_holdings(result, holdings):
    expected = [tuple(row.values()) for row in holdings]
    assert_rows_equal(result, expected)


@parametrize_jobs(recorded_feeds.ingest_all_datasets)
def test_ingest_all_datasets(result, archives):
    columns = defaultdict(set)
    records = defaultdict(list)
    expected = []
    for archive in archives:
        columns[archive.dataset].update(archive.first.header)
        records[archive.dataset, archive.period] += (
            archive.first.records * archive.n_listings
        )
    for (dataset, period), rows in records.items():
        for name in columns[dataset] if rows else ():
            values = [row[name] for row in rows if name in row]
            expected.append(
                (dataset, period, name, len(rows), len(values), len("".join(values)))
            )
    assert_rows_equal(result, expected)


@parametrize_jobs(recorded_feeds.ingest_every_member)
def test_ingest_every_member(result, portfolios):
    expected = []
    for archive in portfolios:
        for member in archive.members():
            if member.status == "loaded":
                funds = {
                    record.get("CNPJ_FUNDO_CLASSE") for record in member.records
                } - {None}
                metadata = member.number, member.name, member is archive.first
                stats = len(member.records), len(funds), member.total()
                expected.append((*archive.key, *metadata, *stats))
    assert_rows_equal(result, expected)


@parametrize_jobs(recorded_feeds.backfill_periods)
def test_backfill_periods(result, portfolios):
    expected = {}
    for select_response, reference_date, start_period in [
        (min, "2026-01-09", ""),
        (max, "2026-01-12", "202504"),
    ]:
        for archive in portfolios:
            member = archive.members(select_response)[0]
            n_listings = archive.n_listings
            if member.records and archive.period >= start_period:
                stats = n_listings * len(member.records), n_listings * member.total()
                expected[archive.key] = (*archive.key, reference_date, *stats)
    assert_rows_equal(result, expected.values())


@parametrize_jobs(archive_status)
def test_archive_status(result, archives):
    expected = []
    for archive in archives:
        member = archive.first
        response_id = max(archive.responses, default=None)
        counts = (
            (len(member.records), len(member.rejected)) if member.name else (None, None)
        )
        status_fields = member.status, response_id, member.name, *counts
        expected.append((*archive.key, archive.dataset, *status_fields))
    assert_rows_equal(result, expected)


@parametrize_jobs(rejected_records)
def test_rejected_records(result, archives):
    expected = [
        (*archive.key, *rejection)
        for archive in archives
        for rejection in archive.first.rejected
    ]
    assert expected
    assert_rows_equal(result, expected)


@parametrize_jobs(header_drift)
def test_header_drift(result, archives):
    expected = []
    for previous, current in pairwise(
        archive for archive in archives if archive.first.header
    ):
        old, new = (
            {n: i for i, n in enumerate(a.first.header, 1)} for a in (previous, current)
        )
        for name in old | new:
            if previous.source_id == current.source_id and old.get(name) != new.get(
                name
            ):
                change = (
                    "added"
                    if name not in old
                    else "removed" if name not in new else "moved"
                )
                positions = old.get(name), new.get(name)
                expected.append(
                    (*current.key, name, previous.period, change, *positions)
                )
    assert_rows_equal(result, expected)


@parametrize_jobs(stream_archive_ingest)
def test_stream_archive_ingest(result, portfolios):
    expected = {
        archive.key: (*archive.key, response_id, len(member.records), member.total())
        for archive in portfolios
        for response_id, (member, *_) in archive.responses.items()
        if member.records
    }
    assert_rows_equal(result, expected.values())


@parametrize_jobs(archives_to_rankings)
def test_archives_to_rankings(result, rankings):
    assert_rows_equal(result, rankings)


@parametrize_jobs(resume_stopped_run)
def test_resume_stopped_run(result, holdings, rankings):
    n_holdings, n_funds = len(holdings), len(rankings)
    n_ranked = sum(row.rank_conservative > 0 for row in rankings)
    assert_rows_equal(
        result,
        [
            (1, "ingest", "done", n_holdings, None),
            (1, "features", "done", n_funds, None),
            (1, "scores", "failed", None, None),
            (1, "ranking", "not_run", None, None),
            (2, "ingest", "reused", n_holdings, None),
            (2, "features", "reused", n_funds, None),
            (2, "scores", "done", n_funds, None),
            (2, "ranking", "done", n_funds, n_ranked),
        ],
    )
