"""Tests for streaming jobs: crash recovery, late corrections and bounded state retention."""

import datetime
import json
import re
from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fundsieve.operators.features import IncrementalFeatures
from fundsieve.plans.filings import FILING_KEY, drop_superseded_filings
from fundsieve.plans.monthly import compute_monthly_features, rank_features
from fundsieve.scratch import materialize
from fundsieve.sources.catalog import SCHEMAS
from fundsieve.sources.files import Location
from fundsieve.sources.tables import create_literal_df
from fundsieve.streaming import cells
from fundsieve.streaming.cells import CellTable
from fundsieve.streaming.feedback import Conversions, FeedbackCounts
from fundsieve.streaming.holdings import LiveFeatures, LiveRankings
from fundsieve.streaming.jobs import replay
from fundsieve.streaming.quotes import LatestQuotes, WeeklyFlows
from tests.builders import make_input_table, get_data_file_mtimes, line, make_quote
from tests.compare import assert_rows_equal
from tests.plans import get_plan_operators, get_query_plan

MONDAY = datetime.date(2025, 1, 6)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to the source directory and runs a job to completion.

    With ``crash``, the job first fails after writing the micro-batch but before Spark commits it
    to the checkpoint, so the restarted job reprocesses the same batch.
    """

    def run(job_factory, table_name: str, rows: list[dict], crash: bool = False):
        make_input_table(spark, table_name, rows).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        stream_df = spark.readStream.schema(SCHEMAS[table_name]).parquet(
            f"{tmp_path}/inbox"
        )
        job = job_factory(stream_df, f"{tmp_path}/job")
        if crash:
            crashing_job = job_factory(stream_df, f"{tmp_path}/job")

            def apply_and_crash(batch_df, batch_id):
                job.apply(batch_df, batch_id)
                raise SystemError("The application is gone.")

            crashing_job.apply = apply_and_crash
            with pytest.raises(
                StreamingQueryException, match="The application is gone"
            ):
                crashing_job.start().awaitTermination()
        job.start().awaitTermination()
        return job.result()

    return run


def make_event(event_id: int, kind: str, offset_hours: float, delay: float = 0) -> dict:
    event_time = datetime.datetime(
        2025, 1, 6, tzinfo=datetime.UTC
    ) + datetime.timedelta(hours=offset_hours)
    return {
        "event_id": event_id,
        "investor_id": 1,
        "cnpj_fundo_classe": "F",
        "event_kind": kind,
        "event_time": event_time,
        "received_at": event_time + datetime.timedelta(hours=delay),
    }


def test_features_count_replayed_batch_once_but_duplicate_rows_twice(deliver):
    rows = [line("F", 10, "A", cd_ativo="x"), line("F", 30, "B", cd_ativo="y")]
    deliver(LiveFeatures, "fund_holdings", rows)
    features_df = deliver(LiveFeatures, "fund_holdings", rows[:1], crash=True)
    assert_rows_equal(
        features_df.select("total_posicao", "n_ativos", "issuer_hhi"), [(50.0, 2, 0.52)]
    )


def test_replay_is_resumable_and_idempotent(spark, tmp_path):
    class CrashingLiveFeatures(LiveFeatures):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise SystemError("The application is gone.")

    holdings_df = make_input_table(spark, "fund_holdings", [line("F", 1)] * 10)
    with pytest.raises(StreamingQueryException):
        replay(holdings_df, CrashingLiveFeatures, str(tmp_path), n_deliveries=2)
    for _ in range(2):
        features_df = replay(holdings_df, LiveFeatures, str(tmp_path), n_deliveries=2)
        assert_rows_equal(features_df.select("total_posicao"), [(10.0,)])


def test_single_fund_batch_reads_and_writes_only_its_bucket(deliver, tmp_path):
    deliver(LiveFeatures, "fund_holdings", [line("F0", 1)])
    [cell_prefix] = [
        path.name[:-1] for path in (tmp_path / "job/features").glob("cell=*")
    ]
    deliver(LiveFeatures, "fund_holdings", [line(f"F{i}", 1) for i in range(40)])
    other_files = [
        file
        for file in get_data_file_mtimes(tmp_path / "job")
        if cell_prefix not in str(file)
    ]
    for file in other_files:
        file.write_text("Reading this would fail.")
    mtimes_before = get_data_file_mtimes(tmp_path / "job")
    deliver(LiveFeatures, "fund_holdings", [line("F0", 1)])
    written_files = (
        get_data_file_mtimes(tmp_path / "job").items() - mtimes_before.items()
    )
    assert (
        other_files
        and len(written_files) == 2
        and all(cell_prefix in str(file) for file, _ in written_files)
    )


def test_feature_batch_shuffles_partial_aggregates_once(deliver, monkeypatch):
    plans, original_save = [], DataFrameWriter.save

    def spy_save(writer, *args):
        plans.append(get_query_plan(writer._df))
        original_save(writer, *args)

    deliver(LiveFeatures, "fund_holdings", [line("F", 1, "A"), line("F", 2, "B")])
    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    features_df = deliver(LiveFeatures, "fund_holdings", [line("F", 1, "A")])
    assert_rows_equal(features_df.select("n_emissores", "issuer_hhi"), [(2, 0.5)])
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", "".join(plans))
    assert sum("_part_0" in columns for columns in exchange_inputs) == 1


def test_feature_batch_is_sized_in_one_scan_without_reading_stored_rows(
    spark, deliver, monkeypatch
):
    df_class = type(spark.range(0))
    plans, original_collect = [], df_class.collect

    def spy_collect(df):
        plans.append(get_query_plan(df))
        return original_collect(df)

    rows = [line("F", 1, "A"), line("F", 1, "A"), line("F", None), line("", "x", "")]
    rows += [
        line(None, 2, "A"),
        line("G", 3, period=None),
        line("G", 4, "B", period="late"),
    ]
    assert deliver(LiveFeatures, "fund_holdings", [line(None, 1)]).count() == 0
    deliver(LiveFeatures, "fund_holdings", rows)
    with monkeypatch.context() as patch:
        patch.setattr(df_class, "collect", spy_collect)
        features_df = deliver(LiveFeatures, "fund_holdings", rows)
    assert_rows_equal(
        features_df,
        compute_monthly_features(make_input_table(spark, "fund_holdings", rows * 2)),
    )
    assert len(re.findall(r"^\(\d+\) Scan", "".join(plans), re.MULTILINE)) == 1


def test_cell_sizes_are_recomputed_when_unknown_or_large_enough_to_split_an_entity(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cells, "ROWS_PER_LANE", 25)
    df = spark.range(10).selectExpr("'F' AS fund", "id AS asset")
    table = CellTable(spark, str(tmp_path), df.schema, "fund", n_buckets=1)
    version_files = [
        Location(spark, f"{tmp_path}/_version{slot}.json") for slot in (1, 0)
    ]

    def merge_and_read_version(batch_id: int, fund: str) -> dict:
        batch_df = df.withColumn("fund", F.lit(fund))
        table.merge(
            batch_id, batch_df, "asset", lambda combined_df, _: combined_df.distinct()
        )
        return json.loads(version_files[batch_id % 2].read_text())

    version = merge_and_read_version(0, "F")
    assert version.pop("sizes") == {"0": [10, 10]}
    version_files[0].write_text(json.dumps(version))
    batches = [(1, "G"), (1, "G"), (2, "H"), (3, "I")]
    sizes = [merge_and_read_version(*batch)["sizes"]["0"] for batch in batches]
    assert (
        sizes == [[20, 20], [20, 20], [30, 30], [40, 20]] and table.read().count() == 40
    )


def test_cell_upsert_is_visible_only_after_version_file_is_committed(
    spark, tmp_path, monkeypatch
):
    old_df, new_df = (
        spark.range(9).selectExpr("id", f"'{age}' AS age") for age in ("old", "new")
    )
    table = CellTable(spark, str(tmp_path), old_df.schema, "id")
    table.upsert(0, old_df, ["id"])
    original_write_text = Location.write_text
    with monkeypatch.context() as patch:
        patch.setattr(
            Location,
            "write_text",
            lambda file, text: original_write_text(file, text[:-1]),
        )
        table.upsert(1, new_df, ["id"])
    assert_rows_equal(table.read(), old_df)
    table.upsert(1, new_df, ["id"])
    assert_rows_equal(table.read(), new_df)


def test_late_amended_filing_reranks_only_its_report_month(deliver, tmp_path):
    january_rows = [
        line(fund, 1, "A", vl_patrim_liq=net_assets)
        for fund, net_assets in [("F", "9"), ("G", "5")]
    ]
    february_rows = [
        {**row, "dt_comptc": "2025-02-28", "period": "202502"} for row in january_rows
    ]
    deliver(LiveRankings, "fund_holdings", january_rows + february_rows)
    mtimes_before = get_data_file_mtimes(tmp_path / "job/rankings/report_month=202502")

    correction = line("F", 1, "A", vl_patrim_liq="2", id_doc="2", period="202503")
    ranks_df = deliver(LiveRankings, "fund_holdings", [correction], crash=True)
    assert_rows_equal(
        ranks_df.select("cnpj_fundo_classe", "report_month", "rank_balanced"),
        [
            ("F", "202501", 2),
            ("G", "202501", 1),
            ("F", "202502", 1),
            ("G", "202502", 2),
        ],
    )
    assert (
        mtimes_before
        and get_data_file_mtimes(tmp_path / "job/rankings/report_month=202502")
        == mtimes_before
    )


def test_only_funds_with_multiple_reports_per_month_are_reaggregated(
    spark, deliver, monkeypatch
):
    reaggregated_funds = set()
    scanned_dirs = set()
    original_features = IncrementalFeatures.features

    def spy_features(self, subtotals_df):
        if not subtotals_df.isStreaming:
            reaggregated_funds.update(
                row.cnpj_fundo_classe for row in subtotals_df.collect()
            )
            scanned_dirs.update(
                Path(file).parent.name for file in subtotals_df.inputFiles()
            )
        return original_features(self, subtotals_df)

    monkeypatch.setattr(IncrementalFeatures, "features", spy_features)
    current_rows = [
        line("F", 1, "A"),
        line("F", 2, "B"),
        line("G", 1, "A"),
        line("G", 5, "B"),
    ]
    current_rows += [
        line("F", 4, "A", dt_comptc="2025-01-15", id_doc="3"),
        line("H", 1, "A"),
    ]
    superseded_rows = [
        line("F", 9, "C", dt_comptc="2025-01-15"),
        line("G", 9, "C", id_doc="0"),
    ]
    current_rows += [line(f"K{n % 9}", n % 9, "A") for n in range(18)]
    invalid_rows = [
        line(None, 1),
        line("G", 1, id_doc=None),
        line("G", 1, dt_comptc=None),
    ]
    input_rows = current_rows + superseded_rows + invalid_rows
    ranks_df = deliver(LiveRankings, "fund_holdings", input_rows).drop("report_month")
    expected_df = rank_features(
        compute_monthly_features(make_input_table(spark, "fund_holdings", current_rows))
    )
    assert_rows_equal(ranks_df, expected_df.select(ranks_df.columns))
    assert reaggregated_funds == {"F"}
    assert sum(dir_name.startswith("cell=") for dir_name in scanned_dirs) == 1


def test_superseded_filings_are_found_in_one_scan_and_shuffle(spark, intermediates):
    current_rows = [
        ("F", MONDAY, 7),
        ("F", MONDAY, None),
        ("G", MONDAY, 1),
        ("H", MONDAY, None),
    ]
    current_rows += [
        (None, MONDAY, 1),
        (None, MONDAY, 2),
        ("F", None, 1),
        ("F", None, 2),
    ]
    rows = [*current_rows, ("F", MONDAY, 1), ("F", MONDAY, 3)] * 2
    df = create_literal_df(spark, rows, "fund string, day date, filing bigint")
    filings_df = materialize(df.toDF(*FILING_KEY))
    assert Counter(
        drop_superseded_filings(filings_df, filings_df).collect()
    ) == Counter(current_rows * 2)
    operator_counts = Counter(get_plan_operators([*intermediates.values()][-1]))
    assert operator_counts["Scan"] == operator_counts["Exchange"] == 1
    assert drop_superseded_filings(filings_df, filings_df.limit(0)).count() == len(rows)


def test_skewed_portfolio_is_merged_across_multiple_tasks(
    spark, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr(cells, "ROWS_PER_LANE", 100)
    rows = [line("F", n, f"I{n}", cd_ativo=f"A{n % 150}") for n in range(200)]
    rows += [line(f"G{n % 9}", n, f"I{n % 4}") for n in range(40)]
    deliver(LiveFeatures, "fund_holdings", rows)
    members_df = spark.read.parquet(f"{tmp_path}/job/members").where(
        "cnpj_fundo_classe = 'F'"
    )
    rows_per_task = [
        n_rows
        for _, n_rows in members_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_task) == 350 and max(rows_per_task) < 120
    doubled_df = make_input_table(spark, "fund_holdings", rows * 2)
    assert_rows_equal(
        deliver(LiveFeatures, "fund_holdings", rows),
        compute_monthly_features(doubled_df),
    )


def test_legacy_subtotals_layout_is_rejected(deliver, tmp_path):
    (tmp_path / "job/subtotals").mkdir(parents=True)
    with pytest.raises(ValueError, match="older layout"):
        deliver(LiveFeatures, "fund_holdings", [line("F", 1)])


def test_latest_quotes_apply_corrections_and_ignore_older_dates(deliver):
    deliver(
        LatestQuotes,
        "fund_quotes",
        [make_quote("F", "2025-01-06", 4), make_quote("F", "2025-01-07", 6)],
    )
    late_quotes = [
        make_quote("F", "2025-01-06", 3, "202502"),
        make_quote("F", "2025-01-03", 9, "202503"),
    ]
    latest_df = deliver(LatestQuotes, "fund_quotes", late_quotes, crash=True)
    assert_rows_equal(
        latest_df.select("quota", "previous_date", "last_return"), [(6.0, MONDAY, 1.0)]
    )


def test_weekly_flows_count_corrected_day_once(deliver):
    daily_quotes = [
        make_quote("F", f"2025-01-{day}", 1, captc_dia="10") for day in ("06", "12")
    ]
    deliver(WeeklyFlows, "fund_quotes", daily_quotes)
    correction = make_quote(
        "F", "2025-01-06", 1, "202504", captc_dia="3", vl_patrim_liq="7"
    )
    weekly_df = deliver(
        WeeklyFlows, "fund_quotes", [correction, *daily_quotes], crash=True
    )
    assert_rows_equal(weekly_df, [("F", MONDAY, 2, 13.0, 0.0, 7.0)])


@pytest.mark.parametrize("horizon", [None, "30 days"])
def test_redelivered_events_are_deduplicated(deliver, horizon):
    job_factory = partial(FeedbackCounts, horizon=horizon)
    deliver(
        job_factory,
        "fund_feedback",
        [make_event(1, "shown", 0), make_event(2, "opened", 1, delay=48)],
    )
    second_batch = [make_event(1, "shown", 0), make_event(3, "shown", 2, delay=49)]
    assert_rows_equal(
        deliver(job_factory, "fund_feedback", second_batch, crash=True),
        [("F", MONDAY, 1, 1, 0, 0, 1)],
    )


@pytest.mark.parametrize("horizon", [None, "30 days"])
def test_conversions_match_investment_that_arrives_before_its_impression(
    deliver, horizon
):
    job_factory = partial(Conversions, horizon=horizon)
    investment = make_event(9, "invested", 168)
    assert deliver(job_factory, "fund_feedback", [investment]).count() == 0
    impressions = [
        make_event(n, "shown", hours) for n, hours in enumerate([-1, 0, 168, 169])
    ]
    conversions_df = deliver(job_factory, "fund_feedback", [*impressions, investment])
    assert_rows_equal(
        conversions_df.select("shown_id", "delay_seconds"), [(1, 168 * 3600), (2, 0)]
    )


def test_impressions_with_skewed_join_key_are_spread_across_tasks(deliver):
    events = [
        make_event(0, "invested", 2),
        *(make_event(event_id, "shown", 1) for event_id in range(1, 201)),
    ]
    conversions_df = deliver(Conversions, "fund_feedback", events)
    pairs_per_task = [
        n_pairs
        for _, n_pairs in conversions_df.groupBy("_metadata.file_name")
        .count()
        .collect()
    ]
    assert sum(pairs_per_task) == 200 and max(pairs_per_task) < 100


def count_state_store_files(job_dir: Path) -> Counter[str]:
    """Count snapshot and changelog files by name across the state stores of partition 0."""
    files = job_dir.glob("checkpoint/state/*/0/**/*")
    return Counter(file.name for file in files if file.suffix in (".zip", ".changelog"))


def test_available_now_job_writes_snapshots_instead_of_changelogs(deliver, tmp_path):
    null_overrides = [
        {"investor_id": None},
        {"cnpj_fundo_classe": None},
        {"event_time": None},
    ]
    events = [
        make_event(1, "shown", 0),
        make_event(2, "invested", 1),
        make_event(3, "Shown", 0),
    ]
    events += [
        make_event(10 + n, "shown", 0) | override
        for n, override in enumerate(null_overrides)
    ]
    events += [
        make_event(20 + n, "invested", 1) | override
        for n, override in enumerate(null_overrides)
    ]
    for _ in range(2):
        conversions_df = deliver(Conversions, "fund_feedback", events * 2)
        assert_rows_equal(conversions_df, [(1, 2, 1, "F", 3600, None)])
    assert count_state_store_files(tmp_path / "job") == {"1.zip": 3, "2.zip": 3}


def test_available_now_job_resumes_from_changelogs_and_v2_join_state(
    spark, deliver, configure, tmp_path
):
    first_batch = [make_event(1, "shown", 0), make_event(2, "invested", 1)]
    make_input_table(spark, "fund_feedback", first_batch).write.parquet(
        f"{tmp_path}/inbox"
    )
    stream_df = spark.readStream.schema(SCHEMAS["fund_feedback"]).parquet(
        f"{tmp_path}/inbox"
    )
    configure({"streaming.join.stateFormatVersion": "2"})
    query = Conversions(stream_df, f"{tmp_path}/job").start(processingTime="1 second")
    query.processAllAvailable()
    query.stop()
    assert count_state_store_files(tmp_path / "job")["1.changelog"] == 6

    spark.conf.unset("spark.sql.streaming.join.stateFormatVersion")
    conversions_df = deliver(
        Conversions, "fund_feedback", [*first_batch, make_event(3, "invested", 2)]
    )
    assert_rows_equal(
        conversions_df.select("shown_id", "invested_id"), [(1, 2), (1, 3)]
    )


def test_conversions_run_with_configured_state_store_provider(deliver, configure):
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    configure({"streaming.stateStore.providerClass": hdfs_provider})
    conversions_df = deliver(
        Conversions,
        "fund_feedback",
        [make_event(1, "shown", 0), make_event(2, "invested", 1)],
    )
    assert_rows_equal(conversions_df.select("shown_id", "invested_id"), [(1, 2)])
