"""Tests that incremental loads by period are idempotent and independent of batch order."""

from pyspark.sql import functions as F

from fundsieve.definitions import build_definition_query
from fundsieve.plans.filings import CurrentHoldingsStore
from fundsieve.plans.monthly import MonthlyStore, split_at_latest_period
from fundsieve.plans.quotes import QUOTE_MONTH, QuoteStore
from fundsieve.sources.catalog import load
from tests.builders import get_data_file_mtimes
from tests.compare import assert_matches_sql, assert_rows_equal, fetch_sql_rows


def split_into_out_of_order_batches(df):
    is_recent = F.col("period") >= "202509"
    return df.where(is_recent), df.where(~is_recent), df.where(is_recent)


def test_filings_merge_is_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    holdings_df = load(spark, awkward_dir, "fund_holdings")
    store = CurrentHoldingsStore(str(tmp_path), like=holdings_df)
    for batch_df in split_into_out_of_order_batches(holdings_df):
        store.merge(batch_df)
    assert_matches_sql(
        store.summary(), awkward_dir, build_definition_query("merge_refiled_holdings")
    )
    n_valid = len(fetch_sql_rows(awkward_dir, build_definition_query("filed_lines")))
    assert store.quarantine.read().count() == holdings_df.count() - n_valid


def test_quotes_upsert_is_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    raw_df = load(spark, awkward_dir, "fund_quotes")
    store = QuoteStore(str(tmp_path), like=raw_df)
    for batch_df in split_into_out_of_order_batches(raw_df):
        store.upsert(batch_df)
    stored_df = store.quotes.read().drop(QUOTE_MONTH)
    assert_matches_sql(
        stored_df, awkward_dir, build_definition_query("merge_daily_quotes")
    )
    reasons_df = store.quarantine.read().select("reason").distinct()
    assert_rows_equal(reasons_df, [("no_fund",), ("bad_date",), ("no_price",)])


def test_adding_month_does_not_rewrite_earlier_partitions(spark, awkward_dir, tmp_path):
    history_df, latest_df = split_at_latest_period(
        load(spark, awkward_dir, "fund_holdings")
    )
    store = MonthlyStore(spark, str(tmp_path))
    store.add_periods(history_df)
    mtimes_before = {
        file: mtime
        for file, mtime in get_data_file_mtimes(tmp_path).items()
        if "period=" in str(file)
    }
    first_run_rows = store.add_periods(latest_df).collect()
    assert_rows_equal(store.add_periods(latest_df), first_run_rows)
    assert (
        mtimes_before
        and mtimes_before.items() <= get_data_file_mtimes(tmp_path).items()
    )
