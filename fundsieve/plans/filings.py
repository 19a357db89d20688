"""Maintain current holdings: a late or amended filing replaces the earlier one without duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.columns import FILING_ID, FUND, MARKET_VALUE, PERIOD, REPORTED_DAY
from fundsieve.functions.arithmetic import exact_sum
from fundsieve.functions.dates import to_year_month
from fundsieve.functions.parsing import parse_day, parse_number, parse_serial_number
from fundsieve.operators.reshape import filter_non_null
from fundsieve.plans.monthly import split_at_latest_period
from fundsieve.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    scratch_scope,
)
from fundsieve.sources.catalog import load
from fundsieve.sources.partitioned import PartitionedTable

REPORT_DATE = "report_date"
REPORT_MONTH = "report_month"

# A report is identified by fund and date, and may have several filings.
REPORT_KEY = [FUND, REPORT_DATE]
FILING_KEY = [*REPORT_KEY, FILING_ID]


def filter_valid_holdings(holdings: DataFrame) -> DataFrame:
    """Parse the report date and filing ID, and keep the rows with a complete filing key."""
    parsed_cols = {
        REPORT_DATE: parse_day(REPORTED_DAY),
        FILING_ID: parse_serial_number(FILING_ID),
    }
    valid_df = filter_non_null(holdings.withColumns(parsed_cols), *FILING_KEY)
    return valid_df.withColumn(REPORT_MONTH, to_year_month(REPORT_DATE))


def filter_invalid_holdings(holdings: DataFrame) -> DataFrame:
    """Return the rows that fail validation, unchanged, with the first failure as ``reason``."""
    reason = (
        F.when(F.col(FUND).isNull(), "no_fund")
        .when(parse_day(REPORTED_DAY).isNull(), "bad_date")
        .when(parse_serial_number(FILING_ID).isNull(), "bad_filing_number")
    )
    return holdings.withColumn("reason", reason).dropna(subset="reason")


def drop_superseded_filings(df: DataFrame, filings: DataFrame) -> DataFrame:
    """Drop rows whose report has a higher filing ID in ``filings``.

    ``filings`` must include every filing in ``df``. Few reports are refiled, and materializing them
    tells Spark their size, so the join rarely needs to shuffle ``df``.
    """
    id_bounds = F.min(FILING_ID).alias("_first"), F.max(FILING_ID).alias("_latest")
    refiled = materialize(
        filings.groupBy(*REPORT_KEY).agg(*id_bounds).where("_first < _latest")
    )
    is_current = f"(_first <= {FILING_ID} AND {FILING_ID} < _latest) IS NOT TRUE"
    return df.join(refiled, REPORT_KEY, "left").where(is_current).select(*df.columns)


class CurrentHoldingsStore:
    """Stores the holdings of each report's latest filing, partitioned by report month.

    Also maintains a ledger with the row count of every ingested filing, and a quarantine table of
    invalid rows. ``like`` provides the schema of the incoming holdings.
    """

    def __init__(self, base_path: str, like: DataFrame):
        spark = like.sparkSession
        valid_df = filter_valid_holdings(like)
        self._spark = spark
        self.lines = PartitionedTable(
            spark,
            f"{base_path}/current",
            REPORT_MONTH,
            valid_df.schema,
            rebalance=False,
        )
        self.ledger = PartitionedTable(
            spark, f"{base_path}/ledger", schema=_sizes(valid_df).schema
        )
        self.quarantine = PartitionedTable(
            spark,
            f"{base_path}/quarantine",
            schema=filter_invalid_holdings(like).schema,
        )

    def merge(self, holdings: DataFrame) -> None:
        """Upsert complete periods of holdings. Idempotent, and periods may arrive in any order.

        Only the affected report months are read and rewritten.
        """
        self.quarantine.replace_partitions(filter_invalid_holdings(holdings))
        incoming_df = filter_valid_holdings(holdings)
        with scratch_scope(self._spark):
            filing_sizes, metrics = materialize_with_metrics(
                _sizes(incoming_df),
                periods=F.collect_set(PERIOD),
                months=F.collect_set(REPORT_MONTH),
            )
            self.ledger.replace_partitions(filing_sizes)
            filings = self.ledger.read().where(
                F.col(REPORT_MONTH).isin(metrics["months"])
            )

            def upsert_holdings(existing_df: DataFrame) -> DataFrame:
                combined_df = existing_df.where(
                    ~F.col(PERIOD).isin(metrics["periods"])
                ).unionByName(incoming_df)
                return drop_superseded_filings(combined_df, filings)

            self.lines.rewrite(metrics["months"], upsert_holdings)

    def summary(self) -> DataFrame:
        """Return each report's latest filing, total value, and filing, row and superseded counts."""
        ledger_totals = (
            self.ledger.read()
            .groupBy(*REPORT_KEY)
            .agg(
                F.count_distinct(FILING_ID).alias("n_filings"),
                F.sum("n_lines").alias("n_seen"),
            )
        )
        total_value = exact_sum(parse_number(MARKET_VALUE)).alias("total_posicao")
        current_totals = (
            self.lines.read()
            .groupBy(*FILING_KEY)
            .agg(F.count("*").alias("n_rows"), total_value)
        )
        n_superseded = (F.col("n_seen") - F.col("n_rows")).alias("n_superseded")
        return current_totals.join(ledger_totals, REPORT_KEY).select(
            *FILING_KEY, "n_filings", "n_rows", n_superseded, "total_posicao"
        )


def _sizes(holdings: DataFrame) -> DataFrame:
    row_counts = holdings.groupBy(*FILING_KEY, PERIOD).agg(
        F.count("*").alias("n_lines")
    )
    return row_counts.withColumn(REPORT_MONTH, to_year_month(REPORT_DATE))


def merge_refiled_holdings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the earlier periods, merge the latest incrementally, and return a per-report summary."""
    holdings = load(spark, data_dir, "fund_holdings")
    store = CurrentHoldingsStore(
        output or new_scratch_path(spark, "current_holdings"), like=holdings
    )
    for batch_df in split_at_latest_period(holdings):
        store.merge(batch_df)
    return store.summary()
