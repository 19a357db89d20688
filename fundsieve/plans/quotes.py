"""Daily quotes: resolve duplicates, late arrivals and corrections into one row per fund and day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.columns import FUND, NET_ASSETS, PERIOD, REPORTED_DAY
from fundsieve.functions.dates import to_year_month
from fundsieve.functions.parsing import parse_day, parse_number
from fundsieve.plans.monthly import split_at_latest_period
from fundsieve.scratch import new_scratch_path
from fundsieve.sources.catalog import load
from fundsieve.sources.datasets import read_dataset, list_partitions
from fundsieve.sources.partitioned import PartitionedTable, get_partition_values
from fundsieve.sources.tables import read_table, overwrite_partitions, write_table

QUOTE_DATE = "quote_date"
QUOTE_MONTH = "quote_month"
QUOTE_VALUE_COLUMNS = ("quota", "net_assets", "inflow", "outflow")

# Source columns for QUOTE_VALUE_COLUMNS, in the same order.
_RAW_VALUE_COLUMNS = ("vl_quota", NET_ASSETS, "captc_dia", "resg_dia")


def filter_valid_quotes(raw_df: DataFrame) -> DataFrame:
    """Parse raw quotes and keep rows with a non-null fund, a valid date and a positive price."""
    value_columns = [
        parse_number(raw_name).alias(name)
        for name, raw_name in zip(QUOTE_VALUE_COLUMNS, _RAW_VALUE_COLUMNS)
    ]
    typed_df = raw_df.select(
        FUND, parse_day(REPORTED_DAY).alias(QUOTE_DATE), *value_columns, PERIOD
    )
    return typed_df.where(
        F.col(FUND).isNotNull() & F.col(QUOTE_DATE).isNotNull()
    ).where("quota > 0")


def filter_invalid_quotes(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with the first failed check as ``reason``."""
    reason = (
        F.when(F.col(FUND).isNull(), "no_fund")
        .when(parse_day(REPORTED_DAY).isNull(), "bad_date")
        .when(F.coalesce(parse_number("vl_quota") <= 0, F.lit(True)), "no_price")
    )
    return raw_df.withColumn("reason", reason).dropna(subset="reason")


def quote_version() -> Column:
    """Return a sortable struct of a typed quote; the maximum per day is the current version.

    A later period supersedes an earlier one; the values are only tie-breakers.
    """
    return F.struct(PERIOD, *QUOTE_VALUE_COLUMNS)


def deduplicate_quotes(typed_df: DataFrame) -> DataFrame:
    """Keep the latest quote per fund and day, regardless of duplicates or merge order."""
    latest_df = typed_df.groupBy(FUND, QUOTE_DATE).agg(
        F.max(quote_version()).alias("winner")
    )
    return latest_df.select(
        FUND, QUOTE_DATE, *(f"winner.{name}" for name in (*QUOTE_VALUE_COLUMNS, PERIOD))
    )


def daily_quotes(raw_df: DataFrame) -> DataFrame:
    """Parse, validate and deduplicate all raw quotes into one row per fund and day."""
    return deduplicate_quotes(filter_valid_quotes(raw_df))


def get_daily_prices(raw_df: DataFrame) -> DataFrame:
    """Return only the ``quota`` of ``daily_quotes``, without reading or shuffling other values."""
    price = F.max(F.struct(PERIOD, "quota"))["quota"]
    return (
        filter_valid_quotes(raw_df).groupBy(FUND, QUOTE_DATE).agg(price.alias("quota"))
    )


class QuoteStore:
    """``daily_quotes`` partitioned by month, plus quarantined rows. ``like`` has the raw schema."""

    def __init__(self, folder: str, like: DataFrame):
        spark = like.sparkSession
        schema = _with_quote_month(daily_quotes(like)).schema
        self.quotes = PartitionedTable(spark, f"{folder}/quotes", QUOTE_MONTH, schema)
        self.quarantine = PartitionedTable(
            spark, f"{folder}/quarantine", schema=filter_invalid_quotes(like).schema
        )

    def upsert(self, raw_df: DataFrame) -> None:
        """Upsert complete periods of raw rows. This is idempotent and order-independent."""
        self.quarantine.replace_partitions(filter_invalid_quotes(raw_df))
        incoming_df = _with_quote_month(filter_valid_quotes(raw_df))
        quote_dates = (
            raw_df.select(REPORTED_DAY)
            .distinct()
            .select(parse_day(REPORTED_DAY).alias(QUOTE_DATE))
        )
        self.quotes.rewrite(
            get_partition_values(_with_quote_month(quote_dates), QUOTE_MONTH),
            lambda existing_df: _with_quote_month(
                deduplicate_quotes(existing_df.unionByName(incoming_df))
            ),
        )


def _with_quote_month(df: DataFrame) -> DataFrame:
    return df.withColumn(QUOTE_MONTH, to_year_month(QUOTE_DATE))


def export_period(
    spark: SparkSession, input_path: str, output_path: str, period: str | None = None
) -> int:
    """Export one period of a dataset folder, by default the latest, and return its row count.

    Only that partition's files are read.
    """
    partition_paths = list_partitions(spark, input_path)
    period = period or max(partition_paths, default=None)
    if period not in partition_paths:
        raise FileNotFoundError(
            f"The dataset folder {input_path} has only the periods {list(partition_paths)}."
        )
    period_df = read_dataset(spark, partition_paths[period]).withColumn(
        PERIOD, F.lit(period)
    )
    return write_table(period_df, output_path)


def merge_daily_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the historical quotes, upsert the latest period, and return the merged table."""
    raw_df = load(spark, data_dir, "fund_quotes")
    store = QuoteStore(output or new_scratch_path(spark, "daily_quotes"), like=raw_df)
    for batch_df in split_at_latest_period(raw_df):
        store.upsert(batch_df)
    return store.quotes.read().drop(QUOTE_MONTH)


def export_latest_period(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write raw quotes partitioned by period, export the latest as CSV, and read it back."""
    raw_df = load(spark, data_dir, "fund_quotes")
    folder = output or new_scratch_path(spark, "quote_export")
    overwrite_partitions(raw_df, f"{folder}/store", [PERIOD])
    export_period(spark, f"{folder}/store", f"{folder}/export.csv")
    return read_table(spark, f"{folder}/export.csv").select(*raw_df.columns)
