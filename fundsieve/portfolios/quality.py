"""Data quality checks on the stored datasets, for issues that the feature job silently ignores."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundsieve.columns import (
    ASSET,
    ASSET_CLASS,
    FUND,
    FUND_MONTH,
    FUND_NAME,
    ISSUER,
    MARKET_VALUE,
    NET_ASSETS,
    PERIOD,
    REFERENCE_DATE,
    RELATED_PARTY,
    REPORTED_DAY,
)
from fundsieve.functions.arithmetic import exact_sum
from fundsieve.functions.dates import to_year_month
from fundsieve.functions.parsing import listed_flag, parse_day, parse_number
from fundsieve.operators.joins import as_of_join
from fundsieve.operators.methods import RELATED_PARTY_FLAG
from fundsieve.plans.filings import REPORT_DATE, REPORT_KEY
from fundsieve.plans.quotes import QUOTE_DATE, daily_quotes
from fundsieve.scratch import new_scratch_path
from fundsieve.sources.catalog import load
from fundsieve.sources.datasets import union_by_name
from fundsieve.sources.partitioned import PartitionedTable
from fundsieve.sources.tables import write_table
from fundsieve.standard import CREDIT_CLASSES, DATASET_TABLES


def _is_missing_key() -> Column:
    return F.col(FUND).isNull() | F.col(FUND_NAME).isNull()


def _row_hash(col_names: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash of string columns as two longs, to avoid shuffling long strings."""
    # xxhash64 skips nulls, so include the lengths to encode which columns are null.
    lengths = [F.coalesce(F.octet_length(name), F.lit(-1)) for name in col_names]
    return [
        F.xxhash64(F.lit(half), *lengths, *col_names).alias(half)
        for half in ("high", "low")
    ]


def write_typed_holdings(holdings: DataFrame, output_dir: str) -> DataFrame:
    """Write holdings with typed amounts and flags, quarantining rows missing a fund ID or name."""
    typed_df = holdings.where(~_is_missing_key()).select(
        *FUND_MONTH,
        ASSET,
        parse_number(NET_ASSETS).alias("net_assets"),
        parse_number(MARKET_VALUE).alias("position_value"),
        listed_flag(F.col(ASSET_CLASS), CREDIT_CLASSES).alias("is_credito"),
        listed_flag(F.col(RELATED_PARTY), [RELATED_PARTY_FLAG]).alias("is_related"),
    )
    n_typed = write_table(typed_df, f"{output_dir}/typed", [PERIOD])
    n_quarantined = write_table(
        holdings.where(_is_missing_key()), f"{output_dir}/quarantine"
    )
    if n_typed + n_quarantined != (n_input := holdings.count()):
        raise RuntimeError(
            f"{n_typed} typed and {n_quarantined} quarantined of {n_input} rows."
        )
    return PartitionedTable(
        holdings.sparkSession, f"{output_dir}/typed", schema=typed_df.schema
    ).read()


def count_quality_issues_by_period(holdings: DataFrame) -> DataFrame:
    """Count null keys, null or unparsable amounts, null issuers and duplicate rows per period."""

    def is_unparsable(col_name: str) -> Column:
        return F.col(col_name).isNotNull() & parse_number(col_name).isNull()

    checks = {
        "n_null_key": _is_missing_key(),
        "n_null_value": F.col(MARKET_VALUE).isNull(),
        "n_bad_value": is_unparsable(MARKET_VALUE),
        "n_bad_net_assets": is_unparsable(NET_ASSETS),
        "n_no_issuer": F.col(ISSUER).isNull(),
    }
    flagged_df = holdings.select(
        PERIOD,
        *_row_hash(holdings.columns),
        F.when(_is_missing_key(), parse_number(MARKET_VALUE)).alias("dropped"),
        *(condition.alias(name) for name, condition in checks.items()),
    )
    row_count = F.col("count")
    return (
        flagged_df.groupBy(*flagged_df.columns)
        .count()
        .groupBy(PERIOD)
        .agg(
            F.sum(row_count).alias("n_rows"),
            *(
                F.sum(row_count * F.col(name).cast("long")).alias(name)
                for name in checks
            ),
            F.sum(row_count - 1).alias("n_repeats"),
            exact_sum("dropped", row_count).alias("dropped_value"),
        )
    )


def summarise_period_coverage(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, fund and late-arriving row counts and the last fetch per dataset and period."""
    is_late = to_year_month(parse_day(REPORTED_DAY)) < F.col(PERIOD)
    measures = {
        "n_rows": F.count("*"),
        "n_funds": F.count_distinct(FUND),
        "last_fetched": F.max(REFERENCE_DATE),
        "n_late": F.count_if(is_late),
    }
    summaries = union_by_name(
        [
            df.groupBy(F.lit(name).alias("dataset"), PERIOD).agg(
                *(measure.alias(col_name) for col_name, measure in measures.items())
            )
            for name, df in datasets.items()
        ]
    )
    period_no = F.row_number().over(Window.partitionBy("dataset").orderBy(PERIOD))
    return summaries.select("dataset", PERIOD, period_no.alias("period_no"), *measures)


def find_reporting_gaps(holdings: DataFrame) -> DataFrame:
    """Return one row per gap of missing calendar months between a fund's consecutive reports."""
    month = F.col("month")
    previous_month = F.col("previous")
    reported_months = (
        holdings.select(FUND, F.trunc(parse_day(REPORTED_DAY), "month").alias("month"))
        .dropna()
        .distinct()
        .withColumn(
            "previous", F.lag(month).over(Window.partitionBy(FUND).orderBy(month))
        )
    )
    n_missing = (
        (F.year(month) - F.year(previous_month)) * 12
        + F.month(month)
        - F.month(previous_month)
        - 1
    )
    return reported_months.where(n_missing > 0).select(
        FUND,
        to_year_month(F.add_months(previous_month, 1)).alias("first_missing"),
        to_year_month(F.add_months(month, -1)).alias("last_missing"),
        n_missing.alias("n_missing"),
    )


def reconcile_reports(
    holdings: DataFrame,
    quotes: DataFrame,
    max_age_days: int = 7,
    tolerance: float = 0.01,
) -> DataFrame:
    """Reconcile each report's net assets with its positions and the last quote as of its date."""
    filed = F.col("filed_net_assets")
    quoted = F.col("quoted_net_assets")
    reports = (
        holdings.groupBy(FUND, REPORTED_DAY)
        .agg(
            F.max(parse_number(NET_ASSETS)).alias("filed_net_assets"),
            exact_sum(parse_number(MARKET_VALUE)).alias("positions"),
        )
        .withColumn(REPORT_DATE, parse_day(REPORTED_DAY))
        .dropna(subset=REPORT_KEY)
        .withColumn("position_ratio", F.when(filed > 0, F.col("positions") / filed))
        .select(*REPORT_KEY, filed, "position_ratio")
    )
    valid_quotes = quotes.dropna(subset="net_assets").select(
        FUND,
        F.col(QUOTE_DATE).alias(REPORT_DATE),
        QUOTE_DATE,
        F.col("net_assets").alias("quoted_net_assets"),
    )
    is_recent = F.date_diff(REPORT_DATE, QUOTE_DATE) <= max_age_days
    within_tolerance = F.abs(filed - quoted) <= tolerance * F.abs(quoted)
    return (
        as_of_join(reports, valid_quotes, [FUND], REPORT_DATE)
        .withColumns(
            {n: F.when(is_recent, F.col(n)) for n in (QUOTE_DATE, "quoted_net_assets")}
        )
        .withColumn(
            "status",
            F.when(within_tolerance, "agrees").when(~within_tolerance, "differs"),
        )
        .fillna({"status": "unchecked"})
    )


def typed_holdings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the holdings with typed amounts and credit and related-party flags."""
    holdings = load(spark, data_dir, "fund_holdings")
    return write_typed_holdings(
        holdings, output or new_scratch_path(spark, "typed_holdings")
    )


def holdings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null keys, unparsable amounts, missing issuers and duplicate rows per month."""
    return count_quality_issues_by_period(load(spark, data_dir, "fund_holdings"))


def period_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods available in the holdings and quotes, for planning backfills."""
    return summarise_period_coverage(
        {name: load(spark, data_dir, t) for name, t in DATASET_TABLES.items()}
    )


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months with neither an on-time nor a late filing, so those filings can be requested."""
    return find_reporting_gaps(load(spark, data_dir, "fund_holdings"))


def reconcile_net_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each filing's net assets are within 1% of the last quote, up to 7 days old."""
    quotes = daily_quotes(load(spark, data_dir, "fund_quotes"))
    return reconcile_reports(load(spark, data_dir, "fund_holdings"), quotes)
