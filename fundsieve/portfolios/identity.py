"""Monthly fund attributes: the name used in the filings and the latest factsheet."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundsieve.columns import FUND, FUND_MONTH, FUND_NAME, PERIOD
from fundsieve.operators.ordering import cumulative_frame
from fundsieve.operators.reshape import filter_non_null
from fundsieve.sources.catalog import load

# The factsheet category of fixed-income funds, as returned by ``normalized_category``.
FIXED_INCOME = "renda fixa"


def normalized_category() -> Column:
    """Return the factsheet's ``classe`` column, trimmed and lowercased."""
    return F.lower(F.trim("classe"))


def latest_sheets(factsheets: DataFrame, *col_names: str) -> DataFrame:
    """Return the given columns of the latest factsheet revision per fund and period."""
    latest = F.max_by(F.struct(*col_names), "sheet_id").alias("sheet")
    valid_df = filter_non_null(factsheets, *FUND_MONTH)
    return valid_df.groupBy(*FUND_MONTH).agg(latest).select(*FUND_MONTH, "sheet.*")


def get_most_frequent_names(holdings: DataFrame) -> DataFrame:
    """Return the most frequent name per fund and period; ties go to the first by code point."""
    name_counts = (
        filter_non_null(holdings, FUND, FUND_NAME)
        .groupBy(*FUND_MONTH, FUND_NAME)
        .count()
    )
    most_frequent = F.min_by(FUND_NAME, F.struct(-F.col("count"), FUND_NAME))
    return name_counts.groupBy(*FUND_MONTH).agg(most_frequent.alias(FUND_NAME))


def compute_name_intervals(holdings: DataFrame) -> DataFrame:
    """Return one row per run of a fund's successive periods with the same most frequent name."""
    window = Window.partitionBy(FUND).orderBy(PERIOD)
    name_changed = F.col(FUND_NAME) != F.lag(FUND_NAME).over(window)
    return (
        get_most_frequent_names(holdings)
        .withColumns(
            {"renamed": name_changed, "is_last": F.lead(PERIOD).over(window).isNull()}
        )
        .withColumn("run", F.count_if("renamed").over(cumulative_frame(window)))
        .groupBy(FUND, "run")
        .agg(
            F.min(PERIOD).alias("first_period"),
            F.max(PERIOD).alias("last_period"),
            F.min(FUND_NAME).alias(FUND_NAME),
            F.count("*").alias("n_periods"),
            F.bool_or("is_last").alias("is_current"),
        )
        .drop("run")
    )


def fund_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's name history; renames split a fund in the standard feature table."""
    return compute_name_intervals(load(spark, data_dir, "fund_holdings"))
