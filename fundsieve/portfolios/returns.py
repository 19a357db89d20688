"""Return and risk metrics from daily quotes.

Windows run over one row per fund and day, so partition size is bounded by the number of days.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fundsieve.columns import FUND
from fundsieve.functions.dates import to_year_month
from fundsieve.operators.ordering import cumulative_frame
from fundsieve.plans.quotes import QUOTE_DATE, QUOTE_MONTH, get_daily_prices
from fundsieve.sources.catalog import load

TRADING_DAYS = 252
DAILY_RISK_FREE_RATE = 0.0003

# Minimum sample size and volatility required to compute a Sharpe ratio.
_MIN_RETURNS = 10
_MIN_VOLATILITY = 1e-9


def _fund_date_window() -> WindowSpec:
    return Window.partitionBy(FUND).orderBy(QUOTE_DATE)


def _with_return(
    prices: DataFrame, name: str = "daily_return", span: int = 1
) -> DataFrame:
    return prices.withColumn(
        name, F.col("quota") / F.lag("quota", span).over(_fund_date_window()) - 1
    )


def compute_monthly_performance(prices: DataFrame) -> DataFrame:
    """Compute return, annualised volatility and Sharpe ratio for each fund-month with returns."""
    daily_return = F.col("daily_return")
    volatility = F.stddev_samp(daily_return) * math.sqrt(TRADING_DAYS)
    is_sharpe_defined = (F.count(daily_return) >= _MIN_RETURNS) & (
        volatility >= _MIN_VOLATILITY
    )
    excess_return = TRADING_DAYS * (F.avg(daily_return) - DAILY_RISK_FREE_RATE)
    return (
        _with_return(prices)
        .where(daily_return.isNotNull())
        .groupBy(FUND, to_year_month(QUOTE_DATE).alias(QUOTE_MONTH))
        .agg(
            F.count(daily_return).alias("n_returns"),
            (F.product(daily_return + 1) - 1).alias("month_return"),
            volatility.alias("volatility"),
            F.when(is_sharpe_defined, excess_return / volatility).alias("sharpe"),
        )
    )


def compute_trailing_metrics(
    prices: DataFrame, return_span: int = 21, volatility_span: int = 63
) -> DataFrame:
    """Compute trailing return, volatility and drawdown per fund and day. Spans are quote counts."""
    rolling_window = _fund_date_window().rowsBetween(1 - volatility_span, 0)
    cumulative_window = cumulative_frame(_fund_date_window())
    has_full_window = F.row_number().over(_fund_date_window()) > volatility_span
    volatility = F.stddev_samp("daily_return").over(rolling_window) * math.sqrt(
        TRADING_DAYS
    )
    return (
        _with_return(_with_return(prices), f"return_{return_span}", return_span)
        .withColumn(
            "drawdown", 1 - F.col("quota") / F.max("quota").over(cumulative_window)
        )
        .select(
            FUND,
            QUOTE_DATE,
            f"return_{return_span}",
            F.when(has_full_window, volatility).alias(f"volatility_{volatility_span}"),
            "drawdown",
            F.max("drawdown").over(cumulative_window).alias("max_drawdown"),
        )
    )


def monthly_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's return, volatility and Sharpe ratio per month."""
    return compute_monthly_performance(
        get_daily_prices(load(spark, data_dir, "fund_quotes"))
    )


def trailing_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily risk features per fund without look-ahead bias."""
    return compute_trailing_metrics(
        get_daily_prices(load(spark, data_dir, "fund_quotes"))
    )
