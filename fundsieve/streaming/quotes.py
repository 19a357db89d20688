"""Latest prices and weekly flows computed from a stream of raw quotes and their corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.columns import FUND
from fundsieve.functions.arithmetic import or_zero
from fundsieve.functions.dates import week_start
from fundsieve.operators.ordering import descending_sort_key, top_per_group
from fundsieve.plans.quotes import (
    QUOTE_DATE,
    quote_version,
    filter_valid_quotes,
    deduplicate_quotes,
)
from fundsieve.sources.catalog import load
from fundsieve.streaming.cells import CellTable
from fundsieve.streaming.jobs import AggregateJob, BatchJob, replay


class LatestQuotes(BatchJob):
    """Maintains each fund's latest price and its return since the previous quote date.

    The output table doubles as state: each fund's row holds the deduplicated quotes of its last two
    dates, which is all that is needed to merge later rows. A batch rewrites only affected buckets.
    """

    def __init__(self, stream: DataFrame, folder: str, n_buckets: int | None = None):
        super().__init__(filter_valid_quotes(stream), folder)
        schema = self._fund_rows(self.stream).schema
        self.table = CellTable(
            self.spark, f"{folder}/latest", schema, FUND, n_buckets=n_buckets
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a batch of typed quotes into the stored per-fund rows."""
        incoming, cells = self.table.stage(self._fund_rows(batch))

        def merge_quotes(stored: DataFrame) -> DataFrame:
            matched = stored.join(incoming, FUND, "semi")
            updated = self._fund_rows(
                matched.unionByName(incoming).select(FUND, F.inline("days"))
            )
            return stored.join(incoming, FUND, "anti").unionByName(updated)

        self.table.rewrite(batch_id, cells, merge_quotes)

    def result(self) -> DataFrame:
        return self.table.read().drop("days")

    def _fund_rows(self, quotes: DataFrame) -> DataFrame:
        deduplicated = deduplicate_quotes(quotes)
        last_two = top_per_group(
            deduplicated, [FUND], [descending_sort_key(F.unix_date(QUOTE_DATE))], 2
        )
        quote_struct = F.struct(*deduplicated.drop(FUND).columns)
        per_fund = last_two.groupBy(FUND).agg(
            F.sort_array(F.collect_list(quote_struct), False).alias("days")
        )
        latest = F.get("days", 0)
        previous = F.get("days", 1)
        return per_fund.select(
            FUND,
            *(latest[name].alias(name) for name in (QUOTE_DATE, "quota", "net_assets")),
            previous[QUOTE_DATE].alias("previous_date"),
            (latest["quota"] / previous["quota"] - 1).alias("last_return"),
            "days",
        )


def aggregate_weekly_flows(raw_quotes: DataFrame) -> DataFrame:
    """Sum inflows and outflows per fund and week, counting each day once (batch or streaming).

    Each week keeps the highest quote version per weekday. This needs only one aggregation with
    fixed-size state, in which a correction replaces the quote it corrects.
    """
    weekday = F.weekday(QUOTE_DATE)
    latest_per_day = [
        F.max(F.when(weekday == n, quote_version())).alias(f"day_{n}") for n in range(7)
    ]
    by_week = filter_valid_quotes(raw_quotes).groupBy(
        FUND, week_start(QUOTE_DATE).alias("week_start")
    )
    days = [F.col(f"day_{n}") for n in range(7)]
    return by_week.agg(*latest_per_day).select(
        FUND,
        "week_start",
        sum(day.isNotNull().cast("long") for day in days).alias("n_days"),
        *(
            sum(or_zero(day[flow]) for day in days).alias(flow)
            for flow in ("inflow", "outflow")
        ),
        F.coalesce(*(day["net_assets"] for day in reversed(days))).alias(
            "closing_net_assets"
        ),
    )


class WeeklyFlows(AggregateJob):
    """Maintains the output of ``aggregate_weekly_flows`` as a table."""

    def __init__(self, stream: DataFrame, folder: str):
        super().__init__(
            aggregate_weekly_flows(stream), folder, entity=FUND, day="week_start"
        )


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay all quotes as a stream and return each fund's latest price and daily return."""
    return replay(load(spark, data_dir, "fund_quotes"), LatestQuotes, output)


def stream_weekly_flows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay all quotes as a stream and return the weekly flows per fund."""
    return replay(load(spark, data_dir, "fund_quotes"), WeeklyFlows, output)
