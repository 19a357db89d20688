"""Streaming counts and conversions over deduplicated feedback events.

By default there is no watermark, so no event is dropped and state is kept indefinitely. If a feed
guarantees a maximum delay, pass it as ``horizon`` (e.g. "30 days") to set a watermark. Spark can
then evict older state and drop events that arrive later than that.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fundsieve.columns import FUND, INVESTOR
from fundsieve.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    utc_day,
    floor_to_units,
)
from fundsieve.operators.reshape import filter_non_null
from fundsieve.recommend.feedback import (
    CONVERSION_WINDOW_MICROS,
    EVENT_KINDS,
    INVESTED,
    SHOWN,
    is_event_kind,
)
from fundsieve.sources.catalog import load
from fundsieve.sources.files import Location
from fundsieve.sources.tables import create_literal_df
from fundsieve.streaming.jobs import AggregateJob, StreamJob, replay

# An event received more than this long after its event time counts as late.
ALLOWED_LATENESS_MICROS = 48 * MICROS_PER_HOUR

# Number of salt buckets that spread one (investor, fund, week) key across state partitions.
IMPRESSION_SALT_BUCKETS = 16


def _deduplicate_events(events: DataFrame, horizon: str | None) -> DataFrame:
    events = filter_non_null(events, FUND, "event_time")
    if horizon:
        events = events.withWatermark("event_time", horizon)
    return events.dropDuplicates(["event_id", "event_time"])


def count_daily_events(feedback: DataFrame, horizon: str | None = None) -> DataFrame:
    """Count on-time events by kind, and late events in total, per fund and UTC day."""
    is_late = (
        F.unix_micros("received_at") - F.unix_micros("event_time")
        > ALLOWED_LATENESS_MICROS
    )
    events = feedback.select(
        "event_id", FUND, "event_kind", "event_time", is_late.alias("is_late")
    )
    conditions = {
        f"n_{kind}": is_event_kind(kind) & ~F.col("is_late") for kind in EVENT_KINDS
    }
    conditions["n_late"] = F.col("is_late")
    return (
        _deduplicate_events(events, horizon)
        .groupBy(FUND, F.window("event_time", "1 day"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .select(
            FUND, utc_day(F.unix_micros("window.start")).alias("event_day"), *conditions
        )
    )


def join_conversions(
    feedback: DataFrame,
    horizon: str | None = None,
    n_salt_buckets: int = IMPRESSION_SALT_BUCKETS,
) -> DataFrame:
    """Join impressions to investments with the same investor and fund in the conversion window.

    The week is part of the join key, so an investment is compared with only two weeks of
    impressions. Spark cannot split a skewed key in a stream-stream join, so impressions are salted
    into ``n_salt_buckets`` and investments, which are far fewer, are replicated to every bucket.
    """

    def select_events(kind: str, *extra_cols: str) -> DataFrame:
        filtered = feedback.where(is_event_kind(kind) & F.col(INVESTOR).isNotNull())
        events = _deduplicate_events(
            filtered.select("event_id", "event_time", INVESTOR, FUND, *extra_cols),
            horizon,
        )
        week = floor_to_units(F.unix_micros("event_time"), CONVERSION_WINDOW_MICROS)
        renames = {"event_id": f"{kind}_id", "event_time": f"{kind}_at"}
        return events.withColumn("week", week).withColumnsRenamed(renames)

    this_or_last_week = F.explode(F.array("week", F.col("week") - 1))
    investments = select_events(INVESTED, "amount").withColumn(
        "week", this_or_last_week
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(n_salt_buckets - 1)))
    delay = F.unix_micros("invested_at") - F.unix_micros("shown_at")
    return (
        select_events(SHOWN)
        .withColumn("lane", F.pmod(F.hash("shown_id"), F.lit(n_salt_buckets)))
        .join(
            investments.withColumn("lane", all_salts), [INVESTOR, FUND, "week", "lane"]
        )
        # This time range lets Spark evict state. The next filter is the exact, DST-safe check.
        .where("invested_at >= shown_at AND invested_at <= shown_at + INTERVAL 8 DAYS")
        .where(delay <= CONVERSION_WINDOW_MICROS)
        .withColumn("delay_seconds", floor_to_units(delay, MICROS_PER_SECOND))
        .select("shown_id", "invested_id", INVESTOR, FUND, "delay_seconds", "amount")
    )


class FeedbackCounts(AggregateJob):
    """Maintains the output of ``count_daily_events`` as a table."""

    def __init__(self, stream: DataFrame, folder: str, horizon: str | None = None):
        super().__init__(
            count_daily_events(stream, horizon), folder, entity=FUND, day="event_day"
        )


class Conversions(StreamJob):
    """Appends each match from ``join_conversions`` once, as soon as both events have arrived."""

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        horizon: str | None = None,
        n_salt_buckets: int = IMPRESSION_SALT_BUCKETS,
    ):
        super().__init__(join_conversions(stream, horizon, n_salt_buckets), folder)
        self._path = f"{folder}/conversions"

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.format("parquet").option("path", self._path)

    def result(self) -> DataFrame:
        if not Location(self.spark, self._path).exists():
            return create_literal_df(self.spark, [], self.stream.schema)
        return self.spark.read.schema(self.stream.schema).parquet(self._path)


def stream_feedback_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay all events, including redelivered and late ones, and return daily counts per fund."""
    return replay(load(spark, data_dir, "fund_feedback"), FeedbackCounts, output)


def stream_conversions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay all events and return the investments matched to their preceding impressions."""
    return replay(load(spark, data_dir, "fund_feedback"), Conversions, output)
