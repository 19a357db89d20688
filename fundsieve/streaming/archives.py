"""Streaming ingestion of portfolio archives from HTTP responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundsieve.columns import MARKET_VALUE, PERIOD
from fundsieve.functions.arithmetic import exact_sum
from fundsieve.functions.parsing import parse_number
from fundsieve.plans.recorded_feeds import plan_holdings_archives
from fundsieve.sources.archives import decode_archives, unpack_records
from fundsieve.sources.catalog import load
from fundsieve.sources.feeds import ARCHIVE_KEY, responses_to_archives
from fundsieve.sources.tables import write_table
from fundsieve.standard import HOLDINGS_HEADER
from fundsieve.streaming.cells import CellTable
from fundsieve.streaming.jobs import BatchJob, replay

_RESPONSE_KEY = [*ARCHIVE_KEY, "response_id"]
_KEY_SCHEMA = "source_id bigint, period string, response_id bigint"
_HEADER_BY_COLUMN = {name.lower(): name for name in HOLDINGS_HEADER}


class ArchiveIngest(BatchJob):
    """Stores the rows of the latest non-empty response for each archive in ``plan``.

    The ``responses`` table logs every response's status. A failed response never deletes rows.
    """

    def __init__(self, stream: DataFrame, folder: str, plan: DataFrame):
        super().__init__(stream, folder)
        self._plan = plan.select(*ARCHIVE_KEY, "url")
        schema = StructType.fromDDL(
            ", ".join([_KEY_SCHEMA, *(f"{n} string" for n in _HEADER_BY_COLUMN)])
        )
        self.store = CellTable(
            self.spark, f"{folder}/holdings", schema, "source_id", PERIOD
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Decode a batch of responses and upsert each archive's latest non-empty one."""
        audit, bundles = decode_archives(
            responses_to_archives(batch.join(self._plan, "url"))
        )
        statuses = audit.members.select(
            *_RESPONSE_KEY, "status", "n_rows", "n_rejected"
        )
        write_table(statuses, f"{self.folder}/responses/batch_id={batch_id}")

        max_response_id = F.max("response_id").alias("response_id")
        batch_latest = (
            statuses.where("n_rows > 0").groupBy(*ARCHIVE_KEY).agg(max_response_id)
        )
        incoming, cells = self.store.stage(batch_latest)
        candidates = self.store.read(cells).select(*_RESPONSE_KEY).union(incoming)
        latest = candidates.groupBy(*ARCHIVE_KEY).agg(max_response_id)
        updates, cells = self.store.stage(latest.join(incoming, _RESPONSE_KEY, "semi"))

        def apply_updates(stored: DataFrame) -> DataFrame:
            rows = unpack_records(
                bundles.join(updates, _RESPONSE_KEY, "semi"),
                _RESPONSE_KEY,
                _HEADER_BY_COLUMN,
            )
            return stored.join(updates, ARCHIVE_KEY, "anti").union(
                rows.select(*stored.columns)
            )

        self.store.rewrite(batch_id, cells, apply_updates)

    def result(self) -> DataFrame:
        return self.store.read()


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the recorded responses as a stream and summarize the one stored for each archive."""
    job_factory = partial(
        ArchiveIngest,
        plan=plan_holdings_archives(load(spark, data_dir, "fetch_sources")),
    )
    return (
        replay(load(spark, data_dir, "archive_responses"), job_factory, output)
        .groupBy(*_RESPONSE_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            exact_sum(parse_number(MARKET_VALUE)).alias("total_posicao"),
        )
    )
