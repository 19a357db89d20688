"""Base classes for streaming jobs, and a helper that replays a stored table as a stream."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fundsieve.functions.dates import to_year_month
from fundsieve.scratch import new_scratch_path, scratch_scope
from fundsieve.sources.datasets import list_partitions
from fundsieve.sources.files import Location
from fundsieve.sources.tables import is_complete, write_table
from fundsieve.streaming.cells import CellTable

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def _default_state_store_conf(
    spark: SparkSession, keeps_running: bool
) -> Iterator[None]:
    """Apply state store defaults to queries started in the block. Session settings take precedence.

    State outgrows the heap, so it is kept in RocksDB, with one store per core. Changelog
    checkpointing is enabled only if the query ``keeps_running``, because Spark compacts changelogs
    into snapshots in the background. A short-lived query would have to replay them at every start.
    """
    prefix = "spark.sql.streaming.stateStore"
    defaults = {
        f"{prefix}.providerClass": _ROCKSDB_PROVIDER,
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": str(keeps_running).lower(),
        # Tracking row counts for the progress report costs a lookup before every write.
        f"{prefix}.rocksdb.trackTotalNumberOfRows": "false",
        # Otherwise each store preallocates megabytes of disk, however little it holds.
        f"{prefix}.rocksdb.allowFAllocate": "false",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    if (
        spark.conf.get(f"{prefix}.providerClass", _ROCKSDB_PROVIDER)
        == _ROCKSDB_PROVIDER
    ):
        # With version 3, a join saves and loads one state store instead of four. Requires RocksDB.
        defaults["spark.sql.streaming.join.stateFormatVersion"] = "3"
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """Base class for jobs that update the tables in ``folder`` from ``stream``.

    The checkpoint is stored in the same folder, so a new job on that folder resumes where the
    previous one stopped. Reprocessing a batch is idempotent.
    """

    def __init__(self, stream: DataFrame, folder: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer with its sink configured."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with a trigger such as ``processingTime`` (default: ``availableNow``)."""
        writer = self.writer().option("checkpointLocation", f"{self.folder}/checkpoint")
        with _default_state_store_conf(
            self.spark, keeps_running="processingTime" in trigger
        ):
            return writer.trigger(**(trigger or {"availableNow": True})).start()


class BatchJob(StreamJob):
    """A job that merges each micro-batch of new or changed rows using ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's changes. After a crash, Spark retries this with the same batch."""

    def writer(self) -> DataStreamWriter:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(batch, batch_id)

        return self.stream.writeStream.outputMode("update").foreachBatch(process_batch)


class AggregateJob(BatchJob):
    """Upserts the changed rows of a streaming aggregate that is keyed by an entity and a day."""

    def __init__(self, aggregate: DataFrame, folder: str, entity: str, day: str):
        super().__init__(aggregate.withColumn("month", to_year_month(day)), folder)
        self._key = [entity, day]
        self.table = CellTable(
            self.spark, f"{folder}/table", self.stream.schema, entity, "month"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the aggregate rows that changed in this micro-batch."""
        self.table.upsert(batch_id, batch, self._key)

    def result(self) -> DataFrame:
        return self.table.read().drop("month")


def replay(
    df: DataFrame,
    job_factory: Callable[[DataFrame, str], StreamJob],
    folder: str | None = None,
    n_deliveries: int = 3,
) -> DataFrame:
    """Replay a stored table through a streaming job and return the job's final output.

    The rows are randomly split into deliveries, which are moved to the input directory one by one.
    For each, the job restarts from its checkpoint and stops once caught up, like a scheduled run.

    If ``folder`` is given, the deliveries are kept next to the checkpoint that tracks them. Another
    call with the same folder only processes what is left, and does not read ``df`` again.
    """
    spark = df.sparkSession
    with scratch_scope(spark) as scratch_dir:
        staging_dir, input_dir = (
            f"{folder or scratch_dir}/{name}" for name in ("waiting", "inbox")
        )
        if not is_complete(spark, staging_dir):
            with_delivery = df.withColumn(
                "delivery", F.floor(F.rand(seed=0) * n_deliveries)
            )
            write_table(with_delivery, staging_dir, ["delivery"])
        Location(spark, input_dir).make_folder()
        stream = spark.readStream.schema(df.schema).parquet(
            input_dir, recursiveFileLookup=True
        )
        job = job_factory(stream, folder or new_scratch_path(spark, "replay"))
        if Location(spark, input_dir).names():
            job.start().awaitTermination()
        for delivery_id, delivery_path in list_partitions(
            spark, staging_dir, "delivery"
        ).items():
            Location(spark, delivery_path).move_to(f"{input_dir}/{delivery_id}")
            job.start().awaitTermination()
    return job.result()
