"""Partitioned tables for streaming jobs. A batch rewrites only the affected partitions (cells)."""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundsieve.functions.names import quoted
from fundsieve.scratch import materialize_with_metrics
from fundsieve.sources.files import Location
from fundsieve.sources.tables import (
    rebalance_for_write,
    create_literal_df,
    overwrite_partitions,
)

# Target number of rows per write task in ``merge``.
ROWS_PER_LANE = 400_000

_SAMPLES_PER_WRITE_TASK = 200
_WRITE_TASK = "_lane"

# Maps each cell to (row count, estimated row count of its largest entity).
CellSizes = dict[str, tuple[int, int]]


@dataclass(frozen=True)
class _TableVersion:
    """Table metadata after a batch. ``slots`` maps each cell to the active one of its two folders.

    ``sizes`` holds the input size of each merged cell and is used only to plan the shuffle.
    """

    n_buckets: int
    number: int = 0
    batch_id: int | None = None
    slots: dict[str, int] = field(default_factory=dict)
    sizes: CellSizes = field(default_factory=dict)


class CellTable:
    """A single-writer table partitioned into cells by ``month`` and hash bucket of ``entity``.

    Each cell is double-buffered in two folders. A batch reads the active one and writes the other,
    then a version file commits all its cells atomically. Rows are therefore written once per batch,
    a crash leaves the table unchanged, and retrying a batch is idempotent. A DataFrame from
    ``read`` stays valid during the next batch, but no longer.

    The first batch fixes the number of buckets. The default scales with the cluster size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        entity: str,
        month: str | None = None,
        n_buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._entity, self._month = entity, month
        self._empty = _TableVersion(
            n_buckets or max(4, spark.sparkContext.defaultParallelism // 2)
        )
        self.n_buckets = self._version().n_buckets

    def stage(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Materialize ``df`` and return it with its cells. Needs the entity and month columns."""
        staged, metrics = materialize_with_metrics(
            df, cells=F.collect_set(self._cell())
        )
        return staged, sorted(metrics["cells"])

    def cells_of(self, df: DataFrame) -> CellSizes:
        """Return the cells of ``df`` and their sizes. Use when a rescan is cheaper than ``stage``."""
        fraction = min(1.0, _SAMPLES_PER_WRITE_TASK / ROWS_PER_LANE)
        # Count cells exactly, but estimate entity sizes from a sample to limit the number of groups.
        sampled_entity = F.when(F.rand(seed=0) < fraction, F.col(self._entity))
        sizes = (
            df.select(self._cell().alias("cell"), sampled_entity.alias("entity"))
            .groupBy("cell", "entity")
            .agg(F.count("*").alias("n_rows"), F.count("entity").alias("n_sampled"))
            .groupBy("cell")
            .agg(F.sum("n_rows"), F.ceil(F.max("n_sampled") / fraction))
        )
        return {
            cell: (n_rows, max_entity_rows)
            for cell, n_rows, max_entity_rows in sorted(sizes.collect())
        }

    def whole_months(self, cells: Collection[str]) -> list[str]:
        """Return all stored cells that share a month with any of ``cells``."""
        months = {cell.rpartition("-")[0] for cell in cells}
        return [
            cell for cell in self._version().slots if cell.rpartition("-")[0] in months
        ]

    def read(self, cells: Collection[str] | None = None) -> DataFrame:
        """Read the given cells, or the whole table by default."""
        slots = self._version().slots
        selected_cells = slots.keys() if cells is None else slots.keys() & cells
        if not selected_cells:
            return create_literal_df(self.spark, [], self.schema)
        paths = [
            f"{self.path}/cell={cell}-slot{slots[cell]}"
            for cell in sorted(selected_cells)
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def rewrite(
        self,
        batch_id: int,
        cells: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite ``cells`` with ``transform`` of their rows, which must leave no cell empty."""

        def prepare_write(stored: DataFrame, partition_col: Column) -> DataFrame:
            df = transform(stored).select(*quoted(self.schema.names), partition_col)
            return rebalance_for_write(df, ["cell"])

        self._replace(batch_id, cells, prepare_write, sizes={})

    def merge(
        self,
        batch_id: int,
        df: DataFrame,
        salt_col: str,
        aggregate: Callable[[DataFrame, str], DataFrame],
    ) -> list[str]:
        """Aggregate ``df`` with the stored rows of its cells in one shuffle and return those cells.

        ``aggregate`` must group by the entity, the month, ``salt_col`` and the column passed to it.
        """
        sizes = self._with_stored(self.cells_of(df))
        cells = list(sizes)

        def prepare_write(stored: DataFrame, partition_col: Column) -> DataFrame:
            merged = aggregate(
                self._in_lanes(stored.unionByName(df), sizes, salt_col), _WRITE_TASK
            )
            output_df = merged.select(*quoted(self.schema.names), partition_col)
            # Clustering by entity improves compression, both on disk and in the next shuffle.
            return output_df.sortWithinPartitions("cell", self._entity)

        self._replace(batch_id, cells, prepare_write, sizes)
        return cells

    def upsert(self, batch_id: int, df: DataFrame, key: Sequence[str]) -> None:
        """Insert the rows of ``df``, replacing stored rows with the same ``key``."""
        df, cells = self.stage(df)
        self.rewrite(
            batch_id,
            cells,
            lambda stored: stored.join(df, [*key], "anti").unionByName(df),
        )

    def _replace(
        self,
        batch_id: int,
        cells: Sequence[str],
        prepare_write: Callable[[DataFrame, Column], DataFrame],
        sizes: CellSizes,
    ) -> None:
        """Write ``prepare_write(stored rows, partition column)`` and commit a new table version."""
        version = self._version()
        if not cells or version.batch_id == batch_id:
            return
        slots = {cell: 1 - version.slots.get(cell, 1) for cell in cells}
        slot = self._cell().isin([cell for cell in cells if slots[cell]]).cast("int")
        partition_col = F.concat(
            self._cell(), F.lit("-slot"), slot.cast("string")
        ).alias("cell")
        overwrite_partitions(
            prepare_write(self.read(cells), partition_col), self.path, ["cell"]
        )
        unchanged_sizes = {
            cell: size for cell, size in version.sizes.items() if cell not in slots
        }
        version = _TableVersion(
            self.n_buckets,
            version.number + 1,
            batch_id,
            version.slots | slots,
            unchanged_sizes | sizes,
        )
        self._version_file(version.number).write_text(json.dumps(asdict(version)))

    def _with_stored(self, incoming_sizes: CellSizes) -> CellSizes:
        """Add the stored sizes to ``incoming_sizes``, using the version metadata to avoid a scan.

        These sums are overestimates, so a stored cell is recounted if its recorded size would split
        its entities across several write tasks. A cell with no recorded size is also recounted.
        """
        version = self._version()
        stored_sizes = {
            cell: (n_rows, max_entity_rows)
            for cell, (n_rows, max_entity_rows) in version.sizes.items()
            if max_entity_rows <= ROWS_PER_LANE
        }
        if (
            cells_to_recount := (incoming_sizes.keys() & version.slots.keys())
            - stored_sizes.keys()
        ):
            stored_sizes |= self.cells_of(self.read(cells_to_recount))
        sizes = {}
        for cell, (n_rows, max_entity_rows) in incoming_sizes.items():
            n_stored, max_stored_entity_rows = stored_sizes.get(cell, (0, 0))
            sizes[cell] = (n_rows + n_stored, max_entity_rows + max_stored_entity_rows)
        return sizes

    def _in_lanes(self, df: DataFrame, sizes: CellSizes, salt_col: str) -> DataFrame:
        """Repartition so that each cell has its own write tasks, in proportion to its size.

        Each entity goes to a single task unless its cell has an entity too large for one. Then all
        entities in that cell are salted by ``salt_col`` across as many tasks as the largest needs.
        """
        with_cell = df.withColumn("_cell", self._cell())
        task_ranges, n_tasks = [], 0
        for cell, size in sizes.items():
            n_cell_tasks, n_salt_buckets = (
                max(1, ceil(n_rows / ROWS_PER_LANE)) for n_rows in size
            )
            task_ranges.append((cell, n_tasks, n_cell_tasks, n_salt_buckets))
            n_tasks += n_cell_tasks
        schema = "_cell string, _from int, _width int, _spread int"
        ranges_df = create_literal_df(self.spark, task_ranges, schema)
        salt = F.pmod(F.hash(salt_col), "_spread").cast("long")
        task_id = F.col("_from") + F.pmod(F.hash(self._entity) + salt, "_width")
        with_task = with_cell.join(F.broadcast(ranges_df), "_cell").withColumn(
            _WRITE_TASK, task_id.cast("int")
        )
        return with_task.select(*quoted(df.columns), _WRITE_TASK).repartitionById(
            n_tasks, _WRITE_TASK
        )

    def _cell(self) -> Column:
        bucket = F.pmod(F.xxhash64(self._entity), F.lit(self.n_buckets))
        if not self._month:
            return bucket.cast("string")
        # Non-numeric months may share a cell. The only cost is a larger rewrite.
        return F.concat_ws("-", F.regexp_extract(self._month, "[0-9]{0,8}", 0), bucket)

    def _version(self) -> _TableVersion:
        """Load the latest of the two version files, ignoring any that is partially written."""
        files = filter(Location.exists, map(self._version_file, (0, 1)))
        texts = [text for text in map(Location.read_text, files) if text.endswith("}}")]
        versions = (_TableVersion(**json.loads(text)) for text in texts)
        return max(versions, key=lambda version: version.number, default=self._empty)

    def _version_file(self, version_number: int) -> Location:
        return Location(self.spark, f"{self.path}/_version{version_number % 2}.json")
