"""Features and rankings updated incrementally from a stream of holdings rows.

Each batch is reduced to partial aggregates (subtotals), which are merged in a single shuffle with
those stored for the same cells (month and fund bucket). The features of these cells are then
computed from the subtotals, so no raw rows are stored, distinct counts stay exact, and late rows
are never dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundsieve.columns import FILING_ID, FUND, PERIOD, REPORTED_DAY
from fundsieve.operators.features import IncrementalFeatures
from fundsieve.operators.profiles import add_profile_ranks
from fundsieve.operators.rollup import MEMBER
from fundsieve.operators.scores import add_scores
from fundsieve.plans.filings import (
    FILING_KEY,
    REPORT_DATE,
    REPORT_MONTH,
    filter_valid_holdings,
    drop_superseded_filings,
)
from fundsieve.scratch import materialize
from fundsieve.sources.catalog import load
from fundsieve.sources.files import Location
from fundsieve.sources.partitioned import PartitionedTable
from fundsieve.standard import FEATURE_INPUTS, HOLDINGS, MONTHLY_MODEL
from fundsieve.streaming.cells import CellTable
from fundsieve.streaming.jobs import BatchJob, replay


class LiveFeatures(BatchJob):
    """Maintains the standard features per fund and month."""

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        month_col: str = PERIOD,
        extra_keys: Sequence[str] = (),
    ):
        super().__init__(stream, folder)
        if Location(self.spark, f"{folder}/subtotals").exists():
            raise ValueError(
                f"{folder} keeps its subtotals in an older layout; use a new folder."
            )
        self._kept_apart = extra_keys
        self._model = IncrementalFeatures(
            stream, [FUND, month_col], MONTHLY_MODEL.features[HOLDINGS]
        )
        subtotals = self._model.subtotals(stream, extra_keys)
        self._subtotals = CellTable(
            self.spark, f"{folder}/members", subtotals.schema, FUND, month_col
        )
        schema = self._model.features(subtotals).schema
        n_buckets = self._subtotals.n_buckets
        self.features = CellTable(
            self.spark, f"{folder}/features", schema, FUND, month_col, n_buckets
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._update_features(batch, batch_id)

    def result(self) -> DataFrame:
        return self.features.read()

    def _update_features(self, batch: DataFrame, batch_id: int) -> list[str]:
        """Update the cells affected by the batch and return their names."""

        def merge_subtotals(subtotals: DataFrame, task_col: str) -> DataFrame:
            return self._model.merged(subtotals, [*self._kept_apart, task_col])

        def recompute_features(_: DataFrame) -> DataFrame:
            return self._features_of(self._subtotals.read(cells))

        batch_subtotals = self._model.subtotals(batch, self._kept_apart)
        cells = self._subtotals.merge(
            batch_id, batch_subtotals, MEMBER, merge_subtotals
        )
        self.features.rewrite(batch_id, cells, recompute_features)
        return cells

    def _features_of(self, subtotals: DataFrame) -> DataFrame:
        return self._model.finished(subtotals)


class LiveRankings(LiveFeatures):
    """Maintains the rankings per report month, based on the latest filing of every report."""

    def __init__(self, stream: DataFrame, folder: str):
        super().__init__(
            filter_valid_holdings(stream),
            folder,
            REPORT_MONTH,
            [REPORT_DATE, FILING_ID],
        )
        rank_fields = [
            f"{p.score_column} double, {p.rank_column} bigint"
            for p in MONTHLY_MODEL.profiles
        ]
        schema = StructType.fromDDL(
            ", ".join([f"{FUND} string, {REPORT_MONTH} string", *rank_fields])
        )
        self.rankings = PartitionedTable(
            self.spark, f"{folder}/rankings", REPORT_MONTH, schema
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Re-rank the affected months in full, since one fund affects every score in its month."""
        if cells := self._update_features(batch, batch_id):
            features = self.features.read(self.features.whole_months(cells))
            scored = add_scores(features, MONTHLY_MODEL.scores, [REPORT_MONTH])
            ranked = add_profile_ranks(scored, MONTHLY_MODEL.profiles, [REPORT_MONTH])
            self.rankings.replace_partitions(ranked.select(*self.rankings.schema.names))

    def result(self) -> DataFrame:
        return self.rankings.read()

    def _features_of(self, subtotals: DataFrame) -> DataFrame:
        """Compute monthly features, re-aggregating only funds with several reports in a month."""
        filings = materialize(self._model.finished(subtotals, self._kept_apart))
        reports = drop_superseded_filings(filings, filings)
        n_reports = F.count("*").over(Window.partitionBy(FUND, REPORT_MONTH))
        with_counts = reports.withColumn("n_reports", n_reports)
        multi_report_keys = with_counts.where("n_reports > 1").select(
            *FILING_KEY, REPORT_MONTH
        )
        staged_keys, cells = self._subtotals.stage(multi_report_keys)
        single_report_features = reports.join(staged_keys, FILING_KEY, "anti").drop(
            *self._kept_apart
        )
        multi_report_subtotals = self._subtotals.read(cells).join(
            staged_keys, FILING_KEY, "semi"
        )
        return single_report_features.unionByName(
            self._model.features(multi_report_subtotals)
        )


def stream_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay all holdings as a stream and return the monthly feature table."""
    holdings = load(spark, data_dir, "fund_holdings").select(
        FUND, PERIOD, *FEATURE_INPUTS
    )
    return replay(holdings, LiveFeatures, output)


def stream_rankings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay all new, late and corrected filings as a stream and return the monthly rankings."""
    holdings = load(spark, data_dir, "fund_holdings")
    filing_rows = holdings.select(FUND, REPORTED_DAY, FILING_ID, *FEATURE_INPUTS)
    return replay(filing_rows, LiveRankings, output)
