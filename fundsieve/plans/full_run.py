"""End-to-end monthly pipeline, from archive ingestion to ranking, resumable by a new process."""

import hashlib
import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fundsieve.manifest import Manifest, ManifestError, load_manifest, save_manifest
from fundsieve.operators.features import validate_specs
from fundsieve.operators.methods import BUILT_IN_METHODS, Methods
from fundsieve.plans.ingest import resolve_reference_date, ingest_manifest
from fundsieve.plans.recorded_feeds import (
    RECORDING_DATE,
    build_recorded_manifest_document,
)
from fundsieve.plans.stages import (
    FEATURE_TABLE,
    RANK_TABLE,
    SCORE_TABLE,
    get_feature_input_paths,
    stage_path,
    write_features,
    write_ranks,
    write_scores,
)
from fundsieve.scratch import new_scratch_path
from fundsieve.sources.datasets import read_dataset, list_partitions
from fundsieve.sources.files import Location
from fundsieve.sources.tables import is_complete, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage. ``run`` writes ``output`` and returns its row count.

    ``settings`` holds everything the output depends on other than the upstream stages.
    """

    name: str
    output: str
    settings: tuple
    run: Callable[[], int]
    is_stored: Callable[[], bool]


class StageOutcome(NamedTuple):
    """A stage's final status (``done``, ``reused``, ``failed`` or ``not_run``) and row count."""

    stage: str
    status: str
    n_rows: int | None = None


class RunFailedError(RuntimeError):
    """Raised when a stage fails. ``outcomes`` covers all stages, and the cause is chained."""

    def __init__(self, stage: str, outcomes: list[StageOutcome]):
        super().__init__(f"The run stopped in its {stage} stage.")
        self.outcomes = outcomes


def run_pipeline(
    spark: SparkSession,
    manifest_path: str,
    output: str,
    reference_date: str | None = None,
    *,
    storage: str = "parquet",
    resume: bool = False,
    methods: Methods = BUILT_IN_METHODS,
    replacements: Mapping[str, Callable[[Stage], int]] | None = None,
) -> list[StageOutcome]:
    """Ingest, build features, score and rank. Each stage reads the previous stage's stored output.

    Raises ``RunFailedError`` at the first stage that fails. With ``resume``, stages that a previous
    run in ``output`` completed with the same settings are reused, and that run's reference date is
    the default. ``replacements`` maps a stage name to a function that overrides the stage.
    """
    manifest = load_manifest(spark, manifest_path)
    all_features = [spec for specs in manifest.features.values() for spec in specs]
    validate_specs(manifest.group_keys, all_features, methods)
    if not manifest.profiles:
        raise ManifestError("The manifest has no profiles.")

    state = _RunState(spark, output)
    previous_state = state.load() if resume else {}
    resolved_date = resolve_reference_date(
        reference_date or previous_state.get("reference_date")
    )
    stages = _build_stages(spark, manifest, output, resolved_date, storage, methods)
    for index, stage in enumerate(stages):
        if replacement := (replacements or {}).get(stage.name):
            stages[index] = replace(stage, run=partial(replacement, stage))
    return _run_stages(
        stages, previous_state.get("stages", {}), partial(state.save, resolved_date)
    )


def _build_stages(
    spark: SparkSession,
    manifest: Manifest,
    output: str,
    reference_date: str,
    storage: str,
    methods: Methods,
) -> list[Stage]:
    required_paths = get_feature_input_paths(output, manifest).values()

    def run_ingest() -> int:
        ingest_manifest(spark, manifest, output, reference_date, storage=storage)
        return sum(read_dataset(spark, path).count() for path in required_paths)

    def is_ingested() -> bool:
        return all(list_partitions(spark, path) for path in required_paths)

    stages = [
        Stage(
            "ingest",
            output,
            (manifest.ingest, reference_date, storage),
            run_ingest,
            is_ingested,
        )
    ]

    def add_stage(
        name: str, write_fn: Callable[..., int], table: str, *settings
    ) -> None:
        output_path = stage_path(output, table, storage)
        run = partial(write_fn, spark, stages[-1].output, manifest, output_path)
        stages.append(
            Stage(
                name,
                output_path,
                settings,
                run,
                partial(is_complete, spark, output_path),
            )
        )

    feature_writer = partial(write_features, methods=methods)
    add_stage(
        "features",
        feature_writer,
        FEATURE_TABLE,
        manifest.group_keys,
        manifest.features,
    )
    add_stage(
        "scores", write_scores, SCORE_TABLE, manifest.scores, manifest.cross_section
    )
    add_stage("ranking", write_ranks, RANK_TABLE, manifest)
    return stages


def _run_stages(
    stages: list[Stage],
    previous_states: Mapping[str, dict],
    save_states: Callable[[dict], None],
) -> list[StageOutcome]:
    outcomes, states = [], {}
    for index, stage in enumerate(stages):
        settings_hash = hashlib.sha256(repr(stage.settings).encode()).hexdigest()
        done_state = {"status": "done", "settings": settings_hash}
        saved_state = previous_states.get(stage.name, {})
        if done_state.items() <= saved_state.items() and stage.is_stored():
            states[stage.name] = saved_state
            outcomes.append(StageOutcome(stage.name, "reused", saved_state["n_rows"]))
            continue
        # Rerunning a stage invalidates all downstream outputs, so drop them from the saved state.
        previous_states = {}
        save_states({**states, stage.name: {"status": "running"}})
        try:
            n_rows = stage.run()
        except Exception as error:
            save_states({**states, stage.name: {"status": "failed"}})
            outcomes.append(StageOutcome(stage.name, "failed"))
            outcomes += [
                StageOutcome(downstream.name, "not_run")
                for downstream in stages[index + 1 :]
            ]
            raise RunFailedError(stage.name, outcomes) from error
        states[stage.name] = {**done_state, "n_rows": n_rows}
        save_states(states)
        log.info("The %s stage is done with %d rows.", stage.name, n_rows)
        outcomes.append(StageOutcome(stage.name, "done", n_rows))
    return outcomes


class _RunState:
    """The state of each stage, persisted in the output folder."""

    def __init__(self, spark: SparkSession, output: str):
        self._file = Location(spark, f"{output}/_run_state.json")

    def load(self) -> dict:
        """Return the saved state, or an empty dict if the file is missing or truncated."""
        try:
            return json.loads(self._file.read_text()) if self._file.exists() else {}
        except ValueError:
            return {}

    def save(self, reference_date: str, stages: dict) -> None:
        state = {"reference_date": reference_date, "stages": stages}
        self._file.write_text(json.dumps(state, indent=2))


def archives_to_rankings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    reference_date: str | None = RECORDING_DATE,
) -> DataFrame:
    """Run the standard model on the recorded archives and return the ranked table."""
    folder = output or new_scratch_path(spark, "full_run")
    manifest_path = f"{folder}/manifest.json"
    output = f"{folder}/output"
    save_manifest(spark, build_recorded_manifest_document(data_dir), manifest_path)
    run_pipeline(spark, manifest_path, output, reference_date)
    return read_table(spark, stage_path(output, RANK_TABLE))
