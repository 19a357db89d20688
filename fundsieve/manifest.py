"""The pipeline manifest: configuration for ingestion, features, scores and investor profiles."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from fundsieve.columns import REFERENCE_DATE
from fundsieve.sources.files import Location

try:
    import yaml
except ImportError:
    yaml = None


class ManifestError(ValueError):
    """Raised when the manifest cannot be read or references something that does not exist."""


@dataclass(frozen=True)
class FeedSpec:
    """A remote source that publishes one archive of a dataset per period."""

    source_id: int
    dataset: str
    base_url: str
    filename_template: str
    periods: tuple[str, ...] = ()


@dataclass(frozen=True)
class FeatureSpec:
    """A feature definition: a method, its arguments, and adjustments to apply in order."""

    name: str
    method: str
    args: tuple = ()
    adjustments: tuple[str, ...] = ()


@dataclass(frozen=True)
class ScoreSpec:
    """A score definition: a feature or earlier score, standardized within its cross-section."""

    name: str
    feature: str | None
    adjustments: tuple[str, ...] = ()
    score_type: str = "zscore"

    def __post_init__(self):
        if self.score_type != "zscore":
            raise ManifestError(
                f"Score {self.name!r} has unknown type {self.score_type!r}."
            )


@dataclass(frozen=True)
class ProfileSpec:
    """An investor profile, defined by a weight for each metric."""

    name: str
    weights: tuple[tuple[str, float], ...]

    @property
    def score_column(self) -> str:
        return f"score_{self.name}"

    @property
    def rank_column(self) -> str:
        return f"rank_{self.name}"


@dataclass(frozen=True)
class IngestSpec:
    """Source configuration for archive ingestion.

    ``feeds_table`` holds additional feeds, for when there are too many to list in the manifest.
    ``responses_table`` holds recorded responses to replay instead of making network requests.
    ``columns`` lists, per dataset, the header columns to store even if no archive has them.
    """

    feeds: tuple[FeedSpec, ...] = ()
    feeds_table: str | None = None
    responses_table: str | None = None
    columns: Mapping[str, tuple[str, ...]] = field(default_factory=dict)


@dataclass(frozen=True)
class Manifest:
    """The complete model configuration. Each stage requires only its own sections.

    Before ranking, ``fill_missing`` replaces missing numeric values with 0 so that every row gets
    a rank, and ``normalize_weights`` scales each profile's weights to sum to 1.
    """

    ingest: IngestSpec = field(default_factory=IngestSpec)
    group_keys: tuple[str, ...] = ()
    features: Mapping[str, tuple[FeatureSpec, ...]] = field(default_factory=dict)
    scores: tuple[ScoreSpec, ...] = ()
    cross_section: tuple[str, ...] = (REFERENCE_DATE,)
    profiles: tuple[ProfileSpec, ...] = ()
    rank_within: tuple[str, ...] = ()
    fill_missing: bool = False
    normalize_weights: bool = False

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> "Manifest":
        """Validate a parsed YAML or JSON document and build a manifest from it."""
        document = _as_mapping(document, "The manifest")
        feature = _as_mapping(document.get("feature"), "feature")
        datasets = _as_mapping(feature.get("feature_registry"), "feature_registry")
        return cls(
            ingest=_parse_ingest(document),
            group_keys=_as_tuple(feature.get("group_keys")),
            features={
                name: _parse_features(entries) for name, entries in datasets.items()
            },
            scores=_parse_scores(document.get("score")),
            cross_section=_as_tuple(document.get("cross_section") or REFERENCE_DATE),
            profiles=parse_profiles(
                document.get("profile") or document.get("profiles")
            ),
            rank_within=_as_tuple(document.get("rank_within")),
            fill_missing=bool(document.get("fill_missing")),
            normalize_weights=bool(document.get("normalize_weights")),
        )


def load_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load a manifest from any Spark-supported file system: JSON for ``.json``, otherwise YAML."""
    location = Location(spark, path)
    if not location.is_file():
        raise ManifestError(f"There is no manifest file at {path}.")
    is_json = path.endswith(".json")
    if not is_json and yaml is None:
        raise ManifestError(
            "YAML manifests need PyYAML; install it or use a .json manifest."
        )
    parse, parse_error = (
        (json.loads, ValueError) if is_json else (yaml.safe_load, yaml.YAMLError)
    )
    try:
        document = parse(location.read_text())
    except (parse_error, UnicodeDecodeError) as error:
        raise ManifestError(f"The manifest at {path} is unreadable: {error}") from error
    return Manifest.from_document(document)


def save_manifest(spark: SparkSession, document: Mapping[str, Any], path: str) -> None:
    """Write a manifest document as JSON that ``load_manifest`` can read."""
    Location(spark, path).write_text(json.dumps(document, indent=2, ensure_ascii=False))


def parse_profiles(section: Mapping[str, Any] | None) -> tuple[ProfileSpec, ...]:
    """Parse profiles from a mapping of name to weights, ignoring any ``description`` key."""
    profiles = []
    for name, entries in _as_mapping(section, "profile").items():
        weights = _as_mapping(entries, f"Profile {name!r}").items()
        try:
            parsed = tuple(
                (metric, float(w)) for metric, w in weights if metric != "description"
            )
        except (TypeError, ValueError) as error:
            raise ManifestError(
                f"Profile {name!r} has a weight that is no number."
            ) from error
        profiles.append(ProfileSpec(name, parsed))
    return tuple(profiles)


def _parse_ingest(document: Mapping[str, Any]) -> IngestSpec:
    options = _as_mapping(document.get("ingest"), "ingest")
    feeds = [
        _parse_feed(dataset, index, _as_mapping(entry, f"A feed of {dataset!r}"))
        for dataset, entries in _as_mapping(document.get("fetch"), "fetch").items()
        for index, entry in enumerate(_as_tuple(entries), start=1)
    ]
    expected_columns = _as_mapping(options.get("columns"), "columns")
    return IngestSpec(
        feeds=tuple(feeds),
        feeds_table=options.get("feeds_table"),
        responses_table=options.get("responses_table"),
        columns={
            dataset: _as_tuple(names) for dataset, names in expected_columns.items()
        },
    )


def _parse_feed(
    dataset: str, default_source_id: int, entry: Mapping[str, Any]
) -> FeedSpec:
    context = f"A feed of {dataset!r}"
    return FeedSpec(
        source_id=entry.get("source_id", default_source_id),
        dataset=dataset,
        base_url=_get_required(entry, "base_url", context),
        filename_template=_get_required(entry, "filename_template", context),
        periods=tuple(
            str(period)
            for period in _as_tuple(entry.get("periods"))
            if period is not None
        ),
    )


def _parse_features(section: Any) -> tuple[FeatureSpec, ...]:
    specs = []
    for name, entry in _as_mapping(section, "A dataset's features").items():
        context = f"Feature {name!r}"
        entry = _as_mapping(entry, context)
        args = _as_tuple(entry.get("args"))
        adjustments = _as_tuple(entry.get("adjustment"))
        specs.append(
            FeatureSpec(
                name, _get_required(entry, "method", context), args, adjustments
            )
        )
    return tuple(specs)


def _parse_scores(section: Any) -> tuple[ScoreSpec, ...]:
    specs = []
    for name, entry in _as_mapping(section, "score").items():
        entry = _as_mapping(entry, f"Score {name!r}")
        feature = _as_mapping(entry.get("args"), f"The args of score {name!r}").get(
            "feature"
        )
        specs.append(
            ScoreSpec(
                name, feature, _as_tuple(entry.get("adjustment")), entry.get("type")
            )
        )
    return tuple(specs)


def _as_mapping(value: Any, context: str) -> Mapping[str, Any]:
    if value is not None and not isinstance(value, Mapping):
        raise ManifestError(f"{context} must be a mapping, not {type(value).__name__}.")
    return value or {}


def _as_tuple(value: Any) -> tuple:
    """Convert a list, a single value or None to a tuple."""
    if value is None:
        return ()
    return tuple(value) if isinstance(value, (list, tuple)) else (value,)


def _get_required(entry: Mapping[str, Any], key: str, context: str) -> Any:
    if entry.get(key) is None:
        raise ManifestError(f"{context} lacks {key!r}.")
    return entry[key]
