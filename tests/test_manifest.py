"""Tests for manifest loading and validation."""

from dataclasses import replace
from pathlib import Path

import pytest

from fundsieve.manifest import (
    IngestSpec,
    Manifest,
    ManifestError,
    ProfileSpec,
    load_manifest,
    save_manifest,
)
from fundsieve.standard import STANDARD_DOCUMENT

EXAMPLE_MANIFEST_PATH = Path(__file__).parents[1] / "examples" / "manifest.yaml"


def test_example_manifest_matches_standard_model(spark, tmp_path):
    pytest.importorskip("yaml")
    save_manifest(spark, STANDARD_DOCUMENT, f"{tmp_path}/standard.json")
    example = replace(
        load_manifest(spark, str(EXAMPLE_MANIFEST_PATH)), ingest=IngestSpec()
    )
    assert example == load_manifest(spark, f"{tmp_path}/standard.json")


@pytest.mark.parametrize("section", ["profile", "profiles"])
def test_profile_section_accepts_both_keys_and_excludes_description_from_weights(
    section,
):
    manifest = Manifest.from_document(
        {section: {"calm": {"description": "Text.", "size": 1}}}
    )
    assert manifest.profiles == (ProfileSpec("calm", (("size", 1.0),)),)


def test_dataset_accepts_single_feed_or_list_of_feeds():
    feed = {
        "base_url": "u/",
        "filename_template": "{period}.zip",
        "periods": [202501, None],
    }
    feeds = Manifest.from_document(
        {"fetch": {"a": feed, "b": [feed, feed]}}
    ).ingest.feeds
    assert [(f.dataset, f.source_id) for f in feeds] == [("a", 1), ("b", 1), ("b", 2)]
    assert feeds[0].periods == ("202501",)


@pytest.mark.parametrize(
    "document",
    [
        ["not", "a", "mapping"],
        {"score": {"s": {"type": "minmax", "args": {"feature": "x"}}}},
        {"feature": {"feature_registry": {"cda": {"x": {"args": ["v"]}}}}},
        {"fetch": {"cda": {"base_url": "u/"}}},
        {"profile": {"calm": {"size": "heavy"}}},
    ],
)
def test_rejects_malformed_documents(document):
    with pytest.raises(ManifestError):
        Manifest.from_document(document)


@pytest.mark.parametrize("name", ["absent.yaml", "broken.yaml", "broken.json"])
def test_rejects_missing_and_unparseable_files(spark, tmp_path, name):
    for filename in ("broken.yaml", "broken.json"):
        (tmp_path / filename).write_text("{: [")
    with pytest.raises(ManifestError):
        load_manifest(spark, f"{tmp_path}/{name}")
