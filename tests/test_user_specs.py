"""Tests that user-defined spec tables of any size are evaluated correctly."""

import pytest

from fundsieve.definitions import build_definition_query
from fundsieve.plans import user_specs
from fundsieve.sources.tables import create_literal_df
from tests.builders import make_input_table
from tests.compare import assert_matches_sql, assert_rows_equal


@pytest.mark.parametrize(
    "declared", [user_specs.features_from_specs, user_specs.scores_from_specs]
)
def test_specs_match_reference_sql_with_small_chunk_size(
    spark, awkward_dir, monkeypatch, declared
):
    monkeypatch.setattr(user_specs, "SPECS_PER_CHUNK", 4)
    assert_matches_sql(
        declared(spark, awkward_dir),
        awkward_dir,
        build_definition_query(declared.__name__),
    )


def test_evaluates_dependency_chain_of_twelve_thousand_profiles(spark):
    def make_profile_spec(spec_no: int) -> dict:
        weights = [
            {"metric": name, "weight": 1.0} for name in ("x", f"score_{spec_no - 1}")
        ]
        return {"profile": str(spec_no), "spec_no": spec_no, "weights": weights}

    specs_df = make_input_table(
        spark, "profile_specs", [make_profile_spec(n) for n in range(1, 12_001)]
    )
    metrics_df = create_literal_df(
        spark, [("F", 2.0), ("G", None)], "fund string, x double"
    )
    expected = [("F", str(n), 2.0 * n, 1) for n in range(1, 12_001)]
    expected += [("G", str(n), None, 0) for n in range(1, 12_001)]
    assert_rows_equal(
        user_specs.declared_profiles(specs_df, metrics_df, ["fund"], ["x"]), expected
    )
