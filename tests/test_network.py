"""Tests for connected components, look-through and indirect exposure against brute-force results."""

import random
from collections import defaultdict
from itertools import pairwise, permutations

import numpy as np
import pyarrow.dataset as ds
import pytest

from fundsieve.definitions import build_definition_query
from fundsieve.network.credit_exposure import indirect_credit_exposure
from fundsieve.network.lookthrough import compute_lookthrough_concentration
from fundsieve.operators import absorption
from fundsieve.operators.components import find_connected_components
from fundsieve.sources.catalog import load
from fundsieve.sources.tables import create_literal_df
from tests.builders import make_input_table, line
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_jobs,
    parametrize_data_dirs,
    fetch_sql_rows,
)


def compute_reference_shares(edges: list[tuple]) -> dict[tuple, tuple[float, float]]:
    """Return each node's direct share and its total share summed over paths of up to 2^40 edges."""
    edges_by_group, shares = defaultdict(list), {}
    for group, *edge in edges:
        edges_by_group[group].append(edge)
    for group, rows in edges_by_group.items():
        node_index = {node: n for n, node in enumerate({row[0] for row in rows})}
        transitions, gains, total_weights = np.zeros((len(node_index),) * 2), *np.zeros(
            (2, len(node_index))
        )
        for node, target, weight, gain in rows:
            total_weights[node_index[node]] += weight
            gains[node_index[node]] += gain
            if target in node_index:
                transitions[node_index[node], node_index[target]] += weight
        transitions, total_shares = (
            transitions / total_weights[:, None],
            gains / total_weights,
        )
        for _ in range(40):
            total_shares, transitions = (
                total_shares + transitions @ total_shares,
                transitions @ transitions,
            )
        shares |= {
            (group, node): (gains[n] / total_weights[n], total_shares[n])
            for node, n in node_index.items()
        }
    return shares


@pytest.mark.usefixtures("as_on_a_cluster")
def test_connected_components_of_long_chain_hub_and_cycles(spark):
    chain = [f"n{i:03}" for i in random.Random(4).sample(range(150), 150)]
    edges = [("chain", a, b) for a, b in pairwise(chain)]
    edges += [("hub", "z", node) for node in chain] + [("hub", "z", "z")]
    edges += [("loops", *pair) for pair in ["ab", "ba", "ab", "cd", "de", "ec", "ff"]]
    expected = [("chain", node, "n000") for node in chain if node != "n000"]
    expected += [("hub", node, "n000") for node in [*chain, "z"] if node != "n000"]
    expected += [("loops", *pair) for pair in ["ba", "dc", "ec"]]
    edges_df = create_literal_df(spark, edges, "g string, a string, b string")
    assert_rows_equal(find_connected_components(edges_df, "a", "b", ["g"]), expected)


@pytest.fixture
def sweeps_to_absorb(spark, monkeypatch):
    """Return a helper that checks ``compute_absorbed_share`` by brute force and counts its sweeps."""
    solver_calls = []
    original_solve = absorption._solve_blocks
    monkeypatch.setattr(
        absorption,
        "_solve_blocks",
        lambda rows: solver_calls.append(1) or original_solve(rows),
    )

    def verify_and_count_sweeps(edges: list[tuple], **options) -> int:
        schema = "g string, node string, target string, weight double, gain double"
        edges_df = create_literal_df(spark, edges, schema)
        shares_df = absorption.compute_absorbed_share(edges_df, "g", 1e-8, **options)
        actual = {(group, node): share for group, node, share in shares_df.collect()}
        for node_key, (_, total_share) in compute_reference_shares(edges).items():
            assert actual.get(node_key, 0.0) == pytest.approx(total_share, abs=1e-7)
        return len(solver_calls)

    return verify_and_count_sweeps


def make_cross_holdings(group: str, adjacency: list[list[int]]) -> list[tuple]:
    """Build edges for funds that hold 99.9% in the listed funds, with random credit in the rest."""
    edges, rng = [], random.Random(1)
    for fund, targets in enumerate(adjacency):
        edges.append((group, str(fund), None, 1.0, rng.random()))
        edges += [
            (group, str(fund), str(target), 999 / len(targets), 0.0)
            for target in targets
        ]
    return edges


CLIQUE_GRAPH = make_cross_holdings(
    "clique", [[*range(n), *range(n + 1, 34)] for n in range(34)]
)
RANDOM_GRAPH = make_cross_holdings(
    "web", [random.Random(n).sample(range(200), 3) for n in range(200)]
)


def ring(size: int, reach: int) -> list[tuple]:
    """Build a ring where each fund holds the next ``reach`` funds and neighbours have distant ids."""
    offsets = [377 * (hop + 1) for hop in range(reach)]
    return make_cross_holdings(
        "ring", [[(n + offset) % size for offset in offsets] for n in range(size)]
    )


def test_nearly_closed_cycles_converge_in_one_sweep_within_a_block(sweeps_to_absorb):
    assert sweeps_to_absorb(CLIQUE_GRAPH + RANDOM_GRAPH + ring(200, reach=3)) == 1


def test_nearly_closed_cycles_converge_in_tens_of_sweeps_across_blocks(
    sweeps_to_absorb,
):
    assert (
        sweeps_to_absorb(
            CLIQUE_GRAPH + RANDOM_GRAPH + ring(200, reach=1), block_size=20
        )
        < 60
    )


def test_absorption_through_hubs_chains_and_closed_cliques(sweeps_to_absorb):
    edges = [("g", a, b, 1.0, 0.0) for a, b in permutations("abcde", 2)]
    edges += [("g", f"c{i}", f"c{i + 1}", 1.0, 0.0) for i in range(40)]
    edges += [("g", "c40", None, 4.0, 1.0), ("g", "c40", "a", 1.0, 0.0)]
    for feeder in "vwxyz":
        edges += [("g", "hub", feeder, 1.0, 0.0), ("g", feeder, "hub", 9999.0, 0.0)]
    edges += [("g", "v", None, 1.0, 1.0), ("g", "w", "unknown", 2.0, 0.0)]
    assert sweeps_to_absorb(edges, block_size=4) < 40


def test_positions_of_two_master_funds_are_not_replicated_per_feeder(
    spark, intermediates
):
    size, expected = 300, []
    holding_rows = [line("M", 1, f"I{n}") for n in range(size)]
    holding_rows += [line("N", 1, f"I{n + size // 2}") for n in range(size)]
    for n in range(1, size):
        holding_rows += [
            line(f"F{n}", *position)
            for position in [(n, "M"), (size - n, "N"), (7, f"I{2 * n}")]
        ]
        weights = np.zeros(2 * size)
        weights[:size] += n / size
        weights[size // 2 : size // 2 + size] += (size - n) / size
        weights[2 * n] += 7
        hhi = float(np.square(weights / weights.sum()).sum())
        expected.append((f"F{n}", hhi, int(np.count_nonzero(weights))))
    actual_df = compute_lookthrough_concentration(
        make_input_table(spark, "fund_holdings", holding_rows)
    )
    feeders_df = actual_df.where("cnpj_fundo_classe LIKE 'F%'")
    assert_rows_equal(
        feeders_df.select("cnpj_fundo_classe", "lookthrough_hhi", "n_issuers"), expected
    )

    row_counts = {
        tuple(df.columns): ds.dataset(path).count_rows()
        for path, df in intermediates.items()
    }
    n_ranked_rows = next(
        n_rows for columns, n_rows in row_counts.items() if "place" in columns
    )
    assert n_ranked_rows >= 2 * len(expected) and max(row_counts.values()) <= len(
        holding_rows
    )


def test_unlinked_fund_positions_are_materialised_once_without_stake_rows(
    spark, intermediates
):
    holding_rows = [
        line(f"U{fund}", 1, f"I{n}") for fund in range(30) for n in range(4)
    ]
    holding_rows += [
        line("F", 1, "M"),
        line("F", 1, "I0"),
        line("M", 1, "I0"),
        line("M", 1, "I1"),
    ]
    holding_rows += [line("F", 1, "M", period="202502")]
    holding_rows += [
        line(amount, amount, issuer)
        for amount in ("1e200", "1e-200")
        for issuer in "AB"
    ]
    expected = [(f"U{fund}", "202501", 0.25, 0.25, 4, 0.0) for fund in range(30)]
    expected += [
        (fund, "202501", 0.5, 0.5, 2, 0.0) for fund in ("M", "1e200", "1e-200")
    ]
    expected += [("F", "202501", 0.5, 0.625, 2, 0.0), ("F", "202502", 1.0, 1.0, 1, 0.0)]
    assert_rows_equal(
        compute_lookthrough_concentration(
            make_input_table(spark, "fund_holdings", holding_rows)
        ),
        expected,
    )

    row_counts = [ds.dataset(path).count_rows() for path in intermediates]
    assert [n_rows for n_rows in row_counts if n_rows >= 30] == [
        len(holding_rows),
        len(expected),
    ]


@pytest.mark.parametrize("hub_links", [0, 1])
def test_lookthrough_is_independent_of_hub_threshold(spark, awkward_dir, hub_links):
    holdings_df = load(spark, awkward_dir, "fund_holdings")
    actual_df = compute_lookthrough_concentration(holdings_df, hub_links=hub_links)
    assert_matches_sql(
        actual_df, awkward_dir, build_definition_query("lookthrough_concentration")
    )


@pytest.mark.parametrize("hub_links", [0, 1])
def test_lookthrough_is_unchanged_when_small_blocks_are_bundled(
    spark, awkward_dir, hub_links
):
    holdings_df = load(spark, awkward_dir, "fund_holdings")
    actual_df = compute_lookthrough_concentration(
        holdings_df, hub_links=hub_links, copied_rows=0
    )
    assert_matches_sql(
        actual_df, awkward_dir, build_definition_query("lookthrough_concentration")
    )


@parametrize_jobs(indirect_credit_exposure)
@parametrize_data_dirs("small_dir", "awkward_dir")
def test_indirect_credit_exposure(result, data_dir):
    edges_sql = f"""
        SELECT period, cnpj_fundo_classe, if(tp_aplic = 'Cotas de Fundos', cpf_cnpj_emissor, NULL),
            value::DOUBLE, if(is_credit, value, 0)::DOUBLE
        FROM ({build_definition_query("parsed_holdings")}) WHERE value > 0 AND cnpj_fundo_classe IS NOT NULL
    """
    expected = compute_reference_shares(fetch_sql_rows(data_dir, edges_sql))
    rows = result.collect()
    assert sorted((row.period, row.cnpj_fundo_classe) for row in rows) == sorted(
        expected
    )
    for fund, period, direct_share, total_share in rows:
        assert (direct_share, total_share) == pytest.approx(
            expected[period, fund], abs=1e-7
        )
        assert 0 <= direct_share <= total_share <= 1
