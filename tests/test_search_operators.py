"""Test the skyline, top-k and set similarity join operators against brute-force results."""

import random
from itertools import combinations, product

import pytest

from fundsieve.operators import best_matches, joins
from fundsieve.operators.best_matches import top_k_per_weighting
from fundsieve.operators.similarity import find_similar_sets
from fundsieve.operators.skyline import skyline
from fundsieve.sources.tables import create_literal_df
from tests.compare import assert_rows_equal

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

MEASURES_SCHEMA = "x double, y double, z double"


def random_point(rng: random.Random, n_levels: int) -> tuple:
    return tuple(float(rng.randrange(n_levels)) for _ in range(3))


@pytest.mark.parametrize("trade_off", [0, 1], ids=["small skyline", "huge skyline"])
def test_skyline_matches_brute_force(spark, trade_off):
    rng = random.Random(1)
    uniform_points = [random_point(rng, 15) for _ in range(600)]
    points = [
        (rng.choice("aab"), x, y, z // 5 - trade_off * (x + y))
        for x, y, z in uniform_points
    ]

    def dominates(left, right):
        return (
            left != right
            and left[0] == right[0]
            and all(a >= b for a, b in zip(left, right))
        )

    expected = {
        point for point in points if not any(dominates(p, point) for p in points)
    }
    df = create_literal_df(spark, points, f"g string, {MEASURES_SCHEMA}")
    assert_rows_equal(skyline(df, ["g"], "xyz", points_per_block=60), expected)


@pytest.mark.parametrize("n_candidates", [0, 2, 400])
def test_top_k_per_weighting_matches_brute_force(
    spark, configure, monkeypatch, n_candidates
):
    monkeypatch.setattr(best_matches, "WEIGHTINGS_PER_PASS", 10)
    rng = random.Random(2)
    candidates = [(f"c{i}", *random_point(rng, 4)) for i in range(n_candidates)]
    weightings = [(i, *w) for i, w in enumerate(product([0.1, 0.2, -0.3], repeat=3))]
    expected = []
    for weighting_id, *weights in weightings:
        utility = {
            name: sum(w * x for w, x in zip(weights, xs)) for name, *xs in candidates
        }
        top_k = sorted(utility, key=lambda name: (-round(utility[name], 9), name))[:5]
        expected += [
            (weighting_id, name, utility[name], rank)
            for rank, name in enumerate(top_k, 1)
        ]

    configure({"execution.arrow.maxRecordsPerBatch": "16"})
    candidates_df = create_literal_df(
        spark, candidates, f"name string, {MEASURES_SCHEMA}"
    )
    weightings_df = create_literal_df(
        spark, weightings, f"number int, {MEASURES_SCHEMA}"
    )
    assert_rows_equal(
        top_k_per_weighting(candidates_df, "name", weightings_df, "number", "xyz", 5),
        expected,
    )


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_find_similar_sets_matches_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 4)
    rng = random.Random(3)
    base_sets = [set(rng.sample(range(90), size)) for size in (2, 4, 5, 8, 20, 45, 70)]
    sets = {}
    for set_id in range(200):
        base_set = rng.choice(base_sets)
        toggled_items = rng.sample(
            range(90), rng.choice([0, 1, rng.randrange(len(base_set))])
        )
        sets[f"o{set_id}"] = (base_set ^ set(toggled_items)) | {-1}
    expected = [
        ("g", a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(sets.items()), 2)
        if min(len(x), len(y)) >= 4 and len(x & y) / len(x | y) >= threshold
    ]
    rows = [
        ("g", set_id, item)
        for set_id, items in sets.items()
        for item in [*items, -1, None]
    ]
    rows += [("another group", "o0", item) for item in sets["o1"]]
    df = create_literal_df(spark, rows, "g string, who string, what int")
    assert expected
    assert_rows_equal(
        find_similar_sets(df, "g", "who", "what", threshold, min_size=4), expected
    )
