"""Test graph and set algorithms against brute-force implementations on adversarial inputs."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import distances_from, group_by_key
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_df,
    record_results,
    rows,
)
from tierwatch.operators import communities, cover, diffusion, reachability
from tierwatch.operators.communities import with_communities
from tierwatch.operators.components import connected_components
from tierwatch.operators.cover import approximate_set_cover
from tierwatch.operators.diffusion import diffuse
from tierwatch.operators.similarity import find_similar_sets


def create_memberships_df(spark, sets):
    pairs = [(key, element) for key, elements in sets.items() for element in elements]
    return create_df(spark, "set_id int, element int", pairs)


def random_sets(seed, num_sets, num_elements, sizes):
    """Generate random sets heavily skewed towards low-numbered elements (Zipf distribution)."""
    rng = Random(seed)
    weights = [1 / (rank + 1) for rank in range(num_elements)]
    return {
        key: set(rng.choices(range(num_elements), weights, k=rng.choice(sizes)))
        for key in range(num_sets)
    }


def test_connected_components_on_long_chain_star_and_random_edges(either_spark):
    rng = Random(1)
    edges = [
        *pairwise(range(300)),
        *((1000, n) for n in range(1001, 1200)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2300, 2600)) for _ in range(250)
    ]
    rng.shuffle(edges)
    neighbours = group_by_key(
        pair for a, b in edges if a != b for pair in ((a, b), (b, a))
    )

    components_df = connected_components(
        create_df(either_spark, "a long, b long", edges), edges_at_once=40
    )

    actual = group_by_key(rows(components_df, "component", "node")).values()
    assert sum(map(len, actual)) == components_df.count()
    assert set(map(frozenset, actual)) == {
        frozenset(distances_from(n, neighbours)) for n in neighbours
    }


def create_edges_df(spark, pairs):
    return create_df(spark, "source int, target int", pairs)


def test_shortest_paths_through_chains_shortcuts_and_cycles(spark):
    edges = [*pairwise(range(32)), (3, 9), (20, 12), (7, 7), (50, 51), (51, 50), (0, 1)]
    terminal_edges = [(31, 100), (12, 101), (5, 101), (51, 102), (51, 102)]
    paths_df = reachability.find_shortest_paths(
        create_edges_df(spark, edges), create_edges_df(spark, terminal_edges)
    )
    neighbours = group_by_key(edges + terminal_edges)
    assert sorted(rows(paths_df)) == sorted(
        (start, node, distance)
        for start in neighbours
        for node, distance in distances_from(start, neighbours).items()
        if node >= 100
    )


def test_shortest_paths_through_hub_stage_no_extra_rows(spark, monkeypatch):
    edges = [(n, 0) for n in range(1, 10_001)] + [(0, -n) for n in range(1, 10_001)]
    terminal_edges = [(-n, 99_999) for n in range(1, 10_001)]
    staged_results = record_results(monkeypatch, reachability, "stage_counted")
    paths_df = reachability.find_shortest_paths(
        create_edges_df(spark, edges), create_edges_df(spark, terminal_edges)
    )
    assert sum(count for _, count in staged_results) == paths_df.count() == 20_001


@pytest.mark.parametrize(
    ("min_similarity", "min_shared", "popular_from"),
    [
        (0.5, 3, 20),
        (0.5, 3, 2),
        (0.5, 3, 10**6),
        (0.3, 2, 20),
        (0.8, 1, 20),
        (0.4, 5, 5),
        (1, 1, 5),
    ],
)
def test_find_similar_sets_matches_brute_force(
    spark, min_similarity, min_shared, popular_from
):
    sets = random_sets(2, 260, 60, (1, 3, 4, 5, 6, 9, 12, 20, 30, 60))
    sets |= {
        900: set(range(8)),
        901: set(range(16)),
        902: set(range(9)),
        903: set(range(18)),
    }
    sets |= {
        904: set(range(32)),
        905: set(range(17)),
        906: set(range(33)),
        907: set(range(34)),
    }
    sets |= {
        910: set(range(400)),
        911: set(range(200)),
        912: set(range(199)),
        913: set(range(8)),
    }

    pairs_df = find_similar_sets(
        create_memberships_df(spark, sets), min_similarity, min_shared, popular_from
    )

    assert_same_rows(
        rows(pairs_df), brute_force.similar_pairs(sets, min_similarity, min_shared)
    )


COVER_PROBLEMS = {
    "random": random_sets(3, 150, 120, (2, 4, 9)),
    "ring": {key: {key, (key + 1) % 12} for key in range(12)},
    "long chain": {key: {key, key + 1} for key in range(3001)},
    "every pair": dict(enumerate(map(set, combinations(range(6), 2)))),
    "largest set is needless": {
        0: {1, 2, 3, 4},
        1: {1, 2, 5},
        2: {3, 4, 6},
        3: {5},
        4: {6},
    },
    "copies": {key: {1, 2} for key in range(50)},
    "nothing": {},
}


@pytest.mark.parametrize("problem", COVER_PROBLEMS)
def test_set_cover_is_small_and_minimal(spark, problem):
    sets = COVER_PROBLEMS[problem]
    selected_ids = [
        set_id
        for (set_id,) in rows(approximate_set_cover(create_memberships_df(spark, sets)))
    ]
    brute_force.assert_small_minimal_cover(selected_ids, sets)


@pytest.mark.parametrize(("length", "width"), [(260_000, 2), (30_000, 5)])
def test_set_cover_of_long_chain_is_near_optimal_in_few_iterations(
    spark, monkeypatch, length, width
):
    element_expr = f"explode(sequence(id, id + {width - 1})) AS element"
    chain_df = spark.range(length).selectExpr("id AS set_id", element_expr)
    iterations = record_results(monkeypatch, cover, "_unrivalled_sets")

    selected_ids = np.sort(approximate_set_cover(chain_df).toArrow()["set_id"])

    assert len(iterations) <= 8 and len(selected_ids) <= 1.1 * length / width
    assert (selected_ids[0], selected_ids[-1]) == (0, length - 1)
    assert (
        np.diff(selected_ids).max()
        <= width
        < (selected_ids[2:] - selected_ids[:-2]).min()
    )


@pytest.mark.parametrize("own_share", [0.25, 1])
def test_diffusion_solves_the_linear_system(spark, own_share):
    sets = random_sets(4, 80, 50, (1, 2, 6))
    values = np.random.default_rng(4).uniform(0, 100, 81)
    incidence = np.array(
        [[element in sets[node] for element in range(50)] for node in sets], float
    )
    incidence = incidence[:, incidence.any(axis=0)]
    transition_matrix = (incidence / incidence.sum(axis=1, keepdims=True)) @ (
        incidence / incidence.sum(axis=0)
    ).T
    solution = np.linalg.solve(
        np.eye(80) - (1 - own_share) * transition_matrix, own_share * values[:80]
    )

    nodes_df = create_df(spark, "node int, value double", enumerate(values))
    diffused_df = diffuse(
        nodes_df, create_memberships_df(spark, sets).toDF("node", "group"), own_share
    )

    expected = dict(enumerate([*solution, values[80]]))
    assert collect_by_key(diffused_df, "node", "diffused") == pytest.approx(
        expected, abs=1e-6, rel=0
    )


def test_diffusion_step_sends_fewer_values_than_edges(spark, monkeypatch):
    sets = {
        key: {*range(key // 2 * 1000, key // 2 * 1000 + 1000), -1} for key in range(6)
    }
    nodes_df = create_df(spark, "node int, value double", [(key, 7.0) for key in sets])
    steps = record_results(monkeypatch, diffusion, "_delivered")
    monkeypatch.setattr(diffusion, "discard", lambda *dfs: None)

    diffused_df = diffuse(
        nodes_df,
        create_memberships_df(spark, sets).toDF("node", "group"),
        own_share=0.999,
    )

    assert collect_by_key(diffused_df, "node", "diffused") == dict.fromkeys(sets, 7.0)
    assert sum(len(sums) for (sums,) in rows(steps[0], "sums")) < 8 * 6006 / 3


def test_communities_are_not_merged_by_a_universal_set_or_element(spark):
    rng = Random(5)
    sets = {
        key: {key % 3 * 100 + n for n in rng.sample(range(10), 6)} | {999}
        for key in range(45)
    }
    sets[99] = set().union(*sets.values())
    labels = collect_by_key(
        with_communities(create_memberships_df(spark, sets)), "element", "community"
    )
    true_groups_by_label = group_by_key(
        (label, element // 100) for element, label in labels.items() if element != 999
    )
    assert sorted(map(list, true_groups_by_label.values())) == [[0], [1], [2]]


def test_label_propagation_step_shuffles_votes_once(spark, monkeypatch, capsys):
    steps = record_results(monkeypatch, communities, "_elect")

    communities_df = with_communities(
        create_memberships_df(spark, {1: {10, 11}, 2: {10, 11}, 3: {12}})
    )

    labels = collect_by_key(communities_df, "element", "community")
    assert labels[10] == labels[11] != labels[12]
    steps[0].explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(_element") == 1
