"""Validate graph algorithms against brute-force implementations on graphs with hubs, long paths and cycles."""

import random
from itertools import combinations, pairwise

import pytest

from statustide.operators.graph import cores
from statustide.operators.graph.adjacency import symmetrize_edges
from statustide.operators.graph.contraction import (
    connected_components,
    modularity_communities,
)
from statustide.operators.graph.forest import find_roots
from statustide.operators.graph.pagerank import pagerank
from statustide.operators.stored import materialize
from statustide.plans.hashtags.associations import hashtag_communities
from statustide.plans.network.mentions import mention_core_numbers
from tests import brute_force
from tests.comparison import fetch_duckdb_rows, rows

EDGE_SCHEMA = "source string, target string"
WEIGHTED_EDGE_SCHEMA = f"{EDGE_SCHEMA}, weight long"
HASHTAG_EDGES_SQL = """
    SELECT a, b, count(*) FROM unique_statuses, unnest(tags) firsts(a), unnest(tags) seconds(b)
    WHERE a < b GROUP BY ALL HAVING count(*) >= 2
"""


def named(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{i:03d}" for i in range(count)]


def generate_edges_with_hub(seed: int) -> list[tuple[str, str]]:
    """Generate random edges plus a hub connected to half of the vertices."""
    vertices = named("v", 40)
    return random.Random(seed).sample(list(combinations(vertices, 2)), 70) + [
        ("hub", v) for v in vertices[::2]
    ]


def test_connected_components_on_long_path_hub_and_pair(spark, as_if_large):
    edges = [*pairwise(named("p", 300)), *generate_edges_with_hub(1), ("", "x")]
    expected = sorted(
        (vertex, min(component), len(component))
        for vertex, component in brute_force.components(edges).items()
    )
    assert (
        rows(connected_components(spark.createDataFrame(edges, EDGE_SCHEMA)))
        == expected
    )


@pytest.mark.parametrize(
    "edges",
    [generate_edges_with_hub(2), [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")]],
)
def test_pagerank_with_and_without_dangling_vertices(spark, as_if_large, edges):
    weighted_edges = [
        (source, target, 1 + i % 3) for i, (source, target) in enumerate(edges)
    ]
    scores_df = pagerank(
        materialize(spark.createDataFrame(weighted_edges, WEIGHTED_EDGE_SCHEMA)),
        steps=8,
    )
    assert dict(rows(scores_df)) == pytest.approx(
        brute_force.pagerank(weighted_edges, 8), rel=1e-12
    )


def test_core_numbers_on_hub_and_clique(spark, as_if_large):
    edges = [
        *generate_edges_with_hub(3),
        *combinations(named("c", 7), 2),
        ("c000", "hub"),
    ]
    result_df = cores.core_numbers(
        materialize(symmetrize_edges(spark.createDataFrame(edges, EDGE_SCHEMA)))
    )
    assert rows(result_df) == brute_force.core_numbers(edges)


def test_core_numbers_converge_in_few_iterations_on_long_path(spark, monkeypatch):
    calls, original_tighten = [], cores._tighten
    monkeypatch.setattr(
        cores, "_tighten", lambda *args: calls.append(1) or original_tighten(*args)
    )
    monkeypatch.setattr(cores, "STORES_BEFORE_SHORTCUTS", 1)
    cycle = named("r", 50)
    edges = [
        *pairwise(named("p", 600)),
        *pairwise([*cycle, cycle[0]]),
        ("r000", "p000"),
    ]
    result_df = cores.core_numbers(
        materialize(symmetrize_edges(spark.createDataFrame(edges, EDGE_SCHEMA)))
    )
    assert rows(result_df) == brute_force.core_numbers(edges)
    assert len(calls) < 30


def test_only_vertices_with_decreased_bound_send_messages(spark):
    def send_messages(updates_df):
        assert rows(updates_df) == [("fallen", 1, 2)]
        return updates_df.replace("fallen", "neighbour")

    states = [
        ("fallen", 1, 2, [2]),
        ("neighbour", 2, 2, [2, 2]),
        ("quiet", 2, 2, [3, 2]),
    ]
    vertices_df = spark.createDataFrame(
        states, "vertex string, core int, announced int, support array<long>"
    )
    assert rows(cores._tighten(send_messages, vertices_df)) == [
        ("fallen", 1, 1, [2]),
        ("neighbour", 1, 2, [2]),
        states[2],
    ]


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_mention_core_numbers_match_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    edges = fetch_duckdb_rows(
        data_dir, "SELECT source_id, target_id FROM mention_links"
    )
    assert rows(mention_core_numbers(spark, data_dir)) == brute_force.core_numbers(
        edges
    )


def test_find_roots_handles_deep_chains_and_excludes_cycles(spark):
    chain = named("n", 300)
    edges = [
        *pairwise(chain),
        ("self", "self"),
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        ("tail", "a"),
    ]
    paths_df = find_roots(spark.createDataFrame(edges, "vertex string, parent string"))
    assert rows(paths_df) == [
        (vertex, "n298", "n299", 299 - i) for i, vertex in enumerate(chain[:-1])
    ]


def test_modularity_communities_respect_edge_weights(spark, as_if_large):
    clique_edges = [
        (*pair, 5) for prefix in "abc" for pair in combinations(named(prefix, 5), 2)
    ]
    edges_df = spark.createDataFrame(
        [*clique_edges, ("a000", "b000", 1), ("b001", "c001", 1), ("x", "y", 2)],
        WEIGHTED_EDGE_SCHEMA,
    )
    expected = [
        (vertex, f"{prefix}000", 5) for prefix in "abc" for vertex in named(prefix, 5)
    ]
    assert rows(modularity_communities(materialize(symmetrize_edges(edges_df)))) == [
        *expected,
        ("x", "x", 2),
        ("y", "x", 2),
    ]


@pytest.mark.parametrize(
    "data, least_modularity", [("large_data", 0.45), ("odd_data", 0)]
)
def test_hashtag_communities_are_connected_and_modular(
    spark, request, data, least_modularity
):
    data_dir = request.getfixturevalue(data)
    edges = fetch_duckdb_rows(data_dir, HASHTAG_EDGES_SQL)
    actual = rows(hashtag_communities(spark, data_dir))
    community_by_hashtag = {row[0]: row[2] for row in actual}
    component_by_hashtag = brute_force.components(edges)
    assert [row[0] for row in actual] == sorted(component_by_hashtag)
    for hashtag, weighted_degree, community, size in actual:
        members = {
            other
            for other in community_by_hashtag
            if community_by_hashtag[other] == community
        }
        assert (community, size) == (min(members), len(members))
        assert members <= component_by_hashtag[hashtag]
        assert weighted_degree == sum(
            weight for a, b, weight in edges if hashtag in (a, b)
        )
    assert brute_force.modularity(edges, community_by_hashtag) >= least_modularity
