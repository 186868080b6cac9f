"""Tests for graph and hierarchy algorithms on inputs that break naive implementations: long chains, hubs and cycles."""

from collections import Counter
from itertools import combinations, pairwise

import pytest

from studyhall.definitions import load_reference_sql
from studyhall.operators import graphs, hierarchy
from studyhall.reports import jobs, social
from studyhall.sources.tables import read_tables
from tests.helpers import (
    assert_same_rows,
    make_df,
    load_rows,
    query_duckdb,
    collect_rows,
)


def make_undirected_edges(spark, edges):
    return make_df(
        spark,
        [edge for a, b in edges for edge in ((a, b), (b, a))],
        "source string, target string",
    )


def names(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{n:04}" for n in range(count)]


def modularity(friends: list[tuple], community_by_peer: dict[str, str]) -> float:
    edges = {frozenset(row[1:]) for row in friends if row[1] != row[2]}
    internal_edge_count = sum(
        len({community_by_peer[peer] for peer in edge}) == 1 for edge in edges
    )
    degree_sums = Counter(community_by_peer[peer] for edge in edges for peer in edge)
    return internal_edge_count / len(edges) - sum(
        (degree / 2 / len(edges)) ** 2 for degree in degree_sums.values()
    )


def test_depth_has_no_limit(spark):
    chain = names("chain", 1_500)
    cycle = names("loop", 7)
    edges = [
        *zip(chain, [None, *chain]),
        *pairwise([*cycle, cycle[0]]),
        ("below", cycle[3]),
        ("dangling", "unknown"),
    ]
    depths_df = hierarchy.depths(make_df(spark, edges, "node string, parent string"))
    assert_same_rows(depths_df, [(node, depth) for depth, node in enumerate(chain)])


def test_ancestors_traverses_cycle_once(spark):
    cycle = names("loop", 130)
    edges_df = make_df(
        spark, pairwise(["below", *cycle, cycle[0]]), "node string, parent string"
    )
    expected = [
        (node, cycle[(n + hops) % 130], hops)
        for n, node in enumerate(cycle)
        for hops in range(1, 131)
    ]
    assert_same_rows(
        hierarchy.ancestors(edges_df),
        expected + [("below", node, n) for n, node in enumerate(cycle, 1)],
    )


def test_connected_components_on_long_chain_and_star(spark):
    chain = names("chain", 1_000)
    leaves = names("leaf", 1_000)
    edges_df = make_undirected_edges(
        spark, [*pairwise(chain), *((leaf, "hub") for leaf in leaves)]
    )
    labels = dict(collect_rows(graphs.connected_components(edges_df)))
    assert {labels[node] for node in chain} == {labels[chain[0]]}
    assert {labels[node] for node in leaves} == {labels["hub"]} != {labels[chain[0]]}


def test_nearest_origin_breaks_ties_by_lowest_origin(spark):
    path = ["z", *names("step", 39), "a"]
    actual_df = graphs.nearest_origin(
        make_undirected_edges(spark, pairwise(path)),
        make_df(spark, ["z", "a", "x"], "node string"),
    )
    expected = [
        (node, min(n, 40 - n), "z" if n < 20 else "a") for n, node in enumerate(path)
    ]
    assert_same_rows(actual_df, [*expected, ("x", 0, "x")])


@pytest.mark.parametrize(("length", "leaves"), [(600, 0), (20, 3_000)])
def test_nearest_origin_is_exact_on_long_paths_with_and_without_hub(
    spark, length, leaves
):
    chain = names("chain", length)
    leaf_nodes = names("leaf", leaves)
    edges_df = make_undirected_edges(
        spark, [*pairwise(chain), *((chain[-1], leaf) for leaf in leaf_nodes)]
    )
    expected = [(node, hops, chain[0]) for hops, node in enumerate(chain)] + [
        (leaf, length, chain[0]) for leaf in leaf_nodes
    ]
    assert_same_rows(
        graphs.nearest_origin(edges_df, make_df(spark, [(chain[0],)], "node string")),
        expected,
    )


def test_directed_triangles_avoids_enumerating_paths_through_hub(spark):
    leaves = names("leaf", 50_000)
    edges = [
        edge for leaf in leaves for edge in (("hub", leaf, 5), (leaf, "hub", 4))
    ] + [(leaves[7], leaves[2], 3)]
    triangles_df = graphs.directed_triangles(
        make_df(spark, edges, "source string, target string, weight int")
    )
    assert collect_rows(triangles_df) == [("hub", leaves[7], leaves[2], 3)]


def test_communities_separate_cliques_joined_by_single_edge(spark):
    left, right = names("left", 6), names("right", 6)
    edges = [
        *combinations(left, 2),
        *combinations(right, 2),
        (left[0], right[0]),
        ("alone", "alone"),
    ]
    peers_df = make_df(spark, zip([*left, *right, "alone"]), "nickname string")
    actual_df = social.friend_communities(
        peers_df, make_df(spark, edges * 2, "peer_1 string, peer_2 string")
    )
    assert_same_rows(
        actual_df,
        [
            (peer, clique[0], len(clique))
            for clique in (left, right, ["alone"])
            for peer in clique
        ],
    )


@pytest.mark.parametrize(
    ("data", "least_modularity"), [("medium_dir", 0.7), ("odd_dir", 0.3)]
)
def test_communities_are_modular_connected_and_deterministic(
    spark, request, data, least_modularity
):
    data_dir = request.getfixturevalue(data)
    actual = collect_rows(jobs.friend_communities(spark, data_dir))
    community_by_peer = {peer: label for peer, label, _ in actual}
    component_by_peer = {
        peer: label
        for peer, label, _ in query_duckdb(
            data_dir, load_reference_sql("reports", "friend_circles")
        )[1]
    }
    sizes = Counter(community_by_peer.values())

    assert len(actual) == len(component_by_peer)
    assert (
        modularity(load_rows(data_dir, "friends"), community_by_peer)
        >= least_modularity
    )
    for peer, label, size in actual:
        assert (
            label <= peer
            and community_by_peer[label] == label
            and component_by_peer[label] == component_by_peer[peer]
            and size == sizes[label]
        )
    peers_df, friends_df = read_tables(spark, data_dir, "peers", "friends")
    assert_same_rows(
        social.friend_communities(
            peers_df, friends_df.repartition(5).toDF("id", "peer_2", "peer_1")
        ),
        actual,
    )
