"""Test the graph operators on long paths and large star graphs."""

import pytest

from postroom.operators.graphs import (
    connected_components,
    compute_temporal_reachability,
    find_roots,
)
from tests.brute_force.messages import group_rows
from tests.rows import assert_same_rows


def test_connected_components_separates_path_star_and_pair(spark):
    edges = [(f"path{n}", f"path{n + 1}") for n in range(300)] + [
        ("star", f"star{n}") for n in range(100)
    ]
    result = connected_components(
        spark.createDataFrame([*edges, ("pair1", "pair2")], "a string, b string")
    ).collect()
    members = [
        [row.node[:4] for row in rows]
        for rows in group_rows(result, "component").values()
    ]
    assert sorted(members) == [["pair"] * 2, ["path"] * 301, ["star"] * 101]


def test_find_roots_handles_deep_and_wide_trees(spark):
    deep_edges = [(n + 1, n) for n in range(200)]
    wide_edges = [(n, -1) for n in range(1000, 1100)]
    expected = [(node, 0, node) for node, _ in deep_edges] + [
        (node, -1, 1) for node, _ in wide_edges
    ]
    assert_same_rows(
        find_roots(
            spark.createDataFrame(deep_edges + wide_edges, "node int, parent int")
        ),
        expected,
    )


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_earliest_arrival_path_can_differ_from_shortest_path(session, request):
    edges = [
        ("a", "b", 1),
        ("b", "c", 2),
        ("c", "d", 3),
        ("a", "c", 9),
        ("b", "e", 1),
        ("c", "a", 4),
        ("c", "f", 10),
    ]
    edges += [("x", "y", ts) for ts in range(60)]
    edges_df = request.getfixturevalue(session).createDataFrame(
        [("file", "a", *edge) for edge in edges],
        "item string, origin string, source string, target string, at bigint",
    )
    assert_same_rows(
        compute_temporal_reachability(edges_df).select("node", "hops", "at"),
        [("b", 1, 1), ("c", 1, 2), ("d", 3, 3), ("f", 2, 10)],
    )
