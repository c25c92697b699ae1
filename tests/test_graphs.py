"""Tests for graph algorithms on worst-case inputs: long paths, high-degree nodes and cycles."""

import random

import pytest

from threadlake.operators import graphs


def make_shuffled_names(count):
    return random.Random(3).sample([f"{i:04}" for i in range(count)], count)


def create_edges_df(spark, edges):
    return spark.createDataFrame(edges, "source STRING, target STRING")


def test_connected_components_on_path_and_star_graphs(any_spark):
    path = make_shuffled_names(300)
    spokes = [f"spoke{i}" for i in range(100)]
    edges = [
        *zip(path, path[1:]),
        *(("z hub", spoke) for spoke in spokes),
        ("alone", "alone"),
    ]
    components = dict(
        graphs.connected_components(create_edges_df(any_spark, edges)).collect()
    )
    expected = dict.fromkeys(path, "0000") | dict.fromkeys([*spokes, "z hub"], "spoke0")
    assert components == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }


def test_shortest_paths_use_shortcuts_and_respect_edge_direction(spark):
    path = make_shuffled_names(500)
    edges = [
        *zip(path, path[1:]),
        (path[2], path[100]),
        (path[-1], path[0]),
        ("before", path[0]),
    ]
    sources_df = spark.createDataFrame(
        [(path[0],), (path[0],), ("isolated",)], "node STRING"
    )
    distances = dict(
        graphs.shortest_path_lengths(
            sources_df, create_edges_df(spark, edges)
        ).collect()
    )
    expected = {node: i if i < 100 else i - 97 for i, node in enumerate(path)}
    assert distances == expected | {"isolated": 0}


def test_shortest_paths_are_unchanged_when_edges_exceed_one_task(any_spark):
    fan_out_edges = [("start", f"a{n}") for n in range(20)] + [
        (f"a{n}", f"b{n // 2}") for n in range(20)
    ]
    cycle_edges = [("b0", "a3"), ("b0", "c"), ("c", "d"), ("d", "start")]
    sources_df = any_spark.createDataFrame([("start",)], "node STRING")
    distances = dict(
        graphs.shortest_path_lengths(
            sources_df, create_edges_df(any_spark, fan_out_edges + cycle_edges)
        ).collect()
    )
    assert len(distances) == 33 and all(
        distances[node] == "sabcd".index(node[0]) for node in distances
    )


@pytest.mark.parametrize("length", [2, 16, 17])
def test_rank_chain_nodes_stops_at_first_revisited_node(spark, length):
    edges_df = spark.range(length).selectExpr(
        "id AS node", f"greatest((id + 1) % {length}, 1) AS successor"
    )
    ranks = graphs.rank_chain_nodes(spark.range(1).toDF("node"), edges_df).collect()
    assert sorted(map(tuple, ranks)) == [(node, 0, node) for node in range(length)]


def test_find_roots_resolves_deep_chain_and_excludes_cycle(spark):
    parent_expr = (
        "CASE id WHEN 0 THEN NULL WHEN 1000 THEN 1003 ELSE id - 1 END AS parent"
    )
    roots = graphs.find_roots(
        spark.range(1010).selectExpr("id AS node", parent_expr)
    ).collect()
    assert sorted(map(tuple, roots)) == [(node, 0, node) for node in range(1000)]
