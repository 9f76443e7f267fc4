"""Test label propagation with shortcut edges against Dijkstra's algorithm on the original graph."""

import math
import random

import pytest

from matwarden.operators import flooding
from matwarden.operators.searches import nearest_origins
from matwarden.sources.scratch import materialize_pass
from tests.made_up_graphs import GRAPHS, compute_shortest_distances
from tests.support import assert_same_rows, collect_rows


def create_materialized_df(spark, rows, schema):
    return materialize_pass(spark.createDataFrame(rows, schema).coalesce(1))


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", GRAPHS)
def test_shortcuts_preserve_two_nearest_origins(spark, name):
    rng = random.Random(5)
    nodes = sorted({node for edge in GRAPHS[name] for node in edge})
    edges = [(*edge, rng.randrange(1, 4)) for edge in 2 * sorted(GRAPHS[name])]
    labels = [
        (node, node, rng.randrange(3)) for node in rng.sample(nodes, len(nodes) // 6)
    ]
    result_df = flooding.propagate_labels(
        create_materialized_df(spark, labels, "node string, origin string, hops long"),
        create_materialized_df(spark, edges, "node string, to string, length long"),
        keep=2,
        rank=["hops", "origin"],
        plain_passes=0,
    )
    rows = [(node, target, None, length) for node, target, length in edges]
    rows += [(node, None, origin, hops) for node, origin, hops in labels]
    assert_same_rows(collect_rows(result_df), list(nearest_origins(rows, keep=2)))


@pytest.mark.side_by_side
def test_shortcuts_preserve_min_origin_for_struct_nodes(spark):
    reachable = compute_shortest_distances(GRAPHS["sparse"])
    edges_df = create_materialized_df(
        spark, sorted(GRAPHS["sparse"]), "source string, target string"
    )
    nodes_df = create_materialized_df(spark, list(zip(reachable)), "id string")
    result_df = flooding.propagate_labels(
        nodes_df.selectExpr("struct(id) AS node", "id AS origin", "0 AS hops"),
        edges_df.selectExpr(
            "struct(source AS id) node", "struct(target AS id) to", "0 AS length"
        ),
        keep=1,
        rank=["origin"],
        plain_passes=0,
    )
    expected = [
        (node, min(n for n in reachable if n == node or node in reachable[n]))
        for node in reachable
    ]
    assert_same_rows(collect_rows(result_df.select("node.id", "origin")), expected)


def test_long_branching_chain_converges_in_few_passes(spark, monkeypatch):
    size = 1000
    original_bypass = flooding._bypass
    edge_counts = []

    def bypass_spy(edges_df, nodes_df):
        contracted_edges_df, incoming_edges_df = original_bypass(edges_df, nodes_df)
        edge_counts.append(contracted_edges_df.count())
        return contracted_edges_df, incoming_edges_df

    monkeypatch.setattr(flooding, "_bypass", bypass_spy)
    successors_expr = "explode(array(id + 1, id + 2)) AS to"
    chain_df = materialize_pass(
        spark.range(size).selectExpr("id AS node", successors_expr, "1L AS length")
    )
    initial_labels_df = spark.range(1).selectExpr(
        "id AS node", "id AS origin", "0L AS hops"
    )
    result_df = flooding.propagate_labels(
        initial_labels_df, chain_df, keep=2, rank=["hops", "origin"]
    )
    assert_same_rows(
        collect_rows(result_df), [(n, 0, math.ceil(n / 2)) for n in range(size + 2)]
    )
    assert len(edge_counts) < 40 and max(edge_counts) <= 2 * size
