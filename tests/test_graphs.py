"""Test graph operators against breadth-first search on disjoint unions of many small graphs."""

import math
import random
from collections import defaultdict

import pytest

from matwarden.operators import chains, graphs
from matwarden.sources import scratch
from matwarden.sources.scratch import materialize, materialize_pass
from tests.made_up_graphs import GRAPHS, compute_shortest_distances
from tests.support import assert_same_rows, collect_rows

parametrize_graphs = pytest.mark.parametrize(
    "edges",
    [
        pytest.param(GRAPHS[name], id=name, marks=pytest.mark.side_by_side)
        for name in GRAPHS
    ],
)

# Cover in-task search, the distributed passes used for large components, and a mix of both.
parametrize_task_links = pytest.mark.parametrize(
    "task_links", [graphs.LINKS_PER_TASK, 0, 9]
)


def materialize_edges(spark, edges):
    df = spark.createDataFrame(list(edges), "source string, target string")
    return materialize(df.coalesce(2))


def groups(components_df):
    members = defaultdict(list)
    for node, component in collect_rows(components_df, "node", "component"):
        members[component].append(node)
    return {tuple(sorted(nodes)) for nodes in members.values()}


@parametrize_graphs
def test_connected_components(spark, edges):
    df = materialize_edges(spark, edges)
    reachable = compute_shortest_distances(edges | {edge[::-1] for edge in edges})
    assert groups(graphs.connected_components(df)) == {
        tuple(sorted(n)) for n in reachable.values()
    }


@parametrize_graphs
@parametrize_task_links
def test_cyclic_components(spark, edges, task_links):
    df = materialize_edges(spark, edges)
    reachable = compute_shortest_distances(edges)
    expected = {
        tuple(sorted(b for b in reachable[a] if a in reachable[b]))
        for a in reachable
        if a in reachable[a]
    }
    assert groups(graphs.cyclic_components(df, task_links)) == expected


@parametrize_graphs
@parametrize_task_links
def test_find_nearest_goals(spark, edges, task_links):
    df = materialize_edges(spark, edges)
    reachable = compute_shortest_distances(edges)
    goals = set(random.Random(3).sample(sorted(reachable), len(reachable) // 7))
    expected = [
        (source, goal, hops)
        for source, distances in reachable.items()
        for hops, goal in sorted(
            (distances[n], n) for n in distances.keys() & goals - {source}
        )[:1]
    ]
    goals_df = materialize(spark.createDataFrame(list(zip(goals)), "node string"))
    assert_same_rows(
        collect_rows(graphs.find_nearest_goals(df, goals_df, task_links)), expected
    )


@parametrize_graphs
@parametrize_task_links
def test_count_upstream_nodes(spark, edges, task_links):
    df = materialize_edges(spark, edges)
    expected = [
        (node, len(hops), max(hops, default=0))
        for node, distances in compute_shortest_distances(
            {edge[::-1] for edge in edges}
        ).items()
        for hops in [[distances[other] for other in distances if other != node]]
    ]
    assert_same_rows(
        collect_rows(graphs.count_upstream_nodes(df, task_links)), expected
    )


def test_chain_converges_in_logarithmic_passes(spark, monkeypatch):
    passes = []

    def materialize_pass_spy(df):
        passes.append(df)
        return materialize_pass(df)

    monkeypatch.setattr(chains, "materialize_pass", materialize_pass_spy)
    forest = chains.Forest(
        spark.range(1000).selectExpr("id AS node", "id + 1 AS parent")
    )
    assert sorted(collect_rows(forest.walks)) == [
        (n, 1000, 1000 - n, False) for n in range(1000)
    ]
    assert len(passes) <= math.log2(1000) + 2


def test_long_branching_chain_takes_few_passes_without_materializing_all_pairs(
    spark, monkeypatch
):
    size = 2500
    original_write = scratch._write
    row_counts = []

    def write_spy(df, *args):
        folder, name = original_write(df, *args)
        row_counts.append(
            spark.read.schema(df.schema).parquet(f"{folder.path}/{name}").count()
        )
        return folder, name

    successors_expr = "explode(array(id + 1, id + 2)) AS target"
    chain_df = spark.range(size).selectExpr("id AS source", successors_expr)
    chain_df = materialize(chain_df.filter(f"target <= {size}"))
    last_node_df = spark.range(size, size + 1)
    cycle_df = chain_df.union(last_node_df.selectExpr("id", "0L"))
    monkeypatch.setattr(scratch, "_write", write_spy)
    nearest = collect_rows(
        graphs.find_nearest_goals(chain_df, last_node_df.toDF("node"))
    )
    assert_same_rows(
        nearest, [(n, size, math.ceil((size - n) / 2)) for n in range(size)]
    )
    upstream = collect_rows(graphs.count_upstream_nodes(chain_df))
    assert_same_rows(upstream, [(n, n, math.ceil(n / 2)) for n in range(size + 1)])
    assert groups(graphs.cyclic_components(cycle_df)) == {tuple(range(size + 1))}
    assert len(row_counts) < 3 * 20 and max(row_counts) <= 2 * size
