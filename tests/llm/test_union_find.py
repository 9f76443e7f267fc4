"""Test distributed union-find against a breadth-first search reference."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from matwarden.llm.union_find import LINKS_PER_TASK, union_find
from matwarden.sources.scratch import materialize
from tests.llm.made_up_texts import connected_components, table
from tests.support import collect_rows


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "links_per_task", [LINKS_PER_TASK, 700], ids=["one task", "many tasks"]
)
def test_finds_components_of_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(2000), 2000)),
        *((5000, spoke) for spoke in range(4000, 6000)),
        *((rng.randrange(7000, 9000), rng.randrange(7000, 9000)) for _ in range(800)),
        *[(-1, -2), (-2, -1), (-3, -3)] * 2,
    ]
    edges_df = materialize(table(spark, edges, one="int64", other="int64"))
    members = defaultdict(list)
    for node, component in collect_rows(union_find(edges_df, links_per_task)):
        members[component].append(node)
    expected = set(
        connected_components({src for src, dst in edges if src != dst}, edges).values()
    )
    assert sorted(map(sorted, members.values())) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in members.items())
