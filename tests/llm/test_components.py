"""Test connected components against a set-union reference, with tasks far smaller than the graph."""

from itertools import pairwise
from random import Random

import pytest

from forumlake.llm import components
from tests.llm.corpus import reference_connected_components
from tests.support import make_df

EDGE_SCHEMA = "a bigint, b bigint"


@pytest.mark.parametrize("links_per_task", [200, 1_000_000])
def test_matches_reference_on_chain_star_and_sparse_graphs(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    rng = Random(0)
    edges = list(pairwise(rng.sample(range(-150, 150), 300)))
    edges += [(2**62 + 1, 2**62 - offset) for offset in range(400)]
    edges += [
        (rng.randrange(1_000, 1_500), rng.randrange(1_000, 1_500)) for _ in range(300)
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    degenerate_edges = [(7, 7), (None, 3), (3, None), *edges[:20]]
    actual = components.connected_components(
        make_df(spark, EDGE_SCHEMA, edges + degenerate_edges)
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
