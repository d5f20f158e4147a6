import random

import pytest

from anaquel.operators.components import connected_components, link_by_shared_values
from tests.support.datasets import assert_same_rows
from tests.support.frames import get_query_plan
from tests.support.graphs import find_connected_components


@pytest.mark.parametrize(
    "links_per_task", [100, 10_000], ids=["contracted first", "at once"]
)
def test_finds_components_of_chains_stars_and_cycles(spark, links_per_task):
    node_ids = random.Random(1).sample(range(-(2**61), 2**61), 900)
    chain = node_ids[:500]
    cycle = node_ids[500:600]
    star = node_ids[600:800]
    pairs = node_ids[800:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *((star[0], leaf) for leaf in star[1:]),
        *zip(pairs[::2], pairs[1::2]),
        *zip(range(200), range(1, 201)),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long"), links_per_task
    )
    assert_same_rows(
        components_df.collect(),
        [
            (node, min(component), len(component))
            for node, component in find_connected_components(edges).items()
        ],
    )


def test_shared_values_create_edges_only_within_frequency_limit(spark):
    value_counts = {"alone": 1, "pair": 2, "full": 3, "over": 4, "flood": 500}
    node_values = [
        (node_id, "clue", value)
        for value, count in value_counts.items()
        for node_id in range(count)
    ]
    edges_df = link_by_shared_values(
        spark.createDataFrame(node_values, "holder long, clue string, value string"),
        max_holders=3,
    )
    assert sorted(edges_df.select("a", "b").collect()) == [(0, 1), (0, 1), (0, 2)]
    assert "row_number(), 4, Partial" in get_query_plan(edges_df)
