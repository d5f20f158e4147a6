"""Connected components of a graph given as an edge list of IDs."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from anaquel.operators.reports import summarize
from anaquel.operators.skew import join_lookup
from anaquel.scratch import materialize

EDGES_PER_TASK = 100_000


def link_by_shared_values(match_keys: DataFrame, max_holders: int) -> DataFrame:
    """Build edges (``a``, ``b``, ``clue``) from the smallest ``holder`` of each (``clue``, ``value``) to the others.

    This gives the same components as linking all pairs. Values with more than `max_holders` holders are skipped.
    Detecting them takes only `max_holders` + 1 rows per value, and Spark also applies that limit before the shuffle.
    """
    # The hash doesn't affect the result. It leads the key because it is cheaper to sort by than similar strings.
    hashed = match_keys.selectExpr("*", "xxhash64(clue, value) AS hash")
    partition_by = "PARTITION BY hash, clue, value"
    ranked = hashed.selectExpr(
        "*", f"row_number() OVER ({partition_by} ORDER BY holder) AS place"
    )
    edges = ranked.where(f"place <= {max_holders + 1}").selectExpr(
        f"min(holder) OVER ({partition_by}) AS a",
        "holder AS b",
        "clue",
        f"max(place) OVER ({partition_by}) AS n_holders",
    )
    return edges.where(f"a != b AND n_holders <= {max_holders}").drop("n_holders")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in `edges` (bigint columns ``a`` and ``b``) with ``group_id``, the smallest node in its
    connected component, and ``group_size``. Self-loops are ignored.

    Uses hash-based randomized contraction (Bögeholz, Brand and Todor, 2020): every node merges into its
    neighbour with the lowest hash. Each iteration removes a constant fraction of the nodes, regardless of graph
    diameter. Once at most `edges_per_task` edges remain, they are processed in a single task.
    """
    edges = materialize(edges.select("a", "b").where("a != b").distinct())
    merge_maps = []
    while edges.count() > edges_per_task:
        merge_maps.append(
            materialize(_merge_into_neighbours(edges, seed=len(merge_maps)))
        )
        edges = materialize(_contract_edges(edges, merge_maps[-1]))

    labels = materialize(_label_components_locally(edges))
    for merge_map in reversed(merge_maps):
        labelled = join_lookup(
            merge_map, labels.selectExpr("node AS label", "label AS final"), "label"
        )
        labels = materialize(
            labelled.selectExpr("node", "coalesce(final, label) AS label")
        )

    components = summarize(
        labels, ["label"], "min(node) AS group_id", "count(*) AS group_size"
    )
    return join_lookup(labels, components, "label").drop("label")


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = edges.selectExpr(
        "stack(4, a, b, b, a, a, a, b, b) AS (node, neighbour)"
    )
    label_expr = (
        f"min_by(neighbour, struct(xxhash64({seed}, neighbour), neighbour)) AS label"
    )
    return summarize(neighbours, ["node"], label_expr)


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for endpoint, other in (("a", "b"), ("b", "a")):
        edges = join_lookup(
            edges, merge_map.withColumnRenamed("node", endpoint), endpoint
        ).selectExpr(f"label AS {endpoint}", other)
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _label_components_locally(edges: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors don't need this package installed.
    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = np.concatenate(
            [
                np.empty((0, 2), np.int64),
                *(batch.to_numpy(np.int64) for batch in batches),
            ]
        )
        nodes, endpoints = np.unique(pairs, return_inverse=True)
        endpoints = endpoints.reshape(-1, 2)
        root = np.arange(len(nodes))
        while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
            np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
        yield pd.DataFrame({"node": nodes, "label": nodes[root]})

    return edges.coalesce(1).mapInPandas(label_partition, "node bigint, label bigint")
