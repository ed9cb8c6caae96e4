"""Connected components using partition-aware star operations (based on Park, Park, Myaeng and Kang, 2016).

Nodes are hashed into partitions of bounded size. Each round has two steps, neither of which increases the edge count:

1. Each partition replaces its outgoing edges with a forest. A node points to the smallest connected node in its
   own partition, and only that node points to the overall minimum, so a huge component's root is not a hot key.
2. Each edge arriving from another partition is redirected as far down as the local edges lead.

The algorithm converges when the edges incident to each partition form such a forest. At that point, every
partition can resolve the global root of each of its nodes.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convlab.workspace import Materializer

_EDGES_PER_PARTITION = 1_000_000
_BATCHES_PER_CONTRACTION = 100
_EDGE_SCHEMA = "high long, low long"


def find_connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Given edges `(high, low)` with high > low, return an edge from each node to its component's smallest node.

    The smallest node has no row of its own. Duplicate edges are allowed. Each round is materialized, so losing
    an executor only requires recomputing one round.
    """
    edges = materialize(edges)
    n_partitions = max(
        math.ceil(edges.count() / _EDGES_PER_PARTITION),
        edges.sparkSession.sparkContext.defaultParallelism,
    )

    def with_partition_ids(df: DataFrame) -> DataFrame:
        partition_ids = (
            F.pmod(F.xxhash64(endpoint), F.lit(n_partitions)).alias(f"{endpoint}_part")
            for endpoint in ("high", "low")
        )
        return df.select("high", "low", *partition_ids)

    edges = with_partition_ids(edges).mapInArrow(_contract_local_edges, _EDGE_SCHEMA)
    while True:
        forests = (
            with_partition_ids(edges)
            .groupBy("high_part")
            .applyInArrow(contract, _EDGE_SCHEMA)
        )
        incident_edges = with_partition_ids(forests).withColumn(
            "part", F.explode(F.array_distinct(F.array("high_part", "low_part")))
        )
        edges = materialize(
            incident_edges.groupBy("part").applyInArrow(
                move_down, f"{_EDGE_SCHEMA}, bottom long, settled boolean"
            )
        )
        if not edges.filter(~F.col("settled")).count():
            return edges.select("high", F.col("bottom").alias("low"))


def contract(edges: pa.Table) -> pa.Table:
    """Reduce the edges to a forest with the same connectivity. Requires `high_part` and `low_part` columns."""
    graph = _Graph(edges)
    parents = graph.nodes[graph.forest()]
    return pa.table({"high": graph.nodes, "low": parents}).filter(
        graph.nodes != parents
    )


def move_down(edges: pa.Table) -> pa.Table:
    """Given the edges incident to partition `part`, return those ending in it, with their root as `bottom`."""
    graph = _Graph(edges)
    partition_id = edges["part"][0].as_py()
    roots = _find_roots(np.arange(len(graph.nodes)), graph.high, graph.low)[graph.low]
    redirected = {
        "high": graph.nodes[graph.high],
        "low": graph.nodes[
            np.where(graph.homes[graph.high] == partition_id, graph.low, roots)
        ],
        "bottom": graph.nodes[roots],
        "settled": np.full(
            len(roots), np.array_equal(graph.forest()[graph.high], graph.low)
        ),
    }
    return pa.table(redirected).filter(graph.homes[graph.low] == partition_id)


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract edges map-side to reduce skew from high-degree nodes in the first shuffle."""
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        yield from contract(pa.Table.from_batches(chunk)).to_batches()


class _Graph:
    """One task's distinct edges. `high` and `low` index the sorted `nodes` and their partition ids, `homes`."""

    def __init__(self, edges: pa.Table):
        endpoints, partition_ids = (
            np.concatenate([edges[f"high{suffix}"], edges[f"low{suffix}"]])
            for suffix in ("", "_part")
        )
        self.nodes, first_indices, node_indices = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        high, low = node_indices.reshape(2, -1)
        self.high, self.low = np.divmod(
            np.unique(high * len(self.nodes) + low), len(self.nodes)
        )
        self.homes = partition_ids[first_indices]

    def forest(self) -> np.ndarray:
        """Return the parent index of each node. A root is its own parent."""
        node_indices = np.arange(len(self.nodes))
        roots = node_indices.copy()
        high = self.high
        low = self.low
        while len(high):
            roots = _find_roots(roots, high, low)
            endpoints = np.sort([roots[high], roots[low]], axis=0)
            low, high = endpoints[:, endpoints[0] != endpoints[1]]
        _, local_roots, group_ids = np.unique(
            self.homes * len(node_indices) + roots,
            return_index=True,
            return_inverse=True,
        )
        return np.where(
            local_roots[group_ids] == node_indices, roots, local_roots[group_ids]
        )


def _find_roots(parents: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Point each node at the minimum of its parent and lower neighbours, then find roots by pointer jumping."""
    np.minimum.at(parents, high, low)
    while not np.array_equal(parents, grandparents := parents[parents]):
        parents = grandparents
    return parents
