"""Connected components of a graph with integer node ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tallyward.operators.skew import lookup_join
from tallyward.operators.stacking import count_by_side
from tallyward.sources.folders import materialize

_MAX_EDGES_IN_MEMORY = 1_000_000


def link_by_shared_key(
    df: DataFrame, node_column: str, keys: Sequence[str]
) -> DataFrame:
    """Build (``node``, ``root``) edges from each node to the minimum node with the same keys.

    A group of n nodes produces n - 1 edges rather than all pairs. The key columns are retained.
    """
    nodes_df = df.select(col(node_column).alias("node"), *keys)
    roots_df = nodes_df.groupBy(*keys).agg(
        F.min("node").alias("root"), F.max("node").alias("last")
    )
    shared_keys_df = roots_df.filter(col("root") < col("last")).drop("last")
    return lookup_join(nodes_df, shared_keys_df, keys).filter(
        col("node") != col("root")
    )


def connected_components(edges_df: DataFrame, locality: str) -> DataFrame:
    """Given (``node``, ``root``) edges, map each node to its component's minimum node as ``root``.

    The minimum node itself has no output row. ``locality`` names a column whose value tends to be
    shared by a component's edges. Edges are first partitioned by it and contracted locally, which
    resolves most components. The rest are resolved by alternating large-star and small-star steps
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The iteration count is
    uncapped and logarithmic in path length, and no task needs to hold an entire component.
    """
    colocated_df = edges_df.hint("rebalance", locality).sortWithinPartitions(locality)
    edges_df = materialize(_contract_locally(colocated_df.select("node", "root")))
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df


def _contract_locally(edges_df: DataFrame) -> DataFrame:
    """Within each bounded chunk of edges, link every node directly to its component's minimum node."""
    max_edges = _MAX_EDGES_IN_MEMORY

    # Nested so that it is pickled by value and executors do not need this package installed.
    def contract_partition(batches):
        import numpy as np
        import pyarrow as pa

        def contract_chunk(chunk):
            endpoints = np.concatenate(
                [c.to_numpy() for c in pa.Table.from_batches(chunk).columns]
            )
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            left, right = node_indices.reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[left] != root[right]).any():
                edge_roots = np.stack([root[left], root[right]])
                np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
                while (root[root] != root).any():
                    root = root[root]
            non_root_mask = nodes[root] != nodes
            return pa.record_batch(
                {"node": nodes[non_root_mask], "root": nodes[root][non_root_mask]}
            )

        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += batch.num_rows
            if num_edges >= max_edges:
                yield contract_chunk(buffer)
                buffer, num_edges = [], 0
        if num_edges:
            yield contract_chunk(buffer)

    return edges_df.mapInArrow(contract_partition, edges_df.schema)


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node points to a single root and no root has an outgoing edge."""
    endpoint_dfs = {
        f"as_{endpoint}": edges_df.select(col(endpoint).alias("id"))
        for endpoint in ("node", "root")
    }
    return (
        count_by_side(endpoint_dfs, ["id"])
        .filter("as_node > 1 OR (as_node > 0 AND as_root > 0)")
        .isEmpty()
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its root's minimum neighbour, if the root has a smaller one."""
    joined_df = lookup_join(
        edges_df, _min_neighbours(edges_df).toDF("root", "lowest"), ["root"], "left"
    )
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges_df, _min_neighbours(edges_df), ["node"])
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined_df.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()
