"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.batches import batch_by_size
from storelens.runtime.staging import Stager

EDGES_PER_BATCH = 100_000


def connected_components(
    edges: DataFrame, stager: Stager, edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Map each `node` to its component's `root` (minimum node), given numeric or struct edges (`node`, `other`).

    Roots have no output row of their own. Bounded batches of edges are first contracted to stars to reduce
    iterations. Each step then keeps at most one row per edge and finds minima by partial aggregation, so no
    task collects all neighbours of a high-degree node. A path of n nodes takes about log n iterations.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _to_star_edges(pa.concat_batches(group))
            for group in batch_by_size(batches, len, edges_per_batch)
        )

    edges = edges.select("node", "other")
    edges = edges.coalesce(edges.count() // edges_per_batch + 1).mapInArrow(
        contract_partition, edges.schema.simpleString()
    )
    edges = edges.select(
        F.greatest("node", "other").alias("high"), F.least("node", "other").alias("low")
    )
    edges = stager(edges.filter(F.col("high") != F.col("low")).distinct(), "edges")
    while True:
        node_stats_df = stager(_aggregate_neighbours(edges), "neighbourhoods")
        if node_stats_df.filter(
            (F.col("n_lower") > 0) & (F.col("degree") > 1)
        ).isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood, including itself.
        rewired_df = edges.join(
            node_stats_df.select(F.col("node").alias("low"), "least"), "low"
        )
        edges = stager(
            rewired_df.select("high", F.col("least").alias("low")).distinct(), "edges"
        )
        # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
        min_neighbour_df = stager(
            edges.groupBy("high").agg(F.min("low").alias("least")), "least"
        )
        source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
            F.col("low")
        )
        rewired_df = edges.join(min_neighbour_df, "high").select(
            source_node.alias("high"), F.col("least").alias("low")
        )
        edges = stager(rewired_df.distinct(), "edges")


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Use union-find to link each node directly to the minimum node of its component within the batch."""
    parents = {}

    def find_root(node):
        node = tuple(node.values()) if isinstance(node, dict) else node
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for endpoints in zip(edges["node"].to_pylist(), edges["other"].to_pylist()):
        low, high = sorted(map(find_root, endpoints))
        parents[high] = low
    nodes = list(parents)
    node_type = edges["node"].type
    return pa.record_batch(
        {
            "node": pa.array(nodes, node_type),
            "other": pa.array(list(map(find_root, nodes)), node_type),
        }
    )


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    endpoints_df = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints_df.groupBy("node").agg(
        F.min("low").alias("least"),
        F.count("*").alias("degree"),
        F.count_if(F.col("low") != F.col("node")).alias("n_lower"),
    )
