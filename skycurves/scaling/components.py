"""Connected components of a graph represented as an edge list.

In each iteration, every task finds the connected components of its own edges and uses the smallest
node of each as its root. A node seen by several tasks can have several roots; the edges between
those roots form the much smaller graph for the next iteration. From the second iteration on, a
node's edges are co-located, so the iteration count is logarithmic in the longest path (Lulli et
al., "Fast Connected Components Computation in Large Graphs by Vertex Pruning", 2017).

Tasks process edges in chunks of about `EDGES_PER_CHUNK`, regardless of component size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.scaling.frames import materialize

EDGES_PER_CHUNK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node in its component.

    `edges` has the bigint columns `scope`, `node_a` and `node_b`; each scope is an independent
    graph. If a `tile` column is present, edges are initially partitioned by it, which saves
    iterations when tiles correspond to sky regions. Returns `scope`, `node` and `component`.
    """
    if "tile" in edges.columns:
        partitioned_df = edges.repartition("tile").sortWithinPartitions(
            "tile", "scope", "node_a", "node_b"
        )
    else:
        partitioned_df = _partition_by_node(edges)
    roots = materialize(
        partitioned_df.select("scope", "node_a", "node_b")
        .mapInArrow(_roots_by_chunk, "scope long, node long, root long")
        .groupBy("scope", "node")
        .agg(F.min("root").alias("component"), F.collect_set("root").alias("roots"))
    )
    labels = roots.drop("roots")
    multi_root_nodes = roots.where(F.size("roots") > 1)
    if multi_root_nodes.isEmpty():
        return labels
    root_edges = multi_root_nodes.selectExpr(
        "scope", "component AS node_a", "explode(roots) AS node_b"
    )
    root_labels = connected_components(root_edges.where("node_a != node_b").distinct())
    return relabel(labels, "component", root_labels)


def relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their component labels; isolated nodes are unchanged."""
    lookup_df = labels.selectExpr("scope", f"node AS {column}", "component AS _label")
    return (
        rows.join(lookup_df, [column, "scope"], "left")
        .withColumn(column, F.coalesce("_label", column))
        .select(*rows.columns)
    )


def _partition_by_node(edges: DataFrame) -> DataFrame:
    """Co-locate edges by both endpoints; range partitioning splits up high-degree nodes."""
    symmetric_edges = edges.selectExpr(
        "scope", "stack(2, node_a, node_b, node_b, node_a) AS (node_a, node_b)"
    )
    order = ("node_a", "scope", "node_b")
    return symmetric_edges.repartitionByRange(*order).sortWithinPartitions(*order)


def _roots_by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield node roots per chunk. Sorted input keeps chunks deterministic across task retries."""
    chunk, size = [], 0
    for batch in batches:
        chunk.append(batch)
        size += batch.num_rows
        if size >= EDGES_PER_CHUNK:
            yield _chunk_roots(pa.Table.from_batches(chunk))
            chunk, size = [], 0
    if size:
        yield _chunk_roots(pa.Table.from_batches(chunk))


def _chunk_roots(edges: pa.Table) -> pa.RecordBatch:
    scope, node_a, node_b = (column.to_numpy() for column in edges.columns)
    scopes, scope_indices = np.unique(scope, return_inverse=True)
    nodes, node_indices = np.unique(
        np.concatenate([node_a, node_b]), return_inverse=True
    )
    vertices, endpoints = np.unique(
        np.tile(scope_indices, 2) * len(nodes) + node_indices, return_inverse=True
    )
    roots = label_local_components(endpoints.reshape(2, -1), len(vertices))
    node_ids = nodes[vertices % len(nodes)]
    return pa.record_batch(
        {
            "scope": scopes[vertices // len(nodes)],
            "node": node_ids,
            "root": node_ids[roots],
        }
    )


def label_local_components(endpoints: np.ndarray, size: int) -> np.ndarray:
    """Label each vertex from 0 to `size - 1` with the smallest vertex in its component."""
    parents = np.arange(size)
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return parents
