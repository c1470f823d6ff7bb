"""Approximate nearest neighbours using greedy beam search over an NN-descent graph.

NN-descent starts from random edges. Each iteration self-joins the edges on their shared endpoint
to compare a node's neighbours with each other, and every node keeps its nearest candidates (Dong,
Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity Measures",
2011). A search maintains a beam of the nearest nodes visited so far, and expands newly added nodes
until the beam stops changing.

Both are implemented as iterative joins. A task holds one block of neighbourhoods or one query at a
time, both of bounded size, and never the full graph.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from skycurves.llm.batches import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from skycurves.llm.storage import materialise, workspace
from skycurves.scaling.frames import (
    broadcast_if_small,
    top_n_per_key,
    spread,
    union_all,
)

NODES_PER_BLOCK = 256

# Number of candidate neighbours proposed to each member of a neighbourhood per iteration.
PROPOSALS = 4

# Number of fixed random entry points for every search, in addition to the query's own node, if any.
ENTRY_NODES = 16

_NEIGHBOURHOOD_BATCH_SIZE = 128
_NEIGHBOUR_LIST_SCHEMA = "node long, others array<long>, distances array<double>"


@dataclass(frozen=True)
class NeighbourGraph:
    """A vector index. Identical vectors share one node, identified by their smallest id."""

    members: DataFrame
    vectors: DataFrame
    links: DataFrame


def build_graph(
    embeddings: DataFrame, degree: int = 32, tolerance: float = 0.05
) -> NeighbourGraph:
    """Index the valid rows of `vec_id` and `embedding`, linking each to `degree` near neighbours.

    NN-descent stops once the fraction of edges replaced in an iteration is at most `tolerance`.
    A row is invalid if its id is null, or if its vector is null, all zeros, or has a null or
    non-finite component. Duplicate ids keep the vector that sorts first. Shorter vectors are
    zero-padded. Other columns are ignored.
    """
    with workspace(embeddings.sparkSession) as store:
        valid_rows = store(_usable(embeddings))
        unique_vectors = materialise(
            valid_rows.groupBy("vector").agg(F.min("vec_id").alias("node")), "vectors"
        )
        members = materialise(
            valid_rows.join(unique_vectors, "vector").select("node", "vec_id"),
            "vector-ids",
        )
        n_nodes, n_components = unique_vectors.agg(
            F.count("*"), F.sum(F.size("vector"))
        ).first()
        # The broadcast limit counts narrow rows, each about the size of four vector components.
        vectors = broadcast_if_small(unique_vectors, n_nodes + (n_components or 0) // 4)
        n_blocks = n_nodes // NODES_PER_BLOCK + 1

        def merge_lists(neighbour_lists: pa.Table) -> pa.Table:
            return _merge_neighbour_lists(neighbour_lists.sort_by("proposed"), degree)

        def generate_candidates(block: pa.Table) -> pa.Table:
            return _run_local_joins(block, degree)

        neighbourhoods, graph = (
            _assign_random_groups(unique_vectors, n_nodes, degree),
            [],
        )
        while True:
            grouped = _group_by_block(
                neighbourhoods.join(vectors, "node"), "centre", n_blocks
            )
            candidates = grouped.applyInArrow(
                generate_candidates, _NEIGHBOUR_LIST_SCHEMA
            )
            neighbour_lists = union_all(
                [candidates.withColumn("proposed", F.lit(True)), *graph]
            )
            merged = store(
                _group_by_block(neighbour_lists, "node", n_blocks).applyInArrow(
                    merge_lists, f"{_NEIGHBOUR_LIST_SCHEMA}, replaced long"
                )
            )
            neighbourhoods = _build_neighbourhoods(merged, degree)
            graph = [merged.drop("replaced").withColumn("proposed", F.lit(False))]
            if (
                merged.agg(F.sum("replaced")).first()[0] or 0
            ) <= tolerance * n_nodes * degree:
                break
        links = neighbourhoods.groupBy("centre").agg(
            F.collect_set("node").alias("adjacent")
        )
        return NeighbourGraph(
            members, vectors, materialise(links.toDF("node", "adjacent"), "links")
        )


def search(
    graph: NeighbourGraph, queries: DataFrame, k: int = 10, beam_width: int = 256
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each valid query.

    Returns `query_id`, `rank`, `vec_id` and `score`. Queries have the same schema and validation
    rules as the indexed rows, and the row with the query's own id is excluded. `score` is the
    Euclidean distance in double precision, with ties broken by the smaller id. A larger
    `beam_width` improves recall.
    """
    with workspace(queries.sparkSession) as store:
        entry_nodes = (
            graph.links.select("node").orderBy(F.xxhash64("node")).take(ENTRY_NODES)
        )
        start_nodes = F.array_compact(
            F.array("node", *(F.lit(entry.node) for entry in entry_nodes))
        )
        active = store(
            _usable(queries)
            .join(graph.vectors, "vector", "left")
            .select(
                F.col("vec_id").alias("query_id"), "vector", start_nodes.alias("fresh")
            )
            .withColumn("nodes", F.array().cast("array<long>"))
            .withColumn("scores", F.array().cast("array<double>"))
        )
        candidates = active.selectExpr("query_id AS asker", "explode(fresh) AS node")

        def advance_search(state: pa.Table, query_candidates: pa.Table) -> pa.Table:
            return _advance_beam(state, query_candidates, max(beam_width, k + 1))

        finished, frontier_size = [], None
        while frontier_size != 0:
            candidate_vectors = spread(
                candidates.distinct().join(graph.vectors, "node"), "asker"
            )
            grouped = spread(active.toDF(*active.columns), "query_id").groupBy(
                "query_id"
            )
            grouped = grouped.cogroup(candidate_vectors.groupBy("asker"))
            states = store(grouped.applyInArrow(advance_search, active.schema))
            finished.append(states.where(F.size("fresh") == 0))
            active = states.where(F.size("fresh") > 0)
            frontier = active.selectExpr("query_id AS asker", "explode(fresh) AS node")
            frontier_size = frontier.count()
            frontier_links = graph.links.join(
                broadcast_if_small(frontier, frontier_size), "node"
            )
            candidates = frontier_links.selectExpr("asker", "explode(adjacent) AS node")

        nearest = (
            f"inline(slice(arrays_zip(nodes, scores), 1, {k + 1:d})) AS (node, score)"
        )
        neighbours = (
            union_all(finished)
            .selectExpr("query_id", nearest)
            .join(top_n_per_key(graph.members, ["node"], ["vec_id"], k + 1), "node")
            .where("vec_id != query_id")
        )
        ranked = top_n_per_key(
            neighbours, ["query_id"], ["score", "vec_id"], k, rank="rank"
        )
        return materialise(
            ranked.select("query_id", "rank", "vec_id", "score"), "neighbours"
        )


def _usable(embeddings: DataFrame) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return F.abs(component) < float("inf")

    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    is_valid = F.forall("vector", is_finite) & F.exists(
        "vector", lambda component: component != 0
    )
    return top_n_per_key(
        rows.where(F.isnotnull("vec_id") & is_valid), ["vec_id"], ["vector"]
    )


def _assign_random_groups(vectors: DataFrame, n_nodes: int, degree: int) -> DataFrame:
    """Assign each `node` to enough random groups (`centre`) to fill its neighbour list."""
    n_groups = n_nodes // degree + 1
    centres = (
        F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(n_groups)) + seed * n_groups
        for seed in range(degree // PROPOSALS + 1)
    )
    return vectors.select(F.explode(F.array(*centres)).alias("centre"), "node")


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Return (`centre`, `node`) rows for each centre's neighbours and nearest reverse neighbours."""
    edges = graph.selectExpr(
        "node", "inline(arrays_zip(others, distances)) AS (other, distance)"
    )
    incoming = top_n_per_key(edges, ["other"], ["distance", "node"], degree)
    return edges.selectExpr("node AS centre", "other AS node").union(
        incoming.select("other", "node")
    )


def _group_by_block(df: DataFrame, key: str, n_blocks: int) -> GroupedData:
    block = F.pmod(F.xxhash64(key), F.lit(n_blocks)).alias("block")
    return spread(df.select(block, "*"), "block").groupBy("block")


def _to_matrix(vectors: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    values, lengths = flatten_lists(vectors)
    matrix = np.zeros(
        (len(lengths), max(min_width, lengths.max(initial=0))), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _unique_pair_indices(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each distinct pair, sorted by pair."""
    order = np.lexsort((second, first))
    is_duplicate = (np.diff(first[order]) == 0) & (np.diff(second[order]) == 0)
    return np.delete(order, np.flatnonzero(is_duplicate) + 1)


def _run_local_joins(block: pa.Table, degree: int) -> pa.Table:
    """Return each node's nearest candidates across the neighbourhoods in the block."""
    nodes = block["node"].to_numpy()
    empty = np.zeros(0, np.int64)
    parts = zip((empty, empty, np.zeros(0)), *_nearest_in_groups(block))
    rows, neighbour_rows, distances = map(np.concatenate, parts)
    return _build_neighbour_lists(
        nodes[rows], nodes[neighbour_rows], distances, degree
    )[0]


def _nearest_in_groups(
    block: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, the indices of their nearest in-group neighbours, and squared distances.

    Groups of the same size are batched together.
    """
    vectors = _to_matrix(block["vector"])
    centres = block["centre"].to_numpy()
    rows = _unique_pair_indices(centres, block["node"].to_numpy())
    starts, sizes = find_runs(centres[rows])
    for size in np.unique(sizes[sizes > 1]):
        group_starts = starts[sizes == size]
        n_candidates = min(PROPOSALS, size - 1)
        for batch_starts in np.array_split(
            group_starts, len(group_starts) // _NEIGHBOURHOOD_BATCH_SIZE + 1
        ):
            members = rows[batch_starts[:, None] + np.arange(size)]
            points = vectors[members] - vectors[members[:, :1]].astype(np.float64)
            sq_norms = np.einsum("gmd,gmd->gm", points, points)
            sq_distances = (
                sq_norms[:, :, None]
                + sq_norms[:, None]
                - 2 * points @ points.transpose(0, 2, 1)
            )
            sq_distances[:, np.arange(size), np.arange(size)] = np.inf
            nearest = np.argpartition(sq_distances, n_candidates - 1)[
                :, :, :n_candidates
            ]
            yield (
                np.repeat(members, n_candidates),
                np.take_along_axis(members[:, None], nearest, axis=2).ravel(),
                np.take_along_axis(sq_distances, nearest, axis=2).ravel(),
            )


def _merge_neighbour_lists(neighbour_lists: pa.Table, degree: int) -> pa.Table:
    """Merge each node's lists into its `degree` nearest, counting new neighbours in `replaced`."""
    (neighbours, lengths), (distances, _) = flatten_lists(
        neighbour_lists["others"]
    ), flatten_lists(neighbour_lists["distances"])
    nodes, proposed = (
        np.repeat(neighbour_lists[name].to_numpy(), lengths)
        for name in ("node", "proposed")
    )
    merged, selected = _build_neighbour_lists(nodes, neighbours, distances, degree)
    n_replaced = np.add.reduceat(
        proposed[selected].astype(np.int64), find_runs(nodes[selected])[0]
    )
    return merged.append_column("replaced", pa.array(n_replaced))


def _build_neighbour_lists(
    nodes: np.ndarray, neighbours: np.ndarray, distances: np.ndarray, degree: int
) -> tuple[pa.Table, np.ndarray]:
    """Return each node's `degree` nearest distinct neighbours and their indices in the input.

    Duplicate pairs keep their first occurrence.
    """
    order = _unique_pair_indices(nodes, neighbours)
    order = order[np.lexsort((distances[order], nodes[order]))]
    starts, lengths = find_runs(nodes[order])
    lengths = np.minimum(lengths, degree)
    selected = order[concat_ranges(starts, lengths)]
    offsets = lengths_to_offsets(lengths)
    columns = {
        "node": nodes[order[starts]],
        "others": to_list_array(neighbours[selected], offsets),
        "distances": to_list_array(distances[selected], offsets),
    }
    return pa.table(columns), selected


def _advance_beam(state: pa.Table, candidates: pa.Table, beam_width: int) -> pa.Table:
    """Run one beam search step for a query, recording candidates that enter the beam in `fresh`."""
    vectors = _to_matrix(candidates["vector"], _to_matrix(state["vector"]).shape[1])
    query_vector = _to_matrix(state["vector"], vectors.shape[1]).astype(np.float64)
    (beam_nodes, _), (scores, _) = flatten_lists(state["nodes"]), flatten_lists(
        state["scores"]
    )
    is_new = ~np.isin(candidates["node"].to_numpy(), beam_nodes)
    nodes = np.concatenate([beam_nodes, candidates["node"].to_numpy()[is_new]])
    scores = np.concatenate(
        [scores, np.linalg.norm(vectors[is_new] - query_vector, axis=1)]
    )
    best = np.lexsort((nodes, scores))[:beam_width]
    beam_columns = {
        "fresh": nodes[best[best >= len(beam_nodes)]],
        "nodes": nodes[best],
        "scores": scores[best],
    }
    query_columns = {name: state[name] for name in ("query_id", "vector")}
    return pa.table(
        query_columns | {name: [values] for name, values in beam_columns.items()}
    )
