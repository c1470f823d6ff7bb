"""Exact set similarity self-join in the metric space of Jaccard distance.

Pivots partition a region into Voronoi cells. If two sets are within the join radius but in
different cells, the triangle inequality puts each at most two radii further from the other's pivot
than from its own. A set inside that window is replicated to the lower-indexed of the two cells.
Each cell becomes a region and is split recursively until it is small (Jacox and Samet, "Metric
Space Similarity Joins", 2008). Regions too large for one task are split by iterative Spark jobs,
and smaller ones are split by the same rule within their task.

A dense region, whose sets are all close together, cannot be split this way and is tiled instead.

A region member is a row of `region`, `node`, `copies`, `shingles` and `marks`. Members that share
a mark are compared in another region, which ensures that every pair is evaluated exactly once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.llm.batches import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from skycurves.llm.storage import Store
from skycurves.scaling.components import label_local_components
from skycurves.scaling.frames import top_n_per_key, spread, union_all

PIVOTS = 8

# Accept a split only if at most this fraction of the region's pairs remains to be compared.
SPLIT_RATIO_THRESHOLD = 0.75

_MEMBER_COLUMNS = ["region", "node", "copies", "shingles", "marks"]
_CELL_SCHEMA = "parent long, region long, node long, copies long, shingles array<long>, marks array<long>"
_MATRIX_ENTRIES = 1 << 22


@dataclass(frozen=True)
class MetricJoin:
    """Links sets whose Jaccard similarity is at least `percent`.

    The size settings only affect how work is partitioned. A region with at most `leaf_sets` members
    is compared pairwise, and a task handles about `task_sets` members or `task_shingles` shingles.
    If `count_links` is false, members already connected through a pivot are not compared.
    """

    percent: int = 75
    count_links: bool = True
    leaf_sets: int = 16
    task_sets: int = 512
    task_shingles: int = 1_000_000

    def run(self, members: DataFrame, store: Store) -> DataFrame:
        """Return rows of `node`, a `root` it is connected to, and a partial count of its `links`.

        The rows span every connected component. Each link is weighted by the neighbour's `copies`.
        """
        n_chunks = F.greatest(
            F.count("*") / self.task_sets,
            F.sum(F.size("shingles")) / self.task_shingles,
        )
        tiles, edges = [], []
        while True:
            region_sizes = store(
                members.groupBy("region").agg(
                    F.count("*").alias("size"), F.ceil(n_chunks).alias("chunks")
                )
            )
            oversized_regions = region_sizes.where("chunks > 1")
            if oversized_regions.isEmpty():
                break
            tiles.append(members.join(oversized_regions, "region", "left_anti"))
            members_to_split = members.join(oversized_regions, "region")
            cells = store(self._cut_regions(members_to_split))
            accepted_splits = store(
                cells.groupBy("parent", "region")
                .count()
                .groupBy(F.col("parent").alias("region"))
                .agg(F.sum(F.pow("count", 2)).alias("pairs"))
                .join(oversized_regions, "region")
                .where(F.col("pairs") <= SPLIT_RATIO_THRESHOLD * F.pow("size", 2))
                .select("region")
            )
            dense_members = store(
                self._with_centres(
                    members_to_split.join(accepted_splits, "region", "left_anti")
                )
            )
            tiles.append(_tile_dense_regions(dense_members))
            edges.append(
                dense_members.selectExpr(
                    "node", "centre AS root", "0L AS links"
                ).dropna()
            )
            members = cells.join(
                accepted_splits.toDF("parent"), "parent", "left_semi"
            ).drop("parent")

        def join_tile(tile: pa.Table) -> pa.Table:
            return pa.concat_tables(self._links(tile.sort_by("node")))

        grouped = spread(union_all([*tiles, members]), "region").groupBy("region")
        return union_all(
            [
                grouped.applyInArrow(join_tile, "node long, root long, links long"),
                *edges,
            ]
        )

    def _cut_regions(self, members_to_split: DataFrame) -> DataFrame:
        """Split regions into cells in parallel, replicating a region's pivots to all its chunks."""

        def split_chunk(members: pa.Table, pivots: pa.Table) -> pa.Table:
            return self._cells(members, pivots.sort_by("node"))

        pivots = top_n_per_key(
            members_to_split, ["region"], [F.xxhash64("region", "node")], PIVOTS
        ).selectExpr(
            "region AS region",
            "explode(sequence(0, chunks - 1)) AS chunk",
            "node",
            "shingles",
        )
        chunked = members_to_split.select(
            *_MEMBER_COLUMNS, F.pmod("node", "chunks").alias("chunk")
        )
        cogrouped = chunked.groupBy("region", "chunk").cogroup(
            pivots.toDF(*pivots.columns).groupBy("region", "chunk")
        )
        return cogrouped.applyInArrow(split_chunk, _CELL_SCHEMA)

    def _with_centres(self, dense_members: DataFrame) -> DataFrame:
        """Add `centre`: the region's representative for members that link to it, otherwise null."""
        if self.count_links:
            return dense_members.withColumn("centre", F.lit(None).cast("long"))
        representatives = top_n_per_key(
            dense_members, ["region"], [F.desc("copies"), F.size("marks"), "node"]
        )
        intersection_size = F.size(F.array_intersect("shingles", "central")).cast(
            "long"
        )
        total_size = F.size("shingles").cast("long") + F.size("central")
        is_linked = 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )
        centres = representatives.selectExpr(
            "region", "node AS centre", "shingles AS central"
        )
        return (
            dense_members.join(centres, "region")
            .withColumn("centre", F.when(is_linked, F.col("centre")))
            .drop("central")
        )

    def _cells(self, members: pa.Table, pivots: pa.Table) -> pa.Table:
        """Assign members to their nearest pivot's cell, replicating to earlier cells in the window."""
        combined = pa.concat_tables(
            [pivots.select(["shingles"]), members.select(["shingles"])],
            promote_options="default",
        )
        intersection_sizes, union_sizes = _intersection_and_union_sizes(
            combined["shingles"], pivots.num_rows
        )
        distances = (1 - intersection_sizes / union_sizes)[pivots.num_rows :]
        nearest_pivot = distances.argmin(axis=1)
        window = 2 * (1 - self.percent / 100) + 1e-9
        in_window = distances - distances.min(axis=1, keepdims=True) <= window
        rows, cells = np.nonzero(
            in_window & (np.arange(pivots.num_rows) <= nearest_pivot[:, None])
        )

        parent = pivots["region"][0].as_py()
        regions = np.array([hash((parent, cell)) for cell in range(pivots.num_rows)])[
            cells
        ]
        assigned = members.take(rows)
        is_replica = cells != nearest_pivot[rows]
        marks, lengths = flatten_lists(assigned["marks"])
        marks = np.insert(
            marks, lengths_to_offsets(lengths)[1:][is_replica], regions[is_replica]
        )
        return pa.table(
            {
                "parent": assigned["region"],
                "region": regions,
                **{name: assigned[name] for name in ("node", "copies", "shingles")},
                "marks": to_list_array(marks, lengths_to_offsets(lengths + is_replica)),
            }
        )

    def _links(self, members: pa.Table) -> Iterator[pa.Table]:
        """Self-join a region within one task, splitting recursively if that reduces comparisons."""
        size = members.num_rows
        if size > self.leaf_sets:
            cells = self._cells(members, members.slice(0, PIVOTS))
            regions = cells["region"].to_numpy()
            region_ids, sizes = np.unique(regions, return_counts=True)
            if (sizes**2).sum() <= SPLIT_RATIO_THRESHOLD * size**2:
                for region_id in region_ids:
                    yield from self._links(cells.filter(regions == region_id))
                return
        intersection_sizes, union_sizes = _intersection_and_union_sizes(
            members["shingles"], size
        )
        adjacency = (100 * intersection_sizes >= self.percent * union_sizes) & ~np.eye(
            size, dtype=bool
        )
        adjacency &= _intersection_and_union_sizes(members["marks"], size)[0] == 0
        nodes = members["node"].to_numpy()
        roots = nodes[label_local_components(np.array(adjacency.nonzero()), size)]
        link_counts = adjacency @ members["copies"].to_numpy()
        yield pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
            link_counts > 0
        )


def _tile_dense_regions(dense_members: DataFrame) -> DataFrame:
    """Create one region per pair of chunks, skipping pairs where all members have a centre."""
    n_outer = F.ceil(F.max("chunks") * F.count_if(F.isnull("centre")) / F.count("*"))
    n_inner = F.ceil(F.max("chunks") * F.count("centre") / F.count("*"))
    chunk_counts = dense_members.groupBy("region").agg(
        n_outer.alias("n_outer"), n_inner.alias("n_inner")
    )
    paired = dense_members.join(chunk_counts, "region").selectExpr(
        *_MEMBER_COLUMNS,
        "if(centre IS NULL, pmod(node, n_outer), n_outer + pmod(node, n_inner)) AS chunk",
        "explode(sequence(-1, n_outer + if(centre IS NULL, n_inner, 0) - 1)) AS partner",
    )
    return paired.where("partner >= 0").selectExpr(
        "xxhash64(region, least(chunk, partner), greatest(chunk, partner)) AS region",
        "node",
        "copies",
        "shingles",
        "if(chunk = partner, marks, array_append(marks, xxhash64(region, chunk))) AS marks",
    )


def _intersection_and_union_sizes(
    sets: pa.ChunkedArray, n_targets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of every set with each of the first `n_targets`."""
    values, sizes = flatten_lists(sets)
    order = np.argsort(values)
    starts, counts = find_runs(values[order])
    starts, counts = starts[counts > 1], counts[counts > 1]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]

    intersection_sizes = np.zeros((len(sizes), n_targets), np.int64)
    width = _MATRIX_ENTRIES // len(sizes)
    for block in (
        slice(offset, offset + width) for offset in range(0, len(starts), width)
    ):
        incidence = np.zeros((len(sizes), len(starts[block])), np.float32)
        columns = np.repeat(np.arange(incidence.shape[1]), counts[block])
        incidence[set_indices[concat_ranges(starts[block], counts[block])], columns] = 1
        intersection_sizes += (incidence @ incidence[:n_targets].T).astype(np.int64)
    np.fill_diagonal(intersection_sizes, sizes)
    return intersection_sizes, sizes[:, None] - intersection_sizes + sizes[:n_targets]
