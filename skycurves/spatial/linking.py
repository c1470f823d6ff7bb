"""Friends-of-friends clustering: points share a group if a chain of close pairs connects them.

Enumerating close pairs would be quadratic in cluster size. Instead, points are binned on a grid
fine enough that all points in a cell are within the radius of each other. Each cell becomes one
graph node, and nearby cells share an edge if any pair of their points is close. A cell has a
bounded number of neighbours, so the graph stays small regardless of point density.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycurves.functions.metrics import Metric
from skycurves.functions.sphere import position
from skycurves.scaling.components import connected_components, relabel
from skycurves.scaling.frames import (
    broadcast_if_small,
    top_n_per_key,
    materialize,
    suffix_columns,
    union_all,
)
from skycurves.spatial import boxes, grid

# Cells with fewer points than this are compared pairwise; denser cells fall back to bounding boxes.
POINTS_PER_CELL = 32

# Points within the linking radius are at most this many cells apart on any axis.
CELL_REACH = 2

# Sizes, in cells, of the blocks used as self-join keys and the tiles used to merge components.
BLOCK_CELLS = 16
TILE_CELLS = 1024

_EDGE_COLUMNS = ["scope", "node_a", "node_b", "tile"]


def link_points(
    points_df: DataFrame,
    id_col: str,
    radius_arcsec: float,
    metric: Metric,
    within: str | None = None,
    settled: Column | None = None,
) -> DataFrame:
    """Add `group_id`, the smallest id reachable through pairs closer than the radius.

    `points_df` needs `ra`, `dec` and a bigint id. If `within` names a bigint column, only points
    with the same value in it are linked. Two `settled` points are not compared with each other:
    the caller already knows their grouping and merges it in afterwards.
    """
    chord = metric.chord(radius_arcsec)
    coordinates = metric.coordinates(position())
    axes = [f"_x{axis}" for axis in range(len(coordinates))]
    index_cols = [f"_i{axis}" for axis in range(len(coordinates))]
    cell_keys = [*index_cols, "scope"]
    cell_size = 0.999 * chord / math.sqrt(len(axes))

    binned_df = (
        materialize(points_df)
        .withColumns(
            {
                **dict(zip(axes, coordinates)),
                "scope": F.col(within) if within else F.lit(0).cast("long"),
                "_settled": F.lit(False) if settled is None else settled,
            }
        )
        .withColumns(
            {c: F.floor(F.col(axis) / cell_size) for c, axis in zip(index_cols, axes)}
        )
    )
    cells_df = materialize(
        top_n_per_key(binned_df, cell_keys, [id_col], POINTS_PER_CELL)
        .groupBy(*cell_keys)
        .agg(
            F.min(id_col).alias("node"),
            F.collect_list(F.struct(*axes, "_settled")).alias("points"),
        )
    )
    cell_pairs_df = materialize(_compare_cells(cells_df, index_cols, axes, chord))
    edge_dfs = [cell_pairs_df.where("linked").select(*_EDGE_COLUMNS)]
    candidates_df = cell_pairs_df.where("NOT linked").select(*_EDGE_COLUMNS)
    if not candidates_df.isEmpty():
        nodes_df = candidates_df.select(
            "scope", F.explode(F.array("node_a", "node_b")).alias("node")
        )
        node_cells_df = materialize(
            cells_df.drop("points").join(nodes_df, ["node", "scope"], "left_semi")
        )
        members_df = binned_df.join(
            broadcast_if_small(node_cells_df), cell_keys
        ).select("scope", "node", *axes)
        edge_dfs += _compare_boxes(candidates_df, materialize(members_df), axes, chord)

    components_df = connected_components(union_all(edge_dfs))
    groups_df = relabel(
        cells_df.select(*cell_keys, F.col("node").alias("group_id")),
        "group_id",
        components_df,
    )
    return binned_df.join(groups_df, cell_keys).select(*points_df.columns, "group_id")


def _compare_cells(
    cells_df: DataFrame, index_cols: Sequence[str], axes: Sequence[str], chord: float
) -> DataFrame:
    """Find nearby cell pairs that are `linked` by their sampled points or may be by the rest."""
    cell_coords = [F.col(c) for c in index_cols]
    blocked_df = cells_df.withColumns(
        {
            "_cell": grid.containing_cell_key(cell_coords, BLOCK_CELLS),
            "tile": grid.containing_cell_key(cell_coords, TILE_CELLS),
        }
    )
    replicated_df = grid.replicate_to_cells(
        cells_df, cell_coords, BLOCK_CELLS, CELL_REACH
    )
    join_keys = ["_cell", "scope"]
    neighbour_filter = " AND ".join(
        f"abs({c}_a - {c}_b) <= {CELL_REACH}" for c in index_cols
    )

    def is_linked(a: Column, b: Column) -> Column:
        dist_sq = boxes.squared_length(a[axis] - b[axis] for axis in axes)
        return ~(a["_settled"] & b["_settled"]) & (dist_sq < chord * chord)

    at_sample_limit = (
        F.greatest(F.size("points_a"), F.size("points_b")) == POINTS_PER_CELL
    )
    return (
        suffix_columns(blocked_df, "_a", keep=[*join_keys, "tile"])
        .join(suffix_columns(replicated_df, "_b", keep=join_keys), join_keys)
        .where(f"node_a < node_b AND {neighbour_filter}")
        .withColumn(
            "linked",
            F.exists(
                "points_a", lambda a: F.exists("points_b", lambda b: is_linked(a, b))
            ),
        )
        .where(at_sample_limit | F.col("linked"))
        .select(*_EDGE_COLUMNS, "linked")
    )


def _compare_boxes(
    candidates_df: DataFrame, members_df: DataFrame, axes: Sequence[str], chord: float
) -> list[DataFrame]:
    """Determine exactly which candidate cell pairs are linked, using all of their points.

    Cells are iteratively subdivided into boxes. A box pair is pruned if its extents are too far
    apart, and confirms the link if its representative points are within the radius. Only
    unresolved pairs are subdivided further, and a pair of single positions always resolves.
    """
    edge_dfs = []
    box_size = boxes.box_side(chord)
    parent_key = F.lit(0)
    pending_df = candidates_df.withColumns(
        {"parent_a": parent_key, "parent_b": parent_key}
    )
    min_dist_sq = boxes.min_squared_distance(
        boxes.get_extent(axes, "_a"), boxes.get_extent(axes, "_b")
    )
    dist_sq = boxes.squared_length(
        F.col("at_a")[axis] - F.col("at_b")[axis] for axis in axes
    )
    while not pending_df.isEmpty():
        box_size /= 16
        box_key = boxes.box_key(axes, box_size)
        boxes_df = members_df.groupBy(
            "scope", "node", parent_key.alias("parent"), box_key.alias("box")
        ).agg(*boxes.extent_aggregates(axes), F.min(F.struct(*axes)).alias("at"))
        box_pairs_df = materialize(
            pending_df.join(
                suffix_columns(boxes_df, "_a", keep=["scope"]),
                ["node_a", "scope", "parent_a"],
            )
            .join(
                suffix_columns(boxes_df, "_b", keep=["scope"]),
                ["node_b", "scope", "parent_b"],
            )
            .where(min_dist_sq < chord * chord)
            .select(
                *_EDGE_COLUMNS,
                "box_a",
                "box_b",
                (dist_sq < chord * chord).alias("linked"),
            )
        )
        edge_dfs.append(box_pairs_df.where("linked").select(*_EDGE_COLUMNS).distinct())
        pending_df = box_pairs_df.where("NOT linked").join(
            edge_dfs[-1], _EDGE_COLUMNS, "left_anti"
        )
        pending_df = pending_df.selectExpr(
            *_EDGE_COLUMNS, "box_a AS parent_a", "box_b AS parent_b"
        )
        parent_key = box_key
    return edge_dfs
