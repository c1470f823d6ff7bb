"""Count the targets within a radius of each probe in dense regions, without enumerating pairs.

Targets are pre-aggregated into a hierarchy of boxes. A box fully inside a probe's search radius
contributes its whole count, and only boxes that cross the boundary are expanded.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.functions.sphere import position
from skycurves.scaling.frames import broadcast_if_small, materialize, spread, union_all
from skycurves.spatial import boxes
from skycurves.spatial.grid import RESOLUTION_ARCSEC, JoinGrid

# Number of subdivisions of a box along each axis.
SPLITS_PER_AXIS = 4


def count_by_boxes(
    probes_df: DataFrame,
    targets_df: DataFrame,
    grid: JoinGrid,
    min_cols: Sequence[str] = (),
) -> DataFrame:
    """Return partial counts whose `n_targets` sum to each probe's target count within the radius.

    Targets are aggregated together only if they match on all columns except the position and
    `min_cols`. Each output row holds the minimum of every column in `min_cols`.
    """
    coordinates = grid.metric.coordinates(position())
    axis_exprs = {
        f"_x{axis}": coordinate for axis, coordinate in enumerate(coordinates)
    }
    axes = list(axis_exprs)
    chord = grid.metric.chord(grid.radius_arcsec)
    group_cols = targets_df.drop("ra", "dec", *min_cols).columns
    output_cols = probes_df.columns + [
        name for name in group_cols if name not in grid.on
    ]
    box_size = boxes.box_side(chord / 2)
    root_df, *child_dfs = _build_box_hierarchy(
        targets_df.withColumns(axis_exprs), axes, group_cols, min_cols, box_size
    )

    probe = [(F.col(axis), F.col(axis)) for axis in axes]
    box = boxes.get_extent(axes)
    is_inside = boxes.max_squared_distance(probe, box) < chord * chord
    crosses_boundary = (
        boxes.min_squared_distance(probe, box) < chord * chord
    ) & ~is_inside
    # Widen the join: a box is represented by one target, and the rest are within two radii of it.
    wide_grid = replace(grid, radius_arcsec=3 * grid.radius_arcsec)
    probes_df = materialize(spread(probes_df, *probes_df.columns)).withColumns(
        axis_exprs
    )
    pair_dfs = [
        wide_grid.join(
            wide_grid.placed(probes_df),
            broadcast_if_small(wide_grid.copied(root_df)),
            "inner",
        )
    ]
    for child_df in child_dfs:
        boundary_df = (
            pair_dfs[-1]
            .where(crosses_boundary)
            .select(*output_cols, *axes, F.col("_box").alias("_parent"))
        )
        boxes_df = broadcast_if_small(child_df.drop("ra", "dec"))
        pair_dfs.append(boundary_df.join(boxes_df, ["_parent", *group_cols]))
    return union_all(
        df.where(is_inside).select(*output_cols, *min_cols, "n_targets")
        for df in pair_dfs
    )


def _build_box_hierarchy(
    targets_df: DataFrame,
    axes: Sequence[str],
    group_cols: Sequence[str],
    min_cols: Sequence[str],
    size: float,
) -> list[DataFrame]:
    """Return box extents and target counts per level, from coarsest down to single positions."""
    min_aggs = [F.min(name).alias(name) for name in min_cols]
    positions_df = materialize(
        targets_df.groupBy("ra", "dec", *axes, *group_cols).agg(
            F.count("*").alias("n_targets"), *min_aggs
        )
    )
    level_dfs, parent_size = [], size
    while True:
        parent_key = boxes.box_key(axes, parent_size)
        box_key = boxes.box_key(axes, size)
        level_df = materialize(
            positions_df.groupBy(
                parent_key.alias("_parent"), box_key.alias("_box"), *group_cols
            )
            .agg(
                *boxes.extent_aggregates(axes),
                *min_aggs,
                F.min(F.struct("ra", "dec")).alias("_at"),
                F.sum("n_targets").alias("n_targets"),
                F.count("*").alias("_places"),
            )
            .select("*", "_at.*")
        )
        level_dfs.append(level_df.drop("_at", "_places"))
        if not size:
            return level_dfs
        is_sparse = level_df.where(F.col("_places") > SPLITS_PER_AXIS**2).isEmpty()
        parent_size = size
        size = (
            0.0
            if is_sparse or size < RESOLUTION_ARCSEC / 3600
            else size / SPLITS_PER_AXIS
        )
