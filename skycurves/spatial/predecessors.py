"""Predecessor search in dense cells: for each point, the next-lower id within the radius.

The points replicated to a cell are ranked by id, and each searches a short window of preceding
ranks. Unresolved points are retried with a wider window. These points are far apart, so any range
of ranks contains only a few of them, and every pass costs about as much as the first.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.scaling.frames import materialize, union_all
from skycurves.scaling.groups import Groups
from skycurves.spatial.grid import JoinGrid

# Initial lookback window in ranks, and the factor by which it grows on each pass.
WIDENING_FACTOR = 16


def predecessors_by_rank(replicas: DataFrame, grid: JoinGrid) -> DataFrame:
    """Return the points that lie in their assigned cell, with their `rank` there and `previous` id.

    `replicas` holds points with an `id`, replicated to every cell within the radius.
    """
    ranked = materialize(
        Groups.of(replicas, grid.keys).apply(
            lambda cell: cell.with_rank("rank", ["id"]).rows
        )
    )
    primary_rows = grid.placed(ranked.withColumnRenamed("_cell", "_reached")).where(
        "_cell = _reached"
    )
    block_grid = replace(grid, on=[*grid.on, "_block"])
    pending = primary_rows.drop("_cell", "_reached")
    results = []
    block_size = WIDENING_FACTOR
    while not results or not pending.isEmpty():
        block = F.expr(f"rank DIV {block_size}")
        probes = grid.placed(pending).withColumn(
            "_block", F.explode(F.array(block - 1, block))
        )
        targets = ranked.withColumn("_block", block)
        targets = targets.selectExpr(*block_grid.keys, "ra", "dec", "id AS other")
        predecessors = materialize(
            block_grid.join(probes, targets, "inner")
            .groupBy(*pending.columns)
            .agg(F.expr("max(if(other < id, other, NULL)) AS previous"))
        )
        is_resolved = F.col("previous").isNotNull() | (block < 2)
        results.append(predecessors.where(is_resolved))
        pending = predecessors.where(~is_resolved).drop("previous")
        block_size = block_size * WIDENING_FACTOR
    return union_all(results)
