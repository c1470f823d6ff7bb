"""Run a radius join and subsequent per-target operations with a single shuffle.

The sky is partitioned into tiles many radii wide. Each target belongs to one tile, and the few
probes near a boundary are replicated across it. Once the probes are shuffled by tile, each task has
all the data for its targets. Tiles that contain a dense cell or are too large for one task fall
back to the general plan, which shuffles before each step and so can split them.
"""

import sys
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycurves.functions.metrics import SPHERE
from skycurves.functions.sphere import position
from skycurves.scaling.frames import materialize
from skycurves.scaling.groups import split_by_size
from skycurves.spatial import grid
from skycurves.spatial.neighbours import SpatialIndex

TILE = "tile"
REGION = "region"

# Tile side length in search radii; at this size about one probe in ten is replicated.
TILE_RADII = 64

# A region is a group of tiles within one declination ring. These set the ring height in degrees
# at the equator and the maximum average number of probes per region.
RING_DEGREES = 2.5
REGION_PROBES = 200_000

# Lets a join on tile and cell reuse the partitioning by tile. Does not affect the result.
TILE_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def summarise_pairs(
    probes: DataFrame,
    targets: DataFrame,
    radius_arcsec: float,
    summarise: Callable[[SpatialIndex, DataFrame], DataFrame],
    stored: bool = False,
    by_region: bool = False,
) -> DataFrame:
    """Tile the inputs and apply `summarise`, a spatial search followed by per-target operations.

    Adds a `TILE` column to targets and probes. A window or aggregation that includes it in its keys
    needs no shuffle when run under `TILE_SETTINGS`. `stored` is passed to `SpatialIndex`.

    `by_region` also adds `REGION`, which replaces the tile as the partition key. Each task's output
    then spans a narrow declination range and can be written by band without another shuffle.
    """
    coordinates = SPHERE.coordinates(position())
    padded_radius = (radius_arcsec + grid.RESOLUTION_ARCSEC) / 3600
    tile_size = TILE_RADII * padded_radius

    def replicate_to_tiles(df: DataFrame, margin: float) -> DataFrame:
        return grid.replicate_to_cells(
            df, coordinates, tile_size, margin
        ).withColumnRenamed("_cell", TILE)

    tiled_targets = targets.withColumn(
        TILE, grid.containing_cell_key(coordinates, tile_size)
    )
    # Counting by rounded position avoids per-probe trigonometry and never undercounts a tile.
    bin_size = tile_size / 2
    bins = probes.groupBy(
        *((F.rint(probes[c] / bin_size) * bin_size).alias(c) for c in ("ra", "dec"))
    )
    tile_counts = (
        replicate_to_tiles(bins.count(), padded_radius + bin_size)
        .groupBy(TILE)
        .agg(F.sum("count").alias("count"))
    )
    tiled_probes = replicate_to_tiles(probes, padded_radius)
    keys = [TILE]
    if by_region:
        tile_counts = materialize(tile_counts)
        keys = [REGION, TILE]
        region = _assign_tile_regions(tile_counts, tile_size)
        tiled_targets = tiled_targets.withColumn(REGION, region)
        tiled_probes = tiled_probes.withColumn(REGION, region)
    index = SpatialIndex(tiled_targets, radius_arcsec, on=keys, stored=stored)
    if index.crowded_cells is not None:
        tile_counts = tile_counts.union(
            index.crowded_cells.select(TILE, F.lit(sys.maxsize))
        )
    regular, oversized = split_by_size(tiled_probes, tile_counts)
    summary = summarise(index.outside_crowds(), regular.repartition(keys[0]))
    return (
        summary
        if oversized is None
        else summary.unionByName(summarise(index, oversized))
    )


def _assign_tile_regions(tile_counts: DataFrame, tile_size: float) -> Column:
    """Hash tiles into regions; each of the few dozen rings gets as many as its probe count needs."""
    ring = F.floor(grid.cell_index(F.col(TILE), 2) * (tile_size / RING_DEGREES))
    region_counts = (
        tile_counts.groupBy(ring).agg(F.ceil(F.sum("count") / REGION_PROBES)).collect()
    )
    regions_per_ring = F.create_map(
        *(F.lit(n).cast("long") for row in region_counts or [(0, 1)] for n in row)
    )
    n_regions = F.coalesce(F.try_element_at(regions_per_ring, ring), F.lit(1))
    return grid.cell_key([F.pmod(F.xxhash64(TILE), n_regions), ring])
