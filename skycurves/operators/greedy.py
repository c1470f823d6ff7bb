"""Reproduce the families of older releases: one greedy pass over each subzone's sorted match pairs.

That pass visits sources in id order and assigns each source's neighbours to its primary. The result
can be derived from each source's neighbours alone, so no subzone needs a single-task scan:

- *Primaries* are the sources that have no neighbour with a smaller id. All others are *followers*.
- A primary assigns only the sources whose smallest-id neighbour it is, including itself.
- A follower assigns all neighbouring followers, overwriting earlier assignments. When visited, it
  therefore has the primary of the last source to assign it: the neighbouring follower with the
  largest id below its own or, if there is none, its smallest-id neighbour.

No step enumerates all pairs in a dense cluster.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.functions.metrics import FLAT
from skycurves.functions.sphere import position
from skycurves.operators.families import MATCH_RADIUS_ARCSEC
from skycurves.scaling.components import connected_components, relabel
from skycurves.scaling.frames import materialize
from skycurves.spatial.grid import containing_cell_key
from skycurves.spatial.neighbours import SpatialIndex

# Assignment chains are first resolved within tiles of this width and, in dense cells, this many ids.
TILE_DEGREES = 0.125
TILE_RANKS = 100_000

_POSITION_KEY = ["scope", "ra", "dec"]


def greedy_families(
    zoned: DataFrame, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Count the assignments of each member (`id2`) to each primary (`id1`) as `n_emitted`."""
    build_index = partial(
        SpatialIndex, radius_arcsec=radius_arcsec, metric=FLAT, on=["scope"]
    )
    index = build_index(
        zoned.selectExpr("subzone AS scope", "ra", "dec", "matchid AS neighbour")
    )
    sources = materialize(
        index.tallies(
            index.rows.withColumnRenamed("neighbour", "id"), lowest=["neighbour"]
        )
        .groupBy("id", *_POSITION_KEY)
        .agg(F.min("neighbour").alias("smallest"))
    )
    primaries = sources.where("smallest = id")
    followers = sources.where("smallest < id")

    rank_bucket = F.expr(
        f"if(rank IS NULL, NULL, struct(_cell, rank DIV {TILE_RANKS}))"
    )
    tile = F.xxhash64(
        "scope",
        containing_cell_key(FLAT.coordinates(position()), TILE_DEGREES),
        rank_bucket,
    )
    predecessor_edges = index.grid.placed(
        build_index(followers, stored=True).predecessors()
    ).select(
        "scope",
        F.coalesce("previous", "smallest").alias("node_a"),
        F.col("id").alias("node_b"),
        tile.alias("tile"),
    )
    follower_labels = followers.selectExpr(*_POSITION_KEY, "id AS primary")
    follower_labels = relabel(
        follower_labels, "primary", connected_components(predecessor_edges)
    )

    follower_assignments = (
        build_index(follower_labels)
        .tallies(followers)
        .select("scope", "primary", "id", "n_targets")
    )
    primary_assignments = sources.join(
        primaries, ["smallest", "scope"], "left_semi"
    ).selectExpr("scope", "smallest AS primary", "id", "1L AS n_targets")
    assignments = follower_assignments.unionByName(primary_assignments).toDF(
        "subzone", "id1", "id2", "n"
    )
    return assignments.groupBy("subzone", "id1", "id2").agg(
        F.sum("n").alias("n_emitted")
    )
