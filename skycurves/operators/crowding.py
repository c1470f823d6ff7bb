"""Nearest-neighbour search and density-based clustering of catalog objects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.functions.metrics import SPHERE
from skycurves.scaling.frames import top_n_per_key, materialize
from skycurves.spatial.linking import link_points
from skycurves.spatial.neighbours import SpatialIndex


def find_nearest_neighbours(
    objects: DataFrame, count: int = 3, radius_arcsec: float = 15.0
) -> DataFrame:
    """Return each object's `count` nearest neighbours within the radius, excluding itself."""
    index = SpatialIndex(
        objects.selectExpr("objid AS neighbour_id", "ra", "dec"), radius_arcsec
    )
    probes = index.rows.withColumnRenamed("neighbour_id", "objid")
    # Fetch one extra neighbour, since the results usually include a self-match.
    nearest = index.nearest_few(probes, ["objid"], "neighbour_id", count + 1)
    neighbours = nearest.where("objid != neighbour_id")
    ranked = top_n_per_key(neighbours, ["objid"], ["rank"], count, "neighbour_rank")
    return ranked.select("objid", "neighbour_rank", "neighbour_id", "sep_arcsec")


def cluster_by_density(
    objects: DataFrame, radius_arcsec: float = 5.0, min_neighbours: int = 4
) -> DataFrame:
    """Cluster objects with DBSCAN (Ester et al., 1996) and label them core, border or field.

    A border object adjacent to several clusters is assigned to the one with the smallest id.
    """
    objects = materialize(objects.select("objid", "ra", "dec"))
    neighbour_counts = materialize(
        SpatialIndex(objects.drop("objid"), radius_arcsec)
        .tallies(objects)
        .groupBy(*objects.columns)
        .agg((F.sum("n_targets") - 1).alias("n_neighbours"))
    )
    is_core = F.col("n_neighbours") >= min_neighbours
    cores = link_points(neighbour_counts.where(is_core), "objid", radius_arcsec, SPHERE)
    cores = SpatialIndex(
        cores.selectExpr("objid AS core_id", "group_id", "ra", "dec"), radius_arcsec
    )
    borders = (
        cores.pairs(neighbour_counts.where(~is_core))
        .groupBy("objid")
        .agg(F.min("group_id"))
    )
    clusters = cores.rows.selectExpr("core_id AS objid", "group_id").union(borders)
    member_type = (
        F.when(is_core, "core")
        .when(F.col("group_id").isNotNull(), "border")
        .otherwise("field")
    )
    members = neighbour_counts.join(clusters, "objid", "left")
    return members.select(
        "objid", "n_neighbours", member_type.alias("member_type"), "group_id"
    )
