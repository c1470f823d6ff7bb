"""Queries that find spatial clusters, uncatalogued stars and moving objects."""

from pyspark.sql import DataFrame, SparkSession

from skycurves.operators import crowding, discovery
from skycurves.queries.inputs import Inputs


def nearest_neighbours(spark: SparkSession, path: str) -> DataFrame:
    """Find each catalog object's three nearest neighbours to assess crowding and contamination."""
    return crowding.find_nearest_neighbours(Inputs(spark, path).objects)


def dense_star_groups(spark: SparkSession, path: str) -> DataFrame:
    """Find dense clusters in the object catalog, where matches are unreliable."""
    return crowding.cluster_by_density(Inputs(spark, path).objects)


def cluster_orphan_detections(spark: SparkSession, path: str) -> DataFrame:
    """Cluster unmatched detections to recover objects missing from the catalog."""
    inputs = Inputs(spark, path)
    return discovery.cluster_orphans(inputs.accepted, inputs.objects)


def link_moving_objects(spark: SparkSession, path: str) -> DataFrame:
    """Link each night's single-detection transients into three-point moving-object tracks."""
    return discovery.link_moving_objects(Inputs(spark, path).transients)
