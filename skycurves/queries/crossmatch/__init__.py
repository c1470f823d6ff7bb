"""Queries that crossmatch two tables by position."""

from pyspark.sql import DataFrame, SparkSession

from skycurves.operators import matching
from skycurves.operators.conversion import to_long
from skycurves.operators.families import assign_families
from skycurves.operators.matching import (
    CATALOG_RADIUS_ARCSEC,
    DETECTION_KEY,
    MATCH_COLUMNS,
)
from skycurves.operators.positions import mean_positions
from skycurves.queries.inputs import Inputs


def _select_detection_positions(inputs: Inputs) -> DataFrame:
    detections_df = to_long(inputs.detections)
    return detections_df.select(*DETECTION_KEY, "expid", "filterid", "mjd", "ra", "dec")


def catalog_match_all(
    spark: SparkSession, path: str, radius_arcsec: float = CATALOG_RADIUS_ARCSEC
) -> DataFrame:
    """Match each detection from both releases to all catalog objects within the radius."""
    inputs = Inputs(spark, path)
    detections_df = _select_detection_positions(inputs).dropDuplicates(DETECTION_KEY)
    return matching.match_all(detections_df, inputs.objects, radius_arcsec).select(
        *MATCH_COLUMNS
    )


def catalog_match_nearest(
    spark: SparkSession, path: str, radius_arcsec: float = CATALOG_RADIUS_ARCSEC
) -> DataFrame:
    """Left join each detection to its nearest catalog object within the radius."""
    inputs = Inputs(spark, path)
    objects_df = inputs.objects.select("objid", "ra", "dec")
    nearest_df = matching.match_nearest(
        _select_detection_positions(inputs), objects_df, radius_arcsec
    )
    return nearest_df.select(*MATCH_COLUMNS)


def best_match_per_exposure(spark: SparkSession, path: str) -> DataFrame:
    """Return the closest detection per object and exposure, deduplicated across releases."""
    return Inputs(spark, path).best_matches.select(*MATCH_COLUMNS)


def match_variable_stars(spark: SparkSession, path: str) -> DataFrame:
    """Match each known variable star to its nearest object light curve."""
    inputs = Inputs(spark, path)
    return matching.match_stars(inputs.stars, inputs.object_curves).select(
        "star_id", "objid", "ra", "dec", "sep_arcsec", "nobs_g", "nobs_r", "nobs_i"
    )


def transient_counterparts(spark: SparkSession, path: str) -> DataFrame:
    """Find each transient's nearest persistent source to distinguish flares from new objects."""
    inputs = Inputs(spark, path)
    return matching.transient_counterparts(
        mean_positions(inputs.transients), inputs.sources
    )


def mutual_best_matches(spark: SparkSession, path: str) -> DataFrame:
    """Return a one-to-one mapping between match families and catalog objects."""
    inputs = Inputs(spark, path)
    members_df = assign_families(inputs.sources.select("matchid", "ra", "dec"))
    return matching.mutual_best_matches(members_df, inputs.objects)


def blended_objects(spark: SparkSession, path: str) -> DataFrame:
    """Find pairs of catalog objects whose light curves share detections."""
    return matching.find_blended_objects(Inputs(spark, path).best_matches)


def cone_search(
    spark: SparkSession, path: str, radius_arcsec: float = 10.0
) -> DataFrame:
    """Find the sources within the radius of each known variable star, ranked by distance."""
    inputs = Inputs(spark, path)
    return matching.cone_search(inputs.stars, inputs.sources, radius_arcsec)


def match_radius_curve(spark: SparkSession, path: str) -> DataFrame:
    """Count real, ambiguous and chance matches by radius to help choose a match radius."""
    inputs = Inputs(spark, path)
    return matching.match_radius_curve(inputs.sources, inputs.objects)
