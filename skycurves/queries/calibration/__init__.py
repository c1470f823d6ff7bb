"""Astrometric and photometric calibration queries."""

from pyspark.sql import DataFrame, SparkSession

from skycurves.operators import calibration
from skycurves.operators.conversion import clean_curves, clean_detections
from skycurves.operators.matching import match_nearest
from skycurves.queries.inputs import Inputs


def _load_residuals(spark: SparkSession, path: str) -> DataFrame:
    inputs = Inputs(spark, path)
    matches = match_nearest(
        clean_detections(inputs.accepted), inputs.objects, how="inner"
    )
    return calibration.catalog_residuals(matches)


def exposure_astrometry(spark: SparkSession, path: str) -> DataFrame:
    """Compute each exposure's pointing error relative to the catalog and flag shifted exposures."""
    inputs = Inputs(spark, path)
    detections = inputs.accepted.select("det_id", "expid", "ra", "dec")
    objects = inputs.objects.select("objid", "ra", "dec")
    return calibration.exposure_astrometry(
        match_nearest(detections, objects, how="inner")
    )


def exposure_zero_points(spark: SparkSession, path: str) -> DataFrame:
    """Compute each exposure's magnitude offset relative to the catalog."""
    return calibration.exposure_zero_points(_load_residuals(spark, path))


def fit_color_terms(spark: SparkSession, path: str) -> DataFrame:
    """Fit a linear transformation from catalog to telescope magnitudes for each filter."""
    return calibration.fit_color_terms(_load_residuals(spark, path))


def proper_motions(spark: SparkSession, path: str) -> DataFrame:
    """Estimate each object's proper motion from the positions of its detections."""
    return calibration.proper_motions(Inputs(spark, path).best_matches)


def relative_photometry(spark: SparkSession, path: str) -> DataFrame:
    """Compute relative magnitude offsets between exposures without a reference catalog."""
    return calibration.relative_photometry(clean_curves(Inputs(spark, path).accepted))
