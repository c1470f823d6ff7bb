"""Queries that compute counts and summary statistics for a data delivery."""

from pyspark.sql import DataFrame, SparkSession

from skycurves.operators import reports
from skycurves.operators.conversion import clean_detections
from skycurves.operators.histograms import HistogramAxis, histogram2d
from skycurves.queries.inputs import Inputs
from skycurves.sources import archive


def audit_matchfiles(spark: SparkSession, path: str) -> DataFrame:
    """Report each file's header status and contents, including empty files and missing headers."""
    inputs = Inputs(spark, path)
    return reports.audit_matchfiles(
        inputs.table(archive.SOURCES), inputs.table(archive.MATCHFILES)
    )


def flag_bit_census(spark: SparkSession, path: str) -> DataFrame:
    """Count flag bits per readout channel to identify faulty hardware and choose quality masks."""
    return reports.count_flag_bits(Inputs(spark, path).accepted)


def coverage_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Roll up detection, source, exposure and night counts by field, filter and program."""
    return reports.build_coverage_rollup(Inputs(spark, path).accepted)


def histogram_auto_range(
    spark: SparkSession,
    path: str,
    x_axis: HistogramAxis = HistogramAxis("mag", 100),
    y_axis: HistogramAxis = HistogramAxis("magerr", 50),
) -> DataFrame:
    """Build a dense 2D histogram of detections, inferring axis ranges from the data by default."""
    return histogram2d(Inputs(spark, path).accepted, x_axis, y_axis)


def catalog_completeness(spark: SparkSession, path: str) -> DataFrame:
    """Measure survey depth as the fraction of catalog objects with a light curve, by magnitude."""
    inputs = Inputs(spark, path)
    return reports.compute_catalog_completeness(
        inputs.objects, inputs.detections, inputs.matches
    )


def approx_band_counts(spark: SparkSession, path: str) -> DataFrame:
    """Compute approximate distinct counts of sources and exposures, per band and overall."""
    return reports.approx_band_counts(Inputs(spark, path).detections)


def approx_depth_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Estimate magnitude quantiles and limiting depth for each field and filter."""
    return reports.approx_depth_quantiles(
        clean_detections(Inputs(spark, path).accepted)
    )


def approx_crowded_subzones(spark: SparkSession, path: str) -> DataFrame:
    """Find the crowded subzones that will cause data skew in a crossmatch."""
    return reports.find_crowded_subzones(Inputs(spark, path).accepted)
