"""Queries that analyse source variability and observing cadence."""

from pyspark.sql import DataFrame, SparkSession

from skycurves.operators import cadence, clipping, periods, structure, variability
from skycurves.operators.conversion import clean_curves, clean_detections
from skycurves.operators.families import assign_families
from skycurves.operators.matching import flag_listed, match_stars
from skycurves.queries.inputs import Inputs
from skycurves.scaling.frames import materialize
from skycurves.scaling.groups import Groups


def _clean_curves(spark: SparkSession, path: str) -> Groups:
    return clean_curves(Inputs(spark, path).accepted)


def recompute_source_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Compute per-source statistics for each audience, using only the data it can access."""
    return variability.compute_audience_statistics(Inputs(spark, path).accepted)


def variability_indices(spark: SparkSession, path: str) -> DataFrame:
    """Compute standard variability indices for sources with at least five clean detections."""
    return variability.variability_indices(_clean_curves(spark, path))


def select_variable_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Select the most variable 5% of sources per magnitude bin and flag known variables."""
    inputs = Inputs(spark, path)
    indices_df = variability.variability_indices(
        clean_curves(inputs.accepted), min_points=10
    )
    positions_df = inputs.sources.select("matchid", "ra", "dec")
    candidates_df = variability.select_most_variable(indices_df).join(
        positions_df, "matchid"
    )
    return flag_listed(candidates_df, "matchid", inputs.stars, "already_known").drop(
        "ra", "dec"
    )


def sigma_clipped_magnitudes(spark: SparkSession, path: str) -> DataFrame:
    """Compute each source's mean magnitude after sigma clipping to convergence."""
    return clipping.sigma_clipped_magnitudes(_clean_curves(spark, path))


def nightly_binned_curves(spark: SparkSession, path: str) -> DataFrame:
    """Bin each source's light curve into one weighted point per night."""
    return variability.bin_curves_by_night(
        clean_detections(Inputs(spark, path).accepted)
    )


def outburst_episodes(spark: SparkSession, path: str) -> DataFrame:
    """Find flares and outbursts: consecutive points well above a source's baseline brightness."""
    return variability.outburst_episodes(_clean_curves(spark, path))


def period_search(spark: SparkSession, path: str) -> DataFrame:
    """Find the best-fit period of each source with enough observations."""
    return periods.search_periods(_clean_curves(spark, path))


def phase_folded_curves(spark: SparkSession, path: str) -> DataFrame:
    """Phase-fold the light curves of known variable stars on their published periods."""
    inputs = Inputs(spark, path)
    curves_df = materialize(inputs.object_curves)
    return periods.build_phase_folded_curves(
        match_stars(inputs.stars, curves_df), curves_df
    )


def structure_functions(spark: SparkSession, path: str) -> DataFrame:
    """Compute each object's variability by time lag to detect aperiodic variables."""
    return structure.compute_structure_functions(
        materialize(Inputs(spark, path).object_curves)
    )


def near_simultaneous_colors(spark: SparkSession, path: str) -> DataFrame:
    """Build colour curves by pairing each g point with the object's r point nearest in time."""
    return cadence.near_simultaneous_colors(Inputs(spark, path).object_curves)


def missed_exposures(spark: SparkSession, path: str) -> DataFrame:
    """Report each source's non-detections to find stars that fade or appear."""
    return cadence.missed_exposures(Inputs(spark, path).accepted)


def observing_seasons(spark: SparkSession, path: str) -> DataFrame:
    """Split each family's observations into seasons and compute their cadence."""
    inputs = Inputs(spark, path)
    members_df = assign_families(inputs.sources.select("matchid", "ra", "dec", "nrec"))
    return cadence.observing_seasons(clean_detections(inputs.accepted), members_df)
