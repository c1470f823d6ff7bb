"""Astrometric and photometric calibration, against a catalog or between exposures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycurves.functions.measurements import (
    inverse_variance,
    is_catalog_magnitude,
    weighted_mean,
)
from skycurves.scaling.frames import broadcast_if_small, materialize
from skycurves.scaling.groups import GroupedRows, Groups
from skycurves.schemas import CATALOG_MAGNITUDES

DAYS_PER_YEAR = 365.25

# Catalog magnitude range in which a star is neither saturated nor too faint for calibration.
CALIBRATION_MAGNITUDES = (13, 20)


def exposure_astrometry(
    matches: DataFrame, min_matches: int = 3, max_shift_arcsec: float = 0.25
) -> DataFrame:
    """Compute the median offset between detections and their nearest objects for each exposure."""
    offsets = materialize(
        matches.select("expid", "sep_arcsec", "east_arcsec", "north_arcsec")
    )

    def aggregate_offsets(exposure: GroupedRows) -> DataFrame:
        medians = exposure.with_medians(
            east=F.col("east_arcsec"), north=F.col("north_arcsec")
        )
        return medians.aggregate(
            n_matches=F.count("*"),
            east_median=F.max("east"),
            north_median=F.max("north"),
            rms_arcsec=F.sqrt(F.avg(F.pow("sep_arcsec", 2))),
        )

    exceeds_max_shift = F.hypot("east_median", "north_median") > max_shift_arcsec
    stats = Groups.of(offsets, ["expid"]).apply(aggregate_offsets)
    return stats.withColumn(
        "shifted", (F.col("n_matches") >= min_matches) & exceeds_max_shift
    )


def catalog_residuals(matches: DataFrame) -> DataFrame:
    """Filter matches to calibration stars and add `residual`: observed minus catalog magnitude."""
    catalog_mag = F.get(F.array(*CATALOG_MAGNITUDES), F.col("filterid") - 1)
    stars = matches.where(catalog_mag.between(*CALIBRATION_MAGNITUDES))
    return stars.withColumn("residual", F.col("mag") - catalog_mag)


def exposure_zero_points(residuals: DataFrame, min_stars: int = 3) -> DataFrame:
    """Compute the median residual and median absolute deviation for each exposure and filter."""
    residual = F.col("residual")

    def compute_zero_point(exposure: GroupedRows) -> DataFrame:
        return (
            exposure.with_medians(centre=residual)
            .with_medians(spread=F.abs(residual - F.col("centre")))
            .aggregate(
                n_stars=F.count("*"),
                zero_point=F.max("centre"),
                scatter=F.max("spread"),
            )
        )

    df = materialize(residuals.select("expid", "filterid", "residual"))
    zero_points = Groups.of(df, ["expid", "filterid"]).apply(compute_zero_point)
    return zero_points.where(F.col("n_stars") >= min_stars)


def fit_color_terms(residuals: DataFrame, max_residual: float = 0.3) -> DataFrame:
    """Fit a least-squares line of residual against catalog g-r color for each filter."""
    g_mag = F.col("gmeanpsfmag")
    r_mag = F.col("rmeanpsfmag")
    residual = F.col("residual")
    color = g_mag - r_mag
    has_valid_color = is_catalog_magnitude(g_mag) & is_catalog_magnitude(r_mag)
    has_enough_colors = F.count_distinct(color) >= 3
    fit_exprs = {
        "intercept": F.regr_intercept(residual, color),
        "slope": F.regr_slope(residual, color),
        "rms": F.sqrt(_residual_sum_of_squares(residual, color) / F.count("*")),
    }
    return (
        residuals.where(has_valid_color & (F.abs(residual) < max_residual))
        .groupBy("filterid")
        .agg(
            F.count("*").alias("n_points"),
            *(
                F.when(has_enough_colors, expr).alias(name)
                for name, expr in fit_exprs.items()
            ),
        )
    )


def proper_motions(
    best_matches: DataFrame, min_points: int = 8, min_days: float = 300.0
) -> DataFrame:
    """Estimate each object's proper motion in arcsec per year from linear fits to its offsets."""
    mjd = F.col("mjd")
    east = F.col("east_arcsec")
    north = F.col("north_arcsec")
    total_rss = _residual_sum_of_squares(east, mjd) + _residual_sum_of_squares(
        north, mjd
    )
    return (
        best_matches.where(mjd.isNotNull())
        .groupBy("objid")
        .agg(
            F.count("*").alias("n_points"),
            (F.max(mjd) - F.min(mjd)).alias("span_days"),
            (F.regr_slope(east, mjd) * DAYS_PER_YEAR).alias("pm_east"),
            (F.regr_slope(north, mjd) * DAYS_PER_YEAR).alias("pm_north"),
            F.sqrt(total_rss / F.count("*")).alias("rms_arcsec"),
        )
        .where((F.col("n_points") >= min_points) & (F.col("span_days") >= min_days))
    )


def _residual_sum_of_squares(y: Column, x: Column) -> Column:
    """Return an aggregate for the residual sum of squares of the linear regression of y on x."""
    return F.greatest(
        F.regr_syy(y, x) - F.regr_slope(y, x) * F.regr_sxy(y, x), F.lit(0.0)
    )


def relative_photometry(
    curves: Groups, iterations: int = 10, min_points: int = 3, max_stddev: float = 0.15
) -> DataFrame:
    """Estimate the magnitude offset of each frame (`file_id`, `expid`) from its non-variable stars.

    Star magnitudes and frame offsets are solved by alternating least squares, each as a weighted
    mean given the other. Detections are shuffled once, by star. After that only the frame table is
    exchanged, and its size does not grow with the number of stars.
    """
    frame_keys = ["file_id", "expid"]
    psfmag = F.col("psfmag")
    weight = F.col("weight")

    def filter_stable_stars(curve: GroupedRows) -> DataFrame:
        return (
            curve.where(psfmag.isNotNull())
            .with_totals(size=F.count("*"), stddev=F.stddev_samp(psfmag))
            .where((F.col("size") >= min_points) & (F.col("stddev") < max_stddev))
            .rows.select(
                "matchid", *frame_keys, psfmag, inverse_variance().alias("weight")
            )
        )

    def compute_residuals(star: GroupedRows) -> DataFrame:
        corrected_mag = psfmag - F.col("mag_offset")
        return (
            star.holding(
                star.rows.join(broadcast_if_small(offsets, n_frames), frame_keys)
            )
            .with_totals(total=F.sum(weight), moment=F.sum(weight * corrected_mag))
            .rows.select(
                *frame_keys, weight, F.expr("psfmag - moment / total AS excess")
            )
        )

    points = materialize(curves.apply(filter_stable_stars))
    n_stars = F.count("*").alias("n_stars")
    offsets = materialize(
        points.groupBy(*frame_keys).agg(n_stars, F.lit(0.0).alias("mag_offset"))
    )
    n_frames = offsets.count()
    offset = weighted_mean(F.col("excess"), weight).alias("mag_offset")
    with Groups.of(points, ["matchid"]).cached() as stars:
        for _ in range(iterations):
            offsets = materialize(
                stars.apply(compute_residuals).groupBy(*frame_keys).agg(n_stars, offset)
            )
    return offsets
