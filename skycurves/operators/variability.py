"""Per-source magnitude statistics, variability ranking and outburst detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycurves.functions import measurements
from skycurves.functions.measurements import (
    inverse_variance,
    is_good_measurement,
    weighted_mean,
)
from skycurves.scaling.arrays import collect_sorted_points
from skycurves.scaling.frames import materialize
from skycurves.scaling.groups import GroupedRows, Groups

# Audiences restricted to a single program. The "all" audience has access to every program.
AUDIENCES = {
    "public": measurements.PUBLIC_PROGRAM,
    "collaboration": measurements.COLLABORATION_PROGRAM,
}

TIME_ORDER = ("mjd", "expid")


def compute_audience_statistics(accepted: DataFrame) -> DataFrame:
    """Compute summary statistics per source and audience, using only rows visible to that audience."""
    audience_cases = (
        F.when(F.col("programid") == program_id, name)
        for name, program_id in AUDIENCES.items()
    )
    audiences = F.array(F.lit("all"), F.coalesce(*audience_cases))
    good_mag = F.when(is_good_measurement(), F.col("mag").cast("double"))
    detections = accepted.select(
        "matchid", "det_id", "programid", good_mag.alias("mag"), "magerr"
    )

    def compute_statistics(source: GroupedRows) -> DataFrame:
        return (
            source.with_columns(audience=F.explode(audiences))
            .where(F.col("audience").isNotNull())
            .divided_by("audience")
            .with_medians(median_mag=F.col("mag"))
            .aggregate(
                nobs=F.count("*"),
                ngoodobs=F.count("mag"),
                mean_mag=F.avg("mag"),
                min_mag=F.min("mag"),
                max_mag=F.max("mag"),
                median_mag=F.max("median_mag"),
                weighted_mag=weighted_mean(F.col("mag"), inverse_variance()),
                mag_stddev=F.stddev_samp("mag"),
            )
        )

    return (
        Groups.of(detections, ["matchid"])
        .first_per("det_id", ["det_id"])
        .apply(compute_statistics)
    )


def variability_indices(
    curves: Groups, min_points: int = 5, **extra_aggregates: Column
) -> DataFrame:
    """Compute standard variability indices for each clean curve with at least `min_points` points.

    `extra_aggregates` adds named aggregates. Besides a detection's columns, they may reference its
    `previous_mag` and its curve's `median_mag`.
    """
    mag, weight = F.col("mag"), inverse_variance()
    mean = F.col("weighted_sum") / F.col("total_weight")
    degrees_of_freedom = F.count("*") - 1
    amplitude = F.max(mag) - F.min(mag)
    sum_sq_diffs = F.sum(F.pow(mag - F.col("previous_mag"), 2))

    def compute_indices(curve: GroupedRows) -> DataFrame:
        return (
            curve.with_previous(TIME_ORDER, previous_mag=mag)
            .with_totals(
                size=F.count("*"),
                total_weight=F.sum(weight),
                weighted_sum=F.sum(weight * mag),
            )
            .where(F.col("size") >= min_points)
            .with_medians(median_mag=mag)
            .with_medians(mad=F.abs(mag - F.col("median_mag")))
            .aggregate(
                "filterid",
                n=F.count("*"),
                weighted_mag=F.max(mean),
                reduced_chi2=F.try_divide(
                    F.sum(weight * F.pow(mag - mean, 2)), degrees_of_freedom
                ),
                median_mag=F.max("median_mag"),
                mad=F.max("mad"),
                mag_stddev=F.stddev_samp(mag),
                amplitude=amplitude,
                eta=F.when(
                    amplitude > 0, sum_sq_diffs / (F.var_samp(mag) * degrees_of_freedom)
                ),
                **extra_aggregates,
            )
        )

    return curves.apply(compute_indices)


def select_most_variable(indices: DataFrame, n_quantiles: int = 20) -> DataFrame:
    """Select the top 1/`n_quantiles` of sources by reduced chi-square per filter and 1-mag bin."""
    binned_sources = materialize(
        indices.select(
            "matchid",
            "filterid",
            F.floor("median_mag").alias("mag_bin"),
            "reduced_chi2",
        )
    )

    def select_top_quantile(group: GroupedRows) -> DataFrame:
        ranked = group.with_rank("chi2_rank", [-F.col("reduced_chi2"), "matchid"])
        in_top_quantile = F.col("chi2_rank") <= F.ceil(F.col("n_peers") / n_quantiles)
        return ranked.with_totals(n_peers=F.count("*")).where(in_top_quantile).rows

    selected = Groups.of(binned_sources, ["filterid", "mag_bin"]).apply(
        select_top_quantile
    )
    return selected.select(
        "matchid",
        "filterid",
        "mag_bin",
        "n_peers",
        F.col("chi2_rank").cast("int"),
        "reduced_chi2",
    )


def bin_curves_by_night(clean_detections: DataFrame) -> DataFrame:
    """Bin each curve to one weighted point per night.

    Only nightly aggregates, never individual detections, are collected into per-source arrays.
    """
    weight = inverse_variance()
    is_single_point = F.count("*") == 1
    nightly = clean_detections.groupBy("matchid", F.floor("mjd").alias("nights")).agg(
        F.count("*").alias("n_points"),
        F.avg("mjd").alias("mjd"),
        F.when(is_single_point, F.max("mag"))
        .otherwise(weighted_mean(F.col("mag"), weight))
        .alias("mag"),
        F.when(is_single_point, F.max("magerr"))
        .otherwise(1 / F.sqrt(F.sum(weight)))
        .alias("magerr"),
    )
    fields = nightly.drop("matchid").columns
    packed = nightly.groupBy("matchid").agg(
        collect_sorted_points(["nights"], fields).alias("points")
    )
    return packed.selectExpr(
        "matchid", *(f"points.{name} AS {name}" for name in fields)
    )


def outburst_episodes(
    curves: Groups,
    min_points: int = 10,
    min_rise: float = 0.5,
    min_sigmas: float = 5.0,
    max_gap_days: float = 30.0,
) -> DataFrame:
    """Find runs of two or more consecutive points well above their source's median brightness."""
    rise = F.col("baseline") - F.col("mag")
    is_bright = (rise > min_rise) & (rise > min_sigmas * F.col("magerr"))
    continues_run = F.col("was_bright") & (
        F.col("mjd") - F.col("previous_mjd") <= max_gap_days
    )

    def find_episodes(curve: GroupedRows) -> DataFrame:
        runs = (
            curve.with_totals(size=F.count("*"))
            .where(F.col("size") >= min_points)
            .with_medians(baseline=F.col("mag"))
            .with_previous(TIME_ORDER, was_bright=is_bright, previous_mjd=F.col("mjd"))
            .where(is_bright)
            .with_running_sums(TIME_ORDER, run=F.when(continues_run, 0).otherwise(1))
            .aggregate(
                "run",
                start_mjd=F.min("mjd"),
                end_mjd=F.max("mjd"),
                n_points=F.count("*"),
                peak_mag=F.min("mag"),
                baseline=F.max("baseline"),
            )
        )
        return (
            curve.holding(runs.where("n_points >= 2"))
            .with_rank("episode_no", ["run"])
            .rows
        )

    return curves.apply(find_episodes).select(
        "matchid",
        F.col("episode_no").cast("int"),
        *"start_mjd end_mjd n_points peak_mag baseline".split(),
    )
