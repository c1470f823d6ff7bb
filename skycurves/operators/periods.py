"""Period search and phase folding for light curves."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.functions.measurements import (
    inverse_variance,
    is_finite,
    fold_phase,
    weighted_mean,
)
from skycurves.functions.periodogram import (
    FrequencyGrid,
    chi_square_drop,
    explained_variance,
)
from skycurves.operators.object_curves import good_points
from skycurves.scaling.frames import spread
from skycurves.scaling.groups import GroupedRows, Groups

# Periods from six hours to 500 days.
SEARCH_GRID = FrequencyGrid(steps_per_cycle=1000, first=2, last=4000)

MIN_PERIOD_DAYS = 0.01

_PEAK_SCHEMA = "matchid long, frequency double, peak_power double"
_SUM_COLUMNS = [
    f"{part}{index}" for part in ("real", "imaginary") for index in range(3)
]


def search_periods(
    curves: Groups, grid: FrequencyGrid = SEARCH_GRID, min_epochs: int = 20
) -> DataFrame:
    """Find the grid frequency of the best-fit sinusoid for each non-constant, well-observed curve.

    A regular-sized curve is searched in a single task. For an oversized curve, partial sums are
    computed across many tasks and aggregated by frequency.
    """
    options = {"grid": grid, "min_epochs": min_epochs}
    peaks = curves.apply(
        partial(_search_regular_curves, **options),
        partial(_search_oversized_curves, **options),
    )
    return peaks.selectExpr(
        "matchid", "n", "frequency", "1 / frequency AS period_days", "peak_power"
    )


def _search_regular_curves(
    curves: GroupedRows, grid: FrequencyGrid, min_epochs: int
) -> DataFrame:
    def find_peaks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequencies = grid.frequencies
        for batch in batches:
            peaks = []
            for curve in batch.itertuples():
                delta_chi2, chi2 = chi_square_drop(
                    grid, curve.mjd, curve.mag, curve.weight
                )
                peak_idx = delta_chi2.argmax()
                peaks.append(
                    (
                        curve.matchid,
                        frequencies[peak_idx],
                        delta_chi2[peak_idx] / chi2,
                        curve.n,
                    )
                )
            yield pd.DataFrame(
                peaks, columns=["matchid", "frequency", "peak_power", "n"]
            )

    point = F.struct("mjd", "mag", inverse_variance().alias("weight"))
    eligible_curves = (
        curves.aggregate(n=F.count("*"), points=F.sort_array(F.collect_list(point)))
        .select("matchid", "n", "points.mjd", "points.mag", "points.weight")
        .where(
            f"size(array_distinct(mjd)) >= {min_epochs} AND array_min(mag) < array_max(mag)"
        )
    )
    return spread(eligible_curves, "matchid").mapInPandas(
        find_peaks, f"{_PEAK_SCHEMA}, n long"
    )


def _search_oversized_curves(
    curves: GroupedRows, grid: FrequencyGrid, min_epochs: int
) -> DataFrame:
    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for matchid, chunk in batch.groupby("matchid"):
                sums = grid.sums(*chunk[["mjd", "weight", "deviation"]].to_numpy().T)
                sum_columns = dict(
                    zip(_SUM_COLUMNS, np.concatenate([sums.real, sums.imag]))
                )
                yield pd.DataFrame(
                    {"matchid": matchid, "frequency": grid.frequencies, **sum_columns}
                )

    def find_peak(totals: pd.DataFrame) -> pd.DataFrame:
        real, imaginary = np.split(totals[_SUM_COLUMNS].to_numpy().T, 2)
        powers = totals[["matchid", "frequency"]].assign(
            peak_power=explained_variance(real + 1j * imaginary)
        )
        return powers.sort_values("frequency").nlargest(1, "peak_power")

    mag = F.col("mag")
    weight = F.col("weight")
    deviation = F.col("deviation")
    eligible_curves = curves.aggregate(
        n=F.count("*"),
        wanted=(F.count_distinct("mjd") >= min_epochs) & (F.min(mag) < F.max(mag)),
    ).where("wanted")
    # Scale to unit weighted variance, so the variance explained by a sinusoid equals its power.
    standardised = (
        curves.holding(curves.rows.join(eligible_curves, "matchid", "left_semi"))
        .with_columns(weight=inverse_variance())
        .with_totals(total=F.sum(weight), moment=F.sum(weight * mag))
        .with_columns(
            weight=F.expr("weight / total"), deviation=F.expr("mag - moment / total")
        )
        .with_totals(variance=F.sum(weight * deviation * deviation))
        .with_columns(deviation=deviation / F.sqrt("variance"))
    )
    schema = "matchid long, frequency double, " + ", ".join(
        f"{name} double" for name in _SUM_COLUMNS
    )
    return (
        standardised.rows.select("matchid", "mjd", "weight", "deviation")
        .sortWithinPartitions("matchid")
        .mapInPandas(compute_partial_sums, schema)
        .groupBy("matchid", "frequency")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .groupBy("matchid")
        .applyInPandas(find_peak, _PEAK_SCHEMA)
        .join(eligible_curves.drop("wanted"), "matchid")
    )


def filter_valid_ephemeris(stars: DataFrame) -> DataFrame:
    """Keep stars whose published period and epoch are valid for phase folding."""
    period = F.col("period_days")
    return stars.where(
        is_finite(period) & (period >= MIN_PERIOD_DAYS) & is_finite(F.col("epoch_mjd"))
    )


def phase_fold_points(
    stars: DataFrame, curves: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each matched star's good points with their `phase` and the star's `extra_columns`."""
    columns = ["star_id", "period_days", "epoch_mjd", *extra_columns]
    matched = (
        filter_valid_ephemeris(stars).select("objid", *columns).join(curves, "objid")
    )
    phase = fold_phase(F.col("mjd"), F.col("epoch_mjd"), F.col("period_days"))
    return good_points(matched, *columns).withColumn("phase", phase)


def build_phase_folded_curves(
    stars: DataFrame, curves: DataFrame, n_bins: int = 20
) -> DataFrame:
    """Compute the weighted mean magnitude of each matched star per filter and phase bin."""
    phase_bin = F.least(F.floor(n_bins * F.col("phase")), F.lit(n_bins - 1)).cast("int")
    return (
        phase_fold_points(stars, curves)
        .groupBy("star_id", "filterid", phase_bin.alias("phase_bin"))
        .agg(
            F.count("*").alias("n_points"),
            weighted_mean(F.col("mag"), inverse_variance()).alias("weighted_mag"),
        )
    )
