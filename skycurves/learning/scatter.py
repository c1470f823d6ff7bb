"""Expected photometric scatter of non-variable stars as a function of magnitude.

The model is a systematic error floor added in quadrature to noise that grows exponentially with
magnitude. Spark aggregates the sources into a bounded-size histogram of magnitude against
scatter, and the model is fitted to the ridge of that histogram. Variable stars are spread thinly
above the ridge and do not bias the fit, even at magnitudes where they are the majority.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycurves.scaling.frames import materialize
from skycurves.schemas import FILTERS

# (min, max, bin width) of each histogram axis: at most 201 by 321 bins per filter.
_MAG_AXIS = (0.0, 40.0, 0.2)
_LOG_STDDEV_AXIS = (-12.0, 4.0, 0.05)

# Width of the ridge of non-variable stars, in log scatter.
RIDGE_WIDTH = 0.35

# Each filter's fit is shrunk toward the pooled data of all filters, weighted as this many sources.
PRIOR_SOURCES = 200


@dataclass(frozen=True)
class ScatterCurve:
    """Scatter model: log error floor, magnitude where noise equals the floor, noise growth rate."""

    log_floor: float
    knee: float
    slope: float

    def expected(self, mag: Column) -> Column:
        """Return the expected standard deviation at a magnitude."""
        noise = F.exp(self.slope * (_clamp_to_axis(mag, _MAG_AXIS) - self.knee))
        return float(np.exp(self.log_floor)) * F.hypot(F.lit(1.0), noise)


def fit_expected_scatter(train_df: DataFrame) -> Column:
    """Fit on variability indices and return an expression over `filterid` and `median_mag`."""
    histogram = (
        train_df.where(F.col("filterid").isin(*FILTERS))
        .groupBy(
            "filterid",
            _round_to_bin(F.col("median_mag"), _MAG_AXIS).alias("mag"),
            _round_to_bin(F.log("mag_stddev"), _LOG_STDDEV_AXIS).alias("log_stddev"),
        )
        .agg(F.count("*").alias("n"))
        .toPandas()
        .sort_values(["filterid", "mag", "log_stddev"])
    )
    if histogram.empty:
        return F.lit(None).cast("double")

    def fit_filter(filterid: int | None) -> Column:
        weights = (histogram["filterid"] == filterid) + PRIOR_SOURCES / histogram[
            "n"
        ].sum()
        return _fit_ridge_line(histogram.assign(n=histogram["n"] * weights)).expected(
            F.col("median_mag")
        )

    cases = (
        F.when(F.col("filterid") == filterid, fit_filter(filterid))
        for filterid in FILTERS
    )
    return F.coalesce(*cases, fit_filter(None))


def compute_scatter_excess(indices: DataFrame) -> DataFrame:
    """Compute each source's ratio of observed to expected scatter, holding out every fifth id."""
    fold = F.when(F.col("matchid") % 5 == 0, "test").otherwise("train").alias("fold")
    varying_df = indices.where("amplitude > 0")
    df = materialize(
        varying_df.select("matchid", "filterid", fold, "median_mag", "mag_stddev")
    )
    df = df.withColumn(
        "expected_stddev", fit_expected_scatter(df.where("fold = 'train'"))
    )
    return df.withColumn("excess", F.col("mag_stddev") / F.col("expected_stddev"))


def _clamp_to_axis(value: Column, axis: tuple[float, float, float]) -> Column:
    return F.least(F.greatest(value, F.lit(axis[0])), F.lit(axis[1]))


def _round_to_bin(value: Column, axis: tuple[float, float, float]) -> Column:
    return F.rint(_clamp_to_axis(value, axis) / axis[2]) * axis[2]


def _fit_ridge_line(histogram: pd.DataFrame) -> ScatterCurve:
    """Find the curve with the most sources close to it, using a coarse-to-fine grid search."""
    mag, log_stddev, n = histogram[["mag", "log_stddev", "n"]].to_numpy(float).T
    best_params = np.array(
        [np.average(log_stddev, weights=n) - 1, np.average(mag, weights=n), 0.6]
    )
    offsets = np.array(list(itertools.product(range(-2, 3), repeat=3))) * [
        0.6,
        1.5,
        0.15,
    ]
    for _ in range(6):
        log_floor, knee, slope = (best_params + offsets).T[:, :, None]
        residuals = (
            log_stddev - log_floor - np.logaddexp(0, 2 * slope * (mag - knee)) / 2
        )
        scores = np.exp(-0.5 * (residuals / RIDGE_WIDTH) ** 2) @ n
        best_params = best_params + offsets[scores.argmax()]
        offsets = offsets / 2
    return ScatterCurve(*best_params.tolist())
