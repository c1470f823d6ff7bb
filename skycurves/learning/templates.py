"""Light-curve templates learned from known pulsating stars and fitted to every object.

All filters share one period, phase and amplitude, so a few points per filter can constrain a
period that no single filter could.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.functions.measurements import fold_phase
from skycurves.functions.periodogram import FrequencyGrid, chi_square_drop
from skycurves.learning.classifiers import type_label
from skycurves.learning.features import centred_points, fit_points
from skycurves.operators.periods import filter_valid_ephemeris
from skycurves.scaling.frames import materialize
from skycurves.schemas import FILTERS

PULSATOR_TYPES = ("rrab", "rrc", "long_period")

# Parameters fitted in addition to one mean magnitude per filter: period, phase and amplitude.
FREE_PARAMETERS = 3

# A shape is measured in PHASE_BINS bins, smoothed to HARMONICS harmonics, then sampled and
# shifted on a grid of PHASE_STEPS steps. PHASE_STEPS must be a power of two.
PHASE_BINS = 25
HARMONICS = 5
PHASE_STEPS = 64

# Trial frequencies per cycle per day. Every periodogram peak is tried at every phase shift.
FREQUENCY_STEPS = 10_000

_PEAK_BATCH_SIZE = 256

# A template's highest peaks are fitted first, to set a threshold for pruning the rest.
_INITIAL_PEAKS = 16

# Number of (peak, point) pairs screened per batch, small enough to fit in the CPU cache.
_PAIR_BATCH_SIZE = 12_288

# Conservative bound on the relative rounding error per term of a single-precision sum.
_ROUNDING_TOLERANCE = 1e-6


class TemplateFit(NamedTuple):
    """The result of fitting a template to an object, or a `status` explaining why none fits.

    The status is `underdetermined` for fewer points than unknowns, `constant` for a curve that
    does not vary, and `no_template` if no template explains any of its variance.

    `amplitude` is the range in r, `phase` the phase at mjd 0, `epoch_mjd` the first time of phase
    0 among the observations, and `explained` the fraction of variance explained by the fit.
    """

    status: str
    template: str | None = None
    period_days: float | None = None
    amplitude: float | None = None
    phase: float | None = None
    epoch_mjd: float | None = None
    explained: float | None = None


@dataclass(frozen=True)
class Template:
    """One variable type's magnitudes by filter and phase step, and its frequency search grid.

    The shapes have zero mean over a cycle and are scaled so that the r shape spans one magnitude.
    """

    name: str
    shapes: np.ndarray
    grid: FrequencyGrid

    @cached_property
    def shifted(self) -> np.ndarray:
        """The magnitudes indexed by filter, phase step and shift."""
        steps = np.arange(PHASE_STEPS)
        return self.shapes.take(steps[:, None] + steps, axis=1, mode="wrap")

    @cached_property
    def series(self) -> list[np.ndarray]:
        """`shifted` and its square as Fourier series in the shift, in single precision.

        Returns the coefficients of each by filter and step, the basis of each sampled at just
        enough shifts to determine the square, and the interpolation matrix from those to all shifts.
        """
        harmonics = np.flatnonzero(np.abs(np.fft.rfft(self.shapes)).max(axis=0) > 1e-10)
        phases = np.arange(PHASE_STEPS) / PHASE_STEPS
        order = harmonics.max(initial=0)
        basis = _fourier_basis(phases, order)
        sq_basis = _fourier_basis(phases, 2 * order)
        shifted_mags = self.shifted.reshape(-1, PHASE_STEPS)
        samples = np.unique(
            np.linspace(0, PHASE_STEPS, 4 * order + 1, endpoint=False).astype(int)
        )
        matrices = (
            shifted_mags @ np.linalg.pinv(basis.T),
            shifted_mags**2 @ np.linalg.pinv(sq_basis.T),
            basis[samples],
            sq_basis[samples],
            sq_basis @ np.linalg.pinv(sq_basis[samples]),
        )
        return [np.ascontiguousarray(matrix, np.float32) for matrix in matrices]


def learn_templates(
    stars: DataFrame, curves: DataFrame, var_types: Sequence[str] = PULSATOR_TYPES
) -> list[Template]:
    """Phase-fold matched stars on their published periods and return each type's median shape."""
    known_stars = filter_valid_ephemeris(stars).withColumn("label", type_label())
    known_stars = known_stars.where(F.col("label").isin(*var_types))
    known_stars = materialize(
        known_stars.select("objid", "label", "period_days", "epoch_mjd")
    )
    # Drop filters with a single point: it equals the median, so it carries no shape information.
    points = (
        centred_points(curves.join(known_stars, "objid", "left_semi"))
        .with_totals(scale=F.stddev_pop("deviation"))
        .divided_by("filterid")
        .with_totals(size=F.count("*"))
        .rows.where("size > 1 AND scale > 0")
    )
    phase = fold_phase(F.col("mjd"), F.col("epoch_mjd"), F.col("period_days"))
    phase_bin = (F.floor(phase * PHASE_BINS) % PHASE_BINS).alias("phase_bin")
    profiles = (
        points.join(known_stars, "objid")
        .groupBy("label", "filterid", phase_bin)
        .agg(
            F.expr("percentile_approx(deviation / scale, 0.5) AS level"),
            F.expr("count(*) AS n"),
        )
        .toPandas()
    )
    period_quartiles = dict(
        known_stars.groupBy("label")
        .agg(F.percentile_approx("period_days", [0.25, 0.75]))
        .collect()
    )
    return [
        Template(
            label,
            _smooth_profile(profile),
            _build_frequency_grid(*period_quartiles[label]),
        )
        for label, profile in profiles.groupby("label")
    ]


def _build_frequency_grid(
    lower_quartile: float, upper_quartile: float
) -> FrequencyGrid:
    """Build a grid from a type's widened period quartiles, which are robust to wrong labels."""
    min_freq = 1 / (1.4 * upper_quartile)
    max_freq = 1.6 / lower_quartile
    start = int(min_freq * FREQUENCY_STEPS) + 1
    return FrequencyGrid(
        FREQUENCY_STEPS, start, int(max_freq * FREQUENCY_STEPS) + 2, "complex64"
    )


def _fourier_basis(phases: np.ndarray, harmonics: int = HARMONICS) -> np.ndarray:
    angles = 2 * np.pi * np.outer(phases, np.arange(harmonics + 1))
    return np.hstack([np.cos(angles), np.sin(angles[:, 1:])])


def _smooth_profile(profile: pd.DataFrame) -> np.ndarray:
    """Fit Fourier series to the binned levels, shrinking sparse filters toward the others."""
    design = _fourier_basis((profile["phase_bin"].to_numpy() + 0.5) / PHASE_BINS)
    shapes = []
    for filterid in FILTERS:
        weighted_design = design.T * np.where(
            profile["filterid"] == filterid, profile["n"], 1
        )
        normal_matrix = weighted_design @ design + np.eye(design.shape[1])
        coeffs = np.linalg.solve(
            normal_matrix, weighted_design @ profile["level"].to_numpy()
        )
        shapes.append(
            _fourier_basis(np.arange(PHASE_STEPS) / PHASE_STEPS) @ coeffs - coeffs[0]
        )
    return np.array(shapes) / (np.ptp(shapes[1]) or 1.0)


def fit_templates(curves: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Return the best `TemplateFit` and the number of good points for each object."""

    def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch_curves = zip(*(batch.pop(name) for name in point_fields))
            fits = [_find_best_fit(templates, *curve) for curve in batch_curves]
            yield batch.join(pd.DataFrame(fits, batch.index, list(TemplateFit._fields)))

    point_fields = ("mjd", "filterid", "deviation", "weight")
    numeric_ddl = ", ".join(f"{name} double" for name in TemplateFit._fields[2:])
    fits_df = (
        centred_points(curves)
        .aggregate(n_points=F.count("*"), points=fit_points())
        .select("objid", "n_points", *(f"points.{name}" for name in point_fields))
        .mapInPandas(
            fit_batches,
            f"objid long, n_points long, status string, template string, {numeric_ddl}",
        )
    )
    defaults = {"n_points": 0, "status": "underdetermined"}
    return curves.select("objid").join(fits_df, "objid", "left").fillna(defaults)


def _find_best_fit(
    templates: Sequence[Template],
    times: np.ndarray,
    filter_ids: np.ndarray,
    mags: np.ndarray,
    weights: np.ndarray,
) -> TemplateFit:
    if len(times) < len(set(filter_ids)) + FREE_PARAMETERS:
        return TemplateFit("underdetermined")
    rows = filter_ids - 1
    mags = (
        mags
        - np.bincount(rows, weights * mags)[rows] / np.bincount(rows, weights)[rows]
    )
    if not weights @ mags**2 > 0:
        return TemplateFit("constant")
    points = (times, rows, mags, weights)
    best_explained = 0.0
    peaks = []
    for template in templates:
        power = chi_square_drop(template.grid, times, mags, weights)[0]
        trials, heights = _find_peaks(template.grid, power)
        top_trials = trials[np.argsort(heights)[-_INITIAL_PEAKS:]]
        best_explained = max(
            best_explained, _fit(template, top_trials, *points).explained
        )
        peaks.append(trials)
    fits = []
    for template, trials in zip(templates, peaks):
        trials = trials[_may_explain(best_explained, template, trials, *points)]
        for start in range(0, len(trials), _PEAK_BATCH_SIZE):
            fits.append(
                _fit(template, trials[start : start + _PEAK_BATCH_SIZE], *points)
            )
            best_explained = max(best_explained, fits[-1].explained)
    valid_fits = [fit for fit in fits if fit.explained > 0]
    return max(
        valid_fits, key=lambda fit: fit.explained, default=TemplateFit("no_template")
    )


def _may_explain(
    min_explained: float,
    template: Template,
    trials: np.ndarray,
    times: np.ndarray,
    rows: np.ndarray,
    mags: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return a mask that is false for frequencies at which `_fit` cannot reach `min_explained`.

    At those frequencies the squared normalised covariance is below that fraction of the template
    variance at every shift, by more than rounding error. A smooth shape has far fewer Fourier
    terms than shifts, so the sums are computed per term.
    """
    coeffs, sq_coeffs, basis, sq_basis, interpolation = template.series
    weights = weights / weights.sum()
    by_filter = weights * (rows == np.unique(rows)[:, None])
    by_filter *= np.sqrt(min_explained / by_filter.sum(axis=1, keepdims=True))
    sum_weights = np.vstack(
        [weights * mags / np.sqrt(weights @ mags**2), by_filter], dtype=np.float32
    )
    sq_weights = (min_explained * weights).astype(np.float32)
    scaled_times = times[:, None] * PHASE_STEPS
    offsets = rows[:, None].astype(np.int64) * PHASE_STEPS

    margins = []
    batch_size = _PAIR_BATCH_SIZE // (len(times) + 2 * len(sum_weights)) + 1
    for start in range(0, len(trials), batch_size):
        steps = np.rint(
            scaled_times.dot(trials[None, start : start + batch_size])
        ).astype(np.int64)
        steps &= PHASE_STEPS - 1
        steps += offsets
        sums = sum_weights @ coeffs.take(steps, axis=0, mode="clip").reshape(
            len(times), -1
        )
        sq_sums = sq_weights @ sq_coeffs.take(steps, axis=0, mode="clip").reshape(
            len(times), -1
        )
        sums = basis @ sums.reshape(len(sum_weights), steps.shape[1], -1).mT
        margin = np.square(sums, out=sums).sum(axis=0)
        margin -= sq_basis @ sq_sums.reshape(steps.shape[1], -1).T
        margins.append((interpolation @ margin).max(axis=0))
    tol = (
        _ROUNDING_TOLERANCE
        * (len(times) + PHASE_STEPS)
        * np.abs(template.shapes).max() ** 2
    )
    return ~(np.concatenate(margins) < -tol)


def _fit(
    template: Template,
    trials: np.ndarray,
    times: np.ndarray,
    rows: np.ndarray,
    mags: np.ndarray,
    weights: np.ndarray,
) -> TemplateFit:
    """Return the best fit of a template over all phase shifts at the trial frequencies.

    `rows` holds each point's filter index. After folding into phase steps, the least-squares sums
    for all shifts are circular correlations.
    """
    steps = np.rint(np.outer(trials, times) * PHASE_STEPS).astype(int) % PHASE_STEPS
    dims = (len(FILTERS), len(trials), PHASE_STEPS)
    bin_indices = np.ravel_multi_index(
        (rows, np.arange(len(trials))[:, None], steps), dims
    ).ravel()
    folded_weights, folded_mags = (
        np.bincount(bin_indices, np.tile(values, len(trials)), np.prod(dims)).reshape(
            dims
        )
        for values in (weights, weights * mags)
    )
    totals = np.maximum(folded_weights.sum(axis=2, keepdims=True), np.finfo(float).tiny)
    shifted = template.shifted
    covariance = (folded_mags @ shifted).sum(axis=0)
    variance = (
        folded_weights @ shifted**2 - (folded_weights @ shifted) ** 2 / totals
    ).sum(axis=0)
    amplitudes = np.maximum(covariance, 0) / np.maximum(variance, 1e-3 * weights.sum())
    explained = amplitudes * covariance / (weights @ mags**2)

    best = np.unravel_index(explained.argmax(), explained.shape)
    period = 1 / trials[best[0]]
    phase = best[1] / PHASE_STEPS
    epoch = (np.ceil(times[0] / period + phase) - phase) * period
    return TemplateFit(
        "fitted", template.name, period, amplitudes[best], phase, epoch, explained[best]
    )


def _find_peaks(
    grid: FrequencyGrid, power: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequencies and heights of all local maxima."""
    rising = np.concatenate([[True], power[1:] > power[:-1], [False]])
    peak_indices = np.flatnonzero(rising[:-1] & ~rising[1:])
    return (grid.first + peak_indices) / grid.steps_per_cycle, power[peak_indices]
