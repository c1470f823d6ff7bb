"""Structure functions: an object's pairwise magnitude differences as a function of time lag.

Within one lag bin, a point pairs with a contiguous range of later points. Prefix sums therefore give
every total without enumerating the pairs, and each curve is processed from a single row.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from skycurves.operators.object_curves import extract_good_arrays

_RESULT_TYPES = {
    "lag_bin": "int",
    "n_pairs": "long",
    "mean_lag": "double",
    "rms_diff": "double",
    "excess_variance": "double",
}


def compute_structure_functions(curves: DataFrame) -> DataFrame:
    """Aggregate pairs of good points 2^k up to 2^(k+1) days apart per object, filter and `lag_bin` k.

    `rms_diff` is the root mean square of the magnitude differences. `excess_variance` is the mean
    squared difference minus the variance due to measurement errors.
    """

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bins = list(
                map(
                    _compute_lag_bins,
                    *(batch.pop(name) for name in ("mjd", "mag", "magerr")),
                )
            )
            repeated_keys = batch.iloc[
                np.repeat(np.arange(len(batch)), list(map(len, bins)))
            ]
            yield repeated_keys.assign(
                **dict(zip(_RESULT_TYPES, np.concatenate(bins).T))
            )

    result_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _RESULT_TYPES.items()
    )
    return extract_good_arrays(curves).mapInPandas(
        process_batches, f"objid long, filterid int, {result_schema}"
    )


def _compute_lag_bins(
    times: np.ndarray, mags: np.ndarray, errors: np.ndarray
) -> np.ndarray:
    """Return one row per non-empty lag bin, with the columns in `_RESULT_TYPES`."""
    gaps = np.diff(np.unique(times))
    if not len(gaps):
        return np.zeros((0, len(_RESULT_TYPES)))
    order = np.argsort(times)
    bins = np.arange(np.frexp(gaps.min())[1] - 1, np.frexp(np.ptp(times))[1])
    # Use small offsets in extended precision to avoid cancellation when subtracting prefix sums.
    times, mags, errors = (
        array[order].astype(np.longdouble) for array in (times, mags, errors)
    )
    times, mags, variances = times - times[0], mags - mags[0], errors**2
    bounds = np.searchsorted(
        times, times + 2.0 ** np.append(bins, bins[-1] + 1)[:, None]
    )

    def sum_by_lag_bin(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, values.cumsum())[bounds], axis=0)

    pair_counts = np.diff(bounds, axis=0)
    lags = sum_by_lag_bin(times) - pair_counts * times
    sq_diffs = (
        sum_by_lag_bin(mags**2)
        - 2 * mags * sum_by_lag_bin(mags)
        + pair_counts * mags**2
    )
    noise = sum_by_lag_bin(variances) + pair_counts * variances
    n_pairs = pair_counts.sum(axis=1)
    mean_lag, mean_sq_diff, noise = np.sum(
        [lags, sq_diffs, noise], axis=2
    ) / np.maximum(n_pairs, 1)
    rows = np.column_stack(
        [
            bins,
            n_pairs,
            mean_lag,
            np.sqrt(np.maximum(mean_sq_diff, 0)),
            mean_sq_diff - noise,
        ]
    )
    return rows[n_pairs > 0].astype(float)
