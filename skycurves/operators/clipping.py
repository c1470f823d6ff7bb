"""Outlier-resistant mean magnitudes, computed by sigma clipping until convergence."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.scaling.frames import materialize
from skycurves.scaling.groups import GroupedRows, Groups

# Prevents clipping caused only by floating-point error in the standard deviation.
CLIP_TOLERANCE = 1e-9

_SCHEMA = (
    "matchid long, n_kept long, n_clipped long, n_rounds int, "
    "clipped_mean double, clipped_stddev double"
)


def sigma_clipped_magnitudes(curves: Groups, sigmas: float = 3.0) -> DataFrame:
    """Iteratively clip magnitudes more than `sigmas` standard deviations from the median.

    Normal-sized curves are processed in batches, with all iterations in a single task.
    Oversized curves require one distributed step per iteration.
    """
    return curves.apply(
        partial(_clip_in_tasks, sigmas=sigmas),
        partial(_clip_distributed, sigmas=sigmas),
    )


def _clip_in_tasks(curves: GroupedRows, sigmas: float) -> DataFrame:
    def clip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_clip_batch(batch, sigmas) for batch in batches)

    return curves.aggregate(mags=F.sort_array(F.collect_list("mag"))).mapInArrow(
        clip, _SCHEMA
    )


def _clip_batch(batch: pa.RecordBatch, sigmas: float) -> pa.RecordBatch:
    """Sigma-clip a batch of curves as one flat array. Each curve must be sorted by magnitude."""
    n_points = batch["mags"].value_lengths().to_numpy()
    mags = batch["mags"].flatten().to_numpy()
    curve_ids = np.repeat(np.arange(len(n_points)), n_points)
    n_rounds = np.zeros(len(n_points), np.int32)
    while True:
        n_kept = np.bincount(curve_ids)
        offsets = np.cumsum(n_kept) - n_kept
        median = (mags[offsets + (n_kept - 1) // 2] + mags[offsets + n_kept // 2]) / 2
        mean = np.bincount(curve_ids, mags) / n_kept
        stddev = np.sqrt(
            np.bincount(curve_ids, (mags - mean[curve_ids]) ** 2)
            / np.maximum(n_kept - 1, 1)
        )
        is_outlier = (
            np.abs(mags - median[curve_ids])
            > sigmas * stddev[curve_ids] + CLIP_TOLERANCE
        )
        if not is_outlier.any():
            break
        n_rounds[np.unique(curve_ids[is_outlier])] += 1
        mags = mags[~is_outlier]
        curve_ids = curve_ids[~is_outlier]
    return pa.record_batch(
        {
            "matchid": batch["matchid"],
            "n_kept": n_kept,
            "n_clipped": n_points - n_kept,
            "n_rounds": n_rounds,
            "clipped_mean": mean,
            "clipped_stddev": pa.array(stddev, mask=n_kept < 2),
        }
    )


def _clip_distributed(curves: GroupedRows, sigmas: float) -> DataFrame:
    """Sigma-clip oversized curves. `dropped_in` is the iteration that clipped a value, or null."""
    unclipped_mag = F.when(F.col("dropped_in").isNull(), F.col("mag"))
    is_outlier = (
        F.abs(unclipped_mag - F.col("median"))
        > sigmas * F.col("stddev") + CLIP_TOLERANCE
    )
    df = curves.rows.select(
        "matchid", "mag", F.lit(None).cast("int").alias("dropped_in")
    )
    iteration = 0
    while not iteration or not df.where(F.col("dropped_in") == iteration).isEmpty():
        iteration += 1
        flagged = (
            curves.holding(df)
            .with_medians(median=unclipped_mag)
            .with_totals(stddev=F.stddev_samp(unclipped_mag))
            .with_columns(
                dropped_in=F.when(is_outlier, iteration).otherwise(F.col("dropped_in"))
            )
        )
        df = materialize(flagged.rows.select(*df.columns))
    return curves.holding(df).aggregate(
        n_kept=F.count(unclipped_mag),
        n_clipped=F.count("dropped_in"),
        n_rounds=F.coalesce(F.max("dropped_in"), F.lit(0)),
        clipped_mean=F.avg(unclipped_mag),
        clipped_stddev=F.stddev_samp(unclipped_mag),
    )
