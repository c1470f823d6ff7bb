"""Tests comparing iterative queries with plain Python reference implementations."""

import statistics

import pytest

from skycurves.queries.calibration import relative_photometry
from skycurves.queries.variability import sigma_clipped_magnitudes
from tests.tables import assert_rows, run_reference_sql

CASES = [
    ("spark", "awkward"),
    ("cramped", "awkward"),
    ("spark", "small"),
    ("spark", "empty"),
]


@pytest.fixture(params=CASES, ids="-".join)
def case(request):
    """Return a Spark session, an archive path and the archive's clean detections."""
    spark, archive = map(request.getfixturevalue, request.param)
    return spark, archive, run_reference_sql(archive, "clean_detections").to_pandas()


def compute_sigma_clipped_stats(mags: list[float]) -> tuple:
    remaining, iterations = mags, 0
    while len(remaining) >= 3:
        median, threshold = (
            statistics.median(remaining),
            3 * statistics.stdev(remaining) + 1e-9,
        )
        inliers = [mag for mag in remaining if abs(mag - median) <= threshold]
        if inliers == remaining:
            break
        remaining, iterations = inliers, iterations + 1
    stddev = statistics.stdev(remaining) if len(remaining) > 1 else None
    return (
        len(remaining),
        len(mags) - len(remaining),
        iterations,
        statistics.mean(remaining),
        stddev,
    )


def test_sigma_clipping(case):
    spark, archive, clean_pdf = case
    curves = clean_pdf.groupby("matchid")["mag"]
    expected = [
        (matchid, *compute_sigma_clipped_stats(list(mags))) for matchid, mags in curves
    ]
    assert_rows(sigma_clipped_magnitudes(spark, archive), expected)


def test_relative_photometry(case):
    spark, archive, clean_pdf = case
    mags_by_star = clean_pdf.groupby("matchid")["psfmag"]
    is_stable = (mags_by_star.transform("count") >= 3) & (
        mags_by_star.transform("std") < 0.15
    )
    stable_pdf = clean_pdf[is_stable & clean_pdf["psfmag"].notna()]
    frame_keys = ["file_id", "expid"]

    def compute_weighted_mean(values, keys):
        weights = stable_pdf["magerr"] ** -2
        groups = [stable_pdf[key] for key in keys]
        weighted_sums = (weights * values).groupby(groups).transform("sum")
        return weighted_sums / weights.groupby(groups).transform("sum")

    offsets = 0.0
    for _ in range(10):
        mean_mags = compute_weighted_mean(stable_pdf["psfmag"] - offsets, ["matchid"])
        offsets = compute_weighted_mean(stable_pdf["psfmag"] - mean_mags, frame_keys)
    expected_pdf = (
        stable_pdf.assign(offset=offsets)
        .groupby(frame_keys)["offset"]
        .agg(["size", "first"])
    )
    assert_rows(
        relative_photometry(spark, archive),
        expected_pdf.reset_index().itertuples(False, None),
    )
