"""Test estimates, sampling, histograms and period searches against exact computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skycurves.operators.histograms import HistogramAxis, histogram2d
from skycurves.operators.object_curves import sample_by_band
from skycurves.queries import curves, reports, variability
from tests.archives import INF, NAN
from tests.tables import assert_rows, to_records, run_reference_sql, to_sorted_tuples


@pytest.fixture(params=["awkward", "small"])
def archive(request):
    return request.getfixturevalue(request.param)


def test_depth_quantile_rank_error_is_within_one_percent(spark, archive):
    groups = (
        run_reference_sql(archive, "clean_detections")
        .to_pandas()
        .groupby(["fieldid", "filterid"])
    )
    actual = to_records(reports.approx_depth_quantiles(spark, archive))
    assert len(actual) == groups.ngroups
    for row in actual:
        mags = groups.get_group((row["fieldid"], row["filterid"]))["mag"].to_numpy()
        assert row["n"] == len(mags)
        for percentile in (5, 50, 95):
            estimate = row[f"mag_p{percentile:02d}"]
            assert estimate in mags
            assert (mags < estimate).sum() <= (percentile + 1) / 100 * len(mags) + 1
            assert (mags <= estimate).sum() >= (percentile - 1) / 100 * len(mags) - 1


def test_sampled_curves_are_complete_and_weights_sum_to_population_size(spark, archive):
    population = run_reference_sql(archive, "build_object_light_curves")
    curves_by_id = {curve["objid"]: curve for curve in to_records(population)}
    sample = to_records(curves.sample_light_curves(spark, archive))
    assert sum(row["sample_weight"] for row in sample) == pytest.approx(
        len(curves_by_id)
    )
    _, band_sizes = np.unique(population["band_start"], return_counts=True)
    assert (
        len({row["objid"] for row in sample})
        == len(sample)
        == band_sizes.clip(max=20).sum()
    )
    for row in sample:
        expected = curves_by_id[row["objid"]]
        assert all(
            row[column] == expected[column] for column in row.keys() & expected.keys()
        )


def test_sampling_is_deterministic_per_seed_and_uniform(spark):
    df = spark.range(20_000).selectExpr("id AS objid", "id DIV 40 AS band_start")
    sampled_ids = to_sorted_tuples(sample_by_band(df, 10, seed=1).select("objid"))
    assert sampled_ids == to_sorted_tuples(
        sample_by_band(df.orderBy(F.desc("objid")), 10, 1).select("objid")
    )
    assert sampled_ids != to_sorted_tuples(
        sample_by_band(df, 10, seed=2).select("objid")
    )
    assert np.bincount(np.ravel(sampled_ids) % 40) == pytest.approx([125] * 40, abs=40)


def least_squares_powers(curve, frequencies: np.ndarray) -> np.ndarray:
    mjd, mag, magerr = curve[["mjd", "mag", "magerr"]].to_numpy().T
    angles = 2 * np.pi * np.outer(frequencies, mjd - mjd.min())
    design = (
        np.stack([np.ones_like(angles), np.sin(angles), np.cos(angles)], 2)
        / magerr[:, None]
    )
    scaled = (mag - np.average(mag, weights=magerr**-2)) / magerr
    fitted = design @ (np.linalg.pinv(design, 1e-7) @ scaled)[..., None]
    return 1 - ((scaled - fitted[..., 0]) ** 2).sum(axis=1) / (scaled**2).sum()


def test_period_search_returns_peak_power_frequency(either_session, archive):
    groups = (
        run_reference_sql(archive, "clean_detections").to_pandas().groupby("matchid")
    )
    is_eligible = (groups["mjd"].nunique() >= 20) & (groups["mag"].nunique() >= 2)
    actual = to_records(variability.period_search(either_session, archive))
    assert sorted(row["matchid"] for row in actual) == list(
        is_eligible.index[is_eligible]
    )
    for row in actual:
        curve = groups.get_group(row["matchid"])
        powers = least_squares_powers(curve, np.arange(2, 4001) / 1000)
        assert row["n"] == len(curve)
        assert row["peak_power"] == pytest.approx(powers.max(), abs=1e-4)
        assert powers[round(row["frequency"] * 1000) - 2] == pytest.approx(
            powers.max(), abs=1e-4
        )


@pytest.mark.parametrize(
    ("axis", "counts"),
    [
        (HistogramAxis("x", 2), [3, 2]),
        (HistogramAxis("x", 2, 0.0, 4.0), [2, 2]),
        (HistogramAxis("x", 2, 0.0, 4.0, truncate=True), [3, 1]),
        (HistogramAxis("x * 2", 2, low=4.0), [1, 1]),
    ],
)
def test_histogram_ranges_and_edges(spark, axis, counts):
    values = [-1.0, 0.0, 1.0, 2.0, 4.0, NAN, INF, None]
    df = spark.createDataFrame([(x, 7.0) for x in values], "x double, constant double")
    histogram_df = histogram2d(df, axis, HistogramAxis("constant", 2)).select(
        "bin1", "bin2", "n_rows"
    )
    assert_rows(
        histogram_df, [(0, 0, counts[0]), (1, 0, counts[1]), (0, 1, 0), (1, 1, 0)]
    )
