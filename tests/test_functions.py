"""Edge-case tests for column expressions."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from skycurves.functions import ids, measurements, paths, sphere, zones
from skycurves.operators.zoning import with_subzone_copies
from tests.archives import ARCSEC, INF, NAN
from tests.tables import assert_rows


def evaluate_expression(spark, schema, rows, expression):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_positions_are_replicated_to_nearby_subzones(spark):
    cases = {
        (10.5, 30 * ARCSEC): [5400010],
        (10.5, 0.0): [5400010, 5399010],
        (10.5, 4.9 * ARCSEC): [5400010, 5399010],
        (10.5, 5.1 * ARCSEC): [5400010],
        (10.5, 54.9 * ARCSEC): [5400010],
        (10.5, 55.1 * ARCSEC): [5400010, 5401010],
        (11 + 9.9 * ARCSEC, 30 * ARCSEC): [5400011, 5400010],
        (11 + 10.1 * ARCSEC, 30 * ARCSEC): [5400011],
        (11 - 5 * ARCSEC, 30 * ARCSEC): [5400010, 5400011],
        (11 + 5 * ARCSEC, 2 * ARCSEC): [5400011, 5400010, 5399011, 5399010],
        (0.001, 30 * ARCSEC): [5400000, 5399999],
        (359.999, 30 * ARCSEC): [5400359, 5400360],
        (180.0, -90.0): [180, 179, -820, -821],
        (180.0, 90.0): [10800180, 10800179, 10799180, 10799179],
    }
    replicated_df = with_subzone_copies(
        spark.createDataFrame(list(cases), "ra double, dec double")
    )
    expected = [
        (*position, subzone)
        for position, subzones in cases.items()
        for subzone in subzones
    ]
    assert_rows(replicated_df.select("ra", "dec", "subzone"), expected)


def test_bands_extend_below_origin(spark):
    rows = [(-1,), (0,), (3699,), (3700,), (3849,), (10800,)]
    actual = evaluate_expression(
        spark, "zone long", rows, zones.compute_band(F.col("zone"))
    )
    assert actual == [-50, -50, 3550, 3700, 3700, 10750]
    assert list(zones.get_overlapping_bands((3699, 3851))) == [3550, 3700, 3850]
    assert list(zones.get_overlapping_bands((3710, 3710))) == []


def test_match_id_packing_round_trips(spark):
    parts = [(1, 202, 26, 2, 123), (0, 202, 26, 2, 123), (1, 9999, 63, 3, 999_999)]
    df = spark.createDataFrame(parts, list(ids.ID_PARTS))
    packed_df = df.select(
        ids.pack_match_id(**{name: df[name] for name in ids.ID_PARTS})
    )
    assert_rows(packed_df, [(10202262000123,), (202262000123,), (19999633999999,)])
    assert_rows(
        packed_df.select(
            *(ids.extract_id_part(packed_df[0], n).alias(n) for n in ids.ID_PARTS)
        ),
        parts,
    )


def test_extract_id_part_returns_null_for_out_of_range_id(spark):
    actual = evaluate_expression(
        spark, "id long", [(-1,), (10**14,)], ids.extract_id_part(F.col("id"), "local")
    )
    assert actual == [None, None]


@pytest.mark.parametrize("bits", [8, 16, 32, 64])
def test_unsigned_to_signed_conversion_preserves_bit_pattern(spark, bits):
    sign_bit = 2 ** (bits - 1)
    rows = [(str(value),) for value in (0, sign_bit - 1, sign_bit, 2 * sign_bit - 1)]
    signed = measurements.as_signed(F.col("text").cast("decimal(20,0)"), bits)
    assert evaluate_expression(spark, "text string", rows, signed) == [
        0,
        sign_bit - 1,
        -sign_bit,
        -1,
    ]


def test_separation_handles_ra_wraparound_pole_and_antipode(spark):
    cases = {
        (360 - ARCSEC, 0.0, ARCSEC, 0.0): 2,
        (10.0, 90 - ARCSEC, 190.0, 90 - ARCSEC): 2,
        (5.0, 90.0, 200.0, 90.0): 0,
        (20.0, 60.0, 20 + 2 * ARCSEC, 60.0): 1,
        (30.0, 40.0, 210.0, -40.0): 180 * 3600,
    }
    separation = sphere.separation_arcsec(
        sphere.position("a", "b"), sphere.position("c", "d")
    )
    actual = evaluate_expression(spark, list("abcd"), list(cases), separation)
    assert actual == pytest.approx(list(cases.values()), rel=1e-8, abs=1e-8)


def test_position_validation_rejects_invalid_coordinates(spark):
    valid = [(0.0, -90.0), (math.nextafter(360, 0), 90.0)]
    invalid = [
        (360.0, 0.0),
        (-1e-9, 0.0),
        (NAN, 0.0),
        (0.0, NAN),
        (None, 0.0),
        (0.0, INF),
    ]
    df = spark.createDataFrame(valid + invalid, "ra double, dec double")
    assert_rows(df.where(sphere.has_valid_position()), valid)


def test_glob_wildcards_exclude_slashes_and_other_characters_are_literal(spark):
    file_paths = [
        "rc10/a b=ü/x.pytable",
        "rc1/a/x.pytable",
        "rc10/a/b/x.pytable",
        "rc10/a/x_pytable",
    ]
    is_match = paths.matches_glob(F.col("path"), paths.MATCHFILE_PATTERN)
    assert evaluate_expression(spark, "path string", zip(file_paths), is_match) == [
        True,
        False,
        False,
        False,
    ]


def test_delay_is_independent_of_session_time_zone(spark):
    pacific_session = spark.newSession()
    pacific_session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    delay = measurements.hours_after(F.col("at"), F.lit(58300.25))
    assert evaluate_expression(
        pacific_session, "at timestamp_ntz", [(datetime(2018, 7, 2, 6),)], delay
    ) == [24]
