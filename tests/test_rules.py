"""Tests for hand-computed tie-breaks and cross-query invariants, independent of the reference SQL."""

from collections import Counter
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from skycurves.queries import find_queries
from skycurves.sources import archive
from tests.archives import ArchiveBuilder, write_archive
from tests.tables import assert_rows

FIRST_EXPOSURE = 2**31 - 10
GREEN = 1_0201_10_1_000001

# Query name -> (columns to compare, expected rows) for the tie-break archive.
TIE_BREAK_CASES = {
    "best_match_per_exposure": (
        "objid origin det_id",
        [(objid, "current", det_id) for objid in (10, 20) for det_id in (7, 30, 32)],
    ),
    "stream_best_matches": (
        "objid det_id",
        [(o, d) for o in (10, 20) for d in (7, 30, 32)],
    ),
    "catalog_match_nearest": ("objid", [(10,)] * 5 + [(None,)] * 12),
    "match_variable_stars": ("star_id objid", [(1, 10)]),
    "mutual_best_matches": (
        "family_id objid n_objects_near n_families_near",
        [(GREEN, 10, 2, 1)],
    ),
    "transient_counterparts": ("source_id relation", [(GREEN, "on_source")]),
    "near_simultaneous_colors": ("objid mjd_r", [(10, 58200.125), (20, 58200.125)]),
}

INVARIANT_QUERIES = """
    assign_match_ids audit_family_edges catalog_match_all crossmatch_resolved_pairs
    family_filter_summary global_families match_radius_curve mutual_best_matches
    quarantine_detections self_match_pairs source_positions subzone_families
""".split()


def run_queries(
    spark: SparkSession, path: str, names: Iterable[str]
) -> dict[str, pa.Table]:
    queries = find_queries()
    with ThreadPoolExecutor(6) as pool:
        return dict(
            pool.map(lambda name: (name, queries[name](spark, path).toArrow()), names)
        )


@pytest.fixture(scope="module")
def tied(spark, tmp_path_factory) -> dict[str, pa.Table]:
    """Return query results for an archive with ties in distance and time.

    Objects, sources, detections, a star and a transient share one position, and time gaps are equal.
    """
    builder = ArchiveBuilder()
    green_file = builder.file()
    red_file = builder.file(filterid=2)
    other_file = builder.file()
    for objid in (20, 10):
        builder.catalog_object(10.5, 10.505, objid=objid)
    builder.listed_star(10.5, 10.505)
    builder.detection(green_file, 0, archive.TRANSIENTS)
    clean_fields = {"matchid": 1, "magerr": 0.02, "catflags": 0}
    duplicates = [
        builder.detection(green_file, 1, det_id=det_id, **clean_fields)
        for det_id in (8, 7)
    ]
    builder.released({**duplicates[0], "det_id": 1})
    for exposure in (2, 0):
        builder.detection(red_file, exposure, det_id=30 + exposure, **clean_fields)
    for dec, exposures in ((30.505, range(5)), (30.605, [0, 2, 4]), (30.607, [0, 1])):
        builder.source(other_file, 50.5, dec, exposures, scatter=0)
    builder.source(other_file, 359.9999, 50.005, [0, 1], scatter=0)[1]["ra"] = 0.0003
    extra_queries = "clean_detections missed_exposures plan_zone_bands spherical_source_positions".split()
    path = write_archive(tmp_path_factory.mktemp("ties"), builder.tables)
    return run_queries(spark, path, [*TIE_BREAK_CASES, *extra_queries])


@pytest.fixture(scope="module")
def found(spark, awkward) -> dict[str, pd.DataFrame]:
    return {
        name: table.to_pandas()
        for name, table in run_queries(spark, awkward, INVARIANT_QUERIES).items()
    }


@pytest.mark.parametrize("name", TIE_BREAK_CASES)
def test_distance_and_time_tie_breaking(tied, name):
    columns, expected = TIE_BREAK_CASES[name]
    assert_rows(tied[name].select(columns.split()), expected)


@pytest.mark.parametrize(
    ("name", "row", "column", "value"),
    [
        ("clean_detections", f"matchid == {GREEN}", "det_id", 7),
        ("missed_exposures", "n_seen == 3", "miss_start_expid", FIRST_EXPOSURE + 1),
        ("plan_zone_bands", "band_start == 7150", "busiest_zone", 7230),
        ("spherical_source_positions", "dec > 50", "ra", pytest.approx(0.0001)),
    ],
)
def test_results_match_hand_computed_values(tied, name, row, column, value):
    assert tied[name].to_pandas().query(row)[column].tolist() == [value]


def test_row_counts_reconcile_with_raw_input(found, awkward):
    accepted_count = len(found["assign_match_ids"])
    curves_pdf = found["family_filter_summary"]
    rejected_count = (
        found["quarantine_detections"]["source_table"] == archive.SOURCES
    ).sum()
    assert accepted_count + rejected_count == len(
        pd.read_parquet(f"{awkward}/{archive.SOURCES}.parquet")
    )
    assert found["source_positions"]["nrec"].sum() == accepted_count
    assert (
        curves_pdf["nobs_avail"].sum()
        == accepted_count + found["audit_family_edges"]["extra_rows"].sum()
    )
    assert curves_pdf.eval("nobs_g + nobs_r + nobs_i == nobs_avail").all()


def test_pairs_are_symmetric_and_share_a_family(found):
    pair_counts = Counter(
        found["self_match_pairs"][["subzone", "id1", "id2"]].itertuples(False, None)
    )
    family_ids = found["global_families"].set_index("matchid")["family_id"]
    assert sorted(family_ids.index) == sorted(found["source_positions"]["matchid"])
    assert all(
        pair_counts[subzone, b, a] == pair_counts[subzone, a, a] == 1
        for subzone, a, b in pair_counts
    )
    assert all(family_ids[a] == family_ids[b] for _, a, b in pair_counts)


def test_kept_subzone_families_match_resolved_pairs(found):
    members_pdf = (
        found["subzone_families"]
        .query("kept")
        .explode("members")[["primary_id", "members"]]
    )
    resolved_pdf = found["crossmatch_resolved_pairs"]
    assert sorted(set(members_pdf.itertuples(False, None))) == sorted(
        resolved_pdf.itertuples(False, None)
    )


def test_matches_are_unique_and_counts_are_monotonic_in_radius(found):
    mutual_pdf = found["mutual_best_matches"]
    radius_curve_pdf = found["match_radius_curve"]
    assert (
        not found["catalog_match_all"].duplicated(["origin", "det_id", "objid"]).any()
    )
    assert mutual_pdf["family_id"].is_unique and mutual_pdf["objid"].is_unique
    assert (radius_curve_pdf.sort_values("radius_step").diff().dropna() >= 0).all(
        axis=None
    )
