"""Tests for match families, their light curves, and incremental merges into the family store."""

from collections import Counter

import numpy as np
import pytest

from skycurves.operators import families, family_curves
from skycurves.operators.greedy import greedy_families
from skycurves.operators.zoning import with_subzone_copies
from skycurves.plans.merges import FamilyStore
from skycurves.queries import find_queries
from skycurves.queries.inputs import Inputs
from skycurves.scaling import arrays
from tests.archives import ARCSEC, ArchiveBuilder, write_archive
from tests.faults import stopped_before
from tests.tables import assert_rows, run_reference_sql, to_sorted_tuples

SOURCES_SCHEMA = "matchid long, ra double, dec double"


def compute_sequential_claims(pairs: list[tuple[int, int, int]]) -> list[tuple]:
    """Return reference (subzone, primary, member, count) rows from a greedy pass over sorted pairs."""
    primaries = set()
    primary_of = {}
    assignments = Counter()
    for subzone, id1, id2 in sorted(pairs):
        a, b = (subzone, id1), (subzone, id2)
        directed_pairs = [(a, b), (b, a)]
        candidates = [(x, y) for x, y in directed_pairs if x in primaries]
        if candidates and candidates[0][1] in primary_of:
            continue
        candidates += [
            (primary_of[x], y) for x, y in directed_pairs if x in primary_of
        ] + [(a, b)]
        primary, member = candidates[0]
        primaries.add(primary)
        primary_of[member] = primary
        assignments[subzone, primary[1], member[1]] += 1
    return [(*assignment, count) for assignment, count in assignments.items()]


def make_collinear_sources(spark, dec_arcsec_by_id: dict[int, float]):
    rows = [
        (matchid, 10.5, dec_arcsec * ARCSEC)
        for matchid, dec_arcsec in dec_arcsec_by_id.items()
    ]
    return spark.createDataFrame(rows, SOURCES_SCHEMA)


def test_greedy_families_group_short_chains(spark):
    # IDs are in spatial order. Adjacent IDs are within the match radius; None marks a gap.
    cases = [
        ([1, 5], {1: [1, 5]}),
        ([5, 1, 9], {1: [1, 5, 9]}),
        ([1, 5, 9, 10], {1: [1, 5, 9, 10]}),
        ([23, 19, None, 4, None, 2, 9], {19: [19, 23], 4: [4], 2: [2, 9]}),
        # Two primaries are not merged even if a later source matches both.
        ([1, 9, 5], {1: [1, 9], 5: [5]}),
    ]
    rows = [
        (subzone, matchid, 1.0, position * ARCSEC)
        for subzone, (chain, _) in enumerate(cases)
        for position, matchid in enumerate(chain)
        if matchid
    ]
    expected = [
        (subzone, primary, member)
        for subzone, (_, grouping) in enumerate(cases)
        for primary, members in grouping.items()
        for member in members
    ]
    actual_df = greedy_families(
        spark.createDataFrame(rows, f"subzone long, {SOURCES_SCHEMA}")
    )
    assert_rows(actual_df.drop("n_emitted"), expected)


def test_greedy_families_match_reference_on_random_fields(either_session):
    rng = np.random.default_rng(7)
    rows = []
    pairs = []
    for subzone in range(300):
        positions = rng.uniform(0, 7, (1 + subzone % 60, 2))
        rows += [
            (subzone, n, *position)
            for n, position in enumerate((positions * ARCSEC).tolist())
        ]
        close_pairs = np.argwhere(
            np.linalg.norm(positions[:, None] - positions, axis=2) < 1.5
        )
        pairs += [(subzone, a, b) for a, b in close_pairs.tolist()]
    zoned_df = either_session.createDataFrame(rows, f"subzone long, {SOURCES_SCHEMA}")
    assert_rows(greedy_families(zoned_df), compute_sequential_claims(pairs))


@pytest.mark.parametrize("archive", ["awkward", "small"])
def test_greedy_families_match_reference_on_archive(spark, archive, request):
    path = request.getfixturevalue(archive)
    pairs = to_sorted_tuples(
        run_reference_sql(path, "self_match_pairs").select(["subzone", "id1", "id2"])
    )
    assert_rows(
        find_queries()["greedy_families"](spark, path), compute_sequential_claims(pairs)
    )


def test_family_on_zone_boundary_is_deduplicated(spark):
    zoned_df = with_subzone_copies(
        make_collinear_sources(spark, {7: -0.4, 3: 0.8, 5: 2.0, 9: 3.6})
    )
    families_df = families.subzone_families(zoned_df).select(
        "subzone", "members", "kept"
    )
    assert_rows(
        families_df,
        [
            (5399010, [3, 5, 7], False),
            (5399010, [9], False),
            (5400010, [3, 5, 7], True),
            (5400010, [9], True),
        ],
    )


def test_row_size_error_identifies_oversized_family(cramped, monkeypatch):
    monkeypatch.setattr(arrays, "MAX_ROW_BYTES", 200)
    chain_df = make_collinear_sources(
        cramped, {matchid: 10.0 + matchid for matchid in range(7, 37)}
    )
    with pytest.raises(
        ValueError, match="30 entries of {'primary_id': 7.*segment_light_curves"
    ):
        families.subzone_families(with_subzone_copies(chain_df))


def test_source_with_undefined_mean_direction_forms_singleton_family(spark, tmp_path):
    builder = ArchiveBuilder()
    file_id = builder.file()
    builder.source(file_id, 10.0, 0.0, range(3), scatter=0)
    builder.source(file_id, 10.0, 0.0, range(2), scatter=0)[0]["ra"] = 190.0
    accepted_df = Inputs(spark, write_archive(tmp_path, builder.tables)).accepted
    curves_df = family_curves.spherical_light_curves(accepted_df)
    assert_rows(
        curves_df.select("nobs_avail", "ra", "dec"), [(3, 10.0, 0.0), (2, None, None)]
    )


def test_incremental_batch_extends_merges_and_creates_families(spark, tmp_path):
    store = FamilyStore(spark, str(tmp_path))
    store.merge(
        make_collinear_sources(
            spark, {10: 0.0, 20: 2.4, 21: 3.6, 22: 4.8, 30: 100.0, 40: 200.0}
        )
    )
    batch_df = make_collinear_sources(spark, {50: 1.2, 5: 101.0, 60: 300.0})
    with stopped_before("members/changes"):
        store.merge(batch_df)
    assert store.members.read().count() == 6

    expected = {10: 10, 20: 10, 21: 10, 22: 10, 50: 10, 30: 5, 5: 5, 40: 40, 60: 60}
    for _ in range(2):
        store.merge(batch_df)
        assert_rows(
            store.members.read().select("matchid", "family_id"), expected.items()
        )
        assert_rows(store.retired.read(), [(20, 10), (30, 5)])
