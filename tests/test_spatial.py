"""Tests comparing spatial searches with brute-force pairwise matching."""

import numpy as np
import pytest

from skycurves.functions.metrics import FLAT, SPHERE
from skycurves.operators.matching import match_best
from skycurves.spatial.grid import JoinGrid
from skycurves.spatial.linking import POINTS_PER_CELL, link_points
from skycurves.spatial.neighbours import SpatialIndex
from tests.archives import ARCSEC, offset_position
from tests.brute_force import pairwise_separations, find_connected_components
from tests.tables import assert_rows

RADIUS = 2.0

# The RA wraparound, both poles, and positions where a Cartesian coordinate crosses zero.
CENTRES = [(0.0, 0.0), (0.0, 90.0), (77.0, -90.0), (90.0, 45.0), (180.0, 89.999)]


def scattered(seed: int, points_per_centre: int, spread_arcsec: float) -> list[tuple]:
    rng = np.random.default_rng(seed)
    offsets = rng.normal(0, spread_arcsec, (len(CENTRES), points_per_centre, 2))
    positions = [
        offset_position(*centre, *offset)
        for centre, cluster in zip(CENTRES, offsets)
        for offset in cluster
    ]
    positions += [positions[0]] * 40
    return [
        (int(point_id), *position)
        for point_id, position in zip(rng.permutation(len(positions)), positions)
    ]


PROBES = scattered(1, 40, 4.0)
TARGETS = scattered(2, 60, 2.0)

# For each probe, the targets within the radius as (separation, id), nearest first.
TARGETS_WITHIN_RADIUS = {
    probe[0]: sorted(
        (float(s), target[0]) for s, target in zip(row, TARGETS) if s < RADIUS
    )
    for probe, row in zip(PROBES, pairwise_separations(PROBES, TARGETS))
}


def table(spark, rows, id_column):
    return spark.createDataFrame(rows, f"{id_column} long, ra double, dec double")


@pytest.fixture
def probes(either_session):
    return table(either_session, PROBES, "probe")


@pytest.fixture
def targets(either_session):
    return SpatialIndex(table(either_session, TARGETS, "target"), RADIUS)


def test_each_pair_within_radius_is_returned_once(probes, targets):
    actual_df = targets.pairs(probes)
    expected = [
        (probe, *match)
        for probe, matches in TARGETS_WITHIN_RADIUS.items()
        for match in matches
    ]
    assert_rows(actual_df.select("probe", "sep_arcsec", "target"), expected)


def test_unmatched_probes(probes, targets):
    actual_df = targets.unmatched(probes).select("probe")
    assert_rows(
        actual_df,
        [(probe,) for probe, matches in TARGETS_WITHIN_RADIUS.items() if not matches],
    )


def test_nearest_target_with_ties_and_unmatched_probes(probes, targets):
    actual_df = targets.nearest(probes, ["probe"], "target", how="left")
    expected = [
        (probe, matches[0][1] if matches else None)
        for probe, matches in TARGETS_WITHIN_RADIUS.items()
    ]
    assert_rows(actual_df.select("probe", "target"), expected)


def test_three_nearest_targets(probes, targets):
    actual_df = targets.nearest_few(probes, ["probe"], "target", 3)
    expected = [
        (probe, rank, target)
        for probe, matches in TARGETS_WITHIN_RADIUS.items()
        for rank, (_, target) in enumerate(matches[:3], 1)
    ]
    assert_rows(actual_df.select("probe", "rank", "target"), expected)


def test_tallies_match_pair_counts(probes, targets):
    actual_df = targets.tallies(probes).groupBy("probe").sum("n_targets")
    assert_rows(
        actual_df,
        [
            (probe, len(matches))
            for probe, matches in TARGETS_WITHIN_RADIUS.items()
            if matches
        ],
    )


def test_dense_cluster_is_counted_without_materializing_pairs(cramped):
    offsets = np.random.default_rng(4).normal(0, 0.1, (1000, 2))
    cluster_df = table(
        cramped,
        [(n, *offset_position(10, 10, *offset)) for n, offset in enumerate(offsets)],
        "probe",
    )
    counts_df = SpatialIndex(cluster_df.drop("probe"), RADIUS).tallies(cluster_df)
    row_count, pair_count = counts_df.selectExpr("count(*)", "sum(n_targets)").first()
    assert pair_count == 1000 * 1000 and row_count <= 8 * 1000


def test_predecessor_is_largest_smaller_id_within_radius(either_session):
    expected = [
        (
            target_id,
            max(
                (n for s, (n, *_) in zip(row, TARGETS) if s < RADIUS and n < target_id),
                default=None,
            ),
        )
        for (target_id, *_), row in zip(TARGETS, pairwise_separations(TARGETS, TARGETS))
    ]
    actual_df = SpatialIndex(
        table(either_session, TARGETS, "id"), RADIUS
    ).predecessors()
    assert_rows(actual_df.select("id", "previous"), expected)


def test_best_match_limits_candidate_pairs_in_dense_cluster(cramped, monkeypatch):
    joined_dfs, original_join = [], JoinGrid.join
    monkeypatch.setattr(
        JoinGrid,
        "join",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    num_objects = 1000
    offsets = np.random.default_rng(9).uniform(0, 1, (3000, 2))
    rows = [(n, *offset_position(10, 10, *offset)) for n, offset in enumerate(offsets)]
    object_index = SpatialIndex(table(cramped, rows[:num_objects], "objid"), RADIUS)
    detections_df = table(cramped, rows[num_objects:], "det_id").selectExpr(
        "*", "bigint(NULL) AS expid"
    )
    nearest_ids = num_objects + pairwise_separations(
        rows[:num_objects], rows[num_objects:]
    ).argmin(axis=1)
    actual_df = match_best(detections_df, object_index)
    assert_rows(actual_df.select("objid", "det_id"), enumerate(nearest_ids.tolist()))
    assert sum(pairs_df.count() for pairs_df in joined_dfs) <= 20 * num_objects


@pytest.mark.parametrize("metric", [FLAT, SPHERE], ids=["flat", "sphere"])
def test_linked_groups_match_connected_components(spark, metric):
    positions = np.array([row[1:] for row in TARGETS])
    flat_distances = np.linalg.norm(positions[:, None] - positions, axis=2) * 3600
    close_pairs = np.argwhere(
        (flat_distances if metric is FLAT else pairwise_separations(TARGETS, TARGETS))
        < 1.0
    )
    expected = find_connected_components(
        (TARGETS[a][0], TARGETS[b][0]) for a, b in close_pairs
    )
    actual_df = link_points(table(spark, TARGETS, "id"), "id", 1.0, metric)
    assert_rows(actual_df.select("id", "group_id"), expected.items())


@pytest.mark.parametrize(("gap", "groups"), [(0.999_99, 1), (1.000_01, 2)])
def test_dense_clusters_link_only_if_closest_pair_is_within_radius(spark, gap, groups):
    cluster_size = 3 * POINTS_PER_CELL
    edge_offsets = [
        0.02 * (cluster_size - 1 - i) / cluster_size for i in range(cluster_size)
    ]
    dec_offsets = [-offset for offset in edge_offsets] + [
        gap + offset for offset in edge_offsets
    ]
    points = [
        (point_id, 5.0, (0.3 + dec_offset) * ARCSEC)
        for point_id, dec_offset in enumerate(dec_offsets)
    ]
    actual_df = link_points(table(spark, points, "id"), "id", 1.0, FLAT)
    assert actual_df.select("group_id").distinct().count() == groups
