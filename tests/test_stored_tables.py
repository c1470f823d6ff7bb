"""Tests for jobs that read stored tables, compared with brute-force results and full rebuilds."""

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from skycurves.cli import main
from skycurves.operators.conversion import to_long
from skycurves.operators.matching import select_best_per_exposure
from skycurves.operators.releases import union_releases
from skycurves.operators.zoning import audit_zone_copies
from skycurves.plans import ingest
from skycurves.plans.merges import ObjectCurveStore
from skycurves.plans.release import Release, store_catalog
from skycurves.queries import curves, families, releases, variability
from skycurves.queries.inputs import Inputs
from skycurves.sources import archive
from skycurves.sources.warehouse import Warehouse
from tests.archives import ArchiveBuilder, build_edge_case_tables, write_archive
from tests.brute_force import pairwise_separations
from tests.faults import stopped_before
from tests.tables import (
    assert_rows,
    assert_same_table,
    to_records,
    run_reference_sql,
    to_sorted_tuples,
)


def test_repaired_catalog_keeps_objects_with_valid_coordinates_and_passes_audit(
    spark, awkward
):
    catalog_pdf = pd.read_parquet(f"{awkward}/{archive.CATALOG}.parquet")
    repaired_df = releases.repair_zoned_catalog(spark, awkward)
    valid_ids = set(catalog_pdf.query("0 <= ra < 360 and -90 <= dec <= 90")["objid"])
    assert valid_ids - set(catalog_pdf.query("dup == 0")["objid"])
    assert_rows(repaired_df.where("dup = 0").select("objid"), zip(valid_ids))
    assert audit_zone_copies(repaired_df, "objid").isEmpty()


def test_crossmatch_by_table_name_prefixes_columns(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/t")
    schema = "id long, ra double, dec double, mag int"
    right_rows = [
        (7, 359.9999, 0.0, 1),
        (7, 359.9999, 0.0, 1),
        (8, 0.0001 - 1e-10, 0.0, 2),
    ]
    for name, rows in {
        "a": [(7, 0.0, 0.0, 3), (1, 9.0, 0.0, 4)],
        "b": right_rows,
    }.items():
        store_catalog(warehouse, name, spark.createDataFrame(rows, schema))

    def run_match(mode: str, right_table: str = "b"):
        table_args = ["--left", "a", "id", "mag", "--right", right_table, "id", "mag"]
        main(
            [
                "match",
                f"{tmp_path}/t",
                f"{tmp_path}/{mode}",
                *table_args,
                "--mode",
                mode,
            ]
        )
        return pq.read_table(
            tmp_path / mode, columns="left_id right_id left_mag right_mag".split()
        )

    with pytest.raises(LookupError):
        run_match("all", "unknown")
    assert_rows(run_match("all"), [(7, 7, 3, 1), (7, 8, 3, 2)])
    assert_rows(run_match("nearest"), [(7, 7, 3, 1)])
    statement = "SELECT sum(mag) FROM b WHERE dup = 0"
    main(["sql", f"{tmp_path}/n", statement, "--tables", f"{tmp_path}/t"])
    assert_rows(pq.read_table(tmp_path / "n"), [(4,)])


def test_stored_table_crossmatch_equals_brute_force(spark, awkward):
    light_curves = run_reference_sql(awkward, "build_object_light_curves")
    tables = {
        "stars": to_sorted_tuples(
            run_reference_sql(awkward, "valid_stars").select(["star_id", "ra", "dec"])
        ),
        "objects": to_sorted_tuples(light_curves.select(["objid", "ra", "dec"])),
        "catalog": to_sorted_tuples(
            run_reference_sql(awkward, "valid_objects").select(["objid", "ra", "dec"])
        ),
    }
    expected = []
    for left, right in (("stars", "objects"), ("objects", "catalog")):
        for (left_id, *_), separations in zip(
            tables[left], pairwise_separations(tables[left], tables[right])
        ):
            neighbors = {
                right_id: sep
                for (right_id, *_), sep in zip(tables[right], separations)
                if sep < 2
            }
            nearest_ids = sorted(
                right_id
                for right_id in neighbors
                if neighbors[right_id] <= separations.min() + 1e-6
            )
            expected += [
                (left, right, "all", left_id, right_id) for right_id in neighbors
            ]
            expected += [
                (left, right, "nearest", left_id, right_id)
                for right_id in nearest_ids[:1]
            ]
    matches_df = releases.crossmatch_stored_tables(spark, awkward)
    assert_rows(matches_df.select(*matches_df.columns[:5]), expected)


def test_families_are_independent_of_pair_order_and_direction(spark, tmp_path):
    pairs = [
        (9, 5),
        (1, 5),
        (10, 9),
        (5, 1),
        (9, 5),
        (4, 4),
        (2, None),
        (None, 1),
        (23, 19),
    ]
    spark.createDataFrame(pairs, "a int, b int").write.parquet(f"{tmp_path}/pairs")
    expected = [(1, 1), (1, 5), (1, 9), (1, 10), (4, 4), (19, 19), (19, 23)]
    main(["families", f"{tmp_path}/pairs", f"{tmp_path}/once", "--ids", "a", "b"])
    main(["families", f"{tmp_path}/once/{ingest.RESOLVED_PAIRS}", f"{tmp_path}/twice"])
    for output in ("once", "twice"):
        assert_rows(pq.read_table(tmp_path / output / ingest.RESOLVED_PAIRS), expected)


def test_magnitude_offsets_between_fields_match_hand_computed_values(spark, tmp_path):
    builder = ArchiveBuilder()
    file_ids = [builder.file(filterid=2), builder.file(filterid=2)]
    mags_by_ra = {
        10.5: ([15, 16, 17, 20], [14, 15, 19]),
        11.5: ([12, 12, 12], [12, 14, 14]),
    }
    for ra, curves_by_file in {**mags_by_ra, 12.5: ([1, 1, 1], [2, 2])}.items():
        for file_id, mags in zip(file_ids, curves_by_file):
            *points, flagged_point = builder.source(
                file_id, ra, 5.005, range(len(mags) + 1), scatter=0
            )
            flagged_point["catflags"] = 1
            for point, mag in zip(points, mags):
                point.update(mag=mag, catflags=0)
            builder.tables[archive.SOURCES].append(points[0])
    offsets_df = families.query_sql_views(
        spark, write_archive(tmp_path, builder.tables)
    )
    assert [
        dtype for _, dtype in offsets_df.dtypes
    ] == "int int int bigint double double".split()
    assert_rows(
        offsets_df, [(2, 201, 202, 2, (1.5 - 2) / 2, math.sqrt((1.5**2 + 2**2) / 2))]
    )


def test_selects_newer_carried_over_measurement_regardless_of_row_order(spark):
    schema = "origin string, mag float, det_id long, ra double, dec double, dup int"
    rows = [("release", 15.0, 1, 10.0, 5.0, 0), ("current", 16.0, 1, 10.0, 5.0, 0)]
    for ordered_rows in (rows, rows[::-1]):
        df = spark.createDataFrame(ordered_rows, schema)
        for _ in range(2):
            df = union_releases(spark.createDataFrame([], schema), df)
            df = df.selectExpr("*", "0 AS dup")
            matches_df = df.selectExpr(
                "*", "det_id AS objid", "7 AS expid", "0.1 AS sep_arcsec"
            )
            assert_rows(
                select_best_per_exposure(matches_df).select("origin", "mag"),
                [("release", 16.0)],
            )


def test_withdrawal_matches_full_rebuild_without_withdrawn_exposures(
    spark, awkward, tmp_path
):
    tables = build_edge_case_tables()
    withdrawn_expids = {
        notice["expid"] for notice in tables[archive.WITHDRAWN_EXPOSURES]
    }
    for name in (archive.SOURCES, archive.RELEASE):
        tables[name] = [
            row for row in tables[name] if row["expid"] not in withdrawn_expids
        ]
    expected = run_reference_sql(
        write_archive(tmp_path, tables), "build_object_light_curves"
    )

    inputs = Inputs(spark, awkward)
    store = ObjectCurveStore(spark, f"{tmp_path}/curves")
    store.merge(to_long(inputs.detections), inputs.objects)
    store.withdraw(inputs.table(archive.WITHDRAWN_EXPOSURES).where("notice_id < 2"))
    with stopped_before("changes"):
        main(["withdraw", awkward, f"{tmp_path}/curves"])
    main(["withdraw", awkward, f"{tmp_path}/curves"])
    assert_same_table(store.curves(), expected)

    counts_before, counts_after = (
        {row["objid"]: len(row["ra_detections"]) for row in to_records(table)}
        for table in (run_reference_sql(awkward, "build_object_light_curves"), expected)
    )
    removed_counts_df = curves.withdraw_exposures(spark, awkward).select(
        "objid", "n_removed"
    )
    assert counts_after.keys() < counts_before.keys()
    assert_rows(
        removed_counts_df,
        [
            (objid, counts_before[objid] - count)
            for objid, count in counts_after.items()
        ],
    )


def test_structure_functions_match_brute_force(spark, awkward):
    points_by_curve = defaultdict(list)
    pairs_by_bin = defaultdict(list)
    for row in to_records(run_reference_sql(awkward, "explode_good_points")):
        points_by_curve[row["objid"], row["filterid"]].append(
            (row["mjd"], row["mag"], row["magerr"])
        )
    for key, curve in points_by_curve.items():
        for a, b in combinations(sorted(curve), 2):
            if lag := b[0] - a[0]:
                squared_diff = (b[1] - a[1]) ** 2
                excess_variance = squared_diff - a[2] ** 2 - b[2] ** 2
                pairs_by_bin[*key, math.floor(math.log2(lag))].append(
                    (lag, squared_diff, excess_variance)
                )
    means = {
        key: np.mean(pairs, axis=0).tolist() for key, pairs in pairs_by_bin.items()
    }
    expected = [
        (*key, len(pairs_by_bin[key]), lag, s**0.5, e)
        for key, (lag, s, e) in means.items()
    ]
    assert_rows(variability.structure_functions(spark, awkward), expected)
