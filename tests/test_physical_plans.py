"""Tests for physical plan properties that affect scalability but are not visible in query results."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.operators.conversion import to_long
from skycurves.operators.family_curves import join_light_curves
from skycurves.operators.matching import match_all
from skycurves.operators.object_curves import PUBLISHED_FIELDS, match_into_curves
from skycurves.plans.merges import ObjectCurveStore
from skycurves.plans.release import (
    DETECTIONS,
    OBJECTS,
    Release,
    read_region,
    store_catalog,
)
from skycurves.queries import find_queries
from skycurves.queries.inputs import Inputs
from skycurves.scaling.frames import materialize
from skycurves.session import MAX_BROADCAST_ROWS, overridden
from skycurves.sources import archive
from skycurves.sources.shards import ShardSet
from skycurves.sources.warehouse import Warehouse
from skycurves.spatial.tiles import TILE_SETTINGS

NO_BROADCAST = {MAX_BROADCAST_ROWS: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("assign_match_ids", 0),
        ("source_positions", 1),
        ("clean_detections", 1),
        ("variability_indices", 1),
        ("recompute_source_statistics", 1),
        ("outburst_episodes", 1),
        ("best_match_per_exposure", 1),
        ("compact_object_light_curves", 2),
    ],
)
def test_query_has_expected_shuffle_count_and_stays_in_jvm(
    spark, small, name, shuffles
):
    plan = get_query_plan(find_queries()[name](spark, small))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Pandas|Arrow", plan
    )


def test_position_scan_uses_column_pruning_and_predicate_pushdown(spark, small):
    plan = get_query_plan(Inputs(spark, small).sources, "formatted")
    assert (
        "ReadSchema: struct<file_id:bigint,matchid:bigint,ra:double,dec:double>" in plan
    )
    assert "LessThan(ra,360.0)" in plan and "history" not in plan


def test_no_broadcast_above_size_limits(cramped, small):
    assert "Broadcast" not in get_query_plan(Inputs(cramped, small).object_curves)


def test_best_match_applies_partial_group_limit_before_shuffle(spark, small):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_query_plan(Inputs(spark, small).best_matches),
    )


def test_object_curves_shuffle_each_join_side_once(spark, small):
    inputs = Inputs(spark, small)
    detections_df = to_long(inputs.detections)
    with overridden(spark, TILE_SETTINGS | NO_BROADCAST):
        plan = get_query_plan(
            match_into_curves(detections_df, inputs.objects, PUBLISHED_FIELDS)
        )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "tile",
        "target_tile",
    ]


def test_hot_key_triggers_adaptive_skew_join(spark, small):
    inputs = Inputs(spark, small)
    hot_key = {"matchid": inputs.pairs.first()["id2"], "ra": 10.0, "dec": 10.0}
    is_hot_row = F.col("det_id") % 3 == 0
    skewed_df = materialize(
        inputs.accepted.repartition(8).withColumns(
            {
                name: F.when(is_hot_row, value).otherwise(F.col(name))
                for name, value in hot_key.items()
            }
        )
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with overridden(spark, NO_BROADCAST | skew_conf):
        for df in (
            join_light_curves(skewed_df, inputs.pairs),
            match_all(skewed_df, inputs.objects),
        ):
            df.toArrow()
            assert "SortMergeJoin(skew=true)" in get_query_plan(df)


def test_band_partitioned_rows_are_written_without_shuffle(
    spark, awkward, tmp_path, monkeypatch
):
    plans = {}
    original_write = Warehouse._write
    original_shard_write = ShardSet.write

    def spy_on_write(warehouse, name, df, *args):
        plans[name] = get_query_plan(df)
        original_write(warehouse, name, df, *args)

    def spy_on_shard_write(shards, curves, bands, gathered=False):
        assert gathered and "Exchange hashpartitioning(region" in get_query_plan(curves)
        assert get_query_plan(curves).count("Exchange hashpartitioning") == 1
        original_shard_write(shards, curves, bands, gathered)

    monkeypatch.setattr(Warehouse, "_write", spy_on_write)
    monkeypatch.setattr(ShardSet, "write", spy_on_shard_write)
    for name, previous, shuffles in (("first", None, 1), ("second", "first", 0)):
        job = Release(
            spark, awkward, str(tmp_path), name, previous, f"file_id = {shuffles + 1}"
        )
        job.build_detections()
        job.build_catalog()
        job.build_objects()
        assert plans[DETECTIONS].count("Exchange") == shuffles
        assert (
            "Exchange" not in plans[OBJECTS]
            and not job.warehouse.load(OBJECTS).isEmpty()
        )


def test_read_region_prunes_band_partitions(spark, small, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    store_catalog(warehouse, "stars", Inputs(spark, small).stars)
    plan = get_query_plan(
        read_region(warehouse, "stars", (5360, 5420), (359.5, 0.5)), "formatted"
    )
    assert re.search(r"PartitionFilters: .*zone_band#\d+L = 5350", plan)
    assert "GreaterThanOrEqual(zone,5360)" in plan


def test_curves_are_read_without_shuffle_after_withdrawal(spark, awkward, tmp_path):
    inputs = Inputs(spark, awkward)
    store = ObjectCurveStore(spark, str(tmp_path))
    base_version = store.merge(to_long(inputs.detections), inputs.objects)
    store.withdraw(inputs.table(archive.WITHDRAWN_EXPOSURES))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        removals_df = store.losses_since(base_version)
        assert "Exchange hashpartitioning" not in get_query_plan(removals_df)
        removed_counts = sorted(removals_df.select("objid", "n_removed").collect())
    with overridden(spark, NO_BROADCAST):
        assert (
            sorted(
                store.losses_since(base_version).select("objid", "n_removed").collect()
            )
            == removed_counts
        )
    assert {count > 0 for _, count in removed_counts} == {True, False}
