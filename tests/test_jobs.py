"""Tests for batch job failure recovery, restarts and input validation."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skycurves.cli import main
from skycurves.operators.conversion import to_long
from skycurves.operators.releases import SchemaMismatchError, strict_union
from skycurves.plans import conversion, release
from skycurves.plans.conversion import Conversion
from skycurves.plans.ingest import Ingest
from skycurves.plans.merges import ObjectCurveStore
from skycurves.queries.inputs import Inputs
from skycurves.session import MAX_WAVE_ROWS
from tests.faults import stopped_before, tasks_failing, get_file_mtimes
from tests.tables import (
    assert_rows,
    assert_same_table,
    run_reference_sql,
    to_sorted_tuples,
)


def test_interrupted_conversion_resumes_on_restart(spark, awkward, tmp_path):
    job = Conversion(spark, awkward, str(tmp_path))
    with stopped_before("file2_data.parquet"):
        job.run()
    assert not list(tmp_path.glob("*/*/file2_data.parquet"))
    mtimes_before = get_file_mtimes(tmp_path)

    outcomes = dict(to_sorted_tuples(job.run().select("file_id", "outcome")))
    assert (outcomes[1], outcomes[2], outcomes[6]) == (
        "skipped",
        "converted",
        "rejected",
    )
    assert mtimes_before < get_file_mtimes(tmp_path)
    assert_same_table(job.data(), run_reference_sql(awkward, "convert_matchfiles"))
    assert_same_table(
        job.positions(), run_reference_sql(awkward, "convert_positions_only")
    )
    assert job.data().count() + job.rejected().count() == job.raw().count()

    mtimes_before = get_file_mtimes(tmp_path)
    assert job.run().where("outcome = 'converted'").isEmpty()
    assert get_file_mtimes(tmp_path) == mtimes_before
    part_files = tmp_path.glob("*/*/*_data.parquet/*.parquet")
    assert (
        len({pq.read_schema(part_file).remove_metadata() for part_file in part_files})
        == 1
    )


def test_task_failure_preserves_completed_batches(spark, awkward, tmp_path):
    batched_session = spark.newSession()
    batched_session.conf.set(MAX_WAVE_ROWS, 1100)
    job = release.Release(batched_session, awkward, str(tmp_path), "spring")
    with tasks_failing(conversion, "mean_positions", "file_id = 4"):
        job.build_detections()
    outcomes = dict(
        to_sorted_tuples(job.conversion.plan().select("file_id", "outcome"))
    )
    assert (outcomes[1], outcomes[4]) == ("skipped", "converted")
    mtimes_before = get_file_mtimes(tmp_path)

    with tasks_failing(release, "match_into_curves", "dec > 89"):
        job.rebuild()
    completed_bands = job.shards.finished_bands()
    assert (
        mtimes_before < get_file_mtimes(tmp_path)
        and 5350 in completed_bands
        and 10750 not in completed_bands
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert completed_bands.isdisjoint(release.build_shards(job.warehouse, job.shards))
    assert mtimes_before < get_file_mtimes(tmp_path)
    assert_same_table(
        job.shards.read(), run_reference_sql(awkward, "build_object_light_curves")
    )


def test_conversion_respects_pattern_and_mode(spark, awkward, tmp_path):
    main(
        [
            "convert",
            awkward,
            str(tmp_path),
            "--pattern",
            "rc1?/b*/*.pytable",
            "--positions-only",
        ]
    )
    output_paths = [
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("rc*/*/*")
    ]
    assert output_paths == ["rc10/batch=7/file1_pos.parquet"]
    with pytest.raises(ValueError, match="transients"):
        main(["convert", awkward, str(tmp_path), "--transients"])


def test_cli_writes_query_result(spark, awkward, tmp_path):
    main(["query", awkward, f"{tmp_path}/out", "source_positions"])
    assert_same_table(
        pq.read_table(tmp_path / "out"), run_reference_sql(awkward, "source_positions")
    )


def test_ingest_resumes_after_interruption_in_each_stage(spark, awkward, tmp_path):
    ingest = Ingest(spark, awkward, str(tmp_path))
    with pytest.raises(ValueError, match="unknown stage"):
        ingest.run("everything")
    mtimes_before = set()
    for output in ("file3_pos", "resolved_pairs", "big_join", "light_curves"):
        with stopped_before(output):
            ingest.run()
        assert mtimes_before < get_file_mtimes(tmp_path)
        mtimes_before = get_file_mtimes(tmp_path)
    main(["ingest", awkward, str(tmp_path), "--stage", "publish"])
    assert_rows(
        ingest.light_curves().select(
            run_reference_sql(awkward, "ingest_end_to_end").column_names
        ),
        to_sorted_tuples(run_reference_sql(awkward, "ingest_end_to_end")),
    )


@pytest.mark.parametrize("other", ["b int", "a int, b int, c int", "a long, b int"])
def test_strict_union_rejects_schema_mismatch(spark, other):
    with pytest.raises(SchemaMismatchError):
        strict_union(
            spark.createDataFrame([], "a int, b int"), spark.createDataFrame([], other)
        )


def test_merged_object_curves_match_full_rebuild(spark, awkward, tmp_path):
    inputs = Inputs(spark, awkward)
    store = ObjectCurveStore(spark, str(tmp_path))
    detections_df = to_long(inputs.detections)
    is_late = F.hash("det_id", "origin") > 0
    store.merge(detections_df.where(~is_late), inputs.objects)
    with stopped_before("changes"):
        store.merge(detections_df.where(is_late), inputs.objects)
    merged_version = store.merge(detections_df.where(is_late), inputs.objects)
    assert_same_table(
        store.curves(), run_reference_sql(awkward, "build_object_light_curves")
    )

    store.merge(detections_df.where(is_late), inputs.objects)
    assert_rows(
        store.curves_since(merged_version).select("outcome").distinct(),
        [("unchanged",)],
    )
