"""Tests for streaming jobs with out-of-order input and mid-batch failures."""

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skycurves.cli import main
from skycurves.queries.inputs import Inputs
from skycurves.sources.archive import MATCHFILES, SOURCES, TRANSIENTS
from skycurves.streaming.alerts import BrighteningAlertStream
from skycurves.streaming.best_matches import BestMatchStream
from skycurves.streaming.jobs import open_stream
from skycurves.streaming.light_curves import LightCurveStream
from skycurves.streaming.nightly_counts import NightlyCountStream
from skycurves.streaming.transients import (
    TransientConfirmationStream,
    count_new_precursors,
)
from tests.archives import ArchiveBuilder, write_archive
from tests.faults import stopped_before
from tests.tables import assert_rows, assert_same_table, run_reference_sql


def shuffled(rows: pa.Table) -> np.ndarray:
    return np.random.default_rng(2).integers(0, 3, rows.num_rows)


def as_received(rows: pa.Table) -> np.ndarray:
    timestamps, ranks = np.unique(rows["received_at"].to_numpy(), return_inverse=True)
    return 3 * ranks // len(timestamps)


@pytest.fixture
def check_stream(spark, awkward, tmp_path):
    """Return a helper that runs a job over three batches and compares it with the reference SQL.

    A failure is injected when the second batch writes `last_output`.
    """

    def run_and_verify(
        stream_cls,
        query_name,
        last_output,
        *stream_args,
        table=SOURCES,
        assign_batches=shuffled,
    ):
        def create_stream():
            matchfiles_df = Inputs(spark, awkward).table(MATCHFILES)
            return stream_cls(
                str(landing_dir), str(tmp_path / "output"), matchfiles_df, *stream_args
            )

        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        rows = pq.read_table(f"{awkward}/{table}.parquet")
        for batch_id in range(3):
            pq.write_table(
                rows.filter(assign_batches(rows) == batch_id),
                landing_dir / f"{batch_id}.parquet",
            )
            if batch_id == 1:
                with stopped_before(f"output/{last_output}/"):
                    create_stream().catch_up()
            else:
                create_stream().catch_up()
        stream = create_stream()
        expected = run_reference_sql(awkward, query_name)
        assert expected.num_rows
        assert_same_table(stream.result().select(expected.column_names), expected)
        return stream

    return run_and_verify


def test_light_curves(check_stream):
    check_stream(LightCurveStream, "stream_source_light_curves", "curves")


def test_oversized_source_is_deduplicated_and_lookup_prunes_partitions(
    cramped, tmp_path
):
    builder = ArchiveBuilder()
    landing_dir = tmp_path / "landing"
    for n_points in (13, 1):
        builder.source(builder.file(), 10.0, 10.0, range(n_points))
    archive_dir = write_archive(tmp_path, builder.tables)
    stream = open_stream(
        cramped, "light-curves", archive_dir, str(landing_dir), f"{tmp_path}/output"
    )
    rows = pq.read_table(f"{archive_dir}/{SOURCES}.parquet")
    landing_dir.mkdir()
    for batch_id, row_indices in enumerate([[*range(12), 13], [*range(6)] * 2, [12]]):
        pq.write_table(rows.take(row_indices), landing_dir / f"{batch_id}.parquet")
        stream.catch_up()
    det_ids = rows["det_id"].to_pylist()
    assert_rows(
        stream.result().select("nobs", "det_ids"),
        [(13, det_ids[:13]), (1, det_ids[13:])],
    )

    keys_df = cramped.createDataFrame([(1_0202_10_1_000001,)], "matchid long")
    result_df = stream.curves.lookup(keys_df)
    assert result_df.count() == 1
    assert [path.split("/")[-2] for path in result_df.inputFiles()] == ["part=202"]


def test_nightly_counts(check_stream):
    check_stream(NightlyCountStream, "stream_nightly_counts", "totals")


def test_stream_cli_processes_available_files_once(spark, awkward, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()
    shutil.copy(f"{awkward}/{SOURCES}.parquet", landing_dir)
    paths = [awkward, str(landing_dir), str(output_dir)]
    for _ in range(2):
        main(["stream", *paths, "nightly-counts"])
    totals_df = open_stream(spark, "nightly-counts", *paths).result()
    assert_same_table(totals_df, run_reference_sql(awkward, "stream_nightly_counts"))


def test_best_matches(check_stream, spark, awkward):
    check_stream(
        BestMatchStream,
        "stream_best_matches",
        "matches",
        Inputs(spark, awkward).objects,
    )


def test_alerts(check_stream):
    query_name = "stream_brightening_alerts"
    check_stream(
        BrighteningAlertStream, query_name, "histories", assign_batches=as_received
    )


def test_transient_confirmation(check_stream, spark, awkward):
    stream_cls = TransientConfirmationStream
    objects_df = Inputs(spark, awkward).objects
    check_stream(
        stream_cls, "stream_confirm_transients", "seen", objects_df, table=TRANSIENTS
    )


def test_precursor_count_skips_pairs_of_stored_transients(spark):
    detections = [(day, 5.0, 5.0, 58200.0 + day, day == 3) for day in (1, 2, 3, 4)]
    detections = spark.createDataFrame(
        detections, ["det_id", "ra", "dec", "mjd", "is_new"]
    )
    assert_rows(
        count_new_precursors(detections).select("det_id", "n_precursors"),
        [(3, 2), (4, 1)],
    )
