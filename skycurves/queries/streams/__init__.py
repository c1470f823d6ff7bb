"""Queries that backfill a streaming job from the archive and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from skycurves.session import scratch_path
from skycurves.sources import archive
from skycurves.streaming.arrivals import replay
from skycurves.streaming.jobs import open_stream


def _backfill(
    spark: SparkSession, path: str, job: str, table: str = archive.SOURCES
) -> DataFrame:
    work_path = scratch_path(spark, "stream")
    stream = open_stream(
        spark, job, path, f"{work_path}/landing", f"{work_path}/output"
    )
    return replay(stream, archive.read_table(spark, path, table))


def stream_convert_detections(spark: SparkSession, path: str) -> DataFrame:
    """Convert detections as they arrive, appending each exactly once to a zoned table."""
    return _backfill(spark, path, "convert").select(
        *"det_id dup zone matchid expid filterid mjd ra dec mag magerr catflags".split()
    )


def stream_source_light_curves(spark: SparkSession, path: str) -> DataFrame:
    """Incrementally update each source's position and light curve as detections arrive."""
    return _backfill(spark, path, "light-curves")


def stream_best_matches(spark: SparkSession, path: str) -> DataFrame:
    """Track the closest detection received so far per catalog object and exposure."""
    return _backfill(spark, path, "best-matches")


def stream_nightly_counts(spark: SparkSession, path: str) -> DataFrame:
    """Maintain running totals per night, field and filter, including late-arriving data."""
    return _backfill(spark, path, "nightly-counts")


def stream_brightening_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Emit an alert when a detection is much brighter than its source's historical baseline."""
    return _backfill(spark, path, "alerts")


def stream_confirm_transients(spark: SparkSession, path: str) -> DataFrame:
    """Confirm transients that are redetected at the same position and have no catalog match."""
    return _backfill(spark, path, "transients", archive.TRANSIENTS)
