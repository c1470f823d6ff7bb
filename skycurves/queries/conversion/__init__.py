"""Queries that convert raw detections."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycurves import schemas
from skycurves.functions.ids import is_transient
from skycurves.operators import conversion
from skycurves.operators.positions import compute_spherical_positions
from skycurves.plans.conversion import Conversion
from skycurves.queries.inputs import Inputs
from skycurves.scaling.frames import union_all
from skycurves.session import run_concurrently, scratch_path
from skycurves.sources import archive
from skycurves.sources.folders import Folder
from skycurves.sources.outputs import read_data


def assign_match_ids(spark: SparkSession, path: str) -> DataFrame:
    """Return valid detections with their file header and a globally unique match ID."""
    return Inputs(spark, path).accepted


def quarantine_detections(spark: SparkSession, path: str) -> DataFrame:
    """Quarantine invalid source and transient rows and return their rejection reasons."""
    raw_df = archive.read_detections(spark, path, [archive.SOURCES, archive.TRANSIENTS])
    folder = Folder.at(spark, scratch_path(spark, "quarantine"))
    folder.publish(Inputs(spark, path).headers.reject(raw_df))
    rejected_df = folder.read(schemas.REJECTED_DETECTIONS)
    return rejected_df.select("source_table", "det_id", "file_id", "matchid", "reason")


def clean_detections(spark: SparkSession, path: str) -> DataFrame:
    """Return unflagged detections with valid measurements, deduplicated by source and exposure."""
    return conversion.clean_detections(Inputs(spark, path).accepted)


def recast_unsigned_columns(spark: SparkSession, path: str) -> DataFrame:
    """Cast flags and exposure IDs to signed types of their original width, as in legacy outputs."""
    raw_df = archive.read_table(spark, path, archive.SOURCES)
    signed_df = conversion.recast_unsigned(raw_df, {"catflags": 16, "expid": 32})
    return signed_df.select("det_id", "catflags_signed", "expid_signed", "wrapped")


def source_positions(spark: SparkSession, path: str) -> DataFrame:
    """Return each source's arithmetic mean position, which is used for matching."""
    return Inputs(spark, path).sources


def spherical_source_positions(spark: SparkSession, path: str) -> DataFrame:
    """Compute mean positions and scatter, handling the RA 0/360 wraparound and the pole."""
    return compute_spherical_positions(Inputs(spark, path).accepted)


def convert_matchfiles(spark: SparkSession, path: str) -> DataFrame:
    """Write the data and position outputs of every match file and return the data outputs."""
    return Inputs(spark, path).convert().data()


def convert_positions_only(spark: SparkSession, path: str) -> DataFrame:
    """Write only the position outputs, with their edge copies, and read them back."""
    return Inputs(spark, path).convert(positions_only=True).positions()


def convert_with_transients(spark: SparkSession, path: str) -> DataFrame:
    """Convert sources and transients into shared outputs and read the positions back."""
    positions_df = Inputs(spark, path).convert(with_transients=True).positions()
    flag_col = is_transient(F.col("matchid")).alias("is_transient")
    return positions_df.select(
        "out_path", "matchid", flag_col, "ra", "dec", "nrec", "zone", "subzone"
    )


def resume_conversion(spark: SparkSession, path: str) -> DataFrame:
    """Resume an interrupted run from its manifest in both modes and report each file's outcome."""
    manifest_df = archive.read_table(spark, path, archive.CONVERTED_FILES)

    def resume(mode: str) -> DataFrame:
        output_path = scratch_path(spark, "resumed")
        job = Conversion(
            spark, path, output_path, positions_only=mode == "positions_only"
        )
        report_df = job.with_row_counts(job.run(manifest_df)).withColumn(
            "run_mode", F.lit(mode)
        )
        return report_df.select(
            "file_id", "run_mode", "out_path", "outcome", "n_data_rows", "n_pos_rows"
        )

    tasks = (partial(resume, mode) for mode in ("full", "positions_only"))
    return union_all(run_concurrently(spark, *tasks))


def scan_converted_by_pattern(
    spark: SparkSession, path: str, pattern: str = "rc1?/*/*_data.parquet"
) -> DataFrame:
    """Run the conversion and count rows, sources and magnitudes per data output matching a glob."""
    data_df = read_data(spark, Inputs(spark, path).convert().output_path, pattern)
    return data_df.groupBy("out_path").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("matchid").alias("n_sources"),
        *(F.count(f"mag_{f}").alias(f"n_mag_{f}") for f in schemas.FILTERS.values()),
    )
