"""Queries that build light curves or transform their array columns."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycurves import schemas
from skycurves.functions.measurements import received_before
from skycurves.operators import family_curves, object_curves
from skycurves.operators.conversion import to_long, to_wide
from skycurves.operators.releases import CURRENT, union_releases
from skycurves.plans.ingest import Ingest, crossmatch, joindata
from skycurves.plans.merges import ObjectCurveStore
from skycurves.plans.refresh import RefreshedIngest
from skycurves.queries.inputs import Inputs
from skycurves.session import scratch_path
from skycurves.sources import archive
from skycurves.sources.folders import Folder


def join_light_curves(spark: SparkSession, path: str) -> DataFrame:
    """Run conversion, crossmatch and join, returning one row of aligned arrays per family."""
    data_path = Inputs(spark, path).convert().output_path
    crossmatch(spark, data_path)
    return joindata(spark, data_path)


def ingest_end_to_end(spark: SparkSession, path: str) -> DataFrame:
    """Run the full ingest, including transients, and return its zoned light-curve table."""
    ingest = Ingest(spark, path, scratch_path(spark, "ingest"))
    ingest.run()
    id_col, *other_cols = schemas.FAMILY_CURVES.names
    return ingest.light_curves().select(id_col, "zone", "dup", *other_cols)


def reconcile_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Run the full ingest and reconcile each match file's row counts across the stored stages."""
    ingest = Ingest(spark, path, scratch_path(spark, "ingest"))
    ingest.run()
    return ingest.ledger()


def refresh_ingest(
    spark: SparkSession, path: str, cutoff: datetime = datetime(2020, 2, 1)
) -> DataFrame:
    """Ingest rows received before `cutoff` (UTC), reload files with newer rows, and diff curves."""
    inputs = Inputs(spark, path)
    before_cutoff = received_before(cutoff)
    work_path = inputs.convert(condition=before_cutoff).output_path
    crossmatch(spark, work_path)
    joindata(spark, work_path)
    ingest = RefreshedIngest(spark, work_path)
    late_df = inputs.table(archive.SOURCES).where(f"NOT {before_cutoff}")
    ingest.refresh(path, late_df.select("file_id").distinct())
    columns = [
        "outcome",
        "old_nobs",
        "nobs_avail",
        "ra",
        "dec",
        "combined_matchids",
        "mjd",
        "mag",
    ]
    return ingest.curves_since(0).select("matchid", *columns)


def spherical_light_curves(spark: SparkSession, path: str) -> DataFrame:
    """Build family light curves by angular distance, assigning each detection to exactly one."""
    return family_curves.spherical_light_curves(Inputs(spark, path).accepted)


def segment_light_curves(
    spark: SparkSession, path: str, max_points: int = 256
) -> DataFrame:
    """Split family light curves into rows of at most `max_points` to support any family size."""
    inputs = Inputs(spark, path)
    return family_curves.join_light_curve_segments(
        inputs.accepted, inputs.pairs, max_points
    )


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = Folder.at(df.sparkSession, scratch_path(df.sparkSession, name))
    folder.publish(df)
    return folder.read(df.schema)


def _stored_family_curves(spark: SparkSession, path: str) -> DataFrame:
    inputs = Inputs(spark, path)
    return _stored(
        family_curves.join_light_curves(inputs.accepted, inputs.pairs), "curves"
    )


def family_filter_summary(spark: SparkSession, path: str) -> DataFrame:
    """Summarise each stored family curve with per-filter counts, mean magnitudes and a colour."""
    return family_curves.summarise_by_filter(_stored_family_curves(spark, path))


def mask_light_curves(spark: SparkSession, path: str) -> DataFrame:
    """Write a public version of the family curves, excluding restricted and flagged entries."""
    return _stored(
        family_curves.mask_light_curves(_stored_family_curves(spark, path)), "public"
    )


def compact_object_light_curves(spark: SparkSession, path: str) -> DataFrame:
    """Drop null entries from object light curves for compatibility with legacy readers."""
    curves_df = object_curves.build_object_light_curves(
        Inputs(spark, path).best_matches
    )
    return family_curves.drop_null_entries(curves_df)


def explode_good_points(spark: SparkSession, path: str) -> DataFrame:
    """Explode object light curves into one row per valid measurement."""
    return object_curves.good_points(Inputs(spark, path).object_curves)


def sample_light_curves(
    spark: SparkSession, path: str, samples_per_band: int = 20, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of complete object light curves, stratified equally by band."""
    columns = ["nobs_g", "nobs_r", "nobs_i", "mjd_r", "mag_r"]
    curves_df = Inputs(spark, path).object_curves.select(
        "objid", "band_start", *columns
    )
    sample_df = object_curves.sample_by_band(curves_df, samples_per_band, seed)
    return sample_df.select(
        "objid", "band_start", "n_in_band", "sample_weight", *columns
    )


def upsert_object_light_curves(
    spark: SparkSession, path: str, cutoff: datetime = datetime(2019, 10, 1)
) -> DataFrame:
    """Write the light curves as of `cutoff` (UTC), then upsert the detections received since."""
    inputs = Inputs(spark, path)
    raw_df = inputs.table(archive.SOURCES)
    is_new = ~F.expr(received_before(cutoff))
    old_df, new_df = (
        to_wide(inputs.headers.accept(raw_df.where(cond))) for cond in (~is_new, is_new)
    )

    store = ObjectCurveStore(spark, scratch_path(spark, "object-curves"))
    base_df = union_releases(old_df, inputs.table(archive.RELEASE))
    base_version = store.merge(to_long(base_df), inputs.objects)
    store.merge(to_long(new_df).withColumn("origin", F.lit(CURRENT)), inputs.objects)
    filter_cols = (
        f"{name}_{filter_name}"
        for name in ("nobs", "expid", "mag")
        for filter_name in schemas.FILTERS.values()
    )
    return store.curves_since(base_version).select(
        "objid", "outcome", "ra", "dec", *filter_cols
    )


def withdraw_exposures(spark: SparkSession, path: str) -> DataFrame:
    """Write the object light curves, then delete the measurements from withdrawn exposures."""
    inputs = Inputs(spark, path)
    store = ObjectCurveStore(spark, scratch_path(spark, "curves"))
    base_version = store.merge(to_long(inputs.detections), inputs.objects)
    store.withdraw(inputs.table(archive.WITHDRAWN_EXPOSURES))
    id_col, *other_cols = schemas.OBJECT_CURVES.names
    return store.losses_since(base_version).select(id_col, "n_removed", *other_cols)
