"""Queries that build, read and validate the zoned tables of a release."""

from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycurves.functions.measurements import received_before
from skycurves.functions.zones import ZoneRange
from skycurves.operators import histograms, matching, releases, zoning
from skycurves.operators.conversion import to_wide
from skycurves.operators.reports import count_by_zone
from skycurves.plans import release
from skycurves.plans.release import DETECTIONS, OBJECTS, Release
from skycurves.plans.tables import MATCH_MODES, CrossmatchInput, crossmatch_tables
from skycurves.queries.inputs import Inputs
from skycurves.scaling.frames import materialize, union_all
from skycurves.schemas import CATALOG_OBJECTS, FILTERS
from skycurves.session import run_concurrently, scratch_path
from skycurves.sources import archive
from skycurves.sources.warehouse import Warehouse


def _create_release(spark: SparkSession, path: str) -> Release:
    return Release(spark, path, scratch_path(spark, "release"), "current")


def _store_detections_directly(job: Release) -> None:
    """Write the detection table directly from the archive, skipping the per-file outputs."""
    inputs = Inputs(job.spark, job.input_path)
    release.store_detections(
        job.warehouse, to_wide(inputs.accepted), inputs.table(archive.RELEASE)
    )


def _prepare_release_for_shards(spark: SparkSession, path: str) -> Release:
    job = _create_release(spark, path)
    run_concurrently(spark, partial(_store_detections_directly, job), job.build_catalog)
    return job


def build_detection_table(spark: SparkSession, path: str) -> DataFrame:
    """Convert, write the outputs and the previous release as one zoned table, and load it."""
    job = _create_release(spark, path)
    job.build_detections()
    return job.warehouse.load(DETECTIONS)


def build_object_light_curves(spark: SparkSession, path: str) -> DataFrame:
    """Match the stored detections to the catalog, write a shard per band, and read them back."""
    job = _prepare_release_for_shards(spark, path)
    release.build_shards(job.warehouse, job.shards)
    return job.shards.read()


def resume_band_build(
    spark: SparkSession, path: str, stop_zone: int = 7000
) -> DataFrame:
    """Build the bands below `stop_zone`, resume to build the rest, and return per-band counts."""
    job = _prepare_release_for_shards(spark, path)
    first_run_bands = release.build_shards(job.warehouse, job.shards, (0, stop_zone))
    release.build_shards(job.warehouse, job.shards)
    band_col = F.col("band_start")
    return (
        job.shards.read()
        .groupBy("band_start")
        .agg(
            job.shards.name_of(band_col).alias("shard_name"),
            F.when(band_col.isin(first_run_bands), 1)
            .otherwise(2)
            .alias("built_in_run"),
            F.count("*").alias("n_objects"),
            F.expr("sum(nobs_g + nobs_r + nobs_i) AS n_obs"),
        )
    )


def combine_band_shards(spark: SparkSession, path: str) -> DataFrame:
    """Publish all shards as one table, rezoned by measured position, and load it."""
    job = _prepare_release_for_shards(spark, path)
    job.build_objects()
    columns = (
        f"{name}_{f}"
        for name in ("mean_mag", "nobs", "expid")
        for f in FILTERS.values()
    )
    return job.warehouse.load(OBJECTS).select(
        "objid", "zone", "dup", "ra", "dec", *columns
    )


def validate_release_counts(spark: SparkSession, path: str) -> DataFrame:
    """Report row counts and zone ranges for the stored tables and the previous release."""
    job = _prepare_release_for_shards(spark, path)
    job.build_objects()
    return job.count_tables()


def rebuild_release(spark: SparkSession, path: str) -> DataFrame:
    """Build and validate a full release, and return its report."""
    return _create_release(spark, path).rebuild()


def rebuild_on_stored_release(
    spark: SparkSession, path: str, cutoff: datetime = datetime(2019, 10, 1)
) -> DataFrame:
    """Build a release as of `cutoff` (UTC), then an incremental one, and count both by zone."""
    output_path = scratch_path(spark, "releases")
    before_cutoff = received_before(cutoff)

    def build_and_count(name: str, previous: str | None, condition: str) -> DataFrame:
        job = Release(spark, path, output_path, name, previous, condition)
        run_concurrently(spark, job.build_detections, job.build_catalog)
        job.build_objects()
        job.count_tables()
        zone_counts_df = count_by_zone(
            job.warehouse.load(DETECTIONS), job.warehouse.load(OBJECTS)
        )
        return zone_counts_df.select(F.lit(name).alias("release_name"), "*")

    return build_and_count("first", None, before_cutoff).union(
        build_and_count("second", "first", f"{before_cutoff} IS NOT TRUE")
    )


def crossmatch_stored_tables(spark: SparkSession, path: str) -> DataFrame:
    """Crossmatch stored tables by name in both modes: stars to objects and objects to catalog."""
    job = _prepare_release_for_shards(spark, path)
    job.build_objects()
    warehouse = Warehouse(spark, scratch_path(spark, "catalogs"))
    stars_df = archive.read_table(spark, path, archive.VARIABLE_STARS)
    run_concurrently(
        spark,
        partial(release.store_catalog, warehouse, "stars", stars_df),
        partial(warehouse.save, OBJECTS, job.warehouse.load(OBJECTS)),
        partial(
            warehouse.save, "catalog", archive.read_table(spark, path, archive.CATALOG)
        ),
    )

    def run_crossmatch(
        left: CrossmatchInput, right: CrossmatchInput, mode: str
    ) -> DataFrame:
        labels = {
            "left_table": left.table,
            "right_table": right.table,
            "match_mode": mode,
        }
        return crossmatch_tables(warehouse, left, right, mode=mode).select(
            *(F.lit(label).alias(name) for name, label in labels.items()),
            *"left_id right_id left_ra left_dec right_ra right_dec sep_arcsec".split(),
        )

    tables = [
        CrossmatchInput("stars", "star_id"),
        CrossmatchInput(OBJECTS, "objid"),
        CrossmatchInput("catalog", "objid"),
    ]
    tasks = (
        partial(run_crossmatch, *pair, mode)
        for pair in pairwise(tables)
        for mode in MATCH_MODES
    )
    return union_all(run_concurrently(spark, *tasks))


def object_footprint(spark: SparkSession, path: str) -> DataFrame:
    """Build a dense histogram of the sky positions of published objects."""
    positions_df = Inputs(spark, path).object_curves.select("ra", "dec")
    return histograms.object_footprint(zoning.with_zone_copies(positions_df))


def variable_star_footprint(spark: SparkSession, path: str) -> DataFrame:
    """Build a dense sky histogram of the known variable stars matched to a light curve."""
    inputs = Inputs(spark, path)
    return histograms.count_matches_by_cell(
        matching.match_stars(inputs.stars, inputs.object_curves)
    )


def store_zoned_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Write the variable star catalog as a zoned table with edge copies, and load it."""
    warehouse = Warehouse(spark, scratch_path(spark, "catalogs"))
    stars_df = archive.read_table(spark, path, archive.VARIABLE_STARS)
    release.store_catalog(warehouse, archive.VARIABLE_STARS, stars_df)
    id_col, *other_cols = stars_df.columns
    return warehouse.load(archive.VARIABLE_STARS).select(
        id_col, "zone", "dup", *other_cols
    )


def read_sky_region(
    spark: SparkSession,
    path: str,
    zone_range: ZoneRange = (5350, 5500),
    ra_range: tuple[float, float] = (359.5, 0.5),
) -> DataFrame:
    """Write the detection table and read the rows within the given zone and RA ranges."""
    job = _create_release(spark, path)
    _store_detections_directly(job)
    return release.read_region(job.warehouse, DETECTIONS, zone_range, ra_range).select(
        *"origin det_id matchid zone ra dec filterid expid mag_g mag_r mag_i".split()
    )


def audit_zone_copies(spark: SparkSession, path: str) -> DataFrame:
    """Find incorrect zones and missing or unexpected edge copies in the object catalog."""
    return zoning.audit_zone_copies(
        archive.read_table(spark, path, archive.CATALOG), "objid"
    )


def repair_zoned_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Rewrite the catalog with recomputed zones and edge copies, quarantining invalid positions."""
    warehouse = Warehouse(spark, scratch_path(spark, "catalogs"))
    objects_df = zoning.deduplicate_by_id(
        archive.read_table(spark, path, archive.CATALOG), "objid"
    )
    release.store_catalog(warehouse, release.CATALOG, materialize(objects_df))
    return warehouse.load(release.CATALOG).select(*CATALOG_OBJECTS.names)


def plan_zone_bands(spark: SparkSession, path: str) -> DataFrame:
    """Compute the detection table's load per declination band."""
    return zoning.compute_band_loads(
        zoning.with_zone_copies(Inputs(spark, path).detections)
    )


def compare_releases(spark: SparkSession, path: str) -> DataFrame:
    """Report data added, removed, unchanged or remeasured per source since the previous release."""
    return releases.compare_releases(Inputs(spark, path).detections)


def release_to_long(spark: SparkSession, path: str) -> DataFrame:
    """Convert the previous release's per-filter columns to long format."""
    return releases.release_to_long(archive.read_table(spark, path, archive.RELEASE))


def decode_match_ids(spark: SparkSession, path: str) -> DataFrame:
    """Decode the previous release's match IDs into their components and flag corrupt IDs."""
    previous_release_df = archive.read_table(spark, path, archive.RELEASE)
    return releases.decode_match_ids(zoning.drop_zone_copies(previous_release_df))
