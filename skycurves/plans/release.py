"""Release pipeline: build the detection table and band shards, publish objects and validate."""

import logging
import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycurves.functions import zones
from skycurves.functions.sphere import has_valid_position
from skycurves.functions.zones import ALL_ZONES, ZoneRange
from skycurves.operators import histograms, matching
from skycurves.operators.conversion import to_long
from skycurves.operators.object_curves import (
    PUBLISHED_FIELDS,
    match_into_curves,
    unpack_curves,
)
from skycurves.operators.releases import union_releases
from skycurves.operators.reports import summarize_zoned_tables
from skycurves.operators.zoning import with_zone_copies, drop_zone_copies
from skycurves.plans.conversion import Conversion
from skycurves.scaling.frames import union_all
from skycurves.scaling.waves import plan_key_ranges
from skycurves.session import overridden, run_concurrently
from skycurves.sources import archive
from skycurves.sources.shards import ShardSet
from skycurves.sources.warehouse import Warehouse, repartition_by_declination
from skycurves.spatial.tiles import TILE_SETTINGS

log = logging.getLogger(__name__)

# Release table names.
DETECTIONS = "detections"
CATALOG = "catalog"
OBJECTS = "objects"
OBJECT_FOOTPRINT = "object_footprint"
VARIABLE_STAR_FOOTPRINT = "variable_star_footprint"
COUNTS = "counts"
REPORT = "report"


def store_catalog(warehouse: Warehouse, name: str, rows: DataFrame) -> None:
    """Save positions as a zoned table, quarantining invalid ones in `<name>_invalid`."""
    is_valid = has_valid_position().eqNullSafe(True)
    warehouse.save(f"{name}_invalid", rows.where(~is_valid).drop("zone", "dup"))
    warehouse.save(name, with_zone_copies(rows.where(is_valid)))


def store_object_catalog(warehouse: Warehouse, catalog: DataFrame) -> None:
    """Save an already zoned object catalog, recomputing its zones and boundary copies."""
    warehouse.save(CATALOG, with_zone_copies(matching.catalog_objects(catalog)))


def store_detections(
    warehouse: Warehouse,
    converted: DataFrame,
    previous: DataFrame,
    gathered: bool = False,
) -> None:
    """Union converted detections with a previous release and save them as one zoned table."""
    warehouse.save(
        DETECTIONS, with_zone_copies(union_releases(converted, previous)), gathered
    )


def read_region(
    warehouse: Warehouse,
    name: str,
    zone_range: ZoneRange,
    ra_range: tuple[float, float],
) -> DataFrame:
    """Read the rows within half-open zone and RA ranges, excluding zone boundary copies."""
    df = drop_zone_copies(warehouse.load(name, zone_range))
    return df.where(zones.in_ra_range(F.col("ra"), *ra_range))


def build_shards(
    warehouse: Warehouse,
    shards: ShardSet,
    zone_range: ZoneRange = ALL_ZONES,
    radius_arcsec: float = matching.CATALOG_RADIUS_ARCSEC,
) -> list[int]:
    """Build object light curves for the incomplete bands that overlap a zone range.

    Bands are built and published in batches, so an interruption loses at most one batch. Each
    batch reads only its own bands, plus a margin of adjacent zones covering the match radius.
    Returns the processed bands.
    """
    completed = shards.finished_bands()
    bands = [
        band
        for band in zones.get_overlapping_bands(zone_range)
        if band not in completed
    ]
    log.info("building %d bands; %d were finished", len(bands), len(completed))
    if not bands:
        return bands
    detections = warehouse.load(DETECTIONS, *_merge_zone_ranges(bands))
    for low, high in plan_key_ranges(detections, zones.compute_band(F.col("zone"))):
        batch = [band for band in bands if low <= band <= high]
        _build_shard_batch(warehouse, shards, batch, radius_arcsec)
    return bands


def _build_shard_batch(
    warehouse: Warehouse, shards: ShardSet, bands: Sequence[int], radius_arcsec: float
) -> None:
    margin = math.ceil(radius_arcsec / zones.ZONE_HEIGHT_ARCSEC)
    ranges = _merge_zone_ranges(bands)
    objects = drop_zone_copies(warehouse.load(CATALOG, *ranges))
    detections = warehouse.load(
        DETECTIONS, *((low - margin, high + margin) for low, high in ranges)
    )
    packed = match_into_curves(
        to_long(drop_zone_copies(detections).drop("zone", "dup")),
        objects.drop("zone", "dup"),
        PUBLISHED_FIELDS,
        radius_arcsec,
        stored=True,
        by_region=True,
    )
    with overridden(warehouse.spark, TILE_SETTINGS):
        shards.write(unpack_curves(packed), bands, gathered=True)


def _merge_zone_ranges(bands: Sequence[int]) -> list[ZoneRange]:
    """Convert bands in ascending order to zone ranges, merging adjacent ranges."""
    starts = [band for band in bands if band - zones.ZONES_PER_BAND not in bands]
    ends = [band + zones.ZONES_PER_BAND for band in bands]
    return list(zip(starts, [end for end in ends if end not in bands], strict=True))


def publish_objects(warehouse: Warehouse, shards: ShardSet) -> None:
    """Save all shards as one table, zoned by measured position rather than catalog position.

    The positions differ by at most the match radius, so a curve can only move to an adjacent band.
    """
    warehouse.save(OBJECTS, with_zone_copies(shards.read()), gathered=True)


class Release:
    """Builds a named release in a folder of the same name. Restarts reuse completed stages.

    Raw detections matching the SQL predicate `condition` are added to those of `previous`, a
    completed release in the same output folder. It defaults to the archive's previous release.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_path: str,
        name: str,
        previous: str | None = None,
        condition: str = "true",
    ):
        self.spark = spark
        self.input_path = input_path
        self._previous = (
            Warehouse(spark, f"{output_path}/{previous}/tables") if previous else None
        )
        converted_path = f"{output_path}/{name}/converted"
        self.conversion = Conversion(
            spark, input_path, converted_path, condition=condition
        )
        self.warehouse = Warehouse(spark, f"{output_path}/{name}/tables")
        self.shards = ShardSet(spark, f"{output_path}/{name}/shards", OBJECTS)

    def rebuild(self) -> DataFrame:
        """Run all incomplete stages and return the validation report."""
        run_concurrently(self.spark, self.build_detections, self.build_catalog)
        self.build_objects()
        return self.validate()

    def build_detections(self) -> None:
        """Convert the match files and save their detections with those of the previous release.

        Match files are already clustered by channel footprint, and stored releases are partitioned
        by band. Only the archive's release needs a shuffle, since its ordering is unknown.
        """
        if not self.warehouse.has(DETECTIONS):
            previous_df = self._previous_tables()[DETECTIONS]
            previous_df = (
                previous_df
                if self._previous
                else repartition_by_declination(previous_df)
            )
            self.conversion.run()
            store_detections(
                self.warehouse, self.conversion.data(), previous_df, gathered=True
            )

    def build_catalog(self) -> None:
        """Save the object catalog if it does not exist yet."""
        if not self.warehouse.has(CATALOG):
            store_object_catalog(self.warehouse, self._input(archive.CATALOG))

    def build_objects(self) -> None:
        """Build the missing band shards and publish the object table."""
        if not self.warehouse.has(OBJECTS):
            build_shards(self.warehouse, self.shards)
            publish_objects(self.warehouse, self.shards)

    def count_tables(self) -> DataFrame:
        """Save and return the table counts for the current and previous releases."""
        if not self.warehouse.has(COUNTS):
            current = {
                name: self.warehouse.load(name) for name in (DETECTIONS, OBJECTS)
            }
            previous = {
                f"previous_{name}": df for name, df in self._previous_tables().items()
            }
            self.warehouse.save(COUNTS, summarize_zoned_tables(current | previous))
        return self.warehouse.load(COUNTS)

    def validate(self) -> DataFrame:
        """Save the counts, both footprint grids and the report, then return the report."""
        if not self.warehouse.has(REPORT):
            objects = self.warehouse.load(OBJECTS)
            footprint = histograms.object_footprint(objects)
            run_concurrently(
                self.spark,
                self.count_tables,
                partial(self.warehouse.save, OBJECT_FOOTPRINT, footprint),
                partial(self._store_star_footprint, objects),
            )
            self.warehouse.save(REPORT, self._report())
        return self.warehouse.load(REPORT)

    def _previous_tables(self) -> dict[str, DataFrame]:
        if self._previous is None:
            detections = archive.read_table_with_inferred_schema(
                self.spark, self.input_path, archive.RELEASE
            )
            return {DETECTIONS: detections}
        return {name: self._previous.load(name) for name in (OBJECTS, DETECTIONS)}

    def _input(self, name: str) -> DataFrame:
        return archive.read_table(self.spark, self.input_path, name)

    def _store_star_footprint(self, objects: DataFrame) -> None:
        stars = self._input(archive.VARIABLE_STARS).select("star_id", "ra", "dec")
        matched = matching.match_stars(stars, drop_zone_copies(objects))
        self.warehouse.save(
            VARIABLE_STAR_FOOTPRINT, histograms.count_matches_by_cell(matched)
        )

    def _report(self) -> DataFrame:
        load = self.warehouse.load
        measures = [
            _aggregate_measures(
                load(DETECTIONS),
                detection_rows="count(*)",
                min_zone="min(zone)",
                max_zone="max(zone)",
            ),
            _aggregate_measures(
                self._previous_tables()[DETECTIONS], previous_detection_rows="count(*)"
            ),
            _aggregate_measures(
                load(OBJECTS),
                object_rows="count(*)",
                objects="count_if(dup = 0)",
                observations="coalesce(sum(if(dup = 0, nobs_g + nobs_r + nobs_i, 0)), 0)",
                shards="count(DISTINCT band_start)",
            ),
            _aggregate_measures(
                load(OBJECT_FOOTPRINT), footprint_cells="count_if(n_rows > 0)"
            ),
            _aggregate_measures(
                load(VARIABLE_STAR_FOOTPRINT),
                variable_stars_matched="coalesce(sum(n_matched), 0)",
            ),
        ]
        return union_all(measures)


def _aggregate_measures(rows: DataFrame, **aggregates: str) -> DataFrame:
    totals = rows.selectExpr(
        *(f"{expr} AS {name}" for name, expr in aggregates.items())
    )
    return totals.unpivot([], list(aggregates), "measure", "amount")
