"""Incrementally track the closest detection of each catalog object in each exposure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.operators.matching import (
    CATALOG_RADIUS_ARCSEC,
    select_best_per_exposure,
    match_best,
)
from skycurves.scaling.frames import materialize
from skycurves.sources.keyed import KeyedTable
from skycurves.spatial.neighbours import SpatialIndex
from skycurves.streaming.arrivals import DetectionStream

_SCHEMA = "objid long, expid long, det_id long, filterid int, mjd double, mag float, sep_arcsec double"


class BestMatchStream(DetectionStream):
    """Cross-matches each batch to a static catalog and upserts matches that improve on stored ones."""

    def __init__(
        self,
        landing_path: str,
        output_path: str,
        matchfiles: DataFrame,
        objects: DataFrame,
        radius_arcsec: float = CATALOG_RADIUS_ARCSEC,
    ):
        super().__init__(landing_path, output_path, matchfiles)
        self.objects = SpatialIndex(objects.select("objid", "ra", "dec"), radius_arcsec)
        # Exposure ids increase over time, so using them as the leading key lets lookups skip old files.
        self.matches = KeyedTable(
            self.spark, f"{output_path}/matches", _SCHEMA, ["expid", "objid"]
        )

    def prepare(self, raw_stream: DataFrame) -> DataFrame:
        accepted = self.headers.accept(raw_stream)
        return accepted.select("expid", "det_id", "filterid", "mjd", "mag", "ra", "dec")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        best_matches = match_best(batch, self.objects)
        new_matches = materialize(best_matches.select(*self.matches.schema.names))
        existing_matches = self.matches.lookup(new_matches, batch_id - 1)
        candidates = new_matches.withColumn("is_new", F.lit(True)).unionByName(
            existing_matches.withColumn("is_new", F.lit(False))
        )
        self.matches.upsert(
            select_best_per_exposure(candidates, "is_new").where("is_new"), batch_id
        )

    def result(self) -> DataFrame:
        return self.matches.read()
