"""Versioned stores for incrementally merging deliveries into families and object light curves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycurves import schemas
from skycurves.functions.zones import compute_band
from skycurves.operators import families, object_curves
from skycurves.scaling.frames import broadcast_if_small, materialize
from skycurves.session import overridden
from skycurves.sources.keyed import KeyedTable
from skycurves.spatial.tiles import TILE_SETTINGS


class FamilyStore:
    """Stores each source's position and family, along with the primary ids retired by merges."""

    def __init__(self, spark: SparkSession, path: str):
        self.members = KeyedTable(
            spark,
            f"{path}/members",
            "matchid long, ra double, dec double, family_id long",
            ["matchid"],
        )
        self.retired = KeyedTable(
            spark,
            f"{path}/retired",
            "retired_id long, successor_id long",
            ["retired_id"],
        )

    def merge(self, sources: DataFrame) -> int:
        """Upsert a delivery of source positions and return the new table version.

        Rerun an interrupted merge to complete it.
        """
        sources = sources.select("matchid", "ra", "dec")
        version = self.members.last_version() + 1
        if version == 0:
            return self.members.upsert(families.assign_families(sources), version)
        changes, retired = families.extend_families(self.members.read(), sources)
        self.retired.upsert(retired, version)
        return self.members.upsert(changes, version)


class ObjectCurveStore:
    """Stores object light curves in packed form so a later detection can replace an existing one.

    Curves are partitioned by the band of their catalog position, which must not change between
    deliveries. A row without points is a tombstone for a deleted curve.
    """

    def __init__(self, spark: SparkSession, path: str):
        band = compute_band(F.col("zone"))
        self.table = KeyedTable(spark, path, schemas.PACKED_CURVES, ["objid"], band)

    def merge(self, detections: DataFrame, objects: DataFrame) -> int:
        """Match and upsert a delivery of long-format detections and return the new table version.

        Only the bands of matched objects are read, and only changed curves are written.
        """
        incoming = object_curves.match_into_curves(
            detections, objects, schemas.CURVE_POINT.names
        )
        with overridden(detections.sparkSession, TILE_SETTINGS):
            if self.table.last_version() < 0:
                return self.table.upsert(incoming)
            incoming = materialize(incoming)
        existing = self.table.lookup(incoming)
        return self.table.upsert(object_curves.merge_curves(existing, incoming))

    def withdraw(self, exposures: DataFrame) -> int:
        """Remove the given `expid`s from all curves and return the new table version.

        Unaffected curves are not rewritten, and curves left empty are deleted. Rerun an
        interrupted withdrawal to complete it.
        """
        exposures = broadcast_if_small(
            materialize(exposures.select("expid").distinct())
        )
        points = self._packed().selectExpr(
            "objid", "zone", "explode(points.expid) AS expid"
        )
        affected = materialize(
            points.join(exposures, "expid", "left_semi").drop("expid").distinct()
        )
        return self.table.upsert(
            object_curves.drop_exposures(self.table.lookup(affected), exposures)
        )

    def curves(self, version: int | None = None) -> DataFrame:
        """Return the light curves in the published schema."""
        return object_curves.unpack_curves(self._packed(version))

    def curves_since(self, version: int) -> DataFrame:
        """Return current curves with an `outcome` since `version`: inserted, updated, unchanged."""
        previous = self._packed(version).select("objid", F.lit(True).alias("existed"))
        outcome = (
            F.when(F.col("written_in") <= version, "unchanged")
            .when(F.col("existed"), "updated")
            .otherwise("inserted")
        )
        packed = self._packed().join(previous, "objid", "left")
        return object_curves.unpack_curves(
            packed.withColumn("outcome", outcome), "outcome"
        )

    def losses_since(self, version: int) -> DataFrame:
        """Return curves present both at `version` and now, with points removed in `n_removed`."""
        nobs_expr = "nobs_g + nobs_r + nobs_i"
        packed = self._packed()
        is_rewritten = F.col("written_in") > version
        previous = self._packed(version).selectExpr("objid", f"{nobs_expr} AS had")
        # Only rewritten curves can have lost points. Join just the counts, not the point arrays.
        removed_counts = packed.where(is_rewritten).join(previous, "objid")
        removed_counts = materialize(
            removed_counts.selectExpr("objid", f"had - ({nobs_expr}) AS lost")
        )
        retained = packed.join(broadcast_if_small(removed_counts), "objid", "left")
        retained = retained.where(~is_rewritten | F.col("lost").isNotNull())
        return object_curves.unpack_curves(retained, "coalesce(lost, 0) AS n_removed")

    def _packed(self, version: int | None = None) -> DataFrame:
        return self.table.read(version, "written_in").where("nobs_g IS NOT NULL")
