"""Confirm transients: repeated detections at the same position with no catalog match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.operators.conversion import deduplicate_detections
from skycurves.operators.matching import CATALOG_RADIUS_ARCSEC
from skycurves.scaling.frames import materialize
from skycurves.sources.keyed import KeyedTable
from skycurves.spatial.grid import JoinGrid
from skycurves.spatial.neighbours import SpatialIndex
from skycurves.streaming.arrivals import DetectionStream, in_periods

# Maximum separation and allowed lead time between a precursor and a detection.
PRECURSOR_ARCSEC = 1.5
MIN_LEAD_DAYS = 0.02
MAX_LEAD_DAYS = 5.0

# Time is bucketed into periods of this length, so a pair falls in the same or adjacent periods.
PERIOD_DAYS = MAX_LEAD_DAYS + 1

_SEEN_SCHEMA = "det_id long, ra double, dec double, mjd double"
_CONFIRMED_SCHEMA = f"{_SEEN_SCHEMA}, n_precursors long, first_mjd double"


class TransientConfirmationStream(DetectionStream):
    """Counts the precursors of each unflagged transient detection, regardless of arrival order.

    Each pair is counted in the batch in which its second row arrives, and added to the stored
    totals.
    """

    def __init__(
        self,
        landing_path: str,
        output_path: str,
        matchfiles: DataFrame,
        objects: DataFrame,
    ):
        super().__init__(landing_path, output_path, matchfiles)
        self.objects = SpatialIndex(objects.select("ra", "dec"), CATALOG_RADIUS_ARCSEC)
        self.seen = KeyedTable(
            self.spark, f"{output_path}/seen", _SEEN_SCHEMA, ["mjd", "det_id"]
        )
        self.confirmed = KeyedTable(
            self.spark, f"{output_path}/confirmed", _CONFIRMED_SCHEMA, ["mjd", "det_id"]
        )

    def prepare(self, raw_stream: DataFrame) -> DataFrame:
        unflagged = self.headers.accept(raw_stream, transient=True).where(
            "catflags = 0"
        )
        return unflagged.select(*self.seen.schema.names)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        detections = materialize(self._with_surroundings(batch, batch_id))
        columns = self.seen.schema.names
        increments = materialize(
            self.objects.unmatched(count_new_precursors(detections))
        )
        totals = (
            increments.unionByName(self.confirmed.lookup(increments, batch_id - 1))
            .groupBy(*columns)
            .agg(
                F.sum("n_precursors").alias("n_precursors"),
                F.min("first_mjd").alias("first_mjd"),
            )
        )
        self.confirmed.upsert(totals, batch_id)
        self.seen.upsert(detections.where("is_new"), batch_id)

    def result(self) -> DataFrame:
        return self.confirmed.read()

    def _with_surroundings(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch and nearby stored rows, deduplicated; `is_new` marks rows not yet stored."""
        periods = batch.agg(F.collect_set(F.floor(F.col("mjd") / PERIOD_DAYS))).first()[
            0
        ]
        search_periods = {
            period + offset for period in periods for offset in (-1, 0, 1)
        }
        time_filter = in_periods(
            F.col("mjd"), search_periods, lambda period: F.lit(period * PERIOD_DAYS)
        )
        existing_rows = self.seen.appended(batch_id - 1).where(time_filter)
        existing_rows = JoinGrid(PRECURSOR_ARCSEC).near_any(existing_rows, batch)
        new_rows = deduplicate_detections(batch).join(
            existing_rows.select("det_id"), "det_id", "left_anti"
        )
        return new_rows.withColumn("is_new", F.lit(True)).unionByName(
            existing_rows.withColumn("is_new", F.lit(False))
        )


def count_new_precursors(detections: DataFrame) -> DataFrame:
    """Return the count and earliest time of each detection's precursors, over pairs with a new row.

    The period is part of the join key, so a position that flares for years is paired only within
    weeks. `is_new` is also in the key, so stored rows join only to new rows, never to each other.
    """
    period = F.floor(F.col("mjd") / PERIOD_DAYS)
    precursors = detections.withColumn(
        "period", F.explode(F.array(period, period + 1))
    ).selectExpr(
        "ra",
        "dec",
        "mjd AS earlier_mjd",
        "period",
        "explode(if(is_new, array(true, false), array(true))) AS is_new",
    )
    lead_days = F.col("mjd") - F.col("earlier_mjd")
    return (
        SpatialIndex(precursors, PRECURSOR_ARCSEC, on=["period", "is_new"])
        .tallies(detections.withColumn("period", period))
        .where(lead_days.between(MIN_LEAD_DAYS, MAX_LEAD_DAYS))
        .groupBy("det_id", "ra", "dec", "mjd")
        .agg(
            F.sum("n_targets").alias("n_precursors"),
            F.min("earlier_mjd").alias("first_mjd"),
        )
    )
