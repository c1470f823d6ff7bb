"""Streaming conversion of raw detections into a zone-partitioned table."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycurves.operators.conversion import deduplicate_detections
from skycurves.operators.zoning import with_zone_copies, drop_zone_copies
from skycurves.schemas import LONG, RAW_DETECTIONS
from skycurves.session import run_concurrently
from skycurves.sources.folders import Folder, read_folders
from skycurves.sources.warehouse import ZONE_BAND, partition_by_zone
from skycurves.streaming.arrivals import DetectionStream, in_periods


class ConversionStream(DetectionStream):
    """Appends each accepted detection exactly once, with its zone copy, and quarantines the rest.

    Duplicates can arrive at any time, so each batch is deduplicated against the output table. A
    duplicate has the same `received_at` as its original, so only the stored files for the days
    present in the batch need to be scanned.
    """

    def store(self, batch: DataFrame, batch_id: int) -> None:
        writers = {"detections": self._append, "rejected": self._set_aside}
        jobs = [
            partial(write, batch, batch_dir)
            for name, write in writers.items()
            if not (batch_dir := self.output / name / f"batch={batch_id}").exists()
        ]
        run_concurrently(self.spark, *jobs)

    def result(self) -> DataFrame:
        zoned = with_zone_copies(self._accepted(self._no_rows()))
        return self._stored(
            "detections", zoned.withColumn(ZONE_BAND, F.lit(0).cast(LONG))
        )

    def rejected(self) -> DataFrame:
        """Return the quarantined rows with their rejection reason."""
        return self._stored("rejected", self.headers.reject(self._no_rows()))

    def _accepted(self, raw: DataFrame) -> DataFrame:
        return self.headers.accept(raw, keep=["received_at"])

    def _append(self, batch: DataFrame, batch_dir: Folder) -> None:
        def get_day_start(day: int) -> Column:
            return F.date_from_unix_date(F.lit(day)).cast("timestamp_ntz")

        received_at = F.col("received_at")
        days, has_null_dates = batch.agg(
            F.collect_set(F.unix_date(received_at.cast("date"))),
            F.count_if(received_at.isNull()) > 0,
        ).first()
        date_filter = in_periods(received_at, set(days), get_day_start) | (
            received_at.isNull() & has_null_dates
        )
        existing_ids = (
            drop_zone_copies(self.result()).where(date_filter).select("det_id")
        )
        new_rows = self._accepted(deduplicate_detections(batch)).join(
            existing_ids, "det_id", "left_anti"
        )
        with partition_by_zone(with_zone_copies(new_rows)) as partitioned:
            batch_dir.publish(partitioned, ZONE_BAND)

    def _set_aside(self, batch: DataFrame, batch_dir: Folder) -> None:
        batch_dir.publish(self.headers.reject(batch))

    def _no_rows(self) -> DataFrame:
        return read_folders(self.spark, [], RAW_DETECTIONS)

    def _stored(self, name: str, template_df: DataFrame) -> DataFrame:
        folder = self.output / name
        folder.create()
        return folder.read(template_df.schema).drop("batch", ZONE_BAND)
