"""Alerts for detections that are much brighter than their source's historical baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.functions.measurements import is_good_measurement
from skycurves.operators.conversion import deduplicate_detections
from skycurves.scaling.frames import materialize
from skycurves.scaling.groups import GroupedRows, Groups
from skycurves.sources.keyed import KeyedTable
from skycurves.streaming.arrivals import DetectionStream

_ALERT_SCHEMA = (
    "det_id long, matchid long, mjd double, mag double, baseline double, n_history long"
)
_HISTORY_SCHEMA = "matchid long, n long, total double"


class BrighteningAlertStream(DetectionStream):
    """Compares each good detection with the mean magnitude of those received earlier for its source.

    Deliveries must arrive in `received_at` order, with equal timestamps in the same delivery. The
    only state kept per source is a count and a sum.
    """

    def __init__(
        self,
        landing_path: str,
        output_path: str,
        matchfiles: DataFrame,
        min_history: int = 5,
        min_rise: float = 0.75,
    ):
        super().__init__(landing_path, output_path, matchfiles)
        self.min_history = min_history
        self.min_rise = min_rise
        self.alerts = KeyedTable(
            self.spark, f"{output_path}/alerts", _ALERT_SCHEMA, ["det_id"]
        )
        self.histories = KeyedTable(
            self.spark, f"{output_path}/histories", _HISTORY_SCHEMA, ["matchid"]
        )

    def prepare(self, raw_stream: DataFrame) -> DataFrame:
        good_detections = self.headers.accept(raw_stream, keep=["received_at"]).where(
            is_good_measurement()
        )
        return good_detections.selectExpr(
            "det_id", "matchid", "mjd", "double(mag) AS mag", "received_at"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Duplicates of a detection share its received_at, so they are all in this batch.
        new_rows = deduplicate_detections(batch).selectExpr(
            "*", "1L AS n", "mag AS total"
        )
        previous_state = self.histories.lookup(batch, batch_id - 1)
        combined = materialize(
            new_rows.unionByName(previous_state, allowMissingColumns=True)
        )
        self.alerts.upsert(
            Groups.of(combined, ["matchid"]).apply(self._alerts_of), batch_id
        )
        totals = combined.groupBy("matchid").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )
        self.histories.upsert(totals, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.appended()

    def _alerts_of(self, source_rows: GroupedRows) -> DataFrame:
        """Compute alerts per source. Its stored history has a null `received_at`, so it sorts first."""
        order_by = ["received_at", "det_id"]
        is_new_timestamp = ~F.col("received_at").eqNullSafe(F.col("last.received_at"))
        totals_before_timestamp = F.when(is_new_timestamp, F.col("last"))
        history = F.coalesce(totals_before_timestamp, F.col("opening"))
        should_alert = (F.col("n_history") >= self.min_history) & (
            F.col("baseline") - F.col("mag") > self.min_rise
        )
        return (
            source_rows.with_running_sums(
                order_by, count=F.col("n"), sum=F.col("total")
            )
            .with_previous(order_by, last=F.struct("received_at", "count", "sum"))
            .with_previous(order_by, opening=totals_before_timestamp)
            .with_columns(
                n_history=history["count"], baseline=history["sum"] / history["count"]
            )
            .where(should_alert)
            .rows
        )
