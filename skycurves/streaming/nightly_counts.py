"""Running ingestion totals per night, field and filter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.functions.measurements import hours_after
from skycurves.sources.keyed import KeyedTable
from skycurves.streaming.arrivals import DetectionStream

LATE_AFTER_HOURS = 24

_KEYS = ["night", "fieldid", "filterid"]
_SCHEMA = (
    "night long, fieldid int, filterid int, n_rows long, n_flagged long, n_late long, "
    "mean_mag double, faintest_mag double"
)


class NightlyCountStream(DetectionStream):
    """Aggregates the stream into nightly totals. State grows with the number of nights, not rows."""

    output_mode = "update"

    def __init__(self, landing_path: str, output_path: str, matchfiles: DataFrame):
        super().__init__(landing_path, output_path, matchfiles)
        self.totals = KeyedTable(self.spark, f"{output_path}/totals", _SCHEMA, _KEYS)

    def prepare(self, raw_stream: DataFrame) -> DataFrame:
        is_late = hours_after(F.col("received_at"), F.col("mjd")) > LATE_AFTER_HOURS
        return (
            self.headers.accept(raw_stream, keep=["received_at"])
            .withColumn("night", F.floor("mjd"))
            .groupBy(*_KEYS)
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(F.col("catflags") != 0).alias("n_flagged"),
                F.count_if(is_late).alias("n_late"),
                F.avg("mag").alias("mean_mag"),
                F.max("mag").cast("double").alias("faintest_mag"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.totals.last_version():
            # Spark commits aggregation state only when a batch is consumed, even on a replay.
            batch.write.format("noop").mode("append").save()
        self.totals.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()
