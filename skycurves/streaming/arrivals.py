"""Shared streaming infrastructure: the landing folder source, query setup and replay."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skycurves.functions.measurements import unix_seconds
from skycurves.operators.conversion import MatchFileHeaders
from skycurves.schemas import RAW_DETECTIONS
from skycurves.sources.folders import Folder


class DetectionStream(ABC):
    """Base class for jobs that read raw detections (Parquet files or folders) from a landing folder.

    Spark's checkpoint records the files in each micro-batch and may replay the last batch with the
    same batch id after a restart. Jobs store their output by batch id, so each batch is applied
    exactly once. There is no watermark, so late rows are never dropped.
    """

    output_mode = "append"

    def __init__(self, landing_path: str, output_path: str, matchfiles: DataFrame):
        self.spark = matchfiles.sparkSession
        self.landing = Folder.at(self.spark, landing_path)
        self.output = Folder.at(self.spark, output_path)
        self.headers = MatchFileHeaders(matchfiles)

    def prepare(self, raw_stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches `foreachBatch`."""
        return raw_stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored output. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored output."""

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the job, with any trigger that `DataStreamWriter.trigger` accepts."""
        self.landing.create()
        reader = self.spark.readStream.schema(RAW_DETECTIONS).option(
            "recursiveFileLookup", True
        )
        writer = (
            self.prepare(reader.parquet(self.landing.literal))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.output / "checkpoint").path)
            .foreachBatch(self.store)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()


def in_periods(
    time: Column, periods: Collection[int], period_start: Callable[[int], Column]
) -> Column:
    """Build a filter for `time` in the given periods, using ranges for Parquet predicate pushdown."""
    starts = sorted(period for period in periods if period - 1 not in periods)
    ends = sorted(period for period in periods if period + 1 not in periods)
    predicates = [
        (time >= period_start(first)) & (time < period_start(last + 1))
        for first, last in zip(starts, ends)
    ]
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0] if predicates else F.lit(False)


def replay(
    stream: DetectionStream, archived: DataFrame, n_deliveries: int = 3
) -> DataFrame:
    """Backfill a new stream from archived detections, and return its result.

    The rows arrive unchanged, in `received_at` order, as deliveries of roughly equal size that keep
    equal timestamps together. Each delivery is one batch, and the query restarts between batches.
    """
    received_seconds = unix_seconds(F.col("received_at"))
    quantiles = [i / n_deliveries for i in range(1, n_deliveries + 1)]
    upper_bounds = (
        archived.agg(F.percentile_approx(received_seconds, quantiles, 100)).first()[0]
        or []
    )
    delivery_index = sum(
        ((received_seconds > bound).cast("int") for bound in upper_bounds[:-1]),
        F.lit(0),
    )
    with stream.output.staging() as staging:
        deliveries_dir = staging / "deliveries"
        archived.withColumn("delivery", delivery_index).write.parquet(
            deliveries_dir.path, partitionBy="delivery"
        )
        for delivery in range(n_deliveries):
            if (folder := deliveries_dir / f"delivery={delivery}").exists():
                folder.move_to(stream.landing / f"delivery-{delivery:06d}")
                stream.catch_up()
    return stream.result()
