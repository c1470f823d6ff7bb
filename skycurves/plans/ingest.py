"""Ingest pipeline: convert, crossmatch, join photometry and publish zoned family light curves."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skycurves import schemas
from skycurves.functions.paths import DATA_PATTERN, POSITION_PATTERN
from skycurves.operators import family_curves
from skycurves.operators.conversion import to_long
from skycurves.operators.families import MATCH_RADIUS_ARCSEC, resolved_pairs
from skycurves.operators.reports import reconcile_ingest_counts
from skycurves.operators.zoning import with_zone_copies, drop_zone_copies
from skycurves.plans.conversion import Conversion, require_converted
from skycurves.scaling.frames import materialize
from skycurves.session import overridden
from skycurves.sources.folders import Folder, wide_table_write_settings
from skycurves.sources.outputs import read_data, read_positions
from skycurves.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("convert", "crossmatch", "joindata", "publish")

# Names of the datasets passed between stages.
RESOLVED_PAIRS = "resolved_pairs.parquet"
SOURCE_SIZES = "source_sizes.parquet"
BIG_JOIN = "big_join.parquet"
LIGHT_CURVES = "light_curves"

# Detections are fixed-width, so the row count already bounds the Arrow batch size. With any lower
# byte limit, Spark recomputes the size of the whole batch after every row.
_CURVE_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}


def crossmatch(
    spark: SparkSession,
    data_path: str,
    pattern: str = POSITION_PATTERN,
    output_path: str | None = None,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Group the sources in the position outputs into families and write the resolved pairs.

    Pairs are written to `output_path`, which defaults to `data_path`. Existing pairs are reused
    if their pattern, radius and input row count match; otherwise an error is raised.
    """
    require_converted(Folder.at(spark, data_path))
    positions = read_positions(spark, data_path, pattern)
    positions = materialize(positions.select("subzone", "matchid", "ra", "dec", "nrec"))
    output = Folder.at(spark, output_path or data_path)
    metadata = {"pattern": pattern, "rows": positions.count()}
    pairs_dir = output / RESOLVED_PAIRS
    (output / SOURCE_SIZES).publish_once(
        positions.select("matchid", "nrec").distinct, metadata
    )
    settings = {**metadata, "radius_arcsec": radius_arcsec}
    pairs_dir.publish_once(lambda: resolved_pairs(positions, radius_arcsec), settings)
    return pairs_dir.read(schemas.RESOLVED_PAIRS)


def joindata(
    spark: SparkSession,
    data_path: str,
    pattern: str = DATA_PATTERN,
    output_path: str | None = None,
    order: Sequence[str] = family_curves.BY_TIME,
) -> DataFrame:
    """Join the data outputs to the stored resolved pairs and write one light curve per family.

    Pairs and curves are stored in `output_path`, which defaults to `data_path`. Existing curves
    are reused if their pattern and sort order match; otherwise an error is raised.
    """
    output = Folder.at(spark, output_path or data_path)

    def build_curves() -> DataFrame:
        pairs = require_stage(output / RESOLVED_PAIRS, "crossmatch").read(
            schemas.RESOLVED_PAIRS
        )
        sizes = output / SOURCE_SIZES
        sizes = sizes.read("matchid long, nrec long") if sizes.exists() else None
        detections = to_long(read_data(spark, data_path, pattern))
        return family_curves.join_light_curves(detections, pairs, order, sizes)

    require_converted(Folder.at(spark, data_path))
    with writing_curves(spark):
        (output / BIG_JOIN).publish_once(
            build_curves, {"pattern": pattern, "order": list(order)}
        )
    return (output / BIG_JOIN).read(schemas.FAMILY_CURVES)


@contextmanager
def writing_curves(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the Spark settings for building and writing family light curves."""
    with wide_table_write_settings(spark, schemas.FAMILY_CURVES), overridden(
        spark, _CURVE_SETTINGS
    ):
        yield


class Ingest:
    """Runs the stages for one delivery in a shared work folder. Restarts reuse completed stages."""

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        work_path: str,
        with_transients: bool = True,
    ):
        self.spark = spark
        self.work = Folder.at(spark, work_path)
        self.conversion = Conversion(
            spark, input_path, work_path, with_transients=with_transients
        )
        self.warehouse = Warehouse(spark, (self.work / "tables").path)

    def run(self, stage: str = "all") -> None:
        """Run one of `STAGES`, or all of them in order."""
        if stage != "all" and stage not in STAGES:
            raise ValueError(
                f"unknown stage {stage!r}; choose 'all' or one of {STAGES}"
            )
        steps = (self._convert, self._crossmatch, self._joindata, self._publish)
        for name, step in zip(STAGES, steps, strict=True):
            if stage in (name, "all"):
                log.info("stage %s", name)
                step()

    def light_curves(self) -> DataFrame:
        """Load the published light curve table."""
        return self.warehouse.load(LIGHT_CURVES)

    def ledger(self) -> DataFrame:
        """Reconcile the row counts of each match file across all stages."""
        job = self.conversion
        curves = drop_zone_copies(self.light_curves())
        return reconcile_ingest_counts(
            job.matchfiles(), job.raw(), job.rejected(), job.data(), curves
        )

    def _convert(self) -> None:
        if not (self.work / RESOLVED_PAIRS).exists():
            self.conversion.run()
        elif not self.conversion.plan().where("outcome = 'converted'").isEmpty():
            raise RuntimeError(
                f"{self.work.path} was crossmatched without some of the match files; "
                "ingest into a new folder"
            )

    def _crossmatch(self) -> None:
        crossmatch(self.spark, self.work.path)

    def _joindata(self) -> None:
        joindata(self.spark, self.work.path, order=family_curves.BY_TIME_AND_SOURCE)

    def _publish(self) -> None:
        if not self.warehouse.has(LIGHT_CURVES):
            curves = require_stage(self.work / BIG_JOIN, "joindata").read(
                schemas.FAMILY_CURVES
            )
            self.warehouse.save(LIGHT_CURVES, with_zone_copies(curves))


def require_stage(folder: Folder, stage: str) -> Folder:
    """Return a stage's output folder, or raise `FileNotFoundError` if it is missing."""
    if not folder.exists():
        raise FileNotFoundError(f"{folder.path} is missing; run {stage!r} first")
    return folder
