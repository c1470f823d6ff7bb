"""Registry of streaming jobs, and a factory that sets them up with an archive's static tables."""

from pyspark.sql import SparkSession

from skycurves.operators.matching import catalog_objects
from skycurves.sources.archive import CATALOG, MATCHFILES, read_table
from skycurves.streaming.alerts import BrighteningAlertStream
from skycurves.streaming.arrivals import DetectionStream
from skycurves.streaming.best_matches import BestMatchStream
from skycurves.streaming.conversion import ConversionStream
from skycurves.streaming.light_curves import LightCurveStream
from skycurves.streaming.nightly_counts import NightlyCountStream
from skycurves.streaming.transients import TransientConfirmationStream

_CATALOG_STREAMS = {
    "best-matches": BestMatchStream,
    "transients": TransientConfirmationStream,
}

STREAMS = {
    "convert": ConversionStream,
    "light-curves": LightCurveStream,
    "nightly-counts": NightlyCountStream,
    "alerts": BrighteningAlertStream,
    **_CATALOG_STREAMS,
}


def open_stream(
    spark: SparkSession, name: str, archive: str, landing_path: str, output_path: str
) -> DetectionStream:
    """Create the named job from `STREAMS`, ready to start or resume."""
    static_tables = [read_table(spark, archive, MATCHFILES)]
    if name in _CATALOG_STREAMS:
        static_tables.append(catalog_objects(read_table(spark, archive, CATALOG)))
    return STREAMS[name](landing_path, output_path, *static_tables)
