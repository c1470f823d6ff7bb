"""Per-source light curves, updated incrementally as detections arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.functions.ids import extract_id_part
from skycurves.operators.conversion import deduplicate_detections
from skycurves.operators.family_curves import BY_TIME
from skycurves.scaling.arrays import collect_arrays
from skycurves.sources.keyed import KeyedTable
from skycurves.streaming.arrivals import DetectionStream

_POINT_TYPES = {
    "mjd": "double",
    "det_id": "long",
    "at_ra": "double",
    "at_dec": "double",
    "mag": "float",
    "magerr": "float",
    "catflags": "int",
}


class LightCurveStream(DetectionStream):
    """Maintains one row per source. Each batch reads only its sky fields and upserts only its sources."""

    def __init__(self, landing_path: str, output_path: str, matchfiles: DataFrame):
        super().__init__(landing_path, output_path, matchfiles)
        arrays_ddl = ", ".join(
            f"{name} array<{dtype}>" for name, dtype in _POINT_TYPES.items()
        )
        self.curves = KeyedTable(
            self.spark,
            f"{output_path}/curves",
            f"matchid long, nobs long, ra double, dec double, {arrays_ddl}",
            ["matchid"],
            part=extract_id_part(F.col("matchid"), "field"),
        )

    def prepare(self, raw_stream: DataFrame) -> DataFrame:
        accepted = self.headers.accept(raw_stream).withColumnsRenamed(
            {"ra": "at_ra", "dec": "at_dec"}
        )
        return accepted.select("matchid", *_POINT_TYPES)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        existing_curves = self.curves.lookup(batch, batch_id - 1)
        existing_points = existing_curves.select(
            "matchid", F.inline(F.arrays_zip(*_POINT_TYPES))
        )
        points = deduplicate_detections(batch.unionByName(existing_points))
        counts = existing_curves.select("matchid", "nobs").union(
            batch.groupBy("matchid").count()
        )
        group_sizes = counts.groupBy("matchid").agg(F.sum("nobs").alias("count"))
        aggregates = {
            "nobs": F.count("*"),
            "ra": F.avg("at_ra"),
            "dec": F.avg("at_dec"),
        }
        self.curves.upsert(
            collect_arrays(
                points, ["matchid"], BY_TIME, [*_POINT_TYPES], aggregates, group_sizes
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.curves.read().selectExpr(
            "matchid",
            "nobs",
            "ra",
            "dec",
            "det_id AS det_ids",
            "mjd",
            "mag",
            "magerr",
            "catflags",
        )
