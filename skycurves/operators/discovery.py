"""Discovery of uncatalogued stars and moving objects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.functions.metrics import SPHERE
from skycurves.functions.sphere import (
    interpolate_great_circle,
    vector_to_position,
    position,
)
from skycurves.operators.conversion import deduplicate_detections
from skycurves.operators.matching import CATALOG_RADIUS_ARCSEC
from skycurves.scaling.frames import broadcast_if_small, materialize, spread
from skycurves.spatial.linking import link_points
from skycurves.spatial.neighbours import SpatialIndex

_NIGHT_KEY = ["file_id", "night"]
_EPOCH_KEY = [*_NIGHT_KEY, "mjd"]

# Each pair of epochs in a night is assigned the shortest of these spans (in days) that covers its
# lag. The night is bucketed into slots of that span, and the pair joins in the earlier epoch's slot.
_LAG_SPANS = [2.0**-exponent for exponent in range(7)]
_SLOT_KEY = [*_NIGHT_KEY, "span", "slot"]


def cluster_orphans(
    accepted: DataFrame,
    objects: DataFrame,
    link_arcsec: float = 1.0,
    match_arcsec: float = CATALOG_RADIUS_ARCSEC,
) -> DataFrame:
    """Cluster unmatched detections by friends-of-friends linking and summarise each cluster."""
    detections = accepted.select("det_id", "matchid", "expid", "mjd", "ra", "dec")
    orphans = SpatialIndex(objects.select("ra", "dec"), match_arcsec).unmatched(
        detections
    )
    clusters = link_points(
        deduplicate_detections(orphans), "det_id", link_arcsec, SPHERE
    )
    return clusters.groupBy("group_id").agg(
        F.count("*").alias("n_detections"),
        F.count_distinct("expid").alias("n_exposures"),
        F.count_distinct("matchid").alias("n_sources"),
        F.expr("max(if(det_id = group_id, ra, NULL)) AS ra"),
        F.expr("max(if(det_id = group_id, dec, NULL)) AS dec"),
        F.min("mjd").alias("first_mjd"),
        F.max("mjd").alias("last_mjd"),
    )


def link_moving_objects(
    transients: DataFrame,
    min_travel_arcsec: float = 3.0,
    max_arcsec_per_day: float = 1200.0,
    max_residual_arcsec: float = 1.0,
) -> DataFrame:
    """Link single-detection transients into constant-velocity triplets per file and night.

    Track endpoints are paired using a search radius of roughly the maximum distance an object can
    travel in their time lag. The middle point is then searched for at the interpolated position
    for each intermediate epoch.
    """
    points = _select_single_detections(transients)
    endpoints = _find_track_endpoints(points, max_arcsec_per_day).where(
        (F.col("sep_arcsec") >= min_travel_arcsec)
        & (F.col("speed") <= max_arcsec_per_day)
    )
    middle_candidates = points.selectExpr("det_id AS det_id2", *_EPOCH_KEY, "ra", "dec")
    epochs = points.select(*_EPOCH_KEY, "dusk", "dawn").distinct()
    predicted = _interpolate_positions(
        endpoints, materialize(_explode_time_slots(epochs, "dawn - dusk", slots_back=1))
    )
    tracks = SpatialIndex(middle_candidates, max_residual_arcsec, on=_EPOCH_KEY).pairs(
        predicted
    )
    return tracks.select("det_id1", "det_id2", "det_id3", *_NIGHT_KEY, "speed")


def _select_single_detections(transients: DataFrame) -> DataFrame:
    """Select single-detection transients from nights where they cover at least three epochs.

    Adds `dusk` and `dawn`, the first and last of those epochs in each night.
    """
    columns = ["det_id", "file_id", "mjd", "ra", "dec"]
    points = materialize(
        transients.groupBy("matchid")
        .agg(
            *(F.max(name).alias(name) for name in columns),
            F.min("det_id").alias("first_id"),
        )
        .where("det_id = first_id")
        .select(*columns, F.floor("mjd").alias("night"))
    )
    nights = points.groupBy(*_NIGHT_KEY).agg(
        F.min("mjd").alias("dusk"),
        F.max("mjd").alias("dawn"),
        F.count_distinct("mjd").alias("n"),
    )
    return materialize(
        spread(points.join(nights.where("n >= 3").drop("n"), _NIGHT_KEY), "det_id")
    )


def _explode_time_slots(df: DataFrame, max_lag_expr: str, slots_back: int) -> DataFrame:
    """Replicate each row into its own slot and `slots_back` earlier ones, per applicable span."""
    is_applicable = (F.col("span") / 2 < F.expr(max_lag_expr)) | (
        F.col("span") == _LAG_SPANS[-1]
    )
    current_slot = F.floor(F.col("mjd") / F.col("span"))
    return (
        df.withColumn("span", F.explode(F.lit(_LAG_SPANS)))
        .where(is_applicable)
        .withColumn(
            "slot", F.explode(F.sequence(current_slot - slots_back, current_slot))
        )
    )


def _find_track_endpoints(points: DataFrame, max_arcsec_per_day: float) -> DataFrame:
    """Pair each detection with later same-night ones within the search radius and add `speed`."""

    def select_endpoint(df: DataFrame, suffix: int) -> DataFrame:
        renamed = (f"{name} AS {name}{suffix}" for name in ("det_id", "mjd"))
        return df.selectExpr(*_SLOT_KEY, "ra", "dec", *renamed)

    first = select_endpoint(
        _explode_time_slots(points.where("mjd < dawn"), "dawn - mjd", slots_back=0), 1
    )
    last = select_endpoint(
        _explode_time_slots(points.where("mjd > dusk"), "mjd - dusk", slots_back=1), 3
    )
    span = F.col("span")
    lag = F.col("mjd3") - F.col("mjd1")
    return (
        SpatialIndex(last, max_arcsec_per_day * span + 1, on=_SLOT_KEY, stored=True)
        .pairs(first)
        .where(
            (lag > F.when(span > _LAG_SPANS[-1], span / 2).otherwise(0)) & (lag <= span)
        )
        .withColumn("speed", F.try_divide("sep_arcsec", lag))
    )


def _interpolate_positions(endpoints: DataFrame, epochs: DataFrame) -> DataFrame:
    """Predict the position at each epoch between the endpoints, assuming constant velocity."""
    direction = interpolate_great_circle(
        position(),
        position("target_ra", "target_dec"),
        F.col("sep_arcsec"),
        F.expr("try_divide(mjd - mjd1, mjd3 - mjd1)"),
    )
    ra, dec = vector_to_position([F.col(axis) for axis in "xyz"])
    return (
        endpoints.join(broadcast_if_small(epochs), _SLOT_KEY)
        .where("mjd1 < mjd AND mjd < mjd3")
        .withColumns(dict(zip("xyz", direction)))
        .select(
            "det_id1", "det_id3", "speed", *_EPOCH_KEY, ra.alias("ra"), dec.alias("dec")
        )
    )
