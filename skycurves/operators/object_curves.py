"""Object light curves: the detections matched to a catalog object, as arrays per filter.

A curve is first *packed* into one array of structs, which also records each detection's provenance
and match distance. That form can be merged with later deliveries. *Unpacking* projects the
published arrays from it, row by row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycurves.functions.measurements import is_good_measurement
from skycurves.functions.zones import compute_band, compute_zone
from skycurves.operators.matching import (
    CATALOG_RADIUS_ARCSEC,
    OBJECT_KEY,
    select_best_per_exposure,
    match_best,
)
from skycurves.scaling.arrays import collect_sorted_points
from skycurves.scaling.frames import top_n_per_key, materialize
from skycurves.schemas import (
    CATALOG_MAGNITUDES,
    CURVE_POINT,
    FILTERS,
    OBJECT_ARRAYS,
    OBJECT_CURVES,
)
from skycurves.spatial.neighbours import SpatialIndex
from skycurves.spatial.tiles import summarise_pairs

# Maps each published array to its source field in the point struct.
_ARRAY_FIELDS = {
    name: "filter_expid" if name == "expid" else name for name in OBJECT_ARRAYS
}

_OBJECT_COLUMNS = ["zone", *CATALOG_MAGNITUDES]

# The point fields required by the full set of published arrays, and by `good_points`.
PUBLISHED_FIELDS = ("filterid", "ra", "dec", *_ARRAY_FIELDS.values())
PHOTOMETRY_FIELDS = (
    "filterid",
    "filter_expid",
    "mjd",
    "mag",
    "magerr",
    "fieldid",
    "catflags",
)


def build_object_light_curves(
    best_matches: DataFrame, fields: Sequence[str] = PUBLISHED_FIELDS
) -> DataFrame:
    """Build one row per object from its best match in each exposure, with arrays sorted by exposure.

    Spark cannot prune fields inside collected structs, so callers that need only some of the
    arrays should pass just those `fields`.
    """
    return unpack_curves(_packed(_with_catalog_zone(best_matches), OBJECT_KEY, fields))


def match_into_curves(
    detections: DataFrame,
    objects: DataFrame,
    fields: Sequence[str],
    radius_arcsec: float = CATALOG_RADIUS_ARCSEC,
    stored: bool = False,
    by_region: bool = False,
) -> DataFrame:
    """Match long-layout detections to objects and pack them into curves in a single shuffle.

    Set `stored` if the objects are read directly from a stored table and need no checkpoint.
    `by_region` leaves the curves partitioned by declination, as in `summarise_pairs`.
    """

    def match_and_pack(targets: SpatialIndex, probes: DataFrame) -> DataFrame:
        grid_keys = targets.grid.on
        keys = [*OBJECT_KEY, *grid_keys]
        return _packed(
            _with_catalog_zone(match_best(probes, targets, keys)), keys, fields
        ).drop(*grid_keys)

    return summarise_pairs(
        detections, objects, radius_arcsec, match_and_pack, stored, by_region
    )


def _with_catalog_zone(matches: DataFrame) -> DataFrame:
    """Set `zone` from the object's catalog position."""
    return matches.withColumn("zone", compute_zone(F.col("target_dec")))


def _packed(
    points: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    **extra_aggregates: str,
) -> DataFrame:
    # Summary columns are aggregated separately, so queries that read no array never build one.
    summary_exprs = {
        **{name: f"max({name})" for name in _OBJECT_COLUMNS},
        **{name: f"avg({name})" for name in ("ra", "dec")},
        **{f"{name}_stddev": f"stddev_samp({name})" for name in ("ra", "dec")},
        **{
            f"mean_mag_{f}": f"avg(if(filterid = {n}, mag, NULL))"
            for n, f in FILTERS.items()
        },
        **{f"nobs_{f}": f"count_if(filterid = {n})" for n, f in FILTERS.items()},
        **extra_aggregates,
    }
    return points.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in summary_exprs.items()),
        collect_sorted_points(["expid"], fields).alias("points"),
    )


def unpack_curves(packed: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the published columns available from the packed fields, followed by `extra_columns`."""
    fields = packed.schema["points"].dataType.elementType.names
    points_by_filter = {
        f"points_{filter_name}": F.expr(
            f"filter(points, point -> point.filterid = {filter_id})"
        )
        for filter_id, filter_name in FILTERS.items()
    }
    array_paths = {
        "ra_detections": ("points", "ra"),
        "dec_detections": ("points", "dec"),
    } | {
        f"{name}_{filter_name}": (f"points_{filter_name}", field)
        for filter_name in FILTERS.values()
        for name, field in _ARRAY_FIELDS.items()
    }
    columns = (
        f"{'.'.join(array_paths[name])} AS {name}" if name in array_paths else name
        for name in OBJECT_CURVES.names
        if name not in array_paths or array_paths[name][1] in fields
    )
    expanded = packed.withColumns(
        {**points_by_filter, "band_start": compute_band(F.col("zone"))}
    )
    return expanded.selectExpr(*columns, *extra_columns)


def merge_curves(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming packed curves with stored ones, returning only new or changed curves.

    `stored` must include the existing curve of every incoming object that has one. A stored
    detection takes precedence over an incoming duplicate, so the merge is idempotent.
    """
    combined = stored.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True))
    )
    # Each object has at most two rows here, so its curves can be co-located before exploding.
    points = combined.repartition("objid").select(
        "objid", *_OBJECT_COLUMNS, "is_new", F.inline("points")
    )
    best_points = select_best_per_exposure(points, "is_new")
    merged = _packed(
        best_points, OBJECT_KEY, CURVE_POINT.names, changed="bool_or(is_new)"
    )
    return merged.where("changed").drop("changed")


def drop_exposures(packed: DataFrame, exposures: DataFrame) -> DataFrame:
    """Remove points whose `expid` is in `exposures`. Curves left empty have null `points`."""
    points = packed.repartition("objid").select(
        "objid", *_OBJECT_COLUMNS, F.inline("points")
    )
    repacked = _packed(
        points.join(exposures, "expid", "left_anti"), OBJECT_KEY, CURVE_POINT.names
    )
    return packed.select("objid", "zone").join(repacked.drop("zone"), "objid", "left")


def good_points(curves: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per usable measurement, with its index in its filter's arrays."""
    return (
        _explode_by_filter(
            curves,
            ["expid", "mjd", "mag", "magerr", "fieldid", "catflags"],
            *extra_columns,
        )
        .selectExpr(
            "objid",
            *extra_columns,
            "filterid",
            "posexplode(points) AS (point_index, point)",
        )
        .where(_is_usable(F.col("point")))
        .select("objid", *extra_columns, "filterid", "point_index", "point.*")
        .withColumns({name: F.col(name).cast("double") for name in ("mag", "magerr")})
        .drop("catflags")
    )


def extract_good_arrays(curves: DataFrame) -> DataFrame:
    """Return `mjd`, `mag` and `magerr` arrays of usable measurements per object and filter."""
    return (
        _explode_by_filter(curves, ["mjd", "mag", "magerr", "catflags"])
        .withColumn("points", F.filter("points", _is_usable))
        .select("objid", "filterid", "points.mjd", "points.mag", "points.magerr")
    )


def _explode_by_filter(
    curves: DataFrame, fields: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Unpivot to one row per object and filter, with that filter's arrays zipped into `points`."""
    stack_args = ", ".join(
        f"{filter_id}, " + ", ".join(f"{name}_{filter_name}" for name in fields)
        for filter_id, filter_name in FILTERS.items()
    )
    field_names = ", ".join(fields)
    return curves.selectExpr(
        "objid",
        *extra_columns,
        f"stack({len(FILTERS)}, {stack_args}) AS (filterid, {field_names})",
    ).selectExpr(
        "objid", *extra_columns, "filterid", f"arrays_zip({field_names}) AS points"
    )


def _is_usable(point: Column) -> Column:
    return is_good_measurement(point) & point["mjd"].isNotNull()


def sample_by_band(curves: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Draw a stratified uniform sample of `sample_size` curves per band, with sampling weights.

    Rows with the smallest seeded id hashes are selected, so the sample is independent of row order.
    """
    curves = materialize(curves)
    band_counts = curves.groupBy("band_start").agg(F.count("*").alias("n_in_band"))
    id_hash = F.xxhash64(F.lit(seed).cast("long"), "objid")
    weight = F.col("n_in_band") / F.least("n_in_band", F.lit(sample_size))
    sampled = top_n_per_key(curves, ["band_start"], [id_hash, "objid"], sample_size)
    return sampled.join(band_counts, "band_start").withColumn("sample_weight", weight)
