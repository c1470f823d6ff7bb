"""Family light curves: all photometry of a match family as one row of aligned arrays."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skycurves.functions.measurements import PUBLIC_PROGRAM
from skycurves.functions.metrics import SPHERE
from skycurves.functions.sphere import vector_to_position, position, unit_vector
from skycurves.operators.families import assign_families
from skycurves.operators.positions import compute_mean_directions
from skycurves.scaling.arrays import collect_array_segments, collect_arrays_with_means
from skycurves.scaling.frames import materialize
from skycurves.scaling.groups import Groups
from skycurves.schemas import FAMILY_ARRAYS, FILTERS

ARRAYS = ["combined_matchids", *FAMILY_ARRAYS]

# Sort keys for the array entries. Sources and transients number their detections independently, so
# a curve that may contain both needs the match id to identify a detection uniquely.
BY_TIME = ("mjd", "det_id")
BY_TIME_AND_SOURCE = ("mjd", "combined_matchids", "det_id")


def join_light_curves(
    detections: DataFrame,
    pairs: DataFrame,
    order_by: Sequence[str] = BY_TIME,
    positions: DataFrame | None = None,
) -> DataFrame:
    """Collect the long-format detections of all members into one row per primary in `pairs`.

    If the source `positions` are provided, their `nrec` counts avoid an extra scan of `detections`.
    """
    family_detections, sizes = _family_rows(detections, pairs, positions)
    return collect_arrays_with_means(
        family_detections,
        "matchid",
        order_by,
        ARRAYS,
        ["ra", "dec"],
        "nobs_avail",
        sizes,
    )


def spherical_light_curves(accepted: DataFrame) -> DataFrame:
    """Build family light curves by spherical matching, each at the mean direction of its sources.

    Unlike the per-subzone crossmatch, this neither drops nor duplicates detections at cell
    boundaries, and does not split stars at the ra 0/360 wraparound or near a pole. A source with
    an undefined mean direction becomes a singleton family with a null position.
    """
    sources = materialize(compute_mean_directions(accepted))
    members = materialize(
        assign_families(sources.where("ra IS NOT NULL"), SPHERE)
    ).unionByName(sources.where("ra IS NULL").withColumn("family_id", F.col("matchid")))
    pairs = members.selectExpr("family_id AS id1", "matchid AS id2")
    ra, dec = vector_to_position(
        [F.sum(component) for component in unit_vector(position())]
    )
    centroids = members.groupBy(F.col("family_id").alias("matchid")).agg(
        ra.alias("ra"), dec.alias("dec")
    )
    curves = join_light_curves(accepted, pairs, positions=sources)
    return centroids.join(curves.drop("ra", "dec"), "matchid")


def join_light_curve_segments(
    detections: DataFrame,
    pairs: DataFrame,
    max_points: int,
    order_by: Sequence[str] = BY_TIME,
) -> DataFrame:
    """Build family light curves in rows of at most `max_points`, numbered from 0 in `segment`."""
    family_detections, sizes = _family_rows(detections, pairs)
    families = Groups.of(family_detections, ["matchid"], sizes)
    return collect_array_segments(
        families, order_by, ARRAYS, _curve_totals(), max_points
    )


def _family_rows(
    detections: DataFrame, pairs: DataFrame, positions: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the detections keyed by primary, and family sizes from pre-aggregated counts."""
    member_key = "combined_matchids"
    primaries = pairs.selectExpr(f"id2 AS {member_key}", "id1 AS matchid")
    points = detections.withColumnRenamed("matchid", member_key).select(
        "det_id", "ra", "dec", *ARRAYS
    )
    if positions is None:
        positions = detections.groupBy("matchid").agg(F.count("*").alias("nrec"))
    counts = positions.selectExpr(f"matchid AS {member_key}", "nrec").join(
        primaries, member_key
    )
    sizes = counts.groupBy("matchid").agg(F.sum("nrec").alias("count"))
    return points.join(primaries, member_key), sizes


def _curve_totals() -> dict[str, Column]:
    return {"ra": F.avg("ra"), "dec": F.avg("dec"), "nobs_avail": F.count("*")}


def is_public_and_good(point: Column) -> Column:
    """Return whether an entry is public, unflagged and has a non-null magnitude."""
    is_public = point["programid"] == PUBLIC_PROGRAM
    return is_public & (point["catflags"] == 0) & point["mag"].isNotNull()


def mask_light_curves(
    curves: DataFrame, predicate: Callable[[Column], Column] = is_public_and_good
) -> DataFrame:
    """Filter all arrays by `predicate`, preserving their alignment, and drop empty curves."""
    # Explode a one-element array so Spark does not re-evaluate the mask for the row filter.
    valid_points = F.explode(F.array(F.filter(F.arrays_zip(*ARRAYS), predicate)))
    masked = curves.select("matchid", "nobs_avail", valid_points.alias("points")).where(
        "size(points) > 0"
    )
    return masked.selectExpr(
        "matchid",
        "bigint(size(points)) AS nobs_avail",
        "nobs_avail - size(points) AS n_removed",
        *(f"points.{name} AS {name}" for name in ARRAYS),
    )


def drop_null_entries(curves: DataFrame) -> DataFrame:
    """Drop the nulls from every array, as older releases did. This breaks array alignment."""
    array_columns = (
        field.name for field in curves.schema if isinstance(field.dataType, ArrayType)
    )
    return curves.withColumns({name: F.array_compact(name) for name in array_columns})


def summarise_by_filter(curves: DataFrame) -> DataFrame:
    """Compute per-filter counts and mean magnitudes, and the g-r colour, for each row."""

    def build_mean_expr(array_column: str) -> str:
        sum_expr = f"aggregate(array_compact({array_column}), 0D, (total, each) -> total + each)"
        return f"try_divide({sum_expr}, size(array_compact({array_column})))"

    mags_by_filter = curves.selectExpr(
        "matchid",
        "nobs_avail",
        "bigint(size(array_distinct(combined_matchids))) AS n_sources",
        *(
            f"filter(mag, (each, place) -> filterid[place] = {filter_id}) AS mags_{band}"
            for filter_id, band in FILTERS.items()
        ),
    )
    return mags_by_filter.selectExpr(
        "matchid",
        "nobs_avail",
        "n_sources",
        *(f"bigint(size(mags_{band})) AS nobs_{band}" for band in FILTERS.values()),
        *(
            f"{build_mean_expr(f'mags_{band}')} AS mean_mag_{band}"
            for band in FILTERS.values()
        ),
    ).withColumn("color_gr", F.expr("mean_mag_g - mean_mag_r"))
