"""Combine and compare newly converted detections with those of an earlier release."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycurves.functions import ids
from skycurves.functions.sphere import has_valid_position
from skycurves.operators.conversion import (
    deduplicate_detections,
    to_long,
    nullify_non_finite,
)
from skycurves.operators.zoning import drop_zone_copies
from skycurves.schemas import FILTERS

# Values of the `origin` column. Ties between them are broken in alphabetical order.
CURRENT = "current"
RELEASE = "release"

# How many releases a row has been carried into. Present in releases built on a stored release.
TIMES_CARRIED = "times_carried"

# Columns of either input that are excluded from the detection table.
DROPPED_COLUMNS = (
    "origin out_path zone dup psfmag psfmagerr relphotflags sid snr x y z".split()
)

LONG_COLUMNS = (
    "det_id matchid expid filterid ra dec mjd mag magerr psfmag psfmagerr psfflux psffluxerr "
    "xpos ypos chi sharp catflags programid rcid fieldid"
).split()


class SchemaMismatchError(ValueError):
    """Raised when the inputs to a union have different column names or types."""


def strict_union(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two DataFrames by column name, raising if any column name or type differs."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    mismatches = [
        f"{name}: {left_types.get(name, 'missing')} against {right_types.get(name, 'missing')}"
        for name in sorted(left_types.keys() | right_types.keys())
        if left_types.get(name) != right_types.get(name)
    ]
    if mismatches:
        raise SchemaMismatchError("the tables differ in " + "; ".join(mismatches))
    return left.unionByName(right)


def union_releases(converted: DataFrame, release: DataFrame) -> DataFrame:
    """Union converted detections and the release's home-zone rows, in wide layout with `origin`.

    A release that already has an `origin` column may contain a detection once per origin. Both rows
    get the same origin here, so `TIMES_CARRIED` is added to identify the newer measurement.
    """
    if "origin" in release.columns:
        inferred_count = (F.col("origin") != CURRENT).cast("int")
        carry_count = (
            F.col(TIMES_CARRIED) if TIMES_CARRIED in release.columns else inferred_count
        )
        converted = converted.withColumn(TIMES_CARRIED, F.lit(0))
        release = release.withColumn(TIMES_CARRIED, carry_count + 1)
    previous = drop_zone_copies(release).where(has_valid_position())
    current, previous = (
        df.drop(*DROPPED_COLUMNS).select(F.lit(origin).alias("origin"), "*")
        for origin, df in ((CURRENT, converted), (RELEASE, previous))
    )
    return strict_union(current, nullify_non_finite(previous))


def release_to_long(release: DataFrame) -> DataFrame:
    """Convert a release's detections to the long layout and deduplicate, leaving values unchanged."""
    home_rows = drop_zone_copies(release).where(F.col("filterid").isin(*FILTERS))
    return deduplicate_detections(to_long(home_rows).selectExpr(*LONG_COLUMNS))


def compare_releases(detections: DataFrame) -> DataFrame:
    """Count the added, removed, unchanged and changed detections of each source."""

    def get_value(origin: str, name: str) -> Column:
        return F.expr(f"max(if(origin = '{origin}', {name}, NULL))")

    value_columns = [
        "ra",
        "dec",
        *(f"mag_{filter_name}" for filter_name in FILTERS.values()),
    ]
    equality_checks = (
        get_value(CURRENT, name).eqNullSafe(get_value(RELEASE, name))
        for name in value_columns
    )
    per_detection = detections.groupBy("matchid", "det_id").agg(
        F.bool_or(F.col("origin") == CURRENT).alias("now"),
        F.bool_or(F.col("origin") == RELEASE).alias("before"),
        F.least(*equality_checks).alias("same"),
    )
    in_current = F.col("now")
    in_release = F.col("before")
    is_unchanged = F.col("same")
    presence = (
        F.when(~F.bool_or(in_release), CURRENT)
        .when(~F.bool_or(in_current), RELEASE)
        .otherwise("both")
    )
    return per_detection.groupBy("matchid").agg(
        presence.alias("presence"),
        F.count_if(~in_release).alias("n_only_current"),
        F.count_if(~in_current).alias("n_only_release"),
        F.count_if(in_current & in_release & is_unchanged).alias("n_same"),
        F.count_if(in_current & in_release & ~is_unchanged).alias("n_changed"),
    )


def decode_match_ids(detections: DataFrame) -> DataFrame:
    """Decode each distinct match id and flag whether its parts are consistent with its row."""
    id_parts = {
        name: ids.extract_id_part(F.col("matchid"), name) for name in ids.ID_PARTS
    }
    id_parts["ccd"], id_parts["quadrant"] = ids.ccd_and_quadrant(id_parts["channel"])
    is_consistent = (
        id_parts["type"].isin(ids.TRANSIENT_TYPE, ids.SOURCE_TYPE)
        & (id_parts["channel"] < ids.CCDS * ids.QUADRANTS)
        & (id_parts["filter"] == F.col("filterid"))
        & (id_parts["local"] == F.col("localmatchid"))
    )
    output_parts = ("type", "field", "channel", "ccd", "quadrant", "filter", "local")
    return (
        detections.select("matchid", "localmatchid", "filterid")
        .distinct()
        .withColumns({f"id_{name}": id_parts[name] for name in output_parts})
        .withColumn("consistent", is_consistent.eqNullSafe(True))
    )
