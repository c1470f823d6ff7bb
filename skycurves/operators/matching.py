"""Crossmatches of detections, sources and star lists with catalogs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.functions.sphere import has_valid_position, offsets_arcsec, position
from skycurves.operators.releases import TIMES_CARRIED
from skycurves.operators.zoning import drop_zone_copies
from skycurves.scaling.frames import top_n_per_key, materialize, suffix_columns
from skycurves.scaling.groups import Groups
from skycurves.spatial.grid import JoinGrid
from skycurves.spatial.neighbours import SpatialIndex

CATALOG_RADIUS_ARCSEC = 2.0

# Mean positions of the same detections can differ by floating-point rounding, so separations
# within this tolerance are treated as ties.
TIE_TOLERANCE_ARCSEC = 1e-6

OBJECT_KEY = ("objid",)
DETECTION_KEY = ["det_id", "origin"]
MATCH_COLUMNS = (
    "origin det_id objid expid filterid mjd sep_arcsec east_arcsec north_arcsec".split()
)


def catalog_objects(catalog: DataFrame) -> DataFrame:
    """Deduplicate a zoned catalog by `objid`, dropping invalid positions and the zone columns."""
    valid_objects = drop_zone_copies(catalog).where(has_valid_position())
    return valid_objects.drop("zone", "dup").dropDuplicates(["objid"])


def match_all(
    detections: DataFrame,
    objects: DataFrame,
    radius_arcsec: float = CATALOG_RADIUS_ARCSEC,
) -> DataFrame:
    """Match each detection row to every object within the radius and add its offset from each."""
    return _with_offsets(SpatialIndex(objects, radius_arcsec).pairs(detections))


def match_nearest(
    detections: DataFrame,
    objects: DataFrame,
    radius_arcsec: float = CATALOG_RADIUS_ARCSEC,
    how: str = "left",
) -> DataFrame:
    """Return one row per detection with its nearest object; `how="inner"` drops unmatched ones."""
    index = SpatialIndex(objects, radius_arcsec)
    return _with_offsets(
        index.nearest(detections, _detection_key_columns(detections), "objid", how=how)
    )


def select_best_per_exposure(
    matches: DataFrame, *tie_breakers: str, keys: Sequence[str] = OBJECT_KEY
) -> DataFrame:
    """Select the closest detection per exposure for each object, as identified by `keys`.

    Ties are broken by preferring current data over an earlier release, then the smallest `det_id`,
    then that detection's newest carried-forward measurement.
    """
    order_by = ["sep_arcsec", *_tie_breaker_columns(matches), *tie_breakers]
    return top_n_per_key(matches, [*keys, "expid"], order_by)


def match_best(
    detections: DataFrame, object_index: SpatialIndex, keys: Sequence[str] = OBJECT_KEY
) -> DataFrame:
    """Compute `select_best_per_exposure` of all matches without enumerating pairs in dense cells."""
    candidates = object_index.contenders(
        detections, OBJECT_KEY, "expid", _tie_breaker_columns(detections)
    )
    return _with_offsets(select_best_per_exposure(candidates, keys=keys))


def _detection_key_columns(df: DataFrame) -> list[str]:
    return [name for name in DETECTION_KEY if name in df.columns]


def _tie_breaker_columns(df: DataFrame) -> list[str]:
    return [
        name for name in (*reversed(DETECTION_KEY), TIMES_CARRIED) if name in df.columns
    ]


def _with_offsets(pairs: DataFrame) -> DataFrame:
    east, north = offsets_arcsec(position(), position("target_ra", "target_dec"))
    return pairs.withColumns({"east_arcsec": east, "north_arcsec": north})


def match_stars(
    stars: DataFrame, curves: DataFrame, radius_arcsec: float = CATALOG_RADIUS_ARCSEC
) -> DataFrame:
    """Join each listed star to its nearest light curve's id and counts, dropping unmatched stars.

    The star list is much smaller than `curves`, so curves are pre-filtered to those near a star.
    """
    stars = stars.where(has_valid_position())
    objects = curves.select("objid", "ra", "dec", "nobs_g", "nobs_r", "nobs_i")
    index = SpatialIndex(
        JoinGrid(radius_arcsec).near_any(objects, stars), radius_arcsec
    )
    return index.nearest(stars, ["star_id"], "objid", TIE_TOLERANCE_ARCSEC).drop(
        "target_ra", "target_dec"
    )


def flag_listed(
    df: DataFrame,
    key: str,
    reference_list: DataFrame,
    flag_column: str,
    radius_arcsec: float = CATALOG_RADIUS_ARCSEC,
) -> DataFrame:
    """Add a boolean column marking rows within the radius of a valid `reference_list` position."""
    positions = reference_list.where(has_valid_position()).select(
        "ra", "dec", F.lit(True).alias(flag_column)
    )
    nearest = SpatialIndex(positions, radius_arcsec).nearest(
        df, [key], flag_column, how="left"
    )
    return nearest.select(
        *df.columns, F.col(flag_column).isNotNull().alias(flag_column)
    )


def transient_counterparts(
    transients: DataFrame,
    sources: DataFrame,
    on_source_arcsec: float = 1.5,
    near_source_arcsec: float = 5.0,
) -> DataFrame:
    """Match each transient to its nearest persistent source and classify it by separation."""
    index = SpatialIndex(
        sources.selectExpr("matchid AS source_id", "ra", "dec"), near_source_arcsec
    )
    nearest = index.nearest(
        transients.selectExpr("matchid AS transient_id", "nrec", "ra", "dec"),
        ["transient_id"],
        "source_id",
        TIE_TOLERANCE_ARCSEC,
        how="left",
    )
    relation = (
        F.when(F.col("sep_arcsec") < on_source_arcsec, "on_source")
        .when(F.col("sep_arcsec").isNotNull(), "near_source")
        .otherwise("isolated")
    )
    return nearest.select(
        "transient_id", "nrec", "source_id", "sep_arcsec", relation.alias("relation")
    )


def mutual_best_matches(
    members: DataFrame, objects: DataFrame, radius_arcsec: float = CATALOG_RADIUS_ARCSEC
) -> DataFrame:
    """Return the mutual nearest-neighbour pairs of family mean positions and catalog objects."""
    families = members.groupBy("family_id").agg(
        F.avg("ra").alias("ra"), F.avg("dec").alias("dec")
    )
    indexes = {
        "family_id": SpatialIndex(families, radius_arcsec),
        "objid": SpatialIndex(objects.select("objid", "ra", "dec"), radius_arcsec),
    }

    def find_nearest(probe_key: str, target_key: str, count_column: str) -> DataFrame:
        probes = indexes[probe_key].rows
        index = indexes[target_key]
        counts = index.tallies(probes, lowest=[target_key]).groupBy(probe_key)
        nearest = index.nearest(probes, [probe_key], target_key).select(
            probe_key, target_key, "sep_arcsec"
        )
        return nearest.join(
            counts.agg(F.sum("n_targets").alias(count_column)), probe_key
        )

    nearest_families = find_nearest("objid", "family_id", "n_families_near").drop(
        "sep_arcsec"
    )
    return find_nearest("family_id", "objid", "n_objects_near").join(
        nearest_families, ["family_id", "objid"]
    )


def find_blended_objects(best_matches: DataFrame) -> DataFrame:
    """Find object pairs that share detections and compute the Jaccard overlap of their curves.

    Detections are pre-aggregated by their set of matched objects, so each pair is generated once
    per set rather than once per detection.
    """
    object_ids = F.sort_array(F.collect_list("objid")).alias("choosers")
    object_sets = materialize(
        best_matches.groupBy(*DETECTION_KEY).agg(object_ids).groupBy("choosers").count()
    )
    members = object_sets.withColumn("objid", F.explode("choosers"))
    sizes = members.groupBy("objid").agg(F.sum("count").alias("n"))
    return (
        members.selectExpr("objid AS objid_a", "explode(choosers) AS objid_b", "count")
        .where("objid_a < objid_b")
        .groupBy("objid_a", "objid_b")
        .agg(F.sum("count").alias("n_shared"))
        .join(suffix_columns(sizes, "_a"), "objid_a")
        .join(suffix_columns(sizes, "_b"), "objid_b")
        .select("objid_a", "objid_b", "n_shared", "n_a", "n_b")
        .withColumn("overlap", F.expr("n_shared / (n_a + n_b - n_shared)"))
    )


def cone_search(
    stars: DataFrame, sources: DataFrame, radius_arcsec: float
) -> DataFrame:
    """Return all sources within the radius of each listed star, ranked by separation."""
    centres = stars.where(has_valid_position()).select("star_id", "ra", "dec")
    columns = ["star_id", "matchid", "filterid", "nrec", "sep_arcsec"]
    matches = materialize(
        SpatialIndex(centres, radius_arcsec).pairs(sources).select(*columns)
    )
    ranked = Groups.of(matches, ["star_id"]).apply(
        lambda grouped: grouped.with_rank("sep_rank", ["sep_arcsec", "matchid"]).rows
    )
    return ranked.select(*columns, F.col("sep_rank").cast("int"))


def match_radius_curve(
    sources: DataFrame,
    objects: DataFrame,
    n_steps: int = 20,
    step_arcsec: float = 0.25,
    shift_degrees: float = 1 / 60,
    max_dec: float = 89.9,
) -> DataFrame:
    """Count the matched, ambiguous and chance-matched sources at increasing match radii.

    Chance matches are estimated by shifting positions north, so sources above `max_dec` are
    excluded. A single two-nearest-neighbour search at the largest radius covers all smaller radii.
    """
    sources = materialize(
        sources.where(F.col("dec") <= max_dec).select("matchid", "ra", "dec")
    )
    probes = sources.withColumn("shifted", F.explode(F.lit([False, True]))).withColumn(
        "dec",
        F.when(F.col("shifted"), F.col("dec") + shift_degrees).otherwise(F.col("dec")),
    )
    index = SpatialIndex(objects.select("objid", "ra", "dec"), n_steps * step_arcsec)
    nearest = index.nearest_few(probes, ["matchid", "shifted"], "objid", 2)
    first_step = (F.floor(F.col("sep_arcsec") / step_arcsec) + 1).cast("int")
    count_conditions = {
        "n_matched": "NOT shifted AND rank = 1",
        "n_ambiguous": "NOT shifted AND rank = 2",
        "n_chance": "shifted AND rank = 1",
    }
    cumulative = (
        nearest.groupBy(F.least(first_step, F.lit(n_steps)).alias("first_step"))
        .agg(
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .withColumn("radius_step", F.explode(F.sequence("first_step", F.lit(n_steps))))
        .groupBy("radius_step")
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
    )
    radii = sources.sparkSession.range(1, n_steps + 1).select(
        F.col("id").cast("int").alias("radius_step"),
        (F.col("id") * step_arcsec).alias("radius_arcsec"),
        F.lit(sources.count()).cast("long").alias("n_sources"),
    )
    return radii.join(cumulative, "radius_step", "left").fillna(
        0, list(count_conditions)
    )
