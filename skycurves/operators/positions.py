"""Aggregate detections into one mean position per source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.functions import sphere, zones
from skycurves.scaling.frames import broadcast_if_small, materialize
from skycurves.spatial import boxes

# Up to this extent, arcs and their chords differ by less than a millionth of an arcsec.
COMPACT_ARCSEC = 60

# Below this length, the direction of a sum of unit vectors is treated as undefined.
MIN_RESULTANT = 1e-6

_AXES = ["x", "y", "z"]


def mean_positions(accepted: DataFrame) -> DataFrame:
    """Compute the arithmetic mean ra and dec per source, with the corresponding zone and subzone.

    This ignores ra wraparound: a source detected on both sides of 0/360 gets a mean far from
    either. `compute_spherical_positions` handles that case correctly.
    """
    means = accepted.groupBy("matchid", "file_id", "fieldid", "filterid").agg(
        F.avg("ra").alias("ra"), F.avg("dec").alias("dec"), F.count("*").alias("nrec")
    )
    ra, dec = sphere.position()
    return means.withColumns(
        {"zone": zones.compute_zone(dec), "subzone": zones.compute_subzone(ra, dec)}
    )


def compute_mean_directions(accepted: DataFrame) -> DataFrame:
    """Return each source's `nrec` and the direction of its summed unit vectors (null if undefined)."""
    return _aggregate_vector_moments(accepted).select("matchid", "ra", "dec", "nrec")


def compute_spherical_positions(accepted: DataFrame) -> DataFrame:
    """Compute the direction of each source's summed unit vectors and the rms scatter around it.

    The variances of the vector components give the rms chord in the same pass as the mean. Only
    sources too wide for chords to approximate angles need a second pass over their detections.
    """
    sources = materialize(_aggregate_vector_moments(accepted).where("ra IS NOT NULL"))
    output_columns = ["matchid", "ra", "dec", "nrec", "scatter_arcsec"]
    wide_sources = sources.where("NOT compact")
    n_wide = wide_sources.count()
    if not n_wide:
        return sources.select(*output_columns)
    separation = sphere.separation_arcsec(
        sphere.position("seen_ra", "seen_dec"), sphere.position()
    )
    wide_positions = (
        accepted.selectExpr("matchid", "ra AS seen_ra", "dec AS seen_dec")
        .join(broadcast_if_small(wide_sources, n_wide), "matchid")
        .groupBy("matchid", "ra", "dec", "nrec")
        .agg(F.sqrt(F.avg(F.pow(separation, 2))).alias("scatter_arcsec"))
    )
    return sources.where("compact").select(*output_columns).unionByName(wide_positions)


def _aggregate_vector_moments(accepted: DataFrame) -> DataFrame:
    vectors = accepted.withColumns(
        dict(zip(_AXES, sphere.unit_vector(sphere.position())))
    )
    moments = vectors.groupBy("matchid").agg(
        F.count("*").alias("nrec"),
        *(F.avg(axis).alias(axis) for axis in _AXES),
        *boxes.extent_aggregates(_AXES),
        F.expr("var_pop(x) + var_pop(y) + var_pop(z) AS variance"),
        F.expr("min(ra) < max(ra) OR min(dec) < max(dec) AS scattered"),
    )
    mean_vector = [F.col(axis) for axis in _AXES]
    length = F.sqrt(boxes.squared_length(mean_vector))
    ra, dec = sphere.vector_to_position(mean_vector)
    rms_chord = F.sqrt(2 * F.col("variance") / (1 + length))
    diagonal = F.sqrt(
        boxes.max_squared_distance(boxes.get_extent(_AXES), boxes.get_extent(_AXES))
    )
    has_direction = length * F.col("nrec") >= MIN_RESULTANT
    return moments.select(
        "matchid",
        F.when(has_direction, ra).alias("ra"),
        F.when(has_direction, dec).alias("dec"),
        "nrec",
        F.when(F.col("scattered"), rms_chord * sphere.ARCSEC_PER_RADIAN).alias(
            "scatter_arcsec"
        ),
        (diagonal * sphere.ARCSEC_PER_RADIAN <= COMPACT_ARCSEC).alias("compact"),
    )
