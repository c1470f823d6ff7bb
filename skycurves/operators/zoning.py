"""Assign rows to zones, replicate them across zone edges and audit zoned tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.functions import zones
from skycurves.functions.sphere import has_valid_position
from skycurves.scaling.frames import top_n_per_key, materialize


def with_zone_copies(
    df: DataFrame, margin_arcsec: float = zones.ZONE_MARGIN_ARCSEC
) -> DataFrame:
    """Assign each row its `zone` with `dup` 0, and add a copy with `dup` 1 across a nearby zone edge.

    Existing `zone` and `dup` columns are replaced.
    """
    dec = F.col("dec")
    target_zones = F.array_distinct(
        F.array(zones.compute_zone(dec), zones.compute_alt_zone(dec, margin_arcsec))
    )
    df = df.drop("zone", "dup")
    copies = df.select("*", F.posexplode(target_zones).alias("_copy", "zone"))
    return copies.withColumn("dup", F.col("_copy")).drop("_copy")


def drop_zone_copies(df: DataFrame) -> DataFrame:
    """Drop edge copies, keeping only rows in their home zone."""
    return df.where("dup = 0")


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per id: the home-zone row, unless only the edge copy has a valid position."""
    priority_order = [
        has_valid_position().eqNullSafe(True).desc(),
        F.col("dup").asc_nulls_last(),
    ]
    return top_n_per_key(df, [id_column], priority_order)


def with_subzone_copies(
    positions: DataFrame,
    zone_margin_arcsec: float = zones.ZONE_MARGIN_ARCSEC,
    subzone_margin_arcsec: float = zones.SUBZONE_MARGIN_ARCSEC,
) -> DataFrame:
    """Return a row for each subzone a position lies in or near: one, two or, at a corner, four."""
    ra, zone = F.col("ra"), F.col("zone")
    alt_columns = {
        "alt_zone": zones.compute_alt_zone(F.col("dec"), zone_margin_arcsec),
        "alt_subzone": zones.compute_alt_subzone_in_zone(
            zone, ra, subzone_margin_arcsec
        ),
    }
    subzones = F.array_distinct(
        F.array(zones.compute_subzone_in_zone(zone, ra), "alt_subzone")
    )
    unzoned = positions.drop("zone", "subzone")
    return (
        with_zone_copies(unzoned, zone_margin_arcsec)
        .withColumns(alt_columns)
        .select(
            *unzoned.columns,
            "zone",
            "alt_zone",
            F.explode(subzones).alias("subzone"),
            "alt_subzone",
        )
    )


def audit_zone_copies(df: DataFrame, id_column: str) -> DataFrame:
    """Return one row per id and failed zone check, with the stored and expected zones."""
    is_home = F.col("dup") == 0
    is_copy = F.col("dup") == 1
    # Rows with the same id and dup are identical, so max() just selects their shared value.
    objects = df.groupBy(id_column).agg(
        F.bool_or(is_home).alias("has_home"),
        F.bool_or(is_copy).alias("has_copy"),
        *(
            F.max(F.when(is_home, F.col(name))).alias(name)
            for name in ("ra", "dec", "zone")
        ),
        F.max(F.when(is_copy, F.col("zone"))).alias("copy_zone"),
    )
    is_valid = has_valid_position().eqNullSafe(True)
    expected_home = zones.compute_zone(F.col("dec"))
    expected_copy = F.nullif(zones.compute_alt_zone(F.col("dec")), expected_home)
    zone = F.col("zone")
    copy_zone = F.col("copy_zone")
    null_zone = F.lit(None).cast("long")
    has_home = F.col("has_home")
    has_copy = F.col("has_copy")
    checks = [
        ("no_home_row", ~has_home, null_zone, null_zone),
        ("bad_position", has_home & ~is_valid, null_zone, null_zone),
        ("wrong_zone", is_valid & ~zone.eqNullSafe(expected_home), zone, expected_home),
        (
            "missing_copy",
            is_valid & ~has_copy & expected_copy.isNotNull(),
            null_zone,
            expected_copy,
        ),
        (
            "wrong_copy",
            is_valid & has_copy & ~copy_zone.eqNullSafe(expected_copy),
            copy_zone,
            expected_copy,
        ),
    ]
    violations = (
        F.when(
            condition,
            F.struct(
                F.lit(name).alias("problem"),
                stored.alias("stored_zone"),
                expected.alias("due_zone"),
            ),
        )
        for name, condition, stored, expected in checks
    )
    return objects.select(id_column, F.inline(F.array_compact(F.array(*violations))))


def compute_band_loads(zoned: DataFrame) -> DataFrame:
    """Compute row counts and the busiest zone per band, including empty bands between occupied ones."""
    per_zone = zoned.groupBy("zone").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("dup") == 0).alias("n_home_rows")
    )
    per_band = materialize(
        per_zone.groupBy(zones.compute_band(F.col("zone")).alias("band_start")).agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_home_rows").alias("n_home_rows"),
            F.min("zone").alias("min_zone"),
            F.max("zone").alias("max_zone"),
            F.max_by("zone", F.struct("n_rows", -F.col("zone"))).alias("busiest_zone"),
            F.max("n_rows").alias("busiest_rows"),
        )
    )
    band_starts = F.sequence(
        F.min("band_start"), F.max("band_start"), F.lit(zones.ZONES_PER_BAND)
    )
    return (
        per_band.agg(band_starts.alias("bands"))
        .select(F.explode("bands").alias("band_start"))
        .withColumn("band_end", F.col("band_start") + zones.ZONES_PER_BAND)
        .join(per_band, "band_start", "left")
        .fillna(0, ["n_rows", "n_home_rows", "busiest_rows"])
    )
