"""Summary counts and estimates for a delivery or a release.

All reports are plain aggregations that Spark partially aggregates before the shuffle. Distinct
counts shuffle by the counted value as well as the group key, so a large file or field does not
cause skew.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.functions.ids import extract_id_part
from skycurves.functions.measurements import is_catalog_magnitude
from skycurves.functions.sphere import position
from skycurves.functions.zones import compute_band, compute_subzone, compute_zone
from skycurves.operators.conversion import (
    deduplicate_detections,
    has_usable_header,
    header_channel,
)
from skycurves.operators.releases import CURRENT, RELEASE
from skycurves.scaling.frames import materialize, union_all

FLAG_BITS = 16

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%.
SKETCH_BITS = 14

# Approximate quantiles have a relative rank error of at most 1/1000.
QUANTILE_ACCURACY = 1000


def audit_matchfiles(raw: DataFrame, matchfiles: DataFrame) -> DataFrame:
    """Report each file's header status and row statistics, even if its header or rows are missing."""
    status = (
        F.when(~has_usable_header(), "unusable")
        .when(F.col("rcid").eqNullSafe(header_channel()), "ok")
        .otherwise("channel_mismatch")
    )
    counts = {
        "n_rows": F.count("*"),
        "n_detections": F.count_distinct("det_id"),
        "n_sources": F.count_distinct("matchid"),
        "n_exposures": F.count_distinct("expid"),
    }
    file_stats = raw.groupBy("file_id").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.min("mjd").alias("first_mjd"),
        F.max("mjd").alias("last_mjd"),
    )
    return (
        matchfiles.select("file_id", status.alias("header_status"))
        .join(file_stats, "file_id", "full")
        .fillna({"header_status": "missing", **dict.fromkeys(counts, 0)})
    )


def reconcile_ingest_counts(
    matchfiles: DataFrame,
    raw: DataFrame,
    rejected: DataFrame,
    converted: DataFrame,
    curves: DataFrame,
) -> DataFrame:
    """Reconcile each match file's row counts across the stored stages of an ingest.

    A file is `balanced` if every raw row was either rejected or converted, and the light curves
    contain as many of its detections as were converted.
    """

    def count_by_file_id(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy("file_id").agg(F.count("*").alias(count_column))

    def count_via_match_id(df: DataFrame, count_column: str) -> DataFrame:
        id_parts = (
            extract_id_part(F.col("matchid"), part).alias(part) for part in join_keys
        )
        counts = df.groupBy(*id_parts).agg(F.count("*").alias(count_column))
        return counts.join(usable_files, list(join_keys)).select(
            "file_id", count_column
        )

    join_keys = {
        "field": F.col("fieldid"),
        "channel": header_channel(),
        "filter": F.col("filterid"),
    }
    usable_files = matchfiles.where(has_usable_header()).withColumns(join_keys)
    curve_match_ids = curves.select(F.explode("combined_matchids").alias("matchid"))
    return (
        count_by_file_id(raw, "n_raw")
        .join(count_by_file_id(rejected, "n_rejected"), "file_id", "full")
        .join(count_via_match_id(converted, "n_converted"), "file_id", "full")
        .join(count_via_match_id(curve_match_ids, "n_in_curves"), "file_id", "full")
        .fillna(0)
        .withColumn(
            "balanced",
            F.expr("n_raw = n_rejected + n_converted AND n_converted = n_in_curves"),
        )
    )


def count_flag_bits(accepted: DataFrame) -> DataFrame:
    """Count, per readout channel, how often each flag bit is set and how often it is the only one."""
    channel = extract_id_part(F.col("matchid"), "channel").alias("channel")
    detections = deduplicate_detections(accepted.select("det_id", channel, "catflags"))
    return (
        detections.groupBy("channel", "catflags")
        .agg(F.count("*").alias("n"))
        .withColumn("flag_bit", F.explode(F.sequence(F.lit(0), F.lit(FLAG_BITS - 1))))
        .groupBy("channel", "flag_bit")
        .agg(
            F.expr("sum(n) AS n_detections"),
            F.expr("sum(n * bit_get(catflags, flag_bit)) AS n_set"),
            F.expr("sum(if(catflags = shiftleft(1, flag_bit), n, 0)) AS n_only"),
        )
        .withColumn("share_set", F.expr("n_set / n_detections"))
    )


def build_coverage_rollup(accepted: DataFrame) -> DataFrame:
    """Count detections, sources, exposures and nights by field, filter and program, with subtotals.

    Distinct counts are not additive across subgroups. Detections are therefore pre-aggregated to one
    row per source and one per exposure and night, and only those rows are rolled up.
    """
    keys = ["fieldid", "filterid", "programid"]
    detections = deduplicate_detections(accepted).withColumn("night", F.floor("mjd"))
    preaggregated = detections.groupingSets(
        [[*keys, "matchid"], [*keys, "expid", "night"]],
        *keys,
        "matchid",
        "expid",
        "night",
    ).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("catflags") == 0).alias("n_unflagged"),
        F.min("mjd").alias("first_mjd"),
        F.max("mjd").alias("last_mjd"),
    )
    levels = preaggregated.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(len(keys))))
    )
    # Add a placeholder row so that an empty delivery still produces a grand total.
    placeholder = accepted.sparkSession.range(1).select(F.lit(0).alias("depth"))
    rollup_keys = (
        F.when(F.col("depth") > i, F.col(key)).alias(key) for i, key in enumerate(keys)
    )
    return (
        levels.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("depth", *rollup_keys)
        .agg(
            F.expr("sum(if(matchid IS NULL, 0, n)) AS n_detections"),
            F.expr("sum(if(matchid IS NULL, 0, n_unflagged)) AS n_unflagged"),
            F.count_distinct("matchid").alias("n_sources"),
            F.count_distinct("expid").alias("n_exposures"),
            F.count_distinct("night").alias("n_nights"),
            F.min("first_mjd").alias("first_mjd"),
            F.max("last_mjd").alias("last_mjd"),
        )
    )


def summarize_zoned_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its zone range and row counts with and without edge copies."""
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col("dup") == 0).alias("n_home_rows"),
            F.min("zone").alias("min_zone"),
            F.max("zone").alias("max_zone"),
        )
        for name, df in tables.items()
    )


def count_by_zone(detections: DataFrame, objects: DataFrame) -> DataFrame:
    """Count a release's new and carried-over detections, edge copies and published objects per zone."""
    detection_counts = detections.groupBy("zone").agg(
        F.expr(f"count_if(dup = 0 AND origin = '{CURRENT}') AS n_current"),
        F.expr(f"count_if(dup = 0 AND origin = '{RELEASE}') AS n_carried"),
        F.expr("count_if(dup = 1) AS n_copies"),
    )
    object_stats = objects.groupBy("zone").agg(
        F.expr("count_if(dup = 0) AS n_objects"),
        F.expr("sum(if(dup = 0, nobs_g + nobs_r + nobs_i, 0)) AS n_obs"),
        F.expr("avg(if(dup = 0, mean_mag_r, NULL)) AS mean_mag_r"),
    )
    joined = detection_counts.join(object_stats, "zone", "full")
    return joined.fillna(0, [name for name in joined.columns if name.startswith("n_")])


def compute_catalog_completeness(
    objects: DataFrame,
    detections: DataFrame,
    matches: DataFrame,
    well_observed_threshold: int = 10,
) -> DataFrame:
    """Compute the match rate of objects in observed subzones, per half-magnitude bin in r."""
    subzone = compute_subzone(*position()).alias("subzone")
    magnitude = F.col("rmeanpsfmag")
    mag_bin = F.when(is_catalog_magnitude(magnitude), F.floor(2 * magnitude)).otherwise(
        -1
    )
    exposure_counts = matches.groupBy("objid").agg(
        F.count_distinct("expid").alias("n_exposures")
    )
    return (
        objects.select("objid", subzone, mag_bin.cast("int").alias("mag_bin"))
        .join(detections.select(subzone).distinct(), "subzone", "left_semi")
        .join(exposure_counts, "objid", "left")
        .groupBy("mag_bin")
        .agg(
            F.count("*").alias("n_objects"),
            F.count("n_exposures").alias("n_detected"),
            F.count_if(F.col("n_exposures") >= well_observed_threshold).alias(
                "n_well_observed"
            ),
        )
        .withColumn("completeness", F.expr("n_detected / n_objects"))
    )


def approx_band_counts(detections: DataFrame) -> DataFrame:
    """Estimate distinct sources and exposures per band, with the grand total at `band_start` -1."""
    per_band = detections.groupBy(
        compute_band(compute_zone(F.col("dec"))).alias("band_start")
    ).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("matchid", SKETCH_BITS).alias("sources"),
        F.hll_sketch_agg("expid", SKETCH_BITS).alias("exposures"),
    )
    placeholder = detections.sparkSession.range(1).selectExpr(
        "-1L AS band_start", "0L AS n_rows"
    )
    return (
        per_band.withColumn("band_start", F.expr("explode(array(band_start, -1L))"))
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("band_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sources")).alias("approx_sources"),
            F.hll_sketch_estimate(F.hll_union_agg("exposures")).alias(
                "approx_exposures"
            ),
        )
    )


def approx_depth_quantiles(clean_detections: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th magnitude percentiles per field and filter."""
    percentiles = (5, 50, 95)
    quantiles = F.percentile_approx(
        "mag", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return clean_detections.groupBy("fieldid", "filterid").agg(
        F.count("*").alias("n"),
        *(quantiles[i].alias(f"mag_p{p:02d}") for i, p in enumerate(percentiles)),
    )


def find_crowded_subzones(
    detections: DataFrame, min_fraction: float = 0.001
) -> DataFrame:
    """Find the subzones that contain at least `min_fraction` of all rows.

    The sky has under four million subzones, so exact counts cost no more than a sketch would.
    """
    counts = materialize(
        detections.groupBy(compute_subzone(*position()).alias("subzone")).count()
    )
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") / max(total, 1) >= min_fraction).select(
        "subzone",
        F.col("count").alias("approx_rows"),
        F.lit(total).cast("long").alias("total_rows"),
    )
