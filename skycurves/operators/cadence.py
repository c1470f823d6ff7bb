"""Observation cadence: missed exposures, observing seasons and near-simultaneous measurements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycurves.operators.object_curves import good_points
from skycurves.scaling.frames import broadcast_if_small, materialize
from skycurves.scaling.groups import GroupedRows, Groups, SmallGroups


def missed_exposures(accepted: DataFrame) -> DataFrame:
    """Count each source's missed exposures in its file and find its longest run of misses.

    Exposures are ranked within each file, and runs of misses are the gaps between the ranks at
    which a source was detected. This avoids generating a row for each miss.
    """
    detections = accepted.select("file_id", "expid", "matchid")
    expid_desc = [F.bitwise_not("expid")]

    def rank_exposures(file: GroupedRows) -> DataFrame:
        return (
            file.with_previous(expid_desc, next_expid=F.col("expid"))
            .with_rank("countdown", expid_desc)
            .with_totals(n_exposures=F.count("*"), first_expid=F.min("expid"))
            .rows
        )

    def aggregate_gaps(source: GroupedRows) -> DataFrame:
        return (
            source.with_previous(["countdown"], next_seen=F.col("countdown"))
            .with_columns(gap=F.expr("countdown - coalesce(next_seen, 0) - 1"))
            .aggregate(
                n_exposures=F.max("n_exposures"),
                n_seen=F.count("*"),
                first_gap=F.expr("max(n_exposures) - max(countdown)"),
                first_expid=F.max("first_expid"),
                later_gap=F.max("gap"),
                later_expid=F.max_by("next_expid", F.struct("gap", "countdown")),
            )
        )

    exposures = materialize(detections.select("file_id", "expid").distinct())
    ranked = Groups.of(exposures, ["file_id"]).apply(rank_exposures)
    joined = detections.join(
        broadcast_if_small(ranked, exposures.count()), ["expid", "file_id"]
    )
    sources = Groups.of(joined, ["matchid"], detections.groupBy("matchid").count())
    gaps = sources.first_per("countdown", ["countdown"]).apply(aggregate_gaps)
    return gaps.selectExpr(
        "matchid",
        "n_exposures",
        "n_seen",
        "n_exposures - n_seen AS n_missed",
        "greatest(first_gap, later_gap) AS longest_miss",
        "CASE WHEN later_gap > first_gap THEN later_expid WHEN first_gap > 0 THEN first_expid END"
        " AS miss_start_expid",
    )


def observing_seasons(
    detections: DataFrame, members: DataFrame, gap_days: float = 60.0
) -> DataFrame:
    """Sessionize each family's distinct epochs into seasons, splitting at gaps over `gap_days`.

    `detections` holds clean detections. `members` holds each source's `family_id` and its detection
    count, `nrec`.
    """
    members = materialize(members.select("matchid", "family_id", "nrec"))
    sizes = members.groupBy("family_id").agg(F.sum("nrec").alias("count"))
    epochs = detections.join(members, "matchid").select("family_id", "mjd")
    delta_days = F.col("mjd") - F.col("previous_mjd")
    is_same_season = delta_days <= gap_days
    is_same_night = is_same_season & (F.floor("mjd") == F.floor("previous_mjd"))

    def sessionize(family: GroupedRows) -> DataFrame:
        return (
            family.with_previous(["mjd"], previous_mjd=F.col("mjd"))
            .with_running_sums(
                ["mjd"], season_no=F.when(is_same_season, 0).otherwise(1)
            )
            .aggregate(
                "season_no",
                start_mjd=F.min("mjd"),
                end_mjd=F.max("mjd"),
                n_epochs=F.count("*"),
                n_nights=F.count("*") - F.count_if(is_same_night),
                longest_gap=F.max(F.when(is_same_season, delta_days)),
            )
        )

    seasons = (
        Groups.of(epochs, ["family_id"], sizes)
        .first_per("mjd", ["mjd"])
        .apply(sessionize)
    )
    return seasons.withColumn("season_no", F.col("season_no").cast("int"))


def near_simultaneous_colors(curves: DataFrame, max_days: float = 0.25) -> DataFrame:
    """Pair each good g-band point of an object light curve with the r-band point nearest in time.

    A forward fill and a backward fill give each g point its previous and next r point, which
    avoids a join between the bands. An object's points come from a single row, so they are known
    to fit in one task.
    """
    r_point = F.when(
        F.col("filterid") == 2, F.struct("point_index", "mjd", "mag", "magerr")
    )
    # For equal times, sort r points first, with the smallest index last among them.
    tiebreakers = [-F.col("filterid"), -F.col("point_index")]
    nearest_expr = (
        "if(before IS NULL OR after.mjd - mjd < mjd - before.mjd, after, before)"
    )
    paired = (
        SmallGroups(good_points(curves).where("filterid IN (1, 2)"), ["objid"])
        .with_previous([F.col("mjd"), *tiebreakers], before=r_point)
        .with_previous([-F.col("mjd"), *tiebreakers], after=r_point)
        .rows.where("filterid = 1")
        .withColumn("r", F.expr(nearest_expr))
    )
    return paired.where(F.expr("abs(r.mjd - mjd)") <= max_days).selectExpr(
        "objid",
        "point_index AS index_g",
        "r.point_index AS index_r",
        "mjd AS mjd_g",
        "r.mjd AS mjd_r",
        "mag - r.mag AS color_gr",
        "hypot(magerr, r.magerr) AS color_err",
    )
