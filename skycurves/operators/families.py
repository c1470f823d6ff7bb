"""Match families: groups of sources for the same star across fields, channels and filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycurves.functions.metrics import FLAT, Metric
from skycurves.functions.sphere import position
from skycurves.functions.zones import compute_subzone
from skycurves.scaling.arrays import collect_arrays
from skycurves.scaling.components import connected_components, relabel
from skycurves.scaling.frames import materialize, suffix_columns
from skycurves.scaling.groups import GroupedRows, Groups, with_group_aggregates
from skycurves.spatial.grid import JoinGrid
from skycurves.spatial.linking import link_points
from skycurves.spatial.neighbours import SpatialIndex

MATCH_RADIUS_ARCSEC = 1.5

_SUBZONE_FAMILY_KEY = ["primary_id", "subzone"]


def self_match_pairs(
    zoned: DataFrame, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Return all ordered source pairs within the radius per subzone, including self-matches."""
    sources = zoned.selectExpr("zone", "subzone", "matchid AS id2", "ra", "dec")
    index = SpatialIndex(sources, radius_arcsec, FLAT, on=["subzone"])
    pairs = index.pairs(index.rows.withColumnsRenamed({"id2": "id1", "zone": "zone1"}))
    return pairs.selectExpr(
        "zone1 AS zone",
        "subzone",
        "id1",
        "ra AS ra1",
        "dec AS dec1",
        "id2",
        "target_ra AS ra2",
        "target_dec AS dec2",
    )


def subzone_families(
    zoned: DataFrame, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Return one row per subzone and family, with `kept` set if the subzone owns the family."""
    summary_columns = ["n_members", "ra", "dec", "kept"]
    members, sizes = _subzone_members(zoned, radius_arcsec)
    families = collect_arrays(
        members,
        [*_SUBZONE_FAMILY_KEY, *summary_columns],
        ["matchid"],
        ["matchid"],
        {},
        sizes,
    )
    return families.selectExpr(
        "subzone", "primary_id", "matchid AS members", *summary_columns
    )


def resolved_pairs(
    zoned: DataFrame, radius_arcsec: float = MATCH_RADIUS_ARCSEC
) -> DataFrame:
    """Return the distinct pairs of primary (`id1`) and member (`id2`).

    Edge copies can place a family in several subzones. The one containing its mean position owns it.
    """
    members, _ = _subzone_members(zoned, radius_arcsec)
    return (
        members.where("kept")
        .selectExpr("primary_id AS id1", "matchid AS id2")
        .distinct()
    )


def refresh_pairs(
    pairs: DataFrame,
    zoned: DataFrame,
    changed: DataFrame,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Incrementally update `pairs` to the `resolved_pairs` of `zoned` after some sources change.

    `changed` holds both the old and new rows of those sources. Only sources that share a subzone
    with one of them can change primaries, and their primaries depend only on their own subzones.
    """

    def semi_join_zoned(join_key: str, df: DataFrame) -> DataFrame:
        return zoned.join(df.select(join_key), join_key, "left_semi")

    affected_ids = (
        semi_join_zoned("subzone", changed)
        .select("matchid")
        .union(changed.select("matchid"))
    )
    affected_ids = materialize(affected_ids.distinct())
    recomputed = resolved_pairs(
        semi_join_zoned("subzone", semi_join_zoned("matchid", affected_ids)),
        radius_arcsec,
    )
    unaffected = pairs.join(affected_ids.toDF("id2"), "id2", "left_anti")
    return unaffected.unionByName(
        recomputed.join(affected_ids.toDF("id2"), "id2")
    ).select("id1", "id2")


def group_pairs_into_families(
    pairs: DataFrame, left_id: Column, right_id: Column
) -> DataFrame:
    """Map each id in `pairs` (`id2`) to the smallest id in its connected component (`id1`).

    Pairs are treated as undirected edges in any order. Pairs containing a null are ignored.
    """
    edges = pairs.select(
        *(column.cast("long") for column in (F.lit(0), left_id, right_id))
    )
    labels = connected_components(
        edges.toDF("scope", "node_a", "node_b").dropna().distinct()
    )
    return labels.selectExpr("component AS id1", "node AS id2")


def _subzone_members(
    zoned: DataFrame, radius_arcsec: float
) -> tuple[DataFrame, DataFrame]:
    """Return the sources with their per-subzone family aggregates, and the family sizes."""

    def add_family_aggregates(grouped: GroupedRows) -> DataFrame:
        aggregates = {
            "n_members": F.count("*"),
            "mean_ra": F.avg("ra"),
            "mean_dec": F.avg("dec"),
        }
        return grouped.with_totals(**aggregates).rows.selectExpr(
            *_SUBZONE_FAMILY_KEY,
            "matchid",
            "n_members",
            "mean_ra AS ra",
            "mean_dec AS dec"
        )

    sources = zoned.select("subzone", "matchid", "ra", "dec")
    linked = link_points(sources, "matchid", radius_arcsec, FLAT, within="subzone")
    linked = materialize(linked.withColumnRenamed("group_id", "primary_id"))
    sizes = linked.groupBy(*_SUBZONE_FAMILY_KEY).count()
    members = Groups.of(linked, _SUBZONE_FAMILY_KEY, sizes).apply(add_family_aggregates)
    return (
        members.withColumn("kept", compute_subzone(*position()) == F.col("subzone")),
        sizes,
    )


def assign_families(
    sources: DataFrame,
    metric: Metric = FLAT,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> DataFrame:
    """Add `family_id`, the smallest match id in each source's connected component."""
    linked = link_points(sources, "matchid", radius_arcsec, metric)
    return linked.withColumnRenamed("group_id", "family_id")


def with_family_sizes(members: DataFrame) -> DataFrame:
    """Return each source's `family_id` and the number of sources in that family."""
    pairs = members.select("matchid", "family_id")
    with_sizes = with_group_aggregates(pairs, ["family_id"], n_members=F.count("*"))
    return with_sizes.select("matchid", "family_id", "n_members")


def compare_groupings(members: DataFrame, other: DataFrame) -> DataFrame:
    """Compare family assignments with another grouping, which may cover only some sources.

    Returns `matchid`, `family_id`, `other_family_id`, the family's `n_members`, and
    `n_other_families`, the number of distinct families its members belong to in `other`.
    """
    other_members = other.selectExpr("matchid", "family_id AS other_family_id")
    joined = materialize(
        members.select("matchid", "family_id").join(other_members, "matchid", "left")
    )
    counts = joined.groupBy("family_id").agg(
        F.count("*").alias("n_members"),
        F.count_distinct("other_family_id").alias("n_other_families"),
    )
    return joined.join(materialize(counts), "family_id")


def audit_resolved_pairs(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Validate the per-subzone `pairs` against each source's true `family_id`.

    A source lies in at most four subzones, so it has at most four primaries.
    """
    assignments = pairs.groupBy(F.col("id2").alias("matchid")).agg(
        F.sort_array(F.collect_list("id1")).alias("primaries")
    )
    primaries = F.coalesce("primaries", F.array().cast("array<bigint>"))
    verdict = (
        F.when(F.size(primaries) == 0, "lost")
        .when(F.size(primaries) > 1, "doubled")
        .when(primaries[0] == F.col("family_id"), "ok")
        .otherwise("split")
    )
    return members.join(assignments, "matchid", "left").select(
        "matchid",
        "family_id",
        primaries.alias("primaries"),
        verdict.alias("verdict"),
        (F.col("nrec") * (F.size(primaries) - 1)).alias("extra_rows"),
    )


def field_overlaps(members: DataFrame) -> DataFrame:
    """Count the shared families and their detections for each pair of fields.

    Sources are pre-aggregated by family and field, so the self-join pairs fields, not sources.
    """
    field_counts = members.groupBy("family_id", F.col("fieldid").alias("field")).agg(
        F.sum("nrec").alias("n_detections")
    )
    left, right = (
        suffix_columns(field_counts, suffix, keep=["family_id"])
        for suffix in ("_a", "_b")
    )
    return (
        left.join(right, "family_id")
        .where("field_a < field_b")
        .groupBy("field_a", "field_b")
        .agg(
            F.count("*").alias("n_families"),
            F.sum("n_detections_a").alias("n_detections_a"),
            F.sum("n_detections_b").alias("n_detections_b"),
        )
    )


def extend_families(
    existing: DataFrame,
    incoming: DataFrame,
    metric: Metric = FLAT,
    radius_arcsec: float = MATCH_RADIUS_ARCSEC,
) -> tuple[DataFrame, DataFrame]:
    """Incrementally merge new sources into existing families without rematching existing sources.

    Both tables have `matchid`, `ra` and `dec`, and `existing` has `family_id`. Incoming sources
    that already exist are ignored. Returns the rows to upsert and the mapping from each
    `retired_id` to its `successor_id`.
    """
    columns = ["matchid", "ra", "dec"]
    new_sources = materialize(
        incoming.select(*columns).join(existing, "matchid", "left_anti")
    )
    nearby = JoinGrid(radius_arcsec, metric).near_any(
        existing.select(*columns, "family_id"), new_sources
    )
    is_existing = F.col("family_id").isNotNull()
    points = nearby.unionByName(new_sources, allowMissingColumns=True)
    linked = link_points(points, "matchid", radius_arcsec, metric, settled=is_existing)
    linked = materialize(linked.withColumn("scope", F.lit(0).cast("long")))

    # Link each group to the existing families it overlaps; connected components are the new families.
    edges = (
        linked.where(is_existing).select("scope", "group_id", "family_id").distinct()
    )
    components = connected_components(edges.toDF("scope", "node_a", "node_b"))
    old_ids = edges.selectExpr(
        "scope", "family_id AS retired_id", "family_id AS successor_id"
    )
    id_mapping = relabel(old_ids.distinct(), "successor_id", components)
    id_mapping = materialize(
        id_mapping.where("retired_id != successor_id").drop("scope")
    )

    inserts = relabel(linked.where(~is_existing), "group_id", components)
    updates = existing.join(id_mapping, F.col("family_id") == F.col("retired_id"))
    upserts = inserts.selectExpr(*columns, "group_id AS family_id").unionByName(
        updates.selectExpr(*columns, "successor_id AS family_id")
    )
    return upserts, id_mapping
