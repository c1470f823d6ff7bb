"""Queries that self-match sources and group them into families."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycurves.functions.metrics import SPHERE
from skycurves.operators import families, greedy
from skycurves.operators.positions import compute_spherical_positions
from skycurves.operators.zoning import with_subzone_copies
from skycurves.plans.ingest import crossmatch
from skycurves.plans.merges import FamilyStore
from skycurves.plans.tables import run_sql, group_stored_pairs, load_views
from skycurves.queries.inputs import Inputs
from skycurves.scaling.frames import materialize
from skycurves.session import run_concurrently, scratch_path
from skycurves.sources.folders import Folder

# Offsets in the median magnitudes of shared stars for each pair of overlapping fields.
FIELD_STEPS_SQL = """
WITH own_filter AS (
    SELECT det_id, matchid, filterid,
        map(1, mag_g, 2, mag_r, 3, mag_i)[filterid] AS mag,
        map(1, catflags_g, 2, catflags_r, 3, catflags_i)[filterid] AS catflags,
        map(1, fieldid_g, 2, fieldid_r, 3, fieldid_i)[filterid] AS fieldid
    FROM data
),
good AS (SELECT DISTINCT * FROM own_filter WHERE catflags = 0 AND mag IS NOT NULL),
levels AS (
    SELECT id1, filterid, fieldid, median(double(mag)) AS level
    FROM good JOIN resolved_pairs ON matchid = id2
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT filterid, a.fieldid AS field_a, b.fieldid AS field_b, count(*) AS n_families,
    median(a.level - b.level) AS median_step, sqrt(avg(pow(a.level - b.level, 2))) AS rms_step
FROM levels a JOIN levels b USING (id1, filterid)
WHERE a.fieldid < b.fieldid
GROUP BY ALL
"""


def crossmatch_resolved_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Write the position outputs, crossmatch them, and read the stored pairs back."""
    return crossmatch(
        spark, Inputs(spark, path).convert(positions_only=True).output_path
    )


def self_match_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Return all ordered pairs of sources within the match radius in each subzone."""
    return families.self_match_pairs(with_subzone_copies(Inputs(spark, path).sources))


def subzone_families(spark: SparkSession, path: str) -> DataFrame:
    """Compute families independently in each subzone and flag which ones are retained."""
    return families.subzone_families(with_subzone_copies(Inputs(spark, path).sources))


def greedy_families(spark: SparkSession, path: str) -> DataFrame:
    """Assign families with the legacy single-pass algorithm for comparison with older releases."""
    return greedy.greedy_families(with_subzone_copies(Inputs(spark, path).sources))


def global_families(spark: SparkSession, path: str) -> DataFrame:
    """Assign each source to exactly one family, using connected components across all cells."""
    sources_df = Inputs(spark, path).sources.select("matchid", "ra", "dec")
    return families.with_family_sizes(families.assign_families(sources_df))


def spherical_families(spark: SparkSession, path: str) -> DataFrame:
    """Assign families by angular distance and count the planar families each one splits into."""
    inputs = Inputs(spark, path)
    valid_df = inputs.accepted
    sources_df = inputs.sources.select("matchid", "ra", "dec")
    spherical_df, planar_df = run_concurrently(
        spark,
        lambda: families.assign_families(compute_spherical_positions(valid_df), SPHERE),
        lambda: families.assign_families(sources_df),
    )
    return families.compare_groupings(spherical_df, planar_df).selectExpr(
        "matchid", "family_id", "n_members", "n_other_families AS n_planar_families"
    )


def audit_family_edges(spark: SparkSession, path: str) -> DataFrame:
    """Find sources the per-subzone crossmatch drops, assigns twice or splits from their family."""
    sources_df = materialize(
        Inputs(spark, path).sources.select("matchid", "ra", "dec", "nrec")
    )
    members_df, pairs_df = run_concurrently(
        spark,
        lambda: families.assign_families(sources_df),
        lambda: families.resolved_pairs(with_subzone_copies(sources_df)),
    )
    return families.audit_resolved_pairs(members_df, pairs_df)


def merge_new_sources(
    spark: SparkSession, path: str, first_new_field: int = 1000
) -> DataFrame:
    """Write families for the older fields, merge in the newer fields, and return the changes."""
    sources_df = materialize(
        Inputs(spark, path).sources.select("matchid", "ra", "dec", "fieldid")
    )
    is_new = F.col("fieldid") >= first_new_field
    store = FamilyStore(spark, scratch_path(spark, "families"))
    base_version = store.merge(sources_df.where(~is_new))
    store.merge(sources_df.where(is_new))
    return families.compare_groupings(
        store.members.read(), store.members.read(base_version)
    ).selectExpr(
        "matchid",
        "family_id",
        "other_family_id AS old_family_id",
        "n_other_families AS n_old_families",
    )


def field_overlap_gain(spark: SparkSession, path: str) -> DataFrame:
    """Count the families and detections shared by each pair of fields."""
    sources_df = Inputs(spark, path).sources.select(
        "matchid", "ra", "dec", "fieldid", "nrec"
    )
    return families.field_overlaps(families.assign_families(sources_df))


def families_from_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Write the ID pairs of matched catalog objects and sources, then group them into families."""
    inputs = Inputs(spark, path)
    work_dir = Folder.at(spark, scratch_path(spark, "pairs"))
    pairs_df = inputs.best_matches.selectExpr("objid AS id1", "matchid AS id2")
    (work_dir / "pairs").publish(
        pairs_df.union(inputs.sources.select("matchid", "matchid"))
    )
    members_df = group_stored_pairs(spark, (work_dir / "pairs").path, work_dir.path)
    with_sizes_df = families.with_family_sizes(members_df.toDF("family_id", "matchid"))
    return with_sizes_df.withColumnRenamed("matchid", "member_id")


def query_sql_views(
    spark: SparkSession, path: str, statement: str = FIELD_STEPS_SQL
) -> DataFrame:
    """Convert, crossmatch and query the output views, by default for offsets between fields."""
    data_path = Inputs(spark, path).convert().output_path
    crossmatch(spark, data_path)
    return run_sql(spark, statement, load_views(spark, data_path))
