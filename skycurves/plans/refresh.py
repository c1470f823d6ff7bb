"""Incremental refresh of a completed ingest from redelivered match files.

Existing data is never modified. Each delivery gets a numbered folder whose outputs supersede older
outputs of the same name, and the affected curves override the original curves at read time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycurves import schemas
from skycurves.functions.paths import (
    DATA_SUFFIX,
    POSITION_PATTERN,
    POSITION_SUFFIX,
    unquote_uri,
)
from skycurves.operators.conversion import to_long
from skycurves.operators.families import refresh_pairs
from skycurves.operators.family_curves import ARRAYS, join_light_curves
from skycurves.plans.conversion import Conversion, has_transients
from skycurves.plans.ingest import (
    BIG_JOIN,
    RESOLVED_PAIRS,
    require_stage,
    writing_curves,
)
from skycurves.scaling.frames import top_n_per_key, materialize, union_all
from skycurves.sources.folders import Folder, read_folders
from skycurves.sources.keyed import KeyedTable
from skycurves.sources.outputs import list_outputs


class RefreshedIngest:
    """An ingest's outputs, pairs and curves with all subsequent redeliveries applied."""

    def __init__(self, spark: SparkSession, work_path: str):
        self.spark = spark
        self.work = Folder.at(spark, work_path)
        self._first_curves = require_stage(self.work / BIG_JOIN, "joindata")
        # A row without detections is a tombstone for a deleted curve.
        self._changes = KeyedTable(
            spark,
            (self.work / "changed_curves").path,
            schemas.FAMILY_CURVES,
            ["matchid"],
        )

    def refresh(self, input_path: str, files: DataFrame) -> None:
        """Replace the match files with the given `file_id`s using the archive at `input_path`.

        Rerun an interrupted refresh to complete it.
        """
        version = self._changes.last_version() + 1
        *previous, delivery = self._generations(version)
        with_transients = has_transients(self.work)
        job = Conversion(
            self.spark, input_path, delivery.path, with_transients=with_transients
        )
        job.run(only=files)

        old = self._newest_outputs(previous)
        new = self._newest_outputs([*previous, delivery])
        replaced = new.where(F.col("folder") == delivery.path).select("out_path")
        changed_sources = self._positions(old.union(new).join(replaced, "out_path"))
        changed_sources = materialize(changed_sources.select("subzone", "matchid"))
        latest = self._positions(new)
        positions = materialize(
            latest.select("subzone", "matchid", "ra", "dec", "nrec", "part")
        )
        old_pairs = self.pairs()
        settings = (self.work / RESOLVED_PAIRS).settings()
        radius = settings["radius_arcsec"]
        (delivery / RESOLVED_PAIRS).publish_once(
            lambda: refresh_pairs(old_pairs, positions, changed_sources, radius),
            {**settings, "files": replaced.count()},
        )
        pairs = (delivery / RESOLVED_PAIRS).read(schemas.RESOLVED_PAIRS)

        pair_diff = (
            old_pairs.union(pairs).groupBy("id1", "id2").count().where("count = 1")
        )
        redelivered = pairs.join(
            changed_sources.selectExpr("matchid AS id2"), "id2", "left_semi"
        )
        affected = materialize(
            pair_diff.select("id1").union(redelivered.select("id1")).distinct()
        )
        families = materialize(pairs.join(affected, "id1", "left_semi"))
        rebuilt = self._rebuilt(
            families, positions, latest.select("part", "part_path").distinct()
        )
        tombstones = affected.join(families, "id1", "left_anti")
        tombstones = tombstones.selectExpr("id1 AS matchid", "0L AS nobs_avail")
        changes = rebuilt.unionByName(tombstones, allowMissingColumns=True)
        with writing_curves(self.spark):
            self._changes.upsert(changes, version)

    def pairs(self) -> DataFrame:
        """Read the resolved pairs as of the last completed refresh."""
        latest_dir = self._generations(self._changes.last_version())[-1]
        return (latest_dir / RESOLVED_PAIRS).read(schemas.RESOLVED_PAIRS)

    def curves(self, n_refreshes: int | None = None) -> DataFrame:
        """Return the current family light curves, or the snapshot after `n_refreshes` refreshes."""
        changes = self._changes.read(None if n_refreshes is None else n_refreshes - 1)
        unchanged = self._first_curves.read(schemas.FAMILY_CURVES).join(
            changes, "matchid", "anti"
        )
        return unchanged.unionByName(changes.where("nobs_avail > 0"))

    def curves_since(self, n_refreshes: int) -> DataFrame:
        """Return current and retired curves with `outcome` and `old_nobs` against a snapshot."""
        previous = self.curves(n_refreshes).selectExpr(
            "matchid", "nobs_avail AS old_nobs", "combined_matchids AS old_members"
        )
        outcome = (
            F.when(F.isnull("old_nobs"), "inserted")
            .when(F.isnull("nobs_avail"), "retired")
            .when(F.col("old_members") == F.col("combined_matchids"), "unchanged")
            .otherwise("updated")
        )
        return (
            previous.join(self.curves(), "matchid", "full")
            .withColumns(
                {"outcome": outcome, **{c: F.coalesce(c, F.array()) for c in ARRAYS}}
            )
            .fillna(0, ["old_nobs", "nobs_avail"])
            .select(
                "matchid", "outcome", "old_nobs", "nobs_avail", "ra", "dec", *ARRAYS
            )
        )

    def _generations(self, max_version: int) -> list[Folder]:
        return [
            self.work,
            *(self.work / f"deliveries/{v:06d}" for v in range(max_version + 1)),
        ]

    def _newest_outputs(self, generations: list[Folder]) -> DataFrame:
        """Return each position output's `out_path` and the `folder` with its latest version."""
        all_outputs = union_all(
            list_outputs(self.spark, folder.path, POSITION_PATTERN).withColumn(
                "folder", F.lit(folder.path)
            )
            for folder in generations
        )
        return materialize(top_n_per_key(all_outputs, ["out_path"], [F.desc("folder")]))

    def _positions(self, outputs: DataFrame) -> DataFrame:
        """Read the given position outputs, adding each row's `part_path` and its hash, `part`.

        The hash replaces the path downstream. A collision only causes an unnecessary file read.
        """
        folders = (
            self.work.beside(folder) / out_path
            for folder, out_path in outputs.select(
                "folder", "out_path"
            ).toLocalIterator()
        )
        df = read_folders(self.spark, folders, schemas.POSITION_OUTPUT)
        path = F.col("_metadata.file_path")
        return df.select("*", path.alias("part_path"), F.xxhash64(path).alias("part"))

    def _rebuilt(
        self, pairs: DataFrame, positions: DataFrame, parts: DataFrame
    ) -> DataFrame:
        """Rebuild the given families' curves, reading only the files that contain their members."""
        members = positions.join(
            pairs.selectExpr("id2 AS matchid"), "matchid", "left_semi"
        )
        members = materialize(members.select("matchid", "nrec", "part"))
        dirname = unquote_uri(F.regexp_replace("part_path", "/[^/]*$", ""))
        outputs = (
            parts.join(members.select("part").distinct(), "part")
            .select(dirname)
            .distinct()
        )
        folders = (
            self.work.beside(path.removesuffix(POSITION_SUFFIX) + DATA_SUFFIX)
            for (path,) in outputs.toLocalIterator()
        )
        detections = read_folders(self.spark, folders, schemas.DATA_OUTPUT)
        order = self._first_curves.settings()["order"]
        return join_light_curves(to_long(detections), pairs, order, members)
