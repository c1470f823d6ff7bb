"""Conversion job that transforms raw detections into per-match-file outputs."""

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skycurves import schemas
from skycurves.functions import paths
from skycurves.operators.conversion import (
    MatchFileHeaders,
    has_usable_header,
    wide_columns,
)
from skycurves.operators.positions import mean_positions
from skycurves.operators.zoning import with_subzone_copies
from skycurves.scaling.frames import materialize, union_all
from skycurves.scaling.waves import plan_key_ranges
from skycurves.session import run_concurrently
from skycurves.sources import archive
from skycurves.sources.folders import Folder, read_folders, wide_table_write_settings
from skycurves.sources.outputs import (
    StagedOutputs,
    list_outputs,
    read_data,
    read_positions,
)

log = logging.getLogger(__name__)

# Empty marker directories track an output folder's transients setting and each run's status.
_TRANSIENT_MARKERS = {True: "_with_transients", False: "_without_transients"}
_RUNS_DIR = "_runs"
_FINISHED_MARKER = "finished"

# Maps each output file suffix to its DataFrame and columns, in publish order.
_Outputs = dict[str, tuple[DataFrame, list[str]]]


def has_transients(root: Folder) -> bool:
    """Return whether the outputs in a folder include transients."""
    return (root / _TRANSIENT_MARKERS[True]).exists()


def require_converted(root: Folder) -> None:
    """Raise if the folder has no conversion runs or has an incomplete conversion."""
    job_dirs = [root / _RUNS_DIR / name for name in (root / _RUNS_DIR).names()]
    if not job_dirs:
        raise FileNotFoundError(f"{root.path} holds no conversion; run 'convert' first")
    if not all(
        (job_dir / job_dir.names()[-1] / _FINISHED_MARKER).exists()
        for job_dir in job_dirs
    ):
        raise RuntimeError(
            f"a conversion into {root.path} has not finished; run it again first"
        )


@dataclass(frozen=True)
class Conversion:
    """Converts the archive's match files selected by a glob pattern into an output folder.

    A file is complete once its data output exists (its position output with `positions_only`).
    That output is always published last and atomically, so the job can be stopped and resumed at
    any time. Files are converted and published in batches, so an interruption loses at most one
    batch. `condition` is a SQL predicate that filters raw detections on read.
    """

    spark: SparkSession
    input_path: str
    output_path: str
    pattern: str = paths.MATCHFILE_PATTERN
    positions_only: bool = False
    with_transients: bool = False
    condition: str = "true"

    def plan(self, completed_outputs: DataFrame | None = None) -> DataFrame:
        """Return each file's header, `out_path` and planned `outcome`.

        The outcome is skipped, rejected or converted. `completed_outputs` lists the `out_path` of
        outputs that are stored elsewhere but should be treated as complete.
        """
        suffix = paths.POSITION_SUFFIX if self.positions_only else paths.DATA_SUFFIX
        existing = list_outputs(
            self.spark, self.output_path, self._output_pattern(suffix)
        )
        if completed_outputs is not None:
            existing = existing.unionByName(
                completed_outputs.select("out_path")
            ).distinct()
        outcome = (
            F.when(F.col("done"), "skipped")
            .when(has_usable_header(), "converted")
            .otherwise("rejected")
        )
        return (
            self.matchfiles()
            .where(paths.matches_glob(F.col("file_path"), self.pattern))
            .withColumn("out_path", paths.build_output_path(F.col("file_path"), suffix))
            .join(existing.withColumn("done", F.lit(True)), "out_path", "left")
            .withColumn("outcome", outcome)
            .drop("done")
        )

    def run(
        self, completed_outputs: DataFrame | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Execute and return the `plan`, restricted to the `file_id`s in `only` if given."""
        root = Folder.at(self.spark, self.output_path)
        run_dir = self._begin(root)
        plan = self.plan(completed_outputs)
        plan = materialize(
            plan if only is None else plan.join(only, "file_id", "left_semi")
        )
        jobs: list[Callable] = [
            partial(self._convert, plan.where("outcome = 'converted'"), root)
        ]
        if not self.positions_only:
            jobs.append(partial(self._set_aside_rejected, plan))
        with wide_table_write_settings(self.spark, schemas.DATA_OUTPUT):
            run_concurrently(self.spark, *jobs)
        (run_dir / _FINISHED_MARKER).create()
        return plan

    def matchfiles(self) -> DataFrame:
        """Read the headers of all match files in the archive."""
        return archive.read_table(self.spark, self.input_path, archive.MATCHFILES).drop(
            "history"
        )

    def raw(self) -> DataFrame:
        """Read the raw detections from this job's source tables, filtered by `condition`."""
        detections = archive.read_detections(self.spark, self.input_path, self._tables)
        return detections.where(self.condition)

    def positions(self) -> DataFrame:
        """Read the position outputs from the output folder."""
        pattern = self._output_pattern(paths.POSITION_SUFFIX)
        return read_positions(self.spark, self.output_path, pattern, missing_ok=True)

    def data(self) -> DataFrame:
        """Read the data outputs from the output folder."""
        pattern = self._output_pattern(paths.DATA_SUFFIX)
        return read_data(self.spark, self.output_path, pattern, missing_ok=True)

    def rejected(self) -> DataFrame:
        """Read the rows quarantined by runs that included photometry."""
        return read_folders(
            self.spark, self._rejected_parts(), schemas.REJECTED_DETECTIONS
        )

    def with_row_counts(self, plan: DataFrame) -> DataFrame:
        """Add the current output row counts for each converted file in a plan."""

        def add_row_count(
            files: DataFrame, name: str, df: DataFrame, suffix: str
        ) -> DataFrame:
            counts = df.groupBy(F.col("out_path").alias("counted")).agg(
                F.count("*").alias(name)
            )
            same_path = F.col("counted") == paths.build_output_path(
                F.col("file_path"), suffix
            )
            is_converted = F.col("outcome") == "converted"
            return (
                files.join(counts, same_path & is_converted, "left")
                .drop("counted")
                .fillna(0, [name])
            )

        plan = add_row_count(plan, "n_data_rows", self.data(), paths.DATA_SUFFIX)
        return add_row_count(
            plan, "n_pos_rows", self.positions(), paths.POSITION_SUFFIX
        )

    @property
    def _tables(self) -> list[str]:
        return (
            [archive.SOURCES, archive.TRANSIENTS]
            if self.with_transients
            else [archive.SOURCES]
        )

    def _output_pattern(self, suffix: str) -> str:
        return "/".join([*self.pattern.split("/")[:-1], f"*{suffix}"])

    def _begin(self, root: Folder) -> Folder:
        """Register a new run and return its marker directory.

        Outputs with and without transients are indistinguishable, so they must not share a folder.
        """
        if (root / _TRANSIENT_MARKERS[not self.with_transients]).exists():
            raise ValueError(
                f"{root.path} was begun with another setting for transients"
            )
        (root / _TRANSIENT_MARKERS[self.with_transients]).create()
        config_hash = hashlib.sha256(
            f"{self.positions_only} {self.pattern}".encode()
        ).hexdigest()
        job_dir = root / _RUNS_DIR / config_hash[:16]
        run_dir = job_dir / f"{len(job_dir.names()):06d}"
        run_dir.create()
        return run_dir

    def _convert(self, pending: DataFrame, root: Folder) -> None:
        for key_range in plan_key_ranges(self.raw(), F.col("file_id")):
            in_batch = F.col("file_id").between(*key_range)
            files = pending.where(in_batch)
            if n_files := files.count():
                log.info("converting %d match files into %s", n_files, root.path)
                self._publish(
                    self._outputs(MatchFileHeaders(files), in_batch), files, root
                )

    def _publish(self, outputs: _Outputs, files: DataFrame, root: Folder) -> None:
        with root.staging() as staging:
            jobs = (
                partial(StagedOutputs.write, df, columns, staging / f"files{suffix}")
                for suffix, (df, columns) in outputs.items()
            )
            for suffix, staged in zip(outputs, run_concurrently(self.spark, *jobs)):
                out_path = paths.build_output_path(F.col("file_path"), suffix)
                staged.publish(
                    root, files.select("file_id", out_path).toLocalIterator()
                )

    def _outputs(self, headers: MatchFileHeaders, in_batch: Column) -> _Outputs:
        def read_batch(table: str) -> DataFrame:
            df = archive.read_table(self.spark, self.input_path, table)
            return df.where(in_batch).where(self.condition)

        accepted = union_all(
            headers.accept(read_batch(table), table == archive.TRANSIENTS)
            for table in self._tables
        )
        zoned = with_subzone_copies(mean_positions(accepted))
        outputs = {paths.POSITION_SUFFIX: (zoned, schemas.POSITION_OUTPUT.names)}
        if not self.positions_only:
            outputs[paths.DATA_SUFFIX] = (accepted, wide_columns())
        return outputs

    def _rejected_folder(self) -> Folder:
        return Folder.at(self.spark, self.output_path) / "rejected"

    def _rejected_parts(self) -> list[Folder]:
        folder = self._rejected_folder()
        return [folder / name for name in folder.names() if name.startswith("run-")]

    def _set_aside_rejected(self, plan: DataFrame) -> None:
        """Quarantine rejected rows from this run's files and unknown files, if not yet stored."""
        processed = plan.where("outcome != 'skipped'")
        other_files = (
            self.matchfiles().select("file_id").join(processed, "file_id", "left_anti")
        )
        rejected = MatchFileHeaders(self.matchfiles()).reject(self.raw())
        rejected = rejected.join(other_files, "file_id", "left_anti")
        existing_parts = self._rejected_parts()
        if existing_parts:
            rejected = materialize(
                rejected.join(self.rejected(), ["source_table", "det_id"], "left_anti")
            )
            if rejected.isEmpty():
                return
        (self._rejected_folder() / f"run-{len(existing_parts) + 1:06d}").publish(
            rejected
        )
