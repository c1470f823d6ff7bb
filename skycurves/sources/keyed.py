"""Keyed tables with upsert support, stored as plain Parquet and merged on read.

Each upsert atomically commits only the changed rows as a versioned directory, and reads take the
highest version of each key. An upsert therefore costs in proportion to the rows it changes,
leaves no partial results if interrupted, and is idempotent.
"""

import re
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skycurves.scaling.frames import broadcast_if_small, top_n_per_key
from skycurves.sources.folders import Folder, clustered, read_folders

# Tiered compaction factor: this many versions are compacted into one directory, this many of those
# into another, and so on. Reads then open few directories, and each row is rewritten only a few
# times.
COMBINED_AT_ONCE = 16


class _MergeRange(NamedTuple):
    """The inclusive range of versions stored in one directory."""

    first: int
    last: int


class KeyedTable:
    """A persistent table with one row per key.

    Files are sorted by key, so a lookup skips Parquet pages outside its range of the leading key.
    `part` is a low-cardinality integer partition expression, such as a field or band, that must
    never change for a key. Each value gets its own directories, so lookups can prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        part: Column | None = None,
    ):
        self.folder = Folder.at(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.part = part

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((version_range.last for version_range in self._spans()), default=-1)

    def upsert(self, rows: DataFrame, version: int | None = None) -> int:
        """Insert or replace rows, which must be unique by key, and return this upsert's version.

        Callers that may retry, such as a restarted stream, should pass an explicit `version`.
        A version that is already committed is skipped.
        """
        latest_version = self.last_version()
        version = latest_version + 1 if version is None else version
        if version > latest_version:
            rows = rows.select(*self.schema.names).to(self.schema.toNullable())
            versioned_df = rows.withColumn("_version", F.lit(version).cast("long"))
            self._write(_MergeRange(version, version), versioned_df)
            self._combine_up_to(version)
        return version

    def read(
        self, version: int | None = None, version_column: str | None = None
    ) -> DataFrame:
        """Read the latest snapshot of the table, or the snapshot as of `version`.

        If `version_column` is set, add a column of that name with each row's last write version.
        """
        snapshot_df = self._resolved(self._spans(version))
        if version_column:
            return snapshot_df.withColumnRenamed("_version", version_column)
        return snapshot_df.drop("_version")

    def appended(self, version: int | None = None) -> DataFrame:
        """Read an append-only table without a shuffle. Equals `read` if no row is ever replaced."""
        return self._rows(self._spans(version)).drop("_version")

    def lookup(self, wanted: DataFrame, version: int | None = None) -> DataFrame:
        """Return the stored rows whose keys occur in `wanted`, which should be cheap to recompute.

        `wanted` needs the leading key and the columns used by `part`; omitted keys match any value.
        """
        keys_df = wanted.select(*(key for key in self.keys if key in wanted.columns))
        leading_key = F.col(self.keys[0])
        partitions_agg = F.lit(None) if self.part is None else F.collect_set(self.part)
        stats_df = wanted.agg(
            F.count("*"), F.min(leading_key), F.max(leading_key), partitions_agg
        )
        row_count, min_key, max_key, partitions = stats_df.first()
        keys_df = broadcast_if_small(keys_df.distinct(), row_count)
        ranges = self._spans(version)
        matched_df = self._rows(ranges, partitions).where(
            leading_key.between(min_key, max_key)
        )
        matched_df = matched_df.join(keys_df, keys_df.columns, "left_semi")
        return (self._newest(matched_df) if ranges[1:] else matched_df).select(
            *self.schema.names
        )

    def _combine_up_to(self, version: int) -> None:
        tier_size = COMBINED_AT_ONCE
        while (version + 1) % tier_size == 0:
            compacted_range = _MergeRange(version + 1 - tier_size, version)
            source_ranges = [
                r for r in self._spans(version) if r.first >= compacted_range.first
            ]
            self._write(compacted_range, self._resolved(source_ranges))
            tier_size *= COMBINED_AT_ONCE

    def _spans(self, version: int | None = None) -> list[_MergeRange]:
        """Return the fewest stored ranges that cover all versions up to `version`, oldest first."""
        matches = (
            re.fullmatch(r"changes-(\d+)-(\d+)", name) for name in self.folder.names()
        )
        stored_ranges = (
            _MergeRange(int(match[1]), int(match[2])) for match in matches if match
        )
        selected_ranges: list[_MergeRange] = []
        for version_range in sorted(stored_ranges, key=lambda r: (r.first, -r.last)):
            is_covered = (
                selected_ranges and version_range.last <= selected_ranges[-1].last
            )
            if not is_covered and (version is None or version_range.last <= version):
                selected_ranges.append(version_range)
        return selected_ranges

    def _rows(
        self, ranges: Sequence[_MergeRange], parts: Collection[int] | None = None
    ) -> DataFrame:
        storage_schema = StructType([*self.schema, StructField("_version", LongType())])
        folders = [self._folder(version_range) for version_range in ranges]
        if self.part is not None:
            folders = [
                folder / name
                for folder in folders
                for name in folder.names()
                if (match := re.fullmatch(r"part=(-?\d+)", name))
                and (parts is None or int(match[1]) in parts)
            ]
        return read_folders(self.folder.spark, folders, storage_schema)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return top_n_per_key(rows, self.keys, [F.desc("_version")])

    def _resolved(self, ranges: Sequence[_MergeRange]) -> DataFrame:
        """Return the latest row per key without ranking the base (oldest, usually largest) range.

        Rows are much wider than their keys, so the changed keys are counted first. If there are
        few, they are broadcast to avoid shuffling the base. If they are unique, the changes need
        no deduplication shuffle either.
        """
        df = self._rows(ranges[:1])
        if ranges[1:]:
            delta_df = self._rows(ranges[1:])
            keys_df = delta_df.select(*self.keys)
            n_rows, n_keys = keys_df.agg(
                F.count("*"), F.count_distinct(F.struct("*"))
            ).first()
            unchanged_df = df.join(
                broadcast_if_small(keys_df, n_rows), self.keys, "left_anti"
            )
            df = (self._newest(delta_df) if n_keys < n_rows else delta_df).unionByName(
                unchanged_df
            )
        return df

    def _write(self, version_range: _MergeRange, rows: DataFrame) -> None:
        if self.part is None:
            self._folder(version_range).publish(rows.sortWithinPartitions(*self.keys))
            return
        partitioned_df = rows.withColumn("part", self.part)
        with clustered(
            partitioned_df, F.col("part"), ["part", *self.keys]
        ) as clustered_df:
            self._folder(version_range).publish(clustered_df, "part")

    def _folder(self, version_range: _MergeRange) -> Folder:
        return (
            self.folder
            / f"changes-{version_range.first:010d}-{version_range.last:010d}"
        )
