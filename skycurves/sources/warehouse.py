"""Named tables organised by zone.

Each table is an external Parquet table in the Spark catalog, partitioned by band and sorted by
zone and ra, so zone range queries benefit from partition pruning and page skipping. Overwriting a
table writes a new version directory and repoints the catalog entry; older versions are retained.
"""

import hashlib
import json
import logging
import re
from contextlib import AbstractContextManager
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skycurves.functions.zones import (
    ZoneRange,
    compute_band,
    get_overlapping_bands,
    compute_zone,
)
from skycurves.sources.folders import (
    Folder,
    clustered,
    rebalance_by_key,
    sorted_in_place,
)

log = logging.getLogger(__name__)

ZONE_BAND = "zone_band"

# Each band is written in strips of this many zones, so that a file covers only part of its band.
ZONES_PER_STRIP = 25

# Written last in a version directory, so it also serves as the commit marker.
_SCHEMA_FILE = "_schema.json"

_NAME = re.compile(r"[a-z][a-z0-9_]*")


def partition_by_zone(
    df: DataFrame, gathered: bool = False
) -> AbstractContextManager[DataFrame]:
    """Cluster and sort rows by `zone` for a write partitioned by `ZONE_BAND`.

    Set `gathered` to skip the shuffle when each input file or task already covers few bands.
    If that does not hold, the same rows are written, but to more and smaller files.
    """
    zone = F.col("zone")
    sort_cols = [ZONE_BAND, "zone", "ra"]
    banded_df = df.withColumn(ZONE_BAND, compute_band(zone))
    if gathered:
        return sorted_in_place(banded_df, sort_cols)
    return clustered(banded_df, F.floor(zone / ZONES_PER_STRIP), sort_cols)


def repartition_by_declination(df: DataFrame) -> DataFrame:
    """Repartition arbitrarily ordered rows by declination strip."""
    return rebalance_by_key(df, F.floor(compute_zone(F.col("dec")) / ZONES_PER_STRIP))


class Warehouse:
    """A collection of zone-partitioned tables under one root directory.

    The tables share a catalog database, named by default from a hash of the root path. If a
    session's catalog lacks a table's latest version, it is discovered in storage and registered.
    """

    def __init__(self, spark: SparkSession, path: str, database: str | None = None):
        self.spark = spark
        self.folder = Folder.at(spark, path)
        digest = hashlib.sha256(self.folder.path.encode()).hexdigest()
        self.database = _checked(database or f"sky_{digest[:16]}")

    def save(self, name: str, df: DataFrame, gathered: bool = False) -> None:
        """Create or replace the named table.

        A DataFrame without a `zone` column, such as a report, is stored unpartitioned. See
        `partition_by_zone` for `gathered`.
        """
        if "zone" not in df.columns:
            self._write(name, df)
            return
        with partition_by_zone(df, gathered) as clustered_df:
            self._write(name, clustered_df, ZONE_BAND)

    def has(self, name: str) -> bool:
        """Return whether the named table has a committed version."""
        return self._current(name) is not None

    def names(self) -> list[str]:
        """List the names of all tables with a committed version."""
        return [
            name
            for name in self.folder.names()
            if _NAME.fullmatch(name) and self.has(name)
        ]

    def load(self, name: str, *zone_ranges: ZoneRange) -> DataFrame:
        """Load a table, optionally filtered to zone ranges. Zone boundary replicas are included."""
        df = self.spark.table(self.sql_name(name))
        if zone_ranges:
            bands = sorted(
                {band for r in zone_ranges for band in get_overlapping_bands(r)}
            )
            zone_filters = (
                F.col("zone").between(start, end - 1) for start, end in zone_ranges
            )
            df = df.where(F.col(ZONE_BAND).isin(bands) & reduce(or_, zone_filters))
        return df.drop(ZONE_BAND)

    def sql_name(self, name: str) -> str:
        """Ensure the catalog points to a table's latest version and return its qualified name."""
        version_dir = self._current(name)
        if version_dir is None:
            raise LookupError(f"no finished table {name!r} in {self.folder.path}")
        full_name = f"{self.database}.{name}"
        catalog = self.spark.catalog
        if catalog.tableExists(full_name):
            catalog_entry = catalog.getTable(full_name)
            if catalog_entry.description == version_dir.path:
                return full_name
            # Dropping an external table keeps its files. The warehouse owns no other table type.
            if catalog_entry.tableType != "EXTERNAL":
                raise FileExistsError(
                    f"{full_name} is a table that this warehouse did not make"
                )
            self.spark.sql(f"DROP TABLE {full_name}")
        self._register(full_name, version_dir)
        return full_name

    def _write(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        table_dir = self.folder / _checked(name)
        version_dir = (
            table_dir / f"v{max(self._version_numbers(table_dir), default=0) + 1:06d}"
        )
        log.info("writing %s", version_dir.path)
        df.write.parquet(version_dir.path, partitionBy=partition_by)
        with version_dir.staging() as staging:
            staging.write_file(_SCHEMA_FILE, df.schema.json().encode())
            (staging / _SCHEMA_FILE).move_to(version_dir / _SCHEMA_FILE)
        self.sql_name(name)

    def _register(self, full_name: str, version_dir: Folder) -> None:
        schema = StructType.fromJson(json.loads(version_dir.read_file(_SCHEMA_FILE)))
        partition_clause = (
            f"PARTITIONED BY ({ZONE_BAND})" if ZONE_BAND in schema.names else ""
        )
        root = _quote_sql_string(self.folder.path)
        location = _quote_sql_string(version_dir.path)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {root}")
        self.spark.sql(
            f"CREATE TABLE {full_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"{partition_clause} LOCATION {location} COMMENT {location}"
        )
        if partition_clause:
            self.spark.catalog.recoverPartitions(full_name)

    def _current(self, name: str) -> Folder | None:
        table_dir = self.folder / _checked(name)
        version_dirs = (
            table_dir / f"v{n:06d}" for n in reversed(self._version_numbers(table_dir))
        )
        return next(
            (folder for folder in version_dirs if (folder / _SCHEMA_FILE).exists()),
            None,
        )

    @staticmethod
    def _version_numbers(table_dir: Folder) -> list[int]:
        return sorted(
            int(name[1:]) for name in table_dir.names() if re.fullmatch(r"v\d+", name)
        )


def _checked(name: str) -> str:
    if not _NAME.fullmatch(name):
        raise ValueError(
            f"{name!r} is no valid name: use lower-case letters, digits and '_'"
        )
    return name


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
