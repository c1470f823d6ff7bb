"""Atomic writes to output folders.

Every job writes to its own staging folder and then renames the result into place. An existing
output is therefore complete, so a restarted job only needs to check for existence. This module
never deletes or overwrites an output.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Self

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import ArrayType, FloatType, StructType

from skycurves.session import CODEGEN_SETTINGS, overridden

log = logging.getLogger(__name__)

# Sidecar file recording the parameters used to produce an output.
_SETTINGS_FILE = "_settings.json"

_WRITE_SETTINGS = {
    **CODEGEN_SETTINGS,
    # Keeps all cores busy when even a small table is written to many files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}

# Whole-stage codegen for wide rows produces a method that runs slowly until it is JIT-compiled,
# which takes many seconds. Above this size in bytes, Spark uses a small method per operator.
_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
_WIDE_METHOD_BYTES = "1500"

# Like the float columns, these have a distinct value for nearly every detection.
_HIGH_CARDINALITY_COLUMNS = ("det_id", "ra", "dec")
_FLOAT_ARRAY = ArrayType(FloatType())


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop-compatible file system."""

    spark: SparkSession = field(repr=False)
    path: str
    _files: JavaObject = field(repr=False)
    _path_class: JavaClass = field(repr=False)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self:
        """Return the folder at a path or URI, which need not exist."""
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = path_class(str(path))
        fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(spark, fs.makeQualified(hadoop_path).toString(), fs, path_class)

    def __truediv__(self, name: str) -> Self:
        if ".." in name.split("/"):
            raise ValueError(f"{name!r} leads out of {self.path}")
        return replace(self, path=f"{self.path}/{name}")

    def beside(self, path: str) -> Self:
        """Return the folder at another fully qualified path on the same file system."""
        return replace(self, path=path)

    @cached_property
    def _handle(self) -> JavaObject:
        return self._path_class(self.path)

    @property
    def parent(self) -> Self:
        """The parent folder."""
        return replace(self, path=self.path.rpartition("/")[0])

    @property
    def literal(self) -> str:
        """The path with glob characters escaped, so that Spark's readers treat it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._handle)

    def holds(self, pattern: str) -> bool:
        """Return whether any path under this folder matches a glob pattern."""
        return bool(
            self._files.globStatus(self._path_class(f"{self.literal}/{pattern}"))
        )

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._handle) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._files.mkdirs(self._handle)

    def move_to(self, target: Self) -> None:
        """Rename this folder to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        target.parent.create()
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_file(self, name: str) -> bytes:
        """Read the contents of a small file in the folder."""
        stream = self._files.open((self / name)._handle)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_file(self, name: str, contents: bytes) -> None:
        """Write a small file to the folder, failing if the file already exists."""
        stream = self._files.create((self / name)._handle, False)
        try:
            stream.write(contents)
        finally:
            stream.close()

    @contextmanager
    def staging(self) -> Iterator[Self]:
        """Yield a new hidden staging subfolder and delete it recursively on exit."""
        staging_folder = self / f"_staging-{uuid.uuid4().hex}"
        staging_folder.create()
        try:
            yield staging_folder
        finally:
            self._files.delete(staging_folder._handle, True)

    def publish(self, rows: DataFrame, partition_by: str | None = None) -> None:
        """Atomically create this folder with `rows` written as Parquet."""
        with self.parent.staging() as staging_folder:
            rows.write.parquet((staging_folder / "rows").path, partitionBy=partition_by)
            (staging_folder / "rows").move_to(self)

    def publish_once(
        self, build: Callable[[], DataFrame], settings: Mapping[str, object]
    ) -> None:
        """Publish the result of `build`, or reuse an existing output with the same settings.

        Raises ValueError if the existing output was produced with different settings.
        """
        if not self.exists():
            with self.parent.staging() as staging_folder:
                build().write.parquet((staging_folder / "rows").path)
                (staging_folder / "rows").write_file(
                    _SETTINGS_FILE, json.dumps(settings).encode()
                )
                (staging_folder / "rows").move_to(self)
        elif (stored := self.settings()) == settings:
            log.warning("reusing %s", self.path)
        else:
            raise ValueError(
                f"{self.path} was made with {stored}, not {settings}; use a new path"
            )

    def settings(self) -> dict:
        """Return the settings recorded by `publish_once`."""
        return json.loads(self.read_file(_SETTINGS_FILE))

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the folder as Parquet with the given schema."""
        return read_folders(self.spark, [self], schema)


def read_folders(
    spark: SparkSession, folders: Iterable[Folder], schema: StructType | str
) -> DataFrame:
    """Read any number of Parquet folders into a single DataFrame."""
    with limit_listing_parallelism(spark):
        return spark.read.schema(schema).parquet(
            *(folder.literal for folder in folders)
        )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of one per folder."""
    cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        # Checking a glob path for streaming sink metadata would only log a warning.
        "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true",
    }
    return overridden(spark, settings)


def wide_table_write_settings(
    spark: SparkSession, schema: StructType
) -> AbstractContextManager[None]:
    """Temporarily limit codegen method size and Parquet dictionary encoding for a wide table.

    Measured values rarely repeat, and trying to dictionary-encode them takes much of the write time.
    """
    paths = [col.name for col in schema if col.dataType == FloatType()]
    paths += [
        f"{col.name}.list.element" for col in schema if col.dataType == _FLOAT_ARRAY
    ]
    plain_encoding = {
        f"parquet.enable.dictionary#{path}": "false"
        for path in (*_HIGH_CARDINALITY_COLUMNS, *paths)
    }
    return overridden(spark, {_METHOD_LIMIT: _WIDE_METHOD_BYTES, **plain_encoding})


@contextmanager
def clustered(
    rows: DataFrame, key: Column, order: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield `rows` clustered by `key` and sorted within partitions, ready for writing.

    Rebalancing, unlike repartitioning, splits a skewed key across tasks.
    """
    spark = rows.sparkSession
    limit = min(spark.conf.get(_METHOD_LIMIT), _WRITE_SETTINGS[_METHOD_LIMIT], key=int)
    with overridden(spark, {**_WRITE_SETTINGS, _METHOD_LIMIT: limit}):
        yield rebalance_by_key(rows, key).sortWithinPartitions(*order)


def rebalance_by_key(rows: DataFrame, key: Column) -> DataFrame:
    """Rebalance rows by `key` into evenly sized partitions."""
    return (
        rows.withColumn("_cluster", key).hint("rebalance", "_cluster").drop("_cluster")
    )


@contextmanager
def sorted_in_place(rows: DataFrame, order: Sequence[str]) -> Iterator[DataFrame]:
    """Yield already clustered `rows` sorted within partitions, for writing without a shuffle.

    Each task sorts all it reads, so input partitions are capped at the advisory partition size.
    """
    spark = rows.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    with overridden(
        spark, {**_WRITE_SETTINGS, "spark.sql.files.maxPartitionBytes": advisory_size}
    ):
        yield rows.sortWithinPartitions(*order)


def write_by_key(
    rows: DataFrame,
    key: str,
    target: Folder,
    order: Sequence[str] = (),
    columns: Sequence[str] = (),
    gathered: bool = False,
) -> Callable[[int], Folder]:
    """Write Parquet partitioned by the integer column `key`, in a single job.

    `columns` are SQL expressions to write instead of the input columns. They are evaluated after
    the shuffle to keep the shuffled rows narrow. Returns a function that maps a key value to its
    partition folder, which does not exist if the value has no rows.

    Set `gathered` to skip the shuffle when each input partition already holds few distinct keys.
    """
    order = [key, *order]
    write_context = (
        sorted_in_place(rows, order) if gathered else clustered(rows, rows[key], order)
    )
    with write_context as sorted_df:
        output_df = sorted_df.selectExpr(key, *columns) if columns else sorted_df
        output_df.write.partitionBy(key).parquet(target.path)
    return lambda value: target / f"{key}={value}"
