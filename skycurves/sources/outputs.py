"""Read and write converted outputs: one position output and one data output per match file.

Outputs mirror the directory layout of the match files. Each output is a directory of Parquet part
files, so a large match file can be written and read by many tasks in parallel.
"""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from itertools import batched
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skycurves import schemas
from skycurves.functions.paths import DATA_PATTERN, POSITION_PATTERN, unquote_uri
from skycurves.sources.folders import Folder, limit_listing_parallelism, write_by_key

_RENAME_THREADS = 16
_RENAMES_PER_BATCH = 10_000


def read_positions(
    spark: SparkSession,
    data_path: str,
    pattern: str = POSITION_PATTERN,
    missing_ok: bool = False,
) -> DataFrame:
    """Read the position outputs that match a glob pattern, adding each row's `out_path`.

    Raises `FileNotFoundError` if outputs exist but none match, unless `missing_ok` is set.
    """
    return _read_outputs(
        Folder.at(spark, data_path), pattern, schemas.POSITION_OUTPUT, missing_ok
    )


def read_data(
    spark: SparkSession,
    data_path: str,
    pattern: str = DATA_PATTERN,
    missing_ok: bool = False,
) -> DataFrame:
    """Read the data outputs that match a glob pattern. See `read_positions` for details."""
    return _read_outputs(
        Folder.at(spark, data_path), pattern, schemas.DATA_OUTPUT, missing_ok
    )


def list_outputs(spark: SparkSession, data_path: str, pattern: str) -> DataFrame:
    """List the `out_path` of every output that matches a glob pattern, without opening files."""
    root = Folder.at(spark, data_path)
    files_df = _load_matching(
        spark.read.format("binaryFile"), root, pattern, missing_ok=True
    )
    return files_df.select(_out_path(root, pattern).alias("out_path")).distinct()


@dataclass(frozen=True)
class StagedOutputs:
    """Outputs of one type for a batch of match files, staged but not yet committed."""

    folder: Folder
    schema: StructType
    folder_of: Callable[[int], Folder]

    @classmethod
    def write(
        cls, df: DataFrame, select_exprs: Sequence[str], staging_dir: Folder
    ) -> Self:
        """Write one directory per `file_id`, projecting the rows with `select_exprs`."""
        get_output_dir = write_by_key(
            df, "file_id", staging_dir, ["matchid"], select_exprs
        )
        return cls(staging_dir, df.selectExpr(*select_exprs).schema, get_output_dir)

    def publish(self, root: Folder, files: Iterable[tuple[int, str]]) -> None:
        """Move each staged output to its path under `root`, unless a completed one exists there.

        Like a normal Spark write commit, this takes one rename per output and rewrites no data.
        A match file with no rows gets an empty output, so a restart treats it as processed.
        """
        empty_parquet = self._empty_part()

        def publish_output(file_entry: tuple[int, str]) -> None:
            file_id, out_path = file_entry
            staged_dir = self.folder_of(file_id)
            if not staged_dir.exists():
                staged_dir.write_file("part-00000.parquet", empty_parquet)
            with suppress(FileExistsError):
                staged_dir.move_to(root / out_path)

        with ThreadPoolExecutor(_RENAME_THREADS) as pool:
            for batch in batched(files, _RENAMES_PER_BATCH):
                list(pool.map(publish_output, batch))

    def _empty_part(self) -> bytes:
        template = self.folder / "empty"
        self.folder.spark.read.schema(self.schema).parquet().write.parquet(
            template.path
        )
        return template.read_file(
            next(n for n in template.names() if n.endswith(".parquet"))
        )


def _read_outputs(
    root: Folder, pattern: str, schema: StructType, missing_ok: bool
) -> DataFrame:
    reader = root.spark.read.format("parquet").schema(schema)
    df = _load_matching(reader, root, pattern, missing_ok)
    return df.select(_out_path(root, pattern).alias("out_path"), "*")


def _load_matching(
    reader: DataFrameReader, root: Folder, pattern: str, missing_ok: bool
) -> DataFrame:
    # Recursive lookup disables partition discovery, so a directory like "batch=7" adds no column.
    reader = reader.option("recursiveFileLookup", True)
    try:
        with limit_listing_parallelism(root.spark):
            return reader.load([f"{root.literal}/{pattern}"] if root.exists() else [])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        if not missing_ok and root.holds(POSITION_PATTERN):
            raise FileNotFoundError(
                f"no output in {root.path} matches {pattern!r}"
            ) from error
        return reader.load([])


def _out_path(root: Folder, pattern: str) -> Column:
    """Extract the part of each row's source file path that matched the pattern."""
    relative_path = F.substr(
        unquote_uri(F.col("_metadata.file_path")), F.lit(len(root.path) + 2)
    )
    return F.substring_index(relative_path, "/", pattern.count("/") + 1)
