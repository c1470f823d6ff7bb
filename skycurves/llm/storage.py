"""Storage for intermediate tables and distribution of tokenizer vocabulary files.

Tables are written to storage shared by all executors, so only one step has to be recomputed after
an executor is lost.
"""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from skycurves.session import overridden, scratch_path, get_shared_folder
from skycurves.sources.folders import Folder

Store = Callable[[DataFrame], DataFrame]

MAX_VOCABULARY_BYTES = 256 << 20

_STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python workers are reused across steps and retain the memory used by their largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a new scratch table and read it back, leaving the table in place."""
    spark = df.sparkSession
    return _write_and_reload(df, Folder.at(spark, scratch_path(spark, purpose)))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes and reloads a DataFrame. Its tables are deleted on exit."""
    with Folder.at(spark, get_shared_folder(spark)).staging() as folder:
        yield lambda df: _write_and_reload(df, folder / uuid.uuid4().hex)


def collect_as_arrow(df: DataFrame) -> pa.Table:
    """Collect a small result to the driver as Arrow, without writing an intermediate table."""
    with overridden(df.sparkSession, _STEP_SETTINGS):
        return df.select("*").toArrow()


def _write_and_reload(df: DataFrame, folder: Folder) -> DataFrame:
    with overridden(df.sparkSession, _STEP_SETTINGS):
        df.write.parquet(folder.path)
    return folder.read(df.schema)


def vocabulary_path(filename: str) -> Path:
    """Resolve a file name against the `TOKENIZER_DIR` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], filename)


def broadcast_vocabulary(spark: SparkSession, path: str | Path) -> Broadcast:
    """Broadcast the bytes of a vocabulary file to the executors."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return spark.sparkContext.broadcast(Path(path).read_bytes())
