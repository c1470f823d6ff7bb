"""Readers for the input tables, each stored as a Parquet file or folder in the archive folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycurves import schemas
from skycurves.scaling.frames import union_all

SOURCES = "sourcedata"
TRANSIENTS = "transientdata"
MATCHFILES = "matchfiles"
CONVERTED_FILES = "converted_files"
RELEASE = "release_detections"
CATALOG = "catalog_objects"
VARIABLE_STARS = "variable_stars"
WITHDRAWN_EXPOSURES = "withdrawn_exposures"

TABLES = {
    SOURCES: schemas.RAW_DETECTIONS,
    TRANSIENTS: schemas.RAW_DETECTIONS,
    MATCHFILES: schemas.MATCHFILES,
    CONVERTED_FILES: schemas.CONVERTED_FILES,
    RELEASE: schemas.RELEASE_DETECTIONS,
    CATALOG: schemas.CATALOG_OBJECTS,
    VARIABLE_STARS: schemas.VARIABLE_STARS,
    WITHDRAWN_EXPOSURES: schemas.WITHDRAWN_EXPOSURES,
}


def read_table(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{archive}/{name}.parquet")


def read_table_with_inferred_schema(
    spark: SparkSession, archive: str, name: str
) -> DataFrame:
    """Read an input table with schema inference, to expose issues a declared schema would mask."""
    return spark.read.parquet(f"{archive}/{name}.parquet")


def read_detections(
    spark: SparkSession, archive: str, table_names: Sequence[str]
) -> DataFrame:
    """Read and union the given raw detection tables, adding a `source_table` column."""
    return union_all(
        read_table(spark, archive, name).select(F.lit(name).alias("source_table"), "*")
        for name in table_names
    )


def register_views(spark: SparkSession, archive: str) -> None:
    """Register each input table as a temporary view of the same name."""
    for name in TABLES:
        read_table(spark, archive, name).createOrReplaceTempView(name)
