"""Object light curves stored as one shard per declination band."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skycurves import schemas
from skycurves.functions.zones import ZONES_PER_BAND
from skycurves.sources.folders import Folder, read_folders, write_by_key

# Shard name fields: base name, start zone (inclusive) and end zone (exclusive).
_NAME_FORMAT = "%s_zone%05d_%05d"


class ShardSet:
    """The shards in a directory that share a base name."""

    def __init__(self, spark: SparkSession, path: str, base_name: str):
        self.folder = Folder.at(spark, path)
        self.base_name = base_name
        # A processed band with no light curves gets a marker here instead of a shard.
        self._empty = self.folder / "_empty"

    def name_of(self, band_start: Column) -> Column:
        """Return a column expression for a band's shard name."""
        zone_bounds = band_start, band_start + ZONES_PER_BAND
        return F.format_string(_NAME_FORMAT, F.lit(self.base_name), *zone_bounds)

    def finished_bands(self) -> set[int]:
        """Return the bands that have a shard or an empty marker and need no rebuild."""
        return {*self._bands_in(self.folder), *self._bands_in(self._empty)}

    def write(
        self, curves_df: DataFrame, bands: Iterable[int], gathered: bool = False
    ) -> None:
        """Write all light curves of `bands` in one job. See `write_by_key` for `gathered`."""
        with self.folder.staging() as staging:
            df = curves_df.withColumn("shard", F.col("band_start"))
            sort_cols = ["zone", "objid"]
            get_shard = write_by_key(
                df, "shard", staging / "shards", sort_cols, gathered=gathered
            )
            for band in bands:
                if (shard := get_shard(band)).exists():
                    shard.move_to(self.folder / self._name(band))
                else:
                    (self._empty / self._name(band)).create()

    def read(self) -> DataFrame:
        """Read all completed shards into one DataFrame."""
        shards = (
            self.folder / self._name(band) for band in self._bands_in(self.folder)
        )
        return read_folders(self.folder.spark, shards, schemas.OBJECT_CURVES)

    def _name(self, band: int) -> str:
        return _NAME_FORMAT % (self.base_name, band, band + ZONES_PER_BAND)

    def _bands_in(self, folder: Folder) -> list[int]:
        pattern = re.compile(rf"{re.escape(self.base_name)}_zone(-?\d+)_\d+")
        matches = filter(None, map(pattern.fullmatch, folder.names()))
        return [
            int(match[1]) for match in matches if match[0] == self._name(int(match[1]))
        ]
