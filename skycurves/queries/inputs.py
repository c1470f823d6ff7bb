"""Input DataFrames shared across queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skycurves.operators import matching
from skycurves.operators.conversion import MatchFileHeaders, to_long, to_wide
from skycurves.operators.families import resolved_pairs
from skycurves.operators.object_curves import (
    PHOTOMETRY_FIELDS,
    build_object_light_curves,
)
from skycurves.operators.positions import mean_positions
from skycurves.operators.releases import union_releases
from skycurves.operators.zoning import with_subzone_copies
from skycurves.plans.conversion import Conversion
from skycurves.scaling.frames import materialize
from skycurves.session import scratch_path
from skycurves.sources import archive
from skycurves.spatial.neighbours import SpatialIndex


class Inputs:
    """Lazily built DataFrames for one archive. Spark prunes unused columns from each plan."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return archive.read_table(self.spark, self.path, name)

    def convert(self, **options: bool | str) -> Conversion:
        """Convert the archive into a new folder and return the completed job."""
        job = Conversion(
            self.spark, self.path, scratch_path(self.spark, "converted"), **options
        )
        job.run()
        return job

    @cached_property
    def headers(self) -> MatchFileHeaders:
        """The match file headers."""
        return MatchFileHeaders(self.table(archive.MATCHFILES))

    @cached_property
    def accepted(self) -> DataFrame:
        """The valid detections of persistent sources."""
        return self.headers.accept(self.table(archive.SOURCES))

    @cached_property
    def transients(self) -> DataFrame:
        """The valid detections of transients."""
        return self.headers.accept(self.table(archive.TRANSIENTS), transient=True)

    @cached_property
    def sources(self) -> DataFrame:
        """The mean position of each persistent source."""
        return mean_positions(self.accepted)

    @cached_property
    def pairs(self) -> DataFrame:
        """The resolved (primary, member) source pairs."""
        return materialize(resolved_pairs(with_subzone_copies(self.sources)))

    @cached_property
    def detections(self) -> DataFrame:
        """The detections from both releases in wide format, excluding edge copies."""
        return union_releases(to_wide(self.accepted), self.table(archive.RELEASE))

    @cached_property
    def objects(self) -> DataFrame:
        """The objects in the external catalog."""
        return matching.catalog_objects(self.table(archive.CATALOG))

    @cached_property
    def stars(self) -> DataFrame:
        """The known variable stars."""
        return self.table(archive.VARIABLE_STARS).drop("remarks")

    @cached_property
    def matches(self) -> DataFrame:
        """All (detection row, object) pairs within the match radius."""
        return matching.match_all(to_long(self.detections), self.objects)

    @cached_property
    def best_matches(self) -> DataFrame:
        """The closest detection per object and exposure."""
        object_index = SpatialIndex(self.objects, matching.CATALOG_RADIUS_ARCSEC)
        return matching.match_best(to_long(self.detections), object_index)

    @cached_property
    def object_curves(self) -> DataFrame:
        """The light curve of each matched object, with its photometry arrays."""
        return build_object_light_curves(self.best_matches, PHOTOMETRY_FIELDS)
