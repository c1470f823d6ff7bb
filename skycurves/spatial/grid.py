"""Uniform grids that turn a distance join into an equi-join.

Both sides of the join need `ra` and `dec` columns. Each *probe* is assigned to its own cell and
each *target* is replicated to the few cells within the radius, so a close pair matches exactly once.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycurves.functions.metrics import SPHERE, Metric
from skycurves.functions.sphere import position
from skycurves.scaling.frames import broadcast_if_small, materialize

# Cell size in join radii. Larger cells mean less replication but more candidates per probe.
CELL_RADII = 6

# Distance in arcsec below which double-precision coordinates cannot distinguish points.
RESOLUTION_ARCSEC = 1e-8

_BITS_PER_AXIS = 21


def cell_key(indexes: Iterable[Column]) -> Column:
    """Pack a cell's indexes on up to three axes into one bigint key.

    Keys collide for cells about two million steps apart. A collision can add a join candidate,
    which the distance filter then removes, but never drops or duplicates a match.
    """
    bit_fields = (
        F.shiftleft(index.bitwiseAND(2**_BITS_PER_AXIS - 1), axis * _BITS_PER_AXIS)
        for axis, index in enumerate(indexes)
    )
    # Make the key non-nullable so Spark does not evaluate it a second time for a null check.
    return F.coalesce(reduce(add, bit_fields), F.lit(0))


def cell_index(key: Column, axis: int) -> Column:
    """Unpack the signed index for one axis from a cell key."""
    return F.shiftright(
        F.shiftleft(key, 64 - (axis + 1) * _BITS_PER_AXIS), 64 - _BITS_PER_AXIS
    )


def containing_cell_key(coordinates: Sequence[Column], size: float | Column) -> Column:
    """Return the key of the cell containing a point."""
    return cell_key(F.floor(coordinate / size) for coordinate in coordinates)


def replicate_to_cells(
    df: DataFrame,
    coordinates: Sequence[Column],
    size: float | Column,
    margin: float | Column,
) -> DataFrame:
    """Replicate each row to every cell within `margin` of it, adding the cell key as `_cell`."""
    index_cols = [f"_step{axis}" for axis in range(len(coordinates))]
    df = df.withColumns(dict(zip(index_cols, coordinates)))
    for name in index_cols:
        low = F.floor((F.col(name) - margin) / size)
        high = F.floor((F.col(name) + margin) / size)
        df = df.withColumn(name, F.explode(F.sequence(low, high)))
    return df.withColumn("_cell", cell_key(map(F.col, index_cols))).drop(*index_cols)


@dataclass(frozen=True)
class JoinGrid:
    """A spatial join grid defined by a radius, a metric and additional equi-join keys (`on`).

    The radius may be an expression over the `on` columns.
    """

    radius_arcsec: float | Column
    metric: Metric = SPHERE
    on: Sequence[str] = ()

    @property
    def keys(self) -> list[str]:
        """The join key columns that identify a cell."""
        return ["_cell", *self.on]

    def placed(self, probes_df: DataFrame) -> DataFrame:
        """Assign each probe to the cell that contains it."""
        coordinates = self.metric.coordinates(position())
        return probes_df.withColumn(
            "_cell", containing_cell_key(coordinates, self._reach * CELL_RADII)
        )

    def copied(self, targets_df: DataFrame) -> DataFrame:
        """Replicate each target to every cell that could contain a matching probe."""
        coordinates = self.metric.coordinates(position())
        return replicate_to_cells(
            targets_df, coordinates, self._reach * CELL_RADII, self._reach
        )

    def join(
        self, probe_cells_df: DataFrame, target_cells_df: DataFrame, how: str
    ) -> DataFrame:
        """Join pairs within the radius; target positions become `target_ra` and `target_dec`."""
        rename_map = {name: f"target_{name}" for name in ["ra", "dec", *self.keys]}
        target_position = position("target_ra", "target_dec")
        within_radius = self.metric.within(
            position(), target_position, self.radius_arcsec
        )
        condition = [
            *(F.col(name) == F.col(rename_map[name]) for name in self.keys),
            within_radius,
        ]
        joined_df = probe_cells_df.join(
            target_cells_df.withColumnsRenamed(rename_map), condition, how
        )
        return joined_df.drop("_cell", *(rename_map[name] for name in self.keys))

    def near_any(self, probes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
        """Prefilter probes to cells near a target, keeping all matches and some false positives."""
        cells_df = broadcast_if_small(
            materialize(self.copied(targets_df).select(*self.keys).distinct())
        )
        return (
            self.placed(probes_df)
            .join(cells_df, self.keys, "left_semi")
            .select(*probes_df.columns)
        )

    @property
    def _reach(self) -> float | Column:
        return (self.radius_arcsec + RESOLUTION_ARCSEC) / 3600
