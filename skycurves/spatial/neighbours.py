"""Spatial searches on the sky: radius joins, nearest neighbours and neighbour counts.

Index the smaller table as the targets and pass the larger one as the probes. The targets are
counted per grid cell first. A small target table is broadcast, so the probes are not shuffled.
In dense cells, searches that do not return every pair avoid enumerating them all, and the full
radius join distributes the cell across many tasks to mitigate skew.
"""

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skycurves.functions.metrics import SPHERE, Metric
from skycurves.functions.sphere import position
from skycurves.scaling.frames import (
    broadcast_if_small,
    top_n_per_key,
    materialize,
    spread,
)
from skycurves.scaling.groups import with_group_aggregates
from skycurves.session import MAX_BROADCAST_ROWS, MAX_CELL_POINTS, get_size_limit
from skycurves.spatial.counting import count_by_boxes
from skycurves.spatial.grid import RESOLUTION_ARCSEC, JoinGrid
from skycurves.spatial.predecessors import predecessors_by_rank

# Factor by which the search radius shrinks at each recursion level in a dense cell.
NARROWING_FACTOR = 4


@dataclass(frozen=True)
class _SearchSpec:
    """Parameters of a nearest-neighbour search."""

    probe_keys: list[str]
    target_id: str
    count: int = 1
    tie_arcsec: float = 0.0


class SpatialIndex:
    """A grid index over target rows with `ra` and `dec`, reusable across probe tables.

    A probe matches a target if they are less than the radius apart and equal in the `on` columns.
    For `pairs`, the radius may be an expression over those columns. The rows are checkpointed
    unless `stored` indicates that they are already materialized.
    """

    def __init__(
        self,
        rows: DataFrame,
        radius_arcsec: float | Column,
        metric: Metric = SPHERE,
        on: Sequence[str] = (),
        stored: bool = False,
    ):
        self.rows = rows if stored else materialize(rows)
        self.grid = JoinGrid(radius_arcsec, metric, on)
        replicas = self.grid.copied(self.rows)
        cell_counts = replicas.groupBy(*self.grid.keys).count()
        n_replicas, max_count = (
            n or 0 for n in cell_counts.agg(F.sum("count"), F.max("count")).first()
        )
        self._few = n_replicas <= get_size_limit(rows.sparkSession, MAX_BROADCAST_ROWS)
        self._copies = broadcast_if_small(replicas, n_replicas)

        limit = get_size_limit(rows.sparkSession, MAX_CELL_POINTS)
        self._crowded: DataFrame | None = None
        if max_count > limit:
            salt_counts = cell_counts.select(
                *self.grid.keys, F.ceil(F.col("count") / limit).alias("_slices")
            )
            self._crowded = broadcast_if_small(
                materialize(salt_counts.where("_slices > 1"))
            )

    @property
    def crowded_cells(self) -> DataFrame | None:
        """The keys of the dense cells (over the per-cell target limit), or None if there are none."""
        return self._crowded

    def outside_crowds(self) -> Self:
        """Return a copy without skew handling, for probes known to lie outside dense cells."""
        index = copy(self)
        index._crowded = None
        return index

    def pairs(self, probes: DataFrame) -> DataFrame:
        """Join each probe to every target within the radius.

        Returns the columns of both and `sep_arcsec`, with the target's position renamed to
        `target_ra` and `target_dec`.
        """
        return self._joined(probes, "inner")

    def contenders(
        self,
        probes: DataFrame,
        target_keys: Sequence[str],
        group_col: str,
        order_by: Sequence[str],
    ) -> DataFrame:
        """Return a subset of `pairs` that includes each target's nearest probe per `group_col` value.

        Among equidistant probes, the first by `order_by` is always included. In dense cells the
        search is reversed: each target queries the probes, once per group present in its cells.
        """
        if self._crowded is None:
            return self.pairs(probes)
        grid, (dense_probes, sparse_probes) = self.grid, self._divided(probes)
        # Wrapping the key in a struct makes the join null-safe.
        keyed = dense_probes.withColumns(
            {"_per": F.struct(group_col), "_order": F.struct(*order_by)}
        )
        probe_index = SpatialIndex(
            keyed, grid.radius_arcsec, grid.metric, [*grid.on, "_per"]
        )
        cell_groups = (
            grid.placed(probe_index.rows).select(*grid.keys, "_per").distinct()
        )
        queries = materialize(
            grid.copied(self.rows).join(cell_groups, grid.keys).drop("_cell")
        )
        matches = probe_index.nearest(queries, [*target_keys, "_per"], "_order").drop(
            "_per", "_order"
        )
        renames = {
            "ra": "target_ra",
            "dec": "target_dec",
            "target_ra": "ra",
            "target_dec": "dec",
        }
        matches = matches.toDF(*(renames.get(name, name) for name in matches.columns))
        return self.outside_crowds().pairs(sparse_probes).unionByName(matches)

    def unmatched(self, probes: DataFrame) -> DataFrame:
        """Return the probes that have no target within the radius."""
        if self._crowded is None:
            return self.grid.join(self.grid.placed(probes), self._copies, "left_anti")
        join_keys, (dense_probes, sparse_probes) = [
            "ra",
            "dec",
            *self.grid.on,
        ], self._divided(probes)
        positions = dense_probes.select(*join_keys).distinct()
        dense_targets = self._crowds().select(*join_keys)
        matched = (
            count_by_boxes(positions, dense_targets, self.grid)
            .select(*join_keys)
            .distinct()
        )
        dense_unmatched = dense_probes.join(matched, join_keys, "left_anti")
        return (
            self.outside_crowds().unmatched(sparse_probes).unionByName(dense_unmatched)
        )

    def nearest(
        self,
        probes: DataFrame,
        probe_keys: Sequence[str],
        target_id: str,
        tie_arcsec: float = 0.0,
        how: str = "inner",
    ) -> DataFrame:
        """Match each probe to its nearest target, returning one row per probe key.

        Separations within `tie_arcsec` of the minimum are ties, broken by the smallest `target_id`.
        With `how="left"`, unmatched probes are kept.
        """
        pairs = self._candidates(
            probes, _SearchSpec(list(probe_keys), target_id, 1, tie_arcsec), how
        )
        distance = F.col("sep_arcsec")
        if tie_arcsec:
            pairs = self._with_closest(pairs, probe_keys)
            distance = distance - F.col("_closest") > tie_arcsec
        order_by = [distance.asc_nulls_last(), target_id]
        return top_n_per_key(pairs, probe_keys, order_by).drop("_closest")

    def nearest_few(
        self, probes: DataFrame, probe_keys: Sequence[str], target_id: str, k: int
    ) -> DataFrame:
        """Return the `k` nearest targets of each distinct probe, with a 1-based `rank`."""
        pairs = self._candidates(
            probes, _SearchSpec(list(probe_keys), target_id, k), "inner"
        )
        return top_n_per_key(pairs, probe_keys, ["sep_arcsec", target_id], k, "rank")

    def tallies(self, probes: DataFrame, lowest: Sequence[str] = ()) -> DataFrame:
        """Return partial counts of targets within the radius; sum `n_targets` for a probe's total.

        The result has the probe's columns, `n_targets`, and the non-position target columns, which
        can be used to filter or group the counts. Columns in `lowest` are aggregated to their
        minimum over the targets counted in each row. Unmatched probes are omitted.
        """

        def count_pairwise(probe_subset: DataFrame) -> DataFrame:
            pairs = (
                self.outside_crowds()
                .pairs(probe_subset)
                .drop("target_ra", "target_dec", "sep_arcsec")
            )
            return pairs.withColumn("n_targets", F.lit(1).cast("long"))

        if self._crowded is None:
            return count_pairwise(probes)
        dense_probes, sparse_probes = self._divided(probes)
        return count_pairwise(sparse_probes).unionByName(
            count_by_boxes(dense_probes, self._crowds(), self.grid, lowest)
        )

    def predecessors(self) -> DataFrame:
        """Return each target with `previous`, the largest `id` below its own within the radius.

        Targets must have an `id`. Also adds `rank`, the rank by id in a dense cell, or null elsewhere.
        """

        def find_pairwise(target_subset: DataFrame) -> DataFrame:
            neighbours = self._copies.selectExpr(
                *self.grid.keys, "ra", "dec", "id AS other"
            )
            return (
                self.grid.join(self.grid.placed(target_subset), neighbours, "inner")
                .groupBy(*target_subset.columns, F.lit(None).cast("long").alias("rank"))
                .agg(F.expr("max(if(other < id, other, NULL)) AS previous"))
            )

        if self._crowded is None:
            return find_pairwise(self.rows)
        dense_replicas = self.grid.copied(self.rows).join(
            self._crowded, self.grid.keys, "left_semi"
        )
        _, sparse_targets = self._divided(self.rows)
        return find_pairwise(sparse_targets).unionByName(
            predecessors_by_rank(dense_replicas, self.grid)
        )

    def _joined(self, probes: DataFrame, how: str) -> DataFrame:
        """Run the radius join. A left join emits a row per salt bucket in which a probe has no match.

        Broadcast targets are available to every task, so skewed probes can be repartitioned evenly.
        Otherwise salting bounds the targets per join key. A task's work is then proportional to its
        input bytes, which is what adaptive query execution balances when it splits a skewed key.
        """
        grid = self.grid
        cell_probes = self.grid.placed(probes)
        replicas = self._copies
        if self._crowded is not None and self._few:
            cell_probes = spread(cell_probes)
        elif self._crowded is not None:
            n_salts = F.coalesce("_slices", F.lit(1))
            probe_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
            target_salt = F.pmod(F.xxhash64(*self.rows.columns), n_salts)
            cell_probes = self._sliced(cell_probes, probe_salts)
            replicas = self._sliced(grid.copied(self.rows), target_salt)
            grid = replace(grid, on=[*grid.on, "_slice"])
        separation = grid.metric.separation(
            position(), position("target_ra", "target_dec")
        )
        return (
            grid.join(cell_probes, replicas, how)
            .drop("_slice")
            .withColumn("sep_arcsec", separation)
        )

    def _with_closest(self, pairs: DataFrame, probe_keys: Sequence[str]) -> DataFrame:
        """Add each probe's minimum separation. Only probes in dense cells can have many pairs."""
        min_separation = F.min("sep_arcsec")
        if self._crowded is None:
            return pairs.withColumn(
                "_closest", min_separation.over(Window.partitionBy(*probe_keys))
            )
        return with_group_aggregates(pairs, probe_keys, _closest=min_separation)

    def _sliced(self, rows: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = rows.join(self._crowded, self.grid.keys, "left")
        return with_salt_counts.select(*rows.columns, salt.alias("_slice"))

    def _divided(self, probes: DataFrame) -> list[DataFrame]:
        """Split the probes into those in dense cells and the rest."""
        cell_probes = self.grid.placed(probes)
        return [
            cell_probes.join(self._crowded, self.grid.keys, how).select(*probes.columns)
            for how in ("left_semi", "left_anti")
        ]

    def _crowds(self) -> DataFrame:
        """Return the candidate targets for probes in dense cells."""
        join_keys = ["ra", "dec", *self.grid.on]
        dense_replicas = self.grid.copied(self.rows).join(
            self._crowded, self.grid.keys, "left_semi"
        )
        return self.rows.join(
            materialize(dense_replicas.select(*join_keys).distinct()),
            join_keys,
            "left_semi",
        )

    def _candidates(self, probes: DataFrame, spec: _SearchSpec, how: str) -> DataFrame:
        """Return candidate pairs guaranteed to include each probe's nearest targets.

        Dense cells are searched recursively with a smaller radius first. Only the few probes
        that do not find enough targets there fall back to the full radius.
        """
        narrow_radius = self.grid.radius_arcsec / NARROWING_FACTOR
        if self._crowded is None or narrow_radius < spec.tie_arcsec + RESOLUTION_ARCSEC:
            return self._joined(probes, how)

        keys = spec.probe_keys
        metric = self.grid.metric
        on = self.grid.on
        dense_probes, sparse_probes = self._divided(probes)
        dense_probes = materialize(spread(dense_probes.dropDuplicates(keys), *keys))
        if dense_probes.isEmpty():
            return self._joined(probes, how)

        # Ties are broken by id, so only the smallest ids at each position can be selected.
        pruned_targets = top_n_per_key(
            self._crowds(), ["ra", "dec", *on], [spec.target_id], spec.count
        )
        narrow_index = SpatialIndex(pruned_targets, narrow_radius, metric, on)
        narrow_pairs = materialize(
            narrow_index._candidates(dense_probes, spec, "inner")
        )
        resolved_keys = materialize(
            narrow_pairs.where(F.col("sep_arcsec") + spec.tie_arcsec < narrow_radius)
            .groupBy(*keys)
            .count()
            .where(F.col("count") >= spec.count)
        )
        fallback_index = SpatialIndex(
            narrow_index.rows, self.grid.radius_arcsec, metric, on
        )
        return (
            self.outside_crowds()
            ._joined(sparse_probes, how)
            .unionByName(narrow_pairs.join(resolved_keys, keys, "left_semi"))
            .unionByName(
                fallback_index._joined(
                    dense_probes.join(resolved_keys, keys, "left_anti"), how
                )
            )
        )
