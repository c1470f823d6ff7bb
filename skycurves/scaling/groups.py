"""Medians, running sums and previous values within groups of any size.

A window function processes each group in a single task. That is the cheapest plan for a light
curve of a few hundred points, but does not scale to a skewed key holding a third of the table.
`Groups` counts rows first, then uses window functions for small groups (`SmallGroups`) and
range-partitions the rest across tasks (`RangePartitionedGroups`). Both implement the same
interface with the same results, so each operator only needs to be written once.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skycurves.scaling.frames import (
    broadcast_if_small,
    top_n_per_key,
    materialize,
    spread,
    union_all,
)
from skycurves.session import MAX_GROUP_ROWS, get_size_limit, get_task_count

# Ascending sort keys that uniquely identify each row within a group.
Order = Sequence[str | Column]


@dataclass(frozen=True)
class GroupedRows(ABC):
    """A DataFrame and its grouping keys. Each `with_` method adds columns and keeps every row."""

    rows: DataFrame
    keys: list[str]

    @abstractmethod
    def with_totals(self, **aggregates: Column) -> Self:
        """Add group-level aggregates, each a single function call such as a sum or a count."""

    @abstractmethod
    def with_medians(self, **values: Column) -> Self:
        """Add the group's exact medians of the non-null values."""

    @abstractmethod
    def with_previous(self, order: Order, **values: Column) -> Self:
        """Add the last non-null values preceding the current row."""

    @abstractmethod
    def with_running_sums(self, order: Order, **values: Column) -> Self:
        """Add running sums of the non-null values, including the current row."""

    def with_rank(self, name: str, order: Order) -> Self:
        """Add a 1-based row number within each group."""
        return self.with_running_sums(order, **{name: F.lit(1)})

    def with_columns(self, **columns: Column) -> Self:
        """Add columns computed from row-level expressions."""
        return self.holding(self.rows.withColumns(columns))

    def where(self, condition: Column) -> Self:
        """Filter rows by a condition."""
        return self.holding(self.rows.where(condition))

    def divided_by(self, key: str) -> Self:
        """Add a non-null column to the grouping keys."""
        return replace(self, keys=[*self.keys, key])

    def holding(self, df: DataFrame) -> Self:
        """Return the same grouping over `df`, which must be derived from the current rows."""
        return replace(self, rows=df)

    def aggregate(self, *extra_keys: str, **aggregates: Column) -> DataFrame:
        """Aggregate by the grouping keys and any `extra_keys`."""
        agg_exprs = (agg.alias(name) for name, agg in aggregates.items())
        return self.rows.groupBy(*self.keys, *extra_keys).agg(*agg_exprs)


class SmallGroups(GroupedRows):
    """Groups known to fit in one task. Chained operations share a single shuffle."""

    def with_totals(self, **aggregates: Column) -> Self:
        window = Window.partitionBy(*self.keys)
        return self.with_columns(
            **{name: agg.over(window) for name, agg in aggregates.items()}
        )

    def with_medians(self, **values: Column) -> Self:
        return self.with_totals(
            **{name: F.median(value) for name, value in values.items()}
        )

    def with_previous(self, order: Order, **values: Column) -> Self:
        window = self._rows_up_to(order, -1)
        return self.with_columns(
            **{
                name: F.last(value, ignorenulls=True).over(window)
                for name, value in values.items()
            }
        )

    def with_running_sums(self, order: Order, **values: Column) -> Self:
        window = self._rows_up_to(order, Window.currentRow)
        return self.with_columns(
            **{name: F.sum(value).over(window) for name, value in values.items()}
        )

    def _rows_up_to(self, order: Order, frame_end: int) -> WindowSpec:
        window = Window.partitionBy(*self.keys).orderBy(*order)
        return window.rowsBetween(Window.unboundedPreceding, frame_end)


class RangePartitionedGroups(GroupedRows):
    """Groups too large for one task.

    Ordered operations range-partition the rows, compute within each partition, and then merge in
    the carry-over from the group's earlier partitions. This needs only one summary row per group
    and partition.
    """

    def with_totals(self, **aggregates: Column) -> Self:
        return self._joined(self.aggregate(**aggregates))

    def with_medians(self, **values: Column) -> Self:
        grouped = self
        for name, value in values.items():
            histogram = self.with_columns(_value=value).where(
                F.col("_value").isNotNull()
            )
            histogram = histogram.holding(
                histogram.aggregate("_value", _count=F.count("*"))
            )
            middle_values = (
                histogram.with_running_sums(["_value"], _so_far=F.col("_count"))
                .with_totals(_all=F.sum("_count"))
                .where(F.expr("2 * _so_far >= _all AND 2 * (_so_far - _count) <= _all"))
            )
            grouped = grouped._joined(
                middle_values.aggregate(**{name: F.avg("_value")})
            )
        return grouped

    def with_previous(self, order: Order, **values: Column) -> Self:
        partitions = self._sliced(order)
        last_values = {
            name: F.max_by(value, F.when(value.isNotNull(), F.struct(*order)))
            for name, value in values.items()
        }
        carryover = SmallGroups(
            partitions.aggregate(**last_values), self.keys
        ).with_previous(
            ["_slice"], **{f"_carried_{name}": F.col(name) for name in values}
        )
        merge_exprs = {name: F.coalesce(name, f"_carried_{name}") for name in values}
        return self._stitched(
            partitions.with_previous(order, **values), carryover, merge_exprs
        )

    def with_running_sums(self, order: Order, **values: Column) -> Self:
        partitions = self._sliced(order)
        subtotals = partitions.aggregate(
            **{name: F.sum(value) for name, value in values.items()}
        )
        carryover = (
            SmallGroups(subtotals, self.keys)
            .with_running_sums(["_slice"], **{name: F.col(name) for name in values})
            .with_previous(
                ["_slice"], **{f"_carried_{name}": F.col(name) for name in values}
            )
        )
        merge_exprs = {
            name: F.coalesce(
                F.col(name) + F.col(f"_carried_{name}"), name, f"_carried_{name}"
            )
            for name in values
        }
        return self._stitched(
            partitions.with_running_sums(order, **values), carryover, merge_exprs
        )

    def _joined(self, summary_df: DataFrame) -> Self:
        summary_df = broadcast_if_small(materialize(summary_df))
        return self.holding(self.rows.join(summary_df, self.keys, "left"))

    def _sliced(self, order: Order) -> SmallGroups:
        partitioned_df = self.rows.repartitionByRange(
            get_task_count(self.rows.sparkSession), *self.keys, *order
        )
        # Range boundaries are sampled, so checkpoint before anything relies on the partition IDs.
        checkpointed_df = materialize(
            partitioned_df.withColumn("_slice", F.spark_partition_id())
        )
        return SmallGroups(checkpointed_df, [*self.keys, "_slice"])

    def _stitched(
        self,
        partitions: SmallGroups,
        carryover: SmallGroups,
        merge_exprs: Mapping[str, Column],
    ) -> Self:
        carryover_df = broadcast_if_small(
            materialize(carryover.rows.drop(*merge_exprs))
        )
        df = partitions.rows.join(carryover_df, partitions.keys).withColumns(
            dict(merge_exprs)
        )
        return self.holding(
            df.drop("_slice", *(f"_carried_{name}" for name in merge_exprs))
        )


@dataclass(frozen=True)
class Groups:
    """Rows grouped by non-null keys and split into small and oversized groups."""

    ordinary: SmallGroups
    oversized: RangePartitionedGroups | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], group_sizes: DataFrame | None = None
    ) -> Self:
        """Count rows per group and separate the groups that exceed `MAX_GROUP_ROWS`.

        If counts are available more cheaply than by scanning `df`, pass `group_sizes`: some or all
        of the keys, plus a `count` column with an upper bound on the size of each matching group.
        """
        keys = list(keys)
        group_sizes = df.groupBy(*keys).count() if group_sizes is None else group_sizes
        small_df, oversized_df = split_by_size(df, group_sizes)
        if oversized_df is None:
            return cls(SmallGroups(small_df, keys))
        return cls(
            SmallGroups(small_df, keys),
            RangePartitionedGroups(materialize(oversized_df), keys),
        )

    def first_per(self, key: str, order: Order) -> Self:
        """Deduplicate each group on `key`, keeping the first row by `order`.

        Small groups reuse the shuffle that later operations need anyway. Oversized groups are
        deduplicated before being shuffled by group, which makes most of them small.
        """
        keys = self.ordinary.keys
        df = self.ordinary.rows
        oversized = None
        if self.oversized is not None:
            deduplicated_df = materialize(
                top_n_per_key(self.oversized.rows, [*keys, key], order)
            )
            regrouped = self.of(deduplicated_df, keys)
            df = df.unionByName(regrouped.ordinary.rows)
            oversized = regrouped.oversized
        first_rows = top_n_per_key(df.repartition(*keys), [*keys, key], order)
        return replace(
            self, ordinary=SmallGroups(first_rows, keys), oversized=oversized
        )

    @contextmanager
    def cached(self) -> Iterator[Self]:
        """Persist the small groups within the block, so they are shuffled and sorted only once."""
        keys, df = self.ordinary.keys, self.ordinary.rows
        df = spread(df, *keys).sortWithinPartitions(*keys)
        try:
            yield replace(self, ordinary=SmallGroups(df.persist(), keys))
        finally:
            df.unpersist()

    def apply(
        self,
        operator: Callable[[GroupedRows], DataFrame],
        oversized_operator: Callable[[GroupedRows], DataFrame] | None = None,
    ) -> DataFrame:
        """Apply `operator` to all groups and union the results.

        If given, `oversized_operator` is used for oversized groups and must be equivalent.
        """
        results = [operator(self.ordinary)]
        if self.oversized is not None:
            results.append((oversized_operator or operator)(self.oversized))
        return union_all(results)


def split_by_size(
    df: DataFrame, group_sizes: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into small and oversized groups, based on `count` in `group_sizes`.

    The second result is None if no group exceeds `MAX_GROUP_ROWS`.
    """
    max_rows = get_size_limit(df.sparkSession, MAX_GROUP_ROWS)
    hot_keys_df = materialize(
        group_sizes.where(F.col("count") > max_rows).drop("count")
    )
    if hot_keys_df.isEmpty():
        return df, None
    hot_keys_df = broadcast_if_small(hot_keys_df)
    keys = hot_keys_df.columns
    return df.join(hot_keys_df, keys, "left_anti"), df.join(
        hot_keys_df, keys, "left_semi"
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row."""
    groups = Groups.of(materialize(df), keys)
    return groups.apply(lambda group: group.with_totals(**aggregates).rows)
