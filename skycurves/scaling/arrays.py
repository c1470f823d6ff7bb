"""Collect each group's rows into sorted arrays, including groups too large to sort in one task.

Each row is collected as a single struct and the arrays are extracted from the sorted structs.
Collecting each column separately would drop nulls and misalign the arrays.

Throughout this module, rows in a group may tie on `order` only if they are exact duplicates.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycurves.scaling.frames import materialize, spread
from skycurves.scaling.groups import GroupedRows, Groups
from skycurves.session import MAX_GROUP_ROWS, get_size_limit

# Spark's 2 GB row size limit, minus headroom for the keys and aggregates.
MAX_ROW_BYTES = 2**31 - 2**20


def collect_sorted_points(order: Sequence[str], columns: Sequence[str]) -> Column:
    """Return an aggregate that collects rows into a struct array, sorted ascending by `order`."""
    fields = ", ".join(dict.fromkeys([*order, *columns]))
    return F.expr(f"sort_array(collect_list(struct({fields})))")


def collect_arrays(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    array_cols: Sequence[str],
    aggregates: Mapping[str, Column],
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with its keys, `aggregates`, and `array_cols` collected as arrays.

    Oversized groups are sorted in parallel segments whose arrays are then concatenated. The job
    fails if a group exceeds Spark's row size limit. See `Groups.of` for `group_sizes`.
    """
    points_agg = {"points": collect_sorted_points(order, array_cols)}
    return Groups.of(rows, keys, group_sizes).apply(
        lambda group: _unpack_points(
            group.aggregate(**aggregates, **points_agg), array_cols
        ),
        lambda group: _collect_oversized_groups(group, order, array_cols, aggregates),
    )


def collect_arrays_with_means(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    array_cols: Sequence[str],
    mean_cols: Sequence[str],
    count: str,
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Collect arrays by a single key, with the means of `mean_cols` and a row count in `count`.

    Faster than `collect_arrays`: once Spark has sorted the rows, each group's arrays are slices of
    the Arrow columns. This avoids building, serialising and unpacking a struct per row.
    """
    aggregates = {**{name: F.avg(name) for name in mean_cols}, count: F.count("*")}
    template_df = rows.select(
        key,
        *(F.lit(None).cast("double").alias(name) for name in mean_cols),
        F.lit(0).cast("long").alias(count),
        *(F.array(name).alias(name) for name in array_cols),
    )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches, key):
            bounds = _group_bounds(batch[key])
            yield pa.record_batch(
                {
                    key: batch[key].take(bounds[:-1]),
                    **{name: _group_means(batch[name], bounds) for name in mean_cols},
                    count: np.diff(bounds),
                    **{
                        name: pa.ListArray.from_arrays(bounds, batch[name])
                        for name in array_cols
                    },
                }
            )

    def collect_with_arrow(group: GroupedRows) -> DataFrame:
        projected_df = group.rows.select(
            *dict.fromkeys([key, *order, *mean_cols, *array_cols])
        )
        sorted_df = projected_df.repartition(key).sortWithinPartitions(
            key, *order, *array_cols
        )
        return sorted_df.mapInArrow(aggregate_batches, template_df.schema.toNullable())

    return Groups.of(rows, [key], group_sizes).apply(
        collect_with_arrow,
        lambda group: _collect_oversized_groups(group, order, array_cols, aggregates),
    )


def collect_array_segments(
    groups: Groups,
    order: Sequence[str],
    array_cols: Sequence[str],
    aggregates: Mapping[str, Column],
    length: int,
) -> DataFrame:
    """Collect arrays and aggregates for every `length` rows of a group, numbered in `segment`."""
    segment_aggs = {**aggregates, "points": collect_sorted_points(order, array_cols)}

    def aggregate_segments(group: GroupedRows) -> DataFrame:
        segment = F.expr(f"int((_place - 1) DIV {length})")
        ranked = group.with_rank("_place", order).with_columns(segment=segment)
        return ranked.aggregate("segment", **segment_aggs)

    packed_df = groups.apply(
        aggregate_segments,
        lambda group: _segment_oversized_groups(group, order, segment_aggs, length),
    )
    return _unpack_points(packed_df, array_cols)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by `key` so that no group spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = _group_bounds(batch[key])[-2]
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def _group_bounds(keys: pa.Array) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    return np.concatenate([[0], pc.run_end_encode(keys).run_ends.to_numpy()])


def _group_means(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Return the mean of each group's non-null values, or null if it has none."""
    group_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    sums = np.bincount(group_ids, values.fill_null(0).to_numpy())
    counts = np.bincount(group_ids, values.is_valid().to_numpy(zero_copy_only=False))
    return pa.array(sums / np.maximum(counts, 1), mask=counts == 0)


def _collect_oversized_groups(
    group: GroupedRows,
    order: Sequence[str],
    array_cols: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    keys = group.keys
    points_agg = {"points": collect_sorted_points(order, array_cols)}
    summary_df = materialize(group.aggregate(_size=F.count("*"), **aggregates))
    _check_row_size_limit(
        summary_df.select(*keys, "_size"), group.rows.select(*array_cols)
    )
    length = get_size_limit(group.rows.sparkSession, MAX_GROUP_ROWS)
    segments = group.holding(
        _unpack_points(
            _segment_oversized_groups(group, order, points_agg, length), array_cols
        )
    )
    joined_df = segments.aggregate(
        parts=collect_sorted_points(["segment"], array_cols)
    ).join(summary_df, [*keys])
    return joined_df.selectExpr(
        *keys, *aggregates, *(f"flatten(parts.{c}) AS {c}" for c in array_cols)
    )


def _unpack_points(packed_df: DataFrame, array_cols: Sequence[str]) -> DataFrame:
    array_exprs = (f"points.{name} AS {name}" for name in array_cols)
    return packed_df.selectExpr(*packed_df.drop("points").columns, *array_exprs)


def _check_row_size_limit(group_sizes: DataFrame, entries_df: DataFrame) -> None:
    # Each value also takes one bit in the null bitmap.
    entry_bytes = sum(
        4.125 if dtype in ("int", "float") else 8.125 for _, dtype in entries_df.dtypes
    )
    if oversized_group := group_sizes.where(
        F.col("_size") * entry_bytes > MAX_ROW_BYTES
    ).first():
        key = oversized_group.asDict()
        raise ValueError(
            f"no Spark row holds the {key.pop('_size')} entries of {key}; "
            "segment_light_curves stores such a light curve in several rows"
        )


def _segment_oversized_groups(
    group: GroupedRows,
    order: Sequence[str],
    aggregates: Mapping[str, Column],
    length: int,
) -> DataFrame:
    """Aggregate oversized groups in segments of `length` rows.

    Duplicates of a row can span many segments, so they are shuffled as one row plus a count.
    """
    first_values = {
        name: F.first(name) for name in group.rows.drop(*group.keys, *order).columns
    }
    deduplicated = group.holding(
        group.aggregate(*order, _copies=F.count("*"), **first_values)
    )
    segments_expr = (
        f"sequence(int((_last - _copies) DIV {length}), int((_last - 1) DIV {length}))"
    )
    start = f"bigint(segment) * {length}"
    ranks_expr = f"sequence(greatest(_last - _copies, {start}) + 1, least(_last, {start} + {length}))"
    exploded_df = (
        deduplicated.with_running_sums(order, _last=F.col("_copies"))
        .rows.withColumn("segment", F.explode(F.expr(segments_expr)))
        .transform(spread, *group.keys, "segment")
        .withColumn("_place", F.explode(F.expr(ranks_expr)))
    )
    return group.holding(exploded_df).aggregate("segment", **aggregates)
