"""Small DataFrame helpers shared by all operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skycurves.session import (
    MAX_BROADCAST_ROWS,
    get_shared_folder,
    get_size_limit,
    get_task_count,
)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if it is small; otherwise the join shuffles as usual.

    Triggers a count unless the caller passes `row_count`, an upper bound on the number of rows.
    """
    limit = get_size_limit(rows.sparkSession, MAX_BROADCAST_ROWS)
    return (
        F.broadcast(rows)
        if (rows.count() if row_count is None else row_count) <= limit
        else rows
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition into a fixed number of partitions, by `keys` if given or else round-robin.

    Use this for small but compute-intensive data, which adaptive query execution would otherwise
    coalesce into a few partitions.
    """
    return rows.repartition(get_task_count(rows.sparkSession), *keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    n: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in column `rank` if given.

    Spark also applies the limit before the shuffle, so each task shuffles at most `n` rows for a
    hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = rows.withColumn("_rank", row_number).where(F.col("_rank") <= n)
    return top_df.withColumnRenamed("_rank", rank) if rank else top_df.drop("_rank")


def suffix_columns(rows: DataFrame, suffix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Add a suffix to every column not in `keep`, to disambiguate one side of a self-join."""
    return rows.toDF(
        *(name if name in keep else name + suffix for name in rows.columns)
    )
