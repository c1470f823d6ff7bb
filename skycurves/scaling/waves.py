"""Split a long job into sequential batches (waves), each published before the next starts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycurves.session import MAX_WAVE_ROWS, get_size_limit

# Inclusive lower and upper key bounds of a batch.
KeyRange = tuple[int, int]


def plan_key_ranges(df: DataFrame, key: Column) -> list[KeyRange]:
    """Return ranges covering all values of an integer key, each with at most `MAX_WAVE_ROWS` rows.

    A key that exceeds the limit gets its own range. The key must have low cardinality, such as a
    file or band ID.
    """
    limit = get_size_limit(df.sparkSession, MAX_WAVE_ROWS)
    starts, batch_size = [-(2**63)], 0
    if df.count() > limit:
        key_counts = (
            df.groupBy(key.alias("key")).count().where(F.col("key").isNotNull())
        )
        for value, count in key_counts.orderBy("key").toLocalIterator():
            if batch_size and batch_size + count > limit:
                starts.append(value)
                batch_size = 0
            batch_size += count
    return [(start, end - 1) for start, end in zip(starts, [*starts[1:], 2**63])]
