"""Size-balanced sharding that co-locates identical texts, using Karmarkar-Karp differencing.

Each group starts as a partial partition with one non-empty shard. The two partial partitions with
the largest spread are merged, pairing the largest shard of one with the smallest of the other,
until one remains (Karmarkar and Karp, "The Differencing Method of Set Partitioning", 1982).

No single task processes all groups. Groups are processed in tiers of descending weight, and each
tier is hashed into blocks that are balanced in parallel. Each block includes its share of the
shard loads from earlier tiers as an extra partial partition, so that small groups compensate for
the skew left by large ones.
"""

from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycurves.llm.texts import text_digest, text_or_empty
from skycurves.scaling.frames import materialize, union_all
from skycurves.scaling.groups import Groups
from skycurves.sources.folders import Folder

# Bytes stored per document in addition to its text: an id and a length.
RECORD_OVERHEAD = 16

GROUPS_PER_BLOCK = 20_000

# Group sizes within a tier differ by less than a factor of 2 ** TIER_BITS.
TIER_BITS = 5


def assign_shards(
    docs: DataFrame, n_shards: int, *extra_cols: str | Column
) -> DataFrame:
    """Return each row's `doc_id`, `extra_cols`, `size` in bytes, and assigned `shard` and `slot`.

    Rows with identical text share a shard, even if that causes skew. Slots are zero-based positions
    within a shard, ordered by id with nulls first. Null text is treated as empty. Every row gets
    its own slot, including duplicates. Other columns are ignored.
    """
    size = (F.octet_length(text_or_empty()) + RECORD_OVERHEAD).cast("long")
    sized_docs = materialize(
        docs.select(
            F.struct("doc_id", *extra_cols).alias("row"),
            "doc_id",
            text_digest().alias("group"),
            size.alias("size"),
        )
    )
    groups = sized_docs.groupBy("group").agg(F.sum("size").alias("weight"))
    sharded_docs = materialize(
        sized_docs.join(balance_groups(groups, n_shards), "group")
    )
    ranked = Groups.of(sharded_docs, ["shard"]).apply(
        lambda shard: shard.with_rank("rank", ["doc_id", "group"]).rows
    )
    return ranked.select("row.*", "size", "shard", (F.col("rank") - 1).alias("slot"))


def write_shards(docs: DataFrame, n_shards: int, path: str) -> None:
    """Write document ids and texts to a new folder, partitioned by `shard` and sorted by `slot`."""
    sharded_docs = materialize(assign_shards(docs, n_shards, "text"))
    ordered = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    Folder.at(docs.sparkSession, path).publish(ordered, partition_by="shard")


def balance_groups(
    groups: DataFrame, n_shards: int, block_size: int = GROUPS_PER_BLOCK
) -> DataFrame:
    """Assign a `shard` to each row. Expects a unique `group` and a positive integer `weight`."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    tier = F.floor(F.log2("weight") / TIER_BITS)
    tiered = materialize(groups.select("group", "weight", tier.alias("tier")))
    assignments = [
        tiered.select("group", "weight", F.lit(None).cast("int").alias("shard")).limit(
            0
        )
    ]
    loads = np.zeros(n_shards)
    tier_stats = tiered.groupBy("tier").agg(F.count("*"), F.sum("weight")).collect()
    for tier_id, n_groups, weight in sorted(tier_stats, reverse=True):
        tier_groups = tiered.where(F.col("tier") == tier_id).drop("tier")
        n_blocks = n_groups // block_size + 1
        assignments.append(
            materialize(_assign_tier_shards(tier_groups, n_blocks, loads / weight))
        )
        for shard, added_load in (
            assignments[-1].groupBy("shard").sum("weight").collect()
        ):
            loads[shard] += added_load
    return union_all(assignments)


def _assign_tier_shards(
    groups: DataFrame, n_blocks: int, loads_per_byte: np.ndarray
) -> DataFrame:
    def assign_block_shards(block: pa.Table) -> pa.Table:
        block = block.drop_columns("block").sort_by("group")
        weights = block["weight"].to_numpy()
        shard_ids = partition_by_differencing(weights, loads_per_byte * weights.sum())
        return block.append_column("shard", pa.array(shard_ids))

    schema = groups.withColumn("shard", F.lit(None).cast("int")).schema
    hashed = groups.withColumn("block", F.pmod(F.xxhash64("group"), F.lit(n_blocks)))
    return hashed.groupBy("block").applyInArrow(assign_block_shards, schema)


def partition_by_differencing(weights: np.ndarray, loads: np.ndarray) -> np.ndarray:
    """Return a shard id for each weight by differencing, starting from the existing shard `loads`.

    A partial partition is a list of bins in descending order of total weight, with empty bins
    omitted. Each bin is a (total weight, root index) pair; `parent` is the union-find array that
    tracks which items share a bin.
    """
    n_shards, tiebreaker = len(loads), count()
    parent = np.arange(n_shards + len(weights))

    def make_heap_entry(bins: list[tuple[float, int]]) -> tuple:
        bins.sort(reverse=True)
        spread = bins[0][0] - (bins[-1][0] if len(bins) == n_shards else 0)
        return -spread, next(tiebreaker), bins

    heap = [
        make_heap_entry([(weight, n_shards + i)])
        for i, weight in enumerate(weights.tolist())
    ]
    heap.append(
        make_heap_entry([(load, shard) for shard, load in enumerate(loads.tolist())])
    )
    heapify(heap)
    while len(heap) > 1:
        left_bins = heappop(heap)[2]
        right_bins = heappop(heap)[2]
        n_empty = n_shards - len(left_bins)
        for offset, (right_total, right_root) in enumerate(
            right_bins[n_empty:], start=1
        ):
            left_total, left_root = left_bins[-offset]
            parent[max(left_root, right_root)] = min(left_root, right_root)
            left_bins[-offset] = (left_total + right_total, min(left_root, right_root))
        heappush(heap, make_heap_entry(left_bins + right_bins[:n_empty]))
    while not np.array_equal(grandparent := parent[parent], parent):
        parent = grandparent
    return parent[n_shards:].astype(np.int32)
