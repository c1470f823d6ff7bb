"""Tests for sharding by differencing: load balance, group co-location and contiguous slots."""

from zlib import crc32

import numpy as np
import pandas as pd
import pytest

from skycurves.llm import queries, sharding
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.tables import assert_rows


def compute_shard_loads(weights: list[int], initial_loads: list[int]) -> list[int]:
    shards = sharding.partition_by_differencing(
        np.array(weights), np.array(initial_loads, float)
    )
    return (np.bincount(shards, weights, len(initial_loads)) + initial_loads).tolist()


def assert_contiguous_slots(assignments: pd.DataFrame) -> None:
    for _, slots in assignments.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_differencing_matches_hand_computed_loads():
    # Greedily assigning the largest weight to the least-loaded shard would give 17 and 13.
    assert sorted(compute_shard_loads([8, 7, 6, 5, 4], [0, 0])) == [14, 16]
    assert sorted(compute_shard_loads([8, 7, 6, 5, 4], [0, 0, 0])) == [8, 11, 11]
    assert compute_shard_loads([3, 2, 5], [0, 5, 0]) == [5, 5, 5]
    assert compute_shard_loads([4, 4], [1]) == [9]


@pytest.mark.parametrize("heaviest", [400_000, 5_000_000])
def test_balances_skewed_groups_across_multiple_blocks(spark, heaviest):
    small_weights = np.random.default_rng(1).lognormal(6, 1.5, 4000).astype(int) + 16
    weights = [heaviest, 300_000, 70_000, *small_weights.tolist()]
    groups = spark.createDataFrame(list(enumerate(weights)), "group long, weight long")
    assignments = sharding.balance_groups(groups, 10, block_size=300).toPandas()
    assert sorted(assignments["group"]) == list(range(len(weights)))
    loads = assignments.groupby("shard")["weight"].sum()
    assert len(loads) == 10 and np.ptp(loads[loads != heaviest]) < 0.001 * loads.min()


def test_assigns_shards_for_edge_case_rows_and_hot_key(either_session):
    rows = EDGE_CASE_ROWS + [(100 + i, "one of many copies") for i in range(60)]
    assignments = sharding.assign_shards(documents(either_session, rows), 4, "text")
    expected = [
        (doc_id, text, len((text or "").encode()) + 16) for doc_id, text in rows
    ]
    assert_rows(assignments.select("doc_id", "text", "size"), expected)
    assignments = assignments.toPandas().fillna({"text": ""})
    assert (assignments.groupby("text")["shard"].nunique() == 1).all()
    assert_contiguous_slots(assignments)


def test_writes_shards_as_partition_directories(spark, tmp_path):
    sharding.write_shards(documents(spark, EDGE_CASE_ROWS), 3, f"{tmp_path}/shards")
    written = pd.read_parquet(tmp_path / "shards").astype({"shard": int})
    assert len(written) == len(EDGE_CASE_ROWS) and set(written["shard"]) == {0, 1, 2}
    assert_contiguous_slots(written)


def test_empty_input_returns_empty_output(spark):
    assert sharding.assign_shards(documents(spark, []), 3).isEmpty()


def test_corpus_shards_are_balanced_and_complete(spark, small):
    docs = pd.read_parquet(f"{small}/documents.parquet")
    assignments = (
        queries.balanced_shards(spark, small).toPandas().merge(docs, validate="1:1")
    )
    loads = assignments.groupby("shard")["size"].sum()
    assert len(assignments) == len(docs) and list(loads.index) == list(
        range(queries.SHARDS)
    )
    assert np.ptp(loads) < 0.002 * loads.mean()
    assert assignments["text_crc32"].tolist() == [
        crc32(text.encode()) for text in assignments["text"]
    ]
    assert_contiguous_slots(assignments)
