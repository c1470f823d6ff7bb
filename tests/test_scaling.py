"""Tests comparing scalable group and graph operations with pandas and a brute-force graph search."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skycurves.scaling import components
from skycurves.scaling.groups import Groups
from tests.brute_force import find_connected_components
from tests.tables import assert_rows

SCHEMA = "key long, time long, value double"


@pytest.fixture(scope="module")
def series() -> pd.DataFrame:
    """Return skewed data: a hot key with ties and long null runs, a large all-null key, and small keys."""
    rng = np.random.default_rng(3)
    keys = np.concatenate(
        [np.zeros(200, int), np.ones(40, int), rng.integers(2, 90, 360)]
    )
    values = rng.integers(0, 12, len(keys)).astype(float)
    values[rng.random(len(keys)) < 0.2] = np.nan
    values[60:140] = values[keys == 1] = np.nan
    return pd.DataFrame({"key": keys, "time": np.arange(len(keys)), "value": values})


def to_tuples(pdf: pd.DataFrame) -> list[tuple]:
    return list(pdf.astype(object).where(pdf.notna(), None).itertuples(False, None))


def test_group_operations_match_pandas(either_session, series):
    value_col = F.col("value")
    shuffled_rows = to_tuples(series.sample(frac=1, random_state=1))
    actual_df = Groups.of(
        either_session.createDataFrame(shuffled_rows, SCHEMA), ["key"]
    ).apply(
        lambda group: group.with_totals(size=F.count("*"))
        .with_medians(median=value_col)
        .with_previous(["time"], previous=value_col)
        .with_running_sums(["time"], so_far=value_col)
        .with_rank("rank", ["time"])
        .rows
    )
    values_by_key = series.groupby("key")["value"]
    expected_pdf = series.assign(
        size=values_by_key.transform("size"),
        median=values_by_key.transform("median"),
        previous=values_by_key.transform(lambda group: group.shift().ffill()),
        so_far=values_by_key.transform(lambda group: group.cumsum().ffill()),
        rank=values_by_key.cumcount() + 1,
    )
    assert_rows(actual_df.select(*expected_pdf.columns), to_tuples(expected_pdf))


def test_only_oversized_groups_are_split(cramped, series):
    groups = Groups.of(cramped.createDataFrame(to_tuples(series), SCHEMA), ["key"])
    assert_rows(groups.oversized.aggregate(n=F.count("*")), [(0, 200), (1, 40)])
    assert groups.ordinary.rows.count() == 360


def test_group_is_not_oversized_after_deduplication(cramped):
    rows = [(0, 1, 5.0)] * 100 + [(0, 1, 4.0), (0, 2, 9.0), (1, 1, 7.0), (1, 1, 6.0)]
    groups = Groups.of(cramped.createDataFrame(rows, SCHEMA), ["key"]).first_per(
        "time", ["value"]
    )
    assert groups.oversized is None
    assert_rows(groups.ordinary.rows, [(0, 1, 4.0), (0, 2, 9.0), (1, 1, 6.0)])


def test_connected_components_on_chain_star_and_random_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 100)
    batched_session = spark.newSession()
    batched_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = np.random.default_rng(5)
    chain = (2**62 + rng.permutation(600)).tolist()
    graphs = [
        list(zip(chain, chain[1:])),
        [(500, leaf) for leaf in range(-400, 400)],
        [tuple(edge) for edge in rng.integers(0, 500, (300, 2)).tolist()],
        [(7, 7), (8, 9), (8, 9), (9, 8)],
    ]
    edges = [(scope, *edge) for scope, graph in enumerate(graphs) for edge in graph]
    actual_df = components.connected_components(
        batched_session.createDataFrame(edges, "scope long, node_a long, node_b long")
    )
    labels_by_graph = (find_connected_components(graph).items() for graph in graphs)
    assert_rows(
        actual_df,
        [
            (scope, *label)
            for scope, labels in enumerate(labels_by_graph)
            for label in labels
        ],
    )
