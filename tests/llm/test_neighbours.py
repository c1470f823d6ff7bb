"""Test graph-based approximate nearest neighbour search against exact brute-force search."""

import math

import numpy as np
import pandas as pd
import pytest

from skycurves.llm import neighbours, queries
from tests.tables import assert_rows

SCHEMA = "vec_id long, embedding array<float>, node string, vector string"


def table(spark, rows: list[tuple]):
    return spark.createDataFrame([(*row, "extra", "extra") for row in rows], SCHEMA)


def test_recall_and_exact_scores_on_sample_corpus(spark, large):
    embeddings = pd.read_parquet(f"{large}/embeddings.parquet").set_index("vec_id")[
        "embedding"
    ]
    vectors = np.stack(embeddings).astype(float)
    results = queries.nearest_embeddings(spark, large).toPandas().sort_values("rank")
    assert set(results["query_id"]) == {
        vec_id for vec_id in embeddings.index if vec_id % 100 == 0
    }
    hits = 0
    for query_id, matches in results.groupby("query_id"):
        distances = np.linalg.norm(vectors - embeddings[query_id], axis=1)
        distances = pd.Series(distances, embeddings.index).drop(query_id)
        assert matches["rank"].tolist() == list(range(1, 11))
        assert matches["score"].tolist() == pytest.approx(
            sorted(distances[matches["vec_id"]])
        )
        hits += matches["vec_id"].isin(distances.nsmallest(10).index).sum()
    assert hits / len(results) >= 0.95


def test_recall_for_unindexed_queries_without_broadcast(cramped):
    index_vectors, query_vectors = np.split(
        np.random.default_rng(3).normal(0, 1, (930, 6)), [900]
    )
    graph = neighbours.build_graph(
        table(cramped, list(enumerate(index_vectors.tolist()))), degree=12
    )
    assert graph.links.count() == 900
    result_df = neighbours.search(
        graph, table(cramped, list(enumerate(query_vectors.tolist(), 900))), 5, 24
    )
    expected_ids = np.linalg.norm(
        query_vectors[:, None] - index_vectors, axis=2
    ).argsort()[:, :5]
    assert (
        sum(
            row.vec_id in expected_ids[row.query_id - 900]
            for row in result_df.collect()
        )
        >= 0.95 * 150
    )


def test_handles_invalid_vectors_duplicates_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [5.0, 5.0]),
        (2, [1.0, 3.0]),
        (3, [1.0, -3.0]),
    ]
    rows += [(4, [5.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    rows += [(vec_id, [1.0, 8.0]) for vec_id in range(100, 300)]
    embeddings_df = table(spark, rows)
    queries_df = embeddings_df.where("vec_id IN (1, 12, 101, 299)")
    result_df = neighbours.search(
        neighbours.build_graph(embeddings_df), queries_df, k=4
    )
    expected = {
        1: [(2, 3.0), (3, 3.0), (4, 4.0), (100, 8.0)],
        101: [(100, 0.0), (102, 0.0), (103, 0.0), (104, 0.0)],
        299: [(100, 0.0), (101, 0.0), (102, 0.0), (103, 0.0)],
    }
    ranked = (
        (query, *hit) for query, hits in expected.items() for hit in enumerate(hits, 1)
    )
    assert_rows(
        result_df, [(query, rank, *neighbour) for query, rank, neighbour in ranked]
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, [2.0]), (2, [2.0])], [(1, 1, 2, 0.0), (2, 1, 1, 0.0)])],
    ids=["no rows", "one distinct vector"],
)
def test_search_handles_graph_without_edges(spark, rows, expected):
    embeddings_df = table(spark, rows)
    assert_rows(
        neighbours.search(neighbours.build_graph(embeddings_df), embeddings_df),
        expected,
    )
