"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import defaultdict
from dataclasses import replace
from itertools import permutations

import pyarrow.parquet as pq
import pytest

from skycurves.llm import queries
from skycurves.llm.jaccard_join import drop_near_duplicates, similar_documents
from skycurves.llm.metric_join import MetricJoin
from tests.brute_force import find_connected_components
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    documents,
    generate_text,
    words_in,
)
from tests.tables import assert_rows, to_sorted_tuples

# Limits low enough that a few dozen documents trigger multiple partitioning rounds and tiling.
SMALL_LIMITS_JOIN = MetricJoin(leaf_sets=4, task_sets=30)


def brute_force_jaccard_join(
    rows: list[tuple], shingle_size: int = 5, percent: int = 75
) -> list[tuple]:
    def get_shingles(text: str | None) -> set[tuple]:
        words = words_in((text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        return {tuple(words[start : start + shingle_size]) for start in starts}

    def is_similar(a: set, b: set) -> bool:
        return not a.isdisjoint(b) and 100 * len(a & b) >= percent * len(a | b)

    shingles = [get_shingles(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in permutations(range(len(rows)), 2)
        if percent * len(shingles[a])
        <= 100 * len(shingles[b])
        <= 100 * len(shingles[a])
        and is_similar(shingles[a], shingles[b])
    ]
    labels = find_connected_components([*edges, *((i, i) for i in range(len(rows)))])
    neighbours, results = defaultdict(set), []
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for i, (doc_id, _) in enumerate(rows):
        member_ids = {rows[j][0] for j in labels if labels[j] == labels[i]} - {None}
        results.append(
            (
                doc_id,
                len(shingles[i]),
                min(member_ids, default=None),
                len(neighbours[i]),
            )
        )
    return results


def make_near_duplicate_rows() -> list[tuple]:
    """Build a dense cluster, groups sharing a passage, a chain, and pairs at the threshold."""
    passage = generate_text(10, 200, 999)
    chain = words_in(generate_text(11, 400))
    texts = [
        replace_random_words(generate_text(12, 150, 999), seed, seed % 5)
        for seed in range(90)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 11)]
    texts += [
        replace_random_words(
            f"{passage} {generate_text(20 + group, 40, 999)}", seed, seed % 4
        )
        for group in range(8)
        for seed in range(7)
    ]
    texts += [
        "a b c d e f g",
        "A B C D E F G h",
        "a b c d e f g h i j",
        "Ä b",
        "ä b",
        "ä\nB",
    ]
    return [*EDGE_CASE_ROWS, *enumerate(texts, start=100)]


def test_matches_brute_force_with_default_limits(spark):
    rows = make_near_duplicate_rows()
    assert_rows(
        similar_documents(documents(spark, rows)), brute_force_jaccard_join(rows)
    )


def test_matches_brute_force_when_split_across_tasks(cramped):
    rows = make_near_duplicate_rows()
    assert_rows(
        similar_documents(documents(cramped, rows), join=SMALL_LIMITS_JOIN),
        brute_force_jaccard_join(rows),
    )


def test_windows_find_cross_partition_pairs_exactly_once(spark):
    # Slices of one word list cover a wide range of distances, so pairs cross partition boundaries.
    words = [f"w{i}" for i in range(200)]
    spans = [(start, end) for start in range(0, 80, 4) for end in range(100, 200, 4)]
    rows = list(enumerate(" ".join(words[start:end]) for start, end in spans))
    rows += [
        (1000 + n, " ".join(words[:80] + words[100:] + [f"x{n}"])) for n in range(520)
    ]
    join = replace(SMALL_LIMITS_JOIN, percent=95, task_sets=120)
    assert_rows(
        similar_documents(documents(spark, rows), 1, join),
        brute_force_jaccard_join(rows, 1, 95),
    )


def test_dedup_keeps_one_row_per_component(cramped):
    rows = make_near_duplicate_rows()
    docs_df = documents(cramped, rows)
    deduped_df = drop_near_duplicates(docs_df, join=SMALL_LIMITS_JOIN)
    results = brute_force_jaccard_join(rows)
    expected = [row for row, result in zip(rows, results) if result[2] == row[0]]
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df.select("doc_id", "text"), expected)


def test_dedup_removes_exact_duplicates_but_keeps_empty_documents(spark):
    rows = [(1, "twice"), (1, "twice"), (2, ""), (2, ""), (None, "twice")]
    assert_rows(
        drop_near_duplicates(documents(spark, rows)).select("doc_id", "text"), rows[1:4]
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert similar_documents(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        similar_documents(documents(spark, []), join=MetricJoin(percent=0))


def test_near_duplicate_groups_match_brute_force_on_sample_corpus(spark, small):
    rows = to_sorted_tuples(
        pq.read_table(f"{small}/documents.parquet", columns=["doc_id", "text"])
    )
    assert_rows(
        queries.near_duplicate_groups(spark, small), brute_force_jaccard_join(rows)
    )
