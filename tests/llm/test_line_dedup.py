"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from skycurves.llm.line_dedup import drop_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    documents,
    generate_text,
    words_in,
)
from tests.tables import assert_rows, to_sorted_tuples

# Using few bits coarsens the word frequency ordering, which must not affect the results.
RARITY_BITS = 13


def brute_force_line_dedup(rows: list[tuple], percent: int = 80) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        retained_lines, n_lines = [], 0
        for line in (lines := (text or "").split("\n")):
            words = frozenset(words_in(line))
            if not any(
                100 * len(words & prev) >= percent * len(words | prev) for prev in seen
            ):
                retained_lines.append(line)
            if words:
                seen.add(words)
                n_lines += 1
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            n_lines,
            len(lines) - len(retained_lines),
        )
    return [results[row] for row in rows]


def run_line_dedup(spark, rows: list[tuple], **options: int):
    deduped_df = drop_repeated_lines(documents(spark, rows), **options)
    return deduped_df.select("doc_id", "text", "n_lines", "n_removed")


def test_matches_hand_computed_example(spark):
    rows = [
        (2, "a b c d e\n\nd c b a a\na b c d e f\n \nA b c d"),
        (1, "a b c d\nx y z"),
        (3, "x y z w\nx  y\tz"),
        (4, "x y z"),
    ]
    expected = [
        (1, "a b c d\nx y z", 2, 0),
        # The six-word line is removed even though its only match is also removed.
        (2, "\n \nA b c d", 4, 3),
        (3, "x y z w", 2, 1),
        (4, "", 1, 1),
    ]
    assert_rows(run_line_dedup(spark, rows), expected)


def test_matches_brute_force_on_edge_cases_dense_clusters_and_long_lines(
    either_session,
):
    base_line = generate_text(30, 40, 999)
    long_line = generate_text(31, 3000, 9999)
    texts = [
        f"{replace_random_words(base_line, seed, seed % 7)}\nAll rights reserved.\n{generate_text(seed % 50, 3 + seed % 23)}"
        for seed in range(150)
    ]
    texts += [replace_random_words(long_line, seed, 400 * seed) for seed in range(4)]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, start=100)]
    deduped_df = run_line_dedup(either_session, rows, rarity_bits=RARITY_BITS)
    assert_rows(deduped_df, brute_force_line_dedup(rows))


def test_prefix_filter_matches_lines_with_extra_rare_words_in_either_order(spark):
    # The extra words are the rarest, so the shared words start at the last prefix position.
    first, second = (" ".join(f"{stem}{i}" for i in range(16)) for stem in "ab")
    rows = [(1, first), (2, f"{first} p q r s"), (3, f"{second} t u v w"), (4, second)]
    results = to_sorted_tuples(run_line_dedup(spark, rows, rarity_bits=RARITY_BITS))
    assert sorted(doc_id for doc_id, *_, n_removed in results if n_removed) == [2, 4]


def test_deduplicates_lines_across_documents_with_same_id(spark):
    rows = [(1, "p q\nfirst"), (1, "p q r\nsecond")]
    results = to_sorted_tuples(
        run_line_dedup(spark, rows, percent=60, rarity_bits=RARITY_BITS)
    )
    assert sorted(n_removed for *_, n_removed in results) == [0, 1]


def test_empty_input_returns_empty_result_with_all_columns(spark):
    empty_df = documents(spark, [])
    deduped_df = drop_repeated_lines(empty_df, rarity_bits=RARITY_BITS)
    assert deduped_df.isEmpty() and deduped_df.columns == [
        *empty_df.columns,
        "n_removed",
    ]
