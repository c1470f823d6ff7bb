"""Test quality metrics against a Python reference and quality rules on synthetic texts."""

import re
from collections import Counter

import numpy as np
import pandas as pd

from skycurves.llm import queries
from skycurves.llm.quality import QualityRule, assess_quality, filter_by_quality
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, words_in
from tests.tables import assert_rows, to_sorted_tuples
from tests.test_physical_plans import get_query_plan

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_expected_metrics(text: str | None) -> tuple:
    words = words_in(text)
    lines = list(filter(words_in, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference_on_random_and_edge_case_texts(spark):
    rng = np.random.default_rng(6)
    fragments = ["a ", "b ", "é🙂 ", "a\n", "\n", " ", "#", "<b>\t"]
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, "".join(rng.choice(fragments, n))) for n in range(120)),
    ]
    metrics_df = assess_quality(documents(spark, rows)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_rows(
        metrics_df, [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows]
    )


def test_each_rule_flags_violating_text(spark):
    valid_text = generate_text(5, 200)
    invalid_texts = {
        "length": generate_text(5, 49),
        "word_length": valid_text.replace("a", "a" * 20),
        "symbols": valid_text.replace("the", "the ###"),
        "letters": valid_text.replace(" ", " 123456 "),
        "capitals": valid_text.upper(),
        "stop_words": valid_text.replace(" ", "x "),
        "repeated_phrases": f"{valid_text} {valid_text}",
        "repeated_lines": valid_text + "\nagain" * 10,
        "line_length": generate_text(5, 200, per_line=2),
        "bullet_lines": "- " + valid_text.replace("\n", "\n• "),
        "ellipsis_lines": valid_text.replace("\n", "... \n"),
    }
    rows = list(enumerate([*invalid_texts.values(), valid_text, generate_text(5, 50)]))
    violations = dict(
        to_sorted_tuples(
            assess_quality(documents(spark, rows)).select("doc_id", "broken_rules")
        )
    )
    assert [
        rule
        for doc_id, rule in enumerate(invalid_texts)
        if rule not in violations[doc_id]
    ] == []
    assert_rows(
        filter_by_quality(documents(spark, rows)).select("doc_id", "text"), rows[-2:]
    )


def test_supports_custom_rules_and_avoids_shuffles_and_udfs(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    filtered_df = filter_by_quality(
        docs, [QualityRule("one_word", "n_words", least=1, most=1)]
    )
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id"), [(4,), (8,)])
    assert not re.search("Exchange|Python|Arrow", get_query_plan(assess_quality(docs)))
    assert assess_quality(documents(spark, [])).isEmpty()


def test_quality_report_agrees_with_corpus_labels(spark, small):
    report = queries.quality_report(spark, small).toPandas()
    base_failed = (report["n_words"] < 50) | (
        2 * report["n_repeat_words"] > report["n_words"]
    )
    assert (report["base_failed"] == base_failed).all() and not report["kept"][
        base_failed
    ].any()
    labelled = report.query("n_words >= 50").merge(
        pd.read_parquet(f"{small}/labels.parquet")
    )
    assert (labelled["kept"] == (labelled["quality"] == 1)).mean() >= 0.99
