"""Test language mixture estimation on synthetic languages and accuracy on held-out documents."""

from zlib import crc32

import numpy as np
import pandas as pd
import pytest

from skycurves.llm import languages, queries
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.tables import assert_rows, to_records

SYLLABLES = {
    "aa": "ka lo mi tu",
    "bb": "sch ür en ach",
    "cc": "да ле ко ни",
    "dd": "山 水 人 天",
}


def generate_language_text(language: str, n_words: int, seed: int = 0) -> str:
    syllables = np.random.default_rng(seed).choice(
        SYLLABLES[language].split(), (n_words, 3)
    )
    return " ".join(map("".join, syllables))


@pytest.fixture(scope="module")
def model(spark) -> languages.LanguageModel:
    rows = [
        (generate_language_text(language, 300, 1), language) for language in SYLLABLES
    ] * 2
    rows += [(None, "aa"), ("123", "ee"), ("unlabelled words", None)]
    return languages.fit_languages(
        spark.createDataFrame(rows, "text string, lang string")
    )


def test_recovers_language_proportions_and_ignores_noise(spark, model):
    parts = {
        "aa": generate_language_text("aa", 300),
        "bb": generate_language_text("bb", 60),
        "cc": generate_language_text("cc", 150),
    }
    texts = [
        " ".join(parts.values()),
        generate_language_text("bb", 99).upper() + " ka",
        generate_language_text("dd", 1),
    ]
    predictions_df = languages.identify_languages(
        documents(spark, list(enumerate(texts))), model
    )
    mixed, monolingual, short = predictions_df.orderBy("doc_id").collect()
    proportions = {
        language: len(part) / len(texts[0]) for language, part in parts.items()
    }
    assert model.languages == list(SYLLABLES)
    assert mixed.mixture == pytest.approx(proportions, abs=0.02)
    assert (mixed.lang_pred, mixed.score) == ("aa", mixed.mixture["aa"])
    assert (monolingual.mixture, short.mixture) == ({"bb": 1.0}, {"dd": 1.0})


def test_tie_selects_first_language():
    assert languages.select_mixtures(np.zeros((3, 4)), np.array([4]), 2.0).tolist() == [
        [1, 0, 0]
    ]


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = to_records(
        languages.identify_languages(documents(spark, EDGE_CASE_ROWS), model)
    )
    undetermined_ids = [
        row["doc_id"] for row in predictions if row["lang_pred"] == "und"
    ]
    assert len(predictions) == len(EDGE_CASE_ROWS) and undetermined_ids == [
        1,
        2,
        3,
        None,
        2**63 - 1,
    ]
    assert all(
        (0 < row["score"] <= 1) == (row["lang_pred"] != "und") for row in predictions
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = languages.fit_languages(
        spark.createDataFrame([], "text string, lang string")
    )
    predictions_df = languages.identify_languages(
        documents(spark, [(1, "words")]), empty_model
    )
    assert_rows(predictions_df, [(1, "und", 0.0, [])])
    assert languages.identify_languages(documents(spark, []), model).isEmpty()


def test_held_out_accuracy_on_sample_corpus(spark, small):
    docs = pd.read_parquet(f"{small}/documents.parquet")
    results = (
        queries.language_mixtures(spark, small).toPandas().merge(docs, validate="1:1")
    )
    assert results["held_out"].tolist() == [
        crc32(b"%d" % n) % 5 == 0 for n in results["doc_id"]
    ]
    held_out = results[results["held_out"]]
    assert (
        len(results) == len(docs)
        and (held_out["lang_pred"] == held_out["lang"]).mean() >= 0.98
    )
