"""Tests that evaluate trained models on held-out data."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skycurves.learning import templates
from skycurves.learning.classifiers import RandomForest, type_label
from skycurves.operators.matching import match_stars
from skycurves.queries import find_queries, models
from skycurves.queries.inputs import Inputs
from skycurves.scaling.frames import materialize
from skycurves.sources.folders import Folder
from tests.tables import to_records, to_sorted_tuples

MODELS = [
    name
    for name, query in find_queries().items()
    if query.__module__ == models.__name__
]


@pytest.mark.parametrize("name", MODELS)
def test_models_handle_edge_cases_and_empty_input(spark, awkward, empty, name):
    query = getattr(models, name)
    result = query(spark, awkward).toArrow()
    empty_result = query(spark, empty).toArrow()
    assert 0 < result.num_rows == len(result[0].unique())
    assert (
        empty_result.num_rows == 0 and empty_result.schema.types == result.schema.types
    )


def test_classifier_outperforms_majority_class_baseline(spark, large, tmp_path):
    stars_pdf = models.classify_variable_types(spark, large, str(tmp_path)).toPandas()
    held_out_pdf = stars_pdf.query("fold == 'test'")
    accuracy = (held_out_pdf["label"] == held_out_pdf["predicted"]).mean()
    assert len(held_out_pdf) >= 100
    assert accuracy >= held_out_pdf["label"].value_counts(normalize=True).max() + 0.2
    assert stars_pdf["confidence"].between(0, 1).all()
    assert set(stars_pdf["predicted"]) <= set(
        stars_pdf.query("fold == 'train'")["label"]
    )
    assert to_records(pq.read_table(tmp_path / "accuracy"))[0][
        "accuracy"
    ] == pytest.approx(accuracy)
    assert pd.read_parquet(tmp_path / "confusion")["count"].sum() == len(held_out_pdf)


def test_predictions_are_independent_of_held_out_labels_and_row_order(spark, tmp_path):
    def train_and_predict(
        label_expr: str, num_partitions: int, run_name: str
    ) -> list[tuple]:
        df = spark.range(300, numPartitions=num_partitions).selectExpr(
            "id", "sin(id) AS x", "if(id % 5 = 0, 'test', 'train') AS fold"
        )
        labelled_df = df.withColumn("label", F.expr(label_expr))
        forest = RandomForest(["x"], "id", trees=5)
        folder = Folder.at(spark, f"{tmp_path}/{run_name}")
        return to_sorted_tuples(
            forest.learn_and_predict(labelled_df, folder).select("id", "chances")
        )

    true_label = "if(x + cos(7 * id) > 0, 'high', 'low')"
    corrupted_label = f"if(fold = 'test', 'wrong', {true_label})"
    assert train_and_predict(true_label, 1, "honest") == train_and_predict(
        corrupted_label, 7, "spoilt"
    )


def test_scatter_model_outperforms_constant_baseline(spark, large):
    sources_pdf = models.fit_scatter_model(spark, large).toPandas()
    held_out_pdf = sources_pdf.query("fold == 'test'")
    baseline_excess = (
        held_out_pdf["mag_stddev"]
        / sources_pdf.query("fold == 'train'")["mag_stddev"].median()
    )
    assert len(held_out_pdf) >= 500 and (sources_pdf["expected_stddev"] > 0).all()
    assert (
        np.log(held_out_pdf["excess"]).abs().median()
        <= 0.7 * np.log(baseline_excess).abs().median()
    )


def test_templates_recover_periods_of_held_out_stars(spark, large):
    inputs = Inputs(spark, large)
    curves_df = materialize(inputs.object_curves)
    stars_df = materialize(match_stars(inputs.stars, curves_df))
    learned_templates = templates.learn_templates(
        stars_df.where("star_id % 2 = 0"), curves_df
    )
    held_out_df = stars_df.where("star_id % 2 = 1 AND period_days > 0").select(
        "objid", type_label().alias("label"), F.col("period_days").alias("published")
    )
    fits = templates.fit_templates(
        curves_df.join(held_out_df, "objid", "left_semi"), learned_templates
    )
    fits = fits.join(held_out_df, "objid").where("n_points >= 20").toPandas()
    pulsators_pdf = fits[fits["label"].isin(templates.PULSATOR_TYPES)]
    assert len(pulsators_pdf) >= 100
    assert (
        np.isclose(
            pulsators_pdf["period_days"], pulsators_pdf["published"], rtol=0.05
        ).mean()
        >= 0.7
    )
    assert (pulsators_pdf["template"] == pulsators_pdf["label"]).mean() >= 0.7


@pytest.mark.parametrize("size", [6, 12, 40, 400])
def test_peak_pruning_matches_exhaustive_search_with_fewer_fits(monkeypatch, size):
    rng = np.random.default_rng(size)
    steps = np.arange(templates.PHASE_STEPS)
    sawtooth = sum(
        np.sin(2 * np.pi * n * steps / len(steps)) / (3 * n) for n in range(1, 6)
    )
    shapes = {
        "smooth": np.outer([1.4, 1, 0.8], sawtooth),
        "rough": rng.normal(0, 0.3, (3, 64)),
    }
    grid = templates._build_frequency_grid(0.5, 0.6)
    candidate_templates = [
        templates.Template(name, shape, grid) for name, shape in shapes.items()
    ]
    original_fit, trial_counts = templates._fit, []

    def spy_on_fit(template, trials, *points):
        trial_counts[-1] += len(trials)
        return original_fit(template, trials, *points)

    def find_best_fit(curve):
        trial_counts.append(0)
        return templates._find_best_fit(candidate_templates, *curve)

    monkeypatch.setattr(templates, "_fit", spy_on_fit)
    curves = []
    for amplitude in (0, 0, 0.1, 0.5, 1):
        times = np.sort(rng.uniform(58_000, 59_000, size))
        mags = amplitude * np.sin(times * 11) + rng.normal(0, 0.05, size)
        curves.append(
            (times, rng.integers(1, 4, size), mags, rng.uniform(1, 900, size))
        )
    pruned_fits = [find_best_fit(curve) for curve in curves]
    pruned_trial_count = sum(trial_counts)
    monkeypatch.setattr(
        templates, "_may_explain", lambda share, template, trials, *_: trials > 0
    )
    for pruned, exhaustive in zip(pruned_fits, map(find_best_fit, curves)):
        assert pruned[:3] == exhaustive[:3] and pruned[3:] == pytest.approx(
            exhaustive[3:], rel=1e-12
        )
    assert pruned_trial_count < (sum(trial_counts) - pruned_trial_count) / 5
