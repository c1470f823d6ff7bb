"""Queries that train a model on the archive and apply it."""

from pyspark.sql import DataFrame, SparkSession

from skycurves.learning import classifiers, scatter, templates
from skycurves.operators.conversion import clean_curves
from skycurves.operators.matching import flag_listed, match_stars
from skycurves.operators.variability import variability_indices
from skycurves.operators.zoning import drop_zone_copies
from skycurves.queries.inputs import Inputs
from skycurves.scaling.frames import materialize
from skycurves.session import scratch_path
from skycurves.sources import archive
from skycurves.sources.folders import Folder


def classify_variable_types(
    spark: SparkSession, path: str, output_path: str | None = None
) -> DataFrame:
    """Train a type classifier on known variable stars and label the remaining light curves."""
    inputs = Inputs(spark, path)
    curves_df = materialize(inputs.object_curves)
    output_dir = Folder.at(spark, output_path or scratch_path(spark, "variable-types"))
    return classifiers.classify_variable_types(
        match_stars(inputs.stars, curves_df), curves_df, output_dir
    )


def fit_scatter_model(spark: SparkSession, path: str) -> DataFrame:
    """Compute each source's scatter relative to a non-variable star of the same brightness."""
    return scatter.compute_scatter_excess(
        variability_indices(clean_curves(Inputs(spark, path).accepted))
    )


def fit_pulsator_templates(spark: SparkSession, path: str) -> DataFrame:
    """Fit each object's period, amplitude and phase using templates from known pulsating stars."""
    inputs = Inputs(spark, path)
    curves_df = materialize(inputs.object_curves)
    pulsator_templates = templates.learn_templates(
        match_stars(inputs.stars, curves_df), curves_df
    )
    return templates.fit_templates(curves_df, pulsator_templates)
