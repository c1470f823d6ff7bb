"""Random forest classifiers for detecting variable stars and predicting their types."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skycurves.learning.features import (
    OBJECT_FEATURES,
    SOURCE_FEATURES,
    object_features,
)
from skycurves.scaling.frames import materialize, spread
from skycurves.sources.folders import Folder

# Sentinel for missing features. It is below every real value, so a tree split can isolate it.
MISSING_VALUE = -99.0


@dataclass(frozen=True)
class RandomForest:
    """A random forest over named feature columns, for rows with a `label` and a `fold`."""

    features: Sequence[str]
    id_column: str
    trees: int = 50
    depth: int = 7
    seed: int = 0

    def learn_and_predict(self, df: DataFrame, model_folder: Folder) -> DataFrame:
        """Fit on the train fold, save the model, and predict all rows with the reloaded model.

        Adds `predicted` and `chances`, a map from label to probability. Both are null if the
        train fold is empty.
        """
        # Bagging samples by partition and row position, so fix both for reproducibility.
        train_df = spread(df.where("fold = 'train'"), self.id_column)
        train_df = materialize(train_df.sortWithinPartitions(self.id_column))
        if train_df.isEmpty():
            return df.selectExpr(
                "*",
                "string(NULL) AS predicted",
                "CAST(NULL AS map<string, double>) AS chances",
            )
        # handleInvalid="keep" adds an extra class, so training works even with a single label.
        stages = [
            StringIndexer(inputCol="label", outputCol="class", handleInvalid="keep"),
            RandomForestClassifier(
                labelCol="class",
                numTrees=self.trees,
                maxDepth=self.depth,
                seed=self.seed,
            ),
        ]
        Pipeline(stages=stages).fit(self._assembled(train_df)).save(model_folder.path)
        return self.predict(df, model_folder)

    def predict(self, df: DataFrame, model_folder: Folder) -> DataFrame:
        """Add the `predicted` and `chances` columns using a saved model."""
        indexer, forest = PipelineModel.load(model_folder.path).stages
        labels = F.lit(indexer.labels)
        probabilities = F.slice(
            vector_to_array(F.col("probability")), 1, len(indexer.labels)
        )
        return forest.transform(self._assembled(df)).select(
            *df.columns,
            labels[F.col("prediction").cast("int")].alias("predicted"),
            F.map_from_arrays(labels, probabilities).alias("chances"),
        )

    def _assembled(self, df: DataFrame) -> DataFrame:
        values = F.array(
            *(F.coalesce(name, F.lit(MISSING_VALUE)) for name in self.features)
        )
        return df.withColumn("features", array_to_vector(values))


def type_label() -> Column:
    """Return a catalog star's `var_type` trimmed and lowercased, or null if missing or blank."""
    return F.nullif(F.lower(F.trim("var_type")), F.lit(""))


def classify_variable_types(
    stars: DataFrame, curves: DataFrame, output: Folder, min_points: int = 10
) -> DataFrame:
    """Predict the type of each matched star from its light curve.

    Every fifth labelled star, by id, is held out for testing. The model, its test accuracy and
    its confusion matrix are written to `output`.
    """
    fold = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.col("star_id") % 5 == 0, "test")
        .otherwise("train")
    )
    stars = materialize(stars.select("star_id", "objid", type_label().alias("label")))
    features = object_features(curves.join(stars, "objid", "left_semi"))
    dataset = stars.join(features.where(F.col("n_points") >= min_points), "objid")
    dataset = materialize(dataset.withColumn("fold", fold))
    predictions = materialize(
        RandomForest(OBJECT_FEATURES, "star_id")
        .learn_and_predict(dataset, output / "model")
        .selectExpr(
            "star_id",
            "objid",
            "label",
            "fold",
            "predicted",
            "chances[predicted] AS confidence",
        )
    )
    test_df = predictions.where("fold = 'test'")
    (output / "confusion").publish(test_df.groupBy("label", "predicted").count())
    (output / "accuracy").publish(
        test_df.selectExpr(
            "count(*) AS n_test", "avg(double(label = predicted)) AS accuracy"
        )
    )
    return predictions


def score_variable_sources(features: DataFrame, output: Folder) -> DataFrame:
    """Score how likely each source is to be variable, using `known` as the training label.

    `features` must also include the source's `zone`. Every fourth zone is held out entirely, so
    that the sources of one star stay in the same fold. The model and its ROC AUC on the test
    fold are written to `output`.
    """
    fold = F.when(F.col("zone") % 4 == 0, "test").otherwise("train")
    df = materialize(
        features.withColumns({"label": F.col("known").cast("string"), "fold": fold})
    )
    scores = materialize(
        RandomForest(SOURCE_FEATURES, "matchid", trees=30, depth=5)
        .learn_and_predict(df, output / "model")
        .selectExpr(
            "matchid",
            "known",
            "fold",
            "if(chances IS NULL, 0.5D, coalesce(try_element_at(chances, 'true'), 0D)) AS score",
        )
    )
    test_df = scores.where("fold = 'test'").selectExpr(
        "double(known) AS label", "score"
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    auc = F.when(F.min("label") < F.max("label"), evaluator.evaluate(test_df))
    (output / "accuracy").publish(
        test_df.agg(F.count("*").alias("n_test"), auc.alias("area_under_roc"))
    )
    return scores
