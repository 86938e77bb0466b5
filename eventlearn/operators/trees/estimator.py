"""MLlib estimator for the regression tree, for use in pipelines and with MLlib's tuners and evaluators."""

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlearn.functions.values import is_finite
from eventlearn.operators.trees.fit import grow_trees
from eventlearn.operators.trees.growth import TreeParams
from eventlearn.operators.trees.level import assign_to_root
from eventlearn.operators.trees.predict import Forest
from eventlearn.operators.trees.preorder import number_nodes_preorder
from eventlearn.sources.folders import Scratch


def _readings(df: DataFrame, features_col: str) -> Column:
    is_vector = isinstance(df.schema[features_col].dataType, VectorUDT)
    return (
        vector_to_array(features_col)
        if is_vector
        else F.col(features_col).cast("array<double>")
    ).alias("features")


class CorrelationTreeModel(Model, HasFeaturesCol, HasPredictionCol):
    """A fitted tree. Write its preorder table ``nodes`` to save the model, and pass it to the constructor to load it."""

    def __init__(self, nodes: DataFrame, **params):
        super().__init__()
        self._set(**params)
        self.nodes = nodes

    def _transform(self, dataset: DataFrame) -> DataFrame:
        samples = dataset.select(
            F.struct("*").alias("row"),
            F.lit("").alias("tree"),
            _readings(dataset, self.getFeaturesCol()),
        )
        predictions = Forest(self.nodes.withColumn("tree", F.lit(""))).predict(samples)
        return predictions.select(
            "row.*", F.col("prediction").alias(self.getPredictionCol())
        )


class CorrelationTreeRegressor(
    Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol
):
    """Fits a regression tree on a vector or numeric array column, e.g. ``CorrelationTreeRegressor(leafSize=50)``."""

    leafSize = Param(
        Params._dummy(),
        "leafSize",
        "a node with at most this many rows is a leaf",
        TypeConverters.toInt,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(leafSize=TreeParams().leaf_size)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> CorrelationTreeModel:
        target = F.col(self.getLabelCol()).cast("double").alias("y")
        samples = dataset.select(_readings(dataset, self.getFeaturesCol()), target)
        n_features = F.coalesce(F.array_size("features"), F.lit(0))
        all_finite, min_features, max_features = samples.agg(
            F.every(is_finite("y")), F.min(n_features), F.max(n_features)
        ).first()
        if not (all_finite and 0 < min_features == max_features):
            raise ValueError(
                "Fitting needs rows that all have a finite label and the same number of features"
            )
        fitted_nodes = grow_trees(
            assign_to_root(samples, F.lit("")),
            TreeParams(self.getOrDefault(self.leafSize)),
        )
        nodes = Scratch(dataset.sparkSession).save(
            number_nodes_preorder(fitted_nodes).drop("tree", "mean_y")
        )
        return self._copyValues(CorrelationTreeModel(nodes))
