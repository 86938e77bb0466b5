"""A logistic regression mortality model bundled with its feature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlearn.functions.vectors import sparse_vector
from eventlearn.operators import classifiers, features
from eventlearn.operators.dictionary import Dictionary
from eventlearn.operators.skew import skew_aware_join
from eventlearn.sources.folders import Scratch

# A feature's index in the model's vector. The sum and the count of one code are separate inputs.
_POSITION = "int(2 * feature_id + IF(kind = 'sum', 0, 1))"


def _assemble_vectors(
    scaled_df: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    arrays_df = features.collect_feature_arrays(
        scaled_df.withColumn("feature_id", F.expr(_POSITION)), keys
    )
    return arrays_df.select(
        *keys,
        sparse_vector(size, F.col("feature_ids"), F.col("feature_values")).alias(
            "features"
        )
    )


@dataclass(frozen=True)
class RiskModel:
    """Predicts mortality from unscaled features in long format. Features unseen in training are treated as 0."""

    dictionary: Dictionary
    divisors: DataFrame
    logistic: LogisticRegressionModel

    @classmethod
    def fit(cls, labelled_df: DataFrame, dictionary: Dictionary) -> "RiskModel":
        scratch = Scratch(labelled_df.sparkSession)
        raw_df = scratch.save(labelled_df)
        divisors = scratch.save(
            dictionary.entries.join(
                features.maxima(raw_df), "feature_id", "left"
            ).fillna(0)
        )
        max_feature_id = divisors.agg(F.max("feature_id")).first()[0] or 0
        scaled_df = features.scale(raw_df, dictionary, divisors)
        examples = scratch.save(
            _assemble_vectors(
                scaled_df, ["patient_id", "label"], 2 * max_feature_id + 2
            )
        )
        logistic = classifiers.fit(examples, "logistic")
        scratch.release(raw_df, examples)
        return cls(dictionary, divisors, logistic)

    def score(self, raw_df: DataFrame) -> DataFrame:
        """Return each patient's predicted probability of death as ``risk``."""
        scaled_df = features.scale(raw_df, self.dictionary, self.divisors)
        predictions = self.logistic.transform(
            _assemble_vectors(scaled_df, ["patient_id"], self.logistic.numFeatures)
        )
        return predictions.select(
            "patient_id", classifiers.positive_score("probability").alias("risk")
        )

    def contributions(self, raw_df: DataFrame) -> DataFrame:
        """Add each feature's ``contribution`` to the patient's log-odds."""
        indexed_df = features.scale(raw_df, self.dictionary, self.divisors).withColumn(
            "position", F.expr(_POSITION)
        )
        weights = classifiers.weights(raw_df.sparkSession, self.logistic)
        weighted_df = skew_aware_join(
            indexed_df, weights, ["position"], table_rows=1 + self.logistic.numFeatures
        )
        return weighted_df.selectExpr(
            *raw_df.columns, "weight * feature_value AS contribution"
        )
