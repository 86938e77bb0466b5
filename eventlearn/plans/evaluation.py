"""Monitor deployed classifiers from their prediction log.

Only rows whose label and prediction are both 0 or 1 are included. Names are compared exactly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.operators import metrics
from eventlearn.sources.tables import read_table


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's confusion matrix counts, accuracy, AUC, precision, recall and F1."""
    return metrics.compute_metrics(
        _read_prediction_log(spark, data_dir), ["model_name"]
    )


def metrics_by_site_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's five metrics by site and month. Null sites form a separate group."""
    predictions = _read_prediction_log(spark, data_dir).withColumn(
        "month_start", F.trunc("scored_at", "month")
    )
    return metrics.compute_metrics(
        predictions, ["model_name", "site", "month_start"]
    ).drop(*metrics.COUNTS)


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points that define each model's ROC curve."""
    return metrics.roc_points(
        metrics.compute_confusion_counts(
            _read_prediction_log(spark, data_dir), ["model_name"]
        ),
        ["model_name"],
    )


def best_model_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model with the highest AUC per site, among those evaluated on both classes at that site."""
    return metrics.best_by_auc(
        metrics.compute_metrics(
            _read_prediction_log(spark, data_dir), ["site", "model_name"]
        ),
        ["site"],
    )


def compare_models_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contingency table for McNemar's test for each pair of models, over the cases both have scored."""
    return metrics.paired_agreement(_read_prediction_log(spark, data_dir))


def metric_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's accuracy: the fraction of correct predictions."""
    return metrics_report(spark, data_dir).select("model_name", "accuracy")


def metric_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's AUC: the area under the ROC curve."""
    return metrics_report(spark, data_dir).select("model_name", "auc")


def metric_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's precision: the fraction of predicted deaths that occurred."""
    return metrics_report(spark, data_dir).select("model_name", "precision")


def metric_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's recall: the fraction of actual deaths that it predicted."""
    return metrics_report(spark, data_dir).select("model_name", "recall")


def metric_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's F1 score: the harmonic mean of precision and recall."""
    return metrics_report(spark, data_dir).select("model_name", "f1")
