"""Profiling statistics for assessing features before model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.operators import cohort, features
from eventlearn.operators.cohort import Horizon
from eventlearn.plans import inputs
from eventlearn.sources.folders import Scratch


def feature_label_correlations(
    spark: SparkSession, data_dir: str, horizon: Horizon = Horizon()
) -> DataFrame:
    """Compute each scaled feature's correlation with the mortality label, rounded to ten decimal places."""
    events, death_notices, dictionary = inputs.read_clinical_tables(spark, data_dir)
    raw_features = Scratch(spark).save(
        features.training_features(events, death_notices, dictionary, horizon)
    )
    correlations = features.label_correlations(features.scale(raw_features, dictionary))
    return correlations.withColumn("correlation", F.round("correlation", 10))


def approx_code_reach(
    spark: SparkSession, data_dir: str, sketch_bits: int = 13
) -> DataFrame:
    """Estimate the distinct patient count per dictionary code and year.

    Only fixed-size HyperLogLog sketches are shuffled. With 13 bits their standard error is about 1%.
    """
    dated_events = cohort.with_dates(inputs.events(spark, data_dir)).where(
        "event_date IS NOT NULL"
    )
    encoded_events = inputs.dictionary(spark, data_dir).encode(dated_events)
    return encoded_events.groupBy(
        "feature_id", F.year("event_date").alias("event_year")
    ).agg(
        F.count("*").alias("n_events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", sketch_bits)).alias(
            "approx_patients"
        ),
    )


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    horizon: Horizon = Horizon(),
    accuracy: int = 1000,
) -> DataFrame:
    """Compute each feature's maximum and approximate median and 99th percentile to detect outliers.

    Features are scaled by their maximum, so one outlier pushes all other values towards zero. The
    percentiles are observed raw values with a relative rank error of at most about ``1 / accuracy``.
    """
    raw_features = features.training_features(
        *inputs.read_clinical_tables(spark, data_dir), horizon
    )
    summary = raw_features.groupBy("feature_id").agg(
        F.count("*").alias("n"),
        F.max("raw_value").alias("max_value"),
        F.percentile_approx("raw_value", [0.5, 0.99], accuracy).alias("percentiles"),
    )
    return summary.selectExpr(
        "feature_id", "n", "max_value", "percentiles[0] AS p50", "percentiles[1] AS p99"
    )
