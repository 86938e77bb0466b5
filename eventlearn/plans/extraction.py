"""Build features for training, scoring and historical backfills."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.operators import cohort, features
from eventlearn.operators.cohort import Horizon
from eventlearn.plans import inputs
from eventlearn.sources import event_lines
from eventlearn.sources.folders import JobOutput, Scratch, replace_partitions

NEW_YEARS_DAYS = tuple(datetime.date(year, 1, 1) for year in range(2019, 2024))


def code_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each patient's full history by code: sums for diagnoses and drugs, counts for lab tests."""
    return features.code_totals(inputs.events(spark, data_dir))


def aggregate_features(
    spark: SparkSession, data_dir: str, horizon: Horizon = Horizon()
) -> DataFrame:
    """Aggregate the events in each patient's observation window into raw and scaled features in long format."""
    events, notices, dictionary = inputs.read_clinical_tables(spark, data_dir)
    raw_features = features.training_features(events, notices, dictionary, horizon)
    return features.scale(raw_features, dictionary).drop("label")


def build_features(
    spark: SparkSession, data_dir: str, horizon: Horizon = Horizon()
) -> DataFrame:
    """Build a labelled sparse training example for each patient with at least one feature."""
    events, notices, dictionary = inputs.read_clinical_tables(spark, data_dir)
    dictionary.require_one_to_one()
    raw_features = features.training_features(events, notices, dictionary, horizon)
    return features.collect_feature_arrays(
        features.scale(raw_features, dictionary), ["patient_id", "label"]
    )


def feature_maxima(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
    horizon: Horizon = Horizon(),
) -> DataFrame:
    """Write each dictionary entry's training maximum to ``maxima``, for scaling new data.

    A feature that is absent from the training data gets a null maximum.
    """
    events, notices, dictionary = inputs.read_clinical_tables(spark, data_dir)
    raw_features = features.training_features(events, notices, dictionary, horizon)
    # Every aggregation kind of a feature covers the same patients, so no distinct count is needed.
    stats_by_kind = raw_features.groupBy("feature_id", "kind").agg(
        F.count("*").alias("n"), F.max("raw_value").alias("top")
    )
    feature_stats = stats_by_kind.groupBy("feature_id").agg(
        F.max("n").alias("n_patients"), F.max("top").alias("max_value")
    )
    maxima = dictionary.entries.join(feature_stats, "feature_id", "left").fillna(
        {"n_patients": 0}
    )
    return JobOutput(spark, out_dir, overwrite).save("maxima", maxima)


def scoring_features(
    spark: SparkSession,
    data_dir: str,
    query_date: datetime.date = datetime.date(2024, 3, 31),
    maxima_path: str | None = None,
    horizon: Horizon = Horizon(),
) -> DataFrame:
    """Build features for living patients as of the query date, including newly delivered events.

    Values are scaled by the table that ``feature_maxima`` wrote to ``maxima_path``, and may exceed
    1. If no path is given, the maxima are fitted and saved first.
    """
    events, notices, dictionary = inputs.read_clinical_tables(spark, data_dir)
    maxima = (
        spark.read.parquet(maxima_path)
        if maxima_path
        else feature_maxima(spark, data_dir, horizon=horizon)
    )
    delivered_events = event_lines.get_valid_records(
        inputs.read_deliveries(spark, data_dir)
    ).drop("line_id")
    raw_features = features.features_at(
        cohort.with_dates(events).unionByName(delivered_events),
        dictionary,
        [query_date],
        horizon,
    )
    living_patient_features = raw_features.join(
        cohort.get_deceased_patients(notices), "patient_id", "left_anti"
    )
    return features.scale(living_patient_features, dictionary, maxima).select(
        *features.FEATURE_KEYS, "feature_value"
    )


def feature_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    query_dates: Sequence[datetime.date] = NEW_YEARS_DAYS,
    horizon: Horizon = Horizon(),
) -> DataFrame:
    """Backfill unscaled examples as of past dates, labelled by death within ``horizon.gap_days`` after each date.

    Only patients known to be alive on a date get an example for it. The ``examples`` table is
    partitioned by ``query_date``, and each run overwrites only the partitions in ``query_dates``.
    """
    events, notices, dictionary = inputs.read_clinical_tables(spark, data_dir)
    raw_features = features.features_at(events, dictionary, query_dates, horizon)
    feature_arrays = features.collect_feature_arrays(
        raw_features, ["query_date", "patient_id"], "raw_value"
    )
    labelled_features = cohort.label_survivors(feature_arrays, notices, horizon)
    scratch = Scratch(spark)
    examples = scratch.save(
        labelled_features.select(
            "query_date", "patient_id", "label", "feature_ids", "raw_values"
        )
    )
    saved_examples = replace_partitions(
        examples, JobOutput(spark, out_dir).path("examples"), "query_date", query_dates
    )
    scratch.release(examples)
    return saved_examples
