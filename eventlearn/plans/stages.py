"""Individual feature extraction stages, each exposed as a DataFrame for tracing data lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.functions import codes
from eventlearn.functions.values import is_finite, parse_date, whole_part
from eventlearn.operators import cohort, features
from eventlearn.operators.cohort import PATIENT_KEYS, Horizon
from eventlearn.operators.ordered import with_global_row_number
from eventlearn.operators.skew import skew_aware_join
from eventlearn.plans import cohorts, extraction, inputs


def project_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the event columns needed for feature extraction; descriptions are never read."""
    return inputs.events(spark, data_dir).drop("event_description")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the event log with its event count and parsed date."""
    events_by_date_text = inputs.events(spark, data_dir).groupBy(
        F.col("event_date").alias("date_text")
    )
    return events_by_date_text.agg(F.count("*").alias("n_events")).withColumn(
        "event_date", parse_date("date_text")
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse event dates and add each value's integer part as ``whole_value``; failed casts yield null."""
    return cohort.with_dates(project_events(spark, data_dir)).withColumn(
        "whole_value", whole_part("event_value")
    )


def drop_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only events with a finite value. Other events are excluded from both sums and counts."""
    return project_events(spark, data_dir).where(is_finite("event_value"))


def classify_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each event into one row per aggregation ``kind`` of its code, dropping unclassified codes."""
    return project_events(spark, data_dir).withColumn(
        "kind", F.explode(codes.aggregation_kinds("event_id"))
    )


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct patient ids in the event log."""
    return inputs.events(spark, data_dir).select("patient_id").distinct()


def _read_deceased_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.notices(spark, data_dir).select("patient_id").distinct()


def entities_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients in the event log who have no death notice."""
    return (
        cohorts.label_patients(spark, data_dir).where("label = 0").select("patient_id")
    )


def events_with_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events of deceased patients."""
    return skew_aware_join(
        project_events(spark, data_dir),
        _read_deceased_ids(spark, data_dir),
        PATIENT_KEYS,
        "left_semi",
    )


def events_without_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events of living patients."""
    return skew_aware_join(
        project_events(spark, data_dir),
        _read_deceased_ids(spark, data_dir),
        PATIENT_KEYS,
        "left_anti",
    )


def last_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest valid event date, or null if there is none."""
    timelines = cohort.merge_timelines(
        cohort.event_timelines(inputs.events(spark, data_dir))
    )
    return timelines.select("patient_id", "last_event_date")


def union_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine events and death notices into the per-patient timelines used to derive index dates."""
    return cohort.build_timelines(
        inputs.events(spark, data_dir), inputs.notices(spark, data_dir)
    )


def shift_dates(
    spark: SparkSession, data_dir: str, horizon: Horizon = Horizon()
) -> DataFrame:
    """Return the inclusive start and end dates of each patient's observation window."""
    window_start = F.date_sub("index_date", horizon.window_days).alias("window_start")
    return cohorts.index_dates(spark, data_dir, horizon).select(
        "patient_id", window_start, "index_date"
    )


def attach_index_date(
    spark: SparkSession, data_dir: str, horizon: Horizon = Horizon()
) -> DataFrame:
    """Inner-join events to their patient's index date, before filtering to the observation window."""
    index_dates = cohorts.index_dates(spark, data_dir, horizon).drop("label")
    dated_events = cohort.with_dates(project_events(spark, data_dir))
    return skew_aware_join(dated_events, index_dates, PATIENT_KEYS)


def sum_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum event values per patient and diagnosis or drug code over the full history."""
    return extraction.code_totals(spark, data_dir).where("kind = 'sum'").drop("kind")


def count_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results per patient and lab test over the full history."""
    return extraction.code_totals(spark, data_dir).where("kind = 'count'").drop("kind")


def encode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``feature_id`` to the per-code totals; it is null for codes missing from the dictionary."""
    return inputs.dictionary(spark, data_dir).encode(
        extraction.code_totals(spark, data_dir), "left"
    )


def feature_max(
    spark: SparkSession, data_dir: str, horizon: Horizon = Horizon()
) -> DataFrame:
    """Return the maximum of each feature in the training set, used as its scaling divisor."""
    return features.maxima(
        features.training_features(
            *inputs.read_clinical_tables(spark, data_dir), horizon
        )
    )


def attach_feature_max(
    spark: SparkSession, data_dir: str, horizon: Horizon = Horizon()
) -> DataFrame:
    """Join each unscaled feature value to the maximum used to scale it."""
    events, death_notices, dictionary = inputs.read_clinical_tables(spark, data_dir)
    raw_features = features.training_features(
        events, death_notices, dictionary, horizon
    )
    return dictionary.attach(raw_features, features.maxima(raw_features)).select(
        *features.FEATURE_KEYS, "raw_value", "max_value"
    )


def scale_by_max(
    spark: SparkSession, data_dir: str, horizon: Horizon = Horizon()
) -> DataFrame:
    """Return the scaled features in long format."""
    return extraction.aggregate_features(spark, data_dir, horizon).drop("raw_value")


def collect_features(
    spark: SparkSession, data_dir: str, horizon: Horizon = Horizon()
) -> DataFrame:
    """Collect each patient's unscaled features into parallel arrays of ids and values."""
    raw_features = features.training_features(
        *inputs.read_clinical_tables(spark, data_dir), horizon
    )
    return features.collect_feature_arrays(raw_features, PATIENT_KEYS, "raw_value")


def sort_features(
    spark: SparkSession, data_dir: str, horizon: Horizon = Horizon()
) -> DataFrame:
    """Return each scaled feature with its zero-based position (``place``) in the patient's SVMLight line."""
    pairs = F.posexplode(F.arrays_zip("feature_ids", "feature_values")).alias(
        "place", "pair"
    )
    exploded_features = extraction.build_features(spark, data_dir, horizon).select(
        "patient_id", pairs
    )
    return exploded_features.selectExpr(
        "patient_id",
        "place",
        "pair.feature_ids AS feature_id",
        "pair.feature_values AS feature_value",
    )


def sort_entities(
    spark: SparkSession, data_dir: str, horizon: Horizon = Horizon()
) -> DataFrame:
    """Map each patient to their one-based line number in the SVMLight output that omits patient ids."""
    raw_features = features.training_features(
        *inputs.read_clinical_tables(spark, data_dir), horizon
    )
    return with_global_row_number(
        raw_features.select("patient_id").distinct(), PATIENT_KEYS, "line_no"
    )
