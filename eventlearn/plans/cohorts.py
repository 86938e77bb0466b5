"""Define the training cohort and its index dates, and report cohort attrition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.operators import cohort, quality
from eventlearn.operators.cohort import Horizon
from eventlearn.plans import inputs


def _load_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.build_timelines(
        inputs.events(spark, data_dir), inputs.notices(spark, data_dir)
    )


def label_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every patient in the event log: 1 if they have a death notice, otherwise 0."""
    return (
        _load_timelines(spark, data_dir)
        .where("has_events")
        .select("patient_id", "label")
    )


def index_dates(
    spark: SparkSession, data_dir: str, horizon: Horizon = Horizon()
) -> DataFrame:
    """Compute each patient's index date, as of which mortality is predicted.

    This is ``horizon.gap_days`` before the earliest death date, or otherwise the patient's latest event date.
    """
    return cohort.index_dates(_load_timelines(spark, data_dir), horizon)


def observation_window(
    spark: SparkSession, data_dir: str, horizon: Horizon = Horizon()
) -> DataFrame:
    """Filter events to the observation window ending on each patient's index date, regardless of code or value."""
    window_events = cohort.filter_to_observation_window(
        inputs.events(spark, data_dir), index_dates(spark, data_dir, horizon), horizon
    )
    return window_events.select("patient_id", "event_id", "event_date", "event_value")


def window_sweep(
    spark: SparkSession,
    data_dir: str,
    gaps: Sequence[int] = (7, 30, 90),
    windows: Sequence[int] = (365, 1000, 2000),
) -> DataFrame:
    """Count the events, patients, features and patient-feature pairs retained for each gap and window length."""
    return quality.horizon_sweep(
        *inputs.read_clinical_tables(spark, data_dir), gaps, windows
    )


def cohort_attrition(
    spark: SparkSession, data_dir: str, horizon: Horizon = Horizon()
) -> DataFrame:
    """Count the events and patients left after each stage of feature extraction, by label."""
    funnel = quality.patient_funnel(
        *inputs.read_clinical_tables(spark, data_dir), horizon
    )
    stage_exprs = [
        f"""struct('{stage}' AS stage, {label} AS label,
                   coalesce(sum({stage}) FILTER (WHERE label = {label}), 0) AS n_events,
                   count_if({stage} > 0 AND label = {label}) AS n_patients)"""
        for stage in quality.STAGES
        for label in (0, 1)
    ]
    return funnel.agg(F.array(*map(F.expr, stage_exprs)).alias("rows")).select(
        F.inline("rows")
    )


def excluded_patients(
    spark: SparkSession, data_dir: str, horizon: Horizon = Horizon()
) -> DataFrame:
    """List the labelled patients excluded from the training set, with the first applicable exclusion reason."""
    funnel = quality.patient_funnel(
        *inputs.read_clinical_tables(spark, data_dir), horizon
    )
    reason = (
        F.when(F.isnull("index_date"), "no_index_date")
        .when(F.col("in_window") == 0, "empty_window")
        .otherwise("no_usable_event")
    )
    return funnel.where("mapped = 0").select(
        "patient_id", "label", reason.alias("reason")
    )
