"""Incrementally update typed events, index dates and features from clinical records arriving in any order."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.operators import cohort, feature_store, features
from eventlearn.operators.cohort import Horizon
from eventlearn.operators.skew import repartition_for_parallelism
from eventlearn.plans import inputs
from eventlearn.plans.refresh import QUARANTINE
from eventlearn.sources import event_lines
from eventlearn.sources.folders import Scratch
from eventlearn.sources.store import Commit, Store, Table
from eventlearn.sources.tables import stream_table
from eventlearn.streaming.runner import TriggerConfig, run_stream

EVENTS = Table(
    "events",
    "line_id bigint, patient_id bigint, event_id string, event_description string, event_date date, "
    "event_value double",
)
INDEX_DATES = Table(
    "index_dates", "patient_id bigint, label int, index_date date", key=("patient_id",)
)
QUERY_DATE_FEATURES = Table(
    "features",
    "patient_id bigint, feature_id bigint, kind string, raw_value double, last_event_date date",
    key=tuple(features.FEATURE_KEYS),
)


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Parse incoming CSV lines, append valid records to a typed table and quarantine malformed lines.

    Returns the event, patient and missing-value counts per event date for all data ingested so far.
    """
    store = Store(spark, out_dir, [EVENTS, QUARANTINE])

    def ingest_batch(lines_df: DataFrame, commit: Commit) -> None:
        parsed_df = Scratch(spark).save(
            event_lines.parse_lines(repartition_for_parallelism(lines_df))
        )
        commit.append(EVENTS, event_lines.get_valid_records(parsed_df))
        commit.append(QUARANTINE, event_lines.get_malformed_lines(parsed_df))

    run_stream(
        stream_table(spark, data_dir, "event_csv_lines", pace.files_per_batch),
        store,
        ingest_batch,
        pace,
    )
    return (
        store.read(EVENTS)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("patient_id").alias("n_patients"),
            F.count_if(F.isnull("event_value")).alias("n_missing"),
        )
    )


def stream_index_dates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    horizon: Horizon = Horizon(),
) -> DataFrame:
    """Upsert each patient's label and index date from the clinical and mortality event streams.

    The index date is null until it can be derived from a valid date. State is one small row per patient.
    """
    store = Store(spark, out_dir, [INDEX_DATES])
    events_df = stream_table(spark, data_dir, "clinical_events", pace.files_per_batch)
    mortality_df = stream_table(
        spark, data_dir, "mortality_events", pace.files_per_batch
    )
    index_dates_df = cohort.build_timelines(events_df, mortality_df).select(
        "patient_id", "label", horizon.index_date().alias("index_date")
    )
    run_stream(
        index_dates_df,
        store,
        lambda updates_df, commit: commit.upsert(INDEX_DATES, updates_df),
        pace,
        "update",
    )
    return store.read(INDEX_DATES)


def stream_query_date_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    query_date: datetime.date = datetime.date(2023, 12, 31),
    horizon: Horizon = Horizon(),
) -> DataFrame:
    """Aggregate each patient's unscaled features as of ``query_date``, with the latest event date per feature."""
    store = Store(spark, out_dir, [QUERY_DATE_FEATURES])
    events_df = stream_table(spark, data_dir, "clinical_events", pace.files_per_batch)
    in_window_df = features.extract_feature_amounts(
        events_df, inputs.dictionary(spark, data_dir)
    ).where(horizon.in_window(F.lit(query_date)))
    totals_df = in_window_df.groupBy(*features.FEATURE_KEYS).agg(
        F.sum("amount").alias("raw_value"), F.max("event_date").alias("last_event_date")
    )
    run_stream(
        totals_df,
        store,
        lambda updates_df, commit: commit.upsert(QUERY_DATE_FEATURES, updates_df),
        pace,
        "update",
    )
    return store.read(QUERY_DATE_FEATURES)


def stream_training_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    horizon: Horizon = Horizon(),
) -> DataFrame:
    """Update the unscaled training features as new events shift observation windows and old events expire.

    Each micro-batch rewrites the features of the patients it contains. Mortality events are merged in the first one.
    """
    store = Store(spark, out_dir, feature_store.TABLES)
    mortality_df = inputs.notices(spark, data_dir)
    feature_map_df = inputs.dictionary(spark, data_dir)

    def merge_batch(batch_df: DataFrame, commit: Commit) -> None:
        new_mortality_df = mortality_df.limit(0) if store.version else mortality_df
        feature_store.merge_records(
            store, commit, batch_df, new_mortality_df, feature_map_df, horizon
        )

    events_df = stream_table(
        spark, data_dir, "clinical_events", pace.files_per_batch
    ).drop("event_description")
    run_stream(events_df, store, merge_batch, pace)
    return store.read(feature_store.FEATURES)
