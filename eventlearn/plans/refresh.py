"""Incrementally update stored index dates and features as event files and death notices arrive.

On its first run, each job initializes its store in ``out_dir`` from the base tables. Every run,
including the first, then merges new data in one atomic commit, so an interrupted job is safe to rerun.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.operators import cohort, feature_store, features
from eventlearn.operators.cohort import Horizon
from eventlearn.operators.feature_store import FEATURES, PATIENTS
from eventlearn.operators.skew import skew_aware_join, repartition_for_parallelism
from eventlearn.plans import inputs
from eventlearn.sources import event_lines
from eventlearn.sources.folders import Scratch
from eventlearn.sources.store import Commit, Store, Table
from eventlearn.sources.tables import read_table

MERGED_LINES = Table("merged_lines", "line_id bigint")
QUARANTINE = Table(
    "quarantine", "line_id bigint, file_name string, line_text string, status string"
)


def _ingest_new_deliveries(store: Store, commit: Commit, data_dir: str) -> DataFrame:
    """Mark unprocessed lines as merged, quarantine the malformed ones and return the valid records.

    Merged lines are tracked by ``line_id``, so a file may be split, delivered out of order or redelivered.
    """
    delivered_lines = read_table(store.spark, data_dir, "event_csv_lines")
    merged_lines = store.read(MERGED_LINES, store.around(delivered_lines, "line_id"))
    new_lines = repartition_for_parallelism(delivered_lines).join(
        merged_lines, "line_id", "left_anti"
    )
    parsed_lines = Scratch(store.spark).save(event_lines.parse_lines(new_lines))
    commit.append(MERGED_LINES, parsed_lines)
    commit.append(QUARANTINE, event_lines.get_malformed_lines(parsed_lines))
    return event_lines.get_valid_records(parsed_lines)


def upsert_index_dates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: Horizon = Horizon(),
) -> DataFrame:
    """Upsert index dates from newly delivered event files into the store.

    Returns every index date with its ``status`` for this run: inserted, updated or unchanged.
    """
    store = Store(spark, out_dir, [PATIENTS, MERGED_LINES, QUARANTINE])
    if store.version == 0:
        with store.commit() as commit:
            base_timelines = cohort.build_timelines(
                inputs.events(spark, data_dir), inputs.notices(spark, data_dir)
            )
            feature_store.merge_patients(store, commit, base_timelines, horizon)
    previous_index_dates = store.read(PATIENTS).selectExpr(
        "patient_id", "index_date AS previous"
    )
    with store.commit() as commit:
        timeline_updates = cohort.merge_timelines(
            cohort.event_timelines(_ingest_new_deliveries(store, commit, data_dir))
        )
        feature_store.merge_patients(store, commit, timeline_updates, horizon)
    status = (
        F.when(F.isnull("previous"), "inserted")
        .when(F.col("previous") != F.col("index_date"), "updated")
        .otherwise("unchanged")
    )
    current_index_dates = store.read(PATIENTS).where("index_date IS NOT NULL")
    return current_index_dates.join(previous_index_dates, "patient_id", "left").select(
        "patient_id", "index_date", status.alias("status")
    )


def refresh_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: Horizon = Horizon(),
) -> DataFrame:
    """Merge newly delivered event files into the stored features; the result matches a full rebuild.

    Only the patients in the new files are rewritten. Scaling is applied on read, so all values
    use the updated maxima.
    """
    events, death_notices, dictionary = inputs.read_clinical_tables(spark, data_dir)
    store = Store(spark, out_dir, [*feature_store.TABLES, MERGED_LINES, QUARANTINE])
    if store.version == 0:
        with store.commit() as commit:
            feature_store.merge_records(
                store, commit, events, death_notices, dictionary, horizon
            )
    with store.commit() as commit:
        new_events = _ingest_new_deliveries(store, commit, data_dir)
        feature_store.merge_records(
            store, commit, new_events, death_notices.limit(0), dictionary, horizon
        )
    return features.scale(store.read(FEATURES), dictionary)


def apply_late_deaths(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    built_on: datetime.date = datetime.date(2023, 1, 1),
    horizon: Horizon = Horizon(),
) -> DataFrame:
    """Apply late-arriving death notices by relabelling patients and shifting their observation windows.

    A new store is initialized with only the deaths before ``built_on``. Returns the patients with events
    who were relabelled in this run, with their index date and feature count before and after the update.
    """
    events, death_notices, dictionary = inputs.read_clinical_tables(spark, data_dir)
    deaths = cohort.get_deceased_patients(death_notices)
    store = Store(spark, out_dir, feature_store.TABLES)
    if store.version == 0:
        with store.commit() as commit:
            initial_deaths = deaths.where(F.col("death_date") < built_on)
            feature_store.merge_records(
                store, commit, events, initial_deaths, dictionary, horizon
            )

    old_patients = store.read(PATIENTS)
    old_features = store.read(FEATURES)
    with store.commit() as commit:
        late_deaths = deaths.subtract(old_patients.select(deaths.columns))
        feature_store.merge_records(
            store, commit, events.limit(0), late_deaths, dictionary, horizon
        )

    previously_alive = old_patients.where("label = 0").selectExpr(
        "patient_id", "index_date AS old_index_date"
    )
    now_deceased = (
        store.read(PATIENTS)
        .where("label = 1")
        .selectExpr("patient_id", "index_date AS new_index_date")
    )
    report = relabelled_patients = Scratch(spark).save(
        previously_alive.join(now_deceased, "patient_id")
    )
    n_relabelled = relabelled_patients.count()
    for count_col, snapshot in (
        ("old_features", old_features),
        ("new_features", store.read(FEATURES)),
    ):
        affected_features = skew_aware_join(
            snapshot,
            relabelled_patients,
            cohort.PATIENT_KEYS,
            "left_semi",
            table_rows=n_relabelled,
        )
        feature_counts = affected_features.groupBy("patient_id").agg(
            F.count_distinct("feature_id").alias(count_col)
        )
        report = report.join(feature_counts, "patient_id", "left").fillna(
            {count_col: 0}
        )
    return report
