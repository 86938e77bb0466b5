"""Stored training features, updated incrementally from new events and death notices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlearn.operators import cohort, features
from eventlearn.operators.cohort import Horizon
from eventlearn.operators.dictionary import Dictionary
from eventlearn.operators.skew import skew_aware_join
from eventlearn.sources.folders import Scratch
from eventlearn.sources.store import Commit, Store, Table

PATIENTS = Table(
    "patients",
    "patient_id bigint, label int, has_events boolean, last_event_date date, death_date date, index_date date",
    key=("patient_id",),
)

# Daily totals are retained indefinitely, since a late-arriving death notice can move a window back by years.
HISTORY = Table(
    "history",
    "patient_id bigint, feature_id bigint, kind string, event_date date, amount double",
)

# Stored unscaled, so a new maximum does not force a rewrite of every patient. A patient's rows are replaced together.
FEATURES = Table(
    "features",
    "patient_id bigint, feature_id bigint, kind string, raw_value double",
    key=("patient_id",),
)

TABLES = (PATIENTS, HISTORY, FEATURES)


def merge_patients(
    store: Store, commit: Commit, updates: DataFrame, horizon: Horizon
) -> DataFrame:
    """Merge timeline updates, one per patient, into the stored timelines and return the upserted rows."""
    if store.version:
        updates = Scratch(store.spark).save(updates)
        existing = store.read(PATIENTS, store.around(updates, "patient_id")).drop(
            "index_date"
        )
        updates = cohort.merge_timelines(
            updates, existing.join(updates, "patient_id", "left_semi")
        )
    return commit.upsert(
        PATIENTS, updates.withColumn("index_date", horizon.index_date())
    )


def merge_records(
    store: Store,
    commit: Commit,
    events: DataFrame,
    death_notices: DataFrame,
    dictionary: Dictionary,
    horizon: Horizon = Horizon(),
) -> None:
    """Ingest new events and death notices, and recompute features for the affected patients.

    Features that fall outside a shifted window are deleted. Duplicate notices are safe, but each
    event must be passed only once, since events are not deduplicated.
    """
    affected_patients = merge_patients(
        store, commit, cohort.build_timelines(events, death_notices), horizon
    )
    event_amounts = features.extract_feature_amounts(events, dictionary).where(
        "event_date IS NOT NULL"
    )
    daily_totals = event_amounts.groupBy(*features.FEATURE_KEYS, "event_date").agg(
        F.expr("sum(amount) AS amount")
    )
    history = store.read(
        HISTORY, store.around(affected_patients, "patient_id")
    ).unionByName(commit.append(HISTORY, daily_totals))
    patient_index_dates = affected_patients.select("patient_id", "index_date")
    in_window = skew_aware_join(
        history,
        patient_index_dates,
        cohort.PATIENT_KEYS,
        table_rows=patient_index_dates.count(),
    ).where(horizon.in_window())
    commit.upsert(
        FEATURES,
        features.total(in_window),
        clear=affected_patients if store.version else None,
    )
