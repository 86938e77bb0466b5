"""DuckDB reference queries for the final output of the clinical streams."""

from eventlearn.plans.inputs_sql import DELIVERY_CTES, WITH_FEATURES

STREAM_CSV_INGEST = f"""
WITH {DELIVERY_CTES}
SELECT event_date, count(*) AS n_events, count(DISTINCT patient_id) AS n_patients,
       count(*) - count(event_value) AS n_missing
FROM delivered GROUP BY ALL"""

STREAM_INDEX_DATES = f"{WITH_FEATURES} FROM patients"

STREAM_QUERY_DATE_FEATURES = f"""
{WITH_FEATURES}
SELECT patient_id, feature_id, kind, sum(amount) AS raw_value, max(event_date) AS last_event_date
FROM usable WHERE DATE '2023-12-31' - event_date BETWEEN 0 AND 2000 GROUP BY ALL"""

STREAM_TRAINING_FEATURES = (
    f"{WITH_FEATURES} SELECT patient_id, feature_id, kind, raw_value FROM raw"
)
