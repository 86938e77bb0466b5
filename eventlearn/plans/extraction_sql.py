"""DuckDB SQL equivalents of the feature extraction jobs."""

from eventlearn.plans.inputs_sql import (
    DELIVERY_CTES,
    EXTENDED_LOG_CTE,
    CLINICAL_CTES,
    WITH_FEATURES,
    build_feature_events_sql,
)

CODE_TOTALS = f"""
WITH {CLINICAL_CTES}
SELECT patient_id, event_id, kind, sum(if(kind = 'sum', event_value, 1)) AS total
FROM log JOIN classes ON regexp_matches(event_id, marker) WHERE isfinite(event_value) GROUP BY ALL"""

AGGREGATE_FEATURES = f"{WITH_FEATURES} SELECT patient_id, feature_id, kind, raw_value, feature_value FROM scaled"

BUILD_FEATURES = f"""
{WITH_FEATURES}
SELECT patient_id, label, list(feature_id ORDER BY feature_id) AS feature_ids,
       list(feature_value ORDER BY feature_id, feature_value) AS feature_values
FROM scaled GROUP BY ALL"""

FEATURE_MAXIMA = f"""
{WITH_FEATURES}
SELECT idx AS feature_id, event_id, count(DISTINCT patient_id) AS n_patients, max(raw_value) AS max_value
FROM event_feature_map LEFT JOIN raw ON idx = raw.feature_id GROUP BY idx, event_id"""

SCORING_FEATURES = f"""
{WITH_FEATURES}, {DELIVERY_CTES}, {EXTENDED_LOG_CTE}
SELECT patient_id, feature_id, kind, if(max_value = 0, 0, sum(amount) / max_value) AS feature_value
FROM ({build_feature_events_sql("extended")}) ANTI JOIN deaths USING (patient_id)
JOIN (SELECT DISTINCT feature_id, max_value FROM scaled) USING (feature_id)
WHERE DATE '2024-03-31' - event_date BETWEEN 0 AND 2000 GROUP BY patient_id, feature_id, kind, max_value"""

FEATURE_BACKFILL = f"""
{WITH_FEATURES},
dates AS (SELECT make_date(year, 1, 1) AS query_date FROM range(2019, 2024) y(year)),
past AS (
    SELECT query_date, patient_id, (death_date - query_date <= 30 IS TRUE)::INT AS label, feature_id, kind,
           sum(amount) AS raw_value
    FROM usable JOIN dates ON query_date - event_date BETWEEN 0 AND 2000 LEFT JOIN deaths USING (patient_id)
    WHERE deaths.patient_id IS NULL OR death_date > query_date GROUP BY ALL)
SELECT query_date, patient_id, label, list(feature_id ORDER BY feature_id) AS feature_ids,
       list(raw_value ORDER BY feature_id, raw_value) AS raw_values
FROM past GROUP BY ALL"""
