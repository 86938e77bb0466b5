"""DuckDB SQL equivalents of each incremental job's first run, expressed as full rebuilds."""

from eventlearn.plans.inputs_sql import (
    DELIVERY_CTES,
    EXTENDED_LOG_CTE,
    CLINICAL_CTES,
    WITH_FEATURES,
    build_extraction_ctes,
)

_WITH_REBUILD = f"WITH {CLINICAL_CTES}, {DELIVERY_CTES}, {EXTENDED_LOG_CTE}, {build_extraction_ctes('extended')}"

UPSERT_INDEX_DATES = f"""
SELECT patient_id, rebuilt.index_date,
       CASE WHEN stored.index_date IS NULL THEN 'inserted'
            WHEN stored.index_date = rebuilt.index_date THEN 'unchanged' ELSE 'updated' END AS status
FROM ({_WITH_REBUILD} FROM patients) AS rebuilt
LEFT JOIN ({WITH_FEATURES} FROM patients) AS stored USING (patient_id)
WHERE rebuilt.index_date IS NOT NULL"""

REFRESH_FEATURES = f"{_WITH_REBUILD} SELECT patient_id, feature_id, kind, raw_value, feature_value FROM scaled"

APPLY_LATE_DEATHS = f"""
{WITH_FEATURES},
moved AS (
    SELECT patient_id, max(event_date) AS old_index_date, death_date - 30 AS new_index_date
    FROM log JOIN deaths USING (patient_id) WHERE (death_date < DATE '2023-01-01') IS NOT TRUE GROUP BY ALL)
SELECT moved.*,
       count(DISTINCT feature_id) FILTER (old_index_date - event_date BETWEEN 0 AND 2000) AS old_features,
       count(DISTINCT feature_id) FILTER (new_index_date - event_date BETWEEN 0 AND 2000) AS new_features
FROM moved LEFT JOIN usable USING (patient_id) GROUP BY ALL"""
