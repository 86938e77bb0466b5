"""DuckDB SQL equivalents of the individual feature extraction stages."""

from eventlearn.plans.extraction_sql import CODE_TOTALS
from eventlearn.plans.inputs_sql import (
    CLINICAL_CTES,
    WITH_FEATURES,
    build_parse_date_sql,
)

PROJECT_EVENTS = (
    "SELECT patient_id, event_id, event_date, event_value FROM clinical_events"
)

PARSE_DATES = f"""
SELECT date_text, count(*) AS n_events, {build_parse_date_sql("date_text")} AS event_date
FROM (SELECT event_date AS date_text FROM clinical_events) GROUP BY date_text"""

CAST_COLUMNS = f"WITH {CLINICAL_CTES} SELECT *, try_cast(trunc(event_value) AS bigint) AS whole_value FROM log"

DROP_MISSING_VALUES = f"{PROJECT_EVENTS} WHERE isfinite(event_value)"

CLASSIFY_CODES = f"""
WITH {CLINICAL_CTES} SELECT * EXCLUDE (marker) FROM ({PROJECT_EVENTS}) JOIN classes ON regexp_matches(event_id, marker)"""

DISTINCT_ENTITIES = "SELECT DISTINCT patient_id FROM clinical_events"

ENTITIES_EXCEPT = "SELECT patient_id FROM clinical_events EXCEPT SELECT patient_id FROM mortality_events"

EVENTS_WITH_OUTCOME = f"{PROJECT_EVENTS} SEMI JOIN mortality_events USING (patient_id)"

EVENTS_WITHOUT_OUTCOME = (
    f"{PROJECT_EVENTS} ANTI JOIN mortality_events USING (patient_id)"
)

LAST_EVENT_DATE = f"WITH {CLINICAL_CTES} SELECT patient_id, max(event_date) AS last_event_date FROM log GROUP BY ALL"

UNION_BRANCHES = f"""
WITH {CLINICAL_CTES}, seen AS ({LAST_EVENT_DATE})
SELECT patient_id, (deaths.patient_id IS NOT NULL)::INT AS label, seen.patient_id IS NOT NULL AS has_events,
       last_event_date, death_date
FROM seen FULL JOIN deaths USING (patient_id)"""

SHIFT_DATES = f"""
{WITH_FEATURES}
SELECT patient_id, index_date - 2000 AS window_start, index_date FROM patients WHERE index_date IS NOT NULL"""

ATTACH_INDEX_DATE = f"""
{WITH_FEATURES} SELECT log.*, index_date FROM log JOIN patients USING (patient_id) WHERE index_date IS NOT NULL"""

SUM_BY_CODE = f"SELECT * EXCLUDE (kind) FROM ({CODE_TOTALS}) WHERE kind = 'sum'"

COUNT_BY_CODE = f"SELECT * EXCLUDE (kind) FROM ({CODE_TOTALS}) WHERE kind = 'count'"

ENCODE_CODES = f"""
SELECT event_id, patient_id, kind, total, idx AS feature_id
FROM ({CODE_TOTALS}) LEFT JOIN event_feature_map USING (event_id)"""

FEATURE_MAX = f"{WITH_FEATURES} SELECT DISTINCT feature_id, max_value FROM scaled"

ATTACH_FEATURE_MAX = f"{WITH_FEATURES} SELECT patient_id, feature_id, kind, raw_value, max_value FROM scaled"

SCALE_BY_MAX = (
    f"{WITH_FEATURES} SELECT patient_id, feature_id, kind, feature_value FROM scaled"
)

COLLECT_FEATURES = f"""
{WITH_FEATURES}
SELECT patient_id, list(feature_id ORDER BY feature_id) AS feature_ids,
       list(raw_value ORDER BY feature_id, raw_value) AS raw_values
FROM raw GROUP BY ALL"""

SORT_FEATURES = f"""
{WITH_FEATURES}
SELECT patient_id, (row_number() OVER (PARTITION BY patient_id ORDER BY feature_id, feature_value) - 1)::INT AS place,
       feature_id, feature_value
FROM scaled"""

SORT_ENTITIES = f"""
{WITH_FEATURES} SELECT patient_id, row_number() OVER (ORDER BY patient_id) AS line_no FROM raw GROUP BY patient_id"""
